"""The job that exports the seven business reports as CSV."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from adtally.functions.times import Period
from adtally.operators import reports
from adtally.operators.skew import number_presorted_rows
from adtally.sources.folder import TableSource
from adtally.sources.results import read_csv, write_csv
from adtally.sources.store import Store
from adtally.tables import AD_EVENTS, AD_USERS, ADVERTISERS, CAMPAIGNS, TOTAL_TYPE

# Maps each report name to its dimension column and the metric it is sorted by.
REPORTS = {
    "campaign_performance_ctr": ("campaign_id", "ctr_percent"),
    "advertiser_spending": ("advertiser_name", "total_spend"),
    "cost_efficiency": ("campaign_id", "cpm"),
    "regional_analysis": ("location_name", "total_revenue"),
    "user_engagement": ("user_id", "clicks"),
    "budget_consumption": ("campaign_id", "percent_spent"),
    "device_performance": ("device", "ctr_percent"),
}


def run_reports(store: Store, warehouse: TableSource, period: Period) -> None:
    """Export all reports to ``store``, atomically replacing the previous set.

    The first four cover ``period`` and read only its date range; the last three cover the full history.
    """
    events, campaigns, advertisers, users = map(
        warehouse.read, (AD_EVENTS, CAMPAIGNS, ADVERTISERS, AD_USERS)
    )
    period_events = warehouse.read(AD_EVENTS, period.first_day, period.last_day)
    results = {
        "campaign_performance_ctr": reports.top_campaigns_by_ctr(
            period_events, campaigns, advertisers, period
        ),
        "advertiser_spending": reports.top_advertisers_by_spend(
            period_events, campaigns, advertisers, period
        ),
        "cost_efficiency": reports.campaign_cost_efficiency(
            period_events, campaigns, period
        ),
        "regional_analysis": reports.top_locations_by_revenue(period_events, period),
        "user_engagement": reports.top_users_by_clicks(events, users),
        "budget_consumption": reports.campaigns_near_budget(campaigns),
        "device_performance": reports.device_ctr(events),
    }
    store.export_all(results, write_csv)


def read_report_lines(store: Store) -> DataFrame:
    """Read the exported report files and return each row's report, line number, dimension and metric."""
    snapshot = store.snapshot()
    report_dfs = [
        snapshot.read_export(name, read_csv).selectExpr(
            f"'{name}' AS report",
            "_metadata.file_name",
            f"CAST({dimension} AS string) AS subject",
            f"CAST({metric} AS {TOTAL_TYPE}) AS value",
        )
        for name, (dimension, metric) in REPORTS.items()
    ]
    lines = number_presorted_rows(
        reduce(DataFrame.union, report_dfs), ["file_name"], "line", restart_for="report"
    )
    return lines.select("report", "line", "subject", "value")
