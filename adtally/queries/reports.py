"""Queries for the seven business reports, and the job that exports them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.functions.times import Period
from adtally.operators import reports
from adtally.plans import reports as jobs
from adtally.queries.defaults import REPORT_PERIOD
from adtally.queries.sql_parts import CLICK_COUNT_EXPR, rounded_ratio_sql
from adtally.sources.folder import open_tables, read_table, read_tables
from adtally.sources.store import Store
from adtally.tables import AD_EVENTS, AD_USERS, ADVERTISERS, CAMPAIGNS, Table

_PERIOD_PREDICATE = (
    "ts BETWEEN TIMESTAMP '2024-11-01 00:00:00' AND TIMESTAMP '2024-11-30 00:00:00'"
)
_CTR_EXPR = f"CAST({rounded_ratio_sql(f'100 * {CLICK_COUNT_EXPR}', 'count(*)')} AS DECIMAL(5,2))"


def top_campaigns_by_ctr(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return the top five campaigns by click-through rate (CTR) in the period."""
    return reports.top_campaigns_by_ctr(
        *_read_period_tables(spark, data_dir, period, CAMPAIGNS, ADVERTISERS), period
    )


TOP_CAMPAIGNS_BY_CTR_SQL = f"""
SELECT campaign_id, campaign_name, advertiser_name, count(*) AS impressions, {CLICK_COUNT_EXPR} AS clicks,
       sum(ad_cost)::DECIMAL(20,2) AS total_spend, {_CTR_EXPR} AS ctr_percent
FROM ad_events JOIN campaigns USING (campaign_id) JOIN advertisers USING (advertiser_id)
WHERE {_PERIOD_PREDICATE}
GROUP BY 1, 2, 3 ORDER BY ctr_percent DESC, campaign_id LIMIT 5
"""


def top_advertisers_by_spend(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return the top ten advertisers by spend in the period."""
    return reports.top_advertisers_by_spend(
        *_read_period_tables(spark, data_dir, period, CAMPAIGNS, ADVERTISERS), period
    )


TOP_ADVERTISERS_BY_SPEND_SQL = f"""
SELECT advertiser_name, count(*) AS impressions, {CLICK_COUNT_EXPR} AS clicks, sum(ad_cost)::DECIMAL(20,2) AS total_spend
FROM ad_events JOIN campaigns USING (campaign_id) JOIN advertisers USING (advertiser_id)
WHERE {_PERIOD_PREDICATE}
GROUP BY 1 ORDER BY total_spend DESC NULLS LAST, advertiser_name LIMIT 10
"""


def campaign_cost_efficiency(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return each campaign's cost per click (CPC) and per thousand impressions (CPM) in the period."""
    return reports.campaign_cost_efficiency(
        *_read_period_tables(spark, data_dir, period, CAMPAIGNS), period
    )


CAMPAIGN_COST_EFFICIENCY_SQL = f"""
SELECT campaign_id, campaign_name,
       {rounded_ratio_sql("sum(ad_cost)", CLICK_COUNT_EXPR)} AS cpc, {rounded_ratio_sql("1000 * sum(ad_cost)", "count(*)")} AS cpm
FROM ad_events JOIN campaigns USING (campaign_id)
WHERE {_PERIOD_PREDICATE}
GROUP BY 1, 2
"""


def top_locations_by_revenue(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return the top ten locations by revenue from clicked ads in the period."""
    return reports.top_locations_by_revenue(
        *_read_period_tables(spark, data_dir, period), period
    )


TOP_LOCATIONS_BY_REVENUE_SQL = f"""
SELECT location_name, sum(ad_revenue)::DECIMAL(20,2) AS total_revenue
FROM ad_events WHERE was_clicked AND {_PERIOD_PREDICATE}
GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, location_name NULLS FIRST LIMIT 10
"""


def top_users_by_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten known users by all-time clicks."""
    return reports.top_users_by_clicks(
        *read_tables(spark, data_dir, AD_EVENTS, AD_USERS)
    )


TOP_USERS_BY_CLICKS_SQL = """
SELECT user_id, count(*) AS clicks FROM ad_events JOIN ad_users USING (user_id) WHERE was_clicked
GROUP BY 1 ORDER BY clicks DESC, user_id LIMIT 10
"""


def campaigns_near_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaigns that have spent more than 80% of their budget."""
    return reports.campaigns_near_budget(read_table(spark, data_dir, CAMPAIGNS))


CAMPAIGNS_NEAR_BUDGET_SQL = f"""
SELECT campaign_id, campaign_name, budget, (budget - remaining_budget)::DECIMAL(16,2) AS spent,
       {rounded_ratio_sql("100 * (budget - remaining_budget)::DECIMAL(24,2)", "budget")} AS percent_spent
FROM campaigns
WHERE sign(budget) * (5 * (budget - remaining_budget) - 4 * budget) > 0
"""


def device_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time click-through rate per device."""
    return reports.device_ctr(read_table(spark, data_dir, AD_EVENTS))


DEVICE_CTR_SQL = f"""
SELECT device, count(*) AS impressions, {CLICK_COUNT_EXPR} AS clicks, {_CTR_EXPR} AS ctr_percent FROM ad_events GROUP BY 1
"""


def run_reports(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Export all seven reports as CSV, and return the dimension and measure of each exported row."""
    store = Store.temporary(spark)
    jobs.run_reports(store, open_tables(spark, data_dir), period)
    return jobs.read_report_lines(store)


def _report_lines_sql(
    report_name: str,
    query: str,
    dimension: str,
    measure: str,
    sort_order: str = "DESC NULLS LAST",
) -> str:
    return f"""
SELECT '{report_name}' AS report, row_number() OVER (ORDER BY {measure} {sort_order}, {dimension} NULLS FIRST) AS line,
       {dimension}::VARCHAR AS subject, {measure}::DECIMAL(20,2) AS value
FROM ({query})
"""


RUN_REPORTS_SQL = "UNION ALL".join(
    [
        _report_lines_sql(
            "campaign_performance_ctr",
            TOP_CAMPAIGNS_BY_CTR_SQL,
            "campaign_id",
            "ctr_percent",
        ),
        _report_lines_sql(
            "advertiser_spending",
            TOP_ADVERTISERS_BY_SPEND_SQL,
            "advertiser_name",
            "total_spend",
        ),
        _report_lines_sql(
            "cost_efficiency",
            CAMPAIGN_COST_EFFICIENCY_SQL,
            "campaign_id",
            "cpm",
            "ASC NULLS FIRST",
        ),
        _report_lines_sql(
            "regional_analysis",
            TOP_LOCATIONS_BY_REVENUE_SQL,
            "location_name",
            "total_revenue",
        ),
        _report_lines_sql(
            "user_engagement", TOP_USERS_BY_CLICKS_SQL, "user_id", "clicks"
        ),
        _report_lines_sql(
            "budget_consumption",
            CAMPAIGNS_NEAR_BUDGET_SQL,
            "campaign_id",
            "percent_spent",
        ),
        _report_lines_sql(
            "device_performance", DEVICE_CTR_SQL, "device", "ctr_percent"
        ),
    ]
)


def _read_period_tables(
    spark: SparkSession, data_dir: str, period: Period, *dimension_tables: Table
) -> list[DataFrame]:
    """Read the events in the period's date range, followed by the given dimension tables in full."""
    tables = open_tables(spark, data_dir)
    return [
        tables.read(AD_EVENTS, period.first_day, period.last_day),
        *map(tables.read, dimension_tables),
    ]
