"""Physical plan tests: column pruning, predicate pushdown, and shuffles with auto-broadcast disabled."""

from __future__ import annotations

import re

import pytest

from adtally.queries.catalog import all_queries

QUERIES = all_queries()


def get_plan_and_scan_index(spark, name: str, data_dir: str) -> tuple[list[str], int]:
    """Return the lines of a query's physical plan and the index of its single ad_events scan."""
    lines = (
        QUERIES[name](spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
    )
    [scan_index] = [i for i, line in enumerate(lines) if "ad_events.parquet" in line]
    return lines, scan_index


@pytest.fixture(autouse=True)
def like_a_cluster(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("device_ctr", "device was_clicked"),
        ("rollup_campaign_daily", "campaign_id ts was_clicked"),
        ("rollup_advertiser_daily", "campaign_id ts ad_cost"),
        ("advertiser_summary", "campaign_id ad_cost"),
        ("approx_price_quantiles", "campaign_id location_name bid_amount ad_cost"),
    ],
)
def test_event_scan_prunes_unused_columns(spark, small_dir, name, columns):
    lines, scan_index = get_plan_and_scan_index(spark, name, small_dir)
    assert (
        re.findall(r"(\w+):", lines[scan_index].partition("ReadSchema: ")[2])
        == columns.split()
    )


@pytest.mark.parametrize(
    "name", ["top_users_by_clicks", "top_locations_by_revenue", "user_recent_clicks"]
)
def test_click_filter_is_pushed_down(spark, small_dir, name):
    lines, scan_index = get_plan_and_scan_index(spark, name, small_dir)
    assert (
        "EqualTo(was_clicked,true)" in lines[scan_index].partition("PushedFilters: ")[2]
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_campaigns_by_ctr",
        "top_advertisers_by_spend",
        "top_users_by_clicks",
        "campaign_summary",
        "rollup_region_daily",
        "last_ads_seen",
        "budget_reconciliation",
        "targeting_compliance",
        "audience_performance_cube",
        "signup_cohort_activity",
        "user_top_interests",
    ],
)
def test_events_are_reduced_map_side_without_forced_broadcast(spark, small_dir, name):
    lines, scan_index = get_plan_and_scan_index(spark, name, small_dir)
    shuffle_index = max(i for i in range(scan_index) if "Exchange" in lines[i])
    assert re.search("partial_|Partial", lines[shuffle_index + 1])
    assert not any("Broadcast" in line for line in lines)
