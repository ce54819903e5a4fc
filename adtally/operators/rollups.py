"""Daily event rollups and the dashboard queries built on them.

Events with a null timestamp cannot be assigned to a day and are excluded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, to_date

from adtally.functions.metrics import clicks, ctr_percent, impressions, sums, total
from adtally.operators.skew import first_per_key, top_n_per_group

# Event columns required by campaign_daily.
CAMPAIGN_DAILY_INPUT = ("campaign_id", "ts", "was_clicked", "ad_cost")


def campaign_daily(events: DataFrame) -> DataFrame:
    """Aggregate impressions, clicks, CTR (as a percentage) and spend per campaign and day."""
    return (
        events.filter("ts IS NOT NULL")
        .groupBy("campaign_id", to_date("ts").alias("event_date"))
        .agg(impressions(), clicks(), total("ad_cost").alias("spend"))
        .withColumn("ctr", ctr_percent())
    )


def advertiser_daily(campaign_rollup: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Aggregate spend per advertiser and day from the output of ``campaign_daily``."""
    return (
        campaign_rollup.join(
            campaigns.filter("advertiser_id IS NOT NULL"), "campaign_id"
        )
        .groupBy("advertiser_id", col("event_date").alias("spend_date"))
        .agg(total("spend").alias("total_spend"))
    )


def region_daily(
    campaign_rollup: DataFrame, campaigns: DataFrame, locations: DataFrame
) -> DataFrame:
    """Aggregate spend per region, day and advertiser. The region is the campaign's target country."""
    regions = locations.selectExpr(
        "location_id AS targeting_location_id", "location_name AS region_name"
    )
    campaign_regions = campaigns.filter("advertiser_id IS NOT NULL").join(
        regions, "targeting_location_id"
    )
    return (
        campaign_rollup.join(campaign_regions, "campaign_id")
        .groupBy("region_name", col("event_date").alias("spend_date"), "advertiser_id")
        .agg(total("spend").alias("total_spend"))
    )


def user_daily(events: DataFrame) -> DataFrame:
    """Count clicks per day and user. Days with impressions but no clicks get 0."""
    return (
        events.filter("ts IS NOT NULL")
        .groupBy(to_date("ts").alias("click_date"), "user_id")
        .agg(clicks())
    )


def engagement_history(events: DataFrame, tiebreak_col: str = "event_id") -> DataFrame:
    """Return each user's history, deduplicated by timestamp to the event with the highest ``tiebreak_col``."""
    valid_events = events.filter("user_id IS NOT NULL AND ts IS NOT NULL")
    return first_per_key(
        valid_events, ["user_id", "ts"], [desc(tiebreak_col)]
    ).selectExpr(
        "user_id", "ts AS event_time", "campaign_id", "was_clicked AS ad_clicked"
    )


def daily_campaign_ctr(campaign_rollup: DataFrame) -> DataFrame:
    """Return the CTR per campaign and day."""
    return campaign_rollup.select("campaign_id", "event_date", "ctr")


def top_advertisers_since(
    advertiser_rollup: DataFrame, cutoff: date, n: int = 5
) -> DataFrame:
    """Return the top ``n`` advertisers by spend on or after ``cutoff``."""
    return (
        _spend_since(advertiser_rollup, cutoff, "advertiser_id")
        .orderBy(desc("total_spend"), "advertiser_id")
        .limit(n)
    )


def top_advertisers_in_region(
    region_rollup: DataFrame, cutoff: date, n: int = 5
) -> DataFrame:
    """Return the top ``n`` advertisers in each region by spend on or after ``cutoff``."""
    spend = _spend_since(region_rollup, cutoff, "region_name", "advertiser_id")
    return top_n_per_group(
        spend, ["region_name"], [desc("total_spend"), "advertiser_id"], n
    ).select("region_name", "position", "advertiser_id", "total_spend")


def top_users_since(user_rollup: DataFrame, cutoff: date, n: int = 10) -> DataFrame:
    """Return the top ``n`` users by clicks on or after ``cutoff``. Users with only impressions are ranked too."""
    return (
        user_rollup.filter(col("click_date") >= cutoff)
        .groupBy("user_id")
        .agg(*sums("clicks"))
        .orderBy(desc("clicks"), "user_id")
        .limit(n)
    )


def last_ads_seen(history: DataFrame, n: int = 10) -> DataFrame:
    """Return the latest ``n`` entries in each user's history, clicked or not."""
    return top_n_per_group(history, ["user_id"], [desc("event_time")], n).select(
        "user_id", "position", "event_time", "campaign_id", "ad_clicked"
    )


def _spend_since(days: DataFrame, cutoff: date, *keys: str) -> DataFrame:
    return (
        days.filter(col("spend_date") >= cutoff)
        .groupBy(*keys)
        .agg(total("total_spend").alias("total_spend"))
    )
