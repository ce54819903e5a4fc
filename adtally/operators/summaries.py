"""Lifetime summaries with one row per campaign, advertiser or user, ready for lookups by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, desc, lit, sort_array, struct

from adtally.functions.metrics import clicks, impressions, rounded_ratio, total
from adtally.operators.skew import top_n_per_group

RECENT_CLICKS = 10


def campaign_summary(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Aggregate clicks, impressions, CTR and spend for every ``campaign_id`` in ``campaigns``.

    CTR is a fraction, rounded half to even. Campaigns without events get zeros.
    """
    ctr = rounded_ratio("clicks", "impressions", 4, half_even=True).cast("decimal(5,4)")
    totals = (
        events.groupBy("campaign_id")
        .agg(clicks(), impressions(), total("ad_cost").alias("spend"))
        .select("campaign_id", "clicks", "impressions", ctr.alias("ctr"), "spend")
    )
    return campaigns.select("campaign_id").join(totals, "campaign_id", "left").fillna(0)


def advertiser_summary(
    events: DataFrame, campaigns: DataFrame, advertisers: DataFrame
) -> DataFrame:
    """Sum spend across campaigns for every ``advertiser_id`` in ``advertisers``, defaulting to 0."""
    totals = (
        events.groupBy("campaign_id")
        .agg(total("ad_cost").alias("spend"))
        .join(campaigns, "campaign_id")
        .groupBy("advertiser_id")
        .agg(total("spend").alias("total_spend"))
    )
    return (
        advertisers.select("advertiser_id")
        .join(totals, "advertiser_id", "left")
        .fillna(0)
    )


def user_recent_clicks(events: DataFrame, n: int = RECENT_CLICKS) -> DataFrame:
    """Return each user's latest ``n`` clicked impressions, ranked by impression time."""
    click_events = events.filter("was_clicked").selectExpr(
        "user_id", "event_id", "campaign_id", "ts AS event_time"
    )
    return latest_clicks(click_events, n)


def latest_clicks(click_events: DataFrame, n: int = RECENT_CLICKS) -> DataFrame:
    """Rank each user's clicks by ``event_time`` descending, nulls last, and keep the top ``n``."""
    return top_n_per_group(
        click_events, ["user_id"], [desc("event_time"), "event_id"], n
    ).select("user_id", "position", "event_id", "campaign_id", "event_time")


def user_engagements(events: DataFrame, n: int = RECENT_CLICKS) -> DataFrame:
    """Collect ``user_recent_clicks`` into one ordered array per user. Users without clicks are omitted."""
    engagement = struct(
        "campaign_id", lit(True).alias("was_clicked"), "event_time"
    ).alias("engagement")
    sorted_clicks = sort_array(collect_list(struct("position", engagement)))
    return (
        user_recent_clicks(events, n)
        .groupBy("user_id")
        .agg(sorted_clicks["engagement"].alias("engagements"))
    )
