"""User behaviour analytics, computed across all users and advertisers.

Each function takes flat impression rows, either from an export or from flattened user documents.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct

from adtally.functions import metrics
from adtally.functions.times import start_of_hour, timestamp_literal
from adtally.operators.skew import top_n_per_group

FATIGUE_IMPRESSIONS = 5


def sessionize(impressions: DataFrame) -> DataFrame:
    """Return one row per session. Sessions end at midnight or on a device change; there is no inactivity timeout."""
    sort_key = struct("ts", "event_id")
    return impressions.groupBy("user_id", "session_id", "device").agg(
        F.min("ts").alias("start_time"),
        metrics.impressions(),
        metrics.clicks(),
        F.min(sort_key)["event_id"].alias("first_event_id"),
        F.max(sort_key)["event_id"].alias("last_event_id"),
    )


def recent_sessions(impressions: DataFrame, n: int = 5) -> DataFrame:
    """Return each user's latest ``n`` sessions with impression and click counts, including sessions without clicks."""
    sessions = impressions.groupBy("user_id", "session_id").agg(
        F.min("ts").alias("start_time"), metrics.impressions(), metrics.clicks()
    )
    return top_n_per_group(
        sessions, ["user_id"], [desc("start_time"), "session_id"], n
    ).select("user_id", "position", "session_id", "start_time", "impressions", "clicks")


def hourly_campaign_clicks(
    impressions: DataFrame, as_of: datetime, bounded: bool = False
) -> DataFrame:
    """Count clicks per advertiser, campaign and hour, for impressions from 24 hours before ``as_of`` onward.

    By default there is no upper bound and clicks are grouped by hour of day across dates. With
    ``bounded``, the window ends at ``as_of`` (inclusive) and clicks are grouped by calendar ``hour``.
    """
    clicked = impressions.filter(
        col("was_clicked")
        & (col("ts") >= timestamp_literal(as_of - timedelta(hours=24)))
    )
    hour = F.hour("ts").alias("hour_of_day")
    if bounded:
        clicked = clicked.filter(col("ts") <= timestamp_literal(as_of))
        hour = start_of_hour("ts").alias("hour")
    return clicked.groupBy("advertiser_name", "campaign_name", hour).agg(
        metrics.clicks()
    )


def ad_fatigue(
    impressions: DataFrame, min_impressions: int = FATIGUE_IMPRESSIONS
) -> DataFrame:
    """Return user-campaign pairs with at least ``min_impressions`` impressions and no clicks."""
    return (
        impressions.groupBy("user_id", "campaign_name")
        .agg(
            count("*").alias("total_impressions"),
            count_if("was_clicked").alias("total_clicks"),
        )
        .filter(
            (col("total_impressions") >= min_impressions) & (col("total_clicks") == 0)
        )
    )


def user_top_campaigns(impressions: DataFrame, n: int = 3) -> DataFrame:
    """Return each user's top ``n`` campaigns by click count."""
    click_counts = (
        impressions.filter("was_clicked")
        .groupBy("user_id", "campaign_name")
        .agg(metrics.clicks())
    )
    return top_n_per_group(
        click_counts, ["user_id"], [desc("clicks"), "campaign_name"], n
    ).select("user_id", "position", "campaign_name", "clicks")
