"""Ad frequency analysis: the effects of repeatedly exposing a user to the same campaign."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, count_if, explode, expr, lag, lit, when

from adtally.functions.metrics import (
    clicks,
    ctr_percent,
    impressions,
    sums,
    total,
    sum_or_zero,
)
from adtally.operators.skew import with_running_totals, sliced_totals, split_hot_groups

_USER_CAMPAIGN_KEY = ["user_id", "campaign_id"]


def ctr_by_exposure(events: DataFrame) -> DataFrame:
    """Return the click-through rate per exposure number, and how many clicks were a user's first on the campaign."""
    increments = {"exposure": lit(1), "clicks_so_far": col("was_clicked").cast("int")}
    timestamped_events = events.filter("ts IS NOT NULL").select(
        *_USER_CAMPAIGN_KEY, "ts", "event_id", "was_clicked"
    )
    return (
        with_running_totals(
            timestamped_events, _USER_CAMPAIGN_KEY, ["ts", "event_id"], increments
        )
        .groupBy("exposure")
        .agg(
            impressions(),
            clicks(),
            expr("count_if(was_clicked AND clicks_so_far = 1) AS first_clicks"),
        )
        .withColumn("ctr", ctr_percent())
    )


def frequency_cap_excess(
    events: DataFrame, cap: int = 5, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return the impressions and spend each campaign would save with a per-user frequency cap.

    An impression is excess if at least ``cap`` earlier ones, excess or not, occurred less than ``lookback`` before it.
    """
    timestamped_events = events.filter("ts IS NOT NULL").select(
        *_USER_CAMPAIGN_KEY, "ts", "event_id", "ad_cost"
    )
    regular_events, hot_events = split_hot_groups(
        timestamped_events, _USER_CAMPAIGN_KEY
    )
    user_campaign_totals = _aggregate_by_user_campaign(
        _flag_excess_by_lag(regular_events, cap, lookback)
    )
    if hot_events is not None:
        user_campaign_totals = user_campaign_totals.union(
            _aggregate_by_user_campaign(
                _flag_excess_by_running_total(hot_events, cap, lookback)
            )
        )
    return user_campaign_totals.groupBy("campaign_id").agg(
        *sums("impressions", "excess_impressions"),
        expr("count_if(excess_impressions > 0) AS users_over_cap"),
        sum_or_zero("excess_spend").alias("excess_spend"),
    )


def _flag_excess_by_lag(events: DataFrame, cap: int, lookback: timedelta) -> DataFrame:
    lagged_ts = lag("ts", cap).over(
        Window.partitionBy(*_USER_CAMPAIGN_KEY).orderBy("ts", "event_id")
    )
    return events.withColumn("excess", lagged_ts > col("ts") - lit(lookback))


def _flag_excess_by_running_total(
    events: DataFrame, cap: int, lookback: timedelta
) -> DataFrame:
    """Flag excess impressions with a running total (+1 when served, -1 on expiry), which can be split across tasks."""
    deltas = events.withColumn("step", explode(array(lit(1), lit(-1)))).withColumn(
        "ts", when(col("step") < 0, col("ts") + lit(lookback)).otherwise(col("ts"))
    )
    running_counts = sliced_totals(
        deltas, _USER_CAMPAIGN_KEY, ["ts", "step", "event_id"], {"recent": col("step")}
    )
    return running_counts.filter("step > 0").withColumn("excess", col("recent") > cap)


def _aggregate_by_user_campaign(events: DataFrame) -> DataFrame:
    return events.groupBy(*_USER_CAMPAIGN_KEY).agg(
        impressions(),
        count_if("excess").alias("excess_impressions"),
        total(expr("IF(excess, ad_cost, NULL)")).alias("excess_spend"),
    )
