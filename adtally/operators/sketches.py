"""Aggregations based on mergeable sketches: distinct user counts, quantiles and heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    to_date,
    unix_date,
    xxhash64,
)

from adtally.functions.metrics import impressions, sums
from adtally.functions.times import seconds_between
from adtally.operators.skew import salted_lookup
from adtally.sources.scratch import stash

# 2**14 registers give HyperLogLog a standard error of 0.8%; low cardinalities are nearly exact.
REACH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Number of hash buckets per id that could reach the minimum share.
BUCKETS_PER_HEAVY_HITTER = 16


def campaign_reach(events: DataFrame) -> DataFrame:
    """Estimate each campaign's reach (distinct users) and frequency (impressions per user)."""
    return (
        events.groupBy("campaign_id")
        .agg(impressions(), hll_sketch_agg("user_id", REACH_PRECISION).alias("users"))
        .transform(_estimate_reach)
        .withColumn("frequency", col("impressions") / col("reach"))
    )


def daily_reach_sketches(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return impressions and an HLL sketch of ``users`` per advertiser and day, mergeable over any date range."""
    return (
        events.filter("ts IS NOT NULL")
        .groupBy("campaign_id", to_date("ts").alias("reach_date"))
        .agg(impressions(), hll_sketch_agg("user_id", REACH_PRECISION).alias("users"))
        .join(campaigns.filter("advertiser_id IS NOT NULL"), "campaign_id")
        .groupBy("advertiser_id", "reach_date")
        .agg(*sums("impressions"), hll_union_agg("users").alias("users"))
    )


def advertiser_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into total impressions and estimated reach per advertiser."""
    merged = sketches.groupBy("advertiser_id").agg(
        *sums("impressions"), hll_union_agg("users").alias("users")
    )
    return _estimate_reach(merged)


def rolling_reach(sketches: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Return advertiser impressions and estimated reach over each active day and the preceding ``lookback_days``."""
    window = (
        Window.partitionBy("advertiser_id")
        .orderBy(unix_date("reach_date"))
        .rangeBetween(-lookback_days, 0)
    )
    merged = sketches.select(
        "advertiser_id",
        col("reach_date").alias("as_of"),
        F.sum("impressions").over(window).alias("impressions"),
        hll_union_agg("users").over(window).alias("users"),
    )
    return _estimate_reach(merged)


def click_delay_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 impression-to-click delay in seconds, per device."""
    delays = events.filter("was_clicked AND click_ts >= ts").withColumn(
        "value", seconds_between("ts", "click_ts")
    )
    return _quantiles(
        delays.groupBy("device"), "clicks", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def price_quantiles(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Estimate the p25, p50 and p95 bid amount and ad cost, per ad slot size and location."""
    group_cols = ["ad_slot_size", "location_name"]
    prices = (
        salted_lookup(events, campaigns, "campaign_id", "inner", unique="event_id")
        .unpivot(group_cols, ["bid_amount", "ad_cost"], "measure", "value")
        .filter("value IS NOT NULL")
    )
    return _quantiles(
        prices.groupBy(*group_cols, "measure"),
        "amounts",
        {"p25": 0.25, "p50": 0.5, "p95": 0.95},
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the users and campaigns with at least ``min_share`` of all impressions.

    The first pass counts events in a fixed number of hash buckets. An id can only meet the threshold
    if its bucket does, so the second pass shuffles few ids while still producing exact counts.
    """
    ids = events.selectExpr("user_id AS user", "campaign_id AS campaign").unpivot(
        [], None, "kind", "entity_id"
    )
    num_buckets = math.ceil(2 * BUCKETS_PER_HEAVY_HITTER / min_share)
    ids = ids.withColumn(
        "bucket", pmod(xxhash64("kind", "entity_id"), lit(num_buckets))
    )
    bucket_counts = stash(ids.groupBy("bucket").count())
    total_events = (bucket_counts.agg(F.sum("count")).first()[0] or 0) // 2
    min_count = math.ceil(Fraction(str(min_share)) * total_events)
    return (
        ids.join(bucket_counts.filter(col("count") >= min_count), "bucket", "left_semi")
        .groupBy("kind", "entity_id")
        .agg(impressions())
        .filter(col("impressions") >= min_count)
        .withColumn("share", col("impressions") / total_events)
    )


def _estimate_reach(sketched: DataFrame) -> DataFrame:
    """Replace the HLL sketch with its estimate, clamped between 1 and the exact impression count."""
    estimate = least(greatest(hll_sketch_estimate("users"), lit(1)), "impressions")
    return sketched.withColumn("reach", estimate).drop("users")


def _quantiles(
    grouped: GroupedData, count_col: str, percentiles: Mapping[str, float]
) -> DataFrame:
    estimates = percentile_approx(
        col("value").cast("double"), list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        grouped.agg(count("*").alias(count_col), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(percentiles)}
        )
        .drop("estimates")
    )
