"""Forecast each advertiser's daily spend from the campaigns active during the forecast horizon."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from adtally.functions.metrics import sums, sum_or_zero
from adtally.sources.scratch import stash

# Exponential decay factor: the weight of a day relative to the following day.
DAILY_DECAY = 0.95
# Weight of the prior (the campaign's evenly paced budget), in equivalent observed days.
PLAN_WEIGHT = 0.5
# Days above this multiple of a campaign's median traffic (e.g. bot attacks) are scaled down to the median.
SPIKE_FACTOR = 3.0
# Added to the median before spike detection, so that noise in low-volume campaigns is not flagged.
_NOISE_IMPRESSIONS = 3


@dataclass(frozen=True)
class _MarketStats:
    """Historical statistics aggregated across all campaigns.

    Holds the history length in days, each weekday's traffic relative to an average day, and the
    average cost per impression.
    """

    history_days: int
    weekday_levels: list[float]
    usual_cost: float

    def level_on(self, day: Column) -> Column:
        return lit(self.weekday_levels)[F.weekday(day)]


def advertiser_spend_forecast(
    campaign_days: DataFrame,
    campaigns: DataFrame,
    forecast_start: date,
    horizon_days: int = 7,
    active_within_days: int = 30,
    decay: float = DAILY_DECAY,
    spike_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Forecast daily spend of recently active advertisers for ``horizon_days`` days from ``forecast_start``.

    Each campaign's daily rate is an average over its active days, exponentially weighted by ``decay``,
    falling back to its budget if it has no history. The rates of the campaigns active on a day are summed
    and adjusted for weekday seasonality. Spend from ``forecast_start`` onward is reported as
    ``actual_spend`` for comparison only and does not affect the forecast.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    campaigns = campaigns.filter("advertiser_id IS NOT NULL")
    campaign_days = stash(
        campaign_days.withColumn("ago", datediff(lit(forecast_start), "event_date"))
        .filter(col("ago") > -horizon_days)
        .join(campaigns.select("campaign_id", "advertiser_id"), "campaign_id")
    )
    history = stash(
        _apply_history_weights(campaign_days.filter("ago > 0"), decay, spike_factor)
    )
    market_stats = _compute_market_stats(history, forecast_start, decay)
    horizon = explode(
        sequence(
            lit(forecast_start), lit(forecast_start + timedelta(days=horizon_days - 1))
        )
    )
    advertiser_rates = (
        _estimate_daily_rates(history, campaigns, forecast_start, market_stats, decay)
        .withColumn("day", horizon)
        .filter(_is_active_on(col("day")))
        .groupBy("advertiser_id", "day")
        .agg(*sums("spend_rate", "impression_rate"))
    )
    # The median minimizes absolute error. For a Poisson count it is 0 up to a mean of ln 2,
    # and on average 1/6 below the mean above that.
    mean_impressions = col("impression_rate") * market_stats.level_on(col("day"))
    median_impressions = when(
        mean_impressions > math.log(2), mean_impressions - 1 / 6
    ).otherwise(0.0)
    forecast = greatest(
        median_impressions * try_divide("spend_rate", "impression_rate"), lit(0.0)
    )
    by_day = campaign_days.groupBy("advertiser_id", col("event_date").alias("day"))
    actual_spend = by_day.agg(sum_or_zero("spend").alias("spend"))
    return (
        campaign_days.filter(col("ago").between(1, active_within_days))
        .select("advertiser_id")
        .distinct()
        .withColumn("day", horizon)
        .join(actual_spend, ["advertiser_id", "day"], "left")
        .join(advertiser_rates, ["advertiser_id", "day"], "left")
        .select(
            "advertiser_id",
            "day",
            zeroifnull("spend").alias("actual_spend"),
            forecast.alias("forecast_spend"),
        )
    )


def _apply_history_weights(
    history: DataFrame, decay: float, spike_factor: float
) -> DataFrame:
    """Apply exponential decay to daily impressions and spend, scaling spikes down to the campaign's median traffic."""
    median = F.median("impressions").over(Window.partitionBy("campaign_id"))
    is_spike = col("impressions") > spike_factor * (median + _NOISE_IMPRESSIONS)
    weight = F.pow(lit(decay), "ago") * when(
        is_spike, median / col("impressions")
    ).otherwise(1.0)
    return history.select(
        "campaign_id",
        "ago",
        *[(weight * col(name)).alias(name) for name in ("impressions", "spend")],
    )


def _compute_market_stats(
    history: DataFrame, forecast_start: date, decay: float
) -> _MarketStats:
    daily_totals = history.groupBy("ago").agg(*sums("impressions", "spend"))
    weekday_totals = daily_totals.groupBy(
        F.weekday(date_sub(lit(forecast_start), "ago")).alias("weekday")
    ).agg(
        *sums("impressions", "spend"),
        F.sum(F.pow(lit(decay), "ago")).alias("weight"),
        F.max("ago").alias("ago"),
    )
    rows = weekday_totals.filter("weight > 0").fillna(0).collect()
    traffic = {row.weekday: row.impressions / row.weight for row in rows}
    avg_traffic = sum(traffic.values()) / len(rows) if rows else 1.0
    total_spend = sum(row.spend for row in rows)
    return _MarketStats(
        history_days=max((row.ago for row in rows), default=0),
        weekday_levels=[
            traffic.get(weekday, avg_traffic) / avg_traffic for weekday in range(7)
        ],
        usual_cost=(
            total_spend / sum(row.impressions for row in rows)
            if total_spend > 0
            else 1.0
        ),
    )


def _estimate_daily_rates(
    history: DataFrame,
    campaigns: DataFrame,
    forecast_start: date,
    market_stats: _MarketStats,
    decay: float,
) -> DataFrame:
    """Estimate each campaign's spend and impressions on an average active day."""
    observed = history.groupBy("campaign_id").agg(*sums("spend", "impressions"))
    min_days_ago = greatest(datediff(lit(forecast_start), "end_date"), lit(1))
    max_days_ago = least(
        datediff(lit(forecast_start), "start_date"), lit(market_stats.history_days)
    )

    def add_weekday_weight(acc: Column, days_ago: Column) -> Column:
        """Add the total weight of the active days on one weekday, computed as a geometric series."""
        weeks = greatest(floor((max_days_ago - days_ago) / 7) + 1, lit(0))
        series_sum = (
            F.pow(lit(decay), days_ago)
            * (1 - F.pow(lit(decay**7), weeks))
            / (1 - decay**7)
        )
        return acc + series_sum * market_stats.level_on(
            date_sub(lit(forecast_start), days_ago)
        )

    weighted_days = aggregate(
        sequence(min_days_ago, min_days_ago + 6), lit(PLAN_WEIGHT), add_weekday_weight
    )
    prior_spend = PLAN_WEIGHT * expr(
        "greatest(try_divide(double(budget), datediff(end_date, start_date) + 1), 0D)"
    )
    return campaigns.join(observed, "campaign_id", "left").select(
        "advertiser_id",
        "start_date",
        "end_date",
        ((zeroifnull("spend") + prior_spend) / weighted_days).alias("spend_rate"),
        (
            (zeroifnull("impressions") + prior_spend / market_stats.usual_cost)
            / weighted_days
        ).alias("impression_rate"),
    )


def _is_active_on(day: Column) -> Column:
    return day.between(coalesce("start_date", day), coalesce("end_date", day))
