"""Score users for bot-like behaviour so that invalid traffic can be excluded from rankings and billing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    hour,
    isnull,
    lit,
    log,
    sqrt,
    stddev,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from adtally.functions.metrics import clicks, impressions, sums
from adtally.functions.times import MINUTES_PER_DAY, seconds_between, start_of_hour
from adtally.operators.rings import count_users_per_slot, get_user_click_slots
from adtally.operators.skew import skew_aware_join
from adtally.sources.scratch import stash

# Each signal is a rate, defined by its (numerator, denominator) columns: suspicious events over eligible events.
SIGNALS = {
    "click_rate": ("clicks", "impressions"),
    "instant_clicks": ("instant_clicks", "timed_clicks"),
    "concerted_clicks": ("concerted_clicks", "clicked_slots"),
    "bursts": ("burst_impressions", "timed_impressions"),
    "night_activity": ("night_hours", "active_hours"),
}
HUMAN_REACTION_SECONDS = 2
NIGHT_ENDS_AT_HOUR = 6
# A click is concerted if the number of other users in its slot exceeds the expected count for a busy minute
# (BUSY_MINUTE_FACTOR times the day's average) by more than SURGE_DEVIATIONS Poisson standard deviations.
BUSY_MINUTE_FACTOR = 3
SURGE_DEVIATIONS = 4
# Cap on a user's effective sample size, to allow for natural variation in rates between users.
MAX_EFFECTIVE_EVENTS = 20
# Evidence is a log-likelihood ratio. A score of 0.5 means odds of 100,000 to 1 against a typical user.
EVIDENCE_MIDPOINT = math.log(100_000)
NO_ACCOUNT_EVIDENCE = math.log(20)


def invalid_traffic_scores(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return an anomaly score in [0, 1) for each user's traffic.

    Evidence is summed over high click rate, instant clicks, concerted clicks, impression bursts,
    night activity, high volume, and traffic without an account or before signup.
    Baselines are estimated from the input data. ``main_signal`` names the strongest signal,
    and ``suspect`` flags scores of 0.5 or higher. Users without events score 0.
    """
    user_signals = stash(
        _aggregate_user_signals(events).join(
            _count_concerted_clicks(get_user_click_slots(events)), "user_id", "left"
        )
    )
    log_volume = log("impressions")
    baseline = user_signals.agg(
        *[
            avg(try_divide(numerator, denominator)).alias(signal)
            for signal, (numerator, denominator) in SIGNALS.items()
        ],
        avg(log_volume).alias("volume"),
        stddev(log_volume).alias("spread"),
    ).first()
    evidence = {
        signal: _excess_log_likelihood_ratio(*count_cols, baseline[signal])
        for signal, count_cols in SIGNALS.items()
    }
    volume_z_score = greatest(
        (log_volume - (baseline.volume or 0.0)) / max(baseline.spread or 0.0, 1.0),
        lit(0.0),
    )
    evidence["volume"] = volume_z_score**2 / 2
    no_account = isnull("has_account") | (to_date("first_seen") < col("signup_date"))
    evidence["no_account"] = when(no_account, NO_ACCOUNT_EVIDENCE).otherwise(0.0)

    signal_weights = [
        struct(weight.alias("weight"), lit(name).alias("name"))
        for name, weight in evidence.items()
    ]
    accounts = users.select("user_id", "signup_date", lit(True).alias("has_account"))
    return (
        user_signals.join(accounts, "user_id", "full")
        .withColumn("weighed", array(*signal_weights))
        .withColumn(
            "evidence",
            expr("aggregate(weighed.weight, 0D, (sum, weight) -> sum + weight)"),
        )
        .select(
            "user_id",
            *[
                zeroifnull(column).alias(column)
                for column in (
                    "impressions",
                    *(numerator for numerator, _ in SIGNALS.values()),
                )
            ],
            expr("IF(evidence > 0, array_max(weighed).name, NULL) AS main_signal"),
            (col("evidence") / (col("evidence") + EVIDENCE_MIDPOINT)).alias("score"),
            (col("evidence") >= EVIDENCE_MIDPOINT).alias("suspect"),
        )
    )


def _aggregate_user_signals(events: DataFrame) -> DataFrame:
    """Aggregate per-user counts for the signals that depend only on the user's own events."""
    click_delay = when(col("was_clicked"), seconds_between("ts", "click_ts"))
    timestamp_counts = events.groupBy("user_id", "ts").agg(
        impressions(),
        clicks(),
        count(click_delay).alias("timed_clicks"),
        count_if(click_delay < HUMAN_REACTION_SECONDS).alias("instant_clicks"),
    )
    sum_exprs = sums("impressions", "clicks", "timed_clicks", "instant_clicks")
    # Measure night activity in active hours, so that one long late session does not count as many anomalies.
    hourly_counts = timestamp_counts.groupBy(
        "user_id", start_of_hour("ts").alias("hour")
    ).agg(*sum_exprs, count("ts").alias("moments"))
    return hourly_counts.groupBy("user_id").agg(
        *sum_exprs,
        expr("sum(impressions) FILTER (WHERE hour IS NOT NULL) AS timed_impressions"),
        expr(
            "sum(impressions - moments) FILTER (WHERE hour IS NOT NULL) AS burst_impressions"
        ),
        count("hour").alias("active_hours"),
        count_if(hour("hour") < NIGHT_ENDS_AT_HOUR).alias("night_hours"),
        F.min("hour").alias("first_seen"),
    )


def _count_concerted_clicks(click_slots: DataFrame) -> DataFrame:
    """Count the slots each user clicked in, and how many of them had significantly more users than expected."""
    slot_counts = count_users_per_slot(click_slots).selectExpr(
        "*", "slot.campaign_id", f"slot.minute div {MINUTES_PER_DAY} AS day"
    )
    expected_users = (BUSY_MINUTE_FACTOR * F.sum("crowd") / MINUTES_PER_DAY).alias(
        "by_chance"
    )
    daily_baselines = slot_counts.groupBy("campaign_id", "day").agg(expected_users)
    surge_slots = skew_aware_join(
        slot_counts.filter("crowd > 1"), daily_baselines, ["campaign_id", "day"]
    ).filter(col("crowd") - 1 > col("by_chance") + SURGE_DEVIATIONS * sqrt("by_chance"))
    return (
        skew_aware_join(click_slots, surge_slots, "slot", "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("clicked_slots"), count("crowd").alias("concerted_clicks")
        )
    )


def _excess_log_likelihood_ratio(
    numerator: str, denominator: str, baseline_rate: float | None
) -> Column:
    """Return the binomial log-likelihood ratio of a user's rate against the baseline, or 0 if it is not higher."""
    baseline = min(max(baseline_rate or 0.0, 0.001), 0.999)
    rate = try_divide(numerator, denominator)
    kl_divergence = rate * log(rate / baseline) + zeroifnull(
        (1 - rate) * log((1 - rate) / (1 - baseline))
    )
    effective_events = col(denominator) / (
        1 + (col(denominator) - 1) / MAX_EFFECTIVE_EVENTS
    )
    return when(rate > baseline, effective_events * kl_divergence).otherwise(0.0)
