"""Campaign click-through rates (CTR) adjusted for device and hour of day.

An event's expected clicks are the product of a campaign, a device and an hour factor. Iterative
proportional fitting rescales each in turn until expected and observed clicks agree for every
campaign, device and hour. It runs on counts per campaign, device and hour, never on the raw events.

Those counts are materialised once. Each iteration fits the campaign factors on the fly and writes one row per
device; only the 24 hour factors and a few sums reach the driver. Anderson acceleration over recent
iterations greatly reduces the iteration count, and converges even when factors tend to zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    zeroifnull,
    zip_with,
)

from adtally.functions.metrics import clicks, impressions, sums
from adtally.sources.scratch import release, stash

HOURS_PER_DAY = 24
TOLERANCE = 1e-7
MAX_PASSES = 500
ANDERSON_DEPTH = 5


class NotConvergedError(RuntimeError):
    """The factors did not converge within the maximum number of iterations."""


@dataclass(frozen=True)
class _Factors:
    """The ``log_factor`` of each device with clicks, and the factor of each hour."""

    devices: DataFrame
    hours: np.ndarray

    def exposures(self, counts: DataFrame) -> DataFrame:
        """Add ``exposure``: impressions times the device and hour factors, or null for a device without clicks."""
        exposure = col("impressions") * exp("log_factor") * lit(self.hours)[col("hour")]
        return counts.join(self.devices.drop("clicks"), "device", "left").withColumn(
            "exposure", exposure
        )


def adjusted_campaign_ctr(events: DataFrame) -> DataFrame:
    """Return each campaign's CTR as a percentage, standardised to the overall mix of devices and hours."""
    # Wrap the device in a struct to make the join key null-safe.
    counts = stash(
        events.filter("ts IS NOT NULL")
        .groupBy(
            "campaign_id", struct("device").alias("device"), F.hour("ts").alias("hour")
        )
        .agg(impressions(), clicks())
    )
    exposures = _fit_factors(counts).exposures(counts)
    campaigns = stash(
        exposures.groupBy("campaign_id").agg(*sums("impressions", "clicks", "exposure"))
    )
    mean_factor = (
        campaigns.agg(expr("sum(exposure) / sum(impressions)")).first()[0] or 0.0
    )
    adjusted_ctr = zeroifnull(100 * mean_factor * try_divide("clicks", "exposure"))
    return campaigns.select(
        "campaign_id", "impressions", "clicks", adjusted_ctr.alias("adjusted_ctr")
    )


def _fit_factors(counts: DataFrame) -> _Factors:
    """Fit the device and hour factors by iterative proportional fitting with Anderson acceleration.

    A *step* is the change in a log factor needed to match its marginal total, and a *target* is the log factor
    after that step. Devices and hours keep a history of both for recent iterations, newest first.
    """
    clicks_by_hour = dict(counts.groupBy("hour").agg(*sums("clicks")).collect())
    hour_clicks = np.array(
        [clicks_by_hour.get(hour, 0) for hour in range(HOURS_PER_DAY)], float
    )
    empty_history = lit(np.zeros(ANDERSON_DEPTH))
    devices = counts.filter("clicks > 0").groupBy("device").agg(*sums("clicks"))
    devices = state = devices.withColumns(
        {"log_factor": lit(0.0), "steps": empty_history, "targets": empty_history}
    )
    hour_log_factors, (steps, targets), depth = (
        np.zeros(HOURS_PER_DAY),
        np.zeros((2, ANDERSON_DEPTH, HOURS_PER_DAY)),
        0,
    )
    for _ in range(MAX_PASSES):
        factors = _Factors(devices, np.exp(hour_log_factors) * (hour_clicks > 0))
        previous_state = state
        state = stash(_update_device_factors(counts, factors))
        max_device_step, expected, gram_matrix = _summarise_iteration(state)
        step = np.log(
            np.divide(
                hour_clicks, expected, out=np.ones(HOURS_PER_DAY), where=hour_clicks > 0
            )
        )
        if max(max_device_step, np.abs(step).max()) <= TOLERANCE:
            return factors
        release(previous_state)
        steps = np.vstack([step, steps[:-1]])
        targets = np.vstack([hour_log_factors + step, targets[:-1]])
        gram_matrix += steps @ steps.T
        # Restart the acceleration when the step norm more than doubles.
        depth = (
            1
            if gram_matrix[0, 0] > 4 * gram_matrix[1, 1]
            else min(depth + 1, ANDERSON_DEPTH)
        )
        weights = _anderson_weights(gram_matrix, depth)
        hour_log_factors = targets[0] + np.clip(weights @ targets, -1, 1)
        device_correction = _array_sum(
            zip_with("targets", lit(weights), lambda target, weight: target * weight)
        )
        clipped = greatest(least(device_correction, lit(1.0)), lit(-1.0))
        devices = state.withColumn("log_factor", col("targets")[0] + clipped)
    raise NotConvergedError(
        f"the click factors are not settled after {MAX_PASSES} passes"
    )


def _update_device_factors(counts: DataFrame, factors: _Factors) -> DataFrame:
    """Fit campaign then device factors, returning each device's updated history and expected clicks ``by_hour``."""
    campaign_window = Window.partitionBy("campaign_id")
    share = try_divide(
        col("exposure") * F.sum("clicks").over(campaign_window),
        F.sum("exposure").over(campaign_window),
    )
    by_hour = expr(
        f"array({', '.join(f'sum(IF(hour = {hour}, share, 0D))' for hour in range(HOURS_PER_DAY))})"
    )
    expected = (
        factors.exposures(counts)
        .withColumn("share", zeroifnull(share))
        .groupBy("device")
    )
    expected = expected.agg(by_hour.alias("unscaled"), F.sum("share").alias("expected"))
    return factors.devices.join(expected, "device").selectExpr(
        "device",
        "clicks",
        "transform(unscaled, share -> share * clicks / expected) AS by_hour",
        f"slice(array_prepend(steps, ln(clicks / expected)), 1, {ANDERSON_DEPTH}) AS steps",
        f"slice(array_prepend(targets, log_factor + ln(clicks / expected)), 1, {ANDERSON_DEPTH}) AS targets",
    )


def _summarise_iteration(devices: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the largest absolute device step, the expected clicks per hour, and the Gram matrix of recent steps."""
    values = "concat(array(abs(steps[0])), by_hour, flatten(transform(steps, a -> transform(steps, b -> a * b))))"
    aggregated = (
        devices.selectExpr(f"posexplode({values})")
        .groupBy("pos")
        .agg(expr("IF(pos = 0, max(col), sum(col))"))
    )
    stats = np.array(
        [value for _, value in sorted(aggregated.collect())]
        or np.zeros(1 + HOURS_PER_DAY + ANDERSON_DEPTH**2)
    )
    return (
        stats[0],
        stats[1 : 1 + HOURS_PER_DAY],
        stats[1 + HOURS_PER_DAY :].reshape(ANDERSON_DEPTH, -1),
    )


def _anderson_weights(gram_matrix: np.ndarray, depth: int) -> np.ndarray:
    """Return weights that correct the newest target to the mix of the last ``depth`` with the smallest step norm."""
    directions = np.eye(ANDERSON_DEPTH)[1:depth] - np.eye(ANDERSON_DEPTH)[0]
    norms = np.sqrt(np.abs(np.diag(directions @ gram_matrix @ directions.T)))
    directions /= np.where(norms > 0, norms, 1)[:, None]
    return (
        np.linalg.lstsq(
            directions @ gram_matrix @ directions.T,
            -directions @ gram_matrix[0],
            rcond=1e-12,
        )[0]
        @ directions
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
