"""Empirical Bayes smoothing of campaign CTR, so that noisy low-volume campaigns do not dominate rankings."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from adtally.functions.metrics import clicks, impressions
from adtally.sources.scratch import stash

MEAN_BOUNDS = (0.000001, 0.999999)
WEIGHT_BOUNDS = (1.0, 10_000.0)
WEIGHT_GRID_POINTS = 25


@dataclass(frozen=True)
class _Histogram:
    """The number of campaigns for each distinct value of a count metric."""

    values: np.ndarray
    campaigns: np.ndarray

    def log_rising(self, shape: float) -> float:
        """Sum the log rising factorial, log(shape * (shape + 1) * ... * (shape + count - 1)), over campaigns."""
        return float(
            self.campaigns
            @ [math.lgamma(value + shape) - math.lgamma(shape) for value in self.values]
        )

    def slope(self, shape: float) -> float:
        """Return the derivative of ``log_rising`` with respect to ``shape``."""
        digammas = _digamma(np.append(self.values, 0) + shape)
        return float(self.campaigns @ (digammas[:-1] - digammas[-1]))


def smoothed_campaign_ctr(events: DataFrame) -> DataFrame:
    """Return each campaign's posterior mean CTR under a maximum-likelihood beta prior fitted to all campaigns.

    The beta-binomial likelihood depends only on the frequency of each click, non-click and impression
    count. N events produce fewer than 2 * sqrt(N) distinct values of each, so Spark aggregates any
    amount of data into three small histograms, and the optimization runs on those on the driver.
    """
    totals = stash(events.groupBy("campaign_id").agg(impressions(), clicks()))
    metrics = ["clicks", "misses", "impressions"]
    counts = totals.withColumn("misses", col("impressions") - col("clicks")).unpivot(
        [], metrics, "kind", "value"
    )
    counts = (
        counts.groupBy("kind", "value").count().toArrow().sort_by("value").to_pandas()
    )
    histograms = [
        counts.loc[counts["kind"] == metric, ["value", "count"]].to_numpy(float)
        for metric in metrics
    ]
    mean, weight = _fit_prior(*[_Histogram(*histogram.T) for histogram in histograms])
    return totals.withColumns(
        {
            "prior_mean": lit(mean),
            "prior_weight": lit(weight),
            "smoothed_ctr": (col("clicks") + mean * weight)
            / (col("impressions") + weight),
        }
    )


def _fit_prior(
    successes: _Histogram, failures: _Histogram, trials: _Histogram
) -> tuple[float, float]:
    """Return the maximum-likelihood mean and weight of the beta prior.

    The likelihood is unimodal in the mean but may have several local maxima in the weight, so all are compared.
    """

    def fit_mean(weight: float) -> float:
        return _find_peak(
            lambda mean: successes.slope(mean * weight)
            - failures.slope((1 - mean) * weight),
            *MEAN_BOUNDS,
        )

    def derivative(weight: float) -> float:
        mean = fit_mean(weight)
        return (
            mean * successes.slope(mean * weight)
            + (1 - mean) * failures.slope((1 - mean) * weight)
            - trials.slope(weight)
        )

    def log_likelihood(weight: float) -> float:
        mean = fit_mean(weight)
        return (
            successes.log_rising(mean * weight)
            + failures.log_rising((1 - mean) * weight)
            - trials.log_rising(weight)
        )

    grid = np.geomspace(*WEIGHT_BOUNDS, WEIGHT_GRID_POINTS).tolist()
    increasing = [derivative(weight) > 0 for weight in grid]
    maxima = [
        _find_peak(derivative, grid[i], grid[i + 1])
        for i in range(len(grid) - 1)
        if increasing[i] and not increasing[i + 1]
    ]
    weight = max([*maxima, *WEIGHT_BOUNDS], key=log_likelihood)
    return fit_mean(weight), weight


def _find_peak(derivative: Callable[[float], float], low: float, high: float) -> float:
    """Find the root of a decreasing derivative between two positive bounds, using bisection on a log scale."""
    while high / low > 1 + 1e-11:
        mid = math.sqrt(low * high)
        low, high = (mid, high) if derivative(mid) > 0 else (low, mid)
    return math.sqrt(low * high)


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of log-gamma from its asymptotic series at x + 16 and the recurrence relation."""
    shifted = x + 16
    inv_square = shifted**-2
    series = inv_square * (
        1 / 12 - inv_square * (1 / 120 - inv_square * (1 / 252 - inv_square / 240))
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - (1 / np.add.outer(x, np.arange(16))).sum(axis=1)
    )
