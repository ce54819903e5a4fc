"""Advertising metrics: impressions, clicks, spend and ratios with exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from adtally.tables import TOTAL_TYPE


def impressions() -> Column:
    """Count the events in each group."""
    return expr("count(1) AS impressions")


def clicks() -> Column:
    """Count the clicked events in each group."""
    return expr("count_if(was_clicked) AS clicks")


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column name."""
    return [F.sum(column).alias(column) for column in columns]


def total(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, or null if all values are null."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, or 0 if all values are null."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def ctr_percent() -> Column:
    """Compute the click-through rate from ``clicks`` and ``impressions`` as an unrounded percentage."""
    return expr("try_divide(100 * clicks, impressions)")


def rounded_ratio(
    numerator: str,
    denominator: str,
    scale: int,
    *,
    times: int = 1,
    half_even: bool = False,
) -> Column:
    """Compute ``times * numerator / denominator`` for counts or amounts, rounded to ``scale`` decimal places.

    Returns null if the denominator is 0. Ties round away from zero, or to even with ``half_even``.
    Rounding uses the exact remainder to avoid double-rounding errors from an already rounded quotient.
    """
    # Round half up by adding half a unit in the last place and truncating.
    divisor = f"CAST(abs(nullif(`{denominator}`, 0)) AS decimal(22,2))"
    dividend = f"(CAST(abs(`{numerator}`) AS decimal(22,2)) * {times * 10**scale} + 0.5 * {divisor})"
    quotient = (
        f"CAST(({dividend} - {dividend} % {divisor}) / {divisor} AS decimal(28,0))"
    )
    if half_even:
        quotient += f" - CAST({dividend} % (2 * {divisor}) = {divisor} AS int)"
    sign = f"IF((`{numerator}` < 0) = (`{denominator}` < 0), 1Y, -1Y)"
    return expr(f"CAST({sign} * ({quotient}) * 1E-{scale}BD AS decimal(20,{scale}))")
