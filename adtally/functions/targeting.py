"""Parsers for free-text campaign targeting criteria, such as ``Age 21-45, Cycling, Tennis, UK``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_extract, when

from adtally.functions.text import split_comma_separated

# The age range format and supported target countries. Countries are listed in order of precedence.
AGE_RANGE_PATTERN = "Age ([0-9]+)-([0-9]+)"
COUNTRIES = ("USA", "UK", "Germany", "India", "Australia")


def has_age_range(column: str) -> Column:
    """Check whether the text contains an age range."""
    return col(column).rlike(AGE_RANGE_PATTERN)


def age_min(column: str) -> Column:
    """Extract the lower bound of the first age range, or null if it is missing or overflows an int."""
    return regexp_extract(column, AGE_RANGE_PATTERN, 1).try_cast("int")


def age_max(column: str) -> Column:
    """Extract the upper bound of the first age range, or null if it is missing or overflows an int."""
    return regexp_extract(column, AGE_RANGE_PATTERN, 2).try_cast("int")


def country(column: str, countries: Sequence[str] = COUNTRIES) -> Column:
    """Return the first entry of ``countries`` found anywhere in the text, so ``India, UK`` yields UK."""
    text = col(column)
    return coalesce(*[when(text.contains(name), name) for name in countries])


def interests(column: str, countries: Sequence[str] = COUNTRIES) -> Column:
    """Extract the list entries that are neither an age nor in ``countries``, preserving duplicates."""
    return F.filter(
        split_comma_separated(column),
        lambda entry: ~(entry.startswith("Age") | entry.isin(*countries)),
    )
