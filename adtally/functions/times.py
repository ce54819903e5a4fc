"""Date and timestamp helpers. Timestamps are timezone-naive, and nothing depends on the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, lit, minute, to_date, unix_date, when

# Accepted formats: yyyy-MM-dd for dates, followed by a space or T and HH:mm:ss for timestamps.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + "[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"

MINUTES_PER_DAY = 24 * 60


def parse_date(column: str) -> Column:
    """Parse a ``yyyy-MM-dd`` string column as a date, returning null for invalid values."""
    text = col(column)
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(column: str) -> Column:
    """Parse a date followed by ``HH:mm:ss`` as a timestamp, returning null for invalid values."""
    text = col(column)
    return when(text.rlike(rf"\A{TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz"))


def timestamp_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def start_of_hour(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"CAST(to_date(`{column}`) AS timestamp_ntz) + make_dt_interval(0, hour(`{column}`))"
    )


def epoch_minute(column: str) -> Column:
    """Convert a timestamp to whole minutes since 1970-01-01."""
    return (
        unix_date(to_date(column)).cast("long") * MINUTES_PER_DAY
        + hour(column) * 60
        + minute(column)
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed seconds between two timestamp columns."""
    return (col(end) - col(start)).cast("decimal(20,6)").cast("double")


def as_day(value: date | str) -> date:
    """Return a date unchanged, or parse a string strictly as ``yyyy-MM-dd``."""
    if type(value) is date:
        return value
    if not isinstance(value, str) or not re.fullmatch(DATE_PATTERN, value):
        raise ValueError(f"expected a date as yyyy-MM-dd, got {value!r}")
    return date.fromisoformat(value)


@dataclass(frozen=True)
class Period:
    """A reporting period.

    Like SQL's ``BETWEEN`` with two dates, it ends at 00:00:00 on ``last_day``, inclusive. Set
    ``whole_last_day`` to include the rest of that day.
    """

    first_day: date
    last_day: date
    whole_last_day: bool = False

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the period ends on {self.last_day}, before it starts on {self.first_day}"
            )

    def holds(self, column: str) -> Column:
        """Check whether a timestamp column falls within the period."""
        timestamp = col(column)
        if self.whole_last_day:
            end = timestamp_literal(self.last_day + timedelta(days=1))
            return (timestamp >= timestamp_literal(self.first_day)) & (timestamp < end)
        return timestamp.between(
            timestamp_literal(self.first_day), timestamp_literal(self.last_day)
        )
