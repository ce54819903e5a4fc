"""Sessionization expressions. A session groups impressions by user, device and calendar day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, to_date


def session_id(timestamp_column: str) -> Column:
    """Build a ``<device>_<yyyy-MM-dd>`` session ID, unique within each user."""
    return concat("device", lit("_"), to_date(timestamp_column).cast("string"))


def has_session_fields() -> Column:
    """Check whether an event has the user, device and timestamp required for sessionization."""
    return expr("user_id IS NOT NULL AND device IS NOT NULL AND ts IS NOT NULL")
