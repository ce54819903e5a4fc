"""Detect changes between exported and stored rows. Loads are insert-only, so they do not apply these changes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from adtally.functions.text import empty_strings_to_null
from adtally.functions.times import parse_date
from adtally.operators.normalize import clean_events
from adtally.operators.skew import first_per_key, salted_lookup
from adtally.tables import (
    AD_EVENTS,
    AD_USERS,
    ADVERTISERS,
    CAMPAIGNS,
    LOCATIONS,
    RAW_CAMPAIGNS,
    RAW_EVENTS,
    RAW_USERS,
    TIMESTAMP_TYPE,
    Table,
)

# The join key and the fields to compare for each export.
COMPARISON_SPECS = {
    "users": ("user_id", ["age", "gender", "location_name", "signup_date"]),
    "campaigns": (
        "campaign_name",
        [
            "advertiser_name",
            "start_date",
            "end_date",
            "ad_slot_size",
            "budget",
            "remaining_budget",
        ],
    ),
    "events": ("event_id", ["campaign_name", *list(AD_EVENTS.columns)[2:]]),
}


def export_changes(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per field that differs between a key's latest exported row, valid or not, and its stored row.

    Stored ids are resolved to names, and a campaign name matches its highest id. Comparisons are null-safe.
    """
    users = tables[AD_USERS].join(tables[LOCATIONS], "location_id", "left")
    campaigns = first_per_key(
        tables[CAMPAIGNS], ["campaign_name"], [desc("campaign_id")]
    )
    campaign_names = tables[CAMPAIGNS].select("campaign_id", "campaign_name")
    events = salted_lookup(
        tables[AD_EVENTS], campaign_names, "campaign_id", "left", unique="event_id"
    )
    parsed_dates = {
        name: parse_date(f"campaign_{name}") for name in ("start_date", "end_date")
    }
    diffs = [
        _diff_fields(
            "users",
            tables[RAW_USERS].withColumn("signup_date", parse_date("signup_date")),
            users,
        ),
        _diff_fields(
            "campaigns",
            tables[RAW_CAMPAIGNS].withColumns(parsed_dates),
            campaigns.join(tables[ADVERTISERS], "advertiser_id", "left"),
        ),
        _diff_fields("events", clean_events(tables[RAW_EVENTS]), events),
    ]
    return reduce(DataFrame.union, diffs)


def _diff_fields(source: str, exported: DataFrame, stored: DataFrame) -> DataFrame:
    key, fields = COMPARISON_SPECS[source]
    dtypes = dict(stored.dtypes)

    def diff_field(field: str) -> Column:
        old = col(f"stored.{field}")
        new = col(f"exported.{field}")
        formatted_values = _format_value(old, dtypes[field]).alias(
            "stored_value"
        ), _format_value(new, dtypes[field]).alias("exported_value")
        return when(
            ~old.eqNullSafe(new), struct(lit(field).alias("field"), *formatted_values)
        )

    exported = empty_strings_to_null(exported).select(
        key, "src_order", struct(*fields).alias("exported")
    )
    return (
        first_per_key(exported, [key], [desc("src_order")])
        .join(
            empty_strings_to_null(stored).select(key, struct(*fields).alias("stored")),
            key,
        )
        .select(
            key, "src_order", inline(array_compact(array(*map(diff_field, fields))))
        )
        .withColumns({"source": lit(source), "entity_key": col(key).cast("string")})
        .select(
            "source",
            "src_order",
            "field",
            "entity_key",
            "stored_value",
            "exported_value",
        )
    )


def _format_value(value: Column, dtype: str) -> Column:
    """Cast a value to a string, truncating timestamps to whole seconds."""
    return (
        substring_index(value.cast("string"), ".", 1)
        if dtype == TIMESTAMP_TYPE
        else value.cast("string")
    )
