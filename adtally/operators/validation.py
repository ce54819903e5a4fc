"""Validate exported rows against the warehouse table constraints.

Each check keeps every row and adds ``reasons``: a comma-separated list of violated rules, or an empty
string if there are none. As in SQL, null passes every rule that does not require a value. A valid row
passes all row-level rules, but may still be rejected as a duplicate of a stored or earlier row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    split,
    when,
    xxhash64,
)

from adtally.functions import targeting
from adtally.functions.text import empty_strings_to_null
from adtally.functions.times import parse_date, parse_time
from adtally.operators.skew import (
    skew_aware_join,
    salted_lookup,
    build_bitmap_filter,
    split_by_bitmap_filters,
)
from adtally.session import run_concurrently
from adtally.sources.scratch import stash

# Column constraints: string lengths in characters, age ranges in years, and allowed genders.
MAX_LENGTH = {
    "advertiser_name": 100,
    "location_name": 100,
    "campaign_name": 100,
    "interest_name": 50,
    "ad_slot_size": 50,
    "device": 50,
    "event_id": 36,
}
USER_AGES = (1, 119)
TARGETED_AGES = (0, 120)
GENDERS = ("Male", "Female", "Non-Binary")

DUPLICATE = "duplicate_id"
ALREADY_STORED = "already_stored"


class RejectedRowsError(ValueError):
    """Raised when a strict job finds invalid rows. No output is written."""


def exceeds_max_length(column: str) -> Column:
    """Return whether a string column exceeds its maximum length."""
    return length(column) > MAX_LENGTH[column]


def negative_amount() -> Column:
    """Return whether an event's bid, cost or revenue is negative."""
    return least("bid_amount", "ad_cost", "ad_revenue") < 0


def user_rules() -> dict[str, Column]:
    """Return the validation rules shared by exported and stored users."""
    return {
        "missing_id": isnull("user_id"),
        "bad_age": ~col("age").between(*USER_AGES),
        "bad_gender": isnull("gender") | ~col("gender").isin(*GENDERS),
    }


def campaign_rules() -> dict[str, Column]:
    """Return the validation rules shared by exported and stored campaigns."""
    return {
        "missing_name": isnull("campaign_name"),
        "long_name": exceeds_max_length("campaign_name"),
        "long_slot": exceeds_max_length("ad_slot_size"),
        "negative_budget": least("budget", "remaining_budget") < 0,
    }


def with_rejection_reasons(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add the ``reasons`` column. ``rules`` maps each rejection reason to its failure condition."""
    violations = [when(condition, reason) for reason, condition in rules.items()]
    return rows.withColumn("reasons", concat_ws(",", *violations))


def accepted(checked: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return checked.filter("reasons = ''").drop("reasons")


def rejected(checked: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reasons."""
    return checked.filter("reasons <> ''")


def check_users(raw_users: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Validate exported users, accepting only the first valid row for each id not already in ``stored``."""
    checked = check_user_values(raw_users)
    return _flag_duplicates(
        checked,
        _find_conflicting_keys(checked, "user_id", stored),
        "user_id",
        raw_users,
    )


def check_user_values(raw_users: DataFrame) -> DataFrame:
    """Apply row-level rules to exported users, without checking for duplicate ids."""
    rules = {**user_rules(), "bad_date": _is_unparseable("signup_date", parse_date)}
    return with_rejection_reasons(empty_strings_to_null(raw_users), rules)


def check_campaigns(
    raw_campaigns: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Validate exported campaigns. Names may repeat within the export, but names in ``stored`` are rejected."""
    is_valid_age = coalesce(
        targeting.age_max("targeting_criteria") <= TARGETED_AGES[1], lit(False)
    )
    rules = {
        **campaign_rules(),
        "bad_age": targeting.has_age_range("targeting_criteria") & ~is_valid_age,
        "bad_date": _is_unparseable("campaign_start_date", parse_date)
        | _is_unparseable("campaign_end_date", parse_date),
    }
    checked = with_rejection_reasons(empty_strings_to_null(raw_campaigns), rules)
    if stored is None:
        return checked
    names = stored.select("campaign_name", lit(True).alias("_stored")).distinct()
    reasons = when((col("reasons") == "") & col("_stored"), ALREADY_STORED).otherwise(
        col("reasons")
    )
    return (
        skew_aware_join(checked, names, "campaign_name", "left")
        .withColumn("reasons", reasons)
        .drop("_stored")
    )


def check_events(
    raw_events: DataFrame,
    campaigns: DataFrame,
    users: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Validate exported events, accepting only the first valid row for each id not already in ``stored``.

    ``campaigns`` has one row per known ``campaign_name``; its other columns, such as an id, are
    added to the events. ``users`` has one row per known ``user_id``.

    Unmatched and duplicate keys are detected from the key columns alone. Only events that may have such
    a key go through the exact joins, so most of a clean export is validated without a shuffle.
    """
    exported = empty_strings_to_null(raw_events)
    ids = exported.select("event_id")
    ids = ids if stored is None else ids.union(stored.select("event_id"))
    key_checks = [
        _find_unmatched_keys(exported, campaigns, "campaign_name").withColumn(
            "_no_campaign", lit(True)
        ),
        _find_unmatched_keys(exported, users, "user_id").withColumn(
            "_no_user", lit(True)
        ),
        build_bitmap_filter(
            ids.groupBy(xxhash64("event_id")).count().filter("count > 1").drop("count")
        ),
    ]
    unmatched_campaigns, unmatched_users, duplicate_filter = run_concurrently(
        exported.sparkSession, [partial(stash, df) for df in key_checks]
    )
    unmatched_keys = {"campaign_name": unmatched_campaigns, "user_id": unmatched_users}
    filters = {
        key: build_bitmap_filter(lookup.select(xxhash64(key)))
        for key, lookup in unmatched_keys.items()
    }
    candidates, remaining = split_by_bitmap_filters(
        exported, {**filters, "event_id": duplicate_filter}
    )
    for key, lookup in unmatched_keys.items():
        candidates = salted_lookup(
            candidates, lookup, key, "left", unique="src_order", measure=exported
        )
    rules = {
        "missing_id": isnull("event_id"),
        "long_id": exceeds_max_length("event_id"),
        "unknown_campaign": isnull("campaign_name") | col("_no_campaign"),
        "unknown_user": isnull("user_id") | col("_no_user"),
        "long_device": exceeds_max_length("device"),
        "bad_time": _is_unparseable("event_time", parse_time),
        "negative_amount": negative_amount(),
    }
    flags = dict.fromkeys(["_no_campaign", "_no_user"], lit(False))
    candidates, remaining = (
        with_rejection_reasons(df, rules).drop(*flags)
        for df in (candidates, remaining.withColumns(flags))
    )
    stored_candidates = (
        None
        if stored is None
        else split_by_bitmap_filters(
            stored.select("event_id"), {"event_id": duplicate_filter}
        )[0]
    )
    # Once materialized, these keys have a known size, often small enough to broadcast and avoid shuffling candidates.
    conflicting_keys = stash(
        _find_conflicting_keys(candidates, "event_id", stored_candidates)
    )
    checked = remaining.unionByName(
        _flag_duplicates(candidates, conflicting_keys, "event_id", exported)
    )
    if campaigns.columns == ["campaign_name"]:
        return checked
    return salted_lookup(
        checked,
        campaigns,
        "campaign_name",
        "left",
        unique="src_order",
        measure=exported,
    )


def raise_on_rejected_rows(checked: DataFrame, source: str) -> None:
    """Raise ``RejectedRowsError`` if any row was rejected for a reason other than ``ALREADY_STORED``."""
    invalid_rows = rejected(checked).filter(col("reasons") != ALREADY_STORED)
    counts = (
        invalid_rows.select(explode(split("reasons", ",")).alias("reason"))
        .groupBy("reason")
        .count()
    )
    summary = ", ".join(
        f"{reason} ({count})" for reason, count in sorted(counts.collect())
    )
    if summary:
        raise RejectedRowsError(f"{source} break rules: {summary}")


def _find_unmatched_keys(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys of ``rows`` missing from ``lookup``. An anti join would process every duplicate."""
    joined = (
        rows.select(key)
        .distinct()
        .join(lookup.select(key, lit(True).alias("_known")), key, "left")
    )
    return joined.filter("_known IS NULL").drop("_known")


def _find_conflicting_keys(
    checked: DataFrame, key: str, stored: DataFrame | None
) -> DataFrame:
    """Return the keys of valid rows that are duplicated or already in ``stored``, with their first ``src_order``.

    Conflicts are found by aggregation, so heavily duplicated keys do not cause skew.
    """
    keys = (
        accepted(checked)
        .groupBy(key)
        .agg(F.min("src_order").alias("_first"), F.count("*").alias("_rows"))
    )
    if stored is None:
        keys = keys.withColumn("_stored", lit(False))
    else:
        keys = keys.join(stored.select(key, lit(True).alias("_stored")), key, "left")
    return keys.filter("_rows > 1 OR _stored").drop("_rows")


def _flag_duplicates(
    checked: DataFrame, conflicting_keys: DataFrame, key: str, exported: DataFrame
) -> DataFrame:
    """Flag valid rows with a duplicate ``key``. Stored rows take precedence, then the first by ``src_order``."""
    is_valid = col("reasons") == ""
    reasons = (
        when(is_valid & col("_stored"), ALREADY_STORED)
        .when(is_valid & (col("src_order") > col("_first")), DUPLICATE)
        .otherwise(col("reasons"))
    )
    flagged = salted_lookup(
        checked, conflicting_keys, key, "left", unique="src_order", measure=exported
    )
    return flagged.withColumn("reasons", reasons).drop("_first", "_stored")


def _is_unparseable(column: str, parse: Callable[[str], Column]) -> Column:
    return isnotnull(column) & parse(column).isNull()
