"""Cross-table audits: consistency checks, constraint validation and upsert change tracking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from adtally.functions.text import empty_strings_to_null
from adtally.operators import validation
from adtally.operators.normalize import get_latest_campaign_rows
from adtally.operators.skew import skew_aware_join
from adtally.tables import (
    AD_EVENTS,
    AD_USERS,
    ADVERTISERS,
    CAMPAIGN_INTERESTS,
    CAMPAIGNS,
    INTERESTS,
    LOCATIONS,
    USER_INTERESTS,
    Table,
)

# Campaign attributes that are denormalized onto every row of an event export.
DENORMALIZED_FIELDS = (
    "advertiser_name",
    "campaign_start_date",
    "campaign_end_date",
    "ad_slot_size",
    "budget",
)

FOREIGN_KEYS = (
    (CAMPAIGNS, "advertiser_id", ADVERTISERS),
    (CAMPAIGNS, "targeting_location_id", LOCATIONS),
    (AD_USERS, "location_id", LOCATIONS),
    (USER_INTERESTS, "user_id", AD_USERS),
    (USER_INTERESTS, "interest_id", INTERESTS),
    (CAMPAIGN_INTERESTS, "campaign_id", CAMPAIGNS),
    (CAMPAIGN_INTERESTS, "interest_id", INTERESTS),
    (AD_EVENTS, "campaign_id", CAMPAIGNS),
    (AD_EVENTS, "user_id", AD_USERS),
)


def event_campaign_mismatches(
    raw_events: DataFrame, raw_campaigns: DataFrame
) -> DataFrame:
    """Count, per campaign and field, events whose denormalized value differs from the latest exported campaign row."""
    campaigns = get_latest_campaign_rows(raw_campaigns).select(
        "campaign_name", struct(*DENORMALIZED_FIELDS).alias("exported")
    )
    event_counts = (
        empty_strings_to_null(raw_events)
        .groupBy("campaign_name", *DENORMALIZED_FIELDS)
        .agg(count("*").alias("events"), F.min("src_order").alias("src_order"))
    )
    comparisons = ", ".join(
        f"'{field}', NOT ({field} <=> exported.{field})"
        for field in DENORMALIZED_FIELDS
    )
    return (
        skew_aware_join(event_counts, campaigns, "campaign_name")
        .selectExpr(
            "*", f"stack({len(DENORMALIZED_FIELDS)}, {comparisons}) AS (field, differs)"
        )
        .groupBy("campaign_name", "field")
        .agg(
            F.sum("events").alias("events"),
            expr("sum(events) FILTER (WHERE differs) AS mismatches"),
            expr("min(src_order) FILTER (WHERE differs) AS first_src_order"),
        )
        .filter("mismatches > 0")
    )


def count_constraint_violations(warehouse: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the stored rows that violate each check, uniqueness and foreign key constraint, including zero counts.

    Parquet does not enforce constraints, so use this to validate tables written outside the normal load path.
    """
    counts = []
    for table, rules in _row_rules().items():
        violations = warehouse[table].agg(
            *[count_if(condition).alias(rule) for rule, condition in rules.items()]
        )
        counts.append(
            violations.unpivot([], None, "rule", "violations").select(
                lit(table.name).alias("table_name"), "*"
            )
        )
    for table, df in warehouse.items():
        counts.append(
            _sum_violations(
                table, "repeated_key", df.groupBy(*table.key).count(), col("count") - 1
            )
        )
    for table in (ADVERTISERS, LOCATIONS, INTERESTS):
        _, name_column = table.columns
        counts.append(
            _sum_violations(
                table,
                "repeated_name",
                warehouse[table].groupBy(name_column).count(),
                col("count") - 1,
            )
        )
    for table, column, parent in FOREIGN_KEYS:
        key_counts = warehouse[table].filter(isnotnull(column)).groupBy(column).count()
        orphans = key_counts.join(
            warehouse[parent].select(col(parent.key[0]).alias(column)),
            column,
            "left_anti",
        )
        counts.append(
            _sum_violations(table, f"unknown_{column}", orphans, col("count"))
        )
    return reduce(DataFrame.union, counts)


def label_changes(
    after: DataFrame, before: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add a ``change`` column that labels each row after an upsert as ``kept``, ``replaced`` or ``inserted``.

    ``before`` and ``incoming`` must each be unique on ``key``.
    """
    change = (
        when(isnull("_incoming"), "kept")
        .when(isnull("_before"), "inserted")
        .otherwise("replaced")
    )
    return (
        after.join(before.select(*key, lit(True).alias("_before")), list(key), "left")
        .join(incoming.select(*key, lit(True).alias("_incoming")), list(key), "left")
        .select(*after.columns, change.alias("change"))
    )


def _row_rules() -> dict[Table, dict[str, Column]]:
    def build_name_rules(name_column: str) -> dict[str, Column]:
        return {
            "missing_name": isnull(name_column),
            "long_name": validation.exceeds_max_length(name_column),
        }

    min_age, max_age = validation.TARGETED_AGES
    return {
        ADVERTISERS: build_name_rules("advertiser_name"),
        LOCATIONS: build_name_rules("location_name"),
        INTERESTS: build_name_rules("interest_name"),
        AD_USERS: validation.user_rules(),
        CAMPAIGNS: {
            **validation.campaign_rules(),
            "bad_age": (col("targeting_age_min") < min_age)
            | (col("targeting_age_max") > max_age),
        },
        AD_EVENTS: {
            "missing_value": reduce(
                or_, map(isnull, ("event_id", "campaign_id", "user_id", "was_clicked"))
            ),
            "long_id": validation.exceeds_max_length("event_id"),
            "long_device": validation.exceeds_max_length("device"),
            "negative_amount": validation.negative_amount(),
        },
    }


def _sum_violations(
    table: Table, rule: str, group_counts: DataFrame, violations: Column
) -> DataFrame:
    return group_counts.agg(lit(table.name), lit(rule), zeroifnull(F.sum(violations)))
