"""Jobs that split an export into valid and invalid rows for inspection before loading.

Each job writes its output once, partitioned by ``outcome``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from adtally.operators import normalize, validation
from adtally.plans.warehouse import EventCounts
from adtally.sources.csv_exports import Exports, read_events_csv
from adtally.sources.folder import TableSource
from adtally.sources.store import Store
from adtally.tables import (
    AD_USERS,
    CAMPAIGNS,
    MALFORMED_LINES,
    RAW_CAMPAIGNS,
    RAW_EVENTS,
    RAW_USERS,
    Table,
)

log = logging.getLogger(__name__)

ACCEPTED, REJECTED = "accepted", "rejected"
RESOLVED, SKIPPED = "resolved", "skipped"

_VALIDATION_COLUMNS = {"reasons": "string", "outcome": "string"}
SCREENED_EVENTS = Table(
    "screened_events", {**RAW_EVENTS.columns, **_VALIDATION_COLUMNS}, part_of="outcome"
)
SCREENED_USERS = Table(
    "screened_users", {**RAW_USERS.columns, **_VALIDATION_COLUMNS}, part_of="outcome"
)
SCREENED_CAMPAIGNS = Table(
    "screened_campaigns",
    {**RAW_CAMPAIGNS.columns, **_VALIDATION_COLUMNS},
    part_of="outcome",
)
EVENT_CAMPAIGNS = Table(
    "event_campaigns",
    {
        **RAW_EVENTS.columns,
        "campaign_src_order": "bigint",
        "skipped": "boolean",
        "outcome": "string",
    },
    part_of="outcome",
)


def screen_event_files(store: Store, path: str) -> DataFrame:
    """Read event CSV files, quarantine their malformed lines in ``store`` and return the parsed records."""
    parsed = read_events_csv(store.spark, path)
    store.replace(MALFORMED_LINES, parsed.malformed)
    return parsed.records


def screen_events(
    store: Store, exports: Exports, warehouse: TableSource, strict: bool = False
) -> None:
    """Write accepted and rejected events. Referenced users and campaigns may be in the warehouse or the batch.

    With ``strict``, any rejected row raises ``RejectedRowsError`` before anything is written.
    """

    def get_reference_keys(
        column: str, table: Table, incoming_df: DataFrame
    ) -> DataFrame:
        return (
            warehouse.read(table)
            .select(column)
            .union(incoming_df.select(column))
            .distinct()
        )

    campaigns = get_reference_keys("campaign_name", CAMPAIGNS, exports.campaigns)
    users = get_reference_keys("user_id", AD_USERS, exports.users)
    _write_by_outcome(
        store,
        {SCREENED_EVENTS: validation.check_events(exports.events, campaigns, users)},
        strict,
    )


def screen_users_and_campaigns(
    store: Store, raw_users: DataFrame, raw_campaigns: DataFrame, strict: bool = False
) -> None:
    """Write accepted and rejected users and campaigns. See ``screen_events`` for ``strict``."""
    validated_dfs = {
        SCREENED_USERS: validation.check_users(raw_users),
        SCREENED_CAMPAIGNS: validation.check_campaigns(raw_campaigns),
    }
    _write_by_outcome(store, validated_dfs, strict)


def resolve_event_campaigns(
    store: Store, raw_events: DataFrame, raw_campaigns: DataFrame
) -> EventCounts:
    """Write events partitioned by whether they match an exported campaign, and return both counts."""
    events = normalize.resolve_campaigns(raw_events, raw_campaigns)
    store.replace(
        EVENT_CAMPAIGNS,
        events.selectExpr("*", f"IF(skipped, '{SKIPPED}', '{RESOLVED}') AS outcome"),
    )
    counts = (
        store.read(EVENT_CAMPAIGNS)
        .selectExpr("count_if(NOT skipped)", "count_if(skipped)")
        .first()
    )
    log.info("%d events resolved, %d skipped for an unknown campaign", *counts)
    return EventCounts(*counts)


def read_by_outcome(store: Store, table: Table, outcome: str) -> DataFrame:
    """Return the rows with the given outcome, reading only that partition."""
    return store.snapshot().read_partitions(table, [outcome])


def _write_by_outcome(
    store: Store, validated_dfs: Mapping[Table, DataFrame], strict: bool
) -> None:
    if strict:
        for table, df in validated_dfs.items():
            validation.raise_on_rejected_rows(df, table.name)
    outcome_expr = f"IF(reasons = '', '{ACCEPTED}', '{REJECTED}') AS outcome"
    store.replace_all(
        {table: df.selectExpr("*", outcome_expr) for table, df in validated_dfs.items()}
    )
