"""Load exports into the eight warehouse tables.

Each step inserts only missing rows, so loading an export is idempotent. A load runs all steps
in a single transaction, so a failure at any point leaves the warehouse unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from adtally.operators import normalize, validation
from adtally.operators.denormalize import wide_events
from adtally.operators.skew import salted_lookup
from adtally.operators.validation import accepted, rejected
from adtally.plans.deliveries import register_batch, compute_content_fingerprint
from adtally.session import run_concurrently
from adtally.sources.csv_exports import ExportFiles, Exports
from adtally.sources.folder import TableSource
from adtally.sources.jdbc import Database
from adtally.sources.scratch import scratch_scope, stash
from adtally.sources.store import Store, Transaction
from adtally.tables import (
    AD_EVENTS,
    AD_USERS,
    ADVERTISERS,
    CAMPAIGN_INTERESTS,
    CAMPAIGNS,
    INTERESTS,
    LOCATIONS,
    MALFORMED_LINES,
    REJECTED_CAMPAIGNS,
    REJECTED_EVENTS,
    REJECTED_USERS,
    QUARANTINE_TABLES,
    USER_INTERESTS,
    WAREHOUSE_TABLES,
    WIDE_EVENTS,
    Table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EventCounts:
    """Counts of exported events that were inserted into the fact table or skipped."""

    inserted: int
    skipped: int


def load_warehouse(
    store: Store, batch: ExportFiles | Exports, strict: bool = False
) -> EventCounts:
    """Run a full load, overwriting the warehouse with the contents of a batch.

    Rows that fail validation go to the ``rejected_`` tables with their reasons, and unparseable lines
    go to ``malformed_lines``. With ``strict``, either one fails the load and nothing is committed.
    """
    with scratch_scope(store.spark), store.transaction() as warehouse:
        for table in (*WAREHOUSE_TABLES, *QUARANTINE_TABLES):
            warehouse.clear(table)
        return _load_exports(warehouse, _parse_exports(warehouse, batch), strict)


def extend_warehouse(
    store: Store,
    batch: ExportFiles | Exports,
    name: str | None = None,
    strict: bool = False,
) -> EventCounts:
    """Incrementally load the new rows from a batch. Existing rows and ids never change.

    Rejected rows are appended to the quarantine tables once per batch. A batch whose ``name`` was already
    applied is skipped. An unnamed batch is identified by its content fingerprint. It is reprocessed on replay,
    since its missing users and campaigns may have arrived, but its rejected rows are not written again.
    """
    with scratch_scope(store.spark), store.transaction() as warehouse:
        if name is not None and not register_batch(warehouse, AD_EVENTS, name):
            return EventCounts(inserted=0, skipped=0)
        for table in WAREHOUSE_TABLES:
            warehouse.create(table)
        exports = _parse_exports(warehouse, batch)
        counts = _load_exports(warehouse, exports, strict)
        if name is None and not register_batch(
            warehouse, AD_EVENTS, compute_content_fingerprint(exports)
        ):
            warehouse.revert(*QUARANTINE_TABLES)
        return counts


def copy_tables(source: TableSource, store: Store, *tables: Table) -> None:
    """Overwrite tables in ``store`` with their contents from ``source``, such as a folder or a database."""
    store.replace_all({table: source.read(table) for table in tables})


def populate_database(store: Store, database: Database) -> None:
    """Insert a warehouse snapshot into an empty database in foreign key dependency order."""
    snapshot = store.snapshot()
    for table in WAREHOUSE_TABLES:
        database.append(table, snapshot.read(table))


def publish_denormalized_events(store: Store, warehouse: TableSource) -> None:
    """Overwrite the wide table with all warehouse events joined to their campaign and user attributes."""
    store.replace(
        WIDE_EVENTS,
        wide_events({table: warehouse.read(table) for table in WAREHOUSE_TABLES}),
    )


def row_counts(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    counts = [
        df.agg(lit(table.name).alias("table_name"), count("*").alias("row_count"))
        for table, df in table_dfs.items()
    ]
    return reduce(DataFrame.union, counts)


def add_names(warehouse: Transaction, table: Table, mentions: DataFrame) -> None:
    """Assign surrogate keys to new advertisers, locations or interests and append them to the dimension table."""
    warehouse.append(
        table, normalize.build_new_dimension_rows(mentions, warehouse.read(table))
    )


def add_users(warehouse: Transaction, raw_users: DataFrame) -> None:
    """Insert the first valid row for each new user."""
    validated_df = stash(
        validation.check_users(raw_users, stored=warehouse.read(AD_USERS))
    )
    users = normalize.build_user_rows(accepted(validated_df), warehouse.read(LOCATIONS))
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.append, AD_USERS, users),
            partial(warehouse.append, REJECTED_USERS, rejected(validated_df)),
        ],
    )


def add_user_interests(warehouse: Transaction, raw_users: DataFrame) -> None:
    """Insert the export's new user-interest pairs for users that exist in the warehouse."""
    users, interests, existing_pairs = map(
        warehouse.read, (AD_USERS, INTERESTS, USER_INTERESTS)
    )
    warehouse.append(
        USER_INTERESTS,
        normalize.find_new_user_interests(raw_users, users, interests, existing_pairs),
    )


def add_campaigns(warehouse: Transaction, raw_campaigns: DataFrame) -> DataFrame:
    """Insert valid campaigns with new names, and return their source rows with the assigned ids."""
    existing_campaigns = warehouse.read(CAMPAIGNS)
    validated_df = validation.check_campaigns(raw_campaigns, existing_campaigns)
    new_campaigns = normalize.with_campaign_ids(
        accepted(validated_df), existing_campaigns
    )
    campaigns = normalize.build_campaign_rows(
        new_campaigns, warehouse.read(ADVERTISERS), warehouse.read(LOCATIONS)
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.append, CAMPAIGNS, campaigns),
            partial(warehouse.append, REJECTED_CAMPAIGNS, rejected(validated_df)),
        ],
    )
    return new_campaigns


def add_campaign_interests(warehouse: Transaction, new_campaigns: DataFrame) -> None:
    """Insert the targeted interests of the campaigns returned by ``add_campaigns``."""
    pairs = normalize.campaign_interests(
        new_campaigns, warehouse.read(INTERESTS), "campaign_id"
    )
    warehouse.append(CAMPAIGN_INTERESTS, pairs)


def add_events(warehouse: Transaction, raw_events: DataFrame) -> EventCounts:
    """Insert the first valid row for each new event whose user and campaign exist in the warehouse."""
    campaign_ids = normalize.campaign_ids_by_name(warehouse.read(CAMPAIGNS))
    users = warehouse.read(AD_USERS)
    existing_events = warehouse.read(AD_EVENTS)
    validated_df = stash(
        validation.check_events(
            raw_events, campaign_ids.select("campaign_name"), users, existing_events
        )
    )
    # Join the campaign ids last so that any shuffle carries only the fact table columns.
    events = normalize.clean_events(accepted(validated_df))
    events = salted_lookup(
        events,
        campaign_ids,
        "campaign_name",
        "inner",
        unique="event_id",
        measure=validated_df,
    )
    counts, *_ = run_concurrently(
        warehouse.spark,
        [
            validated_df.agg(
                expr("count_if(reasons = '')"), expr("count_if(reasons <> '')")
            ).first,
            partial(warehouse.append, AD_EVENTS, events),
            partial(warehouse.append, REJECTED_EVENTS, rejected(validated_df)),
        ],
    )
    log.info("%d events inserted, %d skipped", *counts)
    return EventCounts(*counts)


def _parse_exports(warehouse: Transaction, batch: ExportFiles | Exports) -> Exports:
    if isinstance(batch, Exports):
        return batch
    if not batch.campaigns:
        raise ValueError("a warehouse load needs the campaign export")
    return Exports.from_csv(warehouse.spark, batch)


def _load_exports(
    warehouse: Transaction, exports: Exports, strict: bool
) -> EventCounts:
    """Load in foreign key order: name dimensions, then users and campaigns, then the fact and bridge tables."""
    events = exports.events
    users = exports.users
    campaigns = exports.campaigns
    run_concurrently(
        warehouse.spark,
        [
            partial(
                add_names,
                warehouse,
                ADVERTISERS,
                normalize.extract_advertiser_names(events, campaigns),
            ),
            partial(
                add_names,
                warehouse,
                LOCATIONS,
                normalize.extract_location_names(events, users),
            ),
            partial(
                add_names,
                warehouse,
                INTERESTS,
                normalize.interest_names(users, campaigns),
            ),
            partial(warehouse.append, MALFORMED_LINES, exports.malformed),
        ],
    )
    new_campaigns, _ = run_concurrently(
        warehouse.spark,
        [
            partial(add_campaigns, warehouse, campaigns),
            partial(add_users, warehouse, users),
        ],
    )
    counts, *_ = run_concurrently(
        warehouse.spark,
        [
            partial(add_events, warehouse, events),
            partial(add_user_interests, warehouse, users),
            partial(add_campaign_interests, warehouse, new_campaigns),
        ],
    )
    if strict:
        validation.raise_on_rejected_rows(
            exports.malformed.withColumnRenamed("fault", "reasons"),
            MALFORMED_LINES.name,
        )
        for table in (REJECTED_USERS, REJECTED_CAMPAIGNS, REJECTED_EVENTS):
            validation.raise_on_rejected_rows(
                warehouse.written_since(warehouse.base, table), table.name
            )
    return counts
