"""Jobs that load and refresh the five rollup tables and run dashboard queries against them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from adtally.functions.times import as_day
from adtally.operators import normalize, rollups
from adtally.session import run_concurrently
from adtally.sources.folder import TableSource
from adtally.sources.layout import NULL_DAY_PARTITION
from adtally.sources.results import write_tuples
from adtally.sources.scratch import scratch_scope, stash
from adtally.sources.store import Store
from adtally.tables import (
    AD_EVENTS,
    ADVERTISER_DAILY,
    CAMPAIGN_DAILY,
    CAMPAIGNS,
    ENGAGEMENT_HISTORY,
    LOCATIONS,
    REGION_DAILY,
    ROLLUP_TABLES,
    USER_DAILY,
    Table,
)

PENDING_EVENTS = Table(
    "pending_events",
    {
        "src_order": "bigint",
        **{
            name: AD_EVENTS.columns[name]
            for name in ("event_id", *rollups.CAMPAIGN_DAILY_INPUT)
        },
    },
)
# Maps each dashboard query to its source table.
QUERY_TABLES = {
    "ctr_per_campaign": CAMPAIGN_DAILY,
    "top_advertisers": ADVERTISER_DAILY,
    "user_engagement": ENGAGEMENT_HISTORY,
    "top_users": USER_DAILY,
    "top_advertisers_in_region": REGION_DAILY,
}
DEFAULT_LOOKBACK = timedelta(days=30)
_SOURCE_FOLDERS_KEY = "newest_event_folders"


def load_daily_rollups(
    store: Store, warehouse: TableSource, tables: Sequence[Table] = ROLLUP_TABLES
) -> None:
    """Compute rollups from all events and upsert them by key, creating missing tables.

    Each table is committed separately. Any failure fails the job, but upserts are idempotent,
    so a rerun completes the remaining tables without double counting.
    """

    def upsert(table: Table, df: DataFrame) -> None:
        with store.transaction() as txn:
            txn.upsert(table, df)

    with scratch_scope(store.spark):
        rollup_dfs = _compute_rollups(warehouse.read(AD_EVENTS), warehouse, tables)
        run_concurrently(
            store.spark, [partial(upsert, *item) for item in rollup_dfs.items()]
        )


def refresh_rollups(store: Store) -> list[date]:
    """Incrementally refresh the rollups from the warehouse in the same store, and return the recomputed dates.

    A date partition is recomputed if its event files changed since the last refresh, so the cost
    scales with newly loaded data, including late-arriving events, rather than with the full history.
    """
    with scratch_scope(store.spark), store.transaction() as txn:
        current = {
            day: folders[-1]
            for day, folders in txn.folders(AD_EVENTS).items()
            if day != NULL_DAY_PARTITION
        }
        previous = txn.note(CAMPAIGN_DAILY, _SOURCE_FOLDERS_KEY)
        if previous is None:
            previous = {}
            for table in ROLLUP_TABLES:
                txn.clear(table)
        days = sorted(
            as_day(day)
            for day in {*current, *previous}
            if current.get(day) != previous.get(day)
        )
        if days:
            rollup_dfs = _compute_rollups(
                txn.read_partitions(AD_EVENTS, days), txn, ROLLUP_TABLES
            )
            run_concurrently(
                store.spark,
                [
                    partial(txn.replace_partitions, *item, days)
                    for item in rollup_dfs.items()
                ],
            )
        txn.set_note(CAMPAIGN_DAILY, _SOURCE_FOLDERS_KEY, current)
    return days


def refresh_campaign_days(
    store: Store, warehouse: TableSource, raw_events: DataFrame
) -> list[date]:
    """Apply new and late events to the daily campaign rollup ahead of a load, and return the recomputed dates.

    Events not yet in the warehouse are staged as pending in the same commit. Each date with new pending
    events is recomputed from both warehouse and pending events, which prevents double counting.
    Other partitions are not rewritten, and only their event ids are read.
    """
    existing_events = warehouse.read(AD_EVENTS)
    incoming_events = normalize.select_valid_campaign_events(
        raw_events, warehouse.read(CAMPAIGNS)
    )
    with store.transaction() as txn:
        txn.create(PENDING_EVENTS)
        # A null src_order sorts first, so already pending events take precedence over incoming duplicates.
        previous_pending = txn.read(PENDING_EVENTS).withColumn("src_order", lit(None))
        candidates = previous_pending.union(PENDING_EVENTS.conform(incoming_events))
        txn.replace(
            PENDING_EVENTS,
            normalize.select_new_records(candidates, existing_events, "event_id"),
        )
        pending_events = txn.read(PENDING_EVENTS)
        new_events = pending_events.filter("src_order IS NOT NULL")
        days = sorted(
            day for (day,) in new_events.select(to_date("ts")).distinct().collect()
        )
        affected_pending = pending_events.filter(to_date("ts").isin(days))
        events = warehouse.read_days(AD_EVENTS, days).unionByName(
            affected_pending, allowMissingColumns=True
        )
        txn.replace_partitions(CAMPAIGN_DAILY, rollups.campaign_daily(events), days)
    return days


def upsert_engagement_history(
    store: Store, raw_events: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Upsert exported events into the engagement history, and return the upserted rows.

    For each user and timestamp, the last row in source order replaces any existing row.
    """
    updates = stash(
        rollups.engagement_history(
            normalize.select_valid_campaign_events(raw_events, campaigns), "src_order"
        )
    )
    with store.transaction() as txn:
        txn.upsert(ENGAGEMENT_HISTORY, updates)
    return updates


def ask(
    stored: TableSource,
    question: str,
    cutoff: date | str | None = None,
    region: str | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Run a query from ``QUERY_TABLES`` on the ``stored`` rollups.

    Rankings read only dates on or after ``cutoff``, which defaults to 30 days ago. ``region`` filters the
    regional ranking and ``user_id`` filters the last ads seen; an unknown value yields an empty result.
    """
    if question not in QUERY_TABLES:
        raise ValueError(f"no such question: {question}")
    table = QUERY_TABLES[question]
    start_date = date.today() - DEFAULT_LOOKBACK if cutoff is None else as_day(cutoff)

    def filter_if_set(df: DataFrame, column: str, value: object) -> DataFrame:
        return df if value is None else df.filter(col(column) == value)

    queries = {
        "ctr_per_campaign": lambda: rollups.daily_campaign_ctr(stored.read(table)),
        "top_advertisers": lambda: rollups.top_advertisers_since(
            stored.read(table, start_date), start_date
        ),
        "user_engagement": lambda: rollups.last_ads_seen(
            filter_if_set(stored.read(table), "user_id", user_id)
        ),
        "top_users": lambda: rollups.top_users_since(
            stored.read(table, start_date), start_date
        ),
        "top_advertisers_in_region": lambda: rollups.top_advertisers_in_region(
            filter_if_set(stored.read(table, start_date), "region_name", region),
            start_date,
        ),
    }
    return queries[question]()


def run_rollup_queries(
    store: Store,
    stored: TableSource,
    cutoff: date | str | None = None,
    region: str = "USA",
    user_id: int | None = None,
) -> None:
    """Run the five dashboard queries with ``ask`` and export the results as text tuples."""
    dfs = run_concurrently(
        store.spark,
        [partial(ask, stored, name, cutoff, region, user_id) for name in QUERY_TABLES],
    )
    results = dict(zip(QUERY_TABLES, dfs))
    results["user_engagement"] = results["user_engagement"].drop("position")
    regional_ranking = results.pop("top_advertisers_in_region").orderBy("position")
    results[regional_export_name(region)] = regional_ranking.select(
        "advertiser_id", "total_spend"
    )
    store.export_all(results, write_tuples)


def regional_export_name(region: str) -> str:
    """Return the export name for a region's top advertisers."""
    return "top_advertisers_" + "".join(
        char if char.isalnum() else "_" for char in region.lower()
    )


def _compute_rollups(
    events: DataFrame, warehouse: TableSource, tables: Sequence[Table]
) -> dict[Table, DataFrame]:
    """Build a DataFrame per table. Those derived from the daily campaign rollup share one scan of the events."""
    campaign_daily = rollups.campaign_daily(events)
    if (
        sum(
            table in (CAMPAIGN_DAILY, ADVERTISER_DAILY, REGION_DAILY)
            for table in tables
        )
        > 1
    ):
        campaign_daily = stash(campaign_daily)
    builders: dict[Table, Callable[[], DataFrame]] = {
        CAMPAIGN_DAILY: lambda: campaign_daily,
        ADVERTISER_DAILY: lambda: rollups.advertiser_daily(
            campaign_daily, warehouse.read(CAMPAIGNS)
        ),
        REGION_DAILY: lambda: rollups.region_daily(
            campaign_daily, warehouse.read(CAMPAIGNS), warehouse.read(LOCATIONS)
        ),
        ENGAGEMENT_HISTORY: lambda: rollups.engagement_history(events),
        USER_DAILY: lambda: rollups.user_daily(events),
    }
    return {table: builders[table]() for table in tables}
