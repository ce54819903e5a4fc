"""Streaming ingestion of exported events into the fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, current_date, explode, expr, first
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.times import parse_time
from adtally.operators import normalize, validation
from adtally.session import run_concurrently
from adtally.sources.folder import TableSource
from adtally.sources.layout import partition_expr
from adtally.sources.scratch import stash
from adtally.sources.store import Store, Transaction
from adtally.streaming.sink import append_batch, start_transactional_sink
from adtally.tables import AD_EVENTS, AD_USERS, CAMPAIGNS, REJECTED_EVENTS, Table

QUARANTINED_EVENTS = Table(
    "quarantined_events",
    {**REJECTED_EVENTS.columns, "quarantined_on": "date"},
    day_of="quarantined_on",
)

_PRE_STREAM_DAYS_KEY = "days_before_the_stream"


def ingest_events(
    store: Store,
    raw_events: DataFrame,
    warehouse: TableSource,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first valid row of each event to ``ad_events`` and quarantine all other rows.

    Rows are validated with the batch load's rules, against the users and campaigns in ``warehouse`` at
    processing time. Spark's state store tracks each id's count and day partitions, so a duplicate is
    detected however late it arrives by scanning only those partitions; new ids need no scan.
    Partitions that predate the stream are not covered by the state and are scanned in every batch.
    Use the RocksDB state store on a cluster, as ``build_session`` does.
    """
    id_counts_df = (
        raw_events.filter(~validation.exceeds_max_length("event_id"))
        .withColumn("ts", parse_time("event_time"))
        .groupBy("event_id")
        .agg(
            count("*").alias("sightings"),
            collect_set(partition_expr(AD_EVENTS, 1)).alias("days"),
        )
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Materialize the batch to files, which support column pruning, unlike the micro-batch itself.
        batch_df = stash(batch_df)
        incoming_df = batch_df.filter("sightings IS NULL").select(*raw_events.columns)
        campaign_ids = normalize.campaign_ids_by_name(warehouse.read(CAMPAIGNS))
        users_df = warehouse.read(AD_USERS)
        existing_ids_df = _find_existing_ids(txn, batch_df)
        checked_df = stash(
            validation.check_events(
                incoming_df, campaign_ids, users_df, existing_ids_df
            )
        )
        dfs_by_table = {
            AD_EVENTS: normalize.clean_events(validation.accepted(checked_df)),
            QUARANTINED_EVENTS: validation.rejected(checked_df).withColumn(
                "quarantined_on", current_date()
            ),
        }
        run_concurrently(
            store.spark,
            [partial(append_batch, txn, *item) for item in dfs_by_table.items()],
        )

    return start_transactional_sink(
        store,
        AD_EVENTS,
        raw_events.unionByName(id_counts_df, allowMissingColumns=True),
        process_batch,
        every,
    )


def _find_existing_ids(txn: Transaction, batch_df: DataFrame) -> DataFrame | None:
    """Return the batch's event ids that are already in the fact table, or None if the table is empty.

    The batch contains the incoming rows plus one row per id with its running count in ``sightings``.
    """
    pre_stream_days = txn.note(
        AD_EVENTS, _PRE_STREAM_DAYS_KEY, list(txn.folders(AD_EVENTS))
    )
    txn.set_note(AD_EVENTS, _PRE_STREAM_DAYS_KEY, pre_stream_days)
    if not txn.folders(AD_EVENTS):
        return None
    ids_df = batch_df.groupBy("event_id").agg(
        expr("max(sightings) >= count(1) AS came_before"),
        first("days", ignorenulls=True).alias("days"),
    )
    candidate_ids_df = stash(
        ids_df if pre_stream_days else ids_df.filter("came_before")
    )
    days = {
        day
        for (day,) in candidate_ids_df.filter("came_before")
        .select(explode("days"))
        .distinct()
        .collect()
    }
    existing_df = txn.read_days(AD_EVENTS, days.union(pre_stream_days))
    return existing_df.select("event_id").join(
        candidate_ids_df, "event_id", "left_semi"
    )
