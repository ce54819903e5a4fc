"""Per-user lists for ad serving, updated incrementally from a stream of ``ad_events`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from adtally.operators.behavior import FATIGUE_IMPRESSIONS
from adtally.operators.summaries import RECENT_CLICKS, latest_clicks, user_recent_clicks
from adtally.sources.scratch import cached, stash
from adtally.sources.store import Store, Transaction
from adtally.streaming.sink import start_transactional_sink
from adtally.tables import TIMESTAMP_TYPE, Table

SUPPRESSION_LIST = Table(
    "live_suppression_list",
    {
        "user_id": "bigint",
        "campaign_id": "bigint",
        "total_impressions": "bigint",
        "last_seen": TIMESTAMP_TYPE,
    },
    key=("user_id", "campaign_id"),
    bucket_of="user_id",
    revised_by=("user_id", "campaign_id"),
)
LIVE_RECENT_CLICKS = Table(
    "live_recent_clicks",
    {
        "user_id": "bigint",
        "position": "int",
        "event_id": "string",
        "campaign_id": "bigint",
        "event_time": TIMESTAMP_TYPE,
    },
    key=("user_id", "position"),
    bucket_of="user_id",
    revised_by=("user_id",),
)


def maintain_suppression_list(
    store: Store,
    events: DataFrame,
    min_impressions: int = FATIGUE_IMPRESSIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the user-campaign pairs with at least ``min_impressions`` impressions and no clicks.

    A click removes a pair permanently. Every pair's count must be retained, since it may reach the
    threshold at any time. The counts are kept in Spark's state store, where a batch updates only its
    own pairs, and only changes to the list are written. Use the RocksDB state store on a cluster, as
    ``build_session`` does.
    """
    key_columns = list(SUPPRESSION_LIST.key)
    updated_pairs_df = (
        events.groupBy(*key_columns)
        .agg(
            count("*").alias("total_impressions"),
            F.max("ts").alias("last_seen"),
            F.max("was_clicked").alias("clicked"),
        )
        .filter(col("total_impressions") >= min_impressions)
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with cached(batch_df):
            txn.revise(
                SUPPRESSION_LIST,
                batch_df.filter("NOT clicked"),
                removed=batch_df.filter("clicked"),
            )

    return start_transactional_sink(
        store, SUPPRESSION_LIST, updated_pairs_df, process_batch, every
    )


def maintain_recent_clicks(
    store: Store, events: DataFrame, n: int = RECENT_CLICKS, every: str | None = None
) -> StreamingQuery:
    """Maintain each user's ``n`` latest clicks. Late clicks are ranked by event time, not arrival order."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Materialize the batch so Spark knows its size and can broadcast a small one instead of shuffling the table.
        incoming_df = stash(user_recent_clicks(batch_df, n))
        existing_df = txn.read_around(LIVE_RECENT_CLICKS, incoming_df).join(
            incoming_df, "user_id", "left_semi"
        )
        txn.revise(
            LIVE_RECENT_CLICKS, latest_clicks(existing_df.unionByName(incoming_df), n)
        )

    clicks_df = events.filter("was_clicked").select(
        "user_id", "event_id", "campaign_id", "ts", "was_clicked"
    )
    return start_transactional_sink(
        store, LIVE_RECENT_CLICKS, clicks_df, process_batch, every
    )
