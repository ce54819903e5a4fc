"""Running totals partitioned by day, updated incrementally from a stream of ``ad_events`` rows.

Late events are always counted, so no watermark could ever evict state. The stored table serves as the
state instead: each batch is aggregated separately and merged into only the affected day partitions.
Executors hold no state between batches, and old partitions cost nothing until a late event arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.metrics import clicks, impressions, sums, total, sum_or_zero
from adtally.functions.sessions import has_session_fields, session_id
from adtally.functions.times import start_of_hour
from adtally.operators import rollups
from adtally.operators.skew import spread
from adtally.sources.folder import TableSource
from adtally.sources.store import Store, Transaction
from adtally.streaming.sink import start_transactional_sink
from adtally.tables import (
    CAMPAIGN_DAILY,
    CAMPAIGNS,
    LOCATIONS,
    REGION_DAILY,
    TIMESTAMP_TYPE,
    TOTAL_TYPE,
    Table,
)

LIVE_CAMPAIGN_DAILY = Table(
    "live_campaign_daily",
    {**CAMPAIGN_DAILY.columns, "spend": TOTAL_TYPE},
    CAMPAIGN_DAILY.key,
    day_of="event_date",
)
LIVE_REGION_SPEND = Table(
    "live_region_spend", REGION_DAILY.columns, REGION_DAILY.key, day_of="spend_date"
)
LIVE_SESSIONS = Table(
    "live_sessions",
    {
        "user_id": "bigint",
        "session_id": "string",
        "device": "string",
        "start_time": TIMESTAMP_TYPE,
        "end_time": TIMESTAMP_TYPE,
        "impressions": "bigint",
        "clicks": "bigint",
    },
    key=("user_id", "session_id", "device"),
    day_of="start_time",
)
LIVE_CLICK_WINDOWS = Table(
    "live_click_windows",
    {
        "campaign_id": "bigint",
        "window_end": TIMESTAMP_TYPE,
        "clicks_24h": "bigint",
        "clicks_last_hour": "bigint",
    },
    key=("campaign_id", "window_end"),
    day_of="window_end",
)


def maintain_campaign_daily(
    store: Store, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain impressions, clicks, click-through rate and spend per campaign and day."""
    merge_exprs = [
        *sums("impressions", "clicks"),
        expr("100 * sum(clicks) / sum(impressions) AS ctr"),
        sum_or_zero("spend").alias("spend"),
    ]

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        _merge_partial_aggregates(
            txn, LIVE_CAMPAIGN_DAILY, rollups.campaign_daily(batch_df), merge_exprs
        )

    return start_transactional_sink(
        store,
        LIVE_CAMPAIGN_DAILY,
        events.select(*rollups.CAMPAIGN_DAILY_INPUT),
        process_batch,
        every,
    )


def maintain_region_spend(
    store: Store, events: DataFrame, warehouse: TableSource, every: str | None = None
) -> StreamingQuery:
    """Maintain spend per targeted country, advertiser and day. Each batch uses the campaigns as of processing time."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        campaigns_df = warehouse.read(CAMPAIGNS)
        locations_df = warehouse.read(LOCATIONS)
        spend_df = rollups.region_daily(
            rollups.campaign_daily(batch_df), campaigns_df, locations_df
        )
        _merge_partial_aggregates(
            txn,
            LIVE_REGION_SPEND,
            spend_df,
            [total("total_spend").alias("total_spend")],
        )

    return start_transactional_sink(
        store,
        LIVE_REGION_SPEND,
        events.select(*rollups.CAMPAIGN_DAILY_INPUT),
        process_batch,
        every,
    )


def maintain_sessions(
    store: Store, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each user's sessions by device and day. A late event can change a session's start or end time."""
    merge_exprs = [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        *sums("impressions", "clicks"),
    ]

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        sessions_df = (
            batch_df.filter(has_session_fields())
            .groupBy("user_id", session_id("ts").alias("session_id"), "device")
            .agg(
                F.min("ts").alias("start_time"),
                F.max("ts").alias("end_time"),
                impressions(),
                clicks(),
            )
        )
        _merge_partial_aggregates(txn, LIVE_SESSIONS, sessions_df, merge_exprs)

    return start_transactional_sink(
        store,
        LIVE_SESSIONS,
        events.select("user_id", "device", "ts", "was_clicked"),
        process_batch,
        every,
    )


def maintain_click_windows(
    store: Store, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each campaign's click counts over trailing 1-hour and 24-hour windows that end on the hour."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        windows_df = (
            batch_df.groupBy("campaign_id", start_of_hour("ts").alias("hour"))
            .count()
            # Repartition by campaign first so that aggregating the exploded rows needs no shuffle.
            .transform(spread, "campaign_id")
            .selectExpr("*", "explode(sequence(1, 24)) AS hours_later")
            .groupBy(
                "campaign_id",
                expr("hour + make_dt_interval(0, hours_later)").alias("window_end"),
            )
            .agg(
                F.sum("count").alias("clicks_24h"),
                expr("sum(IF(hours_later = 1, count, 0)) AS clicks_last_hour"),
            )
        )
        _merge_partial_aggregates(
            txn, LIVE_CLICK_WINDOWS, windows_df, sums("clicks_24h", "clicks_last_hour")
        )

    clicks_df = events.filter("was_clicked AND ts IS NOT NULL").select(
        "campaign_id", "ts"
    )
    return start_transactional_sink(
        store, LIVE_CLICK_WINDOWS, clicks_df, process_batch, every
    )


def _merge_partial_aggregates(
    txn: Transaction, table: Table, partial_df: DataFrame, merge_exprs: Sequence[Column]
) -> None:
    txn.merge(
        table,
        partial_df,
        lambda existing_df, incoming_df: existing_df.unionByName(incoming_df)
        .groupBy(*table.key)
        .agg(*merge_exprs),
    )
