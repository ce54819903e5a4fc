"""Tests that streaming jobs match the batch results after failures just before or after a commit."""

from __future__ import annotations

import os
import shutil
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from adtally import cli
from adtally.queries import streams
from adtally.sources.folder import ParquetFolder
from adtally.sources.store import Snapshot, Store
from adtally.streaming import alerts, ingest, sink, totals, users
from adtally.streaming.sink import read_file_stream
from adtally.tables import AD_EVENTS, AD_USERS, CAMPAIGNS, RAW_EVENTS, Table
from tests.builders import make_arrow_table, make_dataframe, tuples
from tests.comparison import assert_matches_sql, fetch_rows


class FlakyStore(Store):
    """A store that fails once, just before or just after its second non-empty commit."""

    def __init__(self, store: Store, failure_point: str) -> None:
        super().__init__(store.spark, store.root, buckets=4)
        self.moment = failure_point
        self.batches = 0

    @contextmanager
    def transaction(self):
        with super().transaction() as txn:
            folders_before = txn.all_folders()
            yield txn
            has_writes = txn.all_folders() != folders_before
            self.batches += has_writes
            should_fail = has_writes and self.batches == 2
            if should_fail and self.moment == "before":
                raise OSError("stopped for the test")
        if should_fail:
            raise OSError("stopped for the test")


def write_batch_file(input_dir: Path, rows: pa.Table) -> None:
    """Write a Parquet file with a later modification time than any other file in the directory."""
    input_dir.mkdir(exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    pq.write_table(rows, input_dir / f"{file_index}.parquet")
    os.utime(input_dir / f"{file_index}.parquet", (1e9 + file_index, 1e9 + file_index))


def run_stream_with_failures(
    start, store: Store, data_dir: str, table: Table, input_dir: Path
) -> None:
    """Stream a table in three micro-batches, failing before the second commit and after the third."""
    rows = pq.read_table(f"{data_dir}/{table.name}.parquet")
    rows = rows.sort_by("src_order") if table is RAW_EVENTS else rows
    for batch in rows.to_batches(max_chunksize=len(rows) // 3 + 1):
        write_batch_file(input_dir, pa.Table.from_batches([batch]))
    stream = read_file_stream(store.spark, str(input_dir), table, files_per_batch=1)
    for failure_point in ("before", "after"):
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            start(FlakyStore(store, failure_point), stream).awaitTermination()
    start(store, stream).awaitTermination()


@pytest.mark.parametrize(
    ("start", "table", "sql"),
    [
        (
            totals.maintain_campaign_daily,
            totals.LIVE_CAMPAIGN_DAILY,
            streams.STREAM_CAMPAIGN_DAILY_SQL,
        ),
        (totals.maintain_sessions, totals.LIVE_SESSIONS, streams.STREAM_SESSIONS_SQL),
        (
            totals.maintain_click_windows,
            totals.LIVE_CLICK_WINDOWS,
            streams.STREAM_CLICKS_LAST_24H_SQL,
        ),
        (
            users.maintain_suppression_list,
            users.SUPPRESSION_LIST,
            streams.STREAM_AD_FATIGUE_SQL,
        ),
        (
            users.maintain_recent_clicks,
            users.LIVE_RECENT_CLICKS,
            streams.STREAM_USER_RECENT_CLICKS_SQL,
        ),
    ],
    ids=[
        "campaign_daily",
        "sessions",
        "click_windows",
        "suppression_list",
        "recent_clicks",
    ],
)
def test_live_tables_recover_from_failures(store, odd_dir, tmp_path, start, table, sql):
    run_stream_with_failures(start, store, odd_dir, AD_EVENTS, tmp_path / "in")
    assert_matches_sql(store.read(table), sql, odd_dir)


def test_region_spend_recovers_from_failures(spark, store, odd_dir, tmp_path):
    start = partial(
        totals.maintain_region_spend, warehouse=ParquetFolder(spark, odd_dir)
    )
    run_stream_with_failures(start, store, odd_dir, AD_EVENTS, tmp_path / "in")
    assert_matches_sql(
        store.read(totals.LIVE_REGION_SPEND), streams.STREAM_REGION_SPEND_SQL, odd_dir
    )


def test_ingest_recovers_from_failures_without_losing_rows(
    spark, store, odd_dir, tmp_path
):
    warehouse = ParquetFolder(spark, odd_dir)
    run_stream_with_failures(
        partial(ingest.ingest_events, warehouse=warehouse),
        store,
        odd_dir,
        RAW_EVENTS,
        tmp_path / "in",
    )
    facts = store.read(AD_EVENTS)
    quarantine = store.read(ingest.QUARANTINED_EVENTS)
    assert_matches_sql(
        facts.drop("location_name", "bid_amount", "click_ts"),
        streams.STREAM_EVENT_INGEST_SQL,
        odd_dir,
    )
    assert facts.count() + quarantine.count() == warehouse.read(RAW_EVENTS).count()
    assert {("already_stored",), ("duplicate_id",), ("bad_time",)} <= set(
        tuples(quarantine, "reasons")
    )


def test_budget_alerts_recover_from_failures(spark, store, odd_dir, tmp_path):
    start = partial(
        alerts.maintain_budget_alerts, warehouse=ParquetFolder(spark, odd_dir)
    )
    run_stream_with_failures(start, store, odd_dir, AD_EVENTS, tmp_path / "in")
    actual = tuples(store.read(alerts.BUDGET_ALERTS))
    expected = sorted(fetch_rows(odd_dir, streams.STREAM_BUDGET_ALERTS_SQL))
    assert [alert[:3] for alert in actual] == [alert[:3] for alert in expected]
    assert all(
        percent * budget / 100 < spend <= expected_row[3]
        for (_, percent, budget, spend), expected_row in zip(actual, expected)
    )


def test_alert_is_raised_in_batch_that_exceeds_threshold(spark, store, tmp_path):
    store.replace(
        CAMPAIGNS,
        make_dataframe(
            spark,
            CAMPAIGNS,
            [dict(campaign_id=1, budget=10), dict(campaign_id=2, budget=0)],
        ),
    )
    for costs in ([8, -5, None], [1], [1], [4]):
        events = [
            dict(campaign_id=campaign_id, ad_cost=cost)
            for cost in costs
            for campaign_id in (1, 2)
        ]
        write_batch_file(tmp_path / "in", make_arrow_table(AD_EVENTS, events))
    stream = read_file_stream(spark, str(tmp_path / "in"), AD_EVENTS, files_per_batch=1)
    alerts.maintain_budget_alerts(store, stream, store).awaitTermination()
    assert tuples(store.read(alerts.BUDGET_ALERTS)) == [
        (1, 80, 10, 9),
        (1, 100, 10, 14),
    ]


def test_user_campaign_pair_is_suppressed_then_permanently_removed_on_click(
    spark, store, tmp_path
):
    def run_batch(*click_flags: bool) -> list[tuple]:
        events = [
            dict(user_id=1, campaign_id=1, was_clicked=flag) for flag in click_flags
        ]
        write_batch_file(tmp_path / "in", make_arrow_table(AD_EVENTS, events))
        stream = read_file_stream(spark, str(tmp_path / "in"), AD_EVENTS)
        users.maintain_suppression_list(store, stream).awaitTermination()
        return tuples(store.read(users.SUPPRESSION_LIST), "total_impressions")

    assert run_batch(*[False] * 4) == []
    assert run_batch(False) == [(5,)]
    assert run_batch(True) == []
    assert run_batch(*[False] * 6) == []


def test_small_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(sink, "MAX_FOLDERS_PER_PARTITION", 2)
    with store.transaction() as txn:
        for user_id in range(4):
            sink.append_batch(
                txn,
                AD_EVENTS,
                make_dataframe(
                    spark, AD_EVENTS, [dict(user_id=user_id, ts="2024-11-01")]
                ),
            )
    assert tuples(store.read(AD_EVENTS), "user_id") == [(0,), (1,), (2,), (3,)]
    assert len(store.snapshot().all_folders()) == 2


def test_stream_can_be_started_from_cli(spark, tmp_path, capsys):
    write_batch_file(
        tmp_path / "in",
        make_arrow_table(
            AD_EVENTS, [dict(user_id=1, device="TV", ts="2024-11-01 10:00:00")]
        ),
    )
    assert (
        cli.main(["stream", str(tmp_path / "ads"), "sessions", str(tmp_path / "in")])
        == 0
    )
    assert cli.main(["folders", str(tmp_path / "ads" / "live" / "sessions")]) == 0
    [output_dir] = capsys.readouterr().out.splitlines()
    assert tuples(spark.read.parquet(output_dir), "session_id", "impressions") == [
        ("TV_2024-11-01", 1)
    ]


def test_lost_checkpoint_fails_query_instead_of_skipping_batches(
    spark, store, tmp_path
):
    for user_id in (1, 2):
        write_batch_file(
            tmp_path / "in",
            make_arrow_table(AD_EVENTS, [dict(user_id=user_id, was_clicked=True)]),
        )
    stream = read_file_stream(spark, str(tmp_path / "in"), AD_EVENTS, files_per_batch=1)
    users.maintain_recent_clicks(store, stream).awaitTermination()
    copy_root = shutil.copytree(
        store.root, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(StreamingQueryException, match="checkpoint is back at batch 0"):
        users.maintain_recent_clicks(
            Store(spark, str(copy_root)), stream
        ).awaitTermination()


def test_lost_commit_fails_query_instead_of_losing_data(spark, store, tmp_path):
    def run_batch(user_id: int) -> None:
        write_batch_file(
            tmp_path / "in",
            make_arrow_table(AD_EVENTS, [dict(user_id=user_id, was_clicked=True)]),
        )
        users.maintain_recent_clicks(
            store, read_file_stream(spark, str(tmp_path / "in"), AD_EVENTS)
        ).awaitTermination()

    run_batch(1)
    with store.transaction() as txn:
        txn.clear(users.LIVE_RECENT_CLICKS)
    with pytest.raises(StreamingQueryException, match="checkpoint is ahead at batch 1"):
        run_batch(2)


def test_stream_reads_all_events_from_batch_loaded_warehouse(spark, store, odd_dir):
    store.replace(AD_EVENTS, ParquetFolder(spark, odd_dir).read(AD_EVENTS))
    assert_matches_sql(
        streams.stream_ad_fatigue(spark, store.root),
        streams.STREAM_AD_FATIGUE_SQL,
        odd_dir,
    )


def test_small_batch_does_not_rewrite_live_tables(spark, store, tmp_path):
    folders_per_batch = []
    for user_ids in (range(400), range(20)):
        events = [
            dict(user_id=user_id, campaign_id=1, was_clicked=user_id % 2 == 0)
            for user_id in user_ids
            for _ in range(5)
        ]
        write_batch_file(tmp_path / "in", make_arrow_table(AD_EVENTS, events))
        for start in (users.maintain_suppression_list, users.maintain_recent_clicks):
            start(
                store, read_file_stream(spark, str(tmp_path / "in"), AD_EVENTS)
            ).awaitTermination()
        folders_per_batch.append(
            list(
                map(
                    store.snapshot().folders,
                    (users.SUPPRESSION_LIST, users.LIVE_RECENT_CLICKS),
                )
            )
        )
    assert folders_per_batch[0] == folders_per_batch[1]
    assert tuples(
        store.read(users.SUPPRESSION_LIST).groupBy("total_impressions").count()
    ) == [(5, 190), (10, 10)]
    assert store.read(users.LIVE_RECENT_CLICKS).count() == 5 * 210


def test_ingest_deduplication_scans_only_partitions_where_id_was_seen(
    spark, store, tmp_path, monkeypatch
):
    dimensions = {
        CAMPAIGNS: [dict(campaign_id=1, campaign_name="Spring")],
        AD_USERS: [dict(user_id=1)],
    }
    store.replace_all(
        {
            table: make_dataframe(spark, table, rows)
            for table, rows in dimensions.items()
        }
    )
    scanned_days, read_days = [], Snapshot.read_days
    monkeypatch.setattr(
        Snapshot,
        "read_days",
        lambda *args: scanned_days.append(sorted(args[2])) or read_days(*args),
    )

    def ingest_batch(target_store: Store, **day_by_event_id: int) -> list[tuple]:
        base_event = dict(campaign_name="Spring", user_id=1)
        input_dir = Path(f"{target_store.root}-in")
        rows = [
            dict(base_event, event_id=event_id, event_time=f"2024-11-0{day} 10:00:00")
            for event_id, day in day_by_event_id.items()
        ]
        write_batch_file(input_dir, make_arrow_table(RAW_EVENTS, rows))
        ingest.ingest_events(
            target_store, read_file_stream(spark, str(input_dir), RAW_EVENTS), store
        ).awaitTermination()
        return tuples(target_store.read(AD_EVENTS), "event_id", "day(ts)")

    ingest_batch(store, a=1, b=2)
    ingest_batch(store, c=2)
    assert ingest_batch(store, a=3, d=4) == [("a", 1), ("b", 2), ("c", 2), ("d", 4)]
    assert scanned_days == [[], ["2024-11-01", "2024-11-03"]]

    preloaded_store = Store(spark, str(tmp_path / "loaded"))
    preloaded_store.replace(AD_EVENTS, store.read(AD_EVENTS).filter("event_id = 'b'"))
    assert ingest_batch(preloaded_store, a=5, b=5) == [("a", 5), ("b", 2)]
