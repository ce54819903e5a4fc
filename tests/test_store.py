"""Table store tests: atomic commits, partition pruning, upserts and checkpoints."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from adtally.session import run_concurrently
from adtally.sources.scratch import (
    release,
    scratch_scope,
    get_checkpoint_dir,
    stash,
    materialize_result,
)
from adtally.sources.store import ConcurrentWriteError, MissingTableError, Store
from adtally.tables import Table
from tests.builders import make_dataframe, tuples

COLUMNS = {"id": "bigint", "on": "date", "label": "string"}
UNPARTITIONED = Table("plain", COLUMNS, key=("id",))
DATE_PARTITIONED = Table("daily", COLUMNS, key=("id", "on"), day_of="on")
BUCKETED = Table("bucketed", COLUMNS, key=("id",), bucket_of="id")
parametrize_layouts = pytest.mark.parametrize(
    "table", [UNPARTITIONED, DATE_PARTITIONED, BUCKETED], ids=lambda table: table.name
)


def make_labelled_df(spark, label: str, *ids: int):
    """Build one labelled row per ID. The ID's last digit sets the day in November; 0 gives a null date."""
    return make_dataframe(
        spark,
        UNPARTITIONED,
        [
            dict(id=n, on=date(2024, 11, n % 10) if n % 10 else None, label=label)
            for n in ids
        ],
    )


@parametrize_layouts
def test_replace_append_and_upsert(spark, store, table):
    store.replace(table, make_labelled_df(spark, "gone", 9))
    store.replace(table, make_labelled_df(spark, "old", 1, 2, 10))
    with store.transaction() as txn:
        txn.append(table, make_labelled_df(spark, "added", 11))
        txn.upsert(table, make_labelled_df(spark, "new", 2, 3))
        txn.upsert(table, make_labelled_df(spark, "new", 2, 3))
    expected = [(1, "old"), (2, "new"), (3, "new"), (10, "old"), (11, "added")]
    assert tuples(Store(spark, store.root).read(table), "id", "label") == expected


@parametrize_layouts
def test_empty_table_preserves_schema(spark, store, table):
    store.replace(table, make_labelled_df(spark, "none"))
    assert store.read(table).dtypes == list(COLUMNS.items())
    assert store.read(table).isEmpty()


def test_reading_missing_table_raises(store):
    with pytest.raises(MissingTableError):
        store.read(UNPARTITIONED)


def test_creating_existing_table_preserves_rows(spark, store):
    store.replace(UNPARTITIONED, make_labelled_df(spark, "old", 1))
    with store.transaction() as txn:
        txn.create(UNPARTITIONED)
    assert store.read(UNPARTITIONED).count() == 1


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    store.replace_all(
        {
            UNPARTITIONED: make_labelled_df(spark, "old", 1),
            DATE_PARTITIONED: make_labelled_df(spark, "old", 1),
        }
    )
    failing_df = stash(make_labelled_df(spark, "new", 1, 2)).withColumn(
        "label", expr("IF(id = 2, raise_error('boom'), label)")
    )
    with pytest.raises(Exception, match="boom"):
        store.replace_all(
            {
                UNPARTITIONED: make_labelled_df(spark, "new", 1),
                DATE_PARTITIONED: failing_df,
            }
        )
    assert tuples(
        store.read(UNPARTITIONED).union(store.read(DATE_PARTITIONED)), "label"
    ) == [("old",), ("old",)]


def test_snapshot_is_isolated_from_later_commits(spark, store):
    store.replace(UNPARTITIONED, make_labelled_df(spark, "old", 1))
    old_snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.append(UNPARTITIONED, make_labelled_df(spark, "new", 2))
        assert (txn.read(UNPARTITIONED).count(), store.read(UNPARTITIONED).count()) == (
            2,
            1,
        )
    assert old_snapshot.read(UNPARTITIONED).count() == 1
    assert tuples(
        store.snapshot().written_since(old_snapshot, UNPARTITIONED), "id"
    ) == [(2,)]


@pytest.mark.parametrize(
    "table", [UNPARTITIONED, DATE_PARTITIONED], ids=["same table", "other table"]
)
def test_concurrent_writer_aborts_transaction(spark, store, table):
    with pytest.raises(ConcurrentWriteError), store.transaction() as txn:
        txn.replace(UNPARTITIONED, make_labelled_df(spark, "mine", 1))
        Store(spark, store.root).replace(table, make_labelled_df(spark, "theirs", 2))
    assert tuples(store.read(table), "id", "label") == [(2, "theirs")]


def test_overlapping_transactions_from_one_writer_conflict_only_on_same_table(
    spark, store
):
    with store.transaction() as txn:
        txn.replace(UNPARTITIONED, make_labelled_df(spark, "outer", 1))
        store.replace(DATE_PARTITIONED, make_labelled_df(spark, "inner", 1))
    with pytest.raises(ConcurrentWriteError), store.transaction() as txn:
        txn.append(DATE_PARTITIONED, make_labelled_df(spark, "outer", 2))
        store.replace(DATE_PARTITIONED, make_labelled_df(spark, "inner", 3))
    assert tuples(
        store.read(UNPARTITIONED).union(store.read(DATE_PARTITIONED)), "id", "label"
    ) == [(1, "outer"), (3, "inner")]


def test_small_revisions_are_merged_on_read_until_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("adtally.sources.store.MAX_REVISION_FOLDERS", 2)
    table = replace(BUCKETED, revised_by=("id",))
    base_df = spark.range(20_000).selectExpr(
        "id", "NULL AS on", "md5(string(id)) AS label"
    )
    store.replace(table, base_df)
    base_folders = store.snapshot().folders(table)
    with store.transaction() as txn:
        txn.revise(table, make_labelled_df(spark, "first", 1, 2, 3, -1))
        txn.revise(
            table,
            make_labelled_df(spark, "second", 2),
            removed=make_labelled_df(spark, "", 3, 4),
        )
        txn.revise(table, make_labelled_df(spark, "third", 4))
    snapshot = store.snapshot()
    assert snapshot.folders(table) == base_folders
    expected = [(-1, "first"), (1, "first"), (2, "second"), (4, "third")]
    assert (
        tuples(snapshot.read(table).filter("id < 5 AND id <> 0"), "id", "label")
        == expected
    )
    assert (
        tuples(snapshot.find(table, 2), "label"),
        snapshot.find(table, 3).count(),
    ) == ([("second",)], 0)

    with store.transaction() as txn:
        txn.revise(table, base_df.filter("id >= 5"))
        txn.revise(table, make_labelled_df(spark, "last", 0))
    assert len(store.snapshot().all_folders()) == len(base_folders) + 1
    assert tuples(store.read(table).filter("id < 5"), "id", "label") == sorted(
        [*expected, (0, "last")]
    )
    assert store.read(table).count() == 20_000


def test_new_reader_sees_latest_commit(spark, store):
    for i in range(23):
        with store.transaction() as txn:
            txn.set_note(UNPARTITIONED, "number", i)
        assert Store(spark, store.root).snapshot().note(UNPARTITIONED, "number") == i


def test_date_range_read_prunes_partitions(spark, store):
    store.replace(DATE_PARTITIONED, make_labelled_df(spark, "x", *range(30)))
    df = store.read(DATE_PARTITIONED, date(2024, 11, 3), date(2024, 11, 4))
    assert {Path(path).parent.name for path in df.inputFiles()} == {
        "day=2024-11-03",
        "day=2024-11-04",
    }
    assert store.read(DATE_PARTITIONED, date(2024, 11, 9)).count() == 3


def test_upsert_rewrites_only_affected_partitions_and_keeps_files_sorted(spark, store):
    store.replace(DATE_PARTITIONED, make_labelled_df(spark, "old", 31, 1, 21, 2))
    old_files = set(store.read(DATE_PARTITIONED).inputFiles())
    with store.transaction() as txn:
        txn.upsert(DATE_PARTITIONED, make_labelled_df(spark, "new", 11))
    [rewritten_file] = set(store.read(DATE_PARTITIONED).inputFiles()) - old_files
    assert pq.ParquetFile(rewritten_file.removeprefix("file://")).read()[
        "id"
    ].to_pylist() == [1, 11, 21, 31]


def test_point_lookup_reads_one_bucket_regardless_of_reader_bucket_count(spark, store):
    store.replace(BUCKETED, make_labelled_df(spark, "x", *range(40)))
    result = Store(spark, store.root, buckets=7).snapshot().find(BUCKETED, 17)
    assert tuples(result, "id") == [(17,)]
    assert len(result.inputFiles()) == 1


def test_unused_folders_are_listed_but_not_deleted(spark, store):
    store.replace_all(
        {
            DATE_PARTITIONED: make_labelled_df(spark, "old", 1, 2),
            UNPARTITIONED: make_labelled_df(spark, "old", 1),
        }
    )
    old_folders = store.snapshot().all_folders()
    with store.transaction() as txn:
        txn.upsert(DATE_PARTITIONED, make_labelled_df(spark, "new", 2))
        txn.replace(UNPARTITIONED, make_labelled_df(spark, "new", 1))
    assert store.unused_folders() == []
    unused = store.unused_folders(min_age=timedelta())
    assert unused == sorted(set(old_folders) - set(store.snapshot().all_folders()))
    assert len(unused) == 2 and all(Path(folder).exists() for folder in unused)


def test_unused_folders_raises_for_parent_of_store_root(spark, store):
    store.replace(UNPARTITIONED, make_labelled_df(spark, "live", 1))
    with pytest.raises(MissingTableError):
        Store(spark, str(Path(store.root).parent)).unused_folders()


def test_stash_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in stash(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_checkpoints(spark):
    outer_df = stash(spark.range(3))
    with scratch_scope(spark):
        [files] = run_concurrently(spark, [lambda: stash(spark.range(3)).inputFiles()])
        paths = [Path(file.removeprefix("file://")) for file in files]
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
    assert outer_df.count() == 3


def test_release_deletes_only_checkpoints_and_result_outlives_intermediates(
    spark, tmp_path
):
    def input_files_exist(df) -> bool:
        return all(
            Path(file.removeprefix("file://")).exists() for file in df.inputFiles()
        )

    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    intermediates = []
    result = materialize_result(
        spark, lambda: intermediates.append(stash(source_df)) or intermediates[0]
    )
    assert result.count() == 3 and not input_files_exist(intermediates[0])
    release(source_df, result)
    assert input_files_exist(source_df) and not input_files_exist(result)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
