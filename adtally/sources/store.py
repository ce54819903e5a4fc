"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place loses the table if the job fails partway through. Instead, every
write goes to a new folder, and a small versioned JSON manifest lists the folders of each table::

    <root>/_commits/0000000007.json
    <root>/ad_events/<write id>/day=2024-11-01/part-*.parquet

Publishing the manifest commits the write. Until then readers see the previous version, and a failed
job leaves only unreferenced folders. A store supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timedelta, timezone
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from adtally.session import run_concurrently
from adtally.sources import revisions
from adtally.sources.files import FileSystem
from adtally.sources.layout import (
    NULL_DAY_PARTITION,
    UNPARTITIONED,
    partition_expr,
    write_files,
)
from adtally.sources.scratch import cached, scratch_path
from adtally.tables import Table

BUCKET_BYTES = 128 << 20
MAX_REVISION_FOLDERS = 32


class MissingTableError(LookupError):
    """A table or export was read before any job had written it."""


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the store. Nothing was committed, so the job is safe to retry."""


@dataclass
class _ManifestEntry:
    """A table's state in a commit: its bucket count, partition folders, job metadata and revision folders."""

    buckets: int
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    revisions: list[str] = field(default_factory=list)


class Snapshot:
    """A read-only view of a store as of one commit. It remains readable after later commits."""

    def __init__(
        self, spark: SparkSession, root: str, entries: dict[str, _ManifestEntry]
    ) -> None:
        self.spark = spark
        self.root = root
        self._entries = entries

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return table.name in self._entries

    def read(
        self, table: Table, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the table. An optional inclusive date range prunes partitions before their files are listed."""
        if not (first_day or last_day):
            return self._revised(
                table,
                self._scan(table, list(chain(*self.folders(table).values()))),
                lit(True),
            )
        if not table.day_of:
            raise ValueError(f"{table.name} is not stored by day")
        first = str(first_day or date.min)
        last = str(last_day or date.max)
        return self.read_days(
            table,
            [
                day
                for day in self.folders(table)
                if day != NULL_DAY_PARTITION and first <= day <= last
            ],
        )

    def read_partitions(
        self, table: Table, partitions: Iterable[str | date]
    ) -> DataFrame:
        """Read the given day or bucket partitions."""
        entry = self._entry(table.name)
        names = list(map(str, partitions))
        base_df = self._scan(
            table, [folder for name in names for folder in entry.folders.get(name, ())]
        )
        if not entry.revisions:
            return base_df
        return self._revised(
            table, base_df, partition_expr(table, entry.buckets).isin(names)
        )

    def read_days(self, table: Table, days: Iterable[str | date]) -> DataFrame:
        """Read only the partitions for the given days."""
        return self.read_partitions(table, days)

    def stream(self, table: Table) -> DataFrame:
        """Return a streaming DataFrame over the table's files in this snapshot."""
        if self._entry(table.name).revisions:
            raise ValueError(
                f"{table.name} has revised rows, so its files cannot be streamed"
            )
        folders = (
            ",".join(chain(*self.folders(table).values())) or f"{table.name}/nothing"
        )
        return self.spark.readStream.schema(table.schema).parquet(
            f"{self.root}/{{{folders}}}/*.parquet"
        )

    def written_since(self, previous: Snapshot, table: Table) -> DataFrame:
        """Read the files added since the ``previous`` snapshot. After appends only, these are just the new rows."""
        previous_folders = (
            set(chain(*previous.folders(table).values()))
            if previous.exists(table)
            else set()
        )
        return self._scan(
            table,
            [
                folder
                for folder in chain(*self.folders(table).values())
                if folder not in previous_folders
            ],
        )

    def read_around(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read the existing day or bucket partitions that ``rows`` map to."""
        return self.read_partitions(table, self._partitions_touched(table, rows))

    def find(self, table: Table, entity_id: int) -> DataFrame:
        """Look up the rows for one id in a bucketed table, scanning only that id's bucket."""
        key_df = self.spark.range(1).select(lit(entity_id).alias(table.bucket_of))
        return self.read_around(table, key_df).filter(col(table.bucket_of) == entity_id)

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Return each partition's folders, relative to the root. They change on every write to the partition."""
        return dict(self._entry(table.name).folders)

    def all_folders(self) -> list[str]:
        """Return the full path of every table and export folder that this snapshot references."""
        folders = chain(
            *[
                chain(entry.revisions, *entry.folders.values())
                for entry in self._entries.values()
            ]
        )
        return sorted(f"{self.root}/{folder}" for folder in folders)

    def note(self, table: Table, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the table, such as the last applied batch id."""
        return (
            self._entries[table.name].notes.get(name, default)
            if self.exists(table)
            else default
        )

    def export_path(self, name: str) -> str:
        """Return the folder that contains an export's current files."""
        return f"{self.root}/{self._entry(name).folders[UNPARTITIONED][0]}"

    def read_export(
        self, name: str, read_fn: Callable[[SparkSession, str, StructType], DataFrame]
    ) -> DataFrame:
        """Read an export with ``read_fn``, using the schema that it was written with."""
        schema = StructType.fromJson(self._entry(name).notes["schema"])
        return read_fn(self.spark, self.export_path(name), schema)

    def _revised(
        self, table: Table, base_df: DataFrame, revision_filter: Column
    ) -> DataFrame:
        folders = self._entry(table.name).revisions
        if not folders:
            return base_df
        return revisions.apply_revisions(
            table,
            base_df,
            self._scan(revisions.revision_table_for(table), folders).filter(
                revision_filter
            ),
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        return self.spark.read.schema(table.schema).parquet(
            *[f"{self.root}/{folder}" for folder in folders]
        )

    def _entry(self, name: str) -> _ManifestEntry:
        if name not in self._entries:
            raise MissingTableError(f"{name} has not been written to {self.root}")
        return self._entries[name]

    def _partitions_touched(self, table: Table, rows: DataFrame) -> list[str]:
        entry = self._entry(table.name)
        if not entry.folders or UNPARTITIONED in entry.folders:
            return list(entry.folders)
        return [
            name
            for (name,) in rows.select(partition_expr(table, entry.buckets))
            .distinct()
            .collect()
        ]


class Transaction(Snapshot):
    """Pending changes to any number of tables, visible only to this transaction until committed.

    Every write creates its table if it does not exist. Threads may write different tables concurrently.
    """

    def __init__(self, base: Snapshot, fs: FileSystem, buckets: int) -> None:
        super().__init__(base.spark, base.root, copy.deepcopy(base._entries))
        self.base = base
        self._files = fs
        self._buckets = buckets

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._entries.setdefault(table.name, _ManifestEntry(self._buckets))

    def clear(self, table: Table) -> None:
        """Truncate the table and reset its metadata."""
        self._entries[table.name] = _ManifestEntry(self._buckets)

    def revert(self, *tables: Table) -> None:
        """Roll back this transaction's changes to the given tables, which must have existed before it."""
        self._entries.update(
            {
                table.name: copy.deepcopy(self.base._entry(table.name))
                for table in tables
            }
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self.clear(table)
        self.append(table, rows)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` without rewriting existing files."""
        self.replace_partitions(table, rows, ())

    def replace_partitions(
        self, table: Table, rows: DataFrame, partitions: Collection[str | date]
    ) -> None:
        """Drop the given day or bucket partitions and append ``rows``. Other partitions keep their files."""
        self.create(table)
        entry = self._entries[table.name]
        if entry.revisions:
            raise ValueError(
                f"{table.name} has revised rows, so it can only be revised further or replaced whole"
            )
        folder = _unique_folder_name(table.name)
        write_files(table, rows, f"{self.root}/{folder}", entry.buckets)
        new_folders = {UNPARTITIONED: folder}
        if table.day_of or table.bucket_of or table.part_of:
            paths = self._files.subfolders(f"{self.root}/{folder}")
            new_folders = {
                path.rpartition("=")[2]: path.removeprefix(f"{self.root}/")
                for path in paths
            }
        for partition in partitions:
            entry.folders.pop(str(partition), None)
        for partition, path in new_folders.items():
            entry.folders[partition] = [*entry.folders.get(partition, ()), path]

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite only the partitions affected by ``rows`` with ``merge_fn(existing rows, rows)``."""
        self.create(table)
        if not self.folders(table):
            self.append(table, merge_fn(table.empty(self.spark), rows))
            return
        with cached(rows):
            affected_partitions = self._partitions_touched(table, rows)
            self.replace_partitions(
                table,
                merge_fn(self.read_partitions(table, affected_partitions), rows),
                affected_partitions,
            )

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert ``rows``, replacing existing rows with the same key. ``rows`` must be unique by key."""

        def upsert_by_key(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return existing_df.join(
                incoming_df, list(table.key), "left_anti"
            ).unionByName(incoming_df)

        self.merge(table, table.conform(rows), upsert_by_key)

    def revise(
        self, table: Table, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing all rows with the same ``revised_by`` key, and delete the ``removed`` keys.

        Only the delta is written (merge-on-read). Revisions are compacted into the base files once they
        exceed half the base size, so a row is rewritten a few times overall rather than once per batch.
        """
        self.create(table)
        entry = self._entries[table.name]
        revision_table = revisions.revision_table_for(table)
        if entry.revisions and 2 * self._size(entry.revisions) > (
            base_size := self._size(chain(*entry.folders.values()))
        ):
            current_df = self.read(table)
            old_partitions = list(entry.folders)
            entry.buckets, entry.revisions = (
                max(entry.buckets, base_size // BUCKET_BYTES),
                [],
            )
            self.replace_partitions(table, current_df, old_partitions)
        elif len(entry.revisions) >= MAX_REVISION_FOLDERS:
            compacted_df = revisions.get_latest_revisions(
                table, self._scan(revision_table, entry.revisions)
            ).withColumn("_revision", lit(0))
            entry.revisions = [self._write_revision(revision_table, compacted_df)]
        if not entry.folders:
            self.append(table, rows)
            return
        revision_df = revisions.as_revision(
            rows, rows.limit(0) if removed is None else removed, len(entry.revisions)
        )
        entry.revisions.append(self._write_revision(revision_table, revision_df))

    def export(
        self, name: str, rows: DataFrame, write_fn: Callable[[DataFrame, str], None]
    ) -> None:
        """Replace the export ``name`` with the files written by ``write_fn(rows, new folder)``."""
        folder = _unique_folder_name(name)
        write_fn(rows, f"{self.root}/{folder}")
        self._entries[name] = _ManifestEntry(
            1, {UNPARTITIONED: [folder]}, {"schema": rows.schema.jsonValue()}
        )

    def set_note(self, table: Table, name: str, value: Any) -> None:
        """Set a small JSON metadata value, committed atomically with the table's rows."""
        self.create(table)
        self._entries[table.name].notes[name] = value

    def _write_revision(self, revision_table: Table, rows: DataFrame) -> str:
        folder = _unique_folder_name(revision_table.name)
        write_files(revision_table, rows.hint("rebalance"), f"{self.root}/{folder}", 1)
        return folder

    def _size(self, folders: Iterable[str]) -> int:
        return sum(self._files.size(f"{self.root}/{folder}") for folder in folders)


class Store:
    """A folder of tables and exports on any file system that Spark can write to.

    ``buckets`` is the initial partition count of a bucketed table and defaults to one per cluster
    core. Any number of processes may read, but only one ``Store`` may write to a folder at a time.
    Its threads may commit to different tables concurrently.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._buckets = buckets
        self._files = FileSystem(spark, self.root)
        self._lock = threading.RLock()
        self._version = 0
        self._own_commits = 0
        self._entries: dict[str, _ManifestEntry] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store in scratch space that lasts for the lifetime of the application."""
        return cls(spark, scratch_path(spark, "store"))

    def has_commits(self) -> bool:
        """Return whether the store has at least one commit."""
        return self._files.exists(self._commit_path(1))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        with self._lock:
            latest_version = self._latest_version()
            if latest_version != self._version:
                manifest = json.loads(
                    self._files.read_text(self._commit_path(latest_version))
                )
                self._entries = {
                    name: _ManifestEntry(**entry) for name, entry in manifest.items()
                }
                self._version = latest_version
            return Snapshot(self.spark, self.root, self._entries)

    def read(
        self, table: Table, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the table as of the latest commit, optionally limited to an inclusive date range."""
        return self.snapshot().read(table, first_day, last_day)

    def read_days(self, table: Table, days: Iterable[date]) -> DataFrame:
        """Read the given days as of the latest commit."""
        return self.snapshot().read_days(table, days)

    def read_all(self, *tables: Table) -> dict[Table, DataFrame]:
        """Read several tables from the same snapshot, listing their files concurrently."""
        snapshot = self.snapshot()
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, [partial(snapshot.read, table) for table in tables]
                ),
            )
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` in its own commit."""
        with self.transaction() as txn:
            txn.replace(table, rows)

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently in a single commit."""
        with self.transaction() as txn:
            run_concurrently(
                self.spark,
                [partial(txn.replace, *item) for item in dfs_by_table.items()],
            )

    def export_all(
        self,
        dfs_by_name: Mapping[str, DataFrame],
        write_fn: Callable[[DataFrame, str], None],
    ) -> None:
        """Overwrite several exports concurrently in a single commit."""
        with self.transaction() as txn:
            run_concurrently(
                self.spark,
                [partial(txn.export, *item, write_fn) for item in dfs_by_name.items()],
            )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits atomically when the block exits, or is discarded if it raises."""
        with self._lock:
            base = self.snapshot()
            external_commits = self._version - self._own_commits
        txn = Transaction(
            base,
            self._files,
            self._buckets or self.spark.sparkContext.defaultParallelism,
        )
        yield txn
        self._commit(base._entries, txn._entries, external_commits)

    def unused_folders(self, min_age: timedelta = timedelta(days=1)) -> list[str]:
        """List the orphaned folders left by superseded or failed writes. The store never deletes them.

        They are safe to delete once no reader holds an older snapshot. Writes started less than ``min_age``
        ago are excluded, because their job may still be running.
        """
        if not self.has_commits():
            raise MissingTableError(
                f"{self.root} is not a store: nothing has been committed to it"
            )
        referenced = set(self.snapshot().all_folders())
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        table_folders = [
            folder
            for folder in self._files.subfolders(self.root)
            if not folder.startswith(f"{self.root}/_")
        ]
        cutoff = _utc_timestamp(ago=min_age)
        unused = []
        for write_folder in chain(*map(self._files.subfolders, table_folders)):
            if write_folder.rpartition("/")[2].partition("-")[0] > cutoff:
                continue
            folders = (
                self._files.subfolders(write_folder)
                if write_folder in referenced_parents
                else [write_folder]
            )
            unused += [folder for folder in folders if folder not in referenced]
        return sorted(unused)

    def _commit(
        self,
        before: dict[str, _ManifestEntry],
        after: dict[str, _ManifestEntry],
        external_commits: int,
    ) -> None:
        changed = {
            name: entry for name, entry in after.items() if entry != before.get(name)
        }
        if not changed:
            return
        with self._lock:
            current = self.snapshot()._entries
            has_conflict = any(
                current.get(name) != before.get(name) for name in changed
            )
            if has_conflict or self._version - self._own_commits != external_commits:
                raise ConcurrentWriteError(
                    f"another job wrote to {self.root} while this one was running"
                )
            entries = {
                name: asdict(entry) for name, entry in {**current, **changed}.items()
            }
            self._files.create(
                self._commit_path(self._version + 1), json.dumps(entries).encode()
            )
            self._own_commits += 1

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = self._version, 1
        while step:
            if self._files.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"


def _unique_folder_name(name: str) -> str:
    return f"{name}/{_utc_timestamp()}-{uuid.uuid4().hex[:12]}"


def _utc_timestamp(ago: timedelta = timedelta()) -> str:
    return f"{datetime.now(timezone.utc) - ago:%Y%m%dT%H%M%S}"
