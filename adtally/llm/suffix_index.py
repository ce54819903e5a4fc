"""An incremental corpus index stored as log-structured levels of sparse suffix arrays.

Every new batch gets a suffix array, which is merge-scanned against each existing level. Levels with
the same number of batches are then merged, like carries in a binary counter. After n batches there are
at most log2(n) + 1 levels, and each suffix has been rewritten at most log2(n) times.

Indexing every suffix would take many times the corpus size. Instead, each window of ``length`` bytes selects
one suffix that starts inside it, by a hash of the bytes there (its minimizer). Identical windows select the
same suffix, so no long match is missed, and adjacent windows usually do too, so about one position in
85 is indexed. Suffixes are sorted by their first ``depth`` bytes. Those with equal prefixes are the *seeds*
of all long matches, and ``suffix_dedup`` extends them to the exact match boundaries.

Suffixes are hash-partitioned by prefix into *shards*. A level is a bucketed Spark table with one row
per shard, which holds its sorted suffixes as packed records. Scanning or merging levels is therefore a
shuffle-free merge join, and Spark moves whole arrays instead of individual suffixes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, xxhash64

from adtally.llm.arrays import duplicate_mask, merge_spans, run_start_mask
from adtally.llm.documents import KEY_TYPE, document_key, text_bytes
from adtally.llm.runtime import LOW_DISK_SETTINGS, Columns, map_batches, map_groups
from adtally.session import overridden
from adtally.sources.files import FileSystem, TemporaryFolder
from adtally.sources.scratch import release, get_checkpoint_dir, stash

MATCH_BYTES = 200
DEPTH_BYTES = 32
MAX_MATCH_BYTES = 2**16 - 1

BUCKET_TEXT_BYTES = 32 << 20
SHARDS_PER_BUCKET = 8

# Odd multiplier that hashes eight bytes to rank suffixes for minimizer selection.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)

# Periodic text, such as a long line of dashes, has a minimizer in every period. A text with this many times
# the expected number of minimizers is deduplicated against itself before it is indexed.
_PERIODIC_FACTOR = 2

# ``windows`` counts the consecutive windows that select a suffix. The first is at ``start``, ``lead`` bytes before it.
_POSITION_FIELDS = {"key": KEY_TYPE, "start": "int", "lead": "int", "windows": "int"}
_POSITION_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _POSITION_FIELDS.items()
)
_LEVEL_SCHEMA = "shard int, suffixes binary"

# Force bucketed scans of the levels, and reuse the sort order they were written in.
_LEVEL_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


@dataclass(frozen=True)
class _IndexLevel:
    """One level of the index. Its files can be removed only by the run that wrote them."""

    batches: int
    table: str
    path: str
    remove_files: Callable[[], object] = lambda: None


class SuffixIndex:
    """A suffix index built incrementally from batches of documents. Batches should be roughly equal in size.

    ``buckets`` is the number of files per level and of tasks per scan; allow one for each ``BUCKET_TEXT_BYTES`` of
    text that the index will hold. If ``folder`` is given, the index persists across sessions and resumes from its
    last committed batch. Otherwise, it is stored in scratch space until it is closed.
    """

    def __init__(
        self,
        spark: SparkSession,
        buckets: int,
        length: int = MATCH_BYTES,
        depth: int = DEPTH_BYTES,
        folder: str | None = None,
    ) -> None:
        if not 8 <= depth <= length <= MAX_MATCH_BYTES:
            raise ValueError(
                f"depth must be at least 8 and at most length, and length at most {MAX_MATCH_BYTES}"
            )
        self.spark = spark
        self.buckets = buckets
        self.length = length
        self.depth = depth
        self.shards = buckets * SHARDS_PER_BUCKET
        self._files = (
            FileSystem(spark, folder)
            if folder
            else TemporaryFolder(spark, get_checkpoint_dir(spark))
        )
        self._levels: list[_IndexLevel] = []
        self._seed_paths: list[str] = []
        self._resume()

    def level_sizes(self) -> list[int]:
        """Return the number of batches in each level, from oldest to newest."""
        return [level.batches for level in self._levels]

    def add(self, batch: DataFrame) -> None:
        """Index a batch of documents and record seeds for matches within the batch or with earlier batches."""
        with overridden(self.spark, LOW_DISK_SETTINGS | _LEVEL_SETTINGS):
            sort = partial(
                _sort_suffixes, length=self.length, depth=self.depth, shards=self.shards
            )
            runs = stash(
                map_batches(
                    batch.select(document_key(), text_bytes()), sort, _LEVEL_SCHEMA
                )
            )
            # Every level has a row for every shard, even an empty one, so inner joins between levels drop no shards.
            empty_shards = self.spark.range(self.shards).selectExpr("int(id)", "X''")
            partitioned_runs = (
                runs.filter("shard IS NOT NULL")
                .union(empty_shards)
                .repartition(self.buckets, "shard")
            )
            merge = partial(_merge_runs, depth=self.depth)
            level = self._write_level(
                map_groups(partitioned_runs, "shard", merge, _LEVEL_SCHEMA), 1
            )
            new_shards = self.spark.table(level.table).withColumn(
                "new_bytes", F.length("suffixes")
            )
            known_seeds = runs.filter("shard IS NULL").withColumn(
                "new_bytes", lit(None)
            )
            scan_input = self._followed_by(new_shards, self._levels).unionByName(
                known_seeds
            )
            seeds = map_batches(
                scan_input,
                partial(_merge_scan, depth=self.depth),
                f"prefix binary, {_POSITION_SCHEMA}",
            )
            seed_path, _ = self._files.subfolder("seeds")
            seeds.select(xxhash64("prefix").alias("seed"), *_POSITION_FIELDS).coalesce(
                self.buckets
            ).write.parquet(seed_path)
            release(runs)
            levels, superseded = self._merge_equal_levels([*self._levels, level])
        self._commit(levels, [*self._seed_paths, seed_path])
        for level in superseded:
            self.spark.sql(f"DROP TABLE {level.table}")
            level.remove_files()

    def seeds(self, since_batch: int = 0) -> DataFrame:
        """Return the position of every suffix that shares its prefix with one from batch ``since_batch`` or later.

        Some positions appear twice. A position with a null ``lead`` has no suffix: all its windows are
        already known to repeat within their own text.
        """
        reader = self.spark.read.schema(f"seed bigint, {_POSITION_SCHEMA}")
        recent = reader.parquet(*self._seed_paths[since_batch:])
        if not since_batch:
            return recent
        return recent.union(
            reader.parquet(*self._seed_paths[:since_batch]).join(
                recent, "seed", "left_semi"
            )
        )

    def close(self) -> None:
        """Drop the level tables from the session catalog, and delete the index if it is in scratch space."""
        while self._levels:
            self.spark.sql(f"DROP TABLE {self._levels.pop().table}")
        if isinstance(self._files, TemporaryFolder):
            self._files.remove()

    def _followed_by(self, shards: DataFrame, levels: list[_IndexLevel]) -> DataFrame:
        """Append the suffixes in ``levels`` to the matching rows of ``shards``."""
        combined = concat("suffixes", "more")
        for level in levels:
            level_shards = self.spark.table(level.table).withColumnRenamed(
                "suffixes", "more"
            )
            shards = (
                shards.join(level_shards.hint("merge"), "shard")
                .withColumn("suffixes", combined)
                .drop("more")
            )
        return shards

    def _merge_equal_levels(
        self, levels: list[_IndexLevel]
    ) -> tuple[list[_IndexLevel], list[_IndexLevel]]:
        """Compact equal-sized levels in a single pass. Return the resulting levels and the superseded ones."""
        *levels, newest = levels
        levels_to_merge, num_batches = [], newest.batches
        while levels and levels[-1].batches == num_batches:
            levels_to_merge.append(levels.pop())
            num_batches *= 2
        if not levels_to_merge:
            return [*levels, newest], []
        shards = self._followed_by(self.spark.table(newest.table), levels_to_merge)
        merged = map_batches(
            shards, partial(_merge_levels, depth=self.depth), _LEVEL_SCHEMA
        )
        return [*levels, self._write_level(merged, num_batches)], [
            newest,
            *levels_to_merge,
        ]

    def _write_level(self, shards: DataFrame, num_batches: int) -> _IndexLevel:
        level = _IndexLevel(
            num_batches, _generate_table_name(), *self._files.subfolder("level")
        )
        writer = shards.write.bucketBy(self.buckets, "shard").sortBy("shard")
        writer.saveAsTable(level.table, "parquet", path=level.path)
        return level

    def _commit(self, levels: list[_IndexLevel], seed_paths: list[str]) -> None:
        """Commit a batch by writing the state file that lists the index's folders."""
        state = {
            "shape": self._shape(),
            "levels": [(level.batches, level.path) for level in levels],
            "seeds": seed_paths,
        }
        self._files.create(
            self._state_path(len(seed_paths)), json.dumps(state).encode()
        )
        self._levels, self._seed_paths = levels, seed_paths

    def _resume(self) -> None:
        state_paths = list(
            takewhile(self._files.exists, map(self._state_path, count(1)))
        )
        if not state_paths:
            return
        state = json.loads(self._files.read_text(state_paths[-1]))
        if state["shape"] != self._shape():
            raise ValueError(
                f"the index in {self._files.root} was built with {state['shape']}"
            )
        self._levels = [
            _IndexLevel(num_batches, _generate_table_name(), path)
            for num_batches, path in state["levels"]
        ]
        self._seed_paths = state["seeds"]
        for level in self._levels:
            self.spark.sql(
                f"CREATE TABLE {level.table} ({_LEVEL_SCHEMA}) USING parquet"
                f" CLUSTERED BY (shard) SORTED BY (shard) INTO {self.buckets:d} BUCKETS LOCATION {level.path!r}"
            )

    def _shape(self) -> dict[str, int]:
        return {
            "buckets": self.buckets,
            "shards": self.shards,
            "length": self.length,
            "depth": self.depth,
        }

    def _state_path(self, num_batches: int) -> str:
        return f"{self._files.root}/batches-{num_batches:06d}.json"


def sample_suffixes(
    text: bytes, length: int, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each minimizer's position, the start of the first window that selects it, and its window count."""
    num_positions = len(text) - depth + 1
    minimizers = (
        np.ndarray(num_positions, "<u8", text, strides=(1,)) * _HASH_MULTIPLIER
        & ~_POSITION_MASK
    )
    minimizers |= np.arange(num_positions, dtype=np.uint64)
    num_covered = 1
    num_candidates = length - depth + 1
    while step := min(num_covered, num_candidates - num_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered = num_covered + step
    starts = np.flatnonzero(run_start_mask(minimizers))
    return (
        (minimizers[starts] & _POSITION_MASK).astype(np.int64),
        starts,
        np.diff(starts, append=len(minimizers)),
    )


def _record_dtype(depth: int) -> np.dtype:
    """Return the dtype of a packed suffix and its position. A ``lead`` of -1 represents null."""
    int_fields = [(name, "<i4") for name in ("checksum", "start", "lead", "windows")]
    return np.dtype(
        [("prefix", f"S{depth}"), ("doc_id", "<i8"), ("no_id", "?"), *int_fields]
    )


def _sort_suffixes(
    batch: pa.RecordBatch, length: int, depth: int, shards: int
) -> Iterator[Columns]:
    """Yield one sorted run per shard, plus rows with a null shard for positions already known to be seeds.

    Duplicate prefixes within a run become seeds immediately and keep only one entry, so no prefix can skew a shard.
    """
    sampled, known_duplicates = [], []
    for row, text in enumerate(batch["text"].to_pylist()):
        if len(text) < length:
            continue
        positions, starts, windows = sample_suffixes(text, length, depth)
        if len(starts) * (length - depth + 2) > 2 * _PERIODIC_FACTOR * len(text):
            unique_idx, spans = _deduplicate_segments(
                text, starts, starts + windows + length - 1
            )
            positions = positions[unique_idx]
            starts = starts[unique_idx]
            windows = windows[unique_idx]
            known_duplicates += [
                ([row], [b""], [start], [-1], [end - start - length + 1])
                for start, end in spans
            ]
        prefixes = np.ndarray(len(text) - depth + 1, f"S{depth}", text, strides=(1,))[
            positions
        ]
        sampled.append(
            (np.full(len(starts), row), prefixes, starts, positions - starts, windows)
        )
    if known_duplicates:
        yield {
            "shard": [None],
            "suffixes": [
                _pack_records(known_duplicates, batch["key"], depth).tobytes()
            ],
        }
    if sampled:
        suffixes = _sort_records(_pack_records(sampled, batch["key"], depth))
        yield {
            "shard": [None],
            "suffixes": [
                suffixes.compress(duplicate_mask(suffixes["prefix"])).tobytes()
            ],
        }
        yield _shard_suffixes(
            suffixes.compress(run_start_mask(suffixes["prefix"])), depth, shards
        )


def _pack_records(chunks: list[tuple], keys: pa.StructArray, depth: int) -> np.ndarray:
    """Pack chunks of five columns (row index in ``keys``, prefix, start, lead, windows) into suffix records."""
    rows, *columns = map(np.concatenate, zip(*chunks))
    ids, checksums = keys.flatten()
    records = np.empty(len(rows), _record_dtype(depth))
    for name, column in zip(("prefix", "start", "lead", "windows"), columns):
        records[name] = column
    for name, column in {
        "doc_id": ids.fill_null(0),
        "no_id": ids.is_null(),
        "checksum": checksums,
    }.items():
        records[name] = column.to_numpy(zero_copy_only=False)[rows]
    return records


def _sort_records(suffixes: np.ndarray) -> np.ndarray:
    """Sort records by prefix, using a stable sort that merges already sorted runs."""
    return suffixes.take(np.argsort(suffixes["prefix"], kind="stable"))


def _shard_suffixes(suffixes: np.ndarray, depth: int, shards: int) -> Columns:
    """Partition suffixes into shards by a hash of their full prefix, preserving their order."""
    hashes = np.zeros(len(suffixes), np.uint64)
    for offset in (*range(0, depth - 8, 8), depth - 8):
        hashes = (
            hashes
            ^ np.ndarray(len(suffixes), "<u8", suffixes, offset, suffixes.strides)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    shard_ids = (hashes % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    offsets = (np.append(shard_starts, len(order)) * suffixes.itemsize).tolist()
    packed = suffixes.take(order).tobytes()
    return {
        "shard": shard_ids[order[shard_starts]],
        "suffixes": [packed[start:end] for start, end in pairwise(offsets)],
    }


def _merge_runs(runs: pa.Table, depth: int) -> Columns:
    suffixes = np.frombuffer(
        b"".join(runs["suffixes"].to_pylist()), _record_dtype(depth)
    )
    return {"shard": runs["shard"][:1], "suffixes": [_sort_records(suffixes).tobytes()]}


def _merge_levels(batch: pa.RecordBatch, depth: int) -> Iterator[Columns]:
    """Sort each shard and deduplicate it by prefix. This is safe as all duplicates are already recorded as seeds."""
    for shard, packed in zip(batch["shard"].to_pylist(), batch["suffixes"].to_pylist()):
        suffixes = _sort_records(np.frombuffer(packed, _record_dtype(depth)))
        yield {
            "shard": [shard],
            "suffixes": [
                suffixes.compress(run_start_mask(suffixes["prefix"])).tobytes()
            ],
        }


def _merge_scan(batch: pa.RecordBatch, depth: int) -> Iterator[Columns]:
    """Yield each row's suffixes whose prefix is duplicated and occurs in the row's first ``new_bytes`` bytes.

    A row with a null ``new_bytes`` contains only seeds and is not filtered.
    """
    for packed, new_bytes in zip(
        batch["suffixes"].to_pylist(), batch["new_bytes"].to_pylist()
    ):
        seeds = np.frombuffer(packed, _record_dtype(depth))
        if new_bytes is not None:
            order = np.argsort(seeds["prefix"], kind="stable")
            prefixes = seeds["prefix"][order]
            is_run_start = run_start_mask(prefixes)
            has_new = (order[is_run_start] * seeds.itemsize < new_bytes)[
                is_run_start.cumsum() - 1
            ]
            seeds = seeds.take(order[has_new & duplicate_mask(prefixes)])
        columns = {
            name: np.ascontiguousarray(seeds[name]) for name in seeds.dtype.names
        }
        key_arrays = [
            pa.array(columns["doc_id"], mask=columns["no_id"]),
            pa.array(columns["checksum"]),
        ]
        yield {
            "prefix": pa.Array.from_buffers(
                pa.binary(depth), len(seeds), [None, pa.py_buffer(columns["prefix"])]
            ),
            "key": pa.StructArray.from_arrays(key_arrays, ["doc_id", "checksum"]),
            "start": columns["start"],
            "lead": pa.array(columns["lead"], mask=columns["lead"] < 0),
            "windows": columns["windows"],
        }


def _deduplicate_segments(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the index of each distinct segment's first occurrence, and the merged spans of all repeated segments."""
    seen: dict[bytes, int] = {}
    first_idx = np.array(
        [
            seen.setdefault(text[start:end], i)
            for i, (start, end) in enumerate(zip(starts, ends))
        ]
    )
    is_duplicate = np.bincount(first_idx)[first_idx] > 1
    return np.unique(first_idx), merge_spans(starts[is_duplicate], ends[is_duplicate])


def _generate_table_name() -> str:
    return f"suffix_level_{uuid.uuid4().hex}"
