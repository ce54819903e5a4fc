"""Remove word sequences that occur in an earlier document, using Rabin-Karp hashes of sliding windows.

Each window gets a 96-bit rolling hash, which makes even one collision unlikely in 100 TB of text.
Spark shuffles the windows by hash so that duplicates land in the same small bucket. There are about
as many windows as words, so they are shuffled as packed records instead of one row each.

Each batch of documents is deduplicated locally first, leaving only the earliest document's windows for
each hash. A passage shared by a third of all documents therefore reaches its bucket once per batch. The
bucket is streamed and deduplicated in the same way, so a skewed bucket needs no extra memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, length

from adtally.llm.arrays import (
    duplicate_mask,
    merge_spans,
    split_around_spans,
    concat_ranges,
    run_start_mask,
)
from adtally.llm.documents import (
    SPANS_TYPE,
    document_key,
    apply_document_edits,
    text_bytes,
)
from adtally.llm.runtime import (
    Columns,
    run_with_disk_cleanup,
    map_batches,
    make_row_udf,
    stream_groups,
)
from adtally.session import shuffle_partitions
from adtally.sources.scratch import stash

WINDOW_WORDS = 13
NUM_PASSES = 2
TEXT_BYTES_PER_BUCKET = 4 << 20

# A bucket flushes its duplicates each time this many new windows arrive. A typical bucket has fewer in total.
WINDOWS_PER_COUNT = 1 << 20

# Two odd bases for polynomials modulo 2 ** 64. The first gives 64 bits of a window's hash, the second 32.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

_WINDOW_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("more_hash", "<u4"),
        ("start", "<i4"),
        ("doc_id", "<i8"),
        ("checksum", "<i4"),
    ]
)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def remove_repeated_windows(
    docs: DataFrame, window_words: int = WINDOW_WORDS, passes: int = NUM_PASSES
) -> DataFrame:
    """Remove from each ``text`` the words covered by a window that also occurs in a document with a smaller id.

    Adds ``n_words``, the word count before removal, and ``removed``, the merged spans of word positions.
    Words are split on ASCII whitespace, and the remaining text keeps its spacing. The hashes are processed
    in ``passes`` passes: each one rereads the texts, but needs only its share of the shuffle disk space.

    Null or empty texts and texts shorter than a window are unchanged. Rows with the same id are not deduplicated
    against each other, and rows with a null id are excluded from matching. Every input row is returned.
    """
    if window_words < 1 or passes < 1:
        raise ValueError("window_words and passes must be at least 1")
    spark = docs.sparkSession
    duplicate_starts = run_with_disk_cleanup(
        spark, partial(_find_duplicate_starts, docs, window_words, passes)
    )
    return_type = f"struct<text: string, n_words: bigint, removed: {SPANS_TYPE}>"
    remove_udf = make_row_udf(
        spark, partial(_remove_windows, size=window_words), return_type
    )
    return apply_document_edits(
        docs,
        duplicate_starts,
        lambda text, starts: remove_udf(text.cast("binary"), starts),
    )


def rolling_hashes(values: np.ndarray, size: int, base: int) -> np.ndarray:
    """Compute the polynomial hash of every window of ``size`` values, each in constant time from prefix sums."""
    powers = np.full(len(values), base, np.uint64).cumprod()
    prefix_sums = np.append(np.uint64(0), (values * powers).cumsum())
    window_sums = prefix_sums[size:] - prefix_sums[:-size]
    return (
        window_sums
        * np.full(len(window_sums), pow(base, -1, 2**64), np.uint64).cumprod()
    )


def _find_duplicate_starts(docs: DataFrame, size: int, passes: int) -> DataFrame:
    """Return the ``key`` of each document with duplicate windows, and their start positions as ``found``."""
    texts = (
        docs.filter(col("doc_id").isNotNull())
        .select(document_key(), text_bytes())
        .select("key.*", "text")
    )
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 1
    buckets = math.ceil(total_bytes / passes / TEXT_BYTES_PER_BUCKET)
    # Each pass shuffles about twice the size of the texts. Give every task the same number of buckets.
    tasks = min(buckets, 2 * shuffle_partitions(docs.sparkSession))
    buckets = tasks * round(buckets / tasks)
    # A window's target bucket depends on its batch, so a retried task must produce the same batches.
    texts = texts.sortWithinPartitions("doc_id", "checksum")
    pass_results = []
    for pass_idx in range(passes):
        assign_buckets = partial(
            _bucket_windows, size=size, buckets=buckets, passes=passes, turn=pass_idx
        )
        bucketed = map_batches(
            texts, assign_buckets, "bucket int, settled boolean, windows binary"
        ).repartitionById(tasks, "bucket")
        find_duplicates = partial(_find_bucket_duplicates, step=WINDOWS_PER_COUNT)
        pass_results.append(
            stash(
                stream_groups(
                    bucketed,
                    "bucket",
                    find_duplicates,
                    "doc_id bigint, checksum int, start int",
                )
            )
        )
    starts = (
        reduce(DataFrame.union, pass_results)
        .repartition("doc_id")
        .groupBy("doc_id", "checksum")
    )
    return starts.agg(collect_set("start").alias("found")).selectExpr(
        "struct(doc_id, checksum) AS key", "found"
    )


def _bucket_windows(
    batch: pa.RecordBatch, size: int, buckets: int, passes: int, turn: int
) -> Iterator[Columns]:
    """Pack the windows of pass ``turn`` by bucket. Known duplicates, marked ``settled``, go to an arbitrary bucket."""
    windows = _hash_windows(batch, size)
    windows = windows.compress(windows["more_hash"] % passes == turn)
    is_duplicate = _occurs_in_earlier_document(windows)
    duplicates_bucket = batch["doc_id"][0].as_py() % buckets
    yield {
        "bucket": [duplicates_bucket],
        "settled": [True],
        "windows": [windows.compress(is_duplicate).tobytes()],
    }
    windows = windows.compress(~is_duplicate)
    bucket_ids = windows["more_hash"] // passes % buckets
    order = np.argsort(bucket_ids, kind="stable")
    windows, bucket_ids = windows.take(order), bucket_ids[order]
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    packed = [part.tobytes() for part in np.split(windows, bucket_starts)[1:]]
    yield {
        "bucket": bucket_ids[bucket_starts],
        "settled": [False] * len(packed),
        "windows": packed,
    }


def _hash_windows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    texts = batch["text"].to_pylist()
    hashes_by_text = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in texts
    ]
    word_hashes = np.concatenate(hashes_by_text)
    lengths = np.array(list(map(len, hashes_by_text)))
    counts = np.maximum(lengths - size + 1, 0)
    offsets = lengths.cumsum() - lengths
    valid_starts = concat_ranges(offsets, counts)
    windows = np.empty(len(valid_starts), _WINDOW_DTYPE)
    windows["hash"] = rolling_hashes(word_hashes, size, HASH_BASES[0])[valid_starts]
    windows["more_hash"] = (
        rolling_hashes(word_hashes, size, HASH_BASES[1])[valid_starts] >> 32
    )
    windows["start"] = valid_starts - offsets.repeat(counts)
    windows["doc_id"] = batch["doc_id"].to_numpy().repeat(counts)
    windows["checksum"] = batch["checksum"].to_numpy().repeat(counts)
    return windows


def _occurs_in_earlier_document(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs in ``windows`` with a smaller document id."""
    order = np.argsort(windows["hash"])
    order = order[duplicate_mask(windows["hash"][order])]
    order = order[
        np.lexsort([windows[name][order] for name in ("doc_id", "more_hash", "hash")])
    ]
    candidates = windows.take(order)
    is_run_start = run_start_mask(candidates["hash"], candidates["more_hash"])
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[order] = (
        candidates["doc_id"]
        > candidates["doc_id"][is_run_start][is_run_start.cumsum() - 1]
    )
    return is_duplicate


def _find_bucket_duplicates(
    bucket: Iterator[pa.RecordBatch], step: int
) -> Iterator[Columns]:
    """Yield the positions of a bucket's duplicate windows, deduplicating the buffer every ``step`` windows."""
    buffer, pending_count = [], 0
    for batch in bucket:
        is_known_duplicate = batch["settled"].to_numpy(zero_copy_only=False)
        yield _to_position_columns(
            _unpack_windows(batch["windows"].filter(is_known_duplicate).to_pylist())
        )
        packed = batch["windows"].filter(~is_known_duplicate).to_pylist()
        buffer += packed
        pending_count += sum(map(len, packed)) // _WINDOW_DTYPE.itemsize
        if pending_count >= step:
            duplicates, earliest = _split_duplicates(buffer)
            buffer, pending_count = [earliest.tobytes()], 0
            yield _to_position_columns(duplicates)
    yield _to_position_columns(_split_duplicates(buffer)[0])


def _split_duplicates(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    windows = _unpack_windows(packed)
    is_duplicate = _occurs_in_earlier_document(windows)
    return windows.compress(is_duplicate), windows.compress(~is_duplicate)


def _unpack_windows(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), _WINDOW_DTYPE)


def _to_position_columns(windows: np.ndarray) -> Columns:
    return {
        name: np.ascontiguousarray(windows[name])
        for name in ("doc_id", "checksum", "start")
    }


def _remove_windows(text: bytes | None, starts: list[int] | None, size: int) -> tuple:
    if text is None:
        return None, 0, []
    in_word = _IS_WORD_BYTE[np.frombuffer(b" " + text, np.uint8)]
    offsets = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
    spans = merge_spans(np.array(starts), np.array(starts) + size) if starts else []
    remaining_parts = split_around_spans(
        text, [(offsets[start], offsets[end]) for start, end in spans]
    )
    return b"".join(remaining_parts).decode(errors="replace"), len(offsets) - 1, spans
