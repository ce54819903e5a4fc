"""Exact substring deduplication: remove every long byte string that repeats in a corpus (Lee et al., 2022).

Documents are added in batches to a ``SuffixIndex``, which yields the seeds of all long matches. Each seed
maps to a *segment* of text (the ``stretch`` column): the windows that selected its suffix, spanning at most
twice the match length. Only those segments are reread. They are deduplicated, then sorted forwards and
backwards from the seed, so the longest common prefix (LCP) of neighbours gives the extent of each match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    lit,
    percentile_approx,
    pmod,
)

from adtally.llm.arrays import duplicate_mask, merge_spans, split_around_spans
from adtally.llm.documents import (
    KEY_TYPE,
    SPANS_TYPE,
    document_key,
    apply_document_edits,
    text_bytes,
)
from adtally.llm.runtime import (
    Columns,
    run_with_disk_cleanup,
    map_batches,
    map_groups,
    make_row_udf,
)
from adtally.llm.suffix_index import (
    BUCKET_TEXT_BYTES,
    DEPTH_BYTES,
    MATCH_BYTES,
    SuffixIndex,
)
from adtally.sources.scratch import stash

NUM_BATCHES = 4
HOT_SEED_THRESHOLD = 1024
SEGMENTS_PER_SCAN = 4096
PARTS_PER_SEGMENT = 6

_MATCH_RANGE_SCHEMA = "digest binary, first int, last int"


def remove_long_repeats(
    docs: DataFrame, length: int = MATCH_BYTES, batches: int = NUM_BATCHES
) -> DataFrame:
    """Remove every byte covered by a window of ``length`` bytes that also occurs at another position.

    All occurrences are removed, including overlapping ones and those within one document. Documents are
    indexed in ``batches`` id ranges, which does not affect the result. See ``remove_spans`` for the columns.

    Null or empty texts and texts shorter than ``length`` are unchanged. Each row is a separate document
    regardless of its id, so duplicate rows match each other and lose their text. Every input row is returned.
    """

    def find_matches() -> DataFrame:
        total_bytes = docs.agg(F.sum(F.length(text_bytes()))).first()[0] or 0
        buckets = max(
            math.ceil(total_bytes / BUCKET_TEXT_BYTES),
            spark.sparkContext.defaultParallelism,
        )
        with closing(
            SuffixIndex(spark, buckets, length, min(length, DEPTH_BYTES))
        ) as index:
            for batch in _split_by_id_range(docs, batches):
                index.add(batch)
            return find_duplicate_spans(index, docs)

    spark = docs.sparkSession
    return remove_spans(docs, run_with_disk_cleanup(spark, find_matches))


def find_duplicate_spans(
    index: SuffixIndex,
    docs: DataFrame,
    since_batch: int = 0,
    crowded: int = HOT_SEED_THRESHOLD,
) -> DataFrame:
    """Return the duplicate byte spans (``found``) per document ``key``. ``docs`` must be all indexed documents.

    Matches that involve only batches before ``since_batch`` may be omitted. A hot seed with more than
    ``crowded`` distinct segments, such as a common line, is too large to sort in one task. Its segments
    are split into parts with longer seeds, with the same result. The result stays valid after the index is closed.
    """
    length = index.length
    depth = index.depth
    seeds = index.seeds(since_batch)
    seeds, known_duplicates = seeds.filter("lead IS NOT NULL"), stash(
        seeds.filter("lead IS NULL")
    )
    # Pack each position into a long, as collect_set is much faster on longs than on structs.
    packed_position = expr(
        "shiftleft(bigint(start), 32) + shiftleft(bigint(lead), 16) + windows"
    )
    positions = seeds.groupBy("key").agg(collect_set(packed_position).alias("places"))
    docs_with_seeds = docs.select(document_key(), text_bytes()).join(
        positions.hint("merge"), "key"
    )
    schema = f"key {KEY_TYPE}, start int, digest binary, lead int, stretch binary"
    segments = stash(
        map_batches(docs_with_seeds, partial(_extract_segments, length=length), schema)
    )
    match_ranges = _find_match_ranges(
        segments.withColumn("copies", lit(1)), length, depth, crowded
    )

    duplicates = segments.join(match_ranges.hint("merge"), "digest").select(
        "key", "start", "first", "last"
    )
    duplicates = duplicates.union(
        known_duplicates.selectExpr("key", "start", "0", "windows - 1")
    )
    span = expr(f"struct(start + first AS start, start + last + {length:d} AS end)")
    return duplicates.groupBy("key").agg(collect_set(span).alias("found"))


def remove_spans(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Remove the spans returned by ``find_duplicate_spans`` from the documents.

    Adds ``n_bytes`` (the size before removal), ``removed`` (the merged spans) and ``kept`` (the remaining
    bytes). A match can begin or end inside a multi-byte character; ``text`` omits such partial characters.
    """
    return_type = (
        f"struct<text: string, n_bytes: bigint, removed: {SPANS_TYPE}, kept: binary>"
    )
    remove_udf = make_row_udf(docs.sparkSession, _remove_byte_spans, return_type)
    return apply_document_edits(
        docs,
        matches,
        lambda text, spans: remove_udf(
            text.cast("binary"), spans["start"], spans["end"]
        ),
    )


def _split_by_id_range(docs: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Split documents into up to ``num_ranges`` similarly sized id ranges that can be read separately from Parquet."""
    doc_id = col("doc_id")
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = sorted(
        set(
            quantiles
            and docs.agg(percentile_approx(doc_id, quantiles)).first()[0]
            or ()
        )
    )
    if not bounds:
        return [docs]
    range_filters = [
        (doc_id > low) & (doc_id <= high) for low, high in pairwise(bounds)
    ]
    return list(
        map(
            docs.where,
            [
                doc_id.isNull() | (doc_id <= bounds[0]),
                *range_filters,
                doc_id > bounds[-1],
            ],
        )
    )


def _extract_segments(batch: pa.RecordBatch, length: int) -> Iterator[Columns]:
    """Yield segments in small chunks, since they overlap and take several times the memory of their texts."""
    texts = batch["text"].to_pylist()
    positions = batch["places"].flatten().to_numpy()
    parent_rows = batch["places"].value_parent_indices().to_numpy()
    order = np.lexsort((positions, parent_rows))
    for offset in range(0, len(order), SEGMENTS_PER_SCAN):
        chunk = order[offset : offset + SEGMENTS_PER_SCAN]
        rows, starts, leads = (
            parent_rows[chunk],
            positions[chunk] >> 32,
            positions[chunk] >> 16 & 0xFFFF,
        )
        ends = starts + (positions[chunk] & 0xFFFF) + length - 1
        segments = [
            texts[row][start:end]
            for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist())
        ]
        digests = list(map(xxhash.xxh3_128_digest, segments, leads.tolist()))
        yield {
            "key": batch["key"].take(rows),
            "start": starts,
            "digest": digests,
            "lead": leads,
            "stretch": segments,
        }


def _find_match_ranges(
    stretches: DataFrame, length: int, depth: int, crowded: int
) -> DataFrame:
    """Apply ``_extend_seeds`` to the distinct segments, recursively lengthening hot seeds up to ``length`` bytes."""
    distinct = stretches.groupBy("digest", "lead", "stretch").agg(
        F.sum("copies").alias("copies")
    )
    if depth == length:
        return distinct.filter("copies > 1").selectExpr(
            "digest", "0 AS first", "0 AS last"
        )
    distinct = stash(
        distinct.withColumn(
            "seed", expr(f"xxhash64(substring(stretch, lead + 1, {depth:d}))")
        )
    )
    hot_seeds = stash(
        distinct.groupBy("seed").count().filter(col("count") > crowded).select("seed")
    )
    num_scans = max(math.ceil(distinct.count() / SEGMENTS_PER_SCAN), 1)
    non_skewed = distinct.join(hot_seeds, "seed", "left_anti").withColumn(
        "scan", pmod("seed", lit(num_scans))
    )
    match_ranges = map_groups(
        non_skewed,
        "scan",
        partial(_extend_seeds, length=length, depth=depth),
        _MATCH_RANGE_SCHEMA,
    )
    if hot_seeds.isEmpty():
        return match_ranges
    width = math.ceil((length - depth + 1) / PARTS_PER_SEGMENT)
    parts = stash(
        _split_stretches(distinct.join(hot_seeds, "seed", "left_semi"), length, width)
    )
    duplicates = parts.join(
        _find_match_ranges(parts, length, length - width + 1, crowded).hint("merge"),
        "digest",
    )
    return match_ranges.union(
        duplicates.groupBy("whole").agg(
            expr("min(start + first)"), expr("max(start + last)")
        )
    )


def _split_stretches(stretches: DataFrame, length: int, width: int) -> DataFrame:
    """Split segments into parts of up to ``width`` windows, each with its ``start`` in the parent segment (``whole``).

    Windows are grouped by their offset from the seed, which is the same for identical windows. The new seed
    is the overlap of ``width`` consecutive windows, so it extends into the text around the old seed.
    """
    last_start = f"length(stretch) - {length:d}"
    steps = (
        f"sequence(int((lead - ({last_start})) div {width:d}), int(lead div {width:d}))"
    )
    return (
        stretches.withColumn("step", explode(expr(steps)))
        .withColumn("at", expr(f"lead - step * {width:d}"))
        .withColumn("start", expr(f"greatest(at - {width - 1:d}, 0)"))
        .selectExpr(
            "digest AS whole",
            "copies",
            "start",
            "at - start AS lead",
            f"substring(stretch, start + 1, least(at, {last_start}) - start + {length:d}) AS stretch",
        )
        .withColumn(
            "digest",
            expr(
                "unhex(left(sha2(concat(binary(concat(lead, ':')), stretch), 256), 32))"
            ),
        )
    )


def _extend_seeds(group: pa.Table, length: int, depth: int) -> Columns:
    """Return the start offsets of the ``first`` and ``last`` duplicate windows for each segment that has any.

    A window starting ``lookback`` bytes before its seed is a duplicate if another segment matches that many
    bytes backwards and the remainder forwards. All windows contain the seed, so they cover a contiguous span.
    """
    segments = group["stretch"].to_pylist()
    leads = group["lead"].to_numpy()
    forward_rank, forward_lcp = _sort_with_lcp(
        [text[lead:] for text, lead in zip(segments, leads)], length
    )
    backward_rank, backward_lcp = _sort_with_lcp(
        [text[:lead][::-1] for text, lead in zip(segments, leads)], length
    )
    has_copies = group["copies"].to_numpy() > 1
    first = np.where(has_copies, 0, length)
    last = np.where(has_copies, np.array(list(map(len, segments))) - length, -1)
    # In forward order the window keys are already nearly sorted, which speeds up the stable sort.
    forward_order = np.argsort(forward_rank)
    backward_rank = backward_rank[forward_order]
    for lookback in range(length - depth + 1):
        forward_group = (forward_lcp < length - lookback).cumsum()
        backward_group = (backward_lcp < lookback).cumsum()[backward_rank]
        window_keys = forward_group * (len(leads) + 1) + backward_group
        order = np.argsort(window_keys, kind="stable")
        duplicate_idx = forward_order[order[duplicate_mask(window_keys[order])]]
        first[duplicate_idx] = np.minimum(
            first[duplicate_idx], leads[duplicate_idx] - lookback
        )
        last[duplicate_idx] = np.maximum(
            last[duplicate_idx], leads[duplicate_idx] - lookback
        )
    has_match = last >= 0
    return {
        "digest": group["digest"].filter(has_match),
        "first": first[has_match],
        "last": last[has_match],
    }


def _sort_with_lcp(suffixes: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's rank in byte order and, for each rank, the LCP length with the preceding suffix."""
    order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__))
    padded = np.array(suffixes, f"S{width}")[order].view(np.uint8).reshape(-1, width)
    sizes = np.array(list(map(len, suffixes)))[order]
    lcp = np.logical_and.accumulate(padded[1:] == padded[:-1], axis=1).sum(axis=1)
    return np.argsort(order), np.append(
        0, np.minimum.reduce([lcp, sizes[1:], sizes[:-1]])
    )


def _remove_byte_spans(
    text: bytes | None, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    if text is None:
        return None, 0, [], b""
    spans = merge_spans(starts or [], ends or [])
    parts = split_around_spans(text, spans)
    return (
        "".join(part.decode(errors="ignore") for part in parts),
        len(text),
        spans,
        b"".join(parts),
    )
