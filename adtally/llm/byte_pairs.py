"""Byte-level BPE encoding and decoding, with distributed encoding of long documents.

Merges never cross a pre-token boundary, so segments split at those boundaries can be encoded
independently. To find them without a sequential scan, the text is split into overlapping chunks that
are pre-tokenized in parallel. A chunk may begin inside a pre-token, so its first boundaries can be
wrong. Once it shares a boundary with the previous chunk, however, all subsequent boundaries match.
Chunks are realigned at these split points, and the resulting segments are encoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    array_repeat,
    col,
    collect_list,
    count,
    every,
    explode,
    flatten,
    lag,
    lead,
    length,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from adtally.llm.documents import KEY_TYPE, document_key, valid_text
from adtally.llm.runtime import Columns, map_batches
from adtally.llm.vocabularies import SPLIT_PATTERN, WORD_START_PATTERN, BytePairRanks
from adtally.operators.skew import spread

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256

# Boundaries this close to the end of a chunk may be truncation artifacts, as in "we'l|l".
BOUNDARY_MARGIN_CHARS = 4


def encode(
    docs: DataFrame,
    ranks: BytePairRanks,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, identical to encoding the text without chunking.

    Single-chunk documents are not split or shuffled. If two chunks share no boundary within their
    overlap, as in a very long word, the remaining text is encoded as one segment. The split pattern
    must not use lookbehind, and may use lookahead only after whitespace.

    Special tokens are treated as plain text. Null or empty text yields no tokens, and invalid UTF-8 is
    replaced with U+FFFD. Each input row produces one output row, including duplicates and null IDs.
    """
    if not BOUNDARY_MARGIN_CHARS < overlap_chars <= chunk_chars:
        raise ValueError(
            f"overlap_chars must be above {BOUNDARY_MARGIN_CHARS} and at most chunk_chars"
        )
    texts_df = docs.select(document_key(), valid_text())
    is_long = octet_length("text") > chunk_chars + overlap_chars
    chunks_df = spread(
        _split_into_chunks(texts_df.filter(is_long), chunk_chars, overlap_chars),
        "key",
        "number",
    )
    split_points_df = _find_split_points(
        _pre_tokenise(chunks_df, ranks.pattern, chunk_chars, overlap_chars)
    )
    reassembled_df = (
        _encode_pieces(_realign_chunks(chunks_df, split_points_df, chunk_chars), ranks)
        .groupBy("key", "copies")
        .agg(flatten(_collect_ordered("ids")).alias("ids"))
        .select("key", explode(array_repeat("ids", "copies")).alias("ids"))
    )
    return (
        _encode_pieces(texts_df.filter(~is_long), ranks)
        .unionByName(reassembled_df)
        .select("key.doc_id", "ids")
    )


def decode(encoded_df: DataFrame, ranks: BytePairRanks) -> DataFrame:
    """Decode token IDs to raw bytes, returning ``doc_id``, ``ids`` and the binary column ``decoded``.

    Tokens may end mid-character, so a partial sequence may not decode to valid UTF-8. The
    result is null if ``ids`` is null or contains a null or out-of-vocabulary ID.
    """

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        tokens, ids = ranks.tokens(), batch["ids"]
        vocab_indices = pc.index_in(ids.values, pa.array(tokens.keys(), pa.int32()))
        token_bytes = pa.array(tokens.values(), pa.binary()).take(vocab_indices)
        token_lists = pa.ListArray.from_arrays(
            ids.offsets, token_bytes, mask=ids.is_null()
        )
        yield {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "decoded": pc.binary_join(token_lists, b""),
        }

    input_df = encoded_df.selectExpr(
        "CAST(doc_id AS bigint)", "CAST(ids AS array<int>)"
    )
    return map_batches(
        input_df, decode_batch, "doc_id bigint, ids array<int>, decoded binary"
    )


def _split_into_chunks(texts_df: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split texts into chunks that start at ``number * size`` and extend ``overlap`` characters into the next."""

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        chunks = [
            (row_index, start // size, text[start : start + size + overlap])
            for row_index, text in enumerate(batch["text"].to_pylist())
            for start in range(0, max(len(text) - overlap, 1), size)
        ]
        row_indices, chunk_numbers, chunk_texts = zip(*chunks)
        yield {
            "key": batch["key"].take(list(row_indices)),
            "number": chunk_numbers,
            "text": chunk_texts,
        }

    return map_batches(
        texts_df,
        chunk_batch,
        f"key {KEY_TYPE} NOT NULL, number int NOT NULL, text string",
    )


def _pre_tokenise(
    chunks_df: DataFrame, pattern: str, size: int, overlap: int
) -> DataFrame:
    """Find pre-token end offsets in each chunk's ``head`` and ``tail`` overlaps, relative to the overlap start.

    Boundaries after whitespace are excluded because whitespace splitting depends on the following text.
    With the default pattern every word start is a boundary, so the middle of the chunk is skipped.
    """

    def find_end_offsets(text: str, start: int, stop: int) -> list[int]:
        matches = takewhile(
            lambda match: match.end() <= stop, regex.finditer(pattern, text, pos=start)
        )
        return [match.end() for match in matches if not match[0][-1:].isspace()]

    def scan_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        last_word_regex = regex.compile(WORD_START_PATTERN, regex.REVERSE)
        heads = []
        tails = []
        for text in batch["text"].to_pylist():
            word_match = pattern == SPLIT_PATTERN and last_word_regex.search(
                text, 0, size
            )
            tail = find_end_offsets(
                text,
                word_match.start() if word_match else 0,
                len(text) - BOUNDARY_MARGIN_CHARS,
            )
            heads.append(find_end_offsets(text, 0, overlap))
            tails.append([end - size for end in tail if end > size])
        yield {
            "key": batch["key"],
            "number": batch["number"],
            "head": heads,
            "tail": tails,
        }

    return map_batches(
        chunks_df,
        scan_batch,
        f"key {KEY_TYPE}, number int, head array<int>, tail array<int>",
    )


def _find_split_points(boundaries_df: DataFrame) -> DataFrame:
    """Find each chunk's split points with the previous chunk (``seam``) and the next (``next_seam``).

    A chunk's boundaries are only reliable if all preceding chunks are aligned, so every split point
    after the first missing one is also null.
    """
    chunk_window = Window.partitionBy("key").orderBy("number")
    first_shared_boundary = array_min(
        array_intersect(lag("tail").over(chunk_window), "head")
    )
    return (
        boundaries_df.distinct()
        .withColumn(
            "seam", when(col("number") == 0, 0).otherwise(first_shared_boundary)
        )
        .withColumn(
            "seam", when(every(col("seam").isNotNull()).over(chunk_window), col("seam"))
        )
        .withColumn("next_seam", lead("seam").over(chunk_window))
        .select(
            "key",
            "number",
            "seam",
            "next_seam",
            lead("number").over(chunk_window).isNull().alias("is_last"),
        )
    )


def _realign_chunks(
    chunks_df: DataFrame, split_points_df: DataFrame, size: int
) -> DataFrame:
    """Return numbered segments aligned to pre-token boundaries. ``copies`` counts identical source rows."""
    start = zeroifnull("seam")
    end = when(col("is_last"), length("text")).otherwise(size + zeroifnull("next_seam"))
    segments_df = (
        chunks_df.groupBy("key", "number", "text")
        .agg(count("*").cast("int").alias("copies"))
        .join(split_points_df.hint("merge"), ["key", "number"])
        .withColumn("text", col("text").substr(start + 1, end - start))
    )
    is_aligned = col("seam").isNotNull() & (
        col("is_last") | col("next_seam").isNotNull()
    )
    unaligned_groups = segments_df.filter(~is_aligned).groupBy("key", "copies")
    return (
        segments_df.filter(is_aligned)
        .select("key", "copies", "number", "text")
        .union(
            unaligned_groups.agg(
                F.min("number"), array_join(_collect_ordered("text"), "")
            )
        )
    )


def _encode_pieces(segments_df: DataFrame, ranks: BytePairRanks) -> DataFrame:
    """Replace each segment's ``text`` with its token ``ids``."""
    passthrough_schema = segments_df.drop("text").schema

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {name: batch[name] for name in passthrough_schema.names} | {
            "ids": ranks.encode(batch["text"])
        }

    return map_batches(
        segments_df,
        encode_batch,
        f"{passthrough_schema.toNullable().toDDL()}, ids array<int>",
    )


def _collect_ordered(column: str) -> Column:
    return sort_array(collect_list(struct("number", column)))[column]
