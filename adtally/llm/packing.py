"""Pack documents into training sequences whose lengths are powers of two.

Implements the dataset decomposition of Pouransari et al. (2024). A document of 5,000 tokens is split
into chunks of 4096, 512, 256, 128 and 8. Each chunk is a separate sequence, and chunks of equal length
form a bucket. A training batch is sampled from a single bucket, so it needs no padding, and attention
never crosses document boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    col,
    lit,
    pmod,
    row_number,
    shiftleft,
    xxhash64,
)

from adtally.llm.documents import document_id, valid_text
from adtally.llm.runtime import Columns, map_batches
from adtally.llm.vocabularies import ID_BYTES, JsonTokenizer

MAX_LENGTH = 4096
END_OF_DOCUMENT_ID = 2

# Sequence id layout, from high to low bits: bucket, row number within the bucket's shard, shard.
SHARD_BITS, NUMBER_BITS = 20, 36

_PIECE_FIELDS = {
    "doc_id": "bigint",
    "start": "bigint",
    "length": "bigint",
    "doc_tokens": "bigint",
    "ids": "binary",
}


def pack(
    docs: DataFrame,
    tokenizer: JsonTokenizer,
    max_length: int = MAX_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Return one row per sequence, with the columns from ``decompose`` and ``assign_sequences``."""
    return assign_sequences(decompose(docs, tokenizer, max_length, end_id))


def decompose(
    docs: DataFrame,
    tokenizer: JsonTokenizer,
    max_length: int = MAX_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the ids into power-of-two chunks, longest first.

    Returns ``doc_id``, the chunk's ``start`` and ``length``, the document's ``doc_tokens``, and the
    chunk's ``ids`` as little-endian unsigned 32-bit integers. Requires no shuffle.

    Null or empty text yields only ``end_id``, and long text yields as many full-length chunks as needed.
    Rows are split independently, including duplicates and rows with a null id. Empty input yields no chunks.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def split_into_chunks(batch: pa.RecordBatch) -> Iterator[Columns]:
        chunks = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"]).to_pylist()
        ):
            ids += end_bytes
            start, num_tokens = 0, len(ids) // ID_BYTES
            for length in binary_lengths(num_tokens, max_length):
                chunks.append(
                    (
                        doc_id,
                        start,
                        length,
                        num_tokens,
                        ids[start * ID_BYTES : (start + length) * ID_BYTES],
                    )
                )
                start += length
        yield dict(zip(_PIECE_FIELDS, zip(*chunks)))

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PIECE_FIELDS.items()
    )
    return map_batches(
        docs.select(document_id(), valid_text()), split_into_chunks, schema
    )


def binary_lengths(num_tokens: int, max_length: int) -> list[int]:
    """Return the fewest powers of two, each at most ``max_length``, that sum to ``num_tokens``, largest first."""
    num_full, remainder = divmod(num_tokens, max_length)
    return [max_length] * num_full + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]


def assign_sequences(chunks: DataFrame) -> DataFrame:
    """Bucket chunks by length, and add ``sequence_id``, ``offset`` and ``bucket`` columns.

    The bucket is log2 of the length, and the offset is always 0. Ids are unique but not consecutive,
    and do not depend on input partitioning. Sorting by id groups sequences by bucket, in pseudorandom
    order within each. Buckets are sharded for numbering, so no bucket has to fit in a single task.
    """
    shard = pmod(xxhash64("doc_id", "start"), lit(1 << SHARD_BITS))
    row_num = row_number().over(
        Window.partitionBy("length", shard).orderBy("doc_id", "start", "doc_tokens")
    )
    bucket = bit_count(col("length") - 1)
    sequence_id = (
        shiftleft(
            shiftleft(bucket.cast("bigint"), NUMBER_BITS) + row_num - 1, SHARD_BITS
        )
        + shard
    )
    return chunks.withColumns(
        {"sequence_id": sequence_id, "offset": lit(0).cast("bigint"), "bucket": bucket}
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet to a new directory, partitioned by bucket for a trainer to sample from."""
    sequences.sortWithinPartitions("bucket", "sequence_id").write.parquet(
        path, partitionBy="bucket"
    )
