"""Exact and near-duplicate removal with MinHash LSH (Broder, 1997), so a model trains on each text once.

Two texts are duplicates if all hashes in any band match. This flags 99% of pairs with 70% shingle
overlap and under 1% of pairs with 20% overlap. SimHash grouping is too strict for this purpose:
changing one word in a hundred often pushes a fingerprint past the Hamming distance threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from adtally.llm.documents import KEY_TYPE, document_key, text_bytes
from adtally.llm.runtime import Columns, map_batches

SHINGLE_WORDS = 3
BANDS, HASHES_PER_BAND = 24, 5

# Multipliers are odd so that each defines a permutation of the 32-bit hash space.
_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(BANDS * HASHES_PER_BAND)],
    np.uint32,
)
_SHINGLES_PER_BLOCK = 2048


def deduplicate_labelled_texts(
    docs: DataFrame, labels_df: DataFrame, label_col: str
) -> DataFrame:
    """Return the ``key`` and label of each labelled document that has no same-label duplicate with a smaller key.

    Only hashes are shuffled, after map-side aggregation, so no duplicate cluster has to fit in a single task.
    """

    def hash_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {
            "key": batch["key"],
            "bands": [_minhash_bands(text) for text in batch["text"].to_pylist()],
        }

    hashed_df = map_batches(
        docs.select(document_key(), text_bytes()),
        hash_batch,
        f"key {KEY_TYPE}, bands array<bigint>",
    )
    labelled_df = hashed_df.withColumn("doc_id", col("key.doc_id")).join(
        labels_df.select("doc_id", label_col), "doc_id"
    )
    bands_df = labelled_df.select(
        "key", label_col, posexplode("bands").alias("band", "hash")
    )
    min_keys_df = bands_df.groupBy(label_col, "band", "hash").agg(
        F.min("key").alias("key")
    )
    return (
        min_keys_df.groupBy("key", label_col)
        .count()
        .filter(col("count") == BANDS)
        .select("key", label_col)
    )


def _minhash_bands(text: bytes) -> list[int]:
    """Compute one hash per band of the text's MinHash signature.

    Lowercasing and whitespace splitting are ASCII-only. Short texts are padded to a single shingle.
    """
    words = text.lower().split()
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, words + [b""] * (SHINGLE_WORDS - len(words))),
        np.uint32,
    )
    shingles = np.convolve(hashes, _MULTIPLIERS[:SHINGLE_WORDS], "valid")
    blocks = (
        shingles[start : start + _SHINGLES_PER_BLOCK]
        for start in range(0, len(shingles), _SHINGLES_PER_BLOCK)
    )
    signature = np.min(
        [np.outer(_MULTIPLIERS, block).min(axis=1) for block in blocks], axis=0
    )
    return [
        xxhash.xxh64_intdigest(band) >> 1
        for band in signature.reshape(BANDS, HASHES_PER_BAND)
    ]
