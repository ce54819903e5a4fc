"""SimHash near-duplicate detection, using covering locality-sensitive hashing to avoid false negatives.

Pagh's covering family ("Locality-sensitive hashing without false negatives", 2016) labels every bit
with a non-zero vector of ``radius + 1`` bits. Each non-zero vector v defines a mask of the bits whose
label has an odd dot product with v. The labels of at most ``radius`` differing bits cannot span that
space, so some v is orthogonal to all of them, and the two fingerprints are equal under its mask.

Exact duplicates share a fingerprint and are searched once. Oversized buckets are split recursively with masks
over the bits not yet masked, so pairwise comparison only runs on small buckets and no edge is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from adtally.llm.documents import KEY_TYPE, document_key, text_bytes
from adtally.llm.runtime import Columns, run_with_disk_cleanup, map_batches
from adtally.operators.graphs import connected_components
from adtally.operators.skew import first_per_key, skew_aware_join, spread
from adtally.sources.scratch import stash

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
SEED = 42
BUCKET_MEMBERS = 512
FINGERPRINT_BITS = 64


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_members: int = BUCKET_MEMBERS,
) -> DataFrame:
    """Return each document's ``doc_id``, its ``fingerprint``, and the smallest id in its group as ``component_id``.

    A group is a connected component whose edges join fingerprints within Hamming distance ``radius``.
    ``bucket_members`` is the size above which a bucket is split, and does not affect the result.

    Null and blank texts have fingerprint 0 and are grouped normally. Every input row yields one output
    row, including duplicates. Null ids are also grouped normally, but ``component_id`` is null only if
    the group has no other id.
    """
    groups = run_with_disk_cleanup(
        docs.sparkSession,
        partial(_assign_groups, docs, shingle_words, radius, bucket_members),
    )
    return groups.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per group from ``find_near_duplicate_groups``."""
    groups = run_with_disk_cleanup(
        docs.sparkSession,
        partial(_assign_groups, docs, shingle_words, radius, BUCKET_MEMBERS),
    )
    # Identical key types and an inner join let the deduplication and the join share one shuffle.
    keyed_df = docs.select(
        struct("*").alias("row"), document_key().cast(KEY_TYPE).alias("key")
    )
    deduped_df = first_per_key(keyed_df, ["key"], ["row.text"])
    return deduped_df.join(
        groups.filter("key = first").select("key").distinct().hint("merge"), "key"
    ).select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of ``text`` as a signed long: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Non-blank text with
    fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_members: int = BUCKET_MEMBERS,
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``fingerprint`` values.

    The edges give the same connected components as linking all pairs within ``radius``.
    """
    if radius < 0 or bucket_members < 2**radius:
        raise ValueError(
            "radius must not be negative, and bucket_members must be at least 2 ** radius"
        )
    edge_dfs = []
    pending_df = fingerprints.select(lit(0).cast("bigint").alias("mask"), "fingerprint")
    while True:
        hashed_df = map_batches(
            spread(pending_df),
            partial(_expand_covering_masks, radius=radius),
            "mask bigint, fingerprint bigint",
        )
        # Deduplicate after the first iteration, as different buckets can produce the same mask.
        hashed_df = (hashed_df.distinct() if edge_dfs else hashed_df).withColumn(
            "masked", expr("fingerprint & mask")
        )
        bucket_sizes = hashed_df.groupBy("mask", "masked").count().filter("count > 1")
        members = stash(skew_aware_join(hashed_df, bucket_sizes, ["mask", "masked"]))
        small_buckets = members.filter(col("count") <= bucket_members).groupBy(
            "mask", "masked"
        )
        buckets = (
            small_buckets.agg(sort_array(collect_list("fingerprint")).alias("members"))
            .select("members")
            .distinct()
        )
        edge_dfs.append(
            map_batches(
                buckets,
                partial(_build_spanning_edges, radius=radius),
                "a bigint, b bigint",
            )
        )
        pending_df = members.filter(col("count") > bucket_members).select(
            "mask", "fingerprint"
        )
        if pending_df.isEmpty():
            return stash(reduce(DataFrame.union, edge_dfs).distinct())


@lru_cache(maxsize=4096)
def covering_masks(radius: int, agreed: int = 0) -> np.ndarray:
    """Return masks that extend the mask ``agreed``, such that any ``radius`` other bits are unset in at least one."""
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not agreed >> bit & 1]
    vectors = range(1, 2 ** (radius + 1))
    # Put the unit vectors first, so every mask gains a bit as long as more than ``radius`` bits are free.
    labels = sorted(vectors, key=int.bit_count) * FINGERPRINT_BITS
    masks = [
        sum(
            1 << bit
            for bit, label in zip(free_bits, labels)
            if (label & v).bit_count() % 2
        )
        for v in vectors
    ]
    return np.unique(np.array(masks, np.uint64).view(np.int64) | agreed)


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, bucket_members: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and the key of its group's canonical document as ``first``."""

    def compute_fingerprints(batch: pa.RecordBatch) -> Iterator[Columns]:
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield {"key": batch["key"], "fingerprint": fingerprints}

    texts = docs.select(document_key(), text_bytes())
    fingerprints = stash(
        map_batches(texts, compute_fingerprints, f"key {KEY_TYPE}, fingerprint bigint")
    )
    min_key = F.min(struct(col("key.doc_id").isNull().alias("nameless"), "key")).alias(
        "lowest"
    )
    distinct_fingerprints = stash(fingerprints.groupBy("fingerprint").agg(min_key))
    roots = connected_components(
        link_fingerprints(distinct_fingerprints, radius, bucket_members)
    )
    components = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = components.withColumn("root", coalesce("root", "fingerprint"))
    canonical_keys = skew_aware_join(
        components,
        components.groupBy("root").agg(F.min("lowest")["key"].alias("first")),
        "root",
    )
    return fingerprints.join(canonical_keys, "fingerprint").select(
        "key", "fingerprint", "first"
    )


def _expand_covering_masks(batch: pa.RecordBatch, radius: int) -> Iterator[Columns]:
    masks = [
        covering_masks(radius, parent_mask) for parent_mask in batch["mask"].to_pylist()
    ]
    yield {
        "mask": np.concatenate(masks),
        "fingerprint": batch["fingerprint"].to_numpy().repeat(list(map(len, masks))),
    }


def _build_spanning_edges(buckets: pa.RecordBatch, radius: int) -> Iterator[Columns]:
    """Link each fingerprint to the smallest in its component within the bucket, rather than to every neighbour."""
    edges = []
    for bucket in buckets["members"]:
        members = bucket.values.to_numpy()
        adjacency = (
            np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= radius
        )
        prev_labels = None
        labels = adjacency.argmax(axis=1)
        while not np.array_equal(prev_labels, labels):
            prev_labels = labels
            labels = np.where(adjacency, labels[labels], len(members)).min(axis=1)
        edges.append(
            np.stack([members, members[labels]])[:, members != members[labels]]
        )
    yield dict(zip("ab", np.ascontiguousarray(np.hstack(edges))))
