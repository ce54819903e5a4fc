"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from adtally.llm import queries, simhash
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_documents,
    to_sorted_tuples,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_near_duplicate_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_masks_cover_every_four_bit_difference():
    differences = np.bitwise_or.reduce(
        np.int64(1) << np.array(list(combinations(range(64), 4))), axis=1
    )
    masks = simhash.covering_masks(4)
    assert len(masks) == 31
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()


@pytest.mark.parametrize("radius, bucket_members", [(4, 512), (4, 16), (2, 4), (0, 1)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, radius, bucket_members
):
    rng = random.Random(radius)
    centres = [rng.getrandbits(63) - 2**62 for _ in range(2)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(40), rng.randint(1, 6)))
        for _ in range(500)
    ]
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.link_fingerprints(fingerprints_df, radius, bucket_members).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, radius)
    )


def test_groups_edge_cases_and_near_duplicates(spark):
    rows = make_edge_case_documents() + [
        (100 + i, f"{generate_text('base', 600)} {i}".upper()) for i in range(20)
    ]
    actual = simhash.find_near_duplicate_groups(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert to_sorted_tuples(
        (row[0], row[1] % 2**64, row[2]) for row in actual
    ) == to_sorted_tuples(expected_groups(rows))
    assert {row.component_id for row in actual if row.doc_id in range(100, 120)} == {
        100
    }


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (3, "a b c"),
        (3, "a b c"),
        (7, "A  B C"),
        (None, "a b c"),
        (None, generate_text(1, 50)),
        (8, None),
        (9, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_sorted_tuples(
        row[:2] for row in deduped_df.collect()
    ) == to_sorted_tuples([rows[0], rows[4], rows[5]])


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_query_matches_pairwise_reference(spark, small_dir):
    groups = expected_groups(read_documents(small_dir))
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert to_sorted_tuples(
        queries.simhash_near_dedup(spark, small_dir).collect()
    ) == to_sorted_tuples(expected)
