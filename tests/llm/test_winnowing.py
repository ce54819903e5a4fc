"""Tests that fingerprints match a naive reference implementation and satisfy the winnowing detection guarantee."""

from __future__ import annotations

import re
from functools import reduce
from operator import xor

import pytest
import regex
import xxhash
from pyspark.sql.functions import col

from adtally.llm import winnowing
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    to_sorted_tuples,
    with_clashing_columns,
)


def rotate(value, bits):
    return (value << bits | value >> 64 - bits) % 2**64


def reference_fingerprint(text, ngram_size, window_size):
    words = regex.findall(winnowing.WORD_PATTERN, (text or "").lower(), regex.V1)
    word_hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words] + [
        0
    ] * (ngram_size - len(words))
    ngrams = [
        word_hashes[start : start + ngram_size]
        for start in range(len(word_hashes) - ngram_size + 1)
    ]
    hashes = [
        (reduce(xor, map(rotate, ngram, reversed(range(ngram_size)))) + 2**63) % 2**64
        - 2**63
        for ngram in ngrams
    ]
    windows = [
        range(len(hashes))[start : start + window_size]
        for start in range(max(len(hashes) - window_size + 1, 1))
    ]
    selected_positions = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return [
        (hashes[position], position) for position in sorted(selected_positions) if words
    ]


def collect_fingerprints(docs, *args):
    rows = winnowing.fingerprint_documents(docs, *args).collect()
    return [(row.doc_id, list(map(tuple, row.fingerprint))) for row in rows]


@pytest.mark.parametrize("gram, window", [(5, 8), (1, 1), (20, 3)])
def test_edge_case_fingerprints_match_reference(spark, gram, window):
    rows = make_edge_case_documents() + [
        (100 + num_words, generate_text(num_words, num_words))
        for num_words in range(40)
    ]
    actual = collect_fingerprints(
        with_clashing_columns(documents(spark, rows)), gram, window
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, reference_fingerprint(text, gram, window)) for doc_id, text in rows
    )


def test_ties_resolve_to_rightmost_position(spark):
    [(_, fingerprint)] = collect_fingerprints(documents(spark, [(1, "la " * 8)]), 2, 4)
    assert [position for _, position in fingerprint] == [3, 4, 5, 6]


def test_twelve_word_overlap_guarantees_shared_hash_within_overlap(spark):
    rows = [
        (
            offset,
            f"{generate_text(offset, offset)} {generate_text('shared', 12).upper()}! {generate_text(-offset, 30)}",
        )
        for offset in range(1, 60)
    ]
    aligned = [
        {(value, pos - offset) for value, pos in fingerprint}
        for offset, fingerprint in collect_fingerprints(documents(spark, rows))
    ]
    assert {pos for _, pos in set.intersection(*aligned)} & set(range(8))


def test_short_texts_sharing_half_their_words_have_partial_similarity(spark):
    pairs = [
        [f"{generate_text(i, 6)} {generate_text((i, variant), 6)}" for variant in "ab"]
        for i in range(200)
    ]
    similarity = winnowing.jaccard_similarity(
        winnowing.fingerprint(col("a")), winnowing.fingerprint(col("b"))
    )
    scores = [
        value
        for (value,) in spark.createDataFrame(pairs, "a string, b string")
        .select(similarity)
        .collect()
    ]
    assert 0 < min(scores) and max(scores) < 1


def test_jaccard_similarity_ranges_from_zero_to_one(spark):
    text = f"{generate_text(1, 400)} {generate_text(2, 400)}"
    half_overlap = f"{generate_text(1, 400)} {generate_text(3, 400)}"
    pairs = [
        (text, text),
        (text, half_overlap),
        (text, generate_text(4, 800)),
        (text, None),
        (None, ""),
    ]
    similarity = winnowing.jaccard_similarity(
        winnowing.fingerprint(col("a")), winnowing.fingerprint(col("b"))
    )
    scores = [
        value
        for (value,) in spark.createDataFrame(pairs, "a string, b string")
        .select(similarity)
        .collect()
    ]
    assert scores == [1, pytest.approx(1 / 3, abs=0.05), 0, 0, 1]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udf_or_shuffle(
    spark, plans_behind
):
    assert collect_fingerprints(documents(spark, [])) == []
    result = winnowing.fingerprint_documents(
        documents(spark, make_edge_case_documents())
    )
    assert not re.search("Python|Arrow|Exchange", plans_behind(result))
