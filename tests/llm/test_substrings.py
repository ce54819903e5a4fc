"""Test that hash-based substring deduplication removes the same words as direct window comparison."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm import queries, substrings
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    to_sorted_tuples,
    with_clashing_columns,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_removals(rows, size):
    def get_windows(words):
        return [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]

    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_window.update(
            dict.fromkeys(get_windows(split_words(text)), doc_id)
        )
    for doc_id, text in rows:
        words = split_words(text)
        removal_mask = ["."] * len(words)
        for start, window in enumerate(get_windows(words)):
            if doc_id is not None and min_doc_id_by_window[window] < doc_id:
                removal_mask[start : start + size] = "x" * size
        spans = [match.span() for match in re.finditer("x+", "".join(removal_mask))]
        yield doc_id, len(words), spans, [
            word for word, flag in zip(words, removal_mask) if flag == "."
        ]


def collect_removals(result):
    return [
        (row.doc_id, row.n_words, list(map(tuple, row.removed)), split_words(row.text))
        for row in result.collect()
    ]


def test_rolling_hashes_match_direct_polynomial_evaluation():
    values = [5, 2**63 + 1, 7, 5, 2**63 + 1, 7, 9]
    base = substrings.HASH_BASES[0]
    expected = [
        sum(
            value * base**power for power, value in enumerate(values[start : start + 3])
        )
        % 2**64
        for start in range(5)
    ]
    assert (
        substrings.rolling_hashes(np.array(values, np.uint64), 3, base).tolist()
        == expected
    )


@pytest.mark.parametrize("size, passes", [(1, 1), (6, 3)])
def test_random_texts_with_small_vocabulary_match_reference(
    spark, monkeypatch, size, passes
):
    monkeypatch.setattr(substrings, "TEXT_BYTES_PER_BUCKET", 500)
    rng = random.Random(size)
    rows = [
        (doc_id, " ".join(rng.choices("abcé", k=rng.randrange(40))))
        for doc_id in rng.sample(range(999), 200)
    ]
    result = substrings.remove_repeated_windows(documents(spark, rows), size, passes)
    assert to_sorted_tuples(collect_removals(result)) == to_sorted_tuples(
        expected_removals(rows, size)
    )


def test_frequent_passage_is_kept_in_lowest_doc_id_regardless_of_input_order(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(substrings, "WINDOWS_PER_COUNT", 50)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 5)} {generate_text('hot', 30)} {generate_text(doc_id % 7, 14)}",
        )
        for doc_id in range(90, 0, -1)
    ]
    result = substrings.remove_repeated_windows(documents(spark, rows))
    assert to_sorted_tuples(collect_removals(result)) == to_sorted_tuples(
        expected_removals(rows, 13)
    )


def test_peak_memory_is_a_fraction_of_skewed_bucket_size():
    def generate_bucket_batches():
        for doc_id in range(400, 0, -1):
            batch = pa.record_batch(
                {"doc_id": [doc_id], "checksum": [0], "text": [text]}
            )
            yield from map(
                pa.record_batch,
                substrings._bucket_windows(batch, size=13, buckets=1, passes=1, turn=0),
            )

    text = generate_text("hot", 2012).encode()
    tracemalloc.start()
    duplicate_count = sum(
        len(duplicates["start"])
        for duplicates in substrings._find_bucket_duplicates(
            generate_bucket_batches(), step=10_000
        )
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert duplicate_count == 399 * 2000
    assert peak_bytes < sum(batch.nbytes for batch in generate_bucket_batches()) / 4


def test_deduplicates_edge_cases_and_preserves_extra_columns(spark):
    rows = make_edge_case_documents()
    result = substrings.remove_repeated_windows(
        with_clashing_columns(documents(spark, rows))
    )
    assert to_sorted_tuples(collect_removals(result)) == to_sorted_tuples(
        expected_removals(rows, 13)
    )
    assert result.select("key", "row", "found", "`a.b c`").distinct().collect() == [
        ("extra",) * 4
    ]


def test_preserves_whitespace_and_nulls(spark):
    rows = [(1, "x y z"), (2, " one\t\ttwo\nx  y\nz three\n"), (3, None)]
    result = substrings.remove_repeated_windows(documents(spark, rows), 3)
    assert dict(result.select("doc_id", "text").collect()) == {
        1: "x y z",
        2: " one\t\ttwo\nthree\n",
        3: None,
    }


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_repeated_windows(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, small_dir),
        queries.SUBSTRING_DEDUP_SQL,
        small_dir,
    )
