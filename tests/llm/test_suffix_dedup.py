"""Tests that sparse suffix arrays find the same duplicate bytes as brute-force substring counting."""

from __future__ import annotations

import random
import re
from collections import Counter
from contextlib import closing
from hashlib import sha256

import pytest

from adtally.llm import queries, suffix_dedup
from adtally.llm.suffix_index import SuffixIndex, sample_suffixes
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_documents,
    to_sorted_tuples,
    with_clashing_columns,
)


def expected_removals(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        mask = bytearray(b"." * len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        kept_bytes = bytes(byte for byte, flag in zip(text, mask) if flag == ord("."))
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", mask)
        ], kept_bytes


def collect_removals(result):
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in result.collect()
    ]


def generate_overlapping_texts(seed, count):
    """Build texts from random slices of one source, producing matches of all lengths that include null bytes."""
    rng = random.Random(seed)
    source = "".join(rng.choices("ab\x00é", k=6000))
    starts = [
        [rng.randrange(len(source)) for _ in range(rng.randrange(6))]
        for _ in range(count)
    ]
    return [
        (doc_id, "".join(source[i : i + rng.randrange(60)] for i in offsets))
        for doc_id, offsets in enumerate(starts)
    ]


def test_sampled_suffixes_are_sparse_and_cover_every_window():
    text = generate_text(1, 5000).encode()
    positions, starts, windows = sample_suffixes(text, 200, 32)
    assert windows.sum() == len(text) - 199
    assert (starts + windows - 1 <= positions).all() and (
        positions + 32 <= starts + 200
    ).all()
    assert len(positions) < len(text) / 70


def test_levels_merge_like_binary_counter_and_matches_span_levels(spark):
    rows = generate_overlapping_texts(1, 140)
    sizes = []
    with closing(SuffixIndex(spark, buckets=2, length=30, depth=8)) as index:
        for offset in range(0, 140, 20):
            index.add(documents(spark, rows[offset : offset + 20]))
            sizes.append(index.level_sizes())
        docs = documents(spark, rows)
        result = suffix_dedup.remove_spans(
            docs, suffix_dedup.find_duplicate_spans(index, docs)
        )
        assert to_sorted_tuples(collect_removals(result)) == to_sorted_tuples(
            expected_removals(rows, 30)
        )
    assert sizes == [[1], [2], [2, 1], [4], [4, 1], [4, 2], [4, 2, 1]]
    assert not spark.catalog.listTables(pattern="suffix_level_*")


def test_level_has_one_row_per_shard_regardless_of_suffix_count(spark):
    rows = [(doc_id, generate_text(doc_id % 25, 1000)) for doc_id in range(30)]
    with closing(SuffixIndex(spark, buckets=2)) as index:
        for batch in (rows[:20], [], rows[20:], []):
            index.add(documents(spark, batch))
        [level_df] = [
            spark.table(table.name)
            for table in spark.catalog.listTables(pattern="suffix_level_*")
        ]
        assert level_df.count() == 16 and len(level_df.inputFiles()) == 2
        assert {seed.key.doc_id for seed in index.seeds().collect()} == {
            *range(5),
            *range(25, 30),
        }


def test_persisted_index_resumes_and_scans_levels_without_shuffle(
    spark, tmp_path, plans_behind
):
    old = generate_text("old", 70)
    new = generate_text("new", 70)
    rows = [
        (1, old),
        (2, old),
        (3, f"{new} one"),
        (4, f"two {new}"),
        (5, f"three {new}"),
    ]
    with closing(SuffixIndex(spark, buckets=2, folder=str(tmp_path))) as index:
        index.add(documents(spark, rows[:4]))
    with closing(SuffixIndex(spark, buckets=2, folder=str(tmp_path))) as index:
        index.add(documents(spark, rows[4:]))
        plans = plans_behind(index.seeds())
        assert (
            index.level_sizes() == [2]
            and "SortMergeJoin" in plans
            and "Exchange" not in plans
        )
        matches = suffix_dedup.find_duplicate_spans(
            index, documents(spark, rows), since_batch=1
        )
        assert sorted(row.key.doc_id for row in matches.collect()) == [3, 4, 5]
    assert (
        max(len(list(folder.glob("*.parquet"))) for folder in tmp_path.glob("seeds-*"))
        <= 2
    )
    with pytest.raises(ValueError, match="was built with"):
        SuffixIndex(spark, buckets=3, folder=str(tmp_path))


@pytest.mark.parametrize("crowded", [0, 2])
def test_hot_seed_threshold_does_not_change_spans(spark, crowded):
    rows = generate_overlapping_texts(2, 150)
    docs = documents(spark, rows)
    with closing(SuffixIndex(spark, buckets=2, length=24, depth=8)) as index:
        index.add(docs)
        result = suffix_dedup.remove_spans(
            docs, suffix_dedup.find_duplicate_spans(index, docs, crowded=crowded)
        )
    assert to_sorted_tuples(collect_removals(result)) == to_sorted_tuples(
        expected_removals(rows, 24)
    )


def test_splitting_frequent_line_has_bounded_fan_out(spark, monkeypatch):
    line = generate_text("line", 18)
    passage = generate_text("passage", 40)
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {line} {generate_text(-n, 40)} {passage} {generate_text(n % 50, 9)}",
        )
        for n in range(1, 81)
    ]
    docs = documents(spark, rows)
    split_counts = []
    original_split = suffix_dedup._split_stretches

    def counting_split(segments, length, width):
        parts = original_split(segments, length, width)
        split_counts.append((segments.count(), parts.count()))
        return parts

    monkeypatch.setattr(suffix_dedup, "_split_stretches", counting_split)
    with closing(SuffixIndex(spark, buckets=2)) as index:
        index.add(docs)
        result = suffix_dedup.remove_spans(
            docs, suffix_dedup.find_duplicate_spans(index, docs, crowded=20)
        )
    assert to_sorted_tuples(collect_removals(result)) == to_sorted_tuples(
        expected_removals(rows, 200)
    )
    assert sum(num_parts for _, num_parts in split_counts) < 15 * split_counts[0][0]


def test_deduplicates_edge_case_rows_and_preserves_other_columns(spark):
    rows = make_edge_case_documents()
    result = suffix_dedup.remove_long_repeats(
        with_clashing_columns(documents(spark, rows))
    )
    assert to_sorted_tuples(collect_removals(result)) == to_sorted_tuples(
        expected_removals(rows, 200)
    )
    assert result.select("key", "row", "found", "`a.b c`").distinct().collect() == [
        ("extra",) * 4
    ]


def test_periodic_texts_produce_few_seeds_but_still_match_other_texts(spark):
    pattern = "-" * 20 + "|"
    rows = [
        (1, f"top {pattern * 900} mid {'=' * 9000}"),
        (2, f"a {(pattern * 10)[:205]} b"),
        (3, "=" * 200),
        (4, "+" * 201),
    ]
    docs = documents(spark, rows)
    with closing(SuffixIndex(spark, buckets=2)) as index:
        index.add(docs)
        assert index.seeds().count() < 100
        result = suffix_dedup.remove_spans(
            docs, suffix_dedup.find_duplicate_spans(index, docs)
        )
    assert to_sorted_tuples(collect_removals(result)) == to_sorted_tuples(
        expected_removals(rows, 200)
    )


def test_match_requires_min_length_and_text_drops_partial_utf8_characters(spark):
    short, exact = (
        "".join(random.Random(seed).choices("abcdef", k=199)) for seed in (1, 2)
    )
    rows = [
        (1, f"<{short}>"),
        (2, f"[{short}]"),
        (3, f"<{exact}é>"),
        (4, f"[{exact}è]"),
        (5, None),
    ]
    result = (
        suffix_dedup.remove_long_repeats(documents(spark, rows), batches=1)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [rows[0][1], rows[1][1], "<>", "[]", None]
    assert result[2].kept == b"<\xa9>"


def test_empty_input_returns_no_rows(spark):
    assert suffix_dedup.remove_long_repeats(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in expected_removals(
            read_documents(small_dir), 200
        )
    ]
    assert to_sorted_tuples(
        queries.suffix_array_dedup(spark, small_dir).collect()
    ) == to_sorted_tuples(expected)
