"""Tests that totals maintained incrementally from signed deltas match a full recount of the final documents."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from adtally.llm import queries, token_counts
from adtally.llm.token_counts import (
    apply_batch,
    to_delete_changes,
    inserts,
    revisions,
    read_totals,
)
from adtally.llm.vocabularies import (
    BytePairRanks,
    JsonTokenizer,
    resolve_tokenizer_file,
)
from adtally.sources.store import Store
from tests.llm.corpora import (
    make_edge_case_documents,
    to_sorted_tuples,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizers(spark):
    return {
        "bytes": BytePairRanks.read(
            spark, resolve_tokenizer_file(queries.BYTE_RANKS_FILE)
        ),
        "words": JsonTokenizer.read(
            spark, resolve_tokenizer_file(queries.WORD_TOKENIZER_FILE)
        ),
    }


@pytest.fixture
def counted(spark, tokenizers):
    def build_token_counts(rows):
        docs = spark.createDataFrame(
            rows, "doc_id bigint, text string, source string, lang string"
        ).coalesce(2)
        return token_counts.count_tokens(with_clashing_columns(docs), tokenizers)

    return build_token_counts


def expected_token_counts(rows, tokenizers):
    word_tokenizer = Tokenizer.from_str(tokenizers["words"].definition)
    for version, encode in {
        "bytes": tokenizers["bytes"].encoder(),
        "words": word_tokenizer.encode,
    }.items():
        for group_key in {row[2:] for row in rows}:
            texts = [row[1] or "" for row in rows if row[2:] == group_key]
            yield *group_key, version, len(texts), sum(
                len(encode(text)) for text in texts
            ), len("".join(texts).encode())


def test_inserts_updates_and_deletes_match_full_recount_on_edge_cases(
    store, counted, tokenizers
):
    unchanged = [
        (*row, ["web", None][i % 2], ["en", None, "de"][i % 3])
        for i, row in enumerate(make_edge_case_documents())
    ]
    original = [(50, "first draft", "wiki", None)]
    updated = [(50, "the final text", "wiki", "en")]
    deleted = [(51, "x", "old", "fr")]
    apply_batch(
        store, "load", inserts(counted(unchanged + unchanged[:6] + original + deleted))
    )
    apply_batch(
        store,
        "tidy",
        revisions(counted(original), counted(updated)).union(
            to_delete_changes(counted(deleted))
        ),
    )
    assert to_sorted_tuples(read_totals(store).collect()) == to_sorted_tuples(
        expected_token_counts(unchanged + unchanged[:6] + updated, tokenizers)
    )


def test_apply_batch_is_idempotent_across_restarts_and_later_batches(
    spark, store, counted
):
    changes = inserts(counted([(1, "one", "web", "en")]))
    applied = [
        apply_batch(Store(spark, store.root), batch_id, changes)
        for batch_id in ("a", "a", "b", "a")
    ]
    assert applied == [True, False, True, False]
    assert {row.n_documents for row in read_totals(store).collect()} == {2}


def test_batch_causing_negative_total_is_not_committed_and_can_be_retried(
    store, counted
):
    counts_df = counted([(1, "one", "web", "en")])
    with pytest.raises(token_counts.NegativeTotalError):
        apply_batch(store, "a", to_delete_changes(counts_df))
    assert read_totals(store).count() == 0
    assert apply_batch(store, "a", inserts(counts_df))


def test_empty_batch_is_recorded_without_changing_totals(store, counted):
    assert [apply_batch(store, "a", inserts(counted([]))) for _ in range(2)] == [
        True,
        False,
    ]
    assert read_totals(store).count() == 0
