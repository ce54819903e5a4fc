"""Tests for the string kernel against brute force and the classifier on held-out texts. All sentences are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from adtally.llm import queries, toxicity
from adtally.llm.copies import deduplicate_labelled_texts
from adtally.llm.string_kernel import Nystroem, SubsequenceKernel, fit_svm
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    to_sorted_tuples,
    with_clashing_columns,
)

INSULTS = ["idiot", "stupid", "worthless", "pathetic"]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    inserted_words = [rng.choice(INSULTS) if i % 4 == 0 else "" for i in range(800)]
    rows = [
        (i, f"{generate_text(i, 4)} {word} {generate_text(-i, 5)}.")
        for i, word in enumerate(inserted_words)
    ]
    return toxicity.fit(
        documents(spark, rows),
        labels(spark, enumerate(int(bool(word)) for word in inserted_words)),
    )


def test_kernel_values_match_subsequence_enumeration():
    def subsequence_weights(word):
        weights, padded = Counter(), f"^{word}$"
        for indices in combinations(range(len(padded)), 3):
            if (skips := indices[-1] - indices[0] - 2) <= 2:
                weights["".join(padded[i] for i in indices)] += 0.5**skips
        return weights

    def reference_kernel(word, other):
        return sum(
            weight * subsequence_weights(other)[subseq]
            for subseq, weight in subsequence_weights(word).items()
        )

    words = ["cat", "cart", "banana", "", "żółć"]
    landmarks = ["cat", "bandana", "żółw"]
    expected = [
        [reference_kernel(word, landmark) for landmark in landmarks] for word in words
    ]
    nystroem = Nystroem(SubsequenceKernel(order=3, decay=0.5, max_skips=2), landmarks)
    assert nystroem.kernel_values(words) == pytest.approx(np.array(expected))
    assert nystroem.features(words) @ nystroem.features(landmarks).T == pytest.approx(
        np.array(expected)
    )
    assert nystroem.expansion(np.arange(3))(words) == pytest.approx(
        nystroem.features(words) @ np.arange(3)
    )


def test_svm_finds_maximum_margin():
    weights, intercept = fit_svm(
        np.array([[0.0], [1], [3], [9]]), np.array([False, False, True, True]), cost=1e4
    )
    assert (*weights, intercept) == pytest.approx((1, -2), abs=0.01)


def test_flags_obfuscated_insults_but_not_unseen_clean_sentences(model):
    obfuscated = [
        "IDIOT!",
        "i.d.i.o.t",
        "s t u p i d",
        "stu9pid",
        "idxiot",
        "worthhless",
        "patxhetic",
        "worthlss",
    ]
    assert (
        model.probabilities(
            pa.array(
                [
                    f"{generate_text(word, 3)} {word} {generate_text(1, 3)}"
                    for word in obfuscated
                ]
            )
        ).min()
        >= 0.3
    )
    assert (
        model.probabilities(
            pa.array([generate_text(f"new {i}", 10) for i in range(500)])
        ).max()
        < 0.3
    )


def test_flags_insults_at_end_of_long_text(model):
    clean_score, toxic_score = model.probabilities(
        pa.array(
            [
                generate_text(1, 20_000),
                f"{generate_text(1, 20_000)} stupid idiot. pathetic.",
            ]
        )
    )
    assert clean_score < 0.3 <= toxic_score


def test_edge_case_rows_are_scored_independently(spark, model):
    rows = [
        *make_edge_case_documents(),
        (20, "stupid"),
        (20, "stupid"),
        (None, "idiot"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    expected = [
        (*row, float(model.probabilities(pa.array([row[1] or ""]))[0])) for row in rows
    ]
    assert to_sorted_tuples(
        toxicity.score(docs, model).select("doc_id", "text", "score").collect()
    ) == to_sorted_tuples(expected)
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert to_sorted_tuples(
        row[:2] for row in filtered_df.collect()
    ) == to_sorted_tuples(make_edge_case_documents())


@pytest.mark.parametrize(
    "marks",
    [
        [],
        [(4, 0), (None, 1), (5, None), (99, 1)],
        [(1, 1), (2, 0)],
        [(4, 1), (4, 0), (2, 0)],
        [(5, 1), (12, 0)],
    ],
    ids=["none", "only clean", "only empty texts", "contradicting", "odd texts"],
)
def test_training_handles_edge_case_labels(spark, marks):
    docs = with_clashing_columns(documents(spark, make_edge_case_documents()))
    scores = [
        row.score
        for row in toxicity.score(
            docs, toxicity.fit(docs, labels(spark, marks))
        ).collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    if (4, 1) not in marks and (5, 1) not in marks:
        assert set(scores) <= {scores[0]} and scores[0] == pytest.approx(
            0.5 if (1, 1) in marks else 0, abs=0.2
        )


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert toxicity.score(docs, toxicity.fit(docs, labels(spark, []))).count() == 0


def test_query_is_accurate_on_held_out_documents(spark, large_dir):
    scored = queries.toxicity_scores(spark, large_dir).toPandas()
    held_out = scored[scored["held_out"]].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    positive_rates = held_out.groupby("toxic")["predicted"].mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.015


@pytest.mark.parametrize("edited", [0, 0.03], ids=["exact", "near"])
def test_stays_accurate_when_a_third_of_training_rows_duplicate_one_long_toxic_text(
    spark, large_dir, edited
):
    labelled = pd.read_parquet(f"{large_dir}/documents.parquet").merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    held_out = labelled[labelled["doc_id"] % 4 == 0]
    training = labelled[labelled["doc_id"] % 4 != 0]
    toxic_texts = training["text"][training["toxic"] == 1]
    words = min(toxic_texts, key=lambda text: abs(len(text) - 8700)).split(" ")
    rng = random.Random(0)
    # Generate synthetic duplicates by replacing a fraction of the words with random words from the same text.
    duplicates = {
        -i: " ".join(
            rng.choice(words) if rng.random() < edited else word for word in words
        )
        for i in range(1, len(training) // 2 + 1)
    }
    docs = documents(
        spark, [*zip(training["doc_id"], training["text"]), *duplicates.items()]
    )
    labels_df = labels(
        spark,
        [
            *zip(training["doc_id"], training["toxic"]),
            *dict.fromkeys(duplicates, 1).items(),
        ],
    )
    flagged = (
        toxicity.fit(docs, labels_df).probabilities(pa.array(list(held_out["text"])))
        >= toxicity.THRESHOLD
    )
    assert (
        flagged[held_out["toxic"] == 1].mean() > 0.9
        and flagged[held_out["toxic"] == 0].mean() < 0.015
    )


def test_flags_all_insults_when_they_outnumber_landmarks(spark):
    rng = random.Random(0)
    insults = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(6, 10))) for _ in range(600)
    ]
    inserted_words = insults * 3 + [""] * 1800
    # Each sentence appears with and without its insult, so no other word correlates with the label.
    rows = [
        (i, f"{generate_text(i % 1800, 4)} {word} {generate_text(-(i % 1800), 5)}.")
        for i, word in enumerate(inserted_words)
    ]
    model = toxicity.fit(
        documents(spark, rows),
        labels(spark, enumerate(int(bool(word)) for word in inserted_words)),
    )
    assert (
        model.probabilities(
            pa.array(
                [
                    f"{generate_text(word, 4)} {word} {generate_text(1, 5)}"
                    for word in insults
                ]
            )
        ).min()
        >= 0.3
    )
    assert (
        model.probabilities(
            pa.array([generate_text(f"new {i}", 10) for i in range(500)])
        ).max()
        < 0.3
    )


def test_deduplicates_texts_within_each_label(spark):
    text = generate_text("copied", 300)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, f"{text} idiot"),
        (4, f"{text} you idiot"),
        (5, generate_text(5, 300)),
    ]
    labels_df = labels(spark, [(1, 0), (2, 0), (3, 1), (4, 1), (5, 1)])
    deduplicated_df = deduplicate_labelled_texts(
        documents(spark, [(0, text), *rows]), labels_df, "toxic"
    ).select("key.doc_id", "toxic")
    assert to_sorted_tuples(deduplicated_df.collect()) == [(1, 0), (3, 1), (5, 1)]


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    scored = queries.toxicity_scores(spark, small_dir).toPandas()
    labels_pdf = pd.read_parquet(f"{small_dir}/labels.parquet")
    labels_pdf.loc[
        labels_pdf["doc_id"].isin(scored["doc_id"][scored["held_out"]]), "toxic"
    ] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    docs.assign(lang="xx", source="other").to_parquet(tmp_path / "documents.parquet")
    assert queries.toxicity_scores(spark, str(tmp_path)).toPandas().equals(scored)
