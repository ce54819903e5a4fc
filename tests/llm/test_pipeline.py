"""Test on synthetic data that each corpus pipeline stage consumes the previous output and preserves clean documents."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from adtally.sources.scratch import stash
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    to_sorted_tuples,
    with_clashing_columns,
)

FOOTER = "All rights reserved."
PASSAGE = generate_text("shared passage", 60)
CLEAN_DOCS = {
    doc_id: generate_text(f"clean {doc_id}", 80) for doc_id in range(100, 160)
}
# The insults are deliberate test data for the toxicity filter.
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 30)} stupid idiot {generate_text(-doc_id, 30)}"
    for doc_id in range(200, 220)
}
FOOTER_DOCS = {
    doc_id: f"{generate_text(doc_id, 50)}\n{FOOTER}" for doc_id in range(300, 306)
}
DUPLICATE_DOCS = {
    400: generate_text("copy", 900),
    401: generate_text("copy", 900),
    402: f"{generate_text('copy', 900)} more",
}
SHARED_PASSAGE_DOCS = {
    500: f"{generate_text(500, 40)}<{PASSAGE}>",
    501: f"[{PASSAGE}]{generate_text(501, 40)}",
    502: PASSAGE,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | FOOTER_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS
    rows = [
        dict(doc_id=doc_id, text=text, lang="xx", source="web", n_chars=len(text))
        for doc_id, text in texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), corpus_dir / "documents.parquet")
    labels = [
        dict(doc_id=doc_id, toxic=int(doc_id in TOXIC_DOCS))
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
    ]
    pq.write_table(pa.Table.from_pylist(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def collect_stage_results(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stash(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results[1:]]


def test_each_stage_removes_only_its_target_content(spark, folder):
    *filter_outputs, sequences = collect_stage_results(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    non_toxic, line_deduped, near_deduped, passage_deduped = (
        {row.doc_id: row.text for row in rows} for rows in filter_outputs
    )
    assert non_toxic == CLEAN_DOCS | FOOTER_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS
    assert line_deduped == non_toxic | {
        doc_id: generate_text(doc_id, 50) for doc_id in range(301, 306)
    }
    assert near_deduped == {
        doc_id: text
        for doc_id, text in line_deduped.items()
        if doc_id not in (401, 402)
    }
    assert passage_deduped | {502: PASSAGE} == near_deduped | {
        500: f"{generate_text(500, 40)}<>",
        501: f"[]{generate_text(501, 40)}",
    }
    assert all(row.n_chars == len(row.text) for rows in filter_outputs for row in rows)
    assert {row.doc_id for row in sequences} == set(near_deduped) - {502}
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, folder).collect()
    ) == to_sorted_tuples(sequences)


def test_all_stages_handle_edge_cases_and_column_name_collisions(spark, folder):
    docs = with_clashing_columns(
        documents(spark, make_edge_case_documents())
    ).withColumn("n_chars", lit(None).cast("bigint"))
    *_, deduped_rows, sequences = collect_stage_results(spark, docs, folder)
    assert {row.REMOVED for row in deduped_rows} == {"extra"}
    assert [
        (row.doc_id, row.text, row.n_chars)
        for row in deduped_rows
        if row.doc_id in (1, 2, 3)
    ] == [(1, None, None)]
    assert [row.doc_id for row in deduped_rows].count(5) == 1
    assert {row.doc_id for row in sequences} == {row.doc_id for row in deduped_rows}


def test_empty_input_returns_no_sequences(spark, folder):
    assert collect_stage_results(spark, documents(spark, []), folder) == [[]] * 5
