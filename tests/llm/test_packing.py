"""Test that packed sequences have power-of-two lengths and contain every document token exactly once."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from adtally.llm import packing, queries
from adtally.llm.vocabularies import JsonTokenizer, resolve_tokenizer_file
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_documents,
    to_sorted_tuples,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return JsonTokenizer.read(
        spark, resolve_tokenizer_file(queries.WORD_TOKENIZER_FILE)
    )


def expected_pieces(rows, tokenizer, max_length):
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start, length = 0, max_length
        while start < len(ids):
            while start + length > len(ids):
                length //= 2
            yield doc_id, start, length, len(ids), np.array(
                ids[start : start + length], "<u4"
            ).tobytes()
            start += length


def test_lengths_are_binary_decomposition_of_token_count():
    assert packing.binary_lengths(5000, 4096) == [4096, 512, 256, 128, 8]
    assert packing.binary_lengths(8192, 4096) == [4096, 4096]
    assert packing.binary_lengths(1, 4096) == [1]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_cases_match_whole_text_encoding(spark, name):
    tokenizer = JsonTokenizer.read(spark, resolve_tokenizer_file(name))
    rows = make_edge_case_documents()
    packed = packing.pack(
        with_clashing_columns(documents(spark, rows)), tokenizer, 256
    ).collect()
    assert to_sorted_tuples(row[:5] for row in packed) == to_sorted_tuples(
        expected_pieces(rows, tokenizer, 256)
    )
    assert len({row.sequence_id for row in packed}) == len(packed)
    assert all(row.offset == 0 and row.length == 2**row.bucket for row in packed)


def test_random_text_encoding_matches_reference_tokenizer(tokenizer):
    rng = random.Random(0)
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    alphabets = [
        "aeht ",
        "aA.!1's< \n",
        "".join(map(chr, range(0x180))) + " " * 60,
        "ЖжИİıΣß-\u0301 ",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(200)))
        for alphabet in alphabets
        for _ in range(300)
    ]
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in tokenizer.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_sequence_ids_are_ordered_by_bucket_and_independent_of_partitioning(
    spark, tokenizer
):
    docs = documents(spark, [(i, generate_text(i, i)) for i in range(60)])
    packed = packing.pack(docs, tokenizer, 64).orderBy("sequence_id").collect()
    assert [row.length for row in packed] == sorted(row.length for row in packed)
    assert (
        packing.pack(docs.repartition(7), tokenizer, 64)
        .orderBy("sequence_id")
        .collect()
        == packed
    )


def test_output_is_partitioned_by_bucket(spark, tokenizer, tmp_path):
    packing.write_buckets(
        packing.pack(documents(spark, [(1, "a b c d")]), tokenizer),
        str(tmp_path / "out"),
    )
    assert sorted(path.name for path in (tmp_path / "out").glob("bucket=*")) == [
        "bucket=0",
        "bucket=2",
    ]


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert packing.pack(documents(spark, []), tokenizer).count() == 0


def test_max_length_must_be_a_power_of_two(spark, tokenizer):
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(documents(spark, []), tokenizer, 1000)


def test_query_reports_sequence_checksums(spark, small_dir, tokenizer):
    sequences = expected_pieces(read_documents(small_dir), tokenizer, 4096)
    expected = [
        (doc_id, start, length, zlib.crc32(ids), total_tokens)
        for doc_id, start, length, total_tokens, ids in sequences
    ]
    assert to_sorted_tuples(
        row[:5] for row in queries.sequence_packing(spark, small_dir).collect()
    ) == to_sorted_tuples(expected)
