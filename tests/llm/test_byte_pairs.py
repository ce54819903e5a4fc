"""Test that chunked BPE encoding matches whole-text encoding and that decoding restores the original bytes."""

from __future__ import annotations

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from adtally.llm import byte_pairs, queries, vocabularies
from adtally.llm.vocabularies import (
    BytePairRanks,
    JsonTokenizer,
    resolve_tokenizer_file,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_documents,
    to_sorted_tuples,
    with_clashing_columns,
)

# Fragments that make pre-token boundaries depend on where a scan starts and ends.
FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "'re",
    "l",
    "s",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\u00a0",
    "7",
    "é",
    "🙂",
    "!",
    "word",
    "x" * 30,
]


@pytest.fixture(scope="module")
def ranks(spark):
    return BytePairRanks.read(spark, resolve_tokenizer_file(queries.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def encode_whole(spark):
    """Return a reference encoder for the same vocabulary, using Hugging Face Tokenizers."""
    reference_tokenizer = Tokenizer.from_str(
        JsonTokenizer.read(
            spark, resolve_tokenizer_file("byte_bpe_50k.json")
        ).definition
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


class PieceLengthEncoder(BytePairRanks):
    """Stub that encodes each chunk as its length to expose chunk boundaries."""

    def encoder(self):
        return lambda text: [len(text)]


@pytest.mark.parametrize("chunk, overlap", [(9, 8), (40, 24), (100, 80)])
def test_chunk_boundaries_do_not_change_token_ids(
    spark, ranks, encode_whole, chunk, overlap
):
    rng = random.Random(chunk)
    rows = [(i, "".join(rng.choices(FRAGMENTS[: 16 + i % 2], k=i))) for i in range(400)]
    encoded = byte_pairs.encode(documents(spark, rows), ranks, chunk, overlap)
    assert dict(encoded.collect()) == {
        doc_id: encode_whole(text) for doc_id, text in rows
    }


def test_chunks_prose_but_not_a_single_long_word(spark):
    docs = documents(spark, [(1, generate_text(1, 400)[:1000]), (2, "x" * 1000)])
    chunk_lengths = dict(
        byte_pairs.encode(docs, PieceLengthEncoder(""), 100, 30).collect()
    )
    assert len(chunk_lengths[1]) == 10 and sum(chunk_lengths[1]) == 1000
    assert chunk_lengths[2] == [1000]


@pytest.mark.parametrize(
    "chunk, overlap", [(64, 32), (byte_pairs.CHUNK_CHARS, byte_pairs.OVERLAP_CHARS)]
)
def test_edge_case_documents_round_trip(spark, ranks, encode_whole, chunk, overlap):
    rows = make_edge_case_documents()
    encoded = byte_pairs.encode(
        with_clashing_columns(documents(spark, rows)), ranks, chunk, overlap
    )
    expected = [
        (doc_id, encode_whole(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        byte_pairs.decode(encoded, ranks).collect()
    ) == to_sorted_tuples(expected)


def test_repeated_words_are_encoded_once_per_batch(ranks, encode_whole, monkeypatch):
    texts = [generate_text(1, 500)] * 100
    encoder_inputs = []
    real_encoder = vocabularies._tiktoken(ranks.lines, ranks.pattern)
    for name in ("_tiktoken", "_rank_encoder"):
        monkeypatch.setattr(
            vocabularies,
            name,
            lambda *_: lambda text: encoder_inputs.append(text) or real_encoder(text),
        )
    assert ranks.encode(pa.array(texts)).to_pylist() == [encode_whole(texts[0])] * 100
    assert 0 < sum(map(len, encoder_inputs)) <= len(texts[0])


def test_per_word_encoding_matches_whole_text_encoding(ranks, encode_whole):
    rng = random.Random(1)
    fragments = [*FRAGMENTS, *"    \t\r\x00\x1c\x85\u1680\u2003\u2028\u3000«—の語я"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    for texts in (
        random_texts,
        [""] * 5000,
        [" ", "x"] * 5000,
        [" a b"] * 5000,
        ["", "a b" + "\n" * 1_100_001 + "c d"],
    ):
        assert ranks.encode(pa.array(texts)[1:]).to_pylist() == list(
            map(encode_whole, texts[1:])
        )


def test_custom_pattern_disables_word_splitting(spark, ranks):
    line_tokenizer = BytePairRanks(ranks.lines, r"[^\n]+|\n")
    text = "of  the   end\n" * 3000
    assert line_tokenizer.encode(pa.array([text])).to_pylist() == [
        line_tokenizer.encoder()(text)
    ]
    assert byte_pairs.encode(
        documents(spark, [(1, text)]), line_tokenizer
    ).first().ids == line_tokenizer.encoder()(text)


def test_encodes_over_a_million_consecutive_newlines(ranks, encode_whole):
    text = "start" + "\n" * 1_100_001 + "end"
    assert ranks.encoder()(text) == encode_whole(text)


def test_decode_preserves_partial_utf8_and_returns_null_for_unknown_ids(
    spark, ranks, encode_whole
):
    partial_char_ids = encode_whole("🙂")[:1]
    rows = [
        (1, partial_char_ids),
        (2, None),
        (3, [1, None]),
        (4, [60_000]),
        (5, [-1]),
        (6, []),
    ]
    decoded = byte_pairs.decode(
        spark.createDataFrame(rows, "doc_id int, ids array<int>"), ranks
    )
    assert [row.decoded for row in decoded.orderBy("doc_id").collect()] == [
        b"\xf0\x9f",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        byte_pairs.decode(byte_pairs.encode(documents(spark, []), ranks), ranks).count()
        == 0
    )


def test_query_reports_digests_of_ids_and_bytes(spark, small_dir, encode_whole):
    expected = []
    for doc_id, text in read_documents(small_dir):
        ids = encode_whole(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert to_sorted_tuples(
        queries.byte_pair_round_trip(spark, small_dir).collect()
    ) == to_sorted_tuples(expected)
