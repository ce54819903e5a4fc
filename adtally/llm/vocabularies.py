"""Tokenizers that are read once, serialised to the executors with the job, and built once per worker."""

from __future__ import annotations

import base64
import json
import os
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from adtally.llm.word_merges import (
    PLAIN_CHARACTER_PATTERN,
    PLAIN_WORD_PATTERN,
    WordMerges,
)
from adtally.sources.files import FileSystem

# Pre-tokenization pattern for byte-level BPE: English contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_BYTES = 4

# tiktoken's splitter overflows its stack on a million consecutive whitespace characters.
_MAX_TIKTOKEN_LENGTH = 500_000

# With SPLIT_PATTERN, a space before non-whitespace starts a pre-token, so splitting there changes no pre-tokens.
WORD_START_PATTERN = r" \S"

# Lookup table of the bytes that never start a whitespace character in UTF-8.
_IS_WORD_START_BYTE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Smaller batches repeat too few words for deduplication to pay off.
_BY_WORD_BYTES = 16_384


def resolve_tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the URI of a file in a local ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"file://{os.path.abspath(os.path.join(folder or os.environ['TOKENIZER_DIR'], name))}"


@dataclass(frozen=True)
class JsonTokenizer:
    """A tokenizer in the JSON format of the ``tokenizers`` library."""

    definition: str = field(repr=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> JsonTokenizer:
        """Read the tokenizer from any file system that Spark can access."""
        return cls(FileSystem(spark, path).read_text(path))

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Return each text's token ids as little-endian 32-bit integers, without adding special tokens."""
        return _build_json_encoder(self.definition)(texts)

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        return pc.binary_length(self.encode(texts)).to_numpy() // ID_BYTES


@dataclass(frozen=True)
class BytePairRanks:
    """A byte-level BPE vocabulary (one base64 token and rank per line) and its split pattern."""

    lines: str = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> BytePairRanks:
        """Read the vocabulary from any file system that Spark can access."""
        return cls(FileSystem(spark, path).read_text(path), pattern)

    def encoder(self) -> Callable[[str], list[int]]:
        """Return a function that encodes a text to token ids by merging each pre-token's bytes in rank order."""
        return _rank_encoder(self.lines, self.pattern)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return each text's token ids. Nulls are not allowed. The default pattern lets repeated words be encoded once."""
        if self.pattern != SPLIT_PATTERN or texts.nbytes < _BY_WORD_BYTES:
            return self._encode_each(texts)
        words, text_offsets = _split_words(texts)
        words = words.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.fromiter(map(len, map(self.encoder(), texts.to_pylist())), np.int64)

    def tokens(self) -> dict[int, bytes]:
        """Return a mapping from token id to raw bytes."""
        return _parse_tokens(self.lines)

    def _encode_each(self, texts: pa.StringArray) -> pa.ListArray:
        return pa.array(map(self.encoder(), texts.to_pylist()), pa.list_(pa.int32()))

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word. Space-prefixed words are batched into one text, whose ids are split by byte offset."""
        data, byte_offsets = _get_bytes_and_offsets(words)
        sizes = np.diff(byte_offsets)
        is_batched = (
            _word_start_mask(data)[byte_offsets[:-1]]
            & (sizes > 1)
            & (sizes <= _MAX_TIKTOKEN_LENGTH)
        )
        data, byte_offsets = _get_bytes_and_offsets(words.filter(is_batched))
        ids = np.array(
            _tiktoken(self.lines, self.pattern)(data.tobytes().decode()), np.int32
        )
        token_offsets = (
            _token_sizes(self.lines)[ids].cumsum().searchsorted(byte_offsets, "right")
        )
        parts = [
            self._encode_each(words.filter(~is_batched)),
            pa.ListArray.from_arrays(token_offsets, ids),
        ]
        indices = (
            np.where(
                is_batched, len(parts[0]) + is_batched.cumsum(), (~is_batched).cumsum()
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)


def _split_words(texts: pa.StringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts at word starts, returning a flat array of words and each text's offset into it."""
    data, text_offsets = _get_bytes_and_offsets(texts)
    is_start = _word_start_mask(data)
    is_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_start)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, word_offsets.searchsorted(text_offsets)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return whether a word is guaranteed to start at each offset, including the one after the last byte."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (data[:-1] == ord(" ")) & _IS_WORD_START_BYTE[data[1:]]
    return is_start


def _get_bytes_and_offsets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@lru_cache(maxsize=2)
def _build_json_encoder(definition: str) -> Callable[[pa.StringArray], pa.BinaryArray]:
    """Build a batch encoder. If the tokenizer drops whitespace, encode each distinct word once and concatenate the ids.

    This fast path is used only if it matches the library on a probe covering whitespace and all plain characters.
    """
    tokenizer = Tokenizer.from_str(definition)
    model = json.loads(definition)["model"]
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_with_library(texts: pa.StringArray) -> pa.BinaryArray:
        encoded = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(
            [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded], pa.binary()
        )

    if not model.get("end_of_word_suffix") or "ByteLevel" not in str(
        tokenizer.pre_tokenizer
    ):
        return encode_with_library
    merges = WordMerges(model)

    def encode_by_word(texts: pa.StringArray) -> pa.BinaryArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        is_plain = pc.match_substring_regex(
            words.dictionary, PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        parts = [
            encode_with_library(words.dictionary.filter(~is_plain)),
            merges.encode(words.dictionary.filter(is_plain)),
        ]
        indices = (
            np.where(is_plain, len(parts[0]) + is_plain.cumsum(), (~is_plain).cumsum())
            - 1
        )
        ids = pa.concat_arrays(parts).take(indices[words.indices.to_numpy()])
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    characters = re.findall(PLAIN_CHARACTER_PATTERN, "".join(map(chr, range(0x800))))
    probe = pa.array(
        [
            " It's  42,\tno?\r\n\nYes \v\f",
            *[f"{c} {c}{c} a{c}b 1{c}2 .{c}." for c in characters],
        ]
    )
    return (
        encode_by_word
        if encode_by_word(probe).equals(encode_with_library(probe))
        else encode_with_library
    )


@lru_cache(maxsize=2)
def _parse_tokens(lines: str) -> dict[int, bytes]:
    fields = (line.rpartition(" ") for line in lines.splitlines() if line)
    return {int(rank): base64.b64decode(token) for token, _, rank in fields}


@lru_cache(maxsize=2)
def _token_sizes(lines: str) -> np.ndarray:
    tokens = _parse_tokens(lines)
    return np.bincount(list(tokens), list(map(len, tokens.values()))).astype(np.int64)


@lru_cache(maxsize=4)
def _tiktoken(lines: str, pattern: str) -> Callable[[str], list[int]]:
    ranks = {token: rank for rank, token in _parse_tokens(lines).items()}
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@lru_cache(maxsize=2)
def _rank_encoder(lines: str, pattern: str) -> Callable[[str], list[int]]:
    encode_text = _tiktoken(lines, pattern)

    def encode(text: str) -> list[int]:
        if len(text) <= _MAX_TIKTOKEN_LENGTH:
            return encode_text(text)
        encode_pre_token = _tiktoken(lines, "(?s).+")
        return [
            rank
            for pre_token in regex.finditer(pattern, text)
            for rank in encode_pre_token(pre_token[0])
        ]

    return encode
