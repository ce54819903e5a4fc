"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using built-in Spark functions.

Each n-gram of ``gram`` words gets a rolling hash, and the minimum of every ``window`` consecutive hashes
is selected with its position, taking the rightmost on a tie. Selection depends only on the window, so two
texts that share ``gram + window - 1`` consecutive words share a selected hash, whose positions locate the match.
About 2 in ``window + 1`` hashes are selected.

A fingerprint is a single column expression: no Python runs on the executors, and there is no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_repeat,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from adtally.llm.documents import document_id, let

# Six consecutive shared words guarantee a match, so single-sentence texts can be compared too.
GRAM_WORDS = 3
WINDOW_GRAMS = 4

# Runs of letters and digits. Chinese and Japanese have no spaces, so each of their characters is a word.
WORD_PATTERN = r"[\u3040-\u9fff]|[\p{L}\p{M}\p{N}&&[^\u3040-\u9fff]]+"

# Appending to a Spark array copies it, so the rolling hash is computed in short blocks and restarted for each.
_ROLLING_BLOCK = 16
_POSITION_MASK = 2**31 - 1


def fingerprint_documents(
    docs: DataFrame, gram: int = GRAM_WORDS, window: int = WINDOW_GRAMS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates; see ``fingerprint``."""
    return docs.select(
        document_id(), fingerprint(col("text"), gram, window).alias("fingerprint")
    )


def fingerprint(
    text: Column, gram: int = GRAM_WORDS, window: int = WINDOW_GRAMS
) -> Column:
    """Return a full text's selected ``hash`` and word ``position`` pairs in order, ignoring case and punctuation.

    A text with fewer than ``gram`` words is treated as one n-gram, and one with fewer than ``window`` n-grams
    as one window. A text that is null or has no words has an empty fingerprint.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be at least 1")

    def build_fingerprint(word_hashes: Column) -> Column:
        padded = concat(
            word_hashes, array_repeat(lit(0).cast("bigint"), gram - size(word_hashes))
        )
        hashes = let(padded, lambda values: _rolling_hashes(values, gram))
        return when(
            size(word_hashes) > 0, let(hashes, lambda values: _winnow(values, window))
        ).otherwise(array())

    words = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
    return let(transform(words, lambda word: xxhash64(word)), build_fingerprint)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' distinct hashes, from 0 to 1. It is 1 if both are empty."""
    intersection_size, union_size = (
        size(set_op(left["hash"], right["hash"]))
        for set_op in (array_intersect, array_union)
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` entries with hexadecimal hashes."""
    return array_join(
        transform(
            entries,
            lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
        ),
        " ",
    )


def _rolling_hashes(word_hashes: Column, gram: int) -> Column:
    """Compute cyclic polynomial hashes: each step rotates, removes the outgoing word and adds the incoming one."""
    last_start = size(word_hashes) - gram

    def append_next_hash(hashes: Column, start: Column) -> Column:
        parts = [
            _rotate_left(element_at(hashes, -1), 1),
            _rotate_left(word_hashes[start - 1], gram),
            word_hashes[start + (gram - 1)],
        ]
        return array_append(hashes, _xor(parts))

    def hash_block(block_start: Column) -> Column:
        initial_hash = _xor(
            [
                _rotate_left(word_hashes[block_start + offset], gram - 1 - offset)
                for offset in range(gram)
            ]
        )
        remaining_starts = F.slice(
            sequence(
                block_start, least(block_start + (_ROLLING_BLOCK - 1), last_start)
            ),
            2,
            _ROLLING_BLOCK,
        )
        return aggregate(remaining_starts, array(initial_hash), append_next_hash)

    return flatten(
        transform(sequence(lit(0), last_start, lit(_ROLLING_BLOCK)), hash_block)
    )


def _winnow(hashes: Column, window: int) -> Column:
    """Select each window's minimum hash by its high 33 bits. The low bits hold the inverted position to break ties."""
    sort_keys = transform(
        hashes, lambda value, position: value.bitwiseOR(_POSITION_MASK) - position
    )
    starts = sequence(lit(1), greatest(size(hashes) - (window - 1), lit(1)))
    minima = let(
        sort_keys,
        lambda values: transform(
            starts, lambda start: array_min(F.slice(values, start, window))
        ),
    )
    positions = transform(
        array_distinct(minima),
        lambda value: bitwise_not(value).bitwiseAND(_POSITION_MASK),
    )
    return transform(
        positions,
        lambda pos: struct(
            hashes[pos].alias("hash"), pos.cast("int").alias("position")
        ),
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits % 64).bitwiseOR(shiftrightunsigned(value, -bits % 64))


def _xor(values: list[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseXOR(right), values)
