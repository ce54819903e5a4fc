"""Vectorised BPE over plain words, for tokenizers that lowercase, drop whitespace and use an end-of-word suffix.

These tokenizers spend most of their time on short words that need no normalisation. This module applies
the merges to many such words at once with array operations, which is several times faster and gives the same ids.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.arrays import concat_ranges

# Latin and Cyrillic letters, digits, and ASCII symbols that start neither an English contraction nor a special token.
PLAIN_CHARACTER_PATTERN = "[!-&(-;=-~À-ÖØ-öø-įı-ſЀ-џ]"
PLAIN_WORD_PATTERN = f"^{PLAIN_CHARACTER_PATTERN}{{1,40}}$"

_SIGN, _LETTER, _DIGIT = range(3)
_BYTE_CLASSES = np.array(
    [
        _LETTER if chr(byte).isalpha() else _DIGIT if chr(byte).isdigit() else _SIGN
        for byte in range(128)
    ]
)
_BYTE_CLASSES = np.append(_BYTE_CLASSES, np.full(128, _LETTER))


class WordMerges:
    """Byte-level BPE merge rules, built from the ``model`` section of a tokenizer's JSON."""

    def __init__(self, model: Mapping) -> None:
        vocab = model["vocab"]
        suffixes = ("", model["end_of_word_suffix"])
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._first_ids = np.array(
            [
                [vocab[symbol + suffix] for suffix in suffixes]
                for symbol in _byte_symbols()
            ]
        )
        self._ranks = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged = np.array([vocab[left + right] for left, right in merges])

    def encode(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return each word's token ids as little-endian 32-bit integers. Words must match ``PLAIN_WORD_PATTERN``."""
        words = pc.utf8_lower(words)
        lengths = pc.binary_length(words).to_numpy()
        starts = lengths.cumsum() - lengths
        data = np.frombuffer(words.buffers()[2], np.uint8, lengths.sum())
        # Letter runs, symbol runs and single digits are pre-tokens. Merges never cross an end-of-word suffix.
        is_end = (_BYTE_CLASSES[data] != np.roll(_BYTE_CLASSES[data], -1)) | (
            _BYTE_CLASSES[data] == _DIGIT
        )
        is_end[starts + lengths - 1] = True
        ids = self._first_ids[data, is_end.view(np.uint8)]
        counts = self._merge_in_place(ids, starts, lengths)
        packed = ids[concat_ranges(starts, counts)].astype("<u4")
        offsets = np.append(0, 4 * counts.cumsum()).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        )

    def _merge_in_place(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply the merges to ``ids`` in place and return each word's token count.

        Words of equal length form a matrix. Each merges its lowest-rank pair, then joins the words one token shorter.
        """
        counts = np.ones_like(lengths)
        max_width = lengths.max(initial=1)
        active_words = np.empty(0, np.int64)
        matrix = np.empty((0, max_width), np.int64)
        for width in range(max_width, 1, -1):
            new_words = np.flatnonzero(lengths == width)
            columns = np.arange(width)
            active_words = np.append(active_words, new_words)
            matrix = np.vstack([matrix, ids[starts[new_words, None] + columns]])
            ranks = self._ranks.get_indexer(
                (matrix[:, :-1] << 32 | matrix[:, 1:]).ravel()
            ).reshape(-1, width - 1)
            best_pos = ranks.view(np.uint64).argmin(axis=1)
            best_rank = ranks[np.arange(len(active_words)), best_pos]
            done = best_rank < 0
            (
                ids[starts[active_words[done], None] + columns],
                counts[active_words[done]],
            ) = (matrix[done], width)
            matrix[np.arange(len(active_words)), best_pos] = self._merged[best_rank]
            active_words = active_words[~done]
            matrix = matrix[
                ~done[:, None] & (columns != best_pos[:, None] + 1)
            ].reshape(-1, width - 1)
        ids[starts[active_words]] = matrix[:, 0]
        return counts


def _byte_symbols() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]
