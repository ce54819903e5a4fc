"""Tokenize a batch of texts into sentences and dictionary-encoded words, so each distinct word is processed once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.arrays import run_start_mask

# Maximum words per sentence. Longer sentences are split so that benign words cannot dilute a toxic one.
SENTENCE_WORDS = 24

# Runs of at least this many single characters are also joined into one word, to catch s p a c e d spellings.
SPACED_CHARACTERS = 4


@dataclass(frozen=True)
class TokenizedSentences:
    """Index arrays mapping each word to its ``vocabulary`` entry and ``sentence``, and each sentence to its ``text``.

    Words are deduplicated per sentence, so that repeating a benign word does not inflate the toxicity score.
    """

    vocabulary: np.ndarray
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    texts: int

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedSentences:
        """Split texts into sentences of whitespace-delimited, lowercased words, keeping only letters and digits."""
        token_lists = pc.utf8_split_whitespace(texts)
        tokens = token_lists.flatten().dictionary_encode()
        text_ids = token_lists.value_parent_indices().to_numpy()
        words = pc.replace_substring_regex(
            pc.utf8_lower(tokens.dictionary), r"[^\pL\pN]+", ""
        ).dictionary_encode()
        token_ids = tokens.indices.to_numpy()
        vocabulary, word_ids = (
            words.dictionary.to_pylist(),
            words.indices.to_numpy()[token_ids],
        )

        is_single_char = pc.utf8_length(words.dictionary).to_numpy()[word_ids] == 1
        run_offsets = np.append(
            np.flatnonzero(run_start_mask(is_single_char, text_ids)), len(word_ids)
        )
        for run in np.flatnonzero(
            is_single_char[run_offsets[:-1]]
            & (np.diff(run_offsets) >= SPACED_CHARACTERS)
        ):
            vocabulary.append(
                "".join(
                    vocabulary[char_id]
                    for char_id in word_ids[run_offsets[run] : run_offsets[run + 1]]
                )
            )
            word_ids[run_offsets[run]] = len(vocabulary) - 1

        ends_sentence = pc.match_substring_regex(tokens.dictionary, "[.!?]$").to_numpy(
            zero_copy_only=False
        )
        is_start = run_start_mask(text_ids) | np.roll(ends_sentence[token_ids], 1)
        is_start = (
            np.arange(len(word_ids)) - np.flatnonzero(is_start)[is_start.cumsum() - 1]
        ) % SENTENCE_WORDS == 0
        packed_pairs = np.sort(((is_start.cumsum() - 1) << 32) + word_ids)
        sentence_ids, word_ids = np.divmod(
            packed_pairs[run_start_mask(packed_pairs)], 1 << 32
        )
        return cls(
            np.array(vocabulary, object),
            word_ids,
            sentence_ids,
            text_ids[is_start],
            len(texts),
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, given per vocabulary entry, over the words of each sentence."""
        return np.bincount(self.sentence, word_values[self.word])

    def select(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the words of the given sentences, and each word's sentence index within the selection."""
        mask = np.isin(self.sentence, sentence_ids)
        return (
            self.vocabulary[self.word[mask]],
            run_start_mask(self.sentence[mask]).cumsum() - 1,
        )
