"""A gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM trained on its Nystroem features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

from adtally.llm.arrays import concat_ranges

# Odd multiplier used to combine the characters of a subsequence into a 64-bit hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_BLOCK = 8192


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel that compares words by shared subsequences of ``order`` characters, including word boundary markers.

    Each occurrence is down-weighted by a factor of ``decay`` per skipped character. Occurrences with
    more than ``max_skips`` skips are ignored, which keeps the cost linear in word length. The kernel
    of two sentences is the sum over their word pairs.
    """

    order: int = 4
    decay: float = 0.7
    max_skips: int = 2

    def occurrences(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield the word indices, subsequence hashes and weight for each gap pattern.

        Words are processed in blocks, so each pattern is yielded once per block.
        """
        for offset in range(0, len(words), _WORDS_PER_BLOCK):
            for word_idx, hashes, weight in self._occurrences_in(
                words[offset : offset + _WORDS_PER_BLOCK]
            ):
                yield offset + word_idx, hashes, weight

    def _occurrences_in(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        code_points = np.frombuffer(
            "".join(map("^{}$".format, words)).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        lengths = np.fromiter(map(len, words), np.int64) + 2
        for span in range(self.order, self.order + self.max_skips + 1):
            counts = np.maximum(lengths - span + 1, 0)
            starts, word_idx = concat_ranges(
                lengths.cumsum() - lengths, counts
            ), np.arange(len(words)).repeat(counts)
            columns = [code_points[starts + offset] for offset in range(span)]
            for inner_columns in combinations(columns[1:-1], self.order - 2):
                hashes = columns[0]
                for column in (*inner_columns, columns[-1]):
                    hashes = hashes * _HASH_MULTIPLIER + column
                yield word_idx, hashes, self.decay ** (span - self.order)


@dataclass(frozen=True)
class KernelExpansion:
    """A weighted sum of kernel values against landmarks, precomputed as one weight per subsequence hash."""

    kernel: SubsequenceKernel
    names: pd.Index
    weights: np.ndarray

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        """Return the weighted sum for each word. The cost is independent of the number of landmarks."""
        weights = np.append(self.weights, 0)
        scores = np.zeros(len(words))
        for word_idx, hashes, weight in self.kernel.occurrences(words):
            np.add.at(
                scores, word_idx, weight * weights[self.names.get_indexer(hashes)]
            )
        return scores


class Nystroem:
    """Feature map whose dot products approximate the kernel by projecting onto a set of landmarks.

    By default each of ``words`` is a landmark. If ``landmark`` ids are given, words sharing an id form one sentence.
    """

    def __init__(
        self,
        kernel: SubsequenceKernel,
        words: Sequence[str],
        landmark: np.ndarray | None = None,
    ) -> None:
        landmark = np.arange(len(words)) if landmark is None else landmark
        self.kernel = kernel
        self.size = landmark.max() + 1
        occurrences = [
            {"landmark": landmark[word_idx], "name": hashes, "weight": weight}
            for word_idx, hashes, weight in kernel.occurrences(words)
        ]
        postings = (
            pd.concat(map(pd.DataFrame, occurrences))
            .groupby(["name", "landmark"], as_index=False)
            .sum()
        )
        self._landmark = postings["landmark"].to_numpy()
        self._weight = postings["weight"].to_numpy()
        hashes, starts, self._name, counts = np.unique_all(postings["name"].to_numpy())
        # A hash not found in any landmark gets index -1, which selects the empty posting list appended here.
        self._names = pd.Index(hashes)
        self._starts = np.append(starts, 0)
        self._counts = np.append(counts, 0)
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel_values(words, landmark))
        is_significant = eigenvalues > 1e-6
        self._whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )

    def kernel_values(
        self, words: Sequence[str], sentence_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the kernel against each landmark, per word or per sentence given ascending ``sentence_ids``."""
        sentence_ids = np.arange(len(words)) if sentence_ids is None else sentence_ids
        values = np.zeros((sentence_ids.max(initial=-1) + 1) * self.size)
        for word_idx, hashes, weight in self.kernel.occurrences(words):
            hash_idx = self._names.get_indexer(hashes)
            counts = self._counts[hash_idx]
            posting_idx = concat_ranges(self._starts[hash_idx], counts)
            flat_idx = (sentence_ids[word_idx] * self.size).repeat(
                counts
            ) + self._landmark[posting_idx]
            np.add.at(values, flat_idx, weight * self._weight[posting_idx])
        return values.reshape(-1, self.size)

    def features(
        self, words: Sequence[str], sentence_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the feature vector of each word or sentence."""
        return self.kernel_values(words, sentence_ids) @ self._whitening

    def expansion(self, coefficients: np.ndarray) -> KernelExpansion:
        """Return a callable that computes the dot product of a word's features with ``coefficients``."""
        weights = self._weight * (self._whitening @ coefficients)[self._landmark]
        return KernelExpansion(
            self.kernel, self._names, np.bincount(self._name, weights)
        )


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss using Newton's method and return its coefficients and intercept."""
    signed_features = np.column_stack([features, np.ones(len(features))])
    signed_features *= np.where(is_positive, 1, -1)[:, None]
    penalty = np.append(np.ones(features.shape[1]), 1e-6) / cost

    def loss(weights: np.ndarray) -> float:
        return (
            penalty @ weights**2
            + (np.maximum(1 - signed_features @ weights, 0) ** 2).sum()
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        support = signed_features[signed_features @ weights < 1]
        step = (
            np.linalg.solve(support.T @ support + np.diag(penalty), support.sum(axis=0))
            - weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(next_weights) >= loss(weights) * (1 - 1e-6):
            return weights[:-1], weights[-1]
        weights = next_weights
