"""Toxicity scoring with a support vector machine (SVM) over a subsequence string kernel.

The kernel matches characters across gaps, so "id1iot" still resembles "idiot". Nyström landmarks approximate
it with a few hundred features, on which the SVM is trained from labelled sentences. Each sentence of a
text is then scored separately, and logistic calibration converts the margins into a probability.

Labels may also apply to longer texts. All sentences of a clean text are then treated as clean, and the
positive examples from a toxic text are the sentences containing the words most associated with toxicity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, row_number, xxhash64

from adtally.llm.copies import deduplicate_labelled_texts
from adtally.llm.documents import document_key, valid_text
from adtally.llm.runtime import run_with_disk_cleanup, make_batch_udf, returning_memory
from adtally.llm.sampling import sample_by_hash
from adtally.llm.sentences import TokenizedSentences
from adtally.llm.string_kernel import (
    KernelExpansion,
    Nystroem,
    SubsequenceKernel,
    fit_svm,
)
from adtally.sources.scratch import release

THRESHOLD = 0.3

# Maximum training rows and bytes per label, regardless of corpus size.
SAMPLE_ROWS = 2000
SAMPLE_BYTES = 3 << 20

NUM_LANDMARKS = 512
SVM_COST = 0.3
MINING_ROUNDS = 3
SENTENCES_PER_ROUND = 1200

# Hash buckets for counting subsequences, and the strength (in texts) of the priors that smooth toxicity rates.
_HASH_BUCKETS = 4_194_301
_SUBSEQUENCE_PRIOR, _WORD_PRIOR = 10, 3

# A word is toxic if its score exceeds these fractions of its text's top score and of toxic texts' median top score.
_SHARE_OF_OWN_TOP, _SHARE_OF_USUAL_TOP = 0.9, 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated SVM. A sentence's margin is ``offset`` plus its ``word_margins``; ``curve`` is the calibration."""

    word_margins: KernelExpansion | None
    offset: float
    curve: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Each text is scored in full and independently."""
        return _logistic(
            (
                _build_calibration_features(
                    TokenizedSentences.split(texts), self.word_margins, self.offset
                )
                * self.curve
            ).sum(axis=1)
        )


@returning_memory()
def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    landmarks: int = NUM_LANDMARKS,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train on the sentences or longer texts in ``docs`` that ``labels`` marks as ``toxic`` (1) or clean (0).

    Exact and near duplicates with the same label count once, so that their ordinary words are not learned as toxic.
    Each label contributes a deterministic pseudo-random sample of at most ``sample_rows`` whole texts and
    ``sample_bytes`` bytes, excluding texts larger than an eighth of that byte limit. Null ids and labels are
    ignored, and an id with conflicting labels is toxic. Without examples of both labels, the model gives
    every text roughly the fraction of toxic examples, or 0.
    """
    doc_labels = labels.selectExpr("doc_id", "CAST(toxic AS boolean) AS toxic").dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    deduplicated = run_with_disk_cleanup(
        docs.sparkSession, lambda: deduplicate_labelled_texts(docs, doc_labels, "toxic")
    )
    label_counts = dict(deduplicated.groupBy("toxic").count().collect())
    sample = _draw_sample(docs, deduplicated, label_counts, sample_rows, sample_bytes)
    release(deduplicated)
    sentences = TokenizedSentences.split(sample["text"].combine_chunks())
    toxic = sample["toxic"].to_numpy()
    toxic_word_ids = (
        _select_toxic_words(sentences, toxic, kernel)
        if 0 < toxic.sum() < len(toxic)
        else []
    )
    if not len(toxic_word_ids):
        odds = (label_counts.get(True, 0) + 1e-9) / (label_counts.get(False, 0) + 1)
        return ToxicityModel(None, 0.0, np.array([np.log(odds), 0, 0, 0]))
    word_margins, offset = _fit_sentence_classifier(
        sentences, toxic, toxic_word_ids, kernel, landmarks
    )
    # The sample over-represents the minority class; weights restore the true class balance.
    weights = np.where(
        toxic, label_counts[True] / toxic.sum(), label_counts[False] / (~toxic).sum()
    )
    curve = _fit_calibration_curve(
        _build_calibration_features(sentences, word_margins, offset),
        toxic,
        weights / weights.mean(),
    )
    return ToxicityModel(word_margins, offset, curve)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1. Null text is treated as empty, and rows are scored independently."""
    return docs.withColumn(
        "score", _make_scoring_udf(docs.sparkSession, model)(valid_text())
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(
        _make_scoring_udf(docs.sparkSession, model)(valid_text()) < threshold
    )


def _make_scoring_udf(
    spark: SparkSession, model: ToxicityModel
) -> Callable[[Column], Column]:
    return make_batch_udf(
        spark, lambda texts: pa.array(model.probabilities(texts)), "double"
    )


def _draw_sample(
    docs: DataFrame,
    labelled_keys: DataFrame,
    label_counts: dict[bool, int],
    rows: int,
    size: int,
) -> pa.Table:
    """Collect a sample per label. Keys are sampled first and then joined to texts to avoid shuffling the corpus."""
    id_hash = xxhash64("key.doc_id")
    toxic_keys, clean_keys = (
        sample_by_hash(
            labelled_keys.filter(col("toxic") == label),
            id_hash,
            rows,
            label_counts.get(label, 0),
        )
        for label in (True, False)
    )
    label_window = Window.partitionBy("toxic").orderBy(id_hash, "key", "text")
    return (
        docs.select(document_key(), valid_text())
        .join(broadcast(toxic_keys.union(clean_keys)), "key")
        .filter(octet_length("text") <= size // 8)
        .distinct()
        .withColumns(
            {
                "row": row_number().over(label_window),
                "bytes": F.sum(octet_length("text")).over(label_window),
            }
        )
        .filter((col("row") <= rows) & (col("bytes") <= size))
        .toArrow()
        .sort_by([("toxic", "ascending"), ("row", "ascending")])
    )


def _select_toxic_words(
    sentences: TokenizedSentences, toxic: np.ndarray, kernel: SubsequenceKernel
) -> np.ndarray:
    """Return the vocabulary indices of the words that best explain the toxic labels, most frequent first.

    A rare word is scored mostly by its most predictive subsequence per gap pattern, which related words share.
    """
    vocab_size = len(sentences.vocabulary)
    text_ids, word_ids = np.divmod(
        np.unique(sentences.text[sentences.sentence] * vocab_size + sentences.word),
        max(vocab_size, 1),
    )
    toxic_doc_freq, doc_freq = (
        np.bincount(word_ids, weights, vocab_size).astype(np.float32)
        for weights in (toxic[text_ids], None)
    )

    def iter_buckets() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (vocab_ids, subsequence_ids % _HASH_BUCKETS)
            for vocab_ids, subsequence_ids, _ in kernel.occurrences(
                sentences.vocabulary
            )
        )

    toxic_counts, total_counts = np.zeros((2, _HASH_BUCKETS), np.float32)
    for vocab_ids, buckets in iter_buckets():
        np.add.at(toxic_counts, buckets, toxic_doc_freq[vocab_ids])
        np.add.at(total_counts, buckets, doc_freq[vocab_ids])
    base_rate = toxic_doc_freq.sum() / max(doc_freq.sum(), 1)
    rate_sums = np.zeros(vocab_size)
    pattern_counts = np.zeros(vocab_size)
    for vocab_ids, buckets in iter_buckets():
        max_rates = _max_per_group(
            vocab_ids,
            (toxic_counts[buckets] + _SUBSEQUENCE_PRIOR * base_rate)
            / (total_counts[buckets] + _SUBSEQUENCE_PRIOR),
            vocab_size,
        )
        rate_sums = rate_sums + max_rates
        pattern_counts = pattern_counts + (max_rates > 0)
    prior = rate_sums / np.maximum(pattern_counts, 1)
    word_scores = (
        np.maximum(prior - base_rate, 0)
        * (toxic_doc_freq + _WORD_PRIOR * prior)
        / (doc_freq + _WORD_PRIOR)
    )
    top_scores = _max_per_group(text_ids, word_scores[word_ids], len(toxic))
    thresholds = np.maximum(
        _SHARE_OF_OWN_TOP * top_scores,
        _SHARE_OF_USUAL_TOP * np.median(top_scores[toxic]),
    )
    toxic_word_ids = np.unique(
        word_ids[toxic[text_ids] & (word_scores[word_ids] > thresholds[text_ids])]
    )
    return toxic_word_ids[np.argsort(-toxic_doc_freq[toxic_word_ids], kind="stable")]


def _fit_sentence_classifier(
    sentences: TokenizedSentences,
    toxic: np.ndarray,
    toxic_word_ids: np.ndarray,
    kernel: SubsequenceKernel,
    landmarks: int,
) -> tuple[KernelExpansion, float]:
    """Fit the SVM with hard negative mining, adding the highest-scoring clean sentences in each round.

    Up to half of the landmarks cover all toxic words; the rest are the most similar frequent clean words. Toxic
    words are also augmented with an inserted character, which shifts weight onto their gapped subsequences.
    """
    rng = np.random.default_rng(0)
    vocabulary = sentences.vocabulary
    toxic_words = vocabulary[toxic_word_ids]
    landmark_ids = _assign_landmarks(toxic_words, max(landmarks // 2, 1))
    feature_map = Nystroem(kernel, toxic_words, landmark_ids)
    margins = feature_map.expansion(feature_map.features(toxic_words).sum(axis=0))(
        vocabulary
    )
    confusion_scores = margins * np.log1p(
        np.bincount(sentences.word, None, len(vocabulary))
    )
    confusion_scores[toxic_word_ids] = 0
    clean_words = vocabulary[
        np.setdiff1d(
            np.argsort(-confusion_scores)[: landmarks - feature_map.size],
            toxic_word_ids,
        )
    ]
    feature_map = Nystroem(
        kernel,
        np.append(toxic_words, clean_words),
        np.append(landmark_ids, feature_map.size + np.arange(len(clean_words))),
    )

    is_positive = toxic[sentences.text] & (
        sentences.sums(np.isin(np.arange(len(vocabulary)), toxic_word_ids)) > 0
    )
    positives = sentences.select(
        rng.permutation(np.flatnonzero(is_positive))[:SENTENCES_PER_ROUND]
    )
    obfuscated_words = [
        f"{word[:pos]}*{word[pos:]}"
        for word in toxic_words
        for pos in rng.permutation(len(word) - 1)[:4] + 1
    ]
    features = np.vstack(
        [
            feature_map.features(*positives),
            feature_map.features([*toxic_words, *obfuscated_words]),
        ]
    )
    num_positives = len(features)
    candidates = np.flatnonzero(~toxic[sentences.text])
    # Add empty sentences as negatives so that the SVM treats unseen words as clean.
    features = np.vstack(
        [features, feature_map.features([*clean_words, *[""] * landmarks])]
    )
    for _ in range(MINING_ROUNDS):
        hard_negatives, candidates = np.split(
            candidates[np.argsort(-sentences.sums(margins)[candidates])],
            [SENTENCES_PER_ROUND],
        )
        features = np.vstack(
            [features, feature_map.features(*sentences.select(hard_negatives))]
        )
        coefficients, offset = fit_svm(
            features, np.arange(len(features)) < num_positives, SVM_COST
        )
        margins = feature_map.expansion(coefficients)(vocabulary)
    return feature_map.expansion(coefficients), offset


def _assign_landmarks(words: np.ndarray, landmarks: int) -> np.ndarray:
    """Return each word's landmark index. If there are too few landmarks, only the first words get their own.

    Words that share a landmark share one weight, so they are grouped by length to keep their margins similar.
    """
    landmark_ids = np.arange(len(words))
    num_dedicated = landmarks // 2
    if len(words) > landmarks:
        shared_indices = sorted(
            landmark_ids[num_dedicated:], key=lambda i: (len(words[i]), words[i])
        )
        landmark_ids[shared_indices] = num_dedicated + np.arange(
            len(shared_indices)
        ) * (landmarks - num_dedicated) // len(shared_indices)
    return landmark_ids


def _build_calibration_features(
    sentences: TokenizedSentences, word_margins: KernelExpansion | None, offset: float
) -> np.ndarray:
    """Build per-text features: an intercept, the maximum and total excess over the clean margin, and word count.

    Sentences with the same margin count once, so that repeating a borderline sentence does not add weight.
    """
    vocab_margins = (
        word_margins(sentences.vocabulary)
        if word_margins
        else np.zeros(len(sentences.vocabulary))
    )
    excess = sentences.sums(vocab_margins) + offset + 1
    text_ids, excess = np.unique(
        [sentences.text[excess > 0], excess[excess > 0].round(6)], axis=1
    )
    max_excess = _max_per_group(text_ids.astype(int), excess, sentences.texts)
    total_excess = np.bincount(
        text_ids.astype(int), np.minimum(excess, 2) ** 2, sentences.texts
    )
    word_counts = np.bincount(sentences.text[sentences.sentence], None, sentences.texts)
    return np.column_stack(
        [
            np.ones(sentences.texts),
            *np.log1p([max_excess, total_excess, word_counts / 100]),
        ]
    )


def _fit_calibration_curve(
    features: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by Newton's method. A small L2 penalty keeps it finite on separable data."""
    coefficients = np.zeros(features.shape[1])
    penalty = 0.05 * np.eye(features.shape[1])
    for _ in range(30):
        probabilities = _logistic(features @ coefficients)
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + penalty
        coefficients += np.linalg.solve(
            hessian,
            features.T @ (weights * (toxic - probabilities)) - penalty @ coefficients,
        )
    return coefficients


def _max_per_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    maxima = np.zeros(num_groups)
    np.maximum.at(maxima, group_ids, values)
    return maxima


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
