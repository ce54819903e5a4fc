"""Learn a partitioning of a vector space that keeps nearest neighbours in the same partition.

This follows Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor
search" (2020). The k-NN graph of a sample is split into balanced partitions with few edges between them,
and a small classifier is trained to predict which partitions contain a vector's neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GRAPH_NEIGHBOURS = 10
SMOOTHING_STEPS, VOTING_STEPS = 30, 8
TRAINING_STEPS = 400
BATCH_ROWS = 512
LEARNING_RATE = 0.1

_GRAPH_BLOCK_SIZE = 256


@dataclass(frozen=True)
class PartitionRouter:
    """A softmax classifier that maps L2-normalized vectors to partitions."""

    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int) -> PartitionRouter:
        """Fit a router on sample vectors. ``num_partitions`` must be a power of two."""
        if num_partitions == 1:
            return cls(np.zeros((sample.shape[1], 1)), np.zeros(1))
        points = l2_normalize(sample).astype(np.float32)
        graph = build_knn_graph(points)
        labels = partition_graph(points, graph, num_partitions)
        return cls(
            *_fit_softmax(
                points, np.column_stack([labels, labels[graph]]), num_partitions
            )
        )

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return len(self.offsets)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's most probable partition, as an array of shape (n, 1)."""
        return self._logits(vectors).argmax(axis=1, keepdims=True)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partitions for each vector, sorted by descending probability."""
        return np.argsort(-self._logits(vectors), kind="stable")

    def visits(
        self, vectors: np.ndarray, probes: int, sizes: np.ndarray, rows: int
    ) -> list[np.ndarray]:
        """Return each vector's top ``probes`` partitions, adding more until their ``sizes`` total at least ``rows``."""
        return [
            order[: max(probes, 1 + sizes[order].cumsum().searchsorted(rows))]
            for order in self.ranking(vectors)
        ]

    def _logits(self, vectors: np.ndarray) -> np.ndarray:
        return l2_normalize(vectors) @ self.weights + self.offsets


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the row indices of each unit vector's nearest neighbours, excluding itself."""
    k = min(GRAPH_NEIGHBOURS, len(points) - 1)
    blocks = []
    for start in range(0, len(points), _GRAPH_BLOCK_SIZE):
        distances = -points[start : start + _GRAPH_BLOCK_SIZE] @ points.T
        np.fill_diagonal(distances[:, start:], np.inf)
        blocks.append(np.argpartition(distances, k)[:, :k].copy())
    return np.vstack(blocks)


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign each point a partition label by recursive bisection. Partition sizes differ by at most one.

    Smoothing a random projection over neighbours approximates each partition's spectral cut. The cut is
    then refined by majority vote among neighbours, and splitting at the median keeps the halves balanced.
    """
    num_points = len(points)
    rng = np.random.default_rng(0)
    edges = np.stack([np.arange(num_points).repeat(graph.shape[1]), graph.ravel()])
    source, target = np.hstack([edges, edges[::-1]])
    labels = np.zeros(num_points, np.int64)
    for _ in range(num_partitions.bit_length() - 1):
        same_partition = labels[source] == labels[target]
        source = source[same_partition]
        target = target[same_partition]
        degrees = np.maximum(np.bincount(source, None, num_points), 1)
        sizes = np.bincount(labels)
        values = points @ rng.standard_normal(points.shape[1])
        for step in range(SMOOTHING_STEPS + VOTING_STEPS):
            messages = (
                values
                if step < SMOOTHING_STEPS
                else _upper_half_mask(values, labels, sizes) - 0.5
            )
            values = (
                values + np.bincount(source, messages[target], num_points) / degrees
            ) / 2
        labels = 2 * labels + _upper_half_mask(values, labels, sizes)
    return labels


def _upper_half_mask(
    values: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    ranks = np.argsort(np.lexsort([values, labels]))
    return ranks >= (sizes.cumsum() - sizes // 2)[labels]


def _fit_softmax(
    points: np.ndarray, neighbour_labels: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy against the labels of each point and its neighbours, using mini-batch RMSProp."""
    rng = np.random.default_rng(0)
    mean = points.mean(axis=0)
    scale = (points - mean).std() + 1e-9
    inputs = np.column_stack(
        [(points - mean) / scale, np.ones(len(points), np.float32)]
    )
    weights = np.zeros((inputs.shape[1], num_partitions), np.float32)
    mean_sq_grad = np.zeros_like(weights)
    for step in range(TRAINING_STEPS):
        batch = rng.integers(len(inputs), size=BATCH_ROWS)
        logits = inputs[batch] @ weights
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors,
            (np.arange(BATCH_ROWS)[:, None], neighbour_labels[batch]),
            1 / neighbour_labels.shape[1],
        )
        gradient = inputs[batch].T @ errors
        mean_sq_grad = 0.9 * mean_sq_grad + 0.1 * gradient**2
        weights -= (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * gradient
            / (np.sqrt(mean_sq_grad) + 1e-6)
        )
    coefficients = weights[:-1].astype(float) / scale
    return coefficients, weights[-1] - mean @ coefficients
