"""Approximate nearest neighbour search by cosine similarity, using learned partitions.

Each vector is assigned to the partition that a ``PartitionRouter`` scores highest. A query probes
several of its most probable partitions, and their vectors are reranked exactly. The number of probes
needed depends on how clustered the data are, so it is calibrated against a brute-force search.

Input rows have an integer ``vec_id`` and an array ``embedding``. Rows are ignored if the id is null, or
if the vector is null, empty, zero, contains null or non-finite values, or does not have the most common
dimension. Identical rows are deduplicated; ids should otherwise be unique.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from adtally.llm.runtime import Columns, map_batches, map_groups
from adtally.llm.routing import PartitionRouter
from adtally.llm.sampling import sample_by_hash
from adtally.operators.skew import spread, top_n_per_group
from adtally.sources.scratch import stash

log = logging.getLogger(__name__)

NUM_NEIGHBOURS = 5
TARGET_RECALL = 0.97

# Maximum number of vectors used to fit the router, and of queries used to measure recall.
SAMPLE_ROWS = 16_384
CALIBRATION_QUERIES = 256

# Approximate number of vector elements per block, and of scores a task holds in memory at once.
BLOCK_VALUES = 1 << 20

# Rounding in matrix products varies by position, so scores this close to the top-k cutoff are recomputed.
_ROUNDING_TOLERANCE = 1e-12
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, partition int"


@dataclass(frozen=True)
class PartitionIndex:
    """An index of all valid ``rows`` with their ``partition``, and the ``router`` that assigned it."""

    router: PartitionRouter
    rows: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> PartitionIndex:
        """Index n vectors into about sqrt(n) partitions, capped at one partition per 16 sampled vectors."""
        valid_df = _filter_valid_vectors(vectors)
        most_common = (
            valid_df.groupBy(size("vector").alias("size"))
            .count()
            .orderBy(desc("count"), "size")
            .first()
        )
        dimensions, count = most_common or (1, 0)
        valid_df = valid_df.filter(size("vector") == dimensions)
        sample_table = sample_by_hash(
            valid_df, xxhash64("vec_id"), sample_rows, count
        ).toArrow()
        sample = np.unique(_to_matrix(sample_table["vector"], dimensions), axis=0)
        target_partitions = max(min(math.isqrt(count), len(sample) // 16), 1)
        router = PartitionRouter.fit(sample, 1 << (target_partitions.bit_length() - 1))
        return cls(
            router,
            stash(
                _route_to_partitions(
                    valid_df.distinct(), router.home
                ).sortWithinPartitions("partition")
            ),
        )

    def search(
        self, queries: DataFrame, k: int = NUM_NEIGHBOURS, probes: int | None = None
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours by searching ``probes`` partitions.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Rows with the query's own id are excluded,
        and ties are broken by the smaller id. If ``probes`` is omitted, it is calibrated to reach
        ``TARGET_RECALL``. If a query's partitions have too few rows, more partitions are probed, so it
        gets ``k`` results whenever that many exist.
        """
        valid_queries = self._fitting(queries)
        candidates = self._candidates(k)
        if probes is None:
            recalls = self._recall_curve(valid_queries, candidates, k)
            probes = 1 + int(np.searchsorted(recalls, TARGET_RECALL))
            log.info(
                "%d of %d partitions give a recall of %.3f",
                probes,
                len(recalls),
                recalls[probes - 1],
            )
        sizes = self._sizes(candidates)
        probe_df = _route_to_partitions(
            valid_queries,
            partial(self.router.visits, probes=probes, sizes=sizes, rows=k + 1),
        )
        return _rerank(
            probe_df,
            self._blocks(self._sizes(probe_df)),
            candidates,
            self._blocks(sizes),
            k,
        ).drop("partition")

    def recall_by_probes(
        self, queries: DataFrame, k: int = NUM_NEIGHBOURS
    ) -> np.ndarray:
        """Return recall@k for 1, 2, 3 ... probes, measured on up to ``CALIBRATION_QUERIES`` queries."""
        return self._recall_curve(self._fitting(queries), self._candidates(k), k)

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return stash(
            _filter_valid_vectors(queries)
            .filter(size("vector") == len(self.router.weights))
            .distinct()
        )

    def _candidates(self, k: int) -> DataFrame:
        """Keep the ``k + 1`` smallest ids per distinct vector, as ties are broken by id and one may be the query."""
        return stash(
            top_n_per_group(self.rows, ["vector"], ["vec_id"], k + 1).drop("position")
        )

    def _recall_curve(
        self, queries: DataFrame, candidates: DataFrame, k: int
    ) -> np.ndarray:
        # Salt the hash to sample independently of the router's training vectors, which would inflate recall.
        sample = sample_by_hash(
            queries,
            xxhash64("vec_id", lit("trial")),
            CALIBRATION_QUERIES,
            queries.count(),
        ).toArrow()
        brute_force_df = map_batches(
            candidates, lambda rows: [_find_nearest(sample, rows, k)], _MATCH_SCHEMA
        )
        ground_truth = (
            _select_top_k(brute_force_df, k).select("query_id", "partition").collect()
        )
        probe_order = self.router.ranking(
            _to_matrix(sample["vector"], len(self.router.weights))
        )
        ranks = dict(zip(sample["vec_id"].to_pylist(), np.argsort(probe_order)))
        hits = np.bincount(
            [ranks[query][partition] for query, partition in ground_truth] or [0],
            None,
            probe_order.shape[1],
        )
        return hits.cumsum() / hits.sum()

    def _sizes(self, rows: DataFrame) -> np.ndarray:
        counts = dict(rows.groupBy("partition").count().collect())
        return np.array(
            [counts.get(partition, 0) for partition in range(self.router.partitions)]
        )

    def _blocks(self, sizes: np.ndarray) -> Column:
        """Return a column with the number of blocks to split each row's partition into."""
        return lit(
            (sizes * len(self.router.weights) // BLOCK_VALUES + 1).astype(np.int32)
        )[col("partition")]


def _rerank(
    probe_df: DataFrame,
    query_blocks: Column,
    candidates: DataFrame,
    row_blocks: Column,
    k: int,
) -> DataFrame:
    """Split each partition's queries and candidates into blocks, and score each block pair as a small group."""

    def replicate_to_cells(
        rows: DataFrame, is_query: bool, num_blocks: Column, num_other_blocks: Column
    ) -> DataFrame:
        block_ids = [pmod(F.hash("vec_id"), num_blocks), col("other")]
        cell = array("partition", *(block_ids if is_query else reversed(block_ids)))
        replicated_df = rows.withColumn(
            "other", explode(sequence(lit(0), num_other_blocks - 1))
        )
        return replicated_df.select(
            cell.alias("cell"),
            lit(is_query).alias("asks"),
            "vec_id",
            "vector",
            "partition",
        )

    cells_df = replicate_to_cells(probe_df, True, query_blocks, row_blocks).union(
        replicate_to_cells(candidates, False, row_blocks, query_blocks)
    )
    return _select_top_k(
        map_groups(
            spread(cells_df, "cell"), "cell", partial(_search_cell, k=k), _MATCH_SCHEMA
        ),
        k,
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    typed_df = rows.selectExpr(
        "CAST(vec_id AS bigint)", "CAST(embedding AS array<double>) AS vector"
    )
    return typed_df.filter(
        col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )


def _route_to_partitions(
    rows: DataFrame, partitioner: Callable[[np.ndarray], Iterable[np.ndarray]]
) -> DataFrame:
    """Emit each row once for every ``partition`` that ``partitioner`` returns for its vector."""

    def route_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        partitions = [
            ids.tolist()
            for ids in partitioner(_to_matrix(batch["vector"], len(batch["vector"][0])))
        ]
        yield {
            "vec_id": batch["vec_id"],
            "vector": batch["vector"],
            "partitions": partitions,
        }

    routed_df = map_batches(
        rows, route_batch, "vec_id bigint, vector array<double>, partitions array<int>"
    )
    return routed_df.select(
        "vec_id", "vector", explode("partitions").alias("partition")
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    top_k_df = top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k_df.select(
        "query_id", col("position").alias("rank"), "vec_id", "score", "partition"
    )


def _search_cell(cell: pa.Table, k: int) -> Columns:
    return _find_nearest(
        cell.filter(cell["asks"]), cell.filter(pc.invert(cell["asks"])), k
    )


def _find_nearest(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int
) -> Columns:
    """Return the top ``k`` rows for each query. A pair's score is independent of the other vectors in the input."""
    if not len(queries) or not len(rows):
        return dict.fromkeys(("query_id", "vec_id", "score", "partition"), [])
    query_vecs, row_vecs = (
        _to_matrix(table["vector"], len(rows["vector"][0])) for table in (queries, rows)
    )
    query_norms = np.linalg.norm(query_vecs, axis=1)
    row_norms = np.linalg.norm(row_vecs, axis=1)
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    block_size = max(BLOCK_VALUES // len(row_vecs), 1)
    matches = []
    for start in range(0, len(query_vecs), block_size):
        block = slice(start, start + block_size)
        approx_scores = (
            query_vecs[block] @ row_vecs.T / np.outer(query_norms[block], row_norms)
        )
        approx_scores[query_ids[block, None] == row_ids] = -np.inf
        cutoff = np.partition(approx_scores, -min(k, len(row_vecs)))[
            :, -min(k, len(row_vecs)), None
        ]
        query_idx, row_idx = np.nonzero(approx_scores > cutoff - _ROUNDING_TOLERANCE)
        query_idx += start
        chunks = np.array_split(
            np.arange(len(row_idx)),
            len(row_idx) * row_vecs.shape[1] // BLOCK_VALUES + 1,
        )
        dot_products = np.concatenate(
            [
                (query_vecs[query_idx[chunk]] * row_vecs[row_idx[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        scores = dot_products / (query_norms[query_idx] * row_norms[row_idx])
        order = np.lexsort([row_ids[row_idx], -scores, query_idx])
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        matches.append((query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*matches))
    partitions = rows["partition"].take(row_idx)
    return {
        "query_id": query_ids[query_idx],
        "vec_id": row_ids[row_idx],
        "score": scores,
        "partition": partitions,
    }


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimensions)
