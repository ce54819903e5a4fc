"""Test nearest-neighbour search over learned partitions against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adtally.llm import neighbours, queries, routing
from adtally.llm.neighbours import PartitionIndex
from tests.llm.corpora import with_clashing_columns


def make_embeddings_df(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    embeddings = [row[1] for row in rows]
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(embeddings, pa.list_(pa.float64()))}
        )
    )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return rng.standard_normal((40, 16))[
        rng.integers(40, size=count)
    ] + 0.2 * rng.standard_normal((count, 16))


def find_exact_neighbours(vectors, query_ids, k=5):
    norms = np.linalg.norm(vectors, axis=1)
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        top_k_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ][:k]
        yield from [
            (query_id, rank, vec_id, pytest.approx(scores[vec_id], abs=1e-14))
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]


def compute_recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_graph_partitions_are_balanced_and_colocate_neighbours():
    vectors = routing.l2_normalize(generate_clustered_vectors(1003))
    graph = routing.build_knn_graph(vectors)
    partition_ids = routing.partition_graph(vectors, graph, 8)
    assert set(np.bincount(partition_ids)) == {125, 126}
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.85


def test_few_probes_achieve_high_recall_on_clustered_vectors(spark):
    vectors = generate_clustered_vectors(4100)
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors)))
    index = PartitionIndex.build(embeddings_df, sample_rows=2000)
    query_df = embeddings_df.filter("vec_id % 10 = 0")
    assert (index.router.partitions, index.rows.count()) == (64, 4100)
    recall = compute_recall(
        index.search(query_df, probes=4).collect(),
        list(find_exact_neighbours(vectors, range(0, 4100, 10))),
    )
    assert recall > 0.95
    assert index.recall_by_probes(query_df)[3] == pytest.approx(recall, abs=0.02)


def test_probing_all_partitions_is_exact_with_skewed_data_and_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 200)
    vectors = generate_clustered_vectors(300)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors)))
    index = PartitionIndex.build(embeddings_df)
    result = index.search(
        embeddings_df.filter("vec_id % 10 = 0"), probes=index.router.partitions
    )
    assert sorted(map(tuple, result.collect())) == list(
        find_exact_neighbours(vectors, range(0, 300, 10))
    )
    assert index.search(embeddings_df, k=60, probes=1).count() == 300 * 60


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, 2, 3],
    ]
    rows = [
        (1, [1, 0]),
        (2, [0, 3]),
        (2, [0, 3]),
        (3, [-2, 0]),
        (None, [1, 0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = with_clashing_columns(make_embeddings_df(spark, rows))
    expected = [
        (1, 1, 2, 0),
        (1, 2, 3, -1),
        (2, 1, 1, 0),
        (2, 2, 3, 0),
        (3, 1, 2, 0),
        (3, 2, 1, -1),
    ]
    assert (
        sorted(PartitionIndex.build(embeddings_df).search(embeddings_df).collect())
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, [1, 2])]], ids=["no vectors", "one vector"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        PartitionIndex.build(make_embeddings_df(spark, rows))
        .search(make_embeddings_df(spark, rows))
        .count()
        == 0
    )


def test_query_meets_recall_target_on_unclustered_vectors(spark, large_dir):
    vectors = np.array(
        pq.read_table(f"{large_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    result = queries.nearest_neighbours(spark, large_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            result.collect(),
            list(find_exact_neighbours(vectors, range(0, len(vectors), 50))),
        )
        >= 0.95
    )
