"""Graph operators: co-occurrence counts and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    greatest,
    least,
    pmod,
    sort_array,
    xxhash64,
)

from adtally.operators.skew import skew_aware_join, spread
from adtally.sources.scratch import release, stash

TILE_SIZE = 256


def count_shared_groups(
    memberships: DataFrame,
    group_cols: list[str],
    member_col: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each pair of co-occurring members ``a`` < ``b``, with their number of common groups as ``shared``.

    ``memberships`` must be distinct. Only pairs that appear in the result are generated. Groups
    with identical members are processed once, and large groups are split into tiles whose pairs
    are distributed across the cluster, so no task holds more than two tiles of a group at a time.
    """
    group_sizes = memberships.groupBy(*group_cols).count().filter("count > 1")
    tiles = stash(
        skew_aware_join(
            memberships,
            group_sizes.select(
                *group_cols, ceil(col("count") / tile_size).alias("tiles")
            ),
            group_cols,
        )
        .groupBy(
            *group_cols, "tiles", pmod(xxhash64(member_col), "tiles").alias("tile")
        )
        .agg(sort_array(collect_list(member_col)).alias("members"))
    )
    low_tiles = tiles.filter("tile < tiles - 1").selectExpr(
        *group_cols,
        "tile AS low",
        "explode(sequence(tile + 1, tiles - 1)) AS high",
        "members AS these",
    )
    high_tiles = tiles.filter("tile > 0").selectExpr(
        *group_cols,
        "explode(sequence(0L, tile - 1)) AS low",
        "tile AS high",
        "members AS those",
    )
    tile_pairs = tiles.selectExpr("members AS these", "NULL AS those").union(
        low_tiles.join(high_tiles, [*group_cols, "low", "high"]).select(
            "these", "those"
        )
    )
    return (
        tile_pairs.groupBy("these", "those")
        .count()
        .transform(spread)
        .selectExpr(
            "count",
            "explode(these) AS a",
            "coalesce(those, these) AS others",
            "those IS NULL AS same_tile",
        )
        .selectExpr("count", "a", "explode(others) AS b", "same_tile")
        .filter("a < b OR NOT same_tile")
        .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .agg(F.sum("count").alias("shared"))
    )


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the minimum node in its component as ``root``.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of iterations grows logarithmically with path length, and a node's
    neighbours are only aggregated to their minimum, never collected into a list.
    """
    edges = undirected_edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).filter("node <> root")
    while True:
        previous_edges = edges
        edges = stash(_small_star(_large_star(edges)))
        release(previous_edges)
        if _is_star_forest(edges):
            return edges.union(edges.select("root", "root").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its smaller endpoint and that endpoint's neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return (
        skew_aware_join(edges, min_neighbours, "root", "left")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    relinked_edges = skew_aware_join(edges, min_neighbours, "node").selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )
    return relinked_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to a single root that has no outgoing edges."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS points), struct(root AS id, 0 AS points)))"
    )
    violation_flags = endpoints.groupBy("id").agg(
        expr("max(points) = 1 AND count(1) > 1 AS tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
