"""Audience segmentation: cluster users by their interests."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from adtally.functions.metrics import sums
from adtally.session import run_concurrently
from adtally.sources.scratch import stash
from adtally.sources.store import Store
from adtally.tables import Table

USER_SEGMENTS = Table(
    "user_segments",
    {
        "user_id": "bigint",
        "interest_count": "int",
        "segment": "int",
        "distance": "double",
    },
    key=("user_id",),
)
# mean_vector is the centroid: it maps each interest id to the share of the segment's users with that interest.
SEGMENT_PROFILES = Table(
    "segment_profiles",
    {"segment": "int", "users": "bigint", "mean_vector": "map<bigint, double>"},
    key=("segment",),
)

# k-means converges to a local optimum, so run this many random restarts and keep the lowest-cost model.
KMEANS_RUNS = 3

# k-means stores a dense centroid per segment and the number of interests is unbounded, so ids are hashed modulo
# this prime. Loads assign interest ids sequentially, so there are no collisions with fewer interests than this.
MAX_DIMENSIONS = 262_139


def segment_users(
    store: Store, user_interests: DataFrame, k: int = 8, seed: int = 0
) -> None:
    """Cluster users with k-means on their binary interest vectors, and store the segments and their profiles.

    Users with identical interests are collapsed into one weighted point, so iteration cost depends only on
    the number of distinct interest sets. ``distance`` is the squared distance to the segment's centroid.
    """
    users = stash(
        user_interests.groupBy("user_id").agg(
            sort_array(collect_set("interest_id")).alias("interests")
        )
    )
    interest_sets = stash(
        users.groupBy("interests")
        .agg(count("*").alias("users"))
        .sortWithinPartitions("interests")
    )
    assignments = _fill_empty_segments(_run_kmeans(interest_sets, k, seed), k)
    profiles = stash(_build_segment_profiles(assignments))
    distances = _with_distances(assignments, profiles).withColumn(
        "interest_count", size("interests")
    )
    store.replace_all(
        {USER_SEGMENTS: users.join(distances, "interests"), SEGMENT_PROFILES: profiles}
    )


def _run_kmeans(interest_sets: DataFrame, k: int, seed: int) -> DataFrame:
    if interest_sets.count() <= k:
        return interest_sets.withColumn("segment", lit(0))
    tokens = transform(
        "interests", lambda interest: pmod(interest, lit(MAX_DIMENSIONS)).cast("string")
    )
    vocabulary = sorted(
        token for (token,) in interest_sets.select(explode(tokens)).distinct().collect()
    )
    encoder = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="axes", outputCol="features", binary=True
    )
    vectors = encoder.transform(interest_sets.withColumn("axes", tokens))
    kmeans = partial(
        KMeans,
        k=k,
        initMode="random",
        weightCol="users",
        predictionCol="segment",
        maxIter=100,
    )
    estimators = [kmeans(seed=KMEANS_RUNS * seed + run) for run in range(KMEANS_RUNS)]
    models = run_concurrently(
        interest_sets.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return stash(
        best_model.transform(vectors).select(*interest_sets.columns, "segment")
    )


def _fill_empty_segments(assignments: DataFrame, k: int) -> DataFrame:
    """Fill each empty segment with the point farthest from its current centroid."""
    used_segments = {
        segment for (segment,) in assignments.select("segment").distinct().collect()
    }
    for segment in sorted(set(range(k)) - used_segments):
        candidates = _with_distances(
            assignments, _build_segment_profiles(assignments)
        ).filter("distance > 0")
        farthest = candidates.orderBy(desc("distance"), "interests").first()
        if farthest is None:
            break
        is_farthest = col("interests") == lit(farthest.interests).cast("array<bigint>")
        assignments = assignments.withColumn(
            "segment", when(is_farthest, segment).otherwise(col("segment"))
        )
    return assignments


def _build_segment_profiles(assignments: DataFrame) -> DataFrame:
    users_per_interest = (
        assignments.select(
            "segment", "users", explode("interests").alias("interest_id")
        )
        .groupBy("segment", "interest_id")
        .agg(F.sum("users").alias("holders"))
    )
    shares = sort_array(
        collect_list(struct("interest_id", col("holders") / col("users")))
    )
    return (
        users_per_interest.join(
            assignments.groupBy("segment").agg(*sums("users")), "segment"
        )
        .groupBy("segment", "users")
        .agg(map_from_entries(shares).alias("mean_vector"))
    )


def _with_distances(assignments: DataFrame, profiles: DataFrame) -> DataFrame:
    diffs_expr = "transform_values(mean_vector, (interest, mean) -> int(array_contains(interests, interest)) - mean)"
    distance = expr(
        f"aggregate(map_values({diffs_expr}), 0D, (sum, gap) -> sum + gap * gap)"
    )
    return assignments.join(profiles.drop("users"), "segment").select(
        "interests", "segment", distance.alias("distance")
    )
