"""Click ring detection: find groups of accounts that click the same campaigns in the same minutes.

A *slot* is a (campaign, calendar minute) pair, and ``crowd`` is the number of users who clicked in it.
Users with identical slot sets, as in a bot farm, are collapsed into one group, with the lowest user id
as its representative (``leader``) and its size in ``twins``. A farm thus costs no more than one account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from adtally.functions.times import epoch_minute
from adtally.operators.graphs import connected_components, count_shared_groups
from adtally.operators.skew import skew_aware_join, top_n_per_group
from adtally.sources.scratch import stash

# This many slots yield about 5,000 triples per user. The few users with more are joined on individual slots.
MAX_LIGHT_USER_SLOTS = 32


def detect_click_rings(
    events: DataFrame, min_shared: int = 3, ordinary_slots: int = MAX_LIGHT_USER_SLOTS
) -> DataFrame:
    """Return each linked user with their ring id (its lowest user id), ring size and number of links.

    Two users are linked if they share at least ``min_shared`` slots. A ring is a connected component
    of the resulting graph. ``ordinary_slots`` only affects performance, not the result.
    """
    user_slots = get_user_click_slots(events)
    user_slots = stash(
        skew_aware_join(
            user_slots, count_users_per_slot(user_slots).filter("crowd > 1"), "slot"
        )
    )
    users = stash(_group_users_by_slot_set(user_slots, min_shared))
    representatives = users.filter("user_id = leader").select(
        "leader", "twins", "slots"
    )
    heavy_flags = representatives.selectExpr(
        "leader AS user_id", f"slots > {ordinary_slots:d} AS heavy"
    )
    user_slots = stash(user_slots.join(heavy_flags, "user_id"))
    light_edges = count_shared_groups(
        find_shared_slot_sets(user_slots.filter("NOT heavy"), min_shared),
        ["slots"],
        "user_id",
    )
    edges = stash(
        light_edges.select("a", "b").union(
            _find_heavy_user_edges(user_slots, min_shared)
        )
    )

    symmetric_edges = edges.selectExpr("a AS node", "b AS leader").union(
        edges.select("b", "a")
    )
    neighbours = (
        symmetric_edges.join(representatives, "leader")
        .groupBy("node")
        .agg(F.sum("twins").alias("neighbours"))
    )
    linked_nodes = (
        representatives.withColumnRenamed("leader", "node")
        .join(neighbours, "node", "left")
        .join(connected_components(edges), "node", "left")
        .withColumn("links", col("twins") - 1 + zeroifnull("neighbours"))
        .filter("links > 0")
        .selectExpr(
            "node AS leader", "coalesce(root, node) AS ring_id", "twins", "links"
        )
    )
    rings = skew_aware_join(
        linked_nodes,
        linked_nodes.groupBy("ring_id").agg(F.sum("twins").alias("ring_size")),
        "ring_id",
    )
    return users.join(rings, "leader").select(
        "user_id", "ring_id", "ring_size", "links"
    )


def get_user_click_slots(events: DataFrame) -> DataFrame:
    """Return one row per user and ``slot`` (campaign and minute) in which the user clicked."""
    slot = struct("campaign_id", epoch_minute("ts").alias("minute")).alias("slot")
    return (
        events.filter("was_clicked AND ts IS NOT NULL")
        .select("user_id", slot)
        .distinct()
    )


def count_users_per_slot(user_slots: DataFrame) -> DataFrame:
    """Return the number of users in each slot as ``crowd``."""
    return user_slots.groupBy("slot").agg(count("user_id").alias("crowd"))


def find_shared_slot_sets(user_slots: DataFrame, size: int) -> DataFrame:
    """Return one row per user and set of ``size`` slots that they share with another user.

    All users sharing such a set are linked, so incidental overlaps never generate user pairs. As in
    Apriori, sets are extended one slot at a time and unshared sets are pruned after each step.
    """
    slot_sets = user_slots.select("user_id", array("slot").alias("slots"))
    for prefix_length in range(size - 1):
        candidates = (
            slot_sets.groupBy(
                "user_id", F.slice("slots", 1, prefix_length).alias("stem")
            )
            .agg(collect_list(col("slots")[prefix_length]).alias("ends"))
            .selectExpr("*", "explode(ends) AS lower")
            .selectExpr("*", "explode(filter(ends, slot -> slot > lower)) AS higher")
            .selectExpr("user_id", "concat(stem, array(lower, higher)) AS slots")
        )
        slot_sets = stash(
            skew_aware_join(
                candidates,
                candidates.groupBy("slots").count().filter("count > 1"),
                "slots",
                "left_semi",
            )
        )
    return slot_sets


def _group_users_by_slot_set(user_slots: DataFrame, min_shared: int) -> DataFrame:
    """Return users with at least ``min_shared`` slots, with their group's ``leader`` and size (``twins``).

    Slot sets are compared by cardinality and a 128-bit hash, which unlike an array is fixed-width.
    """
    hashes = [
        bit_xor(xxhash64(lit(seed), "slot")).alias(f"hash_{seed}") for seed in range(2)
    ]
    users = (
        user_slots.groupBy("user_id")
        .agg(struct(count("*").alias("slots"), *hashes).alias("signature"))
        .filter(col("signature.slots") >= min_shared)
    )
    groups = users.groupBy("signature").agg(
        F.min("user_id").alias("leader"), count("*").alias("twins")
    )
    return skew_aware_join(users, groups, "signature").select(
        "user_id", "leader", "twins", "signature.slots"
    )


def _find_heavy_user_edges(user_slots: DataFrame, min_shared: int) -> DataFrame:
    """Return pairs ``a`` < ``b`` that include a ``heavy`` user and share at least ``min_shared`` slots.

    Uses prefix filtering: a pair must share a slot outside the heavy user's ``min_shared - 1`` busiest
    ones. Those slots are excluded from candidate generation and only checked for pairs below the threshold.
    """
    heavy_slots = user_slots.filter("heavy")
    all_slots = user_slots.selectExpr("user_id AS other", "slot")
    top_slots = top_n_per_group(
        heavy_slots, ["user_id"], [desc("crowd"), "slot"], min_shared - 1
    )
    matches = (
        heavy_slots.join(top_slots, ["user_id", "slot"], "left_anti")
        .join(all_slots, "slot")
        .filter("user_id <> other")
    )
    candidates = stash(
        matches.groupBy("user_id", "other").agg(count("*").alias("shared"))
    )
    recounted = (
        candidates.filter(col("shared") < min_shared)
        .join(top_slots, "user_id")
        .join(all_slots, ["other", "slot"], "left_semi")
        .groupBy("user_id", "other")
        .agg((F.max("shared") + count("*")).alias("shared"))
    )
    edges = candidates.union(recounted).filter(col("shared") >= min_shared)
    return edges.selectExpr(
        "least(user_id, other) AS a", "greatest(user_id, other) AS b"
    ).distinct()
