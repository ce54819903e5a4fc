"""Audience analytics: campaign overlap, reach, demographic breakdowns, cohorts and interests."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    grouping,
    lit,
    product,
    to_date,
    trunc,
)

from adtally.functions.metrics import (
    clicks,
    ctr_percent,
    impressions,
    sums,
    total,
    sum_or_zero,
)
from adtally.operators.graphs import count_shared_groups
from adtally.operators.skew import skew_aware_join, top_n_per_group
from adtally.session import shuffle_partitions
from adtally.sources.scratch import release, stash

# A user's membership in this many audiences fits in a single bigint bitmask.
SHORTLIST_SIZE = 63


def campaign_audience_overlap(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return pairs of campaigns from the same advertiser that share users; ``overlap`` is the Jaccard index."""
    campaign_advertisers = campaigns.filter("advertiser_id IS NOT NULL").select(
        "campaign_id", "advertiser_id"
    )
    audiences = stash(
        _distinct_campaign_users(events).join(campaign_advertisers, "campaign_id")
    )
    audience_sizes = audiences.groupBy("campaign_id", "advertiser_id").count()
    pairs = count_shared_groups(audiences, ["advertiser_id", "user_id"], "campaign_id")
    pairs = skew_aware_join(
        pairs, audience_sizes.toDF("a", "advertiser_id", "users_a"), "a"
    )
    pairs = skew_aware_join(
        pairs, audience_sizes.selectExpr("campaign_id AS b", "count AS users_b"), "b"
    )
    return pairs.selectExpr(
        "a AS campaign_a",
        "b AS campaign_b",
        "advertiser_id",
        "users_a",
        "users_b",
        "shared AS shared_users",
        "shared / (users_a + users_b - shared) AS overlap",
    )


def best_reach_campaigns(
    events: DataFrame, n: int = 10, shortlist: int = SHORTLIST_SIZE
) -> DataFrame:
    """Greedily select up to ``n`` campaigns by incremental reach, breaking ties by lowest campaign id."""
    unreached = stash(_distinct_campaign_users(events))
    selected: dict[int, int] = {}
    while batch := dict(
        islice(_greedy_select_from_shortlist(unreached, shortlist), n - len(selected))
    ):
        selected.update(batch)
        if len(selected) < n:
            reached = unreached.filter(col("campaign_id").isin(list(batch)))
            previous = unreached
            unreached = stash(unreached.join(reached, "user_id", "left_anti"))
            release(previous)
    release(unreached)
    report = {
        "pick": pa.array(range(1, len(selected) + 1), pa.int32()),
        "campaign_id": pa.array(list(selected), pa.int64()),
        "new_users": pa.array(selected.values(), pa.int64()),
        "total_reach": pa.array(accumulate(selected.values()), pa.int64()),
    }
    return events.sparkSession.createDataFrame(pa.table(report))


def audience_performance_cube(events: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate reach, clicks and spend by age band, gender and device, including all subtotals.

    ``level`` is a grouping id: it adds 4, 2 and 1 respectively when those columns are rolled up. Each user
    has one age and one gender, so exact reach is additive over both, avoiding a distinct count per subtotal.
    """
    measures = [*sums("impressions", "clicks"), sum_or_zero("spend").alias("spend")]
    per_user = (
        events.groupBy("user_id", "device")
        .agg(impressions(), clicks(), total("ad_cost").alias("spend"))
        .groupingSets([["user_id", "device"], ["user_id"]], "user_id", "device")
        .agg(grouping("device").alias("all_devices"), *measures)
    )
    base_aggregates = (
        per_user.join(users, "user_id")
        .groupBy(
            expr("age - pmod(age, 10)").alias("age_band"),
            "gender",
            "device",
            "all_devices",
        )
        .agg(count("*").alias("reach"), *measures)
    )
    device_keys = ["device", "all_devices"]
    grouping_sets = [
        ["age_band", "gender", *device_keys],
        ["age_band", *device_keys],
        ["gender", *device_keys],
        device_keys,
    ]
    level = expr(
        "CAST(4 * grouping(age_band) + 2 * grouping(gender) + all_devices AS int) AS level"
    )
    return (
        base_aggregates.groupingSets(grouping_sets, "age_band", "gender", *device_keys)
        .agg(level, *sums("reach"), *measures)
        .select(
            "level",
            "age_band",
            "gender",
            "device",
            "impressions",
            "clicks",
            "reach",
            "spend",
        )
        .withColumn("ctr", ctr_percent())
    )


def signup_cohort_activity(events: DataFrame, users: DataFrame) -> DataFrame:
    """Count users with impressions and users with clicks per signup-month cohort and week (starting Monday)."""
    cohorts = users.filter("signup_date IS NOT NULL").select(
        "user_id", trunc("signup_date", "month").alias("cohort")
    )
    weekly_activity = (
        events.filter("ts IS NOT NULL")
        .groupBy("user_id", trunc(to_date("ts"), "week").alias("week"))
        .agg(F.max("was_clicked").alias("clicked"))
        .join(cohorts, "user_id")
        .groupBy("cohort", "week")
        .agg(
            count("*").alias("active_users"),
            count_if("clicked").alias("clicking_users"),
        )
    )
    return (
        weekly_activity.join(
            cohorts.groupBy("cohort").agg(count("*").alias("cohort_users")), "cohort"
        )
        .select("cohort", "week", "cohort_users", "active_users", "clicking_users")
        .withColumn("active_share", col("active_users") / col("cohort_users"))
    )


def user_top_interests(
    events: DataFrame,
    campaign_interests: DataFrame,
    interests: DataFrame,
    user_interests: DataFrame,
    n: int = 3,
) -> DataFrame:
    """Return each user's top ``n`` interests by campaign clicks, flagging those the user ``declared``."""
    click_counts = (
        events.filter("was_clicked")
        .groupBy("user_id", "campaign_id")
        .agg(clicks())
        .join(
            campaign_interests.distinct().join(interests, "interest_id"), "campaign_id"
        )
        .groupBy("user_id", "interest_id", "interest_name")
        .agg(*sums("clicks"))
    )
    return (
        top_n_per_group(click_counts, ["user_id"], [desc("clicks"), "interest_id"], n)
        .join(
            user_interests.distinct().withColumn("declared", lit(True)),
            ["user_id", "interest_id"],
            "left",
        )
        .selectExpr(
            "user_id",
            "position",
            "interest_id",
            "interest_name",
            "clicks",
            "declared IS TRUE AS declared",
        )
    )


def frequent_interest_sets(
    user_interests: DataFrame, min_support: float = 0.005, min_users: int = 5
) -> DataFrame:
    """Mine frequent itemsets of two or more interests using parallel FP-growth.

    ``lift`` is the ratio of an itemset's support to the support expected if its items were independent.
    """
    baskets = stash(
        user_interests.groupBy("user_id")
        .agg(collect_set("interest_id").alias("items"))
        .drop("user_id")
    )
    user_count = baskets.count()
    min_count = max(min_users, math.ceil(Fraction(str(min_support)) * user_count), 1)
    # Spark uses ceil(minSupport * user_count) as the threshold; subtracting 0.5 guards against floating-point error.
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / max(user_count, 1), 1.0),
        numPartitions=shuffle_partitions(baskets.sparkSession),
    )
    itemsets = stash(
        fp_growth.fit(baskets).freqItemsets.filter(col("freq") >= min_count)
    )
    item_support = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS member", f"freq / {user_count} AS share"
    )
    return (
        itemsets.filter("size(items) > 1")
        .selectExpr(
            "array_join(sort_array(items), ',') AS interest_ids",
            "size(items) AS set_size",
            "freq AS holders",
            "explode(items) AS member",
        )
        .join(item_support, "member")
        .groupBy("interest_ids", "set_size", "holders")
        .agg((col("holders") / user_count / product("share")).alias("lift"))
    )


def _distinct_campaign_users(events: DataFrame) -> DataFrame:
    return events.select("campaign_id", "user_id").distinct()


def _greedy_select_from_shortlist(
    unreached: DataFrame, shortlist: int
) -> Iterator[tuple[int, int]]:
    """Yield greedy (campaign id, marginal gain) selections from a shortlist of the largest audiences.

    Marginal gains never increase, so the best shortlisted campaign is the best overall as long as its gain
    beats the full audience size of the largest excluded campaign. Iteration stops once that no longer
    holds. This lets many selections share a single pass over the users.
    """
    ranking = (
        unreached.groupBy("campaign_id")
        .count()
        .orderBy(desc("count"), "campaign_id")
        .take(shortlist + 1)
    )
    ids = [campaign_id for campaign_id, _ in ranking[:shortlist]]
    if not ids:
        return
    best_excluded = [(-size, campaign_id) for campaign_id, size in ranking[shortlist:]]
    ids_sql = ", ".join(f"{campaign_id}L" for campaign_id in ids)
    bitmask_counts = stash(
        unreached.filter(f"campaign_id IN ({ids_sql})")
        .groupBy("user_id")
        .agg(
            expr(
                f"bit_or(shiftleft(1L, int(array_position(array({ids_sql}), campaign_id)) - 1)) AS seen"
            )
        )
        .groupBy("seen")
        .count()
    )
    bit_index_expr = f"explode(sequence(0, {len(ids) - 1})) AS place"
    memberships = bitmask_counts.selectExpr("*", bit_index_expr).filter(
        "getbit(seen, place) = 1"
    )
    selected_mask = 0
    while True:
        gains = (
            memberships.filter(f"seen & {selected_mask}L = 0")
            .groupBy("place")
            .sum("count")
            .collect()
        )
        best = min(
            [(-gain, ids[bit_index]) for bit_index, gain in gains] + best_excluded,
            default=None,
        )
        if best is None or best in best_excluded:
            return
        yield best[1], -best[0]
        selected_mask |= 1 << ids.index(best[1])
