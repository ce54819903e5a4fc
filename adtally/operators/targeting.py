"""Campaign targeting compliance and audience sizing.

Campaigns target by age, home location and interests. A null bound, null location or empty interest
list matches all users. A user with a null age or location fails that criterion whenever it is set.
User and campaign interests are stored as arrays, bounded in size by the interest catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_or_agg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from adtally.functions.metrics import impressions, sums, total, sum_or_zero
from adtally.operators.skew import skew_aware_join, with_global_row_number, spread
from adtally.sources.scratch import stash

# Audiences with up to this many interests are counted by inclusion-exclusion.
FEW_INTERESTS = 3


def with_interests(
    rows: DataFrame, bridge_table: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a sorted, possibly empty array of each row's ``interest_id`` values from ``bridge_table``."""
    interest_arrays = bridge_table.groupBy(key).agg(
        sort_array(collect_set("interest_id")).alias(output_col)
    )
    return rows.join(interest_arrays, key, "left").withColumn(
        output_col, coalesce(output_col, array())
    )


def campaign_targets(campaigns: DataFrame, campaign_interests: DataFrame) -> DataFrame:
    """Add the ``targeted_interests`` array to each campaign."""
    return with_interests(
        campaigns, campaign_interests, "campaign_id", "targeted_interests"
    )


def user_profiles(users: DataFrame, user_interests: DataFrame) -> DataFrame:
    """Add the ``interests`` array to each user."""
    return with_interests(users, user_interests, "user_id", "interests")


def in_age() -> Column:
    """Return whether the user's age is within the campaign's target range."""
    return expr(
        "(targeting_age_min IS NULL OR (age >= targeting_age_min) IS TRUE)"
        " AND (targeting_age_max IS NULL OR (age <= targeting_age_max) IS TRUE)"
    )


def in_location() -> Column:
    """Return whether the user's location matches the campaign's target location."""
    return expr(
        "targeting_location_id IS NULL OR targeting_location_id <=> location_id"
    )


def in_interest() -> Column:
    """Return whether the user has a targeted interest or the campaign targets none."""
    return expr(
        "size(targeted_interests) = 0 OR arrays_overlap(targeted_interests, interests)"
    )


def on_target() -> Column:
    """Return whether the user meets all three targeting criteria."""
    return in_age() & in_location() & in_interest()


def targeting_compliance(
    events: DataFrame, targets: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count each campaign's impressions matching each criterion and all three, and sum its off-target spend."""
    checks = {
        "in_age": in_age(),
        "in_location": in_location(),
        "in_interest": in_interest(),
        "on_target": on_target(),
    }
    return (
        _join_campaign_user_pairs(events, targets, profiles)
        .groupBy("campaign_id")
        .agg(
            *sums("impressions"),
            *[
                F.sum(when(passed, col("impressions")).otherwise(0)).alias(name)
                for name, passed in checks.items()
            ],
            sum_or_zero(when(~on_target(), col("spend"))).alias("off_target_spend"),
        )
    )


def campaign_audience_size(
    events: DataFrame, targets: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each campaign's exact number of eligible users and how many of them it reached.

    To avoid a cross join of campaigns and users, campaigns are deduplicated into distinct audiences
    and users are aggregated into cohorts by age, location and interests. The two are joined on
    ``scope``: each cohort appears under both its own location and "anywhere". Audiences with many
    interests are counted with user bitmaps instead.
    """
    anywhere = isnull("targeting_location_id").alias("anywhere")
    scope = struct(anywhere, col("targeting_location_id").alias("id")).alias("scope")
    audience = struct(
        scope, "targeting_age_min", "targeting_age_max", "targeted_interests"
    )
    targets = stash(targets.withColumn("audience", audience))
    audiences = targets.select("audience").distinct().select("audience", "audience.*")
    scopes_sql = "array(named_struct('anywhere', true, 'id', NULL), named_struct('anywhere', false, 'id', location_id))"
    cohorts = spread(
        profiles.select("age", "interests", explode(expr(scopes_sql)).alias("scope"))
        .groupBy("scope", "age", "interests")
        .agg(count("*").alias("users"))
    )
    has_few_interests = F.size("targeted_interests") <= FEW_INTERESTS
    counts = _count_by_inclusion_exclusion(audiences.filter(has_few_interests), cohorts)
    if not targets.filter(~has_few_interests).isEmpty():
        counts = counts.union(
            _count_by_bitmaps(audiences.filter(~has_few_interests), profiles)
        )
    eligible = counts.groupBy("audience").agg(F.sum("users").alias("eligible_users"))
    reached = (
        _join_campaign_user_pairs(events, targets, profiles)
        .filter(on_target())
        .groupBy("campaign_id")
        .agg(count("*").alias("reached_users"))
    )
    sizes = skew_aware_join(targets, eligible, "audience", "left").join(
        reached, "campaign_id", "left"
    )
    return sizes.select("campaign_id", "eligible_users", "reached_users").fillna(0)


def _join_campaign_user_pairs(
    events: DataFrame, targets: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Aggregate events per campaign and user and join the attributes of both, dropping unmatched ids."""
    pairs = events.groupBy("campaign_id", "user_id").agg(
        impressions(), total("ad_cost").alias("spend")
    )
    return skew_aware_join(
        skew_aware_join(pairs, targets, "campaign_id"), profiles, "user_id"
    )


def _count_by_inclusion_exclusion(
    audiences: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Return signed user counts that sum to each audience's size: |A or B| = |A| + |B| - |A and B|."""
    subsets_sql = (
        "transform(sequence(0, shiftleft(1, size(targeted_interests)) - 1),"
        " mask -> filter(targeted_interests, (interest, place) -> getbit(mask, place) = 1))"
    )
    terms = audiences.withColumn("subset", explode(expr(subsets_sql)))
    targeted_subsets = stash(terms.select("subset").distinct())
    # Extend each cohort's subsets one interest at a time, pruning those that no audience targets.
    subsets = cohorts.withColumn("subset", array().cast("array<bigint>"))
    for size in range(FEW_INTERESTS):
        next_ids_sql = f"filter(interests, id -> size(subset) = {size} AND (id > array_max(subset)) IS NOT FALSE)"
        extended_sql = f"concat(array(subset), transform({next_ids_sql}, id -> array_append(subset, id)))"
        subsets = skew_aware_join(
            subsets.withColumn("subset", explode(expr(extended_sql))),
            targeted_subsets,
            "subset",
            "left_semi",
        )
    subset_counts = subsets.groupBy("scope", "subset", "age").agg(*sums("users"))
    return (
        terms.filter("size(subset) > 0 OR size(targeted_interests) = 0")
        .join(subset_counts, ["scope", "subset"])
        .filter(in_age())
        .selectExpr(
            "audience",
            "IF(size(subset) > 0 AND size(subset) % 2 = 0, -users, users) AS users",
        )
    )


def _count_by_bitmaps(audiences: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count users with one bitmap per age, location and interest, for audiences with too many interest subsets.

    Matching bitmaps are ORed within each criterion, then ANDed across all three. Users are numbered
    densely, so each row covers a block of 32,768 users and the blocks distribute the work evenly.
    """
    users = with_global_row_number(
        profiles.select("user_id", "age", "location_id", "interests"),
        ["user_id"],
        "number",
    )
    users = users.withColumn("block", bitmap_bucket_number("number"))
    num_blocks, ages = users.agg(F.max("block"), collect_set("age")).first()
    bitmaps = (
        users.withColumn(
            "trait",
            _explode_attributes(
                "array(NULL, age)", "array(NULL, location_id)", "interests"
            ),
        )
        .groupBy("block", "trait")
        .agg(bitmap_construct_agg(bitmap_bit_position("number")).alias("users"))
    )
    in_range_sql = "age BETWEEN coalesce(targeting_age_min, age) AND coalesce(targeting_age_max, age)"
    ages_sql = f"IF(coalesce(targeting_age_min, targeting_age_max) IS NULL, array(NULL), filter(ages, age -> {in_range_sql}))"
    return (
        spread(audiences)
        .withColumn("ages", lit(ages).cast("array<int>"))
        .select(
            "audience",
            _explode_attributes(
                ages_sql, "array(scope.id)", "targeted_interests"
            ).alias("trait"),
        )
        .withColumn("block", expr(f"explode(sequence(1L, {num_blocks or 1}))"))
        .join(bitmaps, ["block", "trait"])
        .groupBy("audience", "block", "trait.kind")
        .agg(bitmap_or_agg("users").alias("users"))
        .groupBy("audience", "block")
        .agg(expr("IF(count(1) = 3, bitmap_count(bitmap_and_agg(users)), 0) AS users"))
        .drop("block")
    )


def _explode_attributes(*arrays: str) -> Column:
    """Explode SQL arrays into ``(kind, id)`` structs, where ``kind`` is the argument index. A null id is a wildcard."""
    tagged = [
        f"transform({ids}, id -> struct({kind} AS kind, bigint(id) AS id))"
        for kind, ids in enumerate(arrays)
    ]
    return explode(concat(*map(expr, tagged)))
