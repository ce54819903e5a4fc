"""Skew handling tests: results match the naive implementations and plans spread hot keys across partitions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, spark_partition_id, xxhash64

from adtally.operators import graphs, skew
from adtally.queries import audiences, behavior, budgets, loading, quality
from adtally.tables import Table
from tests.builders import make_dataframe, tuples
from tests.comparison import assert_matches_sql

LINKS = Table("links", {"a": "bigint", "b": "bigint"})


def get_final_plan(rows: DataFrame) -> str:
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def make_skewed_df(spark, size: int) -> DataFrame:
    """Build a DataFrame in which a third of the rows have a null key."""
    return spark.range(size, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 5000) AS key"
    )


def test_only_groups_in_oversized_buckets_are_hot(spark):
    regular_df, hot_df = skew.split_hot_groups(make_skewed_df(spark, 90_000), ["key"])
    assert regular_df.filter("key IS NULL").isEmpty()
    assert 30_000 <= hot_df.count() < 31_000
    assert regular_df.count() + hot_df.count() == 90_000
    assert skew.split_hot_groups(spark.range(90_000), ["id"])[1] is None


def test_hot_group_running_totals_match_standard_window(spark):
    args = (
        make_skewed_df(spark, 66_000),
        ["key"],
        [desc("id")],
        {"n": lit(1), "sum": col("id") % 7 - 3},
    )
    assert tuples(skew.with_running_totals(*args)) == tuples(skew.window_totals(*args))


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_global_row_numbers_are_sequential_across_partitions(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    numbered_df = skew.with_global_row_number(
        spark.range(1000).select(xxhash64("id").alias("value")), ["value"], "number"
    )
    assert [row_number for _, row_number in tuples(numbered_df)] == list(range(1, 1001))


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_final_plan(
        skew.top_n_per_group(make_skewed_df(spark, 1000), ["key"], ["id"], 3)
    )
    assert "row_number(), 3, Partial" in plan.partition("Exchange")[2]


def test_skew_aware_join_allows_aqe_to_split_skewed_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    counts_df = spark.range(10_000).groupBy((col("id") % 5000).alias("key")).count()
    assert "skew=true" in get_final_plan(
        skew.skew_aware_join(make_skewed_df(spark, 60_000), counts_df, "key", "left")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_join_and_distributes_hot_key(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    events = make_skewed_df(spark, 300_000).fillna(7)
    lookup_df = spark.range(4000).selectExpr("int(id) AS key", "-id AS value")
    salted_df = skew.salted_lookup(events, lookup_df, "key", how, unique="id")
    checksum_exprs = ["count(1)", "bit_xor(xxhash64(id, key, value))"]
    assert tuples(salted_df, *checksum_exprs) == tuples(
        events.join(lookup_df, "key", how), *checksum_exprs
    )
    assert (
        len(tuples(salted_df.filter("key = 7").select(spark_partition_id()).distinct()))
        > 1
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (audiences.ctr_by_exposure, audiences.CTR_BY_EXPOSURE_SQL),
        (budgets.frequency_cap_excess, budgets.FREQUENCY_CAP_EXCESS_SQL),
        (budgets.advertiser_return_on_spend, budgets.ADVERTISER_RETURN_ON_SPEND_SQL),
        (behavior.user_interactions, behavior.USER_INTERACTIONS_SQL),
        (behavior.hourly_campaign_clicks, behavior.HOURLY_CAMPAIGN_CLICKS_SQL),
        (loading.fact_events, loading.FACT_EVENTS_SQL),
        (loading.append_new_events, loading.APPEND_NEW_EVENTS_SQL),
        (quality.validate_events, quality.VALIDATE_EVENTS_SQL),
    ],
    ids=[
        "exposure",
        "frequency_cap",
        "spend_rank",
        "documents",
        "hourly_clicks",
        "resolve",
        "append",
        "validate",
    ],
)
def test_queries_match_reference_sql_when_hot_groups_are_split(
    spark, odd_dir, monkeypatch, configure, query, sql
):
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 3)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("tile_members", [3, graphs.TILE_SIZE])
def test_shared_group_counts_match_brute_force(spark, tile_members):
    rng = random.Random(0)
    groups = [
        range(40),
        [1, 2, 3],
        [1, 2, 3],
        [5],
        *[rng.sample(range(-5, 50), rng.randrange(9)) for _ in range(40)],
    ]
    rows = [
        dict(a=group, b=member)
        for group, members in enumerate(groups)
        for member in members
    ]
    memberships = make_dataframe(spark, LINKS, rows)
    expected = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    actual = tuples(graphs.count_shared_groups(memberships, ["a"], "b", tile_members))
    assert actual == sorted((*pair, count) for pair, count in expected.items())


def test_connected_components_of_long_chain_star_cycle_and_pair(spark):
    nodes = random.Random(0).sample(range(-1000, 1000), 412)
    chain = nodes[:300]
    star = nodes[300:400]
    cycle = nodes[400:410]
    pair = nodes[410:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        pair,
        pair[::-1],
    ]
    edges += [(max(star), node) for node in star]
    components = graphs.connected_components(
        make_dataframe(spark, LINKS, [dict(a=a, b=b) for a, b in edges])
    )
    assert tuples(components) == sorted(
        (node, min(group)) for group in (chain, star, cycle, pair) for node in group
    )
