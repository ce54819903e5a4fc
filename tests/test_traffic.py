"""Tests for approximation error bounds, and for fraud detection against brute-force results and synthetic bots."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import pytest

from adtally.operators import bots, sketches
from adtally.operators.rings import (
    detect_click_rings,
    find_shared_slot_sets,
    get_user_click_slots,
)
from adtally.queries import traffic
from adtally.sources.folder import read_tables
from adtally.tables import AD_EVENTS, AD_USERS, ADVERTISER_DAILY_REACH, CAMPAIGNS
from tests.builders import make_dataframe, tuples, write_tables
from tests.comparison import assert_matches_sql, fetch_rows

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["large", "odd"], indirect=True
)
NOON = datetime(2024, 11, 1, 12)


def assert_reach_is_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that reach (the last column) is within tolerance and all other columns match exactly."""
    expected = sorted(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(
        abs(row[-1] - expected_row[-1]) <= max(0.05 * expected_row[-1], 2)
        for row, expected_row in zip(actual, expected)
    )


def assert_quantiles_are_close(
    actual: list[tuple], expected: list[tuple], quantiles: list[float], slack: float
) -> None:
    values_by_group = {row[:-1]: sorted(map(float, row[-1])) for row in expected}
    assert len(actual) == len(values_by_group)
    for *group_key, count, low, middle, high in actual:
        values = values_by_group[tuple(group_key)]
        assert count == len(values)
        for estimate, quantile in zip((low, middle, high), quantiles):
            min_rank = math.floor((quantile - slack) * count)
            max_rank = math.ceil((quantile + slack) * count) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


@parametrize_datasets
def test_campaign_reach(spark, data_dir):
    actual = tuples(traffic.approx_campaign_reach(spark, data_dir))
    expected = fetch_rows(
        data_dir,
        "SELECT campaign_id, count(*), count(DISTINCT user_id) FROM ad_events GROUP BY 1",
    )
    assert_reach_is_close([row[:3] for row in actual], expected)
    assert all(
        frequency == impressions / reach for _, impressions, reach, frequency in actual
    )


@parametrize_datasets
def test_rolling_reach(spark, data_dir):
    sql = """
        WITH seen AS (SELECT advertiser_id, ts::DATE AS day, user_id FROM ad_events JOIN campaigns USING (campaign_id))
        SELECT advertiser_id, as_of, count(*), count(DISTINCT user_id)
        FROM (SELECT DISTINCT advertiser_id, day AS as_of FROM seen) JOIN seen USING (advertiser_id)
        WHERE day BETWEEN as_of - 30 AND as_of GROUP BY 1, 2"""
    assert_reach_is_close(
        tuples(traffic.approx_rolling_reach(spark, data_dir)), fetch_rows(data_dir, sql)
    )


def test_stored_sketches_estimate_reach_for_date_range(spark, store, odd_dir):
    events, campaigns = read_tables(spark, odd_dir, AD_EVENTS, CAMPAIGNS)
    store.replace(
        ADVERTISER_DAILY_REACH, sketches.daily_reach_sketches(events, campaigns)
    )
    october_sketches = store.read(
        ADVERTISER_DAILY_REACH, date(2024, 10, 1), date(2024, 10, 31)
    )
    sql = """SELECT advertiser_id, count(*), count(DISTINCT user_id)
                   FROM ad_events JOIN campaigns USING (campaign_id)
                   WHERE month(ts) = 10 AND advertiser_id IS NOT NULL GROUP BY 1"""
    assert_reach_is_close(
        tuples(sketches.advertiser_reach(october_sketches)), fetch_rows(odd_dir, sql)
    )


@parametrize_datasets
def test_click_delay_quantiles(spark, data_dir):
    sql = """SELECT device, list(epoch(click_ts - ts)) FROM ad_events
                   WHERE was_clicked AND click_ts >= ts GROUP BY 1"""
    actual = tuples(traffic.approx_click_delay_quantiles(spark, data_dir))
    assert_quantiles_are_close(
        actual, fetch_rows(data_dir, sql), [0.5, 0.9, 0.99], slack=0.005
    )


@parametrize_datasets
def test_price_quantiles(spark, data_dir):
    sql = """SELECT ad_slot_size, location_name, measure, list(amount)
                   FROM (SELECT * FROM ad_events JOIN campaigns USING (campaign_id))
                   UNPIVOT (amount FOR measure IN (bid_amount, ad_cost)) GROUP BY 1, 2, 3"""
    actual = tuples(traffic.approx_price_quantiles(spark, data_dir))
    assert_quantiles_are_close(
        actual, fetch_rows(data_dir, sql), [0.25, 0.5, 0.95], slack=0.01
    )


def test_heavy_hitter_threshold_is_inclusive(spark):
    events = spark.range(1500).selectExpr(
        "IF(id < 3, 0, id) AS user_id", "id div 2 AS campaign_id"
    )
    assert tuples(sketches.heavy_hitters(events)) == [("user", 0, 3, 0.002)]


def make_click_event(user_id: int, slot: int) -> dict:
    ts = NOON + timedelta(minutes=slot // 3, seconds=user_id % 60)
    return dict(user_id=user_id, campaign_id=slot % 3, ts=ts, was_clicked=True)


def test_rings_match_brute_force_with_hot_slots_identical_slot_sets_and_chains(
    spark, tmp_path
):
    rng = random.Random(0)
    hot_slots, cold_slots = range(3), range(3, 60)
    slots_by_user = {
        user_id: rng.sample(hot_slots, rng.randrange(3))
        + rng.sample(cold_slots, rng.randrange(5))
        for user_id in range(150)
    }
    slots_by_user.update({user_id: [100, 101, 102, 102] for user_id in range(200, 230)})
    slots_by_user.update({user_id: [0, 1, 5, 6] for user_id in range(300, 304)})
    slots_by_user.update({400 + i: range(200 + 3 * i, 206 + 3 * i) for i in range(9)})
    input_dir = write_tables(
        tmp_path,
        {
            AD_EVENTS: [
                make_click_event(user_id, slot)
                for user_id in slots_by_user
                for slot in slots_by_user[user_id]
            ]
        },
    )
    rings = traffic.click_rings(spark, input_dir)
    assert_matches_sql(rings, traffic.CLICK_RINGS_SQL, input_dir)
    assert {(229, 200, 30, 29), (408, 400, 9, 1)} <= set(tuples(rings))
    [events] = read_tables(spark, input_dir, AD_EVENTS)
    assert tuples(detect_click_rings(events, ordinary_slots=4)) == tuples(rings)


def test_random_traffic_produces_few_spurious_candidate_pairs(spark, tmp_path):
    rng = random.Random(0)
    clicks = [
        make_click_event(rng.randrange(4000), rng.randrange(1440))
        for _ in range(20_000)
    ]
    input_dir = write_tables(tmp_path, {AD_EVENTS: clicks})
    [events] = read_tables(spark, input_dir, AD_EVENTS)
    slot_set_counts = (
        find_shared_slot_sets(get_user_click_slots(events), 3).groupBy("slots").count()
    )
    edge_count = (
        sum(row[3] for row in fetch_rows(input_dir, traffic.CLICK_RINGS_SQL)) // 2
    )
    assert (
        0
        < edge_count
        <= sum(
            math.comb(user_count, 2)
            for (user_count,) in tuples(slot_set_counts, "count")
        )
        <= 2 * edge_count
    )


def test_only_synthetic_bots_are_flagged_as_suspect(spark):
    rng = random.Random(0)

    def make_impression(
        user_id: int,
        click_probability: float,
        delay_seconds: int,
        event_time: datetime | None = None,
    ) -> dict:
        ts = event_time or NOON + timedelta(
            days=rng.randrange(30), seconds=int(rng.gauss(7200, 15000))
        )
        click_ts = ts + timedelta(seconds=delay_seconds)
        return dict(
            user_id=user_id,
            ts=ts,
            was_clicked=rng.random() < click_probability,
            click_ts=click_ts,
        )

    human_profiles = {
        user_id: (rng.choice([1, 3, 10, 40, 150]), rng.uniform(0.02, 0.2))
        for user_id in range(200)
    }
    events = [
        make_impression(user_id, rate, rng.randrange(1, 40))
        for user_id, (count, rate) in human_profiles.items()
        for _ in range(count)
    ]
    events += [make_impression(901, 1.0, 20) for _ in range(30)]
    events += [make_impression(902, 0.1, 0) for _ in range(150)]
    events += [make_impression(903, 0.0, 0, NOON) for _ in range(40)]
    events += [
        make_impression(904, 0.1, 20, datetime(2024, 11, day, 3))
        for day in range(1, 31)
    ]
    events += [dict(user_id=905), dict(user_id=5, was_clicked=True)]
    users = make_dataframe(
        spark,
        AD_USERS,
        [
            dict(user_id=user_id)
            for user_id in (*human_profiles, 900, 901, 902, 903, 904)
        ],
    )
    scored_users = bots.invalid_traffic_scores(
        make_dataframe(spark, AD_EVENTS, events), users
    )
    scores = {row.user_id: row for row in scored_users.collect()}

    assert {
        user_id: row.main_signal for user_id, row in scores.items() if row.suspect
    } == {
        901: "click_rate",
        902: "instant_clicks",
        903: "bursts",
        904: "night_activity",
    }
    assert (scores[900].score, scores[900].impressions, scores[900].main_signal) == (
        0,
        0,
        None,
    )
    assert scores[905].main_signal == "no_account"
    assert len(scores) == 206 and all(0 <= row.score < 1 for row in scores.values())


@pytest.mark.parametrize("data_dir", ["odd", "empty"], indirect=True)
def test_each_user_with_account_or_events_has_one_score(spark, data_dir):
    scores = tuples(
        traffic.invalid_traffic_scores(spark, data_dir),
        "user_id",
        "impressions",
        "score",
    )
    sql = "SELECT user_id, count(event_id) FROM ad_users FULL JOIN ad_events USING (user_id) GROUP BY 1 ORDER BY 1"
    assert [row[:2] for row in scores] == fetch_rows(data_dir, sql)
    assert all(0 <= score < 1 for *_, score in scores)


def test_most_ring_members_are_flagged_with_few_false_positives(spark, large_dir):
    ring_members = {row[0] for row in fetch_rows(large_dir, traffic.CLICK_RINGS_SQL)}
    suspect_flags = dict(
        tuples(traffic.invalid_traffic_scores(spark, large_dir), "user_id", "suspect")
    )
    assert sum(suspect_flags[user_id] for user_id in ring_members) > 0.7 * len(
        ring_members
    )
    assert sum(
        flag for user_id, flag in suspect_flags.items() if user_id not in ring_members
    ) < 0.005 * len(suspect_flags)
