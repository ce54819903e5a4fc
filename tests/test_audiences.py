"""Tests that optimizations in the audience operators do not change their results."""

from __future__ import annotations

import random

import pytest

from adtally.models.recommendations import generate_candidates
from adtally.operators import audiences, skew
from adtally.queries.audiences import (
    BEST_REACH_CAMPAIGNS_SQL,
    CAMPAIGN_AUDIENCE_SIZE_SQL,
    campaign_audience_size,
)
from adtally.tables import (
    AD_EVENTS,
    AD_USERS,
    CAMPAIGN_INTERESTS,
    CAMPAIGNS,
    USER_INTERESTS,
)
from tests.builders import make_dataframe, tuples, write_tables
from tests.comparison import assert_matches_sql


def test_small_shortlist_selects_same_campaigns(spark, tmp_path):
    rng = random.Random(0)
    events = [
        dict(campaign_id=campaign, user_id=user)
        for campaign in range(50, 55)
        for user in range(20)
    ]
    events += [
        dict(campaign_id=rng.randrange(-3, 12), user_id=rng.randrange(45))
        for _ in range(70)
    ]
    selected_df = audiences.best_reach_campaigns(
        make_dataframe(spark, AD_EVENTS, events), shortlist=2
    )
    assert_matches_sql(
        selected_df,
        BEST_REACH_CAMPAIGNS_SQL,
        write_tables(tmp_path, {AD_EVENTS: events}),
    )


def test_selection_stops_when_all_users_are_covered(spark):
    events = [
        dict(campaign_id=campaign, user_id=user)
        for campaign, user in [(2, 1), (2, 2), (1, 1), (1, 2), (3, 9)]
    ]
    assert tuples(
        audiences.best_reach_campaigns(make_dataframe(spark, AD_EVENTS, events))
    ) == [(1, 1, 2, 2), (2, 3, 1, 3)]


def test_itemset_exactly_at_min_support_is_frequent(spark):
    user_interests = [[2, 10]] * 7 + [[3, 4]] * 6 + [[99]] * 1387
    pairs = [
        dict(user_id=user, interest_id=interest)
        for user, interests in enumerate(user_interests)
        for interest in interests
    ]
    itemsets_df = audiences.frequent_interest_sets(
        make_dataframe(spark, USER_INTERESTS, pairs)
    )
    assert tuples(itemsets_df) == [("2,10", 2, 7, pytest.approx(200))]


def test_audience_sizes_with_long_interest_lists_match_brute_force(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(0)

    def make_interest_rows(
        key: str, count: int, min_interests: int, max_interests: int
    ) -> list[dict]:
        interests = [
            rng.sample(range(40), rng.randint(min_interests, max_interests))
            for _ in range(count)
        ]
        return [
            {key: i, "interest_id": interest}
            for i in range(count)
            for interest in interests[i]
        ]

    def sample_fields(**choices) -> dict:
        return {name: rng.choice([None, *values]) for name, values in choices.items()}

    targeting = dict(
        targeting_age_min=[18, 30],
        targeting_age_max=[17, 30, 50],
        targeting_location_id=[1, 2, 9],
    )
    tables = {
        AD_USERS: [
            dict(
                sample_fields(age=[18, 25, 30, 51], location_id=[1, 2, 3]), user_id=user
            )
            for user in range(34_000)
        ],
        CAMPAIGNS: [
            dict(sample_fields(**targeting), campaign_id=campaign)
            for campaign in range(40)
        ],
        USER_INTERESTS: make_interest_rows("user_id", 34_000, 0, 4),
        CAMPAIGN_INTERESTS: make_interest_rows("campaign_id", 40, 4, 20),
    }
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(
        campaign_audience_size(spark, data_dir), CAMPAIGN_AUDIENCE_SIZE_SQL, data_dir
    )


@pytest.mark.parametrize("salted", [False, True])
def test_pruned_candidates_include_top_campaigns_for_each_user(
    spark, configure, monkeypatch, salted
):
    if salted:
        configure({"spark.sql.autoBroadcastJoinThreshold": -1})
        monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 10)
    rng = random.Random(0)

    def sample_attributes() -> tuple:
        return rng.sample(range(6), rng.randrange(3)), rng.choice([None, 1, 2, 3])

    users = [(user, *sample_attributes(), 3 if user else 100) for user in range(40)]
    campaigns = [
        (campaign, *sample_attributes(), rng.random()) for campaign in range(120)
    ]
    candidates_df = generate_candidates(
        spark.createDataFrame(
            users, "user_id long, interests array<long>, location_id long, depth long"
        ),
        spark.createDataFrame(
            campaigns,
            "campaign_id long, targeted_interests array<long>, targeting_location_id long, appeal double",
        ),
    )
    candidates = set(tuples(candidates_df, "user_id", "campaign_id"))
    for user, interests, location, top_k in users:
        scores = {
            campaign: base_score
            * (5 if set(target_interests) & set(interests) else 1)
            * (2 if location and target_location == location else 1)
            for campaign, target_interests, target_location, base_score in campaigns
        }
        assert {
            (user, campaign) for campaign in sorted(scores, key=scores.get)[-top_k:]
        } <= candidates
    assert len(candidates) < len(users) * len(campaigns) / 8
    assert (
        "_salt" in candidates_df._jdf.queryExecution().executedPlan().toString()
    ) == salted
