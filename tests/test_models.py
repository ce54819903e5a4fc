"""Model tests: holdout accuracy, agreement with brute-force references, and no data leakage."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from adtally.models import adjustment, clicks, segments, smoothing
from adtally.queries import models
from adtally.tables import AD_EVENTS, CAMPAIGNS, USER_INTERESTS
from tests.builders import make_dataframe, tuples, write_tables
from tests.comparison import assert_same_rows, fetch_rows
from tests.odd_tables import make_edge_case_tables

PAST = "ts < DATE '2024-12-01'"
LATER = "ts >= DATE '2024-12-01'"


def on(*datasets: str):
    return pytest.mark.parametrize("data_dir", datasets, indirect=True)


def area_under_roc(predictions: pd.DataFrame) -> float:
    positives = predictions["was_clicked"].sum()
    rank_sum = predictions["click_probability"].rank()[predictions["was_clicked"]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(predictions) - positives)
    )


@pytest.mark.parametrize(
    ("data_dir", "least_area"),
    [("medium", 0.60), ("large", 0.63)],
    indirect=["data_dir"],
)
def test_click_prediction_auc_and_calibration_on_holdout(spark, data_dir, least_area):
    result = models.click_prediction(spark, data_dir)
    predictions = result.toPandas()
    metrics = clicks.evaluate_click_scores(result)
    assert area_under_roc(predictions) >= least_area
    assert (
        0.7
        <= predictions["click_probability"].mean() / predictions["was_clicked"].mean()
        <= 1.4
    )
    assert metrics.events == len(predictions)
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(predictions), abs=0.001
    )


@on("medium")
def test_cost_prediction_beats_fixed_bid_ratio_baseline(spark, data_dir):
    predictions_df = models.ad_cost_prediction(spark, data_dir)
    ratio_sql = f"SELECT sum(ad_cost) / sum(bid_amount) FROM ad_events WHERE {PAST} AND ad_cost + bid_amount IS NOT NULL"
    [(baseline_mae,)] = fetch_rows(
        data_dir,
        f"SELECT avg(abs(ad_cost - bid_amount * ({ratio_sql}))) FROM ad_events WHERE {LATER}",
    )
    assert (
        predictions_df.selectExpr("avg(abs(ad_cost - predicted_cost))").first()[0]
        <= 0.8 * baseline_mae
    )


@on("medium", "large")
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    sql = """SELECT advertiser_id, ts::DATE + 7, coalesce(sum(ad_cost), 0)
                   FROM ad_events JOIN campaigns USING (campaign_id) GROUP BY 1, 2"""
    last_week_spend = {
        (advertiser, day): spend for advertiser, day, spend in fetch_rows(data_dir, sql)
    }
    rows = models.advertiser_spend_forecast(spark, data_dir).collect()
    baseline_error = sum(
        abs(row.actual_spend - last_week_spend.get((row.advertiser_id, row.day), 0))
        for row in rows
    )
    assert (
        sum(abs(float(row.actual_spend) - row.forecast_spend) for row in rows)
        < baseline_error
    )


def test_forecast_respects_campaign_dates_and_is_robust_to_spikes(spark, tmp_path):
    traffic = {day: 900 if day == 27 else 20 for day in range(1, 31)}
    events = [
        dict(campaign_id=1, ts=f"2024-11-{day:02d}", ad_cost=1)
        for day, n in traffic.items()
        for _ in range(n)
    ]
    campaigns = [
        dict(campaign_id=1, advertiser_id=1, end_date="2024-12-02"),
        dict(
            campaign_id=2,
            advertiser_id=1,
            start_date="2024-12-06",
            end_date="2024-12-15",
            budget=500,
        ),
    ]
    input_dir = write_tables(tmp_path, {AD_EVENTS: events, CAMPAIGNS: campaigns})
    forecast = [
        row[3] for row in tuples(models.advertiser_spend_forecast(spark, input_dir))
    ]
    assert forecast == pytest.approx([20, 20, 0, 0, 0, 50, 50], rel=0.05)


def test_forecast_uses_older_history_and_isolates_spikes_per_campaign(spark, tmp_path):
    def make_events(
        campaign_id: int, month: int, impressions: dict[int, int]
    ) -> list[dict]:
        event = dict(campaign_id=campaign_id, ad_cost=1)
        return [
            dict(event, ts=f"2024-{month}-{day:02d}")
            for day, n in impressions.items()
            for _ in range(n)
        ]

    october = dict.fromkeys(range(1, 32), 50)
    events = make_events(1, 10, october) + make_events(1, 11, {1: 50})
    events += (
        make_events(2, 10, october)
        + make_events(2, 11, dict.fromkeys(range(1, 30), 50) | {30: 5000})
        + make_events(3, 11, {30: 30})
    )
    campaigns = [dict(campaign_id=i, advertiser_id=i) for i in (1, 2, 3)]
    campaigns[2]["start_date"] = "2024-11-30"
    result = models.advertiser_spend_forecast(
        spark, write_tables(tmp_path, {AD_EVENTS: events, CAMPAIGNS: campaigns})
    )
    forecast = dict(result.groupBy("advertiser_id").avg("forecast_spend").collect())
    assert forecast == pytest.approx({1: 9.2, 2: 48.5, 3: 20}, rel=0.1)


def test_cost_prediction_handles_zero_bids_and_costs_above_bid(spark, tmp_path):
    cost_by_bid = {0: "0.30", 1: "1.50", 4: "2.00"}
    events = [
        dict(campaign_id=1, ts="2024-11-01", bid_amount=bid, ad_cost=cost)
        for bid, cost in cost_by_bid.items()
    ] * 900
    events += [
        dict(campaign_id=1, ts="2024-12-01", bid_amount=bid) for bid in cost_by_bid
    ]
    predictions = tuples(
        models.ad_cost_prediction(spark, write_tables(tmp_path, {AD_EVENTS: events}))
    )
    assert [cost for *_, cost in predictions] == pytest.approx([0.3, 1.5, 2], rel=0.05)


ALLOWED_SQL = f"""
WITH candidates AS (
    SELECT campaign_id, count(*) FILTER (WHERE was_clicked) AS clicks FROM ad_events JOIN campaigns USING (campaign_id)
    WHERE {PAST} AND (end_date IS NULL OR end_date >= DATE '2024-12-01') GROUP BY 1),
clicked AS (SELECT DISTINCT user_id, campaign_id FROM ad_events WHERE {PAST} AND was_clicked)
SELECT user_id, campaign_id FROM (SELECT DISTINCT user_id FROM clicked) CROSS JOIN candidates
ANTI JOIN clicked USING (user_id, campaign_id)
"""
MOST_CLICKED_SQL = f"""{ALLOWED_SQL}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY clicks DESC, campaign_id) <= 5
"""


@on("medium", "large")
def test_recommendation_hit_rate_beats_popularity_baseline(spark, data_dir):
    holdout_clicks = set(
        fetch_rows(
            data_dir,
            f"SELECT user_id, campaign_id FROM ad_events WHERE {LATER} AND was_clicked",
        )
    )
    recommended = tuples(
        models.campaign_recommendations(spark, data_dir), "user_id", "campaign_id"
    )
    most_clicked = fetch_rows(data_dir, MOST_CLICKED_SQL)
    hits, baseline_hits = (
        {user for user, _ in holdout_clicks & set(pairs)}
        for pairs in (recommended, most_clicked)
    )
    assert len(hits) > len(baseline_hits)


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with altered outcomes from December onward and altered remaining budgets."""
    tables = make_edge_case_tables(seed=1)
    for event in tables[AD_EVENTS]:
        if (event["ts"] or "") >= "2024-12-01":
            event.update(
                was_clicked=not event["was_clicked"],
                click_ts=None,
                ad_cost="3.33",
                ad_revenue="4.44",
            )
    for campaign in tables[CAMPAIGNS]:
        campaign["remaining_budget"] = "1.23"
    return write_tables(tmp_path_factory.mktemp("other_future"), tables)


def test_click_prediction_scores_all_edge_cases_without_leakage(
    spark, odd_dir, other_future_dir
):
    predictions = tuples(models.click_prediction(spark, odd_dir))
    expected = fetch_rows(
        odd_dir, f"SELECT event_id, was_clicked FROM ad_events WHERE {LATER}"
    )
    assert_same_rows([row[:2] for row in predictions], expected)
    assert all(0 < probability < 1 for *_, probability in predictions)
    perturbed = tuples(models.click_prediction(spark, other_future_dir))
    assert [row[2] for row in perturbed] == pytest.approx(
        [row[2] for row in predictions], rel=1e-4
    )


def test_cost_prediction_scores_all_edge_cases_without_leakage(
    spark, odd_dir, other_future_dir
):
    predictions = tuples(models.ad_cost_prediction(spark, odd_dir))
    expected = fetch_rows(
        odd_dir,
        f"SELECT event_id, ad_cost FROM ad_events WHERE {LATER} AND bid_amount IS NOT NULL",
    )
    assert_same_rows([row[:2] for row in predictions], expected)
    assert all(0 <= cost < math.inf for *_, cost in predictions)
    perturbed = tuples(models.ad_cost_prediction(spark, other_future_dir))
    assert [row[2] for row in perturbed] == pytest.approx(
        [row[2] for row in predictions], rel=1e-4
    )


def test_forecast_covers_november_advertisers_without_leakage(
    spark, odd_dir, other_future_dir
):
    forecast = tuples(models.advertiser_spend_forecast(spark, odd_dir))
    sql = """
        WITH spent AS (SELECT advertiser_id, ts::DATE AS day, ad_cost FROM ad_events JOIN campaigns USING (campaign_id))
        SELECT advertiser_id, day, coalesce(sum(ad_cost), 0)
        FROM (SELECT DISTINCT advertiser_id, DATE '2024-12-01' + unnest(range(7))::INTEGER AS day FROM spent
              WHERE advertiser_id IS NOT NULL AND spent.day BETWEEN DATE '2024-11-01' AND DATE '2024-11-30')
        LEFT JOIN spent USING (advertiser_id, day) GROUP BY 1, 2"""
    assert_same_rows([row[:3] for row in forecast], fetch_rows(odd_dir, sql))
    assert all(0 <= spend < math.inf for *_, spend in forecast)
    perturbed = tuples(models.advertiser_spend_forecast(spark, other_future_dir))
    assert [row[3] for row in perturbed] == pytest.approx([row[3] for row in forecast])


def test_recommendations_are_eligible_and_ranked_without_leakage(
    spark, odd_dir, other_future_dir
):
    rows = tuples(models.campaign_recommendations(spark, odd_dir))
    eligible_pairs = fetch_rows(odd_dir, ALLOWED_SQL)
    assert {(user, campaign) for user, _, campaign, _ in rows} <= set(eligible_pairs)
    for user, num_candidates in Counter(user for user, _ in eligible_pairs).items():
        _, ranks, campaigns, scores = zip(*[row for row in rows if row[0] == user])
        assert ranks == tuple(range(1, min(num_candidates, 5) + 1))
        assert len(set(campaigns)) == len(campaigns)
        assert list(scores) == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    assert_same_rows(
        tuples(models.campaign_recommendations(spark, other_future_dir)), rows
    )


def beta_binomial_log_likelihood(rows, mean: float, weight: float) -> float:
    def log_rising_factorial(shape: float, count: int) -> float:
        return math.lgamma(shape + count) - math.lgamma(shape)

    return math.fsum(
        log_rising_factorial(mean * weight, row.clicks)
        + log_rising_factorial((1 - mean) * weight, row.impressions - row.clicks)
        - log_rising_factorial(weight, row.impressions)
        for row in rows
    )


@on("medium", "odd")
def test_fitted_prior_maximizes_likelihood(spark, data_dir):
    rows = models.smoothed_campaign_ctr(spark, data_dir).collect()
    counts_sql = "SELECT campaign_id, count(*), count(*) FILTER (WHERE was_clicked) FROM ad_events GROUP BY 1"
    assert_same_rows([row[:3] for row in rows], fetch_rows(data_dir, counts_sql))
    [(mean, weight)] = {(row.prior_mean, row.prior_weight) for row in rows}
    mean_grid = [mean * 0.999, mean, mean * 1.001, *np.linspace(0.02, 0.9, 12)]
    weight_grid = np.clip(
        [weight * 0.999, weight, weight * 1.001, *np.geomspace(1, 10_000, 12)],
        1,
        10_000,
    )
    log_likelihoods = [
        beta_binomial_log_likelihood(rows, m, w) for m in mean_grid for w in weight_grid
    ]
    assert (
        beta_binomial_log_likelihood(rows, mean, weight) >= max(log_likelihoods) - 1e-8
    )
    for row in rows:
        assert row.smoothed_ctr == pytest.approx(
            (row.clicks + mean * weight) / (row.impressions + weight)
        )


@pytest.mark.parametrize(("clicked", "bound"), [(False, 0.000001), (True, 0.999999)])
def test_prior_mean_is_clamped_to_bounds(spark, clicked, bound):
    events = make_dataframe(
        spark,
        AD_EVENTS,
        [dict(campaign_id=i % 3, was_clicked=clicked) for i in range(12)],
    )
    assert smoothing.smoothed_campaign_ctr(events).first().prior_mean == pytest.approx(
        bound, rel=1e-9
    )


def reference_adjusted_rates(events: list[tuple]) -> dict[int, float]:
    """Compute adjusted CTRs by event-level iterative proportional fitting over campaign, device and hour."""
    *features, clicked = zip(*events)
    codes = [pd.factorize(pd.Series(map(repr, values)))[0] for values in features]
    factors = [np.ones(code.max() + 1) for code in codes]
    for _ in range(500):
        for code, factor in zip(codes, factors):
            expected = np.bincount(
                code,
                np.prod([weights[idx] for weights, idx in zip(factors, codes)], axis=0),
            )
            factor *= np.bincount(code, clicked) / np.where(expected > 0, expected, 1)
    mean_context_factor = np.mean(factors[1][codes[1]] * factors[2][codes[2]])
    return {
        campaign: 100 * factors[0][code] * mean_context_factor
        for campaign, code in zip(features[0], codes[0])
    }


@on("medium", "odd")
def test_adjusted_ctr_matches_reference_implementation(spark, data_dir):
    events = fetch_rows(
        data_dir,
        "SELECT campaign_id, device, hour(ts), was_clicked FROM ad_events WHERE ts IS NOT NULL",
    )
    adjusted = dict(
        tuples(
            models.adjusted_campaign_ctr(spark, data_dir), "campaign_id", "adjusted_ctr"
        )
    )
    assert adjusted == pytest.approx(reference_adjusted_rates(events), rel=1e-6)


def shown(
    campaign_id: int, device: str | None, num_impressions: int, num_clicks: int
) -> list[dict]:
    event = dict(campaign_id=campaign_id, device=device, ts="2024-11-01 10:00:00")
    return [{**event, "was_clicked": i < num_clicks} for i in range(num_impressions)]


def test_adjusted_ctr_controls_for_device_mix(spark):
    events = (
        shown(1, "TV", 55, 11)
        + shown(1, None, 40, 4)
        + shown(2, "TV", 45, 9)
        + shown(2, None, 60, 6)
    )
    events += shown(3, "Fridge", 100, 0)
    adjusted = adjustment.adjusted_campaign_ctr(
        make_dataframe(spark, AD_EVENTS, events)
    )
    assert dict(tuples(adjusted, "campaign_id", "adjusted_ctr")) == pytest.approx(
        {1: 10.0, 2: 10.0, 3: 0.0}
    )


@pytest.mark.parametrize("more_devices", [0, 2100])
def test_adjustment_converges_when_a_factor_tends_to_zero(spark, more_devices):
    events = shown(1, "TV", 3, 1) + shown(1, "Mobile", 5, 0) + shown(2, "Mobile", 10, 2)
    events += [
        event for i in range(more_devices) for event in shown(1, f"TV {i}", 3, 1)
    ]
    result = adjustment.adjusted_campaign_ctr(make_dataframe(spark, AD_EVENTS, events))
    adjusted = dict(tuples(result, "campaign_id", "adjusted_ctr"))
    assert adjusted[1] == pytest.approx(
        100 * (1 + more_devices) / len(events), rel=1e-5
    )
    assert math.isfinite(adjusted[2])


@on("medium")
def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(
    spark, data_dir
):
    pairs = pd.DataFrame(
        fetch_rows(data_dir, "SELECT DISTINCT user_id, interest_id FROM user_interests")
    )
    vectors = pd.crosstab(pairs[0], pairs[1])
    result = (
        models.user_segments(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert list(result.index) == list(vectors.index)
    assert set(result["segment"]) == set(range(8))
    assert list(result["interest_count"]) == list(vectors.sum(axis=1))
    centroids = vectors.groupby(result["segment"]).mean().to_numpy()
    distances = ((vectors.to_numpy()[:, None, :] - centroids) ** 2).sum(axis=2)
    assert list(result["distance"]) == pytest.approx(
        distances[np.arange(len(result)), result["segment"]]
    )
    assert (result["distance"] <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (
        result["distance"].sum()
        <= 0.82 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("tastes", [1, 3, 8, 9])
def test_all_segments_are_used_given_enough_distinct_interest_vectors(
    spark, store, tastes
):
    rng = random.Random(tastes)
    interest_by_user = dict(
        enumerate(
            [0] * 200 + [*range(tastes)] + [rng.randrange(tastes) for _ in range(20)]
        )
    )
    pairs = [
        dict(user_id=user, interest_id=interest)
        for user, primary in interest_by_user.items()
        for interest in (primary, 50)
    ]
    segments.segment_users(store, make_dataframe(spark, USER_INTERESTS, pairs))
    segments_by_interest = defaultdict(set)
    assignments = tuples(store.read(segments.USER_SEGMENTS), "user_id", "segment")
    for user, segment in assignments:
        segments_by_interest[interest_by_user[user]].add(segment)
    assert all(len(segment_ids) == 1 for segment_ids in segments_by_interest.values())
    profiles = store.read(segments.SEGMENT_PROFILES).collect()
    assert len(profiles) == min(tastes, 8)
    assert {row.segment: row.users for row in profiles} == Counter(
        segment for _, segment in assignments
    )
    assert all(row.mean_vector[50] == 1 for row in profiles)


def test_profiles_and_distances_are_exact_when_interests_exceed_max_dimensions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(segments, "MAX_DIMENSIONS", 5)
    # Each user's two interests collide: in the first dimension for even user IDs, the second for odd ones.
    pairs = [
        dict(user_id=user, interest_id=10 * user + user % 2 + offset)
        for user in range(8)
        for offset in (0, 5)
    ]
    segments.segment_users(store, make_dataframe(spark, USER_INTERESTS, pairs), k=2)
    centroids = {
        row.segment: row.mean_vector
        for row in store.read(segments.SEGMENT_PROFILES).collect()
    }
    assert len(centroids) == 2 and sum(map(len, centroids.values())) == len(pairs)
    for row in store.read(segments.USER_SEGMENTS).collect():
        user_interests = {
            pair["interest_id"] for pair in pairs if pair["user_id"] == row.user_id
        }
        residuals = [
            (interest in user_interests) - mean
            for interest, mean in centroids[row.segment].items()
        ]
        assert row.distance == pytest.approx(np.square(residuals).sum())
