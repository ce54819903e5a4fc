"""Queries that train and apply statistical models on the warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.models import (
    adjustment,
    clicks,
    costs,
    forecast,
    recommendations,
    segments,
    smoothing,
)
from adtally.operators import rollups, targeting
from adtally.queries.audiences import read_targets_and_profiles
from adtally.queries.defaults import TRAINING_END
from adtally.sources.folder import read_table, read_tables
from adtally.sources.scratch import stash
from adtally.sources.store import Store
from adtally.tables import (
    AD_EVENTS,
    AD_USERS,
    CAMPAIGN_INTERESTS,
    CAMPAIGNS,
    USER_INTERESTS,
)


def click_prediction(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train a click probability model, score later impressions with the saved model and evaluate it."""
    store = Store.temporary(spark)
    events = read_table(spark, data_dir, AD_EVENTS)
    features = stash(
        clicks.build_click_features(events, *read_targets_and_profiles(spark, data_dir))
    )
    clicks.train_click_model(store, features, before=training_end)
    clicks.score_clicks(store, features, since=training_end)
    return store.read(clicks.CLICK_SCORES)


def ad_cost_prediction(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train a cost model and predict the cost of later impressions with the saved model."""
    store = Store.temporary(spark)
    features = costs.build_cost_features(
        *read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    )
    costs.train_cost_model(store, features, before=training_end)
    return costs.predict_costs(store, features, since=training_end)


def smoothed_campaign_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's CTR, smoothed toward a prior estimated from all campaigns."""
    return smoothing.smoothed_campaign_ctr(read_table(spark, data_dir, AD_EVENTS))


def adjusted_campaign_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's CTR, adjusted for device and hour-of-day effects."""
    return adjustment.adjusted_campaign_ctr(read_table(spark, data_dir, AD_EVENTS))


def campaign_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = TRAINING_END
) -> DataFrame:
    """For each user with click history, recommend five active campaigns they have not clicked yet."""
    events, users, user_interests = read_tables(
        spark, data_dir, AD_EVENTS, AD_USERS, USER_INTERESTS
    )
    targets = targeting.campaign_targets(
        *read_tables(spark, data_dir, CAMPAIGNS, CAMPAIGN_INTERESTS)
    )
    return recommendations.recommend_campaigns(
        events, targets, users, user_interests, as_of
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by interest and store the segment sizes and centroids."""
    store = Store.temporary(spark)
    segments.segment_users(store, read_table(spark, data_dir, USER_INTERESTS))
    return store.read(segments.USER_SEGMENTS)


def advertiser_spend_forecast(
    spark: SparkSession, data_dir: str, start_date: date = TRAINING_END
) -> DataFrame:
    """Return each active advertiser's forecast and actual daily spend for the week beginning on ``start_date``."""
    events, campaigns = read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    return forecast.advertiser_spend_forecast(
        rollups.campaign_daily(events), campaigns, start_date
    )
