"""Predict the cost of an impression as a fraction of the bid plus a surcharge.

An auction normally charges a fraction of the bid. The surcharge is any cost above the bid (the entire cost
if the bid was zero), averaged per bid band.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, expr

from adtally.functions.times import timestamp_literal
from adtally.models.rates import RateModel
from adtally.operators.skew import salted_lookup
from adtally.sources.store import Store
from adtally.tables import Table

COST_MODEL = RateModel(
    "cost_model",
    context=("location_name", "hour", "ad_slot_size", "bid_band"),
    entities={"campaign_id": 2},
)
SURCHARGES = Table(
    "cost_model_surcharges",
    {"bid_band": "bigint", "surcharge": "double"},
    key=("bid_band",),
)

# Sentinel below all real bands: there are two bands per doubling of the bid, and one cent falls in band -14.
_NO_BID_BAND = -100


def build_cost_features(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Build auction-time features for events with a timestamp and a bid, with ``ad_cost`` as the label."""
    bids = events.filter("ts IS NOT NULL AND bid_amount IS NOT NULL")
    return salted_lookup(
        bids, campaigns, "campaign_id", "left", unique="event_id"
    ).selectExpr(
        "event_id",
        "campaign_id",
        "ts",
        "bid_amount",
        "ad_cost",
        "location_name",
        "ad_slot_size",
        "hour(ts) AS hour",
        f"coalesce(floor(2 * log2(bid_amount)), {_NO_BID_BAND}) AS bid_band",
    )


def train_cost_model(store: Store, features: DataFrame, before: date) -> None:
    """Train the model on all events with a non-null cost before the given date, and save it."""
    training_data = features.filter(col("ts") < timestamp_literal(before)).filter(
        "ad_cost IS NOT NULL"
    )
    cost_ratio = expr("least(greatest(double(ad_cost) / bid_amount, 0D), 1D)")
    excess_cost = expr("greatest(ad_cost - greatest(bid_amount, 0), 0)")
    surcharges = training_data.groupBy("bid_band").agg(
        avg(excess_cost).alias("surcharge")
    )
    COST_MODEL.train(
        store,
        training_data.filter("bid_amount > 0").withColumn("rate", cost_ratio),
        {SURCHARGES: surcharges},
    )


def predict_costs(store: Store, features: DataFrame, since: date) -> DataFrame:
    """Predict the cost of events on or after ``since`` with the stored model."""
    snapshot = store.snapshot()
    scored = COST_MODEL.predict(
        snapshot, features.filter(col("ts") >= timestamp_literal(since))
    )
    # Safe to broadcast: the bid's data type allows fewer than 70 bands.
    return scored.join(
        broadcast(snapshot.read(SURCHARGES)), "bid_band", "left"
    ).selectExpr(
        "event_id",
        "ad_cost",
        "greatest(predicted_rate * bid_amount, 0D) + zeroifnull(surcharge) AS predicted_cost",
    )
