"""Predict whether an impression will be clicked."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from adtally.functions.metrics import clicks, impressions
from adtally.functions.times import timestamp_literal
from adtally.models.rates import RateModel
from adtally.operators.skew import with_running_totals, salted_lookup
from adtally.sources.store import Store
from adtally.tables import Table

log = logging.getLogger(__name__)

CLICK_MODEL = RateModel(
    "click_model",
    context=("device", "part_of_day", "age_band", "shares_interest", "exposure_band"),
    entities={"campaign_id": 60, "user_id": 50},
)
CLICK_SCORES = Table(
    "click_scores",
    {"event_id": "string", "was_clicked": "boolean", "click_probability": "double"},
)
SCORE_BINS_PER_LOG_ODDS = 1000


@dataclass(frozen=True)
class ClickMetrics:
    """Ranking (area under the ROC curve) and calibration metrics for click predictions.

    A metric is None if it is undefined for the scored events.
    """

    events: int
    area_under_roc: float | None
    predicted_per_actual_click: float | None


def build_click_features(
    events: DataFrame, campaign_targets: DataFrame, user_traits: DataFrame
) -> DataFrame:
    """Build impression-time features for events with a timestamp, with ``was_clicked`` as the label."""
    valid_events = events.where("ts IS NOT NULL").select(
        "event_id", "campaign_id", "user_id", "device", "ts", "was_clicked"
    )
    enriched = with_running_totals(
        valid_events,
        ["user_id", "campaign_id"],
        ["ts", "event_id"],
        {"exposure": lit(1)},
    )
    for join_key, lookup in {
        "campaign_id": campaign_targets,
        "user_id": user_traits,
    }.items():
        enriched = salted_lookup(
            enriched, lookup, join_key, "left", unique="event_id", measure=valid_events
        )
    return enriched.selectExpr(
        *valid_events.columns,
        "hour(ts) div 3 AS part_of_day",
        "least(greatest(age, 0), 80) div 10 AS age_band",
        "arrays_overlap(targeted_interests, interests) IS TRUE AS shares_interest",
        "least(floor(2 * log2(exposure)), 10) AS exposure_band",
    )


def train_click_model(store: Store, features: DataFrame, before: date) -> None:
    """Train the model on events before the given date, and save it."""
    training_data = features.where(col("ts") < timestamp_literal(before))
    CLICK_MODEL.train(
        store, training_data.withColumn("rate", col("was_clicked").cast("double"))
    )


def score_clicks(store: Store, features: DataFrame, since: date) -> ClickMetrics:
    """Score events on or after ``since`` with the stored model, and save the scores.

    The evaluation metrics are logged, returned, and saved as the table's ``quality`` note.
    """
    with store.transaction() as txn:
        scored = CLICK_MODEL.predict(
            txn, features.where(col("ts") >= timestamp_literal(since))
        )
        txn.replace(
            CLICK_SCORES,
            scored.withColumnRenamed("predicted_rate", "click_probability"),
        )
        metrics = evaluate_click_scores(txn.read(CLICK_SCORES))
        txn.set_note(CLICK_SCORES, "quality", asdict(metrics))
    log.info("%s", metrics)
    return metrics


def evaluate_click_scores(scored: DataFrame) -> ClickMetrics:
    """Compute metrics for scored events from a fine-grained histogram of their bounded log-odds."""
    score_bin = expr(
        f"floor({SCORE_BINS_PER_LOG_ODDS} * ln(click_probability / (1 - click_probability)))"
    )
    expected = F.sum("click_probability").alias("expected")
    histogram = scored.groupBy(score_bin.alias("bin")).agg(
        impressions(), clicks(), expected
    )
    bins = histogram.toArrow().sort_by("bin").to_pandas().astype(float)
    positives = bins["clicks"]
    negatives = bins["impressions"] - bins["clicks"]
    num_pairs = positives.sum() * negatives.sum()
    return ClickMetrics(
        events=int(bins["impressions"].sum()),
        area_under_roc=(
            float(np.dot(positives, negatives.cumsum() - negatives / 2) / num_pairs)
            if num_pairs
            else None
        ),
        predicted_per_actual_click=(
            float(bins["expected"].sum() / positives.sum()) if positives.sum() else None
        ),
    )
