"""Model a rate between 0 and 1, such as click probability or the fraction of a bid that is paid.

The model has two parts, split by feature cardinality. Context features, such as device and hour, have
few combinations: events are pre-aggregated per combination and a logistic regression is fitted on the
aggregates, so its iterations never scan the events. Campaign and user ids are too high-cardinality for
a coefficient vector: each gets a log-odds offset, computed in one aggregation and stored in a table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, log, try_divide, zeroifnull

from adtally.operators.skew import salted_lookup
from adtally.sources.scratch import stash
from adtally.sources.store import Snapshot, Store
from adtally.tables import Table

HASHED_FEATURES = 1 << 15
# Precision of the normal prior on each coefficient, which regularizes rare context values.
COEFFICIENT_PRECISION = 5.0
MAX_LOG_ODDS = 15.0


@dataclass(frozen=True)
class RateModel:
    """A model that predicts the ``rate`` column of events.

    ``context`` lists the categorical feature columns. ``entities`` maps each id column to its prior
    weight in events: an id with that many events has its observed and predicted rates weighted equally.
    Unseen ids get no offset.
    """

    name: str
    context: Sequence[str]
    entities: Mapping[str, float]

    def train(
        self,
        store: Store,
        examples: DataFrame,
        extra_tables: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Fit the model and overwrite the stored one, committing its artifacts and ``extra_tables`` atomically."""
        examples = examples.select("event_id", "rate", *self.context, *self.entities)
        totals = stash(
            examples.groupBy(*self.context).agg(
                count("*").alias("events"), F.sum("rate").alias("hits")
            )
        )
        regression = self._fit_context(totals)
        scored = self._with_context_log_odds(examples, regression)
        if len(self.entities) > 1:
            scored = stash(scored.drop(*self.context))
        with store.transaction() as txn:
            txn.export(self.name, totals, lambda _, path: regression.save(path))
            for table, df in (extra_tables or {}).items():
                txn.replace(table, df)
            for id_column, prior_weight in self.entities.items():
                txn.replace(
                    self._offsets(id_column),
                    _fit_offsets(scored, id_column, prior_weight),
                )
                scored = _add_offsets(
                    scored, txn.read(self._offsets(id_column)), id_column, examples
                )

    def predict(self, snapshot: Snapshot, rows: DataFrame) -> DataFrame:
        """Score ``rows`` with the stored model, adding a ``predicted_rate`` strictly between 0 and 1."""
        scored = self._with_context_log_odds(
            rows, LogisticRegressionModel.load(snapshot.export_path(self.name))
        )
        for id_column in self.entities:
            scored = _add_offsets(
                scored, snapshot.read(self._offsets(id_column)), id_column, rows
            )
        return scored.select(*rows.columns, _predicted_rate().alias("predicted_rate"))

    def _fit_context(self, totals: DataFrame) -> LogisticRegressionModel:
        event_count = totals.agg(F.sum("events")).first()[0] or 0
        # A pseudo-count of 0.5 per class, with null context, keeps the fit finite if only one class is present.
        prior = totals.sparkSession.sql("SELECT 1L AS events, 0.5D AS hits")
        training_df = totals.unionByName(prior, allowMissingColumns=True).selectExpr(
            *self.context,
            "stack(2, 1D, hits, 0D, greatest(events - hits, 0D)) AS (label, weight)",
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=COEFFICIENT_PRECISION / (event_count + 1),
            standardization=False,
            tol=1e-5,
        )
        return regression.fit(self._with_features(training_df))

    def _with_features(self, rows: DataFrame) -> DataFrame:
        context_columns = list(self.context)
        hasher = FeatureHasher(
            inputCols=context_columns,
            categoricalCols=context_columns,
            outputCol="features",
            numFeatures=HASHED_FEATURES,
        )
        return hasher.transform(rows)

    def _with_context_log_odds(
        self, rows: DataFrame, regression: LogisticRegressionModel
    ) -> DataFrame:
        scored = regression.transform(self._with_features(rows))
        return scored.select(
            *rows.columns, vector_to_array(col("rawPrediction"))[1].alias("log_odds")
        )

    def _offsets(self, id_column: str) -> Table:
        return Table(
            f"{self.name}_{id_column}_offsets",
            {id_column: "bigint", "offset": "double"},
            key=(id_column,),
        )


def _fit_offsets(scored: DataFrame, id_column: str, prior_weight: float) -> DataFrame:
    """Compute each id's log-odds offset from its predicted rate, after shrinking the observed rate towards it."""
    predicted = avg(_predicted_rate())
    smoothed = (F.sum("rate") + prior_weight * predicted) / (count("*") + prior_weight)
    return scored.groupBy(id_column).agg(
        (_logit(smoothed) - _logit(predicted)).alias("offset")
    )


def _add_offsets(
    scored: DataFrame, offsets: DataFrame, id_column: str, unscored: DataFrame
) -> DataFrame:
    joined = salted_lookup(
        scored, offsets, id_column, "left", unique="event_id", measure=unscored
    )
    return joined.withColumn("log_odds", col("log_odds") + zeroifnull("offset")).drop(
        "offset"
    )


def _predicted_rate() -> Column:
    return expr(
        f"1 / (1 + exp(-least(greatest(log_odds, -{MAX_LOG_ODDS}D), {MAX_LOG_ODDS}D)))"
    )


def _logit(rate: Column) -> Column:
    return log(try_divide(rate, 1 - rate))
