"""Budget alerts from a stream of ``ad_events`` rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.metrics import total
from adtally.sources.folder import TableSource
from adtally.sources.scratch import cached
from adtally.sources.store import Store, Transaction
from adtally.streaming.sink import append_batch, start_transactional_sink
from adtally.tables import BUDGET_TYPE, CAMPAIGNS, TOTAL_TYPE, Table

LIVE_CAMPAIGN_SPEND = Table(
    "live_campaign_spend",
    {"campaign_id": "bigint", "spend": TOTAL_TYPE},
    key=("campaign_id",),
    bucket_of="campaign_id",
)
BUDGET_ALERTS = Table(
    "budget_alerts",
    {
        "campaign_id": "bigint",
        "threshold_percent": "int",
        "budget": BUDGET_TYPE,
        "spend_at_alert": TOTAL_TYPE,
    },
    key=("campaign_id", "threshold_percent"),
    bucket_of="campaign_id",
)


def maintain_budget_alerts(
    store: Store,
    events: DataFrame,
    warehouse: TableSource,
    thresholds: Sequence[int] = (80, 100),
    every: str | None = None,
) -> StreamingQuery:
    """Emit one alert per campaign and threshold, in the batch where spend exceeds that percentage of the budget.

    Spend is the running total of positive costs and is committed atomically with the alerts it triggers.
    An alert is not emitted again if the budget changes later.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with cached(_sum_spend(batch_df)) as batch_spend_df:
            txn.merge(
                LIVE_CAMPAIGN_SPEND,
                batch_spend_df,
                lambda existing_df, incoming_df: _sum_spend(
                    existing_df.unionByName(incoming_df)
                ),
            )
            candidate_alerts_df = (
                txn.read_around(LIVE_CAMPAIGN_SPEND, batch_spend_df)
                .join(warehouse.read(CAMPAIGNS).filter("budget > 0"), "campaign_id")
                .withColumn("threshold_percent", explode(lit(list(thresholds))))
                .filter("100 * spend > threshold_percent * budget")
                .withColumnRenamed("spend", "spend_at_alert")
            )
            existing_alerts_df = txn.read_around(BUDGET_ALERTS, batch_spend_df)
            append_batch(
                txn,
                BUDGET_ALERTS,
                candidate_alerts_df.join(
                    existing_alerts_df, list(BUDGET_ALERTS.key), "left_anti"
                ),
            )

    costs_df = events.filter("ad_cost > 0").selectExpr(
        "campaign_id", "ad_cost AS spend"
    )
    return start_transactional_sink(
        store, BUDGET_ALERTS, costs_df, process_batch, every
    )


def _sum_spend(rows: DataFrame) -> DataFrame:
    return rows.groupBy("campaign_id").agg(total("spend").alias("spend"))
