"""Publish the campaign, advertiser and user lookup tables, and query them by id."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from adtally.operators import summaries
from adtally.sources.folder import TableSource
from adtally.sources.store import Snapshot, Store
from adtally.tables import (
    AD_EVENTS,
    ADVERTISER_SPENDING,
    ADVERTISERS,
    CAMPAIGN_PERFORMANCE,
    CAMPAIGNS,
    USER_ENGAGEMENTS,
)

LOOKUP_TABLES = {
    "campaign": CAMPAIGN_PERFORMANCE,
    "advertiser": ADVERTISER_SPENDING,
    "user": USER_ENGAGEMENTS,
}


def publish_entity_summaries(
    store: Store,
    warehouse: TableSource,
    campaign_ids: Collection[int] | None = None,
    advertiser_ids: Collection[int] | None = None,
    user_ids: Collection[int] | None = None,
) -> None:
    """Atomically replace the three lookup tables. The previous versions stay readable until the commit.

    Passing ids restricts a table to those ids; unknown campaigns and advertisers get zero-valued metrics.
    """
    events, campaigns, advertisers = map(
        warehouse.read, (AD_EVENTS, CAMPAIGNS, ADVERTISERS)
    )
    spark = store.spark
    store.replace_all(
        {
            CAMPAIGN_PERFORMANCE: summaries.campaign_summary(
                _filter_by_ids(events, "campaign_id", campaign_ids),
                _resolve_keys(spark, campaigns, "campaign_id", campaign_ids),
            ),
            ADVERTISER_SPENDING: summaries.advertiser_summary(
                events,
                _filter_by_ids(campaigns, "advertiser_id", advertiser_ids),
                _resolve_keys(spark, advertisers, "advertiser_id", advertiser_ids),
            ),
            USER_ENGAGEMENTS: summaries.user_engagements(
                _filter_by_ids(events, "user_id", user_ids)
            ),
        }
    )


def lookup_entities(
    snapshot: Snapshot, entity_type: str, ids: int | DataFrame
) -> DataFrame:
    """Look up ``campaign``, ``advertiser`` or ``user`` records by one id or a single-column DataFrame of ids.

    ``found`` indicates whether a record exists. If not, counts and amounts are 0 and a user's list is null.
    """
    table = LOOKUP_TABLES[entity_type]
    ids = snapshot.spark.range(1).select(lit(ids)) if isinstance(ids, int) else ids
    lookup_keys = (
        ids.toDF(table.bucket_of).select(col(table.bucket_of).cast("bigint")).distinct()
    )
    records = snapshot.read_around(table, lookup_keys).withColumn("found", lit(True))
    return lookup_keys.join(records, table.bucket_of, "left").fillna(0).fillna(False)


def look_up(store: Store, entity_type: str, entity_id: int) -> dict | None:
    """Return one ``lookup_entities`` record: zeros for an unknown campaign or advertiser, None for a user without clicks."""
    record = (
        lookup_entities(store.snapshot(), entity_type, entity_id)
        .first()
        .asDict(recursive=True)
    )
    return record if record.pop("found") or entity_type != "user" else None


def _filter_by_ids(
    rows: DataFrame, column: str, ids: Collection[int] | None
) -> DataFrame:
    return rows if ids is None else rows.filter(col(column).isin(list(ids)))


def _resolve_keys(
    spark: SparkSession,
    dimension_df: DataFrame,
    column: str,
    ids: Collection[int] | None,
) -> DataFrame:
    return (
        dimension_df
        if ids is None
        else spark.createDataFrame([(value,) for value in set(ids)], f"{column} bigint")
    )
