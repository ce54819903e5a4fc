"""Lifetime campaign, advertiser and user summaries, as individual queries and as published lookup tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import summaries
from adtally.plans import summaries as jobs
from adtally.queries.sql_parts import CLICK_COUNT_EXPR
from adtally.sources.folder import (
    open_tables,
    read_table,
    read_tables,
    find_snapshot_with_tables,
)
from adtally.sources.scratch import stash
from adtally.sources.store import Store
from adtally.tables import (
    AD_EVENTS,
    AD_USERS,
    ADVERTISER_SPENDING,
    ADVERTISERS,
    CAMPAIGN_PERFORMANCE,
    CAMPAIGNS,
    USER_ENGAGEMENTS,
)


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime clicks, impressions, click-through rate and spend per campaign."""
    return summaries.campaign_summary(
        *read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    )


CAMPAIGN_SUMMARY_SQL = f"""
SELECT campaign_id, clicks, impressions,
       coalesce((whole + (2 * rest > impressions OR (2 * rest = impressions AND whole % 2 = 1))::INTEGER) * 0.0001,
                0)::DECIMAL(5,4) AS ctr,
       spend
FROM (
    SELECT campaign_id, {CLICK_COUNT_EXPR} AS clicks, count(event_id) AS impressions,
           coalesce(sum(ad_cost), 0)::DECIMAL(20,2) AS spend,
           10000 * clicks // nullif(impressions, 0) AS whole, 10000 * clicks % nullif(impressions, 0) AS rest
    FROM campaigns LEFT JOIN ad_events USING (campaign_id) GROUP BY 1)
"""


def advertiser_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's lifetime spend across its campaigns."""
    return summaries.advertiser_summary(
        *read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS, ADVERTISERS)
    )


ADVERTISER_SUMMARY_SQL = """
SELECT advertiser_id, coalesce(sum(ad_cost), 0)::DECIMAL(20,2) AS total_spend
FROM advertisers LEFT JOIN campaigns USING (advertiser_id) LEFT JOIN ad_events USING (campaign_id)
GROUP BY 1
"""


def user_recent_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most recent clicked impressions."""
    return summaries.user_recent_clicks(read_table(spark, data_dir, AD_EVENTS))


USER_RECENT_CLICKS_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id)::INTEGER AS position,
       event_id, campaign_id, ts AS event_time
FROM ad_events WHERE was_clicked QUALIFY position <= 10
"""


def publish_entity_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the campaign, advertiser and user lookup tables and return the union of their records."""
    store = Store.temporary(spark)
    jobs.publish_entity_summaries(store, open_tables(spark, data_dir))
    campaigns = store.read(CAMPAIGN_PERFORMANCE).selectExpr(
        "'campaign' AS entity",
        "campaign_id AS entity_id",
        "impressions",
        "clicks",
        "ctr",
        "spend",
    )
    advertisers = store.read(ADVERTISER_SPENDING).selectExpr(
        "'advertiser' AS entity", "advertiser_id AS entity_id", "total_spend AS spend"
    )
    users = store.read(USER_ENGAGEMENTS).selectExpr(
        "'user' AS entity",
        "user_id AS entity_id",
        "size(engagements) AS engagements",
        "engagements[0].campaign_id AS latest_campaign_id",
    )
    return campaigns.unionByName(advertisers, allowMissingColumns=True).unionByName(
        users, allowMissingColumns=True
    )


PUBLISH_ENTITY_SUMMARIES_SQL = f"""
SELECT 'campaign' AS entity, campaign_id AS entity_id, impressions, clicks, ctr, spend,
       NULL::INTEGER AS engagements, NULL::BIGINT AS latest_campaign_id
FROM ({CAMPAIGN_SUMMARY_SQL})
UNION ALL
SELECT 'advertiser', advertiser_id, NULL, NULL, NULL, total_spend, NULL, NULL FROM ({ADVERTISER_SUMMARY_SQL})
UNION ALL
SELECT 'user', user_id, NULL, NULL, NULL, NULL, count(*)::INTEGER, arg_min(campaign_id, position)
FROM ({USER_RECENT_CLICKS_SQL}) GROUP BY user_id
"""


def lookup_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every campaign, advertiser and user ID in all three published summary tables."""
    store = Store.temporary(spark)
    source = open_tables(spark, data_dir)
    snapshot = find_snapshot_with_tables(spark, data_dir, *jobs.LOOKUP_TABLES.values())
    if not snapshot:
        jobs.publish_entity_summaries(store, source)
        snapshot = store.snapshot()
    id_dfs = [
        source.read(table).select(*table.key)
        for table in (CAMPAIGNS, ADVERTISERS, AD_USERS)
    ]
    ids = stash(reduce(DataFrame.union, id_dfs))
    columns_by_entity = {
        "campaign": ["impressions", "clicks", "ctr", "spend"],
        "advertiser": ["total_spend AS spend"],
        "user": ["array_join(engagements.campaign_id, ',') AS campaign_ids"],
    }
    lookup_results = [
        jobs.lookup_entities(snapshot, entity, ids).selectExpr(
            f"'{entity}' AS entity", f"{entity}_id AS entity_id", "found", *columns
        )
        for entity, columns in columns_by_entity.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), lookup_results
    )


LOOKUP_SUMMARIES_SQL = f"""
WITH ids AS (SELECT campaign_id AS id FROM campaigns UNION SELECT advertiser_id FROM advertisers
             UNION SELECT user_id FROM ad_users)
SELECT 'campaign' AS entity, id AS entity_id, campaign_id IS NOT NULL AS found, coalesce(impressions, 0) AS impressions,
       coalesce(clicks, 0) AS clicks, coalesce(ctr, 0)::DECIMAL(5,4) AS ctr, coalesce(spend, 0) AS spend,
       NULL::VARCHAR AS campaign_ids
FROM ids LEFT JOIN ({CAMPAIGN_SUMMARY_SQL}) ON campaign_id = id
UNION ALL SELECT 'advertiser', id, advertiser_id IS NOT NULL, NULL, NULL, NULL, coalesce(total_spend, 0), NULL
FROM ids LEFT JOIN ({ADVERTISER_SUMMARY_SQL}) ON advertiser_id = id
UNION ALL SELECT 'user', id, count(user_id) > 0, NULL, NULL, NULL, NULL, string_agg(campaign_id, ',' ORDER BY position)
FROM ids LEFT JOIN ({USER_RECENT_CLICKS_SQL}) ON user_id = id GROUP BY id
"""
