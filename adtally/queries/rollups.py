"""The five rollup tables, the jobs that load and refresh them, and the dashboard queries.

Dashboard queries read the rollups in the data directory if they exist; otherwise the rollups are built first.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, to_date

from adtally.functions.metrics import sum_or_zero
from adtally.operators import rollups
from adtally.operators.audit import label_changes
from adtally.plans import rollups as jobs
from adtally.plans import warehouse
from adtally.queries.answers import union_query_results
from adtally.queries.defaults import DASHBOARD_CUTOFF
from adtally.queries.sql_parts import (
    CAMPAIGN_IDS_CTE,
    CLICK_COUNT_EXPR,
    EXPORTED_CAMPAIGNS_CTE,
    EXPORTED_EVENTS_CTE,
    EXPORTED_USERS_CTE,
)
from adtally.sources.csv_exports import Exports
from adtally.sources.folder import (
    open_tables,
    read_table,
    read_tables,
    find_snapshot_with_tables,
)
from adtally.sources.results import read_tuples
from adtally.sources.store import Snapshot, Store
from adtally.tables import (
    AD_EVENTS,
    ADVERTISER_DAILY,
    CAMPAIGN_DAILY,
    CAMPAIGNS,
    ENGAGEMENT_HISTORY,
    LOCATIONS,
    RAW_EVENTS,
    REGION_DAILY,
    ROLLUP_TABLES,
    TOTAL_TYPE,
    USER_DAILY,
    WAREHOUSE_TABLES,
    Table,
)


def rollup_campaign_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate impressions, clicks and click-through rate (CTR) by campaign and day."""
    return rollups.campaign_daily(read_table(spark, data_dir, AD_EVENTS)).drop("spend")


ROLLUP_CAMPAIGN_DAILY_SQL = f"""
SELECT campaign_id, ts::DATE AS event_date, count(*) AS impressions, {CLICK_COUNT_EXPR} AS clicks,
       100 * clicks / impressions AS ctr
FROM ad_events WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def rollup_advertiser_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by advertiser and day."""
    events_df, campaigns_df = read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    return rollups.advertiser_daily(rollups.campaign_daily(events_df), campaigns_df)


ROLLUP_ADVERTISER_DAILY_SQL = """
SELECT advertiser_id, ts::DATE AS spend_date, sum(ad_cost)::DECIMAL(20,2) AS total_spend
FROM ad_events JOIN campaigns USING (campaign_id)
WHERE ts IS NOT NULL AND advertiser_id IS NOT NULL GROUP BY 1, 2
"""


def engagement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impression history, deduplicated to one row per user and timestamp."""
    return rollups.engagement_history(read_table(spark, data_dir, AD_EVENTS))


ENGAGEMENT_HISTORY_SQL = """
SELECT user_id, ts AS event_time, arg_max(campaign_id, event_id) AS campaign_id,
       arg_max(was_clicked, event_id) AS ad_clicked
FROM ad_events WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def rollup_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks by user and day, including days with impressions but no clicks."""
    return rollups.user_daily(read_table(spark, data_dir, AD_EVENTS))


ROLLUP_USER_DAILY_SQL = f"""
SELECT ts::DATE AS click_date, user_id, {CLICK_COUNT_EXPR} AS clicks FROM ad_events WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def rollup_region_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by targeted country, advertiser and day."""
    events_df, campaigns_df, locations_df = read_tables(
        spark, data_dir, AD_EVENTS, CAMPAIGNS, LOCATIONS
    )
    return rollups.region_daily(
        rollups.campaign_daily(events_df), campaigns_df, locations_df
    )


ROLLUP_REGION_DAILY_SQL = """
SELECT l.location_name AS region_name, ts::DATE AS spend_date, advertiser_id, sum(ad_cost)::DECIMAL(20,2) AS total_spend
FROM ad_events JOIN campaigns USING (campaign_id) JOIN locations l ON l.location_id = targeting_location_id
WHERE ts IS NOT NULL AND advertiser_id IS NOT NULL GROUP BY 1, 2, 3
"""


def load_daily_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five rollups, and return the row count and measure total per table and day."""
    return _day_totals(_build_rollup_store(spark, data_dir, *ROLLUP_TABLES))


LOAD_DAILY_ROLLUPS_SQL = f"""
SELECT table_name, day, count(*) AS row_count, coalesce(sum(measure), 0)::DECIMAL(20,2) AS total
FROM (
    SELECT 'campaign_daily_performance' AS table_name, event_date AS day, impressions::DECIMAL(20,2) AS measure
    FROM ({ROLLUP_CAMPAIGN_DAILY_SQL})
    UNION ALL SELECT 'advertiser_daily_spend', spend_date, total_spend FROM ({ROLLUP_ADVERTISER_DAILY_SQL})
    UNION ALL SELECT 'user_engagement_history', event_time::DATE, ad_clicked::INTEGER FROM ({ENGAGEMENT_HISTORY_SQL})
    UNION ALL SELECT 'user_clicks_daily', click_date, clicks FROM ({ROLLUP_USER_DAILY_SQL})
    UNION ALL SELECT 'advertiser_region_spend', spend_date, total_spend FROM ({ROLLUP_REGION_DAILY_SQL}))
GROUP BY 1, 2
"""


def refresh_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into a copy of the warehouse, and recompute all five rollups for the changed days."""
    store = Store.temporary(spark)
    tables = open_tables(spark, data_dir)
    warehouse.copy_tables(tables, store, *WAREHOUSE_TABLES)
    jobs.refresh_rollups(store)
    warehouse.extend_warehouse(store, Exports.from_tables(tables), "exports")
    refreshed_days = jobs.refresh_rollups(store)
    return _day_totals(store).withColumn("refreshed", col("day").isin(refreshed_days))


# Only counts and sums are returned, so names and source row positions can replace the surrogate keys a load assigns.
REFRESH_ROLLUPS_SQL = f"""
WITH {EXPORTED_EVENTS_CTE}, {EXPORTED_USERS_CTE}, {EXPORTED_CAMPAIGNS_CTE},
all_locations AS (
    SELECT coalesce(location_id::VARCHAR, 'new ' || location_name) AS location_id, location_name
    FROM (SELECT location_name FROM exported_events UNION SELECT location_name FROM exported_users)
    FULL JOIN locations USING (location_name) WHERE location_id IS NOT NULL OR length(location_name) <= 100),
all_campaigns AS (
    SELECT campaign_id::HUGEINT AS campaign_id, campaign_name, advertiser_id::VARCHAR AS advertiser_id,
           targeting_location_id::VARCHAR AS targeting_location_id FROM campaigns
    UNION ALL
    SELECT (1::HUGEINT << 65) + src_order, campaign_name,
           coalesce(advertiser_id::VARCHAR, if(length(advertiser_name) <= 100, 'new ' || advertiser_name, NULL)),
           location_id
    FROM exported_campaigns LEFT JOIN advertisers USING (advertiser_name)
    LEFT JOIN all_locations ON location_name = country
    WHERE sound AND campaign_name NOT IN (SELECT campaign_name FROM campaigns)),
added AS (
    SELECT event_id, campaign_id, user_id, ts, ad_cost, was_clicked FROM exported_events
    JOIN (SELECT campaign_name, max(campaign_id) AS campaign_id FROM all_campaigns GROUP BY 1) USING (campaign_name)
    WHERE sound AND event_id NOT IN (SELECT event_id FROM ad_events)
      AND user_id IN (SELECT user_id FROM ad_users UNION SELECT user_id FROM exported_users WHERE sound)
    QUALIFY src_order = min(src_order) OVER (PARTITION BY event_id)),
all_events AS (FROM added UNION ALL BY NAME FROM ad_events)
SELECT *, day IN (SELECT ts::DATE FROM added WHERE ts IS NOT NULL) AS refreshed
FROM (WITH ad_events AS (FROM all_events), campaigns AS (FROM all_campaigns), locations AS (FROM all_locations)
      {LOAD_DAILY_ROLLUPS_SQL})
"""


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily campaign rollup, then recompute only the days with new events in the export."""
    store = _build_rollup_store(spark, data_dir, CAMPAIGN_DAILY)
    tables = open_tables(spark, data_dir)
    refreshed_days = jobs.refresh_campaign_days(store, tables, tables.read(RAW_EVENTS))
    return store.read(CAMPAIGN_DAILY).withColumn(
        "refreshed", col("event_date").isin(refreshed_days)
    )


REFRESH_CHANGED_DAYS_SQL = f"""
WITH {EXPORTED_EVENTS_CTE}, {CAMPAIGN_IDS_CTE},
arrived AS (
    SELECT campaign_id, ts, was_clicked FROM exported_events JOIN campaign_ids USING (campaign_name)
    WHERE ts IS NOT NULL AND event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM ad_events)
    QUALIFY src_order = min(src_order) OVER (PARTITION BY event_id))
SELECT *, event_date IN (SELECT ts::DATE FROM arrived) AS refreshed
FROM (
    SELECT campaign_id, ts::DATE AS event_date, count(*) AS impressions, {CLICK_COUNT_EXPR} AS clicks,
           100 * clicks / impressions AS ctr
    FROM (SELECT campaign_id, ts, was_clicked FROM ad_events WHERE ts IS NOT NULL UNION ALL SELECT * FROM arrived)
    GROUP BY 1, 2)
"""


def upsert_engagement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the engagement history, upsert the exported events, and label each row with its change type."""
    store = _build_rollup_store(spark, data_dir, ENGAGEMENT_HISTORY)
    previous_df = store.read(ENGAGEMENT_HISTORY)
    incoming_df = jobs.upsert_engagement_history(
        store, *read_tables(spark, data_dir, RAW_EVENTS, CAMPAIGNS)
    )
    return label_changes(
        store.read(ENGAGEMENT_HISTORY), previous_df, incoming_df, ENGAGEMENT_HISTORY.key
    )


UPSERT_ENGAGEMENT_HISTORY_SQL = f"""
WITH {EXPORTED_EVENTS_CTE}, {CAMPAIGN_IDS_CTE}, history AS ({ENGAGEMENT_HISTORY_SQL}),
incoming AS (
    SELECT user_id, ts AS event_time, arg_max(campaign_id, src_order) AS campaign_id,
           arg_max(was_clicked, src_order) AS ad_clicked
    FROM exported_events JOIN campaign_ids USING (campaign_name)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT user_id, event_time, coalesce(i.campaign_id, h.campaign_id) AS campaign_id,
       coalesce(i.ad_clicked, h.ad_clicked) AS ad_clicked,
       CASE WHEN i.ad_clicked IS NULL THEN 'kept'
            WHEN h.ad_clicked IS NULL THEN 'inserted' ELSE 'replaced' END AS change
FROM history h FULL JOIN incoming i USING (user_id, event_time)
"""


def daily_campaign_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CTR per campaign and day from the daily campaign rollup."""
    return jobs.ask(
        _get_or_build_rollups(spark, data_dir, CAMPAIGN_DAILY), "ctr_per_campaign"
    )


DAILY_CAMPAIGN_CTR_SQL = (
    f"SELECT campaign_id, event_date, ctr FROM ({ROLLUP_CAMPAIGN_DAILY_SQL})"
)


def top_advertisers_since(
    spark: SparkSession, data_dir: str, cutoff: date = DASHBOARD_CUTOFF
) -> DataFrame:
    """Return the top five advertisers by spend since the cutoff, reading only those days of the rollup."""
    return jobs.ask(
        _get_or_build_rollups(spark, data_dir, ADVERTISER_DAILY),
        "top_advertisers",
        cutoff,
    )


TOP_ADVERTISERS_SINCE_SQL = """
SELECT advertiser_id, sum(ad_cost)::DECIMAL(20,2) AS total_spend
FROM ad_events JOIN campaigns USING (campaign_id) WHERE ts >= DATE '2024-10-01' AND advertiser_id IS NOT NULL
GROUP BY 1 ORDER BY total_spend DESC NULLS LAST, advertiser_id LIMIT 5
"""


def last_ads_seen(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return each user's ten most recent impressions, clicked or not."""
    if snapshot := find_snapshot_with_tables(spark, data_dir, ENGAGEMENT_HISTORY):
        return jobs.ask(snapshot, "user_engagement", user_id=user_id)
    latest_df = rollups.last_ads_seen(engagement_history(spark, data_dir))
    return latest_df if user_id is None else latest_df.filter(col("user_id") == user_id)


LAST_ADS_SEEN_SQL = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC)::INTEGER AS position,
       event_time, campaign_id, ad_clicked
FROM ({ENGAGEMENT_HISTORY_SQL}) QUALIFY position <= 10
"""


def top_users_since(
    spark: SparkSession, data_dir: str, cutoff: date = DASHBOARD_CUTOFF
) -> DataFrame:
    """Return the top ten users by clicks since the cutoff, reading only those days of the rollup."""
    return jobs.ask(
        _get_or_build_rollups(spark, data_dir, USER_DAILY), "top_users", cutoff
    )


TOP_USERS_SINCE_SQL = f"""
SELECT user_id, {CLICK_COUNT_EXPR} AS clicks FROM ad_events WHERE ts >= DATE '2024-10-01'
GROUP BY 1 ORDER BY clicks DESC, user_id LIMIT 10
"""


def top_advertisers_in_region(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DASHBOARD_CUTOFF,
    region: str | None = None,
) -> DataFrame:
    """Return each targeted country's top five advertisers by spend since the cutoff, from the regional rollup."""
    return jobs.ask(
        _get_or_build_rollups(spark, data_dir, REGION_DAILY),
        "top_advertisers_in_region",
        cutoff,
        region,
    )


TOP_ADVERTISERS_IN_REGION_SQL = f"""
SELECT region_name,
       row_number() OVER (PARTITION BY region_name ORDER BY spend DESC NULLS LAST, advertiser_id)::INTEGER AS position,
       advertiser_id, spend::DECIMAL(20,2) AS total_spend
FROM (SELECT region_name, advertiser_id, sum(total_spend) AS spend
      FROM ({ROLLUP_REGION_DAILY_SQL}) WHERE spend_date >= DATE '2024-10-01' GROUP BY 1, 2)
QUALIFY position <= 5
"""


def ask_rollups(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = ("USA", "Germany")
) -> DataFrame:
    """Run individual rollup queries for the last 30 days of data and for the user with the most impressions."""
    snapshot = _get_or_build_rollups(
        spark, data_dir, ADVERTISER_DAILY, USER_DAILY, REGION_DAILY, ENGAGEMENT_HISTORY
    )
    timestamped_events_df = read_table(spark, data_dir, AD_EVENTS).filter(
        "ts IS NOT NULL"
    )
    cutoff = (
        timestamped_events_df.agg(F.max(to_date("ts"))).first()[0] or date.today()
    ) - jobs.DEFAULT_LOOKBACK
    user_id, _ = timestamped_events_df.groupBy("user_id").count().orderBy(
        desc("count"), "user_id"
    ).first() or (0, 0)
    position = expr("row_number() OVER (ORDER BY value DESC, entity_id)")
    results = {
        (query_name, cutoff): jobs.ask(snapshot, query_name, cutoff)
        .toDF("entity_id", "value")
        .withColumn("position", position)
        for query_name in ("top_advertisers", "top_users")
    }
    for region in regions:
        ranking_df = jobs.ask(snapshot, "top_advertisers_in_region", cutoff, region)
        results["top_advertisers_in_region", region] = ranking_df.toDF(
            "region", "position", "entity_id", "value"
        )
    results["user_engagement", user_id] = jobs.ask(
        snapshot, "user_engagement", user_id=user_id
    ).selectExpr(
        "position", "campaign_id AS entity_id", "int(ad_clicked) AS value", "event_time"
    )
    return union_query_results(
        results, "position", "entity_id", f"CAST(value AS {TOTAL_TYPE})", "event_time"
    )


ASK_ROLLUPS_SQL = f"""
WITH since AS (SELECT *, max(ts::DATE) OVER () - 30 AS cutoff FROM ad_events QUALIFY ts >= cutoff),
spent AS (FROM since JOIN campaigns USING (campaign_id) WHERE advertiser_id IS NOT NULL)
SELECT question, argument,
       row_number() OVER (PARTITION BY question, argument ORDER BY amount DESC NULLS LAST, id)::INTEGER AS position,
       id AS entity_id, amount::DECIMAL(20,2) AS value, NULL::TIMESTAMP AS event_time
FROM (
    SELECT 'top_advertisers' AS question, cutoff::VARCHAR AS argument, advertiser_id AS id, sum(ad_cost) AS amount
    FROM spent GROUP BY ALL
    UNION ALL SELECT 'top_users', cutoff::VARCHAR, user_id, {CLICK_COUNT_EXPR} FROM since GROUP BY ALL
    UNION ALL SELECT 'top_advertisers_in_region', l.location_name, advertiser_id, sum(ad_cost)
    FROM spent JOIN locations l ON location_id = targeting_location_id
    WHERE l.location_name IN ('USA', 'Germany') GROUP BY ALL)
QUALIFY position <= if(question = 'top_users', 10, 5)
UNION ALL SELECT 'user_engagement', user_id::VARCHAR, position, campaign_id, ad_clicked::INTEGER, event_time
FROM ({LAST_ADS_SEEN_SQL})
WHERE user_id = (SELECT user_id FROM ad_events GROUP BY 1 ORDER BY count(ts) DESC, 1 LIMIT 1)
"""


def run_rollup_queries(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | str = DASHBOARD_CUTOFF,
    region: str = "USA",
) -> DataFrame:
    """Export the five dashboard query results as text, and return each export's row count and measure total."""
    results_store = Store.temporary(spark)
    jobs.run_rollup_queries(
        results_store,
        _get_or_build_rollups(spark, data_dir, *ROLLUP_TABLES),
        cutoff,
        region,
    )
    measures = {
        "ctr_per_campaign": "ctr",
        "top_advertisers": "total_spend",
        "user_engagement": "int(ad_clicked)",
        "top_users": "clicks",
        jobs.regional_export_name(region): "total_spend",
    }
    snapshot = results_store.snapshot()
    totals = [
        snapshot.read_export(export_name, read_tuples).selectExpr(
            f"'{export_name}' AS export_name",
            "count(1) AS row_count",
            f"double(zeroifnull(sum({measure}))) AS total",
        )
        for export_name, measure in measures.items()
    ]
    return reduce(DataFrame.union, totals)


RUN_ROLLUP_QUERIES_SQL = f"""
SELECT 'ctr_per_campaign' AS export_name, count(*) AS row_count, coalesce(sum(ctr), 0) AS total
FROM ({ROLLUP_CAMPAIGN_DAILY_SQL})
UNION ALL SELECT 'top_advertisers', count(*), coalesce(sum(total_spend), 0) FROM ({TOP_ADVERTISERS_SINCE_SQL})
UNION ALL SELECT 'user_engagement', count(*), count(*) FILTER (WHERE ad_clicked) FROM ({LAST_ADS_SEEN_SQL})
UNION ALL SELECT 'top_users', count(*), coalesce(sum(clicks), 0) FROM ({TOP_USERS_SINCE_SQL})
UNION ALL SELECT 'top_advertisers_usa', count(*), coalesce(sum(total_spend), 0)
FROM ({TOP_ADVERTISERS_IN_REGION_SQL}) WHERE region_name = 'USA'
"""


def _build_rollup_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    store = Store.temporary(spark)
    jobs.load_daily_rollups(store, open_tables(spark, data_dir), tables)
    return store


def _get_or_build_rollups(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Snapshot:
    return (
        find_snapshot_with_tables(spark, data_dir, *tables)
        or _build_rollup_store(spark, data_dir, *tables).snapshot()
    )


def _day_totals(store: Store) -> DataFrame:
    rollup_dfs = store.read_all(*ROLLUP_TABLES)
    measures = {
        CAMPAIGN_DAILY: col("impressions"),
        ADVERTISER_DAILY: col("total_spend"),
        ENGAGEMENT_HISTORY: col("ad_clicked").cast("int"),
        USER_DAILY: col("clicks"),
        REGION_DAILY: col("total_spend"),
    }
    daily_totals = [
        rollup_dfs[table]
        .groupBy(
            lit(table.name).alias("table_name"), to_date(table.day_of).alias("day")
        )
        .agg(count("*").alias("row_count"), sum_or_zero(measure).alias("total"))
        for table, measure in measures.items()
    ]
    return reduce(DataFrame.union, daily_totals)
