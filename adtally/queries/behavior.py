"""Sessionization, user documents and the five user behavior queries.

The queries read stored documents if the data directory has them and otherwise fall back to the raw events.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull

from adtally.functions import metrics
from adtally.functions.times import parse_time, timestamp_literal
from adtally.operators import behavior, documents
from adtally.operators.audit import label_changes
from adtally.plans import documents as jobs
from adtally.queries.answers import union_query_results
from adtally.queries.defaults import CLICKS_ANCHOR, LAST_DOCUMENT_LOAD
from adtally.queries.sql_parts import (
    CLICK_COUNT_EXPR,
    DOCUMENT_EVENTS_CTE,
    EXPORTED_EVENTS_CTE,
)
from adtally.sources.csv_exports import Exports
from adtally.sources.folder import (
    open_tables,
    read_table,
    read_tables,
    find_snapshot_with_tables,
)
from adtally.sources.results import read_json
from adtally.sources.store import Snapshot, Store
from adtally.tables import (
    RAW_EVENTS,
    RAW_USERS,
    USER_DOCUMENTS,
    build_user_documents_table,
)


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw impressions into sessions by user, device and calendar day."""
    return behavior.sessionize(
        documents.parse_impressions(read_table(spark, data_dir, RAW_EVENTS))
    )


SESSIONIZE_SQL = f"""
WITH {EXPORTED_EVENTS_CTE}
SELECT user_id, device || '_' || strftime(ts, '%Y-%m-%d') AS session_id, device, min(ts) AS start_time,
       count(*) AS impressions, {CLICK_COUNT_EXPR} AS clicks,
       first(event_id ORDER BY ts, event_id NULLS FIRST) AS first_event_id,
       last(event_id ORDER BY ts, event_id NULLS FIRST) AS last_event_id
FROM exported_events WHERE user_id IS NOT NULL AND device IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3
"""


def user_interactions(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Flatten user documents into one row per impression, with its session."""
    interactions = jobs.query_documents(
        _get_or_build_documents(spark, data_dir), "all_interactions", user_id
    )
    return interactions.select(
        "user_id", "session_id", col("position").cast("int"), "impression.*"
    )


USER_INTERACTIONS_SQL = f"""
WITH {DOCUMENT_EVENTS_CTE}
SELECT user_id, session_id,
       row_number() OVER (PARTITION BY user_id, session_id
                          ORDER BY ts, event_id NULLS FIRST, src_order)::INTEGER AS position,
       event_id, ts, campaign_name, advertiser_name, device, location_name, was_clicked, click_ts, ad_cost, ad_revenue
FROM documented
"""


def recent_sessions(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return each known user's five latest sessions with their click counts."""
    return _run_user_query(
        spark, data_dir, user_id, "last_5_sessions", behavior.recent_sessions
    ).drop("impressions")


_LATEST_SESSIONS_SQL = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY min(ts) DESC, session_id)::INTEGER AS position,
       session_id, min(ts) AS start_time, {CLICK_COUNT_EXPR} AS clicks, count(*) AS impressions
FROM documented GROUP BY user_id, session_id QUALIFY position <= 5
"""
RECENT_SESSIONS_SQL = f"WITH {DOCUMENT_EVENTS_CTE} SELECT * EXCLUDE (impressions) FROM ({_LATEST_SESSIONS_SQL})"


def hourly_campaign_clicks(
    spark: SparkSession,
    data_dir: str,
    anchor: datetime = CLICKS_ANCHOR,
    advertiser: str | None = None,
) -> DataFrame:
    """Count known users' clicks by advertiser, campaign and hour of day, starting 24 hours before ``anchor``."""
    if snapshot := find_snapshot_with_tables(spark, data_dir, USER_DOCUMENTS):
        return jobs.query_documents(
            snapshot, "clicks_last_24h", advertiser=advertiser, anchor=anchor
        )
    impressions = documents.get_known_user_impressions(
        *read_tables(spark, data_dir, RAW_EVENTS, RAW_USERS)
    )
    clicks = behavior.hourly_campaign_clicks(impressions, anchor)
    return (
        clicks
        if advertiser is None
        else clicks.filter(col("advertiser_name") == advertiser)
    )


HOURLY_CAMPAIGN_CLICKS_SQL = f"""
WITH {DOCUMENT_EVENTS_CTE}
SELECT advertiser_name, campaign_name, hour(ts)::INTEGER AS hour_of_day, count(*) AS clicks
FROM documented WHERE was_clicked AND ts >= TIMESTAMP '2024-11-12 03:01:37' GROUP BY 1, 2, 3
"""


def ad_fatigue(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return known users who saw a campaign at least five times and never clicked it."""
    return _run_user_query(
        spark, data_dir, user_id, "ad_fatigue_users", behavior.ad_fatigue
    )


AD_FATIGUE_SQL = f"""
WITH {DOCUMENT_EVENTS_CTE}
SELECT user_id, campaign_name, count(*) AS total_impressions, {CLICK_COUNT_EXPR} AS total_clicks
FROM documented GROUP BY 1, 2 HAVING total_impressions >= 5 AND total_clicks = 0
"""


def user_top_campaigns(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return each known user's top three campaigns by clicks."""
    return _run_user_query(
        spark, data_dir, user_id, "top_categories", behavior.user_top_campaigns
    )


USER_TOP_CAMPAIGNS_SQL = f"""
WITH {DOCUMENT_EVENTS_CTE}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, campaign_name NULLS FIRST)::INTEGER AS position,
       campaign_name, count(*) AS clicks
FROM documented WHERE was_clicked GROUP BY user_id, campaign_name QUALIFY position <= 3
"""


def ask_documents(
    spark: SparkSession, data_dir: str, anchor: datetime = CLICKS_ANCHOR
) -> DataFrame:
    """Run document queries for the top user and top advertiser by clicks, and union the results."""
    snapshot = _get_or_build_documents(spark, data_dir)
    impressions = documents.flatten_impressions(
        snapshot.read(build_user_documents_table("advertiser_name", "was_clicked"))
    )
    user_id = _get_top_by_clicks(impressions, "user_id", 0)
    advertiser = _get_top_by_clicks(impressions, "advertiser_name", "")
    impression_exprs = [
        "impression.*",
        "impression.ts AS event_time",
        "bigint(impression.was_clicked) AS clicks",
    ]
    user_query_exprs = {
        "all_interactions": ["session_id", *impression_exprs],
        "last_5_sessions": ["session_id", "start_time AS event_time", "clicks"],
        "top_categories": ["campaign_name", "clicks"],
    }
    results = {
        (name, user_id): jobs.query_documents(snapshot, name, user_id).selectExpr(
            *exprs
        )
        for name, exprs in user_query_exprs.items()
    }
    results["clicks_last_24h", advertiser] = jobs.query_documents(
        snapshot, "clicks_last_24h", advertiser=advertiser, anchor=anchor
    )
    return union_query_results(
        results,
        "session_id",
        "event_id",
        "event_time",
        "campaign_name",
        "hour_of_day",
        "clicks",
    )


ASK_DOCUMENTS_SQL = f"""
WITH {DOCUMENT_EVENTS_CTE},
chosen AS (SELECT user_id FROM documented GROUP BY 1 ORDER BY {CLICK_COUNT_EXPR} DESC, 1 LIMIT 1)
SELECT 'all_interactions' AS question, user_id::VARCHAR AS argument, session_id, event_id, ts AS event_time,
       campaign_name, NULL::INTEGER AS hour_of_day, was_clicked::BIGINT AS clicks
FROM documented JOIN chosen USING (user_id)
UNION ALL SELECT 'last_5_sessions', user_id::VARCHAR, session_id, NULL, start_time, NULL, NULL, clicks
FROM ({_LATEST_SESSIONS_SQL}) JOIN chosen USING (user_id)
UNION ALL SELECT 'top_categories', user_id::VARCHAR, NULL, NULL, NULL, campaign_name, NULL, clicks
FROM ({USER_TOP_CAMPAIGNS_SQL}) JOIN chosen USING (user_id)
UNION ALL SELECT 'clicks_last_24h', advertiser_name, NULL, NULL, NULL, campaign_name, hour_of_day, clicks
FROM ({HOURLY_CAMPAIGN_CLICKS_SQL}) WHERE advertiser_name = (
    SELECT advertiser_name FROM documented WHERE advertiser_name <> '' GROUP BY 1 ORDER BY {CLICK_COUNT_EXPR} DESC, 1 LIMIT 1)
"""


def run_behavior_queries(
    spark: SparkSession, data_dir: str, anchor: datetime = CLICKS_ANCHOR
) -> DataFrame:
    """Run the five behavior queries on stored documents, export the results as JSON and return totals per export."""
    output_store = Store.temporary(spark)
    jobs.run_behavior_queries(
        output_store, _get_or_build_documents(spark, data_dir), anchor
    )
    metric_exprs = {
        "all_interactions": ("1", "int(impression.was_clicked)"),
        "last_5_sessions": ("impressions", "clicks"),
        "clicks_last_24h": ("clicks", "clicks"),
        "ad_fatigue_users": ("total_impressions", "total_clicks"),
        "top_categories": ("clicks", "clicks"),
    }
    snapshot = output_store.snapshot()
    totals = [
        snapshot.read_export(name, read_json).selectExpr(
            f"'{name}' AS export_name",
            "count(1) AS row_count",
            f"zeroifnull(sum({impressions_expr})) AS impressions",
            f"zeroifnull(sum({clicks_expr})) AS clicks",
        )
        for name, (impressions_expr, clicks_expr) in metric_exprs.items()
    ]
    return reduce(DataFrame.union, totals)


RUN_BEHAVIOR_QUERIES_SQL = f"""
WITH {DOCUMENT_EVENTS_CTE}
SELECT export_name, row_count, coalesce(shown, 0)::BIGINT AS impressions, coalesce(clicked, 0)::BIGINT AS clicks
FROM (
    SELECT 'all_interactions' AS export_name, count(*) AS row_count, count(*) AS shown, {CLICK_COUNT_EXPR} AS clicked
    FROM documented
    UNION ALL SELECT 'last_5_sessions', count(*), sum(impressions), sum(clicks) FROM ({_LATEST_SESSIONS_SQL})
    UNION ALL SELECT 'clicks_last_24h', count(*), sum(clicks), sum(clicks) FROM ({HOURLY_CAMPAIGN_CLICKS_SQL})
    UNION ALL SELECT 'ad_fatigue_users', count(*), sum(total_impressions), sum(total_clicks) FROM ({AD_FATIGUE_SQL})
    UNION ALL SELECT 'top_categories', count(*), sum(clicks), sum(clicks) FROM ({USER_TOP_CAMPAIGNS_SQL}))
"""


def upsert_user_documents(
    spark: SparkSession, data_dir: str, last_load: datetime = LAST_DOCUMENT_LOAD
) -> DataFrame:
    """Build documents as of ``last_load``, upsert the new impressions and label each document's change type."""
    store = Store.temporary(spark)
    exports = Exports.from_tables(open_tables(spark, data_dir))
    is_new = parse_time("event_time") >= timestamp_literal(last_load)
    incremental_exports = replace(exports, events=exports.events.filter(is_new))
    jobs.load_user_documents(
        store, replace(exports, events=exports.events.filter(~is_new))
    )
    before = store.read(USER_DOCUMENTS).filter("page = 0")
    jobs.upsert_user_documents(store, incremental_exports, name=f"since {last_load}")
    active_users = (
        documents.parse_impressions(incremental_exports.events)
        .select("user_id")
        .distinct()
    )
    after = documents.summarise_documents(
        store.read(build_user_documents_table("ts", "was_clicked"))
    )
    return label_changes(after, before, active_users, ["user_id"]).select(
        "user_id", "change", "sessions", "impressions", "clicks", "last_seen"
    )


UPSERT_USER_DOCUMENTS_SQL = f"""
WITH {DOCUMENT_EVENTS_CTE}
SELECT user_id,
       CASE WHEN max(ts) < TIMESTAMP '2024-12-24 12:00:00' THEN 'kept'
            WHEN min(ts) < TIMESTAMP '2024-12-24 12:00:00' THEN 'replaced' ELSE 'inserted' END AS change,
       count(DISTINCT session_id) AS sessions, count(*) AS impressions, {CLICK_COUNT_EXPR} AS clicks, max(ts) AS last_seen
FROM documented GROUP BY 1
"""


def _get_or_build_documents(spark: SparkSession, data_dir: str) -> Snapshot:
    if snapshot := find_snapshot_with_tables(spark, data_dir, USER_DOCUMENTS):
        return snapshot
    store = Store.temporary(spark)
    jobs.load_user_documents(store, Exports.from_tables(open_tables(spark, data_dir)))
    return store.snapshot()


def _run_user_query(
    spark: SparkSession,
    data_dir: str,
    user_id: int | None,
    query_name: str,
    fallback: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Query stored documents if present, otherwise apply ``fallback`` to the raw impressions.

    Querying the impressions directly is cheaper than building nested documents first.
    """
    if snapshot := find_snapshot_with_tables(spark, data_dir, USER_DOCUMENTS):
        return jobs.query_documents(snapshot, query_name, user_id)
    raw_events, raw_users = read_tables(spark, data_dir, RAW_EVENTS, RAW_USERS)
    if user_id is not None:
        raw_events = raw_events.filter(col("user_id") == user_id)
    return documents.filter_known_users(
        fallback(documents.parse_impressions(raw_events)), raw_users
    )


def _get_top_by_clicks(
    impressions: DataFrame, column: str, default: int | str
) -> int | str:
    click_counts = (
        impressions.filter(isnotnull(column)).groupBy(column).agg(metrics.clicks())
    )
    top_row = click_counts.orderBy(desc("clicks"), column).first()
    return top_row[0] if top_row else default
