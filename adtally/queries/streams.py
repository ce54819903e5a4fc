"""Streaming jobs, each started on an empty store and run until all available input is processed.

Existing files are processed in a single micro-batch: they contain events from all days, so each
additional micro-batch would rewrite the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.queries.rollups import ROLLUP_REGION_DAILY_SQL
from adtally.queries.sql_parts import (
    CAMPAIGN_IDS_CTE,
    CLICK_COUNT_EXPR,
    EXPORTED_EVENTS_CTE,
)
from adtally.queries.summaries import USER_RECENT_CLICKS_SQL
from adtally.sources.folder import open_tables
from adtally.sources.store import Store
from adtally.streaming import alerts, ingest, totals, users
from adtally.tables import AD_EVENTS, RAW_EVENTS


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream validated, deduplicated events from the export into the fact table, and return the table."""
    store = Store.temporary(spark)
    tables = open_tables(spark, data_dir)
    ingest.ingest_events(store, tables.stream(RAW_EVENTS), tables).awaitTermination()
    return store.read(AD_EVENTS).drop("location_name", "bid_amount", "click_ts")


STREAM_EVENT_INGEST_SQL = f"""
WITH {EXPORTED_EVENTS_CTE}, {CAMPAIGN_IDS_CTE}
SELECT event_id, campaign_id, user_id, device, ts, ad_cost, ad_revenue, was_clicked
FROM exported_events JOIN campaign_ids USING (campaign_name) JOIN ad_users USING (user_id)
WHERE sound QUALIFY src_order = min(src_order) OVER (PARTITION BY event_id)
"""


def stream_campaign_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming aggregate of impressions, clicks, CTR and spend per campaign and day."""
    store = Store.temporary(spark)
    tables = open_tables(spark, data_dir)
    totals.maintain_campaign_daily(store, tables.stream(AD_EVENTS)).awaitTermination()
    return store.read(totals.LIVE_CAMPAIGN_DAILY)


STREAM_CAMPAIGN_DAILY_SQL = f"""
SELECT campaign_id, ts::DATE AS event_date, count(*) AS impressions, {CLICK_COUNT_EXPR} AS clicks,
       100 * clicks / impressions AS ctr, coalesce(sum(ad_cost), 0)::DECIMAL(20,2) AS spend
FROM ad_events WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def stream_region_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming aggregate of daily spend per targeted country and advertiser."""
    store = Store.temporary(spark)
    tables = open_tables(spark, data_dir)
    totals.maintain_region_spend(
        store, tables.stream(AD_EVENTS), tables
    ).awaitTermination()
    return store.read(totals.LIVE_REGION_SPEND)


STREAM_REGION_SPEND_SQL = ROLLUP_REGION_DAILY_SQL


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream by user, device and day, and return the sessions."""
    store = Store.temporary(spark)
    tables = open_tables(spark, data_dir)
    totals.maintain_sessions(store, tables.stream(AD_EVENTS)).awaitTermination()
    return store.read(totals.LIVE_SESSIONS)


STREAM_SESSIONS_SQL = f"""
SELECT user_id, device || '_' || strftime(ts, '%Y-%m-%d') AS session_id, device, min(ts) AS start_time,
       max(ts) AS end_time, count(*) AS impressions, {CLICK_COUNT_EXPR} AS clicks
FROM ad_events WHERE ts IS NOT NULL AND device IS NOT NULL GROUP BY 1, 2, 3
"""


def stream_clicks_last_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming click counts per campaign over 1-hour and 24-hour windows that slide hourly."""
    store = Store.temporary(spark)
    tables = open_tables(spark, data_dir)
    totals.maintain_click_windows(store, tables.stream(AD_EVENTS)).awaitTermination()
    return store.read(totals.LIVE_CLICK_WINDOWS)


STREAM_CLICKS_LAST_24H_SQL = """
SELECT campaign_id, date_trunc('hour', ts) + to_hours(later) AS window_end, count(*) AS clicks_24h,
       count(*) FILTER (WHERE later = 1) AS clicks_last_hour
FROM (SELECT campaign_id, ts, unnest(range(1, 25)) AS later FROM ad_events WHERE was_clicked AND ts IS NOT NULL)
GROUP BY 1, 2
"""


def stream_ad_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming suppression list of users who saw a campaign at least five times without clicking."""
    store = Store.temporary(spark)
    tables = open_tables(spark, data_dir)
    users.maintain_suppression_list(store, tables.stream(AD_EVENTS)).awaitTermination()
    return store.read(users.SUPPRESSION_LIST)


STREAM_AD_FATIGUE_SQL = """
SELECT user_id, campaign_id, count(*) AS total_impressions, max(ts) AS last_seen
FROM ad_events GROUP BY 1, 2 HAVING count(*) >= 5 AND NOT bool_or(was_clicked)
"""


def stream_user_recent_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most recent clicks from the event stream."""
    store = Store.temporary(spark)
    tables = open_tables(spark, data_dir)
    users.maintain_recent_clicks(store, tables.stream(AD_EVENTS)).awaitTermination()
    return store.read(users.LIVE_RECENT_CLICKS)


STREAM_USER_RECENT_CLICKS_SQL = USER_RECENT_CLICKS_SQL


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when a campaign's cumulative spend exceeds 80% and 100% of its budget."""
    store = Store.temporary(spark)
    tables = open_tables(spark, data_dir)
    alerts.maintain_budget_alerts(
        store, tables.stream(AD_EVENTS), tables
    ).awaitTermination()
    return store.read(alerts.BUDGET_ALERTS)


# The table is processed in a single micro-batch here, so the spend at each alert equals the final spend.
STREAM_BUDGET_ALERTS_SQL = """
SELECT campaign_id, threshold_percent, budget, sum(ad_cost)::DECIMAL(20,2) AS spend_at_alert
FROM ad_events JOIN (SELECT *, unnest([80, 100]) AS threshold_percent FROM campaigns) USING (campaign_id)
WHERE ad_cost > 0 AND budget > 0 GROUP BY 1, 2, 3 HAVING 100 * spend_at_alert > threshold_percent * budget
"""
