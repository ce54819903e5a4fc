"""Approximate traffic metrics, bot detection and click fraud detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import bots, rings, sketches
from adtally.sources.folder import read_table, read_tables
from adtally.sources.store import Store
from adtally.tables import AD_EVENTS, AD_USERS, ADVERTISER_DAILY_REACH, CAMPAIGNS


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reach (distinct users) and average frequency per campaign."""
    return sketches.campaign_reach(read_table(spark, data_dir, AD_EVENTS))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day reach per advertiser and day from stored daily sketches."""
    store = Store.temporary(spark)
    events, campaigns = read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    store.replace(
        ADVERTISER_DAILY_REACH, sketches.daily_reach_sketches(events, campaigns)
    )
    return sketches.rolling_reach(store.read(ADVERTISER_DAILY_REACH))


def approx_click_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of impression-to-click delay per device."""
    return sketches.click_delay_quantiles(read_table(spark, data_dir, AD_EVENTS))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bid and cost quantiles per ad slot size and location."""
    return sketches.price_quantiles(*read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and campaigns that account for at least 0.2% of all impressions."""
    return sketches.heavy_hitters(read_table(spark, data_dir, AD_EVENTS))


APPROX_HEAVY_HITTERS_SQL = """
SELECT *, impressions / (SELECT count(*) FROM ad_events) AS share
FROM (SELECT 'user' AS kind, user_id AS entity_id, count(*) AS impressions FROM ad_events GROUP BY 2
      UNION ALL SELECT 'campaign', campaign_id, count(*) FROM ad_events GROUP BY 2)
WHERE 500 * impressions >= (SELECT count(*) FROM ad_events)
"""


def click_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of accounts that repeatedly click the same campaigns in the same minute."""
    return rings.detect_click_rings(read_table(spark, data_dir, AD_EVENTS))


CLICK_RINGS_SQL = """
WITH RECURSIVE visits AS (
    SELECT DISTINCT user_id, campaign_id, date_trunc('minute', ts) AS moment FROM ad_events WHERE was_clicked),
linked AS (
    SELECT a.user_id, b.user_id AS other FROM visits a JOIN visits b USING (campaign_id, moment)
    WHERE a.user_id <> b.user_id GROUP BY 1, 2 HAVING count(*) >= 3),
reachable AS (
    SELECT user_id, user_id AS member FROM linked
    UNION SELECT r.user_id, l.other FROM reachable r JOIN linked l ON l.user_id = r.member)
SELECT user_id, min(member) AS ring_id, count(*) AS ring_size, any_value(links) AS links
FROM reachable JOIN (SELECT user_id, count(*) AS links FROM linked GROUP BY 1) USING (user_id) GROUP BY 1
"""


def invalid_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user for bot-like impression and click behavior."""
    return bots.invalid_traffic_scores(
        *read_tables(spark, data_dir, AD_EVENTS, AD_USERS)
    )
