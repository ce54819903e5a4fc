"""Queries for budgets and spend over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import budgets, exposure, rollups
from adtally.sources.folder import read_table, read_tables
from adtally.tables import AD_EVENTS, ADVERTISERS, CAMPAIGNS


def budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's cumulative spend by day with its budget and an even pacing plan."""
    events, campaigns = read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    return budgets.budget_pacing(rollups.campaign_daily(events), campaigns)


BUDGET_PACING_SQL = """
SELECT campaign_id, day, day_spend, running_spend, (budget - running_spend)::DECIMAL(20,2) AS budget_left,
       CASE WHEN end_date >= start_date THEN budget::DOUBLE *
           CASE WHEN day < start_date THEN 0 WHEN day > end_date THEN 1
                ELSE (day - start_date + 1) / (end_date - start_date + 1) END END AS planned_spend,
       running_spend / nullif(planned_spend, 0) AS pace
FROM (
    SELECT *, (sum(day_spend) OVER (PARTITION BY campaign_id ORDER BY day))::DECIMAL(20,2) AS running_spend
    FROM (SELECT campaign_id, ts::DATE AS day, coalesce(sum(ad_cost), 0)::DECIMAL(20,2) AS day_spend
          FROM ad_events WHERE ts IS NOT NULL GROUP BY 1, 2))
JOIN campaigns USING (campaign_id)
"""


def budget_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each campaign's booked spend with its event costs and report spend outside its date range."""
    return budgets.budget_reconciliation(
        *read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    )


BUDGET_RECONCILIATION_SQL = """
SELECT campaign_id, (budget - remaining_budget)::DECIMAL(20,2) AS booked_spend,
       coalesce(sum(ad_cost), 0)::DECIMAL(20,2) AS event_spend,
       (event_spend - booked_spend)::DECIMAL(20,2) AS difference,
       count(*) FILTER (WHERE outside) AS outside_impressions,
       coalesce(sum(ad_cost) FILTER (WHERE outside), 0)::DECIMAL(20,2) AS outside_spend
FROM (SELECT *, ts::DATE < start_date OR ts::DATE > end_date AS outside
      FROM campaigns LEFT JOIN ad_events USING (campaign_id))
GROUP BY campaign_id, budget, remaining_budget
"""


def advertiser_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's monthly spend, click revenue, ROAS, month-over-month spend change and spend rank."""
    return budgets.advertiser_return_on_spend(
        *read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS, ADVERTISERS)
    )


ADVERTISER_RETURN_ON_SPEND_SQL = """
WITH months AS (
    SELECT advertiser_id, date_trunc('month', ts)::DATE AS month, advertiser_name,
           coalesce(sum(ad_cost), 0)::DECIMAL(20,2) AS spend,
           coalesce(sum(ad_revenue) FILTER (WHERE was_clicked), 0)::DECIMAL(20,2) AS revenue
    FROM ad_events JOIN campaigns USING (campaign_id) JOIN advertisers USING (advertiser_id)
    WHERE ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.*, m.revenue::DOUBLE / nullif(m.spend, 0) AS return_on_spend,
       (m.spend - p.spend)::DECIMAL(20,2) AS spend_change,
       rank() OVER (PARTITION BY m.month ORDER BY m.spend DESC)::INTEGER AS spend_rank
FROM months m LEFT JOIN months p ON p.advertiser_id = m.advertiser_id AND p.month + INTERVAL 1 MONTH = m.month
"""


def rolling_top_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five advertisers by spend, using a rolling 30-day lookback."""
    events, campaigns = read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    return budgets.rolling_top_advertisers(
        rollups.advertiser_daily(rollups.campaign_daily(events), campaigns)
    )


ROLLING_TOP_ADVERTISERS_SQL = """
WITH days AS (
    SELECT advertiser_id, ts::DATE AS day, coalesce(sum(ad_cost), 0) AS spend
    FROM ad_events JOIN campaigns USING (campaign_id) WHERE ts IS NOT NULL AND advertiser_id IS NOT NULL GROUP BY 1, 2)
SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY sum(spend) DESC, advertiser_id)::INTEGER AS position,
       advertiser_id, sum(spend)::DECIMAL(20,2) AS total_spend
FROM (SELECT DISTINCT day AS as_of FROM days) JOIN days ON day BETWEEN as_of - 30 AND as_of
GROUP BY as_of, advertiser_id QUALIFY position <= 5
"""


def frequency_cap_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's impressions and spend above a frequency cap of five per user in 24 hours."""
    return exposure.frequency_cap_excess(read_table(spark, data_dir, AD_EVENTS))


FREQUENCY_CAP_EXCESS_SQL = """
SELECT campaign_id, count(*) AS impressions, count(*) FILTER (WHERE excess) AS excess_impressions,
       count(DISTINCT user_id) FILTER (WHERE excess) AS users_over_cap,
       coalesce(sum(ad_cost) FILTER (WHERE excess), 0)::DECIMAL(20,2) AS excess_spend
FROM (
    SELECT *, lag(ts, 5) OVER (PARTITION BY user_id, campaign_id ORDER BY ts, event_id) AS fifth_before,
           fifth_before + INTERVAL 24 HOUR > ts AS excess
    FROM ad_events WHERE ts IS NOT NULL)
GROUP BY 1
"""
