"""Queries for campaign targeting, audience reach and user engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import audiences, exposure, targeting
from adtally.queries.sql_parts import CLICK_COUNT_EXPR
from adtally.sources.folder import read_table, read_tables
from adtally.tables import (
    AD_EVENTS,
    AD_USERS,
    CAMPAIGN_INTERESTS,
    CAMPAIGNS,
    INTERESTS,
    USER_INTERESTS,
)

_TARGETING_PREDICATE = """
    coalesce(age >= targeting_age_min, targeting_age_min IS NULL)
        AND coalesce(age <= targeting_age_max, targeting_age_max IS NULL) AS age_fits,
    coalesce(location_id = targeting_location_id, targeting_location_id IS NULL) AS location_fits,
    wanted IS NULL OR coalesce(list_has_any(wanted, held), false) AS interest_fits,
    age_fits AND location_fits AND interest_fits AS fits"""
_TARGETS_AND_PROFILES_CTE = """
targets AS (
    SELECT * FROM campaigns
    LEFT JOIN (SELECT campaign_id, list(interest_id) AS wanted FROM campaign_interests GROUP BY 1) USING (campaign_id)),
traits AS (
    SELECT * FROM ad_users
    LEFT JOIN (SELECT user_id, list(interest_id) AS held FROM user_interests GROUP BY 1) USING (user_id))"""


def read_targets_and_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read campaigns with their targeted interests and users with their declared interests."""
    return (
        targeting.campaign_targets(
            *read_tables(spark, data_dir, CAMPAIGNS, CAMPAIGN_INTERESTS)
        ),
        targeting.user_profiles(
            *read_tables(spark, data_dir, AD_USERS, USER_INTERESTS)
        ),
    )


def targeting_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-target impression counts and off-target spend for each campaign."""
    events = read_table(spark, data_dir, AD_EVENTS)
    return targeting.targeting_compliance(
        events, *read_targets_and_profiles(spark, data_dir)
    )


TARGETING_COMPLIANCE_SQL = f"""
WITH {_TARGETS_AND_PROFILES_CTE}
SELECT campaign_id, count(*) AS impressions, count(*) FILTER (WHERE age_fits) AS in_age,
       count(*) FILTER (WHERE location_fits) AS in_location, count(*) FILTER (WHERE interest_fits) AS in_interest,
       count(*) FILTER (WHERE fits) AS on_target,
       coalesce(sum(ad_cost) FILTER (WHERE NOT fits), 0)::DECIMAL(20,2) AS off_target_spend
FROM (SELECT campaign_id, ad_cost, {_TARGETING_PREDICATE} FROM ad_events JOIN targets USING (campaign_id) JOIN traits USING (user_id))
GROUP BY 1
"""


def campaign_audience_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who match each campaign's targeting and how many of them were reached."""
    events = read_table(spark, data_dir, AD_EVENTS)
    return targeting.campaign_audience_size(
        events, *read_targets_and_profiles(spark, data_dir)
    )


CAMPAIGN_AUDIENCE_SIZE_SQL = f"""
WITH {_TARGETS_AND_PROFILES_CTE},
eligible AS (SELECT campaign_id, user_id FROM (SELECT campaign_id, user_id, {_TARGETING_PREDICATE} FROM targets, traits) WHERE fits)
SELECT campaign_id, count(user_id) AS eligible_users, count(seen) AS reached_users
FROM campaigns LEFT JOIN eligible USING (campaign_id)
LEFT JOIN (SELECT DISTINCT campaign_id, user_id, true AS seen FROM ad_events) USING (campaign_id, user_id)
GROUP BY 1
"""


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience overlap between pairs of campaigns from the same advertiser."""
    return audiences.campaign_audience_overlap(
        *read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    )


CAMPAIGN_AUDIENCE_OVERLAP_SQL = """
WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS users
    FROM (SELECT DISTINCT advertiser_id, campaign_id, user_id FROM ad_events JOIN campaigns USING (campaign_id)))
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, advertiser_id, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS overlap
FROM seen a JOIN seen b USING (advertiser_id, user_id) WHERE a.campaign_id < b.campaign_id GROUP BY 1, 2, 3, 4, 5
"""


def best_reach_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten campaigns, maximizing incremental reach at each step."""
    return audiences.best_reach_campaigns(read_table(spark, data_dir, AD_EVENTS))


def _greedy_step_sql(step: int) -> str:
    return f""",
pick_{step} AS MATERIALIZED (
    SELECT {step} AS pick, campaign_id, count(*) AS new_users FROM left_{step - 1}
    GROUP BY campaign_id ORDER BY new_users DESC, campaign_id LIMIT 1),
left_{step} AS MATERIALIZED (
    SELECT * FROM left_{step - 1}
    WHERE user_id NOT IN (SELECT user_id FROM left_0 JOIN pick_{step} USING (campaign_id)))"""


BEST_REACH_CAMPAIGNS_SQL = f"""
WITH left_0 AS MATERIALIZED (SELECT DISTINCT campaign_id, user_id FROM ad_events)
{"".join(_greedy_step_sql(step) for step in range(1, 11))}
SELECT *, (sum(new_users) OVER (ORDER BY pick))::BIGINT AS total_reach
FROM ({" UNION ALL ".join(f"SELECT * FROM pick_{step}" for step in range(1, 11))})
"""


def user_top_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three interests, ranked by clicks on the campaigns that target them."""
    tables = read_tables(
        spark, data_dir, AD_EVENTS, CAMPAIGN_INTERESTS, INTERESTS, USER_INTERESTS
    )
    return audiences.user_top_interests(*tables)


USER_TOP_INTERESTS_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, interest_id)::INTEGER AS position,
       interest_id, interest_name, count(*) AS clicks, count(held) > 0 AS declared
FROM ad_events JOIN (SELECT DISTINCT * FROM campaign_interests) USING (campaign_id) JOIN interests USING (interest_id)
LEFT JOIN (SELECT DISTINCT *, true AS held FROM user_interests) USING (user_id, interest_id)
WHERE was_clicked GROUP BY user_id, interest_id, interest_name QUALIFY position <= 3
"""


def audience_performance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reach, clicks and spend by age band, gender and device, including all subtotals."""
    return audiences.audience_performance_cube(
        *read_tables(spark, data_dir, AD_EVENTS, AD_USERS)
    )


AUDIENCE_PERFORMANCE_CUBE_SQL = f"""
SELECT grouping(age_band, gender, device)::INTEGER AS level, age_band, gender, device, count(*) AS impressions,
       {CLICK_COUNT_EXPR} AS clicks, count(DISTINCT user_id) AS reach, coalesce(sum(ad_cost), 0)::DECIMAL(20,2) AS spend,
       100 * clicks / impressions AS ctr
FROM (SELECT *, (floor(age / 10) * 10)::INTEGER AS age_band FROM ad_events JOIN ad_users USING (user_id))
GROUP BY CUBE (age_band, gender, device) HAVING count(*) > 0
"""


def ctr_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR by exposure number (a user's nth impression of the same campaign)."""
    return exposure.ctr_by_exposure(read_table(spark, data_dir, AD_EVENTS))


CTR_BY_EXPOSURE_SQL = f"""
SELECT exposure, count(*) AS impressions, {CLICK_COUNT_EXPR} AS clicks,
       count(*) FILTER (WHERE exposure = first_click) AS first_clicks, 100 * clicks / impressions AS ctr
FROM (
    SELECT *, min(exposure) FILTER (WHERE was_clicked) OVER (PARTITION BY user_id, campaign_id) AS first_click
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id, campaign_id ORDER BY ts, event_id) AS exposure
          FROM ad_events WHERE ts IS NOT NULL))
GROUP BY 1
"""


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users with impressions and users with clicks per week for each monthly signup cohort."""
    return audiences.signup_cohort_activity(
        *read_tables(spark, data_dir, AD_EVENTS, AD_USERS)
    )


SIGNUP_COHORT_ACTIVITY_SQL = """
SELECT cohort, date_trunc('week', ts)::DATE AS week, cohort_users, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE was_clicked) AS clicking_users, active_users / cohort_users AS active_share
FROM (SELECT user_id, date_trunc('month', signup_date)::DATE AS cohort,
             count(*) OVER (PARTITION BY cohort) AS cohort_users
      FROM ad_users WHERE signup_date IS NOT NULL)
JOIN ad_events USING (user_id) WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def frequent_interest_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of user interests as candidates for targeting bundles."""
    return audiences.frequent_interest_sets(read_table(spark, data_dir, USER_INTERESTS))


FREQUENT_INTEREST_SETS_SQL = """
WITH RECURSIVE held AS (
    SELECT *, (SELECT count(DISTINCT user_id) FROM user_interests) AS everyone,
           count(*) OVER (PARTITION BY interest_id) AS holders
    FROM (SELECT DISTINCT * FROM user_interests)),
grown AS (
    SELECT user_id, [interest_id] AS ids, holders / everyone AS chance, holders, everyone FROM held
    UNION ALL
    SELECT * FROM (
        SELECT user_id, list_append(ids, interest_id), chance * h.holders / h.everyone,
               count(*) OVER (PARTITION BY ids, interest_id) AS together, h.everyone
        FROM grown JOIN held h USING (user_id) WHERE interest_id > ids[-1])
    WHERE together >= 5 AND 200 * together >= everyone)
SELECT DISTINCT array_to_string(ids, ',') AS interest_ids, len(ids)::INTEGER AS set_size, holders,
       holders / everyone / chance AS lift
FROM grown WHERE len(ids) > 1
"""
