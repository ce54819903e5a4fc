"""Warehouse load steps, each run against the raw tables and a copy of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from adtally.operators import normalize, validation
from adtally.plans import screening, warehouse
from adtally.queries.sql_parts import (
    CAMPAIGN_IDS_CTE,
    EXPORTED_CAMPAIGNS_CTE,
    EXPORTED_EVENTS_CTE,
    EXPORTED_USERS_CTE,
)
from adtally.sources.csv_exports import Exports
from adtally.sources.folder import open_tables, read_table, read_tables
from adtally.sources.store import Store
from adtally.tables import (
    AD_EVENTS,
    AD_USERS,
    ADVERTISERS,
    CAMPAIGNS,
    INTERESTS,
    LOCATIONS,
    RAW_CAMPAIGNS,
    RAW_EVENTS,
    RAW_USERS,
    USER_INTERESTS,
    WAREHOUSE_TABLES,
    WIDE_EVENTS,
    Table,
)


def campaign_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw campaign's targeting string into age range, country and interests."""
    return normalize.parse_campaign_targeting(
        read_table(spark, data_dir, RAW_CAMPAIGNS)
    ).selectExpr(
        "src_order",
        "age_min",
        "age_max",
        "country",
        "array_join(interests, ',') AS interests",
        "size(interests) AS interest_count",
    )


CAMPAIGN_TARGETING_SQL = f"""
WITH {EXPORTED_CAMPAIGNS_CTE}
SELECT src_order, age_min, age_max, country, coalesce(array_to_string(interest_names, ','), '') AS interests,
       len(interest_names)::INTEGER AS interest_count
FROM exported_campaigns
"""


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both timestamps of each raw event and convert its click string to a boolean."""
    return normalize.clean_events(read_table(spark, data_dir, RAW_EVENTS)).select(
        "src_order",
        "event_id",
        "advertiser_name",
        "campaign_name",
        "user_id",
        "device",
        "location_name",
        "ts",
        "bid_amount",
        "ad_cost",
        "ad_revenue",
        "was_clicked",
        "click_ts",
        "bad_time",
    )


CLEAN_EVENTS_SQL = f"WITH {EXPORTED_EVENTS_CTE} SELECT * EXCLUDE (negative, sound) FROM exported_events"


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw event to its campaign by name; unmatched events are written separately."""
    store = Store.temporary(spark)
    screening.resolve_event_campaigns(
        store, *read_tables(spark, data_dir, RAW_EVENTS, RAW_CAMPAIGNS)
    )
    event_columns = ["src_order", "event_id", "campaign_name", "user_id", "ad_cost"]
    events = store.read(screening.EVENT_CAMPAIGNS)
    return events.select(
        *event_columns, "campaign_src_order", "advertiser_name", "skipped"
    )


FACT_EVENTS_SQL = f"""
WITH {EXPORTED_EVENTS_CTE}, {EXPORTED_CAMPAIGNS_CTE},
latest AS (SELECT * FROM exported_campaigns QUALIFY src_order = max(src_order) OVER (PARTITION BY campaign_name))
SELECT e.src_order, event_id, campaign_name, user_id, ad_cost, c.src_order AS campaign_src_order,
       c.advertiser_name, c.src_order IS NULL AS skipped
FROM exported_events e LEFT JOIN latest c USING (campaign_name)
"""


def dim_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advertiser dimension after inserting new names from the event and campaign exports."""
    names = normalize.extract_advertiser_names(
        *read_tables(spark, data_dir, RAW_EVENTS, RAW_CAMPAIGNS)
    )
    return _extend_name_dimension(spark, data_dir, ADVERTISERS, names)


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension after inserting new names from the event and user exports."""
    names = normalize.extract_location_names(
        *read_tables(spark, data_dir, RAW_EVENTS, RAW_USERS)
    )
    return _extend_name_dimension(spark, data_dir, LOCATIONS, names)


def dim_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interest dimension after inserting new names from user interests and campaign targeting."""
    names = normalize.interest_names(
        *read_tables(spark, data_dir, RAW_USERS, RAW_CAMPAIGNS)
    )
    return _extend_name_dimension(spark, data_dir, INTERESTS, names)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension after inserting each new user's first valid row; existing rows are unchanged."""
    store = _copy_to_scratch_store(spark, data_dir, AD_USERS, LOCATIONS)
    before = store.snapshot()
    with store.transaction() as txn:
        warehouse.add_users(txn, read_table(spark, data_dir, RAW_USERS))
    return _union_with_new_flag(
        before.read(AD_USERS), store.snapshot().written_since(before, AD_USERS)
    )


DIM_USERS_SQL = f"""
WITH {EXPORTED_USERS_CTE}
SELECT *, false AS is_new FROM ad_users
UNION ALL
SELECT user_id, age, gender, location_id, signup_day, true
FROM exported_users LEFT JOIN locations USING (location_name)
WHERE sound AND user_id NOT IN (SELECT user_id FROM ad_users)
QUALIFY src_order = min(src_order) OVER (PARTITION BY user_id)
"""


def user_interest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing user-interest pairs and the new pairs from the user export."""
    existing_pairs, raw_users, users, interests = read_tables(
        spark, data_dir, USER_INTERESTS, RAW_USERS, AD_USERS, INTERESTS
    )
    valid_users = validation.accepted(validation.check_user_values(raw_users))
    known_user_ids = (
        users.select("user_id").union(valid_users.select("user_id")).distinct()
    )
    return _union_with_new_flag(
        existing_pairs.distinct(),
        normalize.find_new_user_interests(
            raw_users, known_user_ids, interests, existing_pairs
        ),
    )


USER_INTEREST_PAIRS_SQL = f"""
WITH {EXPORTED_USERS_CTE}
SELECT DISTINCT user_id, interest_id, false AS is_new FROM user_interests
UNION ALL
SELECT *, true FROM (
    SELECT user_id, interest_id
    FROM (SELECT user_id, unnest(interest_names) AS interest_name FROM exported_users)
    JOIN interests USING (interest_name)
    WHERE user_id IN (SELECT user_id FROM ad_users UNION SELECT user_id FROM exported_users WHERE sound)
    EXCEPT SELECT user_id, interest_id FROM user_interests)
"""


def dim_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newly inserted campaigns, with IDs assigned in file order and names resolved to foreign keys."""
    store = _copy_to_scratch_store(spark, data_dir, CAMPAIGNS, ADVERTISERS, LOCATIONS)
    before = store.snapshot()
    with store.transaction() as txn:
        warehouse.add_campaigns(txn, read_table(spark, data_dir, RAW_CAMPAIGNS))
    return store.snapshot().written_since(before, CAMPAIGNS)


DIM_CAMPAIGNS_SQL = f"""
WITH {EXPORTED_CAMPAIGNS_CTE}
SELECT (SELECT coalesce(max(campaign_id), 0) FROM campaigns) + row_number() OVER (ORDER BY src_order) AS campaign_id,
       advertiser_id, campaign_name, start_date, end_date, budget, remaining_budget, age_min AS targeting_age_min,
       age_max AS targeting_age_max, location_id AS targeting_location_id, ad_slot_size
FROM exported_campaigns LEFT JOIN advertisers USING (advertiser_name) LEFT JOIN locations ON location_name = country
WHERE sound AND campaign_name NOT IN (SELECT campaign_name FROM campaigns)
"""


def campaign_interest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each raw campaign with its targeted interests that exist in the interest dimension."""
    return normalize.campaign_interests(
        *read_tables(spark, data_dir, RAW_CAMPAIGNS, INTERESTS), "src_order"
    )


CAMPAIGN_INTEREST_PAIRS_SQL = f"""
WITH {EXPORTED_CAMPAIGNS_CTE}
SELECT DISTINCT src_order, interest_id, interest_name
FROM (SELECT src_order, unnest(interest_names) AS interest_name FROM exported_campaigns)
JOIN interests USING (interest_name)
"""


def append_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new events from the export to a copy of the fact table and return the inserted rows."""
    store = _copy_to_scratch_store(spark, data_dir, AD_EVENTS, CAMPAIGNS, AD_USERS)
    before = store.snapshot()
    with store.transaction() as txn:
        warehouse.add_events(txn, read_table(spark, data_dir, RAW_EVENTS))
    return store.snapshot().written_since(before, AD_EVENTS)


APPEND_NEW_EVENTS_SQL = f"""
WITH {EXPORTED_EVENTS_CTE}, {CAMPAIGN_IDS_CTE}
SELECT event_id, campaign_id, user_id, device, location_name, ts, bid_amount, ad_cost, ad_revenue, was_clicked, click_ts
FROM exported_events JOIN campaign_ids USING (campaign_name) JOIN ad_users USING (user_id)
WHERE sound AND event_id NOT IN (SELECT event_id FROM ad_events)
QUALIFY src_order = min(src_order) OVER (PARTITION BY event_id)
"""


def load_warehouse_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports into a copy of the warehouse and count existing and inserted rows per table."""
    store = _copy_to_scratch_store(spark, data_dir, *WAREHOUSE_TABLES)
    before = store.snapshot()
    warehouse.extend_warehouse(store, Exports.from_tables(open_tables(spark, data_dir)))
    after = store.snapshot()
    inserted_counts = warehouse.row_counts(
        {table: after.written_since(before, table) for table in WAREHOUSE_TABLES}
    )
    existing_counts = warehouse.row_counts(
        {table: before.read(table) for table in WAREHOUSE_TABLES}
    )
    return existing_counts.toDF("table_name", "rows_before").join(
        inserted_counts.toDF("table_name", "rows_added"), "table_name"
    )


LOAD_WAREHOUSE_INCREMENTAL_SQL = f"""
WITH {EXPORTED_EVENTS_CTE}, {EXPORTED_USERS_CTE}, {EXPORTED_CAMPAIGNS_CTE},
listed AS (SELECT user_id, unnest(interest_names) AS name FROM exported_users),
targeted AS (SELECT src_order, unnest(interest_names) AS name FROM exported_campaigns),
new_campaigns AS (
    SELECT * FROM exported_campaigns WHERE sound AND campaign_name NOT IN (SELECT campaign_name FROM campaigns)),
all_users AS (SELECT user_id FROM ad_users UNION SELECT user_id FROM exported_users WHERE sound)
SELECT 'advertisers' AS table_name, (SELECT count(*) FROM advertisers) AS rows_before, count(*) AS rows_added
FROM (SELECT advertiser_name AS name FROM exported_events UNION SELECT advertiser_name FROM exported_campaigns
      EXCEPT SELECT advertiser_name FROM advertisers) WHERE length(name) <= 100
UNION ALL SELECT 'locations', (SELECT count(*) FROM locations), count(*)
FROM (SELECT location_name AS name FROM exported_events UNION SELECT location_name FROM exported_users
      EXCEPT SELECT location_name FROM locations) WHERE length(name) <= 100
UNION ALL SELECT 'interests', (SELECT count(*) FROM interests), count(*)
FROM (SELECT name FROM listed UNION SELECT name FROM targeted EXCEPT SELECT interest_name FROM interests)
WHERE length(name) <= 50
UNION ALL SELECT 'ad_users', (SELECT count(*) FROM ad_users), count(*)
FROM (SELECT user_id FROM all_users EXCEPT SELECT user_id FROM ad_users)
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaigns), count(*) FROM new_campaigns
UNION ALL SELECT 'user_interests', (SELECT count(*) FROM user_interests), count(*)
FROM (SELECT user_id, name FROM listed JOIN all_users USING (user_id)
      WHERE length(name) <= 50 OR name IN (SELECT interest_name FROM interests)
      EXCEPT SELECT user_id, interest_name FROM user_interests JOIN interests USING (interest_id))
UNION ALL SELECT 'campaign_interests', (SELECT count(*) FROM campaign_interests), count(DISTINCT (src_order, name))
FROM targeted JOIN new_campaigns USING (src_order)
WHERE length(name) <= 50 OR name IN (SELECT interest_name FROM interests)
UNION ALL SELECT 'ad_events', (SELECT count(*) FROM ad_events), count(DISTINCT event_id)
FROM exported_events JOIN all_users USING (user_id)
WHERE sound AND event_id NOT IN (SELECT event_id FROM ad_events)
  AND campaign_name IN (SELECT campaign_name FROM campaigns UNION SELECT campaign_name FROM new_campaigns)
"""


def denormalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one denormalized row per event, with the attributes and interests of its campaign and user."""
    store = Store.temporary(spark)
    warehouse.publish_denormalized_events(store, open_tables(spark, data_dir))
    return store.read(WIDE_EVENTS)


_INTEREST_LIST_SQL = "SELECT coalesce(string_agg(DISTINCT interest_name, ',' ORDER BY interest_name), '') FROM interests"
DENORMALIZE_EVENTS_SQL = f"""
SELECT e.*, campaign_name, start_date, end_date, budget, remaining_budget, targeting_age_min, targeting_age_max,
       ad_slot_size, advertiser_name, aim.location_name AS targeted_location, age, gender, signup_date,
       home.location_name AS home_location,
       ({_INTEREST_LIST_SQL} NATURAL JOIN campaign_interests WHERE campaign_id = e.campaign_id) AS campaign_interest_list,
       ({_INTEREST_LIST_SQL} NATURAL JOIN user_interests WHERE user_id = e.user_id) AS user_interest_list
FROM ad_events e LEFT JOIN campaigns USING (campaign_id) LEFT JOIN advertisers USING (advertiser_id)
LEFT JOIN ad_users u USING (user_id) LEFT JOIN locations home ON home.location_id = u.location_id
LEFT JOIN locations aim ON aim.location_id = targeting_location_id
"""


def _copy_to_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    store = Store.temporary(spark)
    warehouse.copy_tables(open_tables(spark, data_dir), store, *tables)
    return store


def _extend_name_dimension(
    spark: SparkSession, data_dir: str, table: Table, names: DataFrame
) -> DataFrame:
    store = _copy_to_scratch_store(spark, data_dir, table)
    before = store.snapshot()
    with store.transaction() as txn:
        warehouse.add_names(txn, table, names)
    id_column, name_column = table.columns
    return _union_with_new_flag(
        before.read(table), store.snapshot().written_since(before, table)
    ).selectExpr(
        name_column, id_column, f"IF(is_new, NULL, {id_column}) AS stored_id", "is_new"
    )


def _union_with_new_flag(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return existing_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
