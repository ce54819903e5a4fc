"""Data quality checks for the raw exports and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import audit, changes
from adtally.plans import screening
from adtally.queries.sql_parts import (
    EXPORTED_CAMPAIGNS_CTE,
    EXPORTED_EVENTS_CTE,
    EXPORTED_USERS_CTE,
)
from adtally.sources.csv_exports import Exports
from adtally.sources.folder import open_tables, read_table, read_tables
from adtally.sources.store import Store
from adtally.tables import RAW_CAMPAIGNS, RAW_EVENTS, RAW_USERS, WAREHOUSE_TABLES


def validate_events(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Write accepted and rejected events separately, and return the rejected events with their reasons."""
    store = Store.temporary(spark)
    tables = open_tables(spark, data_dir)
    screening.screen_events(store, Exports.from_tables(tables), tables, strict)
    rejected_df = screening.read_by_outcome(
        store, screening.SCREENED_EVENTS, screening.REJECTED
    )
    return rejected_df.select("src_order", "event_id", "reasons")


VALIDATE_EVENTS_SQL = f"""
WITH {EXPORTED_EVENTS_CTE},
checked AS (
    SELECT src_order, event_id, concat_ws(',',
        CASE WHEN event_id IS NULL THEN 'missing_id' END,
        CASE WHEN length(event_id) > 36 THEN 'long_id' END,
        CASE WHEN c.campaign_name IS NULL THEN 'unknown_campaign' END,
        CASE WHEN u.user_id IS NULL THEN 'unknown_user' END,
        CASE WHEN length(device) > 50 THEN 'long_device' END,
        CASE WHEN bad_time THEN 'bad_time' END,
        CASE WHEN negative THEN 'negative_amount' END) AS faults
    FROM exported_events e
    LEFT JOIN (SELECT campaign_name FROM campaigns UNION SELECT campaign_name FROM raw_campaigns) c
           ON c.campaign_name = e.campaign_name
    LEFT JOIN (SELECT user_id FROM ad_users UNION SELECT user_id FROM raw_users) u ON u.user_id = e.user_id)
SELECT src_order, event_id, coalesce(nullif(faults, ''), 'duplicate_id') AS reasons
FROM checked QUALIFY faults <> '' OR src_order > min(src_order) OVER (PARTITION BY event_id, faults)
"""


def validate_users_and_campaigns(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Write accepted and rejected users and campaigns separately, and return one row per rule violation."""
    store = Store.temporary(spark)
    screening.screen_users_and_campaigns(
        store, *read_tables(spark, data_dir, RAW_USERS, RAW_CAMPAIGNS), strict
    )
    user_violations_df, campaign_violations_df = (
        screening.read_by_outcome(store, table, screening.REJECTED).selectExpr(
            f"'{source}' AS source",
            "src_order",
            "explode(split(reasons, ',')) AS reason",
        )
        for source, table in (
            ("users", screening.SCREENED_USERS),
            ("campaigns", screening.SCREENED_CAMPAIGNS),
        )
    )
    return user_violations_df.union(campaign_violations_df)


VALIDATE_USERS_AND_CAMPAIGNS_SQL = f"""
WITH {EXPORTED_USERS_CTE}, {EXPORTED_CAMPAIGNS_CTE},
users AS (
    SELECT src_order, user_id IS NULL AS missing_id, bad_age, bad_gender, bad_date,
           sound AND src_order > min(src_order) OVER (PARTITION BY user_id, sound) AS duplicate_id
    FROM exported_users),
offers AS (
    SELECT src_order, campaign_name IS NULL AS missing_name, long_name, long_slot, negative_budget, bad_age, bad_date
    FROM exported_campaigns)
SELECT 'users' AS source, src_order, reason
FROM users UNPIVOT (broken FOR reason IN (missing_id, bad_age, bad_gender, bad_date, duplicate_id)) WHERE broken
UNION ALL
SELECT 'campaigns', src_order, reason
FROM offers UNPIVOT (broken FOR reason IN (missing_name, long_name, long_slot, negative_budget, bad_age, bad_date))
WHERE broken
"""


def event_campaign_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the denormalized campaign fields on events and the campaign export."""
    return audit.event_campaign_mismatches(
        *read_tables(spark, data_dir, RAW_EVENTS, RAW_CAMPAIGNS)
    )


EVENT_CAMPAIGN_MISMATCHES_SQL = """
WITH latest AS (
    SELECT * FROM raw_campaigns WHERE campaign_name <> ''
    QUALIFY src_order = max(src_order) OVER (PARTITION BY campaign_name)),
compared AS (
    SELECT campaign_name, e.src_order,
           coalesce(e.advertiser_name, '') <> coalesce(c.advertiser_name, '') AS advertiser_name,
           coalesce(e.campaign_start_date, '') <> coalesce(c.campaign_start_date, '') AS campaign_start_date,
           coalesce(e.campaign_end_date, '') <> coalesce(c.campaign_end_date, '') AS campaign_end_date,
           coalesce(e.ad_slot_size, '') <> coalesce(c.ad_slot_size, '') AS ad_slot_size,
           e.budget IS DISTINCT FROM c.budget AS budget
    FROM raw_events e JOIN latest c USING (campaign_name))
SELECT campaign_name, field, count(*) AS events, count(*) FILTER (WHERE differs) AS mismatches,
       min(src_order) FILTER (WHERE differs) AS first_src_order
FROM compared
UNPIVOT (differs FOR field IN (advertiser_name, campaign_start_date, campaign_end_date, ad_slot_size, budget))
GROUP BY 1, 2 HAVING mismatches > 0
"""


def validate_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each check, unique and foreign key constraint of the eight warehouse tables."""
    return audit.count_constraint_violations(
        {table: read_table(spark, data_dir, table) for table in WAREHOUSE_TABLES}
    )


def _violation_count_sql(table: str, rule: str, condition: str) -> str:
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS violations FROM {table} WHERE {condition}"


def _duplicate_count_sql(table: str, rule: str, columns: str) -> str:
    return f"SELECT '{table}', '{rule}', count(*) - count(DISTINCT row({columns})) FROM {table}"


def _orphan_count_sql(
    table: str, column: str, parent_table: str, parent_key: str
) -> str:
    orphan_condition = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {parent_key} FROM {parent_table})"
    return _violation_count_sql(table, f"unknown_{column}", orphan_condition)


_MAX_NAME_LENGTHS = {"advertiser": 100, "location": 100, "interest": 50}

VALIDATE_CONSTRAINTS_SQL = "\nUNION ALL ".join(
    [
        *[
            _violation_count_sql(f"{entity}s", "missing_name", f"{entity}_name IS NULL")
            for entity in _MAX_NAME_LENGTHS
        ],
        *[
            _violation_count_sql(
                f"{entity}s", "long_name", f"length({entity}_name) > {max_length}"
            )
            for entity, max_length in _MAX_NAME_LENGTHS.items()
        ],
        *[
            _duplicate_count_sql(f"{entity}s", "repeated_key", f"{entity}_id")
            for entity in _MAX_NAME_LENGTHS
        ],
        *[
            _duplicate_count_sql(f"{entity}s", "repeated_name", f"{entity}_name")
            for entity in _MAX_NAME_LENGTHS
        ],
        _violation_count_sql("ad_users", "missing_id", "user_id IS NULL"),
        _violation_count_sql("ad_users", "bad_age", "age < 1 OR age > 119"),
        _violation_count_sql(
            "ad_users",
            "bad_gender",
            "coalesce(gender, '') NOT IN ('Male', 'Female', 'Non-Binary')",
        ),
        _duplicate_count_sql("ad_users", "repeated_key", "user_id"),
        _orphan_count_sql("ad_users", "location_id", "locations", "location_id"),
        _violation_count_sql("campaigns", "missing_name", "campaign_name IS NULL"),
        _violation_count_sql("campaigns", "long_name", "length(campaign_name) > 100"),
        _violation_count_sql("campaigns", "long_slot", "length(ad_slot_size) > 50"),
        _violation_count_sql(
            "campaigns", "negative_budget", "budget < 0 OR remaining_budget < 0"
        ),
        _violation_count_sql(
            "campaigns", "bad_age", "targeting_age_min < 0 OR targeting_age_max > 120"
        ),
        _duplicate_count_sql("campaigns", "repeated_key", "campaign_id"),
        _orphan_count_sql("campaigns", "advertiser_id", "advertisers", "advertiser_id"),
        _orphan_count_sql(
            "campaigns", "targeting_location_id", "locations", "location_id"
        ),
        _duplicate_count_sql("user_interests", "repeated_key", "user_id, interest_id"),
        _orphan_count_sql("user_interests", "user_id", "ad_users", "user_id"),
        _orphan_count_sql("user_interests", "interest_id", "interests", "interest_id"),
        _duplicate_count_sql(
            "campaign_interests", "repeated_key", "campaign_id, interest_id"
        ),
        _orphan_count_sql(
            "campaign_interests", "campaign_id", "campaigns", "campaign_id"
        ),
        _orphan_count_sql(
            "campaign_interests", "interest_id", "interests", "interest_id"
        ),
        _violation_count_sql(
            "ad_events",
            "missing_value",
            "event_id || campaign_id || user_id || was_clicked IS NULL",
        ),
        _violation_count_sql("ad_events", "long_id", "length(event_id) > 36"),
        _violation_count_sql("ad_events", "long_device", "length(device) > 50"),
        _violation_count_sql(
            "ad_events",
            "negative_amount",
            "bid_amount < 0 OR ad_cost < 0 OR ad_revenue < 0",
        ),
        _duplicate_count_sql("ad_events", "repeated_key", "event_id"),
        _orphan_count_sql("ad_events", "campaign_id", "campaigns", "campaign_id"),
        _orphan_count_sql("ad_events", "user_id", "ad_users", "user_id"),
    ]
)


def detect_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level differences between the exports and the stored users, campaigns and events."""
    tables = (*WAREHOUSE_TABLES, RAW_USERS, RAW_CAMPAIGNS, RAW_EVENTS)
    return changes.export_changes(
        dict(zip(tables, read_tables(spark, data_dir, *tables)))
    )


def _changed_field_sql(source: str, join_key: str, field: str) -> str:
    to_string_template = (
        "strftime({}, '%Y-%m-%d %H:%M:%S')"
        if field in ("ts", "click_ts")
        else "nullif({}::VARCHAR, '')"
    )
    return f"""
SELECT '{source}' AS source, src_order, '{field}' AS field, {join_key}::VARCHAR AS entity_key,
       {to_string_template.format(f"s.{field}")} AS stored_value, {to_string_template.format(f"e.{field}")} AS exported_value
FROM (FROM sent_{source} QUALIFY src_order = max(src_order) OVER (PARTITION BY {join_key})) e
JOIN held_{source} s USING ({join_key})
WHERE nullif(s.{field}::VARCHAR, '') IS DISTINCT FROM e.{field}::VARCHAR
"""


DETECT_EXPORT_CHANGES_SQL = f"""
WITH {EXPORTED_USERS_CTE}, {EXPORTED_CAMPAIGNS_CTE}, {EXPORTED_EVENTS_CTE},
sent_users AS (SELECT *, signup_day AS signup_date FROM exported_users),
sent_campaigns AS (FROM exported_campaigns), sent_events AS (FROM exported_events),
held_users AS (FROM ad_users LEFT JOIN locations USING (location_id)),
held_campaigns AS (FROM campaigns LEFT JOIN advertisers USING (advertiser_id)
                   QUALIFY campaign_id = max(campaign_id) OVER (PARTITION BY campaign_name)),
held_events AS (FROM ad_events LEFT JOIN campaigns USING (campaign_id))
""" + "UNION ALL".join(
    _changed_field_sql(source, join_key, field)
    for source, (join_key, fields) in changes.COMPARISON_SPECS.items()
    for field in fields
)
