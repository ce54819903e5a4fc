"""The declared schema, key and layout of every table that the jobs read or write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

AMOUNT_TYPE = "decimal(10,2)"
BUDGET_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(20,2)"
TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, columns with their SQL types, and storage layout.

    ``key`` is the primary key and the sort order within each file. A table is partitioned by the date
    of the column ``day_of``, by a hash of the column ``bucket_of``, by the low-cardinality column
    ``part_of``, or not at all. Rows with the same values in the ``revised_by`` columns are replaced together.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    day_of: str | None = None
    bucket_of: str | None = None
    part_of: str | None = None
    revised_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from ``rows`` in schema order and cast them to the declared types."""
        return rows.selectExpr(
            *[
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
            ]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. Spark's optimizer eliminates joins and unions with it."""
        columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.columns.items()
        )
        return spark.sql(f"SELECT {columns} WHERE false")


def array_of_structs(fields: Mapping[str, str]) -> str:
    """Return the SQL type of an array of structs with the given fields."""
    return f"array<struct<{', '.join(f'{name}: {data_type}' for name, data_type in fields.items())}>>"


# Raw exports: numeric columns are typed, all others are unparsed strings. src_order increases in file order.

RAW_EVENTS = Table(
    "raw_events",
    {
        "src_order": "bigint",
        "event_id": "string",
        "advertiser_name": "string",
        "campaign_name": "string",
        "campaign_start_date": "string",
        "campaign_end_date": "string",
        "targeting_age": "string",
        "targeting_interest": "string",
        "targeting_country": "string",
        "ad_slot_size": "string",
        "user_id": "bigint",
        "device": "string",
        "location_name": "string",
        "event_time": "string",
        "bid_amount": AMOUNT_TYPE,
        "ad_cost": AMOUNT_TYPE,
        "was_clicked": "string",
        "click_time": "string",
        "ad_revenue": AMOUNT_TYPE,
        "budget": BUDGET_TYPE,
        "remaining_budget": BUDGET_TYPE,
    },
)
RAW_USERS = Table(
    "raw_users",
    {
        "src_order": "bigint",
        "user_id": "bigint",
        "age": "int",
        "gender": "string",
        "location_name": "string",
        "interest_list": "string",
        "signup_date": "string",
    },
)
RAW_CAMPAIGNS = Table(
    "raw_campaigns",
    {
        "src_order": "bigint",
        "advertiser_name": "string",
        "campaign_name": "string",
        "campaign_start_date": "string",
        "campaign_end_date": "string",
        "targeting_criteria": "string",
        "ad_slot_size": "string",
        "budget": BUDGET_TYPE,
        "remaining_budget": BUDGET_TYPE,
    },
)

# The warehouse: eight normalised tables.

ADVERTISERS = Table(
    "advertisers",
    {"advertiser_id": "bigint", "advertiser_name": "string"},
    key=("advertiser_id",),
)
LOCATIONS = Table(
    "locations",
    {"location_id": "bigint", "location_name": "string"},
    key=("location_id",),
)
INTERESTS = Table(
    "interests",
    {"interest_id": "bigint", "interest_name": "string"},
    key=("interest_id",),
)
AD_USERS = Table(
    "ad_users",
    {
        "user_id": "bigint",
        "age": "int",
        "gender": "string",
        "location_id": "bigint",
        "signup_date": "date",
    },
    key=("user_id",),
)
CAMPAIGNS = Table(
    "campaigns",
    {
        "campaign_id": "bigint",
        "advertiser_id": "bigint",
        "campaign_name": "string",
        "start_date": "date",
        "end_date": "date",
        "budget": BUDGET_TYPE,
        "remaining_budget": BUDGET_TYPE,
        "targeting_age_min": "int",
        "targeting_age_max": "int",
        "targeting_location_id": "bigint",
        "ad_slot_size": "string",
    },
    key=("campaign_id",),
)
USER_INTERESTS = Table(
    "user_interests",
    {"user_id": "bigint", "interest_id": "bigint"},
    key=("user_id", "interest_id"),
)
CAMPAIGN_INTERESTS = Table(
    "campaign_interests",
    {"campaign_id": "bigint", "interest_id": "bigint"},
    key=("campaign_id", "interest_id"),
)
AD_EVENTS = Table(
    "ad_events",
    {
        "event_id": "string",
        "campaign_id": "bigint",
        "user_id": "bigint",
        "device": "string",
        "location_name": "string",
        "ts": TIMESTAMP_TYPE,
        "bid_amount": AMOUNT_TYPE,
        "ad_cost": AMOUNT_TYPE,
        "ad_revenue": AMOUNT_TYPE,
        "was_clicked": "boolean",
        "click_ts": TIMESTAMP_TYPE,
    },
    key=("event_id",),
    day_of="ts",
)
WAREHOUSE_TABLES = (
    ADVERTISERS,
    LOCATIONS,
    INTERESTS,
    AD_USERS,
    CAMPAIGNS,
    USER_INTERESTS,
    CAMPAIGN_INTERESTS,
    AD_EVENTS,
)

# The warehouse denormalised into one table, for analysis without joins.

WIDE_EVENTS = Table(
    "wide_events",
    {
        **AD_EVENTS.columns,
        **{
            name: data_type
            for name, data_type in CAMPAIGNS.columns.items()
            if not name.endswith("_id")
        },
        **dict.fromkeys(["advertiser_name", "targeted_location"], "string"),
        **{
            name: data_type
            for name, data_type in AD_USERS.columns.items()
            if not name.endswith("_id")
        },
        **dict.fromkeys(
            ["home_location", "campaign_interest_list", "user_interest_list"], "string"
        ),
    },
    key=("event_id",),
    day_of="ts",
)

# Quarantine tables: rejected rows with their raw values and rejection reasons, and unparseable lines.

REJECTED_EVENTS = Table("rejected_events", {**RAW_EVENTS.columns, "reasons": "string"})
REJECTED_USERS = Table("rejected_users", {**RAW_USERS.columns, "reasons": "string"})
REJECTED_CAMPAIGNS = Table(
    "rejected_campaigns", {**RAW_CAMPAIGNS.columns, "reasons": "string"}
)
MALFORMED_LINES = Table(
    "malformed_lines", {"file_name": "string", "line_text": "string", "fault": "string"}
)
QUARANTINE_TABLES = (
    REJECTED_EVENTS,
    REJECTED_USERS,
    REJECTED_CAMPAIGNS,
    MALFORMED_LINES,
)

# Time series, one partition per day.

CAMPAIGN_DAILY = Table(
    "campaign_daily_performance",
    {
        "campaign_id": "bigint",
        "event_date": "date",
        "impressions": "bigint",
        "clicks": "bigint",
        "ctr": "double",
    },
    key=("campaign_id", "event_date"),
    day_of="event_date",
)
ADVERTISER_DAILY = Table(
    "advertiser_daily_spend",
    {"advertiser_id": "bigint", "spend_date": "date", "total_spend": TOTAL_TYPE},
    key=("advertiser_id", "spend_date"),
    day_of="spend_date",
)
ENGAGEMENT_HISTORY = Table(
    "user_engagement_history",
    {
        "user_id": "bigint",
        "event_time": TIMESTAMP_TYPE,
        "campaign_id": "bigint",
        "ad_clicked": "boolean",
    },
    key=("user_id", "event_time"),
    day_of="event_time",
)
USER_DAILY = Table(
    "user_clicks_daily",
    {"click_date": "date", "user_id": "bigint", "clicks": "bigint"},
    key=("user_id", "click_date"),
    day_of="click_date",
)
REGION_DAILY = Table(
    "advertiser_region_spend",
    {
        "region_name": "string",
        "spend_date": "date",
        "advertiser_id": "bigint",
        "total_spend": TOTAL_TYPE,
    },
    key=("region_name", "advertiser_id", "spend_date"),
    day_of="spend_date",
)
ROLLUP_TABLES = (
    CAMPAIGN_DAILY,
    ADVERTISER_DAILY,
    ENGAGEMENT_HISTORY,
    USER_DAILY,
    REGION_DAILY,
)

# The "users" column is a HyperLogLog sketch.
ADVERTISER_DAILY_REACH = Table(
    "advertiser_daily_reach",
    {
        "advertiser_id": "bigint",
        "reach_date": "date",
        "impressions": "bigint",
        "users": "binary",
    },
    key=("advertiser_id", "reach_date"),
    day_of="reach_date",
)

# User documents. Each document is a single row (page 0) unless it is large enough to need pagination.

IMPRESSION_FIELDS = {
    "event_id": "string",
    "ts": TIMESTAMP_TYPE,
    "campaign_name": "string",
    "advertiser_name": "string",
    "device": "string",
    "location_name": "string",
    "was_clicked": "boolean",
    "click_ts": TIMESTAMP_TYPE,
    "ad_cost": AMOUNT_TYPE,
    "ad_revenue": AMOUNT_TYPE,
}


def build_user_documents_table(*impression_fields: str) -> Table:
    """Build the user documents table definition with only the given impression fields.

    Spark cannot prune columns through two levels of nested arrays, but it reads only the declared fields.
    """
    session_fields = {
        "session_id": "string",
        "start_time": TIMESTAMP_TYPE,
        "device": "string",
        "first_position": "bigint",
        "impressions": array_of_structs(
            {name: IMPRESSION_FIELDS[name] for name in impression_fields}
        ),
    }
    columns = {
        "user_id": "bigint",
        "page": "bigint",
        "age": "int",
        "gender": "string",
        "location_name": "string",
        "signup_date": "date",
        "interests": "array<string>",
        "sessions": array_of_structs(session_fields),
    }
    return Table(
        "user_documents",
        columns,
        key=("user_id", "page"),
        bucket_of="user_id",
        revised_by=("user_id",),
    )


USER_DOCUMENTS = build_user_documents_table(*IMPRESSION_FIELDS)

# Lookup tables, one row per entity.

CAMPAIGN_PERFORMANCE = Table(
    "campaign_performance",
    {
        "campaign_id": "bigint",
        "clicks": "bigint",
        "impressions": "bigint",
        "ctr": "decimal(5,4)",
        "spend": TOTAL_TYPE,
    },
    key=("campaign_id",),
    bucket_of="campaign_id",
)
ADVERTISER_SPENDING = Table(
    "advertiser_spending",
    {"advertiser_id": "bigint", "total_spend": TOTAL_TYPE},
    key=("advertiser_id",),
    bucket_of="advertiser_id",
)
USER_ENGAGEMENTS = Table(
    "user_engagements",
    {
        "user_id": "bigint",
        "engagements": array_of_structs(
            {
                "campaign_id": "bigint",
                "was_clicked": "boolean",
                "event_time": TIMESTAMP_TYPE,
            }
        ),
    },
    key=("user_id",),
    bucket_of="user_id",
)
