"""Nested user documents: a profile with its sessions, each with its impressions in time order.

A row cannot be split across tasks, and a bot's history would not fit in one. A document with more
than ``PAGE_SIZE`` impressions is therefore paginated into rows numbered by ``page``, each repeating
the profile. A session may span pages. Each fragment has the start time of the whole session, and its
``first_position`` is the position of its first impression within the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)

from adtally.functions.metrics import sums
from adtally.functions.sessions import has_session_fields, session_id
from adtally.functions.text import empty_strings_to_null, split_comma_separated
from adtally.functions.times import parse_date
from adtally.operators.normalize import clean_events
from adtally.operators.skew import (
    RunningTotals,
    apply_by_group_size,
    first_per_key,
    skew_aware_join,
    salted_lookup,
)
from adtally.tables import IMPRESSION_FIELDS, USER_DOCUMENTS

PAGE_SIZE = 10_000
PROFILE_COLUMNS = (
    "user_id",
    "age",
    "gender",
    "location_name",
    "signup_date",
    "interests",
)

_MIN_SRC_ORDER = -(2**63)


def parse_impressions(raw_events: DataFrame) -> DataFrame:
    """Parse the events that belong to a session and add the session id, without deduplicating or validating."""
    return (
        clean_events(raw_events)
        .filter(has_session_fields())
        .select(
            "user_id",
            session_id("ts").alias("session_id"),
            "src_order",
            *IMPRESSION_FIELDS,
        )
    )


def get_known_user_impressions(
    raw_events: DataFrame, raw_users: DataFrame
) -> DataFrame:
    """Return the impressions of users with a profile, without building the documents that would contain them."""
    known_user_ids = raw_users.select("user_id").distinct()
    return salted_lookup(
        parse_impressions(raw_events),
        known_user_ids,
        "user_id",
        "inner",
        "src_order",
        raw_events,
    )


def filter_known_users(results: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Filter results to users with a profile. For per-user queries, this is a smaller join than filtering events."""
    return skew_aware_join(results, raw_users.select("user_id").distinct(), "user_id")


def build_user_profiles(raw_users: DataFrame) -> DataFrame:
    """Build each user's profile from their first exported row, with the interests as an array."""
    users = empty_strings_to_null(raw_users).filter("user_id IS NOT NULL")
    return (
        first_per_key(users, ["user_id"], ["src_order"])
        .withColumns(
            {
                "signup_date": parse_date("signup_date"),
                "interests": split_comma_separated("interest_list"),
            }
        )
        .select(*PROFILE_COLUMNS)
    )


def build_documents(
    impressions: DataFrame,
    user_profiles: DataFrame,
    page_size: int = PAGE_SIZE,
    hot_key_source: DataFrame | None = None,
) -> DataFrame:
    """Build documents for the users who have both a profile and impressions.

    Sessions are ordered by id, and impressions by time, event id and file order. Pass ``hot_key_source``
    to detect hot keys from a cheaper source of user ids, such as the export before timestamp parsing.
    """
    order_cols = ["ts", "event_id", "src_order"]
    impression_struct = struct("position", struct(*IMPRESSION_FIELDS).alias("fields"))
    session_struct = struct(
        "session_id", "start_time", "device", "first_position", "impressions"
    )
    midnight_sql = "CAST(to_date(ts) AS timestamp_ntz)"
    start_second = expr(
        f"IF(position = 1, CAST(ts - {midnight_sql} AS decimal(11,6)), 0)"
    )

    def build_pages(df: DataFrame, add_running_totals: RunningTotals) -> DataFrame:
        df = add_running_totals(
            df, ["user_id"], ["session_id", *order_cols], {"serial": lit(1)}
        )
        df = add_running_totals(
            df, ["user_id", "session_id"], order_cols, {"position": lit(1)}
        )
        df = add_running_totals(
            df, ["user_id", "session_id"], order_cols, {"start_second": start_second}
        )
        return (
            df.groupBy(
                "user_id",
                expr(f"(serial - 1) div {page_size:d}").alias("page"),
                "session_id",
                "device",
            )
            .agg(
                expr(
                    f"min({midnight_sql} + make_dt_interval(0, 0, 0, start_second)) AS start_time"
                ),
                F.min("position").alias("first_position"),
                sort_array(collect_list(impression_struct))["fields"].alias(
                    "impressions"
                ),
            )
            .groupBy("user_id", "page")
            .agg(sort_array(collect_list(session_struct)).alias("sessions"))
        )

    known_user_impressions = skew_aware_join(
        impressions, user_profiles, "user_id", "left_semi"
    )
    pages = apply_by_group_size(
        known_user_impressions,
        ["user_id"],
        build_pages,
        impressions if hot_key_source is None else hot_key_source,
    )
    return skew_aware_join(pages, user_profiles, "user_id").select(
        *USER_DOCUMENTS.columns
    )


def build_updated_documents(
    documents: DataFrame,
    impressions: DataFrame,
    user_profiles: DataFrame,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Rebuild the documents of users with new ``impressions``, matching the result of a full rebuild.

    Profiles come from ``user_profiles``, falling back to the stored profile.
    """
    affected_user_ids = impressions.select("user_id").distinct()
    stale_documents = skew_aware_join(
        documents, affected_user_ids, "user_id", "left_semi"
    )
    stored_impressions = (
        flatten_impressions(stale_documents)
        .withColumn("src_order", col("position") + _MIN_SRC_ORDER)
        .drop("position")
    )
    stored_profiles = (
        stale_documents.filter("page = 0")
        .select(*PROFILE_COLUMNS)
        .join(user_profiles, "user_id", "left_anti")
    )
    return build_documents(
        stored_impressions.unionByName(impressions),
        user_profiles.unionByName(stored_profiles),
        page_size,
    )


def explode_impressions(documents: DataFrame) -> DataFrame:
    """Return one row per impression, with its user id, session id, session position and ``impression`` struct."""
    return (
        documents.select("user_id", inline("sessions"))
        .select(
            "user_id",
            "session_id",
            "first_position",
            posexplode("impressions").alias("index", "impression"),
        )
        .selectExpr(
            "user_id", "session_id", "first_position + index AS position", "impression"
        )
    )


def flatten_impressions(documents: DataFrame) -> DataFrame:
    """Return the output of ``explode_impressions`` with the ``impression`` struct flattened into columns."""
    return explode_impressions(documents).select(
        "user_id", "session_id", "position", "impression.*"
    )


def summarise_documents(documents: DataFrame) -> DataFrame:
    """Return one row per user with the profile, activity counts, first and last session ids, and last seen time."""
    page_summaries = documents.selectExpr(
        *PROFILE_COLUMNS,
        "size(filter(sessions, s -> s.first_position = 1)) AS sessions",
        "aggregate(sessions, 0L, (n, s) -> n + size(s.impressions)) AS impressions",
        "aggregate(sessions, 0L, (n, s) -> n + size(filter(s.impressions, i -> i.was_clicked))) AS clicks",
        "sessions[0].session_id AS first_session_id",
        "element_at(sessions, -1).session_id AS last_session_id",
        "array_max(transform(sessions, s -> element_at(s.impressions, -1).ts)) AS last_seen",
    )
    return page_summaries.groupBy(*PROFILE_COLUMNS).agg(
        *sums("sessions", "impressions", "clicks"),
        F.min("first_session_id").alias("first_session_id"),
        F.max("last_session_id").alias("last_session_id"),
        F.max("last_seen").alias("last_seen"),
    )
