"""Normalise exported rows into warehouse rows: parse strings, assign surrogate keys and resolve names to ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from adtally.functions import targeting
from adtally.functions.text import (
    empty_strings_to_null,
    split_comma_separated,
    parse_boolean,
)
from adtally.functions.times import parse_date, parse_time
from adtally.operators.skew import (
    first_per_key,
    skew_aware_join,
    with_global_row_number,
    salted_lookup,
)
from adtally.operators.validation import exceeds_max_length

# Number of independent, interleaved sequences used to assign ids to new names.
ID_SEQUENCES = 1024


def parse_campaign_targeting(
    raw_campaigns: DataFrame, countries: Sequence[str] = targeting.COUNTRIES
) -> DataFrame:
    """Parse the targeting criteria into ``age_min``, ``age_max``, ``country`` and an ``interests`` array."""
    return raw_campaigns.withColumns(
        {
            "age_min": targeting.age_min("targeting_criteria"),
            "age_max": targeting.age_max("targeting_criteria"),
            "country": targeting.country("targeting_criteria", countries),
            "interests": targeting.interests("targeting_criteria", countries),
        }
    )


def clean_events(raw_events: DataFrame) -> DataFrame:
    """Add the timestamps ``ts`` and ``click_ts`` and parse ``was_clicked`` as a boolean. No rows are dropped.

    ``bad_time`` distinguishes an unparseable event time from a missing one.
    """
    return (
        empty_strings_to_null(raw_events)
        .withColumns(
            {
                "ts": parse_time("event_time"),
                "click_ts": parse_time("click_time"),
                "was_clicked": parse_boolean("was_clicked"),
            }
        )
        .withColumn("bad_time", isnotnull("event_time") & isnull("ts"))
    )


def extract_advertiser_names(
    raw_events: DataFrame, raw_campaigns: DataFrame
) -> DataFrame:
    """Return the advertiser names from events and campaigns, including duplicates."""
    return raw_events.select("advertiser_name").union(
        raw_campaigns.select("advertiser_name")
    )


def extract_location_names(raw_events: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Return the location names from events and users, including duplicates. Targeted countries are not extracted."""
    return raw_events.select("location_name").union(raw_users.select("location_name"))


def interest_names(raw_users: DataFrame, raw_campaigns: DataFrame) -> DataFrame:
    """Return the interest names from user interest lists and campaign targeting, including duplicates."""
    return _explode_user_interests(raw_users).union(
        _explode_campaign_interests(raw_campaigns)
    )


def build_new_dimension_rows(
    candidate_names: DataFrame, stored: DataFrame
) -> DataFrame:
    """Build rows for the valid names missing from ``stored``, a dimension table of id and name.

    Each name is hashed to one of many id sequences, so ids are assigned in parallel. New ids are
    deterministic and greater than the stored ones, but not contiguous.
    """
    id_col, name_col = stored.columns
    sequence_id = pmod(xxhash64(name_col), lit(ID_SEQUENCES))
    row_index = (
        row_number()
        .over(Window.partitionBy(sequence_id).orderBy(name_col))
        .cast("long")
        - 1
    )
    new_id = row_index * ID_SEQUENCES + sequence_id + (_get_max_id(stored, id_col) + 1)
    return (
        candidate_names.filter((col(name_col) != "") & ~exceeds_max_length(name_col))
        .select(name_col)
        .transform(absent_from, stored)
        .select(new_id.alias(id_col), name_col)
    )


def absent_from(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` not in ``stored``. Duplicates are combined map-side before a single shuffle."""
    combined = rows.withColumn("_stored", lit(False)).union(
        stored.select(*rows.columns, lit(True))
    )
    return (
        combined.groupBy(*rows.columns)
        .agg(F.max("_stored").alias("_stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )


def build_user_rows(accepted_users: DataFrame, locations: DataFrame) -> DataFrame:
    """Build rows for the user table. An unknown location becomes null."""
    return accepted_users.join(locations, "location_name", "left").select(
        "user_id",
        "age",
        "gender",
        "location_id",
        parse_date("signup_date").alias("signup_date"),
    )


def with_campaign_ids(accepted_campaigns: DataFrame, stored: DataFrame) -> DataFrame:
    """Assign consecutive ids in file order, starting after the maximum id in ``stored``."""
    numbered_campaigns = with_global_row_number(
        accepted_campaigns, ["src_order"], "campaign_id"
    )
    return numbered_campaigns.withColumn(
        "campaign_id", col("campaign_id") + _get_max_id(stored, "campaign_id")
    )


def build_campaign_rows(
    numbered_campaigns: DataFrame, advertisers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build rows for the campaign table. An unknown advertiser or targeted country becomes null."""
    return (
        parse_campaign_targeting(numbered_campaigns)
        .join(advertisers, "advertiser_name", "left")
        .join(
            locations.withColumnRenamed("location_name", "country"), "country", "left"
        )
        .select(
            "campaign_id",
            "advertiser_id",
            "campaign_name",
            parse_date("campaign_start_date").alias("start_date"),
            parse_date("campaign_end_date").alias("end_date"),
            "budget",
            "remaining_budget",
            col("age_min").alias("targeting_age_min"),
            col("age_max").alias("targeting_age_max"),
            col("location_id").alias("targeting_location_id"),
            "ad_slot_size",
        )
    )


def find_new_user_interests(
    raw_users: DataFrame,
    users: DataFrame,
    interests: DataFrame,
    stored_pairs: DataFrame,
) -> DataFrame:
    """Return the new pairs of a known user and a known interest, using all raw user rows, even rejected ones."""
    pairs = (
        _explode_user_interests(raw_users, "user_id")
        .join(interests, "interest_name")
        .select("user_id", "interest_id")
    )
    return skew_aware_join(
        absent_from(pairs, stored_pairs),
        users.select("user_id"),
        "user_id",
        "left_semi",
    )


def campaign_interests(
    raw_campaigns: DataFrame, interests: DataFrame, campaign_key: str
) -> DataFrame:
    """Pair each campaign row, identified by the ``campaign_key`` column, with each known interest that it targets."""
    return (
        _explode_campaign_interests(raw_campaigns, campaign_key)
        .join(interests, "interest_name")
        .select(campaign_key, "interest_id", "interest_name")
    )


def campaign_ids_by_name(campaigns: DataFrame) -> DataFrame:
    """Map each campaign name to the id its events are attributed to, using the highest id for duplicate names."""
    return campaigns.groupBy("campaign_name").agg(
        F.max("campaign_id").alias("campaign_id")
    )


def get_latest_campaign_rows(raw_campaigns: DataFrame) -> DataFrame:
    """Return the latest exported row for each campaign name."""
    named_campaigns = empty_strings_to_null(raw_campaigns).filter(
        "campaign_name IS NOT NULL"
    )
    return first_per_key(named_campaigns, ["campaign_name"], [desc("src_order")])


def resolve_campaigns(raw_events: DataFrame, raw_campaigns: DataFrame) -> DataFrame:
    """Join each event to its exported campaign, replacing the event's advertiser with the campaign's.

    Unmatched events are kept and flagged as ``skipped``.
    """
    campaigns = get_latest_campaign_rows(raw_campaigns).select(
        "campaign_name", col("src_order").alias("campaign_src_order"), "advertiser_name"
    )
    events = empty_strings_to_null(raw_events).drop("advertiser_name")
    resolved_events = salted_lookup(
        events, campaigns, "campaign_name", "left", unique="src_order"
    )
    return resolved_events.withColumn("skipped", isnull("campaign_src_order"))


def select_valid_campaign_events(
    raw_events: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return the parsed events that have a valid timestamp and match a stored campaign, with its ``campaign_id``."""
    timestamped_events = clean_events(raw_events).filter("ts IS NOT NULL")
    return salted_lookup(
        timestamped_events,
        campaign_ids_by_name(campaigns),
        "campaign_name",
        "inner",
        "src_order",
        raw_events,
    )


def select_new_records(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the first row by ``src_order`` for each non-null ``key`` that is not in ``stored``."""
    deduplicated = first_per_key(rows.filter(isnotnull(key)), [key], ["src_order"])
    # An anti join would be pushed down below the deduplication and would have to process every duplicate.
    joined = deduplicated.join(
        stored.select(key, lit(True).alias("_stored")), key, "left"
    )
    return joined.filter("_stored IS NULL").drop("_stored")


def _explode_user_interests(raw_users: DataFrame, *keep_cols: str) -> DataFrame:
    return raw_users.select(
        *keep_cols,
        explode(split_comma_separated("interest_list")).alias("interest_name"),
    )


def _explode_campaign_interests(raw_campaigns: DataFrame, *keep_cols: str) -> DataFrame:
    distinct_interests = array_distinct(targeting.interests("targeting_criteria"))
    return raw_campaigns.select(
        *keep_cols, explode(distinct_interests).alias("interest_name")
    )


def _get_max_id(stored: DataFrame, id_col: str) -> int:
    return stored.agg(F.max(id_col)).first()[0] or 0
