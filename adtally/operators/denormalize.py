"""Denormalise the warehouse tables into one wide row per event, with ids resolved to names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_set, sort_array

from adtally.operators.skew import salted_lookup
from adtally.tables import (
    AD_EVENTS,
    AD_USERS,
    ADVERTISERS,
    CAMPAIGN_INTERESTS,
    CAMPAIGNS,
    INTERESTS,
    LOCATIONS,
    USER_INTERESTS,
    WIDE_EVENTS,
    Table,
)


def wide_events(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per event, enriched with campaign and user attributes. Unmatched ids yield null attributes.

    The campaign and user dimensions are denormalised first, so that the events go through only two joins.
    """
    campaigns = (
        tables[CAMPAIGNS]
        .join(tables[ADVERTISERS], "advertiser_id", "left")
        .join(
            tables[LOCATIONS].toDF("targeting_location_id", "targeted_location"),
            "targeting_location_id",
            "left",
        )
    )
    users = tables[AD_USERS].join(
        tables[LOCATIONS].toDF("location_id", "home_location"), "location_id", "left"
    )
    events = tables[AD_EVENTS]
    for entity, dimension, bridge_table in (
        ("campaign", campaigns, CAMPAIGN_INTERESTS),
        ("user", users, USER_INTERESTS),
    ):
        key = f"{entity}_id"
        interests_col = f"{entity}_interest_list"
        interests_expr = array_join(
            sort_array(collect_set("interest_name")), ","
        ).alias(interests_col)
        interest_lists = (
            tables[bridge_table]
            .join(tables[INTERESTS], "interest_id")
            .groupBy(key)
            .agg(interests_expr)
        )
        events = salted_lookup(
            events,
            dimension.join(interest_lists, key, "full"),
            key,
            "left",
            "event_id",
            tables[AD_EVENTS],
        )
        events = events.fillna("", [interests_col])
    return WIDE_EVENTS.conform(events)
