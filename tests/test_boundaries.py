"""Boundary tests for each rule, with hand-computed expected results that are independent of the reference SQL."""

from __future__ import annotations

from datetime import date

import pytest

from adtally.queries.catalog import all_queries
from adtally.tables import RAW_CAMPAIGNS, RAW_EVENTS, RAW_USERS, WAREHOUSE_TABLES
from tests.builders import tuples, write_tables

TABLES = {
    table.name: table
    for table in (*WAREHOUSE_TABLES, RAW_EVENTS, RAW_USERS, RAW_CAMPAIGNS)
}


@pytest.fixture
def answer(spark, tmp_path):
    """Return a query runner that takes each input table as a space-separated header followed by its rows."""

    def run_query(query_name: str, *columns: str, **tables: list) -> list[tuple]:
        rows_by_table = {
            TABLES[table]: [dict(zip(header.split(), row)) for row in rows]
            for table, (header, *rows) in tables.items()
        }
        return tuples(
            all_queries()[query_name](spark, write_tables(tmp_path, rows_by_table)),
            *columns,
        )

    return run_query


def test_planned_spend_is_zero_before_start_and_full_budget_after_end(answer):
    campaigns = [
        "campaign_id budget start_date end_date",
        (1, 40, "2024-11-02", "2024-11-05"),
        (2, 9, "2024-11-02"),
    ]
    events = [
        (1, "2024-11-01", 5),
        (1, "2024-11-02", None),
        (1, "2024-11-09", 45),
        (1, None, 7),
        (2, "2024-11-02", 1),
    ]
    columns = [
        "campaign_id",
        "day(day)",
        "running_spend",
        "budget_left",
        "planned_spend",
        "pace",
    ]
    assert answer(
        "budget_pacing",
        *columns,
        campaigns=campaigns,
        ad_events=["campaign_id ts ad_cost", *events],
    ) == [
        (1, 1, 5, 35, 0, None),
        (1, 2, 5, 35, 10, 0.5),
        (1, 9, 50, -10, 40, 1.25),
        (2, 2, 1, 8, None, None),
    ]


def test_end_date_is_inclusive_and_null_date_is_unbounded(answer):
    campaigns = [
        "campaign_id budget remaining_budget end_date",
        (1, 10, 4, "2024-11-05"),
        (2, 10, None, None),
    ]
    events = [
        (1, "1999-01-01", 1),
        (1, "2024-11-05 23:59:59", 2),
        (1, "2024-11-06", 4),
        (1, None, 8),
        (3, None, 16),
    ]
    assert answer(
        "budget_reconciliation",
        campaigns=campaigns,
        ad_events=["campaign_id ts ad_cost", *events],
    ) == [
        (1, 6, 15, 9, 1, 4),
        (2, None, 0, None, 0, 0),
    ]


def test_spend_change_is_null_after_month_gap_and_ties_share_rank(answer):
    events = [
        (1, "2023-12-31", 4, 2, True),
        (1, "2024-01-01", 1, 9, False),
        (1, "2024-03-01", 0, 9, True),
    ]
    assert answer(
        "advertiser_return_on_spend",
        *[
            "advertiser_id",
            "month(month)",
            "return_on_spend",
            "spend_change",
            "spend_rank",
        ],
        advertisers=["advertiser_id advertiser_name", (1, "A"), (2, "B")],
        campaigns=["campaign_id advertiser_id", (1, 1), (2, 2)],
        ad_events=[
            "campaign_id ts ad_cost ad_revenue was_clicked",
            *events,
            (2, "2024-01-31", 1, 3, True),
        ],
    ) == [
        (1, 1, 0, -3, 1),
        (1, 3, None, None, 1),
        (1, 12, 0.5, None, 1),
        (2, 1, 3, None, 1),
    ]


def test_rolling_window_includes_30_days_back_but_not_31(answer):
    assert answer(
        "rolling_top_advertisers",
        campaigns=["campaign_id advertiser_id", (1, 1), (2, 2)],
        ad_events=[
            "campaign_id ts ad_cost",
            (2, "2024-10-01", 5),
            (1, "2024-10-31", 5),
            (1, "2024-11-01", None),
        ],
    ) == [
        (date(2024, 10, 1), 1, 2, 5),
        (date(2024, 10, 31), 1, 1, 5),
        (date(2024, 10, 31), 2, 2, 5),
        (date(2024, 11, 1), 1, 1, 5),
    ]


def test_impression_exactly_24_hours_later_is_within_frequency_cap(answer):
    first_five = [
        (campaign, 1, "2024-11-01 12:00:00", 1)
        for campaign in (1, 2, 3)
        for _ in range(5)
    ]
    sixth = [
        (1, 1, "2024-11-02 12:00:00", 2),
        (2, 1, "2024-11-02 11:59:59", 2),
        (3, 1, "2024-11-01 12:00:00", None),
    ]
    events = ["campaign_id user_id ts ad_cost", *first_five, *sixth]
    assert answer("frequency_cap_excess", ad_events=events) == [
        (1, 6, 0, 0, 0),
        (2, 6, 1, 1, 2),
        (3, 6, 1, 1, 0),
    ]


def test_exposure_ties_break_by_event_id_and_first_click_is_counted_once(answer):
    impressions = [
        ("b", 1, "2024-11-01", True),
        ("a", 1, "2024-11-01", False),
        ("c", 1, "2024-11-02", True),
    ]
    impressions += [("d", 2, "2024-11-03", True), ("e", 2, None, True)]
    events = [
        "campaign_id event_id user_id ts was_clicked",
        *[(1, *event) for event in impressions],
    ]
    assert answer("ctr_by_exposure", ad_events=events) == [
        (1, 2, 1, 1, 50),
        (2, 1, 1, 1, 100),
        (3, 1, 1, 0, 100),
    ]


AUDIENCE = dict(
    campaigns=[
        "campaign_id targeting_age_min targeting_age_max targeting_location_id",
        (1, 20, 30, 1),
        (2, None, 30, None),
        (3, None, None, None),
    ],
    campaign_interests=["campaign_id interest_id", (1, 1), (1, 2)],
    ad_users=[
        "user_id age location_id",
        (1, 20, 1),
        (2, 30, 1),
        (3, 31, 1),
        (4, None, None),
    ],
    user_interests=["user_id interest_id", (1, 1), (1, 2), (2, 2), (3, 1)],
    ad_events=[
        "campaign_id user_id ad_cost",
        *[(campaign, user, 1) for campaign in (1, 2, 3) for user in (1, 1, 3, 4, 9)],
    ],
)


def test_null_criteria_match_all_users_and_null_attributes_fail_non_null_criteria(
    answer,
):
    expected = [(1, 4, 2, 3, 3, 2, 2), (2, 4, 2, 4, 4, 2, 2), (3, 4, 4, 4, 4, 4, 0)]
    assert answer("targeting_compliance", **AUDIENCE) == expected


def test_user_with_two_matching_interests_is_counted_once(answer):
    assert answer("campaign_audience_size", **AUDIENCE) == [
        (1, 2, 1),
        (2, 2, 1),
        (3, 4, 3),
    ]


def test_cube_distinguishes_nulls_from_subtotals_and_counts_distinct_users_across_devices(
    answer,
):
    cube = answer(
        "audience_performance_cube",
        *["level", "age_band", "device", "impressions", "reach"],
        ad_users=[
            "user_id age gender",
            (1, 29, "Male"),
            (2, 30, "Male"),
            (3, None, "Female"),
        ],
        ad_events=[
            "user_id device",
            (1, "TV"),
            (1, None),
            (2, "TV"),
            (3, "TV"),
            (9, "TV"),
        ],
    )
    assert [row for row in cube if row[0] in (3, 6, 7)] == [
        (3, None, None, 1, 1),
        (3, 20, None, 2, 1),
        (3, 30, None, 1, 1),
        (6, None, None, 1, 1),
        (6, None, "TV", 3, 3),
        (7, None, None, 4, 3),
    ]


def test_weeks_start_on_monday_and_cohort_size_includes_inactive_users(answer):
    events = [
        (1, "2024-11-03 23:59:59", True),
        (1, "2024-11-04"),
        (1, "2024-11-10"),
        (4, "2024-11-04", True),
    ]
    assert answer(
        "signup_cohort_activity",
        ad_users=[
            "user_id signup_date",
            (1, "2024-11-30"),
            (2, "2024-11-01"),
            (3, "2024-10-31"),
            (4, None),
        ],
        ad_events=["user_id ts was_clicked", *events],
    ) == [
        (date(2024, 11, 1), date(2024, 10, 28), 2, 1, 1, 0.5),
        (date(2024, 11, 1), date(2024, 11, 4), 2, 1, 0, 0.5),
    ]


def test_click_counts_toward_each_known_interest_and_ties_break_by_lowest_id(answer):
    assert answer(
        "user_top_interests",
        interests=["interest_id interest_name", *enumerate("ABCD", 1)],
        campaign_interests=[
            "campaign_id interest_id",
            *[(1, interest) for interest in range(5)],
            (2, 4),
            (3, 3),
        ],
        user_interests=["user_id interest_id", (1, 2)],
        ad_events=[
            "user_id campaign_id was_clicked",
            (1, 1, True),
            (1, 2, True),
            (1, 3, False),
            (2, 1, False),
        ],
    ) == [(1, 1, 4, "D", 2, False), (1, 2, 1, "A", 1, False), (1, 3, 2, "B", 1, True)]


def test_denormalized_fields_use_null_safe_comparison_with_latest_campaign_row(answer):
    header = "campaign_name advertiser_name ad_slot_size budget"
    events = [
        ("Spring", "Acme", "", "5.00"),
        ("Spring", None, None, 5),
        ("Spring", "acme", None, 6),
        ("Fall",),
    ]
    assert answer(
        "event_campaign_mismatches",
        raw_campaigns=[
            header,
            ("Spring", "Old", "1x1", 1),
            ("Spring", "Acme", None, 5),
        ],
        raw_events=[header, *events],
    ) == [("Spring", "advertiser_name", 3, 2, 2), ("Spring", "budget", 3, 1, 3)]


def test_change_detection_uses_only_latest_export_row_for_existing_keys(answer):
    assert answer(
        "detect_export_changes",
        ad_users=["user_id age gender signup_date", (1, 30, "Male", "2024-01-01")],
        raw_users=[
            "user_id age gender signup_date",
            (1, 99, "Male", "2024-01-01"),
            (1, 30, "Male", "never"),
            (2, 5),
        ],
        ad_events=[
            "event_id device ad_cost ts",
            ("a", "", "0.5", "2024-11-01 10:00:00"),
        ],
        raw_events=[
            "event_id ad_cost event_time was_clicked",
            ("a", 1, "2024-11-01T10:00:00", "TRUE"),
        ],
    ) == [
        ("events", 1, "ad_cost", "a", "0.50", "1.00"),
        ("events", 1, "was_clicked", "a", "false", "true"),
        ("users", 2, "signup_date", "1", "2024-01-01", None),
    ]


def test_denormalized_events_include_interests_of_unknown_users(answer):
    assert answer(
        "denormalize_events",
        *["user_id", "gender", "user_interest_list", "campaign_interest_list"],
        interests=["interest_id interest_name", (1, "chess"), (2, "Yoga")],
        user_interests=["user_id interest_id", (9, 1), (9, 2), (9, 3)],
        ad_users=["user_id gender", (1, "Male")],
        ad_events=["campaign_id user_id", (1, 1), (1, 9)],
    ) == [(1, "Male", "", ""), (9, None, "Yoga,chess", "")]
