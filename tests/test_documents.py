"""Tests for user documents: nested structure, pagination, and equivalence of upserts to a full rebuild."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from adtally.operators import behavior, documents
from adtally.plans.documents import (
    load_user_documents,
    read_document,
    run_behavior_queries,
    upsert_user_documents,
)
from adtally.queries.behavior import USER_INTERACTIONS_SQL
from adtally.sources.csv_exports import Exports
from adtally.sources.folder import ParquetFolder
from adtally.sources.results import read_json
from adtally.tables import RAW_EVENTS, USER_DOCUMENTS
from tests.builders import make_dataframe, tuples
from tests.comparison import assert_same_rows, fetch_rows


@pytest.fixture
def exports(spark, odd_dir) -> Exports:
    return Exports.from_tables(ParquetFolder(spark, odd_dir))


def build(exports: Exports, page_size: int = documents.PAGE_SIZE):
    impressions = documents.parse_impressions(exports.events)
    return documents.build_documents(
        impressions, documents.build_user_profiles(exports.users), page_size
    )


def test_one_row_per_user_with_sessions_sorted_by_id_and_impressions_by_time(exports):
    rows = build(exports).collect()
    assert len(rows) == len({row.user_id for row in rows})
    for row in rows:
        session_ids = [session.session_id for session in row.sessions]
        assert session_ids == sorted(set(session_ids))
        for session in row.sessions:
            timestamps = [impression.ts for impression in session.impressions]
            assert (
                timestamps == sorted(timestamps) and session.start_time == timestamps[0]
            )
            assert {
                f"{impression.device}_{impression.ts.date()}"
                for impression in session.impressions
            } == {session.session_id}


def test_large_documents_are_paginated_without_data_loss(exports, odd_dir):
    paged = build(exports, page_size=4)
    assert (
        max(
            sum(len(session.impressions) for session in row.sessions)
            for row in paged.collect()
        )
        == 4
    )
    assert_same_rows(
        documents.flatten_impressions(paged).collect(),
        fetch_rows(odd_dir, USER_INTERACTIONS_SQL),
    )
    assert tuples(documents.summarise_documents(paged)) == tuples(
        documents.summarise_documents(build(exports))
    )


def test_pagination_preserves_session_start_time_and_page_order(exports, store):
    load_user_documents(store, exports, page_size=4)
    columns = ["user_id", "session_id", "start_time"]
    paged_sessions = store.read(USER_DOCUMENTS).selectExpr(
        "user_id", "inline(sessions)"
    )
    full_sessions = build(exports).selectExpr("user_id", "inline(sessions)")
    assert set(tuples(paged_sessions, *columns)) == set(tuples(full_sessions, *columns))
    user_id = paged_sessions.filter("start_time < impressions[0].ts").first().user_id
    pages = [row.page for row in read_document(store.snapshot(), user_id).collect()]
    assert len(pages) > 1 and pages == list(range(len(pages)))


@pytest.mark.parametrize("page_size", [4, documents.PAGE_SIZE])
def test_upsert_matches_full_rebuild_and_is_idempotent(exports, store, page_size):
    load_user_documents(
        store,
        replace(exports, events=exports.events.filter("src_order < 2500")),
        page_size,
    )
    later_batch = replace(exports, events=exports.events.filter("src_order >= 2500"))
    folders_before = store.snapshot().folders(USER_DOCUMENTS)
    assert upsert_user_documents(store, later_batch, "later", page_size)
    assert store.snapshot().folders(USER_DOCUMENTS) == folders_before
    assert not upsert_user_documents(store, later_batch, "later", page_size)
    assert tuples(store.read(USER_DOCUMENTS)) == tuples(build(exports, page_size))


def test_upsert_keeps_stored_profile_when_user_is_missing_from_export(exports, store):
    upsert_user_documents(store, exports, "first")
    upsert_user_documents(
        store, replace(exports, users=exports.users.limit(0)), "the same events again"
    )
    actual = tuples(
        documents.summarise_documents(store.read(USER_DOCUMENTS)),
        "user_id",
        "age",
        "interests",
        "impressions",
    )
    assert actual == tuples(
        documents.summarise_documents(build(exports)),
        "user_id",
        "age",
        "interests",
        "2 * impressions",
    )


def test_bounded_hourly_clicks_end_at_anchor_and_group_by_date_and_hour(spark):
    timestamps = [
        "2024-11-12 03:01:36",
        "2024-11-12 03:01:37",
        "2024-11-13 03:01:37",
        "2024-11-13 03:01:38",
    ]
    click = dict(user_id=1, device="TV", was_clicked="true")
    raw_events = make_dataframe(
        spark, RAW_EVENTS, [{**click, "event_time": ts} for ts in timestamps]
    )
    impressions = documents.parse_impressions(raw_events)
    anchor = datetime(2024, 11, 13, 3, 1, 37)
    assert tuples(
        behavior.hourly_campaign_clicks(impressions, anchor), "hour_of_day", "clicks"
    ) == [(3, 3)]
    bounded = tuples(
        behavior.hourly_campaign_clicks(impressions, anchor, bounded=True),
        "hour",
        "clicks",
    )
    assert bounded == [(datetime(2024, 11, 12, 3), 1), (datetime(2024, 11, 13, 3), 1)]


def test_all_user_interactions_are_exported_as_gzipped_json(exports, store, odd_dir):
    load_user_documents(store, exports)
    run_behavior_queries(store, store.snapshot(), datetime(2024, 11, 13))
    exported = store.snapshot().read_export("all_interactions", read_json)
    assert all(file.endswith(".json.gz") for file in exported.inputFiles())
    flattened = exported.select("user_id", "session_id", "position", "impression.*")
    assert_same_rows(flattened.collect(), fetch_rows(odd_dir, USER_INTERACTIONS_SQL))
