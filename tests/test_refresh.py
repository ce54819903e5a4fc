"""Tests for incrementally refreshing stored time series from raw event exports."""

from __future__ import annotations

from datetime import date

import pytest

from adtally.operators import rollups
from adtally.plans.rollups import (
    load_daily_rollups,
    refresh_campaign_days,
    upsert_engagement_history,
)
from adtally.sources.store import Store
from adtally.tables import (
    AD_EVENTS,
    CAMPAIGN_DAILY,
    CAMPAIGNS,
    ENGAGEMENT_HISTORY,
    RAW_EVENTS,
)
from tests.builders import make_dataframe, tuples


def make_stored_events(spark, **days: int):
    rows = [
        dict(event_id=event_id, campaign_id=1, user_id=1, ts=f"2024-11-0{day} 10:00:00")
        for event_id, day in days.items()
    ]
    return make_dataframe(spark, AD_EVENTS, rows)


def make_raw_clicks(spark, **days: int):
    click = dict(campaign_name="Spring", user_id=1, was_clicked="true")
    rows = [
        dict(click, event_id=event_id, event_time=f"2024-11-0{day} 10:00:00")
        for event_id, day in days.items()
    ]
    return make_dataframe(spark, RAW_EVENTS, rows)


@pytest.fixture
def loaded(spark, store) -> Store:
    campaigns = make_dataframe(
        spark, CAMPAIGNS, [dict(campaign_id=1, campaign_name="Spring")]
    )
    store.replace_all(
        {AD_EVENTS: make_stored_events(spark, a=1, b=2), CAMPAIGNS: campaigns}
    )
    load_daily_rollups(store, store, [CAMPAIGN_DAILY, ENGAGEMENT_HISTORY])
    return store


def test_refresh_deduplicates_across_exports_and_skips_unaffected_partitions(
    spark, loaded
):
    def refresh(**days: int) -> list[int]:
        return [
            day.day
            for day in refresh_campaign_days(
                loaded, loaded, make_raw_clicks(spark, **days)
            )
        ]

    first_day_files = loaded.read(
        CAMPAIGN_DAILY, last_day=date(2024, 11, 1)
    ).inputFiles()
    assert refresh(a=1, c=2, d=3) == [2, 3]
    assert refresh(a=1, c=2, d=3) == []
    assert refresh(c=1, e=2) == [2]
    with loaded.transaction() as txn:
        txn.append(AD_EVENTS, make_stored_events(spark, d=3))
    assert refresh(f=3) == [3]
    assert tuples(loaded.read(CAMPAIGN_DAILY), "day(event_date)", "impressions") == [
        (1, 1),
        (2, 3),
        (3, 2),
    ]
    assert (
        loaded.read(CAMPAIGN_DAILY, last_day=date(2024, 11, 1)).inputFiles()
        == first_day_files
    )


def test_refresh_recomputes_from_affected_partitions_only(spark, loaded, monkeypatch):
    files, campaign_daily = [], rollups.campaign_daily
    monkeypatch.setattr(
        rollups,
        "campaign_daily",
        lambda df: files.extend(df.inputFiles()) or campaign_daily(df),
    )
    refresh_campaign_days(loaded, loaded, make_raw_clicks(spark, c=2))
    assert {file.split("/")[-2] for file in files if "/ad_events/" in file} == {
        "day=2024-11-02"
    }


def test_engagement_history_upsert_is_idempotent(spark, loaded):
    for _ in range(2):
        upsert_engagement_history(
            loaded, make_raw_clicks(spark, c=2, d=3), loaded.read(CAMPAIGNS)
        )
        history = tuples(
            loaded.read(ENGAGEMENT_HISTORY), "day(event_time)", "ad_clicked"
        )
        assert history == [(1, False), (2, True), (3, True)]
