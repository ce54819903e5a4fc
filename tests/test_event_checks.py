"""Tests that event validation shuffles only potentially invalid events and gives the same results as plain joins."""

from __future__ import annotations

from adtally.operators import skew, validation
from adtally.sources.scratch import stash
from adtally.tables import AD_EVENTS, RAW_EVENTS
from tests.builders import make_dataframe, tuples

REJECTION_CASES = [
    (dict(event_id="e1"), "duplicate_id"),
    (dict(event_id="old"), "already_stored"),
    (dict(event_id="late", user_id=99), "unknown_user"),
    (dict(event_id="late"), ""),
    (dict(event_id="a", campaign_name="Other"), "unknown_campaign"),
    (
        dict(event_id=None, campaign_name="", user_id=None),
        "missing_id,unknown_campaign,unknown_user",
    ),
    (dict(event_id="b", ad_cost="-1"), "negative_amount"),
]
EVENT_CASES = [(dict(event_id=f"e{i}"), "") for i in range(500)] + REJECTION_CASES


def assert_rejection_reasons(spark) -> None:
    events = make_dataframe(
        spark,
        RAW_EVENTS,
        [dict(campaign_name="Spring", user_id=1) | row for row, _ in EVENT_CASES],
    )
    campaigns = spark.createDataFrame([("Spring",)], "campaign_name string")
    stored_events = make_dataframe(
        spark, AD_EVENTS, [dict(event_id="old"), dict(event_id="older")]
    )
    validated = validation.check_events(
        events, campaigns, spark.range(3).toDF("user_id"), stored_events
    )
    assert tuples(validated, "src_order", "reasons") == [
        (i, reasons) for i, (_, reasons) in enumerate(EVENT_CASES, 1)
    ]


def test_only_potentially_invalid_events_reach_shuffle_join(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    join_input_counts = []

    def counting_lookup(events, *args, **kwargs):
        join_input_counts.append(events.count())
        return skew.salted_lookup(events, *args, **kwargs)

    monkeypatch.setattr(validation, "salted_lookup", counting_lookup)
    assert_rejection_reasons(spark)
    assert max(join_input_counts) < 10


def test_saturated_bloom_filter_does_not_change_validation_results(spark, monkeypatch):
    monkeypatch.setattr(skew, "SIEVE_BITS", 8)
    assert_rejection_reasons(spark)


def test_tables_and_scratch_files_use_zstd_compression(spark, store):
    store.replace(
        AD_EVENTS, make_dataframe(spark, AD_EVENTS, [dict(ts="2024-11-01 10:00:00")])
    )
    files = store.read(AD_EVENTS).inputFiles() + stash(spark.range(1)).inputFiles()
    assert {file.split(".")[-2] for file in files} == {"zstd"}
