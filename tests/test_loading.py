"""Tests for dimension surrogate key assignment and pre-load validation of exports."""

from __future__ import annotations

from pathlib import Path

import pytest

from adtally.operators import normalize
from adtally.operators.validation import RejectedRowsError
from adtally.plans import screening
from adtally.queries import loading
from adtally.queries.sql_parts import (
    EXPORTED_CAMPAIGNS_CTE,
    EXPORTED_EVENTS_CTE,
    EXPORTED_USERS_CTE,
)
from adtally.sources.csv_exports import Exports
from adtally.sources.folder import ParquetFolder
from adtally.tables import ADVERTISERS
from tests.builders import make_dataframe, tuples
from tests.comparison import fetch_rows


@pytest.mark.parametrize("data_dir", ["small", "odd"], indirect=True)
@pytest.mark.parametrize(
    ("query", "table", "name", "sources", "limit"),
    [
        (
            loading.dim_advertisers,
            "advertisers",
            "advertiser_name",
            ("events", "campaigns"),
            100,
        ),
        (loading.dim_locations, "locations", "location_name", ("events", "users"), 100),
        (
            loading.dim_interests,
            "interests",
            "unnest(interest_names)",
            ("users", "campaigns"),
            50,
        ),
    ],
    ids=["advertisers", "locations", "interests"],
)
def test_dimensions_assign_new_surrogate_keys_and_preserve_existing(
    spark, data_dir, query, table, name, sources, limit
):
    names_sql = " UNION ".join(
        f"SELECT {name} FROM exported_{source}" for source in sources
    )
    source_names = fetch_rows(
        data_dir,
        f"WITH {EXPORTED_EVENTS_CTE}, {EXPORTED_USERS_CTE}, {EXPORTED_CAMPAIGNS_CTE} {names_sql}",
    )
    stored_ids = {
        dim_name: dim_id
        for dim_id, dim_name in fetch_rows(data_dir, f"SELECT * FROM {table}")
    }
    rows = tuples(query(spark, data_dir))
    valid_names = [
        dim_name for (dim_name,) in source_names if dim_name and len(dim_name) <= limit
    ]
    assert [row[0] for row in rows] == sorted({*stored_ids, *valid_names})
    assert len({row[1] for row in rows}) == len(rows)
    for dim_name, dim_id, stored_id, is_new in rows:
        assert (stored_id, is_new) == (
            stored_ids.get(dim_name),
            dim_name not in stored_ids,
        )
        assert dim_id > max(stored_ids.values()) if is_new else dim_id == stored_id


def test_new_surrogate_keys_are_independent_of_input_partitioning(spark):
    stored = make_dataframe(
        spark, ADVERTISERS, [dict(advertiser_id=2**40, advertiser_name="name 7")]
    )
    names = spark.range(5000).selectExpr(
        "concat('name ', id % 3000) AS advertiser_name"
    )
    new_rows = normalize.build_new_dimension_rows(names, stored)
    assert tuples(new_rows) == tuples(
        normalize.build_new_dimension_rows(names.repartition(3), stored)
    )
    assert new_rows.select("advertiser_id").distinct().count() == 2999
    assert normalize.build_new_dimension_rows(names, stored.union(new_rows)).isEmpty()


def test_accepted_and_rejected_events_reconcile_with_raw_export(spark, store, odd_dir):
    tables = ParquetFolder(spark, odd_dir)
    exports = Exports.from_tables(tables)
    screening.screen_events(store, exports, tables)
    accepted = screening.read_by_outcome(
        store, screening.SCREENED_EVENTS, screening.ACCEPTED
    )
    rejected = screening.read_by_outcome(
        store, screening.SCREENED_EVENTS, screening.REJECTED
    )
    assert set(accepted.inputFiles()).isdisjoint(rejected.inputFiles())
    combined = accepted.union(rejected).drop("reasons", "outcome")
    assert tuples(combined) == [
        tuple(None if value == "" else value for value in row)
        for row in tuples(exports.events)
    ]


def test_strict_validation_fails_before_any_write(spark, store, odd_dir):
    tables = ParquetFolder(spark, odd_dir)
    exports = Exports.from_tables(tables)
    with pytest.raises(RejectedRowsError, match="long_device"):
        screening.screen_events(store, exports, tables, strict=True)
    with pytest.raises(RejectedRowsError, match="long_slot"):
        screening.screen_users_and_campaigns(
            store, exports.users.limit(0), exports.campaigns, strict=True
        )
    assert not Path(store.root).exists()


def test_resolve_event_campaigns_returns_inserted_and_skipped_counts(
    spark, store, odd_dir
):
    exports = Exports.from_tables(ParquetFolder(spark, odd_dir))
    counts = screening.resolve_event_campaigns(store, exports.events, exports.campaigns)
    expected = dict(
        fetch_rows(
            odd_dir,
            f"SELECT skipped, count(*) FROM ({loading.FACT_EVENTS_SQL}) GROUP BY 1",
        )
    )
    assert {False: counts.inserted, True: counts.skipped} == expected
