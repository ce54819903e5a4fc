"""Tests for JDBC reads and writes. Spark's JDBC source is replaced with a fake, so no database is needed."""

from __future__ import annotations

import json
from datetime import date
from functools import reduce

import pytest
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

from adtally import cli
from adtally.sources.jdbc import Database
from adtally.sources.store import Store
from adtally.tables import AD_EVENTS, ADVERTISERS, WAREHOUSE_TABLES
from tests.builders import make_dataframe, tuples

# Placeholder URL that does not point to a real database.
URL = "jdbc:none://nowhere"


class FakeDatabase:
    """Stores the "facts" table as a DataFrame and records each connection's partition from the latest read."""

    def __init__(self, spark) -> None:
        self.facts = AD_EVENTS.empty(spark)
        self.connections = []
        self.database = Database(
            spark, URL, relations={"ad_events": "facts"}, connections=4
        )

    def read(self, url, relation, predicates, properties):
        assert (url, relation, properties["preferTimestampNTZ"]) == (
            URL,
            "facts",
            "true",
        )
        self.connections = list(map(self.facts.where, predicates))
        return reduce(DataFrame.union, self.connections)

    def write(self, rows, url, relation, mode, properties):
        assert (url, relation, mode, properties["numPartitions"]) == (
            URL,
            "facts",
            "append",
            "4",
        )
        self.facts = self.facts.union(rows)


@pytest.fixture
def stand_in(spark, monkeypatch) -> FakeDatabase:
    fake_db = FakeDatabase(spark)
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_db.read)
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda writer, *args: fake_db.write(writer._df, *args)
    )
    return fake_db


def test_appended_rows_round_trip_and_can_be_filtered_by_date(spark, stand_in):
    ts_by_user = {
        3: "2024-10-31 23:59:59",
        -90: "2024-11-01 23:59:59",
        None: "2024-11-02 00:00:00",
    }
    events = make_dataframe(
        spark,
        AD_EVENTS,
        [dict(user_id=user_id, ts=ts) for user_id, ts in ts_by_user.items()],
    )
    database = stand_in.database
    assert database.read(AD_EVENTS).isEmpty()
    database.append(AD_EVENTS, events.select(*reversed(events.columns)))
    assert tuples(database.read(AD_EVENTS)) == tuples(events)
    assert tuples(
        database.read(AD_EVENTS, date(2024, 11, 1), date(2024, 11, 1)), "user_id"
    ) == [(-90,)]
    assert tuples(
        database.read_days(AD_EVENTS, [date(2024, 10, 31), date(2024, 11, 2)]),
        "user_id",
    ) == [(None,), (3,)]


def test_read_partitions_are_balanced_with_clustered_ids_and_a_hot_key(spark, stand_in):
    user_ids = [7] * 200 + [*range(0, 6400, 16), 2**62]
    events = [
        dict(user_id=user_id, campaign_id=i // 3) for i, user_id in enumerate(user_ids)
    ]
    stand_in.database.append(AD_EVENTS, make_dataframe(spark, AD_EVENTS, events))
    assert stand_in.database.read(AD_EVENTS).count() == len(user_ids)
    assert max(partition.count() for partition in stand_in.connections) < 0.3 * len(
        user_ids
    )


def test_cli_export_and_import_round_trip_the_warehouse(spark, tmp_path, monkeypatch):
    relations = {}
    monkeypatch.setattr(
        DataFrameReader, "jdbc", lambda reader, url, name, **kwargs: relations[name]
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, url, name, *args: relations.update({name: writer._df}),
    )
    rows = {
        ADVERTISERS: [dict(advertiser_id=1)],
        AD_EVENTS: [dict(user_id=3, ts="2024-11-01 08:00:00")],
    }
    table_dfs = {
        table: make_dataframe(spark, table, rows.get(table, []))
        for table in WAREHOUSE_TABLES
    }
    Store(spark, f"{tmp_path}/export/tables").replace_all(table_dfs)
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"relations": {"ad_events": "facts"}}))
    for direction in ("export", "import"):
        assert (
            cli.main(
                [
                    "database",
                    f"{tmp_path}/{direction}",
                    direction,
                    URL,
                    "--settings",
                    str(settings_path),
                ]
            )
            == 0
        )
    write_order = list(relations).index
    assert (
        write_order("advertisers")
        < write_order("campaigns")
        < min(write_order("facts"), write_order("campaign_interests"))
    )
    assert (
        write_order("locations")
        < write_order("ad_users")
        < min(write_order("facts"), write_order("user_interests"))
    )
    for table in rows:
        assert tuples(Store(spark, f"{tmp_path}/import/tables").read(table)) == tuples(
            table_dfs[table]
        )
