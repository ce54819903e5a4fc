"""Result file tests: serialized output and write/read round trips."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import struct

from adtally.sources import results
from adtally.tables import AD_EVENTS
from tests.builders import make_dataframe, tuples

FORMATS = {
    "csv": (results.write_csv, results.read_csv),
    "json": (results.write_json, results.read_json),
    "tuples": (results.write_tuples, results.read_tuples),
}
EVENT = dict(
    event_id="e1", user_id=7, ts="2024-10-06 02:30:00", ad_cost="1.50", was_clicked=True
)


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


@pytest.mark.parametrize(("write", "read"), FORMATS.values(), ids=FORMATS)
def test_round_trip(spark, store, write, read):
    edge_case_strings = [
        'a, "b"',
        " padded ",
        "",
        None,
        "null",
        "None",
        "two\nlines",
        "back\\",
        "(é)",
    ]
    timestamps = dict(ts="0001-01-01 00:00:00", click_ts="2024-11-01 10:00:00.000001")
    df = make_dataframe(
        spark,
        AD_EVENTS,
        [EVENT, timestamps, *[dict(device=text) for text in edge_case_strings]],
    )
    store.export_all({"full": df, "empty": df.limit(0)}, write)
    assert tuples(store.snapshot().read_export("full", read)) == tuples(df)
    assert store.snapshot().read_export("empty", read).isEmpty()


def test_serialized_output_for_each_format(spark, tmp_path):
    df = make_dataframe(spark, AD_EVENTS, [EVENT]).select(
        "user_id", "ts", "ad_cost", "device"
    )
    results.write_csv(df, str(tmp_path / "csv"))
    assert read_output_lines(tmp_path / "csv") == [
        "user_id,ts,ad_cost,device",
        "7,2024-10-06 02:30:00,1.50,",
    ]
    results.write_tuples(df, str(tmp_path / "tuples"))
    assert read_output_lines(tmp_path / "tuples") == [
        '(7, "2024-10-06 02:30:00", 1.50, null)'
    ]
    results.write_json(
        df.select("user_id", struct("ts", "device").alias("impression")),
        str(tmp_path / "json"),
    )
    [line] = read_output_lines(tmp_path / "json")
    assert json.loads(line) == {
        "user_id": 7,
        "impression": {"ts": "2024-10-06 02:30:00", "device": None},
    }


def test_empty_csv_includes_header(spark, tmp_path):
    results.write_csv(
        spark.range(5).filter("id < 0").orderBy("id"), str(tmp_path / "csv")
    )
    assert read_output_lines(tmp_path / "csv") == ["id"]
