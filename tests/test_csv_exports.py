"""Tests for the CSV readers. All input lines, including the deliberately malformed ones, are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from decimal import Decimal
from pathlib import Path

import pytest

from adtally.operators import skew
from adtally.plans.screening import screen_event_files
from adtally.sources.csv_exports import (
    EVENT_FIELDS,
    USER_HEADER,
    MissingColumnError,
    read_events_csv,
    read_users_csv,
)
from adtally.tables import MALFORMED_LINES
from tests.builders import tuples

USERS = ",".join(USER_HEADER)


def make_event_line(event_id: str, **fields: str) -> str:
    return ",".join(
        {"event_id": event_id, **fields}.get(name, "") for name in EVENT_FIELDS
    )


def write(path: Path, *lines: str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def test_malformed_event_lines_are_quarantined_with_error_reason(store, tmp_path):
    expected_errors = {
        make_event_line("long") + ",": "too_many_fields",
        'open,"Acme, Ltd,Spring': "unclosed_quote",
        'escaped,"Acme""': "unclosed_quote",
        make_event_line("guest", user_id="guest"): "bad_user_id",
        make_event_line("fraction", user_id="7.0"): "bad_user_id",
        make_event_line("huge", user_id=str(2**63)): "bad_user_id",
        make_event_line("exponent", ad_cost="1e2"): "bad_ad_cost",
        make_event_line("padded", bid_amount=" 1.00"): "bad_bid_amount",
        make_event_line("overflow", ad_revenue="99999999.995"): "bad_ad_revenue",
    }
    write(tmp_path / "in" / "a b+c.csv", '"any, header', *expected_errors, "", "short")
    records = screen_event_files(store, str(tmp_path / "in"))
    assert tuples(records, "event_id", "budget") == [("short", None)]
    quarantine = store.read(MALFORMED_LINES)
    assert dict(tuples(quarantine, "line_text", "fault")) == expected_errors
    assert quarantine.first().file_name.endswith("/in/a b+c.csv")


def test_event_parsing_preserves_text_and_rounds_amounts(spark, tmp_path):
    line = make_event_line(
        "#1",
        advertiser_name='"Bolt, ""Ltd"""',
        campaign_name='5" by 6"" \\',
        device=' "TV" ',
        location_name='""',
        user_id=str(-(2**63)),
        bid_amount="1.005",
        ad_cost='"-1.005"',
    )
    write(tmp_path / "events.csv", "", line, "  ")
    first, blank = (
        read_events_csv(spark, str(tmp_path)).records.orderBy("src_order").collect()
    )
    assert (first.event_id, first.advertiser_name, first.campaign_name) == (
        "#1",
        'Bolt, "Ltd"',
        '5" by 6"" \\',
    )
    assert (first.device, first.location_name, first.user_id) == (
        ' "TV" ',
        None,
        -(2**63),
    )
    assert (first.bid_amount, first.ad_cost) == (Decimal("1.01"), Decimal("-1.01"))
    assert blank.event_id == "  "


@pytest.mark.parametrize(
    ("multiline", "alphabet"), [(False, 'a ,"\\\té#'), (True, 'a ,"\n')]
)
def test_random_text_round_trips_through_python_csv(
    spark, tmp_path, multiline, alphabet
):
    rng = random.Random(0)
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(9)]
        for _ in range(2000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([["header"], *rows])
    (tmp_path / "events.csv").write_text(buffer.getvalue(), encoding="utf-8")
    records = (
        read_events_csv(spark, str(tmp_path), multiline)
        .records.orderBy("src_order")
        .select(EVENT_FIELDS[:9])
    )
    assert [[value or "" for value in record] for record in records.collect()] == rows


@pytest.mark.parametrize("ending", ["", "\r"])
def test_multiline_unclosed_quote_does_not_consume_later_records(
    spark, tmp_path, configure, monkeypatch, ending
):
    configure({"spark.sql.files.maxPartitionBytes": 700})
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 50 if ending else skew.HOT_GROUP_ROWS)
    valid = [make_event_line(f"e{i}") for i in range(100)]
    multiline = ['spans,"one', *["", "and, more"] * 40, 'two ""quoted""",Spring']
    lines = [
        "header",
        'open,"Acme',
        *valid[:50],
        *multiline,
        make_event_line("long") + ",,x",
        'last,"Bolt',
        *valid[50:],
    ]
    write(tmp_path / "events.csv", *[line + ending for line in lines])
    parsed = read_events_csv(spark, str(tmp_path), multiline=True)
    records = parsed.records.orderBy("src_order").collect()
    assert [record.event_id for record in records] == [
        line.split(",")[0] for line in (*valid[:50], "spans", *valid[50:])
    ]
    assert records[50].advertiser_name.split() == [
        "one",
        *["and,", "more"] * 40,
        "two",
        '"quoted"',
    ]
    expected_errors = [
        ("last", "unclosed_quote"),
        ("long", "too_many_fields"),
        ("open", "unclosed_quote"),
    ]
    assert tuples(parsed.malformed, "left(line_text, 4)", "fault") == expected_errors


def test_source_order_is_preserved_across_file_splits_packing_and_compression(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    ids = random.Random(0).sample(range(10**6), 900)
    for dataset, header, template in (
        ("users", USERS, "{},,,,,"),
        ("events", "header", make_event_line("e", user_id="{}")),
    ):
        lines = [template.format(user_id) for user_id in ids]
        write(tmp_path / dataset / "a.csv", header, *lines[:3])
        write(tmp_path / dataset / "b.csv", header, *lines[3:700])
        write(tmp_path / dataset / "c.csv", header)
        write(tmp_path / dataset / "d.csv")
        (tmp_path / dataset / "e.csv.gz").write_bytes(
            gzip.compress("\r\n".join([header, *lines[700:]]).encode())
        )
    users = read_users_csv(spark, str(tmp_path / "users")).records
    assert tuples(users, "src_order", "user_id") == list(enumerate(ids, 1))
    events = read_events_csv(spark, str(tmp_path / "events")).records
    assert [user_id for _, user_id in tuples(events, "src_order", "user_id")] == ids


def test_user_files_can_have_different_column_orders(spark, tmp_path):
    write(
        tmp_path / "a [1].csv",
        "\N{BYTE ORDER MARK}" + USERS,
        '1,30,Male,UK," Chess, Go",2024-01-01',
    )
    write(
        tmp_path / "b %20.csv",
        'SignupDate,Note,Interests,Location,Gender,"Age",UserID',
        ",x,Yoga,USA,Female,41,2",
    )
    write(tmp_path / "c.csv", USERS, "3,old,Male,,,")
    parsed = read_users_csv(spark, str(tmp_path))
    assert tuples(parsed.records.drop("file_name")) == [
        (1, 1, 30, "Male", "UK", " Chess, Go", "2024-01-01"),
        (2, 2, 41, "Female", "USA", "Yoga", None),
    ]
    assert tuples(parsed.malformed, "line_text", "fault") == [
        ("3,old,Male,,,", "bad_age")
    ]


def test_read_fails_if_any_file_lacks_a_required_column(spark, tmp_path):
    write(tmp_path / "a.csv", USERS, "1,30,Male,UK,,")
    write(tmp_path / "b.csv", USERS.replace("Gender", "Sex"), "2,30,Male,UK,,")
    with pytest.raises(MissingColumnError, match="b.csv has no column Gender"):
        read_users_csv(spark, str(tmp_path))


def test_user_lines_with_extra_fields_or_unclosed_quotes_are_malformed(spark, tmp_path):
    write(
        tmp_path / "a.csv",
        USERS,
        "1,30,Male,UK,Chess,Go,2024-01-01",
        '2,30,Male,UK,"Chess',
        "3,30,Male",
    )
    parsed = read_users_csv(spark, str(tmp_path))
    assert tuples(parsed.records, "user_id") == [(3,)]
    assert tuples(parsed.malformed, "fault") == [
        ("too_many_fields",),
        ("unclosed_quote",),
    ]
