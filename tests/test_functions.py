"""Tests for the column expressions, checked against expected values in plain Python."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import Column

from adtally.functions import targeting
from adtally.functions.metrics import rounded_ratio
from adtally.functions.text import split_comma_separated, parse_boolean
from adtally.functions.times import (
    Period,
    as_day,
    parse_date,
    parse_time,
    seconds_between,
    start_of_hour,
)
from adtally.tables import AD_EVENTS, TOTAL_TYPE, Table
from tests.builders import make_dataframe

TEXTS = Table("texts", {"text": "string"})
RATIOS = Table("ratios", {"top": TOTAL_TYPE, "bottom": TOTAL_TYPE})


def assert_evaluates_to(spark, expression: Column, cases: dict) -> None:
    df = make_dataframe(spark, TEXTS, [{"text": text} for text in cases]).select(
        "text", expression
    )
    assert dict(map(tuple, df.collect())) == cases


def test_parse_boolean_matches_only_case_insensitive_true(spark):
    false_inputs = ["1", "yes", " True", "true\n", "", None]
    assert_evaluates_to(
        spark,
        parse_boolean("text"),
        {
            "true": True,
            "TRUE": True,
            "tRuE": True,
            **dict.fromkeys(false_inputs, False),
        },
    )


def test_split_comma_separated_trims_only_unicode_whitespace(spark):
    cases = {
        None: [],
        " , ,": [],
        "b,\ta ,b": ["b", "a", "b"],
        "\N{NO-BREAK SPACE}Van Life\N{IDEOGRAPHIC SPACE}\N{EN QUAD}": ["Van Life"],
        "\N{ZERO WIDTH SPACE}a": ["\N{ZERO WIDTH SPACE}a"],
    }
    assert_evaluates_to(spark, split_comma_separated("text"), cases)


def test_parse_time_returns_null_for_invalid_or_incomplete_timestamps(spark):
    invalid = [
        "2024-11-01",
        "2024-11-01 10:00",
        "2024-11-01 24:00:00",
        "2024-11-01 23:59:60",
        "2023-02-29 10:00:00",
        "0000-01-01 00:00:00",
        "2024-11-01 10:00:00.5",
        "2024-11-01 10:00:00\n",
        " 2024-11-01 10:00:00",
    ]
    valid = {
        text: datetime.fromisoformat(text)
        for text in ("2024-02-29T23:59:59", "2024-10-06 02:30:00")
    }
    assert_evaluates_to(spark, parse_time("text"), {**valid, **dict.fromkeys(invalid)})


def test_parse_date_returns_null_for_invalid_or_incomplete_dates(spark):
    invalid = ["2024", "2024-1-5", "2024-13-01", "2024-11-01 00:00:00", "today"]
    assert_evaluates_to(
        spark,
        parse_date("text"),
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_time_arithmetic_ignores_daylight_saving(spark):
    event = make_dataframe(
        spark,
        AD_EVENTS,
        [dict(ts="2024-10-06 02:30:00", click_ts="2024-10-06 03:30:00.5")],
    )
    hour, delay = event.select(
        start_of_hour("ts"), seconds_between("ts", "click_ts")
    ).first()
    assert (hour, delay) == (datetime(2024, 10, 6, 2), 3600.5)


@pytest.mark.parametrize(("whole_last_day", "inside"), [(False, 2), (True, 4)])
def test_period_ends_at_start_of_last_day_unless_whole_last_day_is_set(
    spark, whole_last_day, inside
):
    times = [
        "10-31 23:59:59",
        "11-01 00:00:00",
        "11-30 00:00:00",
        "11-30 00:00:01",
        "11-30 23:59:59",
        "12-01 00:00:00",
    ]
    events = make_dataframe(
        spark, AD_EVENTS, [dict(ts=f"2024-{time}") for time in times]
    )
    assert (
        events.filter(
            Period(date(2024, 11, 1), date(2024, 11, 30), whole_last_day).holds("ts")
        ).count()
        == inside
    )


@pytest.mark.parametrize(
    "text",
    ["20241001", "2024-10-1", "2024-02-30", "01.10.2024", "", datetime(2024, 10, 1)],
)
def test_as_day_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        as_day(text)


@pytest.mark.parametrize("rounding", [ROUND_HALF_UP, ROUND_HALF_EVEN])
@pytest.mark.parametrize(("places", "times"), [(2, 1), (2, 100), (4, 1)])
def test_rounded_ratio_matches_python_decimal(spark, places, times, rounding):
    rng = random.Random(0)
    pairs = [
        ("23", "160"),
        ("1", "32"),
        ("3", "32"),
        ("2.01", "2"),
        ("-2.01", "2"),
        ("2.01", "-2"),
        ("0", "7"),
    ]
    pairs += [
        ("5000000000000", "1000000000000000.01"),
        ("15000000000000", "999999999999999.99"),
    ]
    pairs += [
        (str(rng.randrange(-9999, 9999) / 100), str(rng.choice([2, 8, 40, 7, 333])))
        for _ in range(300)
    ]
    df = make_dataframe(
        spark,
        RATIOS,
        [dict(top=numerator, bottom=denominator) for numerator, denominator in pairs],
    )
    ratio = rounded_ratio(
        "top", "bottom", places, times=times, half_even=rounding == ROUND_HALF_EVEN
    )
    for numerator, denominator, actual in df.select("*", ratio).collect():
        assert actual == Context(prec=60).divide(
            times * numerator, denominator
        ).quantize(Decimal(10) ** -places, rounding)


def test_rounded_ratio_is_null_for_zero_denominator_or_null_operand(spark):
    df = make_dataframe(
        spark, RATIOS, [dict(top=1, bottom=0), dict(top=1), dict(bottom=1)]
    )
    assert df.filter(rounded_ratio("top", "bottom", 2).isNotNull()).isEmpty()


def test_targeting_is_parsed_into_age_range_country_and_interests(spark):
    cases = {
        "Age 18-35, Sports, USA": (18, 35, "USA", ["Sports"]),
        "Age 25-50, Age 1-2, Travel, France": (25, 50, None, ["Travel", "France"]),
        "Gaming, Agents, India, UK, Gaming": (None, None, "UK", ["Gaming", "Gaming"]),
        "age 18-35, UKulele": (None, None, "UK", ["age 18-35", "UKulele"]),
        "Age 99999999999-040": (None, 40, None, []),
        None: (None, None, None, []),
    }
    columns = [
        parse("text")
        for parse in (
            targeting.age_min,
            targeting.age_max,
            targeting.country,
            targeting.interests,
        )
    ]
    rows = (
        make_dataframe(spark, TEXTS, [{"text": text} for text in cases])
        .select("text", *columns)
        .collect()
    )
    assert {row[0]: row[1:] for row in rows} == cases
