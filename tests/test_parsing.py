"""Cell parsing: null tokens, numbers, calendar times, user IDs, rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import parsing as p
from ledgerline.functions.money import ratio_to_cents
from ledgerline.functions.time import floor_hour


def _one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_missing_values_are_null_or_exact_tokens(spark):
    values = [None, "", "NA", "n/a", "None", "null", " NA", "NA ", "na", "0", "x"]
    assert _one_column(spark, values, p.is_missing) == [
        True, True, True, True, True, True, False, False, False, False, False,
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("15", Decimal("15")),
        (" 15 ", Decimal("15")),
        ("+40", Decimal("40")),
        ("-2", Decimal("-2")),
        ("12.0", Decimal("12")),
        ("1e3", Decimal("1000")),
        ("1.", Decimal("1")),
        (".5", Decimal("0.5")),
        ("-0", Decimal("0")),
        ("1,200", None),
        ("ten", None),
        ("12pts", None),
        ("--", None),
        ("", None),
        (None, None),
        ("NaN", None),
        ("inf", None),
        ("0x10", None),
    ],
)
def test_number_grammar(spark, text, expected):
    [value] = _one_column(spark, [text], p.parse_number)
    assert (value is None and expected is None) or value == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-01 10:00:00", dt.datetime(2024, 3, 1, 10)),
        ("2024-03-01T10:05:00.900", dt.datetime(2024, 3, 1, 10, 5)),
        ("2024-03-01 10:59:59.999", dt.datetime(2024, 3, 1, 10, 59, 59)),
        ("2024-03-01 10:00:00+05:00", dt.datetime(2024, 3, 1, 10)),
        ("2024-03-01 10:00:00Z", dt.datetime(2024, 3, 1, 10)),
        ("2024-02-30 10:00:00", None),
        ("2024-02-05 25:00:00", None),
        ("2024-02-05 25:61:00", None),
        ("09/02/2024 20:00", None),
        ("24-02-05 25:00", None),
        (" 2024-03-01 10:00:00", None),
        ("2024-03-01", None),
        ("yesterday", None),
        ("NaT", None),
        (None, None),
    ],
)
def test_calendar_times(spark, text, expected):
    [value] = _one_column(spark, [text], p.parse_date)
    assert value == expected


@pytest.mark.parametrize(
    "text, ok",
    [
        ("ab12cde", True),
        ("AB12CDE", True),
        ("ab12cde\n", False),
        ("ab12cde ", False),
        ("ab12cdef", False),
        ("a123cde", False),
        ("oj١٢bdm", False),  # Arabic-Indic digits
        ("bad_123", False),
        (None, False),
    ],
)
def test_user_id_pattern(spark, text, ok):
    assert _one_column(spark, [text], p.is_valid_user_id) == [ok]


def test_price_label_is_removed_everywhere(spark):
    values = ["PriceInUSD=4.99", "4.99", "PriceInUSD=PriceInUSD=2.99", " PriceInUSD=3.50 ", "PriceInUSD="]
    assert _one_column(spark, values, p.strip_price_label) == ["4.99", "4.99", "2.99", " 3.50 ", ""]


def test_rounding_is_half_up(spark):
    df = spark.createDataFrame([("2.5",), ("12.5",), ("0.004",), ("0.005",), ("1.015",)], "v string")
    rows = df.select(
        p.round_to_integer(p.parse_number("v")).alias("i"), p.round_to_cents(p.parse_number("v")).alias("c")
    ).collect()
    assert [r.i for r in rows] == [3, 13, 0, 0, 1]
    assert [r.c for r in rows] == [Decimal("2.50"), Decimal("12.50"), Decimal("0.00"), Decimal("0.01"), Decimal("1.02")]


def test_ratio_to_cents_exact_half_up(spark):
    rows = [(Decimal("2.01"), 2), (Decimal("0.00"), 0), (Decimal("10.00"), 3), (Decimal("0.05"), 2), (Decimal("1.00"), 8)]
    df = spark.createDataFrame(rows, "a decimal(38,2), n bigint")
    got = [r[0] for r in df.select(ratio_to_cents("a", "n")).collect()]
    assert got == [Decimal("1.01"), Decimal("0.00"), Decimal("3.33"), Decimal("0.03"), Decimal("0.13")]


def test_floor_hour_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2024-03-10 02:30:00",)], "v string").select(
            F.col("v").cast("timestamp_ntz").alias("t")
        )
        assert df.select(floor_hour("t")).first()[0] == dt.datetime(2024, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
