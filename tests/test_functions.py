"""Parsing and header rules on small rows, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest

from bazaarflow.functions import text


def one(spark, expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr(df["v"]).alias("r")).first().r


@pytest.mark.parametrize(
    "value, expected",
    [("  Riya  ", "Riya"), ("\tA b\n", "A b"), ("   ", None), ("", None), (None, None), ("é ₹", "é ₹")],
)
def test_clean_text(spark, value, expected):
    assert one(spark, text.clean_text, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [("₹1,29,999", 129999), ("₹399.50", 399), ("-12.9", -12), ("N/A", None), ("₹", None),
     ("99999999999", None), (None, None), ("1e3", None)],
)
def test_parse_rupees(spark, value, expected):
    assert one(spark, text.parse_rupees, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [("4.3", 4.3), ("1,234", None), ("N/A", None), ("+2.", 2.0), (".5", 0.5), ("NaN", None), ("1e5", None)],
)
def test_parse_plain_decimal(spark, value, expected):
    assert one(spark, text.parse_plain_decimal, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [("9876543210", 9876543210), ("98765-43210", None), ("+919876543210", None), ("99999999999999999999", None)],
)
def test_parse_digits_bigint(spark, value, expected):
    assert one(spark, text.parse_digits_bigint, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [("1975-02-28", dt.date(1975, 2, 28)), ("1975-02-30", None), ("1975-2-3", None), ("28-02-1975", None)],
)
def test_parse_iso_date(spark, value, expected):
    assert one(spark, text.parse_iso_date, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [
        ("05-03-2023 04.30", dt.datetime(2023, 3, 5, 4, 30)),
        ("2023-03-05 04:30:00", dt.datetime(2023, 3, 5, 4, 30)),
        ("30-02-2023 14.25", None),
        ("5-3-2023 4.30", None),
        ("05-03-2023 24.00", None),
        ("2023-03-05", None),
    ],
)
def test_parse_shop_timestamp(spark, value, expected):
    assert one(spark, text.parse_shop_timestamp, value) == expected


def test_exceeds_length_counts_code_points_and_ignores_trailing_spaces(spark):
    assert one(spark, lambda c: text.exceeds_length(c, 3), "₹é€   ") is False
    assert one(spark, lambda c: text.exceeds_length(c, 3), "₹é€x") is True
    assert one(spark, lambda c: text.exceeds_length(c, 3), None) is False
