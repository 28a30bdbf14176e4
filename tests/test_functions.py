"""Edge cases of the column expressions, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from takedown_lens.functions import (
    coerce_number,
    normalise_text,
    null_placeholder,
    parse_identification_time,
    safe_pct,
    strip_text,
    title_case,
    trailing_number,
    truncate_number,
)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strip_removes_tabs_and_no_break_spaces(spark):
    got = _one(spark, strip_text, ["\t a b \xa0", "　x ", "  ", None, "x\n"])
    assert got == ["a b", "x", "", None, "x"]


def test_normalise_lower_cases_and_strips(spark):
    assert _one(spark, normalise_text, [" Meridian CUP\xa0"]) == ["meridian cup"]


def test_placeholders_become_null_only_as_whole_text(spark):
    got = _one(spark, null_placeholder, ["N/A", "", "nan", "NULL", " N/A", "None", "Removed", None, "#N/A N/A"])
    assert got == [None, None, None, None, " N/A", None, "Removed", None, None]


@pytest.mark.parametrize(
    "raw,label",
    [("match-day 3", "Match-Day 3"), ("o'neil 4", "O'Neil 4"), ("md5x 6", "Md5X 6"),
     ("MATCHDAY 12", "Matchday 12"), ("Round of 16 leg", "Round Of 16 Leg"), ("", "")],
)
def test_title_case(spark, raw, label):
    assert _one(spark, title_case, [raw]) == [label]


def test_trailing_number(spark):
    assert _one(spark, trailing_number, ["Matchday 10", "Final", "MD12", "Matchday 99999999999999999999"]) == [
        10, None, 12, None,
    ]


def test_coerce_number_accepts_plain_numbers_only(spark):
    good = _one(spark, coerce_number, [" 12 ", "1e3", "+5", ".5", "5.", "-3.7", "4064.8"])
    assert good == [12.0, 1000.0, 5.0, 0.5, 5.0, -3.7, 4064.8]
    bad = _one(spark, coerce_number, ["1,200", "1.2K", "1d", "0x10", "NaN", "inf", "", "N/A", None, "1e999"])
    assert bad == [None] * 10


def test_truncate_number_toward_zero(spark):
    assert _one(spark, truncate_number, ["12.9", "-3.7", "1e30", "x"]) == [12, -3, None, None]


def test_parse_identification_time(spark):
    values = [
        "2024-01-06", "2024-01-06 10:00", "2024-01-06T10:00:00", "2024-01-06 10:00:00.123456",
        "01/06/2024", "05/01/2024 10:00", "05/01/2024 10:00:30", " 2024-01-06 ",
        "45297.41667", "2024-02-30", "2024-01-06 24:00:00", "2024-1-6", "junk", "N/A", None,
        "13/01/2024", "2024-01-06 10:00:00.1234567",
    ]
    got = _one(spark, parse_identification_time, values)
    d = dt.datetime
    assert got == [
        d(2024, 1, 6), d(2024, 1, 6, 10), d(2024, 1, 6, 10), d(2024, 1, 6, 10, 0, 0, 123456),
        d(2024, 1, 6), d(2024, 5, 1, 10), d(2024, 5, 1, 10, 0, 30), d(2024, 1, 6),
        None, None, None, None, None, None, None, None, None,
    ]


def test_safe_pct_is_zero_on_empty_whole(spark):
    df = spark.createDataFrame([(1, 4), (0, 0), (3, None)], "a bigint, b bigint")
    assert [r[0] for r in df.select(safe_pct(F.col("a"), F.col("b"))).collect()] == [25.0, 0.0, 0.0]
