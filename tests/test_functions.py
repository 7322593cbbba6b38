"""Scalar column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leadforge.functions import (
    age_in_days,
    cast_int,
    cast_timestamp,
    classify_channel,
    elapsed_days,
    instant_to_iso,
    instant_to_millis,
    is_integer_text,
    parse_change_time,
    parse_iso_instant,
    safe_divide,
    weekday_name,
)

UTC = dt.timezone.utc


def _one(spark, ddl, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_classify_channel_first_substring_rule_wins(spark):
    rows = [
        ("Google Ads",), ("  google ",), ("FB Lead Form",), ("facebook lead",), ("TikTok",),
        ("tik tok ad",), ("YouTube",), ("bing ads",), ("plumbing referral",), ("fb_instagram",),
        ("Instagram",), ("Quora",), ("Snapchat",), ("Referral",), ("",), (None,),
    ]
    got = _one(spark, "s string", rows, classify_channel("s"))
    assert got == [
        "Google", "Google", "Facebook", "Facebook", "Tik Tok", "Tik Tok", "YouTube", "Bing", "Bing",
        "Facebook", "Instagram", "Quora", "Snapchat", "Referral", "", None,
    ]


def test_integer_text_rules(spark):
    rows = [("12",), ("-3",), ("+4",), ("",), ("3.0",), (" 5",), ("9223372036854775808",), (None,)]
    assert _one(spark, "s string", rows, is_integer_text("s")) == [True, True, True, False, False, False, False, False]
    assert _one(spark, "s string", [("12",), (None,), ("+4",)], cast_int("s")) == [12, None, 4]
    assert _one(spark, "s string", [("3.0",), ("x",)], cast_int("s", strict=False)) == [None, None]


def test_strict_integer_cast_fails_on_bad_text(spark):
    with pytest.raises(PySparkException):
        spark.createDataFrame([("3.0",)], "s string").select(cast_int("s")).collect()


def test_iso_instants_need_a_zone(spark):
    rows = [
        ("2024-01-01T00:00:00Z",), ("2024-01-01T00:00:00.5+02:00",), ("2024-01-01",),
        ("not-a-date",), ("1704067200000",), (None,),
    ]
    got = _one(spark, "s string", rows, parse_iso_instant("s"))
    assert got[0] == dt.datetime(2024, 1, 1, 0, 0)
    assert got[1] == dt.datetime(2023, 12, 31, 22, 0, 0, 500000)
    assert got[2:] == [None, None, None, None]


def test_strict_timestamp_cast_fails_on_unreadable_text(spark):
    with pytest.raises(PySparkException):
        spark.createDataFrame([("yesterday",)], "s string").select(cast_timestamp("s")).collect()


def test_change_time_epoch_and_iso_agree(spark):
    rows = [("1704067200000",), ("2024-01-01T00:00:00Z",), ("2024-01-01T01:00:00+01:00",), ("",), ("abc",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(parse_change_time("s").alias("t"))
    out = df.select("t", instant_to_millis("t").alias("ms"), instant_to_iso("t").alias("iso")).collect()
    assert {r["ms"] for r in out[:3]} == {1704067200000}
    assert out[0]["iso"] == "2024-01-01T00:00:00.000Z"
    assert [r["t"] for r in out[3:]] == [None, None, None]


def test_days_between_instants_and_dates(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23, 0, tzinfo=UTC), dt.datetime(2024, 1, 2, 1, 0, tzinfo=UTC)),
         (dt.datetime(2024, 1, 1, 23, 0, tzinfo=UTC), dt.datetime(2023, 12, 31, 11, 0, tzinfo=UTC)),
         (dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC), None)],
        "a timestamp, b timestamp",
    )
    # 23:00 -> 01:00 next day is 0 whole 24-hour periods but 1 calendar day.
    assert [r[0] for r in df.select(elapsed_days("a", "b")).collect()] == [0, -1, None]
    assert [r[0] for r in df.select(age_in_days("a", "2024-01-02")).collect()] == [1, 1, 1]
    assert [r[0] for r in df.select(weekday_name("a")).collect()][0] == "Monday"


def test_safe_divide_nulls(spark):
    df = spark.createDataFrame([(1, 2), (1, 0), (None, 1), (3, None)], "a long, b long")
    assert [r[0] for r in df.select(safe_divide("a", "b")).collect()] == [0.5, None, None, None]


def test_count_if_is_zero_when_nothing_matches(spark):
    from leadforge.functions import count_if

    df = spark.createDataFrame([("a",), (None,)], "s string")
    assert df.agg(count_if(F.col("s") == "z")).collect()[0][0] == 0


def test_row_digest_separates_rows_that_differ_anywhere(spark):
    from leadforge.operators.relational import row_digest

    t0 = dt.datetime(2024, 1, 1, 0, 0, 0, 1, tzinfo=UTC)
    t1 = dt.datetime(2024, 1, 1, 0, 0, 0, 2, tzinfo=UTC)
    rows = [("a", None, t0), ("a", None, t0), ("a", "", t0), (None, "a", t0), ("a", None, t1), ("a", None, None)]
    df = spark.createDataFrame(rows, "x string, y string, t timestamp")
    digests = [r[0] for r in df.select(row_digest(df)).collect()]
    assert digests[0] == digests[1]
    assert len(set(digests)) == 5
