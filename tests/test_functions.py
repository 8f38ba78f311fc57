import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.functions import (
    calendar_week_year,
    half_up_mean_2,
    parse_number,
    parse_utc_timestamp,
    strip_text,
    token,
    week_start,
)


def one(spark, col, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(col(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("raw,expected", [
    ("  x ", "x"), ("\tx\n", "x"), ("　x ", "x"), ("\x1cx ", "x"), ("   ", ""), (None, None),
    ("a  b", "a  b"),
])
def test_strip_text(spark, raw, expected):
    assert one(spark, strip_text, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    (" Mobile  App ", "mobile_app"), ("walk-in", "walk-in"), ("Walk In", "walk_in"), ("web\t", "web"), (None, None),
])
def test_token(spark, raw, expected):
    assert one(spark, token, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("4.0", 4.0), (" 5 ", 5.0), ("-100", -100.0), ("1e2", 100.0), ("3.6", 3.6),
    ("NaN", None), ("five", None), ("", None), ("1,234.50", None), ("1d", None), ("Infinity", None), (None, None),
])
def test_parse_number(spark, raw, expected):
    assert one(spark, parse_number, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("2025-01-01", dt.datetime(2025, 1, 1)),
    ("2025-01-01T10:00:00Z", dt.datetime(2025, 1, 1, 10)),
    ("2025-01-01 10:00:00", dt.datetime(2025, 1, 1, 10)),
    ("2025-01-01T10:00:00.903Z", dt.datetime(2025, 1, 1, 10, 0, 0, 903000)),
    ("2025-01-01T01:00:00+02:00", dt.datetime(2024, 12, 31, 23)),
    ("2025-12-31T22:30:00-05:00", dt.datetime(2026, 1, 1, 3, 30)),
    ("2025-02-30", None), ("31/12/2025", None), ("not a date", None), ("", None), (None, None),
    ("2025-01-01T10:00", None), ("2025-01-01Z", None),
])
def test_parse_utc_timestamp(spark, raw, expected):
    assert one(spark, parse_utc_timestamp, raw) == expected


def test_parse_utc_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one(spark, parse_utc_timestamp, "2025-03-09T07:30:00+00:00") == dt.datetime(2025, 3, 9, 7, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("total,count,expected", [
    (41, 40, 1.03), (41, 10, 4.1), (5, 2, 2.5), (1, 3, 0.33), (2, 3, 0.67), (9, 2, 4.5), (0, 0, None),
])
def test_half_up_mean(spark, total, count, expected):
    df = spark.createDataFrame([(total, count)], "t bigint, n bigint")
    assert df.select(half_up_mean_2("t", "n").alias("r")).first().r == expected


def test_half_up_exhaustive_small(spark):
    pairs = [(s, n) for n in range(1, 41) for s in range(n, 5 * n + 1)]
    df = spark.createDataFrame(pairs, "t bigint, n bigint").select("t", "n", half_up_mean_2("t", "n").alias("r"))
    from decimal import ROUND_HALF_UP, Decimal

    for t, n, r in df.collect():
        exact = (Decimal(t) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r == float(exact), (t, n, r)


@pytest.mark.parametrize("day,monday,iso_year", [
    (dt.date(2025, 12, 29), dt.date(2025, 12, 29), 2026),
    (dt.date(2026, 1, 4), dt.date(2025, 12, 29), 2026),
    (dt.date(2021, 1, 3), dt.date(2020, 12, 28), 2020),
    (dt.date(2025, 6, 15), dt.date(2025, 6, 9), 2025),
])
def test_iso_week(spark, day, monday, iso_year):
    df = spark.createDataFrame([(day,)], "d date")
    r = df.select(week_start("d").alias("m"), calendar_week_year("d").alias("y")).first()
    assert (r.m, r.y) == (monday, iso_year)
