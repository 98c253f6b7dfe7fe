"""Value cases of the tolerant conversions, run with ANSI mode on and off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.functions import casts
from paddock.functions.markers import normalize_nulls


def _eval(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_as_int(spark, ansi):
    vals = ["7", "10.0", "1.5", "-1.9", ".5", "1e2", "3000000000", "abc", "", None, " 12 ", "+3", "-0.5", "5.", "\\N"]
    assert _eval(spark, casts.as_int, vals) == [7, 10, 1, -1, 0, None, None, None, None, None, 12, 3, 0, 5, None]


def test_as_bigint_range(spark, ansi):
    assert _eval(spark, casts.as_bigint, ["3000000000", "99999999999999999999"]) == [3000000000, None]


def test_as_double(spark, ansi):
    got = _eval(spark, casts.as_double, ["26.898", "1e2", "NaN", "16:44.718", "abc", None, " 3 ", "Infinity", "1.0d", "\\N"])
    assert got[:2] == [26.898, 100.0]
    assert got[2] != got[2]
    assert got[3:] == [None, None, None, 3.0, None, None, None]


def test_as_date(spark, ansi):
    got = _eval(spark, casts.as_date, ["1896-12-28", "2020-1-5", "2020-01-05 10:00:00", "2020", "2021-02-30", "\\N", "junk", None,
                                        "2020-01-05 junk", "2020-05", "2020-01-05T10:00"])
    assert got == [dt.date(1896, 12, 28), dt.date(2020, 1, 5), dt.date(2020, 1, 5), dt.date(2020, 1, 1), None, None, None, None,
                   None, None, dt.date(2020, 1, 5)]


def test_as_timestamp_is_utc_midnight(spark, ansi):
    df = spark.createDataFrame([("1896-12-28",), ("1:38.109",), ("12:30:00",), ("2001-02-03 04:05:06",), ("1500-03-01",)], "t string")
    got = [r[0] for r in df.select(F.unix_micros(casts.as_timestamp("t"))).collect()]
    assert got[0] == (dt.date(1896, 12, 28) - dt.date(1970, 1, 1)).days * 86_400_000_000
    assert got[1] is None and got[2] is None
    assert got[3] == int(dt.datetime(2001, 2, 3, 4, 5, 6, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got[4] == (dt.date(1500, 3, 1) - dt.date(1970, 1, 1)).days * 86_400_000_000


def test_clock(spark, ansi):
    df = spark.createDataFrame([("17:05:23",), ("9:00:00",), ("25:00:00",), ("1:38.109",), ("\\N",), (None,), ("23:59:59",)], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(casts.clock_to_timestamp("t"))).collect()]
    assert got == [17 * 3600 + 5 * 60 + 23, 9 * 3600, None, None, None, None, 86399]


def test_clock_on_date(spark, ansi):
    df = spark.createDataFrame([(dt.date(2020, 7, 3), "9:05:01"), (None, "9:00:00"), (dt.date(2020, 7, 3), "24:00:00")], "d date, t string")
    got = [r[0] for r in df.select(casts.clock_on_date("d", "t")).collect()]
    assert got == [dt.datetime(2020, 7, 3, 9, 5, 1), None, None]


def test_elapsed_millis(spark, ansi):
    vals = ["26.898", "1:38.109", "16:44.718", "1:02:03.456", "abc", "-1.9", "\\N", None, "21:37.123", "26.9",
            "99999999999999999999:00.000", "1:2:3:4.000", "0.000", "1:5.123", "1:99.000", "1:2:03.456"]
    assert _eval(spark, casts.elapsed_millis, vals) == [26898, 98109, 1004718, 3723456, None, None, None, None, 1297123, None, None, None, 0, None, None, None]


def test_normalize_nulls_exact_cells_only(spark):
    df = spark.createDataFrame([("\\N", "x\\N", " \\N", 1), ("a", "\\N ", None, 2)], "a string, b string, c string, n int")
    out = normalize_nulls(df)
    assert out.schema == df.schema
    assert [tuple(r) for r in out.collect()] == [(None, "x\\N", " \\N", 1), ("a", "\\N ", None, 2)]
    assert [tuple(r) for r in normalize_nulls(out).collect()] == [tuple(r) for r in out.collect()]
