"""Strict and lenient readings of report text, on made-up dirty values."""

import datetime as dt

from pyspark.sql import functions as F

from creditlens.functions.parse import (
    clean_userid, finite_double, lenient_double, lenient_long, lookup_id, parse_report_date, strict_int,
)

VALUES = ["12", "+5", " 7 ", "12.5", "12.7", "-3.9", "1e3", "NaN", "Infinity", "1e999", "n/a", "None",
          "", "2147483648", "99999999999999999999", None]


def _eval(spark, expr):
    df = spark.createDataFrame([(v,) for v in VALUES], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_int(spark):
    assert _eval(spark, strict_int) == [12, 5, 7, None, None, None, None, None, None, None, None, None,
                                        None, None, None, None]


def test_finite_double(spark):
    assert _eval(spark, finite_double) == [12.0, 5.0, 7.0, 12.5, 12.7, -3.9, 1000.0, None, None, None,
                                           None, None, None, 2147483648.0, 1e20, None]


def test_lenient_long_truncates_toward_zero(spark):
    assert _eval(spark, lenient_long) == [12, 5, 7, 12, 12, -3, 1000, 0, 0, 0, 0, 0, 0, 2147483648, 0, 0]


def test_lenient_double_defaults(spark):
    assert _eval(spark, lambda c: lenient_double(c, 0.0))[7:13] == [0.0] * 6


def test_dates_padded_unpadded_and_impossible(spark):
    df = spark.createDataFrame([(v,) for v in ["2025-3-7", "2025-03-07", "2025-02-30", "26/02/2026",
                                              "yesterday", "", "2025-003-07", "2024-02-29"]], "v string")
    got = [r[0] for r in df.select(parse_report_date("v")).collect()]
    assert got == [dt.date(2025, 3, 7), dt.date(2025, 3, 7), None, None, None, None, None, dt.date(2024, 2, 29)]


def test_ids(spark):
    df = spark.createDataFrame([("'d-1.a.b'",), ('"x"',), ("plain",), (None,)], "u string")
    got = [tuple(r) for r in df.select(clean_userid("u").alias("c")).select("c", lookup_id("c")).collect()]
    assert got == [("d-1.a.b", "a.b"), ("x", "x"), ("plain", "plain"), (None, None)]
