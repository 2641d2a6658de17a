"""Scalar conversions on made-up edge values."""

import datetime as dt

from pyspark.sql import functions as F

from lakestar.functions import compact_to_date, sas_to_date, strip_field, to_int_code
from lakestar.sources.lookups import text_to_int


def _one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_sas_days_to_date(spark):
    values = [0.0, 3653.0, 20545.9, -1.5, 23146.0, None, float("nan"), float("inf"), 3e9]
    got = [r.d for r in _one_column(spark, values, "double").select(sas_to_date("x").alias("d")).collect()]
    assert got == [
        dt.date(1960, 1, 1),
        dt.date(1970, 1, 1),
        dt.date(2016, 4, 1),
        dt.date(1959, 12, 31),
        dt.date(2023, 5, 16),
        None,
        None,
        None,
        None,
    ]


def test_codes_to_int_truncates_and_nulls_bad_values(spark):
    values = [2.9, -1.5, -2.9, None, float("nan"), 3e9, -3e9, 2147483647.9, float("-inf")]
    got = [r.i for r in _one_column(spark, values, "double").select(to_int_code("x").alias("i")).collect()]
    assert got == [2, -1, -2, None, None, None, None, 2147483647, None]


def test_parse_compact_date(spark):
    values = ["20160401", "20160231", "2016041", "junk", "00000000", None, " 20160401", "2016-04-01", "201604011"]
    got = [r.d for r in _one_column(spark, values, "string").select(compact_to_date("x").alias("d")).collect()]
    assert got == [dt.date(2016, 4, 1)] + [None] * 8


def test_conversions_work_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(float("nan"), "20160231")], "x double, s string")
        row = df.select(to_int_code("x").alias("i"), compact_to_date("s").alias("d")).first()
        assert row.i is None and row.d is None
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_strip_field(spark):
    values = ["  'abc' ", "\tx\t", "   ", "'", 'a "b" c', None, "  ÑuÑoa  "]
    got = [r.s for r in _one_column(spark, values, "string").select(strip_field("x").alias("s")).collect()]
    assert got == ["abc", "x", None, None, 'a "b" c', None, "ÑuÑoa"]


def test_text_to_int(spark):
    values = [" 1", "+5", "-7 ", "1.0", "x", "99999999999", "", None]
    got = [r.i for r in _one_column(spark, values, "string").select(text_to_int(F.col("x")).alias("i")).collect()]
    assert got == [1, 5, -7, None, None, None, None, None]
