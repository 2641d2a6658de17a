"""Forecast arrivals per port and day from the four weeks before.

A port's level is its arrivals in those weeks; how they spread over the week is taken from all ports
together, so that small ports do not repeat the chance of single days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS = 4


def learn_pattern(fact: DataFrame, first: dt.date) -> DataFrame:
    """port_code, weekday, expected_arrivals for the days from ``first`` on; every port of ``fact`` is in it."""
    recent = F.coalesce(F.col("arr_date").between(F.lit(first - dt.timedelta(7 * WEEKS)), F.lit(first - dt.timedelta(1))), F.lit(False))
    ports = fact.groupBy("port_code").agg(F.count_if(recent).alias("n"))
    week = fact.where(recent).groupBy(F.weekday("arr_date").alias("weekday")).agg(F.count(F.lit(1)).alias("on_day"))
    # Seven rows at most.
    week = week.select("weekday", (F.col("on_day") / F.sum("on_day").over(Window.partitionBy())).alias("share"))
    days = ports.select("port_code", "n", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
    expected = F.col("n") * F.coalesce("share", F.lit(0.0)) / WEEKS
    return days.join(F.broadcast(week), "weekday", "left").select("port_code", "weekday", expected.alias("expected_arrivals"))


def forecast_month(pattern: DataFrame, first: dt.date) -> DataFrame:
    """port_code, day, expected_arrivals for every port and day of the month that begins with ``first``."""
    days = F.sequence(F.lit(first), F.last_day(F.lit(first)))
    each = pattern.select("*", F.explode(F.filter(days, lambda d: F.weekday(d) == F.col("weekday"))).alias("day"))
    return each.select("port_code", "day", "expected_arrivals")
