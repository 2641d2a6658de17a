"""Day-by-day series: who is in the country, and on which days a port was unusually busy or quiet.

Arrivals are counted per day first, with partial counts in each task, so the windows that follow
run over days and not over travellers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions import sas_to_date, to_int_code
from lakestar.operators.aggregates import count_by
from lakestar.spec import MISSING_TEXT

# Days that a port's day is compared with, and how many standard deviations it may be away.
COMPARED_DAYS = 28
USUAL_DEVIATIONS = 3
# Arrivals that the compared days must have together.
LEAST_ARRIVALS = 28


def visitors_present(records: DataFrame) -> DataFrame:
    """Visitors in the country per address state, on each day on which anyone arrives or departs.

    ``records`` holds each arrival record once.  A visitor is present from the day of arrival up
    to, but not including, the day of departure; ``open_records`` have no recorded departure.
    """
    arrived, left = sas_to_date("arrdate"), sas_to_date("depdate")
    stays = records.select(
        F.coalesce("i94addr", F.lit(MISSING_TEXT)).alias("state_code"), arrived.alias("_in"), left.alias("_out")
    ).where("_in IS NOT NULL AND (_out IS NULL OR _out >= _in)")
    arrival = F.struct(
        F.col("_in").alias("day"), F.lit(1).alias("arrived"), F.lit(0).alias("departed"), F.isnull("_out").cast("int").alias("open")
    )
    departure = F.struct(F.col("_out").alias("day"), F.lit(0).alias("arrived"), F.lit(1).alias("departed"), F.lit(0).alias("open"))
    moves = stays.select("state_code", F.inline(F.array(arrival, departure))).where("day IS NOT NULL")
    days = moves.groupBy("state_code", "day").agg(*[F.sum(c).alias(c) for c in ("arrived", "departed", "open")])
    so_far = Window.partitionBy("state_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "state_code",
        "day",
        "arrived",
        "departed",
        F.sum(F.col("arrived") - F.col("departed")).over(so_far).alias("present"),
        F.sum("open").over(so_far).alias("open_records"),
    )


def delivered_days(arrivals: DataFrame) -> Column:
    """An array of every day of the months that have a delivery."""
    months = arrivals.select(to_int_code("i94yr").alias("y"), to_int_code("i94mon").alias("m")).distinct()
    firsts = [F.make_date(F.lit(r.y), F.lit(r.m), F.lit(1)) for r in months.where("y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12").collect()]
    if not firsts:
        return F.array().cast("array<date>")
    return F.flatten(F.array(*[F.sequence(d, F.last_day(d)) for d in firsts]))


def unusual_days(fact: DataFrame, days: Column) -> DataFrame:
    """Ports' days whose arrivals are more than 3 standard deviations from the mean of the 28 days before.

    ``days`` is the calendar: arrivals on other days are left out, and a day without arrivals counts
    as 0.  A day is judged if the 28 days before it are all in the calendar and have 28 arrivals.
    Sums are compared as whole numbers, so a difference of exactly 3 deviations is never unusual.
    """
    counts = count_by(fact, "port_code", F.col("arr_date").alias("day"))
    calendar = counts.select("port_code").distinct().select("port_code", F.explode(days).alias("day"))
    same = F.col("c.port_code").eqNullSafe(F.col("n.port_code")) & (F.col("c.day") == F.col("n.day"))
    series = calendar.alias("c").join(counts.alias("n"), same, "left").select(
        "c.port_code", "c.day", F.coalesce("arrivals", F.lit(0)).cast("decimal(19,0)").alias("n")
    )
    number = F.unix_date("day")
    before = Window.partitionBy("port_code").orderBy(number).rangeBetween(-COMPARED_DAYS, -1)
    judged = series.select(
        "port_code",
        "day",
        "n",
        F.count("n").over(before).alias("_days"),
        F.sum("n").over(before).alias("_sum"),
        F.sum(F.col("n") * F.col("n")).over(before).alias("_squares"),
    ).where((F.col("_days") == COMPARED_DAYS) & (F.col("_sum") >= LEAST_ARRIVALS))
    # Both sides of the comparison are multiplied by the number of compared days.
    away = COMPARED_DAYS * F.col("n") - F.col("_sum")
    spread = COMPARED_DAYS * F.col("_squares") - F.col("_sum") * F.col("_sum")
    return judged.where(away * away > USUAL_DEVIATIONS**2 * spread).select(
        "port_code",
        "day",
        F.col("n").cast("long").alias("arrivals"),
        (F.col("_sum").cast("double") / COMPARED_DAYS).alias("expected"),
        F.when(spread > 0, away.cast("double") / F.sqrt(spread.cast("double"))).alias("deviations"),
    )


def earlier_arrivals(records: DataFrame, code: str, name: str) -> DataFrame:
    """``code``, day and ``name``: arrivals with the same code in the 28 days before each day of arrival."""
    days = records.where("arr_date IS NOT NULL").groupBy(code, F.col("arr_date").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(code).orderBy(F.unix_date("day")).rangeBetween(-COMPARED_DAYS, -1)
    return days.select(code, "day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(name))


def earlier_stays(records: DataFrame, code: str) -> DataFrame:
    """``code``, day, and how many stays had ended before that day, with their average length."""
    arrivals = records.where("arr_date IS NOT NULL").select(code, F.col("arr_date").alias("day"), F.lit(0).alias("n"), F.lit(0).alias("stay"))
    ended = records.where("stay_days IS NOT NULL").select(code, F.date_add("arr_date", "stay_days"), F.lit(1), "stay_days")
    days = arrivals.unionAll(ended).groupBy(code, "day").agg(F.sum("n").alias("n"), F.sum("stay").alias("stay"))
    before = Window.partitionBy(code).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    stays = F.coalesce(F.sum("n").over(before), F.lit(0))
    return days.select(code, "day", stays.alias("visa_stays"), F.try_divide(F.sum("stay").over(before), stays).alias("visa_avg_stay_days"))
