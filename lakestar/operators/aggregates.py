"""Counts and rankings over the fact table.

All of them count by code first and attach names afterwards, so the join
only sees aggregated rows.  Partial (map-side) aggregation absorbs hot keys:
a port or state holding a large share of the rows still sends one partial
count per task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions import sas_to_date, to_int_code


def count_by(df: DataFrame, *keys: str | Column, name: str = "arrivals") -> DataFrame:
    """Rows per key combination; a null key forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def arrivals_by_state(fact: DataFrame) -> DataFrame:
    return count_by(fact, "state_code")


def arrivals_by_month(fact: DataFrame) -> DataFrame:
    return count_by(fact, F.year("arr_date").alias("year"), F.month("arr_date").alias("month"))


def arrivals_by_state_month(fact: DataFrame) -> DataFrame:
    return count_by(fact, "state_code", F.year("arr_date").alias("year"), F.month("arr_date").alias("month"))


def daily_arrivals_by_port(fact: DataFrame) -> DataFrame:
    return count_by(fact, "arr_date", "port_code")


DRILLDOWN = ("country", "state", "port", "month")


def arrivals_drilldown(fact: DataFrame) -> DataFrame:
    """Totals for all sixteen combinations of country, state, port and month of arrival.

    ``level`` names the dimensions that a row is about, so a missing code is told apart from a total.
    Rows are counted at the finest level once; all others add up those counts.
    """
    month = F.struct(F.year("arr_date").alias("year"), F.month("arr_date").alias("month"))
    finest = fact.groupBy("country_code", "state_code", "port_code", month.alias("_month")).agg(F.count(F.lit(1)).alias("_n"))
    columns = ("country_code", "state_code", "port_code", "_month")
    named = [F.when(F.grouping(c) == 0, F.lit(name)) for c, name in zip(columns, DRILLDOWN)]
    totals = finest.cube(*columns).agg(F.concat_ws(",", *named).alias("_level"), F.sum("_n").alias("arrivals"))
    level = F.when(F.col("_level") == "", F.lit("total")).otherwise(F.col("_level"))
    return totals.select(level.alias("level"), *columns[:3], "_month.year", "_month.month", "arrivals")


def arrivals_by_airline_month(filled: DataFrame) -> DataFrame:
    """Filled arrivals per carrier as stored, year and month; a missing mode is not by air."""
    date = sas_to_date("arrdate")
    by_air = F.count_if(to_int_code("i94mode") == 1)
    return filled.groupBy("airline", F.year(date).alias("year"), F.month(date).alias("month")).agg(
        F.count(F.lit(1)).alias("arrivals"), (by_air / F.count(F.lit(1))).alias("air_share")
    )


CITY_FIGURES = ("total_population", "male_population", "female_population", "number_of_veterans", "foreign_born")


def cities(demographics: DataFrame) -> DataFrame:
    """state_code, city and its figures, one row per city.

    A city is its trimmed name within a state_code; its figures repeat on each
    race row, so the row greatest by (total, male, female, veterans,
    foreign-born) stands for it.
    """
    city = F.regexp_replace(F.col("city"), r"^\s+|\s+$", "")
    best = (
        demographics.select(city.alias("city"), "state_code", *CITY_FIGURES)
        .groupBy("state_code", "city")
        .agg(F.max(F.struct(*CITY_FIGURES)).alias("_f"))
    )
    return best.select("state_code", "city", "_f.*")


def state_demographic_totals(demographics: DataFrame) -> DataFrame:
    """Population sums per state_code, counting each city once; medians and averages are not summed."""
    return cities(demographics).groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"), *[F.sum(F.col(c).cast("long")).alias(c) for c in CITY_FIGURES]
    )


def state_names(demographics: DataFrame) -> DataFrame:
    """state_code -> the smallest state name recorded for it."""
    return demographics.groupBy("state_code").agg(F.min("state").alias("state_name"))


def ranked_top(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each
    task keeps only its best k rows, so nothing but k rows per task moves.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_per_group(df: DataFrame, group: str, k: int, order: Sequence[Column]) -> DataFrame:
    """Ranks 1..k within each group (no gaps), over already aggregated rows."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def age_band(age: Column) -> Column:
    """Band of a raw age in years; 'unknown' for null, NaN or negative ages."""
    return (
        F.when(age.isNull() | F.isnan(age) | (age < 0), F.lit("unknown"))
        .when(age < 18, F.lit("0-17"))
        .when(age < 35, F.lit("18-34"))
        .when(age < 55, F.lit("35-54"))
        .when(age < 75, F.lit("55-74"))
        .otherwise(F.lit("75+"))
    )


def age_bands_by_country(arrivals: DataFrame) -> DataFrame:
    return count_by(
        arrivals,
        to_int_code("i94res").alias("country_code"),
        age_band(F.col("i94bir")).alias("age_band"),
    )


def gender_by_country(typed: DataFrame) -> DataFrame:
    """Fact and traveller rows come from the same arrivals row, so the pair is
    read straight from the typed arrivals instead of being joined back."""
    return count_by(typed, "country_code", "gender")


def stays(arrivals: DataFrame, with_arrival: bool = False) -> DataFrame:
    """visatype and stay_days (plus arr_date if asked) for rows with a present departure not before arrival."""
    present = F.col("depdate").isNotNull() & ~F.isnan("depdate")
    stay = F.datediff(sas_to_date("depdate"), sas_to_date("arrdate"))
    extra = [sas_to_date("arrdate").alias("arr_date")] if with_arrival else []
    return (
        arrivals.where(present)
        .select("visatype", *extra, stay.alias("stay_days"))
        .where(F.col("stay_days").isNotNull() & (F.col("stay_days") >= 0))
    )


def _stay_summary():
    return [
        F.count(F.lit(1)).alias("stays"),
        F.avg("stay_days").alias("avg_stay_days"),
        F.min("stay_days").alias("min_stay_days"),
        F.max("stay_days").alias("max_stay_days"),
    ]


def stay_length_by_visa_month(arrivals: DataFrame) -> DataFrame:
    """Stay summary per visa class and calendar month of arrival."""
    return (
        stays(arrivals, with_arrival=True)
        .groupBy("visatype", F.year("arr_date").alias("year"), F.month("arr_date").alias("month"))
        .agg(*_stay_summary())
    )


def stay_length_by_visa(arrivals: DataFrame) -> DataFrame:
    return stays(arrivals).groupBy("visatype").agg(*_stay_summary())


def admitted_until(text: Column) -> Column:
    """The admitted-until date from ``MMddyyyy`` text; null for 'D/S' (duration of status) or junk."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "MMddyyyy"))


def overstays_by_visa(arrivals: DataFrame) -> DataFrame:
    """Per visa class: departures checked against the admitted-until date, and overstays.

    A row is checked when its raw departure is present and its admitted-until
    text is a real ``MMddyyyy`` date; it overstays when it departed after that
    date.  Rows admitted for the duration of their status ('D/S') are counted
    apart, as they carry no date to overstay.
    """
    present = F.col("depdate").isNotNull() & ~F.isnan("depdate")
    dep = sas_to_date("depdate")
    until = admitted_until(F.col("dtaddto"))
    over = F.datediff(dep, until)
    rows = arrivals.select(
        "visatype",
        F.when(present & until.isNotNull() & dep.isNotNull(), over).alias("_over"),
        (F.col("dtaddto") == "D/S").alias("_status"),
    )
    return rows.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(F.col("_status")).alias("duration_of_status"),
        F.count("_over").alias("checked"),
        F.count_if(F.col("_over") > 0).alias("overstays"),
        F.max(F.when(F.col("_over") > 0, F.col("_over"))).alias("max_days_over"),
    )
