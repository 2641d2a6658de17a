"""Reports on how monthly deliveries relate to each other and to the codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions import is_missing, sas_to_date, to_int_code
from lakestar.operators.joins import bounded_broadcast


def delivery_month_start(arrivals: DataFrame):
    """First day of the delivery month (null when year or month is unusable)."""
    year = to_int_code("i94yr")
    month = to_int_code("i94mon")
    return F.when(month.between(1, 12) & year.between(1, 9999), F.make_date(year, month, F.lit(1)))


def late_arrivals_report(arrivals: DataFrame) -> DataFrame:
    """Per delivery month: rows, rows that arrived before the month began, and the largest lag."""
    start = delivery_month_start(arrivals)
    arr = sas_to_date("arrdate")
    base = arrivals.select(
        to_int_code("i94yr").alias("year_of_data"),
        to_int_code("i94mon").alias("month"),
        F.datediff(start, arr).alias("_lag"),
    )
    late = F.col("_lag") > 0
    return base.groupBy("year_of_data", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.col("_lag"))).alias("max_days_late"),
    )


def repeat_deliveries_by_month(arrivals: DataFrame) -> DataFrame:
    """Per delivery month: rows, distinct records, exact repeats and records re-sent from earlier months.

    Rows of one record in one delivery month are copies, so three columns
    tell all.  Copies are counted before they move, so even a record repeated
    in a third of all rows costs one partial row per task.  The window over a
    record then only sees its few (record, month) pairs.
    """
    per_record = arrivals.groupBy(
        "cicid", to_int_code("i94yr").alias("year_of_data"), to_int_code("i94mon").alias("month")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    first = F.min(F.struct("year_of_data", "month")).over(Window.partitionBy("cicid"))
    flagged = per_record.withColumn("_resent", F.struct("year_of_data", "month") > first)
    return flagged.groupBy("year_of_data", "month").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("exact_repeats"),
        F.count_if("_resent").alias("resent_records"),
    )


def matched_departures(arrivals: DataFrame) -> DataFrame:
    """Per delivery month: records, and the shares matched at delivery, matched since, and still open.

    A record counts once in each month that delivers it.  It is matched with
    ``matflag`` M, and open while neither that month nor a later one has a
    match or a departure date.
    """
    departed = F.col("depdate").isNotNull() & ~F.isnan("depdate")
    months = arrivals.groupBy(
        "cicid", to_int_code("i94yr").alias("year_of_data"), to_int_code("i94mon").alias("month")
    ).agg(
        F.max(F.coalesce(F.col("matflag") == "M", F.lit(False))).alias("_matched"), F.max(departed).alias("_departed")
    )
    later = Window.partitionBy("cicid").orderBy(F.desc("year_of_data"), F.desc("month"))
    seen = months.withColumns({"_since": F.max("_matched").over(later), "_gone": F.max("_departed").over(later)})
    share = lambda condition: F.count_if(condition) / F.count(F.lit(1))
    return seen.groupBy("year_of_data", "month").agg(
        F.count(F.lit(1)).alias("records"),
        share(F.col("_matched")).alias("matched_on_delivery_share"),
        share(F.col("_since")).alias("matched_share"),
        share(~F.col("_since") & ~F.col("_gone")).alias("open_share"),
    )


def orphan_codes(
    arrivals: DataFrame,
    countries: DataFrame,
    ports: DataFrame,
    modes: DataFrame,
    visas: DataFrame,
    demographics: DataFrame,
) -> DataFrame:
    """kind, code, rows for codes used by arrivals that no lookup defines.

    The arrivals are read once: each row yields its five (kind, code) pairs,
    which are counted with map-side combining before the shuffle; only the
    counted pairs meet the (small, broadcast) set of known codes.
    """
    pairs = F.array(
        F.struct(F.lit("country").alias("kind"), to_int_code("i94res").cast("string").alias("code")),
        F.struct(F.lit("port").alias("kind"), F.col("i94port").alias("code")),
        F.struct(F.lit("mode").alias("kind"), to_int_code("i94mode").cast("string").alias("code")),
        F.struct(F.lit("visatype").alias("kind"), F.col("visatype").alias("code")),
        F.struct(F.lit("state").alias("kind"), F.col("i94addr").alias("code")),
    )
    used = (
        arrivals.select(F.inline(pairs))
        .where(F.col("code").isNotNull())
        .groupBy("kind", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = reduce(
        DataFrame.unionByName,
        [
            countries.select(F.lit("country").alias("kind"), F.col("country_code").cast("string").alias("code")),
            ports.select(F.lit("port").alias("kind"), F.col("port_code").alias("code")),
            modes.select(F.lit("mode").alias("kind"), F.col("mode_code").cast("string").alias("code")),
            visas.select(F.lit("visatype").alias("kind"), F.col("visatype").alias("code")),
            demographics.select(F.lit("state").alias("kind"), F.col("state_code").alias("code")),
        ],
    ).where(F.col("code").isNotNull()).distinct()
    return used.join(bounded_broadcast(known), on=["kind", "code"], how="left_anti")


COMPARED_COLUMNS = (
    "i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94bir", "i94visa", "visapost", "occup",
    "entdepa", "entdepd", "entdepu", "matflag", "gender", "insnum", "airline", "visatype",
)


def compare_deliveries(arrivals: DataFrame) -> DataFrame:
    """How far the values of each column shift from one delivery month to the next.

    ``shift`` is half the summed difference between the shares of all values, missing ones (null or
    NaN) included: 0 if both deliveries are alike, 1 if they have nothing in common.
    """
    delivery = F.struct("i94yr", "i94mon")
    doubles = {f.name for f in arrivals.schema if f.dataType.typeName() == "double"}
    each = [
        F.struct(F.lit(c).alias("column_name"), F.when(~is_missing(c, c in doubles), F.col(c).cast("string")).alias("value"))
        for c in COMPARED_COLUMNS
    ]
    counts = arrivals.select(delivery.alias("delivery"), F.inline(F.array(*each))).groupBy("delivery", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    # One row for each delivery.
    months = arrivals.groupBy(delivery.alias("delivery")).agg(F.count(F.lit(1)).alias("rows"))
    following = F.lead("delivery").over(Window.orderBy("delivery"))
    shares = counts.join(F.broadcast(months.withColumn("next", following)), "delivery").withColumn("share", F.col("n") / F.col("rows"))
    # Each count is also the earlier one for the delivery that follows.
    now = shares.select("delivery", "column_name", "value", F.col("share").alias("now"), F.lit(0.0).alias("before"))
    before = shares.where("next IS NOT NULL").select(F.col("next").alias("delivery"), "column_name", "value", F.lit(0.0), "share")
    pairs = now.unionAll(before).groupBy("delivery", "column_name", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    missing = F.col("value").isNull()
    report = pairs.groupBy("delivery", "column_name").agg(
        (F.sum(F.abs(F.col("now") - F.col("before"))) / 2).alias("shift"),
        F.count_if(~missing & (F.col("before") == 0)).alias("new_values"),
        F.count_if(~missing & (F.col("now") == 0)).alias("gone_values"),
        F.sum(F.when(missing, F.col("now")).otherwise(0.0)).alias("missing_share"),
        F.sum(F.when(missing, F.col("before")).otherwise(0.0)).alias("missing_share_before"),
        F.sum("before").alias("_before"),
    )
    return report.where("_before > 0").select(
        to_int_code("delivery.i94yr").alias("year_of_data"), to_int_code("delivery.i94mon").alias("month"),
        "column_name", "shift", "new_values", "gone_values", "missing_share", "missing_share_before",
    )
