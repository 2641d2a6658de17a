"""Learn how long visitors stay and how many arrive, and prepare the table that models learn from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions import sas_to_date, to_int_code
from lakestar.operators import daily, forecast, stay_model
from lakestar.operators.joins import bounded_broadcast
from lakestar.plans import inputs
from lakestar.plans.refresh import latest_per_record
from lakestar.workspace import checkpoint_root, new_run_dir


def stay_errors(estimates: DataFrame, usual_days: float) -> DataFrame:
    """Records with a known stay, how far their estimates are off on average, and how far ``usual_days`` is."""

    def off(expected: Column) -> Column:
        return F.avg(F.abs(expected - F.col("stay_days")))

    return estimates.where("stay_days IS NOT NULL").agg(
        F.count(F.lit(1)).alias("records"),
        off(F.col("expected_stay_days")).alias("mean_error_days"),
        off(F.lit(usual_days)).alias("mean_error_of_median"),
    )


def predict_stay_length(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn from all deliveries before the latest one, and estimate every record's stay.

    ``out_dir`` receives the learned medians (``model``) and the error on the records of the latest
    delivery (``errors``).  The traits to group travellers by are chosen on the last month learned from.
    """
    out_dir = out_dir or new_run_dir(spark, "predict_stay_length")
    traits = sorted({t for traits in stay_model.TRAITS for t in traits})
    arrivals = inputs.arrivals(spark, data_dir).select("cicid", "i94yr", "i94mon", "arrdate", "depdate", *traits)
    days = F.datediff(sas_to_date("depdate"), sas_to_date("arrdate"))
    month = F.struct("i94yr", "i94mon")
    checkpoint_root(spark)
    records = latest_per_record(arrivals).select(
        "cicid", month.alias("_month"), *traits, F.when(days >= 0, days).alias("stay_days")
    ).checkpoint()

    months = arrivals.select(month.alias("_month")).distinct().orderBy(F.desc("_month")).limit(2).collect()
    latest, last_learned = [F.struct(*[F.lit(x).cast("double").alias(n) for x, n in zip(m[0], ("i94yr", "i94mon"))]) for m in (months * 2)[:2]] or (None, None)
    known = records.where(F.col("stay_days").isNotNull() & (F.col("_month") < latest))
    chosen = stay_model.choose_traits(known.where(F.col("_month") < last_learned), known.where(F.col("_month") == last_learned))
    stay_model.typical_stays(known, sorted({0, chosen})).write.mode("overwrite").parquet(f"{out_dir}/model")
    model = spark.read.parquet(f"{out_dir}/model")

    estimates = stay_model.estimate(records, model, [chosen])
    usual = model.where("traits = 0").first()
    errors = stay_errors(estimates.where(F.col("_month") == latest), usual["typical_days"] if usual else 0.0)
    errors.write.mode("overwrite").parquet(f"{out_dir}/errors")
    learned = F.col("stay_days").isNotNull() & (F.col("_month") < latest)
    return estimates.select("cicid", learned.alias("learned_from"), "stay_days", "expected_stay_days")


def build_training_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each record, what earlier travellers had shown by the day it arrived; saved in ``out_dir``.

    Only days before the record's own arrival count, so a model trained on the table sees nothing it
    would not know in practice.  Days are summed up once per port, country and visa class.
    """
    out_dir = out_dir or new_run_dir(spark, "build_training_table")
    checkpoint_root(spark)
    used = ("cicid", "i94yr", "i94mon", "i94port", "i94res", "visatype", "arrdate", "depdate")
    days = F.datediff(sas_to_date("depdate"), sas_to_date("arrdate"))
    records = latest_per_record(inputs.arrivals(spark, data_dir).select(*used)).select(
        "cicid", "i94port", "i94res", "visatype", sas_to_date("arrdate").alias("arr_date"), F.when(days >= 0, days).alias("stay_days")
    ).checkpoint()
    table = records
    for code, known in (
        ("i94port", daily.earlier_arrivals(records, "i94port", "port_arrivals_28d")),
        ("i94res", daily.earlier_arrivals(records, "i94res", "country_arrivals_28d")),
        ("visatype", daily.earlier_stays(records, "visatype")),
    ):
        table = table.join(bounded_broadcast(known.withColumnRenamed("day", "arr_date"), materialize=True), [code, "arr_date"], "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("port_arrivals_28d", "country_arrivals_28d", "visa_stays")]
    table.select("cicid", "arr_date", *counts, "visa_avg_stay_days", "stay_days").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def forecast_arrivals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily arrivals expected per port in the month of the latest delivery and in the one after it.

    The first is learned without the latest delivery, to check the method; the second from all rows.
    ``out_dir`` receives both patterns (``model``) and the errors on the latest month (``errors``),
    beside those of repeating the week before it.
    """
    out_dir = out_dir or new_run_dir(spark, "forecast_arrivals")
    delivery = [to_int_code("i94yr").alias("y"), to_int_code("i94mon").alias("m")]
    rows = inputs.arrivals(spark, data_dir).select(*delivery, sas_to_date("arrdate").alias("arr_date"), F.col("i94port").alias("port_code"))
    latest = rows.select(F.struct("y", "m").alias("d")).agg(F.max("d")).first()[0]
    first = dt.date(*latest, 1) if latest else dt.date(2000, 1, 1)
    after = (first + dt.timedelta(31)).replace(day=1)
    in_latest = F.struct("y", "m") == F.struct(F.lit(first.year).alias("y"), F.lit(first.month).alias("m"))
    past = rows.where(~in_latest)

    patterns = [forecast.learn_pattern(learned, month).withColumn("month", F.lit(month)) for learned, month in ((past, first), (rows, after))]
    patterns[0].unionAll(patterns[1]).write.mode("overwrite").parquet(f"{out_dir}/model")
    model = spark.read.parquet(f"{out_dir}/model")
    tested, coming = (forecast.forecast_month(model.where(F.col("month") == month), month) for month in (first, after))

    def per_day(counted: DataFrame, day: Column, name: str) -> DataFrame:
        return counted.groupBy("port_code", day.alias("day")).agg(F.count(F.lit(1)).alias(name))

    found = per_day(rows.where(in_latest), F.col("arr_date"), "arrivals")
    tested = tested.join(found, ["port_code", "day"], "left").withColumn("arrivals", F.coalesce("arrivals", F.lit(0)))
    week = past.where(F.col("arr_date").between(F.lit(first - dt.timedelta(7)), F.lit(first - dt.timedelta(1))))
    week = week.groupBy("port_code", F.weekday("arr_date").alias("w")).agg(F.count(F.lit(1)).alias("repeated"))
    squared = {"mean_squared_error": F.col("expected_arrivals"), "repeating_last_week": F.coalesce("repeated", F.lit(0))}
    errors = tested.withColumn("w", F.weekday("day")).join(week, ["port_code", "w"], "left")
    errors = errors.agg(*[F.avg(F.pow(c - F.col("arrivals"), F.lit(2))).alias(name) for name, c in squared.items()])
    errors.write.mode("overwrite").parquet(f"{out_dir}/errors")
    return tested.unionByName(coming.withColumn("arrivals", F.lit(None).cast("long")))
