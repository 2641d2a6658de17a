"""Monthly refresh, record upserts and quarantine are idempotent and lose no row."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lakestar.operators.prepare import typed_arrivals
from lakestar.plans import inputs, refresh
from tests.compare import row_multiset


def _months(arrivals):
    return sorted((r.i94yr, r.i94mon) for r in arrivals.select("i94yr", "i94mon").distinct().collect())


def test_refresh_month_partitions_and_rerun(spark, data_root, scratch):
    data = f"{data_root}/odd"
    arrivals = inputs.arrivals(spark, data)
    typed = typed_arrivals(arrivals)
    months = _months(arrivals)
    # Deliveries one by one, then the first two again as after a restart.
    for yr, mon in months + months[:2]:
        refresh.refresh_store(typed.where((F.col("i94yr") == yr) & (F.col("i94mon") == mon)), scratch)
    got = {(r.year_of_data, r.month): r.rows for r in refresh.store_partitions(spark, scratch).collect()}
    expected = {
        (r.y, r.m): r["count"]
        for r in typed.groupBy(F.col("year_of_data").alias("y"), F.col("month").alias("m")).count().collect()
    }
    assert got == expected
    projected = refresh.project_from_store(spark, scratch)
    assert row_multiset(projected["immigration_fact"].collect()) == row_multiset(inputs.fact(spark, data).collect())


def test_merge_keeps_latest_delivery_per_record(spark, data_root, scratch):
    data = f"{data_root}/odd"
    arrivals = inputs.arrivals(spark, data)
    months = _months(arrivals)
    for yr, mon in months[:5]:
        refresh.merge_deliveries(spark, arrivals.where((F.col("i94yr") == yr) & (F.col("i94mon") == mon)), scratch)
    # Merging a delivery again, as after a stop, changes nothing.
    refresh.merge_deliveries(spark, arrivals.where((F.col("i94yr") == months[4][0]) & (F.col("i94mon") == months[4][1])), scratch)
    for yr, mon in months[5:]:
        refresh.merge_deliveries(spark, arrivals.where((F.col("i94yr") == yr) & (F.col("i94mon") == mon)), scratch)
    stored = refresh.read_records(spark, scratch)
    w = Window.partitionBy("cicid").orderBy(F.desc("i94yr"), F.desc("i94mon"))
    expected = arrivals.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    assert stored.count() == arrivals.select("cicid").distinct().count()
    assert row_multiset(stored.collect()) == row_multiset(expected.collect())


def test_quarantine_covers_every_row_once(spark, data_root, scratch):
    data = f"{data_root}/odd"
    held = refresh.quarantine_arrivals(spark, data, scratch)
    written = spark.read.parquet(scratch)
    assert written.count() == inputs.arrivals(spark, data).count()
    clean = written.where(F.col("outcome") == "clean")
    assert clean.where(F.size("rules") > 0).count() == 0
    assert held.count() == written.select(F.explode("rules")).count()
    rules = {r.rule for r in held.select("rule").distinct().collect()}
    assert "state_too_long" in rules
    parts = [written.where(F.col("outcome") == o).select("cicid", "i94yr", "i94mon") for o in ("clean", "quarantine")]
    together = reduce(DataFrame.unionByName, parts)
    assert row_multiset(together.collect()) == row_multiset(
        inputs.arrivals(spark, data).select("cicid", "i94yr", "i94mon").collect()
    )
