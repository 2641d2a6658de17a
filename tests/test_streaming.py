"""Streaming ingest survives a stop and restart without losing or repeating rows."""

from pyspark.sql import functions as F

from lakestar.operators.aggregates import arrivals_by_state, daily_arrivals_by_port
from lakestar.plans import inputs
from lakestar.plans.refresh import read_store
from lakestar.streaming import arrivals as streaming
from tests.compare import row_multiset


def _split_into_files(spark, data, folder, parts=6):
    """Write the arrivals as several files so they can land one batch at a time."""
    arrivals = inputs.arrivals(spark, data).withColumn("_part", F.pmod(F.xxhash64("cicid", "i94mon"), F.lit(parts)))
    for p in range(parts):
        arrivals.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")


def test_ingest_resumes_exactly_once(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    _split_into_files(spark, data, f"{scratch}/all")
    landing = f"{scratch}/landing"
    # First run sees three files, the second run (a restart) sees all six.
    for p in range(3):
        spark.read.parquet(f"{scratch}/all/part{p}").write.parquet(f"{landing}/part{p}")
    streaming.ingest_typed(spark, f"{landing}/*", f"{scratch}/store", f"{scratch}/ckpt", files_per_batch=1)
    first = read_store(spark, f"{scratch}/store").count()
    for p in range(3, 6):
        spark.read.parquet(f"{scratch}/all/part{p}").write.parquet(f"{landing}/part{p}")
    streaming.ingest_typed(spark, f"{landing}/*", f"{scratch}/store", f"{scratch}/ckpt", files_per_batch=1)
    streaming.ingest_typed(spark, f"{landing}/*", f"{scratch}/store", f"{scratch}/ckpt", files_per_batch=1)
    stored = streaming.read_typed_store(spark, f"{scratch}/store")
    batch = inputs.typed(spark, data).select(*streaming.STORE_COLUMNS)
    assert 0 < first < stored.count()
    assert row_multiset(stored.collect()) == row_multiset(batch.collect())


def test_running_counts_match_batch_after_restart(spark, data_root, scratch):
    data = f"{data_root}/odd"
    _split_into_files(spark, data, f"{scratch}/all", parts=4)
    landing = f"{scratch}/landing"
    for p in range(2):
        spark.read.parquet(f"{scratch}/all/part{p}").write.parquet(f"{landing}/part{p}")
    streaming.running_state_counts(spark, f"{landing}/*", f"{scratch}/sink", f"{scratch}/ckpt", files_per_batch=1)
    for p in range(2, 4):
        spark.read.parquet(f"{scratch}/all/part{p}").write.parquet(f"{landing}/part{p}")
    streaming.running_state_counts(spark, f"{landing}/*", f"{scratch}/sink", f"{scratch}/ckpt", files_per_batch=1)
    got = row_multiset(spark.read.parquet(f"{scratch}/sink").collect())
    assert got == row_multiset(arrivals_by_state(inputs.fact(spark, data)).collect())


def test_ingest_job_on_a_data_folder(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    stored = streaming.ingest_arrivals_stream(spark, data, scratch)
    assert row_multiset(stored.collect()) == row_multiset(
        inputs.typed(spark, data).select(*streaming.STORE_COLUMNS).collect()
    )


def test_daily_counts_do_not_depend_on_the_order_of_landing(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    arrivals = inputs.arrivals(spark, data)
    months = sorted(r.i94mon for r in arrivals.select("i94mon").distinct().collect())
    want = row_multiset(daily_arrivals_by_port(inputs.fact(spark, data)).collect())
    for order, landings in {"oldest": [months[:6], months[6:]], "newest": [[m] for m in months[::-6]], "once": [months]}.items():
        left = set(months)
        landing = f"{scratch}/{order}/landing"
        for landed in [*landings, months]:
            for month in left & set(landed):
                arrivals.where(F.col("i94mon") == month).coalesce(1).write.parquet(f"{landing}/month{int(month):02d}")
            left -= set(landed)
            streaming.running_daily_port_counts(
                spark, f"{landing}/*", f"{scratch}/{order}/sink", f"{scratch}/{order}/ckpt", files_per_batch=5
            )
        assert row_multiset(streaming.read_daily_port_counts(spark, f"{scratch}/{order}/sink").collect()) == want, order
