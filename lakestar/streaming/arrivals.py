"""Streaming ingest of arrivals files.

Both jobs read a folder of Parquet files as a file stream with the declared
arrivals schema and keep their progress in a checkpoint folder, so a stop at
any point followed by a restart processes every file exactly once.  They run
with ``availableNow``: everything present is consumed in bounded batches and
the query then stops, which suits a scheduled monthly run; a long-running
trigger works the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions import sas_to_date
from lakestar.operators.prepare import fill_nulls, typed_arrivals
from lakestar.plans.parts import PART_OPTIONS, parts_kept_open
from lakestar.workspace import new_run_dir
from lakestar.spec import ARRIVALS_SCHEMA

# Files per micro-batch: enough to keep a large cluster busy, small enough that
# a restart only repeats a bounded amount of work.
FILES_PER_BATCH = 1000

STORE_COLUMNS = (
    "id",
    "year_of_data",
    "month",
    "arr_date",
    "dep_date",
    "country_code",
    "state_code",
    "port_code",
    "mode_code",
    "visa",
    "visatype",
)


def dataset_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly the dataset ``<name>.parquet`` of a data folder.

    A file stream needs a folder or a glob; the one-alternative glob works
    whether the dataset is a single file or a folder of part files.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def arrivals_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Arrivals files under ``source`` (a folder or a glob) as a stream."""
    return (
        spark.readStream.schema(ARRIVALS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def ingest_typed(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Fill, convert and append arrivals to a store partitioned by year_of_data and month.

    The file sink records committed files in the store's metadata log, so
    readers never see a half-written batch and a restarted batch is not
    appended twice.
    """
    typed = typed_arrivals(arrivals_stream(spark, source, files_per_batch))
    with parts_kept_open(spark):
        query = (
            typed.writeStream.format("parquet")
            .options(**PART_OPTIONS)
            .option("checkpointLocation", checkpoint)
            .partitionBy("year_of_data", "month")
            .outputMode("append")
            .trigger(availableNow=True)
            .start(store)
        )
        query.awaitTermination()


def read_typed_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select(*STORE_COLUMNS)


def ingest_arrivals_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the arrivals of a data folder into a typed store and return the stored rows."""
    root = root or new_run_dir(spark, "ingest_arrivals_stream")
    ingest_typed(spark, dataset_glob(data_dir, "arrivals"), f"{root}/store", f"{root}/checkpoint")
    return read_typed_store(spark, f"{root}/store")


def _publish_counts(sink: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole table of counts each batch, so a
        # replayed batch simply rewrites the same table.
        batch.write.mode("overwrite").parquet(sink)

    return publish


def running_state_counts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Keep arrival counts per filled address state while files arrive.

    The running counts live in the query's state store inside ``checkpoint``;
    after each batch the full (small, one row per state) table of counts is
    published to ``sink``.
    """
    filled = fill_nulls(arrivals_stream(spark, source, files_per_batch))
    counts = filled.groupBy(F.col("i94addr").alias("state_code")).agg(F.count(F.lit(1)).alias("arrivals"))
    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_counts(sink))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_arrivals_by_state(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running arrival counts per state after the arrivals of a data folder have streamed in."""
    root = root or new_run_dir(spark, "stream_arrivals_by_state")
    running_state_counts(spark, dataset_glob(data_dir, "arrivals"), f"{root}/sink", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/sink")


def _store_partial_counts(sink: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch replaces its own folder, so no arrival counts twice.
        counts = batch.groupBy("arr_date", "port_code").agg(F.count(F.lit(1)).alias("arrivals"))
        counts.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return store


def running_daily_port_counts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Keep arrivals per arrival day and port while files arrive, in any order and however late.

    Each batch stores the counts of its own rows; :func:`read_daily_port_counts`
    adds them up.  Nothing is kept between batches, so no row is ever too late.
    """
    rows = arrivals_stream(spark, source, files_per_batch).select(
        sas_to_date("arrdate").alias("arr_date"), F.col("i94port").alias("port_code")
    )
    query = (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_store_partial_counts(sink))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_daily_port_counts(spark: SparkSession, sink: str) -> DataFrame:
    """arr_date, port_code, arrivals over all batches so far; a missing date forms its own group."""
    parts = spark.read.schema("arr_date date, port_code string, arrivals long").parquet(f"{sink}/batch=*")
    return parts.groupBy("arr_date", "port_code").agg(F.sum("arrivals").alias("arrivals"))


def stream_daily_arrivals_by_port(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Arrivals per day and port after the arrivals of a data folder have streamed in."""
    root = root or new_run_dir(spark, "stream_daily_arrivals_by_port")
    running_daily_port_counts(spark, dataset_glob(data_dir, "arrivals"), f"{root}/sink", f"{root}/checkpoint")
    return read_daily_port_counts(spark, f"{root}/sink")
