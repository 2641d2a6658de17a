"""Every delivered version of each arrival record, and a dashboard summary that follows them.

The history holds one part per delivery month.  A version of a record that was delivered before
also carries the version it replaces, so adding a delivery closes the earlier versions by writing
nothing but its own part.  The summary is kept the same way: each delivery stores what it adds to
and takes from every group.  A delivery that is added again, or again after a stop, replaces its
own parts.  Deliveries are added in ascending order, one or several at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.functions import sas_to_date, to_int_code
from lakestar.operators.dedupe import dedupe_rows, split_repeated
from lakestar.operators.joins import sparse_left_join
from lakestar.plans import inputs
from lakestar.plans.parts import replace_parts
from lakestar.spec import ARRIVALS_COLUMNS, ARRIVALS_SCHEMA, MISSING_TEXT
from lakestar.workspace import checkpoint_root, new_run_dir

PARTITIONS = ("delivery_year", "delivery_month")
VERSION = ("cicid", "i94yr", "i94mon")
# Set where a version replaces another.  Files in which it is nowhere set are skipped on reading.
REPLACED_ID = "replaces.cicid"
# Columns that differ between deliveries by nature.
UNCOMPARED = (*VERSION, "dtadfile")
HISTORY_SCHEMA = T.StructType(
    [
        *ARRIVALS_SCHEMA.fields,
        T.StructField("replaces", ARRIVALS_SCHEMA),
        *[T.StructField(c, T.IntegerType()) for c in PARTITIONS],
    ]
)

SUMMARY_KEYS = ("year", "month", "country_code", "state_code", "visatype")
SUMMARY_SUMS = ("arrivals", "departed", "stay_days")


def _write_parts(rows: DataFrame, store: str) -> None:
    """Replace the parts of the delivery months among ``rows``, and no others."""
    replace_parts(rows, store, *PARTITIONS)


def stored_versions(spark: SparkSession, store: str) -> DataFrame:
    """The versions of a history as stored; none if it has not been started."""
    try:
        return spark.read.schema(HISTORY_SCHEMA).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], HISTORY_SCHEMA).limit(0)  # known to be empty, so joins with it are left out


def add_deliveries(spark: SparkSession, deliveries: DataFrame, store: str) -> None:
    """Add whole delivery months to the history, each version with the one it replaces.

    Records with a single row, here and in the history, replace nothing and are written as they are.
    Delivered rows of all others are set apart, so that only these are read and moved to link versions.
    """
    rows = deliveries.to(ARRIVALS_SCHEMA)
    months = F.broadcast(rows.select("i94yr", "i94mon").distinct())
    others = stored_versions(spark, store).select(*ARRIVALS_COLUMNS).join(months, ["i94yr", "i94mon"], "left_anti")
    known = rows.withColumn("_new", F.lit(True)).unionByName(others.withColumn("_new", F.lit(False)))
    single, repeated = split_repeated(known, "cicid")
    path = new_run_dir(spark, "repeated_records")
    repeated.where("_new").drop("_new").write.parquet(path)
    apart = spark.read.schema(ARRIVALS_SCHEMA).parquet(path)
    delivered = dedupe_rows(apart)

    # The latest delivery before its own that holds the same record.
    before = F.lag(F.struct("i94yr", "i94mon")).over(Window.partitionBy("cicid").orderBy("i94yr", "i94mon"))
    links = (
        apart.select(*VERSION, F.lit(True).alias("_new"))
        .unionAll(repeated.where("NOT _new").select(*VERSION, "_new"))
        .distinct()
        .withColumn("before", before)
        .where("_new AND before IS NOT NULL")
        .select("cicid", F.struct("i94yr", "i94mon").alias("after"), "before.*")
    )
    checkpoint_root(spark)
    stored_or_new = delivered.unionByName(others)
    replaced = sparse_left_join(stored_or_new, links.checkpoint(), VERSION).where("after IS NOT NULL").select(
        "cicid", "after.*", F.struct(*[F.col(c) for c in ARRIVALS_COLUMNS]).alias("replaces")
    )
    linked = sparse_left_join(delivered, replaced.checkpoint(), VERSION)
    versions = linked.unionByName(single.where("_new").drop("_new"), allowMissingColumns=True)
    parts = versions.withColumns(dict(zip(PARTITIONS, (to_int_code("i94yr"), to_int_code("i94mon")))))
    _write_parts(parts.select(*HISTORY_SCHEMA.names), store)


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """All versions, with the delivery that replaced each and the columns that changed since the one before.

    ``changed_columns`` is null for the first version of a record and empty if nothing changed.
    """
    versions = stored_versions(spark, store)
    resent = F.col(REPLACED_ID).isNotNull()
    closed = versions.where(resent).select(
        "cicid",
        "replaces.i94yr",
        "replaces.i94mon",
        F.col("i94yr").alias("replaced_yr"),
        F.col("i94mon").alias("replaced_mon"),
    )
    changed = [
        F.when(~F.col(c).eqNullSafe(F.col(f"replaces.{c}")), F.lit(c)) for c in ARRIVALS_COLUMNS if c not in UNCOMPARED
    ]
    listed = versions.withColumn("changed_columns", F.when(resent, F.concat_ws(",", *changed)))
    return sparse_left_join(listed, closed, VERSION).select(
        *ARRIVALS_COLUMNS, "replaced_yr", "replaced_mon", "changed_columns"
    )


def record_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Add all deliveries of the arrivals to a history, and list every version it holds."""
    store = store or new_run_dir(spark, "record_history")
    add_deliveries(spark, inputs.arrivals(spark, data_dir), store)
    return read_history(spark, store)


def summarise(records: DataFrame, *keys: str, sign: str = "1") -> DataFrame:
    """Arrivals, departures and days of stay per month of arrival, country, state and visa class.

    Each record counts ``sign`` times.  It has departed if its departure is recorded and not before
    its arrival.
    """
    arrived = sas_to_date("arrdate")
    stay = F.datediff(sas_to_date("depdate"), arrived)
    groups = records.select(
        *keys,
        F.year(arrived).alias("year"),
        F.month(arrived).alias("month"),
        to_int_code("i94res").alias("country_code"),
        F.coalesce("i94addr", F.lit(MISSING_TEXT)).alias("state_code"),
        "visatype",
        F.expr(sign).cast("long").alias("_sign"),
        F.when(stay >= 0, stay).alias("_stay"),
    )
    departed = F.when(F.col("_stay").isNotNull(), F.col("_sign")).otherwise(0)
    return groups.groupBy(*keys, *SUMMARY_KEYS).agg(
        F.sum("_sign").alias("arrivals"),
        F.sum(departed).alias("departed"),
        F.sum(F.coalesce("_stay", F.lit(0)) * F.col("_sign")).alias("stay_days"),
    )


def refresh_summary(spark: SparkSession, deliveries: DataFrame, history: str, summary: str) -> None:
    """Add deliveries to the history, and store what they change in the summary.

    Only the delivered months of the history are read: a version that replaces another takes the
    other's share out of its group.
    """
    add_deliveries(spark, deliveries, history)
    months = deliveries.select(to_int_code("i94yr").alias(PARTITIONS[0]), to_int_code("i94mon").alias(PARTITIONS[1]))
    versions = stored_versions(spark, history).join(F.broadcast(months.distinct()), list(PARTITIONS), "left_semi")
    used = ("i94res", "i94addr", "visatype", "arrdate", "depdate")
    added = versions.select(*PARTITIONS, *used, F.lit(1).alias("_times"))
    taken = versions.where(F.col(REPLACED_ID).isNotNull()).select(
        *PARTITIONS, *[F.col(f"replaces.{c}") for c in used], F.lit(-1).alias("_times")
    )
    _write_parts(summarise(added.unionAll(taken), *PARTITIONS, sign="_times"), summary)


def read_summary(spark: SparkSession, summary: str) -> DataFrame:
    """The summary as of the latest delivery; groups left without records are gone."""
    parts = spark.read.parquet(summary)
    totals = parts.groupBy(*SUMMARY_KEYS).agg(*[F.sum(c).alias(c) for c in SUMMARY_SUMS])
    return totals.where(F.col("arrivals") != 0)


def refresh_dashboard_summary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Apply all deliveries of the arrivals to the dashboard's summary, each record counting once."""
    store = store or new_run_dir(spark, "refresh_dashboard_summary")
    refresh_summary(spark, inputs.arrivals(spark, data_dir), f"{store}/history", f"{store}/summary")
    return read_summary(spark, f"{store}/summary")
