"""Incremental stores of typed arrivals: monthly partition refresh, record
upserts and validation with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions import sas_to_date, to_int_code
from lakestar.operators import code_repair, disclosure, quality
from lakestar.operators import star as star_ops
from lakestar.operators.aggregates import age_band
from lakestar.operators.dedupe import split_repeated
from lakestar.operators.prepare import typed_arrivals
from lakestar.plans import inputs
from lakestar.plans.parts import PART_OPTIONS, parts_kept_open, replace_parts
from lakestar.spec import ARRIVALS_COLUMNS, MISSING_TEXT
from lakestar.workspace import checkpoint_root, new_run_dir

PARTITIONS = ("year_of_data", "month")


def refresh_store(typed: DataFrame, store: str) -> None:
    """Write typed arrivals partitioned by delivery year and month, replacing only
    the partitions present in ``typed``.

    Dynamic partition overwrite makes a rerun, or a restart after a failed
    run, leave the store exactly as one clean run would.  Rows are not
    shuffled by partition value, so a busy month never lands in one task.
    """
    replace_parts(typed, store, *PARTITIONS)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store)


def store_partitions(spark: SparkSession, store: str) -> DataFrame:
    """year_of_data, month, rows for every stored partition."""
    return read_store(spark, store).groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))


def project_from_store(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """Fact, date and traveller tables projected from the typed store."""
    typed = read_store(spark, store)
    return {
        "immigration_fact": star_ops.immigration_fact(typed),
        "date_dim": star_ops.date_dim(typed),
        "immigrant_dim": star_ops.immigrant_dim(typed),
    }


def refresh_month(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Apply every delivery month of the arrivals to a typed store and list its partitions.

    Each delivery replaces only its own partition, so applying the months one
    by one or all together gives the same store.
    """
    store = store or new_run_dir(spark, "refresh_month")
    refresh_store(typed_arrivals(inputs.arrivals(spark, data_dir)), store)
    return store_partitions(spark, store)


def latest_per_record(rows: DataFrame) -> DataFrame:
    """One row per cicid: the one from the latest delivery (largest i94yr, i94mon).

    Rows sharing cicid and delivery month are copies, so any of them may win;
    ``max`` of a struct is combined map-side before the shuffle by cicid.
    Records with a single row stay where they are.
    """
    single, rows = split_repeated(rows, "cicid")
    rest = [c for c in rows.columns if c not in ("cicid", "i94yr", "i94mon")]
    best = rows.groupBy("cicid").agg(F.max(F.struct("i94yr", "i94mon", *rest)).alias("_r"))
    latest = best.select("cicid", *[F.col(f"_r.{c}").alias(c) for c in ("i94yr", "i94mon", *rest)])
    return single.unionAll(latest.select(*rows.columns))


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, store: str) -> None:
    """Upsert whole delivery months into the record store.

    Each delivery month is a partition of its own, replaced when it is
    delivered again; no other month is read or written.  Which row of a record
    counts is decided on reading, so merging is idempotent and order-free.
    """
    months = deliveries.select(
        *ARRIVALS_COLUMNS, to_int_code("i94yr").alias("delivery_year"), to_int_code("i94mon").alias("delivery_month")
    )
    replace_parts(months, store, "delivery_year", "delivery_month")


def read_records(spark: SparkSession, store: str) -> DataFrame:
    """Each record of the store once, as its latest delivery has it."""
    return latest_per_record(spark.read.parquet(store).select(*ARRIVALS_COLUMNS))


def merge_arrival_updates(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert all deliveries of the arrivals into a record store keyed by cicid."""
    store = store or new_run_dir(spark, "merge_arrival_updates")
    merge_deliveries(spark, inputs.arrivals(spark, data_dir), store)
    return read_records(spark, store)


def quarantine(typed: DataFrame, out_dir: str) -> None:
    """Split typed arrivals by the fact's declared constraints, in one pass.

    Rows are written under ``outcome=clean`` or ``outcome=quarantine``; a
    quarantined row carries the array of rules it breaks.
    """
    tagged = quality.quarantine_rules(typed).withColumn(
        "outcome", F.when(F.size("rules") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    )
    with parts_kept_open(typed.sparkSession):
        tagged.write.mode("overwrite").options(**PART_OPTIONS).partitionBy("outcome").parquet(out_dir)


def quarantine_arrivals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """cicid, i94yr, i94mon, rule for each quarantined row and rule it breaks."""
    out_dir = out_dir or new_run_dir(spark, "quarantine_arrivals")
    quarantine(inputs.typed(spark, data_dir), out_dir)
    held = spark.read.parquet(out_dir).where(F.col("outcome") == "quarantine")
    return held.select("cicid", "i94yr", "i94mon", F.explode("rules").alias("rule"))


def repair_arrival_codes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fact with state, port and visa codes repaired; the list of repairs is saved in ``out_dir``."""
    out_dir = out_dir or new_run_dir(spark, "repair_arrival_codes")
    fact = inputs.fact(spark, data_dir)
    valid = {
        "state_code": inputs.demographics(spark, data_dir).select("state_code"),
        "port_code": inputs.ports(spark, data_dir).select("port_code"),
        "visatype": inputs.visas(spark, data_dir).select("visatype"),
    }
    code_repair.find_repairs(fact, valid).write.mode("overwrite").parquet(out_dir)
    return code_repair.apply_repairs(fact, spark.read.parquet(out_dir), list(valid))


def publish_open_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Records per group of traveller traits, coarsened until no group has fewer than ``k``.

    ``out_dir`` receives the published groups (``counts``) and how many records each level has and
    how many are withheld (``report``, with a null level).
    """
    out_dir = out_dir or new_run_dir(spark, "publish_open_counts")
    used = ("cicid", "i94yr", "i94mon", "arrdate", "i94res", "i94addr", "i94bir", "gender")
    records = latest_per_record(inputs.arrivals(spark, data_dir).select(*used))
    date = sas_to_date("arrdate")
    groups = records.groupBy(
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        to_int_code("i94res").alias("country_code"),
        F.coalesce("i94addr", F.lit(MISSING_TEXT)).alias("state_code"),
        age_band(F.col("i94bir")).alias("age_band"),
        F.coalesce("gender", F.lit(MISSING_TEXT)).alias("gender"),
    ).agg(F.count(F.lit(1)).alias("records"))
    checkpoint_root(spark)
    published, withheld = disclosure.open_counts(groups.checkpoint(), k)
    published.write.mode("overwrite").parquet(f"{out_dir}/counts")
    counts = spark.read.parquet(f"{out_dir}/counts")
    rest = withheld.select(F.lit(None).cast("int").alias("level"), "records")
    report = counts.select("level", "records").unionAll(rest).groupBy("level").agg(F.sum("records").alias("records"))
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    return counts
