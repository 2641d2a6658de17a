"""Typed warehouse tables in the Spark catalog: reset, bulk copy and checked load.

The tables carry the warehouse column names and types of the star specs.
Text widths are verified by the checked load rather than by the column type,
so a bulk copy never stops halfway on one long value.  Loads read every part file of the staged folders
and append by column position.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.operators.dedupe import smallest_per_key
from lakestar.plans import inputs
from lakestar.plans.sinks import read_csv, write_star_tables
from lakestar.workspace import new_run_dir
from lakestar.spec import STAR_TABLE_NAMES, STAR_TABLES, ddl_columns


def _qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def drop_tables(spark: SparkSession, database: str) -> DataFrame:
    """Drop the eight warehouse tables if they exist; returns the remaining table names."""
    for name in STAR_TABLE_NAMES:
        spark.sql(f"DROP TABLE IF EXISTS {_qualified(database, name)}")
    return spark.sql(f"SHOW TABLES IN `{database}`")


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if missing, at ``location`` when given."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> DataFrame:
    """Create the database (at ``location`` when given) and the eight typed tables if missing."""
    create_database(spark, database, location)
    for name, spec in STAR_TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_qualified(database, name)} ({ddl_columns(spec)}) USING parquet")
    return spark.sql(f"SHOW TABLES IN `{database}`")


def _text_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in STAR_TABLES[table].column_names])


def read_staged_text(spark: SparkSession, staged_root: str, table: str) -> DataFrame:
    """A staged folder as text fields bound to the table's columns by position."""
    return read_csv(spark, f"{staged_root.rstrip('/')}/{table}", _text_schema(table))


def typed_staged(staged_text: DataFrame, table: str) -> DataFrame:
    """Staged text converted to the star column types (failures become null)."""
    return staged_text.select(
        *[F.col(c.name).try_cast(c.dtype).alias(c.name) for c in STAR_TABLES[table].columns]
    )


def _warehouse_frame(typed: DataFrame, table: str) -> DataFrame:
    spec = STAR_TABLES[table]
    return typed.select(
        *[F.col(c.name).cast(c.warehouse_type).alias(c.target_name) for c in spec.columns]
    )


def _copy_one(spark: SparkSession, staged_root: str, database: str, name: str) -> tuple[str, int, int]:
    staged = typed_staged(read_staged_text(spark, staged_root, name), name)
    seen = Observation(f"staged_{name}")
    counted = staged.observe(seen, F.count(F.lit(1)).alias("rows"))
    _warehouse_frame(counted, name).write.insertInto(_qualified(database, name))
    total = spark.table(_qualified(database, name)).count()
    return name, seen.get["rows"], total


def copy_into_tables(spark: SparkSession, staged_root: str, database: str) -> DataFrame:
    """Append every staged row to its typed table by position.

    The eight copies are submitted together; rows are counted while they are
    appended.  Returns table_name, rows_appended, rows_total (after the append).
    """
    with ThreadPoolExecutor(max_workers=len(STAR_TABLE_NAMES)) as pool:
        futures = [pool.submit(_copy_one, spark, staged_root, database, n) for n in STAR_TABLE_NAMES]
        reports = [f.result() for f in futures]
    return spark.createDataFrame(reports, "table_name string, rows_appended long, rows_total long")


# Tables whose staged rows may end with the delivery they come from.
DELIVERED = ("immigration_fact", "immigrant_dim")


class Prepared(NamedTuple):
    """The rows of a table that may be loaded, how many there are, fail a check and were set aside."""

    rows: DataFrame
    loadable: int
    failing: int
    set_aside: int


def prepare_rows(spark: SparkSession, staged_root: str, name: str, out: str) -> Prepared:
    """Save the rows of a staged table that may be loaded, and count those that fail a check on the way.

    Rows with text over its declared width go to ``out/set_aside/<name>``.  Of
    the rest a table with a key keeps one row per key value: the smallest for
    the visa dimension, else that of the latest delivery.  Values are
    converted to the warehouse types; ``_failed`` names the columns where that
    was not possible.  The staged text is read again only if some of it is too long.
    """
    spec = STAR_TABLES[name]
    schema = _text_schema(name)
    if name in DELIVERED:
        schema = schema.add("_year", T.IntegerType()).add("_month", T.IntegerType())
    staged = read_csv(spark, f"{staged_root.rstrip('/')}/{name}", schema)
    too_long = [F.char_length(c.name) > c.width for c in spec.columns if c.width is not None]
    staged = staged.withColumn("_long", F.array_max(F.array(F.lit(False), *too_long)))
    widths = Observation(f"widths_{name}")
    measured = staged.observe(widths, F.count_if("_long").alias("too_long")) if too_long else staged
    failed = [
        F.when(F.col(c.name).isNotNull() & F.col(c.name).try_cast(c.warehouse_type).isNull(), F.lit(c.name))
        for c in spec.columns
    ]
    typed = measured.where("not _long").select(
        *[F.col(c.name).try_cast(c.warehouse_type).alias(c.name) for c in spec.columns],
        F.array_compact(F.array(*failed)).alias("_failed"),
        *[c for c in ("_year", "_month") if name in DELIVERED],
    )
    if name == "visa_dim":
        typed = smallest_per_key(typed, spec.key, ["visa_code", "category", "description"])
    elif spec.key is not None:
        rest = [c for c in typed.columns if c not in (spec.key, "_year", "_month")]
        latest = [c for c in ("_year", "_month") if c in typed.columns]
        best = typed.groupBy(spec.key).agg(F.max(F.struct(*latest, *rest)).alias("_best"))
        typed = best.select(spec.key, *[F.col(f"_best.{c}").alias(c) for c in rest])
    ready, aside = f"{out}/ready/{name}", f"{out}/set_aside/{name}"
    required = [F.col(c).isNull() for c in (*spec.not_null, spec.key) if c is not None]
    failing = F.count_if(reduce(Column.__or__, required, F.size("_failed") > 0))
    seen = Observation(f"prepared_{name}")
    checked = typed.select(*spec.column_names, "_failed").observe(seen, F.count(F.lit(1)).alias("rows"), failing.alias("failing"))
    checked.write.parquet(ready)
    rejected = staged.where("_long") if too_long and widths.get["too_long"] else staged.limit(0)
    rejected.drop("_long").write.parquet(aside)
    return Prepared(spark.read.parquet(ready), seen.get["rows"], seen.get["failing"], spark.read.parquet(aside).count())


def check_rows(rows: DataFrame, name: str) -> list[tuple[str, str, str, int]]:
    """check, table_name, detail, failures for each condition of a load, from one pass over the rows."""
    spec = STAR_TABLES[name]
    counts = {("check_types", c): F.count_if(F.array_contains("_failed", c)) for c in spec.column_names}
    counts |= {("check_not_null", c): F.count_if(F.col(c).isNull()) for c in spec.not_null}
    if spec.key is not None:
        counts["check_primary_key", spec.key] = F.count_if(F.col(spec.key).isNull())
    found = rows.agg(*[n.alias(f"{check} {column}") for (check, column), n in counts.items()]).first()
    return [(check, name, column, n) for (check, column), n in zip(counts, found)]


def load_staged(
    spark: SparkSession, staged_root: str, database: str, location: str | None = None, out: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Reset the warehouse tables, check the staged star and load all of it or nothing.

    Returns (table_name, rows_loaded, rows_set_aside, loaded) and the failing
    checks, which are saved with all others under ``out/checks``.  If a copy
    fails midway, all eight tables are emptied before the error goes on.
    """
    out = out or new_run_dir(spark, "warehouse_load")
    create_database(spark, database, location)
    drop_tables(spark, database)
    create_tables(spark, database, location)
    with ThreadPoolExecutor(max_workers=len(STAR_TABLE_NAMES)) as pool:
        ready = dict(zip(STAR_TABLE_NAMES, pool.map(lambda n: prepare_rows(spark, staged_root, n, out), STAR_TABLE_NAMES)))
        # Only tables with a failing row are read to tell which checks it fails.
        failing = {n: p.rows if p.failing else p.rows.limit(0) for n, p in ready.items()}
        found = [row for rows in pool.map(lambda n: check_rows(failing[n], n), STAR_TABLE_NAMES) for row in rows]
        report = spark.createDataFrame(found, "`check` string, table_name string, detail string, failures long")
        report.coalesce(1).write.parquet(f"{out}/checks")
        passed = not any(failures for *_, failures in found)
        if passed:
            insert = lambda n: _warehouse_frame(ready[n].rows, n).write.insertInto(_qualified(database, n))
            try:
                list(pool.map(insert, STAR_TABLE_NAMES))
            except Exception:
                pool.shutdown()  # no copy may still be running
                for name in STAR_TABLE_NAMES:
                    spark.sql(f"TRUNCATE TABLE {_qualified(database, name)}")
                raise
    rows = [(n, ready[n].loadable if passed else 0, ready[n].set_aside, passed) for n in STAR_TABLE_NAMES]
    loaded = spark.createDataFrame(rows, "table_name string, rows_loaded long, rows_set_aside long, loaded boolean")
    return loaded, report.where(F.col("failures") > 0)


def load_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None, database: str | None = None
) -> DataFrame:
    """Stage the star of a data folder, then reset, check and load the tables of ``database``.

    Loading into the same database again replaces what is there.
    """
    root = root or new_run_dir(spark, "load_warehouse")
    database = database or f"lakestar_{uuid.uuid4().hex[:12]}"
    tables = inputs.star(spark, data_dir)
    typed = inputs.typed(spark, data_dir)
    for name in DELIVERED:
        tables[name] = typed.select(*STAR_TABLES[name].column_names, "year_of_data", "month")
    write_star_tables(tables, f"{root}/staged")
    report, _ = load_staged(spark, f"{root}/staged", database, f"{root}/warehouse", f"{root}/load")
    return report


def copy_into_tables_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage the star of a data folder, create the typed tables and append the staged rows."""
    root = root or new_run_dir(spark, "copy_into_tables")
    write_star_tables(inputs.star(spark, data_dir), f"{root}/staged")
    database = f"lakestar_{uuid.uuid4().hex[:12]}"
    create_tables(spark, database, f"{root}/warehouse")
    return copy_into_tables(spark, f"{root}/staged", database)
