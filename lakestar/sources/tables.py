"""Read the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files).  The arrivals keep their stored schema
so that unused columns pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestar.spec import ARRIVALS_SCHEMA, DEMOGRAPHICS_SCHEMA

INPUT_TABLES = (
    "arrivals",
    "city_demographics",
    "port_lines",
    "country_lines",
    "visa_lines",
    "mode_lines",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Declared schemas of the inputs; the lookup files all arrive as numbered lines.
DECLARED_SCHEMAS = {
    "arrivals": ARRIVALS_SCHEMA,
    "city_demographics": DEMOGRAPHICS_SCHEMA,
    "port_lines": "line_no bigint, line string",
    "country_lines": "line_no bigint, line string",
    "visa_lines": "line_no bigint, line string",
    "mode_lines": "line_no bigint, line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = False) -> DataFrame:
    """Read one input table, with the schema stored in its files or, if ``declared``, the declared one."""
    reader = spark.read.schema(DECLARED_SCHEMAS[name]) if declared else spark.read
    return reader.parquet(table_path(data_dir, name))


def scan_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Raw arrivals with their stored schema; every column passes through."""
    return spark.read.parquet(path)
