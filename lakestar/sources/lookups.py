"""Positional CSV readers for the lookup files, as they are delivered.

These readers bind fields by position and ignore header names.  They do not
repair defects: padding stays, a comma inside a name cuts it, and a surplus
field is dropped.  Use :mod:`lakestar.sources.repair` for the repaired lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.spec import DEMOGRAPHICS_SCHEMA

# Optional sign and digits, with white space around them.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _raw_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a comma-separated file with a header as text fields, by position.

    Quote handling is off so that a stray quote cannot swallow later lines;
    white space is kept; missing trailing fields are null and surplus ones dropped.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        # Whole-file reading keeps lines of white space; only empty lines are skipped.
        .option("multiLine", True)
        .option("lineSep", "\n")
        .csv(path)
    )


def text_to_int(value: Column | str) -> Column:
    """Integer text with optional sign and surrounding white space -> int, else null."""
    c = F.col(value) if isinstance(value, str) else value
    return F.when(c.rlike(_INTEGER_TEXT), F.regexp_replace(c, r"^\s+|\s+$", "").try_cast("int"))


def scan_ports(spark: SparkSession, path: str) -> DataFrame:
    """Port lookup file as three text columns: port_code, port_name, state_code."""
    return _raw_csv(spark, path, ["port_code", "port_name", "state_code"])


def scan_visas(spark: SparkSession, path: str) -> DataFrame:
    """Visa lookup file: visa_code int, visatype, category, description."""
    raw = _raw_csv(spark, path, ["visa_code", "visatype", "category", "description"])
    return raw.withColumn("visa_code", text_to_int("visa_code"))


def scan_modes(spark: SparkSession, path: str) -> DataFrame:
    """Arrival-mode lookup file: mode_code int, mode_name."""
    raw = _raw_csv(spark, path, ["mode_code", "mode_name"])
    return raw.withColumn("mode_code", text_to_int("mode_code"))


def scan_countries(spark: SparkSession, path: str) -> DataFrame:
    """Country lookup file: country_code int (null when unparsable), country."""
    raw = _raw_csv(spark, path, ["country_code", "country"])
    return raw.withColumn("country_code", text_to_int("country_code"))


def scan_demographics(spark: SparkSession, path: str) -> DataFrame:
    """Semicolon-separated demographics with a header, bound by position to twelve typed columns.

    Empty fields are nulls; strings keep their padding.
    """
    return (
        spark.read.schema(DEMOGRAPHICS_SCHEMA)
        .option("header", True)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        # Quoted fields may hold line breaks of any kind.
        .option("multiLine", True)
        .option("lineSep", "\n")
        .csv(path)
    )
