"""Load the six inputs of a data folder and prepare them for the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestar.operators.prepare import fill_nulls, typed_arrivals
from lakestar.operators.star import extract_star, immigration_fact
from lakestar.sources.repair import (
    repair_country_lines,
    repair_mode_lines,
    repair_port_lines,
    repair_visa_lines,
)
from lakestar.sources.tables import read_table


def arrivals(spark: SparkSession, data_dir: str, declared: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "arrivals", declared)


def filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_nulls(arrivals(spark, data_dir))


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_arrivals(arrivals(spark, data_dir))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return immigration_fact(typed(spark, data_dir))


def demographics(spark: SparkSession, data_dir: str, declared: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "city_demographics", declared)


def ports(spark: SparkSession, data_dir: str, declared: bool = False) -> DataFrame:
    return repair_port_lines(read_table(spark, data_dir, "port_lines", declared))


def countries(spark: SparkSession, data_dir: str, declared: bool = False) -> DataFrame:
    return repair_country_lines(read_table(spark, data_dir, "country_lines", declared))


def visas(spark: SparkSession, data_dir: str, declared: bool = False) -> DataFrame:
    return repair_visa_lines(read_table(spark, data_dir, "visa_lines", declared))


def modes(spark: SparkSession, data_dir: str, declared: bool = False) -> DataFrame:
    return repair_mode_lines(read_table(spark, data_dir, "mode_lines", declared))


def star(spark: SparkSession, data_dir: str, declared: bool = False) -> dict[str, DataFrame]:
    """The eight star tables, keyed by name (inputs read with their declared schemas if ``declared``)."""
    return extract_star(
        typed_arrivals(arrivals(spark, data_dir, declared)),
        modes(spark, data_dir, declared),
        ports(spark, data_dir, declared),
        visas(spark, data_dir, declared),
        countries(spark, data_dir, declared),
        demographics(spark, data_dir, declared),
    )
