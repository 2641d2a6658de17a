"""Data-quality and delivery-report jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestar.operators import deliveries, dictionary, quality
from lakestar.plans import inputs


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_row_counts(inputs.star(spark, data_dir))


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_empty(inputs.star(spark, data_dir))


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_types(inputs.typed(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_primary_key(inputs.star(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(inputs.fact(spark, data_dir))


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_max_length(inputs.star(spark, data_dir))


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_date_order(inputs.arrivals(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(inputs.arrivals(spark, data_dir))


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.orphan_codes(
        inputs.arrivals(spark, data_dir),
        inputs.countries(spark, data_dir),
        inputs.ports(spark, data_dir),
        inputs.modes(spark, data_dir),
        inputs.visas(spark, data_dir),
        inputs.demographics(spark, data_dir),
    )


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.late_arrivals_report(inputs.arrivals(spark, data_dir))


def repeat_deliveries_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.repeat_deliveries_by_month(inputs.arrivals(spark, data_dir))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, description and content profile of every column of the eight star tables."""
    return dictionary.data_dictionary(
        {
            dictionary.ARRIVAL_TABLES: inputs.typed(spark, data_dir),
            **{(name,): df for name, df in inputs.star(spark, data_dir).items() if name not in dictionary.ARRIVAL_TABLES},
        }
    )


def compare_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each delivery departs from the one before, per column."""
    return deliveries.compare_deliveries(inputs.arrivals(spark, data_dir))
