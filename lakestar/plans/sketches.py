"""Approximate-summary jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestar.operators import sketches
from lakestar.plans import inputs


def approx_distinct_ports_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_ports_by_country(inputs.fact(spark, data_dir))


def approx_age_quantiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_age_quantiles_by_country(inputs.arrivals(spark, data_dir))


def approx_stay_quantiles_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_stay_quantiles_by_visa(inputs.arrivals(spark, data_dir))


def approx_top_ports(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return sketches.heavy_hitter_ports(inputs.fact(spark, data_dir), share)
