"""Approximate summaries with bounded error.

Spark's sketch aggregates keep a fixed-size state per group (HyperLogLog++
registers, Greenwald-Khanna summaries) that merges map-side, so a group
holding a large share of the rows costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions import to_int_code
from lakestar.operators.aggregates import stays

# Relative standard deviation of the distinct-count sketch (about 16 KB of registers).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_ports_by_country(fact: DataFrame) -> DataFrame:
    """country_code, distinct_ports (estimated count of distinct non-null port codes)."""
    return fact.groupBy("country_code").agg(
        F.approx_count_distinct("port_code", DISTINCT_RSD).cast("long").alias("distinct_ports")
    )


def approx_age_quantiles_by_country(arrivals: DataFrame) -> DataFrame:
    """country_code, ages, p50_age, p90_age over present, non-negative raw ages."""
    age = F.col("i94bir")
    present = arrivals.where(age.isNotNull() & ~F.isnan(age) & (age >= 0))
    q = F.percentile_approx(age, [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        present.groupBy(to_int_code("i94res").alias("country_code"))
        .agg(F.count(F.lit(1)).alias("ages"), q.alias("_q"))
        .select("country_code", "ages", F.col("_q")[0].alias("p50_age"), F.col("_q")[1].alias("p90_age"))
    )


def approx_stay_quantiles_by_visa(arrivals: DataFrame) -> DataFrame:
    """visatype, stays, p50_stay_days, p95_stay_days over present departures not before arrival."""
    q = F.percentile_approx("stay_days", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        stays(arrivals)
        .groupBy("visatype")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
        .select("visatype", "stays", F.col("_q")[0].alias("p50_stay_days"), F.col("_q")[1].alias("p95_stay_days"))
    )


def heavy_hitter_ports(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """port_code, arrivals_estimate for ports carrying at least ``share`` of all rows.

    Ports form a small key space, so the counts are exact: each task sends at
    most one partial count per port through the shuffle.  The threshold comes
    from the fact's row count, a single number that needs no column data.
    """
    total = fact.count()
    counts = fact.groupBy("port_code").agg(F.count(F.lit(1)).alias("arrivals_estimate"))
    return counts.where(F.col("arrivals_estimate") >= F.lit(share * total)).select("port_code", "arrivals_estimate")
