"""Approximate summaries stay within their stated error of brute-force answers."""

import pytest
from pyspark.sql import functions as F

from lakestar.operators.aggregates import stays
from lakestar.plans import inputs, sketches


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_distinct_ports_within_error(spark, odd):
    est = {r.country_code: r.distinct_ports for r in sketches.approx_distinct_ports_by_country(spark, odd).collect()}
    exact = {
        r.country_code: r.n
        for r in inputs.fact(spark, odd).groupBy("country_code").agg(F.countDistinct("port_code").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(est[k] - n) <= allowed, (k, est[k], n)


def _rank_ok(values, v, q, tol=0.01):
    """v is an input value whose rank is within tol*n of q*n."""
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - tol * n <= q * n <= hi + tol * n


def test_age_quantiles_within_rank_error(spark, odd):
    got = {r.country_code: r for r in sketches.approx_age_quantiles_by_country(spark, odd).collect()}
    raw = inputs.arrivals(spark, odd)
    ages = {}
    for r in raw.select(F.col("i94res").try_cast("int").alias("c"), "i94bir").collect():
        a = r.i94bir
        if a is not None and a == a and a >= 0:
            ages.setdefault(r.c, []).append(a)
    assert got.keys() == ages.keys()
    for c, vals in ages.items():
        assert got[c].ages == len(vals)
        assert _rank_ok(vals, got[c].p50_age, 0.5)
        assert _rank_ok(vals, got[c].p90_age, 0.9)


def test_stay_quantiles_within_rank_error(spark, odd):
    got = {r.visatype: r for r in sketches.approx_stay_quantiles_by_visa(spark, odd).collect()}
    per_visa = {}
    for r in stays(inputs.arrivals(spark, odd)).collect():
        per_visa.setdefault(r.visatype, []).append(r.stay_days)
    assert got.keys() == per_visa.keys()
    for v, vals in per_visa.items():
        assert got[v].stays == len(vals)
        assert _rank_ok(vals, got[v].p50_stay_days, 0.5)
        assert _rank_ok(vals, got[v].p95_stay_days, 0.95)


def test_heavy_hitter_ports(spark, odd):
    got = {r.port_code: r.arrivals_estimate for r in sketches.approx_top_ports(spark, odd).collect()}
    fact = inputs.fact(spark, odd)
    n = fact.count()
    exact = {r.port_code: r["count"] for r in fact.groupBy("port_code").count().collect()}
    for port, c in exact.items():
        if c >= 0.01 * n:
            assert port in got
        if c < 0.005 * n:
            assert port not in got
    for port, e in got.items():
        assert abs(e - exact[port]) <= 0.001 * n
