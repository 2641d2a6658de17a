"""Each job with cross-check SQL agrees with DuckDB running that SQL on the same tables."""

import pytest

from tests.cases import ORACLE_CASES
from tests.compare import compare, duck_connection

_CONNECTIONS = {}


def _con(path):
    if path not in _CONNECTIONS:
        _CONNECTIONS[path] = duck_connection(path)
    return _CONNECTIONS[path]


@pytest.mark.parametrize("name", sorted(ORACLE_CASES))
@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_matches_cross_check_sql(spark, data_root, scale, name):
    path = f"{data_root}/{scale}"
    job, sql = ORACLE_CASES[name]
    problems = compare(job(spark, path), _con(path), sql)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize(
    "name", ["derive_columns", "late_arrivals_report", "clean_visa_codes", "check_types", "age_bands_by_country"]
)
def test_same_results_with_ansi_off(spark, data_root, name):
    path = f"{data_root}/odd"
    job, sql = ORACLE_CASES[name]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        problems = compare(job(spark, path), _con(path), sql)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert not problems, "\n".join(problems)
