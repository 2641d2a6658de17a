"""Helpers to compare a Spark result with the result of DuckDB cross-check SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = ("arrivals", "city_demographics", "port_lines", "country_lines", "visa_lines", "mode_lines")

_SPARK_TO_DUCK = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "boolean": "BOOLEAN",
}


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (int, str, bool)):
        return v
    return str(v)


def row_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql: str) -> list[str]:
    """Problems found (empty when the results agree as multisets with equal schemas)."""
    problems = []
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck_types = [str(t) for t in rel.types]
    duck_rows = rel.fetchall()
    spark_cols = spark_df.columns
    spark_types = [_SPARK_TO_DUCK.get(t, t) for _, t in spark_df.dtypes]
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        problems.append(f"columns differ: spark {spark_cols} vs sql {duck_cols}")
    if spark_types != duck_types:
        problems.append(f"types differ: spark {spark_types} vs sql {duck_types}")
    spark_rows = [tuple(r) for r in spark_df.collect()]
    a, b = row_multiset(spark_rows), row_multiset(duck_rows)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_sql = list((b - a).elements())[:5]
        problems.append(
            f"rows differ: spark {len(spark_rows)} vs sql {len(duck_rows)}; "
            f"only in spark {only_spark}; only in sql {only_sql}"
        )
    return problems
