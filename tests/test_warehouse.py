"""Typed warehouse tables: positional bulk copy and the all-or-nothing checked load."""

import uuid

import pytest
from pyspark.sql import functions as F

from lakestar.plans import inputs, warehouse
from lakestar.spec import STAR_TABLE_NAMES


def _database():
    return f"lakestar_test_{uuid.uuid4().hex[:10]}"


def test_delivered_star_loads_once_per_key_and_again(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    db = _database()
    for run in ("first", "second"):
        rows = {r.table_name: r for r in warehouse.load_warehouse(spark, data, f"{scratch}/{run}", db).collect()}
        assert set(rows) == set(STAR_TABLE_NAMES) and all(r.loaded for r in rows.values())
        for name, row in rows.items():
            assert spark.table(f"`{db}`.`{name}`").count() == row.rows_loaded
    fact = inputs.fact(spark, data)
    short = fact.where(F.coalesce(F.char_length("state_code"), F.lit(0)) <= 10)
    assert rows["immigration_fact"].rows_loaded == short.select("id").distinct().count()
    assert rows["immigration_fact"].rows_set_aside == fact.count() - short.count()
