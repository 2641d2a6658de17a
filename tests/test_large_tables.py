"""Large tables are written and joined without sorting or moving all their rows."""

from pyspark.sql import functions as F

from lakestar.operators import dedupe, dictionary, joins
from lakestar.plans import parts, refresh
from lakestar.spec import STAR_TABLES


def rows_of(df):
    return sorted(map(repr, df.collect()))


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_parts_are_written_without_a_sort(spark, tmp_path):
    spark.sql(f"CREATE TABLE monthly (n long, month int) USING parquet PARTITIONED BY (month) LOCATION '{tmp_path}/monthly'")
    explain = "EXPLAIN INSERT OVERWRITE monthly SELECT id, cast(id % 12 AS int) FROM range(99)"
    try:
        assert "Sort" in spark.sql(explain).first()[0]
        with parts.parts_kept_open(spark):
            assert "Sort" not in spark.sql(explain).first()[0]
        assert "Sort" in spark.sql(explain).first()[0]
    finally:
        spark.sql("DROP TABLE monthly")
    for _ in range(2):
        parts.replace_parts(spark.range(99).withColumn("month", (F.col("id") % 12).cast("int")), f"{tmp_path}/store", "month")
    assert spark.read.parquet(f"{tmp_path}/store").count() == 99


def test_only_repeated_rows_are_compared_whole(spark, monkeypatch):
    nan = float("nan")
    rows = [(1.0, "a"), (1.0, "a"), (1.0, None), (None, "a"), (None, None), (None, None), (nan, "b"), (nan, "b"), (2.0, "b")]
    df = spark.createDataFrame(rows, "x double, y string")
    single, repeated = dedupe.split_repeated(df, "x", "y")
    assert (2.0, "b") in [tuple(r) for r in single.collect()]
    assert (2.0, "b") not in [tuple(r) for r in repeated.collect()]
    want = rows_of(df.dropDuplicates())
    assert rows_of(dedupe.dedupe_rows(df)) == want
    monkeypatch.setattr(dedupe, "MAX_REPEATED", 0)
    assert rows_of(dedupe.dedupe_rows(df)) == want


def test_records_with_one_row_are_not_moved(spark):
    rows = [(1.0, 2016.0, 1.0, "old"), (1.0, 2016.0, 2.0, "new"), (2.0, 2016.0, 1.0, "only"), (None, 2016.0, 1.0, "x"), (None, 2016.0, 3.0, "y")]
    df = spark.createDataFrame(rows, "cicid double, i94yr double, i94mon double, v string")
    latest = refresh.latest_per_record(df)
    assert sorted(r.v for r in latest.collect()) == ["new", "only", "y"]
    assert "Union" in plan_of(latest)


def test_sparse_join_equals_a_left_join(spark, monkeypatch):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    lookup = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "k int, w string")
    want = rows_of(df.join(lookup, "k", "left"))
    assert rows_of(joins.sparse_left_join(df, lookup, ["k"])) == want
    monkeypatch.setattr(joins, "MAX_REPEATED", 0)
    assert rows_of(joins.sparse_left_join(df, lookup, ["k"])) == want


def test_the_dictionary_counts_distinct_values_one_by_one(spark):
    columns = STAR_TABLES["port_dim"].columns
    df = spark.range(6).select(*[(F.col("id") % 4).cast("string").cast(c.dtype).alias(c.name) for c in columns])
    found = dictionary.data_dictionary({("port_dim",): df})
    assert {r.distinct_values for r in found.collect()} == {4}
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
