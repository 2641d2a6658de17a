"""Physical plans stay JVM-side, prune columns and broadcast only small lookups."""

from lakestar.operators import joins
from lakestar.operators import star as star_ops
from lakestar.plans import inputs, reports, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_or_cartesian_nodes(spark, data_root):
    data = f"{data_root}/sf0.001"
    for job in (reports.top_countries, reports.arrivals_by_country_port, star.star_join, star.join_immigrant):
        plan = _plan(job(spark, data))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_fact_scan_reads_only_needed_columns(spark, data_root):
    data = f"{data_root}/sf0.001"
    plan = _plan(reports.arrivals_by_state(spark, data))
    assert "ReadSchema: struct<i94addr:string>" in plan


def test_lookup_joins_are_broadcast(spark, data_root):
    data = f"{data_root}/sf0.001"
    plan = _plan(star.join_country(spark, data))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_traveller_join_forces_no_broadcast(spark, data_root):
    """Both sides are fact-sized: without Spark's own size-based choice the join shuffles."""
    data = f"{data_root}/sf0.001"
    typed = inputs.typed(spark, data)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(joins.join_immigrant(star_ops.immigration_fact(typed), star_ops.immigrant_dim(typed)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the bounded set of hot keys is broadcast; the fact-sized lookup is shuffled.
    assert "SortMergeJoin" in plan


def test_hot_ids_are_joined_by_broadcast(spark):
    """A record id carried by a third of the rows is attached map-side, not shuffled to one task."""
    # Made-up fact: id 7 holds a third of the rows, and some ids are null.
    fact = spark.range(0, 3000).selectExpr(
        "CAST(CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 = 1 THEN NULL ELSE id END AS INT) AS id", "id AS v"
    )
    dim = spark.range(0, 3000).selectExpr(
        "CAST(id AS INT) AS id", "CAST(id % 90 AS INT) AS age", "CAST(2000 - id % 90 AS INT) AS year_of_birth",
        "'F' AS gender",
    )
    out = joins.skew_safe_left_join(fact, joins.immigrant_lookup(dim), "id", hot_rows=500)
    rows = {r.v: r for r in out.collect()}
    assert len(rows) == 3000
    assert rows[0].age == 7 and rows[3].age == 7 and rows[4].age == 4
    assert rows[11].id is None and rows[11].age is None
    assert "BroadcastHashJoin" in _plan(out)
