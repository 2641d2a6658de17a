"""The record history and the dashboard summary against plain rules, delivery by delivery and replayed."""

import math

import pytest
from pyspark.sql import functions as F

from lakestar.plans import history, inputs, refresh
from lakestar.spec import ARRIVALS_COLUMNS
from tests.compare import row_multiset


def _deliveries(arrivals):
    months = sorted((r.i94yr, r.i94mon) for r in arrivals.select("i94yr", "i94mon").distinct().collect())
    return [arrivals.where((F.col("i94yr") == y) & (F.col("i94mon") == m)) for y, m in months]


def _differs(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return False
    return a != b


def expected_history(rows):
    """Versions of each record in order, each compared with the one before."""
    records = {}
    for r in rows:
        records.setdefault(r.cicid, {})[(r.i94yr, r.i94mon)] = r
    out = []
    for versions in records.values():
        months = sorted(versions)
        for i, month in enumerate(months):
            row, changed = versions[month], None
            if i:
                before = versions[months[i - 1]]
                compared = [c for c in ARRIVALS_COLUMNS if c not in ("cicid", "i94yr", "i94mon", "dtadfile")]
                changed = ",".join(c for c in compared if _differs(row[c], before[c]))
            out.append((*row, *(months[i + 1] if i + 1 < len(months) else (None, None)), changed))
    return out


@pytest.fixture(scope="module")
def arrivals(spark, data_root):
    return inputs.arrivals(spark, f"{data_root}/odd").cache()


@pytest.fixture(scope="module")
def expected(arrivals):
    return row_multiset(expected_history(arrivals.collect()))


def test_history_of_all_deliveries_at_once(spark, data_root, arrivals, expected):
    got = history.record_history(spark, f"{data_root}/odd")
    assert row_multiset(got.collect()) == expected
    current = got.where("replaced_yr IS NULL").select(*ARRIVALS_COLUMNS)
    assert row_multiset(current.collect()) == row_multiset(refresh.latest_per_record(arrivals).collect())


def test_deliveries_one_by_one_and_again(spark, arrivals, expected, scratch):
    """Fewer months keep the test short; the last one is applied twice, as after a stop."""
    months = _deliveries(arrivals)
    first, rest = months[0].unionAll(months[1]), months[2:4]
    for delivery in (first, *rest, rest[-1]):
        history.refresh_summary(spark, delivery, f"{scratch}/history", f"{scratch}/summary")
    applied = first.unionAll(rest[0]).unionAll(rest[1])
    stored = history.read_history(spark, f"{scratch}/history").collect()
    assert row_multiset(stored) == row_multiset(expected_history(applied.collect()))
    kept = history.read_summary(spark, f"{scratch}/summary")
    plain = history.summarise(refresh.latest_per_record(applied))
    assert row_multiset(kept.collect()) == row_multiset(plain.collect())


def test_resent_record_moves_between_groups(spark, scratch):
    """Made-up records: one is re-sent with another state and a departure."""
    def delivery(month, *rows):
        known = {"i94yr": 2016.0, "i94mon": month, "i94res": 5.0, "visatype": "B2", "arrdate": 20454.0, "count": 1.0}
        full = [{c: (known | r).get(c) for c in ARRIVALS_COLUMNS} for r in rows]
        return spark.createDataFrame([tuple(r.values()) for r in full], history.ARRIVALS_SCHEMA)

    january = delivery(1.0, {"cicid": 1.0, "i94addr": "CA"}, {"cicid": 2.0, "i94addr": "NY", "depdate": float("nan")})
    february = delivery(2.0, {"cicid": 1.0, "i94addr": None, "depdate": 20457.0}, {"cicid": 3.0, "i94addr": "NY", "depdate": 20453.0})
    for step in (january, february, february):
        history.refresh_summary(spark, step, f"{scratch}/h", f"{scratch}/s")
    got = {tuple(r)[3:] for r in history.read_summary(spark, f"{scratch}/s").collect()}
    assert got == {("unknown", "B2", 1, 1, 3), ("NY", "B2", 2, 0, 0)}
    versions = {(r.cicid, r.i94mon): (r.replaced_mon, r.changed_columns) for r in history.read_history(spark, f"{scratch}/h").collect()}
    assert versions == {(1.0, 1.0): (2.0, None), (1.0, 2.0): (None, "i94addr,depdate"), (2.0, 1.0): (None, None), (3.0, 2.0): (None, None)}


def test_only_records_with_several_rows_are_set_apart(spark, scratch, monkeypatch):
    """Made-up records: copies, one re-sent twice, and ids or months that are missing and so link nothing."""
    monkeypatch.setattr(history, "new_run_dir", lambda spark, label: f"{scratch}/{label}")
    months = {1.0: [1.0, 1.0, 2.0, 3.0], 2.0: [2.0, 4.0], 3.0: [2.0], None: [5.0, 6.0], 4.0: [5.0, None], 5.0: [None]}
    rows = [tuple({"cicid": i, "i94yr": 2016.0, "i94mon": m}.get(c) for c in ARRIVALS_COLUMNS) for m, ids in months.items() for i in ids]
    history.add_deliveries(spark, spark.createDataFrame(rows, history.ARRIVALS_SCHEMA), f"{scratch}/store")
    apart = spark.read.parquet(f"{scratch}/repeated_records").select("cicid").collect()
    assert sorted((r.cicid for r in apart), key=str) == [1.0, 1.0, 2.0, 2.0, 2.0, 5.0, 5.0, None, None]
    got = history.read_history(spark, f"{scratch}/store")
    assert "IsNotNull(replaces.cicid)" in got._jdf.queryExecution().executedPlan().toString()
    found = [(r.cicid, r.i94mon, r.replaced_mon, r.changed_columns) for r in got.collect()]
    linked = {(2.0, 1.0): (2.0, None), (2.0, 2.0): (3.0, ""), (2.0, 3.0): (None, "")}
    want = {(i, m): linked.get((i, m), (None, None)) for m, ids in months.items() for i in ids}
    assert row_multiset(found) == row_multiset([(*k, *v) for k, v in want.items()])


def test_summary_skips_files_without_replaced_versions(spark, scratch, monkeypatch):
    """Made-up records: one is re-sent without its state, one comes once."""
    plans, write = [], history._write_parts
    planned = lambda rows, store: (plans.append(rows._jdf.queryExecution().executedPlan().toString()), write(rows, store))
    monkeypatch.setattr(history, "_write_parts", planned)
    known = {"i94yr": 2016.0, "i94res": 5.0, "visatype": "B2", "arrdate": 20454.0}
    sent = [{"cicid": 1.0, "i94mon": 1.0, "i94addr": "CA"}, {"cicid": 1.0, "i94mon": 2.0}, {"cicid": 2.0, "i94mon": 1.0, "i94addr": "CA"}]
    rows = spark.createDataFrame([tuple((known | r).get(c) for c in ARRIVALS_COLUMNS) for r in sent], history.ARRIVALS_SCHEMA)
    history.refresh_summary(spark, rows, f"{scratch}/h", f"{scratch}/s")
    assert "IsNotNull(replaces.cicid)" in plans[-1]
    found = history.read_summary(spark, f"{scratch}/s").select("state_code", "arrivals").collect()
    assert sorted(map(tuple, found)) == [("CA", 1), ("unknown", 1)]


def test_summary_agrees_with_latest_versions(spark, data_root, arrivals):
    got = history.refresh_dashboard_summary(spark, f"{data_root}/odd")
    records = refresh.latest_per_record(arrivals)
    assert row_multiset(got.collect()) == row_multiset(history.summarise(records).select(*got.columns).collect())
    assert got.agg(F.sum("arrivals")).first()[0] == records.count()
