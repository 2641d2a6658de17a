"""Laws the jobs promise, on the odd tables and on small made-up rows."""

from pyspark.sql import functions as F

from lakestar.operators import quality
from lakestar.operators.dedupe import dedupe_dimension
from lakestar.operators.prepare import fill_nulls, typed_arrivals
from lakestar.plans import inputs, refresh, reports, star
from lakestar.spec import ARRIVALS_SCHEMA
from tests.compare import row_multiset

_BASE = {
    "cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "i94cit": 102.0, "i94res": 102.0, "i94port": "AAA",
    "arrdate": 20545.0, "i94mode": 1.0, "i94addr": "QT", "depdate": 20550.0, "i94bir": 30.0, "i94visa": 2.0,
    "count": 1.0, "dtadfile": "20160401", "visapost": None, "occup": None, "entdepa": "G", "entdepd": "O",
    "entdepu": None, "matflag": "M", "biryear": 1986.0, "dtaddto": "06302016", "gender": "F", "insnum": None,
    "airline": "XX", "admnum": 12345678901.0, "fltno": "100", "visatype": "PA",
}


def _rows(spark, changes):
    """Made-up arrivals rows: the base row with the given changes applied."""
    rows = []
    for change in changes:
        row = dict(_BASE, **change)
        rows.append(tuple(row[f.name] for f in ARRIVALS_SCHEMA.fields))
    return spark.createDataFrame(rows, ARRIVALS_SCHEMA)


def test_fill_nulls_is_idempotent_and_complete(spark, data_root):
    arrivals = inputs.arrivals(spark, f"{data_root}/odd")
    once = fill_nulls(arrivals)
    assert row_multiset(fill_nulls(once).collect()) == row_multiset(once.collect())
    for c in ("depdate", "i94bir", "biryear", "i94mode"):
        assert once.where(F.col(c).isNull() | F.isnan(c)).count() == 0
    for c in ("dtadfile", "i94addr", "occup", "gender"):
        assert once.where(F.col(c).isNull()).count() == 0


def test_blank_and_junk_values_are_not_filled(spark):
    df = fill_nulls(_rows(spark, [{"i94addr": ""}, {"i94addr": "  "}, {"i94addr": "99"}, {"i94addr": None}]))
    assert [r.i94addr for r in df.collect()] == ["", "  ", "99", "unknown"]


def test_joins_keep_the_fact_row_count(spark, data_root):
    data = f"{data_root}/odd"
    n = inputs.fact(spark, data).count()
    for job in (star.join_country, star.join_port, star.join_mode, star.join_visa, star.join_immigrant,
                star.join_date, star.join_demographics, star.star_join):
        assert job(spark, data).count() == n, job.__name__


def test_group_counts_add_up(spark, data_root):
    data = f"{data_root}/odd"
    n = inputs.fact(spark, data).count()
    by_state = {r.state_code: r.arrivals for r in reports.arrivals_by_state(spark, data).collect()}
    assert sum(by_state.values()) == n
    summed = {}
    for r in reports.arrivals_by_state_month(spark, data).collect():
        summed[r.state_code] = summed.get(r.state_code, 0) + r.arrivals
    assert summed == by_state


def test_dedupe_dimension_is_idempotent(spark, data_root):
    visa = star.visa_dim(spark, f"{data_root}/odd")
    once = dedupe_dimension(visa)
    assert row_multiset(dedupe_dimension(once).collect()) == row_multiset(once.collect())
    assert once.count() == visa.select("visatype").distinct().count()


def test_quarantine_rules_on_made_up_rows(spark):
    typed = typed_arrivals(
        _rows(
            spark,
            [
                {},  # clean
                {"cicid": 3e9},  # id does not fit 32 bits
                {"i94mode": 1e12},  # mode does not fit 32 bits
                {"visatype": None},
                {"i94addr": "A LONG ADDRESS TEXT"},
                {"i94port": "PORT-CODE-TOO-LONG"},
                {"visatype": "TOOLONG"},
                {"dtadfile": "20160231"},
                {"arrdate": float("nan")},
            ],
        )
    )
    got = {tuple(r.rules) for r in quality.quarantine_rules(typed).collect()}
    assert got == {
        (),
        ("id_null",),
        ("mode_null",),
        ("visatype_null",),
        ("state_too_long",),
        ("port_too_long",),
        ("visatype_too_long",),
        ("bad_file_date",),
        ("arr_date_null",),
    }


def test_merge_is_order_free_and_keeps_latest(spark, scratch):
    jan = _rows(spark, [{"cicid": 1.0, "i94mon": 1.0, "depdate": None}, {"cicid": 3.0, "i94mon": 1.0},
                        {"cicid": 3.0, "i94mon": 1.0}])  # record 3 delivered twice
    feb = _rows(spark, [{"cicid": 2.0, "i94mon": 2.0, "i94bir": float("nan")}])
    mar = _rows(spark, [{"cicid": 1.0, "i94mon": 3.0, "depdate": 20600.0, "matflag": "M"}])  # re-sent record 1
    for delivery in (mar, jan, feb, jan):
        refresh.merge_deliveries(spark, delivery, f"{scratch}/a")
    for delivery in (jan, feb, mar):
        refresh.merge_deliveries(spark, delivery, f"{scratch}/b")
    a = refresh.read_records(spark, f"{scratch}/a")
    b = refresh.read_records(spark, f"{scratch}/b")
    assert row_multiset(a.collect()) == row_multiset(b.collect())
    rows = {r.cicid: r for r in a.collect()}
    assert sorted(rows) == [1.0, 2.0, 3.0]
    assert rows[1.0].i94mon == 3.0 and rows[1.0].depdate == 20600.0
    assert rows[2.0].i94bir != rows[2.0].i94bir  # NaN kept


def test_results_do_not_depend_on_partitioning(spark, data_root):
    data = f"{data_root}/odd"
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(row_multiset(reports.arrivals_by_country_port(spark, data).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
