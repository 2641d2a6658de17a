"""Place names, code repairs, unusual days and stay estimates on made-up rows with plain answers."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from lakestar.operators import code_repair, daily, disclosure, forecast, stay_model
from lakestar.operators.aggregates import cities
from lakestar.operators.place_names import match_cities
from lakestar.plans import inputs, refresh, stays


def _parts(name):
    plain = "".join(c.lower() if c.isascii() else c for c in name or "" if c.isalnum())
    return {plain[i : i + 3] for i in range(len(plain) - 2)}


def test_port_cities_against_all_pairs(spark, data_root):
    data = f"{data_root}/odd"
    ports, listed = inputs.ports(spark, data), cities(inputs.demographics(spark, data))
    all_cities, expected = listed.collect(), {}
    for p in ports.collect():
        found = []
        for c in all_cities:
            a, b = _parts(p.port_name), _parts(c.city)
            if a and b and p.state_code == c.state_code and 10 * len(a & b) >= 7 * min(len(a), len(b)):
                found.append((-len(a & b) / min(len(a), len(b)), -len(a & b), len(b), c.city, c.total_population))
        best = min(found, default=None, key=lambda f: f[:4])
        expected[p.line_no] = (best[3], -best[0], best[4]) if best else (None, None, None)
    got = {r.line_no: (r.city, r.similarity, r.total_population) for r in match_cities(ports, listed).collect()}
    assert got == expected
    assert sum(city is not None for city, _, _ in got.values()) > 0


def test_spelling_variants_and_ties(spark):
    ports = spark.createDataFrame(
        [(2, "A", "SAINT-ELMO, PORT", "XX"), (3, "B", "Nó", "XX"), (4, "C", None, "XX"), (5, "D", "Elmo", None)],
        "line_no long, port_code string, port_name string, state_code string",
    )
    listed = spark.createDataFrame(
        [("XX", "Saint Elmo", 10), ("XX", "Elmo", 20), ("YY", "Saint Elmo", 30)], "state_code string, city string, total_population int"
    )
    got = {r.line_no: (r.city, r.total_population) for r in match_cities(ports, listed).collect()}
    assert got == {2: ("Saint Elmo", 10), 3: (None, None), 4: (None, None), 5: (None, None)}


def test_ambiguous_codes_stay(spark):
    fact = spark.createDataFrame([("ca ", "b2"), ("CA", "B2\t"), ("ny", None), ("zz", "x")], "state_code string, visatype string")
    valid = {
        "state_code": spark.createDataFrame([("CA",), ("NY",), ("Ny",), (None,)], "code string"),
        "visatype": spark.createDataFrame([("B2",), ("B2",)], "code string"),
    }
    repairs = code_repair.find_repairs(fact, valid)
    assert {tuple(r) for r in repairs.collect()} == {("state_code", "ca ", "CA", 1), ("visatype", "b2", "B2", 1), ("visatype", "B2\t", "B2", 1)}
    fixed = code_repair.apply_repairs(fact, repairs, list(valid))
    assert sorted(map(tuple, fixed.collect()), key=str) == sorted([("CA", "B2", 2), ("CA", "B2", 1), ("ny", None, 0), ("zz", "x", 0)], key=str)
    assert code_repair.find_repairs(fixed, valid).isEmpty()


def test_exactly_three_deviations_are_usual(spark):
    """28 days of 0 and 2 arrivals by turns have mean 1 and deviation 1, so 4 is just usual and 5 is not."""
    def port(code, last):
        start = dt.date(2016, 1, 1)
        counts = [2 * (i % 2) for i in range(28)] + [last]
        return [(code, start + dt.timedelta(i)) for i, n in enumerate(counts) for _ in range(n)]

    fact = spark.createDataFrame(port("A", 4) + port("B", 5) + port(None, 5), "port_code string, arr_date date")
    days = F.sequence(F.lit(dt.date(2016, 1, 1)), F.lit(dt.date(2016, 1, 29)))
    got = {tuple(r) for r in daily.unusual_days(fact, days).collect()}
    assert got == {(code, dt.date(2016, 1, 29), 5, 1.0, 4.0) for code in ("B", None)}


def test_stay_model_chooses_the_telling_traits(spark):
    """Made-up travellers whose stay depends on mode and airline only."""
    pick = random.Random(5)
    rows = []
    for _ in range(3000):
        mode, airline = pick.choice([1.0, 3.0]), pick.choice(["AA", "BB"])
        rows.append((mode, airline, pick.choice("xyz"), 5.0, "P", 2.0, "CA", int(10 * mode + 40 * (airline == "BB") + pick.choice([-1, 0, 1]))))
    schema = "i94mode double, airline string, visatype string, i94res double, i94port string, i94visa double, i94addr string, stay_days int"
    known = spark.createDataFrame(rows, schema)
    chosen = stay_model.choose_traits(known, known)
    assert stay_model.TRAITS[chosen] == ("i94mode", "airline")
    model = stay_model.typical_stays(known, [0, chosen])
    new = spark.createDataFrame([(3.0, "BB", "q", None, None, None, None, None), (9.0, None, None, None, None, None, None, None)], schema)
    expected = [r.expected_stay_days for r in stay_model.estimate(new, model, [chosen]).orderBy("i94mode").collect()]
    assert expected[0] == 70.0 and expected[1] > 0


def test_stays_beat_the_median(spark, data_root, scratch):
    got = stays.predict_stay_length(spark, f"{data_root}/sf0.01", scratch)
    errors = spark.read.parquet(f"{scratch}/errors").first()
    assert errors.mean_error_days <= 0.99 * errors.mean_error_of_median
    assert got.where("expected_stay_days IS NULL OR isnan(expected_stay_days) OR expected_stay_days < 0").isEmpty()
    assert got.count() == inputs.arrivals(spark, f"{data_root}/sf0.01").select("cicid").distinct().count()


def test_nothing_to_learn_from(spark, data_root, scratch):
    one = inputs.arrivals(spark, f"{data_root}/odd").where("i94mon = 3")
    one.write.parquet(f"{scratch}/data/arrivals.parquet")
    got = stays.predict_stay_length(spark, f"{scratch}/data", f"{scratch}/out")
    assert {tuple(r) for r in got.select("learned_from", "expected_stay_days").distinct().collect()} == {(False, 0.0)}


def test_open_counts_merge_small_groups(spark):
    """Made-up travellers of one month: a large group, two that are enough together, and one left over."""
    groups = [(2016, 1, 5, "CA", "0-17", "F", 12), (2016, 1, 5, "CA", "75+", "F", 6), (2016, 1, 5, "CA", "75+", "M", 5), (2016, 1, None, "NY", "75+", "M", 9)]
    frame = spark.createDataFrame(groups, "year int, month int, country_code int, state_code string, age_band string, gender string, records long")
    published, withheld = disclosure.open_counts(frame, 10)
    assert {tuple(r) for r in published.collect()} == {(0, *groups[0]), (1, 2016, 1, 5, "CA", None, None, 11)}
    assert [r.records for r in withheld.collect()] == [9]


def test_published_and_withheld_are_all_records(spark, data_root, scratch):
    data = f"{data_root}/odd"
    counts = refresh.publish_open_counts(spark, data, scratch).collect()
    report = {r.level: r.records for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert min(r.records for r in counts) >= 10
    assert sum(report.values()) == inputs.arrivals(spark, data).select("cicid").distinct().count()
    per_level = Counter()
    for r in counts:
        per_level[r.level] += r.records
    assert per_level == {level: n for level, n in report.items() if level is not None}


def test_forecast_follows_level_and_weekday(spark):
    """A made-up port with 8 arrivals on Mondays, 4 on Tuesdays and none on other days; another that fell silent."""
    first = dt.date(2016, 2, 1)
    days = [first - dt.timedelta(i + 1) for i in range(28)]
    rows = [("A", d) for d in days for _ in range({0: 8, 1: 4}.get(d.weekday(), 0))] + [("B", dt.date(2015, 5, 1))]
    pattern = forecast.learn_pattern(spark.createDataFrame(rows, "port_code string, arr_date date"), first)
    got = {(r.port_code, r.day): r.expected_arrivals for r in forecast.forecast_month(pattern, first).collect()}
    assert len(got) == 2 * 29
    assert got["A", first] == 8 and got["A", dt.date(2016, 2, 9)] == 4 and got["A", dt.date(2016, 2, 29)] == 8
    assert sum(v for (port, _), v in got.items() if port == "B") == 0


def test_forecast_beats_the_week_before(spark, data_root, scratch):
    got = stays.forecast_arrivals(spark, f"{data_root}/sf0.01", scratch)
    errors = spark.read.parquet(f"{scratch}/errors").first()
    assert errors.mean_squared_error <= 1.05 * errors.repeating_last_week
    latest = inputs.arrivals(spark, f"{data_root}/sf0.01").where("i94mon = 12")
    known = latest.where("arrdate >= 20789").count()  # from the first of December on
    # Ports without any earlier arrival are not forecast.
    assert 0.99 * known <= got.agg(F.sum("arrivals")).first()[0] <= known
    assert got.where("expected_arrivals IS NULL OR isnan(expected_arrivals) OR expected_arrivals < 0").isEmpty()
