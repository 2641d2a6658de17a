"""Reports over a few made-up arrivals whose answers are plain to see."""

from lakestar.operators.aggregates import arrivals_by_airline_month
from lakestar.operators.deliveries import matched_departures, repeat_deliveries_by_month

ROWS = [
    # cicid, i94yr, i94mon, matflag, depdate
    (1.0, 2016.0, 1.0, None, None),
    (1.0, 2016.0, 1.0, None, None),
    (1.0, 2016.0, 2.0, "M", 20500.0),
    (2.0, 2016.0, 1.0, None, float("nan")),
    (3.0, 2016.0, 1.0, "m", 20490.0),
    (4.0, 2016.0, 2.0, "M", 20510.0),
]
SCHEMA = "cicid double, i94yr double, i94mon double, matflag string, depdate double"


def test_matched_departures_look_ahead(spark):
    rows = matched_departures(spark.createDataFrame(ROWS, SCHEMA)).collect()
    got = {(r.year_of_data, r.month): tuple(r)[2:] for r in rows}
    assert got == {(2016, 1): (3, 0.0, 1 / 3, 1 / 3), (2016, 2): (2, 1.0, 1.0, 0.0)}


def test_repeats_and_resent_records(spark):
    arrivals = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.month: tuple(r)[2:] for r in repeat_deliveries_by_month(arrivals).collect()}
    assert got == {1: (4, 3, 1, 0), 2: (2, 2, 0, 1)}


def test_air_share_by_carrier(spark):
    rows = [("AA", 20454.0, 1.0), ("AA", 20454.0, 2.0), ("aa", 20454.0, 1.0), (None, None, 4.0)]
    filled = spark.createDataFrame(rows, "airline string, arrdate double, i94mode double")
    got = {tuple(r) for r in arrivals_by_airline_month(filled).collect()}
    assert got == {("AA", 2016, 1, 2, 0.5), ("aa", 2016, 1, 1, 1.0), (None, None, None, 1, 0.0)}
