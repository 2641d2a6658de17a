"""Analytical reports over the arrivals star.

Every report counts every arrivals row once (repeats and re-sent records
included) and groups codes exactly as stored; a null code forms its own
group.  Names are attached after counting, from lookups reduced to one row
per code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.operators import aggregates as agg
from lakestar.operators import daily
from lakestar.operators.deliveries import matched_departures
from lakestar.operators.joins import attach, attach_all, country_lookup, mode_lookup, port_lookup, visa_lookup
from lakestar.operators.place_names import match_cities
from lakestar.operators.star import visa_dim
from lakestar.plans import inputs
from lakestar.plans.refresh import latest_per_record


def arrivals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per traveller address state ('unknown' where missing)."""
    return agg.arrivals_by_state(inputs.fact(spark, data_dir))


def arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per calendar year and month of the arrival date."""
    return agg.arrivals_by_month(inputs.fact(spark, data_dir))


def arrivals_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per address state and calendar month of arrival."""
    return agg.arrivals_by_state_month(inputs.fact(spark, data_dir))


def daily_arrivals_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per arrival day and port of entry."""
    return agg.daily_arrivals_by_port(inputs.fact(spark, data_dir))


def arrivals_by_country_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per residence country and port of entry, with their names."""
    counts = agg.count_by(inputs.fact(spark, data_dir), "country_code", "port_code")
    named = attach_all(
        counts,
        [
            (country_lookup(inputs.countries(spark, data_dir)), "country_code"),
            (port_lookup(inputs.ports(spark, data_dir)).drop("port_state_code"), "port_code"),
        ],
    )
    return named.select("country_code", "country", "port_code", "port_name", "arrivals")


def top_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k residence countries sending the most arrivals."""
    counts = agg.count_by(inputs.fact(spark, data_dir), "country_code")
    top = agg.ranked_top(counts, k, [F.desc("arrivals"), F.asc_nulls_last("country_code")])
    named = attach(top, country_lookup(inputs.countries(spark, data_dir)), "country_code")
    return named.select("rank", "country_code", "country", "arrivals")


def top_ports(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest ports of entry with the port's name and state."""
    counts = agg.count_by(inputs.fact(spark, data_dir), "port_code")
    top = agg.ranked_top(counts, k, [F.desc("arrivals"), F.asc_nulls_last("port_code")])
    named = attach(top, port_lookup(inputs.ports(spark, data_dir)), "port_code")
    return named.select("rank", "port_code", "port_name", "port_state_code", "arrivals")


def top_ports_per_country(
    spark: SparkSession, data_dir: str, k: int = 3, country_codes: Sequence[int] | None = None
) -> DataFrame:
    """The k most used ports of entry of each (or each listed) residence country."""
    pairs = arrivals_by_country_port(spark, data_dir)
    if country_codes is not None:
        pairs = pairs.where(F.col("country_code").isin(list(country_codes)))
    ranked = agg.top_per_group(pairs, "country_code", k, [F.desc("arrivals"), F.asc_nulls_last("port_code")])
    return ranked.select("country_code", "country", "rank", "port_code", "port_name", "arrivals")


def top_states(spark: SparkSession, data_dir: str, k: int = 10, direction: str = "most") -> DataFrame:
    """The k most (or least) visited address states, with their names."""
    if direction not in ("most", "least"):
        raise ValueError("direction must be 'most' or 'least'")
    by_count = F.desc("arrivals") if direction == "most" else F.asc("arrivals")
    counts = agg.arrivals_by_state(inputs.fact(spark, data_dir))
    top = agg.ranked_top(counts, k, [by_count, F.asc_nulls_last("state_code")])
    named = attach(top, agg.state_names(inputs.demographics(spark, data_dir)), "state_code")
    return named.select("rank", "state_code", "state_name", "arrivals")


def arrivals_by_visa_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per visa class with its category and description."""
    counts = agg.count_by(inputs.fact(spark, data_dir), "visatype")
    named = attach(counts, visa_lookup(visa_dim(inputs.visas(spark, data_dir))), "visatype")
    return named.select("visatype", "category", "description", "arrivals")


def arrivals_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per arrival mode (missing modes filled as 4, Unknown) with its name."""
    counts = agg.count_by(inputs.fact(spark, data_dir), "mode_code")
    named = attach(counts, mode_lookup(inputs.modes(spark, data_dir)), "mode_code")
    return named.select("mode_code", "mode_name", "arrivals")


def state_demographic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """City populations summed per state, each city counted once."""
    return agg.state_demographic_totals(inputs.demographics(spark, data_dir))


def arrivals_per_capita_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per 100,000 residents of each address state."""
    counts = agg.arrivals_by_state(inputs.fact(spark, data_dir))
    totals = agg.state_demographic_totals(inputs.demographics(spark, data_dir)).select(
        "state_code", F.col("total_population").alias("population")
    )
    joined = attach(counts, totals, "state_code")
    per_100k = F.when(F.col("population") != 0, F.col("arrivals") * F.lit(100000.0) / F.col("population"))
    return joined.select("state_code", "arrivals", "population", per_100k.alias("per_100k"))


def stay_length_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of stay per visa class, over present departures not before arrival."""
    return agg.stay_length_by_visa(inputs.arrivals(spark, data_dir))


def age_bands_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per residence country and age band ('unknown' kept apart)."""
    return agg.age_bands_by_country(inputs.arrivals(spark, data_dir))


def gender_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per residence country and recorded gender ('unknown' where missing)."""
    return agg.gender_by_country(inputs.typed(spark, data_dir))


def busiest_arrival_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k days with the most arrivals."""
    counts = agg.count_by(inputs.fact(spark, data_dir).where(F.col("arr_date").isNotNull()), "arr_date")
    top = agg.ranked_top(counts, k, [F.desc("arrivals"), F.asc("arr_date")])
    return top.select("rank", "arr_date", "arrivals")


def arrivals_by_port_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals by the port's own state beside the travellers' address state."""
    counts = agg.count_by(inputs.fact(spark, data_dir), "port_code", "state_code")
    with_port = attach(counts, port_lookup(inputs.ports(spark, data_dir)), "port_code")
    pairs = with_port.groupBy("port_state_code", "state_code").agg(F.sum("arrivals").alias("arrivals"))
    same = F.coalesce(F.col("port_state_code") == F.col("state_code"), F.lit(False))
    return pairs.select("port_state_code", "state_code", "arrivals", same.alias("same_state"))


def arrivals_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per residence country and calendar month of arrival, with the country name."""
    fact = inputs.fact(spark, data_dir)
    counts = agg.count_by(
        fact, "country_code", F.year("arr_date").alias("year"), F.month("arr_date").alias("month")
    )
    named = attach(counts, country_lookup(inputs.countries(spark, data_dir)), "country_code")
    return named.select("country_code", "country", "year", "month", "arrivals")


def overstays_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures after the admitted-until date, per visa class."""
    return agg.overstays_by_visa(inputs.arrivals(spark, data_dir))


def stay_length_by_visa_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of stay per visa class and calendar month of arrival, for seasonal comparison."""
    return agg.stay_length_by_visa_month(inputs.arrivals(spark, data_dir))


def port_traveller_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per port of entry: its own state, its most common traveller address state, and
    how many of its travellers live in the port's state.

    Counted over (port, address state) pairs first, so a busy port adds one
    partial count per state and task; the ranking runs over those pairs.
    """
    pairs = agg.count_by(inputs.fact(spark, data_dir), "port_code", "state_code")
    with_port = attach(pairs, port_lookup(inputs.ports(spark, data_dir)), "port_code")
    per_port = Window.partitionBy("port_code")
    same = F.when(F.col("state_code") == F.col("port_state_code"), F.col("arrivals")).otherwise(F.lit(0))
    totals = with_port.withColumn("_total", F.sum("arrivals").over(per_port)).withColumn(
        "_same", F.sum(same).over(per_port)
    )
    ranked = agg.top_per_group(totals, "port_code", 1, [F.desc("arrivals"), F.asc_nulls_last("state_code")])
    return ranked.select(
        "port_code",
        "port_name",
        "port_state_code",
        F.col("_total").alias("arrivals"),
        F.col("state_code").alias("top_state_code"),
        F.col("arrivals").alias("top_state_arrivals"),
        F.col("_same").alias("same_state_arrivals"),
    )


def arrivals_by_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per carrier and calendar month of arrival, with the share that came by air."""
    return agg.arrivals_by_airline_month(inputs.filled(spark, data_dir))


def matched_departures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete the records of each delivery month are, then and by now."""
    return matched_departures(inputs.arrivals(spark, data_dir))


def arrivals_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival totals by country, state, port and month at every level of detail."""
    return agg.arrivals_drilldown(inputs.fact(spark, data_dir))


def visitors_present_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors in the country per address state and day, each record counting once."""
    used = ("cicid", "i94yr", "i94mon", "i94addr", "arrdate", "depdate")
    return daily.visitors_present(latest_per_record(inputs.arrivals(spark, data_dir).select(*used)))


def unusual_arrival_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a port had far more or far fewer arrivals than in the four weeks before."""
    return daily.unusual_days(inputs.fact(spark, data_dir), daily.delivered_days(inputs.arrivals(spark, data_dir)))


def match_port_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each port of entry with the listed city it belongs to, and that city's population."""
    return match_cities(inputs.ports(spark, data_dir), agg.cities(inputs.demographics(spark, data_dir)))
