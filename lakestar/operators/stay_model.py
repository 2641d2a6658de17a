"""A model of how long visitors stay: the median stay of earlier travellers who were alike.

Who counts as alike is learned too.  Several sets of traits are tried, each over all stays, and the
one that errs least on a later month is kept.  Medians are merged from partial results of all
tasks, so no group of travellers is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.operators.joins import bounded_broadcast

# Traits known on arrival, as sets to group travellers by; the first one is that of all travellers.
TRAITS = ((), ("i94mode",), ("i94mode", "visatype"), ("i94mode", "airline"), ("i94mode", "i94res"), ("i94mode", "i94port"), ("i94mode", "i94visa", "i94addr"))
# Stays that a group must have; smaller ones are answered with the median of all travellers.
LEAST_STAYS = 30


def _group(traits: tuple[str, ...]) -> Column:
    return F.to_json(F.struct(*[F.col(t) for t in traits])) if traits else F.lit("{}")


def _grouped(records: DataFrame, sets: list[int]) -> DataFrame:
    """Each record once for each of the sets of traits, with its group in it."""
    groups = [F.struct(F.lit(i).alias("traits"), _group(TRAITS[i]).alias("group")) for i in sets]
    return records.select("*", F.inline(F.array(*groups)))


def typical_stays(stays: DataFrame, sets: list[int]) -> DataFrame:
    """traits, group, stays, typical_days: the median ``stay_days`` of every large enough group."""
    found = _grouped(stays, sets).groupBy("traits", "group").agg(
        F.count(F.lit(1)).alias("stays"), F.percentile_approx("stay_days", 0.5).cast("double").alias("typical_days")
    )
    return found.where((F.col("stays") >= LEAST_STAYS) | (F.col("traits") == 0))


def estimate(records: DataFrame, model: DataFrame, sets: list[int]) -> DataFrame:
    """``records``, once for each set of traits, with ``expected_stay_days``; 0 if nothing was learned."""
    overall = model.where("traits = 0").select("typical_days").first()
    rows = _grouped(records, sets).join(bounded_broadcast(model.drop("stays")), ["traits", "group"], "left")
    expected = F.coalesce("typical_days", F.lit(overall[0] if overall else 0.0))
    return rows.select(*records.columns, "traits", expected.alias("expected_stay_days"))


def choose_traits(earlier: DataFrame, later: DataFrame) -> int:
    """The set of traits whose medians over the earlier stays come nearest to the later ones."""
    sets = list(range(len(TRAITS)))
    errors = estimate(later, typical_stays(earlier, sets), sets).groupBy("traits").agg(
        F.avg(F.abs(F.col("expected_stay_days") - F.col("stay_days"))).alias("error")
    )
    best = errors.orderBy("error", "traits").first()
    return best["traits"] if best else 0
