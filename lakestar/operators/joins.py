"""Attach dimension attributes to the fact without changing its row count.

Every join here is a left equi-join on a lookup reduced to one row per key,
so each fact row appears exactly once.  Small lookups are broadcast only
after their row count has been checked against a bound (all lookups of one
query are counted in a single job); beyond it the join falls back to a
shuffle join.  Fact-sized lookups (travellers by id) use a skew-safe join:
the hottest keys are joined by broadcast, and the shuffle join of the rest
scatters hot and null keys so that no task receives a hot key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.operators.aggregates import state_demographic_totals
from lakestar.operators.dedupe import MAX_REPEATED, dedupe_dimension, smallest_per_key, with_keys
from lakestar.workspace import checkpoint_root

# Largest lookup, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, materialize: bool = False) -> DataFrame:
    """Broadcast ``lookup`` only when it provably holds at most ``max_rows`` rows.

    With ``materialize`` the lookup is first checkpointed to the session's
    checkpoint folder, so that a lookup derived from a large table is computed
    once for both the size check and the join.
    """
    if materialize:
        checkpoint_root(lookup.sparkSession)
        lookup = lookup.checkpoint(eager=True)
    return bounded_broadcasts([lookup], max_rows)[0]


def bounded_broadcasts(lookups: list[DataFrame], max_rows: int = BROADCAST_ROW_LIMIT) -> list[DataFrame]:
    """:func:`bounded_broadcast` for several lookups, with all row counts taken in one job."""
    counted = reduce(
        DataFrame.unionByName,
        [lk.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(i).alias("i"), "rows") for i, lk in enumerate(lookups)],
    )
    rows = {r.i: r.rows for r in counted.collect()}
    return [F.broadcast(lk) if rows[i] <= max_rows else lk for i, lk in enumerate(lookups)]


def _keyed(lookup: DataFrame, key: str) -> DataFrame:
    return lookup.where(F.col(key).isNotNull())


def attach(fact: DataFrame, lookup: DataFrame, key: str, materialize: bool = False) -> DataFrame:
    """Left join on ``key`` with a lookup holding one row per key value."""
    side = bounded_broadcast(_keyed(lookup, key), materialize=materialize)
    added = [c for c in lookup.columns if c != key]
    return fact.join(side, on=key, how="left").select(*fact.columns, *added)


def attach_all(fact: DataFrame, lookups: list[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join several one-row-per-key lookups, checking all their sizes in one job."""
    sides = bounded_broadcasts([_keyed(lk, key) for lk, key in lookups])
    out = fact
    for side, (lk, key) in zip(sides, lookups):
        added = [c for c in lk.columns if c != key]
        out = out.join(side, on=key, how="left").select(*out.columns, *added)
    return out


def country_lookup(countries: DataFrame) -> DataFrame:
    """country_code -> country, the smallest (country, line_no) winning."""
    return smallest_per_key(countries, "country_code", ["country", "line_no"]).select("country_code", "country")


def port_lookup(ports: DataFrame) -> DataFrame:
    """port_code -> port_name, port_state_code, the smallest (port_name, state_code, line_no) winning."""
    best = smallest_per_key(ports, "port_code", ["port_name", "state_code", "line_no"])
    return best.select("port_code", "port_name", F.col("state_code").alias("port_state_code"))


def mode_lookup(modes: DataFrame) -> DataFrame:
    """mode_code -> mode_name, the smallest (mode_name, line_no) winning."""
    return smallest_per_key(modes, "mode_code", ["mode_name", "line_no"]).select("mode_code", "mode_name")


def visa_lookup(visa_dim: DataFrame) -> DataFrame:
    """visatype -> category, description, after dedupe_dimension."""
    return dedupe_dimension(visa_dim).select("visatype", "category", "description")


def date_lookup(date_dim: DataFrame) -> DataFrame:
    """arr_date -> month, year_of_data, the smallest (year_of_data, month) winning.

    The fact-sized date table first shrinks to its distinct (date, year, month)
    triples with a hash aggregate, so only those few rows are sorted to pick
    the smallest per date.
    """
    triples = date_dim.groupBy("arr_date", "year_of_data", "month").agg(F.count(F.lit(1)).alias("_rows"))
    # _rows rides along as a last tie-breaker (never reached: triples are
    # distinct); it keeps the optimiser from folding the hash pre-aggregate away.
    best = smallest_per_key(triples, "arr_date", ["year_of_data", "month"])
    return best.select("arr_date", "month", "year_of_data")


def immigrant_lookup(immigrant_dim: DataFrame) -> DataFrame:
    """id (as long) -> age, year_of_birth, gender, the smallest winning, and how many rows have the id."""
    names = ["age", "year_of_birth", "gender"]
    best = immigrant_dim.groupBy(F.col("id").cast("long").alias("id")).agg(
        F.min(F.struct(*names)).alias("_best"), F.count(F.lit(1)).alias("_n")
    )
    return best.select("id", *[F.col(f"_best.{c}").alias(c) for c in names], "_n")


def demographics_lookup(demographics: DataFrame) -> DataFrame:
    """state_code -> state_cities, state_population."""
    totals = state_demographic_totals(demographics)
    return totals.select(
        "state_code",
        F.col("cities").alias("state_cities"),
        F.col("total_population").alias("state_population"),
    )


def join_country(fact: DataFrame, countries: DataFrame) -> DataFrame:
    return attach(fact, country_lookup(countries), "country_code")


def join_port(fact: DataFrame, ports: DataFrame) -> DataFrame:
    return attach(fact, port_lookup(ports), "port_code")


def join_mode(fact: DataFrame, modes: DataFrame) -> DataFrame:
    return attach(fact, mode_lookup(modes), "mode_code")


def join_visa(fact: DataFrame, visa_dim: DataFrame) -> DataFrame:
    return attach(fact, visa_lookup(visa_dim), "visatype")


def join_date(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """The date lookup comes from a fact-sized table, so it is materialised
    once before its size is checked and it is broadcast."""
    return attach(fact, date_lookup(date_dim), "arr_date", materialize=True)


def join_demographics(fact: DataFrame, demographics: DataFrame) -> DataFrame:
    return attach(fact, demographics_lookup(demographics), "state_code")


def sparse_left_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join with a lookup that has few of the keys of ``df``: only rows with these keys are shuffled.

    Every executor gets hashes of the lookup's keys; if there are more than MAX_REPEATED, all rows are shuffled.
    """
    hashes = lookup.select(F.xxhash64(*keys).alias("_hash")).distinct()
    if hashes.count() > MAX_REPEATED:
        return df.join(lookup, list(keys), "left")
    met = with_keys(df, keys, hashes, "left_semi").join(lookup, list(keys), "left")
    return met.unionByName(with_keys(df, keys, hashes, "left_anti"), allowMissingColumns=True)


# A key is hot when it carries at least this many fact rows ...
HOT_KEY_ROWS = 1_000_000
# ... and at least this part of them all, so there are never more hot keys than this.
MAX_HOT_KEYS = 10_000


def _spread_key(df: DataFrame, key: str, spread: Column, buckets: int = 4096) -> Column:
    """A long join key: the key itself, or where ``spread`` holds, a value outside
    the 32-bit range chosen by a hash of the row.  Such rows match nothing and
    are scattered over many shuffle partitions instead of piling into one."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    return F.when(spread, F.lit(-(1 << 40)) - salt).otherwise(F.col(key).cast("long"))


def skew_safe_left_join(
    fact: DataFrame, lookup: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS, max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Left join of a fact-sized ``lookup`` (one row per long ``key``) without hot-key stragglers.

    ``lookup`` also tells, as ``_n``, how many fact rows have its key.  Keys
    with at least ``hot_rows`` rows and a ``max_hot_keys``-th of all rows are
    joined by broadcast, so their rows never move; there can be no more than
    ``max_hot_keys`` of them.  All other rows go through a shuffle join in
    which hot and null keys are replaced by scattered keys that match nothing.
    """
    added = [c for c in lookup.columns if c not in (key, "_n")]
    # Both branches read the same filtered lookup, so Spark computes it once.
    lookup = lookup.where(F.col(key).isNotNull())
    hot_rows = max(hot_rows, -(-fact.count() // max_hot_keys))
    hot_lookup = lookup.where(F.col("_n") >= hot_rows).select(
        F.col(key).alias("_hk"), *[F.col(c).alias(f"_h_{c}") for c in added]
    )
    flagged = fact.join(F.broadcast(hot_lookup), F.col(key).cast("long") == F.col("_hk"), "left")
    jk = _spread_key(fact, key, F.col(key).isNull() | F.col("_hk").isNotNull())
    cold = lookup.select(F.col(key).alias("_jk"), *added)
    joined = flagged.withColumn("_jk", jk).join(cold, "_jk", "left")
    return joined.select(*fact.columns, *[F.coalesce(F.col(f"_h_{c}"), F.col(c)).alias(c) for c in added])


def join_immigrant(fact: DataFrame, immigrant_dim: DataFrame) -> DataFrame:
    """Both sides hold one row per arrival: a skew-safe shuffle join on id."""
    return skew_safe_left_join(fact, immigrant_lookup(immigrant_dim), "id")


def star_join(
    fact: DataFrame,
    countries: DataFrame,
    ports: DataFrame,
    modes: DataFrame,
    visa_dim: DataFrame,
    immigrant_dim: DataFrame,
    date_dim: DataFrame,
    demographics: DataFrame,
) -> DataFrame:
    """One wide row per fact row with the attributes of all seven dimensions."""
    wide = join_immigrant(fact, immigrant_dim)
    wide = attach_all(
        wide,
        [
            (country_lookup(countries), "country_code"),
            (port_lookup(ports), "port_code"),
            (mode_lookup(modes), "mode_code"),
            (visa_lookup(visa_dim), "visatype"),
            (demographics_lookup(demographics), "state_code"),
        ],
    )
    wide = join_date(wide, date_dim)
    return wide.select(
        *fact.columns,
        "country",
        "port_name",
        "port_state_code",
        "mode_name",
        "category",
        "description",
        "age",
        "year_of_birth",
        "gender",
        "month",
        "year_of_data",
        "state_cities",
        "state_population",
    )
