"""Counts that can be given to outside users without exposing a person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAITS = ("year", "month", "country_code", "state_code", "age_band", "gender")
# Traits that each level hides; small groups are merged at the next level.
HIDDEN = ((), ("age_band", "gender"), ("age_band", "gender", "state_code"), ("age_band", "gender", "state_code", "country_code"))


def open_counts(groups: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Groups of at least ``least`` records at the finest level that allows it, and what stays withheld.

    ``groups`` holds TRAITS and ``records``, one row per group.  Records that a level publishes are
    not counted again at a coarser one.
    """
    published, rest = [], groups
    for level, hidden in enumerate(HIDDEN):
        shown = [F.lit(None).cast(groups.schema[t].dataType).alias(t) if t in hidden else F.col(t) for t in TRAITS]
        merged = rest.select(*shown, "records").groupBy(*TRAITS).agg(F.sum("records").alias("records"))
        published.append(merged.where(F.col("records") >= least).select(F.lit(level).alias("level"), *TRAITS, "records"))
        rest = merged.where(F.col("records") < least)
    return reduce(DataFrame.unionAll, published), rest
