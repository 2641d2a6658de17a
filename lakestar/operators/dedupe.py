"""Keep one row per key, or one copy of each repeated row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.workspace import checkpoint_root

# Most repeated keys, as 64-bit hashes, that are shipped to every executor.
MAX_REPEATED = 8_000_000


def smallest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key value: the row with the smallest ``order`` tuple wins.

    Comparison is field by field with null before any value; a null key forms
    one group.  ``min`` of a struct is a plain aggregate, so Spark combines it
    map-side before the shuffle and a hot key never gathers its rows in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + others])


def dedupe_dimension(visa_dim: DataFrame) -> DataFrame:
    """One visa_dim row per visatype, the smallest (visa_code, category, description) winning."""
    out = smallest_per_key(visa_dim, "visatype", ["visa_code", "category", "description"])
    return out.select("visa_code", "visatype", "category", "description")


def with_keys(df: DataFrame, keys: Sequence[str], hashes: DataFrame, how: str) -> DataFrame:
    """The rows whose ``keys`` hash to one of ``hashes`` (how="left_semi"), or to none (how="left_anti")."""
    return df.join(F.broadcast(hashes), F.xxhash64(*keys) == F.col("_hash"), how)


def split_repeated(df: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``keys`` no other row has, and all others.

    Only hashes of the keys are shuffled.  A few rows with unlike keys may be among the others, and
    if more than MAX_REPEATED keys repeat, all rows are.
    """
    checkpoint_root(df.sparkSession)
    counted = df.groupBy(F.xxhash64(*keys).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = counted.where("_rows > 1").select("_hash").checkpoint()
    if repeated.count() > MAX_REPEATED:
        return df.limit(0), df
    return with_keys(df, keys, repeated, "left_anti"), with_keys(df, keys, repeated, "left_semi")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows over all columns (null equals null, NaN equals NaN)."""
    single, repeated = split_repeated(df, *df.columns)
    return single.unionAll(repeated.dropDuplicates())
