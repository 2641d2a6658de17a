"""Repair codes that differ from a valid one only by case or padding."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.operators.joins import attach_all


def normal_form(code: Column | str) -> Column:
    """``code`` without white space at both ends and with A-Z in lower case."""
    return F.translate(F.regexp_replace(code, r"^\s+|\s+\z", ""), string.ascii_uppercase, string.ascii_lowercase)


def find_repairs(fact: DataFrame, valid: dict[str, DataFrame]) -> DataFrame:
    """kind, old_code, new_code, rows: the codes of ``fact`` to repair.

    ``valid`` has the valid codes (one column) of each kind, a kind being a column of ``fact``.
    A code that is not valid is replaced by the only valid one with the same normal form; with
    more than one of them it is ambiguous and stays.
    """
    each = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("old_code")) for kind in valid])
    used = fact.select(F.inline(each)).where("old_code IS NOT NULL").groupBy("kind", "old_code").agg(F.count(F.lit(1)).alias("rows"))
    codes = reduce(DataFrame.unionAll, [df.toDF("code").select(F.lit(kind).alias("kind"), "code") for kind, df in valid.items()])
    codes = codes.where("code IS NOT NULL").distinct()
    wrong = used.join(codes.withColumnRenamed("code", "old_code"), ["kind", "old_code"], "left_anti")
    forms = codes.groupBy("kind", normal_form("code").alias("form")).agg(F.min("code").alias("new_code"), F.count("code").alias("n"))
    found = wrong.withColumn("form", normal_form("old_code")).join(forms.where("n = 1"), ["kind", "form"])
    return found.select("kind", "old_code", "new_code", "rows")


def apply_repairs(fact: DataFrame, repairs: DataFrame, kinds: list[str]) -> DataFrame:
    """``fact`` with the repaired codes, and ``repairs``: how many of its codes changed."""
    new = {kind: F.col(f"_new_{kind}") for kind in kinds}
    lookups = [
        (repairs.where(F.col("kind") == kind).select(F.col("old_code").alias(kind), F.col("new_code").alias(f"_new_{kind}")), kind)
        for kind in kinds
    ]
    changed = reduce(Column.__add__, [c.isNotNull().cast("int") for c in new.values()])
    return attach_all(fact, lookups).select(
        *[F.coalesce(new[c], F.col(c)).alias(c) if c in new else F.col(c) for c in fact.columns], changed.alias("repairs")
    )
