"""Data-quality checks.  Each returns a small report DataFrame a caller can gate on.

The checks stand in for what a typed warehouse load would enforce (types,
primary keys, NOT NULL, VARCHAR widths) and run in Spark before any load.
Each table is scanned once per check: all columns of a table are measured
in one aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions import sas_to_date
from lakestar.functions.text import char_length, is_missing
from lakestar.operators.prepare import TYPED_CONVERSIONS
from lakestar.spec import STAR_TABLES


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count for every table, labelled by its own name."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name, df in tables.items()
        ]
    )


def check_not_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count, passed (row_count above 0); reports and never raises."""
    return table_row_counts(tables).withColumn("passed", F.col("row_count") > 0)


def check_not_null(fact: DataFrame) -> DataFrame:
    """Nulls in the fact columns declared NOT NULL."""
    cols = STAR_TABLES["immigration_fact"].not_null
    counts = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.select(F.expr(f"stack({len(cols)}, {stacked}) as (column_name, nulls)"))


def check_types(filled_typed: DataFrame) -> DataFrame:
    """Per conversion: rows whose source is present but whose converted value is null."""
    aggs = [
        F.count_if(F.col(src).isNotNull() & F.col(dst).isNull()).alias(dst) for src, dst in TYPED_CONVERSIONS
    ]
    counts = filled_typed.agg(*aggs)
    stacked = ", ".join(f"'{src}', '{dst}', `{dst}`" for src, dst in TYPED_CONVERSIONS)
    return counts.select(
        F.expr(f"stack({len(TYPED_CONVERSIONS)}, {stacked}) as (source_column, target_column, failures)")
    )


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, key_value (text), occurrences for null or repeated key values."""
    parts = []
    for name, df in tables.items():
        key = STAR_TABLES[name].key
        if key is None:
            continue
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(
            counts.where(F.col(key).isNull() | (F.col("occurrences") > 1)).select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                "occurrences",
            )
        )
    return _union(parts)


def check_max_length(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per text column with a declared width: violations and longest value."""
    parts = []
    for name, df in tables.items():
        cols = [c for c in STAR_TABLES[name].columns if c.width is not None]
        if not cols:
            continue
        aggs = []
        for c in cols:
            n = char_length(c.name)
            aggs += [F.count_if(n > c.width).alias(f"v_{c.name}"), F.max(n).alias(f"l_{c.name}")]
        measured = df.agg(*aggs)
        stacked = ", ".join(f"'{c.name}', {c.width}, `v_{c.name}`, `l_{c.name}`" for c in cols)
        parts.append(
            measured.select(
                F.lit(name).alias("table_name"),
                F.expr(f"stack({len(cols)}, {stacked}) as (column_name, max_length, violations, longest)"),
            )
        )
    return _union(parts).select(
        "table_name",
        "column_name",
        F.col("max_length").cast("int"),
        F.col("violations").cast("long"),
        F.col("longest").cast("int"),
    )


def check_date_order(arrivals: DataFrame) -> DataFrame:
    """Arrivals rows whose recorded departure is before their arrival."""
    arr = sas_to_date("arrdate")
    dep = sas_to_date("depdate")
    return (
        arrivals.select("cicid", "i94yr", "i94mon", arr.alias("arr_date"), dep.alias("dep_date"))
        .where(F.col("dep_date") < F.col("arr_date"))
        .withColumn("days_before", F.datediff("arr_date", "dep_date"))
    )


def null_profile(arrivals: DataFrame) -> DataFrame:
    """column_name, missing (null, or NaN for doubles), rows — one row per column."""
    doubles = {f.name for f in arrivals.schema.fields if f.dataType.typeName() == "double"}
    aggs = [F.count_if(is_missing(c, c in doubles)).alias(f"m{i}") for i, c in enumerate(arrivals.columns)]
    counts = arrivals.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    stacked = ", ".join(f"'{c}', m{i}" for i, c in enumerate(arrivals.columns))
    return counts.select(
        F.expr(f"stack({len(arrivals.columns)}, {stacked}) as (column_name, missing)"), "rows"
    )


def quarantine_rules(typed: DataFrame) -> DataFrame:
    """Add ``rules``: the array of declared fact constraints the row breaks."""
    rules = [
        ("id_null", F.col("id").isNull()),
        ("mode_null", F.col("mode_code").isNull()),
        ("visatype_null", F.col("visatype").isNull()),
        ("state_too_long", char_length("state_code") > 10),
        ("port_too_long", char_length("port_code") > 10),
        ("visatype_too_long", char_length("visatype") > 5),
        ("bad_file_date", F.col("dtadfile").isNotNull() & F.col("date_added_to_file").isNull()),
        ("arr_date_null", F.col("arr_date").isNull()),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    return typed.withColumn("rules", broken)
