"""The data dictionary: what each star column means and what it holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.text import char_length, is_missing
from lakestar.spec import ARRIVAL_TABLES, STAR_TABLES


def _profile(name: str, dtype: str) -> Column:
    """Missing values, range and longest text of one column, as a struct."""
    missing = is_missing(name, dtype == "double")
    value = F.when(~missing, F.col(name))
    none = F.lit(None)
    number = value.cast("double") if dtype in ("int", "double") else none.cast("double")
    day = value if dtype == "date" else none.cast("date")
    return F.struct(
        F.count_if(missing).alias("missing"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.min(day).alias("min_date"),
        F.max(day).alias("max_date"),
        F.max(char_length(value) if dtype == "string" else none.cast("int")).alias("max_length"),
    )


def _distinct_values(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """One row with the number of distinct values of each column, missing ones left out.

    Columns are laid below each other first, so that a task remembers single values and not whole rows.
    """
    values = []
    for i, (name, dtype) in enumerate(types.items()):
        value = F.col(name) + F.lit(0.0) if dtype == "double" else F.col(name)  # -0.0 is 0.0
        values.append(F.struct(F.lit(i).alias("_i"), F.when(~is_missing(name, dtype == "double"), value.cast("string")).alias("_v")))
    listed = df.select(F.inline(F.array(*values))).where("_v IS NOT NULL").distinct()
    return listed.agg(*[F.count_if(F.col("_i") == i).alias(f"_distinct_{name}") for i, name in enumerate(types)])


def data_dictionary(sources: dict[tuple[str, ...], DataFrame]) -> DataFrame:
    """One row per table and column, with its type, description and content profile.

    ``sources`` maps the names of star tables to a frame that holds their columns.  Tables with
    the same source are measured together.
    """
    parts = []
    for tables, df in sources.items():
        columns = [(table, c) for table in tables for c in STAR_TABLES[table].columns]
        types = {c.name: c.dtype for _, c in columns}
        measured = df.agg(F.count(F.lit(1)).alias("_rows"), *[_profile(c, t).alias(f"_{c}") for c, t in types.items()])
        measured = measured.crossJoin(_distinct_values(df, types))
        rows = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c.name).alias("column_name"),
                F.lit(c.dtype).alias("data_type"),
                F.lit(c.description).alias("description"),
                F.col("_rows").alias("rows"),
                F.col(f"_{c.name}.missing").alias("missing"),
                F.col(f"_distinct_{c.name}").alias("distinct_values"),
                *[F.col(f"_{c.name}.{m}").alias(m) for m in ("min_number", "max_number", "min_date", "max_date", "max_length")],
            )
            for table, c in columns
        ]
        parts.append(measured.select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionAll, parts)
