"""Match places whose names are spelled differently."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Share of the shorter name's parts that a match needs, in tenths.
LEAST_TENTHS = 7


def name_parts(name: Column | str) -> Column:
    """The distinct runs of three characters of a name, without case, blanks and punctuation."""
    plain = F.translate(F.regexp_replace(name, r"[^\p{L}\p{Nd}]", ""), string.ascii_uppercase, string.ascii_lowercase)
    size = F.char_length(plain)
    runs = F.transform(F.sequence(F.lit(1), size - 2), lambda i: F.substr(plain, i, F.lit(3)))
    return F.when(size >= 3, F.array_distinct(runs))


def match_cities(ports: DataFrame, cities: DataFrame) -> DataFrame:
    """Each port with the city of its state whose name is most similar, if any is similar enough.

    Similarity is the number of parts that both names have, over the number of parts of the name
    with fewer.  Only names of one state that share a part are ever compared.
    """
    port_parts = ports.select("line_no", "state_code", name_parts("port_name").alias("_parts"))
    port_parts = port_parts.select("line_no", "state_code", F.size("_parts").alias("_port_size"), F.explode("_parts").alias("_part"))
    city_parts = cities.select("state_code", "city", "total_population", name_parts("city").alias("_parts"))
    city_parts = city_parts.select(
        "state_code", "city", "total_population", F.size("_parts").alias("_size"), F.explode("_parts").alias("_part")
    )
    shared = (
        port_parts.join(city_parts, ["state_code", "_part"])
        .groupBy("line_no", "city", "total_population", "_size", F.least("_port_size", "_size").alias("_least"))
        .agg(F.count(F.lit(1)).alias("_shared"))
        .where(10 * F.col("_shared") >= LEAST_TENTHS * F.col("_least"))
        .withColumn("similarity", F.col("_shared") / F.col("_least"))
    )
    best = Window.partitionBy("line_no").orderBy(F.desc("similarity"), F.desc("_shared"), "_size", "city")
    found = shared.withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
    return ports.join(found, "line_no", "left").select(
        "line_no", "port_code", "port_name", "state_code", "city", "similarity", F.col("total_population").cast("long").alias("total_population")
    )
