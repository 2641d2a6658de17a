"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.tables import save


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of the edges (a, b); a component is named by its smallest node.

    In each round every node is merged into its smallest neighbour, and what that one is merged
    into, so a component shrinks at least by half; the loop ends when no edge joins two nodes.
    """
    edges = save(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    names = None
    while not edges.where(F.col("a") != F.col("b")).isEmpty():
        both = edges.select(F.col("b").alias("id"), F.col("a").alias("to")).unionAll(edges.select(F.col("a").alias("id"), F.col("a").alias("to")))
        step = save(both.groupBy("id").agg(F.min("to").alias("to")), "merges")
        second = step.select(F.col("id").alias("to"), F.col("to").alias("next"))
        third = step.select(F.col("id").alias("next"), F.col("to").alias("last"))
        step = save(step.join(second, "to").join(third, "next").select("id", F.col("last").alias("to")), "merges")
        if names is None:
            names = step.withColumnRenamed("to", "component")
        else:
            moved = step.select(F.col("id").alias("component"), F.col("to").alias("next"))
            names = names.join(moved, "component", "left").select("id", F.coalesce("next", "component").alias("component"))
        names = save(names, "components")
        a, b = (step.select(F.col("id").alias(c), F.col("to").alias(f"{c}2")) for c in "ab")
        edges = edges.where(F.col("a") != F.col("b")).join(a, "a").join(b, "b")
        edges = save(edges.select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(), "edges")
    if names is None:
        return edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    return names
