"""Labelled documents for training, and the share of documents that is held out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.llm.tables import small

# Labelled documents that a model is fitted on at most; a fixed sample by hash of their ids.
MAX_LABELLED = 20_000


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_labels(labels: DataFrame, id_col: str, columns: list[str], limit: int = MAX_LABELLED) -> DataFrame:
    """At most ``limit`` rows of ``labels`` to learn from, one for each id, with no null among ``columns``."""
    usable = labels.select(id_col, *columns).dropna().dropDuplicates([id_col]).where(~held_out(F.col(id_col)))
    return small(usable.orderBy(F.xxhash64(id_col), id_col).limit(limit), 32)
