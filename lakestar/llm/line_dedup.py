"""Removal of lines that many documents share.

Lines are compared by 128-bit hashes.  The hashes are range-partitioned and sorted by
document and position, so that one pass over each partition meets a line's documents in
order and can mark the first row of each.  Frequent lines stay in one document; the
decision comes back as a bitmap for each document, and texts never leave their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.tables import save, small
from lakestar.llm.text import SPACES, ascii_lower

MIN_CHARS = 40
MIN_DOCUMENTS = 5
# Parts that the rows of one line are dealt to, so that a line of every third document fits.
PARTS = 64


def lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _occurrences(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.posexplode(lines(F.col(text_col))).alias("place", "line")
    )
    key = F.btrim("line", F.lit(SPACES))
    long = rows.where(F.char_length("line") >= min_chars).select("id", "place", key.alias("line"))
    key = ascii_lower(F.col("line"))
    return (
        long.where(F.char_length("line") >= min_chars)
        .select("id", "place", key.alias("line"))
        .select("id", "place", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    )


def frequent_lines(found: DataFrame, min_documents: int) -> DataFrame:
    """(h1, h2, keeper) of the lines found in at least ``min_documents`` documents."""
    key = ["h1", "h2", "part"]
    parts = found.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    ranged = parts.repartitionByRange(*key)
    stream = Window.partitionBy(*key).orderBy(F.desc("id"), "place")
    before = F.lag("id").over(stream)
    firsts = ranged.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("id")))
    return (
        firsts.groupBy("h1", "h2")
        .agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .drop("documents")
    )


def drop_bitmaps(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """(id, n_dropped, bitmap) of each document that loses lines.

    Two lines are equal if they are once trimmed and with A-Z in lower case.  A line of at
    least ``min_chars`` characters that is found in at least ``min_documents`` documents stays
    in the one with the largest id only (there, every time it occurs).  Bit i % 64 of
    ``bitmap[i / 64]`` is set if line i goes.  Documents that keep every line have no row;
    neither have documents without an id, whose lines do not count.
    """
    found = save(_occurrences(docs, id_col, text_col, min_chars), "line-hashes")
    frequent = save(frequent_lines(found, min_documents), "frequent-lines")
    dropped = found.join(small(frequent, 24), ["h1", "h2"]).where(F.col("id") != F.col("keeper"))
    slot = (F.col("place") / 64).cast("int")
    bit = F.expr("shiftleft(1L, place % 64)")
    slots = dropped.groupBy("id", slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    maps = slots.groupBy("id").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.max("slot").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("slot", "bits"))).alias("set"),
    )
    bitmap = F.transform(
        F.sequence(F.lit(0), F.col("last")), lambda i: F.coalesce(F.col("set")[i], F.lit(0).cast("long"))
    )
    return maps.select(F.col("id").alias(id_col), "n_dropped", bitmap.alias("bitmap"))


def without_dropped(text: Column, bitmap: Column) -> Column:
    """``text`` without the lines marked in ``bitmap``; unchanged where that is null."""
    left = F.filter(
        lines(text),
        lambda line, i: F.coalesce(F.getbit(F.get(bitmap, (i / 64).cast("int")), i % 64), F.lit(0)) == 0,
    )
    return F.when(bitmap.isNull(), text).otherwise(F.array_join(left, "\n"))


def dedupe_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """``docs`` with its columns, and ``n_dropped`` and ``bitmap``; the texts are still whole.

    See ``drop_bitmaps`` for the rule; ``without_dropped`` applies a bitmap.
    """
    maps = save(drop_bitmaps(docs, id_col, text_col, **limits), "line-bitmaps")
    side = small(maps, F.size("bitmap") * 8 + 24).withColumnRenamed(id_col, "_line_id")
    return docs.drop("n_dropped", "bitmap").join(side, F.col(id_col) == F.col("_line_id"), "left").drop("_line_id")
