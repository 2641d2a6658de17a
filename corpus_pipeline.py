"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, as (spark, docs, data_dir), and returns
those it keeps with the same columns; the last returns their place in the sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm import decontamination, line_dedup, near_duplicates, packing, quality_model
from lakestar.llm.queries import tokenizer_file
from lakestar.llm.tables import documents, save, small

# Documents of a lower score are rejected.
MIN_QUALITY = 0.3


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids; documents that have no id stay."""
    return docs.join(small(save(rejected.select("doc_id"), "rejected"), 16), "doc_id", "left_anti").select(docs.columns)


def _without_repeated_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each id and text; documents that have no id stay."""
    ids = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1").select("doc_id")
    ids = small(save(ids, "repeated-ids"), 16)
    repeated = docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns).unionAll(repeated.select(docs.columns))


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns as one, so that no operator meets a name of its own."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with some of them ``changed``."""
    known = {c: F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in docs.columns}
    return packed.select(*[changed.get(c, column).alias(c) for c, column in known.items()])


def reject_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality classifier does not reject.

    Null and empty texts are scored like any other text.  Documents without an id stay, rows that repeat an id
    share its fate, and with too few labels all documents get the same score.
    """
    scores = quality_model.score_documents(docs, documents(spark, data_dir, "labels"))
    return _without(docs, scores.where(F.col("score") < MIN_QUALITY))


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share; ``n_chars`` follows the text.

    A document may be left with an empty text.  Null texts and documents without an id stay as they are.
    """
    found = line_dedup.dedupe_lines(_packed(docs))
    text = line_dedup.without_dropped(F.col("text"), F.col("bitmap"))
    if "n_chars" not in docs.columns:
        return _unpacked(found, docs, text=text)
    n_chars = F.when(F.col("bitmap").isNull(), F.col("others.n_chars")).otherwise(F.char_length(text)).cast("long")
    return _unpacked(found, docs, text=text, n_chars=n_chars)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id, and one row of each id and text.

    Texts without words are nobody's copies, and documents without an id stay.
    """
    groups = near_duplicates.link_documents(docs)
    return _without_repeated_rows(_without(docs, groups.where(F.col("component_id") != F.col("doc_id"))))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without a notable share of benchmark passages.

    Null and empty texts, and documents without an id, have none; so has every document if the benchmark is empty.
    """
    marked = decontamination.mark_contaminated(_packed(docs), documents(spark, data_dir, "benchmark"))
    return _unpacked(marked.where(~F.col("contaminated")), docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document, or piece of a long one, in the training sequences.

    Null and empty texts are packed as their end mark alone.
    """
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", reject_poor_documents),
    ("line dedup", drop_frequent_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each to what the one before has written."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
