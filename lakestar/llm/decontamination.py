"""Removal of benchmark passages from training documents.

The hashes of the benchmark's word n-grams form a set that every executor holds.  Every window of a
document's words is hashed where it is and looked up there.  The few windows found are then compared
word by word, so that only full matches count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.llm.tables import save, small
from lakestar.llm.text import ascii_lower

NGRAM = 13
LETTERS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAPS), lambda w: w != "")


def _windows(rows: DataFrame, size: int | Column) -> DataFrame:
    """``rows`` once for each run of ``size`` of their words: its place from 0, ``start``, and its ``hash``.

    ``hashes`` holds a hash of each word.  Only places are multiplied, so that hashing runs, and a
    lookup that follows, stay in generated code.
    """
    starts = F.explode(F.when(F.size("hashes") >= size, F.sequence(F.lit(0), F.size("hashes") - size)))
    return rows.select("*", starts.alias("start")).withColumn("hash", F.xxhash64(F.slice("hashes", F.col("start") + 1, size)))


def reference_ngrams(benchmark: DataFrame, item_col: str, text_col: str, n: int) -> DataFrame:
    """(item, size, ngram, hash): the different windows of each item.

    An item of fewer than ``n`` words is one window of its own size; one without words has none.
    """
    items = benchmark.select(
        F.col(item_col).alias("item"), benchmark_words(ascii_lower(F.col(text_col))).alias("words")
    ).where(F.size("words") > 0)
    sized = items.withColumn("size", F.least(F.size("words"), F.lit(n)))
    runs = _windows(sized.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))), F.col("size"))
    ngram = F.array_join(F.slice("words", F.col("start") + 1, F.col("size")), " ")
    return runs.select("item", "size", ngram.alias("ngram"), "hash").distinct()


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    n: int = NGRAM,
) -> DataFrame:
    """(id, hits, items) of each document with benchmark passages.

    Words are compared with A-Z in lower case.  ``hits`` lists the places, from 0, of the words
    inside any run of ``n`` words that also occurs in an item (or inside a whole item, if that is
    shorter), ``items`` the ids of the items found, in the order of their text.  Documents without
    an id are not searched.
    """
    ngrams = save(reference_ngrams(benchmark, item_col, item_text_col, n), "reference-ngrams")
    sizes = sorted(r.size for r in ngrams.select("size").distinct().collect())  # n at most
    known = small(ngrams.select("hash").distinct(), 8)
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    words = benchmark_words(ascii_lower(F.col("text")))
    hashed = docs.select("id", F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"))
    met = [_windows(hashed, k).join(known, "hash", "left_semi").select("id", F.lit(k).alias("size"), "start") for k in sizes]
    met = reduce(DataFrame.unionAll, met, docs.select("id", F.lit(0).alias("size"), F.lit(0).alias("start")).limit(0))
    # Rows that repeat an id may differ in text, so each is compared at all places met under that id.
    places = save(met.groupBy("id").agg(F.collect_set(F.struct("start", "size")).alias("places")), "places-met")
    ngram = lambda p: F.array_join(F.slice("words", p["start"] + 1, p["size"]), " ")
    searched = docs.join(small(places, F.size("places") * 16 + 24), "id").select("id", "places", words.alias("words"))
    runs = searched.select(
        F.col("id"), F.explode(F.transform("places", lambda p: F.struct(p["start"], p["size"], ngram(p).alias("ngram")))).alias("run")
    ).select("id", "run.*")
    found = runs.join(small(ngrams.select("item", "size", "ngram"), F.length("ngram") + 24), ["size", "ngram"])
    covered = F.sequence("start", F.col("start") + F.col("size") - 1)
    return found.groupBy("id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(covered)))).alias("hits"),
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"),
    )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_share: float = 0.05,
    **options: str | int,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hits``, ``items`` and ``contaminated``.

    A document is contaminated if at least ``min_share`` of its words are hits, and at least one.
    See ``find_passages`` for hits and items, which are empty arrays where nothing was found.
    """
    found = save(find_passages(docs, benchmark, id_col, text_col, **options), "passages")
    width = F.size("hits") * 4 + F.size("items") * 16 + 24
    side = small(found, width).withColumnRenamed("id", "_found_id")
    kept = docs.drop("n_words", "hits", "items", "contaminated")
    joined = kept.join(side, F.col(id_col) == F.col("_found_id"), "left").drop("_found_id")
    hits = F.coalesce("hits", F.array().cast("array<int>"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (
        joined.withColumns({"n_words": F.size(benchmark_words(F.col(text_col))).cast("long"), "hits": hits, "items": items})
        .withColumn("contaminated", (F.size("hits") > 0) & (F.size("hits") / F.col("n_words") >= min_share))
    )


def without_passages(text: Column, hits: Column) -> Column:
    """``text`` without the words at the places in ``hits``; what stands between words stays."""
    found = F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))
    between = F.split(text, LETTERS)
    kept = F.transform(found, lambda w, i: F.when(F.array_contains(hits, i), "").otherwise(w))
    return F.when(F.size(hits) == 0, text).otherwise(
        F.array_join(F.transform(between, lambda gap, i: F.concat(gap, F.coalesce(F.get(kept, i), F.lit("")))), "")
    )
