"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns one row per document or piece.

The operators return texts, spans, bitmaps and files; the jobs reduce these to counts and checksums.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm import (
    block_index,
    centroids,
    decontamination,
    host_rules,
    line_dedup,
    near_duplicates,
    packing,
    piece_encoding,
    quality_model,
    suffix_index,
    token_files,
    toxicity,
)
from lakestar.llm.labels import held_out
from lakestar.llm.tables import documents
from lakestar.llm.text import words
from lakestar.workspace import new_run_dir


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after the removal of lines that five or more documents share."""
    docs = line_dedup.dedupe_lines(documents(spark, data_dir).select("doc_id", "text"))
    kept = F.coalesce(line_dedup.without_dropped(F.col("text"), F.col("bitmap")), F.lit(""))
    return docs.select(
        "doc_id",
        F.size(line_dedup.lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document also stands in the benchmark, and in which items."""
    marked = decontamination.mark_contaminated(
        documents(spark, data_dir).select("doc_id", "text"), documents(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def apply_host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures, and whether it and its source pass the quality rules."""
    return host_rules.rate_documents(documents(spark, data_dir))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document, or piece of one, in training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to compressed files, and list what is read back from them."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in lists]
            sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("start"), pa.array(sizes), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    read = token_files.read_token_files(spark, path)
    kind = read.schema["id"].dataType.simpleString()
    return read.mapInArrow(digest, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's ids under the SentencePiece model, and of the text that they decode to."""
    model_file = tokenizer_file("piece_bpe_32k.model")
    encoded = piece_encoding.encode_documents(documents(spark, data_dir), model_file)
    return piece_encoding.decode_documents(encoded, model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 16 centroids for each embedding of 64 components, after three rounds."""
    vectors = centroids.whole_vectors(documents(spark, data_dir, "embeddings"), dimensions=64, scale=64)
    return centroids.describe_clusters(*centroids.cluster_vectors(vectors, count=16, rounds=3))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score; 0.3 is enough to be predicted good."""
    scores = quality_model.score_documents(documents(spark, data_dir), documents(spark, data_dir, "labels"))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def score_toxic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being junk and, informed by that, of being toxic."""
    labels = documents(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    scores = toxicity.score_toxicity(documents(spark, data_dir), labels, ["junk", "toxic"])
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("junk").alias("junk_score"), F.col("toxic").alias("score"),
        (F.col("toxic") >= 0.5).cast("int").alias("predicted"),
    )


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.link_documents(documents(spark, data_dir))


def _without(items: bytes | list[bytes], spans: list[list[int]] | None) -> tuple[int, list[bytes | list[bytes]]]:
    """How many items the spans hold, and the stretches between them."""
    edges = [0, *[x for span in spans or [] for x in span], len(items)]
    return sum(b - a for a, b in spans or []), [items[a:b] for a, b in zip(edges[::2], edges[1::2])]


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's bytes before and after the removal of 200-byte strings found more than once."""
    marked = suffix_index.remove_repeats(documents(spark, data_dir))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                raw = (text or "").encode("utf-8", "surrogatepass")
                removed, kept = _without(raw, spans)
                rows.append((len(raw), removed, len(spans or []), hashlib.sha256(b"".join(kept)).hexdigest()))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (*[pa.int64()] * 3, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = marked.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(digest, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words before and after the removal of 50-word passages that an earlier one holds."""
    marked = block_index.remove_passages(documents(spark, data_dir))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                found = words(text)
                removed, kept = _without(found, spans)
                rows.append((len(found), removed, hashlib.sha256(b" ".join(w for part in kept for w in part)).hexdigest()))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (*[pa.int64()] * 2, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    kind = marked.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(digest, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string")
