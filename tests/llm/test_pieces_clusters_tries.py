"""Piece encoding, centroid clustering and the prefix trie against the library or plain versions."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakestar.llm import centroids, piece_encoding, prefix_trie, queries
from lakestar.llm.text import in_stretches


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    """Invented texts of everything that merges in odd ways: runs, missing letters, written-out special pieces."""
    pick = random.Random(2)
    parts = ["a", "b", " ", "  ", "▁", "\n", "é", "ñ", "你", "好", "🙂", "\0", "the", "ing", "    ", "aaaa", "0", "!!", "==", "\t", "﻿", "</s>", "<0x41>", " "]
    made = ["".join(pick.choices(parts, k=pick.randint(0, 60))) for _ in range(800)]
    made += [" " * n + end for n in range(70) for end in ("", "x", "\n", "the")]
    return [*made, None, "", "a" * 50_000, "ab" * 5000, " " * 100_000, "".join(pick.choices("abcdeinorst=/", k=5000)), made[5], made[5]]


def test_ids_and_texts_equal_those_of_the_library(spark, model_file, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    decoded = piece_encoding.decode_documents(piece_encoding.encode_documents(docs, model_file), model_file)
    library = SentencePieceProcessor(model_file=model_file)
    got = {r.doc_id: (r.ids, r.text) for r in decoded.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert got[i] == (ids, library.decode(ids)), repr(text)[:80]


def test_decoding_any_ids(model_file):
    library, model = SentencePieceProcessor(model_file=model_file), piece_encoding.piece_model(model_file)
    pick = np.random.default_rng(3)
    for _ in range(300):
        ids = np.where(pick.random(12) < 0.5, pick.integers(3, 259, 12), pick.integers(259, 32000, 12))
        assert model.decode(ids) == library.decode(ids.tolist())


def test_encoding_an_empty_table(spark, model_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert piece_encoding.decode_documents(piece_encoding.encode_documents(docs, model_file), model_file).isEmpty()


@pytest.mark.parametrize("count,dimensions,spread", [(16, 64, 20), (5, 3, 3), (1, 4, 2), (40, 2, 4), (90, 8, 50)])
def test_nearest_centroid_against_all_distances(count, dimensions, spread):
    pick = np.random.default_rng(count)
    known, vectors = (pick.integers(-spread, spread, (n, dimensions)) for n in (count, 3000))
    known[-1] = known[0]  # two equal centroids: the first one counts
    every = ((vectors[:, None] - known[None]) ** 2).sum(2)
    cluster, distance = centroids.nearest(vectors, known)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()


def plain_clusters(rows):
    """vec_id -> (cluster, distance, ...), with every distance worked out in full."""
    kept = {i: [int(np.floor(64 * float(x))) for x in v] for i, v in rows if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)}
    drawn = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    known = [kept[i] for i in drawn]
    vectors = np.array(list(kept.values()), object)
    for step in range(4):
        distances = np.stack([((vectors - np.array(c, object)) ** 2).sum(1) for c in known], 1)
        cluster = distances.argmin(1)
        if step < 3:
            known = [[int(s) // n for s in vectors[cluster == i].sum(0)] if (n := int((cluster == i).sum())) else c for i, c in enumerate(known)]
    best = distances.min(1)
    sums = {i: int(best[cluster == i].sum()) for i in set(cluster)}
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in known]
    return {v: (int(c), int(d), sums[c], int(best.sum()), marks[c]) for v, c, d in zip(kept, cluster, best)}


def test_clusters_of_a_table_with_odd_vectors(spark, data_root, scratch):
    table = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").select("vec_id", "embedding").dropDuplicates(["vec_id"])
    nan, inf = float("nan"), float("inf")
    odd = [(-1, None), (-2, []), (-3, [1.0] * 63), (-4, [nan] + [0.0] * 63), (-5, [inf] * 64), (-6, [None] + [0.0] * 63), (-7, [-0.001] * 64)]
    odd = spark.createDataFrame(odd, "vec_id long, embedding array<float>")
    table.unionAll(odd).withColumn("cluster", F.lit("x")).write.parquet(f"{scratch}/embeddings.parquet")
    got = {r[0]: tuple(r)[1:] for r in queries.cluster_embeddings(spark, scratch).collect()}
    assert got == plain_clusters([tuple(r) for r in table.unionAll(odd).collect()])


def test_no_vectors_no_clusters(spark, scratch):
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert queries.cluster_embeddings(spark, scratch).isEmpty()


def test_turns_are_numbered_across_tasks(spark):
    """One made-up chat fills several tasks, with repeated and missing turn numbers."""
    rows = [(1, 0, "a", "x"), (3, 0, "a", "x")] + [(2, i // 2 if i else None, "a", str(i % 2)) for i in range(5000)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = prefix_trie.number_turns(frame).where("conv_id = 2").orderBy("at").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert [r["at"] for r in found] == list(range(5000))
    one, other = found[1], found[2]
    assert [r["hash1"] for r in found[3:9]] == [one["hash1"] if i % 2 else other["hash1"] for i in range(3, 9)] or one["hash1"] == other["hash1"]


def test_trie_of_few_chats(spark):
    """Three made-up chats: two begin alike, one has no turns."""
    rows = [(1, 0, "user", "hi"), (1, 1, "bot", "yes"), (2, 0, "user", "hi"), (2, 1, "bot", "no")]
    turns = prefix_trie.number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    trie = prefix_trie.build_trie(turns, spark.createDataFrame([(1,), (2,), (3,)], "conv_id long"))
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in trie.collect()}
    assert got == {(1, 0): (None, 3, 1, 2, 2), (1, 1): (1, 2, 2, 2, 2), (1, 2): (1, 1, 0, 1, 0), (2, 2): (1, 1, 0, 1, 0)}
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.build_trie(prefix_trie.number_turns(nothing), nothing).isEmpty()


def test_ids_are_decoded_a_few_at_a_time():
    lists = pa.array([[1] * 6, None, [2] * 6, [], [3] * 30, [4]], pa.list_(pa.int32()))
    batch = pa.RecordBatch.from_arrays([lists], ["ids"])
    parts = list(in_stretches([batch], "ids", 10))
    assert len(parts) > 2
    assert [ids for part in parts for ids in part.column(0).to_pylist()] == lists.to_pylist()
