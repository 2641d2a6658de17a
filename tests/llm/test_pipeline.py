"""The whole corpus pipeline on made-up documents whose fate is known."""

import random

import corpus_pipeline


def test_each_document_meets_its_fate(spark, scratch):
    pick = random.Random(8)
    prose = lambda n: " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))
    licence = "This invented licence line stands in six documents of the test."
    passage, first = prose(40), prose(200)
    texts = {i: f"{prose(80)}\n{licence}" for i in range(6)}
    texts |= {10: first, 11: first + " more", 12: f"{prose(60)} {passage}", 13: None, 14: "", 15: prose(5000)}
    # Columns with the names that operators give their own.
    rows = [(i, t, len(t or ""), "x", [i], i, "kept") for i, t in texts.items()] + [(10, first, len(first), "x", [10], 10, "kept")]
    schema = "doc_id long, text string, n_chars long, n_words string, items array<long>, bitmap long, others string"
    docs = spark.createDataFrame(rows, schema).repartition(3)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("a", passage), ("b", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, 1) for i in range(5)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.dtypes == docs.dtypes
    found = {r.doc_id: r for r in kept.collect()}
    assert sorted(found) == [0, 1, 2, 3, 4, 5, 10, 13, 14, 15] and kept.count() == 10
    assert all((licence in found[i].text) == (i == 5) for i in range(6))
    assert all(r.items == [i] and r.bitmap == i and r.n_words == "x" and r.others == "kept" for i, r in found.items())
    assert all(r.n_chars == len(r.text or "") for r in found.values())

    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} == set(found)
    assert [r.length for r in pieces if r.doc_id in (13, 14)] == [1, 1]
    assert len([r for r in pieces if r.doc_id == 15]) > 1
