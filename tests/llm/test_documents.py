"""The corpus operators against plain versions of their rules, on small made-up documents with odd rows."""

import os
import random
import re
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest

from lakestar.llm import (
    block_index,
    decontamination,
    host_rules,
    line_dedup,
    near_duplicates,
    packing,
    repeats,
    suffix_index,
    tables,
    token_files,
    tokens,
)
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SPACES = " \t\n\v\f\r"
SCHEMA = "doc_id long, text string, source string, id long, key string, n string"


def made_up_texts() -> list[str | None]:
    """Invented words; exact and near copies, shared lines and passages, and texts without words."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdeéñß", k=pick.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(pick.choices(vocabulary, k=n))
    shared, passage = prose(9), prose(70)
    texts: list[str | None] = [None, "", " \n\t", "one", "A\x0bb  c\r", "🙂 " * 60, "word " * 500, prose(4000)]
    for _ in range(12):
        text = prose(120)
        near = text.split(" ")
        near[60] = "changed"
        texts += [text, " ".join(near), f"{prose(30)}\n  {shared.upper() if pick.random() < 0.3 else shared}\n{prose(60)}"]
        texts.append(f"{prose(20)} {passage} {prose(20)}")
    return [*texts, texts[9], texts[9]]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns with the names that operators use themselves, and a null source.
    rows = [(i, t, f"host{i % 3}" if i % 5 else None, 1, "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def without(items, spans):
    gone = {i for a, b in spans or [] for i in range(a, b)}
    return [x for i, x in enumerate(items) if i not in gone]


def test_frequent_lines_stay_in_the_last_document(docs, texts):
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[lower(line.strip(SPACES))].add(i)
    goes = lambda i, key: len(key) >= 40 and len(holders[key]) >= 5 and i != max(holders[key])
    want = {i: "\n".join(x for x in (t or "").split("\n") if not goes(i, lower(x.strip(SPACES)))) for i, t in texts.items()}
    found = line_dedup.dedupe_lines(docs)
    rows = found.select("doc_id", line_dedup.without_dropped(F.col("text"), F.col("bitmap")).alias("kept")).collect()
    assert {r.doc_id: r.kept or "" for r in rows} == want
    assert sum(want[i] != (t or "") for i, t in texts.items()) > 5


def test_near_copies_share_a_component(docs, texts):
    sets, parent = {}, {i: i for i in texts}
    for i, text in texts.items():
        found = lower(text or "").replace("\x0b", " ").split()
        sets[i] = {tuple(found[j : j + 5]) for j in range(max(1, len(found) - 4))} if found else set()
    for a in texts:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
                parent = {i: new if p == old else p for i, p in parent.items()}
    rows = near_duplicates.link_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), parent[i]) for i in texts}


@pytest.mark.parametrize("crowd, together", [(repeats.CROWD, repeats.TOGETHER), (repeats.CROWD, 3), (1, repeats.TOGETHER)])
def test_repeated_strings_and_passages_go(docs, texts, monkeypatch, crowd, together):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "TOGETHER", together)
    raw = {i: (t or "").encode() for i, t in texts.items()}
    times = Counter(b[i : i + 200] for b in raw.values() for i in range(len(b) - 199))
    for row in suffix_index.remove_repeats(docs, batches=3).collect():
        b = raw[row.doc_id]
        gone = {j for i in range(len(b) - 199) if times[b[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert without(b, row.spans) == [x for i, x in enumerate(b) if i not in gone], row.doc_id
    first: dict[tuple, int] = {}
    want = {}
    for i, b in raw.items():
        found, gone = b.split(), set()
        for j in range(len(found) - 49):
            if first.setdefault(tuple(found[j : j + 50]), i) < i:
                gone |= set(range(j, j + 50))
        want[i] = [w for j, w in enumerate(found) if j not in gone]
    rows = block_index.remove_passages(docs).collect()
    assert {r.doc_id: without(raw[r.doc_id].split(), r.spans) for r in rows} == want


def test_levels_of_the_suffix_index_merge(docs, monkeypatch):
    saved, save = Counter(), suffix_index.save
    monkeypatch.setattr(suffix_index, "save", lambda df, label: saved.update([label]) or save(df, label))
    suffix_index.remove_repeats(docs)
    assert saved["level"] > saved["suffix-array"]


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_every_copy_of_a_passage_in_a_later_document_goes(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    word = lambda kind, n: " ".join(f"{kind}{i}" for i in range(n))
    passage = word("p", 60)
    rows = [(1, f"{word('a', 40)} {passage} {word('b', 40)}"), (2, " ".join([word("c", 40), *[passage] * 6, word("d", 40)]))]
    found = block_index.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.spans for r in found} == {1: None, 2: [[40, 400]]}


def test_a_row_delivered_twice_is_kept_once(spark):
    rows = [(1, "one text", "a"), (1, "one text", "a"), (1, "quite another", "a"), (2, "a third", "b"), (None, "no id", "c"), (None, "no id", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter(rows[1:])


def test_benchmark_passages_are_found(spark, docs, texts):
    long = texts[7].split()
    items = [(1, " ".join(long[100:140])), (2, "ONE"), (3, None), (4, "..."), (10, " ".join(long[120:133]).upper())]
    rows = {r.doc_id: r for r in decontamination.mark_contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert set(rows[7].hits) >= set(range(100, 140)) and "1" in rows[7]["items"]
    assert rows[3].hits == [0] and rows[3]["items"] == ["2"] and rows[3].contaminated
    assert len(rows) == len(texts) and not rows[0].contaminated and rows[0].n_words == 0
    nothing = decontamination.mark_contaminated(docs, spark.createDataFrame([], "item_id long, text string"))
    assert not any(r.contaminated for r in nothing.collect())
    cut = docs.sparkSession.createDataFrame([("a, b; c", [1])], "text string, hits array<int>")
    assert cut.select(decontamination.without_passages(F.col("text"), F.col("hits"))).first()[0] == "a, ; c"


@pytest.mark.parametrize("n", [3, 13])
def test_benchmark_windows_match_brute_force(spark, docs, texts, n):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    items = {f"i{k}": " ".join(split(t)[10 * k : 10 * k + 25]) for k, t in texts.items() if k > 6}
    items |= {"short": " ".join(split(texts[8])[5:7]), "one": "One!", "none": "...", "null": None}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    windows = defaultdict(set)
    for item, text in items.items():
        found = split(text)
        size = min(n, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            windows[tuple(found[i : i + size])].add(item)
    for row in decontamination.mark_contaminated(docs, benchmark, n=n).collect():
        found = split(texts[row.doc_id])
        hits, names = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if named := windows.get(tuple(found[i : i + size])):
                    hits |= set(range(i, i + size))
                    names |= named
        assert (row.n_words, row.hits, row["items"]) == (len(found), sorted(hits), sorted(names))
        assert row.contaminated == (len(hits) > 0 and 20 * len(hits) >= len(found))


def test_a_share_of_exactly_the_limit_contaminates(spark):
    item = "a b c d e f g"
    rows = [(k, f"{item} {'x ' * (k - 7)}") for k in (140, 141)]
    found = decontamination.mark_contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")
    )
    assert {r.n_words: (len(r.hits), r.contaminated) for r in found.collect()} == {140: (7, True), 141: (7, False)}


def test_a_host_of_failures_is_rejected(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 10 else "short", "good") for i in range(300)]
    rows += [(1000 + i, "short" if i % 10 else good, "bad") for i in range(300)] + [(2000, good, None), (2001, None, "tiny")]
    kept = {r.doc_id: r.kept for r in host_rules.rate_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept[1] and not kept[0] and not kept[1000] and kept[2000] and not kept[2001] and len(kept) == len(rows)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_read_back(spark, docs, texts, scratch):
    path = tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{scratch}/tokens", path)
    rows = {r.id: r for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect()}
    whole, start = tokens.Encoder(path).tokenizer, 0
    for i, text in sorted(texts.items()):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert (rows[i].start, rows[i].ids) == (start, ids)
        start += len(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_special_tokens_in_a_text_have_their_own_id(name):
    pick = random.Random(8)
    # Made up for the test: markers of a tokenizer between words and spaces, as web pages can quote them.
    parts = ["<|endoftext|>", "<|startoftext|>", "<|endof", "some", "more", "É", "'s", " ", " ", "  ", "\n", "\t", "\u00a0"]
    texts = ["some <|endoftext|> more", *("".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(3000))]
    whole = Tokenizer.from_file(tokenizer(name))
    ids, counts = tokens.Encoder(tokenizer(name)).encode(texts)
    found = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert whole.token_to_id("<|endoftext|>") in found[0]


def test_long_texts_are_taken_a_few_at_a_time(spark, scratch):
    batch = pa.record_batch({"text": ["word " * 20_000] * 50})
    assert max(part.column("text").nbytes for part in tokens.in_parts([batch])) < 3 << 20
    count = lambda batches: (pa.record_batch({"rows": [len(b)]}) for b in batches)
    before = spark.conf.get(tables.BATCH_ROWS)
    rows = tables.save(spark.range(0, 5000, 1, 1).mapInArrow(count, "rows long"), "rows", texts=True).collect()
    assert [r.rows for r in rows] == [1000] * 5 and spark.conf.get(tables.BATCH_ROWS) == before


def test_workers_forget_their_pieces_after_the_last_text():
    path = tokenizer("byte_bpe_50k.json")
    tokens.encoder(path).encode(["some text"])
    tokens.forget_encoders()
    assert not len(tokens.encoder(path))


def test_code_lengths_are_bounded_and_complete():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 0])
    lengths = token_files.code_lengths(counts, 5)
    assert lengths.max() <= 5 and sum(2.0 ** -int(n) for n in lengths[counts > 0]) == 1 and not lengths[0]


def test_sequences_are_gapless_and_full(docs, texts):
    rows = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), size=256).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [at for at, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert {r.doc_id for r in rows} == set(texts)
    assert len(places) <= 1.1 * sum(r.length for r in rows) / 256 + 1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.link_documents(none).isEmpty() and suffix_index.remove_repeats(none).isEmpty()
    assert block_index.remove_passages(none).isEmpty() and line_dedup.dedupe_lines(none).isEmpty()
    assert host_rules.rate_documents(none).isEmpty() and packing.pack_documents(none, tokenizer("word_bpe_49k.json")).isEmpty()


def test_hot_keys_in_small_parts(spark, docs, monkeypatch):
    """The same spans are found however few windows are compared at once, and the kept hash tables stay small."""
    whole = {r.doc_id: r.spans for r in suffix_index.remove_repeats(docs).collect()}
    table = pa.table(
        {
            "id": list(range(500)),
            "key": [1] * 500,
            "many": [False] * 500,
            "anchor": [136] * 500,
            "first": [0] * 500,
            "items": [bytes(i * j % 251 for j in range(136)) + b"x" * (64 + i % 90) + bytes([i % 7]) * 46 for i in range(500)],
        }
    )
    found = []
    for windows in (200_000, 700):
        monkeypatch.setattr(repeats, "WINDOWS", windows)
        found.append(repeats._flagged(table, suffix_index.spread_bytes, 200, False).to_pylist())
    assert found[0] == found[1] and found[0]
    assert {r.doc_id: r.spans for r in suffix_index.remove_repeats(docs).collect()} == whole
    repeats.Prints(np.ones(3 << 20, np.uint64))
    assert len(repeats.Prints.kept[0]) <= repeats.KEPT_STEPS


def test_size_of_the_bitmap_changes_nothing(docs, monkeypatch):
    spans = []
    for bits in (0, 1 << 14):
        monkeypatch.setattr(block_index, "BITS_EACH", bits)
        spans.append({r.doc_id: r.spans for r in block_index.remove_passages(docs).collect()})
    assert spans[0] == spans[1] and any(spans[0].values())


def test_only_similar_texts_are_compared_whole(spark):
    pick = random.Random(5)
    prose = lambda n: " ".join(str(pick.randrange(10**9)) for _ in range(n))  # invented words
    texts = {}
    for size in (60, 300, 500, 1100, 1700, 9000):
        text = prose(size)
        texts |= {size: text, size + 1: " ".join(text.split(" ")[: int(0.78 * size)]), size + 2: prose(size)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_duplicates.sketch_documents(docs, "doc_id", "text", 75)
    x, y = rows.alias("x"), rows.alias("y")
    close = x.join(y, (F.col("x.id") < F.col("y.id")) & near_duplicates._close(75)).select("x.id", "y.id").collect()
    assert {tuple(r) for r in close} == {(i, i + 1) for i in texts if i % 10 == 0}


def test_distant_pairs_go_before_whole_sets_are_moved(spark):
    pick = random.Random(7)
    texts = {}
    for size in (40, 400, 3000):
        text = [str(pick.randrange(10**9)) for _ in range(size)]  # invented words
        texts |= {size: " ".join(text), size + 1: " ".join(text[: int(0.8 * size)]), size + 2: " ".join(text[: int(0.68 * size)])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pairs = spark.createDataFrame([(i, i + j) for i in (40, 400, 3000) for j in (1, 2)], "a long, b long")
    kept = near_duplicates.drop_distant_pairs(pairs, docs, "doc_id", "text", 75).collect()
    assert {tuple(r) for r in kept} == {(i, i + 1) for i in (40, 400, 3000)}


def test_slices_are_looked_through_in_parts(docs, monkeypatch):
    whole = near_duplicates.link_documents(docs).collect()
    monkeypatch.setattr(near_duplicates, "PART_SLICES", 1)
    monkeypatch.setattr(near_duplicates, "MOST_PARTS", 2)
    parts = []
    save = lambda df, label, **texts: parts.append(label) or tables.save(df, label, **texts)
    monkeypatch.setattr(near_duplicates, "save", save)
    assert sorted(near_duplicates.link_documents(docs).collect()) == sorted(whole)
    assert parts.count("shared-slices") == 2


def test_looking_for_near_copies_frees_tokenisers(docs, monkeypatch):
    """A worker that has tokenised texts before does not keep its memory of them."""
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: run)
    run = near_duplicates.sketch_documents(docs, "doc_id", "text", 75)
    tokens.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert tokens._ENCODERS
    batch = pa.RecordBatch.from_pydict({"id": [1], "text": ["made-up words"]})
    assert [len(b) for b in run(iter([batch]))] == [1] and not tokens._ENCODERS


def test_a_hub_rules_out_most_pairs_and_no_similar_one(spark):
    pick = random.Random(8)
    hub = [str(i) for i in range(200)]  # made-up words

    def edited(text: list[str], edits: int) -> list[str]:
        text = list(text)
        for at in pick.sample(range(len(text)), edits):
            text[at] = pick.choice(["", f"{pick.randrange(10**9)}", f"{text[at]} {pick.randrange(10**9)}"])
        return " ".join(text).split()

    distant = [edited(hub, 7) for _ in range(60)]  # about as far from the hub as similar sets may be
    texts = [hub, *(edited(hub, pick.randrange(1, 5)) for _ in range(60)), *distant, *(edited(t, 2) for t in distant[:20])]
    sets = [set(near_duplicates.shingles(" ".join(t)).tolist()) for t in texts]
    similar = {(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    held = docs.where("doc_id > 0").selectExpr("doc_id id", "doc_id component", "0L hub")
    links, pairs = near_duplicates.pairs_by_hub(held, docs, "doc_id", "text", 75)
    near = {r.a for r in links.collect()}
    assert near == {b for a, b in similar if a == 0} and len(near) < len(texts) - 21
    apart = {(a, b) for a, b in similar if a and not (a in near and b in near)}
    found = {(r.a, r.b) for r in pairs.collect()}
    assert apart and apart <= found
    assert len(found) < len(apart) + len(texts)


def test_large_slices_are_held_against_hubs(docs, monkeypatch):
    whole = near_duplicates.link_documents(docs).collect()
    monkeypatch.setattr(near_duplicates, "PAIRED", 0)
    monkeypatch.setattr(near_duplicates, "STAR_ROUNDS", 0)
    assert sorted(near_duplicates.link_documents(docs).collect()) == sorted(whole)


def test_a_common_phrase_does_not_bring_texts_together():
    pick = random.Random(6)
    phrase = "five words that all share"  # one shingle
    texts = [" ".join([phrase, *(str(pick.randrange(10**9)) for _ in range(100))]) for _ in range(200)]
    keys = Counter(k for t in texts for k in near_duplicates.slice_keys(near_duplicates.shingles(t), 75).tolist())
    assert max(keys.values()) == 1
