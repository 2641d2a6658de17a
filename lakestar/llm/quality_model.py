"""A quality score for each document, learnt from labelled ones.

Words get vectors by random indexing: each term has a sparse random vector, and a word's vector
is the sum of those of the terms around it in the whole corpus.  A document is the mean of its
words' vectors.  A two-layer network scores it, and a temperature fitted on documents the network
did not see turns its output into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.labels import MAX_LABELLED, training_labels
from lakestar.llm.tables import save
from lakestar.llm.text import in_stretches

TERMS, WIDTH, MARKS, REACH = 4096, 32, 2, 2
# Words of up to this many bytes are terms as they are; longer ones are known by their shape.
SHORT = 3
RUN = re.compile(rb"([^ \t\n\v\f\r])\1+")
SHAPES = bytes(
    ord("A") if 65 <= c <= 90 else ord("a") if 97 <= c <= 122 or c > 127 else ord("0") if 48 <= c <= 57 else c
    for c in range(256)
)


class TermNumbers(dict):
    """The number of each term, by hash."""

    def __missing__(self, term: bytes) -> int:
        number = xxhash.xxh3_64_intdigest(term) % TERMS
        if len(self) < 1 << 18:
            self[term] = number
        return number


NUMBERS = TermNumbers()


def term_numbers(text: str | None) -> np.ndarray:
    """The terms of a text: short words as they are, others as their kinds of characters, runs made one."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words, shapes = raw.split(), RUN.sub(rb"\1", raw.translate(SHAPES)).split()
    terms = (w if len(w) <= SHORT else b" " + s for w, s in zip(words, shapes))
    return np.fromiter(map(NUMBERS.__getitem__, terms), np.int64, len(words))


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Where each term's random vector is not zero, and its signs there."""
    random = np.random.default_rng(7)
    places = np.array([random.choice(WIDTH, MARKS, replace=False) for _ in range(TERMS)])
    return places, random.choice([-1, 1], (TERMS, MARKS))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = index_vectors()
    total = np.zeros(TERMS * WIDTH, np.int64)
    seen = np.zeros(TERMS, np.int64)
    apart = np.full(REACH, -1)
    for batch in in_stretches(batches):
        parts = [x for t in batch.column("text").to_pylist() for x in (term_numbers(t), apart)]
        terms = np.concatenate(parts) if parts else apart
        seen += np.bincount(terms[terms >= 0], minlength=TERMS)
        for step in range(1, REACH + 1):
            left, right = terms[:-step], terms[step:]
            both = (left >= 0) & (right >= 0)
            for word, near in ((left[both], right[both]), (right[both], left[both])):
                for i in range(MARKS):
                    cells = word * WIDTH + places[near, i]
                    up = signs[near, i] > 0
                    total += np.bincount(cells[up], minlength=len(total)) - np.bincount(cells[~up], minlength=len(total))
    used = np.flatnonzero(seen)
    columns = [pa.array(used), pa.array(seen[used]), *map(pa.array, total.reshape(TERMS, WIDTH)[used].T)]
    yield pa.RecordBatch.from_arrays(columns, ["term", "seen", *(f"v{i}" for i in range(WIDTH))])


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """A vector of length 1 for each of the TERMS terms, from all documents; zero for unused terms."""
    cells = [f"v{i}" for i in range(WIDTH)]
    schema = ", ".join(f"{c} long" for c in ["term", "seen", *cells])
    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(_sums, schema)
    sums = parts.groupBy("term").agg(*[F.sum(c).alias(c) for c in ["seen", *cells]]).toPandas()  # TERMS rows at most
    vectors = np.zeros((TERMS, WIDTH))
    vectors[sums["term"].to_numpy(np.int64)] = sums[cells].to_numpy(np.float64)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).astype(np.float32)


def pool(docs: DataFrame, vectors: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """(id, pooled): the mean vector of each document's words; zeros for a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                times = np.bincount(term_numbers(text), minlength=TERMS).astype(np.float32)
                rows.append((times @ shared.value / max(1, times.sum())).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.binary())], ["id", "pooled"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, pooled binary")


class Network:
    """Two layers of weights, fitted by Adam with a fixed seed, and a temperature."""

    def __init__(self, hidden: int = 32, steps: int = 600, rate: float = 0.01, decay: float = 1e-4):
        self.hidden, self.steps, self.rate, self.decay = hidden, steps, rate, decay
        self.temperature = 1.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> Network:
        """Learn to tell labels 1 from 0; every fifth row sets the temperature instead."""
        if len(x) < 10 or len(np.unique(y)) < 2:
            share = (y.sum() + 1) / (len(y) + 2)
            self.mean, self.scale = np.zeros(x.shape[1]), np.ones(x.shape[1])
            self.weights = [np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.array([np.log(share / (1 - share))])]
            return self
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        kept = np.arange(len(x)) % 5 == 0
        random = np.random.default_rng(11)
        sizes = (x.shape[1], self.hidden, 1)
        self.weights = [w for a, b in zip(sizes, sizes[1:]) for w in (random.normal(0, np.sqrt(2 / a), (a, b)), np.zeros(b))]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        inputs, target = (x[~kept] - self.mean) / self.scale, y[~kept, None]
        for step in range(1, self.steps + 1):
            a, b, c, d = self.weights
            middle = np.maximum(inputs @ a + b, 0)
            error = (1 / (1 + np.exp(-(middle @ c + d))) - target) / len(target)
            back = (error @ c.T) * (middle > 0)
            slopes = [inputs.T @ back + self.decay * a, back.sum(axis=0), middle.T @ error + self.decay * c, error.sum(axis=0)]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                size = np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8
                self.weights[i] = self.weights[i] - self.rate * first[i] / (1 - 0.9**step) / size
        raw, truth = self.logits(x[kept]), y[kept]
        loss = lambda t: np.mean(np.logaddexp(0, np.where(truth > 0, -raw, raw) / t))
        self.temperature = float(min(np.geomspace(0.25, 8, 51), key=loss))
        return self

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return (np.maximum((x - self.mean) / self.scale @ a + b, 0) @ c + d)[:, 0]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """(id, score) of each document: how likely label 1 is, from its text alone.

    Learns from at most ``max_labelled`` labelled documents, none of them held out.  With fewer
    than ten, or one kind of label only, every document gets the share of label 1.
    """
    pooled = save(pool(docs, word_vectors(docs, text_col), id_col, text_col), "pooled-documents")
    known = training_labels(labels, id_col, [label_col], max_labelled).withColumnRenamed(id_col, "id")
    rows = pooled.dropDuplicates(["id"]).join(known, "id").orderBy(F.xxhash64("id"), "id").toPandas()  # max_labelled rows
    read = lambda values: np.frombuffer(b"".join(values), np.float32).reshape(-1, WIDTH).astype(np.float64)
    model = Network().fit(read(rows["pooled"]), rows[label_col].to_numpy(np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(read(batch.column("pooled").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score)], ["id", "score"])

    kind = pooled.schema["id"].dataType.simpleString()
    return pooled.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
