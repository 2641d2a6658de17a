"""Toxicity scores by a chain of linear models.

Categories are predicted one after another.  Each model sees a document's telling word
beginnings and the probabilities of the categories before its own.  In training these come from
models that did not see the document, so that they are no better than they will be later.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.labels import MAX_LABELLED, training_labels
from lakestar.llm.tables import save

# Lengths, in bytes, of the word beginnings that serve as features.
BEGINNINGS = (4, 5, 6, 12)
# Features for each category, and documents that a feature must occur in.
MAX_FEATURES, MIN_DOCUMENTS = 600, 4
FOLDS = 5
LETTERS = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def beginnings(text: str | None) -> set[bytes]:
    """The beginnings of a text's words in lower case."""
    found = set((text or "").lower().encode("utf-8", "surrogatepass").translate(LETTERS).split())
    return {word[:n] for n in BEGINNINGS for word in found if len(word) >= n or n == BEGINNINGS[-1]}


def _count_features(categories: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter() for _ in [*categories, "n"]]
        for batch in batches:
            marks = [batch.column(c).to_pylist() for c in categories]
            for text, *own in zip(batch.column("text").to_pylist(), *marks):
                found = beginnings(text)
                for counter, mark in zip(counts, [*own, 1]):
                    if mark:
                        counter.update(found)
        features = list(counts[-1])
        sums = [pa.array([counter[f] for f in features], pa.int64()) for counter in counts]
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.binary()), *sums], ["feature", *categories, "n"])

    return run


def choose_features(known: DataFrame, categories: list[str]) -> list[bytes]:
    """The features whose documents differ most from the rest in some category."""
    schema = ", ".join(["feature binary", *(f"{c} long" for c in categories), "n long"])
    parts = known.select("text", *categories).mapInArrow(_count_features(categories), schema)
    sums = parts.groupBy("feature").agg(*[F.sum(c).alias(c) for c in [*categories, "n"]]).where(F.col("n") >= MIN_DOCUMENTS)
    sums = save(sums, "features")
    total = known.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    chosen: set[bytes] = set()
    for category in categories if total.n else []:
        share = (total[category] + 1) / (total.n + 2)
        surplus = (F.col(category) - share * F.col("n")) / F.sqrt(F.col("n") * share * (1 - share))
        best = sums.orderBy(F.desc(F.abs(surplus)), "feature").limit(MAX_FEATURES)
        chosen |= {bytes(row.feature) for row in best.select("feature").collect()}
    return sorted(chosen)


class Linear:
    """Logistic regression over sparse 0/1 features and a few dense columns."""

    def fit(self, rows: np.ndarray, columns: np.ndarray, size: int, dense: np.ndarray, y: np.ndarray, steps: int = 120) -> Linear:
        count = len(y)
        share = (y.sum() + 1) / (count + 2)
        self.weights, self.extra, self.bias = np.zeros(size), np.zeros(dense.shape[1]), np.log(share / (1 - share))
        if not 0 < y.sum() < count:
            return self
        values = np.concatenate([self.weights, self.extra, [self.bias]])
        first, second = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1):
            error = self.score(rows, columns, dense) - y
            slope = np.concatenate([np.bincount(columns, error[rows], size), dense.T @ error, [error.sum()]]) / count
            slope[:-1] += 1e-5 * values[:-1]
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            values = values - 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            self.weights, self.extra, self.bias = values[:size], values[size:-1], values[-1]
        return self

    def score(self, rows: np.ndarray, columns: np.ndarray, dense: np.ndarray) -> np.ndarray:
        raw = np.bincount(rows, self.weights[columns], len(dense)) + dense @ self.extra + self.bias
        return 1 / (1 + np.exp(-np.clip(raw, -50, 50)))


def _subset(rows: np.ndarray, columns: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    number = np.cumsum(kept) - 1
    inside = kept[rows]
    return number[rows[inside]], columns[inside]


def fit_chain(rows: np.ndarray, columns: np.ndarray, size: int, targets: np.ndarray) -> list[Linear]:
    """One model for each column of ``targets``, in order."""
    earlier = np.zeros((len(targets), 0))
    fold = np.arange(len(targets)) % FOLDS
    chain = []
    for y in targets.T:
        chain.append(Linear().fit(rows, columns, size, earlier, y))
        unseen = np.zeros(len(y))
        for k in range(FOLDS):
            rest = fold != k
            model = Linear().fit(*_subset(rows, columns, rest), size, earlier[rest], y[rest])
            unseen[~rest] = model.score(*_subset(rows, columns, ~rest), earlier[~rest])
        earlier = np.column_stack([earlier, unseen])
    return chain


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """(id, one probability for each of ``categories``) of each document, from its text alone.

    ``categories`` are columns of ``labels`` that hold 0 or 1; earlier ones inform later ones.
    Learns from at most ``max_labelled`` labelled documents, none of them held out.  A category
    with one kind of label only gets that label's share everywhere.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = training_labels(labels, id_col, categories, max_labelled).withColumnRenamed(id_col, "id")
    known = save(texts.join(marks, "id").dropDuplicates(["id"]), "labelled-texts")
    features = choose_features(known, categories)
    numbers = {feature: i for i, feature in enumerate(features)}

    telling = frozenset(features)

    def found(text: str | None) -> list[int]:
        return sorted(numbers[f] for f in beginnings(text) & telling)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pa.array([found(t) for t in batch.column("text").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists, *map(batch.column, categories)], ["id", "found", *categories])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"id {kind}", "found array<int>", *(f"{c} {known.schema[c].dataType.simpleString()}" for c in categories)])
    sample = known.mapInArrow(extract, schema).orderBy(F.xxhash64("id"), "id").toPandas()  # max_labelled rows
    sizes = sample["found"].map(len).to_numpy(np.int64)
    columns = np.concatenate([*sample["found"], np.empty(0)]).astype(np.int64)
    targets = sample[categories].to_numpy(np.float64)
    chain = fit_chain(np.repeat(np.arange(len(sizes)), sizes), columns, len(features), targets)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [found(t) for t in batch.column("text").to_pylist()]
            rows = np.repeat(np.arange(len(lists)), list(map(len, lists)))
            columns = np.array([i for x in lists for i in x], np.int64)
            earlier = np.zeros((len(lists), 0))
            for model in chain:
                earlier = np.column_stack([earlier, model.score(rows, columns, earlier)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, earlier.T)], ["id", *categories])

    scored = texts.mapInArrow(score, ", ".join([f"id {kind}", *(f"{c} double" for c in categories)]))
    return scored.withColumnRenamed("id", id_col)
