"""Removal of long strings that occur more than once, by an index that grows batch by batch.

A batch of documents gets a sparse suffix array: of the suffixes that begin at every place, it holds
those whose first PREFIX bytes hash lowest among their neighbours, so that any MATCH bytes that are
repeated hold such a place in each copy.  Suffixes are ordered by that hash, as only equal beginnings
matter.  A new batch is merged against the levels that are there, which shows what it shares with
them, and then becomes a level itself; two levels of one size make one of twice the size when the
next batch comes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.repeats import Prints, anchor_rows, repeated_windows, with_repeats
from lakestar.llm.tables import save, small
from lakestar.llm.text import in_stretches

MATCH = 200
PREFIX = 64
# Bytes of text that are searched at once.
PIECE = 1 << 19
LETTERS = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def spread_bytes(raw: bytes) -> np.ndarray:
    """Each byte as a fixed random number."""
    return LETTERS[np.frombuffer(raw, np.uint8)]


def slide(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least, or largest, of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = choose(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return choose(values[: len(values) - rest], values[rest:]) if rest else values


def suffix_rows(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """(text number, key, around, anchor, before, after) of the suffixes that stand for their neighbours."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    ends = np.cumsum(sizes)
    data = spread_bytes(b"".join(raw))
    if len(data) < MATCH:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    prints = Prints(data)
    end = np.repeat(ends, sizes)
    places = np.arange(len(data) - PREFIX + 1)
    hashes = prints.of(places, places + PREFIX)
    hashes[places + PREFIX > end[places]] = np.iinfo(np.uint64).max
    width = MATCH - PREFIX + 1
    least = slide(np.minimum, hashes, width)
    starts = np.arange(len(least))
    least[starts + MATCH > end[starts]] = 0
    edge = np.zeros(width - 1, np.uint64)
    standing = slide(np.maximum, np.concatenate([edge, least, edge]), width)
    chosen = np.flatnonzero((standing == hashes) & (standing > 0))
    number = np.searchsorted(ends, chosen, side="right")
    return number, *anchor_rows(prints, chosen, PREFIX, MATCH, (ends - sizes)[number], ends[number])


def suffix_array(docs: DataFrame) -> DataFrame:
    """(id, key, around, anchor, before, after) of the suffixes of ``docs`` (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_stretches(batches, size=PIECE):
            number, key, around, *places = suffix_rows(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(number)), pa.array(key.view(np.int64)), pa.array(around.view(np.int64)),
                 *[pa.array(p.astype(np.int32)) for p in places]],
                ["id", "key", "around", "anchor", "before", "after"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, key long, around long, anchor int, before int, after int")


class SuffixIndex:
    """Suffix arrays of all batches, and the beginnings that occur more than once."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.arrays: list[DataFrame] = []
        self.shared: list[DataFrame] = []

    def add(self, docs: DataFrame) -> None:
        """Index a batch (id, text), and note what it shares with itself and with earlier ones."""
        array = save(suffix_array(docs), "suffix-array")
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, level), (_, other) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, save(level.unionAll(other).distinct(), "level")))
        level = save(array.groupBy("key").agg((F.count("*") > 1).alias("repeated")), "level")
        self.shared.append(level.where("repeated").select("key"))
        level = level.select("key")
        self.shared += [level.join(other, "key") for _, other in self.levels]
        self.levels.append((1, level))
        self.arrays.append(array)

    def anchors(self) -> DataFrame:
        """The suffixes whose beginning occurs more than once."""
        keys, rows = self.shared[0], self.arrays[0]
        for other in self.shared[1:]:
            keys = keys.unionAll(other)
        for other in self.arrays[1:]:
            rows = rows.unionAll(other)
        return save(rows.join(small(save(keys.distinct(), "shared-beginnings"), 8), "key", "left_semi"), "shared-suffixes")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = 3) -> DataFrame:
    """(id, text, spans): the stretches of UTF-8 bytes in a string of MATCH bytes that also starts elsewhere.

    Elsewhere is any other place, in the same document or another; every copy is marked.  ``spans``
    holds begins and ends in order, null where there are none.  Documents without an id are not
    searched.  The documents are indexed in ``batches``, which changes the work but not the result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    index = SuffixIndex()
    for i in range(batches):
        index.add(texts.where(F.col("id").isNotNull() & (F.pmod(F.xxhash64("id"), F.lit(batches)) == i)))
    found = repeated_windows(texts, index.anchors(), text_bytes, spread_bytes, MATCH, PREFIX, smaller_only=False)
    return with_repeats(texts, found).withColumnRenamed("id", id_col)
