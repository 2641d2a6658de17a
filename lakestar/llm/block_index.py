"""Removal of passages that an earlier document holds.

The blocks of every document, side by side, are the index.  Every run of as many words is looked up
in it, first in a bitmap that all executors hold and then by hash.  Any window of WINDOW words holds a
whole block, so each repeated one is met; hits are then extended to all that is repeated around them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.repeats import Prints, anchor_rows, repeated_windows, with_repeats
from lakestar.llm.tables import save, small
from lakestar.llm.text import hash_words, in_stretches, words

WINDOW = 50
BLOCK = 25
# Bits of the bitmap for each block, about; two of them are set.  At most 2 ** MOST_BITS bits (128 MB) are
# copied to the executors; a fuller bitmap lets more runs through to the join, with the same result.
BITS_EACH, MOST_BITS = 32, 30


def text_words(text: str | None) -> np.ndarray:
    return hash_words(words(text))


def spread_words(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint64)


def _bits(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each hash in a bitmap of 2 ** size bits."""
    return (keys >> np.uint64(64 - size)).astype(np.int64), ((keys >> np.uint64(4)) & np.uint64((1 << size) - 1)).astype(np.int64)


def block_bitmap(docs: DataFrame) -> tuple[np.ndarray, int]:
    """A bitmap with two bits for the hash of each block, and its size as a power of two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_stretches(batches):
            found = [np.empty(0, np.uint64)]
            for text in part.column("text").to_pylist():
                items = text_words(text)
                if len(items) >= WINDOW:
                    starts = np.arange(0, len(items) - BLOCK + 1, BLOCK)
                    found.append(Prints(items).of(starts, starts + BLOCK))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["key"])

    blocks = save(docs.select("text").mapInArrow(run, "key long"), "blocks")
    size = min(MOST_BITS, max(15, (blocks.count() * BITS_EACH // 2).bit_length()))
    places = (F.shiftrightunsigned("key", 64 - size), F.shiftrightunsigned("key", 4).bitwiseAND(F.lit((1 << size) - 1)))
    bits = blocks.select(F.explode(F.array(*[place + 1 for place in places])).alias("bit"))
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bitmap = np.zeros((1 << size) // 8, np.uint8)
    for row in parts.toLocalIterator():  # 2 ** MOST_BITS bits at most
        part = np.frombuffer(row.bits, np.uint8)
        bitmap[(row.part - 1) * len(part) : row.part * len(part)] = part
    return bitmap, size


def matching_runs(docs: DataFrame) -> DataFrame:
    """(id, key, around, anchor, before, after) of all blocks, and of all runs that may equal one."""
    bitmap, size = block_bitmap(docs)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_stretches(batches):
            parts = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                items = text_words(text)
                if len(items) < WINDOW:
                    continue
                prints = Prints(items)
                starts = np.arange(len(items) - BLOCK + 1)
                for bits in _bits(prints.of(starts, starts + BLOCK), size):
                    starts = starts[(shared.value[bits[starts] >> 3] >> (bits[starts] & 7).astype(np.uint8)) & 1 > 0]
                key, around, *places = anchor_rows(prints, starts, BLOCK, WINDOW, 0, len(items))
                parts.append((np.full(len(starts), i), key.view(np.int64), around.view(np.int64), *places))
            number, key, around, *places = map(np.concatenate, zip(*parts)) if parts else [np.empty(0, np.int64)] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(number)), pa.array(key), pa.array(around), *[pa.array(p.astype(np.int32)) for p in places]],
                ["id", "key", "around", "anchor", "before", "after"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, key long, around long, anchor int, before int, after int")


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, spans): the stretches of words in a window that also starts in a document with a smaller id.

    ``spans`` holds begins and ends, counted in words, in order; null where there are none.
    Documents without an id are not searched.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = save(matching_runs(texts.where(F.col("id").isNotNull())), "matching-runs")
    keys = runs.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high").select("key")
    anchors = save(runs.join(small(save(keys, "shared-blocks"), 8), "key", "left_semi"), "shared-runs")
    found = repeated_windows(texts, anchors, text_words, spread_words, WINDOW, BLOCK, smaller_only=True)
    return with_repeats(texts, found).withColumnRenamed("id", id_col)
