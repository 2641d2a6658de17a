"""Packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised where they are; only their lengths are shuffled.  They are dealt to
partitions of a set number of pieces, and each partition is packed by itself: a sequence is
filled greedily, and then its smallest piece is exchanged for two others if they leave less room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.tables import save
from lakestar.llm.tokens import encoder, in_parts

SEQUENCE = 2048
# Pieces packed together.  Each such group ends with at most a few sequences that are not full.
GROUP = 50_000

PIECES = "piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, end_id: int, size: int) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of each piece; only documents of over ``size`` ids have several."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            ids, counts = encoder(tokenizer_path).encode(batch.column("text").to_pylist())
            rows = []
            begin = 0
            for row, count in enumerate(counts):
                own = np.append(ids[begin : begin + count], end_id).astype("<u4")
                begin += count
                for piece, start in enumerate(range(0, len(own), size)):
                    part = own[start : start + size]
                    rows.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, f"id {kind}, {PIECES}")


def best_pair(counts: np.ndarray, low: int, high: int) -> tuple[int, int] | None:
    """Two available lengths with the largest sum in (low, high]; counts[n] pieces have length n."""
    for total in range(high, low, -1):
        left = counts[1:total]
        both = np.flatnonzero((left > 0) & (left[::-1] > 0)) + 1
        for a in both[: len(both) // 2 + 1]:
            if 2 * a != total or counts[a] > 1:
                return total - int(a), int(a)
    return None


def pack_lengths(lengths: np.ndarray, size: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """For each piece its sequence, numbered from 0, and its offset there."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=size + 1)
    nexts = np.cumsum(counts) - counts
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made, left, top = 0, len(lengths), size
    while left:
        while not counts[top]:
            top -= 1
        held, room = [top], size - top
        counts[top] -= 1
        while room:
            fitting = np.flatnonzero(counts[: room + 1])
            if not len(fitting):
                break
            held.append(int(fitting[-1]))
            counts[held[-1]] -= 1
            room -= held[-1]
        if room and len(held) > 1:
            smallest = held[-1]
            if pair := best_pair(counts, smallest, smallest + room):
                held[-1:] = pair
                counts[smallest] += 1
                for n in pair:
                    counts[n] -= 1
        at = 0
        for n in held:
            piece = order[nexts[n]]
            nexts[n] += 1
            sequence[piece], offset[piece] = made, at
            at += n
        left -= len(held)
        made += 1
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    size: int = SEQUENCE,
) -> DataFrame:
    """One row for each piece: id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids followed by ``end_id``; a null or empty text is ``end_id`` alone.
    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit integers.
    """
    pieces = save(cut_documents(docs, tokenizer_path, id_col, text_col, end_id, size), "pieces", texts=True)
    groups = max(1, round(pieces.count() / GROUP))
    kind = pieces.schema["id"].dataType.simpleString()

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "piece", "start"], kind="stable", ignore_index=True)
        sequence, offset = pack_lengths(rows["length"].to_numpy(), size)
        group = rows.pop("packing_group").iloc[0] if len(rows) else 0
        return rows.assign(sequence_id=(int(group) << 32) + sequence, offset=offset)

    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    packed = dealt.groupBy("packing_group").applyInPandas(pack, f"id {kind}, {PIECES}, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
