"""Exact repeats of a set length, found from places where two sequences surely meet.

A sequence is the bytes or the words of a document.  An operator first marks ``anchors``: stretches
chosen so that any repeated window holds one in each of its copies.  For every anchor there is a hash
of its own items (``key``) and of all items that any window around it can hold (``around``).

Where ``around`` itself is repeated, so is every window in it.  Only where a key is repeated among
different surroundings are windows compared one by one, and of equal surroundings just one copy;
what is found in it holds for the others too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.tables import save, small
from lakestar.llm.text import mix

# Different surroundings of a key that one task compares; more are compared window by window.
CROWD = 20_000
# Surroundings that are compared at once, and those of the last key besides.
TOGETHER = 1000
# Windows that are compared at once.
WINDOWS = 200_000
BASE = 0x9E3779B97F4A7C15


# Steps of the hashes that a worker keeps; those of a longer sequence are forgotten after it.
KEPT_STEPS = 1 << 20


def _steps(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE, and their inverses."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(count, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


class Prints:
    """Hashes of any stretches of a sequence, each in constant time.

    Sequences laid end to end count their items from 0 each, in ``places``, if no stretch crosses their ends.
    """

    kept = _steps(1)

    def __init__(self, items: np.ndarray, places: np.ndarray | None = None):
        count = len(items) if places is None else int(places.max(initial=0)) + 1
        steps = self.kept
        if len(steps[0]) <= count:
            steps = _steps(min(2 * count, KEPT_STEPS) if count < KEPT_STEPS else count + 1)
            if count < KEPT_STEPS:
                Prints.kept = steps
        self.places, (powers, self.inverses) = places, steps
        self.sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * (powers[: len(items)] if places is None else powers[places]), out=self.sums[1:])

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        first = begins if self.places is None else self.places[begins]
        return mix((self.sums[ends] - self.sums[begins]) * self.inverses[first])


def anchor_rows(
    prints: Prints, anchors: np.ndarray, length: int, window: int, begins: np.ndarray | int, ends: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """(key, around, anchor, before, after) of anchors in sequences from ``begins`` to ``ends``.

    ``before`` and ``after`` tell how far the surroundings reach from the anchor's begin.
    """
    first = np.maximum(anchors - (window - length), begins)
    last = np.minimum(anchors + window, ends)
    around = mix(prints.of(first, last) + (anchors - first).astype(np.uint64))
    return prints.of(anchors, anchors + length), around, anchors - begins, anchors - first, last - anchors


RUN = ["id", "anchor", "begin", "end"]


def _flagged(table: pa.Table, spread: Callable[[np.ndarray], np.ndarray], window: int, smaller_only: bool) -> pa.RecordBatch:
    """(id, anchor, run) of the repeated windows around anchors; all rows of a key are there."""
    ids = table.column("id").combine_chunks()
    first, anchor = (table.column(c).to_numpy().astype(np.int64) for c in ("first", "anchor"))
    items = [spread(x) for x in table.column("items").to_pylist()]
    sizes = np.fromiter(map(len, items), np.int64, len(items))
    offsets = np.cumsum(sizes) - sizes
    last = np.minimum(anchor, first + sizes - window)
    if not len(items) or (last < first).all():
        return pa.RecordBatch.from_arrays([ids.slice(0, 0), *[pa.array([], pa.int64())] * 3], RUN)
    prints = Prints(np.concatenate(items), np.arange(sizes.sum()) - np.repeat(offsets, sizes))
    del items
    many = table.column("many").to_numpy()
    rank = np.unique(np.array(ids.to_pylist()), return_inverse=True)[1] if smaller_only else None

    # Copies of a window lie equally far before their anchor, so distances are taken a few at a time.
    hits = []
    distances = int((anchor - first).max()) + 1
    stride = max(1, WINDOWS // len(first))
    for near in range(0, distances, stride):
        begin, end = np.maximum(first, anchor - near - stride + 1), np.minimum(last, anchor - near)
        counts = np.maximum(end - begin + 1, 0)
        row = np.repeat(np.arange(len(first)), counts)
        if not len(row):
            continue
        starts = begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = offsets[row] + starts - first[row]
        hashes = mix(prints.of(at, at + window) + (anchor[row] - starts).astype(np.uint64))
        order = np.argsort(hashes, kind="stable")
        heads = np.flatnonzero(np.diff(hashes[order], prepend=hashes[order[0]] ^ np.uint64(1)) != 0)
        members = np.diff(np.append(heads, len(order)))
        if smaller_only:
            ranks = rank[row[order]]
            hit = ranks > np.repeat(np.minimum.reduceat(ranks, heads), members)
        else:
            hit = np.repeat((members > 1) | np.logical_or.reduceat(many[row[order]], heads), members)
        hits.append((row[order[hit]], starts[order[hit]]))
    row, starts = (np.concatenate(x) for x in zip(*hits))
    order = np.lexsort((starts, row))
    row, starts = row[order], starts[order]
    new = (np.diff(starts, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0)
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(row)) - 1 if len(row) else heads
    held = row[heads]
    return pa.RecordBatch.from_arrays([ids.take(pa.array(held)), anchor[held], starts[heads], starts[tails] + window], RUN)


# An anchor's place, and in the last bit whether its surroundings are found more than once.
PLACE = "anchor * 2 + int(many)"


def _compare_by_key(
    docs: DataFrame, tried: DataFrame, twins: DataFrame | None, pack: Callable, spread: Callable, window: int, length: int, smaller_only: bool
) -> DataFrame:
    """(id, begin, end) of repeated windows; the surroundings of a key's anchors meet in one task.

    What is found around an anchor is repeated around its ``twins``.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                items, tried = pack(batch.column("text")[i].as_py()), batch.column("tried")[i].values.to_numpy()
                anchors = tried >> 1
                first = np.maximum(anchors - (window - length), 0)
                parts = []
                for a, b, c in zip(first, anchors, anchors + window):
                    part = items[a:c].copy()
                    part[b - a : b - a + length] = 0  # the same for all of a key, so it need not be moved
                    parts.append(part.tobytes())
                keys = Prints(spread(items.tobytes())).of(anchors, anchors + length).view(np.int64)
                ids = pa.array([batch.column("id")[i].as_py()] * len(parts), batch.schema.field("id").type)
                arrays = [ids, keys, pa.array(tried & 1 > 0), anchors, first.astype(np.int32), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "key", "many", "anchor", "first", "items"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # all of one key
        for batch in (whole.slice(i, TOGETHER) for whole in batches for i in range(0, len(whole), TOGETHER)):
            keys = batch.column("key").to_numpy()
            if not held or keys[-1] != held[0].column("key")[0].as_py():
                begin = int(np.searchsorted(keys, keys[-1]))
                yield _flagged(pa.Table.from_batches([*held, batch.slice(0, begin)]), spread, window, smaller_only)
                held, batch = [], batch.slice(begin)
            held.append(batch)
        if held:
            yield _flagged(pa.Table.from_batches(held), spread, window, smaller_only)

    own = tried.groupBy("id").agg(F.collect_list(F.expr(PLACE)).alias("tried"))
    own = small(save(own, "unlike-surroundings"), F.size("tried") * 4 + 24)
    around = docs.join(own, "id").select("id", "text", "tried").mapInArrow(cut, f"id {kind}, key long, many boolean, anchor int, first int, items binary")
    met = around.repartition("key").dropDuplicates(["key", "id", "anchor"]).sortWithinPartitions("key")
    found = met.mapInArrow(compare, f"id {kind}, anchor long, begin long, end long")
    if twins is None:
        return found.select("id", "begin", "end")
    found = save(found, "runs-around-anchors")
    apart = F.col("twin") - F.col("anchor")
    again = found.join(small(twins, 24), ["id", "anchor"]).select("id", (F.col("begin") + apart).alias("begin"), (F.col("end") + apart).alias("end"))
    return found.select("id", "begin", "end").unionAll(again)


def _compare_by_window(
    docs: DataFrame, tried: DataFrame, twins: DataFrame | None, pack: Callable, spread: Callable, window: int, length: int, smaller_only: bool
) -> DataFrame:
    """(id, begin, end) of repeated windows; every window is a row of its own, so that a key may have any number."""
    if twins is not None:
        tried = tried.unionAll(twins.select("id", F.col("twin").alias("anchor"), F.lit(True).alias("many")))
    kind = docs.schema["id"].dataType.simpleString()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                prints = Prints(spread(pack(batch.column("text")[i].as_py()).tobytes()))
                marks = np.zeros(len(prints.sums), np.int8)
                for place in batch.column("tried")[i].as_py():
                    marks[max(0, (place >> 1) - window + length) : (place >> 1) + 1] |= 1 + (place & 1)
                starts = np.flatnonzero(marks[: max(0, len(marks) - window)])
                ids = pa.array([batch.column("id")[i].as_py()] * len(starts), batch.schema.field("id").type)
                arrays = [ids, prints.of(starts, starts + window).view(np.int64), starts, pa.array(marks[starts] >= 2)]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "hash", "begin", "many"])

    own = tried.groupBy("id").agg(F.collect_list(F.expr(PLACE)).alias("tried"))
    own = small(save(own, "crowded-surroundings"), F.size("tried") * 4 + 24)
    rows = docs.join(own, "id").select("id", "text", "tried").mapInArrow(windows, f"id {kind}, hash long, begin long, many boolean")
    rows = save(rows, "windows")
    at = F.struct("id", "begin")
    groups = rows.groupBy("hash").agg(F.min(at).alias("low"), F.max(at).alias("high"), F.max("many").alias("many"))
    groups = groups.where("low.id != high.id" if smaller_only else "many or low != high").select("hash", F.col("low.id").alias("smallest"))
    hits = rows.join(groups, "hash")
    hits = hits.where(F.col("id") > F.col("smallest")) if smaller_only else hits
    return hits.select("id", "begin", (F.col("begin") + window).alias("end"))


def repeated_windows(
    docs: DataFrame,
    anchors: DataFrame,
    pack: Callable[[str | None], np.ndarray],
    spread: Callable[[bytes], np.ndarray],
    window: int,
    length: int,
    smaller_only: bool,
) -> DataFrame:
    """(id, runs) of the documents with windows that also start elsewhere; runs are (begin, end) pairs, in no order.

    ``docs`` has id and text, ``anchors`` id, key, around, anchor, before and after.  ``pack`` gives a text's
    items, ``spread`` makes 64-bit numbers of their bytes.  With ``smaller_only``, elsewhere is a document
    with a smaller id, else any other place.
    """
    at = F.struct("id", "anchor")
    same = anchors.groupBy("key", "around").agg(F.min(at).alias("low"), F.max(at).alias("high"))
    same = save(same, "surroundings")
    mixed = save(same.groupBy("key").count().where("count > 1"), "mixed-keys")
    joined = anchors.join(same.where("low != high"), ["key", "around"])
    whole = joined.where(F.col("id") > F.col("low.id")) if smaller_only else joined
    begin, end = F.col("anchor") - F.col("before"), F.col("anchor") + F.col("after")
    runs = whole.where(end - begin >= window).select("id", begin.alias("begin"), end.alias("end"))
    many = (F.col("low") != F.col("high")).alias("many")
    twins = None
    if smaller_only:  # else all of these are in ``whole``
        twins = joined.where("id = low.id and anchor != low.anchor").join(mixed, "key", "left_semi")
        twins = save(twins.select("key", "id", F.col("low.anchor").alias("anchor"), F.col("anchor").alias("twin")), "twins")
    for compare, some in ((_compare_by_key, mixed.where(F.col("count") <= CROWD)), (_compare_by_window, mixed.where(F.col("count") > CROWD))):
        if not some.isEmpty():
            tried = same.join(some, "key").select("low.id", "low.anchor", many)
            others = twins.join(some, "key", "left_semi").drop("key") if smaller_only else None
            runs = runs.unionAll(compare(docs, tried, others, pack, spread, window, length, smaller_only))
    return runs.groupBy("id").agg(F.collect_set(F.struct("begin", "end")).alias("runs"))


def joined_runs(runs: pa.StructArray | None) -> np.ndarray:
    """The stretches that runs cover: rows of begin and end, in order, apart from each other."""
    if runs is None or not len(runs):
        return np.empty((0, 2), np.int64)
    begins, ends = (runs.field(name).to_numpy().astype(np.int64) for name in ("begin", "end"))
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(np.append(True, begins[1:] > ends[:-1]))
    return np.column_stack([begins[apart], ends[np.append(apart[1:] - 1, len(ends) - 1)]])


def with_repeats(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(id, text, spans): ``docs`` with the stretches to remove, in order and apart; null where there are none."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [joined_runs(x.values) for x in batch.column("runs")]
            lists = pa.array([s.tolist() for s in spans], pa.list_(pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "spans"])

    kind = docs.schema["id"].dataType.simpleString()
    merged = save(found.mapInArrow(merge, f"id {kind}, spans array<array<long>>"), "repeats")
    return docs.join(small(merged, F.size("spans") * 40 + 24), "id", "left").select("id", "text", "spans")
