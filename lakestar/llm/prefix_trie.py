"""The trie of conversations that begin with the same turns.

Sequences are cut at half their depth, and the halves again, down to pieces of PIECE turns; all cuts
are worked on at once.  On the way down, what lies above a cut gets a name, which names the trie that
hangs below it.  On the way up, the totals of the tries below a cut are grafted onto what is above.
A conversation of any length is thus spread over many tasks, and turns that many share are merged
before they are moved.

Turns are ordered by number (null first); equal numbers, as in repeated rows, by role and text.  A
null role or text is an empty one.  Texts only count by their hashes and lengths, however long they
are, and columns other than those named are ignored.  An empty table has no trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.llm.tables import save, small

# Turns of the pieces that are not cut any further.
PIECE = 16
# What names a node: its depth and two hashes of all turns down to it.
NODE = ("depth", "name1", "name2")
# Ids of this range at most are written into one text before the texts of a node are joined.
IDS = 1 << 16


def number_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, at (from 0), hash1, hash2 and n_chars of every turn.

    Turns are sorted across all tasks; a conversation that goes on in another task is counted on
    from there.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    ordered = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartitionByRange("conv_id", "turn")
    hashed = ordered.sortWithinPartitions("conv_id", "turn", "role", "text").select(
        "conv_id",
        F.spark_partition_id().alias("task"),
        F.xxhash64("role", "text").alias("hash1"),
        F.xxhash64(F.lit(1), "text", "role").alias("hash2"),
        F.char_length("text").alias("n_chars"),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, so_far = None, 0
        for batch in batches:
            if not len(batch):
                continue
            ids, places = batch.column(0).to_numpy(), np.arange(len(batch))
            starts = np.concatenate([[ids[0] != last], ids[1:] != ids[:-1]])
            at = places - np.maximum.accumulate(np.where(starts, places, 0))
            if not starts[0]:
                at[: int(starts.argmax()) or len(at)] += so_far
            last, so_far = ids[-1], int(at[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)], [*batch.schema.names, "at"])

    turns = save(hashed.mapInArrow(count, T.StructType([*hashed.schema.fields, T.StructField("at", T.LongType())])), "turns")
    # Only the first and the last conversation of a task can have turns in another one.
    ends = turns.groupBy("task").agg(F.array(F.min("conv_id"), F.max("conv_id")).alias("ids")).select("task", F.explode("ids").alias("conv_id"))
    split = ends.groupBy("conv_id").agg(F.count_distinct("task").alias("tasks")).where("tasks > 1").select("conv_id")
    parts = turns.join(F.broadcast(split), "conv_id").groupBy("conv_id", "task").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("task")) - F.col("n")
    moved = turns.join(F.broadcast(parts.select("conv_id", "task", before.alias("before"))), ["conv_id", "task"], "left")
    return moved.select("conv_id", (F.col("at") + F.coalesce("before", F.lit(0))).alias("at"), "hash1", "hash2", "n_chars")


def _across_cuts(pieces: DataFrame, names: list[str], combine: Callable[[str], Column], down: bool) -> DataFrame:
    """For each piece, the values of all pieces above it (``down``) or below it, combined.

    Each cut hands the combined value of one half to the pieces of the other half.
    """
    levels = int(pieces.agg(F.max("piece")).first()[0] or 0).bit_length()
    if not levels:
        return pieces.limit(0)
    cuts = F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))
    each = pieces.select("*", cuts.alias("cut")).withColumns(
        {"lower": F.expr("shiftright(piece, cut) & 1"), "trie": F.expr("shiftright(piece, cut + 1)")}
    )
    half = ["conv_id", "cut", "trie"]
    given = each.where(F.col("lower") == int(not down)).groupBy(half).agg(*[combine(n).alias(n) for n in names])
    taking = each.where(F.col("lower") == int(down)).select(*half, "piece")
    return taking.join(given, half).groupBy("conv_id", "piece").agg(*[combine(n).alias(n) for n in names])


def _with_other_pieces(rows: DataFrame, names: list[str], combine: Callable[[str], Column], add: Callable[[Column, Column], Column], down: bool) -> DataFrame:
    """``rows``, whose running ``names`` stop at the edge of their piece, continued over the other pieces."""
    cut = rows.where("piece > 0").select("conv_id").distinct()
    pieces = rows.join(small(save(cut, "long"), 8), "conv_id").groupBy("conv_id", "piece")
    pieces = save(pieces.agg(*[combine(f"own_{n}").alias(n) for n in names]), "pieces")
    others = save(_across_cuts(pieces, names, combine, down), "other-pieces")
    others = others.select("conv_id", "piece", *[F.col(n).alias(f"other_{n}") for n in names])
    joined = rows.join(small(others, 32), ["conv_id", "piece"], "left")
    return joined.withColumns({n: add(F.col(n), F.coalesce(f"other_{n}", F.lit(0))) for n in names})


def _name_prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the name of its node, and that of the node above it (``up1``, ``up2``)."""
    own = {f"own_name{i}": F.when(F.col("depth") > 0, F.xxhash64(f"hash{i}", "depth")).otherwise(0) for i in (1, 2)}
    piece = Window.partitionBy("conv_id", "piece").orderBy("depth")
    rows = turns.withColumn("piece", F.expr("int((depth - 1) div %d)" % PIECE)).withColumns(own)
    rows = rows.withColumns({f"name{i}": F.bit_xor(f"own_name{i}").over(piece) for i in (1, 2)})
    rows = _with_other_pieces(rows, ["name1", "name2"], F.bit_xor, Column.bitwiseXOR, down=True)
    up = [F.col(f"name{i}").bitwiseXOR(F.col(f"own_name{i}")).alias(f"up{i}") for i in (1, 2)]
    return rows.select("conv_id", *NODE, "piece", *up, "n_chars")


def _add_totals(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """``nodes`` with ``n_leaves`` and ``saved_tokens`` of their subtrees.

    A node is held by its smallest member, whose nodes form a path down to its last turn.  Totals run
    up that path first, and are then grafted onto the nodes above it, which others hold.
    """
    names = ["n_leaves", "saved_tokens"]
    saved = (F.col("n_convs") - 1) * F.col("n_chars")
    rows = nodes.withColumns({"own_n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"), "own_saved_tokens": saved})
    upward = Window.partitionBy("conv_id", "piece").orderBy(F.desc("depth"))
    rows = rows.withColumns({n: F.sum(f"own_{n}").over(upward) for n in names})
    rows = save(_with_other_pieces(rows, names, F.sum, Column.__add__, down=False).select(*nodes.columns, *names), "paths")

    top = F.min_by(F.struct("depth", *names), "depth").alias("top")
    paths = rows.groupBy("conv_id").agg(top).select("conv_id", F.col("top.depth").alias("top"), *[f"top.{n}" for n in names])
    grafts = members.join(paths, "conv_id").where("depth < top").groupBy(*NODE).agg(*[F.sum(n).alias(f"grafted_{n}") for n in names])
    return rows.join(grafts, list(NODE), "left").withColumns({n: F.col(n) + F.coalesce(f"grafted_{n}", F.lit(0)) for n in names})


def _hash_ends(members: DataFrame) -> DataFrame:
    """The nodes where conversations end, with a checksum of their ids in ascending order.

    Ids are put together in texts of bounded length first, so that even a node where most
    conversations end is read as a few rows, one after another.
    """
    last = members.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node")).select("conv_id", "node.*")
    listed = last.groupBy(*NODE, F.floor(F.col("conv_id") / IDS).alias("part")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    texts = listed.select(*NODE, "part", F.array_join(F.col("ids").cast("array<string>"), ",").alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    running.update(b",")
                else:
                    done += [(*node, running.hexdigest())] if node else []
                    node, running = key, hashlib.sha256()
                running.update(text.encode())
            yield _rows(done)
        yield _rows([(*node, running.hexdigest())] if node else [])

    def _rows(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*NODE, "ends_sha256"])

    ordered = texts.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "text")
    return ordered.mapInArrow(digest, "depth long, name1 long, name2 long, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each node: each different sequence of first turns, from none (the root) to all.

    ``turns`` is what :func:`number_turns` returns, and ``conversations`` has every conv_id, with or
    without turns.  A node is named by ``conv_id``, its smallest member, and ``depth``.  ``n_leaves``
    and ``saved_tokens`` (characters of turns that need not be kept again for further members) are
    totals over its subtree.  ``ends_sha256`` is a checksum of the members that have no further turn.
    """
    roots = conversations.select("conv_id").distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("hash1", "hash2", "n_chars")])
    rows = turns.select("conv_id", (F.col("at") + 1).alias("depth"), "hash1", "hash2", F.col("n_chars").cast("long").alias("n_chars"))
    members = save(_name_prefixes(rows.unionAll(roots)), "members")

    found = members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        *[F.max(c).alias(c) for c in ("n_chars", "piece", "up1", "up2")],
    )
    children = found.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up1").alias("name1"), F.col("up2").alias("name2"))
    children = children.agg(F.count(F.lit(1)).alias("n_children"))
    nodes = found.join(children, list(NODE), "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = _add_totals(save(nodes, "nodes"), members)

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name1").alias("up1"), F.col("name2").alias("up2"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, ["depth", "up1", "up2"], "left").join(_hash_ends(members), list(NODE), "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
