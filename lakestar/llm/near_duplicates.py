"""Documents whose sets of word 5-grams overlap by three quarters or more, and the groups they form.

A set's shingle hashes are dealt to slices, and each slice is summed by exclusive or.  Two such
sketches differ in at most as many slices as the sets differ in shingles, so that sets that
overlap enough agree in some slice (pigeonhole).  The number of slices follows from the sets'
size, in bands.  Documents that agree in a slice are compared by short bit sketches, whose
Hamming distance never exceeds the number of shingles that only one of the sets has, and the
remaining pairs by their whole sets.  Sketches of large sets hold a share of the shingles, as
they would be full otherwise; a similar pair fails that comparison with a chance below 1e-9.
Pairs left to the end are held against longer sketches, which grow with the sets, in between.

In a slice that many sets have, not every pair is tried.  All are compared with one of them, the
hub, and differ from it in some shingles.  Two sets of which only one or none is similar to the
hub can only be similar to each other if they share enough of these differences.

Each set is looked up by PROBES slices.  Slices that hold a single shingle do not count, unless
sets are small: a common phrase would bring together all documents that have it.  At the lowest
overlap allowed, one slice agrees with a chance of at least 0.26, so a pair is missed with a
chance below 1e-7.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.components import connected_components
from lakestar.llm.tables import save, small
from lakestar.llm.text import hash_words, mix, rolling, words
from lakestar.llm.tokens import forget_encoders

WORDS = 5
SIMILARITY = 75  # per cent
PROBES = 56
# From this number of slices on, those with a single shingle are left out.
MANY_SLICES = 16
# Bits of the sketch that pairs are held against before their sets are, and the most shingles it should hold.
SKETCH_BITS = 512
SKETCH_SHINGLES = 400
# Chance, as a negative logarithm, that the sketches of a similar pair differ too much.
SKETCH_MISS = math.log(1e9)
# Slices looked through at once, and the most parts that all slices are dealt to for that.
PART_SLICES, MOST_PARTS = 1 << 22, 8
# Rounds in which documents are first held against one member of each slice only.
STAR_ROUNDS = 2
# Members of a slice of which every pair is tried; in larger ones they are held against a hub.
PAIRED = 16


def shingles(text: str | None, n: int = WORDS) -> np.ndarray:
    """The sorted hashes of a text's n-word runs, A-Z in lower case; a shorter text is one run."""
    found = words(text)
    found = hash_words([w.lower() for w in found]) if found else np.empty(0, np.uint64)
    return np.unique(rolling(found, min(n, len(found)))) if len(found) else found


def band(size: int, similarity: int) -> int:
    """Sets can only be similar within a band or with the next one."""
    return int(math.log(size) / (2 * math.log(100 / similarity)) + 1e-9)


def slice_keys(hashes: np.ndarray, similarity: int) -> np.ndarray:
    """The keys under which a set meets every similar one."""
    size, ratio = len(hashes), 100 / similarity
    own = band(size, similarity)
    # Sets in the lower part of a band are also similar to some of the band below.
    bands = [own] if band(max(1, math.ceil(size / ratio)), similarity) == own else [own, own - 1]
    keys = []
    for b in bands:
        # Differences between two sets of the band's largest size: one slice for each.
        largest = ratio ** (2 * b + 2)
        slices = max(2, math.ceil(2 * largest * (100 - similarity) / (100 + similarity)))
        rounds = -(-PROBES // slices)
        seeds = mix(np.arange(rounds, dtype=np.uint64) + np.uint64(b * 1000 + 1))
        dealt = mix(hashes[None, :] ^ seeds[:, None])
        places = ((dealt >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64) + np.arange(rounds)[:, None] * slices
        inside = places < PROBES
        places, dealt = places[inside], dealt[inside]
        if not len(places):
            continue
        order = np.argsort(places, kind="stable")
        places, dealt = places[order], dealt[order]
        first = np.flatnonzero(np.diff(places, prepend=-1))
        found = mix(np.bitwise_xor.reduceat(dealt, first) + places[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        keys.append(found[np.diff(first, append=len(places)) > 1] if slices >= MANY_SLICES else found)
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def sketch_level(size: int) -> int:
    """How often the shingles of a set are halved before they are sketched."""
    return max(0, math.ceil(math.log2(max(1, size) / SKETCH_SHINGLES)))


def bit_sketch(hashes: np.ndarray) -> np.ndarray:
    """SKETCH_BITS bits, each the parity of the number of hashes that fall on it.

    The first half of the bits is for the hashes that the next level keeps too, so it equals both
    halves of that level's sketch laid over each other.
    """
    lot = hashes >> np.uint64(32 + 31 - sketch_level(len(hashes)))  # 0 and 1 are kept
    half = np.uint64(SKETCH_BITS // 2)
    places = (hashes % half + lot * half)[lot < 2]
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, similarity: int) -> DataFrame:
    """(id, n, sum1, sum2, keys, level, sketch): the set's size, its fingerprint, and its two sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()  # a worker may still hold those of texts tokenised earlier
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found = shingles(text)
                again = mix(found ^ np.uint64(0x5DEECE66D))
                keys = slice_keys(found, similarity) if len(found) > 1 else found[:0]
                rows.append((len(found), int(found.sum().view(np.int64)) if len(found) else 0,
                             int(again.sum().view(np.int64)) if len(found) else 0, keys.view(np.int64), sketch_level(len(found)), bit_sketch(found)))
            longs = pa.list_(pa.int64())
            kinds = [pa.int64(), pa.int64(), pa.int64(), longs, pa.int32(), longs]
            arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [()] * len(kinds), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays], ["id", "n", "sum1", "sum2", "keys", "level", "sketch"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n long, sum1 long, sum2 long, keys array<long>, level int, sketch array<long>")


def shingle_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, hashes) of the documents in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "hashes"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.join(small(wanted, 16), "id", "left_semi").mapInArrow(run, f"id {kind}, hashes binary")


def parity_bits(hashes: np.ndarray) -> np.ndarray:
    """About eight bits for each hash, each the parity of the number of hashes that fall on it, as bytes."""
    size = 8 << max(0, len(hashes) - 1).bit_length()
    odd = np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8))


def differing_bits(x: np.ndarray, y: np.ndarray) -> int:
    """In how many bits two results of ``parity_bits`` differ, the longer one folded: never more than the sets do."""
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(z.reshape(-1, size)) for z in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def drop_distant_pairs(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, similarity: int) -> DataFrame:
    """The pairs (a, b) without those whose bits differ too much; an eighth of their whole sets is moved for that."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y, n in zip(batch.column("x"), batch.column("y"), batch.column("n").to_pylist()):
                x, y = np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)
                kept.append(differing_bits(x, y) * (100 + similarity) <= n * (100 - similarity))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("hashes")]
            values = [pa.array(map(len, sets), pa.int64()), pa.array([parity_bits(x).tobytes() for x in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *values], ["id", "n", "bits"])

    wanted = pairs.select(F.col("a").alias("id")).unionAll(pairs.select(F.col("b").alias("id"))).distinct()
    kind = docs.schema[id_col].dataType.simpleString()
    sets = shingle_sets(docs, wanted, id_col, text_col).mapInArrow(bits, f"id {kind}, n long, bits binary").dropDuplicates(["id"])
    a, b = (sets.select(F.col("id").alias(i), F.col("n").alias(n), F.col("bits").alias(x)) for i, n, x in (("a", "na", "x"), ("b", "nb", "y")))
    found = pairs.join(a, "a").join(b, "b").select("a", "b", "x", "y", (F.col("na") + F.col("nb")).alias("n"))
    return found.mapInArrow(run, f"a {kind}, b {kind}")


def shared_slices(sketched: DataFrame, firsts: DataFrame) -> DataFrame:
    """(key, id) of each slice that different sets have; a set goes by its ``first`` id.

    The slices are dealt to parts by their keys.  Of one part at a time the keys are shuffled to find
    those shared, and only the sets that have these are moved then.
    """
    same = ["n", "sum1", "sum2"]
    wanted = firsts.count() * PROBES // PART_SLICES
    parts = min(MOST_PARTS, 1 << wanted.bit_length())
    slices = sketched.select(*same, F.explode("keys").alias("key"))
    found = []
    for part in range(parts):
        own = slices.where(F.col("key").bitwiseAND(parts - 1) == part)
        sets = own.select("key", F.hash(*same).alias("set")).groupBy("key").agg(F.min("set").alias("low"), F.max("set").alias("high"))
        keys = save(sets.where("low != high").select("key"), "shared-keys")
        members = own.join(small(keys, 16), "key", "left_semi").distinct()
        found.append(save(members.join(firsts, same).select("key", F.col("first").alias("id")).distinct(), "shared-slices"))
    return reduce(DataFrame.unionAll, found)


def similar_pairs(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, similarity: int) -> DataFrame:
    """The pairs (a, b) of documents whose sets overlap enough; only the sets of these documents are made."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * both >= similarity * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    wanted = pairs.select(F.col("a").alias("id")).unionAll(pairs.select(F.col("b").alias("id"))).distinct()
    sets = shingle_sets(docs, wanted, id_col, text_col).dropDuplicates(["id"])
    a, b = (sets.select(F.col("id").alias(i), F.col("hashes").alias(h)) for i, h in (("a", "x"), ("b", "y")))
    kind = sets.schema["id"].dataType.simpleString()
    return pairs.join(a, "a").join(b, "b").select("a", "b", "x", "y").mapInArrow(run, f"a {kind}, b {kind}")


def hub_differences(x: np.ndarray, hub: np.ndarray, similarity: int) -> tuple[int, int, np.ndarray, np.ndarray]:
    """(excess, reach, added, missing): how a set stands to its hub.

    ``excess`` is positive if the two are not similar.  Such a set can only be similar to another of
    the same hub if its excess is at most the other's ``reach``, less twice (100 + similarity) for each
    of the other's differences, added or missing, that it does not share.
    """
    added, missing = np.setdiff1d(x, hub, assume_unique=True), np.setdiff1d(hub, x, assume_unique=True)
    excess = (len(added) + len(missing)) * (100 + similarity) - (len(x) + len(hub)) * (100 - similarity)
    return excess, 200 * len(added) + 2 * similarity * len(missing), added, missing


def pairs_by_hub(held: DataFrame, docs: DataFrame, id_col: str, text_col: str, similarity: int) -> tuple[DataFrame, DataFrame]:
    """(links, pairs), both as (a, b), from the rows (id, component, hub).

    The links are between documents and their hubs; the pairs are all others of one hub and two
    components that may be similar.  A set's differences are looked up in order: the rarest of those
    added first, those missing last.  With each one that is not shared its reach shrinks, and most
    have none left when it comes to the frequent ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                excess, reach, added, missing = hub_differences(x, y, similarity)
                rows.append((excess, reach, added.view(np.int64), missing.view(np.int64)))
            kinds = [pa.int64()] * 2 + [pa.list_(pa.int64())] * 2
            arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [()] * len(kinds), kinds)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *arrays], [*names, "excess", "reach", "added", "missing"])

    names, step = ["id", "component", "hub"], 2 * (100 + similarity)
    wanted = held.select("id").unionAll(held.select(F.col("hub").alias("id"))).distinct()
    sets = save(shingle_sets(docs, wanted, id_col, text_col).dropDuplicates(["id"]), "hub-sets", texts=True)
    hubs = sets.select(F.col("id").alias("hub"), F.col("hashes").alias("y"))
    both = held.join(sets.withColumnRenamed("hashes", "x"), "id").join(hubs, "hub").select(*names, "x", "y")
    kind = sets.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component {kind}, hub {kind}, excess long, reach long, added array<long>, missing array<long>"
    found = save(both.mapInArrow(run, schema), "hub-differences", texts=True)

    # The least excess that a similar set can have: one of the two has more than the other, and more than none.
    least = F.greatest("excess", F.lit(1))
    added = found.select(*names, "excess", "reach", F.size("added").alias("all"), F.explode("added").alias("key"))
    added = save(added.join(added.groupBy("hub", "key").count().where("count > 1"), ["hub", "key"]), "shared-differences")
    own = Window.partitionBy("hub", "id")
    # Differences that no other set has come first.
    before = F.col("all") - F.count("*").over(own) + F.row_number().over(own.orderBy("count", "key")) - 1
    rare = added.withColumn("reach", F.col("reach") - step * before).where(F.col("reach") >= least)
    late = found.withColumn("reach", F.col("reach") - step * F.size("added")).where(F.col("reach") >= least)
    nearest = found.where("excess > 0").groupBy("hub").agg(F.min("excess").alias("nearest"))
    late = late.join(nearest, "hub").where("reach >= nearest").select(*names, "excess", "reach", F.posexplode("missing").alias("before", "key"))
    late = late.withColumn("reach", F.col("reach") - step * F.col("before")).where(F.col("reach") >= least)
    farthest = late.groupBy("hub").agg(F.max("reach").alias("farthest"))
    missing = found.join(farthest, "hub").where("excess <= farthest").select(*names, "excess", F.explode("missing").alias("key"))

    def matched(x: DataFrame, y: DataFrame) -> DataFrame:
        y = y.select("hub", "key", F.col("id").alias("b"), F.col("component").alias("other"), least.alias("least"), "reach")
        pairs = x.select(*names, "excess", "key").join(y, ["hub", "key"])
        pairs = pairs.where((F.col("component") != F.col("other")) & F.col("excess").between(F.col("least"), F.col("reach")))
        return pairs.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"))

    links = found.where("excess <= 0").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    return links, matched(added, rare).unionAll(matched(missing, late)).distinct()


def _close(similarity: int) -> Column:
    """Whether the sketches of two rows, x and y, leave room for enough overlap."""
    half = SKETCH_BITS // 128
    x, y = F.col("x.level"), F.col("y.level")

    def word(row: str, i: int) -> Column:
        return F.get(f"{row}.sketch", F.lit(i))

    def common(row: str, folded: Column, i: int) -> Column:
        return F.when(folded, word(row, i).bitwiseXOR(word(row, i + half))).otherwise(word(row, i))

    def differing(pairs: list[tuple[Column, Column]]) -> Column:
        return sum((F.bit_count(a.bitwiseXOR(b)) for a, b in pairs), F.lit(0))

    apart = differing([(common("x", x > y, i), common("y", y > x, i)) for i in range(half)])
    apart += F.when(x == y, differing([(word("x", i), word("y", i)) for i in range(half, 2 * half)])).otherwise(0)
    most = (F.col("x.n") + F.col("y.n")) * (100 - similarity)
    # Only neighbouring levels can be compared.  Of a share of the shingles, more than expected may differ: Bernstein's inequality says how many.
    expected = most / (100 + similarity) / F.pow(F.lit(2), F.greatest(x, y))
    slack = SKETCH_MISS / 3 + F.sqrt(SKETCH_MISS**2 / 9 + 2 * SKETCH_MISS * expected)
    whole = (x == 0) & (y == 0)
    sizes = F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * similarity
    return sizes & F.when(whole, apart * (100 + similarity) <= most).otherwise((F.abs(x - y) > 1) | (apart <= expected + slack))


def link_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY
) -> DataFrame:
    """(id, n_shingles, component_id) of each document.

    Two documents are linked if ``similarity`` per cent of the shingles in either are in both;
    a component is named by the smallest id that links lead to.  Texts without words are linked
    with nothing.  Documents without an id are left out.

    Equal sets are made one first.  Then each set is held against one other: of the most central set
    in each of its slices, the one with most slices in common.  The original of a group of copies is
    central, so that joins nearly all groups; further rounds, up to STAR_ROUNDS, draw by lot instead.
    Last, every pair that shares a slice and is not yet connected is tried, or ruled out by a hub.
    """
    sketched = save(sketch_documents(docs.where(F.col(id_col).isNotNull()), id_col, text_col, similarity), "sketches", texts=True)
    same = ["n", "sum1", "sum2"]
    firsts = save(sketched.where(F.col("n") > 0).groupBy(*same).agg(F.min("id").alias("first")), "distinct-sets")
    members = shared_slices(sketched, firsts)
    sizes = members.groupBy("key").agg(F.count("*").alias("size"))
    weights = save(members.join(sizes, "key").groupBy("id").agg(F.sum("size").alias("weight")), "candidates")
    single = sketched.select("id", "n", "level", "sketch").join(weights.select("id"), "id", "left_semi")
    sketches = save(single.dropDuplicates(["id"]), "candidate-sketches")
    groups = weights.withColumn("component", F.col("id"))

    def grouped(members: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
        """Members of the slices that still hold several components, and one of each slice: the most central, then by lot."""
        rows = members.select("key", "id").join(groups, "id")
        lot = F.xxhash64(F.lit(turn), "id") if turn else -F.col("weight")
        least = rows.groupBy("key").agg(
            F.min(F.struct(lot.alias("lot"), "component", "id")).alias("hub"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.count("*").alias("size"),
        ).where("low != high")
        least = save(least.select("key", "hub", "size"), "open-slices")
        return save(rows.join(least.select("key"), "key"), "open-members"), least

    def verified(pairs: DataFrame) -> DataFrame:
        x = sketches.select(F.col("id").alias("a"), F.struct("n", "level", "sketch").alias("x"))
        y = sketches.select(F.col("id").alias("b"), F.struct("n", "level", "sketch").alias("y"))
        near = save(pairs.join(x, "a").join(y, "b").where(_close(similarity)).select("a", "b"), "near-pairs")
        return similar_pairs(near, docs, id_col, text_col, similarity)

    def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
        """The groups after ``links``; only the components that these join are searched."""
        a, b = (groups.select(F.col("id").alias(i), F.col("component").alias(c)) for i, c in (("a", "x"), ("b", "y")))
        joined = connected_components(links.join(a, "a").join(b, "b").select(F.col("x").alias("a"), F.col("y").alias("b")))
        moved = joined.select(F.col("id").alias("component"), F.col("component").alias("into"))
        named = F.coalesce("into", "component").alias("component")
        return save(groups.join(moved, "component", "left").select("id", "weight", named), "groups")

    for turn in range(STAR_ROUNDS):
        members, hubs = grouped(members, turn)
        if hubs.isEmpty():
            break
        tried = members.join(hubs, "key").where(F.col("component") != F.col("hub.component"))
        counted = tried.groupBy("id", F.col("hub.id").alias("hub")).count()
        best = counted.groupBy("id").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub"))
        new = save(verified(best.select(F.col("id").alias("a"), F.col("hub").alias("b"))), "links", texts=True)
        if not new.isEmpty():
            groups = merged(groups, new)
    members, hubs = grouped(members, 0)
    if not hubs.isEmpty():
        large = F.col("size") > PAIRED
        held = members.join(hubs.where(large), "key").select("id", "component", F.col("hub.id").alias("hub")).where("id != hub")
        near_hub, by_hub = pairs_by_hub(save(held.distinct(), "hub-members"), docs, id_col, text_col, similarity)
        rows = members.join(hubs.where(~large).select("key"), "key").join(sketches, "id")
        x, y = rows.alias("x"), rows.alias("y")
        apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component"))
        pairs = x.join(y, apart & _close(similarity)).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        pairs = save(pairs.unionAll(by_hub).distinct(), "near-pairs")  # a pair may share many slices
        pairs = save(drop_distant_pairs(pairs, docs, id_col, text_col, similarity), "near-pairs", texts=True)
        links = similar_pairs(pairs, docs, id_col, text_col, similarity).unionAll(near_hub)
        groups = merged(groups, save(links, "links", texts=True))
    found = groups.select(F.col("id").alias("first"), "component")
    named = firsts.join(found, "first", "left").select(*same, F.coalesce("component", "first").alias("component"))
    return sketched.select("id", *same).join(named, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
