"""Compressed files of token ids.

Ids are written with a canonical Huffman code whose lengths come from the counts of the whole
corpus and never exceed MAX_BITS.  Documents stand in ascending order of their ids.  A part of
the corpus is a row of blocks, each readable by itself.  A block notes the bit at which every
CHECKPOINT-th token of a document begins, so that all stretches between checkpoints are decoded
side by side.

The files are Parquet tables below one folder: ``blocks``; ``parts``, with the number of tokens
before each part; and ``code``, with the length of each id's code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.llm.tables import save
from lakestar.llm.tokens import encoder, forget_encoders, in_parts

MAX_BITS = 20
CHECKPOINT = 128
BLOCK_TOKENS = 1 << 20


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits for each symbol in the best prefix code of at most ``max_bits`` bits; 0 for unused symbols.

    Package-merge: at each level the cheapest pairs of the level below compete with the symbols.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    levels = [np.ones(len(used), bool)]
    costs = weights
    for _ in range(max_bits - 1):
        pairs = costs[: len(costs) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(weights))
        costs = both[order]
    take = 2 * len(used) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(symbols in code order, code of each symbol)."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.left_shift(np.uint64(1), (MAX_BITS - lengths[order]).astype(np.uint64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(steps) - steps) >> (MAX_BITS - lengths[order]).astype(np.uint64)
    return order, codes


def encode_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes as bytes, first bit highest, and the bit where every CHECKPOINT-th begins."""
    if not len(ids):
        return b"", np.empty(0, np.int64)
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    begins = ends - size
    word, shift = begins >> 5, (64 - (begins & 31) - size).astype(np.uint64)
    parts = codes[ids] << shift
    first = np.flatnonzero(np.diff(word, prepend=-1))
    sums = np.add.reduceat(parts, first)
    out = np.zeros(int(word[-1]) + 2, np.uint64)
    out[word[first]] = sums >> np.uint64(32)
    out[word[first] + 1] += sums & np.uint64(0xFFFFFFFF)
    return out.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8], begins[::CHECKPOINT]


class Decoder:
    """Reads MAX_BITS bits at a time and finds the id and its length in a table."""

    def __init__(self, lengths: np.ndarray):
        order, _ = canonical_codes(lengths)
        spans = np.left_shift(1, MAX_BITS - lengths[order].astype(np.int64))
        self.symbol = np.zeros(1 << MAX_BITS, np.uint32)
        self.size = np.ones(1 << MAX_BITS, np.uint8)
        self.symbol[: spans.sum()] = np.repeat(order.astype(np.uint32), spans)
        self.size[: spans.sum()] = np.repeat(lengths[order], spans)

    def decode(self, data: bytes, checkpoints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids of all stretches: ``sizes[i]`` of them (CHECKPOINT at most) from bit ``checkpoints[i]``."""
        raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
        quads = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        out = np.zeros((len(checkpoints), CHECKPOINT), np.uint32)
        at, last = checkpoints.copy(), len(quads) - 1
        for i in range(CHECKPOINT):
            here = np.minimum(at >> 3, last)
            peek = (quads[here] << (at & 7).astype(np.uint32)) >> np.uint32(32 - MAX_BITS)
            out[:, i] = self.symbol[peek]
            at += self.size[peek]
        return out[np.arange(CHECKPOINT) < sizes[:, None]]


def _width(symbols: int) -> str:
    return "<u2" if symbols <= 1 << 16 else "<u4"


def tokenize(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, end_id: int) -> DataFrame:
    """(id, ids): each document's ids and ``end_id``, as little-endian integers of 16 or 32 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            own = encoder(tokenizer_path)
            ids, counts = own.encode(batch.column("text").to_pylist())
            width = np.dtype(_width(own.tokenizer.get_vocab_size()))
            data = np.insert(ids, np.cumsum(counts), end_id).astype(width).tobytes()
            ends = np.concatenate([[0], np.cumsum(counts + 1)]) * width.itemsize
            values = pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), values], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, ids binary")


def count_ids(tokens: DataFrame, symbols: int) -> np.ndarray:
    """How often each id of the vocabulary occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        total = np.zeros(symbols, np.int64)
        for batch in in_parts(batches, "ids"):
            total += np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), _width(symbols)), minlength=symbols)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["symbol", "n"])

    sums = tokens.select("ids").mapInArrow(run, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n"))
    counts = np.zeros(symbols, np.int64)
    for row in sums.collect():  # at most one row for each id of the vocabulary
        counts[row.symbol] = row.n
    return counts


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
) -> None:
    """Tokenise ``docs`` and write the ids below ``path``, a new folder, in ascending order of ``id_col``.

    Null and empty texts hold ``end_id`` alone.  Documents without an id come first.
    """
    spark = docs.sparkSession
    symbols = encoder(tokenizer_path).tokenizer.get_vocab_size()
    tokens = save(tokenize(docs, tokenizer_path, id_col, text_col, end_id), "token-ids", texts=True)
    lengths = code_lengths(count_ids(tokens, symbols))
    spark.createDataFrame(pa.table({"id": np.arange(symbols), "bits": lengths.astype(np.int16)})).write.parquet(f"{path}/code")
    shared = spark.sparkContext.broadcast((lengths, canonical_codes(lengths)[1]))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in in_parts(batches, "ids"):
            own = [np.frombuffer(ids, _width(symbols)) for ids in batch.column("ids").to_pylist()]
            coded = [encode_bits(ids, *shared.value) for ids in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(len, own), pa.int64()), pa.array([b for b, _ in coded], pa.binary()),
                 pa.array([c for _, c in coded], pa.list_(pa.int64()))],
                ["id", "n", "bits", "checkpoints"],
            )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        part, number, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = np.cumsum(batch.column("n").to_numpy())
            cuts = np.flatnonzero(np.diff(sizes // BLOCK_TOKENS)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
                block = batch.slice(a, b - a)
                data = block.column("bits").to_pylist()
                offsets = np.cumsum([0, *map(len, data)]) * 8
                marks = [c + o for c, o in zip(block.column("checkpoints").to_numpy(zero_copy_only=False), offsets)]
                lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in (block.column("id"), block.column("n"), pa.array(np.concatenate(marks)))]
                values = [pa.array([part]), pa.array([number]), pa.array([start]), *lists, pa.array([b"".join(data)])]
                yield pa.RecordBatch.from_arrays(values, ["part", "block", "start", "ids", "counts", "checkpoints", "bits"])
                number, start = number + 1, start + int(block.column("n").to_numpy().sum())

    kind = tokens.schema["id"].dataType.simpleString()
    # Sorted before they are compressed: sorting reads its input twice.
    ordered = tokens.repartitionByRange("id").sortWithinPartitions("id", "ids")
    coded = ordered.mapInArrow(compress, f"id {kind}, n long, bits binary, checkpoints array<long>")
    schema = f"part long, block long, start long, ids array<{kind}>, counts array<long>, checkpoints array<long>, bits binary"
    coded.mapInArrow(gather, schema).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")  # one row for each part
    totals.select("part", before.alias("before")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, ids) of each document: the tokens before it in all files, and its own ids."""
    code = spark.read.parquet(f"{path}/code").orderBy("id").toPandas()
    shared = spark.sparkContext.broadcast(code["bits"].to_numpy(np.uint8))
    blocks = spark.read.parquet(f"{path}/blocks").join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for i in range(len(batch)):
                block = {name: batch.column(name)[i] for name in batch.schema.names}
                counts = block["counts"].values.to_numpy()
                stretches = -(-counts // CHECKPOINT)
                sizes = np.full(stretches.sum(), CHECKPOINT)
                sizes[np.cumsum(stretches) - 1] = counts - (stretches - 1) * CHECKPOINT
                ids = decoder.decode(block["bits"].as_py(), block["checkpoints"].values.to_numpy(), sizes)
                ends = np.cumsum(counts)
                starts = block["before"].as_py() + block["start"].as_py() + ends - counts
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([block["ids"].values, pa.array(starts), lists], ["id", "start", "ids"])

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(run, f"id {kind}, start long, ids array<int>")
