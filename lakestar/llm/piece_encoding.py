"""Encode texts with a SentencePiece model of the byte-pair kind, and decode the ids again.

All words of many texts are merged together: their symbols lie in one flat array, and in each round
every word merges the leftmost of its best pairs.  Words that are done are taken out, and rounds end
when none is left.  A null or empty text has no ids; repeated rows and ties need no care, as each
text is encoded by itself.
"""

from __future__ import annotations

import codecs
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from lakestar.llm.text import in_stretches
from lakestar.llm.tokens import take_runs

SPACE = "▁"
# Ids decoded at once, so that few texts are in memory.
DECODED_IDS = 1 << 18
# The rank of a pair that no piece joins.
NONE = np.int32(2**31 - 1)

# As the library does, each byte that is not valid UTF-8 becomes one U+FFFD.
codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


def _first_of_runs(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


class PieceModel:
    """The pieces of a model file, and which pairs of them merge into another."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(len(model))
        pieces = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        bytes_ = [i for i in ids if model.is_byte(i)]
        if len(bytes_) != 256 or any(map(model.is_unused, ids)) or model.normalize(" a  ﬁ") != "▁▁a▁▁ﬁ":
            raise ValueError("only models with byte pieces that keep texts as they are can be used")
        self.bytes = np.array(bytes_, np.int32)

        # Symbols are piece ids; characters without a piece follow, and become bytes in the end.
        self.size = len(pieces)
        number = {pieces[i]: i for i in plain}
        self.symbol_of = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        for piece, i in number.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        number |= {c: int(self.symbol_of[ord(c)]) for c in set("".join(number)) - number.keys()}
        scores = sorted({model.get_score(i) for i in plain}, reverse=True)
        rank_of = {score: rank for rank, score in enumerate(scores)}
        pairs = sorted(
            (self._key(number[p[:cut]], number[p[cut:]]), rank_of[model.get_score(i)], i)
            for p, i in ((pieces[i], i) for i in plain)
            for cut in range(1, len(p))
            if p[:cut] in number and p[cut:] in number
        )
        self.keys, self.ranks, self.merged = (np.array(c, t) for c, t in zip(zip(*pairs), (np.int64, np.int32, np.int32)))

        # Where no piece joins a space to what is before it, texts are cut there.
        joined = any(re.search(f"[^{SPACE}]{SPACE}", pieces[i]) for i in plain)
        self.words = re.compile("(?s).+" if joined else f"{self._long_spaces(number)}{SPACE}+[^{SPACE}]*|[^{SPACE}]+")

        # What each id stands for, in UTF-8, one after another.
        special = {i: b"" for i in ids if model.is_control(i)} | {model.unk_id(): " ⁇ ".encode()}
        special |= {i: bytes([value]) for value, i in enumerate(bytes_)}
        written = [special.get(i, pieces[i].replace(SPACE, " ").encode()) for i in ids]
        self.written = np.frombuffer(b"".join(written), np.uint8)
        self.written_sizes = np.array([len(w) for w in written])
        self.written_starts = np.cumsum(self.written_sizes) - self.written_sizes
        self.spaced = np.array([pieces[i].startswith(SPACE) for i in ids])

    def _long_spaces(self, number: dict[str, int]) -> str:
        """A pattern that takes the longest piece of spaces off a longer run of them, if merging always does so.

        It does if only a single space ever joins other characters, and if every run begins with that piece.
        """
        longest = max(len(p) for p in number if not p.strip(SPACE))
        runs = [self._merge(np.full(n, number[SPACE], np.int32), np.zeros(n, np.int64))[0] for n in range(longest, 3 * longest)]
        apart = not any(SPACE * 2 in p and p.strip(SPACE) for p in number)
        return f"{SPACE}{{{longest}}}(?={SPACE})|" if apart and all(r[0] == number[SPACE * longest] for r in runs) else ""

    @staticmethod
    def _key(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
        return left * (1 << 32) + right

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair, and the piece it merges into."""
        keys = self._key(left.astype(np.int64), right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NONE), self.merged[at]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left when no pair merges any more, and the word of each."""
        done = []
        rank, merged = np.full(len(symbols), NONE), np.zeros(len(symbols), np.int32)
        touched = np.arange(len(symbols))
        while len(symbols):
            # Pairs that have changed; the last symbol of a word has no pair.
            rank[touched] = NONE
            inner = touched[touched < len(symbols) - 1]
            inner = inner[word[inner] == word[inner + 1]]
            rank[inner], merged[inner] = self._pairs(symbols[inner], symbols[inner + 1])

            starts = np.flatnonzero(_first_of_runs(word))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            if (over := best == NONE).any():
                done.append((symbols[over], word[over]))
                symbols, word, rank, merged, best = (x[~over] for x in (symbols, word, rank, merged, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            # Of pairs that overlap in a row, every second one remains to be merged.
            order = np.arange(len(at))
            row = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
            at = at[(order - row) % 2 == 0]
            at = at[self._in_turn(symbols, word, at, merged[at], best[at])]

            symbols[at] = merged[at]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            symbols, word, rank, merged = (x[stays] for x in (symbols, word, rank, merged))
            at -= np.arange(len(at))
            touched = np.concatenate([at, np.maximum(at - 1, 0)])
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _in_turn(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray, new: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Which merges of a word may happen at once: all up to the first that makes a pair as good or better."""
        words = word[at]
        first = _first_of_runs(words)
        waiting = np.flatnonzero(~np.concatenate([first[1:], [True]]))  # others of the word follow these
        if not len(waiting):
            return np.ones(len(at), bool)
        here, piece = at[waiting], new[waiting]
        adjoining = ~first[waiting] & (at[waiting - 1] == here - 2)
        left = np.where(adjoining, new[waiting - 1], symbols[here - 1])
        before, _ = self._pairs(left, piece)
        before[(here == 0) | (word[here - 1] != word[here])] = NONE
        after, _ = self._pairs(piece, symbols[here + 2])  # a later pair of the word follows, so this is in it
        stops = np.zeros(len(at), np.int64)
        stops[waiting] = np.minimum(before, after) <= best[waiting]
        earlier = np.cumsum(stops) - stops
        return earlier == np.maximum.accumulate(np.where(first, earlier, 0))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each has."""
        seen: defaultdict[str, int] = defaultdict()
        seen.default_factory = seen.__len__
        numbers = []
        for text in texts:
            found = self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []
            numbers.append(np.fromiter(map(seen.__getitem__, found), np.int64, len(found)))
        sizes = np.fromiter(map(len, seen), np.int64, len(seen))
        letters = np.frombuffer("".join(seen).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols, word = self._merge(self.symbol_of[letters], np.repeat(np.arange(len(seen)), sizes))

        strange = np.flatnonzero(symbols >= self.size)
        if len(strange):
            kinds, kind = np.unique(symbols[strange], return_inverse=True)
            raw = [chr(c - self.size).encode("utf-8", "surrogatepass") for c in kinds]
            lengths = np.array([len(r) for r in raw])
            times = np.ones(len(symbols), np.int64)
            times[strange] = lengths[kind]
            spelled = take_runs(np.frombuffer(b"".join(raw), np.uint8), (np.cumsum(lengths) - lengths)[kind], lengths[kind])
            symbols, word = np.repeat(symbols, times), np.repeat(word, times)
            symbols[symbols >= self.size] = self.bytes[spelled]
        sizes = np.bincount(word, minlength=len(seen))
        starts = np.cumsum(sizes) - sizes
        counts = np.array([sizes[n].sum() for n in numbers], np.int64)
        used = np.concatenate(numbers) if numbers else np.empty(0, np.int64)
        return take_runs(symbols, starts[used], sizes[used]).astype(np.int32), counts

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts before every text."""
        raw = take_runs(self.written, self.written_starts[ids], self.written_sizes[ids]).tobytes()
        added = len(ids) > 0 and self.spaced[ids[0]]
        return raw[int(added) :].decode("utf-8", "each_byte")


@cache
def piece_model(path: str) -> PieceModel:
    """The worker's copy of a model file, read once."""
    return PieceModel(path)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ids (``ids``) of every text; other columns are left out."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for part in in_stretches(batches, text_col):
            ids, counts = model.encode(part.column(1).to_pylist())
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, ids)], [id_col, "ids"])

    schema = T.StructType([docs.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` (``id_col`` and ``ids``) with the decoded ``text``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in in_stretches(batches, "ids", DECODED_IDS):
            texts = [model.decode(ids.values.to_numpy()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [id_col, "ids", "text"])

    schema = T.StructType([*encoded.select(id_col, "ids").schema.fields, T.StructField("text", T.StringType())])
    return encoded.select(id_col, "ids").mapInArrow(decode, schema)
