"""Token ids of texts.

Tokenizers of the byte-pair kind never join characters across the space that begins a word.
Texts are cut there, and each different piece is encoded once and then looked up.
A special token written out in a text gets its own id; the spaces before it are not cut off.
New pieces are encoded several at once, with a special token between them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lakestar.llm.text import in_stretches

# Pieces remembered by one worker before it forgets all but the most frequent third.
MAX_PIECES = 400_000
# Pieces tokenised at once, and those of them that are laid end to end.
NEW_PIECES, JOINED = 2000, 20
# Marks the piece that begins a text; all others follow a space.
FIRST = "\0first\0"


class Encoder(dict):
    """Encodes batches of texts with a tokenizers file; as a dict, the number of each piece seen."""

    def __init__(self, path: str):
        super().__init__()
        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder()
        special = "".join("|" + re.escape(t.content) for t in added.values())
        # A token that takes no space around it, and so parts texts without changing their ids.
        plain = [(i, t.content) for i, t in added.items() if t.special and not (t.lstrip or t.rstrip or t.single_word or t.normalized)]
        self.mark, self.mark_text = plain[0] if plain else (None, None)
        self.loose_space = re.compile(rf" (?:\s|\Z{special})")
        self.word_space = re.compile(rf" (?=\S)(?!\Z{special})")
        self.waiting: list[str] = []
        self.ids = np.empty(0, np.uint32)
        self.starts, self.sizes, self.times = (np.empty(0, np.int64) for _ in range(3))

    def _forget(self) -> None:
        kept = np.sort(np.argsort(-self.times, kind="stable")[: MAX_PIECES // 3])
        pieces = list(self)
        self.clear()
        self.update((pieces[k], i) for i, k in enumerate(kept))
        self.ids = take_runs(self.ids, self.starts[kept], self.sizes[kept])
        self.sizes, self.times = self.sizes[kept], self.times[kept]
        self.starts = np.cumsum(self.sizes) - self.sizes

    def __missing__(self, piece: str) -> int:
        self.waiting.append(piece)
        self[piece] = number = len(self)
        return number

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _encode_joined(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode_each``, but faster for short texts."""
        if self.mark is None:
            return self._encode_each(texts)
        runs = [self.mark_text.join([*texts[i : i + JOINED], ""]) for i in range(0, len(texts), JOINED)]
        ids, _ = self._encode_each(runs)
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) != len(texts):  # some text has the mark itself
            return self._encode_each(texts)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _encode_waiting(self) -> None:
        ids, sizes = [self.ids], [self.sizes]
        for i in range(0, len(self.waiting), NEW_PIECES):
            texts = [p[len(FIRST) :] if p.startswith(FIRST) else " " + p for p in self.waiting[i : i + NEW_PIECES]]
            for found, new in zip((ids, sizes), self._encode_joined(texts)):
                found.append(new)
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.waiting = []

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each has."""
        if len(self) > MAX_PIECES:
            self._forget()
        numbers = []
        for text in texts:
            text = text or ""
            pieces = self.word_space.split(text) if self.loose_space.search(text) else text.split(" ")
            pieces[0] = FIRST + pieces[0]
            numbers.append(np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces)))
        if self.waiting:
            self._encode_waiting()
        counts = np.array([self.sizes[n].sum() for n in numbers], np.int64)
        pieces = np.concatenate(numbers) if numbers else np.empty(0, np.int64)
        seen = np.bincount(pieces, minlength=len(self))
        seen[: len(self.times)] += self.times
        self.times = seen
        return take_runs(self.ids, self.starts[pieces], self.sizes[pieces]), counts


def take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """values[start : start + size] of each run, joined."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, made once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def forget_encoders() -> None:
    """Free what the worker remembers, for work after the last text is encoded."""
    _ENCODERS.clear()
    pa.default_memory_pool().release_unused()


def in_parts(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches, in parts of about a megabyte."""
    return in_stretches(batches, column)
