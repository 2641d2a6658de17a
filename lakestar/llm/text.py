"""Words, lines and their hashes, as column expressions and as numpy arrays."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
# A character outside ASCII that lower() may change.
WIDE_CAPITAL = r"[\p{Lu}\p{Lt}\p{Nl}\p{So}&&[^\x00-\x7F]]"

ODD = np.uint64(0x9E3779B97F4A7C15)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    plain = (F.octet_length(text) == F.char_length(text)) | ~text.rlike(WIDE_CAPITAL)
    exact = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain, F.lower(text)).otherwise(exact)


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: runs of anything but space, tab, line feed, VT, FF and CR."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def hash_words(found: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive items, in order."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * ODD + hashes[i : i + count]
    return mix(total)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``length`` that begins at one of ``starts``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(np.asarray(starts) + length, size), -1)
    return np.cumsum(steps[:size]) > 0


def in_stretches(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in stretches whose texts, or lists, have about ``size`` bytes, or items; a longer one is taken alone."""
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        ends = np.cumsum(length(values).fill_null(0).to_numpy().astype(np.int64))
        cuts = np.flatnonzero(np.diff(ends // size, prepend=0))
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            if a < b:
                yield batch.slice(a, b - a)
