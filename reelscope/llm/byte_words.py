"""Words of a text as arrays: where they lie in its UTF-8 bytes, and their hashes.

All separators are ASCII characters, so a text is lower-cased and cut at the
level of bytes, without a Python object for each word. Hash sets that tasks
need are kept as bitmaps of a fixed size: a bitmap never misses a member, and
callers recheck what it lets through.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WINDOW = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_K1, _K2 = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xBF58476D1CE4E5B9)
FILTER_BITS = 26
_PIECE = 1 << 14
SPACE = 32


def byte_table(separators: bytes, breaks: bytes = b"") -> bytes:
    """For ``bytes.translate``: A-Z become lower case, separators a space and breaks a line feed."""
    table = bytearray(range(256))
    for upper in range(ord("A"), ord("Z") + 1):
        table[upper] = upper + 32
    for b in separators:
        table[b] = SPACE
    for b in breaks:
        table[b] = ord("\n")
    return bytes(table)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _K2
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class WordHasher:
    """Finds the words of translated bytes; keeps the powers that the hash needs."""

    def __init__(self):
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def _hash(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(data) > len(self.up):
            n = max(len(data), 1 << 14)
            self.up, self.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.up[:len(data)] * data, out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64) * _K1)

    def words(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of every run of bytes without a space, window by window."""
        found, at = [], 0
        while at < len(data):
            end = data.find(b" ", at + _WINDOW) if len(data) - at > _WINDOW else -1
            end = len(data) if end < 0 else end
            part = np.frombuffer(data, np.uint8, end - at, at)
            inside = np.zeros(len(part) + 2, dtype=np.int8)
            np.not_equal(part, SPACE, out=inside[1:-1].view(bool))
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            starts, ends = edges[::2], edges[1::2]
            found.append((starts + at, ends + at, self._hash(part, starts, ends)))
            at = end
        if len(found) == 1:
            return found[0]
        empty = np.empty(0, dtype=np.int64)
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (empty, empty, empty.astype(np.uint64))


def phrase_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every ``n`` consecutive words."""
    if len(words) < n:
        return words[:0]
    x = words[:len(words) - n + 1]
    for i in range(1, n):
        x = mix(x * _K1 + words[i:len(words) - n + 1 + i])
    return x


def hash_filter(hashes: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A bitmap with a bit for the low ``bits`` bits of every hash: 8 MB unless stated, whatever the input.

    Tasks fill pieces of 128 kB, and only these reach the driver.
    """
    bit = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    words = hashes.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("bits"))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        piece = np.zeros(_PIECE, dtype=np.int64)
        piece[rows["word"].to_numpy() % _PIECE] = rows["bits"]
        return pd.DataFrame({"number": [rows["word"].iloc[0] // _PIECE], "bits": [piece.tobytes()]})

    pieces = words.groupBy(F.floor(F.col("word") / _PIECE)).applyInPandas(fill, "number long, bits binary").collect()
    bitmap = np.zeros(1 << (bits - 6), dtype=np.uint64)
    for number, data in pieces:
        bitmap[number * _PIECE:(number + 1) * _PIECE] = np.frombuffer(data, np.uint64)
    return bitmap


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks the hashes whose bit is set."""
    low = hashes & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[(low >> np.uint64(6)).astype(np.int64)] >> (low & np.uint64(63)) & np.uint64(1)).astype(bool)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
