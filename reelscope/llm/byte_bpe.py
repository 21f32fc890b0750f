"""Byte-level BPE encoding and decoding on padded NumPy matrices.

Each distinct piece of text is a matrix row of token ids. Pieces are put in
buckets by length, so rows carry little padding. In every round each row
merges its leftmost pair of lowest rank, found in a hashed pair table, and
is compacted; rows without a mergeable pair leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from reelscope.llm.common import documents, map_groups

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
_NONE = np.int32(2**31 - 1)
_WINDOW = 1 << 20
_CACHED_PIECES = 400_000
_LONG_PIECE = 1_024


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged id."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(a, b, merged) for token, merged in ranks.items() for cut in range(1, len(token))
                 if (a := ranks.get(token[:cut])) is not None
                 and (b := ranks.get(token[cut:])) is not None]
        left, right, merged = (np.array(x, dtype=np.int64) for x in (zip(*pairs) if pairs else ((), (), ())))
        self.bits = max(4, int(4 * len(left)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, _NONE, dtype=np.int32)
        keys, self.probes = (left << 32) | right, 0
        slots = self._slot(keys)
        while len(keys):
            self.probes += 1
            free = np.flatnonzero(self.keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], merged[placed]
            rest = np.setdiff1d(np.arange(len(keys)), placed, assume_unique=True)
            keys, merged, slots = keys[rest], merged[rest], (slots[rest] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id, which is also the rank, of each merged pair; a sentinel where none exists."""
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slot(keys)
        out = np.where(self.keys[slots] == keys, self.values[slots], _NONE)
        open_ = np.flatnonzero((out == _NONE) & (keys != -2) & (self.keys[slots] != -1))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[open_]] == keys[open_]
            out[open_[found]] = self.values[slots[open_[found]]]
            open_ = open_[~found & (self.keys[slots[open_]] != -1)]
        return out


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pairs = PairTable(ranks)
        self.single = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        self.token = {rank: token for token, rank in ranks.items()}

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of every piece, bucket by bucket."""
        out: list[list[int]] = [[]] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if len(piece) > _LONG_PIECE:
                out[i] = self._encode_long(piece)
            elif piece:
                buckets.setdefault((len(piece) + 3) // 4, []).append(i)
        for quarter, rows in buckets.items():
            step = max(1, (1 << 20) // (4 * quarter))
            for at in range(0, len(rows), step):
                part = rows[at:at + step]
                for i, ids in zip(part, self._encode_bucket([pieces[i] for i in part], 4 * quarter)):
                    out[i] = ids
        return out

    def _encode_bucket(self, pieces: list[bytes], width: int) -> list[list[int]]:
        lengths = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8)
        ids = self.single[raw].reshape(-1, width)
        ids[np.arange(width) >= lengths[:, None]] = -1
        ranks = self.pairs.merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        out: list[list[int]] = [[]] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            best = ranks[every, at]
            done = best == _NONE
            if done.any():
                for row, line, n in zip(rows[done].tolist(), ids[done].tolist(), lengths[done].tolist()):
                    out[row] = line[:n]
                live = ~done
                rows, ids, ranks, lengths = rows[live], ids[live], ranks[live], lengths[live]
                at, best, every = at[live], best[live], every[:int(live.sum())]
                if not len(rows):
                    break
            # Put the merged id at ``at`` and move what follows one place to the left.
            places = np.arange(ids.shape[1])
            from_ = np.minimum(places + (places > at[:, None]), ids.shape[1] - 1)
            ids = np.take_along_axis(ids, from_, axis=1)
            ids[every, at] = best
            lengths = lengths - 1
            ids[every, lengths] = -1
            ranks = np.take_along_axis(ranks, np.minimum(from_[:, :-1], ranks.shape[1] - 1), axis=1)
            ranks[every, np.minimum(lengths - 1, ranks.shape[1] - 1)] = _NONE
            left = np.maximum(at - 1, 0)
            ranks[every, left] = self.pairs.merged(ids[every, left], ids[every, left + 1])
            right = np.minimum(at, ranks.shape[1] - 1)
            ranks[every, right] = self.pairs.merged(ids[every, right], ids[every, right + 1])
        return out

    def _encode_long(self, piece: bytes) -> list[int]:
        """One long piece with a heap of pairs, since a matrix row would cost its length squared."""
        ids: list[int] = self.single[np.frombuffer(piece, dtype=np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self.pairs.merged(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(first) if rank != _NONE]
        heapq.heapify(heap)

        def push(i: int) -> None:
            if i >= 0 and after[i] < n:
                a, b = ids[i], ids[after[i]]
                rank = int(self.pairs.merged(np.array([a]), np.array([b]))[0])
                if rank != _NONE:
                    heapq.heappush(heap, (rank, i, a, b))

        while heap:
            rank, i, a, b = heapq.heappop(heap)
            if ids[i] != a or after[i] >= n or ids[after[i]] != b:
                continue
            j = after[i]
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            push(before[i])
            push(i)
        return [x for x in ids if x >= 0]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


def split_pieces(text: str, pattern) -> Iterator[list[str]]:
    """The pattern's matches in lists of bounded size.

    A long text is matched window by window. The end of a window can cut the
    last match short, or split a contraction such as ``'ll`` into its
    apostrophe and a letter, so the next window starts with the last two
    matches again.
    """
    if len(text) <= _WINDOW:
        yield pattern.findall(text)
        return
    at, width = 0, _WINDOW
    while at < len(text):
        found = pattern.findall(text, at, at + width)
        if at + width < len(text):
            if len(found) < 3:
                width *= 2
                continue
            del found[-2:]
        yield found
        at, width = at + sum(map(len, found)), _WINDOW


def encode_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every text; return counts and digests.

    ``doc_id, n_tokens, ids_sha256, decoded_sha256``: SHA-256 of the decimal
    ids joined by one space and of the decoded bytes. A null text counts as
    empty. The driver reads ``rank_file``, whose size is fixed, for the tasks.
    """
    with open(rank_file, "rb") as file:
        data = file.read()

    def start():
        bpe, pattern = ByteBpe(read_ranks(data)), regex.compile(SPLIT_PATTERN)
        written: dict[str, str] = {}
        decoded: dict[str, bytes] = {}

        def learn(pieces: set[str]) -> None:
            new = list(pieces.difference(written))
            if len(written) + len(new) > _CACHED_PIECES:
                written.clear()
                decoded.clear()
                new = list(pieces)
            for piece, ids in zip(new, bpe.encode_pieces([p.encode() for p in new]) if new else ()):
                written[piece] = " ".join(map(str, ids))
                decoded[piece] = bpe.decode(ids)

        def digest(doc_id: int, parts: Iterable[list[str]]) -> tuple:
            ids_hash, bytes_hash, tokens = hashlib.sha256(), hashlib.sha256(), 0
            for pieces in parts:
                learn(set(pieces))
                if pieces:
                    line = " ".join(map(written.__getitem__, pieces))
                    ids_hash.update((" " + line if tokens else line).encode())
                    tokens += line.count(" ") + 1
                    bytes_hash.update(b"".join(map(decoded.__getitem__, pieces)))
            return doc_id, tokens, ids_hash.hexdigest(), bytes_hash.hexdigest()

        def encode(rows):
            # The pieces of many short texts share one set of matrices.
            short = [pattern.findall(text or "") if len(text or "") <= _WINDOW else None for _, text in rows]
            learn({piece for pieces in short if pieces for piece in pieces})
            return [digest(doc_id, split_pieces(text, pattern) if pieces is None else [pieces])
                    for (doc_id, text), pieces in zip(rows, short)]
        return encode

    return map_groups(docs.select("doc_id", "text"), "doc_id long, n_tokens long, ids_sha256 string, "
                      "decoded_sha256 string", start, _WINDOW)


def byte_bpe_digests(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Round-trip every document through the byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_digests(documents(spark, tables), os.path.join(folder, RANK_FILE))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
