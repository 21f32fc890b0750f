"""Packed token matrices by best fit decreasing.

Documents longer than a sequence are first split into full sequences and a
remainder. Each task collects pieces up to a bounded number of tokens, puts
the longest first and gives every piece the fullest sequence that still has
room. A segment tree over free capacities finds that sequence.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelscope.llm.common import documents
from reelscope.llm.word_tokens import WordTokenizer, vocabulary_path
from reelscope.session import scratch_path

CAPACITY = 2_048
BLOCK_TOKENS = 4_000_000
SCHEMA = ("ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
          "doc_ids array<long>, doc_starts array<long>")


class CapacityTree:
    """Segment tree that counts open sequences by free capacity."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)

    def add(self, free: int, change: int) -> None:
        node = free + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def smallest(self, least: int) -> int | None:
        """The smallest free capacity of at least ``least`` that is on offer."""
        node = least + self.size
        if self.count[node]:
            return least
        while node > 1:
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node + (not self.count[2 * node])
                return node - self.size
            node >>= 1
        return None


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` by sequence; no sequence exceeds ``capacity``."""
    tree = CapacityTree(capacity)
    open_: dict[int, list[int]] = {}
    out: list[list[int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        free = tree.smallest(lengths[i])
        if free is None:
            free, at = capacity, len(out)
            out.append([])
        else:
            at = open_[free].pop()
            tree.add(free, -1)
        out[at].append(i)
        left = free - lengths[i]
        if left:
            open_.setdefault(left, []).append(at)
            tree.add(left, 1)
    return out


def packed_matrices(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY,
                    block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per packed sequence.

    ``ids`` is a matrix row of ``capacity`` little-endian unsigned 16-bit ids
    padded with 0, of which ``n_tokens`` are real. ``cu_seqlens`` holds the
    cumulative segment lengths from 0. ``position_resets`` holds the places
    where position ids start again at 0: each segment's start, and that of
    the padding. ``doc_ids`` and ``doc_starts`` name each segment's document
    and its first token there, so that all documents can be put together
    again. A null text counts as empty and yields its end token.
    """
    ddl = T.StructType.fromDDL(SCHEMA)
    arrow = to_arrow_schema(ddl)

    def flush(pieces: list[tuple[int, int, np.ndarray]]):
        bins = best_fit_decreasing([len(p[2]) for p in pieces], capacity)
        for at in range(0, len(bins), 1_024):
            rows = []
            for members in bins[at:at + 1_024]:
                parts = [pieces[i] for i in members]
                line = np.zeros(capacity, dtype="<u2")
                ends = np.cumsum([0] + [len(p[2]) for p in parts]).tolist()
                line[:ends[-1]] = np.concatenate([p[2] for p in parts])
                resets = ends if ends[-1] < capacity else ends[:-1]
                rows.append((line.tobytes(), ends[-1], ends, resets, [p[0] for p in parts], [p[1] for p in parts]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    def run(batches):
        tokenizer = WordTokenizer(vocabulary)
        if tokenizer.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("packed matrices hold 16-bit ids; the vocabulary is larger")
        pieces, held = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                doc_id, text = batch[0][i].as_py(), batch[1][i].as_py()
                ids = np.frombuffer(tokenizer.encode(text), dtype="<u4").astype("<u2")
                for at in range(0, len(ids), capacity):
                    pieces.append((doc_id, at, ids[at:at + capacity]))
                held += len(ids)
                if held >= block_tokens:
                    yield from flush(pieces)
                    pieces, held = [], 0
        yield from flush(pieces)

    return docs.select("doc_id", "text").mapInArrow(run, ddl)


def write_matrices(docs: DataFrame, path: str, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Write the packed sequences as a Parquet table at ``path`` and read it back."""
    packed_matrices(docs, vocabulary, capacity).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def document_matrices(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack every document into a new table of the work folder."""
    return write_matrices(documents(spark, tables), scratch_path(spark, "token_matrices"),
                          vocabulary_path(tokenizer_dir))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
