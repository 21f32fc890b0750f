"""Harmonic packing of token documents into fixed-length sequences.

Class k holds the pieces longer than capacity/(k+1) and at most capacity/k,
and k of them always fit in one sequence. A document is cut into full
sequences, then into pieces of exactly capacity/k tokens, so nearly every
sequence is full. The place of a piece follows from its number in its class:
workers need only each other's counts, never each other's pieces.
"""

from __future__ import annotations

import sys
import zlib

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.common import documents, map_rows
from reelscope.llm.word_tokens import WordTokenizer, vocabulary_path
from reelscope.session import materialize

CAPACITY = 2_048
SHORTEST_CUT = 128


def cut(length: int, capacity: int = CAPACITY, shortest: int = SHORTEST_CUT) -> list[tuple[int, int]]:
    """Piece lengths of one document with their classes.

    After the full sequences the longest capacity/k that fits is cut off, as
    long as more than ``shortest`` tokens remain; the rest is the last piece.
    """
    pieces = [(capacity, 1)] * (length // capacity)
    rest = length % capacity
    while rest > shortest:
        k = -(-capacity // rest)
        pieces.append((capacity // k, k))
        rest -= capacity // k
    return pieces + [(rest, capacity // rest)] if rest else pieces


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces, numbered within their class on each worker."""
    def start():
        tokenizer = WordTokenizer(vocabulary)
        worker = TaskContext.get().partitionId()
        numbers: dict[int, int] = {}

        def pieces(doc_id, text):
            ids = memoryview(tokenizer.encode(text))
            at, out = 0, []
            for length, k in cut(len(ids) // 4, capacity):
                number = numbers[k] = numbers.get(k, -1) + 1
                out.append((doc_id, at, length, zlib.crc32(ids[4 * at:4 * (at + length)]),
                            len(ids) // 4, k, worker, number))
                at += length
            return out
        return pieces

    return map_rows(docs.select("doc_id", "text"), "doc_id long, start long, length long, ids_crc32 long, "
                    "doc_tokens long, k int, worker int, number long", start)


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``.

    A class can leave its last sequence unfilled. Fewer than k pieces of each
    class remain then, whatever the input size; one task packs them together,
    the longest first.
    """
    counts = pieces.groupBy("k", "worker").agg(F.count("*").alias("n"))
    before = Window.partitionBy("k").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("k", "worker", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    classes = counts.groupBy("k").agg(F.floor(F.sum("n") / F.col("k")).alias("full"))
    earlier = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.select("k", "full", F.coalesce(F.sum("full").over(earlier), F.lit(0)).alias("base"))
    numbered = (pieces.join(firsts, ["k", "worker"]).join(F.broadcast(classes), "k")
                .withColumn("g", F.col("first") + F.col("number"))
                .withColumn("bin", F.floor(F.col("g") / F.col("k"))))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    up_to = Window.partitionBy("sequence_id").orderBy("g").rowsBetween(Window.unboundedPreceding, 0)
    filled = numbered.where(F.col("bin") < F.col("full")) \
        .withColumn("sequence_id", F.col("base") + F.col("bin")) \
        .select(*columns, "sequence_id", (F.sum("length").over(up_to) - F.col("length")).alias("offset"))

    def pack(rest: pd.DataFrame) -> pd.DataFrame:
        rest = rest.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        used: list[int] = []
        where = []
        first_open = 0
        for length in rest["length"]:
            while first_open < len(used) and used[first_open] == capacity:
                first_open += 1
            at = next((i for i in range(first_open, len(used)) if used[i] + length <= capacity), len(used))
            if at == len(used):
                used.append(0)
            where.append((at, used[at]))
            used[at] += length
        rest["sequence_id"] = [-1 - at for at, _ in where]
        rest["offset"] = [offset for _, offset in where]
        return rest[[*columns, "sequence_id", "offset"]]

    rest = numbered.where(F.col("bin") >= F.col("full")).select(*columns).groupBy() \
        .applyInPandas(pack, filled.schema)
    return filled.unionByName(rest)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    A null text counts as empty and still yields its end token. Sequences of
    pieces left over at the end of a class have negative ids.
    """
    # Numbers and counts must come from the same run of the tokenizer tasks.
    return place(materialize(tokenized_pieces(docs, vocabulary, capacity)), capacity)


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most ``CAPACITY`` tokens."""
    return pack_documents(documents(spark, tables), vocabulary_path(tokenizer_dir))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
