"""Exact removal of passages of 200 bytes or more that occur more than once.

A window is a string of 200 bytes. Consecutive windows that share their
smallest inner 32-byte string form a run, so equal windows always lie in runs
with the same key. Runs are compared in two steps. Equal runs are found by a
digest, which settles the inside of every repeated passage. Only runs that
share their key but not their digest, at the edges of passages, are compared
window by window: within a task if a key has few different runs, else through
counts of single windows, which combine before the shuffle.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.common import documents, map_rows, row_id
from reelscope.session import materialize

WINDOW = 200
_GRAM = 32
WIDE_KEY = 10_000
TASK_RUNS = 20_000
_GRAMS = WINDOW - _GRAM + 1
_K1, _K2, _K3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9))


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * _K1
    x += b * _K2
    x ^= x >> np.uint64(29)
    x *= _K3
    x ^= x >> np.uint64(32)
    return x


def window_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For every window its hash and the smallest hash of a 32-byte string in it."""
    n = len(data)
    if n < WINDOW:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    h = np.empty(n - 7, np.uint64)
    for i in range(8):
        h[i::8] = np.frombuffer(data, "<u8", (n - i) // 8, i)
    size, least = 8, h
    while size < 128:
        h = _mix(h[:-size], h[size:])
        size *= 2
        if size == _GRAM:
            least = h
    h = _mix(h[:n - WINDOW + 1], h[WINDOW - 128:])
    size = 1
    while 2 * size <= _GRAMS:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return h, np.minimum(least[:n - WINDOW + 1], least[_GRAMS - size:])


def runs(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run starts, and a digest of its windows."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    lengths = np.diff(np.append(starts, len(keys))).astype(np.uint64)
    return starts, _mix(np.add.reduceat(hashes * _K3 ^ (hashes >> np.uint64(31)), starts), lengths)


def _inside(starts: np.ndarray, n: int, chosen: list[int]) -> np.ndarray:
    """Marks the windows of the chosen runs."""
    mark = np.zeros(len(starts), dtype=bool)
    mark[chosen] = True
    return np.repeat(mark, np.diff(np.append(starts, n)))


def _match_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Stretches of windows, by their first and last start, that occur again among the given runs."""
    pieces = rows["piece"].tolist()
    hashes = window_hashes(b"".join(pieces))[0]
    lengths = np.array([len(p) for p in pieces])
    own = lengths - WINDOW + 1
    piece = np.repeat(np.arange(len(pieces)), own)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(own) - own, own)
    values = hashes[np.repeat(np.cumsum(lengths) - lengths, own) + place]
    order = np.sort(values)
    again = np.isin(values, order[1:][order[1:] == order[:-1]])
    piece, place = piece[again], place[again]
    breaks = np.flatnonzero((np.diff(piece) != 0) | (np.diff(place) != 1))
    first, last = np.concatenate(([0], breaks + 1))[:len(piece)], np.append(breaks, len(piece) - 1)[:len(piece)]
    at = rows["at"].to_numpy()[piece] + place
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[piece[first]], "first": at[first], "last": at[last]})


def identified(docs: DataFrame) -> DataFrame:
    return docs.select(row_id().alias("doc_id"), "text")


def repeated_windows(texts: DataFrame, wide_key: int = WIDE_KEY) -> DataFrame:
    """Per document of ``doc_id`` and ``text`` the repeated windows outside of it or in it.

    ``doc_id``, ``whole`` (numbers of repeated runs), ``parts`` (hashes of
    windows) and ``stretches`` (first and last start of a row of windows).
    """
    def list_runs():
        def work(doc_id, text):
            hashes, keys = window_hashes((text or "").encode())
            starts, digests = runs(hashes, keys)
            return [(doc_id, i, *r) for i, r in enumerate(zip(keys[starts].view(np.int64).tolist(),
                                                              digests.view(np.int64).tolist()))]
        return work

    each = map_rows(texts, "doc_id long, run int, key long, digest long", list_runs)
    common = each.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("key")
    found = materialize(each.join(common, "key").withColumn("place", F.xxhash64("doc_id", "run")))
    equal = found.groupBy("key", "digest").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    kinds = equal.groupBy("key").agg(F.count("*").alias("kinds"))
    # One run of each kind speaks for its equals when kinds are compared.
    asks = (F.col("kinds") > 1) & (F.col("first") == F.col("place"))
    marked = found.join(equal.join(kinds, "key"), ["key", "digest"]).select(
        "doc_id", "run", (F.col("n") > 1).alias("whole"), (asks & (F.col("kinds") <= wide_key)).alias("ask"),
        (asks & (F.col("kinds") > wide_key)).alias("wide"))
    per_doc = materialize(marked.groupBy("doc_id").agg(*[
        F.collect_list(F.when(F.col(c), F.col("run"))).alias(c) for c in ("whole", "ask", "wide")]))

    def list_pieces():
        def work(doc_id, text, ask, wide):
            if not ask:
                return []
            data = (text or "").encode()
            hashes, keys = window_hashes(data)
            starts = runs(hashes, keys)[0]
            ends = np.append(starts[1:], len(keys)) + WINDOW - 1
            return [(doc_id, int(keys[starts[i]].view(np.int64)), int(starts[i]), data[starts[i]:ends[i]]) for i in ask]
        return work

    def list_windows():
        def work(doc_id, text, ask, wide):
            if not wide:
                return []
            hashes, keys = window_hashes((text or "").encode())
            inside = _inside(runs(hashes, keys)[0], len(keys), wide)
            return [(doc_id, h) for h in np.unique(hashes[inside]).view(np.int64).tolist()]
        return work

    # The caller joins the texts in the same way, so Spark shuffles them once for all.
    asked = texts.join(per_doc.select("doc_id", "ask", "wide"), "doc_id", "left")
    tasks = 1 + (per_doc.agg(F.sum(F.size("ask"))).first()[0] or 0) // TASK_RUNS
    stretches = map_rows(asked, "doc_id long, key long, at long, piece binary", list_pieces) \
        .groupBy(F.pmod(F.xxhash64("key"), F.lit(tasks))) \
        .applyInPandas(_match_runs, "doc_id long, first long, last long") \
        .groupBy("doc_id").agg(F.collect_list(F.array("first", "last")).alias("stretches"))
    windows = map_rows(asked, "doc_id long, hash long", list_windows)
    again = windows.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("hash")
    parts = windows.join(again, "hash").groupBy("doc_id").agg(F.collect_list("hash").alias("parts"))
    return per_doc.select("doc_id", "whole").join(parts, "doc_id", "left").join(stretches, "doc_id", "left")


def covered_bytes(data: bytes, whole: list[int] | None, parts: list[int] | None,
                  stretches: list[list[int]] | None) -> np.ndarray:
    """Marks every byte in a window that occurs again, in this text or in another."""
    hashes, keys = window_hashes(data)
    cover = np.zeros(len(data) + 1, dtype=np.int32)
    if len(hashes):
        again = _inside(runs(hashes, keys)[0], len(keys), [] if whole is None else whole)
        order = np.sort(hashes)
        own = order[1:][order[1:] == order[:-1]]
        values = np.concatenate((own, np.array([] if parts is None else parts, dtype=np.int64).view(np.uint64)))
        if len(values):
            again |= np.isin(hashes, values)
        for first, last in [] if stretches is None else stretches:
            again[first:last + 1] = True
        edges = np.diff(np.concatenate(([0], again.view(np.int8), [0])))
        np.add.at(cover, np.flatnonzero(edges == 1), 1)
        np.add.at(cover, np.flatnonzero(edges == -1) + WINDOW - 1, -1)
    return np.cumsum(cover[:-1]) > 0


def removal_digests(docs: DataFrame, wide_key: int = WIDE_KEY) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row.

    A null text counts as empty. Texts shorter than a window lose nothing. A
    row without an id gets one from ``row_id``; rows that share an id must be
    equal, and lose what they have in common.
    """
    def start():
        def work(doc_id, text, whole, parts, stretches):
            data = (text or "").encode()
            gone = covered_bytes(data, whole, parts, stretches)
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            spans = int(np.count_nonzero(np.diff(np.concatenate(([0], gone.view(np.int8)))) == 1))
            return [(doc_id, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest())]
        return work

    texts = identified(docs)
    return map_rows(texts.join(repeated_windows(texts, wide_key), "doc_id", "left"), "doc_id long, n_bytes long, n_removed long, "
                    "n_spans long, kept_sha256 string", start)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut from ``text``.

    A character that is cut in half goes as a whole. Null texts stay null.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, wholes: pd.Series, parts: pd.Series, stretches: pd.Series) -> pd.Series:
        out = []
        for text, *found in zip(texts, wholes, parts, stretches):
            if text is not None:
                data = text.encode()
                gone = covered_bytes(data, *found)
                text = np.frombuffer(data, np.uint8)[~gone].tobytes().decode(errors="ignore")
            out.append(text)
        return pd.Series(out, dtype=object)

    # The row travels as one value, so that its columns can have any name.
    marked = docs.select(row_id().alias("doc_id"), F.struct("*").alias("row")) \
        .join(repeated_windows(identified(docs)), "doc_id", "left")
    text = cut(F.col("row.text"), "whole", "parts", "stretches")
    return marked.select([(text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns])


def passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Remove repeated passages from every document."""
    return removal_digests(documents(spark, tables))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
