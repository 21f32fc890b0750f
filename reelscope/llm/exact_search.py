"""Exact top-k search by term-at-a-time accumulation.

A vector component is a term, and its posting list holds the rows where it
is not zero with their weights. Each non-zero component of a query scatters
its weighted postings into a dense array of scores, one per row. A partition
selection keeps the block's best rows, and the blocks' lists are merged.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.vectors import embeddings, is_finite, stack

TOP = 10
SCALE = 1_024
QUERY_ROWS, BLOCK_ROWS = 1_024, 4_096


def best_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores; equal scores go to the earlier position."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate((above, np.flatnonzero(scores == least)[:k - len(above)]))


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The block's best rows for every query, never the query itself."""
    out = []
    if len(rows) and len(queries):
        rows = rows.sort_values("vec_id")
        ids, matrix = rows["vec_id"].to_numpy(), stack(rows["terms"].tolist(), np.int64)
        postings = []
        for weights in matrix.T:
            at = np.flatnonzero(weights)
            # A list that holds every row needs no positions.
            postings.append((slice(None) if len(at) == len(ids) else at, weights[at]))
        for query, terms in zip(queries["vec_id"], queries["terms"]):
            scores = np.zeros(len(ids), dtype=np.int64)
            terms = np.asarray(terms)[:len(postings)]
            for term in np.flatnonzero(terms):
                at, weights = postings[term]
                scores[at] += terms[term] * weights
            best = best_rows(scores, k + np.count_nonzero(ids == query))
            best = best[ids[best] != query]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def search(queries: DataFrame, rows: DataFrame, k: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` rows of highest inner product.

    Both inputs hold ``vec_id`` and integer ``terms``. Every block of queries
    meets every block of rows in a group of its own, so a task never holds
    more than two blocks. Ties go to the smaller id. A repeated query row is
    searched once; a repeated candidate counts as often as it occurs.
    """
    queries = queries.dropDuplicates(["vec_id"])
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    row_blocks = max(1, -(-rows.count() // BLOCK_ROWS))

    def blocks(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select("vec_id", "terms", F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias(other))

    left = blocks(queries, "q", query_blocks, "r", row_blocks).groupBy("q", "r")
    right = blocks(rows, "r", row_blocks, "q", query_blocks).groupBy("q", "r")
    found = left.cogroup(right).applyInPandas(lambda a, b: search_block(a, b, k),
                                              "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def integer_terms(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and components as ``floor(scale * x)``; rows without an id or a finite vector are left out."""
    return vectors.where(F.col("vec_id").isNotNull() & is_finite("embedding")).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale)).alias("terms"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Search all embeddings with every hundredth id as a query."""
    rows = integer_terms(embeddings(spark, tables))
    return search(rows.where(F.col("vec_id") % 100 == 0), rows)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
