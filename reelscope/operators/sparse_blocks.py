"""Pairs of sparse vectors, compared block by block.

A join on shared terms makes a row for every pair of items and every term
they share, which grows with the square of a common term's items. Here items
are dealt into blocks by a hash of their id. Each two blocks meet once, in a
group that multiplies them as sparse matrices and hands on only the pairs
that are wanted. A vector is copied once per block, and a group holds about
``2 * BLOCK_ENTRIES`` entries, whatever the skew of the terms.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.indexing import dense_index
from reelscope.session import materialize

BLOCK_ENTRIES = 2_000_000
# Small inputs are still dealt into some blocks, so that several tasks share the work.
SMALL_BLOCKS, SMALL_BLOCK_ENTRIES = 6, 20_000
# Longer vectors are packed into several rows.
ROW_ENTRIES = 50_000
# Products that are summed at once, unless one vector has more.
CHUNK_PRODUCTS = 1_000_000


class Block:
    """Sparse vectors as entries in the order of their ids."""

    def __init__(self, table: pa.Table):
        packed = {c: table[c].combine_chunks() for c in ("_id", "_least", "_terms", "_weights")}
        self.ids, first, at = np.unique(packed["_id"].to_numpy(zero_copy_only=False), return_index=True,
                                        return_inverse=True)
        self.least = packed["_least"].to_numpy(zero_copy_only=False)[first]
        rows = np.repeat(at, packed["_terms"].value_lengths().to_numpy(zero_copy_only=False))
        order = np.argsort(rows, kind="stable")
        self.rows = rows[order]
        self.terms = packed["_terms"].flatten().to_numpy(zero_copy_only=False)[order]
        self.weights = packed["_weights"].flatten().to_numpy(zero_copy_only=False)[order]


def inner_products(left: Block, right: Block, select: Callable) -> Iterator[tuple]:
    """``select(rows, columns, sums, shape)`` for some whole rows of ``left`` at a time.

    ``sums`` are the inner products above zero of ``left`` row and ``right``
    column; a vector is not compared with itself.
    """
    by_term = np.argsort(right.terms, kind="stable")
    columns, weights = right.rows[by_term], right.weights[by_term]
    terms, starts, sizes = np.unique(right.terms[by_term], return_index=True, return_counts=True)
    if not len(terms) or not len(left.terms):
        return
    at = np.minimum(np.searchsorted(terms, left.terms), len(terms) - 1)
    known = np.flatnonzero(terms[at] == left.terms)
    rows, own, at = left.rows[known], left.weights[known], at[known]
    starts, sizes = starts[at], sizes[at]
    done = np.concatenate(([0], np.cumsum(sizes)))
    ends = np.concatenate((np.flatnonzero(np.diff(rows)) + 1, [len(rows)]))
    width, low = len(right.ids), 0
    while low < len(rows):
        fit = np.searchsorted(done[ends], done[low] + CHUNK_PRODUCTS, side="right") - 1
        high = ends[max(fit, np.searchsorted(ends, low, side="right"))]
        n, first = sizes[low:high], rows[low]
        found = np.arange(done[high] - done[low]) + np.repeat(starts[low:high] - done[low:high] + done[low], n)
        cells = np.repeat((rows[low:high] - first) * width, n) + columns[found]
        products = np.repeat(own[low:high], n) * weights[found]
        size = (rows[high - 1] - first + 1) * width
        if size <= 8 * len(cells):
            sums = np.bincount(cells, products, size)
            cells = None
        else:
            order = np.argsort(cells, kind="stable")
            cells = cells[order]
            begin = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
            sums, cells = np.add.reduceat(products[order], begin), cells[begin]
        yield select(left, right, first, cells, sums)
        low = high


def _pairs(left: Block, right: Block, first: int, cells: np.ndarray, sums: np.ndarray) -> tuple:
    """Rows and columns of ``cells`` and their sums, without a vector's pair with itself."""
    rows, columns = np.divmod(cells, len(right.ids))
    rows += first
    other = left.ids[rows] != right.ids[columns]
    return rows[other], columns[other], sums[other]


def best_pairs(k: int) -> Callable:
    """Selects the ``k`` highest sums of every row, compared after rounding to 9
    decimals; ties go to the smaller id."""

    def select(left: Block, right: Block, first: int, cells: np.ndarray | None, sums: np.ndarray) -> tuple:
        if cells is None:
            # One place more, since a row may hold the vector itself.
            grid, keep = sums.reshape(-1, len(right.ids)), sums != 0
            if grid.shape[1] > k + 1:
                least = np.partition(grid, -k - 1, axis=1)[:, [-k - 1]] - 2e-9
                keep &= ~(grid < least).ravel()
            cells = np.flatnonzero(keep)
            sums = sums[cells]
        rows, columns, sums = _pairs(left, right, first, cells, sums)
        rounded = np.nan_to_num(np.round(sums, 9), nan=np.inf)
        order = np.lexsort((columns, -rounded, rows))
        rows, columns, sums = rows[order], columns[order], sums[order]
        starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1]))) if len(rows) else rows
        place = np.arange(len(rows)) - np.repeat(starts, np.diff(np.concatenate((starts, [len(rows)]))))
        best = place < k
        return left.ids[rows[best]], right.ids[columns[best]], sums[best]

    return select


def sufficient_pairs(left: Block, right: Block, first: int, cells: np.ndarray | None, sums: np.ndarray) -> tuple:
    """Selects the sums that reach what both vectors ask for at least."""
    if cells is None:
        cells = np.flatnonzero(sums)
        sums = sums[cells]
    rows, columns, sums = _pairs(left, right, first, cells, sums)
    enough = sums >= np.maximum(left.least[rows], right.least[columns])
    return left.ids[rows[enough]], right.ids[columns[enough]], sums[enough]


def block_products(entries: DataFrame, select: Callable, directed: bool, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """``id_a, id_b, total``: the pairs that ``select`` keeps.

    With ``directed`` every pair is offered in both directions, else in at least one.
    ``entries`` holds ``_id`` (long), ``_term`` (any type), ``_w`` (above zero)
    and ``_least``, which is the same for all entries of an id.
    """
    terms = dense_index(entries, "_term", "_t")
    sizes = entries.groupBy("_id").agg(F.ceil(F.count("*") / ROW_ENTRIES).alias("_rows"))
    packed = materialize(entries.join(terms, "_term").join(sizes, "_id")
                         .groupBy("_id", F.pmod("_t", "_rows").alias("_row"))
                         .agg(F.first("_least").cast("double").alias("_least"), F.collect_list("_t").alias("_terms"),
                              F.collect_list("_w").alias("_weights")))
    n = packed.agg(F.sum(F.size("_terms"))).first()[0] or 0
    blocks = max(1, -(-n // block_entries), min(SMALL_BLOCKS, n // SMALL_BLOCK_ENTRIES))
    own, other = F.col("_block"), F.col("_other")
    copies = packed.withColumn("_block", F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("int")) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .withColumn("_low", F.least(own, other)).withColumn("_high", F.greatest(own, other)).drop("_other", "_row")

    def compare(table: pa.Table) -> pa.Table:
        block = table["_block"].to_numpy()
        low, high = table["_low"][0].as_py(), table["_high"][0].as_py()
        sides = [Block(table.filter(pa.array(block == b))) for b in sorted({low, high})]
        found = list(inner_products(sides[0], sides[-1], select))
        if directed and low != high:
            found += inner_products(sides[-1], sides[0], select)
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table({"id_a": pa.array(columns[0], pa.int64()), "id_b": pa.array(columns[1], pa.int64()),
                         "total": pa.array(columns[2], pa.float64())})

    return copies.groupBy("_low", "_high").applyInArrow(compare, "id_a long, id_b long, total double")


# Tasks receive this module's helpers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
