"""Exact cosine similarity between items, without all-pairs joins.

Sparse vectors (item, term, weight) with non-negative weights: two items
have a positive cosine only when they share a term, so pairs come from a
join on the term of unit-normalised weights followed by a sum per pair.
A term held by many items would put all its pairs on one task; such hot
terms are split into sub-blocks by a hash of the item, each block pair
becoming its own join group, so no task sees more than a bounded number
of rows whatever the skew.

Dense vectors (item factors) are compared in blocks: items are hashed to
blocks, and the task of each block multiplies it with all others, as
normalised matrices in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.relational import top_k_per_group
from reelscope.operators.sparse_blocks import best_pairs, block_products, sufficient_pairs
from reelscope.session import materialize

# Rows of one term that a single join group may hold before the term is split.
HOT_TERM_ROWS = 2_000
# Dense vectors in a block.
DENSE_BLOCK_ROWS = 250


def normalise(vectors: DataFrame, id_col: str, term_col: str, weight_col: str) -> DataFrame:
    """Unit-length sparse vectors; zero weights and zero-norm items drop out.

    Norms come from an aggregate that combines map-side, joined back by item,
    so an item with a very long vector never gathers it on one task.
    """
    nz = vectors.where(F.col(weight_col) != 0).select(
        F.col(id_col).alias("_id"), F.col(term_col).alias("_term"), F.col(weight_col).alias("_x"))
    norms = nz.groupBy("_id").agg(F.sqrt(F.sum(F.col("_x") * F.col("_x"))).alias("_n"))
    return nz.join(norms, "_id").select("_id", "_term", (F.col("_x") / F.col("_n")).alias("_w"))


def pairs_in_groups(rows: DataFrame, group_col: str, id_col: str, values: list[str] = (),
                    hot_rows: int = HOT_TERM_ROWS) -> DataFrame:
    """Every pair of rows sharing ``group_col``, once, as ``id_a < id_b``.

    A group larger than ``hot_rows`` is split into s = ceil(size/hot_rows)
    blocks by a hash of the id; each row is copied to the s block pairs it
    belongs to and every block pair is its own join key, so each pair of
    rows meets in exactly one group of at most about 2 * hot_rows rows.
    Columns in ``values`` come along as ``a_<col>`` and ``b_<col>``.
    """
    sizes = rows.groupBy(group_col).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(hot_rows))).cast("int")
    fan = (rows.join(sizes, group_col)
           # The join gathers a group's rows; spread them before they are copied.
           .repartition(group_col, id_col)
           .withColumn("_s", blocks)
           .withColumn("_k", F.pmod(F.xxhash64(id_col), F.col("_s")).cast("int"))
           .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_s") - 1)))
           .select(group_col, F.least("_k", "_j").alias("_g1"),
                   F.greatest("_k", "_j").alias("_g2"), "_k", id_col, *values))
    a, b = fan.alias("a"), fan.alias("b")
    cond = [F.col(f"a.{group_col}") == F.col(f"b.{group_col}"),
            F.col("a._g1") == F.col("b._g1"), F.col("a._g2") == F.col("b._g2"),
            F.col(f"a.{id_col}") < F.col(f"b.{id_col}"),
            ((F.col("a._k") == F.col("a._g1")) & (F.col("b._k") == F.col("a._g2")))
            | ((F.col("a._k") == F.col("a._g2")) & (F.col("b._k") == F.col("a._g1")))]
    return a.join(b, cond).select(
        F.col(f"a.{group_col}").alias(group_col),
        F.col(f"a.{id_col}").alias("id_a"), F.col(f"b.{id_col}").alias("id_b"),
        *[F.col(f"a.{c}").alias(f"a_{c}") for c in values],
        *[F.col(f"b.{c}").alias(f"b_{c}") for c in values])


def sparse_cosine_pairs(vectors: DataFrame, id_col: str, term_col: str, weight_col: str,
                        min_score: float = 0.0, hot_term_rows: int = HOT_TERM_ROWS,
                        both_directions: bool = True) -> DataFrame:
    """``(id_a, id_b, cos)`` for every pair of items with cosine above
    ``min_score``; both directions unless ``both_directions=False``
    (then ``id_a < id_b``). Weights must be non-negative."""
    # Read three times below (group sizes, and both sides of the join).
    unit = materialize(normalise(vectors, id_col, term_col, weight_col))
    prods = pairs_in_groups(unit, "_term", "_id", ["_w"], hot_term_rows) \
        .select("id_a", "id_b", (F.col("a__w") * F.col("b__w")).alias("_p"))
    pairs = prods.groupBy("id_a", "id_b").agg(F.sum("_p").alias("cos")) \
        .where(F.col("cos") > F.lit(min_score))
    if not both_directions:
        return pairs
    return pairs.unionByName(pairs.select(F.col("id_b").alias("id_a"),
                                          F.col("id_a").alias("id_b"), "cos"))


def prefix_terms(unit: DataFrame, min_score: float) -> DataFrame:
    """The terms of each unit vector through which a partner can reach ``min_score``.

    Terms are ordered from frequent to rare. The first ones are left out as
    long as their own length stays below ``min_score``: by Cauchy-Schwarz they
    alone cannot lift a pair that far. The rarest term that two similar items
    share is therefore kept for both of them.
    """
    common = unit.groupBy("_term").agg(F.count("*").alias("_df"))
    so_far = Window.partitionBy("_id").orderBy(F.desc("_df"), "_term").rowsBetween(Window.unboundedPreceding, 0)
    return unit.join(common, "_term") \
        .withColumn("_reach", F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(so_far))) \
        .where(F.col("_reach") >= min_score - 1e-9).select("_id", "_term")


def similarity_links(vectors: DataFrame, id_col: str, term_col: str, weight_col: str,
                     min_score: float, hot_term_rows: int = HOT_TERM_ROWS) -> DataFrame:
    """``(id_a, id_b, cos)`` links that connect every two items with cosine of
    at least ``min_score``, compared after rounding to 9 decimals.

    Copies of a vector are linked to the smallest id among them only. Distinct
    vectors are compared where they share a term of ``prefix_terms``, each pair
    once. Every vector must fit in a row. Weights must be non-negative.
    """
    unit = normalise(vectors, id_col, term_col, weight_col)
    entries = F.sort_array(F.collect_list(F.struct("_term", "_w")))
    items = materialize(unit.groupBy("_id").agg(entries.alias("_v")).withColumn("_key", F.xxhash64("_v")))
    firsts = materialize(items.groupBy("_key", "_v").agg(F.min("_id").alias("_id")))
    copies = items.join(firsts.select("_key", "_v", F.col("_id").alias("id_a")), ["_key", "_v"]) \
        .where(F.col("id_a") < F.col("_id")).select("id_a", F.col("_id").alias("id_b"), F.lit(1.0).alias("cos"))

    terms = prefix_terms(firsts.select("_id", F.inline("_v")), min_score)
    found = pairs_in_groups(materialize(terms), "_term", "_id", hot_rows=hot_term_rows).select("id_a", "id_b").distinct()
    a = firsts.select(F.col("_id").alias("id_a"), F.col("_v").alias("_a"))
    b = firsts.select(F.col("_id").alias("id_b"), F.map_from_entries("_v").alias("_b"))
    cos = F.aggregate("_a", F.lit(0.0), lambda total, x: total + x["_w"] * F.coalesce(
        F.element_at("_b", x["_term"]), F.lit(0.0)))
    return found.join(a, "id_a").join(b, "id_b").select("id_a", "id_b", cos.alias("cos")) \
        .where(F.round("cos", 9) >= min_score).unionByName(copies)


def top_neighbours(pairs: DataFrame, k: int = 10, digits: int = 9) -> DataFrame:
    """Per ``id_a`` the ``k`` partners with the highest cosine; cosines equal
    after rounding to ``digits`` decimals tie and go to the smaller id."""
    order = [F.round(F.col("cos"), digits).desc(), F.col("id_b").asc()]
    return top_k_per_group(pairs, ["id_a"], order, k, rank_col="rank")


def closest_items(vectors: DataFrame, id_col: str, term_col: str, weight_col: str, k: int = 10) -> DataFrame:
    """``(id_a, id_b, cos, rank)``: as ``top_neighbours`` of all ``sparse_cosine_pairs``,
    but only the best pairs of each two blocks of items leave their task. Ids are numbers."""
    unit = materialize(normalise(vectors, id_col, term_col, weight_col).withColumn("_least", F.lit(0.0)))
    return top_neighbours(block_products(unit, best_pairs(k), True).withColumnRenamed("total", "cos"), k)


def pairs_sharing_terms(rows: DataFrame, id_col: str, term_col: str, least_col: str) -> DataFrame:
    """``(id_a, id_b)``, ``id_a < id_b``, that share at least as many terms as the
    ``least_col`` of both asks for. Rows are distinct, ids are numbers."""
    entries = rows.select(F.col(id_col).alias("_id"), F.col(term_col).alias("_term"), F.lit(1.0).alias("_w"),
                          F.col(least_col).alias("_least"))
    return block_products(entries, sufficient_pairs, False) \
        .select(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b")).distinct()


def dense_blocks(items: int, block_rows: int = DENSE_BLOCK_ROWS) -> int:
    """How many blocks ``items`` dense vectors are dealt into."""
    return max(1, -(-items // block_rows))


def dense_cosine_pairs(vectors: DataFrame, id_col: str, vec_col: str,
                       min_score: float = 0.0, block_rows: int = DENSE_BLOCK_ROWS,
                       num_blocks: int | None = None) -> DataFrame:
    """``(id_a, id_b, cos)`` in both directions for all pairs of dense
    vectors with cosine above ``min_score``.

    Items are hashed into B blocks (B from the item count and ``block_rows``).
    Partition i holds block i and is handed all blocks one after another, so
    a task multiplies two blocks at a time. All pairs of an ``id_a`` come out
    in one partition, the same as after ``repartition(B, id_a)``: the pairs,
    which are many more than the vectors, need not be shuffled to be stored
    by ``id_a``.
    """
    if num_blocks is None:
        num_blocks = dense_blocks(vectors.count(), block_rows)
    base = vectors.select(F.col(id_col).cast("long").alias("_id"), F.col(vec_col).alias("_v")) \
        .withColumn("_k", F.pmod(F.hash("_id"), F.lit(num_blocks)))
    blocks = base.groupBy("_k").agg(F.collect_list(F.struct("_id", "_v")).alias("_rows")) \
        .select("_k", F.col("_rows._id").alias("_ids"), F.flatten("_rows._v").alias("_values"))
    # Blocks without items get copies too, but have nothing to multiply them with.
    fan = blocks.withColumn("_to", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))) \
        .repartitionById(num_blocks, F.col("_to")).sortWithinPartitions("_to", F.col("_k") != F.col("_to"))
    threshold = float(min_score)

    def unit_rows(row: dict) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(row["_ids"], dtype=np.int64)
        x = np.array(row["_values"], dtype=np.float64).reshape(len(ids), -1)
        norms = np.linalg.norm(x, axis=1)[:, None]
        return ids, np.divide(x, norms, out=np.zeros_like(x), where=norms > 0)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            ids, x = unit_rows(row)
            if row["_k"] == row["_to"]:
                own, own_ids, own_x = row["_to"], ids, x
            if own != row["_to"]:
                continue
            cos = own_x @ x.T
            r, c = np.nonzero((cos > threshold) & (own_ids[:, None] != ids))
            yield pa.RecordBatch.from_arrays([pa.array(own_ids[r]), pa.array(ids[c]), pa.array(cos[r, c])],
                                             names=["id_a", "id_b", "cos"])

    return fan.mapInArrow(multiply, "id_a long, id_b long, cos double")
