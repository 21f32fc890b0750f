"""Near-duplicate embeddings by p-stable hashing.

Vectors are scaled to length one and projected on random normal directions.
Each table joins several projections, cut into steps of fixed width, to one
bucket key. Vectors that share a bucket are compared by exact cosine. At a
cosine of 0.9 a pair shares a bucket of one of the tables with a chance of
0.97; closer pairs are missed less.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.common import map_groups
from reelscope.llm.vectors import embeddings, is_finite, stack
from reelscope.operators.graph import connected_components
from reelscope.session import materialize

COSINE = 0.9
TABLES, PROJECTIONS, WIDTH = 12, 7, 2.0
BLOCK_ROWS = 2_000
TASK_ROWS = 20_000


def unit(matrix: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares from overflowing.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def bucket_keys(matrix: np.ndarray, seed: int = 7) -> np.ndarray:
    """One 64-bit key per row and table."""
    rng = np.random.default_rng(seed)
    shift = rng.uniform(0, WIDTH, TABLES * PROJECTIONS)
    directions = rng.standard_normal((matrix.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((matrix @ directions + shift) / WIDTH).astype(np.int64).reshape(len(matrix), TABLES, PROJECTIONS)
    keys = np.zeros((len(matrix), TABLES), dtype=np.int64)
    for i in range(PROJECTIONS):
        keys = keys * 1_000_003 + steps[:, :, i]
    return keys


def compare(a: pd.DataFrame, b: pd.DataFrame, table: int, least: float) -> pd.DataFrame:
    """Links between two blocks of one bucket, which may be the same block.

    Returns for each linked vector the number of vectors linked to it, and
    the smallest id that links in this block reach. A pair that already met
    in an earlier table adds nothing to the number.
    """
    same = a is b
    ids, sizes, keys = ([x[c].to_numpy() for x in (a, b)] for c in ("id", "n", "table_keys"))
    left, right = (unit(stack([np.frombuffer(v, dtype=np.float64) for v in x["vector"]], np.float64)) for x in (a, b))
    width = max(left.shape[1], right.shape[1])
    left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
    near = left @ right.T >= least
    if same:
        np.fill_diagonal(near, False)
    if not near.any():
        return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
    new = near.copy()
    first, second = (np.stack([np.frombuffer(k, dtype=np.int64) for k in x]) for x in keys)
    for earlier in range(table):
        new &= first[:, earlier, None] != second[None, :, earlier]
    links = [new @ sizes[1], sizes[0] @ new]
    roots, far = [ids[0].copy(), ids[1].copy()], np.iinfo(np.int64).max
    while True:
        before = [r.copy() for r in roots]
        roots[0] = np.minimum(roots[0], np.where(near, roots[1], far).min(axis=1))
        if same:
            roots[1] = roots[0]
        roots[1] = np.minimum(roots[1], np.where(near, roots[0][:, None], far).min(axis=0))
        if same:
            roots[0] = roots[1]
        if all((x == y).all() for x, y in zip(before, roots)):
            break
    sides = (0,) if same else (0, 1)
    out = pd.DataFrame({"id": np.concatenate([ids[s] for s in sides]),
                        "links": np.concatenate([links[s] for s in sides]),
                        "root": np.concatenate([roots[s] for s in sides])})
    return out[np.concatenate([near.any(axis=1 - s) for s in sides])]


def link_vectors(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Equal vectors are compared once and counted as often as they occur. A
    large bucket is split into blocks, and each pair of blocks is compared on
    its own. Vectors that are null, empty, zero or not finite, or have no id,
    link with nothing and are kept. A repeated row counts as another vector.
    """
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.abs(x.cast("double")))
    valid = vectors.where(F.col("vec_id").isNotNull() & is_finite("embedding")).where(length > 0).select("vec_id", "embedding")
    distinct = valid.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))

    def start():
        def hashed(rows):
            matrix = stack([r[2] for r in rows], np.float64)
            return [(r[0], r[1], v.tobytes(), k.tobytes(), k.tolist())
                    for r, v, k in zip(rows, matrix, bucket_keys(unit(matrix)))]
        return hashed

    hashed = materialize(map_groups(distinct.select("id", "n", "embedding"), "id long, n long, vector binary, "
                                    "table_keys binary, keys array<long>", start, 1))
    members = hashed.select("id", "n", "vector", "table_keys", F.posexplode("keys").alias("t", "key"))
    sizes = members.groupBy("t", "key").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    blocks = members.join(sizes, ["t", "key"]).withColumn("s", F.ceil(F.col("size") / BLOCK_ROWS)) \
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("s"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("s") - 1))) \
        .withColumn("g1", F.least("block", "other")).withColumn("g2", F.greatest("block", "other"))
    tasks = max(1, -(-hashed.count() * TABLES // TASK_ROWS))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")]
        for (t, _, g1, g2), group in rows.groupby(["t", "key", "g1", "g2"]):
            a = group[group["block"] == g1]
            b = a if g1 == g2 else group[group["block"] == g2]
            if len(a) and len(b):
                out.append(compare(a, b, t, least))
        return pd.concat(out)

    found = materialize(
        blocks.select("id", "n", "vector", "table_keys", "t", "key", "g1", "g2", "block",
                      F.pmod(F.xxhash64("t", "key", "g1", "g2"), F.lit(tasks)).alias("task"))
        .groupBy("task").applyInPandas(link, "id long, links long, root long"))
    groups = connected_components(found.select("id", "root"), "id", "root")
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = distinct.join(counted, "id", "left").join(groups.withColumnRenamed("vertex", "id"), "id", "left") \
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    linked = valid.join(classes, "embedding").groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Link all embeddings whose cosine is at least ``COSINE``."""
    return link_vectors(embeddings(spark, tables))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
