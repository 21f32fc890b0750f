"""Connected components of an undirected edge list.

Every vertex points to a smaller vertex of its component. In each round a
vertex offers the smallest pointer found next to it both to itself and to
the vertex it points to, and then skips one step along its pointers. Whole
subtrees move at once, so long chains finish in few rounds. Each round is
made of joins and a ``min`` that combines map-side, so a hub never gathers
its neighbours in one task, and its result is checkpointed. The number of
tasks follows the number of edges: a round over few edges is a single task without
a shuffle, however many partitions a shuffle has, and leaves one small file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import materialize

TASK_EDGES = 100_000


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)`` for every vertex with an edge to another one.

    The component is its smallest vertex. Rounds go on until nothing changes.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = materialize(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    tasks = 1 + both.count() // TASK_EDGES
    both = both.coalesce(tasks)
    labels = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).withColumnRenamed("a", "v")
                         .coalesce(tasks))
    # Estimated sizes grow with every join, so Spark is told that a small graph is small.
    small = tasks == 1
    joined = F.broadcast if small else lambda df: df
    while True:
        labels = labels.coalesce(tasks)
        near = labels.select(F.col("v").alias("to"), F.col("to").alias("skip"))
        skips = labels.join(joined(near), "to")
        found = both.join(joined(skips.select(F.col("v").alias("b"), "skip")), "b").groupBy("a") \
            .agg(F.min("skip").alias("best"))
        offers = skips.join(joined(found), skips["v"] == found["a"]) \
            .select("v", "to", F.least("skip", "best").alias("new"))
        own = offers.select("v", "new", F.col("to").alias("old"))
        passed = offers.select(F.col("to").alias("v"), "new", F.lit(None).cast(labels.schema["v"].dataType).alias("old"))
        moves = own.unionByName(passed)
        merged = (moves.coalesce(1) if small else moves).groupBy("v") \
            .agg(F.min("new").alias("to"), F.max("old").alias("old"))
        step = materialize(merged.coalesce(tasks))
        labels = step.select("v", "to")
        if step.where(F.col("to") != F.col("old")).isEmpty():
            return labels.select(F.col("v").alias("vertex"), F.col("to").alias("component"))
