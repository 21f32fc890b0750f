"""Dense integer indexes for wide ids, computed without a global sort.

Distinct values are hashed into buckets; each bucket numbers its values in
order, and a running sum of the bucket sizes (one row per bucket) gives
each bucket's offset. The result is a dense 0..n-1 index, stable for the
same set of values, that fits the 32-bit ids matrix factorisation needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INDEX_BUCKETS = 256
VALUES_PER_BUCKET = 1_000_000


def dense_index(values: DataFrame, col: str, out: str = "idx",
                buckets: int | None = None) -> DataFrame:
    """``(col, out)`` for the distinct non-null values of ``col``.

    Without ``buckets`` their number follows an approximate distinct count
    (one scalar), about a million values per bucket and at least 256. More
    than 2^31 distinct values raise an error.
    """
    if buckets is None:
        n = values.select(F.approx_count_distinct(col)).first()[0] or 0
        buckets = max(INDEX_BUCKETS, -(-int(n) // VALUES_PER_BUCKET))
    d = values.select(col).where(F.col(col).isNotNull()).distinct() \
        .withColumn("_b", F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int"))
    local = d.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(col)))
    sizes = d.groupBy("_b").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_o", F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = F.broadcast(offsets.select("_b", F.coalesce("_o", F.lit(0)).alias("_o")))
    idx = (F.col("_o") + F.col("_r") - 1)
    return local.join(offsets, "_b").select(col, F.when(idx < 2**31, idx.cast("int")).otherwise(
        F.raise_error(F.lit(f"{col} has more than 2^31 distinct values"))).alias(out))
