"""Helpers shared by the corpus operators: text scans and bounded samples."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def row_id() -> Column:
    """``doc_id``, or for a row without one a number above 2^62 made from its text."""
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return F.coalesce(F.col("doc_id").cast("long"), made)


def id_remainder(divisor: int, column: str = "doc_id") -> Column:
    """CRC-32 of the id's decimal text modulo ``divisor``: the fold of a row."""
    return F.crc32(F.col(column).cast("string")) % divisor


def row_groups(batch: pa.RecordBatch, characters: int) -> Iterator[list[tuple]]:
    """The rows of a batch in groups of about ``characters`` characters of text, or one longer row."""
    group, held = [], 0
    for i in range(batch.num_rows):
        group.append(tuple(c[i].as_py() for c in batch.columns))
        held += sum(len(x) for x in group[-1] if isinstance(x, (str, bytes)))
        if held >= characters or i == batch.num_rows - 1:
            yield group
            group, held = [], 0


def map_groups(df: DataFrame, schema: str, start: Callable[[], Callable[[list[tuple]], Iterable[tuple]]],
               characters: int) -> DataFrame:
    """Apply Python to small groups of rows without leaving Arrow batches.

    ``start()`` runs once per task, so models and caches are built once. The
    function it returns gets a list of rows with about ``characters``
    characters of text, or one longer row, and yields output tuples. Rows are
    converted as needed, so a long text is never held next to copies of its
    whole batch.
    """
    ddl = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(ddl)

    def run(batches):
        work = start()
        for batch in batches:
            out = []
            for group in row_groups(batch, characters):
                out += work(group)
            columns = list(zip(*out)) if out else [()] * len(arrow)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, ddl)


def map_rows(df: DataFrame, schema: str, start: Callable[[], Callable[..., Iterable[tuple]]]) -> DataFrame:
    """Like ``map_groups``, for a function of one row's values."""
    def each():
        work = start()
        return lambda rows: [out for row in rows for out in work(*row)]

    return map_groups(df, schema, each, 1)


def first_by_hash(df: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each group, or all of a smaller one: those whose hash
    of ``key`` is below a bound that follows from the group's size.

    The sizes, one row for each group, are broadcast, so ``group`` must be a
    label with few values. A row without a group is left out.
    """
    sizes = df.groupBy(group).agg(F.count("*").alias("_rows"))
    share = F.xxhash64(key) / 2.0**64 + 0.5
    return df.alias("rows").join(F.broadcast(sizes.alias("sizes")), group) \
        .where(share * F.col("sizes._rows") <= rows).select("rows.*")


def sample_per_group(df: DataFrame, group: str, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows of each group, the same ones on every run.

    The rows with the smallest hashes of ``key`` are taken. Only few more than
    ``limit`` of a group are ranked, however many rows and tasks there are.
    """
    order = Window.partitionBy(group).orderBy(F.xxhash64(key), key)
    # Ten standard deviations above the limit.
    near = first_by_hash(df, group, key, limit + 10 * math.isqrt(limit) + 100)
    return near.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= limit).drop("_place")


# Executors get the helpers by value and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
