"""Generic relational steps: top-k per group, extreme-id survivors, unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must be total).

    ``row_number() <= k`` lets Spark plan a WindowGroupLimit, which keeps
    only k rows per group on each map task before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The global first ``k`` rows, ranked 1..k. The limit is planned as a
    per-partition top-k merged on one task, so only k rows per partition move."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def keep_extreme(df: DataFrame, group: Column | str, id_col: str, pick: str = "min") -> DataFrame:
    """Rows whose ``id_col`` equals the smallest (or largest) of their group.

    All rows tying on the winning id stay, exact repeats included. The
    winner per group comes from a map-side-combined aggregate and is joined
    back on (group, id), so no group is ever gathered on one task.
    """
    g = F.col(group) if isinstance(group, str) else group
    keyed = df.withColumn("_group", g)
    agg = F.min(id_col) if pick == "min" else F.max(id_col)
    winners = keyed.groupBy("_group").agg(agg.alias(id_col))
    return keyed.join(winners, ["_group", id_col], "left_semi").drop("_group")


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """SQL ``UNION``: rows of all inputs by column name, duplicates removed."""
    return reduce(lambda a, b: a.unionByName(b), dfs).distinct()


def require_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (NaN is kept)."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(cond)


def conform(df: DataFrame, mapping: dict[str, tuple[str, str | None]]) -> DataFrame:
    """Select, rename and cast columns: ``{out: (source, type or None)}``.

    Casts use ``try_cast``, so a value that does not fit gives null instead
    of failing the job; columns not named are dropped.
    """
    cols = []
    for out, (src, typ) in mapping.items():
        c = F.col(src)
        cols.append((c.try_cast(typ) if typ else c).alias(out))
    return df.select(*cols)
