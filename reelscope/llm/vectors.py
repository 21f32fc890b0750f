"""Checks and conversions for embedding columns."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def embeddings(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/embeddings.parquet")


def is_finite(column: str) -> Column:
    """Whether a vector is present and holds only finite numbers."""
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(column).isNotNull() & ~odd, F.lit(False))


def stack(rows: list[np.ndarray], dtype: type) -> np.ndarray:
    """A matrix of the vectors; shorter ones are padded with zeros."""
    out = np.zeros((len(rows), max(map(len, rows), default=0)), dtype=dtype)
    for line, row in zip(out, rows):
        line[:len(row)] = row
    return out


cloudpickle.register_pickle_by_value(sys.modules[__name__])
