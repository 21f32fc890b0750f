"""Connections to the systems the jobs read from and publish to.

Connection settings are arguments; nothing here names a host or a secret.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict | None = None) -> DataFrame:
    """Read a whole table over JDBC (one partition)."""
    return spark.read.jdbc(url, table, properties=properties or {})


def read_jdbc_partitioned(spark: SparkSession, url: str, table: str, column: str,
                          lower: int, upper: int, num_partitions: int,
                          properties: dict | None = None) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of a numeric column.

    The bounds only set the stride: rows outside them, and nulls, are still
    read (by the first and last ranges).
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "overwrite") -> None:
    """Replace (or append to) a serving table over JDBC; one connection per task."""
    df.write.mode(mode).jdbc(url, table, properties=properties or {})


def read_documents(spark: SparkSession, source: str, schema: T.StructType,
                   fmt: str = "json", options: dict | None = None) -> DataFrame:
    """Read a document collection with an explicit schema.

    ``fmt="json"`` reads exported JSON lines; ``fmt="mongodb"`` uses the
    MongoDB Spark connector when it is on the classpath (``options`` then
    carry the connection, database, collection and partitioner settings).
    """
    reader = spark.read.schema(schema).options(**(options or {}))
    if fmt == "json":
        return reader.json(source)
    if fmt == "parquet":
        return reader.parquet(source)
    return reader.format(fmt).load(source) if source else reader.format(fmt).load()


def export_table(spark: SparkSession, table: str, url: str, target: str,
                 properties: dict | None = None) -> None:
    """Copy a warehouse table to a JDBC serving table."""
    write_jdbc(spark.table(table), url, target, properties)
