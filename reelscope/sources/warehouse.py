"""Warehouse tables: day-partitioned loads, Parquet folders, external tables.

All writes go through Spark's own save modes and ``INSERT OVERWRITE``; the
library never deletes folders itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.session import scratch_path


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_partitioned_table(spark: SparkSession, name: str, schema: T.StructType,
                             location: str, partition_cols: tuple[str, ...] = ("day",),
                             fmt: str = "parquet") -> None:
    """Create a table partitioned by ``partition_cols`` at ``location`` unless
    it exists. ``schema`` lists the data columns followed by the partition
    columns."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING {fmt} "
        f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{location}'")


def read_warehouse_table(spark: SparkSession, name: str, columns: list[str] | None = None,
                         day=None) -> DataFrame:
    """Scan a catalog table, optionally one ``day`` partition (pruned at
    planning time) and only the named columns."""
    df = spark.table(name)
    if day is not None:
        df = df.where(df["day"] == F.lit(day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))))
    return df.select(*columns) if columns else df


def register_external_table(spark: SparkSession, name: str, schema: T.StructType,
                            location: str, fmt: str = "parquet") -> None:
    """Expose a written folder as a table with a declared schema."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING {fmt} LOCATION '{location}'")


def _literal(value) -> str:
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def write_partition(spark: SparkSession, df: DataFrame, table: str,
                    partition: dict, mode: str = "overwrite") -> None:
    """Write ``df`` into one static partition of ``table``.

    ``overwrite`` replaces exactly that partition, also when ``df`` is empty,
    so a rerun with the same arguments leaves the same rows; other
    partitions are untouched. ``append`` adds to the partition.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode is 'overwrite' or 'append'")
    cols = [c for c in spark.table(table).columns if c not in partition]
    view = f"_incoming_{abs(hash((table, tuple(sorted(partition.items())))))}"
    df.select(*cols).createOrReplaceTempView(view)
    spec = ", ".join(f"{k} = {_literal(v)}" for k, v in partition.items())
    verb = "OVERWRITE" if mode == "overwrite" else "INTO"
    spark.sql(f"INSERT {verb} TABLE {table} PARTITION ({spec}) "
              f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}")
    spark.catalog.dropTempView(view)


def write_dynamic_partitions(df: DataFrame, path: str, partition_cols: list[str],
                             fmt: str = "parquet") -> None:
    """Replace the partitions present in ``df`` and keep all others.

    Rows are first gathered by partition; adaptive execution splits large
    partitions over several writers and joins small ones.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace a Parquet folder with ``df``."""
    df.write.mode("overwrite").parquet(path)


def publish(df: DataFrame, path: str | None = None, name: str = "published",
            partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """Replace the Parquet folder at ``path`` with ``df`` and read it back.

    Without ``path`` the rows go to a new folder ``name-...`` of the work root.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, name)
    rows = df.hint("rebalance", *partition_cols) if partition_cols else df
    rows.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def new_table(spark: SparkSession, name: str) -> tuple[str, str]:
    """An unused table name that starts with ``name``, and a new folder for its rows."""
    path = scratch_path(spark, name)
    return path.rsplit("/", 1)[1].replace("-", "_"), path


def replace_table(df: DataFrame, table: str, path: str) -> DataFrame:
    """Replace the rows of ``table``, which is created at ``path`` unless it exists."""
    spark = df.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(df.schema)}) USING parquet LOCATION '{path}'")
    insert_overwrite(spark, df, table)
    return spark.table(table)


def insert_overwrite(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace a catalog table's rows with ``df`` (columns matched by position)."""
    df.write.insertInto(table, overwrite=True)


def cluster_by_key(df: DataFrame, key: str, num_partitions: int | None = None) -> DataFrame:
    """Hash-partition rows on ``key`` so each writer task holds whole keys."""
    if num_partitions:
        return df.repartition(num_partitions, key)
    return df.repartition(key)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str,
                   fmt: str = "parquet") -> None:
    """Save a table bucketed and sorted by ``key``, so later joins and
    aggregations on ``key`` need no shuffle."""
    (df.write.mode("overwrite").format(fmt).bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table))
