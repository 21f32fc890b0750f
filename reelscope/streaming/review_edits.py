"""How long reviews change as their bodies are crawled again.

The versions of a review are its first crawled text, if any, and those of the
stream by crawl time. State keyed by review keeps the streamed versions, so a
fetch that arrives late takes its place among them, and the changes after it are
judged again. Each micro-batch logs the versions of the reviews it touched; a
version's newest row counts. Rows that arrive again change nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelscope.session import scratch_path
from reelscope.sources import fs
from reelscope.sources.tables import SCHEMAS, Tables
from reelscope.sources.warehouse import publish
from reelscope.streaming.reviews import read_update_log, source_path, start_update_log

STATE_SCHEMA = "batch_ids array<long>, times array<long>, texts array<string>"
VERSION_SCHEMA = "_id string, batch_id long, fetched long, change string, latest boolean, text string"


def change_of(text: str | None, before: str | None) -> str | None:
    """How ``text`` differs from the version before it; None if it does not."""
    if text == before:
        return None
    if text is None:
        return "withdrawn"
    if before is None:
        return "restored"
    return "extended" if text.startswith(before) else "rewritten"


def _follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    versions = {}
    if state.exists:
        batch_ids, times, texts = state.get
        versions = {b: (t, b, text) for b, t, text in zip(batch_ids, times, texts)}
    crawled, before = False, None
    for frame in frames:
        for row in frame.itertuples(index=False):
            versions[row.batch_id] = (row.fetched, row.batch_id, None if pd.isna(row.text) else row.text)
            crawled, before = row.crawled, None if pd.isna(row.first_text) else row.first_text
    ordered = sorted(versions.values(), key=lambda v: v[:2])
    state.update(([b for _, b, _ in ordered], [t for t, _, _ in ordered], [text for _, _, text in ordered]))
    rows = []
    for place, (fetched, batch_id, text) in enumerate(ordered, 1):
        change = change_of(text, before) if crawled or place > 1 else "new"
        latest = place == len(ordered)
        rows.append((key[0], batch_id, fetched, change, latest, text if latest else None))
        before = text
    yield pd.DataFrame(rows, columns=["_id", "batch_id", "fetched", "change", "latest", "text"])


def review_versions(recrawls: DataFrame, bodies: DataFrame) -> DataFrame:
    """All streamed versions of every review that a micro-batch touches.

    ``bodies`` is a static table with one row for each ``_id``.
    """
    first = bodies.select("_id", F.col("comment_detail").alias("first_text"), F.lit(True).alias("crawled"))
    rows = recrawls.select("_id", "batch_id", F.unix_micros("fetched_at").alias("fetched"),
                           F.col("comment_detail").alias("text")).join(first, "_id", "left") \
        .withColumn("crawled", F.coalesce("crawled", F.lit(False)))
    return rows.groupBy("_id").applyInPandasWithState(_follow, VERSION_SCHEMA, STATE_SCHEMA, "update",
                                                      GroupStateTimeout.NoTimeout)


def read_versions(spark: SparkSession, output: str) -> DataFrame:
    """The current row of every logged version; no rows before the first batch."""
    if not fs.list_dirs(spark, output):
        return spark.createDataFrame([], VERSION_SCHEMA)
    return read_update_log(spark, output, ["_id", "batch_id"])


def review_edits(versions: DataFrame) -> DataFrame:
    """``_id, batch_id, fetched_at, change`` of every version that is new or differs."""
    return versions.where("change is not null") \
        .select("_id", "batch_id", F.timestamp_micros("fetched").alias("fetched_at"), "change")


def latest_texts(versions: DataFrame, bodies: DataFrame) -> DataFrame:
    """``_id, comment_detail`` of every review, as last crawled."""
    newest = versions.where("latest").select("_id", "text", F.lit(True).alias("again"))
    text = F.when(F.col("again"), F.col("text")).otherwise(F.col("comment_detail"))
    return bodies.select("_id", "comment_detail").join(newest, "_id", "full").select("_id", text.alias("comment_detail"))


def streaming_review_edits_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                               checkpoint: str | None = None, latest_path: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Follow the recrawls to the end of the input, publish the latest text of
    every review at ``latest_path`` and return the changes."""
    run = scratch_path(spark, "stream-edits")
    output, checkpoint = output or f"{run}/versions", checkpoint or f"{run}/checkpoint"
    reader = spark.readStream.schema(SCHEMAS["body_recrawls"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    bodies = Tables(spark, tables_dir).review_bodies
    stream = reader.parquet(source_path(spark, tables_dir, "body_recrawls"))
    start_update_log(review_versions(stream, bodies), output, checkpoint).awaitTermination()
    versions = read_versions(spark, output)
    publish(latest_texts(versions, bodies), latest_path or f"{run}/latest")
    return review_edits(versions)


# Executors get the helper by value and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
