"""Continuous short-review jobs: the day-partitioned load and running counts.

Reviews are read as a file stream with an explicit schema. Every job drops
repeated deliveries of the same ``_id`` with streaming state, so a file
delivered twice (for example after a restart) counts once; progress and
state live in the checkpoint folder, so a restarted query resumes where it
stopped. The load appends each micro-batch to its day partitions through
the file sink, whose commit log makes the output exactly-once. Hourly
counts are written in update mode: each micro-batch writes the keys it
changed into its own ``batch=N`` folder (rewritten whole on replay), and
readers take each key's row from the newest batch. Word counts hold only the
words of their batch, and readers add them up, so the stream keeps no count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.ids import decode_media_id
from reelscope.functions.timecols import local_day
from reelscope.operators.segment import MAX_BROADCAST_WORDS, JoinVocabulary, Vocabulary, build_vocabulary
from reelscope.plans.wordcloud import short_review_text, word_counts
from reelscope.session import scratch_path
from reelscope.sources import fs
from reelscope.sources.tables import SCHEMAS, Tables, table_path


def source_path(spark: SparkSession, folder: str, name: str) -> str:
    """A table's path as a file-stream source: its folder, or a pattern
    matching the single file when the table is one file."""
    path = table_path(folder, name)
    fsys, p = fs._fs_and_path(spark, path)
    if fsys.exists(p) and not fsys.getFileStatus(p).isDirectory():
        return path + "*"
    return path


def read_short_review_stream(spark: SparkSession, path: str,
                             files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["short_reviews"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def unique_reviews(stream: DataFrame) -> DataFrame:
    """Each ``_id`` once, whatever the delivery order or repetition.

    The state keeps every id seen, partitioned by id across the cluster, so
    that a late review still counts and a late copy never does.
    """
    return stream.dropDuplicates(["_id"])


def review_load_rows(stream: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Load rows of the stream: one per distinct ``_id`` with a creation
    time, labelled with its own local day (late rows land in their day)."""
    rows = unique_reviews(stream).where(F.col("ctime").isNotNull())
    return rows.select(*keep, "review_id", decode_media_id(F.col("_id"), F.col("review_id")).alias("media_id"),
                       F.col("content").alias("comment_detail"),
                       local_day(F.col("ctime")).alias("day"))


def start_review_load(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                      files_per_day: int = 4):
    """Append the load rows to ``output`` partitioned by day (exactly once).

    Rows are routed to writers by (day, a hash of the review id modulo
    ``files_per_day``), so each micro-batch writes at most ``files_per_day``
    files per day however many shuffle partitions the dedupe state uses,
    and a busy day is still written by several tasks. Size it to the batch
    volume of one day divided by the wanted file size.
    """
    rows = review_load_rows(stream.withColumn(
        "_writer", F.pmod(F.xxhash64("_id"), F.lit(files_per_day))), keep=["_writer"])
    rows = rows.repartition("day", "_writer").drop("_writer")
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .partitionBy("day").option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_word_log(stream: DataFrame, vocab: Vocabulary | JoinVocabulary, output: str, checkpoint: str,
                   available_now: bool = True):
    """Write the word counts of each micro-batch's new reviews into ``output/batch=N``.

    Batches are segmented like tables, so a lexicon of any size works.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = word_counts(batch.sparkSession, short_review_text(batch), vocab, ["media_id"])
        counts.write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")

    writer = unique_reviews(stream).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_word_log(spark: SparkSession, output: str) -> DataFrame:
    """``media_id, word, word_num`` over all batches; no rows before the first one."""
    schema = "media_id long, word string, word_num long"
    if not fs.list_dirs(spark, output):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output).groupBy("media_id", "word").agg(F.sum("word_num").alias("word_num"))


def hourly_review_counts(stream: DataFrame) -> DataFrame:
    """Reviews per media item and tumbling hour of ``ctime`` (no watermark,
    so late rows still count)."""
    rows = (unique_reviews(stream).where(F.col("ctime").isNotNull())
            .select(decode_media_id(F.col("_id"), F.col("review_id")).alias("media_id"),
                    F.col("ctime").cast("long").alias("t"))
            .where(F.col("media_id").isNotNull()))
    start = F.col("t") - F.pmod(F.col("t"), F.lit(3600))
    return rows.groupBy("media_id", start.alias("window_start")).agg(F.count("*").alias("reviews"))


def start_update_log(counts: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Write each micro-batch's changed keys into ``output/batch=N``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_update_log(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """Current value per key: the row of the newest batch that wrote it."""
    if not fs.list_dirs(spark, output):
        raise FileNotFoundError(f"no batches under {output}")
    log = spark.read.parquet(output)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    newest = F.max_by(F.struct(*values), F.col("batch"))
    return log.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[f"_v.{c}" for c in values])


# --------------------------------------------------------------------------
# Entry points over a folder of tables: run to the end of the input, read back

def streaming_short_review_ingest_job(spark: SparkSession, tables_dir: str,
                                      output: str | None = None,
                                      checkpoint: str | None = None) -> DataFrame:
    run = scratch_path(spark, "stream-load")
    output, checkpoint = output or f"{run}/table", checkpoint or f"{run}/checkpoint"
    q = start_review_load(read_short_review_stream(spark, source_path(spark, tables_dir, "short_reviews")),
                          output, checkpoint)
    q.awaitTermination()
    schema = "review_id long, media_id long, comment_detail string, day date"
    if not fs.exists(spark, output):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output)


def streaming_media_word_counts_job(spark: SparkSession, tables_dir: str,
                                    output: str | None = None, checkpoint: str | None = None,
                                    max_words: int = MAX_BROADCAST_WORDS) -> DataFrame:
    t = Tables(spark, tables_dir)
    vocab = build_vocabulary(t.word_lexicon, t.stop_words, max_words)
    run = scratch_path(spark, "stream-words")
    output, checkpoint = output or f"{run}/counts", checkpoint or f"{run}/checkpoint"
    stream = read_short_review_stream(spark, source_path(spark, tables_dir, "short_reviews"))
    q = start_word_log(stream, vocab, output, checkpoint)
    q.awaitTermination()
    return read_word_log(spark, output)


def streaming_hourly_review_counts_job(spark: SparkSession, tables_dir: str,
                                       output: str | None = None,
                                       checkpoint: str | None = None) -> DataFrame:
    run = scratch_path(spark, "stream-hourly")
    output, checkpoint = output or f"{run}/counts", checkpoint or f"{run}/checkpoint"
    stream = read_short_review_stream(spark, source_path(spark, tables_dir, "short_reviews"))
    q = start_update_log(hourly_review_counts(stream), output, checkpoint)
    q.awaitTermination()
    return read_update_log(spark, output, ["media_id", "window_start"])
