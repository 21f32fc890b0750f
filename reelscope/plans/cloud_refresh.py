"""The nightly text job: load a day of reviews, refresh both word clouds and
report what changed.

Under one folder the job keeps the loaded reviews and their word counts, both
partitioned by kind and day. A night segments the texts of its own day only;
the clouds are summed from the counts of all days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.ids import parse_decimal_id
from reelscope.functions.timecols import ctime_in_window, local_day, local_midnight_ms, to_date
from reelscope.operators.relational import top_k_per_group
from reelscope.operators.segment import Vocabulary, build_vocabulary
from reelscope.plans.reviews import covering_run_dates, fill_day_partitions, read_loaded_reviews, short_rows_by_day
from reelscope.plans.wordcloud import TOP_WORDS, word_counts
from reelscope.session import scratch_path
from reelscope.sources.tables import Tables
from reelscope.sources.warehouse import new_table, replace_table

KINDS = ("long", "short")
COUNT_SCHEMA = "kind string, day date, media_id long, word string, word_num long"
ONE_DAY = dt.timedelta(days=1)


def reviews_by_first_day(summaries: DataFrame, bodies: DataFrame, reviews: DataFrame, first: dt.date,
                         last: dt.date) -> DataFrame:
    """Reviews of both kinds whose local day is first..last. A long review
    belongs to the day of its earliest summary, so it is counted once."""
    in_days = ctime_in_window(F.col("ctime"), local_midnight_ms(first), local_midnight_ms(last + ONE_DAY))
    days = summaries.groupBy(parse_decimal_id(F.col("_id")).alias("_key")).agg(F.min("ctime").alias("ctime")) \
        .where(in_days).select("_key", local_day(F.col("ctime")).alias("day"))
    longs = bodies.withColumn("_key", parse_decimal_id(F.col("_id"))).join(days, "_key").select(
        F.lit("long").alias("kind"), "review_id", parse_decimal_id(F.col("media_id")).alias("media_id"),
        "comment_detail", "day")
    return longs.unionByName(short_rows_by_day(reviews, (first, last)).withColumn("kind", F.lit("short")))


def load_days(spark: SparkSession, summaries: DataFrame, bodies: DataFrame, reviews: DataFrame, vocab: Vocabulary,
              location: str, first: dt.date, last: dt.date) -> None:
    """Replace the loaded reviews and the word counts of local days first..last."""
    runs = (first + ONE_DAY, last + ONE_DAY)
    fill_day_partitions(
        spark, lambda lo, hi: reviews_by_first_day(summaries, bodies, reviews, lo - ONE_DAY, hi - ONE_DAY),
        f"{location}/reviews", KINDS, *runs, days_per_job=366)

    def counts(lo: dt.date, hi: dt.date) -> DataFrame:
        texts = read_loaded_reviews(spark, f"{location}/reviews", lo, hi).where("media_id is not null") \
            .withColumnRenamed("comment_detail", "text")
        return word_counts(spark, texts, vocab, ["kind", "day", "media_id"])

    fill_day_partitions(spark, counts, f"{location}/words", KINDS, *runs, days_per_job=366)


def read_counts(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(COUNT_SCHEMA).parquet(f"{location}/words")


def clouds(counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """(kind, media_id, word, word_num): the ``k`` most frequent words over all days."""
    sums = counts.groupBy("kind", "media_id", "word").agg(F.sum("word_num").alias("word_num"))
    return top_k_per_group(sums, ["kind", "media_id"], [F.desc("word_num"), F.asc("word")], k)


def cloud_changes(counts: DataFrame, day: dt.date, k: int = TOP_WORDS) -> DataFrame:
    """(kind, media_id, word, change): words that ``day`` brings into the cloud of
    all earlier days ('added') or pushes out of it ('removed').

    Only items with words on that day can change, so only they are compared.
    """
    keys = ["kind", "media_id", "word"]
    touched = counts.where(F.col("day") == F.lit(day)).select("kind", "media_id").distinct()
    until = counts.where(F.col("day") <= F.lit(day)).join(touched, ["kind", "media_id"], "left_semi")
    before = clouds(until.where(F.col("day") < F.lit(day)), k).select(*keys, F.lit(True).alias("before"))
    after = clouds(until, k).select(*keys, F.lit(True).alias("after"))
    return before.join(after, keys, "full").where("before is null or after is null") \
        .select(*keys, F.when(F.col("before").isNull(), "added").otherwise("removed").alias("change"))


def refresh_word_clouds(spark: SparkSession, location: str, day: dt.date, tables: dict[str, tuple[str, str]]) -> DataFrame:
    """Replace the serving table of each kind (``tables``: its name and folder)
    with the cloud of all loaded days, and return the changes of ``day``."""
    counts = read_counts(spark, location)
    for kind, (table, path) in tables.items():
        cloud = clouds(counts.where(F.col("kind") == kind)).select("media_id", "word", "word_num")
        replace_table(cloud, table, path)
    return cloud_changes(counts, day)


def word_cloud_refresh_job(spark: SparkSession, tables_dir: str, day=None, location: str | None = None,
                           long_table: str | None = None, short_table: str | None = None) -> DataFrame:
    """Load local day ``day`` into ``location``, publish both clouds and return the changes.

    Without ``location`` a new one is filled with every day of the input first.
    Without ``day`` the job reports on the day before the latest loaded one,
    since the latest may still be filling. Serving tables are new by default.
    """
    t = Tables(spark, tables_dir)
    vocab = build_vocabulary(t.word_lexicon, t.stop_words)
    dates = covering_run_dates(t.short_reviews.select("ctime").unionByName(t.review_summaries.select("ctime")))
    if dates is None:
        return spark.createDataFrame([], "kind string, media_id long, word string, change string")
    first, last = (d - ONE_DAY for d in dates)
    if location and day:
        first = last = to_date(day)
    location = location or scratch_path(spark, "word_clouds")
    load_days(spark, t.review_summaries, t.review_bodies, t.short_reviews, vocab, location, first, last)
    if day is None:
        loaded = read_loaded_reviews(spark, f"{location}/reviews", *dates)
        day = (loaded.agg(F.max("day")).first()[0] or last) - ONE_DAY
    names = {"long": (long_table, "word_cloud_long"), "short": (short_table, "word_cloud_short")}
    tables = {}
    for kind, (table, name) in names.items():
        new_name, path = new_table(spark, name)
        tables[kind] = (table or new_name, path)
    return refresh_word_clouds(spark, location, to_date(day), tables)
