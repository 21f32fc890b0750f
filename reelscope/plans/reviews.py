"""Incremental loads of review documents into day-partitioned tables, and
the audits and validations around them.

Long reviews arrive as two document sets: a summary per review (its id and
creation time) and the body. A daily load takes the summaries created in a
time window, by default the local (UTC+8) day before the run date, and
loads the bodies whose id matches. Short reviews carry their own creation
time and a composite id (media id followed by review id) from which the
media id is decoded. Each load fills the ``day`` partition of the day
before the run, replacing it, so reruns are idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions.ids import decode_media_id, parse_decimal_id, suffix_matches
from reelscope.functions.text import is_blank
from reelscope.functions.timecols import (ctime_in_window, local_day, local_day_start_ms,
                                          local_midnight_ms, local_today, to_date)
from reelscope.session import scratch_path
from reelscope.sources import fs
from reelscope.sources.tables import Tables
from reelscope.sources.warehouse import (create_partitioned_table, new_table, publish,
                                         write_dynamic_partitions, write_partition)

LOAD_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("media_id", T.LongType()),
    T.StructField("comment_detail", T.StringType()),
    T.StructField("day", T.DateType()),
])


# --------------------------------------------------------------------------
# Windows and defaults

def default_window(run_date: dt.date) -> tuple[int, int]:
    """[local midnight of D-1, local midnight of D) in epoch milliseconds."""
    return (local_midnight_ms(run_date - dt.timedelta(days=1)), local_midnight_ms(run_date))


def resolve_window(run_date, since_ms: int | None, until_ms: int | None,
                   bounded: bool = True) -> tuple[dt.date, int, int | None]:
    """Run date (default: today in UTC+8) and the window of the daily load.

    ``since_ms`` overrides the start. ``until_ms`` defaults to the run date's
    local midnight; ``bounded=False`` leaves the window open-ended.
    """
    d = to_date(run_date) if run_date is not None else local_today()
    lo, hi = default_window(d)
    if since_ms is not None:
        lo = since_ms
    if until_ms is not None:
        hi = until_ms
    elif not bounded:
        hi = None
    return d, lo, hi


def latest_local_day(df: DataFrame, ctime: str = "ctime") -> dt.date | None:
    """The local day of the newest creation time (one scalar to the driver)."""
    row = df.select(F.max(ctime).alias("m")).first()
    if row is None or row["m"] is None:
        return None
    return dt.date(1970, 1, 1) + dt.timedelta(days=(int(row["m"]) + 8 * 3600) // 86400)


def replay_run_date(df: DataFrame) -> dt.date:
    """The run date whose daily window is the last complete local day of the
    input: the day before its newest day, which may still be filling."""
    return latest_local_day(df) or local_today()


# --------------------------------------------------------------------------
# Transforms

def new_long_review_ids(summaries: DataFrame, since_ms: int,
                        until_ms: int | None = None) -> DataFrame:
    """Distinct parsed ids of summaries with ``since_ms <= ctime*1000 < until_ms``."""
    return (summaries.where(ctime_in_window(F.col("ctime"), since_ms, until_ms))
            .select(parse_decimal_id(F.col("_id")).alias("review_id"))
            .where(F.col("review_id").isNotNull())
            .distinct())


def long_review_load(summaries: DataFrame, bodies: DataFrame, run_date=None,
                     since_ms: int | None = None, until_ms: int | None = None) -> DataFrame:
    """Bodies whose parsed id is among the window's new summaries, day D-1.

    A semi join: each body appears at most once, and Spark broadcasts the id
    side only when its measured size allows, else shuffles both sides.
    """
    d, lo, hi = resolve_window(run_date, since_ms, until_ms)
    ids = new_long_review_ids(summaries, lo, hi).withColumnRenamed("review_id", "_key")
    keyed = bodies.select("review_id", "media_id", "comment_detail",
                          parse_decimal_id(F.col("_id")).alias("_key"))
    return (keyed.join(ids, "_key", "left_semi")
            .select("review_id", parse_decimal_id(F.col("media_id")).alias("media_id"),
                    "comment_detail", F.lit(d - dt.timedelta(days=1)).alias("day")))


def short_review_rows(reviews: DataFrame) -> DataFrame:
    """Short reviews with the decoded media id and the text as ``comment_detail``."""
    return reviews.select("review_id",
                          decode_media_id(F.col("_id"), F.col("review_id")).alias("media_id"),
                          F.col("content").alias("comment_detail"), "ctime")


def short_review_load(reviews: DataFrame, run_date=None, since_ms: int | None = None,
                      until_ms: int | None = None) -> DataFrame:
    """Short reviews created in the window, media id decoded, day D-1."""
    d, lo, hi = resolve_window(run_date, since_ms, until_ms)
    return (short_review_rows(reviews.where(ctime_in_window(F.col("ctime"), lo, hi)))
            .select("review_id", "media_id", "comment_detail",
                    F.lit(d - dt.timedelta(days=1)).alias("day")))


def orphan_review_bodies(bodies: DataFrame, summaries: DataFrame) -> DataFrame:
    """Bodies with no summary of the same parsed id (non-numeric ids never match)."""
    keys = (summaries.select(parse_decimal_id(F.col("_id")).alias("_key"))
            .where(F.col("_key").isNotNull()))
    return (bodies.select("_id", "review_id", "media_id",
                          parse_decimal_id(F.col("_id")).alias("_key"))
            .join(keys, "_key", "left_anti")
            .select("_id", "review_id", "media_id"))


def short_review_media_ids(reviews: DataFrame) -> DataFrame:
    return reviews.select("_id", "review_id",
                          decode_media_id(F.col("_id"), F.col("review_id")).alias("media_id"))


def review_local_day_start(reviews: DataFrame) -> DataFrame:
    start = local_day_start_ms(F.col("ctime"))
    return (reviews.where(F.col("ctime").isNotNull())
            .select("_id", "ctime", start.alias("day_start_ms"),
                    local_day_start_ms(F.col("ctime"), -1).alias("prev_day_start_ms"),
                    local_day(F.col("ctime")).alias("local_day")))


def _summary_days(summaries: DataFrame, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Distinct (parsed id, local day) of summaries with a creation time."""
    s = summaries.where(F.col("ctime").isNotNull())
    if days is not None:
        lo = local_midnight_ms(days[0])
        hi = local_midnight_ms(days[1] + dt.timedelta(days=1))
        s = s.where(ctime_in_window(F.col("ctime"), lo, hi))
    return (s.select(parse_decimal_id(F.col("_id")).alias("_key"),
                     local_day(F.col("ctime")).alias("day"))
            .where(F.col("_key").isNotNull()).distinct())


def long_rows_by_day(summaries: DataFrame, bodies: DataFrame,
                     days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Each body once per distinct local day of its matching summaries."""
    keyed = bodies.select("review_id", "media_id", "comment_detail",
                          parse_decimal_id(F.col("_id")).alias("_key"))
    return (keyed.join(_summary_days(summaries, days), "_key")
            .select("review_id", parse_decimal_id(F.col("media_id")).alias("media_id"),
                    "comment_detail", "day"))


def latest_bodies(bodies: DataFrame, recrawls: DataFrame) -> DataFrame:
    """One body per ``_id``: its recrawl fetched last (ties: the highest batch),
    else the row of ``bodies``.

    A recrawl counts whole, so a text that is null by now replaces an earlier
    one. Only recrawled bodies are grouped; all others pass by an anti join.
    """
    fields = ["review_id", "media_id", "comment_detail"]
    newest = (recrawls.groupBy("_id").agg(F.max(F.struct("fetched_at", "batch_id", *fields)).alias("b"))
              .select("_id", *[f"b.{name}" for name in fields]))
    return bodies.select("_id", *fields).join(recrawls.select("_id"), "_id", "left_anti").unionByName(newest)


def short_rows_by_day(reviews: DataFrame,
                      days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    r = reviews.where(F.col("ctime").isNotNull())
    if days is not None:
        lo = local_midnight_ms(days[0])
        hi = local_midnight_ms(days[1] + dt.timedelta(days=1))
        r = r.where(ctime_in_window(F.col("ctime"), lo, hi))
    return (short_review_rows(r)
            .select("review_id", "media_id", "comment_detail",
                    local_day(F.col("ctime")).alias("day")))


def review_backfill(summaries: DataFrame, bodies: DataFrame, reviews: DataFrame,
                    first_run_date, last_run_date) -> DataFrame:
    """All rows the daily loads of run dates first..last produce, in one pass.

    The run dates cover the local days first-1 .. last-1; each row keeps the
    day its load labels it with, and ``kind`` tells the two loads apart.
    """
    first, last = to_date(first_run_date), to_date(last_run_date)
    days = (first - dt.timedelta(days=1), last - dt.timedelta(days=1))
    longs = long_rows_by_day(summaries, bodies, days).select(F.lit("long").alias("kind"), "*")
    shorts = short_rows_by_day(reviews, days).select(F.lit("short").alias("kind"), "*")
    return longs.unionByName(shorts)


def review_partition_counts(summaries: DataFrame, bodies: DataFrame,
                            reviews: DataFrame) -> DataFrame:
    """Rows per (kind, local day) a full run of the daily loads produces."""
    longs = long_rows_by_day(summaries, bodies).groupBy("day").count()
    shorts = reviews.where(F.col("ctime").isNotNull()) \
        .groupBy(local_day(F.col("ctime")).alias("day")).count()
    return (longs.select(F.lit("long").alias("kind"), "day", F.col("count").alias("rows"))
            .unionByName(shorts.select(F.lit("short").alias("kind"), "day",
                                       F.col("count").alias("rows"))))


def export_review_partition(reviews: DataFrame, day) -> DataFrame:
    """The short-review rows of local day ``day`` (the load of run date day+1)."""
    return short_review_load(reviews, to_date(day) + dt.timedelta(days=1))


UPSERT_COLUMNS = ["review_id", "_id", "media_id", "ctime", "comment_detail", "fetched_at"]


def upsert_batch(reviews: DataFrame) -> DataFrame:
    """Short reviews in the shape of the upsert target."""
    return reviews.select("review_id", "_id",
                          decode_media_id(F.col("_id"), F.col("review_id")).alias("media_id"),
                          "ctime", F.col("content").alias("comment_detail"), "fetched_at")


def review_upsert(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """One row per review id: the latest ``fetched_at``, ties to the larger ``_id``.

    A max over a struct whose first fields are the ordering keys: the
    aggregate combines map-side, so a hot review id never gathers its rows
    in one task, and the result does not depend on batch order.
    """
    rows = batch if target is None else target.select(*UPSERT_COLUMNS).unionByName(batch)
    best = F.max(F.struct("fetched_at", "_id", "media_id", "ctime", "comment_detail"))
    return (rows.groupBy("review_id").agg(best.alias("b"))
            .select("review_id", "b._id", "b.media_id", "b.ctime", "b.comment_detail",
                    "b.fetched_at"))


# --------------------------------------------------------------------------
# Validation

def failed_checks() -> Column:
    """The names of the checks that a short review fails, as an array."""
    media = decode_media_id(F.col("_id"), F.col("review_id"))
    return F.array_compact(F.array(
        F.when(F.col("ctime").isNull(), F.lit("null_ctime")),
        F.when(is_blank(F.col("content")), F.lit("blank_content")),
        F.when(media.isNull(), F.lit("bad_media_id")),
        F.when(~suffix_matches(F.col("_id"), F.col("review_id")), F.lit("suffix_mismatch")),
    ))


def short_review_checks(reviews: DataFrame) -> DataFrame:
    """One row per (short review, failed check) with the check as ``reason``."""
    return reviews.select("_id", "review_id", F.explode(failed_checks()).alias("reason"))


def quarantined_reviews(reviews: DataFrame) -> DataFrame:
    return short_review_checks(reviews)


def passing_short_reviews(reviews: DataFrame) -> DataFrame:
    """Short reviews that pass every check (the rows a gated load receives)."""
    return reviews.where(F.size(failed_checks()) == 0)


def review_quality_report(summaries: DataFrame, bodies: DataFrame,
                          reviews: DataFrame) -> DataFrame:
    """Failing-row counts per (table, check), zeros included."""
    s_key = parse_decimal_id(F.col("_id"))
    body_keys = bodies.select(parse_decimal_id(F.col("_id")).alias("_key")) \
        .where(F.col("_key").isNotNull()).distinct().withColumn("_has", F.lit(True))
    summary_keys = summaries.select(parse_decimal_id(F.col("_id")).alias("_key")) \
        .where(F.col("_key").isNotNull()).distinct().withColumn("_has", F.lit(True))

    def count_if(cond):
        return F.count_if(cond)

    s = (summaries.withColumn("_key", s_key).join(body_keys, "_key", "left")
         .agg(count_if(F.col("_key").isNull()).alias("bad_id"),
              count_if(F.col("ctime").isNull()).alias("null_ctime"),
              count_if(F.col("_has").isNull()).alias("no_body")))
    b = (bodies.withColumn("_key", s_key).join(summary_keys, "_key", "left")
         .agg(count_if(F.col("_key").isNull()).alias("bad_id"),
              count_if(is_blank(F.col("comment_detail"))).alias("blank_text"),
              count_if(parse_decimal_id(F.col("media_id")).isNull()).alias("bad_media_id"),
              count_if(F.col("_has").isNull()).alias("no_summary")))
    r = reviews.agg(
        count_if(F.col("ctime").isNull()).alias("null_ctime"),
        count_if(is_blank(F.col("content"))).alias("blank_text"),
        count_if(decode_media_id(F.col("_id"), F.col("review_id")).isNull()).alias("bad_media_id"),
        count_if(~suffix_matches(F.col("_id"), F.col("review_id"))).alias("suffix_mismatch"))

    def unpivot(df: DataFrame, table: str) -> DataFrame:
        return (df.unpivot([], df.columns, "check", "rows")
                .select(F.lit(table).alias("table"), "check", "rows"))

    return (unpivot(s, "review_summaries").unionByName(unpivot(b, "review_bodies"))
            .unionByName(unpivot(r, "short_reviews")))


def late_short_reviews(reviews: DataFrame, max_delay_seconds: int = 86_400) -> DataFrame:
    """Short reviews crawled more than ``max_delay_seconds`` after creation."""
    delay = F.unix_seconds(F.col("fetched_at")) - F.col("ctime").cast("long")
    return (reviews.where(F.col("ctime").isNotNull())
            .select("_id", "review_id", delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > max_delay_seconds))


# --------------------------------------------------------------------------
# Writing jobs

def load_long_reviews(spark: SparkSession, summaries: DataFrame, bodies: DataFrame,
                      table: str, location: str, run_date=None, since_ms: int | None = None,
                      until_ms: int | None = None, mode: str = "overwrite") -> DataFrame:
    """The daily long-review load: create the table if absent and replace
    (or, with ``mode="append"``, add to) the partition ``day = D-1``."""
    d, _, _ = resolve_window(run_date, since_ms, until_ms)
    rows = long_review_load(summaries, bodies, d, since_ms, until_ms)
    create_partitioned_table(spark, table, LOAD_SCHEMA, location)
    write_partition(spark, rows, table, {"day": d - dt.timedelta(days=1)}, mode)
    return spark.table(table).where(F.col("day") == F.lit(d - dt.timedelta(days=1)))


def load_short_reviews(spark: SparkSession, reviews: DataFrame, table: str, location: str,
                       run_date=None, since_ms: int | None = None,
                       until_ms: int | None = None, mode: str = "overwrite") -> DataFrame:
    """The daily short-review load into partition ``day = D-1`` of ``table``."""
    d, _, _ = resolve_window(run_date, since_ms, until_ms)
    rows = short_review_load(reviews, d, since_ms, until_ms)
    create_partitioned_table(spark, table, LOAD_SCHEMA, location)
    write_partition(spark, rows, table, {"day": d - dt.timedelta(days=1)}, mode)
    return spark.table(table).where(F.col("day") == F.lit(d - dt.timedelta(days=1)))


def _finished_days(spark: SparkSession, markers: str) -> set[dt.date]:
    """Days that marker folders named ``days=<first>_<last>`` cover."""
    found = set()
    for name in fs.list_dirs(spark, markers):
        ends = [dt.date.fromisoformat(text) for text in name.split("=")[1].split("_")]
        found |= {ends[0] + dt.timedelta(days=i) for i in range((ends[-1] - ends[0]).days + 1)}
    return found


def fill_day_partitions(spark: SparkSession, rows_between: Callable[[dt.date, dt.date], DataFrame],
                        location: str, kinds: tuple[str, ...], first_run_date, last_run_date,
                        days_per_job: int, markers: str | None = None) -> list[dt.date]:
    """Replace the partitions (kind, day) of ``kinds`` that run dates first..last
    cover with the rows of ``rows_between(first, last)``, restartably.

    Days go in chunks of at most ``days_per_job``, one Spark job each. A marker
    folder under ``markers`` records each finished chunk; a restart skips its
    days and resumes at the first unfinished one. Without ``markers`` every day
    is written again. Partitions of other kinds and days stay as they are.
    Returns the days written by this call.
    """
    first, last = to_date(first_run_date), to_date(last_run_date)
    done = _finished_days(spark, markers) if markers else set()
    days = [first + dt.timedelta(days=i - 1) for i in range((last - first).days + 1)]
    chunks = []
    for day in days:
        if day in done:
            continue
        if chunks and len(chunks[-1]) < days_per_job and day - chunks[-1][-1] == dt.timedelta(days=1):
            chunks[-1].append(day)
        else:
            chunks.append([day])
    present = {(kind, name) for kind in kinds for name in fs.list_dirs(spark, f"{location}/kind={kind}")}
    for chunk in chunks:
        rows = rows_between(chunk[0] + dt.timedelta(days=1), chunk[-1] + dt.timedelta(days=1))
        write_dynamic_partitions(rows, location, ["kind", "day"])
        old = present & {(kind, f"day={day}") for kind in kinds for day in chunk}
        if old:
            # Partitions that an earlier load filled and that have no rows any more.
            filled = {(r["kind"], f"day={r['day']}") for r in rows.select("kind", "day").distinct().collect()}
            for kind, name in sorted(old - filled):
                rows.drop("kind", "day").limit(0).write.mode("overwrite").parquet(f"{location}/kind={kind}/{name}")
        if markers:
            fs.write_text(spark, f"{markers}/days={chunk[0]}_{chunk[-1]}/_SUCCESS", "")
    return [day for chunk in chunks for day in chunk]


def run_review_backfill(spark: SparkSession, summaries: DataFrame, bodies: DataFrame,
                        reviews: DataFrame, location: str, first_run_date, last_run_date,
                        days_per_job: int = 7) -> list[dt.date]:
    """Fill the partitions of both kinds under ``location`` for run dates
    first..last; finished days are marked under ``<location>/_done``."""
    return fill_day_partitions(
        spark, lambda first, last: review_backfill(summaries, bodies, reviews, first, last),
        location, ("long", "short"), first_run_date, last_run_date, days_per_job, f"{location}/_done")


def crawl_fingerprint(recrawls: DataFrame) -> str:
    """A name for the set of crawled bodies: batches that arrive again or in
    another order keep it, a body crawled anew changes it."""
    keys = recrawls.select("_id", "batch_id").distinct()
    row = keys.agg(F.hex(F.bit_xor(F.xxhash64("_id", "batch_id"))).alias("mix"), F.count("*").alias("n")).first()
    return f"{row['n']}-{row['mix'] or 0}"


def run_long_review_backfill(spark: SparkSession, summaries: DataFrame, bodies: DataFrame,
                             recrawls: DataFrame, location: str, first_run_date, last_run_date,
                             days_per_job: int = 7) -> list[dt.date]:
    """Replace the long-review partitions under ``location`` for run dates
    first..last with the newest crawled bodies.

    Finished days are marked per set of crawled bodies: a restart resumes at
    the first unfinished day, and new crawls start over at the first day.
    """
    newest = latest_bodies(bodies, recrawls)

    def rows_between(first: dt.date, last: dt.date) -> DataFrame:
        days = (first - dt.timedelta(days=1), last - dt.timedelta(days=1))
        return long_rows_by_day(summaries, newest, days).select(F.lit("long").alias("kind"), "*")

    return fill_day_partitions(spark, rows_between, location, ("long",), first_run_date, last_run_date,
                               days_per_job, f"{location}/_done_long/{crawl_fingerprint(recrawls)}")


def publish_review_partition(spark: SparkSession, reviews: DataFrame, day, path: str) -> DataFrame:
    """Replace the serving folder at ``path`` with local day ``day`` of short
    reviews (never appended) and return what reading it back gives."""
    return publish(export_review_partition(reviews, day), path)


def load_gated_short_reviews(spark: SparkSession, reviews: DataFrame, table: str, location: str,
                             quarantine_path: str, run_date=None) -> DataFrame:
    """The daily short-review load behind validation: rows failing any check
    go to the quarantine folder (one row per failed check, replaced per run
    day) and only rows passing every check enter the day partition."""
    d, lo, hi = resolve_window(run_date, None, None)
    window = reviews.where(ctime_in_window(F.col("ctime"), lo, hi))
    (short_review_checks(window).withColumn("day", F.lit(d - dt.timedelta(days=1)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(quarantine_path))
    return load_short_reviews(spark, passing_short_reviews(window), table, location, d)


def upsert_reviews(spark: SparkSession, batch: DataFrame, location: str) -> str:
    """Merge a batch of crawled short reviews into the versioned table at
    ``location`` and return the new version's folder.

    Each merge writes a complete new version (``version=N``) and marks it
    with ``_SUCCESS``; readers take the newest marked version, so a failed
    merge leaves the previous one in force.
    """
    versions = [v for v in fs.list_dirs(spark, location) if v.startswith("version=")
                and fs.exists(spark, f"{location}/{v}/_SUCCESS")]
    current = (spark.read.parquet(f"{location}/{versions[-1]}") if versions else None)
    # A failed merge can leave an unmarked folder behind, whose number stays taken.
    nxt = 1 + max((int(v.split("=")[1]) for v in fs.list_dirs(spark, location) if v.startswith("version=")), default=0)
    out = f"{location}/version={nxt:08d}"
    review_upsert(current, upsert_batch(batch)).write.mode("errorifexists").parquet(out)
    return out


def read_upserted(spark: SparkSession, location: str) -> DataFrame:
    versions = [v for v in fs.list_dirs(spark, location) if v.startswith("version=")
                and fs.exists(spark, f"{location}/{v}/_SUCCESS")]
    if not versions:
        raise FileNotFoundError(f"no committed version under {location}")
    return spark.read.parquet(f"{location}/{versions[-1]}")


# --------------------------------------------------------------------------
# Entry points over a folder of tables

def ingest_long_reviews_job(spark: SparkSession, tables_dir: str, run_date=None,
                            since_ms: int | None = None, until_ms: int | None = None,
                            table: str | None = None, location: str | None = None) -> DataFrame:
    """Load one day of long reviews into ``table`` at ``location`` (a new table
    by default) and return that day's partition. Without ``run_date`` it
    replays the last complete local day of the summaries (run date = their
    newest day)."""
    t = Tables(spark, tables_dir)
    d = to_date(run_date) if run_date else replay_run_date(t.review_summaries)
    new_name, new_folder = new_table(spark, "long_reviews")
    return load_long_reviews(spark, t.review_summaries, t.review_bodies, table or new_name,
                             location or new_folder, d, since_ms, until_ms)


def ingest_short_reviews_job(spark: SparkSession, tables_dir: str, run_date=None,
                             since_ms: int | None = None, until_ms: int | None = None,
                             table: str | None = None, location: str | None = None) -> DataFrame:
    """As ``ingest_long_reviews_job``, for short reviews."""
    t = Tables(spark, tables_dir)
    d = to_date(run_date) if run_date else replay_run_date(t.short_reviews)
    new_name, new_folder = new_table(spark, "short_reviews")
    return load_short_reviews(spark, t.short_reviews, table or new_name, location or new_folder,
                              d, since_ms, until_ms)


def new_long_review_ids_job(spark: SparkSession, tables_dir: str, since_ms: int | None = None,
                            until_ms: int | None = None) -> DataFrame:
    """Open-ended by default from the start of the last complete local day."""
    t = Tables(spark, tables_dir)
    if since_ms is None:
        since_ms = default_window(replay_run_date(t.review_summaries))[0]
    return new_long_review_ids(t.review_summaries, since_ms, until_ms)


def orphan_review_bodies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orphan_review_bodies(t.review_bodies, t.review_summaries)


def short_review_media_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return short_review_media_ids(Tables(spark, tables_dir).short_reviews)


def review_local_day_start_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_local_day_start(Tables(spark, tables_dir).short_reviews)


def review_partition_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return review_partition_counts(t.review_summaries, t.review_bodies, t.short_reviews)


def covering_run_dates(ctimes: DataFrame, first_run_date=None, last_run_date=None) -> tuple[dt.date, dt.date] | None:
    """First and last run date; by default they cover every local day of
    ``ctimes``. None if it has no time to take them from."""
    if first_run_date is None or last_run_date is None:
        row = ctimes.agg(F.min("ctime").alias("lo"), F.max("ctime").alias("hi")).first()
        if row["lo"] is None:
            return None
        base = dt.date(1970, 1, 1)
        first_run_date = first_run_date or base + dt.timedelta(days=(row["lo"] + 28800) // 86400 + 1)
        last_run_date = last_run_date or base + dt.timedelta(days=(row["hi"] + 28800) // 86400 + 1)
    return to_date(first_run_date), to_date(last_run_date)


def read_loaded_reviews(spark: SparkSession, location: str, first_run_date: dt.date,
                        last_run_date: dt.date) -> DataFrame:
    """The partitions under ``location`` that run dates first..last cover."""
    schema = T.StructType([T.StructField("kind", T.StringType()), *LOAD_SCHEMA])
    days = F.col("day").between(first_run_date - dt.timedelta(days=1), last_run_date - dt.timedelta(days=1))
    return spark.read.schema(schema).parquet(location).select(*schema.names).where(days)


def review_backfill_job(spark: SparkSession, tables_dir: str, first_run_date=None,
                        last_run_date=None, location: str | None = None,
                        days_per_job: int = 366) -> DataFrame:
    """Fill the day partitions at ``location`` (a new folder by default) and read
    them back. By default the run dates cover every local day present."""
    t = Tables(spark, tables_dir)
    dates = covering_run_dates(t.short_reviews.select("ctime").unionByName(t.review_summaries.select("ctime")),
                       first_run_date, last_run_date)
    if dates is None:
        return review_backfill(t.review_summaries, t.review_bodies, t.short_reviews, local_today(), local_today())
    location = location or scratch_path(spark, "review_backfill")
    run_review_backfill(spark, t.review_summaries, t.review_bodies, t.short_reviews, location, *dates, days_per_job)
    return read_loaded_reviews(spark, location, *dates)


def review_backfill_long_only_job(spark: SparkSession, tables_dir: str, first_run_date=None,
                                  last_run_date=None, location: str | None = None,
                                  days_per_job: int = 366) -> DataFrame:
    """Load the long reviews again after bodies were crawled anew, and read them back.

    ``location`` is the folder that ``review_backfill`` fills (a new one by
    default); its short reviews stay as loaded. By default the run dates cover
    every local day that has a summary.
    """
    t = Tables(spark, tables_dir)
    dates = covering_run_dates(t.review_summaries, first_run_date, last_run_date)
    if dates is None:
        return spark.createDataFrame([], LOAD_SCHEMA)
    location = location or scratch_path(spark, "long_review_backfill")
    run_long_review_backfill(spark, t.review_summaries, t.review_bodies, t.body_recrawls, location, *dates,
                             days_per_job)
    return read_loaded_reviews(spark, location, *dates).where("kind = 'long'").drop("kind")


def export_review_partition_job(spark: SparkSession, tables_dir: str, day=None,
                                path: str | None = None) -> DataFrame:
    """Publish one local day of short reviews; the last complete day by default."""
    t = Tables(spark, tables_dir)
    d = to_date(day) if day else replay_run_date(t.short_reviews) - dt.timedelta(days=1)
    return publish(export_review_partition(t.short_reviews, d), path, "review_partition")


def review_upsert_job(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Merge all short reviews as one batch into the versioned table at
    ``location`` (a new one by default) and read the table back."""
    location = location or scratch_path(spark, "reviews_by_id")
    return spark.read.parquet(upsert_reviews(spark, Tables(spark, tables_dir).short_reviews, location))


def review_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return review_quality_report(t.review_summaries, t.review_bodies, t.short_reviews)


def quarantined_reviews_job(spark: SparkSession, tables_dir: str, path: str | None = None,
                            loaded_path: str | None = None) -> DataFrame:
    """Load the short reviews that pass every check, by day, into ``loaded_path``
    and publish the failed checks of the others at ``path``."""
    reviews = Tables(spark, tables_dir).short_reviews
    publish(short_rows_by_day(passing_short_reviews(reviews)), loaded_path, "checked_reviews", ("day",))
    return publish(quarantined_reviews(reviews), path, "quarantined_reviews")


def late_short_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_short_reviews(Tables(spark, tables_dir).short_reviews)
