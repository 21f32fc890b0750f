"""The catalogue merge: four sites' daily crawl snapshots as one wide table
keyed by normalised season title, plus the genre table and audits.

Each site is cleaned on its own first: the snapshot of the run day, then a
site-specific survivor rule (smallest season id per raw title for site A,
largest crawl id per raw title among rows with region and views for site
B, every titled row for site C, largest season id per inferred-and-
normalised title among rated rows of the rating site). The cleaned
sources are reused by the merge and by the genre job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.functions.genres import json_object_names, json_strings, slash_pieces
from reelscope.functions.seasons import fold_text, infer_season, number_markers, with_normalized_title
from reelscope.functions.timecols import to_date
from reelscope.operators.relational import keep_extreme, top_k, union_distinct
from reelscope.sources.tables import Tables
from reelscope.sources.warehouse import publish

SOURCES = ("catalog_stream", "catalog_portal", "catalog_video", "catalog_ratings")


def snapshot(df: DataFrame, run_date) -> DataFrame:
    """Rows crawled on ``run_date``: an equality on the bare column, pushed to the scan."""
    return df.where(F.col("create_date") == F.lit(to_date(run_date)))


def stream_survivors(stream: DataFrame, run_date) -> DataFrame:
    day = snapshot(stream, run_date)
    kept = keep_extreme(day, "title", "season_id", "min")
    return with_normalized_title(kept, "title", "real_title").select("real_title", *stream.columns)


def portal_survivors(portal: DataFrame, run_date) -> DataFrame:
    day = snapshot(portal, run_date).where(F.col("region").isNotNull() & F.col("views").isNotNull())
    kept = keep_extreme(day, "title", "id", "max")
    return with_normalized_title(kept, "title", "real_title").select("real_title", *portal.columns)


def video_survivors(video: DataFrame, run_date) -> DataFrame:
    day = snapshot(video, run_date).where(F.col("title").isNotNull())
    return with_normalized_title(day, "title", "real_title").select("real_title", *video.columns)


def season_inferred_titles(ratings: DataFrame) -> DataFrame:
    return ratings.select("season_id", "create_date", "name", "alias",
                          infer_season(F.col("name"), F.col("alias")).alias("inferred"))


def rating_survivors(ratings: DataFrame, run_date) -> DataFrame:
    day = snapshot(ratings, run_date).where(F.col("rating_value").isNotNull())
    keyed = with_normalized_title(
        day.withColumn("_inferred", infer_season(F.col("name"), F.col("alias"))),
        "_inferred", "real_title")
    kept = keep_extreme(keyed, "real_title", "season_id", "max")
    return kept.select("real_title", *ratings.columns)


@dataclass
class CleanCatalogs:
    stream: DataFrame
    portal: DataFrame
    video: DataFrame
    ratings: DataFrame

    def persist(self) -> "CleanCatalogs":
        """Keep the cleaned sources for reuse by the merge and the genre job."""
        for df in (self.stream, self.portal, self.video, self.ratings):
            df.persist()
        return self


def clean_catalogs(stream: DataFrame, portal: DataFrame, video: DataFrame,
                   ratings: DataFrame, run_date) -> CleanCatalogs:
    return CleanCatalogs(stream_survivors(stream, run_date), portal_survivors(portal, run_date),
                         video_survivors(video, run_date), rating_survivors(ratings, run_date))


def catalog_titles(clean: CleanCatalogs, by_day: bool = False) -> DataFrame:
    """The merge spine: distinct normalised titles of all cleaned sources."""
    day = ["create_date"] if by_day else []
    return union_distinct(*(df.select(*day, F.col("real_title").alias("title"))
                            for df in (clean.ratings, clean.stream, clean.portal, clean.video)))


def merge_catalogs(clean: CleanCatalogs, by_day: bool = False) -> DataFrame:
    """Left-join each cleaned source to the spine on the normalised title
    (and the crawl day when ``by_day``).

    A title with several survivors in two sources gets every combination
    (repeats survive), as the per-source rules define.
    """
    day = ["create_date"] if by_day else []
    r = clean.ratings.select(*day,
        F.col("real_title").alias("title"), F.col("season_id").alias("ratings_season_id"),
        F.col("region").alias("ratings_region"), "duration", "lang", "rating_count",
        "rating_value", "date_published")
    s = clean.stream.select(
        *day, F.col("real_title").alias("title"), "media_id", "is_started", "is_finish", "total_ep",
        "status", "danmakus", F.col("views").alias("stream_views"), "favorites",
        F.col("score").alias("stream_score"), "count", "can_watch",
        F.col("region").alias("stream_region"))
    p = clean.portal.select(
        *day, F.col("real_title").alias("title"), F.col("season_id").alias("portal_season_id"),
        F.col("region").alias("portal_region"), "pub_year", F.col("score").alias("portal_score"),
        "mark_v", F.col("views").alias("portal_views"),
        F.col("update_info").alias("portal_update_info"))
    v = clean.video.select(
        *day, F.col("real_title").alias("title"), F.col("season_id").alias("video_season_id"),
        "pub_web", F.col("update_info").alias("video_update_info"), "screen_time",
        F.col("score").alias("video_score"))
    out = catalog_titles(clean, by_day)
    for side in (r, s, p, v):
        out = out.join(side, [*day, "title"], "left")
    return out


def _genre_rows(df: DataFrame, genres) -> DataFrame:
    return df.select(F.col("real_title").alias("title"), F.explode(genres).alias("types"))


def clean_catalog_history(stream: DataFrame, portal: DataFrame, video: DataFrame,
                          ratings: DataFrame) -> CleanCatalogs:
    """Every snapshot day cleaned at once: the survivor rules group by
    (crawl day, title), so one pass replaces a job per day."""
    st = keep_extreme(stream, F.struct("create_date", "title"), "season_id", "min")
    po = keep_extreme(portal.where(F.col("region").isNotNull() & F.col("views").isNotNull()),
                      F.struct("create_date", "title"), "id", "max")
    vi = video.where(F.col("title").isNotNull())
    ra = with_normalized_title(
        ratings.where(F.col("rating_value").isNotNull())
        .withColumn("_inferred", infer_season(F.col("name"), F.col("alias"))),
        "_inferred", "real_title")
    ra = keep_extreme(ra, F.struct("create_date", "real_title"), "season_id", "max")
    return CleanCatalogs(
        with_normalized_title(st, "title", "real_title").select("real_title", *stream.columns),
        with_normalized_title(po, "title", "real_title").select("real_title", *portal.columns),
        with_normalized_title(vi, "title", "real_title").select("real_title", *video.columns),
        ra.select("real_title", *ratings.columns))


def catalog_merge_history(stream: DataFrame, portal: DataFrame, video: DataFrame,
                          ratings: DataFrame) -> DataFrame:
    """The merged catalogue of every snapshot day, keyed by (create_date, title)."""
    return merge_catalogs(clean_catalog_history(stream, portal, video, ratings), by_day=True)


def catalog_genres(clean: CleanCatalogs) -> DataFrame:
    """Distinct (title, genre) over the cleaned sources, genres untrimmed."""
    return union_distinct(
        _genre_rows(clean.stream, json_object_names(F.col("types"))),
        _genre_rows(clean.portal, json_strings(F.col("types"))),
        _genre_rows(clean.video, slash_pieces(F.col("types"))),
        _genre_rows(clean.ratings, json_strings(F.col("types"))))


def genre_title_counts(clean: CleanCatalogs) -> DataFrame:
    return (catalog_genres(clean).where(F.col("types").isNotNull())
            .groupBy(F.col("types").alias("genre"))
            .agg(F.count_distinct("title").alias("titles")))


def title_source_coverage(clean: CleanCatalogs) -> DataFrame:
    """Which sites list each normalised title: one flag per site."""
    flags = []
    for name, df in (("in_stream", clean.stream), ("in_portal", clean.portal),
                     ("in_video", clean.video), ("in_ratings", clean.ratings)):
        flags.append(df.select(F.col("real_title").alias("title"), F.lit(name).alias("site")))
    present = flags[0].unionByName(flags[1]).unionByName(flags[2]).unionByName(flags[3])
    agg = present.groupBy("title").agg(
        *[F.max(F.col("site") == n).alias(n) for n in
          ("in_stream", "in_portal", "in_video", "in_ratings")])
    n = sum(F.col(c).cast("int") for c in ("in_stream", "in_portal", "in_video", "in_ratings"))
    return agg.withColumn("n_sources", n.cast("int"))


def normalized_titles(stream: DataFrame, portal: DataFrame, video: DataFrame,
                      ratings: DataFrame) -> DataFrame:
    raw = union_distinct(stream.select("title"), portal.select("title"), video.select("title"),
                         ratings.select(F.col("name").alias("title")))
    return with_normalized_title(raw.where(F.col("title").isNotNull()), "title", "normalized")


def catalog_preview(portal: DataFrame, run_date, k: int = 20) -> DataFrame:
    day = snapshot(portal, run_date)
    ranked = top_k(day.select("id", "title", "views"),
                   [F.col("views").desc_nulls_last(), F.col("id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "id", "title", "views")


def stream_genres(stream: DataFrame) -> DataFrame:
    return stream.select("season_id", F.explode(json_object_names(F.col("types"))).alias("genre")) \
        .distinct()


def portal_genres(portal: DataFrame) -> DataFrame:
    return portal.select("id", F.explode(json_strings(F.col("types"))).alias("genre")).distinct()


def video_genres(video: DataFrame) -> DataFrame:
    return video.select("season_id", F.explode(slash_pieces(F.col("types"))).alias("genre")) \
        .distinct()


def rating_site_genres(ratings: DataFrame) -> DataFrame:
    return ratings.select("season_id", F.explode(json_strings(F.col("types"))).alias("genre")) \
        .distinct()


def catalog_snapshot_diff(stream: DataFrame, run_date) -> DataFrame:
    """Seasons present on exactly one of D-1 and D, in one aggregation."""
    d = to_date(run_date)
    prev = d - dt.timedelta(days=1)
    two = stream.where(F.col("create_date").isin(prev, d))
    agg = two.groupBy("season_id").agg(
        F.max(F.col("create_date") == F.lit(d)).alias("on_d"),
        F.max(F.col("create_date") == F.lit(prev)).alias("on_prev"))
    return (agg.where(F.col("on_d") != F.col("on_prev"))
            .select("season_id", F.when(F.col("on_d"), "added").otherwise("removed")
                    .alias("change")))


def title_views_growth(stream: DataFrame) -> DataFrame:
    """Views per (season, snapshot day) and the change since the previous
    snapshot day of that season; the window holds one row per day."""
    daily = stream.groupBy("season_id", "create_date").agg(F.max("views").alias("views"))
    w = Window.partitionBy("season_id").orderBy("create_date")
    return (daily.withColumn("prev_date", F.lag("create_date").over(w))
            .withColumn("prev_views", F.lag("views").over(w))
            .withColumn("delta", F.col("views") - F.col("prev_views")))


def site_id_crosswalk(stream: DataFrame, portal: DataFrame, video: DataFrame, ratings: DataFrame) -> DataFrame:
    """``source, season_id, title_key, n_sources`` of every title that a site listed on any day.

    Keys ignore case, spacing and character width, and every season number is
    written as a Chinese numeral. ``n_sources`` counts the sites with the key.
    """
    def titles(df: DataFrame, source: str, title: str = "title", alias: str | None = None) -> DataFrame:
        other = F.col(alias) if alias else F.lit(None).cast("string")
        # Snapshots repeat most titles every day.
        return df.select(F.lit(source).alias("source"), F.col("season_id").cast("string").alias("season_id"),
                         F.col(title).alias("title"), other.alias("alias")).distinct()

    listed = titles(stream, "stream").unionByName(titles(portal, "portal")).unionByName(titles(video, "video")) \
        .unionByName(titles(ratings, "ratings", "name", "alias")).where(F.col("title").isNotNull()) \
        .withColumn("title", fold_text(F.col("title"))).withColumn("alias", fold_text(F.col("alias")))
    whole = F.replace(infer_season(F.col("title"), F.col("alias")), F.lit(" "), F.lit(""))
    keys = listed.select("source", "season_id", whole.alias("title")) \
        .select("source", "season_id", number_markers(F.col("title")).alias("title_key")) \
        .where("title_key != ''").distinct()
    counts = keys.groupBy("title_key").agg(F.count_distinct("source").cast("int").alias("n_sources"))
    return keys.join(counts, "title_key").select("source", "season_id", "title_key", "n_sources")


# --------------------------------------------------------------------------
# Entry points over a folder of tables

def latest_snapshot(*dfs: DataFrame) -> dt.date:
    """The newest crawl day among the given sources (one scalar to the driver)."""
    dates = [df.select("create_date") for df in dfs]
    allv = dates[0]
    for x in dates[1:]:
        allv = allv.unionByName(x)
    return allv.agg(F.max("create_date")).first()[0]


def _clean(spark: SparkSession, tables_dir: str, run_date) -> CleanCatalogs:
    t = Tables(spark, tables_dir)
    srcs = [t.catalog_stream, t.catalog_portal, t.catalog_video, t.catalog_ratings]
    d = to_date(run_date) if run_date else latest_snapshot(*srcs)
    return clean_catalogs(*srcs, d)


def merge_catalogs_job(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """The published catalogue of ``run_date`` (default: the newest crawl day)."""
    return run_catalog_jobs(spark, tables_dir, run_date=run_date)[0]


def catalog_merge_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog_merge_history(t.catalog_stream, t.catalog_portal, t.catalog_video,
                                 t.catalog_ratings)


def catalog_genres_job(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    return run_catalog_jobs(spark, tables_dir, run_date=run_date)[1]


def catalog_titles_job(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    return catalog_titles(_clean(spark, tables_dir, run_date))


def title_source_coverage_job(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    return title_source_coverage(_clean(spark, tables_dir, run_date))


def genre_title_counts_job(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    return genre_title_counts(_clean(spark, tables_dir, run_date))


def run_catalog_jobs(spark: SparkSession, tables_dir: str, merged_path: str | None = None,
                     genres_path: str | None = None, run_date=None) -> tuple[DataFrame, DataFrame]:
    """Replace the merged-catalogue and genre serving folders and read them
    back. The four sources are cleaned once and reused for both."""
    clean = _clean(spark, tables_dir, run_date).persist()
    try:
        return (publish(merge_catalogs(clean), merged_path, "merged_catalog"),
                publish(catalog_genres(clean), genres_path, "catalog_genres"))
    finally:
        for df in (clean.stream, clean.portal, clean.video, clean.ratings):
            df.unpersist()


def _one(spark, tables_dir, name, run_date):
    t = Tables(spark, tables_dir)
    df = getattr(t, name)
    return df, (to_date(run_date) if run_date else latest_snapshot(df))


def stream_catalog_survivors_job(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    df, d = _one(spark, tables_dir, "catalog_stream", run_date)
    return stream_survivors(df, d)


def portal_catalog_survivors_job(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    df, d = _one(spark, tables_dir, "catalog_portal", run_date)
    return portal_survivors(df, d)


def rating_catalog_survivors_job(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    df, d = _one(spark, tables_dir, "catalog_ratings", run_date)
    return rating_survivors(df, d)


def catalog_preview_job(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    df, d = _one(spark, tables_dir, "catalog_portal", run_date)
    return catalog_preview(df, d)


def catalog_snapshot_diff_job(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    df, d = _one(spark, tables_dir, "catalog_stream", run_date)
    return catalog_snapshot_diff(df, d)


def season_inferred_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_inferred_titles(Tables(spark, tables_dir).catalog_ratings)


def normalized_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return normalized_titles(t.catalog_stream, t.catalog_portal, t.catalog_video,
                             t.catalog_ratings)


def stream_genres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_genres(Tables(spark, tables_dir).catalog_stream)


def portal_genres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portal_genres(Tables(spark, tables_dir).catalog_portal)


def video_genres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_genres(Tables(spark, tables_dir).catalog_video)


def rating_site_genres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_site_genres(Tables(spark, tables_dir).catalog_ratings)


def title_views_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_views_growth(Tables(spark, tables_dir).catalog_stream)


def site_id_crosswalk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map the season ids of all four sites to common titles."""
    t = Tables(spark, tables_dir)
    return site_id_crosswalk(t.catalog_stream, t.catalog_portal, t.catalog_video, t.catalog_ratings)
