"""History of all four site catalogues: what each season was listed as, and when.

A version is one way to list a season: its title, region and genres. The history
holds a row for each run of crawl days on which a site listed a version.
Crawl days can be merged in any order and again: a day's listings replace
those it had before, and runs are cut or joined where that changes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.functions.timecols import to_date
from reelscope.session import scratch_path
from reelscope.sources import fs
from reelscope.sources.tables import Tables

VERSION = ["source", "season_id", "title", "region", "types"]
HISTORY_SCHEMA = ", ".join(f"{c} string" for c in VERSION) + ", valid_from date, valid_to date"
DAY_SCHEMA = "source string, day date"


def site_listings(stream: DataFrame, portal: DataFrame, video: DataFrame, ratings: DataFrame) -> DataFrame:
    """``source, season_id, title, region, types, day``: each day's distinct listings."""
    def listed(df: DataFrame, source: str, title: str = "title", region: bool = True) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.col("season_id").cast("string").alias("season_id"),
                         F.col(title).alias("title"), (F.col("region") if region else F.lit(None).cast("string")).alias("region"),
                         "types", F.col("create_date").alias("day"))

    sites = [listed(stream, "stream"), listed(portal, "portal"), listed(video, "video", region=False),
             listed(ratings, "ratings", "name")]
    return reduce(DataFrame.unionByName, sites).where("day is not null").distinct()


def merge_listings(history: DataFrame, days: DataFrame, listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The history and the crawl days (``source, day``) after ``listings`` replace
    those of their own sources and days.

    Rows of the history are cut only where they span a replaced day, which a
    new latest day never does.
    """
    fresh = listings.select("source", "day").distinct()
    merged_days = days.unionByName(fresh).distinct()
    # One row for each source, holding its crawl days in order.
    calendar = merged_days.groupBy("source").agg(F.sort_array(F.collect_list("day")).alias("days")) \
        .join(fresh.groupBy("source").agg(F.collect_list("day").alias("fresh")), "source", "left") \
        .join(days.groupBy("source").agg(F.max("day").alias("latest")), "source", "left") \
        .withColumn("fresh", F.coalesce("fresh", F.array().cast("array<date>")))
    known = history.join(F.broadcast(calendar), "source").withColumn("valid_to", F.coalesce("valid_to", "latest"))
    within = lambda d: (d >= F.col("valid_from")) & (d <= F.col("valid_to"))
    touched = F.exists("fresh", within)
    cut = known.where(touched).withColumn("day", F.explode(F.array_except(F.filter("days", within), "fresh")))
    pieces = known.where(~touched).select(*VERSION, "valid_from", "valid_to") \
        .unionByName(cut.select(*VERSION, F.col("day").alias("valid_from"), F.col("day").alias("valid_to"))) \
        .unionByName(listings.select(*VERSION, F.col("day").alias("valid_from"), F.col("day").alias("valid_to")))

    placed = pieces.join(F.broadcast(calendar.select("source", "days")), "source") \
        .withColumn("first", F.array_position("days", F.col("valid_from"))) \
        .withColumn("last", F.array_position("days", F.col("valid_to"))) \
        .withColumn("latest", F.element_at("days", -1)).drop("days")
    version = Window.partitionBy(*VERSION).orderBy("valid_from")
    starts = F.coalesce(F.col("first") != F.lag("last").over(version) + 1, F.lit(True))
    runs = placed.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(version))
    valid_to = F.max("valid_to")
    merged = runs.groupBy(*VERSION, "run", "latest").agg(F.min("valid_from").alias("valid_from"), valid_to.alias("until")) \
        .select(*VERSION, "valid_from", F.when(F.col("until") < F.col("latest"), F.col("until")).alias("valid_to"))
    return merged, merged_days


def _versions(spark: SparkSession, location: str) -> list[str]:
    return [v for v in fs.list_dirs(spark, location) if v.startswith("version=")]


def _newest(spark: SparkSession, location: str) -> str | None:
    # The days are written last, so they mark a version as complete.
    done = [v for v in _versions(spark, location) if fs.exists(spark, f"{location}/{v}/days/_SUCCESS")]
    return f"{location}/{done[-1]}" if done else None


def read_season_history(spark: SparkSession, location: str) -> DataFrame:
    """The newest complete version of the published history; no rows before the first."""
    newest = _newest(spark, location)
    if newest is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{newest}/seasons")


def publish_listings(spark: SparkSession, listings: DataFrame, location: str) -> None:
    """Merge ``listings`` into the history at ``location``.

    Each merge writes a complete new version, and readers take the newest
    complete one, so a failed merge leaves the previous one in force.
    """
    newest = _newest(spark, location)
    days = spark.read.schema(DAY_SCHEMA).parquet(f"{newest}/days") if newest else spark.createDataFrame([], DAY_SCHEMA)
    merged, merged_days = merge_listings(read_season_history(spark, location), days, listings)
    number = 1 + max((int(v.split("=")[1]) for v in _versions(spark, location)), default=0)
    merged.write.parquet(f"{location}/version={number:08d}/seasons")
    merged_days.coalesce(1).write.parquet(f"{location}/version={number:08d}/days")


def season_history_job(spark: SparkSession, tables_dir: str, location: str | None = None, day=None) -> DataFrame:
    """Merge crawl day ``day`` (default: every day of the tables) into the
    history at ``location`` (default: a new one) and read it back."""
    t = Tables(spark, tables_dir)
    listings = site_listings(t.catalog_stream, t.catalog_portal, t.catalog_video, t.catalog_ratings)
    if day:
        listings = listings.where(F.col("day") == F.lit(to_date(day)))
    location = location or scratch_path(spark, "season_history")
    publish_listings(spark, listings, location)
    return read_season_history(spark, location)
