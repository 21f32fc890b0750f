"""Where series lose their audience: raters of a season who also rate the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.functions.seasons import fold_text, season_marker
from reelscope.plans.ratings import distinct_ratings
from reelscope.sources.tables import Tables


def series_seasons(stream: DataFrame) -> DataFrame:
    """``series, season, media_id``: the items of every season, from the titles of all days.

    A title without a season number is the first season of its series.
    """
    titles = stream.where("title is not null").select("media_id", "title").distinct() \
        .select("media_id", fold_text(F.col("title")).alias("title")).distinct() \
        .withColumn("marker", season_marker(F.col("title")))
    start = F.instr(F.col("title"), F.col("marker.text"))
    rest = F.overlay("title", F.lit(""), start, F.char_length("marker.text"))
    return titles.select(F.coalesce(rest, "title").alias("series"),
                         F.coalesce("marker.number", F.lit(1)).alias("season"), "media_id") \
        .where("series != ''").distinct()


def series_audience_flow(stream: DataFrame, ratings: DataFrame) -> DataFrame:
    """``series, season, next_season, raters, stayed, score_stayed, score_left`` of
    every season that a later one follows.

    A user counts once, with the mean of their scores for the season; those who
    rated the next season at any time stayed. ``ratings`` are distinct
    (media_id, mid, score) triples without nulls.
    """
    items = series_seasons(stream)
    following = F.lead("season").over(Window.partitionBy("series").orderBy("season"))
    seasons = items.select("series", "season").distinct().withColumn("next_season", following) \
        .where("next_season is not null")
    users = ratings.join(items, "media_id").groupBy("series", "season", "mid").agg(F.avg("score").alias("score"))
    later = users.select("series", F.col("season").alias("next_season"), "mid", F.lit(True).alias("stays"))
    return seasons.join(users, ["series", "season"], "left").join(later, ["series", "next_season", "mid"], "left") \
        .groupBy("series", "season", "next_season").agg(
            F.count("mid").alias("raters"), F.count("stays").alias("stayed"),
            F.avg(F.when(F.col("stays"), F.col("score"))).alias("score_stayed"),
            F.avg(F.when(F.col("stays").isNull(), F.col("score"))).alias("score_left"))


def series_audience_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return series_audience_flow(t.catalog_stream, distinct_ratings(t.review_scores))
