"""Serving tables of similar titles, and recommendations read from them.

Two tables hold directed pairs of items: media that users rate alike and
seasons that are tagged alike. Both are bucketed by the item they start from,
so the best partners of every item are found without moving the pairs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.relational import top_k_per_group
from reelscope.operators.similarity import dense_blocks
from reelscope.plans.ratings import distinct_ratings, similar_by_ratings
from reelscope.plans.tags import similar_by_embedding, tagged
from reelscope.sources.tables import Tables
from reelscope.sources.warehouse import new_table, write_bucketed

TOP_TITLES = 10
BUCKETS = 32


def publish_pair_table(spark: SparkSession, pairs: DataFrame, table: str, path: str,
                       buckets: int = BUCKETS, partitioned: bool = False) -> DataFrame:
    """Replace ``table`` at ``path`` with ``pairs``, one file for each bucket of
    the first column, and return the table. Choose ``buckets`` so that one
    bucket suits one task. Pairs that are ``partitioned`` by bucket already are
    written from where they are."""
    key = pairs.columns[0]
    write_bucketed(pairs if partitioned else pairs.repartition(buckets, key), table, key, buckets, path)
    return spark.table(table)


def publish_rating_pairs(spark: SparkSession, scores: DataFrame, table: str, path: str,
                         buckets: int | None = None) -> DataFrame:
    """Media pairs with a positive cosine of learned factors; none without ratings.

    An item has a pair with up to every other one, so ``buckets`` follow the
    number of items by default."""
    ratings = distinct_ratings(scores)
    items = ratings.select("media_id").distinct().count()
    buckets = buckets or max(BUCKETS, dense_blocks(items))
    if not items:
        pairs = spark.createDataFrame([], "media_id long, compare_media_id long, cos_sim double")
        return publish_pair_table(spark, pairs, table, path, buckets)
    return publish_pair_table(spark, similar_by_ratings(ratings, partitions=buckets), table, path, buckets, True)


def publish_tag_pairs(spark: SparkSession, items: DataFrame, table: str, path: str,
                      buckets: int = BUCKETS) -> DataFrame:
    """Season pairs with close vectors of learned tags; none without tags."""
    pairs = spark.createDataFrame([], "season_id long, compare_season_id long, euclidean_distance double") \
        if tagged(items).isEmpty() else similar_by_embedding(items)
    return publish_pair_table(spark, pairs, table, path, buckets)


def media_seasons(catalog: DataFrame) -> DataFrame:
    """The smallest season id of each media item, over all crawl days."""
    return catalog.where("media_id is not null and season_id is not null") \
        .groupBy("media_id").agg(F.min("season_id").alias("season_id"))


def _best(pairs: DataFrame, start: str, closeness: str, k: int) -> DataFrame:
    """The ``k`` closest ``compare_season_id`` of each ``start``, each once."""
    once = pairs.groupBy(start, "compare_season_id").agg(F.max(closeness).alias(closeness))
    return top_k_per_group(once, [start], [F.desc(closeness), F.asc("compare_season_id")], k, "rank")


def rating_recommendations(pairs: DataFrame, seasons: DataFrame, k: int = TOP_TITLES) -> DataFrame:
    """(season_id, rank, compare_season_id, score) from media pairs.

    Media without a season are left out. The best partners are taken for each
    media item first, in its bucket, and only those are gathered by season:
    several media can stand for the same season. If at most m do, the ``k``
    best seasons are among the ``k * m`` best media.
    """
    most = seasons.groupBy("season_id").count().agg(F.max("count")).first()[0] or 1
    others = seasons.select(F.col("media_id").alias("compare_media_id"), F.col("season_id").alias("compare_season_id"))
    named = pairs.join(others, "compare_media_id").join(seasons, "media_id") \
        .where("season_id <> compare_season_id").withColumnRenamed("cos_sim", "score")
    order = [F.desc("score"), F.asc("compare_season_id")]
    named = top_k_per_group(named, ["media_id"], order, k * most)
    by_media = _best(named, "media_id", "score", k).drop("rank").join(seasons, "media_id")
    return _best(by_media, "season_id", "score", k).select("season_id", "rank", "compare_season_id", "score")


def tag_recommendations(pairs: DataFrame, k: int = TOP_TITLES) -> DataFrame:
    """(season_id, rank, compare_season_id, score) from season pairs; the score
    is their distance, so lower is better."""
    near = pairs.where("season_id <> compare_season_id") \
        .select("season_id", "compare_season_id", (-F.col("euclidean_distance")).alias("near"))
    return _best(near, "season_id", "near", k) \
        .select("season_id", "rank", "compare_season_id", F.abs("near").alias("score"))


def title_recommendations_job(spark: SparkSession, tables_dir: str, rating_table: str | None = None,
                              rating_path: str | None = None, tag_table: str | None = None,
                              tag_path: str | None = None, buckets: int | None = None) -> DataFrame:
    """Publish both pair tables (new ones by default) and recommend from them."""
    t = Tables(spark, tables_dir)
    new_ratings, new_tags = new_table(spark, "rating_pairs"), new_table(spark, "tag_pairs")
    by_ratings = publish_rating_pairs(spark, t.review_scores, rating_table or new_ratings[0],
                                      rating_path or new_ratings[1], buckets)
    by_tags = publish_tag_pairs(spark, t.item_tags, tag_table or new_tags[0], tag_path or new_tags[1],
                                buckets or BUCKETS)
    found = {"ratings": rating_recommendations(by_ratings, media_seasons(t.catalog_stream)),
             "tags": tag_recommendations(by_tags)}
    rows = [df.select("season_id", F.lit(method).alias("method"), F.col("rank").cast("int"),
                      "compare_season_id", "score") for method, df in found.items()]
    return rows[0].unionByName(rows[1])
