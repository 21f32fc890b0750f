"""Word clouds and text statistics of reviews.

Short reviews carry the media id inside their composite id; long reviews
carry it as text. Review text is segmented into kept words (see
``reelscope.operators.segment``), counted per media item, and the ten most
frequent words per item feed the word-cloud serving table. The same counts
give TF-IDF vectors per media item for "items talked about alike".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.functions.ids import decode_media_id, parse_decimal_id
from reelscope.functions.text import code_points, is_blank
from reelscope.functions.timecols import local_day
from reelscope.operators.relational import top_k_per_group
from reelscope.operators.segment import Vocabulary, build_vocabulary, explode_tokens
from reelscope.operators.similarity import closest_items
from reelscope.plans.reviews import short_rows_by_day
from reelscope.session import materialize
from reelscope.sources.tables import Tables
from reelscope.sources.warehouse import publish

TOP_WORDS = 10


def short_review_text(reviews: DataFrame) -> DataFrame:
    """(media_id, text, ctime) of short reviews whose media id decodes."""
    return (reviews.select(decode_media_id(F.col("_id"), F.col("review_id")).alias("media_id"),
                           F.col("content").alias("text"), "ctime")
            .where(F.col("media_id").isNotNull() & F.col("text").isNotNull()))


def long_review_text(bodies: DataFrame) -> DataFrame:
    """(media_id, text) of long reviews whose media id parses."""
    return (bodies.select(parse_decimal_id(F.col("media_id")).alias("media_id"),
                          F.col("comment_detail").alias("text"))
            .where(F.col("media_id").isNotNull() & F.col("text").isNotNull()))


def word_counts(spark: SparkSession, texts: DataFrame, vocab: Vocabulary,
                keys: list[str]) -> DataFrame:
    """Occurrences per (keys, word); counts combine map-side before the shuffle."""
    words = explode_tokens(spark, texts, "text", vocab, keys)
    return words.groupBy(*keys, "word").agg(F.count("*").alias("word_num"))


def top_words(counts: DataFrame, keys: list[str], k: int = TOP_WORDS) -> DataFrame:
    """The k most frequent words per group, ties to the first word in code-point order."""
    return top_k_per_group(counts, keys, [F.col("word_num").desc(), F.col("word").asc()], k)


def review_tokens(spark: SparkSession, reviews: DataFrame, vocab: Vocabulary) -> DataFrame:
    return explode_tokens(spark, reviews.select("_id", F.col("content").alias("text")),
                          "text", vocab, ["_id"], with_position=True)


def media_term_weights(counts: DataFrame) -> DataFrame:
    """TF-IDF per (media_id, word): tf * ln((N + 1) / (df + 1)), N = media with a token."""
    n_media = counts.select(F.count_distinct("media_id")).scalar()
    df = counts.groupBy("word").agg(F.count("*").alias("df"))
    return (counts.join(df, "word")
            .select("media_id", "word",
                    (F.col("word_num") * F.log((n_media + 1) / (F.col("df") + 1))).alias("weight")))


def similar_media_by_review_words(counts: DataFrame, k: int = 10) -> DataFrame:
    # The counts feed N, the document frequencies and the weights: segment once.
    counts = materialize(counts)
    return closest_items(media_term_weights(counts), "media_id", "word", "weight", k).select(
        F.col("id_a").alias("media_id"), F.col("rank").cast("int"),
        F.col("id_b").alias("compare_media_id"), F.col("cos").alias("cos_sim"))


def daily_short_review_volume(reviews: DataFrame) -> DataFrame:
    media = decode_media_id(F.col("_id"), F.col("review_id"))
    return (reviews.where(F.col("ctime").isNotNull())
            .select(media.alias("media_id"), local_day(F.col("ctime")).alias("day"))
            .where(F.col("media_id").isNotNull())
            .groupBy("media_id", "day").agg(F.count("*").alias("reviews")))


def top_reviewed_media_per_day(reviews: DataFrame, k: int = 10) -> DataFrame:
    daily = daily_short_review_volume(reviews)
    ranked = top_k_per_group(daily, ["day"], [F.col("reviews").desc(), F.col("media_id").asc()],
                             k, rank_col="rank")
    return ranked.select("day", F.col("rank").cast("int"), "media_id", "reviews")


def duplicate_review_texts(reviews: DataFrame) -> DataFrame:
    """Texts posted verbatim at least twice; blank texts are ignored."""
    return (reviews.where(~is_blank(F.col("content")))
            .groupBy("content")
            .agg(F.count("*").alias("n_reviews"), F.min("review_id").alias("first_review_id"))
            .where(F.col("n_reviews") >= 2))


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of text length per media item.

    ``percentile_approx`` keeps a mergeable sketch per group, combined
    map-side, so a hot media item never needs all its lengths on one task.
    Its rank error is at most n / accuracy.
    """
    media = decode_media_id(F.col("_id"), F.col("review_id"))
    lengths = (reviews.where(F.col("content").isNotNull())
               .select(media.alias("media_id"), code_points(F.col("content")).alias("len"))
               .where(F.col("media_id").isNotNull()))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (lengths.groupBy("media_id").agg(F.count("*").alias("n"), q.alias("q"))
            .select("media_id", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def trending_words(counts: DataFrame, days: int = 7, k: int = TOP_WORDS) -> DataFrame:
    """Words whose share of an item's talk on a day rose most against the days before.

    ``counts`` holds ``media_id, day, word, word_num``. ``share`` is the word's
    part of the item's words on that day, ``week_share`` its part of all words
    in the ``days`` days before, 0 if it is absent there. Days may be missing;
    a day gives no rows if the item has no word in the days before it.
    """
    number = F.unix_date("day")
    before = lambda *keys: Window.partitionBy(*keys).orderBy(number).rangeBetween(-days, -1)
    totals = counts.groupBy("media_id", "day").agg(F.sum("word_num").alias("total")) \
        .withColumn("week_total", F.sum("total").over(before("media_id"))).where("week_total > 0")
    shares = counts.withColumn("week_num", F.coalesce(F.sum("word_num").over(before("media_id", "word")), F.lit(0))) \
        .join(totals, ["media_id", "day"]) \
        .select("media_id", "day", "word", (F.col("word_num") / F.col("total")).alias("share"),
                (F.col("week_num") / F.col("week_total")).alias("week_share")) \
        .withColumn("rise", F.round(F.col("share") - F.col("week_share"), 9)).where("rise > 0")
    return top_k_per_group(shares, ["media_id", "day"], [F.desc("rise"), F.asc("word")], k, "rank") \
        .select("media_id", "day", F.col("rank").cast("int"), "word", "share", "week_share", "rise")


# --------------------------------------------------------------------------
# Entry points over a folder of tables

def _vocab(t: Tables) -> Vocabulary:
    return build_vocabulary(t.word_lexicon, t.stop_words)


def word_cloud_short_job(spark: SparkSession, tables_dir: str, table: str | None = None,
                         path: str | None = None) -> DataFrame:
    """Publish the word cloud of the loaded short reviews at ``path``.

    ``table`` names the table that the daily loads fill. Without it, all days
    of short reviews are loaded into a new folder first; reviews without a
    creation time belong to no day and are left out, as in the daily loads.
    """
    t = Tables(spark, tables_dir)
    loaded = spark.table(table) if table else publish(
        short_rows_by_day(t.short_reviews), None, "loaded_short_reviews", ("day",))
    return publish(word_cloud_from_loads(spark, loaded, _vocab(t)), path, "word_cloud_short")


def word_cloud_long_job(spark: SparkSession, tables_dir: str, table: str | None = None,
                        path: str | None = None) -> DataFrame:
    """As ``word_cloud_short_job``, for long reviews. Without ``table`` every
    review body counts as loaded."""
    t = Tables(spark, tables_dir)
    loaded = spark.table(table) if table else publish(
        long_review_text(t.review_bodies).withColumnRenamed("text", "comment_detail"), None, "loaded_long_reviews")
    return publish(word_cloud_from_loads(spark, loaded, _vocab(t)), path, "word_cloud_long")


def media_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return word_counts(spark, short_review_text(t.short_reviews), _vocab(t), ["media_id"])


def _daily_word_counts(spark: SparkSession, t: Tables) -> DataFrame:
    texts = short_review_text(t.short_reviews).where(F.col("ctime").isNotNull()) \
        .withColumn("day", local_day(F.col("ctime")))
    return word_counts(spark, texts, _vocab(t), ["media_id", "day"])


def word_cloud_trending_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rising words for each media item and day of short reviews."""
    # The counts feed the totals and the words: segment once.
    return trending_words(materialize(_daily_word_counts(spark, Tables(spark, tables_dir))))


def word_cloud_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _daily_word_counts(spark, Tables(spark, tables_dir))
    return top_words(counts, ["media_id", "day"]).select("media_id", "day", "word", "word_num")


def review_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return review_tokens(spark, t.short_reviews, _vocab(t))


def similar_media_by_review_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    counts = word_counts(spark, short_review_text(t.short_reviews), _vocab(t), ["media_id"])
    return similar_media_by_review_words(counts)


def daily_short_review_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_short_review_volume(Tables(spark, tables_dir).short_reviews)


def top_reviewed_media_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_reviewed_media_per_day(Tables(spark, tables_dir).short_reviews)


def duplicate_review_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_review_texts(Tables(spark, tables_dir).short_reviews)


def approx_review_length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_review_length_quantiles(Tables(spark, tables_dir).short_reviews)


def near_duplicate_reviews(bodies: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of long reviews whose 5-code-point shingle sets have Jaccard >= threshold."""
    from reelscope.operators.minhash import near_duplicate_pairs

    return near_duplicate_pairs(bodies, "_id", "comment_detail", threshold)


def near_duplicate_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_reviews(Tables(spark, tables_dir).review_bodies)


def word_cloud_from_loads(spark: SparkSession, loaded: DataFrame, vocab: Vocabulary,
                          k: int = TOP_WORDS) -> DataFrame:
    """Word cloud over a loaded review table (``media_id``, ``comment_detail``,
    all ``day`` partitions), as the serving job reads it."""
    texts = (loaded.select("media_id", F.col("comment_detail").alias("text"))
             .where(F.col("media_id").isNotNull() & F.col("text").isNotNull()))
    return top_words(word_counts(spark, texts, vocab, ["media_id"]), ["media_id"], k) \
        .select("media_id", "word", "word_num")
