"""User ratings: the rating matrix, baselines, item-item similarity,
matrix factorisation (ALS), and rater activity.

Ratings come from long and short reviews as (item, user, score); the
matrix is their distinct complete triples. Matrix factorisation runs on
dense 32-bit indexes of the ids, so users above 2^31 are kept.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.operators.indexing import dense_index
from reelscope.operators.relational import top_k
from reelscope.operators.similarity import closest_items, dense_cosine_pairs
from reelscope.session import materialize
from reelscope.sources.tables import Tables
from reelscope.sources.warehouse import publish

SEED = 42
TEST_SHARE = 0.2
RANK, MAX_ITER, REG = 10, 5, 0.01
SESSION_GAP_SECONDS = 1_800
SESSION_BUCKET_SECONDS = 3_600


def distinct_ratings(scores: DataFrame) -> DataFrame:
    """Distinct complete (media_id, mid, score) triples of both review kinds."""
    return (scores.select("media_id", "mid", "score")
            .where(F.col("media_id").isNotNull() & F.col("mid").isNotNull()
                   & F.col("score").isNotNull())
            .distinct())


def split_key(seed: int):
    """A 32-bit key from the MD5 of the triple and the seed: the same on
    every run and partitioning."""
    text = F.concat_ws("|", F.col("media_id").cast("string"), F.col("mid").cast("string"),
                       F.col("score").cast("string"), F.lit(str(seed)))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def rating_split(ratings: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Each triple once, labelled 'train' or 'test' by a hash of triple and seed."""
    cut = int(round(test_share * 10_000))
    test = F.pmod(split_key(seed), F.lit(10_000)) < cut
    return ratings.withColumn("split", F.when(test, "test").otherwise("train"))


def global_mean_rmse(ratings: DataFrame) -> DataFrame:
    """RMSE of predicting the global mean: the population standard deviation."""
    return ratings.agg(F.count("*").alias("n"), F.avg("score").alias("mean_score"),
                       F.stddev_pop("score").alias("rmse"))


def item_rating_neighbors(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Top-k items by cosine of user-rating vectors (a user's value for an
    item is the mean of their distinct scores for it)."""
    values = ratings.groupBy("media_id", "mid").agg(F.avg("score").alias("value"))
    return closest_items(values, "media_id", "mid", "value", k).select(
        F.col("id_a").alias("media_id"), F.col("rank").cast("int"),
        F.col("id_b").alias("compare_media_id"), F.col("cos").alias("cos_sim"))


def media_review_stats(scores: DataFrame) -> DataFrame:
    rows = scores.distinct().where(F.col("media_id").isNotNull())
    return rows.groupBy("media_id").agg(
        F.count_distinct(F.when(F.col("kind") == "long", F.col("review_id"))).alias("n_long"),
        F.count_distinct(F.when(F.col("kind") == "short", F.col("review_id"))).alias("n_short"),
        F.count_distinct("mid").alias("n_raters"),
        F.avg("score").alias("avg_score"))


def top_reviewers(scores: DataFrame, k: int = 100) -> DataFrame:
    per_user = (scores.distinct().where(F.col("mid").isNotNull())
                .groupBy("mid").agg(F.count("*").alias("reviews"), F.avg("score").alias("avg_score")))
    ranked = top_k(per_user, [F.col("reviews").desc(), F.col("mid").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "mid", "reviews", "avg_score")


def user_review_sessions(scores: DataFrame, gap: int = SESSION_GAP_SECONDS,
                         bucket: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Runs of a user's ratings with gaps of at most ``gap`` seconds.

    Two phases keep heavy raters from landing on one task: sessions are
    first found inside (user, hour) buckets, then the per-bucket sessions
    (a few per active hour, however many ratings) are merged across bucket
    borders per user.
    """
    rows = (scores.distinct().where(F.col("mid").isNotNull() & F.col("ctime").isNotNull())
            .select("mid", F.col("ctime").cast("long").alias("t"))
            .withColumn("_h", F.floor(F.col("t") / F.lit(bucket))))
    w1 = Window.partitionBy("mid", "_h").orderBy("t")
    starts = (F.col("t") - F.lag("t").over(w1)) > gap
    local = (rows.withColumn("_new", F.coalesce(starts, F.lit(True)).cast("int"))
             .withColumn("_s", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("mid", "_h", "_s")
             .agg(F.min("t").alias("start"), F.max("t").alias("end"), F.count("*").alias("n")))
    w2 = Window.partitionBy("mid").orderBy("start", "end")
    joins = (F.col("start") - F.max("end").over(w2.rowsBetween(Window.unboundedPreceding, -1))) > gap
    merged = (local.withColumn("_new", F.coalesce(joins, F.lit(True)).cast("int"))
              .withColumn("_g", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0))))
    return merged.groupBy("mid", "_g").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("n").alias("reviews")).drop("_g")


def approx_distinct_raters(scores: DataFrame, log_registers: int = 14) -> DataFrame:
    """Distinct raters per item, estimated by a sketch for every item.

    Sketches merge before the shuffle, so a hot item never gathers its raters
    on one task. Small items take the sketch's sparse form, which is almost
    exact; with 2^14 registers the standard error of large ones is below 1%.
    """
    return scores.where(F.col("media_id").isNotNull()).groupBy("media_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("mid", F.lit(log_registers))).cast("double").alias("raters"))


# --------------------------------------------------------------------------
# Matrix factorisation

def indexed_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with 32-bit user and item indexes ``u`` and ``i``."""
    users = dense_index(ratings, "mid", "u")
    items = dense_index(ratings, "media_id", "i")
    # Fitting iterates over the ratings and the id maps are read again after it.
    return materialize(ratings.join(users, "mid").join(items, "media_id"))


def als(seed: int = SEED, rank: int = RANK, max_iter: int = MAX_ITER, reg: float = REG) -> ALS:
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="u", itemCol="i",
               ratingCol="score", coldStartStrategy="drop", seed=seed, nonnegative=False)


def fit_als(indexed: DataFrame, seed: int = SEED) -> ALSModel:
    blocks = max(10, indexed.count() // 1_000_000)
    return als(seed).setNumBlocks(blocks).fit(indexed)


def als_predictions(ratings: DataFrame, seed: int = SEED) -> DataFrame:
    """Predictions for held-out ratings; unseen users and items are dropped."""
    split = rating_split(indexed_ratings(ratings), seed)
    model = fit_als(split.where(F.col("split") == "train"), seed)
    test = split.where(F.col("split") == "test")
    return model.transform(test).select("media_id", "mid", "score",
                                        F.col("prediction").cast("double"))


def rmse(predictions: DataFrame, label: str = "score", prediction: str = "prediction") -> DataFrame:
    err = F.col(prediction) - F.col(label)
    return predictions.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count("*").alias("n"))


def als_rating_rmse(ratings: DataFrame, seed: int = SEED) -> DataFrame:
    return rmse(als_predictions(ratings, seed))


def als_item_factors(ratings: DataFrame, seed: int = SEED) -> DataFrame:
    """(media_id, features) of the factorisation fitted on all ratings."""
    indexed = indexed_ratings(ratings)
    model = fit_als(indexed, seed)
    items = indexed.select("media_id", "i").distinct()
    return model.itemFactors.join(items, model.itemFactors["id"] == items["i"]) \
        .select("media_id", "features")


def similar_by_ratings(ratings: DataFrame, seed: int = SEED, partitions: int | None = None) -> DataFrame:
    """Both directions of item pairs with positive cosine of item factors,
    compared block by block (no all-pairs join).

    The pairs are partitioned by ``media_id``, as after ``repartition(partitions, "media_id")``."""
    factors = als_item_factors(ratings, seed)
    pairs = dense_cosine_pairs(factors, "media_id", "features", min_score=0.0, num_blocks=partitions)
    return pairs.select(F.col("id_a").alias("media_id"), F.col("id_b").alias("compare_media_id"),
                        F.col("cos").alias("cos_sim"))


def als_user_recommendations(ratings: DataFrame, k: int = 10, users: DataFrame | None = None,
                             seed: int = SEED) -> DataFrame:
    """Top-k items per user, for all users or the users (``mid``) given."""
    indexed = indexed_ratings(ratings)
    model = fit_als(indexed, seed)
    umap = indexed.select("mid", "u").distinct()
    imap = indexed.select("media_id", "i").distinct()
    if users is None:
        recs = model.recommendForAllUsers(k)
    else:
        recs = model.recommendForUserSubset(users.join(umap, "mid").select("u"), k)
    flat = recs.select("u", F.posexplode("recommendations").alias("pos", "r"))
    return (flat.join(umap, "u").join(imap, F.col("r.i") == imap["i"])
            .select("mid", (F.col("pos") + 1).cast("int").alias("rank"), "media_id",
                    F.col("r.rating").cast("double").alias("predicted_score")))


def als_item_audiences(ratings: DataFrame, k: int = 10, items: DataFrame | None = None,
                       seed: int = SEED) -> DataFrame:
    """Top-k users per item, for all items or the items (``media_id``) given."""
    indexed = indexed_ratings(ratings)
    model = fit_als(indexed, seed)
    umap = indexed.select("mid", "u").distinct()
    imap = indexed.select("media_id", "i").distinct()
    if items is None:
        recs = model.recommendForAllItems(k)
    else:
        recs = model.recommendForItemSubset(items.join(imap, "media_id").select("i"), k)
    flat = recs.select("i", F.posexplode("recommendations").alias("pos", "r"))
    return (flat.join(imap, "i").join(umap, F.col("r.u") == umap["u"])
            .select("media_id", (F.col("pos") + 1).cast("int").alias("rank"), "mid",
                    F.col("r.rating").cast("double").alias("predicted_score")))


# --------------------------------------------------------------------------
# Entry points over a folder of tables

def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_ratings(Tables(spark, tables_dir).review_scores)


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).review_scores


def distinct_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ratings(spark, tables_dir)


def rating_split_job(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return rating_split(_ratings(spark, tables_dir), seed)


def global_mean_rmse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return global_mean_rmse(_ratings(spark, tables_dir))


def item_rating_neighbors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_rating_neighbors(_ratings(spark, tables_dir))


def media_review_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media_review_stats(_scores(spark, tables_dir))


def top_reviewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_reviewers(_scores(spark, tables_dir))


def user_review_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_review_sessions(_scores(spark, tables_dir))


def approx_distinct_raters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_raters(_scores(spark, tables_dir))


def als_rating_rmse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return als_rating_rmse(_ratings(spark, tables_dir))


def als_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return als_predictions(_ratings(spark, tables_dir))


def als_item_factors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return als_item_factors(_ratings(spark, tables_dir))


def similar_by_ratings_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish the pairs at ``path``, clustered by ``media_id``."""
    return publish(similar_by_ratings(_ratings(spark, tables_dir)), path, "similar_by_ratings")


def als_user_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return als_user_recommendations(_ratings(spark, tables_dir))


def als_item_audiences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return als_item_audiences(_ratings(spark, tables_dir))
