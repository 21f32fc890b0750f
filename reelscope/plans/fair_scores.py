"""Title scores corrected for how lenient or harsh each title's raters are.

A rating is the overall mean plus an offset of its item and one of its user.
The offsets minimise the squared error plus ``penalty`` times their own squares,
so a title that few users rated stays near the mean. The user offsets follow
from those of the items, which leaves one linear equation per item. These are
solved by conjugate gradients: each step sends item values to the users
and back by two joins, and its result is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.plans.ratings import distinct_ratings
from reelscope.session import materialize
from reelscope.sources.tables import Tables

PENALTY = 10.0
# Largest error of a fair score that may be left.
TOLERANCE = 1e-8


def fair_title_scores(ratings: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """``media_id, raters, mean_score, fair_score`` of every rated item.

    ``ratings`` are distinct (media_id, mid, score) triples without nulls.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    pairs = materialize(ratings.groupBy("media_id", "mid").agg(F.count("*").alias("n"), F.sum("score").alias("total")))
    overall = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    pairs = pairs.withColumn("excess", F.col("total") - overall * F.col("n"))

    def through_users(rows: DataFrame, value) -> DataFrame:
        """(media_id, back): the users' damped means of ``value``, summed over each item's ratings."""
        users = rows.groupBy("mid").agg((F.sum(value) / (F.sum("n") + penalty)).alias("mean"))
        return pairs.join(users, "mid").groupBy("media_id").agg(F.sum(F.col("n") * F.col("mean")).alias("back"))

    items = pairs.groupBy("media_id").agg(F.count("*").alias("raters"), F.sum("n").alias("n"),
                                          F.sum("total").alias("total"), F.sum("excess").alias("excess"))
    left = F.col("excess") - F.col("back")
    state = materialize(items.join(through_users(pairs, F.col("excess")), "media_id").select(
        "media_id", "raters", (F.col("total") / F.col("n")).alias("mean_score"), (F.col("n") + penalty).alias("weight"),
        F.lit(0.0).alias("offset"), left.alias("left"), (left / (F.col("n") + penalty)).alias("direction")))

    # One pass through the users shrinks any vector at least by this factor, which bounds the error by what is left.
    most = [df.agg(F.max("n")).first()[0] or 0 for df in (items, pairs.groupBy("mid").agg(F.sum("n").alias("n")))]
    shrink = most[0] / (most[0] + penalty) * most[1] / (most[1] + penalty)
    size = F.sum(F.col("left") * F.col("left") / F.col("weight"))
    worst = F.max(F.abs(F.col("left") / F.col("weight")))
    before, error = state.agg(size, worst).first()
    while error and error > tolerance * (1 - shrink):
        sent = pairs.join(state.select("media_id", "direction"), "media_id")
        image = F.col("weight") * F.col("direction") - F.col("back")
        state = materialize(state.join(through_users(sent, F.col("n") * F.col("direction")), "media_id")
                            .withColumn("image", image).drop("back"))
        step = before / state.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        state = state.withColumn("offset", F.col("offset") + step * F.col("direction")) \
            .withColumn("left", F.col("left") - step * F.col("image")).drop("image")
        after, error = state.agg(size, worst).first()
        state = state.withColumn("direction", F.col("left") / F.col("weight") + after / before * F.col("direction"))
        before = after
    return state.select("media_id", "raters", "mean_score", (F.col("offset") + overall).alias("fair_score"))


def fair_title_scores_job(spark: SparkSession, tables_dir: str, penalty: float = PENALTY) -> DataFrame:
    return fair_title_scores(distinct_ratings(Tables(spark, tables_dir).review_scores), penalty)
