"""How well recommendation methods predict which titles users rate next.

Ratings before a point in time are the history, the only thing that a method
sees. A user's targets are the items that they rate later for the first time.
Each method recommends every tested user the same number of items that the
user has not rated yet.

* ``popular``: the items that most users rated.
* ``neighbours``: items rated like the user's own, by summed cosine.
* ``factors``: the best predicted scores of the rating factorisation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.timecols import local_midnight_ms, to_date
from reelscope.operators.best_items import best_by_factors, best_by_neighbours
from reelscope.operators.relational import top_k
from reelscope.plans.ratings import fit_als, indexed_ratings, item_rating_neighbors
from reelscope.plans.reviews import latest_local_day
from reelscope.session import materialize
from reelscope.sources.tables import Tables

METHODS = ("popular", "neighbours", "factors")
TEST_DAYS = 7
TOP_ITEMS = 10


def later_targets(rated: DataFrame, history: DataFrame, since: int) -> DataFrame:
    """(mid, media_id) rated from ``since`` on by users with a history, and not in it."""
    later = rated.where(F.col("ctime") >= since).select("mid", "media_id").distinct()
    return later.join(history, ["mid", "media_id"], "left_anti").join(history.select("mid"), "mid", "left_semi")


def recommend_popular(own: DataFrame, history: DataFrame, k: int = TOP_ITEMS) -> DataFrame:
    """(mid, media_id, place): the ``k`` items with most raters that a user has not rated.

    A user who rated m items finds them among the k + m most popular ones, so
    only that many are ranked. Of these a user's list ends at place k plus the
    number of own items that stand before it.
    """
    longest = own.groupBy("mid").count().agg(F.max("count")).first()[0] or 0
    raters = history.groupBy("media_id").agg(F.count("*").alias("raters"))
    places = materialize(top_k(raters, [F.desc("raters"), F.asc("media_id")], k + longest, "place")
                         .select("media_id", F.col("place").cast("int")))
    own_places = own.join(places, "media_id").groupBy("mid").agg(F.sort_array(F.collect_list("place")).alias("p"))
    # An own item at index i (from 0) has place - 1 - i unrated items before it.
    passed = F.size(F.filter("p", lambda x, i: x - 1 - i < k))
    ends = own.select("mid").distinct().join(own_places, "mid", "left") \
        .select("mid", (F.coalesce(passed, F.lit(0)) + k).alias("end"))
    return ends.select("mid", F.explode(F.sequence(F.lit(1), "end")).alias("place")).join(places, "place") \
        .join(own, ["mid", "media_id"], "left_anti").select("mid", "media_id", "place")


def recommend_neighbours(own: DataFrame, ratings: DataFrame, popular: DataFrame, k: int = TOP_ITEMS,
                         neighbours: int = 50) -> DataFrame:
    """(mid, media_id): the ``k`` unrated items most like the user's own.

    Each own item adds the cosine of its closest ``neighbours``. Users whose
    items have too few get the most popular items after them.
    """
    return best_by_neighbours(own, item_rating_neighbors(ratings, neighbours), popular, k)


def recommend_by_factors(own: DataFrame, ratings: DataFrame, k: int = TOP_ITEMS) -> DataFrame:
    """(mid, media_id): the ``k`` unrated items with the best predicted score."""
    indexed = indexed_ratings(ratings)
    model = fit_als(indexed)
    users = own.groupBy("mid").agg(F.collect_list("media_id").alias("own")) \
        .join(indexed.select("mid", F.col("u").alias("id")).distinct(), "mid").join(model.userFactors, "id")
    items = model.itemFactors.join(indexed.select("media_id", F.col("i").alias("id")).distinct(), "id")
    return best_by_factors(materialize(users.select("mid", "features", "own")), items, k).select("mid", "media_id")


def recommendation_backtest(scores: DataFrame, since: int, k: int = TOP_ITEMS) -> DataFrame:
    """Per method: tested ``users``, ``hits`` (users with a target among their
    items) and ``recall`` (mean share of a user's targets, null without users).

    ``since`` is the epoch second at which the history ends. Rows without item,
    user or score are left out, repeated rows count once.
    """
    rated = scores.where("media_id is not null and mid is not null and score is not null")
    past = rated.where(F.col("ctime") < since)
    ratings = materialize(past.groupBy("media_id", "mid").agg(F.avg("score").alias("score")))
    history = ratings.select("mid", "media_id")
    targets = materialize(later_targets(rated, history, since))
    methods = scores.sparkSession.createDataFrame([(m,) for m in METHODS], "method string")
    if targets.isEmpty():
        zero = F.lit(0).cast("long")
        return methods.select("method", zero.alias("users"), zero.alias("hits"),
                              F.lit(None).cast("double").alias("recall"))
    own = materialize(history.join(targets.select("mid").distinct(), "mid", "left_semi"))
    popular = materialize(recommend_popular(own, history, k))
    lists = {"popular": popular.select("mid", "media_id"),
             "neighbours": recommend_neighbours(own, ratings, popular, k),
             "factors": recommend_by_factors(own, ratings, k)}
    found = reduce(DataFrame.unionByName, [
        targets.join(items, ["mid", "media_id"], "left_semi").select(F.lit(name).alias("method"), "mid")
        for name, items in lists.items()]).groupBy("method", "mid").agg(F.count("*").alias("found"))
    wanted = targets.groupBy("mid").agg(F.count("*").alias("wanted"))
    hits = found.join(wanted, "mid").groupBy("method") \
        .agg(F.count("*").alias("hits"), F.sum(F.col("found") / F.col("wanted")).alias("shares"))
    users = wanted.count()
    return methods.join(hits, "method", "left").select(
        "method", F.lit(users).cast("long").alias("users"), F.coalesce("hits", F.lit(0)).alias("hits"),
        (F.coalesce("shares", F.lit(0.0)) / users).alias("recall"))


def recommendation_backtest_job(spark: SparkSession, tables_dir: str, since_day=None) -> DataFrame:
    """Test on the ratings from local day ``since_day`` on, by default the last seven days."""
    scores = Tables(spark, tables_dir).review_scores
    if since_day is None:
        last = latest_local_day(scores.where("media_id is not null and mid is not null and score is not null"))
        since = 0 if last is None else local_midnight_ms(last) // 1000 - (TEST_DAYS - 1) * 86_400
    else:
        since = local_midnight_ms(to_date(since_day)) // 1000
    return recommendation_backtest(scores, since)
