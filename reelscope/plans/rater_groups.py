"""Groups of accounts that rate the same titles alike on the same days.

A mark is an item, a local day and a score. Two users agree on an item if they
share a mark of it, and they are linked if they agree on enough items, also in
proportion to all that the busier one rated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.functions.timecols import local_day
from reelscope.operators.graph import connected_components
from reelscope.operators.relational import require_columns
from reelscope.operators.similarity import pairs_sharing_terms
from reelscope.session import materialize
from reelscope.sources.tables import Tables

MIN_ITEMS = 2
MIN_SHARE = 0.25


def shared_marks(scores: DataFrame, min_items: int, min_share: float) -> DataFrame:
    """``mid, mark, items, need, marks, place``: the marks that a user shares with anyone.

    ``items`` counts all items that the user rated, ``need`` those that a partner
    must agree on at least, ``marks`` the rows of the user, and ``place`` numbers
    them from the mark with the fewest holders on.
    """
    mark = F.struct("media_id", local_day(F.col("ctime")).alias("day"), "score")
    rows = require_columns(scores, ["media_id", "mid", "score"]).select("mid", mark.alias("mark")).distinct()
    holders = rows.where("mark.day is not null").groupBy("mark").agg(F.count("*").alias("holders")).where("holders > 1")
    users = rows.groupBy("mid").agg(F.count_distinct("mark.media_id").alias("items")).where(F.col("items") >= min_items)
    need = F.greatest(F.lit(min_items), F.ceil(F.col("items") * min_share - 1e-9))
    user = Window.partitionBy("mid")
    return rows.join(holders, "mark").join(users, "mid").select(
        "mid", "mark", "items", need.alias("need"), F.count("*").over(user).alias("marks"),
        F.row_number().over(user.orderBy("holders", "mark")).alias("place"))


def agreed_items(scores: DataFrame, min_items: int = MIN_ITEMS, min_share: float = MIN_SHARE) -> DataFrame:
    """``id_a, id_b, media_id``: the items on which linked users agree, ``id_a < id_b``.

    Users who share ``need`` marks still share one after each leaves out the
    ``need - 1`` with most holders. Users without such a mark in common with
    anyone stay out of the search. Of the others, only pairs that share enough
    marks are written down, however many hold a popular one.
    """
    marks = materialize(shared_marks(scores, min_items, min_share))
    rare = marks.where(F.col("place") <= F.col("marks") - F.col("need") + 1)
    met = rare.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    users = rare.join(met, "mark", "left_semi").select("mid").distinct()
    own = materialize(marks.join(users, "mid", "left_semi").select("mid", "mark", "need"))
    found = pairs_sharing_terms(own, "mid", "mark", "need")
    a = own.select(F.col("mid").alias("id_a"), "mark", F.col("need").alias("a_need"))
    b = own.select(F.col("mid").alias("id_b"), "mark", F.col("need").alias("b_need"))
    both = found.join(a, "id_a").join(b, ["id_b", "mark"]).withColumn("need", F.greatest("a_need", "b_need"))
    agreed = materialize(both.select("id_a", "id_b", "need", "mark.media_id").distinct())
    linked = agreed.groupBy("id_a", "id_b", "need").agg(F.count("*").alias("n")).where("n >= need")
    return agreed.join(linked, ["id_a", "id_b"], "left_semi").select("id_a", "id_b", "media_id")


def coordinated_raters(scores: DataFrame, min_items: int = MIN_ITEMS, min_share: float = MIN_SHARE) -> DataFrame:
    """``mid, group_id, partners, items`` of every user with a link.

    The group is the connected component of the links, named by its smallest
    ``mid``; ``items`` counts those that the user agrees on with any partner.
    """
    agreed = materialize(agreed_items(scores, min_items, min_share))
    groups = connected_components(agreed.select("id_a", "id_b").distinct(), "id_a", "id_b")
    sides = agreed.select(F.col("id_a").alias("mid"), F.col("id_b").alias("partner"), "media_id") \
        .unionByName(agreed.select(F.col("id_b").alias("mid"), F.col("id_a").alias("partner"), "media_id"))
    counts = sides.groupBy("mid").agg(F.count_distinct("partner").alias("partners"),
                                      F.count_distinct("media_id").alias("items"))
    return groups.withColumnsRenamed({"vertex": "mid", "component": "group_id"}).join(counts, "mid") \
        .select("mid", "group_id", "partners", "items")


def coordinated_raters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coordinated_raters(Tables(spark, tables_dir).review_scores)
