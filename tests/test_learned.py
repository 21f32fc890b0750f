"""Outputs without a fixed answer: hashed, approximate, randomised and learned.

Each is checked against a brute-force computation, an exact bound, or a
held-out comparison on data the test builds.
"""

import itertools
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelscope.operators.similarity import dense_cosine_pairs
from reelscope.plans import ratings, wordcloud
from reelscope.sources.tables import Tables
from tests.conftest import data_root
from tests.oracle import rows_of_spark


def _t(spark, folder="sf0.01"):
    return Tables(spark, os.path.join(data_root(), folder))


def test_dense_cosine_blocks_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vecs = rng.normal(size=(60, 5))
    vecs[3] = 0.0  # a zero vector has no pairs
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id long, v array<double>")
    got = {(r.id_a, r.id_b): r.cos for r in dense_cosine_pairs(df, "id", "v", num_blocks=4).collect()}
    n = np.linalg.norm(vecs, axis=1)
    want = {}
    for i, j in itertools.permutations(range(60), 2):
        if n[i] > 0 and n[j] > 0:
            c = vecs[i] @ vecs[j] / (n[i] * n[j])
            if c > 0:
                want[(i, j)] = c
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_dense_pairs_of_an_item_stay_in_one_partition(spark):
    df = spark.createDataFrame([(i, [float(i % 7) - 3, float(i % 5), 1.0]) for i in range(200)], "id long, v array<double>")
    pairs = dense_cosine_pairs(df, "id", "v", num_blocks=8).withColumn("at", F.spark_partition_id())
    places = pairs.groupBy("id_a").agg(F.count_distinct("at").alias("n"))
    assert places.count() == 200 and places.where("n > 1").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_match_brute_force(spark, folder):
    path = os.path.join(data_root(), folder)
    got = {(r.id_a, r.id_b): r.jaccard for r in wordcloud.near_duplicate_reviews_job(spark, path).collect()}
    b = pd.read_parquet(os.path.join(path, "review_bodies.parquet"))
    b = b[b.comment_detail.notna() & (b.comment_detail.str.len() >= 5)]
    sh = {i: {t[j:j + 5] for j in range(len(t) - 4)} for i, t in zip(b._id, b.comment_detail)}
    want = {}
    for x, y in itertools.combinations(sorted(sh), 2):
        j = len(sh[x] & sh[y]) / len(sh[x] | sh[y])
        if j >= 0.8:
            want[(x, y)] = j
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_rating_split_share_and_repeatability(spark):
    r = ratings.distinct_ratings(_t(spark, "sf0.1").review_scores)
    s1 = ratings.rating_split(r)
    share = s1.where(F.col("split") == "test").count() / s1.count()
    assert s1.count() >= 10_000 and abs(share - 0.2) <= 0.01
    s2 = ratings.rating_split(r.repartition(5))
    assert sorted(rows_of_spark(s1)) == sorted(rows_of_spark(s2))
    other = ratings.rating_split(r, seed=7).where(F.col("split") == "test").count() / s1.count()
    assert abs(other - 0.2) <= 0.01


def _low_rank_ratings(spark, users=300, items=80, rank=2, density=0.3, seed=3):
    # Made-up ratings from a known low-rank model with a little noise.
    rng = np.random.default_rng(seed)
    U, V = rng.normal(size=(users, rank)), rng.normal(size=(items, rank))
    rows = []
    for u in range(users):
        for i in range(items):
            if rng.random() < density:
                rows.append((10_000 + i, 5_000_000_000 + u, float(U[u] @ V[i] + 5 + rng.normal(0, 0.1))))
    return spark.createDataFrame(rows, "media_id long, mid long, score double")


def test_als_beats_the_global_mean_on_low_rank_ratings(spark):
    r = _low_rank_ratings(spark)
    als = ratings.als_rating_rmse(r).first()
    base = ratings.global_mean_rmse(ratings.rating_split(r).where(F.col("split") == "test")).first()
    assert als.n > 0 and als.rmse < 0.5 * base.rmse


def test_recommendations_shape(spark):
    r = _low_rank_ratings(spark, users=50, items=30)
    recs = ratings.als_user_recommendations(r, k=10)
    per_user = recs.groupBy("mid").agg(F.count("*").alias("n"), F.countDistinct("media_id").alias("d"),
                                       F.min("rank").alias("lo"), F.max("rank").alias("hi")).collect()
    assert len(per_user) == 50 and all(x.n == x.d == 10 and x.lo == 1 and x.hi == 10 for x in per_user)
    subset = ratings.als_item_audiences(r, k=5, items=r.select("media_id").distinct().limit(3))
    assert subset.select("media_id").distinct().count() == 3 and subset.count() == 15


def test_approx_distinct_raters_within_five_percent(spark):
    scores = _t(spark, "sf0.1").review_scores
    est = {r.media_id: r.raters for r in ratings.approx_distinct_raters(scores).collect()}
    exact = {r.media_id: r.n for r in scores.where(F.col("media_id").isNotNull())
             .groupBy("media_id").agg(F.countDistinct("mid").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_length_quantiles_rank_error(spark):
    path = os.path.join(data_root(), "sf0.01")
    got = {r.media_id: r for r in wordcloud.approx_review_length_quantiles_job(spark, path).collect()}
    df = pd.read_parquet(os.path.join(path, "short_reviews.parquet"))
    df = df[df.content.notna()]
    rid = df.review_id.astype("Int64").astype(str)
    rest = [i[: len(i) - len(r)] if len(i) > len(r) else "" for i, r in zip(df._id, rid)]
    df = df.assign(media=[int(x) if x.isdigit() and x.isascii() else None for x in rest],
                   n=df.content.str.len())
    df = df[df.media.notna()]
    for media, g in df.groupby("media"):
        lens = np.sort(g.n.to_numpy())
        r = got[int(media)]
        assert r.n == len(lens)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = np.nonzero(lens == v)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * len(lens))) <= 0.01 * len(lens) + 1
