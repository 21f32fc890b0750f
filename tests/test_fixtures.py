"""Hand-derived cases: TF-IDF pairs, the catalogue merge, and segmentation."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from reelscope.operators.segment import build_vocabulary, cut_text, _runs_pattern
from reelscope.plans import catalog
from reelscope.plans.wordcloud import review_tokens

D = dt.date(2026, 6, 30)


def _catalogs(spark):
    stream = spark.createDataFrame(
        [(1, 10, "甲 第2季", D), (2, 11, "甲 第2季", D)],
        "season_id long, media_id long, title string, create_date date")
    for c, t in [("is_started", "int"), ("is_finish", "int"), ("total_ep", "int"), ("status", "int"),
                 ("danmakus", "long"), ("views", "long"), ("favorites", "long"), ("score", "double"),
                 ("count", "long"), ("can_watch", "int"), ("region", "string"), ("types", "string")]:
        stream = stream.withColumn(c, F.lit(None).cast(t))
    portal = spark.createDataFrame(
        [(5, "p5", "甲 第二季", "日本", 100, None, None, None, None, None, D),
         (6, "p6", "甲 第二季", "日本", None, None, None, None, None, None, D)],
        "id long, season_id string, title string, region string, views long, pub_year int, "
        "score double, mark_v string, update_info string, types string, create_date date")
    video = spark.createDataFrame(
        [("v1", "甲 第2季", None, None, None, None, None, D), ("v1", "甲 第2季", None, None, None, None, None, D),
         ("v2", "乙", "官方", None, None, 7.0, None, D), ("v3", None, None, None, None, None, None, D)],
        "season_id string, title string, pub_web string, update_info string, screen_time string, "
        "score double, types string, create_date date")
    ratings = spark.createDataFrame(
        [(1, 8, "甲", "第2季", 7.0, D), (2, 9, "甲", "第2季", 8.0, D), (3, 10, "丙", None, None, D)],
        "id long, season_id long, name string, alias string, rating_value double, create_date date")
    for c, t in [("region", "string"), ("duration", "string"), ("lang", "string"),
                 ("rating_count", "long"), ("date_published", "string"), ("types", "string")]:
        ratings = ratings.withColumn(c, F.lit(None).cast(t))
    return stream, portal, video, ratings


def test_merge_fixture(spark):
    clean = catalog.clean_catalogs(*_catalogs(spark), D)
    rows = sorted(catalog.merge_catalogs(clean).collect(), key=lambda r: (r.title, str(r.video_season_id)))
    assert [r.title for r in rows] == ["乙", "甲 第二季", "甲 第二季"]
    yi = rows[0]
    assert yi.video_season_id == "v2" and yi.pub_web == "官方" and yi.video_score == 7.0
    assert yi.ratings_season_id is None and yi.media_id is None and yi.portal_season_id is None
    for r in rows[1:]:
        assert r.ratings_season_id == 9 and r.media_id == 10 and r.portal_season_id == "p5"
        assert r.video_season_id == "v1"


def test_segmentation_fixture(spark):
    lexicon = spark.createDataFrame([("我们", "r"), ("喜欢", "v"), ("北京", "ns"), ("的", "u"),
                                     ("动画", "n"), ("好", "a")], "word string, pos string")
    stops = spark.createDataFrame([(" 的 ",), ("",)], "word string")
    vocab = build_vocabulary(lexicon.withColumn("freq", F.lit(1)), stops)
    assert cut_text("我们喜欢北京的动画，动画好。", vocab, _runs_pattern()) == ["喜欢", "动画", "动画"]
    reviews = spark.createDataFrame([("r1", "我们喜欢北京的动画，动画好。")], "_id string, content string")
    rows = [(r._id, r.seq, r.word) for r in review_tokens(spark, reviews, vocab).orderBy("seq").collect()]
    assert rows == [("r1", 1, "喜欢"), ("r1", 2, "动画"), ("r1", 3, "动画")]


def test_non_han_runs(spark):
    lexicon = spark.createDataFrame([("中文", "n", 1)], "word string, pos string, freq long")
    stops = spark.createDataFrame([("yyds",)], "word string")
    vocab = build_vocabulary(lexicon, stops)
    # Made-up text: a Latin run glued to Han, a stop word, a one-letter run and full-width digits.
    assert cut_text("abc中文字 yyds x １２😀ok", vocab, _runs_pattern()) == ["abc", "中文", "１２", "ok"]


def test_merge_history_equals_each_days_merge(spark):
    import os

    from reelscope.sources.tables import Tables
    from tests.conftest import data_root
    from tests.oracle import rows_of_spark

    t = Tables(spark, os.path.join(data_root(), "odd"))
    srcs = [t.catalog_stream, t.catalog_portal, t.catalog_video, t.catalog_ratings]
    history = catalog.catalog_merge_history(*srcs)
    for day in (dt.date(2026, 6, 24), dt.date(2026, 6, 30)):
        one = catalog.merge_catalogs(catalog.clean_catalogs(*srcs, day))
        got = history.where(F.col("create_date") == day).drop("create_date")
        assert sorted(rows_of_spark(got), key=str) == sorted(rows_of_spark(one), key=str)
    assert history.select("create_date").distinct().count() == 7


def test_sessions_across_hour_buckets(spark):
    from reelscope.plans.ratings import user_review_sessions

    # Made-up rating times: gaps of exactly 1,800 s join, 1,801 s split, and a
    # chain of short gaps runs across several hour buckets.
    times = [0, 1800, 3601, 3590 + 7200, 3610 + 7200, 3620 + 7200, 20000, 20000, 21801]
    rows = [(1, "short", 10, 5, 8.0, t) for t in times]
    rows += [(i, "short", 10, 6, 8.0, 100 + 1700 * i) for i in range(2, 12)]
    scores = spark.createDataFrame(rows, "review_id long, kind string, media_id long, mid long, "
                                         "score double, ctime int")
    got = sorted(tuple(r) for r in user_review_sessions(scores).collect())
    assert got == [(5, 0, 1800, 2), (5, 3601, 3601, 1), (5, 10790, 10820, 3), (5, 20000, 20000, 1),
                   (5, 21801, 21801, 1), (6, 3500, 18800, 10)]


def test_oversized_lexicon_segments_by_joins(spark):
    import os

    from reelscope.operators.segment import JoinVocabulary
    from reelscope.plans.wordcloud import review_tokens, short_review_text, top_words, word_counts
    from reelscope.sources.tables import Tables
    from tests.conftest import data_root
    from tests.oracle import rows_of_spark

    t = Tables(spark, os.path.join(data_root(), "odd"))
    small = build_vocabulary(t.word_lexicon, t.stop_words)
    joined = build_vocabulary(t.word_lexicon, t.stop_words, max_words=100)
    assert isinstance(joined, JoinVocabulary)
    texts = short_review_text(t.short_reviews)
    cloud = [sorted(rows_of_spark(top_words(word_counts(spark, texts, v, ["media_id"]), ["media_id"])))
             for v in (small, joined)]
    assert cloud[0] == cloud[1]
    toks = [sorted(rows_of_spark(review_tokens(spark, t.short_reviews, v))) for v in (small, joined)]
    assert toks[0] == toks[1]
