import datetime as dt
import os

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from reelscope.operators import segment
from reelscope.plans.catalog import site_id_crosswalk
from reelscope.plans.wordcloud import trending_words, word_cloud_trending_job
from reelscope.streaming import reviews as streaming
from tests.oracle import rows_of_spark


def test_trending_words_over_days_with_gaps(spark):
    day = lambda d: dt.date(2026, 6, d)
    # Made-up counts: day 1 has nothing before it, day 9 sees days 2 to 8, day 20 no day at all.
    rows = [(1, day(1), "ab", 4), (1, day(2), "ab", 1), (1, day(2), "cd", 3), (1, day(9), "ab", 1), (1, day(9), "ef", 1),
            (1, day(20), "ab", 5), (2, day(9), "ab", 1)]
    counts = spark.createDataFrame(rows, "media_id long, day date, word string, word_num long")
    got = [tuple(r) for r in trending_words(counts).orderBy("day", "rank").collect()]
    assert got == [(1, day(2), 1, "cd", 0.75, 0.0, 0.75),
                   (1, day(9), 1, "ef", 0.5, 0.0, 0.5), (1, day(9), 2, "ab", 0.5, 0.25, 0.25)]
    assert trending_words(counts, k=1).count() == 2
    assert trending_words(counts.limit(0)).count() == 0


def test_crosswalk_ignores_width_case_and_spacing(spark):
    # Made-up titles of one series as four sites write them.
    site = lambda rows, kind: spark.createDataFrame(rows, f"season_id {kind}, title string")
    stream = site([(1, "Moon 第2季"), (1, "Moon 第2季"), (2, "ＭＯＯＮ"), (3, None)], "long")
    portal = site([("p1", "moon第０２季 "), ("p2", "　"), ("p3", "第10季第12季第0季")], "string")
    video = site([("v1", "MOON第二季")], "string")
    ratings = spark.createDataFrame(
        [(7, "Moon", "Luna/月 第 2 季"), (8, "Moon", "x第3季/y第四季"), (9, "moon 第一季", "第五季"), (10, "Moon", None)],
        "season_id long, name string, alias string")
    got = sorted(tuple(r) for r in site_id_crosswalk(stream, portal, video, ratings).collect())
    assert got == sorted([
        ("stream", "1", "moon第二季", 4), ("stream", "2", "moon", 2), ("portal", "p1", "moon第二季", 4),
        ("portal", "p3", "第十季第十二季第零季", 1), ("video", "v1", "moon第二季", 4), ("ratings", "7", "moon第二季", 4),
        ("ratings", "8", "moon第四季", 1), ("ratings", "9", "moon第一季", 1), ("ratings", "10", "moon", 2)])


def test_streamed_words_do_not_depend_on_the_lexicon_bound(spark, sf0001):
    whole, joined = (sorted(rows_of_spark(streaming.streaming_media_word_counts_job(spark, sf0001, max_words=n)))
                     for n in (2_000_000, 10))
    assert whole and whole == joined


def test_stream_without_reviews(spark, sf0001, tmp_path):
    empty = spark.read.parquet(f"{sf0001}/short_reviews.parquet").limit(0)
    empty.write.parquet(str(tmp_path / "short_reviews.parquet"))
    for name in ("word_lexicon", "stop_words"):
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    loaded = streaming.streaming_short_review_ingest_job(spark, str(tmp_path))
    assert loaded.columns == ["review_id", "media_id", "comment_detail", "day"] and loaded.count() == 0
    assert streaming.streaming_media_word_counts_job(spark, str(tmp_path)).count() == 0
    assert word_cloud_trending_job(spark, str(tmp_path)).where(F.col("rank") > 0).count() == 0


def test_tokens_are_handed_on_before_all_texts_are_cut():
    vocab = segment.Vocabulary(frozenset(), (), frozenset())
    parts = list(segment.cut_batches(iter([pd.Series([f"word{i} x" for i in range(1_050)])]), vocab))
    assert max(map(len, parts)) <= segment.TEXTS_AT_ONCE
    assert [tokens for p in parts for tokens in p] == [[f"word{i}"] for i in range(1_050)]


def test_batches_become_strings_in_small_parts():
    texts = [f"word{i}" if i % 7 else None for i in range(1_050)]
    parts = list(segment.few_texts(iter([pa.array(texts), pa.array([], pa.string())])))
    assert max(map(len, parts)) <= segment.TEXTS_AT_ONCE
    assert [text for part in parts for text in part] == texts
