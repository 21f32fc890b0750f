"""The nightly word-cloud job, night by night, on a small table folder."""

import datetime as dt
import os

from pyspark.sql import functions as F

from reelscope.operators.segment import build_vocabulary
from reelscope.plans import cloud_refresh, reviews
from reelscope.sources.tables import Tables
from tests.conftest import data_root
from tests.oracle import rows_of_spark


def test_a_rerun_changes_nothing_and_nights_add_up(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    t = Tables(spark, folder)
    last = reviews.latest_local_day(t.short_reviews)
    day, whole, nightly = last - dt.timedelta(days=1), str(tmp_path / "whole"), str(tmp_path / "nightly")
    sources = (t.review_summaries, t.review_bodies, t.short_reviews, build_vocabulary(t.word_lexicon, t.stop_words))
    cloud_refresh.load_days(spark, *sources, whole, last - dt.timedelta(days=400), day)
    cloud_refresh.load_days(spark, *sources, nightly, last - dt.timedelta(days=400), day - dt.timedelta(days=1))

    def night():
        changes = cloud_refresh.word_cloud_refresh_job(spark, folder, day, nightly, "night_long", "night_short")
        return [sorted(rows_of_spark(df)) for df in (
            changes, spark.table("night_long"), spark.table("night_short"), cloud_refresh.read_counts(spark, nightly))]

    first = night()
    assert first[0] and first[1] and first[2]
    assert night() == first
    assert first[3] == sorted(rows_of_spark(cloud_refresh.read_counts(spark, whole)))
    shorts = cloud_refresh.clouds(cloud_refresh.read_counts(spark, whole).where(F.col("kind") == "short"))
    assert first[2] == sorted(rows_of_spark(shorts.drop("kind")))


def test_words_enter_and_leave(spark):
    # Made-up counts: "new" overtakes "b" on day 2, and the next day is not looked at.
    one, two, three = (dt.date(2026, 6, d) for d in (1, 2, 3))
    rows = [("long", one, 1, "a", 5), ("long", one, 1, "b", 2), ("long", two, 1, "new", 3), ("long", three, 1, "c", 9),
            ("short", one, 1, "a", 1), ("short", two, 2, "first", 1)]
    counts = spark.createDataFrame(rows, cloud_refresh.COUNT_SCHEMA)
    got = {tuple(r) for r in cloud_refresh.cloud_changes(counts, two, k=2).collect()}
    assert got == {("long", 1, "new", "added"), ("long", 1, "b", "removed"), ("short", 2, "first", "added")}
