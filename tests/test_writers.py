"""Writes: partition replacement, restartable backfill, upserts, external tables."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelscope.plans import catalog, reviews, wordcloud
from reelscope.sources.tables import Tables
from reelscope.streaming import reviews as streaming
from tests.conftest import data_root
from tests.oracle import rows_of_spark


def _tables(spark, folder="sf0.01"):
    return Tables(spark, os.path.join(data_root(), folder))


def test_daily_load_replaces_only_its_partition(spark, tmp_path):
    t = _tables(spark)
    loc, name = str(tmp_path / "short"), "short_load_test"
    r1 = dt.date(2026, 6, 20)
    reviews.load_short_reviews(spark, t.short_reviews, name, loc, r1)
    reviews.load_short_reviews(spark, t.short_reviews, name, loc, r1 + dt.timedelta(days=1))
    first = sorted(rows_of_spark(spark.table(name)))
    again = reviews.load_short_reviews(spark, t.short_reviews, name, loc, r1)
    assert sorted(rows_of_spark(spark.table(name))) == first
    expected = reviews.short_review_load(t.short_reviews, r1)
    assert sorted(rows_of_spark(again.select(*expected.columns))) == sorted(rows_of_spark(expected))
    reviews.load_short_reviews(spark, t.short_reviews, name, loc, r1, mode="append")
    day = spark.table(name).where(F.col("day") == r1 - dt.timedelta(days=1)).count()
    assert day == 2 * expected.count()
    other = spark.table(name).where(F.col("day") == r1).count()
    assert other == reviews.short_review_load(t.short_reviews, r1 + dt.timedelta(days=1)).count()


def test_long_load_with_window_override(spark, tmp_path):
    t = _tables(spark)
    run = dt.date(2026, 6, 15)
    since, _ = reviews.default_window(run - dt.timedelta(days=2))
    rows = reviews.load_long_reviews(spark, t.review_summaries, t.review_bodies, "long_load_test",
                                     str(tmp_path / "long"), run, since_ms=since)
    expected = reviews.long_review_load(t.review_summaries, t.review_bodies, run, since_ms=since)
    assert sorted(rows_of_spark(rows.select(*expected.columns))) == sorted(rows_of_spark(expected))
    assert rows.count() > 0


def test_backfill_resumes_and_matches_one_pass(spark, tmp_path):
    t = _tables(spark)
    loc = str(tmp_path / "backfill")
    first, last = dt.date(2026, 6, 10), dt.date(2026, 6, 20)
    done = reviews.run_review_backfill(spark, t.review_summaries, t.review_bodies, t.short_reviews,
                                       loc, first, dt.date(2026, 6, 14), days_per_job=2)
    assert len(done) == 5
    rest = reviews.run_review_backfill(spark, t.review_summaries, t.review_bodies, t.short_reviews,
                                       loc, first, last, days_per_job=4)
    assert rest == [d - dt.timedelta(days=1) for d in
                    (dt.date(2026, 6, 15) + dt.timedelta(days=i) for i in range(6))]
    written = spark.read.parquet(loc).select("kind", "review_id", "media_id", "comment_detail", "day")
    expected = reviews.review_backfill(t.review_summaries, t.review_bodies, t.short_reviews, first, last)
    assert sorted(rows_of_spark(written)) == sorted(rows_of_spark(expected))
    assert reviews.run_review_backfill(spark, t.review_summaries, t.review_bodies, t.short_reviews,
                                       loc, first, last) == []


def _bodies(spark, rows):
    return spark.createDataFrame(rows, "_id string, review_id long, media_id string, comment_detail string")


def _recrawls(spark, rows):
    return spark.createDataFrame(rows, "_id string, batch_id long, review_id long, media_id string, "
                                       "comment_detail string, fetched_at timestamp")


def test_long_backfill_takes_newest_bodies_and_leaves_short_reviews(spark, tmp_path):
    # All texts and times are made up for this test.
    noon = 1_780_286_400  # 2026-06-01 12:00 in UTC+8
    summaries = spark.createDataFrame([("1", noon), ("2", noon), ("3", noon + 86_400)], "_id string, ctime int")
    bodies = _bodies(spark, [("1", 1, "7", "first"), ("2", 2, "7", "kept"), ("3", 3, "8", "next day")])
    shorts = spark.createDataFrame([("79", 9, noon, "short")], "_id string, review_id long, ctime int, content string")
    dates, loc = (dt.date(2026, 6, 2), dt.date(2026, 6, 3)), str(tmp_path / "loads")
    reviews.run_review_backfill(spark, summaries, bodies, shorts, loc, *dates)
    short_files = sorted(os.listdir(f"{loc}/kind=short/day=2026-06-01"))
    t1, t2 = dt.datetime(2026, 6, 5), dt.datetime(2026, 6, 6)
    crawls = [("1", 5, 1, "7", "old", t1), ("1", 4, 1, "7", "tie", t2), ("1", 6, 1, "7", None, t2),
              ("3", 4, 3, None, "no media", t1)]

    def texts():
        rows = reviews.read_loaded_reviews(spark, loc, *dates).where("kind = 'long'").collect()
        return sorted((r["day"].day, r["review_id"], r["media_id"], r["comment_detail"]) for r in rows)

    expected = [(1, 1, 7, None), (1, 2, 7, "kept"), (2, 3, None, "no media")]
    run = lambda rows, s=summaries: reviews.run_long_review_backfill(
        spark, s, bodies, _recrawls(spark, rows), loc, *dates, days_per_job=1)
    assert run(crawls) == [dt.date(2026, 6, 1), dt.date(2026, 6, 2)] and texts() == expected
    # The same batches again, in another order: nothing is left to do.
    assert run(crawls[::-1] + crawls[:2]) == [] and texts() == expected
    # A new crawl starts over; a day that lost its only summary is emptied.
    newer = crawls + [("2", 7, 2, "7", "edited", t2)]
    assert len(run(newer, summaries.where("_id < '3'"))) == 2
    assert texts() == [(1, 1, 7, None), (1, 2, 7, "edited")]
    assert sorted(os.listdir(f"{loc}/kind=short/day=2026-06-01")) == short_files


def test_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    t = _tables(spark, "sf0.001")
    batch = t.short_reviews
    parts = batch.randomSplit([1.0, 1.0, 1.0], seed=7)
    random.Random(3).shuffle(parts)
    loc = str(tmp_path / "upsert")
    for p in parts:
        reviews.upsert_reviews(spark, p, loc)
    reviews.upsert_reviews(spark, batch, loc)
    merged = reviews.read_upserted(spark, loc).select(*reviews.UPSERT_COLUMNS)
    one = reviews.review_upsert(None, reviews.upsert_batch(batch))
    assert sorted(rows_of_spark(merged)) == sorted(rows_of_spark(one))
    assert merged.count() == merged.select("review_id").distinct().count()


def test_streaming_load_survives_restart_and_redelivery(spark, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    df = pq.read_table(os.path.join(data_root(), "sf0.001", "short_reviews.parquet"))
    half = df.num_rows // 2
    pq.write_table(df.slice(0, half), src / "part-0.parquet")
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    stream = streaming.read_short_review_stream(spark, str(src), files_per_trigger=1)
    streaming.start_review_load(stream, out, ckpt).awaitTermination()
    # A second file repeats some rows already delivered, as after a crawler restart.
    pq.write_table(pa.concat_tables([df.slice(half), df.slice(0, half // 2)]), src / "part-1.parquet")
    stream = streaming.read_short_review_stream(spark, str(src), files_per_trigger=1)
    streaming.start_review_load(stream, out, ckpt).awaitTermination()
    got = spark.read.parquet(out).select("review_id", "media_id", "comment_detail", "day")
    full = spark.read.parquet(os.path.join(data_root(), "sf0.001", "short_reviews.parquet"))
    expected = streaming.review_load_rows(full)
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(expected))


def test_export_replaces_serving_folder(spark, tmp_path):
    t = _tables(spark)
    path = str(tmp_path / "serving")
    reviews.publish_review_partition(spark, t.short_reviews, dt.date(2026, 6, 10), path)
    back = reviews.publish_review_partition(spark, t.short_reviews, dt.date(2026, 6, 11), path)
    expected = reviews.export_review_partition(t.short_reviews, dt.date(2026, 6, 11))
    assert sorted(rows_of_spark(back.select(*expected.columns))) == sorted(rows_of_spark(expected))


def test_gated_load_splits_failures_from_loaded_rows(spark, tmp_path):
    t = _tables(spark, "odd")
    run = dt.date(2026, 6, 20)
    loaded = reviews.load_gated_short_reviews(spark, t.short_reviews, "gated_test",
                                              str(tmp_path / "gated"), str(tmp_path / "quarantine"), run)
    lo, hi = reviews.default_window(run)
    window = t.short_reviews.where(reviews.ctime_in_window(F.col("ctime"), lo, hi))
    bad = reviews.short_review_checks(window)
    q = spark.read.parquet(str(tmp_path / "quarantine")).select("_id", "review_id", "reason")
    assert sorted(rows_of_spark(q)) == sorted(rows_of_spark(bad))
    assert loaded.count() == window.count() - bad.select("_id").distinct().count()
    assert loaded.join(bad.select("review_id"), "review_id", "left_semi").count() == 0


def test_word_cloud_from_loaded_table_equals_direct(spark, tmp_path):
    from reelscope.operators.segment import build_vocabulary
    t = _tables(spark)
    loc = str(tmp_path / "days")
    reviews.run_review_backfill(spark, t.review_summaries, t.review_bodies, t.short_reviews, loc,
                                "2025-01-01", "2026-07-02", days_per_job=600)
    loaded = spark.read.parquet(loc).where(F.col("kind") == "short")
    vocab = build_vocabulary(t.word_lexicon, t.stop_words)
    # The loads hold only reviews with a creation time.
    timed = wordcloud.short_review_text(t.short_reviews.where(F.col("ctime").isNotNull()))
    direct = wordcloud.top_words(wordcloud.word_counts(spark, timed, vocab, ["media_id"]),
                                 ["media_id"]).select("media_id", "word", "word_num")
    assert sorted(rows_of_spark(wordcloud.word_cloud_from_loads(spark, loaded, vocab))) == \
        sorted(rows_of_spark(direct))


def test_streaming_load_drops_redelivered_reviews(spark, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    df = pq.read_table(os.path.join(data_root(), "sf0.001", "short_reviews.parquet"))
    pq.write_table(pa.concat_tables([df, df.slice(0, 50)]), src / "part-0.parquet")
    out = str(tmp_path / "table")
    stream = streaming.read_short_review_stream(spark, str(src))
    streaming.start_review_load(stream, out, str(tmp_path / "ckpt")) \
        .awaitTermination()
    got = spark.read.parquet(out).select("review_id", "media_id", "comment_detail", "day")
    full = spark.read.parquet(os.path.join(data_root(), "sf0.001", "short_reviews.parquet"))
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(streaming.review_load_rows(full)))


def test_backfill_empties_a_day_that_an_unfinished_run_left(spark, tmp_path):
    t = _tables(spark)
    loc, day = str(tmp_path / "left"), dt.date(2026, 6, 12)
    rows = reviews.review_backfill(t.review_summaries, t.review_bodies, t.short_reviews, day, day)
    assert rows.where("kind = 'short'").count() > 0
    rows.write.partitionBy("kind", "day").parquet(loc)
    reviews.run_review_backfill(spark, t.review_summaries, t.review_bodies, t.short_reviews.limit(0), loc, day, day)
    left = spark.read.parquet(loc)
    assert left.where("kind = 'short'").count() == 0
    assert left.where("kind = 'long'").count() == rows.where("kind = 'long'").count()


@pytest.mark.parametrize("job, where", [
    (reviews.ingest_long_reviews_job, {"table": "rerun_long", "location": "a"}),
    (reviews.ingest_short_reviews_job, {"table": "rerun_short", "location": "a"}),
    (reviews.review_backfill_job, {"location": "a"}),
    (reviews.export_review_partition_job, {"path": "a"}),
    (reviews.review_upsert_job, {"location": "a"}),
    (reviews.quarantined_reviews_job, {"path": "a", "loaded_path": "b"}),
    (wordcloud.word_cloud_short_job, {"path": "a"}),
    (wordcloud.word_cloud_long_job, {"path": "a"}),
])
def test_publishing_twice_leaves_the_same_rows(spark, tmp_path, job, where):
    folder = os.path.join(data_root(), "sf0.001")
    where = {k: v if k == "table" else str(tmp_path / v) for k, v in where.items()}
    first = sorted(rows_of_spark(job(spark, folder, **where)), key=repr)
    assert first
    assert sorted(rows_of_spark(job(spark, folder, **where)), key=repr) == first


def test_catalog_jobs_replace_both_folders(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    paths = str(tmp_path / "merged"), str(tmp_path / "genres")
    first = [sorted(rows_of_spark(df), key=repr) for df in catalog.run_catalog_jobs(spark, folder, *paths)]
    again = [sorted(rows_of_spark(df), key=repr) for df in catalog.run_catalog_jobs(spark, folder, *paths)]
    assert first == again and all(first)
