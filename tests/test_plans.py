"""Plan shapes: filters reach the scan, no all-pairs joins, no row-at-a-time Python."""

import os

from reelscope.operators.segment import build_vocabulary
from reelscope.plans import catalog, reviews, wordcloud
from reelscope.sources.tables import Tables
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def folder():
    return os.path.join(data_root(), "sf0.01")


def test_daily_window_is_pushed_to_the_scan(spark):
    p = plan(reviews.short_review_load(Tables(spark, folder()).short_reviews, "2026-06-20"))
    assert "PushedFilters: [IsNotNull(ctime), GreaterThanOrEqual(ctime," in p
    p = plan(catalog.stream_catalog_survivors_job(spark, folder(), "2026-06-28"))
    assert "EqualTo(create_date,2026-06-28)" in p


def test_projection_is_pruned(spark):
    p = plan(reviews.short_review_load(Tables(spark, folder()).short_reviews, "2026-06-20"))
    assert "fetched_at" not in p.split("ReadSchema")[1].split("\n")[0]


def test_segmentation_runs_in_arrow_batches(spark):
    t = Tables(spark, folder())
    loaded = reviews.short_rows_by_day(t.short_reviews)
    p = plan(wordcloud.word_cloud_from_loads(spark, loaded, build_vocabulary(t.word_lexicon, t.stop_words)))
    assert "ArrowEvalPython" in p and "BatchEvalPython" not in p
    assert "WindowGroupLimit" in p


def test_local_days_do_not_depend_on_the_session_zone(spark):
    from tests.oracle import rows_of_spark

    def run():
        return (sorted(rows_of_spark(reviews.review_partition_counts_job(spark, folder()))),
                sorted(rows_of_spark(reviews.ingest_short_reviews_job(spark, folder(), "2026-06-20"))))

    base = run()
    try:
        for zone in ("Asia/Shanghai", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert run() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
