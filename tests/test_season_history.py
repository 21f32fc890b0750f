"""Crawl days merged into the history in any order, and again, give the same history."""

import datetime as dt
import random

from reelscope.plans import season_history

LISTING_SCHEMA = "source string, season_id string, title string, region string, types string, day date"
DAYS = [dt.date(2026, 6, 1) + dt.timedelta(days=d) for d in (0, 1, 2, 5, 6, 9)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merge_order_and_repeats_do_not_matter(spark, tmp_path):
    rng = random.Random(4)
    rows = [(source, str(season), f"t{rng.randint(0, 1)}", rng.choice([None, "x"]), None, day)
            for source in ("stream", "video") for season in range(8) for day in DAYS if rng.random() < 0.8]
    listings = spark.createDataFrame(rows, LISTING_SCHEMA).distinct()
    season_history.publish_listings(spark, listings, f"{tmp_path}/once")
    expected = _rows(season_history.read_season_history(spark, f"{tmp_path}/once"))

    stale = spark.createDataFrame([("stream", "3", "outdated", None, None, DAYS[2])], LISTING_SCHEMA)
    season_history.publish_listings(spark, stale, f"{tmp_path}/days")
    for day in (DAYS[5], DAYS[2], DAYS[0], DAYS[3], DAYS[1], DAYS[4], DAYS[2]):
        season_history.publish_listings(spark, listings.where(listings["day"] == day), f"{tmp_path}/days")
    assert _rows(season_history.read_season_history(spark, f"{tmp_path}/days")) == expected

    for day in DAYS:
        valid = [r[:5] for r in expected if r[5] <= day and (r[6] is None or day <= r[6])]
        assert sorted(valid, key=str) == sorted({r[:5] for r in rows if r[5] == day}, key=str)


def test_days_without_a_crawl_do_not_end_a_run(spark, tmp_path):
    listed = lambda season, *days: [("stream", season, "t", None, None, DAYS[d]) for d in days]
    rows = listed("1", 0, 1, 2, 3) + listed("2", 0, 2, 3) + listed("3", 1)
    season_history.publish_listings(spark, spark.createDataFrame(rows, LISTING_SCHEMA), str(tmp_path / "h"))
    got = {(r["season_id"], r["valid_from"], r["valid_to"])
           for r in season_history.read_season_history(spark, str(tmp_path / "h")).collect()}
    assert got == {("1", DAYS[0], None), ("2", DAYS[0], DAYS[0]), ("2", DAYS[2], None), ("3", DAYS[1], DAYS[1])}


def test_empty_history(spark, tmp_path):
    season_history.publish_listings(spark, spark.createDataFrame([], LISTING_SCHEMA), str(tmp_path / "h"))
    assert season_history.read_season_history(spark, str(tmp_path / "h")).count() == 0
