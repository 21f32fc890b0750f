"""Round trips through the readers and writers at the edges."""

import datetime as dt
import os


from reelscope.operators.relational import conform
from reelscope.plans.reviews import LOAD_SCHEMA, short_review_load
from reelscope.sources.external import read_documents
from reelscope.sources.tables import SCHEMAS, Tables
from reelscope.sources.warehouse import (create_partitioned_table, insert_overwrite,
                                         read_warehouse_table, write_bucketed, write_partition)
from tests.conftest import data_root
from tests.oracle import rows_of_spark


def _t(spark):
    return Tables(spark, os.path.join(data_root(), "sf0.001"))


def test_document_export_round_trip(spark, tmp_path):
    src = _t(spark).short_reviews
    path = str(tmp_path / "docs")
    src.write.mode("overwrite").json(path)
    back = read_documents(spark, path, SCHEMAS["short_reviews"])
    assert sorted(rows_of_spark(back)) == sorted(rows_of_spark(src))


def test_orc_partition_table_and_day_read(spark, tmp_path):
    reviews = _t(spark).short_reviews
    create_partitioned_table(spark, "orc_days_test", LOAD_SCHEMA, str(tmp_path / "orc"), fmt="orc")
    day = dt.date(2026, 6, 20)
    rows = short_review_load(reviews, day + dt.timedelta(days=1))
    write_partition(spark, rows, "orc_days_test", {"day": day})
    write_partition(spark, rows, "orc_days_test", {"day": day})
    back = read_warehouse_table(spark, "orc_days_test", ["review_id", "media_id", "comment_detail", "day"],
                                day=day)
    assert sorted(rows_of_spark(back)) == sorted(rows_of_spark(rows))
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan


def test_bucketed_table_joins_without_shuffle(spark, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        items = _t(spark).item_tags
        write_bucketed(items, "tags_bucketed_a", "id", 4, str(tmp_path / "a"))
        write_bucketed(items, "tags_bucketed_b", "id", 4, str(tmp_path / "b"))
        joined = spark.table("tags_bucketed_a").join(spark.table("tags_bucketed_b"), "id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert joined.count() == items.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_insert_overwrite_replaces_rows(spark, tmp_path):
    items = _t(spark).item_tags
    spark.sql(f"CREATE TABLE io_overwrite_test (id BIGINT, metadata STRING) USING parquet "
              f"LOCATION '{tmp_path / 'io'}'")
    insert_overwrite(spark, items, "io_overwrite_test")
    insert_overwrite(spark, items.limit(3), "io_overwrite_test")
    assert spark.table("io_overwrite_test").count() == 3


def test_conform_renames_and_casts(spark):
    df = spark.createDataFrame([("12", "x"), ("oops", "y")], "a string, b string")
    out = conform(df, {"n": ("a", "bigint"), "label": ("b", None)})
    assert out.columns == ["n", "label"]
    assert [tuple(r) for r in out.collect()] == [(12, "x"), (None, "y")]
