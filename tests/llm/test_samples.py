"""Samples of labelled rows: the same ones as ranking every row, from few ranked rows."""

from pyspark.sql import functions as F

from reelscope.llm.common import first_by_hash, sample_per_group


def test_sample_equals_ranking_all_rows(spark):
    # One label holds nearly all rows.
    df = spark.range(60_000).withColumn("label", F.when(F.col("id") % 1_000 == 0, "rare").otherwise("common")) \
        .withColumn("h", F.xxhash64("id"))
    rows = sorted((r["h"], r["id"], r["label"]) for r in df.collect())
    for limit in (1, 50, 200):
        expected = {label: [i for _, i, x in rows if x == label][:limit] for label in ("rare", "common")}
        got = {label: set() for label in expected}
        for r in sample_per_group(df, "label", "id", limit).collect():
            got[r["label"]].add(r["id"])
        assert got == {label: set(ids) for label, ids in expected.items()}
    assert first_by_hash(df, "label", "id", 400).count() < 600


def test_odd_rows(spark):
    schema = "id long, label string, _rows int"
    assert sample_per_group(spark.createDataFrame([], schema), "label", "id", 5).count() == 0
    rows = [(1, "a", 1)] * 20 + [(None, "a", 1), (2, None, 1)]
    got = sample_per_group(spark.createDataFrame(rows, schema), "label", "id", 5).collect()
    assert len(got) == 5 and {r["label"] for r in got} == {"a"}
