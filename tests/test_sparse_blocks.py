"""Block products: the same pairs as a join on shared terms, without its rows."""

import pytest
from pyspark.sql import functions as F

from reelscope.operators import sparse_blocks
from reelscope.operators.similarity import (closest_items, normalise, pairs_sharing_terms, sparse_cosine_pairs,
                                            top_neighbours)
from tests.test_similarity_links import made_items


def rows(df):
    return {(r["id_a"], r["rank"]): (r["id_b"], round(r["cos"], 8)) for r in df.collect()}


@pytest.mark.parametrize("chunk, row_entries", [(1_000_000, 50_000), (300, 3), (1, 1)])
def test_closest_items_equal_those_of_all_pairs(spark, monkeypatch, chunk, row_entries):
    monkeypatch.setattr(sparse_blocks, "CHUNK_PRODUCTS", chunk)
    monkeypatch.setattr(sparse_blocks, "ROW_ENTRIES", row_entries)
    monkeypatch.setattr(sparse_blocks, "SMALL_BLOCK_ENTRIES", 700)
    items = made_items(spark)
    expected = rows(top_neighbours(sparse_cosine_pairs(items, "id", "tag", "w"), 4))
    assert len(expected) > 1_000 and rows(closest_items(items, "id", "tag", "w", 4)) == expected


def test_best_pairs_leave_a_group_not_all(spark):
    """A term that every item has makes 300 * 299 pairs; three for each item are handed on."""
    items = spark.range(300).select(F.col("id").alias("_id"), F.lit("common").alias("_term"),
                                    F.lit(1.0).alias("_w"), F.lit(0.0).alias("_least"))
    assert sparse_blocks.block_products(items, sparse_blocks.best_pairs(3), True).count() == 900


def test_pairs_sharing_terms_equal_a_join(spark):
    marks = normalise(made_items(spark), "id", "tag", "w").select("_id", "_term", (F.col("_id") % 4 + 2).alias("need"))
    a, b = marks.toDF("id_a", "_term", "a"), marks.toDF("id_b", "_term", "b")
    expected = a.join(b, "_term").where("id_a < id_b").groupBy("id_a", "id_b", "a", "b").count() \
        .where("count >= greatest(a, b)").select("id_a", "id_b").collect()
    got = pairs_sharing_terms(marks, "_id", "_term", "need").collect()
    assert len(got) > 1_000 and sorted(map(tuple, got)) == sorted(map(tuple, expected))
