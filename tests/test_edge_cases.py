from pyspark.sql import functions as F

from reelscope.functions.genres import json_object_names, json_strings
from reelscope.functions.ids import decode_media_id
from reelscope.plans import ratings, reviews


def column(spark, values, expression):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expression(F.col("v"))).collect()]


def test_line_break_is_not_a_digit(spark):
    assert column(spark, ["12\n456", "12456"], lambda c: decode_media_id(c, F.lit(456))) == [None, 12]


def test_genres_must_be_json(spark):
    # Made-up genre texts, most of them deliberately broken.
    texts = ['["a"] junk', "['a','b']", '["a","b"]', '["a"', None, "[]"]
    assert [x or None for x in column(spark, texts, json_strings)] == [None, None, ["a", "b"], None, None, None]
    assert column(spark, ['[{"name":"a"},{"id":1}]'], json_object_names) == [["a", None]]
    more = ['["a"],"x":1', '["a"],["b"]', '["a"]],"x":[["b"]', '["a"]}', ' [ "a" ] ']
    assert column(spark, more, json_strings) == [None, None, None, None, ["a"]]
    assert column(spark, ['[{"name":"a"}],"x":1'], json_object_names) == [None]


def test_no_ratings_have_no_error(spark):
    row = ratings.global_mean_rmse(spark.createDataFrame([], "media_id long, mid long, score double")).first()
    assert (row["n"], row["mean_score"], row["rmse"]) == (0, None, None)


def test_merge_after_a_crashed_one(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/short_reviews.parquet").limit(20)
    (tmp_path / "version=00000001").mkdir()
    reviews.upsert_reviews(spark, rows, str(tmp_path))
    once = reviews.read_upserted(spark, str(tmp_path)).count()
    reviews.upsert_reviews(spark, rows, str(tmp_path))
    assert reviews.read_upserted(spark, str(tmp_path)).count() == once > 0
