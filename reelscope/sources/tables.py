"""The input tables, with explicit schemas, read from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet``. Reading with a declared
schema keeps jobs independent of schema inference, and selecting columns
right after the scan lets Catalyst prune the rest from the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, DT, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                      T.DateType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "review_summaries": _schema(("_id", S), ("ctime", I), ("fetched_at", TS)),
    "review_bodies": _schema(("_id", S), ("review_id", L), ("media_id", S),
                             ("comment_detail", S)),
    "body_recrawls": _schema(("_id", S), ("batch_id", L), ("review_id", L), ("media_id", S),
                             ("comment_detail", S), ("fetched_at", TS)),
    "short_reviews": _schema(("_id", S), ("review_id", L), ("ctime", I), ("content", S),
                             ("fetched_at", TS)),
    "review_scores": _schema(("review_id", L), ("kind", S), ("media_id", L), ("mid", L),
                             ("score", D), ("ctime", I)),
    "catalog_stream": _schema(("season_id", L), ("media_id", L), ("title", S),
                              ("is_started", I), ("is_finish", I), ("total_ep", I),
                              ("status", I), ("danmakus", L), ("views", L), ("favorites", L),
                              ("score", D), ("count", L), ("can_watch", I), ("region", S),
                              ("types", S), ("create_date", DT)),
    "catalog_portal": _schema(("id", L), ("season_id", S), ("title", S), ("region", S),
                              ("views", L), ("pub_year", I), ("score", D), ("mark_v", S),
                              ("update_info", S), ("types", S), ("create_date", DT)),
    "catalog_video": _schema(("season_id", S), ("title", S), ("pub_web", S),
                             ("update_info", S), ("screen_time", S), ("score", D),
                             ("types", S), ("create_date", DT)),
    "catalog_ratings": _schema(("id", L), ("season_id", L), ("name", S), ("alias", S),
                               ("region", S), ("duration", S), ("lang", S),
                               ("rating_count", L), ("rating_value", D),
                               ("date_published", S), ("types", S), ("create_date", DT)),
    "item_tags": _schema(("id", L), ("metadata", S)),
    "stop_words": _schema(("word", S)),
    "word_lexicon": _schema(("word", S), ("pos", S), ("freq", L)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, dir).short_reviews``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
