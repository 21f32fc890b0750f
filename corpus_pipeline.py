"""Clean a documents table for language-model training.

Five stages in order: drop toxic documents, keep one document of each group
of near copies, cut repeated passages, redact secrets, and pack what is left
into training sequences. Each stage works on all that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import (harmonic_packing, order_minhash, repeated_passages, secret_formats, toxicity,
                           word_tokens)
from reelscope.llm.common import documents
from reelscope.session import scratch_path


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a toxic sentence, judged by a model of the folder's ``labels``."""
    model = toxicity.train_from_labels(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return order_minhash.one_per_class(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    return with_length(repeated_passages.remove_repeats(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with credentials replaced by the name of their kind."""
    formats = secret_formats.learn_formats(secret_formats.labelled_credentials(docs))
    return with_length(secret_formats.redact_secrets(docs, formats, secret_formats.learn_prose(docs)))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every token piece in the training sequences."""
    return harmonic_packing.pack_documents(docs, word_tokens.vocabulary_path())


STAGES = [("toxicity", drop_toxic), ("near_copies", drop_near_copies), ("repeats", cut_repeats),
          ("secrets", redact_secrets), ("packing", pack)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
