"""Toxicity by multiple-instance learning.

Labels belong to documents, offences to sentences. Each sentence gets a
logistic score from its words and their beginnings, and a document is toxic if any sentence is:
its score is the noisy-or of its sentence scores. Training fits the word
weights to document labels through that noisy-or, so the sentences that
explain a label stand out by themselves.
"""

from __future__ import annotations

import math
import re
import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.common import documents, id_remainder, map_rows, sample_per_group

TRAINING_TEXTS = 2_000
BUCKETS = 1 << 22
LEAST_EVIDENCE = 4.0
ROUNDS = 200
THRESHOLD = 0.7
SENTENCE = re.compile(r"[^.!?\n。！？]{1,2000}")
WORD = re.compile(r"\w+")
_CACHED_WORDS = 400_000


def word_buckets(word: str) -> list[int]:
    """Hashed features of a word: itself and its beginnings, which inflected forms share."""
    parts = {word + "$", *(word[:n] for n in range(3, 7) if len(word) >= n)}
    return sorted({zlib.crc32(part.encode()) % BUCKETS for part in parts})


def noisy_or(logits: np.ndarray) -> float:
    """The chance that at least one sentence is toxic."""
    return -math.expm1(-float(np.logaddexp(0, logits).sum()))


def sentence_features(labelled: DataFrame) -> DataFrame:
    """``toxic``, ``n`` (distinct features of each sentence) and the features, as packed integers."""
    def start():
        known: dict[str, list[int]] = {}

        def features(toxic, text):
            if len(known) > _CACHED_WORDS:
                known.clear()
            groups = []
            for m in SENTENCE.finditer(text or ""):
                words = set(WORD.findall(m[0].lower()))
                for w in words.difference(known):
                    known[w] = word_buckets(w)
                groups.append({b for w in words for b in known[w]})
            groups = [sorted(g) for g in groups if g] or [[]]
            return [(toxic, np.array([len(g) for g in groups], dtype="<i4").tobytes(),
                     np.array([x for g in groups for x in g], dtype="<i4").tobytes())]
        return features

    return map_rows(labelled.select("toxic", "text"), "toxic int, n binary, words binary", start)


def train(labelled: DataFrame, weights: dict[int, float] | None = None) -> tuple[float, dict[int, float]]:
    """Fit the bias and the word weights on a bounded sample of ``toxic`` and ``text``.

    ``weights`` says how many documents a sampled one stands for, by label.
    Only features that occur in clearly more toxic texts than clean ones, by
    a two-proportion test, get a weight. A sample without both labels gives
    a model that scores every text near 0.
    """
    rows = sentence_features(labelled).collect()
    labels = np.array([r["toxic"] for r in rows], dtype=np.float64)
    if not len(rows) or labels.min() == labels.max():
        return -20.0, {}
    sizes = [np.frombuffer(r["n"], dtype="<i4") for r in rows]
    words = [np.frombuffer(r["words"], dtype="<i4") for r in rows]
    seen = np.zeros((2, BUCKETS), dtype=np.int32)
    for label, w in zip(labels.astype(int), words):
        seen[label, np.unique(w)] += 1
    n = np.bincount(labels.astype(int))
    found = np.flatnonzero(seen[1])
    clean, toxic = seen[:, found]
    both = (clean + toxic) / n.sum()
    spread = np.sqrt(np.maximum(both * (1 - both), 1e-12) * (1 / n[0] + 1 / n[1]))
    kept = found[(toxic / n[1] - clean / n[0]) / spread >= LEAST_EVIDENCE]
    del seen
    column = np.full(BUCKETS, -1, dtype=np.int32)
    column[kept] = np.arange(len(kept))
    document = np.repeat(np.arange(len(rows)), [len(s) for s in sizes])
    sentence = np.repeat(np.arange(len(document)), np.concatenate(sizes))
    feature = column[np.concatenate(words)]
    sentence, feature = sentence[feature >= 0], feature[feature >= 0]
    share = np.array([(weights or {}).get(int(y), 1.0) for y in labels])
    share /= share.sum()

    theta = np.zeros(len(kept) + 1)
    theta[-1] = -5.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, ROUNDS + 1):
        z = theta[-1] + np.bincount(sentence, weights=theta[feature], minlength=len(document))
        clean = np.bincount(document, weights=np.logaddexp(0, z), minlength=len(rows))
        toxic = np.maximum(-np.expm1(-clean), 1e-9)
        pull = share * np.where(labels == 1, -np.exp(-clean) / toxic, 1.0)
        slope = pull[document] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(feature, weights=slope[sentence], minlength=len(kept)), slope.sum())
        gradient[:-1] += 1e-5 * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return float(theta[-1]), dict(zip(kept.tolist(), theta[:-1].tolist()))


def text_rater(model: tuple[float, dict[int, float]]) -> Callable[[str | None], tuple]:
    """A function that gives a text's score and the start, end and score of its worst sentence."""
    bias, by_bucket = model
    known: dict[str, list[int]] = {}

    def rate(text):
        logits, spans = [], []
        for m in SENTENCE.finditer(text or ""):
            words = set(WORD.findall(m[0].lower()))
            if words:
                for w in words.difference(known):
                    known[w] = [b for b in word_buckets(w) if b in by_bucket]
                hits = {b for w in words for b in known[w]}
                logits.append(bias + sum(by_bucket[b] for b in hits))
                spans.append(m.span())
        if len(known) > _CACHED_WORDS:
            known.clear()
        if not logits:
            return 0.0, None, None, None
        worst = max(range(len(logits)), key=logits.__getitem__)
        return noisy_or(np.array(logits)), *spans[worst], noisy_or(np.array(logits[worst:worst + 1]))
    return rate


def score(docs: DataFrame, model: tuple[float, dict[int, float]]) -> DataFrame:
    """``doc_id, score, worst_start, worst_end, worst_score`` for every row.

    The last three locate the sentence with the highest score, in code
    points. A text without words scores 0 and has no worst sentence.
    """
    def start():
        rate = text_rater(model)
        return lambda doc_id, text: [(doc_id, *rate(text))]

    return map_rows(docs.select("doc_id", "text"), "doc_id long, score double, worst_start int, worst_end int, "
                    "worst_score double", start)


def train_from_labels(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> tuple[float, dict[int, float]]:
    """Train on at most ``limit`` labelled texts of each label outside the held-out third."""
    known = labels.where(F.col("toxic").isin(0, 1) & (id_remainder(3) != 1)).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = sample_per_group(known, "toxic", "doc_id", limit)
    weights = {label: max(1.0, n / limit) for label, n in counts.items()}
    return train(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), weights)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; a third of the ids is held out from training."""
    docs = documents(spark, tables)
    scored = score(docs, train_from_labels(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    return scored.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
                         "worst_start", "worst_end", "worst_score")


def without_toxic(docs: DataFrame, model: tuple[float, dict[int, float]]) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with all their columns.

    Each row is judged by its own text, so ids may be null or repeated.
    """
    @F.pandas_udf("double")
    def rated(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rate = text_rater(model)
        for texts in batches:
            yield pd.Series([rate(text)[0] for text in texts], dtype="float64")

    return docs.where(rated("text") < THRESHOLD)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
