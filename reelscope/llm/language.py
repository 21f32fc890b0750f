"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent letter n-grams by rank. A text is
profiled in the same way, and every one of its n-grams adds the distance
between its two ranks (or the full profile length if the language lacks it).
The language with the smallest total wins.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.common import documents, id_remainder, map_rows, sample_per_group

PROFILE = 400
TRAINING_TEXTS = 1_500
UNDETERMINED = "und"
_BITS = 21
_CHUNK = 1 << 20


def letter_table() -> np.ndarray:
    """For every code point the lower-case letter, or 0 for anything else."""
    table = np.zeros(0x110000, dtype=np.int64)
    for i in range(0x32400):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def ngram_counts(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to 3 symbols and their counts.

    A symbol is a lower-case letter or the gap between words. N-grams with a
    gap inside, or made of a gap alone, do not count. Long texts are counted
    piece by piece, so memory stays bounded.
    """
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for at in range(0, len(text), _CHUNK):
        piece = text[max(0, at - 2):at + _CHUNK] if at else text[:_CHUNK]
        c = table[np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        c = np.concatenate(([0], c, [0]))
        c = c[(c > 0) | np.concatenate(([True], c[:-1] > 0))] + 1
        one, two = c[c > 1], (c[:-1] << _BITS) | c[1:]
        three = (two[:-1] << _BITS) | c[2:]
        k, n = np.unique(np.concatenate((one, two, three[c[1:-1] > 1])), return_counts=True)
        if len(keys):
            k, where = np.unique(np.concatenate((keys, k)), return_inverse=True)
            n = np.bincount(where, weights=np.concatenate((counts, n))).astype(np.int64)
        keys, counts = k, n
    return keys, counts


def ranked(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, the smaller code first among ties."""
    return keys[np.lexsort((keys, -counts))[:size]]


def learn_profiles(texts: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """Rank lists by language from rows of ``lang`` and ``text``.

    Each task adds up its n-grams first, so the shuffle holds one count per
    task, language and n-gram. The driver receives ``size`` codes a language.
    """
    def start():
        table = letter_table()

        def count(lang, text):
            keys, n = ngram_counts(text, table)
            return zip([lang] * len(keys), keys.tolist(), n.tolist())
        return count

    counts = map_rows(texts.select("lang", "text"), "lang string, gram long, n long", start) \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    rows = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size) \
        .select("lang", "gram", "place").collect()
    out: dict[str, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["place"])):
        out.setdefault(r["lang"], []).append(r["gram"])
    return out


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    The score is the runner-up's share of the two smallest distances: 0.5 for
    a tie, 1 for a perfect match. A null text, one without a letter, or a
    call without profiles gives ``und`` and score 0. Ties go to the language
    that comes first in the alphabet.
    """
    names = sorted(profiles)

    def start():
        table = letter_table()
        index = []
        for name in names:
            grams = np.array(profiles[name], dtype=np.int64)
            order = np.argsort(grams)
            index.append((grams[order], order))

        def predict(doc_id, text):
            keys, counts = ngram_counts(text or "", table)
            if not len(keys) or not names:
                return [(doc_id, UNDETERMINED, 0.0)]
            own = ranked(keys, counts, size)
            ranks = np.arange(len(own))
            far = []
            for grams, order in index:
                at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                far.append(int(np.where(grams[at] == own, np.abs(order[at] - ranks), size).sum()))
            best = int(np.argmin(far))
            second = min((d for i, d in enumerate(far) if i != best), default=1)
            total = far[best] + second
            return [(doc_id, names[best], second / total if total else 0.5)]
        return predict

    return map_rows(docs.select("doc_id", "text"), "doc_id long, lang_pred string, score double", start)


def predict_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language; a fifth of the ids is held out.

    Profiles come from at most ``TRAINING_TEXTS`` texts a language outside
    the held-out fifth.
    """
    docs = documents(spark, tables)
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (id_remainder(5) != 0))
    picked = sample_per_group(known.select("doc_id", "lang"), "lang", "doc_id", TRAINING_TEXTS)
    profiles = learn_profiles(known.join(F.broadcast(picked.select("doc_id")), "doc_id", "left_semi"))
    return identify(docs, profiles).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
