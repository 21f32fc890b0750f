"""Word segmentation of review text, with stop-word and part-of-speech filtering.

Tokens: runs of Han characters are cut left to right by the longest
lexicon word starting at each position, else one character; runs of other
Unicode letters and digits are tokens as they are; everything else
separates. A token is kept when it has at least two code points, is not a
stop word (trimmed entries, blanks ignored, plus ``r`` and ``n``; case
sensitive) and is not a lexicon word with a dropped part of speech (null,
``w``, ``ns``, ``r``, ``u`` or ``e``: punctuation, untagged, place names,
pronouns, particles and interjections).

The lexicon and stop words are fixed-size reference tables. They are read
once on the driver, checked against a size bound and broadcast; the
segmentation itself runs on Arrow batches, one pass per text with set
lookups, and returns the kept tokens in text order. A lexicon
above the bound is never collected: batch jobs then cut by joins instead
(``segment_join``), with the same result.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions.text import trim_white_space

# Parts of speech whose lexicon words are dropped.
DROPPED_POS = ("w", "ns", "r", "u", "e")
# Stop words that always apply.
EXTRA_STOP_WORDS = ("r", "n")
# Upper bound on lexicon and stop-word rows that may be broadcast.
MAX_BROADCAST_WORDS = 2_000_000
# Texts whose tokens a task holds at the same time.
TEXTS_AT_ONCE = 100

_HAN = r"\p{Han}"
# A Han run, or a run of other letters and digits.
TOKEN_RUNS = r"\p{Han}+|[[\p{L}\p{N}]--\p{Han}]+"


@dataclass(frozen=True)
class Vocabulary:
    """What the segmenter needs: Han lexicon words by length and the drop set."""
    words: frozenset
    lengths: tuple
    drop: frozenset


@dataclass(frozen=True)
class JoinVocabulary:
    """A lexicon too large to broadcast: segmentation then runs as joins
    (see ``segment_join``)."""
    lexicon: DataFrame
    stop_words: DataFrame


def build_vocabulary(lexicon: DataFrame, stop_words: DataFrame,
                     max_words: int = MAX_BROADCAST_WORDS) -> Vocabulary | JoinVocabulary:
    """Read the lexicon and stop words (bounded in size) into a Vocabulary.

    Two small collects; reading at most ``max_words + 1`` rows of each is
    the size check. Above the bound nothing is collected and the tables are
    kept for the join-based segmentation instead.
    """
    lex = lexicon.select("word", "pos").limit(max_words + 1).collect()
    stops = (stop_words.select(trim_white_space(F.col("word")).alias("word"))
             .limit(max_words + 1).collect())
    if len(lex) > max_words or len(stops) > max_words:
        return JoinVocabulary(lexicon, stop_words)
    han = _han_word_pattern()
    words = frozenset(r["word"] for r in lex if r["word"] and han.fullmatch(r["word"]))
    dropped = {r["word"] for r in lex if r["pos"] is None or r["pos"] in DROPPED_POS}
    dropped |= {r["word"] for r in stops if r["word"]}
    drop = frozenset(w for w in dropped if w is not None) | frozenset(EXTRA_STOP_WORDS)
    lengths = tuple(sorted({len(w) for w in words}, reverse=True))
    return Vocabulary(words, lengths, drop)


def cut_text(text: str, vocab: Vocabulary, runs_pattern) -> list[str]:
    """Kept tokens of one text, in order (the per-text helper of ``cut_batches``)."""
    words, lengths, drop = vocab.words, vocab.lengths, vocab.drop
    out = []
    for m in runs_pattern.finditer(text):
        run = m.group()
        if not _is_han(run[0]):
            if len(run) > 1 and run not in drop:
                out.append(run)
            continue
        i, n = 0, len(run)
        while i < n:
            step = 1
            for size in lengths:
                if size <= n - i and run[i:i + size] in words:
                    step = size
                    break
            if step > 1:
                token = run[i:i + step]
                if token not in drop:
                    out.append(token)
            i += step
    return out


def _is_han(ch: str) -> bool:
    return _han_pattern().match(ch) is not None


_COMPILED: dict = {}


def _han_pattern():
    if "han" not in _COMPILED:
        import regex
        _COMPILED["han"] = regex.compile(_HAN)
    return _COMPILED["han"]


def _han_word_pattern():
    if "han_word" not in _COMPILED:
        import regex
        _COMPILED["han_word"] = regex.compile(r"\p{Han}{2,}")
    return _COMPILED["han_word"]


def _runs_pattern():
    if "runs" not in _COMPILED:
        import regex
        _COMPILED["runs"] = regex.compile(TOKEN_RUNS, regex.V1)
    return _COMPILED["runs"]


def cut_batches(batches: Iterator[pd.Series], vocab: Vocabulary) -> Iterator[pd.Series]:
    """The kept tokens of every text (null text: null).

    ``TEXTS_AT_ONCE`` texts are cut and their tokens handed on before the next
    are taken, so the memory of a task does not grow with the rows it gets.
    """
    pattern = _runs_pattern()
    for texts in batches:
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            yield texts.iloc[start:start + TEXTS_AT_ONCE].map(
                lambda s: None if s is None else cut_text(s, vocab, pattern))


def few_texts(batches: Iterator[pa.Array]) -> Iterator[pd.Series]:
    """The texts of Arrow batches as Python strings, ``TEXTS_AT_ONCE`` at a time.

    A batch may hold ten thousand long reviews, so it is never held as strings as a whole.
    """
    for texts in batches:
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            yield texts.slice(start, TEXTS_AT_ONCE).to_pandas()


def tokens_column(spark: SparkSession, vocab: Vocabulary, text: Column) -> Column:
    """``array<string>`` of the kept tokens of ``text`` (null text: null)."""
    # Broadcast plain containers: they unpickle without this package.
    shared = spark.sparkContext.broadcast((vocab.words, vocab.lengths, vocab.drop))

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in cut_batches(few_texts(batches), Vocabulary(*shared.value)):
            yield pa.array(tokens, pa.list_(pa.string()))

    return segment(text)


def spread(df: DataFrame) -> DataFrame:
    """Give a Python stage at least one task per core.

    Large inputs arrive in many file splits and are left alone; a small
    input read as a handful of splits is dealt round-robin across the
    default parallelism, which costs a shuffle of that small input only.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def explode_tokens(spark: SparkSession, df: DataFrame, text_col: str, vocab: Vocabulary,
                   keep: list[str], with_position: bool = False) -> DataFrame:
    """One row per kept token (``word``), optionally with its 1-based ``seq``."""
    if isinstance(vocab, JoinVocabulary):
        from reelscope.operators.segment_join import explode_tokens_by_join
        return explode_tokens_by_join(df, text_col, vocab.lexicon, vocab.stop_words, keep,
                                      with_position)
    toks = spread(df.where(F.col(text_col).isNotNull())) \
        .select(*keep, tokens_column(spark, vocab, F.col(text_col)).alias("_tokens"))
    if with_position:
        return toks.select(*keep, F.posexplode("_tokens").alias("_pos", "word")) \
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("seq"), "word")
    return toks.select(*keep, F.explode("_tokens").alias("word"))


# Tasks receive this module's helpers by value, so executors need no copy
# of the package to run the segmenter.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
