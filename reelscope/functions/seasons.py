"""Season markers in titles: the merge key and inferred rating-site titles."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions.numerals import CHINESE_DIGITS, chinese_numeral, numeral_steps, numeral_value

# 第, one or more Han characters, 季 (greedy, so the longest match), and
# 第, ASCII digits, 季.
HAN_MARKER = r"第\p{IsHan}+季"
DIGIT_MARKER = r"第[0-9]+季"


def first_match(col: Column, pattern: str) -> Column:
    """First match of ``pattern`` in ``col``; null when there is none."""
    found = F.regexp_extract(col, pattern, 0)
    return F.when(found != "", found)


def normalize_title(title: Column) -> Column:
    """The catalogue join key: the first ``第<digits>季`` marker, and every
    copy of exactly that text, rewritten with a Chinese numeral.

    Other markers, full-width digits and all other text stay, so
    ``X 第二季`` and ``X第二季`` remain different keys.
    """
    marker = first_match(title, DIGIT_MARKER)
    digits = F.regexp_extract(marker, "[0-9]+", 0)
    numeral = chinese_numeral(digits)
    rewritten = F.replace(title, marker, F.concat(F.lit("第"), numeral, F.lit("季")))
    return F.when(marker.isNotNull() & numeral.isNotNull(), rewritten).otherwise(title)


def with_normalized_title(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``, the join key of title column ``col`` (see ``normalize_title``),
    computed as a chain of projected steps that each run once per row."""
    steps = [("__m", first_match(F.col(col), DIGIT_MARKER)),
             ("__d", F.regexp_extract(F.col("__m"), "[0-9]+", 0))]
    steps += numeral_steps("__d", "__num")
    key = F.replace(F.col(col), F.col("__m"), F.concat(F.lit("第"), F.col("__num"), F.lit("季")))
    steps.append((out, F.when(F.col("__m").isNotNull() & F.col("__num").isNotNull(), key)
                  .otherwise(F.col(col))))
    helpers = [n for n, _ in steps if n != out]
    for name, expr in steps:
        df = df.withColumn(name, expr)
    return df.drop(*helpers)


@F.pandas_udf(T.StringType())
def _folded(texts: pd.Series) -> pd.Series:
    known = {t: "".join(unicodedata.normalize("NFKC", t).lower().split()) for t in texts.dropna().unique()}
    return pd.Series([known.get(t) for t in texts], dtype=object)


def fold_text(text: Column) -> Column:
    """Text in Unicode NFKC form, in lower case and without white space. Spark
    SQL has no such form; each distinct text of an Arrow batch is folded once."""
    return _folded(text)


def number_markers(title: Column) -> Column:
    """The number of every ``第<digits>季`` as a Chinese numeral."""
    numbers = F.array_distinct(F.regexp_extract_all(title, F.lit("第([0-9]+)季"), 1))
    marker = lambda number: F.concat(F.lit("第"), number, F.lit("季"))
    return F.aggregate(numbers, title, lambda text, n: F.replace(
        text, marker(n), marker(F.coalesce(chinese_numeral(n), n))))


def season_marker(title: Column) -> Column:
    """``text, number`` of the first ``第<number>季`` whose number is 0 to 9999, in
    ASCII digits or as a standard Chinese numeral; null when there is none."""
    numerals = F.regexp_extract_all(title, F.lit(f"第([0-9]+|[{CHINESE_DIGITS}十百千]+)季"), 1)
    markers = F.transform(numerals, lambda n: F.struct(F.concat(F.lit("第"), n, F.lit("季")).alias("text"),
                                                       numeral_value(n).alias("number")))
    return F.get(F.filter(markers, lambda m: m["number"].isNotNull()), F.lit(0))


def has_marker(col: Column) -> Column:
    return F.regexp_like(col, F.lit(HAN_MARKER)) | F.regexp_like(col, F.lit(DIGIT_MARKER))


def infer_season(name: Column, alias: Column) -> Column:
    """A rating-site name completed with the season marker of its alias.

    The first rule that applies wins: the name itself when the alias is null
    or empty or the name already has a marker; else the name, a space and the
    alias's first Han marker; else its first digit marker; else the name.
    """
    han = first_match(alias, HAN_MARKER)
    digit = first_match(alias, DIGIT_MARKER)
    keep = alias.isNull() | (alias == "") | F.coalesce(has_marker(name), F.lit(False))
    return (F.when(keep, name)
            .when(han.isNotNull(), F.concat(name, F.lit(" "), han))
            .when(digit.isNotNull(), F.concat(name, F.lit(" "), digit))
            .otherwise(name))


# Executors get the helper by value and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
