"""Lexicon segmentation as joins, for lexicons too large to broadcast.

The same cut as ``segment`` (longest lexicon word at each position of a Han
run, else one character; other letter and digit runs whole), computed on
Spark without holding the lexicon anywhere but in a shuffled table:

1. Runs are extracted with a native regex; Han runs are deduplicated, so a
   run repeated across many reviews is cut once.
2. Every substring of length 2..L of a distinct run (L the longest lexicon
   word) is joined with the lexicon; the longest match per start position
   is kept. Per run that is a map no larger than the run itself.
3. A higher-order ``aggregate`` walks each run left to right through the
   map, giving the tokens and their positions.
4. Tokens join back to the texts by run, and dropped words (stop words and
   dropped parts of speech) are removed with an anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.text import trim_white_space
from reelscope.operators.segment import DROPPED_POS, EXTRA_STOP_WORDS
from reelscope.session import materialize

RUNS = r"\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def _cut_runs(runs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(run, p, token) for each distinct Han run: its longest-match cut."""
    words = (lexicon.where(F.regexp_like(F.col("word"), F.lit(r"^\p{IsHan}{2,}$")))
             .select("word").distinct())
    longest = words.select(F.max(F.char_length("word"))).first()[0] or 1
    n = F.char_length("run")
    starts = runs.select("run", F.explode(F.sequence(F.lit(1), n)).alias("p"))
    cands = starts.select("run", "p", F.explode(F.sequence(F.lit(2), F.lit(max(longest, 2))))
                          .alias("len")) \
        .where(F.col("p") + F.col("len") - 1 <= F.char_length("run")) \
        .withColumn("word", F.substring("run", F.col("p"), F.col("len")))
    best = (cands.join(words, "word").groupBy("run", "p").agg(F.max("len").alias("len"))
            .groupBy("run").agg(F.map_from_entries(F.collect_list(F.struct("p", "len"))).alias("m")))
    walked = runs.join(best, "run", "left").select(
        "run", F.aggregate(
            F.sequence(F.lit(1), F.char_length("run")),
            F.struct(F.lit(1).alias("next"),
                     F.array().cast("array<struct<p:int,t:string>>").alias("toks")),
            lambda acc, p: F.when(
                p == acc["next"],
                F.struct((p + F.coalesce(F.element_at(F.coalesce("m", F.create_map().cast("map<int,int>")), p),
                                         F.lit(1))).alias("next"),
                         F.array_append(acc["toks"], F.struct(
                             p.alias("p"),
                             F.substring("run", p, F.coalesce(
                                 F.element_at(F.coalesce("m", F.create_map().cast("map<int,int>")), p),
                                 F.lit(1))).alias("t"))).alias("toks")))
            .otherwise(acc))["toks"].alias("toks"))
    return walked.select("run", F.explode("toks").alias("x")).select("run", "x.p", F.col("x.t").alias("token"))


def explode_tokens_by_join(texts: DataFrame, text_col: str, lexicon: DataFrame,
                           stop_words: DataFrame, keep: list[str],
                           with_position: bool = False) -> DataFrame:
    """One row per kept token (``word``), optionally with its 1-based ``seq``."""
    base = materialize(texts.where(F.col(text_col).isNotNull())
                       .select(*keep, F.col(text_col).alias("_text"))
                       .withColumn("_tid", F.monotonically_increasing_id()))
    runs = base.select("_tid", F.posexplode(F.regexp_extract_all("_text", F.lit(RUNS), 0))
                       .alias("ri", "run"))
    han = F.regexp_like(F.col("run"), F.lit(r"^\p{IsHan}"))
    cut = _cut_runs(runs.where(han).select("run").distinct(), lexicon)
    han_tokens = runs.where(han).join(cut, "run").select("_tid", "ri", "p", "token")
    other = runs.where(~han).select("_tid", "ri", F.lit(0).alias("p"), F.col("run").alias("token"))
    dropped = (lexicon.where(F.col("pos").isNull() | F.col("pos").isin(*DROPPED_POS))
               .select(F.col("word").alias("token"))
               .unionByName(stop_words.select(trim_white_space(F.col("word")).alias("token")))
               .unionByName(lexicon.sparkSession.createDataFrame(
                   [(w,) for w in EXTRA_STOP_WORDS], "token string"))
               .where(F.col("token").isNotNull() & (F.col("token") != "")).distinct())
    tokens = (han_tokens.unionByName(other).where(F.char_length("token") >= 2)
              .join(dropped, "token", "left_anti"))
    rows = tokens.join(base.select("_tid", *keep), "_tid")
    if with_position:
        w = Window.partitionBy("_tid").orderBy("ri", "p")
        return rows.select(*keep, F.row_number().over(w).cast("int").alias("seq"),
                           F.col("token").alias("word"))
    return rows.select(*keep, F.col("token").alias("word"))
