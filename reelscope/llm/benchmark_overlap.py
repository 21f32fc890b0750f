"""Find benchmark passages in documents by a prefix-filtered join.

An item is cut into windows of ten consecutive words. A window occurs in a
document only if all its shingles of three words do, so the rarest of them is
the one token that has to match: the necessary prefix of the window when its
shingles are ordered by rarity. A first pass over the documents counts the
shingles of all windows; windows with a shingle that no document holds are
settled by it. A second pass finds the places of the chosen shingles and takes
the words around each one. The join then compares these words with the window
exactly, after checking that it fits between the document's ends.

Neither pass moves the documents. What tasks know of the benchmark is a bitmap
of fixed size; the windows themselves are joined by Spark and may be many.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.byte_words import WordHasher, byte_table, hash_filter, passes, phrase_hashes
from reelscope.llm.common import documents, map_groups, map_rows
from reelscope.session import materialize

WINDOW = 10
SHINGLE = 3
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_COUNTED = 2_000_000


def table() -> bytes:
    """Lower case first: the capitals are among the separators of lower-cased text."""
    lower = byte_table(b"")
    rest = byte_table(SEPARATORS)
    return bytes(rest[b] for b in lower)


def text_bytes() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")


def shingle_widths(words: int) -> int:
    """Windows of fewer than three words have single words as shingles."""
    return SHINGLE if words >= SHINGLE else 1


def item_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, window`` (an array of words) for every window of every item; short items are one window."""
    lower = table()

    def start():
        def cut(item_id, text):
            words = text.translate(lower).decode().split(" ")
            words = [w for w in words if w]
            return [(item_id, words[i:i + WINDOW]) for i in range(max(1, len(words) - WINDOW + 1))] if words else []
        return cut

    rows = benchmark.select(F.col("item_id").cast("string"), text_bytes())
    return map_rows(rows, "item_id string, window array<string>", start).distinct()


def window_shingles(windows: DataFrame) -> DataFrame:
    """``window, place, shingle`` for every shingle of distinct windows."""
    def start():
        hasher = WordHasher()

        def work(window):
            hashes = hasher.words(" ".join(window).encode())[2]
            found = phrase_hashes(hashes, shingle_widths(len(window))).view(np.int64).tolist()
            return [(window, i, x) for i, x in enumerate(found)]
        return work

    return map_rows(windows, "window array<string>, place int, shingle long", start)


def document_shingles(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the shingles, of either width, that pass the bitmap."""
    places, found = [], []
    for width in (1, SHINGLE):
        x = phrase_hashes(hashes, width)
        hit = np.flatnonzero(passes(wanted, x))
        places.append(hit)
        found.append(x[hit])
    return np.concatenate(places), np.concatenate(found)


def count_shingles(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``shingle, n`` over all documents; counts are summed in each task first."""
    lower = table()

    def start():
        hasher = WordHasher()

        def count(rows):
            found = [document_shingles(hasher.words(text.translate(lower))[2], wanted)[1] for text, in rows]
            values, n = np.unique(np.concatenate(found), return_counts=True)
            return zip(values.view(np.int64).tolist(), n.tolist())
        return count

    return map_groups(texts.select("text"), "shingle long, n long", start, _COUNTED) \
        .groupBy("shingle").agg(F.sum("n").alias("n"))


def rarest_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """One row for each window that can occur: ``window, place, shingle`` of its rarest shingle."""
    order = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "shingle")
    return shingles.join(counts, "shingle", "left").groupBy("window").agg(F.min(order).alias("least")) \
        .where("least.n > 0").select("window", "least.place", "least.shingle")


def find_places(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``doc_id, n_words, found``: for each place of a wanted shingle the words that a window there can span."""
    lower = table()

    def start():
        hasher = WordHasher()

        def find(doc_id, text):
            data = text.translate(lower)
            starts, ends, hashes = hasher.words(data)
            found = []
            for place, shingle in zip(*(x.tolist() for x in document_shingles(hashes, wanted))):
                first, last = max(0, place - WINDOW + 1), min(len(starts), place + WINDOW)
                words = data[starts[first]:ends[last - 1]].decode().split(" ")
                found.append((np.uint64(shingle).view(np.int64).item(), place, first, [w for w in words if w]))
            return [(doc_id, len(starts), found)]
        return find

    return map_rows(texts, "doc_id long, n_words long, "
                    "found array<struct<shingle: long, at: int, first: int, words: array<string>>>", start)


def covered_words(spans: Column) -> Column:
    """Words inside the union of sorted spans."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, zero, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n"),
        F.greatest(a["end"], s["end"]).alias("end")))["n"]


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every row of ``docs``: its words, those inside an occurring window, and the items they come from.

    ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``. The digest
    is of the item ids sorted as strings and joined by commas. Null and empty
    texts have no words. Repeated rows and rows without an id are judged each
    for itself. Items that share an id count as one; the words of items
    without an id are hit, but no item is counted for them. Other columns play
    no part.
    """
    texts = docs.select("doc_id", text_bytes())
    items = materialize(item_windows(benchmark))
    shingles = materialize(window_shingles(items.select("window").distinct()))
    counts = count_shingles(texts, hash_filter(shingles, "shingle"))
    windows = materialize(rarest_shingles(shingles, counts))
    read = materialize(find_places(texts, hash_filter(windows, "shingle")).withColumn("row", F.monotonically_increasing_id()))

    start = F.col("at") - F.col("place")
    hits = materialize(read.select("row", "n_words", F.inline("found")).join(windows, "shingle").where(
        (start >= F.col("first")) & (start + F.size("window") <= F.col("n_words"))
        & (F.slice("words", F.greatest(start - F.col("first") + 1, F.lit(1)), F.size("window")) == F.col("window")))
        .select("row", start.alias("start"), (start + F.size("window")).alias("end"), "window"))
    covered = hits.groupBy("row").agg(covered_words(F.sort_array(F.collect_set(F.struct("start", "end")))).alias("n_hit"))
    found = hits.select("row", "window").distinct().join(items.where("item_id is not null"), "window") \
        .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("ids"))
    n_hit, ids = F.coalesce("n_hit", F.lit(0).cast("long")), F.coalesce("ids", F.array().cast("array<string>"))
    return read.select("row", "doc_id", "n_words").join(covered, "row", "left").join(found, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the overlap of all documents with all benchmark items."""
    return benchmark_overlap(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
