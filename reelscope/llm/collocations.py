"""Phrase collocations of each language, counted by prefix-free parsing.

Texts are parsed into overlapping chunks that end where two consecutive
tokens hash to a trigger value. The cuts depend on content alone, so copied
passages give the same chunks wherever they stand, and each distinct chunk is
read once, weighted by its frequency. Two neighbours share the two tokens of
the trigger: phrases that start there count in the later chunk only, and all
others lie within one chunk.

Most phrases are rare, and their texts would fill the disks. So a first pass
over the chunks sums short hashes of all phrases, packed into arrays, and a
second pass counts by text only the phrases whose hash is frequent. The hashes
that pass travel as a bitmap of fixed size, which lets some rare phrases
through but stops no frequent one.
"""

from __future__ import annotations

import sys
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.byte_words import WordHasher, byte_table, hash_filter, mix, passes, phrase_hashes
from reelscope.llm.common import documents, map_groups, row_groups
from reelscope.operators.relational import top_k_per_group
from reelscope.session import materialize, scratch_path

BREAKS = b".,;:!?\n\x0b\x0c\r"
LEAST_COUNT = 10
TOP_PHRASES = 2_000
OVERLAP = 2
CHUNK_WORDS = 64
_CHARACTERS = 4_000_000
_FILTER_BITS = 27
PHRASE_WORDS = (1, 2, 3)
# Phrases are summed by the low 32 bits of their hash, their slot. A packed row holds
# 16 blocks of 2^16 neighbouring slots, so two bytes tell a slot's place in its block.
_BLOCK_BITS, _ROW_BLOCKS = 16, 16
_ROWS = 1 << 32 - _BLOCK_BITS - 4
# Phrases that a task sums before it hands them on.
_HELD_PHRASES = 6_000_000
_HELD_TEXTS = 1_500_000
# Parts of a language that phrases are dealt into: one for so many chunks.
_LEAST_PARTS, _PART_CHUNKS = 64, 400_000
_END = b" \n \n"


def parse(text: bytes, hasher: WordHasher) -> Iterator[bytes]:
    """The chunks of a translated text, whose breaks are tokens of their own."""
    data = text.replace(b"\n", b" \n ") + _END
    starts, ends, hashes = hasher.words(data)
    pairs = phrase_hashes(hashes, OVERLAP)
    cuts = np.flatnonzero(pairs[1:-1] % np.uint64(CHUNK_WORDS) == 0) + 1
    first, last = np.append(0, cuts), np.append(cuts, len(pairs) - 1)
    return (data[s:e] for s, e in zip(starts[first].tolist(), ends[last + OVERLAP - 1].tolist()))


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """``lang, chunk, n``: every distinct chunk of a language with its frequency."""
    table = byte_table(b"\t", BREAKS)

    def start():
        hasher = WordHasher()

        def work(rows):
            found = Counter()
            for lang, text in rows:
                found.update((lang, chunk) for chunk in parse(text.translate(table), hasher))
            return [(lang, chunk, n) for (lang, chunk), n in found.items()]
        return work

    texts = docs.select(F.coalesce("lang", F.lit("und")), F.coalesce("text", F.lit("")).cast("binary"))
    return map_groups(texts, "lang string, chunk binary, n long", start, _CHARACTERS) \
        .groupBy("lang", "chunk").agg(F.sum("n").alias("n"))


class Phrases:
    """Token arrays of many chunks: words, weights, and which tokens start a phrase of n words."""

    def __init__(self, rows: list[tuple[str, bytes, int]], hasher: WordHasher):
        langs, chunks, n = zip(*rows)
        self.data, self.langs = b" ".join(chunks), langs
        self.starts, self.ends, hashes = hasher.words(self.data)
        offsets = np.cumsum([0] + [len(c) + 1 for c in chunks])
        bounds = np.searchsorted(self.starts, offsets)
        salts = {lang: xxhash.xxh64_intdigest(lang) for lang in set(langs)}
        self.chunk = np.repeat(np.arange(len(chunks)), np.diff(bounds))
        self.weights = np.array(n)[self.chunk]
        self.hashes = mix(hashes ^ np.array([salts[g] for g in langs], dtype=np.uint64)[self.chunk])
        line_feed = np.frombuffer(self.data, np.uint8)[self.starts] == ord("\n")
        self.words = ~line_feed
        self.first = ~line_feed
        for i in range(1, OVERLAP + 1):
            self.first[bounds[1:] - i] = False

    def starting(self, n: int) -> np.ndarray:
        """Places where a phrase of ``n`` words starts."""
        whole = self.first.copy()
        for i in range(1, n):
            whole[:-i] &= self.words[i:]
            whole[-i:] = False
        return np.flatnonzero(whole)

    def summed(self, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes of the phrases there, a place of each, and their weighted counts."""
        values, at, number = np.unique(phrase_hashes(self.hashes, n)[places], return_index=True, return_inverse=True)
        counts = np.zeros(len(values), dtype=np.int64)
        np.add.at(counts, number, self.weights[places])
        return values, places[at], counts

    def text(self, place: int, n: int) -> bytes:
        return b" ".join(self.data[self.starts[place]:self.ends[place + n - 1]].split())


def sum_slots(keys: np.ndarray, most: int) -> np.ndarray:
    """Sorted keys with one entry for each slot. A key is a slot above a 32-bit count, which stops at ``most``."""
    keys = np.sort(keys)
    slots = keys >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate(([True], slots[1:] != slots[:-1])))
    counts = np.minimum(np.add.reduceat(keys & np.uint64(0xFFFFFFFF), starts), np.uint64(most))
    return slots[starts] << np.uint64(32) | counts


def pack_slots(keys: np.ndarray, most: int) -> pa.RecordBatch:
    """``part, sizes, places, counts``: summed keys as arrays, a row for every 16 blocks of slots."""
    blocks = (keys >> np.uint64(32 + _BLOCK_BITS)).astype(np.int64)
    sizes = np.bincount(blocks, minlength=_ROWS * _ROW_BLOCKS).astype(np.uint32).reshape(_ROWS, _ROW_BLOCKS)
    ends = np.cumsum(sizes.sum(axis=1, dtype=np.int64))
    places = (keys >> np.uint64(32)).astype(np.uint16)
    counts = (keys & np.uint64(0xFFFFFFFF)).astype(np.min_scalar_type(most))
    parts = np.flatnonzero(sizes.any(axis=1))
    cut = [slice(ends[p - 1] if p else 0, ends[p]) for p in parts]
    return pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int32()), pa.array([sizes[p].tobytes() for p in parts], pa.binary()),
         pa.array([places[c].tobytes() for c in cut], pa.binary()),
         pa.array([counts[c].tobytes() for c in cut], pa.binary())], names=["part", "sizes", "places", "counts"])


def frequent_slots(rows: pd.DataFrame, least: int) -> np.ndarray:
    """The slots of one part whose counts in all packed rows add up to ``least``."""
    totals = np.zeros(_ROW_BLOCKS << _BLOCK_BITS, dtype=np.int64)
    for sizes, places, counts in zip(rows["sizes"], rows["places"], rows["counts"]):
        block = np.repeat(np.arange(_ROW_BLOCKS) << _BLOCK_BITS, np.frombuffer(sizes, np.uint32))
        totals[block + np.frombuffer(places, np.uint16)] += np.frombuffer(counts, np.min_scalar_type(least))
    return np.flatnonzero(totals >= least) + int(rows["part"].iloc[0]) * len(totals)


def frequent_hashes(chunks: DataFrame, least: int) -> np.ndarray:
    """Bitmap of the hashes of phrases that occur often enough."""
    def add_up(batches):
        hasher, held = WordHasher(), []
        for rows in chain.from_iterable(row_groups(batch, _CHARACTERS) for batch in batches):
            phrases = Phrases(rows, hasher)
            weights = np.minimum(phrases.weights, least).astype(np.uint64)
            for n in PHRASE_WORDS:
                places = phrases.starting(n)
                held.append(phrase_hashes(phrases.hashes, n)[places] << np.uint64(32) | weights[places])
            if sum(map(len, held)) > _HELD_PHRASES:
                held = [sum_slots(np.concatenate(held), least)]
                if len(held[0]) > _HELD_PHRASES // 2:
                    yield pack_slots(held.pop(), least)
        if sum(map(len, held)):
            yield pack_slots(sum_slots(np.concatenate(held), least), least)

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"hash": frequent_slots(rows, least)})

    packed = chunks.mapInArrow(add_up, "part int, sizes binary, places binary, counts binary")
    return hash_filter(packed.groupBy("part").applyInPandas(fill, "hash long"), "hash", _FILTER_BITS)


def add_up_phrases(tables: list[pa.Table]) -> pa.Table:
    """``lang, part, phrase, n`` with one row for each phrase."""
    keys = ["lang", "part", "phrase"]
    return pa.concat_tables(tables).group_by(keys).aggregate([("n", "sum")]).select([*keys, "n_sum"]) \
        .rename_columns([*keys, "n"])


def pack_phrases(table: pa.Table) -> pa.RecordBatch:
    """``lang, part, phrases, counts``: a row for each language and part, with its phrases sorted and compressed."""
    table = table.sort_by([(c, "ascending") for c in ("lang", "part", "phrase")]).combine_chunks()
    langs = table["lang"].combine_chunks().dictionary_encode()
    part, n = table["part"].to_numpy(), table["n"].to_numpy()
    code = langs.indices.to_numpy()
    starts = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (code[1:] != code[:-1]))))
    ends = np.append(starts[1:], len(part))
    texts = [zlib.compress(b"\n".join(table["phrase"][s:e].to_pylist()), 1) for s, e in zip(starts, ends)]
    return pa.RecordBatch.from_arrays(
        [langs.dictionary.take(pa.array(code[starts])), pa.array(part[starts], pa.int32()), pa.array(texts, pa.binary()),
         pa.array([zlib.compress(n[s:e].tobytes(), 1) for s, e in zip(starts, ends)], pa.binary())],
        names=["lang", "part", "phrases", "counts"])


def phrase_counts(chunks: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``lang, phrase, size, n`` of the phrases that pass; size 0 holds all words of a language.

    Common phrases stand in the chunks of every task. Each task sums its own
    and sends them sorted and compressed, in parts that follow from their hash.
    """
    parts = max(_LEAST_PARTS, chunks.count() // _PART_CHUNKS)

    def found(rows, hasher):
        phrases = Phrases(rows, hasher)
        words = phrases.starting(1)
        totals = np.bincount(phrases.chunk[words], phrases.weights[words], len(rows)).astype(np.int64)
        yield pa.table({"lang": phrases.langs, "part": np.zeros(len(rows), np.int32),
                        "phrase": pa.array([b""] * len(rows), pa.binary()), "n": totals})
        for n in PHRASE_WORDS:
            places = phrases.starting(n)
            places = places[passes(frequent, phrase_hashes(phrases.hashes, n)[places])]
            values, at, counts = phrases.summed(places, n)
            yield pa.table({"lang": pa.array([phrases.langs[i] for i in phrases.chunk[at].tolist()], pa.string()),
                            "part": (values >> np.uint64(32)).astype(np.int64).astype(np.int32) % parts,
                            "phrase": pa.array([phrases.text(i, n) for i in at.tolist()], pa.binary()), "n": counts})

    def count(batches):
        hasher, held = WordHasher(), []
        for rows in chain.from_iterable(row_groups(batch, _CHARACTERS) for batch in batches):
            held += found(rows, hasher)
            if sum(map(len, held)) > _HELD_TEXTS:
                held = [add_up_phrases(held)]
                if len(held[0]) > _HELD_TEXTS // 2:
                    yield pack_phrases(held.pop())
        if held:
            yield pack_phrases(add_up_phrases(held))

    def unpack(packed: pa.Table) -> pa.Table:
        tables = []
        for row in packed.to_pylist():
            texts = zlib.decompress(row["phrases"]).split(b"\n")
            tables.append(pa.table({"phrase": pa.array(texts, pa.binary()),
                                    "n": np.frombuffer(zlib.decompress(row["counts"]), np.int64)}))
        sums = pa.concat_tables(tables).group_by("phrase").aggregate([("n", "sum")])
        return pa.table({"lang": pa.array([packed["lang"][0].as_py()] * len(sums), pa.string()),
                         "phrase": sums["phrase"].cast(pa.string()), "n": sums["n_sum"]})

    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return chunks.mapInArrow(count, "lang string, part int, phrases binary, counts binary").groupBy("lang", "part") \
        .applyInArrow(unpack, "lang string, phrase string, n long").select("lang", "phrase", size.alias("size"), "n") \
        .where("size > 0 or n > 0")


def cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase cut after its first ``k`` words, for every ``k``."""
    words = F.split("phrase", " ")
    return phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the lowest-scoring cut, ties to the earliest.

    The score floor(1000000 a a / (l r)) is computed in whole decimals, which
    are exact for counts below 10^15.
    """
    count = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("n"))
    left = count.select("lang", F.col("part").alias("left"), F.col("n").alias("l"))
    right = count.select("lang", F.col("part").alias("right"), F.col("n").alias("r"))
    exact = {c: f"cast({c} as decimal(15,0))" for c in "alr"}
    ratio = F.expr(f"cast(1000000 as decimal(7,0)) * ({exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    return cuts(phrases).join(left, ["lang", "left"]).join(right, ["lang", "right"]) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(ratio.alias("score"), "k", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def inside_longer(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, longer``: the highest count of a longer phrase that holds this one."""
    words, size = F.split("phrase", " "), F.col("size")
    parts = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))))
    return phrases.where(size > 2).select("lang", F.explode(parts).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of two or three words of each language.

    ``lang, rank, phrase, a, l, r, n, score``: the phrase occurs ``a`` times,
    its two parts ``l`` and ``r`` times, and the language has ``n`` words.
    Phrases seen fewer than ``least`` times are left out, and so are those
    that stand inside a longer such phrase at least half of the time.

    Rows without a language count as ``und``; null and empty texts have no
    words. Repeated rows count each time. Ids and other columns play no part.
    """
    # Two passes read the chunks; a compressed table takes less room than a checkpoint.
    path = scratch_path(docs.sparkSession, "chunks")
    chunk_dictionary(docs).write.option("compression", "zstd").parquet(path)
    chunks = docs.sparkSession.read.parquet(path)
    counts = phrase_counts(chunks, frequent_hashes(chunks, least))
    counts = materialize(counts.where((F.col("size") == 0) | (F.col("n") >= least)))
    words = counts.where("size = 0").select("lang", "n")
    known = counts.where("size > 0").withColumnRenamed("n", "a")
    phrases = known.where("size > 1")
    loose = phrases.join(inside_longer(phrases), ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (100 * F.col("longer") < 50 * F.col("a"))).drop("longer")
    best = top_k_per_group(scored(loose, known), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank")
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Find the strongest phrases of each language over all documents."""
    return collocations(documents(spark, tables))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
