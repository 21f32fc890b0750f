"""Near-duplicate documents by Order MinHash.

A text is a sequence of five-word shingles, each labelled with its occurrence
number. One sketch picks the few shingles with the smallest hashes and keeps
them in text order, so it changes when words are edited or moved. Texts that
share a sketch are candidates. They are verified by aligning their words:
shingles that both hold within a band as wide as the edits allow are anchors,
and the words between two anchors are aligned by their longest common
subsequence. The similarity is the share of aligned words, so one changed
word costs one word and not five shingles.
"""

from __future__ import annotations

import bisect
import sys

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.common import documents, map_rows, row_id
from reelscope.operators.graph import connected_components
from reelscope.session import materialize

WORDS = 5
SIMILARITY = 0.8
TABLES, PICKED = 56, 3
GROUP_ROWS, GROUP_CHARACTERS = 8_000, 8_000_000
TASK_CHARACTERS = 4_000_000
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, TABLES, dtype=np.uint64) | np.uint64(1)
_CACHED_WORDS = 400_000
_WINDOW = 1_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _K2
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > _CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def word_hashes(text: str, hashes: WordHashes) -> np.ndarray:
    """A hash for each lower-cased word; long texts are split window by window."""
    parts, at = [], 0
    while at < len(text):
        end = at + _WINDOW
        while end < len(text) and not text[end].isspace():
            end += 1
        parts.append(np.array([hashes[w] for w in text[at:end].lower().split()], dtype=np.uint64))
        at = end
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)


def labelled(x: np.ndarray) -> np.ndarray:
    """The same hashes, later occurrences of a value changed by their number, so that all differ."""
    order = np.argsort(x, kind="stable")
    again = np.flatnonzero(x[order[1:]] == x[order[:-1]])
    if not len(again):
        return x
    places = np.arange(len(again))
    first = np.concatenate(([True], np.diff(again) > 1))
    number = places - np.maximum.accumulate(np.where(first, places, 0)) + 1
    out, repeats = x.copy(), order[again + 1]
    out[repeats] = _mix(x[repeats] + number.astype(np.uint64) * _K1)
    return out


def shingles(words: np.ndarray) -> np.ndarray:
    """Labelled shingles in text order; fewer than five words make one shingle."""
    if not len(words):
        return words
    n = max(1, len(words) - WORDS + 1)
    x = np.zeros(n, dtype=np.uint64)
    for i in range(min(WORDS, len(words))):
        x = x * _K1 + words[i:i + n]
    return labelled(_mix(x))


def picked_places(x: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """For each seed the places of the shingles with the smallest hashes, in text order."""
    if len(x) <= PICKED:
        return np.tile(np.arange(len(x)), (len(seeds), 1))
    hashed = x * seeds[:, None]
    if len(x) > 256:
        # About 32 shingles of each row lie below the limit; only they are ordered.
        row, place = np.nonzero(hashed < np.uint64((1 << 64) // len(x) * 32))
        found = np.bincount(row, minlength=len(seeds))
        if found.min() >= PICKED:
            order = np.lexsort((hashed[row, place], row))
            starts = np.cumsum(found) - found
            return np.sort(place[order[starts[:, None] + np.arange(PICKED)]], axis=1)
    return np.sort(np.argpartition(hashed, PICKED - 1, axis=1)[:, :PICKED], axis=1)


def sketches(x: np.ndarray) -> np.ndarray:
    """One key per table: the picked shingles in text order."""
    keys = []
    step = max(1, _WINDOW // len(x))
    for at in range(0, TABLES, step):
        seeds = _SEEDS[at:at + step]
        key = seeds.copy()
        for column in x[picked_places(x, seeds)].T:
            key = key * _K1 + column
        keys.append(_mix(key))
    return np.concatenate(keys).view(np.int64)


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence; a bit stands for each word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every = free = (1 << len(a)) - 1
    for word in b:
        hit = free & places.get(word, 0)
        free = (free + hit | free - hit) & every
    return len(a) - free.bit_count()


def longest_chain(places: np.ndarray) -> np.ndarray:
    """Indexes of a longest increasing subsequence of distinct numbers."""
    if (np.diff(places) > 0).all():
        return np.arange(len(places))
    ends: list[int] = []
    last: list[int] = []
    before = []
    for i, p in enumerate(places.tolist()):
        at = bisect.bisect_left(ends, p)
        ends[at:at + 1], last[at:at + 1] = [p], [i]
        before.append(last[at - 1] if at else -1)
    chain = [last[-1]]
    while before[chain[-1]] >= 0:
        chain.append(before[chain[-1]])
    return np.array(chain[::-1])


def aligned_similarity(a: tuple, b: tuple, least: float = SIMILARITY) -> float:
    """Share of words that align in order, of all words of both texts.

    A text is a pair of its word hashes and its shingles. Work stops once the
    result is known to reach ``least`` (the value is then a lower bound) or
    known to miss it (then it is 0).
    """
    (wa, xa), (wb, xb) = a, b
    total = len(wa) + len(wb)
    need = least * total / 2
    if min(len(wa), len(wb)) < need:
        return 0.0
    _, left, right = np.intersect1d(xa, xb, assume_unique=True, return_indices=True)
    near = np.abs(left - right) <= max(len(wa), len(wb)) - need
    left, right = left[near], right[near]
    if not len(left):
        return 0.0
    order = np.argsort(left)
    left, right = left[order], right[order]
    chain = longest_chain(right)
    left, right = left[chain], right[chain]
    size = min(WORDS, len(wa), len(wb))
    steps = np.minimum(np.diff(left), np.diff(right))
    aligned = int(np.minimum(steps, size).sum()) + size
    starts_a, ends_a = np.append(0, left + size), np.append(left, len(wa))
    starts_b, ends_b = np.append(0, right + size), np.append(right, len(wb))
    gaps = np.minimum(ends_a - starts_a, ends_b - starts_b)
    possible = aligned + int(gaps[gaps > 0].sum())
    for k in np.flatnonzero(gaps > 0).tolist():
        if aligned >= need or possible < need:
            break
        found = common_words(wa[starts_a[k]:ends_a[k]].tolist(), wb[starts_b[k]:ends_b[k]].tolist())
        aligned, possible = aligned + found, possible - int(gaps[k]) + found
    return 2 * aligned / total if aligned >= need else 0.0


def link_to_leader(rows: pd.DataFrame, leader: int, hashes: WordHashes, least: float) -> list[tuple[int, int]]:
    """Verified links between the leader and the other texts of its group."""
    texts = {}
    for doc_id, text in zip(rows["doc_id"], rows["text"]):
        words = word_hashes(text, hashes)
        texts[doc_id] = words, shingles(words)
    first = texts.pop(leader)
    return [(leader, doc_id) for doc_id, text in texts.items() if aligned_similarity(first, text, least) >= least]


def rows_by_key(keys: list[np.ndarray]) -> dict[int, np.ndarray]:
    """For each sketch the numbers of the rows that have it, ascending."""
    row, key = np.repeat(np.arange(len(keys)), [len(k) for k in keys]), np.concatenate(keys)
    order = np.argsort(key, kind="stable")
    cuts = np.flatnonzero(np.diff(key[order])) + 1
    return dict(zip(key[order[np.append(0, cuts)]].tolist(), np.split(row[order], cuts)))


def link_blocks(a: pd.DataFrame, b: pd.DataFrame, hashes: WordHashes, least: float) -> list[tuple[int, int]]:
    """Verified links that connect all similar texts of two blocks, or of one block given twice.

    Pairs already connected, here or by their ``class``, are not compared.
    """
    same = a is b
    rows = a if same else pd.concat((a, b))
    ids, keys = rows["doc_id"].tolist(), [np.asarray(k, dtype=np.int64) for k in rows["keys"]]
    words = [word_hashes(t, hashes) for t in rows["text"]]
    texts = [(w, shingles(w)) for w in words]
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes) - sizes
    numbers = np.unique(np.concatenate([labelled(w) for w in words]), return_inverse=True)[1]
    own = np.zeros(len(numbers), dtype=np.int32)
    label = np.unique(rows["class"], return_inverse=True)[1]
    sharing, links = rows_by_key(keys), []
    for i in range(len(ids) if same else len(a)):
        near = [sharing[k] for k in keys[i].tolist()]
        hit, common = np.unique(np.concatenate([r[np.searchsorted(r, i + 1 if same else len(a)):] for r in near]),
                                return_counts=True)
        other = label[hit] != label[i]
        hit, common = hit[other], common[other]
        if not len(hit):
            continue
        # Texts that share too few words in any order need no alignment.
        mine = numbers[starts[i]:starts[i] + sizes[i]]
        own[mine] = 1
        ends = np.cumsum(sizes[hit])
        theirs = np.arange(ends[-1]) + np.repeat(starts[hit] - ends + sizes[hit], sizes[hit])
        shared = np.add.reduceat(own[numbers[theirs]], ends - sizes[hit])
        own[mine] = 0
        enough = 2 * shared >= least * (sizes[i] + sizes[hit])
        hit = hit[enough][np.argsort(-common[enough], kind="stable")]
        while len(hit):
            j, hit = hit[0], hit[1:]
            if aligned_similarity(texts[i], texts[j], least) >= least:
                links.append((ids[i], ids[j]))
                label[label == label[j]] = label[i]
                hit = hit[label[hit] != label[i]]
    return links


def led(buckets: DataFrame, *more: Column) -> DataFrame:
    """``doc_id, leader``, the smallest id met in any bucket, and more about the buckets of each document."""
    leaders = buckets.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where(F.col("n") > 1)
    return buckets.join(leaders, "key").groupBy("doc_id").agg(
        F.min("leader").alias("leader"), *more)


def parts_of(rows: DataFrame, group: str) -> DataFrame:
    """Each group with the number of parts ``s`` that keep rows and characters within bounds."""
    return rows.groupBy(group).agg(F.greatest(F.ceil(F.count("*") / GROUP_ROWS),
                                              F.ceil(F.sum("size") / GROUP_CHARACTERS)).alias("s"))


def compare(placed: DataFrame, texts: DataFrame, keys: list[str], link) -> DataFrame:
    """Links ``a, b`` found by ``link`` in every group of ``placed`` rows, many small groups to a task."""
    characters = placed.agg(F.sum("size")).first()[0] or 0

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, found = WordHashes(), []
        for key, group in rows.groupby(keys):
            found += link(key, group, hashes)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    task = F.pmod(F.xxhash64(*keys), F.lit(1 + characters // TASK_CHARACTERS))
    return materialize(placed.join(texts, "doc_id").withColumn("task", task)
                       .groupBy("task").applyInPandas(links, "a long, b long"))


def leader_links(members: DataFrame, leaders: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between texts and their leader, whose text goes to each part of a large group."""
    led_by = members.join(leaders.where("leader < doc_id").select("doc_id", "leader"), "doc_id") \
        .select("doc_id", "size", "leader")
    parts = materialize(parts_of(led_by, "leader"))
    followers = led_by.join(parts, "leader") \
        .select("doc_id", "size", "leader", F.pmod(F.xxhash64("doc_id"), F.col("s")).alias("part"))
    firsts = members.join(parts.select(F.col("leader").alias("doc_id"), "s"), "doc_id") \
        .select("doc_id", "size", F.col("doc_id").alias("leader"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.col("s") - 1)).alias("part"))

    def link(key, group, hashes):
        return link_to_leader(group, key[0], hashes, least) if len(group) > 1 else []

    return compare(materialize(followers.unionByName(firsts)), texts, ["leader", "part"], link)


def open_links(members: DataFrame, buckets: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between texts of different classes that share a bucket.

    Texts connected by such buckets form a neighbourhood; a large one is split
    into blocks, and every pair of blocks is compared in a group of its own.
    """
    mixed = buckets.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")) \
        .where("low < high").select("key")
    leaders = materialize(led(buckets.join(mixed, "key", "left_semi"), F.collect_set("leader").alias("others"),
                              F.collect_set("key").alias("keys")))
    edges = leaders.select("leader", F.explode("others").alias("other")).distinct()
    near = connected_components(edges, "leader", "other").select(F.col("vertex").alias("leader"), "component")
    rows = materialize(members.select("doc_id", "size", "class").join(leaders.join(near, "leader", "left").select(
        "doc_id", "keys", F.coalesce("component", "leader").alias("g")), "doc_id"))
    placed = materialize(
        rows.join(parts_of(rows, "g"), "g").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("s")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("s") - 1)))
        .select("doc_id", "size", "keys", "class", "g", "block", F.least("block", "other").alias("g1"),
                F.greatest("block", "other").alias("g2")))

    def link(key, group, hashes):
        a = group[group["block"] == key[1]]
        b = a if key[1] == key[2] else group[group["block"] == key[2]]
        return link_blocks(a, b, hashes, least) if len(a) and len(b) else []

    return compare(placed, texts, ["g", "g1", "g2"], link)


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, kept`` for every row of ``docs``.

    The class is the smallest id reached by links between similar texts, and
    its document is the one kept. Null texts and texts without a word are in
    a class of their own. A row without an id gets one from ``row_id``; rows
    that share an id count as one document.

    Exact copies are compared once. Every other text is first compared with
    the smallest id it shares a sketch with, which settles most copies; only
    buckets that then still hold different classes are compared further.
    """
    texts = docs.select(row_id().alias("doc_id"), "text")

    def start():
        hashes = WordHashes()

        def sketch(doc_id, text):
            x = shingles(word_hashes(text or "", hashes))
            return [(doc_id, xxhash.xxh128_digest(text), len(text), sketches(x).tolist())] if len(x) else []
        return sketch

    sketched = materialize(map_rows(texts, "doc_id long, copy binary, size long, keys array<long>", start))
    first = sketched.groupBy("copy").agg(F.min("doc_id").alias("id"))
    copies = materialize(sketched.select("doc_id", "copy").join(first, "copy").select("doc_id", "id"))
    distinct = sketched.join(copies.where(F.col("doc_id") == F.col("id")).select("doc_id"), "doc_id", "left_semi") \
        .dropDuplicates(["doc_id", "copy"])
    leaders = materialize(led(distinct.select("doc_id", F.explode("keys").alias("key"))))
    members = materialize(distinct.join(leaders.select("doc_id"), "doc_id", "left_semi"))
    links = leader_links(members, leaders, texts, least)
    # Two steps up from text to leader name most classes; a class named twice only costs comparisons.
    above = links.groupBy(F.col("b").alias("doc_id")).agg(F.min("a").alias("up"))
    top = above.select(F.col("doc_id").alias("up"), F.col("up").alias("top"))
    members = materialize(members.join(above.join(top, "up", "left"), "doc_id", "left")
                          .withColumn("class", F.coalesce("top", "up", "doc_id")).drop("top", "up"))
    buckets = members.select("doc_id", "class", F.explode("keys").alias("key"))
    classes = connected_components(links.unionByName(open_links(members, buckets, texts, least)), "a", "b") \
        .select(F.col("vertex").alias("id"), "component")
    found = copies.join(classes, "id", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "id")).alias("class_id"))
    return texts.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("class_id", "doc_id") == F.col("doc_id")).alias("kept"))


def one_per_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stand for their class, with all their columns; of a repeated row one stays."""
    copies = near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, row_id() == copies["_copy"], "left_anti").dropDuplicates(["doc_id", "text"])


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Find the near-duplicate classes of all documents."""
    return near_duplicates(documents(spark, tables))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
