"""Prefix tree of conversations: which openings they share, and what sharing saves.

Turns are replaced by numbers from a dictionary, and the distinct sequences of
numbers are sorted over the cluster. Each shard of consecutive sequences goes
into a ternary search tree, the median first, so that the search for a turn
among its siblings stays balanced. Children are numbered after their parents,
so one walk backwards over the nodes sums members, leaves and savings.

Only nodes on the path of a shard's first or last sequence can have members in
other shards. They are sent on with their partial sums and merged: there are a
few per shard, however many conversations it holds.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.common import map_groups
from reelscope.session import materialize

FAMILY = 20
SHARED_TURNS = 4
SHARD_TURNS = 100_000
BROADCAST_ROWS = 1_000_000
_BLOCK = 1 << 16
_ROOT = ""
NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
PARTIAL = f"{NODE}, path string, parent_path string, words long"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, turn, words``: the dictionary number and word count of every turn, in order."""
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    key = F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    turns = materialize(rows.select("conv_id", F.row_number().over(order).alias("place"), key.alias("key"),
                                    F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")))
    numbers = materialize(turns.select("key").distinct().withColumn("turn", F.monotonically_increasing_id()))
    return turns.join(numbers, "key").select("conv_id", "place", "turn", "words")


def shared_openings(turns: DataFrame) -> DataFrame:
    """Conversations whose first turns are replaced by those of their family's first one.

    ``conv_id, turns``, an array of ``(place, turn, words)``. Conversation c
    takes crc32(c) mod 4 turns from conversation c - c mod 20 and keeps its own
    turns after as many.
    """
    convs = turns.select("conv_id").distinct().select(
        "conv_id", (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("first"),
        (F.crc32(F.col("conv_id").cast("string")) % SHARED_TURNS).alias("taken"))
    own = turns.where(F.col("place") > F.crc32(F.col("conv_id").cast("string")) % SHARED_TURNS)
    openings = turns.where(F.col("place") < SHARED_TURNS).withColumnRenamed("conv_id", "first")
    taken = convs.join(openings, "first", "left").select(
        "conv_id", *[F.when(F.col("place") <= F.col("taken"), F.col(c)).alias(c) for c in ("place", "turn", "words")])
    return own.unionByName(taken).groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.when(F.col("place").isNotNull(), F.struct("place", "turn", "words")))).alias("turns"))


def end_digests(ends: DataFrame) -> DataFrame:
    """``sequence, ends``: the digest of all ``conv_id`` of a sequence, ascending and joined by commas.

    Ids are joined in blocks first; the blocks then stream through the digest in order.
    """
    blocks = ends.groupBy("sequence", F.floor(F.col("conv_id") / _BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches):
        current, digest = None, None
        for batch in batches:
            done = []
            for sequence, ids in zip(*(batch[c].to_pylist() for c in ("sequence", "ids"))):
                if sequence == current:
                    digest.update(f",{ids}".encode())
                    continue
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = sequence, hashlib.sha256(ids.encode())
            yield to_batch(done)
        if current is not None:
            yield to_batch([(current, digest.hexdigest())])

    def to_batch(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["sequence", "ends"])

    return blocks.repartition("sequence").sortWithinPartitions("sequence", "block") \
        .mapInArrow(run, "sequence string, ends string")


def distinct_sequences(convs: DataFrame) -> DataFrame:
    """``turns, words, n, first, ends``: every sequence once, with its conversations' number and smallest id."""
    keyed = materialize(convs.select("conv_id", F.col("turns.turn").alias("turns"), F.col("turns.words").alias("words"))
                        .withColumn("sequence", F.md5(F.array_join(F.col("turns").cast("array<string>"), ",").cast("binary"))))
    return keyed.groupBy("sequence").agg(F.first("turns").alias("turns"), F.first("words").alias("words"),
                                         F.count("*").alias("n"), F.min("conv_id").alias("first")) \
        .join(end_digests(keyed.select("sequence", "conv_id")), "sequence") \
        .select("turns", "words", "n", "first", "ends")


def median_first(n: int) -> Iterator[int]:
    """0 to n-1 in the order that keeps a search tree balanced."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


class TernaryTree:
    """Nodes as parallel lists; node 0 is the root, which has no turn."""

    def __init__(self):
        self.turn, self.low, self.high, self.down = [None], [0], [0], [0]
        self.parent, self.depth, self.words = [0], [0], [0]
        self.members, self.first, self.ends = [0], [None], [None]

    def _add(self, turn: int, parent: int, words: int) -> int:
        for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.down, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.words, words), (self.members, 0),
                              (self.first, None), (self.ends, None)):
            column.append(value)
        return len(self.turn) - 1

    def child(self, node: int, turn: int, words: int) -> int:
        """The child of ``node`` with this turn, made if missing."""
        side, at = self.down, node
        while found := side[at]:
            if self.turn[found] == turn:
                return found
            side, at = (self.low if turn < self.turn[found] else self.high), found
        side[at] = made = self._add(turn, node, words)
        return made

    def insert(self, turns: list[int], words: list[int], n: int, first: int, ends: str) -> list[int]:
        """Add a sequence and return its path."""
        path = [0]
        for turn, count in zip(turns, words):
            path.append(self.child(path[-1], turn, count))
        self.members[path[-1]], self.first[path[-1]], self.ends[path[-1]] = n, first, ends
        return path


def shard_nodes(rows: list[tuple]) -> list[tuple]:
    """The nodes of sorted sequences: whole ones, and those with a ``path`` that other shards may share."""
    tree, edge = TernaryTree(), {0: _ROOT}
    for i in median_first(len(rows)):
        path = tree.insert(*rows[i])
        if i in (0, len(rows) - 1):
            for above, node in zip(path, path[1:]):
                edge[node] = xxhash.xxh128_hexdigest(f"{edge[above]},{tree.turn[node]}")
    size = len(tree.turn)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, 0, -1):
        parent = tree.parent[node]
        tree.members[parent] += tree.members[node]
        tree.first[parent] = min(x for x in (tree.first[parent], tree.first[node]) if x is not None)
        if node not in edge:
            leaves[node] = leaves[node] or 1
            saved[node] += (tree.members[node] - 1) * tree.words[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    out = []
    for node in range(size):
        parent = tree.parent[node]
        inner = node and parent not in edge
        out.append((tree.first[node], tree.depth[node], tree.first[parent] if inner else None, tree.members[node],
                    children[node], leaves[node], saved[node], tree.ends[node], edge.get(node),
                    edge[parent] if node and not inner else None, tree.words[node]))
    return out


def merge_edges(partial: DataFrame) -> DataFrame:
    """Whole nodes from the partial sums of shards, with their ``path``; subtrees are summed from the deepest up."""
    sums = partial.groupBy("path", "parent_path", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("depth", ascending=False, ignore_index=True)
        place = {path: i for i, path in enumerate(rows["path"])}
        first, n = rows["conv_id"].tolist(), rows["n_convs"].tolist()
        children, leaves, saved = (rows[c].tolist() for c in ("n_children", "n_leaves", "saved_tokens"))
        above = [place.get(p) for p in rows["parent_path"]]
        for i, (parent, words) in enumerate(zip(above, rows["words"].tolist())):
            leaves[i] = leaves[i] or 1
            saved[i] += (n[i] - 1) * words
            if parent is not None:
                children[parent] += 1
                leaves[parent] += leaves[i]
                saved[parent] += saved[i]
        parents = pd.array([None if p is None else first[p] for p in above], dtype="Int64")
        return rows.assign(parent_conv_id=parents, n_children=children, n_leaves=leaves, saved_tokens=saved)[
            [c.split()[0] for c in PARTIAL.split(", ")]]

    return sums.groupBy().applyInPandas(merge, PARTIAL)


def prefix_tree(convs: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct opening of the conversations ``conv_id, turns``.

    A node is named by its smallest member and its depth; the root has depth 0
    and no parent. ``n_leaves`` and ``saved_tokens`` cover the node's subtree:
    the savings are the words of a turn times the members that need not repeat it.
    """
    sequences = materialize(distinct_sequences(convs))
    size = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = sequences.repartitionByRange(1 + size // shard_turns, "turns").sortWithinPartitions("turns")
    nodes = materialize(map_groups(shards, PARTIAL, lambda: shard_nodes, 64 * shard_turns))
    edges = materialize(merge_edges(nodes.where("path is not null")))
    parents = edges.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent"))
    if edges.count() <= BROADCAST_ROWS:
        parents = F.broadcast(parents)
    whole = nodes.where("path is null")
    below = whole.where("parent_path is not null").join(parents, "parent_path").withColumn("parent_conv_id", F.col("parent"))
    columns = [c.split()[0] for c in NODE.split(", ")]
    return whole.where("parent_path is null").select(columns).unionByName(below.select(columns)) \
        .unionByName(edges.select(columns)).fillna(_NO_ENDS, ["ends_sha256"])


def conversation_openings(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The prefix tree of ``conversations`` after families share their openings.

    Turns are ordered by ``turn``, null first; equal ones by role and text, so
    repeated rows are repeated turns. Null roles and texts are empty. Rows
    without a ``conv_id`` belong to no conversation and are left out. Without
    rows there is no node. Other columns play no part.
    """
    return prefix_tree(shared_openings(numbered_turns(conversations)), shard_turns)


def conversation_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Build the prefix tree of all conversations."""
    return conversation_openings(spark.read.parquet(f"{tables}/conversations.parquet"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
