"""The best items for each user that the user does not have yet.

Two ways to score items: by inner products of factors, and by a sum over the
items that a user has. Both deal users into blocks and hand on the best items
of each user only, never a row for every user and item compared.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every block of users is handed all item factors. Their number stays the same up to MOST_USERS in a block.
USER_BLOCKS, FEWEST_USERS, MOST_USERS = 48, 1_000, 200_000
# Users that are multiplied with a batch of items at once.
USERS_AT_ONCE = 500
# Items that users have, in a group of users whose sums are built together.
OWN_ROWS = 20_000


def first_places(groups: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` of each group by ``order``, which sorts by group first, and their places from 0."""
    groups = groups[order]
    starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1]))) if len(groups) else groups
    place = np.arange(len(groups)) - np.repeat(starts, np.diff(np.concatenate((starts, [len(groups)]))))
    return order[place < k], place[place < k]


class UserBlock:
    """Users with their factors, the items they have and the ``k`` best other items so far."""

    def __init__(self, row: dict, k: int):
        self.ids, self.k = row["_ids"], k
        self.factors = row["_values"].reshape(len(self.ids), -1)
        self.norms = np.linalg.norm(self.factors, axis=1)
        by_item = np.argsort(row["_own"], kind="stable")
        self.own = row["_own"][by_item]
        self.owners = np.repeat(np.arange(len(self.ids)), row["_sizes"])[by_item]
        self.scores = np.full((len(self.ids), k), -np.inf, np.float32)
        self.items = np.full((len(self.ids), k), -1, np.int64)

    def offer(self, longest: float, items: np.ndarray, factors: np.ndarray) -> None:
        """Takes over what is better. No row of ``factors`` is longer than ``longest``, so
        users whose last score is out of its reach are passed over (Cauchy-Schwarz)."""
        reach = ~(self.norms * longest * (1 + 1e-5) < self.scores[:, -1])
        if not reach.any():
            return
        low = np.searchsorted(self.own, items)
        n = np.searchsorted(self.own, items, side="right") - low
        at = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        taken = np.zeros(len(self.ids), np.int64)
        for users in np.array_split(np.flatnonzero(reach), -(-reach.sum() // USERS_AT_ONCE)):
            scores = self.factors[users] @ factors.T
            taken[:] = -1
            taken[users] = np.arange(len(users))
            rows = taken[self.owners[at]]
            scores[rows[rows >= 0], np.repeat(np.arange(len(items)), n)[rows >= 0]] = -np.inf
            least = self.scores[users, -1]
            if len(items) > self.k and np.isneginf(least).any():
                least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
            rows, columns = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            self._merge(users, rows, scores[rows, columns], items[columns])

    def _merge(self, users: np.ndarray, rows: np.ndarray, scores: np.ndarray, items: np.ndarray) -> None:
        better = np.flatnonzero(np.bincount(rows, minlength=1))
        rows = np.concatenate((rows, np.repeat(better, self.k)))
        scores = np.concatenate((scores, self.scores[users[better]].ravel()))
        items = np.concatenate((items, self.items[users[better]].ravel()))
        best, place = first_places(rows, np.lexsort((items, -scores, rows)), self.k)
        self.scores[users[rows[best]], place] = scores[best]
        self.items[users[rows[best]], place] = items[best]

    def best(self) -> pa.RecordBatch:
        rows, places = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[rows]), pa.array(self.items[rows, places]), pa.array(self.scores[rows, places])],
            names=["mid", "media_id", "score"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every batch of items as one row."""
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_pylist([{
                "_longest": batch["_norm"][0].as_py(), "_ids": batch["media_id"].to_numpy(),
                "_values": batch["features"].flatten().to_numpy()}],
                pa.schema([("_longest", pa.float64()), ("_ids", pa.list_(pa.int64())),
                           ("_values", pa.list_(pa.float32()))]))


def best_by_factors(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``mid, media_id, score``: per user the ``k`` items with the highest inner
    product of ``features`` that are not in ``own``; ties go to the smaller id.

    ``users`` holds mid, features and own (the user's items), ``items`` media_id
    and features. The items with the longest factors come first, so that most
    users need not be compared with the others.
    """
    n = users.count()
    blocks = max(1, min(USER_BLOCKS, n // FEWEST_USERS), -(-n // MOST_USERS))
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    chunks = items.select("media_id", "features", norm.alias("_norm")).orderBy(F.desc("_norm")) \
        .mapInArrow(_pack, "_longest double, _ids array<long>, _values array<float>") \
        .withColumn("_to", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rows = users.groupBy(F.pmod(F.xxhash64("mid"), F.lit(blocks)).cast("int").alias("_to")) \
        .agg(F.collect_list(F.struct("mid", "features", "own")).alias("_r")) \
        .select("_to", F.col("_r.mid").alias("_ids"), F.flatten("_r.features").alias("_values"),
                F.flatten("_r.own").alias("_own"), F.transform("_r.own", F.size).alias("_sizes"))
    dealt = rows.unionByName(chunks, allowMissingColumns=True).repartitionById(blocks, F.col("_to")) \
        .sortWithinPartitions("_to", F.desc_nulls_first("_longest"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = to = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i] for c in batch.schema.names}
                arrays = {c: row[c].values.to_numpy() for c in ("_ids", "_values", "_own", "_sizes") if row[c].is_valid}
                if "_own" in arrays:
                    if block:
                        yield block.best()
                    block, to = UserBlock(arrays, k), row["_to"].as_py()
                elif row["_to"].as_py() == to:
                    block.offer(row["_longest"].as_py(), arrays["_ids"], arrays["_values"].reshape(len(arrays["_ids"]), -1))
        if block:
            yield block.best()

    return dealt.mapInArrow(search, "mid long, media_id long, score float")


def best_by_neighbours(own: DataFrame, close: DataFrame, fallback: DataFrame, k: int) -> DataFrame:
    """``mid, media_id``: per user the ``k`` items with the highest sum of cosines.

    Each item of a user (``own``: mid, media_id) adds the ``cos_sim`` of the items
    ``compare_media_id`` that ``close`` lists for it. Sums equal after rounding to
    9 decimals go to the item with the first ``place`` in ``fallback`` (mid,
    media_id, place), then to the smaller id. Other items of ``fallback`` follow.
    """
    groups = -(-own.count() // OWN_ROWS) or 1
    # An item's list travels as one row, which many users with the item repeat: it compresses well.
    lists = close.groupBy("media_id").agg(F.collect_list(F.struct("compare_media_id", "cos_sim")).alias("_c")) \
        .select("media_id", F.col("_c.compare_media_id").alias("_near"), F.col("_c.cos_sim").alias("_cos"))
    rows = own.select("mid", "media_id").join(lists, "media_id", "left") \
        .unionByName(fallback.select("mid", "media_id", "place"), allowMissingColumns=True)

    def best(table: pa.Table) -> pa.Table:
        mids, users = np.unique(table["mid"].to_numpy(), return_inverse=True)
        near, cos = table["_near"].combine_chunks(), table["_cos"].combine_chunks()
        sizes = near.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        rows = len(users)
        items, at = np.unique(np.concatenate((table["media_id"].to_numpy(), near.flatten().to_numpy())),
                              return_inverse=True)
        place = table["place"].fill_null(0).to_numpy()
        cells = np.concatenate((users, np.repeat(users, sizes))) * len(items) + at
        # The user's own items are no candidates.
        cells, first, cell = np.unique(cells, return_index=True, return_inverse=True)
        total = np.bincount(cell[rows:], cos.flatten().to_numpy(), len(cells))
        alike = np.bincount(cell[rows:], minlength=len(cells)) > 0
        places = np.where(first < rows, place[np.minimum(first, rows - 1)], np.iinfo(np.int32).max)
        users, at = np.divmod(cells, len(items))
        score = np.where(alike, np.round(total, 9), -np.inf)
        free = np.flatnonzero(places > 0)
        order = free[np.lexsort((at[free], places[free], -score[free], users[free]))]
        chosen, _ = first_places(users, order, k)
        return pa.table({"mid": mids[users[chosen]], "media_id": items[at[chosen]]})

    return rows.groupBy(F.pmod(F.xxhash64("mid"), F.lit(groups))).applyInArrow(best, "mid long, media_id long")


# Tasks receive this module's helpers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
