"""Near-duplicate texts by character-shingle Jaccard similarity.

1. Exact copies are collapsed first: each distinct text is hashed once, so
   a text reposted many times costs one signature, not many.
2. Each distinct text gets a MinHash signature of its distinct k-code-point
   shingles (NumPy inside an Arrow-batched pandas UDF).
3. Signatures are cut into bands; texts sharing a band are candidates. With
   32 bands of 4 rows a pair at J = 0.8 is missed with probability 5e-8.
4. Candidates are verified by exact Jaccard on their shingle sets, so every
   returned pair is exact.
5. Pairs of distinct texts expand to all pairs of their copies, and copies
   of one text pair with each other at J = 1. Both expansions split large
   groups into blocks (see ``similarity.pairs_in_groups``).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.operators.segment import spread
from reelscope.operators.similarity import pairs_in_groups
from reelscope.session import materialize

SHINGLE = 5
BANDS, ROWS = 32, 4
_MERSENNE = np.uint64((1 << 61) - 1)


def shingle_hashes(text: str, k: int = SHINGLE) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's k-code-point substrings."""
    cps = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    n = len(cps) - k + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    h = np.zeros(n, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for j in range(k):
            h = h * np.uint64(1_000_003) + cps[j:j + n]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
    return np.unique(h)


def _coefficients(num: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a = rng.integers(1, (1 << 61) - 1, size=num, dtype=np.uint64)
    b = rng.integers(0, (1 << 61) - 1, size=num, dtype=np.uint64)
    return a, b


def signature(hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """MinHash values of a shingle set under the permutations (a, b)."""
    if len(hashes) == 0:
        return np.zeros(len(a), dtype=np.int64)
    x = (hashes >> np.uint64(3))[None, :]
    with np.errstate(over="ignore"):
        v = (a[:, None] * x + b[:, None]) >> np.uint64(3)
    return v.min(axis=1).astype(np.int64)


def exact_jaccard(left: str, right: str, k: int = SHINGLE) -> float:
    a, b = shingle_hashes(left, k), shingle_hashes(right, k)
    inter = len(np.intersect1d(a, b, assume_unique=True))
    union = len(a) + len(b) - inter
    return inter / union if union else 1.0


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                         seed: int = 42, k: int = SHINGLE, bands: int = BANDS,
                         rows: int = ROWS) -> DataFrame:
    """``(id_a, id_b, jaccard)`` with id_a < id_b for all pairs with J >= threshold."""
    texts = docs.where(F.char_length(text_col) >= k).select(
        F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
        F.sha2(F.col(text_col), 256).alias("_key"))
    distinct = texts.groupBy("_key").agg(F.first("_text").alias("_text"))
    a, b = _coefficients(bands * rows, seed)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def minhash(col: pd.Series) -> pd.Series:
        return col.map(lambda s: signature(shingle_hashes(s, k), a, b).tolist())

    # Signatures are read twice by the band join; compute them once.
    sigs = materialize(spread(distinct).select("_key", minhash("_text").alias("_sig")))
    banded = sigs.select("_key", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda i: F.xxhash64(F.slice("_sig", i * rows + 1, rows)))).alias("_band", "_h"))
    cand = pairs_in_groups(banded.select(F.concat_ws(":", "_band", "_h").alias("_g"), "_key"),
                           "_g", "_key").select("id_a", "id_b").distinct()

    @F.pandas_udf(T.DoubleType())
    def jaccard(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([exact_jaccard(p, q, k) for p, q in zip(x, y)])

    tl, tr = distinct.alias("l"), distinct.alias("r")
    verified = (cand.join(tl, F.col("id_a") == F.col("l._key"))
                .join(tr, F.col("id_b") == F.col("r._key"))
                .select(F.col("id_a").alias("ka"), F.col("id_b").alias("kb"),
                        jaccard(F.col("l._text"), F.col("r._text")).alias("jaccard"))
                .where(F.col("jaccard") >= threshold))
    members = texts.select("_key", "_id")
    ma, mb = members.alias("ma"), members.alias("mb")
    across = (verified.join(ma, F.col("ka") == F.col("ma._key"))
              .join(mb, F.col("kb") == F.col("mb._key"))
              .select(F.least("ma._id", "mb._id").alias("id_a"),
                      F.greatest("ma._id", "mb._id").alias("id_b"), "jaccard"))
    copies = pairs_in_groups(members, "_key", "_id").select(
        "id_a", "id_b", F.lit(1.0).alias("jaccard"))
    return across.unionByName(copies)


# Tasks receive this module's helpers by value, so executors need no copy
# of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
