import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from reelscope.llm.benchmark_overlap import benchmark_overlap
from reelscope.llm.byte_words import WordHasher, byte_table, hash_filter, passes, phrase_hashes

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words_of(text):
    return WORD.findall((text or "").translate(CAPITALS))


def brute_force(text, items):
    words, hit, ids = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        for i in range(max(1, len(item) - 9) if item else 0):
            window = item[i:i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    ids.add(item_id)
    ids = sorted(str(i) for i in ids if i is not None)
    return len(words), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)


def test_equals_brute_force(spark, make_docs):
    """Made-up words from a small alphabet, so that parts of windows occur everywhere."""
    rng = random.Random(6)
    say = lambda n: rng.choices(["ab", "cd", "ef", "gh", "ij", "É", "9x"], k=n)
    items = [(i, " ".join(say(rng.randint(4, 40)))) for i in range(60)]
    items += [(7, "one two"), (100, "Über"), (100, "x y z"), (200, "a a a a a a a a a a a a"), (300, None), (400, " .,"),
              (None, "lost item words"), (9, items[9][1])]
    docs = []
    for _ in range(250):
        words = say(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            item = rng.choice(items)[1] or ""
            item = item.split()
            start = rng.randint(0, max(0, len(item) - 10))
            at = rng.randint(0, len(words))
            words[at:at] = item[start:start + rng.randint(1, 20)]
        docs.append(rng.choice([" ", ", ", "-\\n"]).join(words).upper())
    docs += [None, "", "...", "ONE\ttwo", "one\x00TWO over über", "a " * 30, "the lost item words", docs[0]]
    table = make_docs(docs).withColumn("n_words", F.lit(1)).withColumn("window", F.lit("w"))
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("shingle", F.lit(0))
    got = {r["doc_id"]: tuple(r)[1:] for r in benchmark_overlap(table, benchmark).collect()}
    assert got == {i: brute_force(d, items) for i, d in enumerate(docs)}


def test_no_rows(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "some made-up words")], "item_id long, text string")
    assert benchmark_overlap(make_docs([]), benchmark).count() == 0
    rows = benchmark_overlap(make_docs(["some words"]), benchmark.limit(0)).collect()
    assert [tuple(r)[:4] for r in rows] == [(0, 2, 0, 0)]


def test_rows_without_or_with_equal_ids(spark):
    docs = spark.createDataFrame([(None, "made up words"), (1, "made up words"), (1, "made up words"), (1, "other")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, "up words")], "item_id long, text string")
    got = sorted(((r["doc_id"], r["n_hit"]) for r in benchmark_overlap(docs, benchmark).collect()), key=str)
    assert got == [(1, 0), (1, 2), (1, 2), (None, 2)]


def test_long_text_equals_its_parts():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(300_000)]
    data = "  ".join(words).encode()
    starts, ends, hashes = WordHasher().words(data)
    assert len(data) > 1 << 20 and [data[s:e].decode() for s, e in zip(starts, ends)] == words
    one = WordHasher()
    known = {w: one.words(w.encode())[2][0] for w in set(words)}
    assert len(set(known.values())) == len(known)
    assert (hashes == np.array([known[w] for w in words])).all()
    assert len(phrase_hashes(hashes[:2], 3)) == 0 and len(phrase_hashes(hashes, 3)) == len(words) - 2


def test_bitmap_keeps_every_member(spark):
    values = np.random.default_rng(2).integers(-1 << 63, 1 << 63, 5_000)
    bitmap = hash_filter(spark.createDataFrame([(int(v),) for v in values], "h long"), "h")
    assert passes(bitmap, values.view(np.uint64)).all()
    others = np.random.default_rng(3).integers(0, 1 << 63, 100_000).astype(np.uint64)
    assert passes(bitmap, others).mean() < 0.01
    assert byte_table(b",", b".").decode("latin1")[:91].endswith("xyz")
