import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from reelscope.llm.byte_words import WordHasher, byte_table
from reelscope.llm.collocations import (BREAKS, chunk_dictionary, collocations, frequent_hashes, frequent_slots,
                                        pack_slots, parse, phrase_counts, sum_slots)

CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def pieces(text):
    return [re.findall("[^\x20\x09]+", p) for p in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(CAPITALS))]


def brute_force(rows, least=10, top=2000):
    """All phrases of every language, counted and ranked one by one."""
    counts, n = Counter(), Counter()
    for lang, text in rows:
        for words in pieces(text):
            n[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts.update((lang or "und", tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    out = []
    for lang in n:
        found = {p: c for (g, p), c in counts.items() if g == lang}
        candidates = {p: c for p, c in found.items() if len(p) > 1 and c >= least}
        ranked = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * c >= 50 * a and p in [q[i:i + len(p)] for i in range(len(q) - len(p) + 1)]
                   for q, c in candidates.items()):
                continue
            score, k = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def made_rows():
    """Made-up sentences with fixed phrases, copied passages, odd characters and odd languages."""
    rng = random.Random(9)
    words = ["Ab", "cd", "éf", "GH", "\x00x", "漢字", "a\x1cb", "k-l", "mn", "op"]
    fixed = ["new York city", "hot dog", "À la carte", "of the of the"]
    def sentence():
        return " ".join(rng.choice(fixed) if rng.random() < 0.1 else rng.choice(words) for _ in range(rng.randint(0, 12)))
    texts = [rng.choice([". ", "\t", "\n", "  ", "\r\n", "?!"]).join(sentence() for _ in range(rng.randint(0, 12))) for _ in range(150)]
    passage = " ".join(texts[:20])
    texts += [passage + " " + sentence() for _ in range(30)] + ["", "w " * 500, "p q " * 300, ". . .", None]
    return [(rng.choice(["en", "fr", None]), t) for t in texts]


def test_equals_brute_force(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit(3)).withColumn("chunk", F.lit("x"))
    assert sorted(tuple(r) for r in collocations(docs).collect()) == brute_force(rows)
    assert sorted(tuple(r) for r in collocations(docs, 3, 7).collect()) == brute_force(rows, 3, 7)


def test_no_documents(make_docs):
    assert collocations(make_docs([])).count() == 0
    assert collocations(make_docs(["one text of a few words"])).count() == 0


def test_chunks_overlap_by_two_tokens_and_follow_the_content():
    rng = random.Random(4)
    hasher, table = WordHasher(), byte_table(b"\t", BREAKS)
    words = ["".join(rng.choices("abcdef", k=4)) for _ in range(200_000)]
    chunks = [c.split(b" ") for c in parse(" ".join(words).encode().translate(table), hasher)]
    assert len(chunks) > 2_000
    assert all(a[-2:] == b[:2] for a, b in zip(chunks, chunks[1:]))
    assert [w.decode() for c in chunks for w in c[:-2]] == words
    moved = {bytes(c) for c in parse(" ".join(words[500:]).encode().translate(table), hasher)}
    assert len({b" ".join(c) for c in chunks} - moved) < 60


def test_rare_phrases_do_not_travel_as_text(spark):
    """All words and pairs are frequent here, but most phrases of three words are not."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    rows = [("en", " ".join(rng.choices(words, k=200))) for _ in range(100)]
    chunks = chunk_dictionary(spark.createDataFrame(rows, "lang string, text string")).localCheckpoint()
    found = phrase_counts(chunks, frequent_hashes(chunks, 10))
    assert found.where("size = 2 and n >= 10").count() > 800
    assert found.where("size = 3 and n < 10").count() < 100


def test_packed_counts_add_up():
    rng = np.random.default_rng(6)
    for least in (3, 300):
        slots = rng.choice(rng.integers(0, 1 << 32, 500), 40 * least).astype(np.uint64)
        slots[:2 * least] = 7
        batches = [pack_slots(sum_slots(part << np.uint64(32) | np.uint64(1), least), least).to_pandas()
                   for part in np.array_split(slots, 4)]
        found = {slot for _, rows in pd.concat(batches).groupby("part") for slot in frequent_slots(rows, least).tolist()}
        assert found == {s for s, n in Counter(slots.tolist()).items() if n >= least}
