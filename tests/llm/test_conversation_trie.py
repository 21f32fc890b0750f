import hashlib
import random
import re
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from reelscope.llm.conversation_trie import TernaryTree, conversation_openings, median_first

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows):
    """Every opening of every conversation, listed and compared one by one."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    turns = {c: [t[1:] for t in sorted(v)] for c, v in turns.items()}
    rebuilt = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(turns.get(c - c % 20, [])[:h] + own[h:])
    members = defaultdict(list)
    for c, seq in rebuilt.items():
        for d in range(len(seq) + 1):
            members[seq[:d]].append(c)
    out = []
    for node, convs in members.items():
        below = [q for q in members if q[:len(node)] == node]
        children = [q for q in below if len(q) == len(node) + 1]
        leaves = [q for q in below if not any(len(r) == len(q) + 1 and r[:len(q)] == q for r in below)]
        saved = sum((len(members[q]) - 1) * len(re.findall("[^\x20\x09-\x0D]+", q[-1][1])) for q in below if q)
        ends = ",".join(map(str, sorted(c for c in convs if rebuilt[c] == node)))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_rows():
    """Made-up chats: few different turns, so that openings are shared; some conversations are copies."""
    rng = random.Random(3)
    say = lambda: (rng.choice(["user", "bot", None]), rng.choice(["hi", "hello you", " ", None, "a b\nc\x0bd", "no"]))
    rows = []
    for conv in rng.sample(range(400), 160):
        turns = [("user", "hi"), ("bot", "hello you")][:rng.randint(0, 2)] + [say() for _ in range(rng.randint(1, 5))]
        rows += [(conv, i, *t) for i, t in enumerate(turns)]
    rows += [(500 + i, t, "user", "same") for i in range(30) for t in range(4)]
    rows += [(1000, i, "user", f"long {i % 7}") for i in range(60)] + [(1001, i, "user", f"long {i % 7}") for i in range(50)]
    return rows + [(2000, None, "user", "late"), (2000, 0, "bot", "x"), (2000, 0, "bot", "x"), (None, 0, "user", "lost"),
                   (1 << 40, 0, "user", "hi")]


def test_equals_brute_force(spark):
    rows = made_rows()
    table = spark.createDataFrame(rows, SCHEMA).withColumn("words", F.lit(1)).withColumn("place", F.lit("x"))
    expected = brute_force(rows)
    assert sorted((tuple(r) for r in conversation_openings(table).collect()), key=str) == expected
    assert sorted((tuple(r) for r in conversation_openings(table, 20).collect()), key=str) == expected


def test_no_rows(spark):
    assert conversation_openings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_siblings_stay_balanced():
    tree = TernaryTree()
    for i in median_first(1023):
        tree.insert([i], [1], 1, i, "")
    depth = {tree.down[0]: 1}
    for node in range(1, 1024):
        for side in (tree.low, tree.high):
            if side[node]:
                depth[side[node]] = depth[node] + 1
    assert len(depth) == 1023 and max(depth.values()) == 10
