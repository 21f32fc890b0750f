"""Best items per user against plain computations on made-up factors and links."""

import random
from collections import defaultdict

from reelscope.operators import best_items


def test_factors_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(best_items, "FEWEST_USERS", 20)
    monkeypatch.setattr(best_items, "USERS_AT_ONCE", 7)
    rng = random.Random(3)
    # Small whole numbers give many equal products, also at the last place.
    draw = lambda: [float(rng.randint(-3, 3)) for _ in range(3)]
    items = {i * 7 % 101: [x * (1 + i % 4) for x in draw()] for i in range(1, 90)}
    users = {u: (draw(), rng.sample(sorted(items), rng.choice([1, 4, 85]))) for u in range(70)}
    got = defaultdict(list)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    try:
        found = best_items.best_by_factors(
            spark.createDataFrame([(u, f, own) for u, (f, own) in users.items()],
                                  "mid long, features array<float>, own array<long>"),
            spark.createDataFrame(list(items.items()), "media_id long, features array<float>"), 5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for r in found:
        got[r["mid"]].append((-r["score"], r["media_id"]))
    for u, (f, own) in users.items():
        ranked = sorted((-sum(a * b for a, b in zip(f, v)), i) for i, v in items.items() if i not in own)
        assert sorted(got[u]) == ranked[:5]


def test_neighbours_equal_plain_sums(spark, monkeypatch):
    monkeypatch.setattr(best_items, "OWN_ROWS", 50)
    rng = random.Random(4)
    close = [(i, j, rng.choice([0.25, 0.5])) for i in range(40) for j in rng.sample(range(60), 6) if i != j]
    own = {u: set(rng.sample(range(60), rng.choice([1, 3, 20]))) for u in range(50)}
    popular = {u: [i for i in range(60, 0, -3) if i not in own[u]][:8] for u in own}
    found = best_items.best_by_neighbours(
        spark.createDataFrame([(u, i) for u in own for i in own[u]], "mid long, media_id long"),
        spark.createDataFrame(close, "media_id long, compare_media_id long, cos_sim double"),
        spark.createDataFrame([(u, i, p) for u in own for p, i in enumerate(popular[u], 1)],
                              "mid long, media_id long, place int"), 8).collect()
    got = defaultdict(set)
    for r in found:
        got[r["mid"]].add(r["media_id"])
    for u in own:
        sums = defaultdict(float)
        for i, j, cos in close:
            if i in own[u] and j not in own[u]:
                sums[j] += cos
        place = {i: p for p, i in enumerate(popular[u])}
        order = sorted(sums | {i: sums.get(i, 0.0) for i in place}, key=lambda i: (-sums.get(i, 0.0), place.get(i, 99), i))
        assert got[u] == set(order[:8])
    assert len(found) == sum(map(len, got.values()))
