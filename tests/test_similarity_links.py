"""Exact prefix filtering: the same links from fewer compared pairs."""

import random

from reelscope.operators.graph import connected_components
from reelscope.operators.similarity import (normalise, pairs_in_groups, prefix_terms, similarity_links,
                                            sparse_cosine_pairs)


def made_items(spark):
    """Made-up tag weights with a few common tags, near copies, copies and odd vectors."""
    rng = random.Random(7)
    tags = [f"t{i}" for i in range(60)]
    rows = []
    for item in range(0, 400, 2):
        own = {t: rng.choice([0.5, 1.0, 2.0]) for t in rng.choices(tags, [1 / (i + 1) for i in range(60)], k=9)}
        rows += [(item, t, w) for t, w in own.items()]
        if rng.random() < 0.3:
            own[rng.choice(list(own))] = 1.5
        if rng.random() < 0.5:
            rows += [(item + 1, t, w) for t, w in own.items()]
    rows += [(1000 + i, "t0", 3.0) for i in range(40)] + [(2000, "t1", 0.0)]
    return spark.createDataFrame(rows, "id long, tag string, w double")


def clusters(links):
    return {(r["vertex"], r["component"]) for r in connected_components(links, "id_a", "id_b").collect()}


def test_same_clusters_from_fewer_pairs(spark):
    items = made_items(spark)
    every = sparse_cosine_pairs(items, "id", "tag", "w", both_directions=False)
    for least in (0.6, 0.8, 0.95):
        links = similarity_links(items, "id", "tag", "w", least)
        assert clusters(links) == clusters(every.where(f"round(cos, 9) >= {least}"))
    unit = normalise(items, "id", "tag", "w")
    left = pairs_in_groups(prefix_terms(unit, 0.8), "_term", "_id").select("id_a", "id_b").distinct()
    assert left.count() < 0.5 * every.count()
    similar = every.where("cos >= 0.8").select("id_a", "id_b")
    assert similar.exceptAll(left).count() == 0
