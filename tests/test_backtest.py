"""Backtest of recommendations against a plain computation on made-up ratings."""

import random
from collections import Counter

from reelscope.plans import backtest

SINCE = 1_000


def _ratings(seed=5):
    rng = random.Random(seed)
    rows = []
    for user in range(60):
        # Some users rated nearly everything that is popular.
        for _ in range(rng.choice([2, 5, 40])):
            item = min(int(rng.expovariate(0.08)), 59)
            rows.append((item, user, float(rng.randint(1, 10)), rng.randint(0, 1_400)))
    rows += rows[:20] + [(None, 1, 5.0, 10), (3, None, 5.0, 10), (3, 1, None, 10), (70, 900, 5.0, 1_200)]
    return rows


def _expected_popular(rows, k):
    rows = [r for r in rows if None not in r[:3]]
    own, later = {}, {}
    for item, user, _, t in rows:
        (own if t < SINCE else later).setdefault(user, set()).add(item)
    raters = Counter(item for items in own.values() for item in items)
    order = sorted(raters, key=lambda item: (-raters[item], item))
    users = hits = 0
    shares, lists = [], {}
    for user in own:
        targets = later.get(user, set()) - own[user]
        if targets:
            lists[user] = [item for item in order if item not in own[user]][:k]
            share = len(targets & set(lists[user])) / len(targets)
            users, hits = users + 1, hits + (share > 0)
            shares.append(share)
    return users, hits, sum(shares) / users, lists, own


def test_popular_equals_plain_computation_and_lists_are_full(spark):
    rows = _ratings()
    df = spark.createDataFrame(rows, "media_id long, mid long, score double, ctime int")
    users, hits, recall, lists, own = _expected_popular(rows, 10)
    got = {r["method"]: r for r in backtest.recommendation_backtest(df, SINCE).collect()}
    assert set(got) == set(backtest.METHODS)
    assert (got["popular"]["users"], got["popular"]["hits"]) == (users, hits)
    assert abs(got["popular"]["recall"] - recall) < 1e-12
    assert all(r["users"] == users and 0 < r["hits"] <= users and 0 < r["recall"] <= 1 for r in got.values())

    past = df.dropna().where(f"ctime < {SINCE}").groupBy("media_id", "mid").agg({"score": "avg"}) \
        .withColumnRenamed("avg(score)", "score")
    tested = past.where(past["mid"].isin(list(lists))).select("mid", "media_id")
    popular = backtest.recommend_popular(tested, past.select("mid", "media_id"))
    found = {}
    for r in popular.orderBy("place").collect():
        found.setdefault(r["mid"], []).append(r["media_id"])
    assert found == {user: items for user, items in lists.items() if items}
    for other in (backtest.recommend_neighbours(tested, past, popular), backtest.recommend_by_factors(tested, past)):
        items = {}
        for r in other.collect():
            items.setdefault(r["mid"], []).append(r["media_id"])
        assert {user: len(set(v)) for user, v in items.items()} == {user: len(v) for user, v in found.items()}
        assert not any(set(v) & own[user] for user, v in items.items())


def test_no_later_ratings(spark):
    schema = "media_id long, mid long, score double, ctime int"
    for rows in ([], [(1, 1, 5.0, 10)], [(1, 1, 5.0, 2_000)]):
        got = backtest.recommendation_backtest(spark.createDataFrame(rows, schema), SINCE).collect()
        assert sorted(tuple(r) for r in got) == [(m, 0, 0, None) for m in sorted(backtest.METHODS)]
