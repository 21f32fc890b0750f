"""Coordinated raters, fair scores and audience flow against plain computations on made-up ratings."""

import os
import random
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from reelscope.plans import audience_flow, fair_scores, rater_groups
from reelscope.plans.ratings import distinct_ratings
from reelscope.sources.tables import Tables
from tests.conftest import data_root

DAY = 86_400
SCORES = "media_id long, mid long, score double, ctime int"


def _expected_groups(rows):
    marks, items = defaultdict(set), defaultdict(set)
    for media, mid, score, ctime in rows:
        if None not in (media, mid, score):
            marks[mid].add((media, (ctime + 8 * 3600) // DAY, score))
            items[mid].add(media)
    links = defaultdict(dict)
    for a in marks:
        for b in marks:
            agreed = {m[0] for m in marks[a] & marks[b]}
            if a != b and len(agreed) >= 2 and 4 * len(agreed) >= max(len(items[a]), len(items[b])):
                links[a][b] = agreed
    found = {}
    for a in links:
        group, todo = {a}, [a]
        while todo:
            new = set(links[todo.pop()]) - group
            group |= new
            todo += new
        found[a] = (min(group), len(links[a]), len(set().union(*links[a].values())))
    return found


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    rows = [(min(int(rng.expovariate(0.15)), 40), user + 2 ** 31, float(rng.choice([2, 4, 6])), rng.randrange(3 * DAY))
            for user in range(120) for _ in range(rng.choice([1, 2, 4, 9, 60]))]
    # A ring whose members agree on the most popular items only.
    rows += [(item, 9_000 + user, 10.0, 5 * DAY) for user in range(8) for item in (0, 1, 2)]
    rows += rows[:30] + [(None, 5, 2.0, 0), (1, None, 2.0, 0), (1, 5, None, 0)]
    expected = _expected_groups(rows)
    got = rater_groups.coordinated_raters(spark.createDataFrame(rows, SCORES)).collect()
    assert len(expected) > 20 and {r["mid"]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert expected[9_003] == (9_000, 7, 3)


def test_popular_marks_stay_out_of_the_search(spark):
    rows = [(item, user, 2.0, 0) for user in range(50) for item in (0, 1_000 + user // 2)]
    marks = rater_groups.shared_marks(spark.createDataFrame(rows, SCORES), 2, 0.25)
    searched = marks.where("place <= marks - need + 1").select("mark.media_id").distinct().collect()
    assert {r[0] for r in searched} == {1_000 + i for i in range(25)}


def test_no_ratings(spark):
    none = spark.createDataFrame([], SCORES)
    assert rater_groups.coordinated_raters(none).count() == 0
    assert fair_scores.fair_title_scores(distinct_ratings(none)).count() == 0


def _expected_fair(rows, penalty):
    items, users = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    a = np.zeros((len(rows), len(items) + len(users)))
    for i, (media, mid, _) in enumerate(rows):
        a[i, items.index(media)] = a[i, len(items) + users.index(mid)] = 1
    scores = np.array([r[2] for r in rows])
    offsets = np.linalg.solve(a.T @ a + penalty * np.eye(a.shape[1]), a.T @ (scores - scores.mean()))
    return {media: scores.mean() + offset for media, offset in zip(items, offsets)}


@pytest.mark.parametrize("penalty", [0.1, 10.0])
def test_fair_scores_solve_the_normal_equations(spark, penalty):
    rng = random.Random(8)
    rows = sorted({(min(int(rng.expovariate(0.1)), 30), min(int(rng.expovariate(0.05)), 60), float(rng.randint(1, 10)))
                   for _ in range(900)} | {(99, 2 ** 40, 1.0)})
    expected = _expected_fair(rows, penalty)
    df = spark.createDataFrame(rows, "media_id long, mid long, score double")
    got = {r["media_id"]: r for r in fair_scores.fair_title_scores(df, penalty).collect()}
    assert got.keys() == expected.keys()
    for media, r in got.items():
        own = [x for x in rows if x[0] == media]
        assert abs(r["fair_score"] - expected[media]) < 1e-7
        assert abs(r["mean_score"] - sum(x[2] for x in own) / len(own)) < 1e-9
        assert r["raters"] == len({x[1] for x in own})


def test_equal_scores_leave_nothing_to_correct(spark):
    df = spark.createDataFrame([(1, 1, 6.0), (1, 2, 6.0), (2, 1, 6.0)], "media_id long, mid long, score double")
    assert {tuple(r)[2:] for r in fair_scores.fair_title_scores(df).collect()} == {(6.0, 6.0)}


def _numerals():
    """The standard numerals of 0 to 9999, spelled digit by digit."""
    found = {}
    for number in range(10_000):
        text = "".join("零一二三四五六七八九"[int(d)] + (unit if d != "0" else "")
                       for d, unit in zip(f"{number:04d}", "千百十 "))
        text = re.sub("零+", "零", text.replace(" ", "")).strip("零") or "零"
        found[text[1:] if text.startswith("一十") else text] = number
    return found


def _expected_flow(stream, ratings):
    numerals, seasons, scores = _numerals(), defaultdict(set), defaultdict(lambda: defaultdict(list))
    for media, title in stream:
        title, season = "".join(unicodedata.normalize("NFKC", title).lower().split()), 1
        for m in re.finditer("第([0-9]+|[零一二三四五六七八九十百千]+)季", title):
            number = int(m[1]) if m[1].isascii() else numerals.get(m[1])
            if number is not None and number < 10_000:
                title, season = title[:m.start()] + title[m.end():], number
                break
        if title:
            seasons[title, season].add(media)
    by_item = defaultdict(list)
    for media, mid, score in ratings:
        by_item[media].append((mid, score))
    for key, medias in seasons.items():
        for media in medias:
            for mid, score in by_item[media]:
                scores[key][mid].append(score)
    mean = lambda values: round(sum(values) / len(values), 9) if values else None
    found = {}
    for series, season in seasons:
        later = [s for t, s in seasons if t == series and s > season]
        if later:
            own = {mid: sum(v) / len(v) for mid, v in scores[series, season].items()}
            stays = own.keys() & scores[series, min(later)].keys()
            found[series, season] = (min(later), len(own), len(stays), mean([own[m] for m in stays]),
                                     mean([v for m, v in own.items() if m not in stays]))
    return found


def _flow(df):
    return {(r[0], r[1]): (*r[2:5], *(None if x is None else round(x, 9) for x in r[5:])) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audience_flow_equals_plain_computation(spark, folder):
    t = Tables(spark, os.path.join(data_root(), folder))
    ratings = distinct_ratings(t.review_scores)
    stream = [tuple(r) for r in t.catalog_stream.where("title is not null").select("media_id", "title").distinct().collect()]
    expected = _expected_flow(stream, [tuple(r) for r in ratings.collect()])
    assert expected and _flow(audience_flow.series_audience_flow(t.catalog_stream, ratings)) == expected


def test_season_markers(spark):
    # Made-up titles: odd spacing and width, several markers, numbers that are none.
    titles = ["Ａb 第２季", "ab", "AB第 十二 季", "ab第一百零三季", "ab第一十季", "ab第十十季第03季", "ab第3季第3季",
              "ab第10000季", "第2季", "ab第零季", "第9999季ab", "第九千九百九十八季ab"]
    stream = list(enumerate(titles))
    ratings = [(i, user, float(i % 5)) for i in range(len(titles)) for user in range(i, 2 * i + 2)]
    got = _flow(audience_flow.series_audience_flow(
        spark.createDataFrame(stream, "media_id long, title string"),
        spark.createDataFrame(ratings, "media_id long, mid long, score double")))
    assert got == _expected_flow(stream, ratings)
    assert {season for series, season in got if series == "ab"} == {0, 1, 2, 12, 103, 9998}
