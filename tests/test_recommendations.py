"""Similar titles served from bucketed pair tables, on made-up pairs."""

import random

from reelscope.operators.similarity import dense_cosine_pairs
from reelscope.plans import recommendations


def _best(pairs, better):
    """Ten best partners per season; ``pairs`` are (season, partner, score)."""
    best = {}
    for a, b, score in pairs:
        if a != b:
            best.setdefault(a, {})[b] = better(best.get(a, {}).get(b, score), score)
    sign = 1 if better is min else -1
    return {(a, rank, b, score) for a, found in best.items()
            for rank, (b, score) in enumerate(sorted(found.items(), key=lambda x: (sign * x[1], x[0]))[:10], 1)}


def test_ranks_come_from_the_buckets(spark, tmp_path):
    rng = random.Random(4)
    # Media 1 and 2 stand for one season, media 29 has none.
    seasons = {m: 100 + max(m, 2) for m in range(1, 29)}
    pairs = [(a, b, rng.randint(1, 20) / 20) for a in range(1, 30) for b in range(1, 30)
             if a != b and rng.random() < 0.8]
    df = spark.createDataFrame(pairs, "media_id long, compare_media_id long, cos_sim double")
    catalog = spark.createDataFrame([(s + extra, m) for m, s in seasons.items() for extra in (0, 50)] + [(1, None)],
                                    "season_id long, media_id long")
    for data in (df.limit(3), df):  # the second call replaces the table
        table = recommendations.publish_pair_table(spark, data, "rating_pairs_test", str(tmp_path / "ratings"), 4)
    assert table.count() == len(pairs)
    got = recommendations.rating_recommendations(table, recommendations.media_seasons(catalog))
    named = [(seasons[a], seasons[b], s) for a, b, s in pairs if a in seasons and b in seasons]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _best(named, max)

    tags = df.toDF("season_id", "compare_season_id", "euclidean_distance")
    table = recommendations.publish_pair_table(spark, tags, "tag_pairs_test", str(tmp_path / "tags"), 4)
    got = recommendations.tag_recommendations(table)
    assert {tuple(r) for r in got.collect()} == _best(pairs, min)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()


def test_nothing_to_learn_from(spark, tmp_path):
    scores = spark.createDataFrame([(1, None, 5.0)], "media_id long, mid long, score double")
    items = spark.createDataFrame([(1, None), (2, ",")], "id long, metadata string")
    assert recommendations.publish_rating_pairs(spark, scores, "no_ratings_test", str(tmp_path / "r"), 2).isEmpty()
    assert recommendations.publish_tag_pairs(spark, items, "no_tags_test", str(tmp_path / "t"), 2).isEmpty()


def test_rating_pairs_are_stored_without_a_shuffle_of_pairs(spark, tmp_path):
    vectors = spark.createDataFrame([(i, [float(i % 7) - 3, float(i % 5), 1.0]) for i in range(200)],
                                    "id long, v array<double>")
    pairs = dense_cosine_pairs(vectors, "id", "v", num_blocks=8)
    recommendations.publish_pair_table(spark, pairs, "pairs_in_place_test", str(tmp_path / "pairs"), 8, True)
    files = [f.name.split("_")[-1].split(".")[0] for f in (tmp_path / "pairs").glob("*.parquet")]
    assert len(files) == len(set(files)) == 8
