import os
import random

import numpy as np

from reelscope.llm.toxicity import noisy_or, score, toxicity_scores, train, without_toxic


def test_noisy_or_equals_the_product():
    z = np.array([-3.0, 0.5, -1.0])
    p = 1 / (1 + np.exp(-z))
    assert abs(noisy_or(z) - (1 - np.prod(1 - p))) < 1e-12


def test_finds_the_offending_sentence(spark, make_docs):
    # Made-up documents; "grumble" marks the toxic ones.
    rng, words = random.Random(2), "stone river light under seven blue over tall".split()
    rows = []
    for i in range(300):
        sentences = [" ".join(rng.choices(words, k=6)) for _ in range(8)]
        if i % 3 == 0:
            sentences[rng.randrange(8)] += " grumble"
        rows.append((int(i % 3 == 0), ". ".join(sentences) + "."))
    model = train(spark.createDataFrame(rows, "toxic int, text string"))
    text = "blue stone river. you grumble here! tall light."
    docs = make_docs([text, "blue stone river. tall light.", "", None, "?!"])
    got = {r["doc_id"]: r for r in score(docs, model).collect()}
    assert got[0]["score"] > 0.7 > 0.3 > got[1]["score"]
    assert "grumble" in text[got[0]["worst_start"]:got[0]["worst_end"]]
    assert [got[i]["score"] for i in (2, 3, 4)] == [0.0] * 3
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 2, 3, 4}


def test_one_label_or_no_rows(spark, make_docs):
    for rows in ([], [(1, "a b")]):
        model = train(spark.createDataFrame(rows, "toxic int, text string"))
        assert score(make_docs(["a b"]), model).first()["score"] < 0.01


def test_held_out_accuracy(spark, sf001):
    # The larger table has a few hundred toxic texts to learn from, in four languages.
    tables = os.path.join(os.path.dirname(sf001), "sf0.1")
    got = toxicity_scores(spark, tables).where("held_out")
    rows = got.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").select("toxic", "predicted").collect()
    hit = sum(r["toxic"] == 1 and r["predicted"] == 1 for r in rows)
    assert hit >= 0.8 * sum(r["toxic"] == 1 for r in rows)
    assert hit >= 0.8 * sum(r["predicted"] for r in rows)
