"""Missing ids, repeated rows and columns whose names the operators use themselves."""

import random

import pytest
from pyspark.sql import functions as F

from reelscope.llm.exact_search import integer_terms, search
from reelscope.llm.harmonic_packing import pack_documents
from reelscope.llm.order_minhash import near_duplicates, one_per_class
from reelscope.llm.repeated_passages import removal_digests, remove_repeats
from reelscope.llm.secret_formats import redact_secrets
from reelscope.llm.toxicity import without_toxic, word_buckets
from reelscope.llm.vector_duplicates import link_vectors
from reelscope.llm.word_tokens import vocabulary_path

NAMES = ("id", "row", "_copy", "copy", "size", "keys", "key", "g", "n", "whole", "parts", "stretches", "component",
         "class_id", "kept", "score", "k", "worker", "number", "start", "length", "sequence_id", "offset", "bin")


def words(seed, n=90):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    # Made-up rows: two equal ones, near copies without an id, a lone text without one.
    rows = [(1, words(1)), (1, words(1)), (2, words(1) + " end"), (None, words(1) + " tail"), (None, words(2)),
            (None, None), (3, None), (4, ""), (5, words(3) + words(4)), (6, words(4))]
    return spark.createDataFrame(rows, "doc_id long, text string").select("*", *[F.lit("x").alias(c) for c in NAMES])


def ids_and_texts(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_near_copies(odd):
    kept = one_per_class(odd)
    assert kept.columns == odd.columns
    assert ids_and_texts(kept) == sorted([
        (1, words(1)), (None, words(2)), (None, None), (3, None), (4, ""), (5, words(3) + words(4)), (6, words(4))], key=str)
    assert near_duplicates(odd).count() == odd.count()


def test_repeated_passages(odd):
    cut = remove_repeats(odd)
    assert cut.columns == odd.columns
    assert ids_and_texts(cut) == sorted([
        (1, ""), (1, ""), (2, "end"), (None, "tail"), (None, words(2)), (None, None), (3, None), (4, ""),
        (5, words(3)), (6, "")], key=str)
    assert removal_digests(odd).count() == odd.count()


def test_toxicity_judges_each_row(odd):
    bad = words(2).split()[0]
    model = (-9.0, {b: 99.0 for b in word_buckets(bad)[:1]})
    assert ids_and_texts(without_toxic(odd, model)) == [r for r in ids_and_texts(odd) if bad not in (r[1] or "")]


def test_other_stages_keep_every_row(odd):
    assert ids_and_texts(redact_secrets(odd, [])) == ids_and_texts(odd)
    assert pack_documents(odd, vocabulary_path()).where("start = 0").count() == odd.count()


def test_vectors(spark):
    rows = [(100, [1.0, 0.0]), (100, [1.0, 0.0]), (None, [1.0, 0.0]), (7, [1.0, 0.01]), (8, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("id", F.lit("x"))
    got = {(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in link_vectors(vectors).collect()}
    assert got == {(100, 2, 7, False), (None, 0, None, True), (7, 2, 7, True), (8, 0, 8, True)}
    assert link_vectors(vectors).count() == len(rows)
    terms = integer_terms(vectors)
    assert [(r["rank"], r["vec_id"]) for r in search(terms.where("vec_id = 100"), terms, 2).orderBy("rank").collect()] \
        == [(1, 7), (2, 8)]
