import numpy as np
import pytest

from reelscope.llm.exact_search import best_rows, integer_terms, search
from reelscope.llm.vector_duplicates import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [None, [], [0.0] * 8, [1.0, None], [float("nan")] * 8, [float("inf")] * 8]


@pytest.fixture(scope="module")
def made():
    """Made-up vectors: clusters of near copies, exact copies and lone vectors."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 8))
    near = centres[rng.integers(0, 12, 400)] + 0.22 * rng.standard_normal((400, 8))
    rows = np.concatenate((near, near[:40], rng.standard_normal((60, 8)))).astype(np.float32)
    return [(i, v.tolist(), 0) for i, v in enumerate(rows)]


def test_search_equals_brute_force(spark, made):
    rows = integer_terms(spark.createDataFrame(made + [(1_000 + i, v, 0) for i, v in enumerate(ODD)], SCHEMA))
    got = {}
    for r in search(rows.where("vec_id % 100 = 0"), rows).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    terms = {i: np.floor(1_024 * np.array(v, dtype=np.float64)).astype(int) for i, v, _ in made}
    terms |= {1_001: np.zeros(8, int), 1_002: np.zeros(8, int)}
    want = {q: sorted(((i, int(terms[q] @ t)) for i, t in terms.items() if i != q),
                      key=lambda x: (-x[1], x[0]))[:10] for q in terms if q % 100 == 0}
    assert got == want


def test_ties_and_few_rows(spark):
    assert best_rows(np.array([3, 5, 3, 3, 5]), 3).tolist() == [1, 4, 0]
    rows = integer_terms(spark.createDataFrame([(i, [1.0], 0) for i in (0, 7, 3)], SCHEMA))
    got = [(r["rank"], r["vec_id"]) for r in search(rows.where("vec_id = 0"), rows).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 7)]
    assert search(rows.where("false"), rows.where("false")).count() == 0


def test_links_against_brute_force(spark, made):
    rows = made + [(1_000 + i, v, 0) for i, v in enumerate(ODD)]
    got = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    x = np.array([v for _, v, _ in made], dtype=np.float32).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    exact = near.sum(axis=1)
    found = np.array([got[i]["n_links"] for i in range(len(made))])
    assert len(got) == len(rows) and (found <= exact).all()
    assert found.sum() >= 0.95 * exact.sum()
    component = np.arange(len(made))
    while True:
        step = np.minimum(component, np.where(near, component, len(made)).min(axis=1))
        if (step == component).all():
            break
        component = step
    assert np.mean([got[i]["component_id"] == component[i] for i in range(len(made))]) >= 0.99
    for r in got.values():
        assert r["kept"] == (r["vec_id"] == r["component_id"])
    assert all(got[1_000 + i]["n_links"] == 0 and got[1_000 + i]["kept"] for i in range(len(ODD)))
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
