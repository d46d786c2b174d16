"""Neighbour search and near-duplicate vectors against brute force."""

import numpy as np
import pytest

from webframes.llm import near_vectors, neighbours
from webframes.llm.near_vectors import near_duplicate_vectors
from webframes.llm.neighbours import chi_square_quantile, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n string"
ODD = [(9000, None, 1, "x", None), (9001, [0.0] * 12, 1, "x", None), (9002, [float("nan")] + [1.0] * 11, 1, None, None),
       (9003, [None] + [1.0] * 11, 1, None, None), (9004, [float("inf")] + [1.0] * 11, 1, None, None), (9005, [], 1, None, None),
       (None, [1.0] * 12, 1, None, None), (9020, [1.0, 2.0], 1, None, None)]


def rows_of(x, labels):
    return [(i, [float(c) for c in v], label, "x", "n") for i, (v, label) in enumerate(zip(x.astype(np.float32), labels))]


def test_search_recall_ties_and_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATES_PER_BLOCK", 700)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 60)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(30, 12))[rng.integers(0, 30, 2000)] + rng.normal(size=(2000, 12)) * 0.6
    x[1500:1600] = 3 * x[20]  # ties, better than the query itself
    vectors = spark.createDataFrame(rows_of(x, [None] * 2000) + ODD, SCHEMA)
    out = nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, 10).collect()
    x = x.astype(np.float32).astype(float)
    hits, found = 0, {}
    for r in out:
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
        if r.query_id < 9000:
            assert r.score == pytest.approx(x[r.query_id] @ x[r.vec_id], rel=1e-12)
    for q in range(0, 2000, 20):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(2000), -np.round(scores, 9))) if i != q][:10]
        assert sorted(found[q]) == list(range(1, 11)) and q not in found[q].values()
        hits += len(set(best) & set(found[q].values()))
    assert hits >= 0.95 * 1000
    assert [found[20][i] for i in range(1, 11)] == list(range(1500, 1510))
    assert 9020 not in found


def test_one_very_long_vector_leaves_the_others_apart(spark):
    x = np.random.default_rng(4).normal(size=(1000, 12))
    x[999] *= 1e14
    vectors = spark.createDataFrame(rows_of(x, [None] * 1000), SCHEMA)
    x, hits = x.astype(np.float32).astype(float), 0
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(vectors.filter("vec_id < 50"), vectors, 10).collect()}
    for q in range(50):
        hits += sum((q, i) in found for i in [i for i in np.argsort(-(x @ x[q])).tolist() if i != q][:10])
    assert hits >= 0.95 * 500


def test_few_candidates_and_empty_tables(spark):
    three = spark.createDataFrame([(i, [1.0, float(i)], 1, "", "") for i in (1, 2, 3)], SCHEMA)
    assert [(r.rank, r.vec_id, r.score) for r in nearest_neighbours(three.filter("vec_id = 2"), three).collect()] == [(1, 3, 7.0), (2, 1, 3.0)]
    assert nearest_neighbours(three.limit(0), three).collect() == []
    assert nearest_neighbours(three, three.limit(0)).collect() == []
    assert near_duplicate_vectors(three.limit(0)).collect() == []


def test_chi_square_quantile():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)


def test_links_and_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 50)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 12))
    x[200:400] = x[0] + rng.normal(size=(200, 12)) * 0.08   # a large group of near copies
    x[400:440] = x[1]                                       # exact copies
    for i in range(500, 900, 2):
        x[i + 1] = x[i] * 2 + rng.normal(size=12) * rng.choice([0.05, 0.3])
    labels = [None if i % 97 == 0 else i // 500 for i in range(1500)]
    out = near_duplicate_vectors(spark.createDataFrame(rows_of(x, labels) + ODD + [(9001, [1.0] * 12, 1, None, None)], SCHEMA)).collect()
    assert len(out) == 1500 + len(ODD) + 1
    u = x.astype(np.float32).astype(float)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    known = np.array([-1 - i if v is None else v for i, v in enumerate(labels)])
    near = (u @ u.T >= 0.98) & (known[:, None] == known)
    home = np.arange(1500)
    for _ in range(1500):
        new = np.where(near, home, 1500).min(1).clip(max=home)
        if (new == home).all():
            break
        home = new
    for r in out:
        if r.vec_id is not None and r.vec_id < 9000:
            assert (r.n_links, r.component_id, r.kept) == (max(0, near[r.vec_id].sum() - 1), home[r.vec_id], home[r.vec_id] == r.vec_id)
        else:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
