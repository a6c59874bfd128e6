"""Nearest vectors against a comparison of all pairs."""

import numpy as np
import pytest

from strata.operators import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def _brute(vectors, k):
    """Per id the similarities to all others of its length, highest first."""
    units = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v in vectors.items()}
    return {i: {j: float(u @ w) for j, w in units.items() if j != i and len(w) == len(u)} for i, u in units.items()}


@pytest.mark.parametrize("list_rows, least", [(10_000, 1.0), (100, 0.9)])
def test_neighbours_equal_those_of_all_pairs(spark, monkeypatch, list_rows, least):
    monkeypatch.setattr(nearest, "LIST_ROWS", list_rows)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 150)  # lists are compared in several blocks
    draw = np.random.default_rng(5)
    around = draw.normal(size=(12, 16))
    vectors = {i: (around[i % 12] + draw.normal(size=16)).astype(np.float32).tolist() for i in range(600)}
    vectors |= {1000 + i: vectors[0] for i in range(300)}  # one vector holds a third of all rows
    vectors |= {2000 + i: [1.0 * i, 1.0] for i in range(4)}  # too few of their length
    without = [(3000, None), (3001, []), (3002, [0.0] * 16), (3003, [float("nan")] * 16), (3004, [None] * 16), (3005, [float("inf")] * 16)]
    rows = [(i, v, None) for i, v in [*vectors.items(), *without]]
    found = {}
    for r in nearest.nearest_vectors(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id", "rank").collect():
        found.setdefault(r.vec_id, []).append(r)
    true = _brute(vectors, 10)
    assert set(found) == set(vectors)
    good = total = 0
    for i, near in found.items():
        assert [r.rank for r in near] == list(range(1, min(10, len(true[i])) + 1))
        assert len({r.neighbour_id for r in near}) == len(near)
        assert all(abs(r.similarity - true[i][r.neighbour_id]) < 1e-5 for r in near)
        assert all(a.similarity >= b.similarity for a, b in zip(near, near[1:]))
        tenth = sorted(true[i].values(), reverse=True)[len(near) - 1]
        good += sum(true[i][r.neighbour_id] >= tenth - 1e-6 for r in near)
        total += len(near)
    assert good >= least * total


def test_no_vectors(spark):
    assert nearest.nearest_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_lists_hold_as_many_vectors_as_asked(spark, monkeypatch):
    made = []
    monkeypatch.setattr(nearest, "LIST_ROWS", 100)
    learn = nearest.learn_centres
    monkeypatch.setattr(nearest, "learn_centres", lambda sample, lists: made.append(lists) or learn(sample, lists))
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=8).astype(np.float32).tolist(), None) for i in range(400)]
    assert nearest.nearest_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 4000
    assert made == [4]  # every list more is one more place to which vectors are sent
