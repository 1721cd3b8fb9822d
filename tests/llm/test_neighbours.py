import numpy as np
import pytest

from sevora.llm.neighbours import VantageTree, distances, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, queries, k=10):
    """Plain search of all vectors for each query."""
    fit = [(i, np.array(v, np.float32).astype(float)) for i, v, *_ in rows
           if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, v in fit:
        if i in queries:
            near = sorted((float(np.sqrt(((v - w) ** 2).sum())), j) for j, w in fit if j != i and len(w) == len(v))
            out[i] = [(j, d) for d, j in near[:k]]
    return out


def test_neighbours_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 12)) * 3
    made = centres[rng.integers(0, 8, 1500)] + rng.normal(size=(1500, 12))
    made[300:900] = made[0]  # one vector many times
    rows = [(i * 7 % 1501, v.tolist(), 0) for i, v in enumerate(made)]
    rows += [(2000, None, 1), (2100, [], 1), (2200, [0.0] * 12, 1), (2300, [1.0, None] * 6, 1), (2400, [float("nan")] * 12, 1),
             (2500, [float("inf")] * 12, 1), (None, [1.0] * 12, 1), (2600, [1.0, 2.0], 1), (2700, [1.0, 3.0], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute_force(rows, {i for i, *_ in rows if i is not None and i % 100 == 0})
    assert got.keys() == {i for i, near in want.items() if near} >= {2600, 2700}
    for i, near in got.items():
        assert [j for j, _ in near] == [j for j, _ in want[i]]
        assert [d for _, d in near] == pytest.approx([d for _, d in want[i]], rel=1e-14)


def test_no_vectors_give_no_neighbours(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty, empty).count() == 0


def test_a_larger_factor_measures_less_and_finds_most(monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 6)) * 2
    vectors = centres[rng.integers(0, 40, 20_000)] + rng.normal(size=(20_000, 6)) * 0.5
    ids, queries = np.arange(20_000), np.arange(0, 20_000, 100)
    measured = []

    def counted(a, b):
        measured[-1] += len(a)
        return distances(a, b)

    tree = VantageTree(ids, vectors, 11)
    monkeypatch.setattr("sevora.llm.neighbours.distances", counted)
    found = []
    for factor in (1.0, 2.0):
        measured.append(0)
        found.append(tree.nearest(queries, vectors[queries], 10, factor)[1])
    recall = np.mean([len(set(a) & set(b)) / 10 for a, b in zip(*found)])
    assert measured[1] < measured[0] and 0.9 <= recall <= 1
