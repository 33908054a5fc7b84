"""Both vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import bitsliced, graphsearch, vectors

ODD = [(-1, None), (-2, []), (-3, [None, 1.0]), (-4, [float("nan"), 1.0]), (-5, [float("inf"), 1.0]), (-6, [3.0, 4.0]),
       (-7, [1.0, 1.0]), (-8, [1.0, 1.0])]


def table(spark, data):
    return spark.createDataFrame([(i, v, i, "x") for i, v in data], "vec_id long, embedding array<double>, part int, score string")


def best(data, queries, k, measure):
    out = {}
    for q, v in queries:
        scored = sorted((-measure(v, w), i) for i, w in data if i != q and len(w) == len(v))
        out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def answers(df):
    got = {}
    for r in df.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    return got


def test_exact_top_k(spark, monkeypatch):
    monkeypatch.setattr(bitsliced, "BLOCK_ROWS", 100)
    monkeypatch.setattr(vectors, "QUERY_ROWS", 20)
    rng = np.random.default_rng(0)
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(300, 9)) * 0.3)]
    data += [(1000 + i, data[i][1]) for i in range(30)]  # ties
    got = answers(bitsliced.exact_top_k(table(spark, data + ODD), F.expr("vec_id % 3 = 0"), 5))
    usable = [(i, v) for i, v in data + ODD if i not in (-1, -2, -3, -4, -5)]
    whole = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in usable]
    assert got == best(whole, [(i, v) for i, v in whole if i % 3 == 0], 5, lambda a, b: int(a @ b))


def test_exact_top_k_of_large_components(spark):
    rng = np.random.default_rng(1)
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(60, 5)))]
    data += [(100, [262144.0, 0.5, 0.0, 0.0, -1.0]), (101, [-3e6, 1.0, 2.0, 0.0, 0.0]), (102, [0.0, 1e12, 0.0, 0.5, 0.0])]
    got = answers(bitsliced.exact_top_k(table(spark, data), F.lit(True), 4))
    whole = [(i, np.array([int(np.floor(256 * x)) for x in v], object)) for i, v in data]
    assert got == best(whole, whole, 4, lambda a, b: int(a @ b))
    for odd in ([1e12, 1e12], [1e15, 0.0]):
        with pytest.raises(Exception, match="does not fit a long|too large"):
            bitsliced.exact_top_k(table(spark, [(1, odd), (2, odd)]), F.lit(True), 1).collect()


def test_graph_search_finds_most(spark, monkeypatch):
    monkeypatch.setattr(graphsearch, "SHARD_ROWS", 1500)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 24))
    points = (centres[rng.integers(0, 20, 4000)] + 0.7 * rng.normal(size=(4000, 24))) * rng.uniform(0.5, 1.5, (4000, 1))
    data = [(i, [float(x) for x in v]) for i, v in enumerate(points)]
    got = answers(graphsearch.nearest_neighbours(table(spark, data), F.expr("vec_id % 20 = 0"), 10))
    scores = points[::20] @ points.T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    want = np.argsort(-scores, axis=1)[:, :10]
    hits = sum(len({i for i, _ in got[q * 20]} & set(want[q].tolist())) for q in range(200))
    assert hits / 2000 >= 0.95
    assert all(s == pytest.approx(points[q] @ points[i]) for q, found in got.items() for i, s in found)


@pytest.mark.parametrize("seed", range(3))
def test_graph_search_with_a_third_of_the_rows_equal(spark, monkeypatch, seed):
    monkeypatch.setattr(graphsearch, "SHARD_ROWS", 1500)
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(3000, 16))
    points /= np.linalg.norm(points, axis=1)[:, None]
    points[rng.permutation(3000)[:1000]] = points[0]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(points)]
    got = answers(graphsearch.nearest_neighbours(table(spark, data), F.expr("vec_id % 15 = 0"), 10))
    hits = 0
    for q in range(0, 3000, 15):
        scores = np.round(points @ points[q], 9)
        scores[q] = -np.inf
        want = np.lexsort((np.arange(3000), -scores))[:10]
        hits += len({i for i, _ in got[q]} & set(want.tolist()))
    assert hits / 2000 >= 0.95


def test_graph_search_of_few_and_odd_vectors(spark):
    data = [*ODD, (-9, [0.0, 0.0]), (7, [2.0, 2.0, 2.0])]
    got = answers(graphsearch.nearest_neighbours(table(spark, data), F.lit(True), 3))
    assert got == {-6: [(-8, 7.0), (-7, 7.0)], -7: [(-6, 7.0), (-8, 2.0)], -8: [(-6, 7.0), (-7, 2.0)]}


def test_empty_tables(spark):
    assert bitsliced.exact_top_k(table(spark, []), F.lit(True), 3).count() == 0
    assert graphsearch.nearest_neighbours(table(spark, [(1, None)]), F.lit(True), 3).count() == 0
