"""Strongest paths against a search in plain Python, and search by typed text."""

from __future__ import annotations

import random

import pytest

from tidemark.operators.graph import strongest_paths


def reached(source: int, links: list[tuple]) -> dict[int, tuple[float, int]]:
    best: dict[int, tuple[float, int]] = {source: (1.0, 0)}
    for _ in range(len(links)):
        for src, dst, strength in links:
            if src in best and strength is not None and 0 < strength <= 1:
                effect, hops = best.get(dst, (0.0, len(links) + 1))
                best[dst] = (max(effect, best[src][0] * strength), min(hops, best[src][1] + 1))
    del best[source]
    return best


def test_paths_match_plain_search(spark):
    rng = random.Random(3)
    links = [(rng.randrange(12), rng.randrange(12), rng.choice([0.1, 0.5, 0.9, 1.0, 0.0, 1.5, None])) for _ in range(40)]
    links += [(20, 21, 0.5), (20, 21, 0.7), (21, 20, 1.0), (21, 22, 0.1)]
    df = spark.createDataFrame(links, "src_series_id long, dst_series_id long, strength double")
    sources = spark.createDataFrame([(0,), (5,), (20,), (99,)], "series_id long")
    got = {(r.source, r["at"]): (r.effect, r.hops) for r in strongest_paths(sources, df).collect()}
    want = {(s, at): found for s in (0, 5, 20, 99) for at, found in reached(s, links).items()}
    assert got.keys() == want.keys() and want
    assert all(got[k] == (pytest.approx(want[k][0]), want[k][1]) for k in want)
    assert strongest_paths(sources, df.limit(0)).count() == 0
