"""The streamed cell index: recall against a fresh index and brute force, replays, and late strangers."""

from __future__ import annotations

import numpy as np
from tidemark.streaming import vectors as V

K, PROBES = 5, 4
SERIES = "series_id long, description_embedding array<double>"


def recall(rows, points):
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    sims = np.round(unit @ unit.T, 9)
    np.fill_diagonal(sims, -9)
    want = [set(np.lexsort((np.arange(len(points)), -s))[:K].tolist()) for s in sims]
    got = [set() for _ in points]
    for r in rows:
        got[r.qid].add(r.match_id)
    assert all(len(g) == K for g in got)
    return np.mean([len(a & b) / K for a, b in zip(got, want)])


def test_many_batches_search_as_well_as_a_fresh_index(spark, tmp_path):
    rng = np.random.default_rng(4)
    early = rng.normal(size=(12, 16))[rng.integers(0, 12, 400)] + 0.3 * rng.normal(size=(400, 16))
    late = 8 * np.eye(16)[rng.integers(0, 3, 200)] + 0.3 * rng.normal(size=(200, 16))  # resemble none of the others
    late[:100] = late[0]
    points = np.vstack([early, late])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    root = str(tmp_path / "index")
    take = V.take_in(root)
    cuts = [0, 0, 40, 200, 400, 410, 500, 600]
    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
        batch = spark.createDataFrame(rows[a:b] + rows[:3] + [(1000 + number, None)], SERIES)
        take(batch, number)
        if number in (2, 6):
            take(batch, number)  # a stop before the batch was recorded
    index = V.CellIndex(spark, root)
    assert index.members().count() == index.table("vectors").select("id").distinct().count() == 600
    assert sum(c.size for c in index.cells()) == 600
    assert [c.cell_id for c in index.cells()] == list(range(len(index.cells())))

    fresh = str(tmp_path / "fresh")
    V.take_in(fresh)(spark.createDataFrame(rows, SERIES), 0)
    found = recall(V.search(spark, root, K, PROBES).collect(), points)
    assert found >= 0.9 and found >= recall(V.search(spark, fresh, K, PROBES).collect(), points) - 0.02
    assert recall(V.search(spark, root, K, PROBES, exact=True).collect(), points) == 1
