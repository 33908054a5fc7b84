"""Series that move together: every pair against a plain search over all lags, in several blocks."""

from __future__ import annotations

import random
import statistics

import pytest

from tidemark.operators import comovement


def plain_search(changes: dict[int, dict[int, float]], left: list[int], right: list[int]) -> dict[tuple, tuple]:
    found = {}
    for a in left:
        for b in right:
            for lag in sorted(range(-12, 13), key=lambda k: (abs(k), -k)):
                months = [m for m in changes[a] if m + lag in changes[b]]
                x, y = [changes[a][m] for m in months], [changes[b][m + lag] for m in months]
                if len(months) < 24 or len(set(x)) == 1 or len(set(y)) == 1:
                    continue
                r = statistics.correlation(x, y)
                if (a, b) not in found or abs(r) > abs(found[a, b][1]) + 1e-11:
                    found[a, b] = lag, r, len(months)
    return found


def test_every_pair_has_its_strongest_lag(spark, monkeypatch):
    monkeypatch.setattr(comovement, "BLOCK_SERIES", 3)
    rng = random.Random(5)
    left, right = list(range(8)), list(range(100, 107))
    levels = {}
    for s in left + right:
        first, value = 24000 + rng.randrange(40), 0
        levels[s] = {}
        for m in range(first, first + rng.choice([20, 90, 120])):
            value += rng.randrange(-50, 50) if s % 3 else rng.random() < 0.03  # some hardly ever change
            if rng.random() < 0.98:
                levels[s][m] = value
    levels[100] = {m + 3: -2 * v for m, v in levels[1].items()}        # follows series 1 after three months
    levels[0] = {m: 7 * m for m in range(24000, 24090)}                # always the same change
    levels[3] = {m: 10 ** 9 * (m > 24012) for m in range(24000, 24090)}  # one jump, then constant
    changes = {s: {m: v - at[m - 1] for m, v in at.items() if m - 1 in at} for s, at in levels.items()}
    rows = [(s, (m - 1) // 12, (m - 1) % 12 + 1, v) for s, at in levels.items() for m, v in at.items()]
    obs = spark.createDataFrame(rows, "series_id long, y int, m int, value long").selectExpr(
        "series_id", "make_date(y, m, 15) AS observation_date", "CAST(value AS decimal(20,6)) AS value")
    ids = lambda some: spark.createDataFrame([(s,) for s in some], "series_id long")

    result = comovement.co_movement(obs, ids(left), ids(right))
    got = {(r.left_id, r.right_id): (r.lag, r.correlation, r.n_months) for r in result.collect()}
    want = plain_search(changes, left, right)
    assert got.keys() == want.keys() and len(want) > 20
    assert all(got[k] == (want[k][0], pytest.approx(want[k][1], abs=1e-9), want[k][2]) for k in want)
    assert got[1, 100][:2] == (3, pytest.approx(-1))
    # Pairs meet as whole series: a join would make a row for each pair, lag and month.
    assert "Join" not in result._jdf.queryExecution().executedPlan().toString()
