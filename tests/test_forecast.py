"""Forecasts, regimes and centrality against their defining properties."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tidemark.operators import forecast
from tidemark.operators.graph import centrality

OBSERVATIONS = "series_id long, observation_date date, value decimal(20,6)"


def monthly(series_id, values, start=2015):
    return [(series_id, dt.date(start + i // 12, i % 12 + 1, 15), v) for i, v in enumerate(values)]


def test_forecasts_ignore_what_came_later(spark):
    from decimal import Decimal
    rng = random.Random(2)
    wave = [Decimal(round(100 + 10 * np.sin(i * np.pi / 6) + rng.gauss(0, 1), 3)) for i in range(60)]
    shifted = wave[:48] + [v * 3 for v in wave[48:]]
    gaps = [None if i % 5 == 1 else v for i, v in enumerate(wave)]
    obs = spark.createDataFrame(monthly(1, wave) + monthly(2, shifted) + monthly(3, gaps) + monthly(4, wave[:35]) + monthly(5, [Decimal(7)] * 36)
                                + monthly(6, wave), OBSERVATIONS)
    series = spark.createDataFrame([(i, "M") for i in range(1, 6)] + [(6, "D")], "series_id long, frequency string")
    rows = forecast.forecast_monthly(obs, series).collect()
    assert len(rows) == 4 * 24 and all(r.lower <= r.forecast <= r.upper for r in rows)
    made = {(r.series_id, r.origin, r.month): (r.forecast, r.lower, r.upper) for r in rows}
    test_origin = dt.date(2018, 12, 1)
    for m in range(1, 13):
        assert made[1, test_origin, dt.date(2019, m, 1)] == made[2, test_origin, dt.date(2019, m, 1)]
    wave_rows = [r for r in rows if r.series_id == 1 and r.actual is not None]
    assert len(wave_rows) == 12 and np.mean([abs(r.forecast - r.actual) for r in wave_rows]) < 3
    assert {r.forecast for r in rows if r.series_id == 5} == {7.0}
    assert forecast.forecast_monthly(obs.limit(0), series).count() == 0


def test_candidates_use_the_places_they_name():
    values = np.arange(30.0) ** 2
    last, year_ago, trend, mean = forecast.candidates(values, np.array([11, 20]))
    assert last[1].tolist() == [400.0] * 12 and year_ago[1].tolist() == [(20 + h - 12) ** 2 for h in range(1, 13)]
    assert trend[1].tolist() == [y + 400 - 8 ** 2 for y in year_ago[1]] and mean[1, 0] == (400 + 81) / 2


def test_every_quarter_is_nearest_to_its_own_group(spark):
    rng = np.random.default_rng(0)
    rows = [(c, dt.date(1990 + i // 4, i % 4 * 3 + 1, 1), *map(float, rng.normal(0.01 if i % 9 else -0.05, 0.01, 3)))
            for c in ("CAN", "USA") for i in range(90)] + [("XXX", dt.date(2000, 1, 1), 0.1, 0.2, 0.3)]
    growth = spark.createDataFrame(rows, "country string, quarter date, price double, gdp double, jobs double")
    found = forecast.regimes(growth, "gdp").toPandas()
    assert found[found.country == "XXX"].regime.tolist() == ["expansion"]
    for _, rows in found[found.country != "XXX"].groupby("country"):
        values = rows[["gdp", "price", "jobs"]].to_numpy()
        values = (values - values.mean(axis=0)) / values.std(axis=0)
        weak = (rows.regime == "contraction").to_numpy()
        assert weak.sum() == 10 and rows.gdp[weak].mean() < rows.gdp[~weak].mean()
        gap = [((values - values[side].mean(axis=0)) ** 2).sum(axis=1) for side in (weak, ~weak)]
        assert np.all(np.where(weak, gap[0] <= gap[1], gap[1] <= gap[0]))


def test_centrality_solves_its_equations(spark):
    rng = random.Random(5)
    links = [(rng.randrange(15), rng.randrange(15), rng.choice([0.2, 0.7, 1.0, 0.0, None])) for _ in range(50)] + [(40, 41, 0.5), (7, 7, 1.0)]
    df = spark.createDataFrame(links, "src_series_id long, dst_series_id long, strength double")
    got = {r.series_id: (r.score, r.drives) for r in centrality(df).collect()}
    used = [(a, b, w) for a, b, w in links if w and a != b]
    ids = sorted({x for a, b, _ in used for x in (a, b)})
    weight = np.zeros((len(ids), len(ids)))
    for a, b, w in used:
        weight[ids.index(a), ids.index(b)] += w
    total = weight.sum(axis=0)
    score = np.array([got[i][0] for i in ids])
    handed = (weight / np.where(total, total, 1)) @ score
    assert got.keys() == set(ids) and score.sum() == pytest.approx(1)
    assert score == pytest.approx(0.15 / len(ids) + 0.85 * (handed + score[total == 0].sum() / len(ids)), rel=1e-6)
    assert [got[i][1] for i in ids] == [int((row > 0).sum()) for row in weight]
