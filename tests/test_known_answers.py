"""Hand-computed answers for growth, FX conversion and freshness on tiny made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.growth import abs_change, pct_change
from tidemark.operators import fx, quality

OBS = "series_id bigint, observation_date date, value decimal(20,6), quality_flag string, created_at timestamp, updated_at timestamp"
SERIES = ("series_id bigint, source_id bigint, source_series_id string, series_name string, series_type string, "
          "frequency string, units string, geography string, is_active boolean")
T = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("prior,current,pct", [
    ("100", "105", 5.0), ("100", "95", -5.0), ("100", "100", 0.0), ("100", "200", 100.0),
    ("100", "103.456", 3.46), ("0.01", "2", 19900.0), ("0.00005", "0.0001", 100.0),
    ("900000000", "1000000000", 11.11)])
def test_growth_percent(spark, prior, current, pct):
    df = spark.createDataFrame([(Decimal(current), Decimal(prior))], "c decimal(20,6), p decimal(20,6)")
    assert df.select(pct_change(F.col("c"), F.col("p"))).first()[0] == pytest.approx(pct)


def test_zero_prior_gives_null_percent_but_absolute_change(spark):
    df = spark.createDataFrame([(Decimal("100"), Decimal("0"))], "c decimal(20,6), p decimal(20,6)")
    row = df.select(pct_change(F.col("c"), F.col("p")), abs_change(F.col("c"), F.col("p"))).first()
    assert row[0] is None and row[1] == 100.0


def _fx_tables(spark):
    d = dt.date(2024, 1, 2)
    series = spark.createDataFrame([
        (1, 2, "FXUSDCAD", "USD/CAD", "FX", "D", None, "CAN", True),
        (2, 2, "FXEURCAD", "EUR/CAD", "FX", "D", None, "CAN", True),
        (3, 1, "DEXUSEU", "USD per EUR", None, "D", None, "USA", False),
        (4, 1, "DEXJPUS", "JPY per USD", None, "D", None, "USA", True),
        (5, 2, "FXGBPCAD", "GBP/CAD", "FX", "D", None, "CAN", True)], SERIES)
    obs = spark.createDataFrame([
        (1, d, Decimal("1.3956"), None, T, T), (2, d, Decimal("1.627"), None, T, T),
        (3, d, Decimal("1.1"), None, T, T), (4, d, Decimal("140"), None, T, T),
        (5, dt.date(2024, 1, 3), Decimal("1.7"), None, T, T),  # no anchor that day: dropped
        (2, dt.date(2024, 1, 4), Decimal("0"), None, T, T)], OBS)
    sources = spark.createDataFrame([(1, "FRED"), (2, "VALET")], "source_id bigint, source_name string")
    return obs, series, sources


def test_cross_rate_inversion_and_identity(spark):
    obs, series, sources = _fx_tables(spark)
    rows = {r.source_series_id: r for r in fx.fx_rates_normalized(obs, series, sources).collect()}
    assert set(rows) == {"FXUSDCAD", "FXEURCAD", "DEXUSEU", "DEXJPUS"}
    assert rows["FXUSDCAD"].usd_per_fx == pytest.approx(0.7165, abs=1e-4)
    assert rows["FXUSDCAD"].transformation_type == "inverted"
    assert rows["FXEURCAD"].usd_per_fx == pytest.approx(1.1658, abs=1e-4)
    assert rows["FXEURCAD"].transformation_type == "cross_rate"
    assert rows["DEXUSEU"].usd_per_fx == pytest.approx(1.1) and rows["DEXUSEU"].transformation_type == "none"
    assert rows["DEXJPUS"].usd_per_fx == pytest.approx(1 / 140)
    assert all(r.usd_cad_rate_used == pytest.approx(1 / 1.3956) for r in rows.values())


def test_dashboard_age_deadline_and_null_share(spark):
    as_of = dt.date(2024, 10, 28)
    series = spark.createDataFrame([
        (1, 1, "DAILY", "d", None, "D", None, None, True),
        (2, 1, "MONTHLY", "m", None, "M", None, None, True),
        (3, 1, "EMPTY", "e", None, "Q", None, None, True),
        (4, 1, "NULLS", "n", None, "A", None, None, True),
        (5, 1, "OFF", "o", None, "D", None, None, None)], SERIES)
    rows = [(1, as_of - dt.timedelta(days=3), Decimal("1"), None, T, T),
            (2, as_of - dt.timedelta(days=100), Decimal("1"), None, T, T),
            (5, as_of, Decimal("1"), None, T, T)]
    rows += [(4, dt.date(2024, 10, 20) - dt.timedelta(days=i), None if i < 7 else Decimal("1"), None, T, T)
             for i in range(123)]
    obs = spark.createDataFrame(rows, OBS)
    sources = spark.createDataFrame([(1, "FRED")], "source_id bigint, source_name string")
    dash = {r.source_series_id: r for r in quality.data_quality_dashboard(obs, series, sources, as_of).collect()}
    assert set(dash) == {"DAILY", "MONTHLY", "EMPTY", "NULLS"}
    assert dash["DAILY"].days_until_stale == 4 and dash["DAILY"].freshness_status == quality.STATUS_FRESH
    assert dash["MONTHLY"].days_until_stale == 20 and dash["MONTHLY"].freshness_status == quality.STATUS_WARNING
    assert dash["NULLS"].days_since_last_update == 8
    assert dash["NULLS"].null_pct == pytest.approx(5.69)
    assert dash["EMPTY"].total_observations == 0 and dash["EMPTY"].null_count == 1
    assert dash["EMPTY"].null_pct == 100.0 and dash["EMPTY"].freshness_status == quality.STATUS_NO_DATA
    assert dash["DAILY"].expected_update_by == dt.datetime(2024, 11, 1)


def test_year_ago_across_leap_days(spark):
    from tidemark.operators.timeseries import yoy_growth
    rows = [(1, dt.date(2023, 2, 28), Decimal("100")), (1, dt.date(2024, 2, 28), Decimal("110")),
            (1, dt.date(2024, 2, 29), Decimal("120")), (1, dt.date(2025, 2, 28), Decimal("121")),
            (1, dt.date(2025, 3, 1), None), (2, dt.date(2024, 2, 29), Decimal("5"))]
    obs = spark.createDataFrame([r + (None, T, T) for r in rows], OBS)
    got = {(r.series_id, r.observation_date): (r.year_ago_date, r.year_ago_value, r.growth_pct)
           for r in yoy_growth(obs).collect()}
    assert got[(1, dt.date(2024, 2, 29))] == (dt.date(2023, 2, 28), Decimal("100.000000"), 20.0)
    assert got[(1, dt.date(2024, 2, 28))] == (dt.date(2023, 2, 28), Decimal("100.000000"), 10.0)
    assert got[(1, dt.date(2025, 2, 28))] == (dt.date(2024, 2, 28), Decimal("110.000000"), 10.0)
    assert got[(1, dt.date(2025, 3, 1))] == (dt.date(2024, 3, 1), None, None)
    assert got[(2, dt.date(2024, 2, 29))][1] is None


def test_series_gaps_respect_frequency(spark):
    series = spark.createDataFrame([
        (1, 1, "D1", "d", None, "D", None, None, True), (2, 1, "M1", "m", None, "M", None, None, True),
        (3, 1, "X1", "x", None, None, None, None, True)], SERIES)
    dates = {1: [dt.date(2024, 1, 5), dt.date(2024, 1, 8), dt.date(2024, 1, 15)],  # Fri, Mon, next Mon
             2: [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 5, 1)],
             3: [dt.date(2020, 1, 1), dt.date(2024, 1, 1)]}
    obs = spark.createDataFrame([(sid, d, None, None, T, T) for sid, ds in dates.items() for d in ds], OBS)
    got = {(r.series_id, r.gap_start, r.gap_days) for r in quality.series_gaps(obs, series).collect()}
    assert got == {(1, dt.date(2024, 1, 8), 7), (2, dt.date(2024, 2, 1), 90)}
