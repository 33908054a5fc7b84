"""Incremental monthly refresh equals a full recompute."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tidemark.operators.rollups import (MONTHLY_COLUMNS, fx_daily_summary, macro_monthly_summary, refresh_monthly_rollup,
                                        volatility_alerts)
from tidemark.sources.tables import Warehouse


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*MONTHLY_COLUMNS).collect())


def test_refresh_of_changed_months_equals_full_recompute(spark, sf_dir):
    obs = Warehouse(spark, sf_dir).observations
    d = F.col("observation_date")
    lo, hi = dt.date(2025, 3, 1), dt.date(2025, 6, 30)
    # An older state of the table: March rows missing, June values halved, one series absent in range.
    stale = (obs.filter(~((d >= lo) & (d < dt.date(2025, 4, 1))))
             .withColumn("value", F.when((d >= dt.date(2025, 6, 1)) & (d <= hi), F.col("value") / 2)
                         .otherwise(F.col("value")).cast("decimal(20,6)")))
    path = tempfile.mkdtemp(prefix="rollup-") + "/monthly"
    refresh_monthly_rollup(stale, path)
    assert _rows(spark.read.parquet(path)) != _rows(macro_monthly_summary(obs))
    stored = refresh_monthly_rollup(obs, path, lo, hi)
    assert _rows(stored) == _rows(macro_monthly_summary(obs))


def test_intraday_quotes_give_open_close_and_alerts(spark):
    quotes = [(1, "2026-11-03 09:00:00", 1.30), (1, "2026-11-03 16:00:00", 1.34), (1, "2026-11-03 12:00:00", 1.38),
              (1, "2026-11-04 09:00:00", 1.34), (1, "2026-11-04 16:00:00", 1.341),
              (1, "2026-10-01 09:00:00", 1.0), (1, "2026-10-01 10:00:00", 2.0), (2, "2026-11-03 09:00:00", 5.0)]
    obs = spark.createDataFrame(quotes, "series_id long, at string, value double").withColumn("at", F.to_timestamp("at"))
    series = spark.createDataFrame([(1, "DEXUSEU"), (2, "GDP")], "series_id long, source_series_id string")
    daily = fx_daily_summary(obs, series, "at")
    got = {str(r.day): (r.open_value, r.close_value, r.min_value, r.max_value, r.n_values) for r in daily.collect()}
    assert got["2026-11-03"] == (1.30, 1.34, 1.30, 1.38, 3) and len(got) == 3
    alerts = volatility_alerts(daily, series, dt.date(2026, 11, 5)).collect()
    assert [(r.source_series_id, str(r.day), round(r.volatility, 6)) for r in alerts] == [("DEXUSEU", "2026-11-03", 0.04)]
