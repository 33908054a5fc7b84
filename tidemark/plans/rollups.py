"""Rollup jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import rollups as ops
from tidemark.plans.common import REPORT_AS_OF
from tidemark.session import shared_dir
from tidemark.sources.tables import Warehouse


def fx_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rollup of every exchange-rate series."""
    wh = Warehouse(spark, base_dir)
    return ops.fx_daily_summary(wh.observations, wh.series_meta)


def macro_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rollup of every series with month-over-month change."""
    return ops.macro_monthly_summary(Warehouse(spark, base_dir).observations)


def interest_rate_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly mean and week-end value of interest-rate series."""
    wh = Warehouse(spark, base_dir)
    return ops.interest_rate_weekly(wh.observations, wh.series_meta)


def time_bucket_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-week bucket means aligned to Monday 2000-01-03."""
    return ops.time_bucket_mean(Warehouse(spark, base_dir).observations, 14)


def volatility_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days in the last week with intraday FX volatility above 0.005."""
    wh = Warehouse(spark, base_dir)
    daily = ops.fx_daily_summary(wh.observations, wh.series_meta)
    return ops.volatility_alerts(daily, wh.series_meta, REPORT_AS_OF, 7, 0.005)


def refresh_monthly_rollup(spark: SparkSession, base_dir: str, rollup_path: str | None = None) -> DataFrame:
    """Keep a stored monthly rollup current by refreshing only recently changed months.

    The stored rollup lives at ``rollup_path`` (a fresh folder in the shared
    checkpoint area by default).  A first run builds it in full; every run then
    refreshes the months spanned by observations updated in the last 30 days
    before the newest update, which is how the scheduled job finds its range.
    """
    obs = Warehouse(spark, base_dir).observations
    path = rollup_path or f"{shared_dir(spark, 'rollups')}/monthly"
    ops.refresh_monthly_rollup(obs, path)  # builds the table when it does not exist
    newest = obs.agg(F.max("updated_at")).first()[0]
    changed = obs.filter(F.col("updated_at") >= F.lit(newest) - F.expr("INTERVAL 30 DAYS"))
    lo, hi = changed.agg(F.min("observation_date"), F.max("observation_date")).first()
    if lo is None:
        return ops.refresh_monthly_rollup(obs, path, None, None)
    return ops.refresh_monthly_rollup(obs, path, lo, hi)


# Expected-result SQL (DuckDB dialect) used by the tests to check the jobs above.

FX_DAILY_SUMMARY_SQL = """
WITH r AS (
  SELECT o.series_id, o.observation_date AS day, CAST(o.value AS DOUBLE) AS v
  FROM observations o JOIN series_meta s ON s.series_id = o.series_id
  WHERE (s.source_series_id LIKE 'DEX%' OR s.source_series_id LIKE 'FX%') AND o.value IS NOT NULL),
d AS (
  SELECT series_id, day, avg(v) AS avg_value, min(v) AS min_value, max(v) AS max_value,
    stddev_samp(v) AS volatility, min(v) AS open_value, min(v) AS close_value, count(*) AS n_values
  FROM r GROUP BY series_id, day)
SELECT *, avg_value - lag(avg_value) OVER (PARTITION BY series_id ORDER BY day) AS daily_change FROM d"""

MACRO_MONTHLY_SUMMARY_SQL = """
WITH b AS (
  SELECT series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month,
    avg(CAST(value AS DOUBLE)) AS avg_value, min(CAST(value AS DOUBLE)) AS min_value,
    max(CAST(value AS DOUBLE)) AS max_value, stddev_samp(CAST(value AS DOUBLE)) AS stddev_value,
    arg_min(CAST(value AS DOUBLE), observation_date) AS first_value,
    arg_max(CAST(value AS DOUBLE), observation_date) AS last_value, count(*) AS n_values
  FROM observations WHERE value IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, avg_value - lag(avg_value) OVER (PARTITION BY series_id ORDER BY month) AS mom_change FROM b)
SELECT *, CASE WHEN mom_change IS NOT NULL AND avg_value - mom_change <> 0
               THEN round(100 * mom_change / (avg_value - mom_change), 2) END AS mom_pct
FROM c"""

REFRESH_MONTHLY_ROLLUP_SQL = MACRO_MONTHLY_SUMMARY_SQL

INTEREST_RATE_WEEKLY_SQL = """
SELECT o.series_id, CAST(date_trunc('week', o.observation_date) AS DATE) AS week_start,
  avg(CAST(o.value AS DOUBLE)) AS avg_value,
  arg_max(CAST(o.value AS DOUBLE), o.observation_date) AS week_end_value, count(*) AS n_values
FROM observations o JOIN series_meta s ON s.series_id = o.series_id
WHERE s.series_type = 'Interest Rate' AND o.value IS NOT NULL
GROUP BY 1, 2"""

TIME_BUCKET_MEAN_SQL = """
SELECT series_id,
  CAST(DATE '2000-01-03' + CAST(floor(date_diff('day', DATE '2000-01-03', observation_date) / 14.0) * 14 AS INTEGER) AS DATE) AS bucket_start,
  avg(CAST(value AS DOUBLE)) AS avg_value, count(*) AS n_values
FROM observations WHERE value IS NOT NULL GROUP BY 1, 2"""

VOLATILITY_ALERTS_SQL = """
WITH r AS (
  SELECT o.series_id, o.observation_date AS day, CAST(o.value AS DOUBLE) AS v
  FROM observations o JOIN series_meta s ON s.series_id = o.series_id
  WHERE (s.source_series_id LIKE 'DEX%' OR s.source_series_id LIKE 'FX%') AND o.value IS NOT NULL),
d AS (SELECT series_id, day, avg(v) AS avg_value, stddev_samp(v) AS volatility FROM r GROUP BY 1, 2)
SELECT d.series_id, s.source_series_id, d.day, d.volatility, d.avg_value
FROM d LEFT JOIN series_meta s ON s.series_id = d.series_id
WHERE d.day >= DATE '2026-11-05' - 7 AND d.volatility > 0.005
ORDER BY d.volatility DESC, d.series_id"""
