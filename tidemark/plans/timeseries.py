"""Latest-value, growth and window jobs over the observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import forecast
from tidemark.operators import timeseries as ops
from tidemark.operators.storage import stage
from tidemark.plans.common import REPORT_AS_OF
from tidemark.sources.tables import Warehouse


def macro_indicators_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest value of every active series and its row-offset year-on-year change."""
    wh = Warehouse(spark, base_dir)
    return ops.macro_indicators_latest(wh.observations, wh.series_meta, wh.providers)


def macro_latest_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest non-null value against the value one calendar year earlier."""
    wh = Warehouse(spark, base_dir)
    return ops.macro_latest_calendar(wh.observations, wh.series_meta)


def yoy_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact-date year-on-year growth of every observation."""
    return ops.yoy_growth(Warehouse(spark, base_dir).observations)


def yoy_growth_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-on-year growth against the last value within 7 days before the year-ago date."""
    return ops.yoy_growth_asof(Warehouse(spark, base_dir).observations, 7)


def latest_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest ten observations of every series with their age in days."""
    wh = Warehouse(spark, base_dir)
    return ops.latest_observations(wh.observations, wh.series_meta, REPORT_AS_OF, 10)


def moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 30-day moving average at every observation."""
    return ops.moving_average(Warehouse(spark, base_dir).observations, 30)


def recent_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last 30 days of every series with the previous value in that window."""
    wh = Warehouse(spark, base_dir)
    return ops.recent_performance(wh.observations, wh.series_meta, REPORT_AS_OF, 30)


def latest_with_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' latest value and its exact-date year-on-year growth."""
    wh = Warehouse(spark, base_dir)
    return ops.latest_with_yoy(wh.observations, wh.series_meta)


def series_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four headline series between 2020 and 2025, ordered by series and date."""
    wh = Warehouse(spark, base_dir)
    return ops.series_range(wh.observations, wh.series_meta,
                            ("DGS10", "FEDFUNDS", "FXUSDCAD", "CPIAUCSL"), "2020-01-01", "2025-12-31")


def seasonal_adjustment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unadjusted monthly series with its trend, seasonal factor and adjusted value."""
    wh = Warehouse(spark, base_dir)
    return ops.seasonally_adjusted(wh.observations, wh.series_meta)


def forecast_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store and return a year of forecasts for every monthly series, and those made a year ago for comparison."""
    wh = Warehouse(spark, base_dir)
    return stage(forecast.forecast_monthly(wh.observations, wh.series_meta), "forecasts")


def economic_regimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store and return each country's quarters, labelled as expansion or contraction by growth, prices and employment."""
    wh = Warehouse(spark, base_dir)
    growth = forecast.quarterly_growth(wh.observations, wh.series_meta, {
        "gdp_growth": "GDP", "price_growth": "Price Index", "employment_growth": "Employment"})
    return stage(forecast.regimes(growth, "gdp_growth"), "regimes")


# Expected-result SQL (DuckDB dialect) used by the tests to check the jobs above.

MACRO_INDICATORS_LATEST_SQL = """
WITH a AS (SELECT * FROM series_meta WHERE is_active),
r AS (
  SELECT o.series_id, o.observation_date, o.value,
    row_number() OVER (PARTITION BY o.series_id ORDER BY o.observation_date DESC) AS rn,
    CASE a.frequency WHEN 'D' THEN 365 WHEN 'B' THEN 252 WHEN 'W' THEN 52 WHEN 'M' THEN 12
                     WHEN 'Q' THEN 4 WHEN 'A' THEN 1 ELSE 12 END AS k
  FROM observations o JOIN a ON a.series_id = o.series_id),
l AS (
  SELECT series_id,
    max(CASE WHEN rn = 1 THEN observation_date END) AS latest_date,
    max(CASE WHEN rn = 1 THEN value END) AS latest_value,
    max(CASE WHEN rn = 1 + k THEN value END) AS value_1y_ago
  FROM r GROUP BY series_id)
SELECT p.source_name, a.source_series_id, a.series_name, a.frequency, a.units, a.geography,
  l.latest_date, l.latest_value, l.value_1y_ago,
  CAST(CASE WHEN l.value_1y_ago <> 0
       THEN round(100 * (l.latest_value - l.value_1y_ago) / l.value_1y_ago, 2) END AS DOUBLE) AS yoy_growth_pct,
  CAST(round(l.latest_value - l.value_1y_ago, 2) AS DOUBLE) AS yoy_change_absolute
FROM l JOIN a ON a.series_id = l.series_id
LEFT JOIN providers p ON p.source_id = a.source_id"""

MACRO_LATEST_CALENDAR_SQL = """
WITH last_day AS (
  SELECT series_id, max(observation_date) AS latest_date
  FROM observations WHERE value IS NOT NULL GROUP BY series_id),
l AS (
  SELECT d.series_id, d.latest_date, o.value AS latest_value,
    CAST(d.latest_date - INTERVAL 1 YEAR AS DATE) AS year_ago_date
  FROM last_day d JOIN observations o
    ON o.series_id = d.series_id AND o.observation_date = d.latest_date)
SELECT l.series_id, s.source_series_id, s.series_name, l.latest_date, l.latest_value,
  l.year_ago_date, p.value AS year_ago_value,
  CASE WHEN p.value <> 0 THEN CAST(100 * (l.latest_value - p.value) AS DOUBLE) / CAST(p.value AS DOUBLE) END AS yoy_pct
FROM l JOIN series_meta s ON s.series_id = l.series_id
LEFT JOIN observations p ON p.series_id = l.series_id AND p.observation_date = l.year_ago_date"""

YOY_GROWTH_SQL = """
SELECT o.series_id, o.observation_date, o.value,
  CAST(o.observation_date - INTERVAL 1 YEAR AS DATE) AS year_ago_date, p.value AS year_ago_value,
  CAST(CASE WHEN p.value <> 0 THEN round(100 * (o.value - p.value) / p.value, 2) END AS DOUBLE) AS growth_pct,
  CAST(round(o.value - p.value, 2) AS DOUBLE) AS change_abs
FROM observations o
LEFT JOIN observations p ON p.series_id = o.series_id
  AND p.observation_date = CAST(o.observation_date - INTERVAL 1 YEAR AS DATE)"""

YOY_GROWTH_ASOF_SQL = """
WITH probes AS (
  SELECT series_id, observation_date, value,
    CAST(observation_date - INTERVAL 1 YEAR AS DATE) AS target
  FROM observations),
cands AS (SELECT series_id, observation_date AS d, value AS v FROM observations WHERE value IS NOT NULL),
m AS (
  SELECT p.*, c.d, c.v FROM probes p ASOF LEFT JOIN cands c
    ON c.series_id = p.series_id AND p.target >= c.d)
SELECT series_id, observation_date, value,
  CASE WHEN d >= target - 7 THEN d END AS matched_date,
  CASE WHEN d >= target - 7 THEN v END AS year_ago_value,
  CAST(CASE WHEN d >= target - 7 AND v <> 0
       THEN round(100 * (value - v) / v, 2) END AS DOUBLE) AS growth_pct
FROM m"""

LATEST_OBSERVATIONS_SQL = """
SELECT * FROM (
  SELECT o.series_id, s.source_series_id, o.observation_date, o.value,
    CAST(row_number() OVER (PARTITION BY o.series_id ORDER BY o.observation_date DESC) AS INTEGER) AS rank_desc,
    CAST(date_diff('day', o.observation_date, DATE '2026-11-05') AS INTEGER) AS days_ago
  FROM observations o LEFT JOIN series_meta s ON s.series_id = o.series_id)
WHERE rank_desc <= 10"""

MOVING_AVERAGE_SQL = """
SELECT series_id, observation_date, value,
  avg(CAST(value AS DOUBLE)) OVER w AS moving_avg, count(value) OVER w AS n_in_window
FROM observations
WINDOW w AS (PARTITION BY series_id ORDER BY observation_date
             RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)"""

RECENT_PERFORMANCE_SQL = """
SELECT o.series_id, s.source_series_id, o.observation_date, o.value,
  lag(o.value) OVER w AS prev_value, o.value - lag(o.value) OVER w AS change
FROM observations o LEFT JOIN series_meta s ON s.series_id = o.series_id
WHERE o.observation_date >= DATE '2026-11-05' - 30
WINDOW w AS (PARTITION BY o.series_id ORDER BY o.observation_date)"""

LATEST_WITH_YOY_SQL = """
WITH last_day AS (SELECT series_id, max(observation_date) AS latest_date FROM observations GROUP BY series_id),
l AS (SELECT d.series_id, d.latest_date, o.value AS latest_value
      FROM last_day d JOIN observations o ON o.series_id = d.series_id AND o.observation_date = d.latest_date)
SELECT l.series_id, s.source_series_id, s.series_type, l.latest_date, l.latest_value,
  p.value AS year_ago_value,
  CAST(CASE WHEN p.value <> 0 THEN round(100 * (l.latest_value - p.value) / p.value, 2) END AS DOUBLE) AS growth_pct
FROM l JOIN series_meta s ON s.series_id = l.series_id
LEFT JOIN observations p ON p.series_id = l.series_id
  AND p.observation_date = CAST(l.latest_date - INTERVAL 1 YEAR AS DATE)"""

SERIES_RANGE_SQL = """
SELECT s.source_series_id, o.observation_date, o.value
FROM observations o JOIN series_meta s ON s.series_id = o.series_id
WHERE s.source_series_id IN ('DGS10', 'FEDFUNDS', 'FXUSDCAD', 'CPIAUCSL')
  AND o.observation_date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
ORDER BY s.source_series_id, o.observation_date"""

SEASONAL_ADJUSTMENT_SQL = """
WITH m AS (SELECT o.series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month, avg(CAST(value AS DOUBLE)) AS value
           FROM observations o JOIN series_meta s ON s.series_id = o.series_id
           WHERE s.frequency = 'M' AND s.seasonal_adjustment = 'NSA' AND value IS NOT NULL GROUP BY 1, 2),
t AS (SELECT a.series_id, a.month, CASE WHEN count(*) = 13 THEN
        sum(b.value * CASE WHEN abs(date_diff('month', a.month, b.month)) = 6 THEN 0.5 ELSE 1 END) / 12 END AS trend
      FROM m a JOIN m b ON a.series_id = b.series_id AND abs(date_diff('month', a.month, b.month)) <= 6 GROUP BY 1, 2),
f AS (SELECT m.series_id, month(m.month) AS k, avg(value - trend) AS raw FROM m JOIN t USING (series_id, month)
      WHERE trend IS NOT NULL GROUP BY 1, 2),
g AS (SELECT series_id, avg(raw) AS mean FROM f GROUP BY 1 HAVING count(*) = 12)
SELECT m.series_id, m.month, m.value, t.trend, f.raw - g.mean AS seasonal, m.value - (f.raw - g.mean) AS adjusted
FROM m JOIN t USING (series_id, month) JOIN g ON g.series_id = m.series_id
JOIN f ON f.series_id = m.series_id AND f.k = month(m.month)"""
