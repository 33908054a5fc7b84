"""Exchange-rate jobs: read the warehouse tables and run the FX operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import fx as ops
from tidemark.plans.common import REPORT_AS_OF
from tidemark.sources.tables import Warehouse


def normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse(spark, base_dir)
    return ops.fx_rates_normalized(wh.observations, wh.series_meta, wh.providers)


def fx_rates_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """USD per unit of foreign currency for every exchange-rate observation."""
    return normalized(spark, base_dir)


def fx_rates_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Older normalisation of series typed FX by name pattern."""
    wh = Warehouse(spark, base_dir)
    return ops.fx_rates_by_name(wh.observations, wh.series_meta)


def currency_strength_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of the major currencies' USD values against 30 rows earlier."""
    return ops.currency_strength_index(normalized(spark, base_dir))


def fx_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-on-day volatility of each normalised rate over the last 90 days."""
    return ops.fx_volatility(normalized(spark, base_dir), REPORT_AS_OF, 90)


def fx_cross_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directly quoted USD rates against those derived through CAD, per date."""
    return ops.fx_cross_check(normalized(spark, base_dir))


def fx_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do both providers' latest USD rates agree within 2 percent?"""
    return ops.fx_source_divergence(normalized(spark, base_dir))


def fx_basket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean and dispersion across a four-currency basket since 2025."""
    return ops.fx_basket(normalized(spark, base_dir))


def affordability_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home price index over median income, newest first."""
    wh = Warehouse(spark, base_dir)
    return ops.affordability_ratio(wh.observations, wh.series_meta)


def yield_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly 10-year minus 2-year Treasury yield over the last 12 weeks."""
    wh = Warehouse(spark, base_dir)
    return ops.yield_spread(wh.observations, wh.series_meta, as_of=REPORT_AS_OF)


def series_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four exchange-rate series side by side, one row per date."""
    wh = Warehouse(spark, base_dir)
    return ops.series_crosstab(wh.observations, wh.series_meta)


# Expected-result SQL (DuckDB dialect, tables registered as views under their names),
# used by the tests to check the jobs above.

NORMALIZED_FX_CTE = """
fx_base AS (
  SELECT o.observation_date, s.source_series_id, o.series_id, p.source_name, o.value, s.geography
  FROM observations o
  JOIN series_meta s ON s.series_id = o.series_id
  LEFT JOIN providers p ON p.source_id = s.source_id
  WHERE (s.source_series_id LIKE 'DEX%' OR s.source_series_id LIKE 'FX%')
    AND o.value IS NOT NULL AND o.value <> 0
),
fx_anchor AS (
  SELECT observation_date, max(1.0 / CAST(value AS DOUBLE)) AS anchor
  FROM fx_base WHERE source_series_id = 'FXUSDCAD' GROUP BY observation_date
),
fx_ruled AS (
  SELECT b.*, a.anchor,
    CASE WHEN source_series_id IN ('DEXUSEU','DEXUSUK','DEXUSAL','DEXUSNZ') THEN 'identity'
         WHEN source_series_id IN ('DEXCAUS','DEXJPUS','DEXCHUS','DEXMXUS','FXUSDCAD') THEN 'invert'
         WHEN source_series_id IN ('DEXINUS','DEXKOUS','DEXSZUS','DEXTHUS','DEXBZUS','DEXSFUS',
                                   'DEXVZUS','DEXMAUS') THEN 'invert_unlabelled'
         WHEN source_series_id LIKE 'FX%' THEN 'cross'
         ELSE 'other' END AS method
  FROM fx_base b LEFT JOIN fx_anchor a ON a.observation_date = b.observation_date
),
fx AS (
  SELECT observation_date, source_series_id, series_id, source_name, value AS raw_value, geography,
    CASE method WHEN 'invert' THEN 1.0 / CAST(value AS DOUBLE)
                WHEN 'invert_unlabelled' THEN 1.0 / CAST(value AS DOUBLE)
                WHEN 'cross' THEN CAST(value AS DOUBLE) * anchor
                ELSE CAST(value AS DOUBLE) END AS usd_per_fx,
    CASE method WHEN 'identity' THEN 'none' WHEN 'invert' THEN 'inverted'
                WHEN 'cross' THEN 'cross_rate' ELSE 'unknown' END AS transformation_type,
    'USD per ' || CASE WHEN source_series_id LIKE 'FX%' THEN substr(source_series_id, 3, 3)
                       ELSE replace(substr(source_series_id, 4, 4), 'US', '') END AS rate_description,
    anchor AS usd_cad_rate_used,
    value AS original_raw_value
  FROM fx_ruled
  WHERE method <> 'cross' OR anchor IS NOT NULL
)"""

FX_RATES_NORMALIZED_SQL = "WITH " + NORMALIZED_FX_CTE + "\nSELECT * FROM fx"

FX_RATES_BY_NAME_SQL = """
SELECT o.series_id, o.observation_date, s.series_name, s.source_series_id, o.value AS original_rate,
  CASE WHEN s.series_name LIKE '%USD%' THEN CAST(o.value AS DOUBLE)
       WHEN s.series_name LIKE 'FX%CAD' THEN
         CASE WHEN o.value <> 0 THEN 1.0 / CAST(o.value AS DOUBLE) END
       ELSE CAST(o.value AS DOUBLE) END AS usd_rate
FROM observations o JOIN series_meta s ON s.series_id = o.series_id
WHERE s.series_type = 'FX' AND o.value IS NOT NULL"""

CURRENCY_STRENGTH_INDEX_SQL = "WITH " + NORMALIZED_FX_CTE + """,
lagged AS (
  SELECT observation_date, source_series_id, usd_per_fx AS current_rate,
    lag(usd_per_fx, 30) OVER (PARTITION BY source_series_id ORDER BY observation_date) AS value_30d_ago
  FROM fx WHERE source_series_id IN ('FXEURCAD','FXGBPCAD','FXJPYCAD','FXUSDCAD')
)
SELECT observation_date, source_series_id, current_rate, value_30d_ago,
  CASE WHEN value_30d_ago <> 0
       THEN round(100 * (current_rate - value_30d_ago) / value_30d_ago, 2) END AS pct_change_30d,
  CASE WHEN current_rate > value_30d_ago THEN '📈 Strengthening'
       WHEN current_rate < value_30d_ago THEN '📉 Weakening' ELSE '➡️ Stable' END AS trend
FROM lagged WHERE value_30d_ago IS NOT NULL"""

FX_VOLATILITY_SQL = "WITH " + NORMALIZED_FX_CTE + """,
moves AS (
  SELECT source_series_id, observation_date,
    abs(usd_per_fx - lag(usd_per_fx) OVER w) / lag(usd_per_fx) OVER w AS move
  FROM fx WINDOW w AS (PARTITION BY source_series_id ORDER BY observation_date)
)
SELECT source_series_id, count(*) AS trading_days,
  round(avg(move * 100), 4) AS avg_daily_move_pct,
  round(stddev_samp(move * 100), 4) AS volatility_stddev,
  round(max(move * 100), 4) AS max_daily_move_pct,
  min(observation_date) AS period_start, max(observation_date) AS period_end
FROM moves
WHERE observation_date >= DATE '2026-11-05' - 90 AND move IS NOT NULL
GROUP BY source_series_id"""

_PAIRS_CTE = """
pairs(direct_id, derived_id) AS (VALUES ('DEXUSEU','FXEURCAD'), ('DEXUSUK','FXGBPCAD'),
  ('DEXCAUS','FXUSDCAD'), ('DEXJPUS','FXJPYCAD'), ('DEXCHUS','FXCHFCAD'),
  ('DEXUSAL','FXAUDCAD'), ('DEXMXUS','FXMXNCAD'))"""

FX_CROSS_CHECK_SQL = "WITH " + NORMALIZED_FX_CTE + "," + _PAIRS_CTE + """,
d AS (SELECT p.direct_id, p.derived_id, f.observation_date, f.usd_per_fx AS r
      FROM pairs p JOIN fx f ON f.source_series_id = p.direct_id),
c AS (SELECT p.direct_id, p.derived_id, f.observation_date, f.usd_per_fx AS r
      FROM pairs p JOIN fx f ON f.source_series_id = p.derived_id)
SELECT coalesce(d.direct_id, c.direct_id) AS direct_id, coalesce(d.derived_id, c.derived_id) AS derived_id,
  coalesce(d.observation_date, c.observation_date) AS observation_date,
  d.r AS direct_rate, c.r AS derived_rate, abs(d.r - c.r) AS abs_difference
FROM d FULL OUTER JOIN c ON d.direct_id = c.direct_id AND d.observation_date = c.observation_date"""

FX_SOURCE_DIVERGENCE_SQL = "WITH " + NORMALIZED_FX_CTE + "," + _PAIRS_CTE + """,
last_day AS (SELECT source_series_id, max(observation_date) AS dt FROM fx GROUP BY source_series_id),
latest AS (SELECT f.source_series_id, f.observation_date AS dt, f.usd_per_fx AS r
           FROM fx f JOIN last_day l ON l.source_series_id = f.source_series_id AND l.dt = f.observation_date)
SELECT p.direct_id, p.derived_id, a.dt AS direct_date, b.dt AS derived_date,
  a.r AS direct_rate, b.r AS derived_rate,
  abs(a.r - b.r) / a.r * 100 AS divergence_pct,
  abs(a.r - b.r) / a.r * 100 < 2.0 AS within_tolerance
FROM pairs p JOIN latest a ON a.source_series_id = p.direct_id
JOIN latest b ON b.source_series_id = p.derived_id"""

FX_BASKET_SQL = "WITH " + NORMALIZED_FX_CTE + """
SELECT observation_date, count(*) AS members, avg(usd_per_fx) AS basket_mean,
  stddev_samp(usd_per_fx) AS basket_stddev
FROM fx
WHERE source_series_id IN ('FXEURCAD','FXGBPCAD','FXCHFCAD','FXAUDCAD')
  AND observation_date >= DATE '2025-01-01'
GROUP BY observation_date"""

AFFORDABILITY_RATIO_SQL = """
WITH v AS (SELECT s.source_series_id, o.observation_date, o.value
           FROM observations o JOIN series_meta s ON s.series_id = o.series_id)
SELECT 'HPIXCNTY01' AS price_series, 'MHIXCNTY01' AS income_series, p.observation_date,
  p.value AS price_index, i.value AS median_income,
  CASE WHEN i.value <> 0 THEN CAST(p.value AS DOUBLE) / CAST(i.value AS DOUBLE) END AS affordability_ratio
FROM v p JOIN v i ON i.observation_date = p.observation_date
  AND i.source_series_id = 'MHIXCNTY01' AND i.value IS NOT NULL
WHERE p.source_series_id = 'HPIXCNTY01'
ORDER BY p.observation_date DESC"""

YIELD_SPREAD_SQL = """
WITH w AS (
  SELECT s.source_series_id AS sid, CAST(date_trunc('week', o.observation_date) AS DATE) AS week_start,
    avg(CAST(o.value AS DOUBLE)) AS a
  FROM observations o JOIN series_meta s ON s.series_id = o.series_id
  WHERE s.source_series_id IN ('DGS10', 'DGS2') AND o.value IS NOT NULL
  GROUP BY 1, 2)
SELECT l.week_start, l.a AS long_avg, s.a AS short_avg, l.a - s.a AS spread_bps
FROM w l JOIN w s ON s.week_start = l.week_start AND l.sid = 'DGS10' AND s.sid = 'DGS2'
WHERE l.week_start >= DATE '2026-11-05' - 84"""

SERIES_CROSSTAB_SQL = """
SELECT o.observation_date,
  max(CASE WHEN s.source_series_id = 'FXUSDCAD' THEN o.value END) AS FXUSDCAD,
  max(CASE WHEN s.source_series_id = 'FXEURCAD' THEN o.value END) AS FXEURCAD,
  max(CASE WHEN s.source_series_id = 'FXGBPCAD' THEN o.value END) AS FXGBPCAD,
  max(CASE WHEN s.source_series_id = 'FXJPYCAD' THEN o.value END) AS FXJPYCAD
FROM observations o JOIN series_meta s ON s.series_id = o.series_id
WHERE s.source_series_id IN ('FXUSDCAD', 'FXEURCAD', 'FXGBPCAD', 'FXJPYCAD')
GROUP BY o.observation_date"""
