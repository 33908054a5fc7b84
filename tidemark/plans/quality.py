"""Data-quality and governance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import catalog as cat
from tidemark.operators import fx as fx_ops
from tidemark.operators import quality as ops
from tidemark.plans.common import REPORT_AS_OF
from tidemark.plans.fx import NORMALIZED_FX_CTE
from tidemark.sources.tables import Warehouse, table_path


def data_quality_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage, null share and frequency-aware freshness of every active series."""
    wh = Warehouse(spark, base_dir)
    return ops.data_quality_dashboard(wh.observations, wh.series_meta, wh.providers, REPORT_AS_OF)


def freshness_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four age tiers from each series' last non-null value."""
    wh = Warehouse(spark, base_dir)
    return ops.freshness_tiers(wh.observations, wh.series_meta, REPORT_AS_OF)


def freshness_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat 30/90-day freshness status of every series."""
    wh = Warehouse(spark, base_dir)
    return ops.freshness_flat(wh.observations, wh.series_meta, wh.providers, REPORT_AS_OF)


def check_staleness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staleness per series with the checker's thresholds."""
    wh = Warehouse(spark, base_dir)
    return ops.check_staleness(wh.observations, wh.series_meta, REPORT_AS_OF)


def freshness_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active series per freshness status."""
    return ops.freshness_summary(data_quality_dashboard(spark, base_dir))


def series_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and date spans per series, with warehouse totals."""
    wh = Warehouse(spark, base_dir)
    return ops.series_summary(wh.observations, wh.series_meta, wh.providers)


def red_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality red flags over the whole warehouse."""
    wh = Warehouse(spark, base_dir)
    fx = fx_ops.fx_rates_normalized(wh.observations, wh.series_meta, wh.providers)
    return ops.red_flags(wh.observations, wh.series_meta, fx, REPORT_AS_OF)


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key, foreign-key, required-column, length and status violations."""
    wh = Warehouse(spark, base_dir)
    return ops.constraint_violations(wh.providers, wh.series_meta, wh.observations, wh.ingestion_log)


def series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps between consecutive observations longer than each series' frequency allows."""
    wh = Warehouse(spark, base_dir)
    return ops.series_gaps(wh.observations, wh.series_meta)


def _controlled_lists(spark: SparkSession, base_dir: str):
    stored_schema = cat.CATALOG_SCHEMA.replace("created_timestamp timestamp",
                                               "created_timestamp timestamp_ntz")
    catalog = (spark.read.schema(stored_schema).parquet(table_path(base_dir, "asset_catalog"))
               .withColumn("created_timestamp", F.col("created_timestamp").cast("timestamp")))
    ontology = spark.read.schema(cat.ONTOLOGY_SCHEMA).parquet(table_path(base_dir, "ontology_terms"))
    return catalog, ontology


def catalog_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog values with no active ontology term, blank and duplicate asset ids."""
    catalog, ontology = _controlled_lists(spark, base_dir)
    return cat.catalog_validate(catalog, ontology)


def catalog_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assets per status and parent category, and those still to ingest."""
    catalog, ontology = _controlled_lists(spark, base_dir)
    return cat.catalog_worklist(catalog, ontology, Warehouse(spark, base_dir).series_meta)


# Expected-result SQL (DuckDB dialect) used by the tests to check the jobs above.

_PROFILE_CTE = """
prof AS (
  SELECT series_id, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS nulls,
    count(value) AS value_count, min(observation_date) AS e, max(observation_date) AS l,
    max(observation_date) FILTER (WHERE value IS NOT NULL) AS lv
  FROM observations GROUP BY series_id)"""

DATA_QUALITY_DASHBOARD_SQL = "WITH " + _PROFILE_CTE + """,
t AS (
  SELECT a.source_series_id, a.series_name, a.frequency, a.geography, p.source_name,
    coalesce(prof.n, 0) AS total_observations, prof.nulls, prof.e, prof.l,
    CASE WHEN a.frequency IN ('D', 'B') THEN 3 WHEN a.frequency = 'W' THEN 7
         WHEN a.frequency = 'M' THEN 60 WHEN a.frequency = 'Q' THEN 120
         WHEN a.frequency = 'A' THEN 365 ELSE 14 END AS warn,
    CASE WHEN a.frequency IN ('D', 'B') THEN 7 WHEN a.frequency = 'W' THEN 14
         WHEN a.frequency = 'M' THEN 120 WHEN a.frequency = 'Q' THEN 215
         WHEN a.frequency = 'A' THEN 730 ELSE 30 END AS stale,
    date_diff('day', prof.l, DATE '2026-11-05') AS age
  FROM series_meta a LEFT JOIN prof ON prof.series_id = a.series_id
  LEFT JOIN providers p ON p.source_id = a.source_id
  WHERE a.is_active)
SELECT source_name, source_series_id, series_name, frequency, geography, total_observations,
  e AS earliest_date, l AS latest_date, CAST(date_diff('day', e, l) AS INTEGER) AS date_span_days,
  CASE WHEN total_observations = 0 THEN 1 ELSE nulls END AS null_count,
  round(100.0 * (CASE WHEN total_observations = 0 THEN 1 ELSE nulls END) / greatest(total_observations, 1), 2) AS null_pct,
  CAST(age AS INTEGER) AS days_since_last_update, stale AS max_acceptable_lag_days,
  warn AS warning_threshold_days,
  CASE WHEN total_observations = 0 THEN '⚪ NO DATA' WHEN age > stale THEN '🔴 STALE'
       WHEN age > warn THEN '🟡 WARNING' ELSE '🟢 FRESH' END AS freshness_status,
  CAST(l + stale AS TIMESTAMP) AS expected_update_by,
  CAST(stale - age AS INTEGER) AS days_until_stale
FROM t"""

FRESHNESS_TIERS_SQL = "WITH " + _PROFILE_CTE + """
SELECT s.series_id, s.source_series_id, coalesce(prof.value_count, 0) AS value_count,
  prof.lv AS last_value_date, CAST(date_diff('day', prof.lv, DATE '2026-11-05') AS INTEGER) AS age_days,
  CASE WHEN date_diff('day', prof.lv, DATE '2026-11-05') <= 7 THEN 'fresh'
       WHEN date_diff('day', prof.lv, DATE '2026-11-05') <= 30 THEN 'recent'
       WHEN date_diff('day', prof.lv, DATE '2026-11-05') <= 90 THEN 'stale'
       ELSE 'very_stale' END AS tier
FROM series_meta s LEFT JOIN prof ON prof.series_id = s.series_id"""

FRESHNESS_FLAT_SQL = "WITH " + _PROFILE_CTE + """
SELECT p.source_name, s.source_series_id, coalesce(prof.n, 0) AS row_count, prof.l AS latest_date,
  CAST(date_diff('day', prof.l, DATE '2026-11-05') AS INTEGER) AS days_old,
  CASE WHEN prof.n IS NULL THEN 'NO DATA'
       WHEN date_diff('day', prof.l, DATE '2026-11-05') > 90 THEN 'STALE'
       WHEN date_diff('day', prof.l, DATE '2026-11-05') > 30 THEN 'WARNING' ELSE 'FRESH' END AS status
FROM series_meta s LEFT JOIN prof ON prof.series_id = s.series_id
LEFT JOIN providers p ON p.source_id = s.source_id"""

CHECK_STALENESS_SQL = "WITH " + _PROFILE_CTE + """,
t AS (
  SELECT s.series_id, s.frequency, prof.l AS latest_date, prof.n,
    CAST(date_diff('day', prof.l, DATE '2026-11-05') AS INTEGER) AS days_old,
    CASE s.frequency WHEN 'D' THEN 3 WHEN 'W' THEN 7 WHEN 'M' THEN 30 WHEN 'Q' THEN 60
                     WHEN 'B' THEN 3 WHEN 'A' THEN 365 ELSE 14 END AS warning_days,
    CASE s.frequency WHEN 'D' THEN 7 WHEN 'W' THEN 14 WHEN 'M' THEN 60 WHEN 'Q' THEN 120
                     WHEN 'B' THEN 7 WHEN 'A' THEN 730 ELSE 30 END AS stale_days
  FROM series_meta s LEFT JOIN prof ON prof.series_id = s.series_id)
SELECT series_id, frequency, latest_date, days_old, warning_days, stale_days,
  CASE WHEN n IS NULL THEN 'no_data' WHEN days_old > stale_days THEN 'stale'
       WHEN days_old > warning_days THEN 'warning' ELSE 'ok' END AS status
FROM t"""

FRESHNESS_SUMMARY_SQL = "WITH dash AS (" + DATA_QUALITY_DASHBOARD_SQL + """)
SELECT freshness_status, count(*) AS series_count,
  (SELECT count(*) FROM dash) AS total_series,
  (SELECT count(*) FROM dash WHERE freshness_status = '🟢 FRESH') AS fresh_series
FROM dash GROUP BY freshness_status"""

SERIES_SUMMARY_SQL = """
WITH prof AS (SELECT series_id, count(*) AS n, min(observation_date) AS f, max(observation_date) AS l
              FROM observations GROUP BY series_id)
SELECT s.series_id, p.source_name, s.source_series_id, coalesce(prof.n, 0) AS row_count,
  prof.f AS first_date, prof.l AS last_date,
  (SELECT count(DISTINCT o.series_id) FROM observations o
     WHERE o.series_id IN (SELECT series_id FROM series_meta)) AS total_series_with_rows,
  (SELECT count(*) FROM observations o
     WHERE o.series_id IN (SELECT series_id FROM series_meta)) AS total_rows
FROM series_meta s LEFT JOIN prof ON prof.series_id = s.series_id
LEFT JOIN providers p ON p.source_id = s.source_id"""

RED_FLAGS_SQL = "WITH " + _PROFILE_CTE + "," + NORMALIZED_FX_CTE + """,
nn AS (
  SELECT series_id, observation_date, value AS v,
    lag(value) OVER (PARTITION BY series_id ORDER BY observation_date) AS p
  FROM observations WHERE value IS NOT NULL),
vals AS (
  SELECT o.series_id, o.observation_date, o.value, s.source_series_id
  FROM observations o JOIN series_meta s ON s.series_id = o.series_id WHERE o.value IS NOT NULL)
SELECT 'fx_out_of_range' AS flag, series_id, observation_date, usd_per_fx AS metric
  FROM fx WHERE usd_per_fx > 10 OR usd_per_fx < 0.1
UNION ALL
SELECT 'jump_over_50pct', series_id, observation_date, CAST(abs(v - p) AS DOUBLE) / CAST(abs(p) AS DOUBLE)
  FROM nn WHERE p <> 0 AND 2 * abs(v - p) > abs(p)
UNION ALL
SELECT 'null_share_over_5pct', series_id, NULL, nulls / n FROM prof WHERE nulls / n > 0.05
UNION ALL
SELECT 'daily_silent_over_7_days', prof.series_id, prof.l, date_diff('day', prof.l, DATE '2026-11-05')
  FROM prof JOIN series_meta s ON s.series_id = prof.series_id
  WHERE s.frequency = 'D' AND date_diff('day', prof.l, DATE '2026-11-05') > 7
UNION ALL
SELECT 'fx_non_positive', series_id, observation_date, CAST(value AS DOUBLE) FROM vals
  WHERE (source_series_id LIKE 'DEX%' OR source_series_id LIKE 'FX%') AND value <= 0
UNION ALL
SELECT 'yield_below_minus_5', series_id, observation_date, CAST(value AS DOUBLE) FROM vals
  WHERE source_series_id LIKE 'DGS%' AND value < -5"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'duplicate_key' AS rule, 'providers' AS table_name, 'source_name' AS "column",
  CAST(source_id AS VARCHAR) AS row_ref
FROM providers WHERE source_name IN (SELECT source_name FROM providers GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate_key', 'series_meta', 'source_id,source_series_id', CAST(series_id AS VARCHAR)
FROM series_meta s WHERE (source_id, source_series_id) IN
  (SELECT (source_id, source_series_id) FROM series_meta GROUP BY source_id, source_series_id HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate_key', 'observations', 'series_id,observation_date',
  CAST(series_id AS VARCHAR) || '|' || strftime(observation_date, '%Y-%m-%d')
FROM observations WHERE (series_id, observation_date) IN
  (SELECT (series_id, observation_date) FROM observations
   GROUP BY series_id, observation_date HAVING count(*) > 1)
UNION ALL
SELECT 'orphan', 'series_meta', 'source_id', CAST(series_id AS VARCHAR) FROM series_meta
  WHERE source_id IS NULL OR source_id NOT IN (SELECT source_id FROM providers)
UNION ALL
SELECT 'orphan', 'observations', 'series_id',
  CAST(series_id AS VARCHAR) || '|' || strftime(observation_date, '%Y-%m-%d') FROM observations
  WHERE series_id NOT IN (SELECT series_id FROM series_meta)
UNION ALL
SELECT 'orphan', 'ingestion_log', 'source_id', CAST(log_id AS VARCHAR) FROM ingestion_log
  WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM providers)
UNION ALL
SELECT 'orphan', 'ingestion_log', 'series_id', CAST(log_id AS VARCHAR) FROM ingestion_log
  WHERE series_id IS NOT NULL AND series_id NOT IN (SELECT series_id FROM series_meta)
UNION ALL
SELECT 'required_null', 'series_meta', 'source_series_id', CAST(series_id AS VARCHAR)
  FROM series_meta WHERE source_series_id IS NULL
UNION ALL
SELECT 'required_null', 'series_meta', 'series_name', CAST(series_id AS VARCHAR)
  FROM series_meta WHERE series_name IS NULL
UNION ALL
SELECT 'required_null', 'ingestion_log', 'ingestion_start', CAST(log_id AS VARCHAR)
  FROM ingestion_log WHERE ingestion_start IS NULL
UNION ALL
SELECT 'too_long', 'providers', 'source_name', CAST(source_id AS VARCHAR) FROM providers WHERE length(source_name) > 100
UNION ALL
SELECT 'too_long', 'providers', 'base_url', CAST(source_id AS VARCHAR) FROM providers WHERE length(base_url) > 500
UNION ALL
SELECT 'too_long', 'series_meta', c, CAST(series_id AS VARCHAR) FROM (
  SELECT series_id, unnest(['source_series_id', 'series_name', 'series_type', 'frequency', 'units',
                            'seasonal_adjustment', 'geography', 'category']) AS c,
         unnest([length(source_series_id) > 100, length(series_name) > 255, length(series_type) > 50,
                 length(frequency) > 20, length(units) > 100, length(seasonal_adjustment) > 50,
                 length(geography) > 100, length(category) > 100]) AS bad
  FROM series_meta) WHERE bad
UNION ALL
SELECT 'too_long', 'observations', 'quality_flag',
  CAST(series_id AS VARCHAR) || '|' || strftime(observation_date, '%Y-%m-%d')
  FROM observations WHERE length(quality_flag) > 10
UNION ALL
SELECT 'too_long', 'ingestion_log', 'status', CAST(log_id AS VARCHAR) FROM ingestion_log WHERE length(status) > 20
UNION ALL
SELECT 'invalid_status', 'ingestion_log', 'status', CAST(log_id AS VARCHAR) FROM ingestion_log
  WHERE status IS NULL OR status NOT IN ('running', 'success', 'failed', 'partial')"""

SERIES_GAPS_SQL = """
WITH s AS (SELECT series_id, source_series_id, frequency,
             CASE frequency WHEN 'D' THEN 4 WHEN 'B' THEN 4 WHEN 'W' THEN 7 WHEN 'BW' THEN 14 WHEN 'M' THEN 31
                            WHEN 'Q' THEN 92 WHEN 'SA' THEN 184 WHEN 'A' THEN 366 END AS max_spacing_days
           FROM series_meta WHERE frequency IN ('D', 'B', 'W', 'BW', 'M', 'Q', 'SA', 'A')),
g AS (SELECT series_id, observation_date AS gap_end,
        lag(observation_date) OVER (PARTITION BY series_id ORDER BY observation_date) AS gap_start
      FROM observations)
SELECT g.series_id, s.source_series_id, s.frequency, g.gap_start, g.gap_end,
  CAST(date_diff('day', g.gap_start, g.gap_end) AS INTEGER) AS gap_days, s.max_spacing_days
FROM g JOIN s ON s.series_id = g.series_id
WHERE g.gap_start IS NOT NULL AND CASE WHEN s.frequency IN ('D', 'B')
  THEN len(list_filter(range(g.gap_start + INTERVAL 1 DAY, g.gap_end::TIMESTAMP, INTERVAL 1 DAY), lambda d: isodow(d) < 6)) > 1
  ELSE date_diff('day', g.gap_start, g.gap_end) > s.max_spacing_days END"""

CATALOG_VALIDATE_SQL = """
WITH fields AS (
  SELECT asset_id, name, f.field, f.value FROM asset_catalog,
    LATERAL (VALUES ('asset_type', asset_type), ('source', source), ('category', category),
                    ('sub_category', sub_category), ('granularity', granularity), ('status', status)) f(field, value)),
dom(field, domain) AS (VALUES ('asset_type', 'Asset Type'), ('source', 'Source'), ('category', 'Category'),
  ('sub_category', 'Sub Category'), ('granularity', 'Granularity'), ('status', 'Status')),
act AS (SELECT DISTINCT d.field, o.term AS value FROM ontology_terms o JOIN dom d ON d.domain = o.domain
        WHERE o.is_active)
SELECT asset_id, name, field, value, 'unknown_term' AS issue FROM fields f
WHERE NOT (field = 'sub_category' AND (value IS NULL OR trim(value) = ''))
  AND (value IS NULL OR trim(value) = ''
       OR NOT EXISTS (SELECT 1 FROM act WHERE act.field = f.field AND act.value = f.value))
UNION ALL
SELECT asset_id, name, NULL, NULL, 'blank_id' FROM asset_catalog WHERE asset_id IS NULL OR trim(asset_id) = ''
UNION ALL
SELECT asset_id, name, NULL, NULL, 'duplicate_id' FROM asset_catalog
WHERE asset_id IN (SELECT asset_id FROM asset_catalog WHERE trim(asset_id) <> ''
                   GROUP BY asset_id HAVING count(*) > 1)"""

CATALOG_WORKLIST_SQL = """
WITH c AS (SELECT * FROM asset_catalog WHERE asset_id IS NOT NULL AND trim(asset_id) <> ''),
l AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY asset_id
                       ORDER BY created_timestamp DESC, name DESC) AS rn FROM c) WHERE rn = 1),
par AS (SELECT term, max(parent_term) AS parent_term FROM ontology_terms
        WHERE is_active AND domain = 'Sub Category' GROUP BY term)
SELECT l.status, coalesce(par.parent_term, l.category) AS parent_category, count(*) AS asset_count,
  count(*) FILTER (WHERE (l.status IS NULL OR l.status NOT IN ('Ingested', 'Deprecated'))
                   AND l.asset_id NOT IN (SELECT source_series_id FROM series_meta
                                          WHERE source_series_id IS NOT NULL)) AS to_ingest
FROM l LEFT JOIN par ON par.term = l.sub_category
GROUP BY 1, 2"""
