"""Exposing the warehouse views and analytic table functions to SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import fx, quality, timeseries
from tidemark.sources.tables import WAREHOUSE_TABLES, Warehouse

# SQL table functions over the registered views (Spark SQL user-defined table functions).
# Window frames must be literals in Spark SQL.  The moving average therefore lets each value
# enter a running total on its date and leave it when the window has passed.
TABLE_FUNCTIONS = {
    "yoy_growth_at": """
CREATE OR REPLACE TEMPORARY FUNCTION yoy_growth_at(p_series_id BIGINT, p_date DATE)
RETURNS TABLE (series_id BIGINT, observation_date DATE, value DECIMAL(20,6), year_ago_value DECIMAL(20,6),
               growth_pct DOUBLE)
RETURN SELECT c.series_id, c.observation_date, c.value, p.value,
         CAST(CASE WHEN p.value <> 0 THEN round(100 * (c.value - p.value) / p.value, 2) END AS DOUBLE)
       FROM observations c LEFT JOIN observations p
         ON p.series_id = c.series_id AND p.observation_date = add_months(c.observation_date, -12)
       WHERE c.series_id = p_series_id AND c.observation_date = p_date""",
    "latest_n": """
CREATE OR REPLACE TEMPORARY FUNCTION latest_n(p_n INT, p_as_of DATE)
RETURNS TABLE (series_id BIGINT, observation_date DATE, value DECIMAL(20,6), rank_desc INT, days_ago INT)
RETURN SELECT series_id, observation_date, value, rank_desc, datediff(p_as_of, observation_date) FROM (
         SELECT series_id, observation_date, value,
                CAST(row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC) AS INT) AS rank_desc
         FROM observations) WHERE rank_desc <= p_n""",
    "moving_avg": """
CREATE OR REPLACE TEMPORARY FUNCTION moving_avg(p_days INT)
RETURNS TABLE (series_id BIGINT, observation_date DATE, value DECIMAL(20,6), moving_avg DOUBLE, n_in_window BIGINT)
RETURN SELECT series_id, day, value, CASE WHEN n > 0 THEN CAST(total AS DOUBLE) / n END, n
       FROM (SELECT series_id, day, value, observed, sum(change) OVER so_far AS total, sum(step) OVER so_far AS n
             FROM (SELECT series_id, observation_date AS day, value, true AS observed, value AS change,
                          CAST(value IS NOT NULL AS INT) AS step FROM observations
                   UNION ALL
                   SELECT series_id, date_add(observation_date, p_days), NULL, false, -value, -1 FROM observations
                   WHERE value IS NOT NULL)
             WINDOW so_far AS (PARTITION BY series_id ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
       WHERE observed""",
    "moving_avg_30d": """
CREATE OR REPLACE TEMPORARY FUNCTION moving_avg_30d()
RETURNS TABLE (series_id BIGINT, observation_date DATE, value DECIMAL(20,6), moving_avg DOUBLE)
RETURN SELECT series_id, observation_date, value, moving_avg FROM moving_avg(30)""",
    "staleness": """
CREATE OR REPLACE TEMPORARY FUNCTION staleness(p_as_of DATE)
RETURNS TABLE (series_id BIGINT, frequency STRING, latest_date DATE, days_old INT, status STRING)
RETURN SELECT s.series_id, s.frequency, o.latest_date, datediff(p_as_of, o.latest_date),
         CASE WHEN o.latest_date IS NULL THEN 'no_data'
              WHEN datediff(p_as_of, o.latest_date) > CASE s.frequency WHEN 'D' THEN 7 WHEN 'W' THEN 14
                   WHEN 'M' THEN 60 WHEN 'Q' THEN 120 WHEN 'B' THEN 7 WHEN 'A' THEN 730 ELSE 30 END THEN 'stale'
              WHEN datediff(p_as_of, o.latest_date) > CASE s.frequency WHEN 'D' THEN 3 WHEN 'W' THEN 7
                   WHEN 'M' THEN 30 WHEN 'Q' THEN 60 WHEN 'B' THEN 3 WHEN 'A' THEN 365 ELSE 14 END THEN 'warning'
              ELSE 'ok' END
       FROM series_meta s LEFT JOIN (SELECT series_id, max(observation_date) AS latest_date
                                     FROM observations GROUP BY series_id) o ON o.series_id = s.series_id""",
}

VIEWS = {
    "fx_rates_normalized": fx.fx_rates_normalized,
    "macro_indicators_latest": timeseries.macro_indicators_latest,
    "data_quality_dashboard": quality.data_quality_dashboard,
    "fx_volatility": fx.fx_volatility,
    "currency_strength_index": fx.currency_strength_index,
}


def register_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register base tables, analytic views and table functions as temporary SQL objects.

    Returns one row per registered name with its kind and, as a smoke check
    run through SQL itself, the number of rows it returns for the snapshot date.
    """
    wh = Warehouse(spark, base_dir)
    for name in WAREHOUSE_TABLES:
        wh.table(name).createOrReplaceTempView(name)
    for name, job in VIEWS.items():
        job(spark, base_dir).createOrReplaceTempView(name)
    for ddl in TABLE_FUNCTIONS.values():
        spark.sql(ddl)
    probes = {
        "yoy_growth_at": "SELECT count(*) FROM observations o, LATERAL yoy_growth_at(o.series_id, o.observation_date)",
        "latest_n": "SELECT count(*) FROM latest_n(10, DATE'2026-11-05')",
        "moving_avg": "SELECT count(*) FROM moving_avg(90)",
        "moving_avg_30d": "SELECT count(*) FROM moving_avg_30d()",
        "staleness": "SELECT count(*) FROM staleness(DATE'2026-11-05')",
    }
    rows = [(name, "view", None) for name in VIEWS] + [(name, "table_function", probes[name]) for name in TABLE_FUNCTIONS]
    out = []
    for name, kind, probe in rows:
        n = spark.sql(probe or f"SELECT count(*) FROM {name}").first()[0]
        out.append((name, kind, int(n)))
    return spark.createDataFrame(out, "name string, kind string, row_count bigint").orderBy(F.col("kind"), "name")
