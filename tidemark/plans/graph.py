"""Graph jobs: build the vertex and edge tables and run the basic pattern queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import graph as ops
from tidemark.operators.comovement import co_movement
from tidemark.operators.storage import stage
from tidemark.session import shared_dir
from tidemark.sources.tables import Warehouse


def build_graph(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the vertex and edge tables; return the edges."""
    wh = Warehouse(spark, base_dir)
    root = target or shared_dir(spark, "graph")
    ops.build_vertices(wh.series_meta, wh.providers).write.mode("overwrite").parquet(f"{root}/vertices")
    ops.build_edges(wh.series_meta, wh.providers, wh.graph_links).write.mode("overwrite").parquet(f"{root}/edges")
    return spark.read.parquet(f"{root}/edges").select(*ops.EDGE_COLUMNS)


def match_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node count per label."""
    wh = Warehouse(spark, base_dir)
    return ops.match_nodes(ops.build_vertices(wh.series_meta, wh.providers))


def match_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicators that strongly influence other indicators (strength above 0.7)."""
    wh = Warehouse(spark, base_dir)
    return ops.match_edges(wh.series_meta, wh.graph_links)


def influences_by_type(spark: SparkSession, base_dir: str, series_type: str = "FX") -> DataFrame:
    """Every exchange-rate indicator with the indicators that influence it."""
    wh = Warehouse(spark, base_dir)
    return ops.influences(wh.series_meta, wh.graph_links, series_type)


def _driving_links(wh: Warehouse) -> DataFrame:
    return wh.graph_links.filter(F.upper(F.trim("link_type")).isin("INFLUENCES", "LEADS"))


def central_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every indicator on a driving link with its rank in the network: it counts for much if what it drives does."""
    wh = Warehouse(spark, base_dir)
    return (ops.centrality(_driving_links(wh)).join(wh.series_meta.select("series_id", "series_name"), "series_id", "left")
            .select("series_id", "series_name", "score", "drives"))


def policy_transmission(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every indicator that a change of an interest rate reaches, with its strongest effect and shortest way."""
    wh = Warehouse(spark, base_dir)
    paths = ops.strongest_paths(wh.series_meta.filter(F.col("series_type") == "Interest Rate"), _driving_links(wh))
    names = wh.series_meta.select(F.col("series_id").alias("at"), F.col("series_name").alias("target_name"))
    return (paths.join(names, "at", "left")
            .select(F.col("source").alias("source_series_id"), F.col("at").alias("target_series_id"), "target_name", "effect", "hops"))


def correlation_network(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Link the United States and Canadian series that move together, the leading one first.

    The links are also written in the form of ``graph_links``, ready for :func:`build_graph`.
    """
    wh = Warehouse(spark, base_dir)
    of = lambda country: wh.series_meta.filter(F.col("geography").startswith(country)).select("series_id")
    pairs = co_movement(wh.observations, of("USA"), of("CAN"))
    canada_leads = F.col("lag") < 0
    links = stage(pairs.select(
        F.when(canada_leads, F.col("right_id")).otherwise(F.col("left_id")).alias("src_series_id"),
        F.when(canada_leads, F.col("left_id")).otherwise(F.col("right_id")).alias("dst_series_id"),
        F.when(F.col("lag") == 0, "CORRELATES_WITH").otherwise("LEADS").alias("link_type"),
        F.abs("lag").alias("lag_months"), "correlation", "n_months"), "correlations")
    path = target or f"{shared_dir(spark, 'graph-links')}/graph_links"
    (links.select(F.xxhash64("src_series_id", "dst_series_id").alias("link_id"), "src_series_id", "dst_series_id", "link_type",
                  F.abs("correlation").alias("strength"), "lag_months", "correlation", F.current_timestamp().alias("created_at"))
     .write.mode("overwrite").parquet(path))
    return links


# Expected-result SQL (DuckDB dialect) used by the tests to check the jobs above.

BUILD_GRAPH_SQL = """
SELECT 'Indicator' AS src_label, CAST(s.series_id AS VARCHAR) AS src_id, 'PUBLISHED_BY' AS edge_type,
  'DataSource' AS dst_label, p.source_name AS dst_id, CAST(NULL AS DOUBLE) AS strength,
  CAST(NULL AS INTEGER) AS lag_months, CAST(NULL AS DOUBLE) AS correlation
FROM series_meta s JOIN providers p ON p.source_id = s.source_id
UNION ALL
SELECT 'Indicator', CAST(series_id AS VARCHAR), 'MEASURES', 'Country', split_part(geography, '-', 1),
  NULL, NULL, NULL
FROM series_meta WHERE geography IS NOT NULL
UNION ALL
SELECT 'Indicator', CAST(src_series_id AS VARCHAR), upper(trim(link_type)), 'Indicator',
  CAST(dst_series_id AS VARCHAR), strength, lag_months, correlation
FROM graph_links"""

MATCH_NODES_SQL = """
SELECT 'Indicator' AS label, count(*) AS node_count FROM series_meta
UNION ALL SELECT 'DataSource', count(*) FROM providers
UNION ALL SELECT 'Country', count(DISTINCT split_part(geography, '-', 1)) FROM series_meta
  HAVING count(DISTINCT split_part(geography, '-', 1)) > 0"""

MATCH_EDGES_SQL = """
SELECT l.link_id, l.src_series_id, a.series_name AS src_name, l.dst_series_id, b.series_name AS dst_name, l.strength
FROM graph_links l
JOIN series_meta a ON a.series_id = l.src_series_id
JOIN series_meta b ON b.series_id = l.dst_series_id
WHERE upper(trim(l.link_type)) = 'INFLUENCES' AND l.strength > 0.7"""

INFLUENCES_BY_TYPE_SQL = """
WITH l AS (SELECT g.link_id, g.src_series_id, a.series_name AS src_name, g.strength, g.dst_series_id
           FROM graph_links g JOIN series_meta a ON a.series_id = g.src_series_id
           WHERE upper(trim(g.link_type)) = 'INFLUENCES')
SELECT s.series_id, s.series_name, s.geography, l.link_id, l.src_series_id, l.src_name, l.strength
FROM series_meta s LEFT JOIN l ON l.dst_series_id = s.series_id WHERE s.series_type = 'FX'"""

CORRELATION_NETWORK_SQL = """
WITH m AS (SELECT o.series_id, left(s.geography, 3) AS country, year(observation_date) * 12 + month(observation_date) AS month,
             avg(CAST(value AS DOUBLE)) AS mean
           FROM observations o JOIN series_meta s ON s.series_id = o.series_id
           WHERE value IS NOT NULL AND left(s.geography, 3) IN ('USA', 'CAN') GROUP BY ALL),
c AS (SELECT a.series_id, a.country, a.month, a.mean - b.mean AS change
      FROM m a JOIN m b ON b.series_id = a.series_id AND b.month = a.month - 1),
l AS (SELECT u.series_id AS us, k.series_id AS ca, lag, count(*) AS n,
        CASE WHEN stddev_pop(u.change) > 0 AND stddev_pop(k.change) > 0 THEN corr(u.change, k.change) END AS r
      FROM c u, range(-12, 13) t(lag), c k
      WHERE u.country = 'USA' AND k.country = 'CAN' AND k.month = u.month + lag GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY us, ca ORDER BY abs(r) DESC, abs(lag), lag DESC) AS k
      FROM l WHERE n >= 24 AND r IS NOT NULL)
SELECT CASE WHEN lag < 0 THEN ca ELSE us END AS src_series_id, CASE WHEN lag < 0 THEN us ELSE ca END AS dst_series_id,
  CASE WHEN lag = 0 THEN 'CORRELATES_WITH' ELSE 'LEADS' END AS link_type, CAST(abs(lag) AS INTEGER) AS lag_months,
  r AS correlation, n AS n_months
FROM b WHERE k = 1"""
