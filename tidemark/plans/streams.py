"""Streaming jobs over the landed payloads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ingest import OBSERVATION_COLUMNS
from tidemark.plans.ingest import PARSE_FRED_METADATA_SQL, PARSE_VALET_METADATA_SQL, UPSERT_OBSERVATIONS_SQL, VALID_ITEMS_CTE
from tidemark.plans.rollups import FX_DAILY_SUMMARY_SQL
from tidemark.session import shared_dir
from tidemark.sources import payloads as P
from tidemark.sources.tables import Warehouse
from tidemark.streaming import ingest as S
from tidemark.streaming import vectors as V

log = logging.getLogger(__name__)


def _land_all(wh: Warehouse, root: str) -> tuple[str, int]:
    """Land every payload in files that keep all cores busy in each of two batches: the folder, and half their number."""
    half = max(4, wh.spark.sparkContext.defaultParallelism)
    return S.land_payloads(wh.payloads, f"{root}/_landing", 2 * half), half


def stream_ingest_payloads(spark: SparkSession, base_dir: str, landing: str | None = None,
                           root: str | None = None, checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every landed payload once through the streaming ingest; return the warehouse.

    With a fresh ``root`` the warehouse tables are seeded from the snapshot under
    ``base_dir``; passing the same ``root`` and ``checkpoint`` resumes a stopped
    stream where it left off.
    """
    wh = Warehouse(spark, base_dir)
    if root is None:
        root = shared_dir(spark, "stream-warehouse")
        S.seed_stream_tables(spark, root, wh.series_meta, wh.observations)
    checkpoint = checkpoint or f"{root}/_checkpoint"
    if landing is None:
        landing, half = _land_all(wh, root)
        max_files_per_trigger = max_files_per_trigger or half
    S.run_ingest_stream(spark, landing, root, checkpoint, wh.providers, max_files_per_trigger)
    return spark.read.parquet(f"{root}/observations").select(*OBSERVATION_COLUMNS)


def stream_daily_summary(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Daily exchange-rate rollup, kept current by the ingest stream while payloads land."""
    if root is None:
        wh = Warehouse(spark, base_dir)
        root = shared_dir(spark, "stream-warehouse")
        S.seed_stream_tables(spark, root, wh.series_meta, wh.observations)
    stream_ingest_payloads(spark, base_dir, root=root)
    return S.daily_rollup(spark, root)


def stream_revision_summary(spark: SparkSession, base_dir: str, landing: str | None = None,
                            root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """How often and how far each observation was revised across fetches, kept by a stream."""
    root = root or shared_dir(spark, "revisions")
    if landing is None:
        landing, half = _land_all(Warehouse(spark, base_dir), root)
        max_files_per_trigger = max_files_per_trigger or half
    S.run_revision_stream(spark, landing, root, f"{root}/_checkpoint", max_files_per_trigger)
    return S.revision_summary(S.value_state(spark, root))


def stream_new_series(spark: SparkSession, base_dir: str, landing: str | None = None, root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Observations of a warehouse that starts empty and is built from landed payloads alone.

    Series are registered when their metadata lands; observations that land earlier wait for
    it.  Those that wait in the end are logged by series and are not in the result.  Passing
    the same ``root`` again resumes the stream.
    """
    providers = spark.createDataFrame(list(enumerate((P.FRED, P.VALET), 1)), "source_id long, source_name string")
    if root is None:
        root = shared_dir(spark, "new-warehouse")
        S.create_stream_tables(spark, root)
    if landing is None:
        landing, half = _land_all(Warehouse(spark, base_dir), root)
        max_files_per_trigger = max_files_per_trigger or half
    S.run_ingest_stream(spark, landing, root, f"{root}/_checkpoint", providers, max_files_per_trigger)
    n_series, n_items = S.awaited_series(spark, root).agg(F.count("*"), F.coalesce(F.sum("n_items"), F.lit(0))).first()
    log.info("%d item(s) still wait for %d series without metadata", n_items, n_series)
    names = spark.read.parquet(f"{root}/series_meta").join(providers, "source_id").select("series_id", "source_name", "source_series_id")
    return S.observations(spark, root).join(names, "series_id").select("source_name", "source_series_id", "observation_date", "value")


def stream_vector_index(spark: SparkSession, base_dir: str, landing: str | None = None, root: str | None = None,
                        max_files_per_trigger: int = 1, exact: bool = False) -> DataFrame:
    """Ten nearest other series of every series, from an index that is kept current while series arrive.

    ``landing`` is a folder of series files; without one, the registry is landed in four.
    Passing the same ``root`` again takes in only what is new.
    """
    root = root or shared_dir(spark, "vector-index")
    columns = "series_id long, description_embedding array<double>"
    if landing is None:
        landing = f"{root}/_landing"
        series = Warehouse(spark, base_dir).series_meta.select("series_id", F.col("description_embedding").cast("array<double>"))
        series.repartition(4, "series_id").write.mode("overwrite").parquet(landing)
    arriving = spark.readStream.schema(columns).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    V.run_index_stream(arriving, root, f"{root}/_checkpoint")
    found = V.search(spark, root, k=10, probes=10, exact=exact)
    return found.select(F.col("qid").alias("query_series_id"), F.col("rank").cast("int").alias("rank"),
                        F.col("match_id").alias("match_series_id"), "similarity")


# Expected-result SQL (DuckDB dialect): after every payload is applied the
# warehouse equals the batch upsert of the whole landing zone.
STREAM_INGEST_PAYLOADS_SQL = UPSERT_OBSERVATIONS_SQL

STREAM_DAILY_SUMMARY_SQL = ("WITH merged AS (" + UPSERT_OBSERVATIONS_SQL + "),"
                            + FX_DAILY_SUMMARY_SQL.strip().removeprefix("WITH").replace("FROM observations o", "FROM merged o"))

STREAM_REVISION_SUMMARY_SQL = VALID_ITEMS_CTE + """
SELECT source_series_id, observation_date, count(*) AS fetch_count, count(DISTINCT value) AS distinct_values,
  first(value ORDER BY fetched_at, payload_id, item_index) AS first_value,
  first(value ORDER BY fetched_at DESC, payload_id DESC, item_index DESC) AS last_value,
  min(value) AS min_value, max(value) AS max_value,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM ok GROUP BY source_series_id, observation_date"""

STREAM_NEW_SERIES_SQL = VALID_ITEMS_CTE + f""",
known AS (SELECT 'FRED' AS prov, source_series_id FROM ({PARSE_FRED_METADATA_SQL})
          UNION SELECT 'VALET', source_series_id FROM ({PARSE_VALET_METADATA_SQL}))
SELECT ok.prov AS source_name, ok.source_series_id, observation_date,
  last(value ORDER BY fetched_at, payload_id, item_index) AS value
FROM ok JOIN known ON known.prov = ok.prov AND known.source_series_id = ok.source_series_id
GROUP BY ALL"""
