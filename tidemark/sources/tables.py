"""Readers for the warehouse tables.

Every table is a Parquet dataset named after the table under one base folder.
Timestamps are stored without a time zone; the warehouse treats them as UTC
instants, so they are cast to ``timestamp`` on read (the session runs in UTC).
Column pruning and predicate pushdown reach the Parquet scan because nothing here
materialises data: callers select and filter on the returned lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_TABLES = (
    "providers", "series_meta", "observations", "payloads", "ingestion_log",
    "state_shapes", "province_shapes", "county_shapes",
    "ontology_terms", "asset_catalog", "graph_links",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _as_utc_timestamps(df: DataFrame) -> DataFrame:
    cols = []
    changed = False
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(field.name).cast("timestamp").alias(field.name))
            changed = True
        else:
            cols.append(F.col(field.name))
    return df.select(*cols) if changed else df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read one table, with UTC timestamps."""
    return _as_utc_timestamps(spark.read.parquet(table_path(base_dir, name)))


class Warehouse:
    """Named access to the tables under ``base_dir``.

    ``wh.observations``, ``wh.series`` (series_meta), ``wh.sources`` (providers)
    and so on.  Each attribute is a fresh lazy DataFrame.
    """

    _aliases = {"series": "series_meta", "sources": "providers", "obs": "observations"}

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, self._aliases.get(name, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
