"""A writable warehouse: series registry, yearly-partitioned observations, run log,
quarantine and rollups, all as Parquet tables under one root folder.

On a cluster the root is the warehouse location on shared storage.  The
observation table is partitioned by year and sorted by (series_id, date) inside
files, so a merge rewrites only the years a batch touches and key-range reads
prune both folders and row groups.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ingest import OBSERVATION_COLUMNS, merge_observations
from tidemark.operators.storage import replace_partitions, stage, table_exists, write_partitioned
from tidemark.session import shared_dir
from tidemark.sources.tables import Warehouse

log = logging.getLogger(__name__)


class WarehouseStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @classmethod
    def seeded(cls, spark: SparkSession, snapshot_dir: str, root: str | None = None,
               facts: bool = True) -> "WarehouseStore":
        """A store initialised from a read-only snapshot of the tables.

        Writes one copy of the series registry, the observation table (by year)
        and the run log into ``root`` (a fresh folder in the shared checkpoint
        area by default).  Jobs that only touch the registry leave out the observations (``facts``).
        """
        store = cls(spark, root or shared_dir(spark, "warehouse"))
        wh = Warehouse(spark, snapshot_dir)
        wh.series_meta.write.mode("overwrite").parquet(store.path("series_meta"))
        wh.ingestion_log.write.mode("overwrite").parquet(store.path("ingestion_log"))
        if facts:
            write_partitioned(wh.observations.select(*OBSERVATION_COLUMNS).withColumn("year", F.year("observation_date")),
                              store.path("observations"), "year", ("series_id", "observation_date"))
        return store

    # Reads -----------------------------------------------------------------
    def series(self) -> DataFrame:
        return self.spark.read.parquet(self.path("series_meta"))

    def providers(self, known: DataFrame) -> DataFrame:
        """``known`` providers and those that were added to this store."""
        added = self.path("providers")
        return known.unionByName(self.spark.read.parquet(added)) if table_exists(self.spark, added) else known

    def add_providers(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path("providers"))

    def observations(self, years=None) -> DataFrame:
        df = self.spark.read.parquet(self.path("observations"))
        if years is not None:
            df = df.filter(F.col("year").isin(list(years)))  # partition pruning
        return df.select(*OBSERVATION_COLUMNS)

    def ingestion_log(self) -> DataFrame:
        """One row per run: how it ended, or as it began if it is still running or was stopped."""
        rows = self.spark.read.parquet(self.path("ingestion_log"))
        ended = F.coalesce("ingestion_end", F.lit("0001-01-01").cast("timestamp"))
        return rows.groupBy("log_id").agg(F.max_by(F.struct(*rows.columns), ended).alias("run")).select("run.*")

    # Writes ----------------------------------------------------------------
    def append_series(self, new_rows: DataFrame) -> None:
        new_rows.select(*self.series().columns).write.mode("append").parquet(self.path("series_meta"))

    def append_log(self, rows: DataFrame) -> None:
        """Add runs; a run that is added again, with an end, is closed by that."""
        rows.select(*self.ingestion_log().columns).write.mode("append").parquet(self.path("ingestion_log"))

    def quarantine(self, rejects: DataFrame, run_ts) -> None:
        (rejects.withColumn("quarantined_at", F.lit(run_ts).cast("timestamp"))
         .write.mode("append").parquet(self.path("quarantine")))

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(self.path("quarantine"))

    def upsert(self, winners: DataFrame, run_ts=None) -> int:
        """Merge winning batch items into the observation table, rewriting touched years only.

        The distinct touched years are collected (bounded by the calendar, not by
        the data) so the read of the current table prunes to those partitions.
        Returns the number of years rewritten.
        """
        winners = stage(winners, "upsert-batch")
        items = F.sum("n_items") if "n_items" in winners.columns else F.count("*")
        stats = (winners.groupBy(F.year("observation_date").alias("year"))
                 .agg(F.count("*").alias("keys"), items.alias("items")).collect())  # one row per year
        years = [r["year"] for r in stats]
        log.info("upsert batch input: %d items for %d keys in %d year(s)",
                 sum(r["items"] or 0 for r in stats), sum(r["keys"] for r in stats), len(years))
        if not years:
            return 0
        current = self.observations(years)
        merged = merge_observations(current, winners, run_ts).withColumn("year", F.year("observation_date"))
        staged = stage(merged, "upsert-merged")
        replace_partitions(staged, self.path("observations"), "year", ("series_id", "observation_date"))
        return len(years)

    def has(self, name: str) -> bool:
        return table_exists(self.spark, self.path(name))
