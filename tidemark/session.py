"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time zone (dates and midnights are computed in UTC), adaptive query
    execution with partition coalescing and skew-join splitting, and Arrow for the
    few pandas-backed steps.  On a cluster, leave ``master`` unset and let the
    launcher decide; ``shuffle_partitions`` defaults to Spark's own setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.sql.parquet.compression.codec", "zstd"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Jobs that cut lineage or stage intermediate tables write here, never to a
    machine-local temporary folder, so that work survives the loss of an executor.
    The location comes from ``spark.checkpoint.dir``, scheme included.  Only a local
    session without that setting gets a temporary folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        base = spark.sparkContext.getCheckpointDir()
    path = f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path and not path.startswith("file:"):
        os.makedirs(path, exist_ok=True)
    return path
