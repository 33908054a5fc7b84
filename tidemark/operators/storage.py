"""Writing tables: yearly partitions, partition replacement and per-series extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared checkpoint area and read it back.

    Cuts the lineage (so a lost executor does not recompute the whole upstream
    plan) and decouples a result from the files it was computed from, which is
    what allows replacing partitions of a table that the result was read from.
    """
    spark = df.sparkSession
    path = shared_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clustered(df: DataFrame, partition_col: str, sort_cols: tuple[str, ...] = ()) -> DataFrame:
    """Range-partition rows by (partition column, sort columns) and sort within tasks.

    A partition value (a year, say) is spread over as many tasks as its size
    needs instead of landing in one task, and each file then covers a narrow,
    non-overlapping key range, so min/max statistics prune well on reads.
    """
    keys = (partition_col, *sort_cols)
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_partitioned(df: DataFrame, path: str, partition_col: str, sort_cols: tuple[str, ...] = ()) -> None:
    """Replace the whole table at ``path``, one folder per partition value."""
    clustered(df, partition_col, sort_cols).write.mode("overwrite").partitionBy(partition_col).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str,
                       sort_cols: tuple[str, ...] = ()) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for.

    Uses dynamic partition overwrite: other partitions stay untouched.  Rows are
    range-clustered by partition and ``sort_cols`` (see :func:`clustered`).
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", None)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        clustered(df, partition_col, sort_cols).write.mode("overwrite").partitionBy(partition_col).parquet(path)
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_observations(obs: DataFrame, path: str, touched_only: bool = True) -> DataFrame:
    """Store the fact table by year, sorted by (series_id, date) within files.

    With ``touched_only`` (the default) only the years present in ``obs`` are
    rewritten; years absent from the batch keep their files.  Returns the stored
    table read back, with its ``year`` column.
    """
    spark = obs.sparkSession
    with_year = obs.withColumn("year", F.year("observation_date"))
    if touched_only and table_exists(spark, path):
        replace_partitions(with_year, path, "year", ("series_id", "observation_date"))
    else:
        write_partitioned(with_year, path, "year", ("series_id", "observation_date"))
    return spark.read.parquet(path)


def export_series(obs: DataFrame, series: DataFrame, path: str) -> DataFrame:
    """One date-ordered CSV file per series (with header) plus summary statistics.

    The extract is partitioned by native id: Spark writes one folder per series,
    and since each series' rows go to a single task after the repartition, each
    folder holds one file sorted by date.  A series has at most one row per
    date, so no task receives more than one history.  Statistics come from one
    aggregation.
    """
    dims = series.select("series_id", "source_series_id")
    rows = obs.select("series_id", "observation_date", "value").join(dims, "series_id")
    (rows.repartition("source_series_id")
     .sortWithinPartitions("source_series_id", "observation_date")
     .select("source_series_id", "observation_date", "value")
     .write.mode("overwrite").option("header", True)
     .partitionBy("source_series_id").csv(path))
    v = F.col("value").cast("double")
    return (rows.groupBy("series_id", "source_series_id")
            .agg(F.count("*").alias("n_rows"), F.count(v).alias("n_values"),
                 F.avg(v).alias("mean_value"), F.stddev_samp(v).alias("stddev_value"),
                 F.min(v).alias("min_value"), F.max(v).alias("max_value"),
                 F.min("observation_date").alias("first_date"),
                 F.max("observation_date").alias("last_date")))
