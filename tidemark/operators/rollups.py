"""Daily, weekly, monthly and fixed-width rollups, and incremental refresh.

Each rollup is a hash aggregation keyed by (series, bucket): Spark combines
partial aggregates map-side, so a series polled many times a day shuffles one
partial row per task and bucket, not its raw rows.  Change columns (day over day,
month over month) are a window over the already-aggregated buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.fx import is_fx_id
from tidemark.operators.storage import replace_partitions, stage, table_exists, write_partitioned

ROLLUP_ORIGIN = "2000-01-03"  # a Monday; fixed-width buckets are aligned to it

MONTHLY_COLUMNS = ("series_id", "month", "avg_value", "min_value", "max_value", "stddev_value",
                   "first_value", "last_value", "n_values", "mom_change", "mom_pct")


def fx_daily_stats(obs: DataFrame, series: DataFrame, ts_col: str = "observation_date") -> DataFrame:
    """Per FX series and day: mean, range, dispersion, open and close.

    ``ts_col`` may be an intraday timestamp column; at date grain every row of a
    day ties, and ties take the smaller value for both open and close.
    """
    fx_ids = series.filter(is_fx_id(F.col("source_series_id"))).select("series_id")
    v = F.col("value").cast("double")
    ts = F.col(ts_col)
    rows = (obs.filter(F.col("value").isNotNull())
            .join(fx_ids, "series_id", "left_semi")
            .select("series_id", F.to_date(ts).alias("day"), ts.alias("ts"), v.alias("v")))
    daily = (rows.groupBy("series_id", "day")
             .agg(F.avg("v").alias("avg_value"), F.min("v").alias("min_value"),
                  F.max("v").alias("max_value"), F.stddev_samp("v").alias("volatility"),
                  F.min(F.struct(F.col("ts").alias("t"), F.col("v").alias("x")))["x"].alias("open_value"),
                  F.max(F.struct(F.col("ts").alias("t"), (-F.col("v")).alias("x")))["x"].alias("neg_close"),
                  F.count("*").alias("n_values")))
    return (daily.withColumn("close_value", -F.col("neg_close"))
            .select("series_id", "day", "avg_value", "min_value", "max_value", "volatility",
                    "open_value", "close_value", "n_values"))


def with_daily_change(daily: DataFrame) -> DataFrame:
    """Add the change of a series' mean since its previous day."""
    w = Window.partitionBy("series_id").orderBy("day")
    return daily.withColumn("daily_change", F.col("avg_value") - F.lag("avg_value").over(w))


def fx_daily_summary(obs: DataFrame, series: DataFrame, ts_col: str = "observation_date") -> DataFrame:
    """Daily rollup of every FX series with the change in mean; see :func:`fx_daily_stats`."""
    return with_daily_change(fx_daily_stats(obs, series, ts_col))


def _monthly_buckets(obs: DataFrame) -> DataFrame:
    v = F.col("value").cast("double")
    return (obs.filter(F.col("value").isNotNull())
            .select("series_id", "observation_date", v.alias("v"),
                    F.trunc("observation_date", "month").alias("month"))
            .groupBy("series_id", "month")
            .agg(F.avg("v").alias("avg_value"), F.min("v").alias("min_value"),
                 F.max("v").alias("max_value"), F.stddev_samp("v").alias("stddev_value"),
                 F.min_by("v", "observation_date").alias("first_value"),
                 F.max_by("v", "observation_date").alias("last_value"),
                 F.count("*").alias("n_values")))


def _with_mom(buckets: DataFrame, *extra: str) -> DataFrame:
    w = Window.partitionBy("series_id").orderBy("month")
    prev = F.lag("avg_value").over(w)
    change = F.col("mom_change")
    base = F.col("avg_value") - change
    return (buckets.withColumn("mom_change", F.col("avg_value") - prev)
            .withColumn("mom_pct", F.when(change.isNotNull() & (base != 0),
                                          F.round(F.try_divide(change * 100.0, base), 2)))
            .select(*MONTHLY_COLUMNS, *extra))


def macro_monthly_summary(obs: DataFrame) -> DataFrame:
    """Monthly rollup of every series with the change of the monthly mean."""
    return _with_mom(_monthly_buckets(obs))


def interest_rate_weekly(obs: DataFrame, series: DataFrame,
                         series_type: str = "Interest Rate") -> DataFrame:
    """Weekly (Monday-start) mean and week-end value of series of one type."""
    ids = series.filter(F.col("series_type") == series_type).select("series_id")
    v = F.col("value").cast("double")
    return (obs.filter(F.col("value").isNotNull())
            .join(ids, "series_id", "left_semi")
            .select("series_id", "observation_date", v.alias("v"),
                    F.date_trunc("week", F.col("observation_date")).cast("date").alias("week_start"))
            .groupBy("series_id", "week_start")
            .agg(F.avg("v").alias("avg_value"),
                 F.max_by("v", "observation_date").alias("week_end_value"),
                 F.count("*").alias("n_values")))


def time_bucket_mean(obs: DataFrame, width_days: int = 14, origin: str = ROLLUP_ORIGIN) -> DataFrame:
    """Mean per fixed-width day bucket aligned to ``origin`` (also before it)."""
    d = F.col("observation_date")
    o = F.lit(origin).cast("date")
    bucket = F.date_sub(d, F.pmod(F.datediff(d, o), F.lit(width_days)))
    return (obs.filter(F.col("value").isNotNull())
            .select("series_id", bucket.alias("bucket_start"), F.col("value").cast("double").alias("v"))
            .groupBy("series_id", "bucket_start")
            .agg(F.avg("v").alias("avg_value"), F.count("*").alias("n_values")))


def volatility_alerts(daily: DataFrame, series: DataFrame, as_of, days: int = 7,
                      threshold: float = 0.005) -> DataFrame:
    """Recent days whose intraday volatility exceeds ``threshold``, highest first."""
    start = F.date_sub(F.lit(as_of).cast("date"), days)
    return (daily.filter((F.col("day") >= start) & (F.col("volatility") > threshold))
            .join(series.select("series_id", "source_series_id"), "series_id", "left")
            .select("series_id", "source_series_id", "day", "volatility", "avg_value")
            .orderBy(F.col("volatility").desc(), "series_id"))


def refresh_monthly_rollup(obs: DataFrame, path: str, start=None, end=None) -> DataFrame:
    """Recompute the monthly buckets that [start, end] touches and store them at ``path``.

    The stored rollup is partitioned by the year of its month.  Only months
    intersecting the range are recomputed from the fact table (the date range is a
    pushed-down filter); each series' nearest stored bucket before the range
    supplies the previous mean for the first recomputed change, and its nearest
    stored bucket after the range gets its change columns redone.  Only the year
    partitions holding a changed bucket are rewritten, each as a whole, so a series
    that lost its bucket in a touched month disappears from it.  With no stored
    rollup, or with both bounds NULL, the whole rollup is rebuilt.  Returns the
    stored rollup.
    """
    spark = obs.sparkSession
    year = F.year("month").alias("year")
    if not table_exists(spark, path) or (start is None and end is None):
        full = macro_monthly_summary(obs).select(*MONTHLY_COLUMNS, year)
        write_partitioned(full, path, "year", ("series_id", "month"))
        return spark.read.parquet(path).select(*MONTHLY_COLUMNS)

    m_start = F.trunc(F.lit(start).cast("date"), "month") if start is not None else None
    m_end = F.trunc(F.lit(end).cast("date"), "month") if end is not None else None
    d = F.col("observation_date")
    date_filter = F.lit(True)
    touched = F.lit(True)
    if start is not None:
        date_filter = date_filter & (d >= m_start)
        touched = touched & (F.col("month") >= m_start)
    if end is not None:
        date_filter = date_filter & (d < F.add_months(m_end, 1))
        touched = touched & (F.col("month") <= m_end)

    stored = spark.read.parquet(path).select(*MONTHLY_COLUMNS)
    bucket_cols = ["series_id", "month", "avg_value", "min_value", "max_value", "stddev_value",
                   "first_value", "last_value", "n_values"]
    parts = [_monthly_buckets(obs.filter(date_filter)).select(*bucket_cols)
             .withColumn("role", F.lit("fresh"))]
    if m_start is not None:
        before = stored.filter(F.col("month") < m_start)
        parts.append(before.groupBy("series_id").agg(F.max("month").alias("month"))
                     .join(before, ["series_id", "month"]).select(*bucket_cols)
                     .withColumn("role", F.lit("before")))
    if m_end is not None:
        after = stored.filter(F.col("month") > m_end)
        parts.append(after.groupBy("series_id").agg(F.min("month").alias("month"))
                     .join(after, ["series_id", "month"]).select(*bucket_cols)
                     .withColumn("role", F.lit("after")))
    combined = parts[0]
    for extra in parts[1:]:
        combined = combined.unionByName(extra)
    # The previous bucket of each series is carried by the "before" row, so the
    # change columns come from the same rule as the full rollup.
    updates = stage(_with_mom(combined, "role").filter(F.col("role") != "before").drop("role"), "monthly-refresh")

    changed_years = updates.select(F.year("month").alias("year")).distinct()
    kept = (stored.filter(~touched)
            .join(updates.select("series_id", "month"), ["series_id", "month"], "left_anti")
            .withColumn("year", F.year("month"))
            .join(changed_years, "year", "left_semi"))
    new_parts = stage(kept.select(*MONTHLY_COLUMNS, "year")
                      .unionByName(updates.select(*MONTHLY_COLUMNS, year)), "monthly-parts")
    replace_partitions(new_parts, path, "year", ("series_id", "month"))
    return spark.read.parquet(path).select(*MONTHLY_COLUMNS)
