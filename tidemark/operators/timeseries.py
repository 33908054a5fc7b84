"""Latest values, year-on-year growth and windows over each series.

All windows are partitioned by series and ordered by date.  The fact table holds
at most one row per (series, date), so a partition is bounded by the number of
calendar days in the history (about 40,000 for a century of daily data) however
large the table grows; the window work scales with the number of series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.growth import abs_change, pct_change

# Rows per "year" by frequency code, for the row-offset year-on-year view.
YEAR_OFFSET_ROWS = {"D": 365, "B": 252, "W": 52, "M": 12, "Q": 4, "A": 1}
DEFAULT_YEAR_OFFSET_ROWS = 12


def year_offset_rows(freq: F.Column) -> F.Column:
    expr = None
    for code, rows in YEAR_OFFSET_ROWS.items():
        expr = (F.when(freq == code, F.lit(rows)) if expr is None
                else expr.when(freq == code, F.lit(rows)))
    return expr.otherwise(F.lit(DEFAULT_YEAR_OFFSET_ROWS))


def year_ago(date_col: F.Column) -> F.Column:
    """The same day one calendar year earlier; 29 February maps to 28 February."""
    return F.add_months(date_col, -12)


def macro_indicators_latest(obs: DataFrame, series: DataFrame, sources: DataFrame) -> DataFrame:
    """Latest row of every active series and its change against one "year" of rows earlier.

    The offset is a frequency-dependent row count (D 365, B 252, W 52, M 12, Q 4,
    A 1, else 12); NULL values count as rows.  Ranks are computed with a literal
    upper bound so Spark can cut each window partition early (WindowGroupLimit).
    """
    active = (series.filter(F.col("is_active") == True)  # NULL is not active
              .select("series_id", "source_id", "source_series_id", "series_name",
                      "frequency", "units", "geography"))
    max_offset = max(max(YEAR_OFFSET_ROWS.values()), DEFAULT_YEAR_OFFSET_ROWS) + 1
    w = Window.partitionBy("series_id").orderBy(F.col("observation_date").desc())
    ranked = (obs.select("series_id", "observation_date", "value")
              .join(active.select("series_id", "frequency"), "series_id")
              .withColumn("rn", F.row_number().over(w))
              .filter(F.col("rn") <= max_offset)
              .withColumn("offset", year_offset_rows(F.col("frequency"))))
    latest = (ranked.groupBy("series_id")
              .agg(F.max(F.when(F.col("rn") == 1, F.col("observation_date"))).alias("latest_date"),
                   F.first(F.when(F.col("rn") == 1, F.col("value")), ignorenulls=True).alias("latest_value"),
                   F.first(F.when(F.col("rn") == 1 + F.col("offset"), F.col("value")),
                           ignorenulls=True).alias("value_1y_ago")))
    lv, pv = F.col("latest_value"), F.col("value_1y_ago")
    return (latest.join(active, "series_id")
            .join(sources.select("source_id", "source_name"), "source_id", "left")
            .select("source_name", "source_series_id", "series_name", "frequency", "units",
                    "geography", "latest_date", "latest_value", "value_1y_ago",
                    pct_change(lv, pv).alias("yoy_growth_pct"),
                    abs_change(lv, pv).alias("yoy_change_absolute")))


def macro_latest_calendar(obs: DataFrame, series: DataFrame) -> DataFrame:
    """Latest non-null value against the row exactly one calendar year earlier (unrounded)."""
    latest = (obs.filter(F.col("value").isNotNull())
              .groupBy("series_id")
              .agg(F.max("observation_date").alias("latest_date"),
                   F.max_by("value", "observation_date").alias("latest_value"))
              .withColumn("year_ago_date", year_ago(F.col("latest_date"))))
    prior = obs.select("series_id", F.col("observation_date").alias("year_ago_date"),
                       F.col("value").alias("year_ago_value"))
    lv, pv = F.col("latest_value"), F.col("year_ago_value")
    return (latest.join(prior, ["series_id", "year_ago_date"], "left")
            .join(series.select("series_id", "source_series_id", "series_name"), "series_id")
            .select("series_id", "source_series_id", "series_name", "latest_date", "latest_value",
                    "year_ago_date", "year_ago_value", pct_change(lv, pv, scale=None).alias("yoy_pct")))


def year_ago_value(value_col: str = "value") -> F.Column:
    """Value of the same series on exactly the date one calendar year earlier.

    A window over the series ordered by day number: the year-ago date is 365 or
    366 days back, so two single-day range frames cover it and the row's own
    distance picks one.  One sort per series, no self-join of the fact table.
    """
    w = Window.partitionBy("series_id").orderBy(F.unix_date(F.col("observation_date")))
    back = F.datediff(F.col("observation_date"), year_ago(F.col("observation_date")))
    v365 = F.first(value_col).over(w.rangeBetween(-365, -365))
    v366 = F.first(value_col).over(w.rangeBetween(-366, -366))
    return F.when(back == 365, v365).otherwise(v366)


def yoy_growth(obs: DataFrame) -> DataFrame:
    """Exact-date year-on-year growth for every observation."""
    v, p = F.col("value"), F.col("year_ago_value")
    return (obs.select("series_id", "observation_date", "value",
                       year_ago(F.col("observation_date")).alias("year_ago_date"),
                       year_ago_value().alias("year_ago_value"))
            .select("series_id", "observation_date", "value", "year_ago_date", "year_ago_value",
                    pct_change(v, p).alias("growth_pct"), abs_change(v, p).alias("change_abs")))


def yoy_growth_asof(obs: DataFrame, tolerance_days: int = 7) -> DataFrame:
    """Year-on-year growth against the last non-null value on or before the year-ago date.

    As-of join without a range join: probe targets and candidate values are
    unioned per series and ordered by date, and ``last(..., ignorenulls)`` over a
    running window carries the latest candidate forward to each target.  A probe
    and a candidate on the same date: the candidate sorts first ("on or before").
    """
    cand = (obs.filter(F.col("value").isNotNull())
            .select("series_id", F.col("observation_date").alias("at"),
                    F.lit(0).alias("kind"), F.col("observation_date").alias("cand_date"),
                    F.col("value").alias("cand_value"),
                    F.lit(None).cast("date").alias("observation_date"),
                    F.lit(None).cast("decimal(20,6)").alias("value")))
    probe = obs.select("series_id", year_ago(F.col("observation_date")).alias("at"),
                       F.lit(1).alias("kind"), F.lit(None).cast("date").alias("cand_date"),
                       F.lit(None).cast("decimal(20,6)").alias("cand_value"),
                       "observation_date", "value")
    w = (Window.partitionBy("series_id").orderBy("at", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (cand.unionByName(probe)
               .withColumn("m_date", F.last("cand_date", ignorenulls=True).over(w))
               .withColumn("m_value", F.last("cand_value", ignorenulls=True).over(w))
               .filter(F.col("kind") == 1))
    ok = F.col("m_date") >= F.date_sub(F.col("at"), tolerance_days)
    v, p = F.col("value"), F.col("year_ago_value")
    return (matched.select("series_id", "observation_date", "value",
                           F.when(ok, F.col("m_date")).alias("matched_date"),
                           F.when(ok, F.col("m_value")).alias("year_ago_value"))
            .withColumn("growth_pct", pct_change(v, p)))


def latest_observations(obs: DataFrame, series: DataFrame, as_of, n: int = 10) -> DataFrame:
    """Newest ``n`` rows of every series with their age in days (NULL values included)."""
    w = Window.partitionBy("series_id").orderBy(F.col("observation_date").desc())
    return (obs.select("series_id", "observation_date", "value")
            .withColumn("rank_desc", F.row_number().over(w))
            .filter(F.col("rank_desc") <= n)
            .join(series.select("series_id", "source_series_id"), "series_id", "left")
            .select("series_id", "source_series_id", "observation_date", "value", "rank_desc",
                    F.datediff(F.lit(as_of).cast("date"), F.col("observation_date")).alias("days_ago")))


def moving_average(obs: DataFrame, window_days: int = 30) -> DataFrame:
    """Trailing mean over the calendar interval (d - window_days, d] of non-null values."""
    w = (Window.partitionBy("series_id").orderBy(F.unix_date(F.col("observation_date")))
         .rangeBetween(1 - window_days, 0))
    v = F.col("value").cast("double")
    return obs.select("series_id", "observation_date", "value",
                      F.avg(v).over(w).alias("moving_avg"),
                      F.count(v).over(w).alias("n_in_window"))


def recent_performance(obs: DataFrame, series: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Recent rows with the previous kept row's value; the date filter runs first."""
    w = Window.partitionBy("series_id").orderBy("observation_date")
    start = F.date_sub(F.lit(as_of).cast("date"), days)
    return (obs.filter(F.col("observation_date") >= start)
            .select("series_id", "observation_date", "value",
                    F.lag("value").over(w).alias("prev_value"))
            .withColumn("change", F.col("value") - F.col("prev_value"))
            .join(series.select("series_id", "source_series_id"), "series_id", "left")
            .select("series_id", "source_series_id", "observation_date", "value",
                    "prev_value", "change"))


def latest_with_yoy(obs: DataFrame, series: DataFrame, series_type: str | None = None) -> DataFrame:
    """Each series' latest row with its exact-date year-on-year growth.

    The latest row is found by aggregation (no window), then joined once to the
    year-ago row: no per-series lateral call.
    """
    dims = series.select("series_id", "source_series_id", "series_type")
    if series_type is not None:
        dims = dims.filter(F.col("series_type") == series_type)
    latest = (obs.groupBy("series_id")
              .agg(F.max("observation_date").alias("latest_date"),
                   F.max_by("value", "observation_date").alias("latest_value"))
              .withColumn("year_ago_date", year_ago(F.col("latest_date"))))
    prior = obs.select("series_id", F.col("observation_date").alias("year_ago_date"),
                       F.col("value").alias("year_ago_value"))
    v, p = F.col("latest_value"), F.col("year_ago_value")
    return (latest.join(dims, "series_id")
            .join(prior, ["series_id", "year_ago_date"], "left")
            .select("series_id", "source_series_id", "series_type", "latest_date",
                    "latest_value", "year_ago_value", pct_change(v, p).alias("growth_pct")))


def series_range(obs: DataFrame, series: DataFrame, ids: Sequence[str], start, end) -> DataFrame:
    """Observations of named series within an inclusive date range, ordered.

    The date bounds are literals on the fact scan, so they reach Parquet as pushed
    filters (and prune year partitions when the table is stored by year).
    """
    sel = series.filter(F.col("source_series_id").isin(list(ids))) \
        .select("series_id", "source_series_id")
    return (obs.filter(F.col("observation_date").between(F.lit(start).cast("date"),
                                                         F.lit(end).cast("date")))
            .select("series_id", "observation_date", "value")
            .join(sel, "series_id")
            .select("source_series_id", "observation_date", "value")
            .orderBy("source_series_id", "observation_date"))


def seasonally_adjusted(obs: DataFrame, series: DataFrame) -> DataFrame:
    """Monthly means of unadjusted monthly series without their seasonal pattern.

    Classical additive decomposition: the trend is a centred twelve-month average, and a
    calendar month's factor is its mean distance from the trend.  Series that lack the
    factor of any calendar month are left out.
    """
    wanted = series.filter((F.col("frequency") == "M") & (F.col("seasonal_adjustment") == "NSA")).select("series_id")
    monthly = (obs.filter(F.col("value").isNotNull()).join(wanted, "series_id", "left_semi")
               .groupBy("series_id", F.trunc("observation_date", "month").alias("month"))
               .agg(F.avg(F.col("value").cast("double")).alias("value"))
               .withColumn("n", F.year("month") * 12 + F.month("month")))
    around = Window.partitionBy("series_id").orderBy("n")
    year_sums = F.sum("value").over(around.rangeBetween(-6, 5)) + F.sum("value").over(around.rangeBetween(-5, 6))
    trend = F.when(F.count("value").over(around.rangeBetween(-6, 6)) == 13, year_sums / 24)
    with_trend = monthly.withColumn("trend", trend)
    distance = F.col("value") - F.col("trend")
    factors = (with_trend.groupBy("series_id")
               .agg(F.array(*[F.avg(F.when(F.month("month") == m, distance)) for m in range(1, 13)]).alias("raw"))
               .filter(~F.exists("raw", F.isnull))
               .withColumn("mean", F.aggregate("raw", F.lit(0.0), lambda total, x: total + x) / 12))
    seasonal = F.element_at("raw", F.month("month")) - F.col("mean")
    return (with_trend.join(factors, "series_id").withColumn("seasonal", seasonal)
            .select("series_id", "month", "value", "trend", "seasonal", (F.col("value") - F.col("seasonal")).alias("adjusted")))
