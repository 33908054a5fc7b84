"""Freshness, coverage and data-quality checks.

Facts are aggregated per series first (one hash aggregation with map-side
combine) and only then joined to the series dimension, so the join sees one
row per series instead of one per observation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.fx import is_fx_id

# Warning and stale ages in days, per frequency code, for the dashboard.
DASHBOARD_THRESHOLDS = {"D": (3, 7), "B": (3, 7), "W": (7, 14), "M": (60, 120),
                        "Q": (120, 215), "A": (365, 730)}
DASHBOARD_DEFAULT = (14, 30)
# The staleness check's thresholds: tighter monthly and quarterly limits.
STALENESS_THRESHOLDS = {"D": (3, 7), "W": (7, 14), "M": (30, 60), "Q": (60, 120),
                        "B": (3, 7), "A": (365, 730)}
STALENESS_DEFAULT = (14, 30)

STATUS_NO_DATA = "⚪ NO DATA"
STATUS_STALE = "🔴 STALE"
STATUS_WARNING = "🟡 WARNING"
STATUS_FRESH = "🟢 FRESH"


def _threshold(freq: Column, table: Mapping[str, tuple[int, int]], default: tuple[int, int],
               which: int) -> Column:
    expr = None
    for code, pair in table.items():
        expr = F.when(freq == code, F.lit(pair[which])) if expr is None \
            else expr.when(freq == code, F.lit(pair[which]))
    return expr.otherwise(F.lit(default[which]))


def observation_profile(obs: DataFrame) -> DataFrame:
    """Per series: row count, null count, first and last date, last non-null date."""
    return (obs.groupBy("series_id")
            .agg(F.count("*").alias("total_observations"),
                 F.count_if(F.col("value").isNull()).alias("nulls"),
                 F.count("value").alias("value_count"),
                 F.min("observation_date").alias("earliest_date"),
                 F.max("observation_date").alias("latest_date"),
                 F.max(F.when(F.col("value").isNotNull(), F.col("observation_date")))
                 .alias("last_value_date")))


def data_quality_dashboard(obs: DataFrame, series: DataFrame, sources: DataFrame, as_of,
                           thresholds: Mapping[str, tuple[int, int]] = DASHBOARD_THRESHOLDS,
                           default: tuple[int, int] = DASHBOARD_DEFAULT) -> DataFrame:
    """Coverage, null share and frequency-aware freshness per active series.

    A series without rows reports one NULL (null_count 1, null_pct 100), the way an
    outer join's padding row would be counted.  Ordered stale, warning, fresh, no
    data, then oldest latest date.
    """
    as_of_d = F.lit(as_of).cast("date")
    active = (series.filter(F.col("is_active") == True)  # NULL is not active
              .select("series_id", "source_id", "source_series_id", "series_name",
                      "frequency", "geography"))
    prof = observation_profile(obs)
    freq = F.col("frequency")
    warn = _threshold(freq, thresholds, default, 0)
    stale = _threshold(freq, thresholds, default, 1)
    total = F.coalesce(F.col("total_observations"), F.lit(0))
    null_count = F.when(total == 0, F.lit(1)).otherwise(F.col("nulls")).cast("bigint")
    days = F.datediff(as_of_d, F.col("latest_date"))
    status = (F.when(total == 0, F.lit(STATUS_NO_DATA))
              .when(days > F.col("max_acceptable_lag_days"), F.lit(STATUS_STALE))
              .when(days > F.col("warning_threshold_days"), F.lit(STATUS_WARNING))
              .otherwise(F.lit(STATUS_FRESH)))
    order = (F.when(F.col("freshness_status") == STATUS_STALE, 1)
             .when(F.col("freshness_status") == STATUS_WARNING, 2)
             .when(F.col("freshness_status") == STATUS_FRESH, 3).otherwise(4))
    return (active.join(prof, "series_id", "left")
            .join(sources.select("source_id", "source_name"), "source_id", "left")
            .withColumn("max_acceptable_lag_days", stale)
            .withColumn("warning_threshold_days", warn)
            .select("source_name", "source_series_id", "series_name", "frequency", "geography",
                    total.alias("total_observations"), "earliest_date", "latest_date",
                    F.datediff(F.col("latest_date"), F.col("earliest_date")).alias("date_span_days"),
                    null_count.alias("null_count"),
                    F.round(null_count * 100.0 / F.greatest(total, F.lit(1)), 2).alias("null_pct"),
                    days.alias("days_since_last_update"),
                    "max_acceptable_lag_days", "warning_threshold_days",
                    status.alias("freshness_status"),
                    F.date_add(F.col("latest_date"), F.col("max_acceptable_lag_days"))
                    .cast("timestamp").alias("expected_update_by"),
                    (F.col("max_acceptable_lag_days") - days).alias("days_until_stale"))
            .orderBy(order, F.col("latest_date").asc_nulls_last(), "source_name", "source_series_id"))


def freshness_tiers(obs: DataFrame, series: DataFrame, as_of) -> DataFrame:
    """Age tiers from the last non-null value, for every series (active or not)."""
    prof = observation_profile(obs)
    age = F.datediff(F.lit(as_of).cast("date"), F.col("last_value_date"))
    tier = (F.when(age <= 7, "fresh").when(age <= 30, "recent").when(age <= 90, "stale")
            .otherwise("very_stale"))
    return (series.select("series_id", "source_series_id").join(prof, "series_id", "left")
            .select("series_id", "source_series_id",
                    F.coalesce(F.col("value_count"), F.lit(0)).alias("value_count"),
                    "last_value_date", age.alias("age_days"), tier.alias("tier")))


def freshness_flat(obs: DataFrame, series: DataFrame, sources: DataFrame, as_of) -> DataFrame:
    """Flat rule: no data; older than 90 days stale; older than 30 warning; else fresh."""
    prof = observation_profile(obs)
    days = F.datediff(F.lit(as_of).cast("date"), F.col("latest_date"))
    rows = F.coalesce(F.col("total_observations"), F.lit(0))
    status = (F.when(rows == 0, "NO DATA").when(days > 90, "STALE").when(days > 30, "WARNING")
              .otherwise("FRESH"))
    return (series.select("series_id", "source_id", "source_series_id")
            .join(prof, "series_id", "left")
            .join(sources.select("source_id", "source_name"), "source_id", "left")
            .select("source_name", "source_series_id", rows.alias("row_count"), "latest_date",
                    days.alias("days_old"), status.alias("status")))


def check_staleness(obs: DataFrame, series: DataFrame, as_of,
                    thresholds: Mapping[str, tuple[int, int]] = STALENESS_THRESHOLDS,
                    default: tuple[int, int] = STALENESS_DEFAULT) -> DataFrame:
    """Staleness per series with the check's own frequency thresholds."""
    prof = observation_profile(obs)
    freq = F.col("frequency")
    days = F.datediff(F.lit(as_of).cast("date"), F.col("latest_date"))
    out = (series.select("series_id", "frequency").join(prof, "series_id", "left")
           .select("series_id", "frequency", "latest_date", days.alias("days_old"),
                   _threshold(freq, thresholds, default, 0).alias("warning_days"),
                   _threshold(freq, thresholds, default, 1).alias("stale_days"),
                   F.coalesce(F.col("total_observations"), F.lit(0)).alias("n")))
    status = (F.when(F.col("n") == 0, "no_data")
              .when(F.col("days_old") > F.col("stale_days"), "stale")
              .when(F.col("days_old") > F.col("warning_days"), "warning").otherwise("ok"))
    return out.withColumn("status", status).drop("n")


def attach_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Repeat the columns of a one-row aggregate on every row of ``rows``.

    Each total is a scalar subquery: computed once, then used as a constant, so
    no join (and no cross join) is involved.
    """
    return rows.select("*", *[totals.select(c).scalar().alias(c) for c in totals.columns])


def freshness_summary(dashboard: DataFrame) -> DataFrame:
    """Series per freshness status, with the total and the fresh count on every row."""
    per_status = dashboard.groupBy("freshness_status").agg(F.count("*").alias("series_count"))
    totals = dashboard.agg(F.count("*").alias("total_series"),
                           F.count_if(F.col("freshness_status") == STATUS_FRESH).alias("fresh_series"))
    return attach_totals(per_status, totals)


def series_summary(obs: DataFrame, series: DataFrame, sources: DataFrame) -> DataFrame:
    """Row count and date span of every registered series, with warehouse totals."""
    prof = (obs.groupBy("series_id")
            .agg(F.count("*").alias("row_count"), F.min("observation_date").alias("first_date"),
                 F.max("observation_date").alias("last_date")))
    per = (series.select("series_id", "source_id", "source_series_id")
           .join(prof, "series_id", "left")
           .join(sources.select("source_id", "source_name"), "source_id", "left"))
    totals = (per.filter(F.col("row_count").isNotNull())
              .agg(F.count("*").alias("total_series_with_rows"),
                   F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("total_rows")))
    return (attach_totals(per, totals)
            .select("series_id", "source_name", "source_series_id",
                    F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
                    "first_date", "last_date", "total_series_with_rows", "total_rows"))


def red_flags(obs: DataFrame, series: DataFrame, fx: DataFrame, as_of) -> DataFrame:
    """Data-quality red flags as (flag, series_id, observation_date, metric) rows."""
    as_of_d = F.lit(as_of).cast("date")
    dims = series.select("series_id", "source_series_id", "frequency")

    out_of_range = (fx.filter((F.col("usd_per_fx") > 10) | (F.col("usd_per_fx") < 0.1))
                    .select(F.lit("fx_out_of_range").alias("flag"), "series_id",
                            "observation_date", F.col("usd_per_fx").alias("metric")))

    def flag(name: str, condition: Column, date: Column, metric: Column) -> Column:
        return F.when(condition, F.struct(F.lit(name).alias("flag"), date.cast("date").alias("observation_date"),
                                          metric.cast("double").alias("metric")))

    def raised(rows: DataFrame, *flags: Column) -> DataFrame:
        one = F.explode(F.array_compact(F.array(*flags))).alias("f")
        return rows.select("series_id", one).select("f.flag", "series_id", "f.observation_date", "f.metric")

    # All checks of single values share one pass, and so do those of whole series.
    date, value, before, native = (F.col(c) for c in ("observation_date", "value", "before", "source_series_id"))
    history = Window.partitionBy("series_id").orderBy("observation_date")
    valued = (obs.filter(value.isNotNull()).select("series_id", "observation_date", "value")
              .withColumn("before", F.lag("value").over(history)).join(dims, "series_id", "left"))
    change = F.abs(value - before)
    of_values = raised(
        valued,
        flag("jump_over_50pct", (before != 0) & (2 * change > F.abs(before)), date,  # decimals: half is half
             F.try_divide(change.cast("double"), F.abs(before).cast("double"))),
        flag("fx_non_positive", is_fx_id(native) & (value <= 0), date, value),
        flag("yield_below_minus_5", native.startswith("DGS") & (value < -5), date, value))

    share, silent_days = F.col("nulls") / F.col("total_observations"), F.datediff(as_of_d, F.col("latest_date"))
    of_series = raised(
        observation_profile(obs).join(dims, "series_id", "left"),
        flag("null_share_over_5pct", share > 0.05, F.lit(None), share),
        flag("daily_silent_over_7_days", (F.col("frequency") == "D") & (silent_days > 7), F.col("latest_date"), silent_days))
    return out_of_range.unionByName(of_values).unionByName(of_series)


# Column length limits of the warehouse schema, as (table, column, max characters).
LENGTH_LIMITS = (
    ("providers", "source_name", 100), ("providers", "base_url", 500),
    ("series_meta", "source_series_id", 100), ("series_meta", "series_name", 255),
    ("series_meta", "series_type", 50), ("series_meta", "frequency", 20),
    ("series_meta", "units", 100), ("series_meta", "seasonal_adjustment", 50),
    ("series_meta", "geography", 100), ("series_meta", "category", 100),
    ("observations", "quality_flag", 10), ("ingestion_log", "status", 20),
)
RUN_STATUSES = ("running", "success", "failed", "partial")


def _row_ref(table: str) -> Column:
    if table == "providers":
        return F.col("source_id").cast("string")
    if table == "series_meta":
        return F.col("series_id").cast("string")
    if table == "observations":
        return F.concat_ws("|", F.col("series_id").cast("string"),
                           F.date_format("observation_date", "yyyy-MM-dd"))
    return F.col("log_id").cast("string")


def constraint_violations(providers: DataFrame, series: DataFrame, obs: DataFrame,
                          log: DataFrame) -> DataFrame:
    """Rows breaking the schema's keys, foreign keys, required columns, lengths and statuses.

    Duplicate keys are found with a count over a window partitioned by the key
    (one shuffle, every row of a repeated key reported); orphans with anti joins.
    """
    tables = {"providers": providers, "series_meta": series, "observations": obs,
              "ingestion_log": log}

    def violation(df: DataFrame, rule: str, table: str, column: str) -> DataFrame:
        return df.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                         F.lit(column).alias("column"), _row_ref(table).alias("row_ref"))

    parts = []
    keys = (("providers", ["source_name"], "source_name"),
            ("series_meta", ["source_id", "source_series_id"], "source_id,source_series_id"),
            ("observations", ["series_id", "observation_date"], "series_id,observation_date"))
    for table, key, label in keys:
        df = tables[table]
        dup = (df.withColumn("_n", F.count("*").over(Window.partitionBy(*key)))
               .filter(F.col("_n") > 1))
        parts.append(violation(dup, "duplicate_key", table, label))

    parts.append(violation(series.join(providers.select("source_id"), "source_id", "left_anti"),
                           "orphan", "series_meta", "source_id"))
    parts.append(violation(obs.join(series.select("series_id"), "series_id", "left_anti"),
                           "orphan", "observations", "series_id"))
    parts.append(violation(log.filter(F.col("source_id").isNotNull())
                           .join(providers.select("source_id"), "source_id", "left_anti"),
                           "orphan", "ingestion_log", "source_id"))
    parts.append(violation(log.filter(F.col("series_id").isNotNull())
                           .join(series.select("series_id"), "series_id", "left_anti"),
                           "orphan", "ingestion_log", "series_id"))

    for table, column in (("series_meta", "source_series_id"), ("series_meta", "series_name"),
                          ("ingestion_log", "ingestion_start")):
        parts.append(violation(tables[table].filter(F.col(column).isNull()),
                               "required_null", table, column))
    for table, column, limit in LENGTH_LIMITS:
        parts.append(violation(tables[table].filter(F.char_length(column) > limit),
                               "too_long", table, column))
    parts.append(violation(log.filter(~F.coalesce(F.col("status").isin(list(RUN_STATUSES)), F.lit(False))),
                           "invalid_status", "ingestion_log", "status"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Largest spacing in days between consecutive observations that a frequency allows
# (weekends and one holiday for daily data, the longest month, quarter and half year).
MAX_SPACING_DAYS = {"D": 4, "B": 4, "W": 7, "BW": 14, "M": 31, "Q": 92, "SA": 184, "A": 366}


def weekdays_before(day: Column) -> Column:
    """Number of Mondays to Fridays from a fixed Monday up to, not including, ``day``."""
    n = F.datediff(day, F.lit("1900-01-01").cast("date"))
    return 5 * F.floor(n / 7) + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def series_gaps(obs: DataFrame, series: DataFrame) -> DataFrame:
    """Spans between consecutive observations longer than the series' frequency allows.

    Daily series may miss one weekday, a holiday; other frequencies go by calendar days.

    One window per series ordered by date (bounded by the calendar, as every
    window over the fact table here).
    """
    freq = F.col("frequency")
    limit = None
    for code, days in MAX_SPACING_DAYS.items():
        limit = F.when(freq == code, F.lit(days)) if limit is None else limit.when(freq == code, F.lit(days))
    dims = series.filter(freq.isin(list(MAX_SPACING_DAYS))).select("series_id", "source_series_id", "frequency")
    w = Window.partitionBy("series_id").orderBy("observation_date")
    return (obs.select("series_id", "observation_date")
            .join(dims.select("series_id"), "series_id", "left_semi")
            .withColumn("gap_start", F.lag("observation_date").over(w))
            .filter(F.col("gap_start").isNotNull())
            .join(dims, "series_id")
            .select("series_id", "source_series_id", "frequency", "gap_start",
                    F.col("observation_date").alias("gap_end"),
                    F.datediff(F.col("observation_date"), F.col("gap_start")).alias("gap_days"),
                    limit.alias("max_spacing_days"))
            .filter(F.when(F.col("frequency").isin("D", "B"),
                           weekdays_before(F.col("gap_end")) - weekdays_before(F.date_add("gap_start", 1)) > 1)
                    .otherwise(F.col("gap_days") > F.col("max_spacing_days"))))


def ingest_lag(items: DataFrame, obs: DataFrame, series: DataFrame, providers: DataFrame) -> DataFrame:
    """Per series: newest date landed in valid payload items against newest warehouse date.

    ``items`` are the valid parsed items; a positive lag means landed data has
    not reached the warehouse yet.
    """
    ids = providers.select(F.upper(F.trim(F.col("source_name"))).alias("provider"), "source_id")
    landed = (items.join(ids, "provider")
              .groupBy("source_id", "source_series_id")
              .agg(F.max("observation_date").alias("landed_latest"), F.max("fetched_at").alias("last_fetched_at")))
    stored = obs.groupBy("series_id").agg(F.max("observation_date").alias("warehouse_latest"))
    return (series.select("series_id", "source_id", "source_series_id")
            .join(landed, ["source_id", "source_series_id"])
            .join(stored, "series_id", "left")
            .select("series_id", "source_series_id", "landed_latest", "warehouse_latest", "last_fetched_at",
                    F.datediff(F.col("landed_latest"), F.col("warehouse_latest")).alias("lag_days")))
