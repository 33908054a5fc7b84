"""Exchange-rate normalisation and cross-series FX analytics.

Every FX observation is expressed as US dollars per one unit of the foreign
currency.  Three transformations exist: the rate is already USD per unit
(identity), the rate is units per USD (inversion), or the rate is quoted against
CAD and is converted with the same day's USD/CAD anchor (cross rate).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rule table: native ids whose rates are already USD per unit of foreign currency.
USD_PER_UNIT_IDS = ("DEXUSEU", "DEXUSUK", "DEXUSAL", "DEXUSNZ")
# Native ids quoted as foreign units per USD; inverted and labelled 'inverted'.
INVERTED_IDS = ("DEXCAUS", "DEXJPUS", "DEXCHUS", "DEXMXUS", "FXUSDCAD")
# Also quoted per USD and inverted, but historically labelled 'unknown'.
INVERTED_UNLABELLED_IDS = ("DEXINUS", "DEXKOUS", "DEXSZUS", "DEXTHUS",
                           "DEXBZUS", "DEXSFUS", "DEXVZUS", "DEXMAUS")
# The anchor series: CAD per USD.  Its inverse converts CAD-quoted rates to USD.
ANCHOR_ID = "FXUSDCAD"
FX_PREFIXES = ("DEX", "FX")

# Pairs of a directly quoted USD series and the provider series derived through CAD.
CROSS_CHECK_PAIRS = (
    ("DEXUSEU", "FXEURCAD"), ("DEXUSUK", "FXGBPCAD"), ("DEXCAUS", "FXUSDCAD"),
    ("DEXJPUS", "FXJPYCAD"), ("DEXCHUS", "FXCHFCAD"), ("DEXUSAL", "FXAUDCAD"),
    ("DEXMXUS", "FXMXNCAD"),
)
MAJOR_CURRENCY_IDS = ("FXEURCAD", "FXGBPCAD", "FXJPYCAD", "FXUSDCAD")
BASKET_IDS = ("FXEURCAD", "FXGBPCAD", "FXCHFCAD", "FXAUDCAD")


def is_fx_id(col: F.Column) -> F.Column:
    """Native id starts with an exchange-rate prefix (case-sensitive)."""
    cond = None
    for prefix in FX_PREFIXES:
        c = col.startswith(prefix)
        cond = c if cond is None else (cond | c)
    return cond


def _rate_description(sid: F.Column) -> F.Column:
    """A readable label such as 'USD per EUR' built from the native id."""
    fx_code = F.substring(sid, 3, 3)
    dex_code = F.regexp_replace(F.substring(sid, 4, 4), "US", "")
    code = F.when(sid.startswith("FX"), fx_code).otherwise(dex_code)
    return F.concat(F.lit("USD per "), code)


def fx_rates_normalized(obs: DataFrame, series: DataFrame, sources: DataFrame,
                        usd_per_unit_ids: Sequence[str] = USD_PER_UNIT_IDS,
                        inverted_ids: Sequence[str] = INVERTED_IDS,
                        inverted_unlabelled_ids: Sequence[str] = INVERTED_UNLABELLED_IDS,
                        anchor_id: str = ANCHOR_ID) -> DataFrame:
    """USD per unit of foreign currency for every FX observation.

    Input rows: native id starting with DEX or FX, value neither NULL nor 0.  The
    anchor on date d is 1 / (anchor series value on d).  Other FX ids are CAD
    quoted and become ``raw * anchor``; they are dropped on days with no anchor.

    Plan: the series dimension is filtered to FX ids before it meets the fact
    table, so only FX observations are joined.  The anchor holds at most one row
    per calendar date (the fact key is (series_id, date)), which bounds it by the
    date range rather than the data volume, so it is broadcast.
    """
    fx_series = (series.filter(is_fx_id(F.col("source_series_id")))
                 .select("series_id", "source_id", "source_series_id", "geography"))
    names = sources.select("source_id", "source_name")
    rows = (obs.filter(F.col("value").isNotNull() & (F.col("value") != 0))
            .select("series_id", "observation_date", "value")
            .join(fx_series, "series_id")
            .join(names, "source_id", "left"))

    anchor = (rows.filter(F.col("source_series_id") == anchor_id)
              .groupBy("observation_date")
              .agg(F.max(F.lit(1.0) / F.col("value").cast("double")).alias("usd_cad_rate_used")))

    sid = F.col("source_series_id")
    raw = F.col("value").cast("double")
    inverted = F.lit(1.0) / raw
    anchor_col = F.col("usd_cad_rate_used")
    known = list(usd_per_unit_ids) + list(inverted_ids) + list(inverted_unlabelled_ids)
    is_cross = sid.startswith("FX") & ~sid.isin(known)

    usd_per_fx = (F.when(sid.isin(list(usd_per_unit_ids)), raw)
                  .when(sid.isin(list(inverted_ids)), inverted)
                  .when(sid.isin(list(inverted_unlabelled_ids)), inverted)
                  .when(is_cross, raw * anchor_col)
                  .otherwise(raw))
    transformation = (F.when(sid.isin(list(usd_per_unit_ids)), F.lit("none"))
                      .when(sid.isin(list(inverted_ids)), F.lit("inverted"))
                      .when(sid.isin(list(inverted_unlabelled_ids)), F.lit("unknown"))
                      .when(is_cross, F.lit("cross_rate"))
                      .otherwise(F.lit("unknown")))

    joined = rows.join(F.broadcast(anchor), "observation_date", "left")
    return (joined.filter(~is_cross | anchor_col.isNotNull())
            .select(
                "observation_date", "source_series_id", "series_id", "source_name",
                F.col("value").alias("raw_value"), "geography",
                usd_per_fx.alias("usd_per_fx"),
                transformation.alias("transformation_type"),
                _rate_description(sid).alias("rate_description"),
                anchor_col.alias("usd_cad_rate_used"),
                F.col("value").alias("original_raw_value")))


def fx_rates_by_name(obs: DataFrame, series: DataFrame) -> DataFrame:
    """Older name-pattern normalisation for series typed 'FX'.

    A name containing 'USD' keeps the value; a name like 'FX%CAD' is inverted
    (NULL for a zero value); anything else keeps the value.
    """
    fx_series = (series.filter(F.col("series_type") == "FX")
                 .select("series_id", "series_name", "source_series_id"))
    name = F.col("series_name")
    value = F.col("value")
    usd_rate = (F.when(name.contains("USD"), value.cast("double"))
                .when(name.like("FX%CAD"),
                      F.when(value != 0, F.lit(1.0) / value.cast("double")))
                .otherwise(value.cast("double")))
    return (obs.filter(value.isNotNull())
            .select("series_id", "observation_date", "value")
            .join(fx_series, "series_id")
            .select("series_id", "observation_date", "series_name", "source_series_id",
                    value.alias("original_rate"), usd_rate.alias("usd_rate")))


def currency_strength_index(fx: DataFrame, ids: Sequence[str] = MAJOR_CURRENCY_IDS,
                            lag_rows: int = 30) -> DataFrame:
    """Change of each currency's USD value against ``lag_rows`` rows earlier.

    The lag is a row count within each series, not a number of days.  Rows with
    no such earlier row are dropped.
    """
    w = Window.partitionBy("source_series_id").orderBy("observation_date")
    cur = F.col("current_rate")
    prev = F.col("value_30d_ago")
    return (fx.filter(F.col("source_series_id").isin(list(ids)))
            .select("observation_date", "source_series_id",
                    F.col("usd_per_fx").alias("current_rate"),
                    F.lag("usd_per_fx", lag_rows).over(w).alias("value_30d_ago"))
            .filter(prev.isNotNull())
            .withColumn("pct_change_30d",
                        F.when(prev != 0, F.round(F.try_divide((cur - prev) * 100.0, prev), 2)))
            .withColumn("trend", F.when(cur > prev, F.lit("📈 Strengthening"))
                        .when(cur < prev, F.lit("📉 Weakening"))
                        .otherwise(F.lit("➡️ Stable"))))


def fx_volatility(fx: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Day-on-day volatility of each normalised rate over the last ``days`` days.

    The previous row's rate is taken over the whole history first, so the first
    day in the period still has its move; the period has no upper bound.
    """
    w = Window.partitionBy("source_series_id").orderBy("observation_date")
    prev = F.lag("usd_per_fx").over(w)
    move = F.col("move")
    start = F.date_sub(F.lit(as_of).cast("date"), days)
    return (fx.select("source_series_id", "observation_date",
                      (F.abs(F.col("usd_per_fx") - prev) / prev).alias("move"))
            .filter((F.col("observation_date") >= start) & move.isNotNull())
            .groupBy("source_series_id")
            .agg(F.count("*").alias("trading_days"),
                 F.round(F.avg(move * 100), 4).alias("avg_daily_move_pct"),
                 F.round(F.stddev_samp(move * 100), 4).alias("volatility_stddev"),
                 F.round(F.max(move * 100), 4).alias("max_daily_move_pct"),
                 F.min("observation_date").alias("period_start"),
                 F.max("observation_date").alias("period_end")))


def _pairs_frame(fx: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    spark = fx.sparkSession
    return spark.createDataFrame(list(pairs), "direct_id string, derived_id string")


def fx_cross_check(fx: DataFrame,
                   pairs: Sequence[tuple[str, str]] = CROSS_CHECK_PAIRS) -> DataFrame:
    """Direct and CAD-derived USD rates side by side, per pair and date.

    One shuffle: rows of both sides are tagged with their pair and aggregated by
    (pair, date) with conditional maxima, which is a full outer match on date.
    """
    pairs_df = F.broadcast(_pairs_frame(fx, pairs))  # a fixed, small list of pairs
    rates = fx.select("source_series_id", "observation_date", "usd_per_fx")
    direct = (rates.join(pairs_df, rates.source_series_id == pairs_df.direct_id)
              .select("direct_id", "derived_id", "observation_date",
                      F.col("usd_per_fx").alias("d"), F.lit(None).cast("double").alias("c")))
    derived = (rates.join(pairs_df, rates.source_series_id == pairs_df.derived_id)
               .select("direct_id", "derived_id", "observation_date",
                       F.lit(None).cast("double").alias("d"), F.col("usd_per_fx").alias("c")))
    return (direct.unionByName(derived)
            .groupBy("direct_id", "derived_id", "observation_date")
            .agg(F.max("d").alias("direct_rate"), F.max("c").alias("derived_rate"))
            .withColumn("abs_difference", F.abs(F.col("direct_rate") - F.col("derived_rate"))))


def fx_source_divergence(fx: DataFrame,
                         pairs: Sequence[tuple[str, str]] = CROSS_CHECK_PAIRS,
                         tolerance_pct: float = 2.0) -> DataFrame:
    """Compare each side's latest rate; dates may differ.  Within tolerance if below it."""
    pairs_df = F.broadcast(_pairs_frame(fx, pairs))
    latest = (fx.groupBy("source_series_id")
              .agg(F.max("observation_date").alias("latest_date"),
                   F.max_by("usd_per_fx", "observation_date").alias("latest_rate")))
    d = latest.select(F.col("source_series_id").alias("direct_id"),
                      F.col("latest_date").alias("direct_date"),
                      F.col("latest_rate").alias("direct_rate"))
    c = latest.select(F.col("source_series_id").alias("derived_id"),
                      F.col("latest_date").alias("derived_date"),
                      F.col("latest_rate").alias("derived_rate"))
    div = F.abs(F.col("direct_rate") - F.col("derived_rate")) / F.col("direct_rate") * 100
    return (pairs_df.join(d, "direct_id").join(c, "derived_id")
            .select("direct_id", "derived_id", "direct_date", "derived_date",
                    "direct_rate", "derived_rate", div.alias("divergence_pct"))
            .withColumn("within_tolerance", F.col("divergence_pct") < tolerance_pct))


def fx_basket(fx: DataFrame, ids: Sequence[str] = BASKET_IDS, start="2025-01-01") -> DataFrame:
    """Per-date mean and sample standard deviation of USD values across a basket."""
    return (fx.filter(F.col("source_series_id").isin(list(ids))
                      & (F.col("observation_date") >= F.lit(start).cast("date")))
            .groupBy("observation_date")
            .agg(F.count("*").alias("members"),
                 F.avg("usd_per_fx").alias("basket_mean"),
                 F.stddev_samp("usd_per_fx").alias("basket_stddev")))


def affordability_ratio(obs: DataFrame, series: DataFrame,
                        pairs: Sequence[tuple[str, str]] = (("HPIXCNTY01", "MHIXCNTY01"),)
                        ) -> DataFrame:
    """Price index over median income on equal dates, newest first.

    Dates need an income row with a value; a zero income gives a NULL ratio.
    """
    spark = obs.sparkSession
    pairs_df = F.broadcast(spark.createDataFrame(list(pairs), "price_series string, income_series string"))
    listed = sorted({native_id for pair in pairs for native_id in pair})
    ids = series.filter(F.col("source_series_id").isin(listed)).select("series_id", "source_series_id")
    vals = obs.select("series_id", "observation_date", "value").join(ids, "series_id")
    price = (vals.join(pairs_df, vals.source_series_id == pairs_df.price_series)
             .select("price_series", "income_series", "observation_date",
                     F.col("value").alias("price_index")))
    income = (vals.filter(F.col("value").isNotNull())
              .select(F.col("source_series_id").alias("income_series"), "observation_date",
                      F.col("value").alias("median_income")))
    ratio = F.when(F.col("median_income") != 0,
                   F.col("price_index").cast("double") / F.col("median_income").cast("double"))
    return (price.join(income, ["income_series", "observation_date"])
            .select("price_series", "income_series", "observation_date", "price_index",
                    "median_income", ratio.alias("affordability_ratio"))
            .orderBy(F.col("observation_date").desc(), "price_series"))


def yield_spread(obs: DataFrame, series: DataFrame, long_id: str = "DGS10", short_id: str = "DGS2",
                 as_of="2026-11-05", weeks: int = 12) -> DataFrame:
    """Weekly mean of a long yield minus that of a short yield (percentage points)."""
    ids = (series.filter(F.col("source_series_id").isin(long_id, short_id))
           .select("series_id", "source_series_id"))
    start = F.date_sub(F.lit(as_of).cast("date"), weeks * 7)
    weekly = (obs.filter(F.col("value").isNotNull())
              .join(ids, "series_id")
              .withColumn("week_start", F.date_trunc("week", F.col("observation_date")).cast("date"))
              .filter(F.col("week_start") >= start)
              .groupBy("week_start")
              .agg(F.avg(F.when(F.col("source_series_id") == long_id, F.col("value").cast("double"))).alias("long_avg"),
                   F.avg(F.when(F.col("source_series_id") == short_id, F.col("value").cast("double"))).alias("short_avg")))
    return (weekly.filter(F.col("long_avg").isNotNull() & F.col("short_avg").isNotNull())
            .withColumn("spread_bps", F.col("long_avg") - F.col("short_avg")))


def series_crosstab(obs: DataFrame, series: DataFrame,
                    ids: Sequence[str] = ("FXUSDCAD", "FXEURCAD", "FXGBPCAD", "FXJPYCAD")) -> DataFrame:
    """Long to wide: one row per date, one column per listed native id.

    The pivot values are given, so Spark needs no extra pass to discover them.
    """
    sel = (series.filter(F.col("source_series_id").isin(list(ids)))
           .select("series_id", "source_series_id"))
    return (obs.select("series_id", "observation_date", "value").join(sel, "series_id")
            .groupBy("observation_date")
            .pivot("source_series_id", list(ids))
            .agg(F.first("value", ignorenulls=True)))
