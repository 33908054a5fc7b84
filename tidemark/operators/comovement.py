"""Which of two groups of series move together, and which of a pair leads.

Every pair has to be looked at, at every lag.  Series are packed into one row each and dealt
into blocks; the sums behind all correlations of two blocks are a few matrix products, so no
row is made for a pair's single months.  A block's size doesn't grow with the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.storage import stage

BLOCK_SERIES = 512
PAIRS_AT_ONCE = 1024   # whose correlation is worked out month by month
NEARLY_FLAT = 1e-3     # share of a sum of squares below which a variance taken from sums is too inexact
EQUAL = 1e-11          # correlations this close are ties


def change_matrix(changes: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The months of any series, each series' changes in them (centred and scaled, else 0) and where it has one."""
    months = np.unique(np.concatenate(changes["months"].to_list()))
    values, known = np.zeros((2, len(changes), len(months)))
    for i, (at, x) in enumerate(zip(changes["months"], changes["changes"])):
        at = np.searchsorted(months, at)
        values[i, at] = (x - x.mean()) / x.std()
        known[i, at] = 1
    return months, values, known


def pairwise_correlation(x: np.ndarray, y: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Correlation of each row of ``x`` with the same row of ``y`` where ``common``; NaN if one is constant there."""
    def centred(v: np.ndarray) -> np.ndarray:
        flat = np.where(common, v, np.inf).min(axis=1) == np.where(common, v, -np.inf).max(axis=1)
        v = np.where(common, v - (v * common).sum(axis=1, keepdims=True) / common.sum(axis=1, keepdims=True), 0)
        return np.where(flat[:, None], np.nan, v)

    x, y = centred(x), centred(y)
    return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def strongest_lags(left: pd.DataFrame, right: pd.DataFrame, max_lag: int, min_months: int) -> tuple[np.ndarray, ...]:
    """Lag, correlation and number of common months of every left with every right series; NaN if no lag counts."""
    (left_months, x, in_x), (right_months, y, in_y) = change_matrix(left), change_matrix(right)
    best = np.full((len(x), len(y)), np.nan)
    best_lag, best_n = np.zeros((2, *best.shape), dtype="int64")
    for lag in sorted(range(-max_lag, max_lag + 1), key=lambda k: (abs(k), -k)):  # of ties, the first one stays
        _, i, j = np.intersect1d(left_months + lag, right_months, assume_unique=True, return_indices=True)
        if len(i) < min_months:
            continue
        a, in_a, b, in_b = x[:, i], in_x[:, i], y[:, j], in_y[:, j]
        n = in_a @ in_b.T
        sum_a, sum_b = a @ in_b.T, in_a @ b.T
        squares_a, squares_b = n * ((a * a) @ in_b.T), n * (in_a @ (b * b).T)
        spread_a, spread_b = squares_a - sum_a ** 2, squares_b - sum_b ** 2
        counts = n >= min_months
        inexact = counts & ((spread_a <= NEARLY_FLAT * squares_a) | (spread_b <= NEARLY_FLAT * squares_b))
        with np.errstate(divide="ignore", invalid="ignore"):
            r = (n * (a @ b.T) - sum_a * sum_b) / np.sqrt(spread_a * spread_b)
            rows, columns = np.nonzero(inexact)
            for k in range(0, len(rows), PAIRS_AT_ONCE):
                p, q = rows[k:k + PAIRS_AT_ONCE], columns[k:k + PAIRS_AT_ONCE]
                r[p, q] = pairwise_correlation(a[p], b[q], (in_a[p] * in_b[q]) > 0)
        better = counts & np.isfinite(r) & ~(np.abs(r) <= np.abs(best) + EQUAL)
        best[better], best_lag[better], best_n[better] = np.clip(r[better], -1, 1), lag, n[better]
    return best_lag, best, best_n


def in_blocks(changes: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Deal series into blocks of about ``BLOCK_SERIES`` with histories that begin at about the same time."""
    n = max(1, -(-changes.count() // BLOCK_SERIES))
    dealt = changes.repartitionByRange(n, F.col("months")[0], "series_id").withColumn("block", F.spark_partition_id())
    return stage(dealt, purpose), n


def co_movement(obs: DataFrame, left: DataFrame, right: DataFrame, max_lag: int = 12, min_months: int = 24) -> DataFrame:
    """How closely the monthly changes of series in ``left(series_id)`` and ``right(series_id)`` move together.

    For each pair, the lag in months at which the correlation is strongest, among those with
    at least ``min_months`` common months: ``left_id, right_id, lag, correlation, n_months``.
    The lag is positive if the left series leads.  Series with too few changes, or always the
    same one, are left out before any are paired.
    """
    month = (F.year("observation_date") * 12 + F.month("observation_date")).alias("month")
    means = (obs.join(left.unionByName(right), "series_id", "left_semi").filter("value is not null")
             .groupBy("series_id", month).agg(F.avg(F.col("value").cast("double")).alias("mean")))
    history = Window.partitionBy("series_id").orderBy("month")  # at most one row a month
    changes = (means.withColumn("change", F.when(F.lag("month").over(history) == F.col("month") - 1,
                                                 F.col("mean") - F.lag("mean").over(history)))
               .filter("change is not null").groupBy("series_id")
               .agg(F.sort_array(F.collect_list(F.struct("month", "change"))).alias("all"))
               .select("series_id", F.col("all.month").alias("months"), F.col("all.change").alias("changes"))
               .filter((F.size("months") >= min_months) & (F.array_min("changes") < F.array_max("changes"))))
    changes = stage(changes, "monthly-changes")
    lefts, n_left = in_blocks(changes.join(left, "series_id", "left_semi"), "left-changes")
    rights, n_right = in_blocks(changes.join(right, "series_id", "left_semi"), "right-changes")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ("series_id", "months", "changes")
    met = (lefts.select(F.col("block").alias("left_block"), every(n_right).alias("right_block"), F.lit(True).alias("is_left"), *columns)
           .unionByName(rights.select(every(n_left).alias("left_block"), F.col("block").alias("right_block"),
                                      F.lit(False).alias("is_left"), *columns)))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = rows[rows["is_left"]], rows[~rows["is_left"]]
        if a.empty or b.empty:
            return pd.DataFrame({c: [] for c in ("left_id", "right_id", "lag", "correlation", "n_months")})
        lag, correlation, n_months = strongest_lags(a, b, max_lag, min_months)
        i, j = np.nonzero(~np.isnan(correlation))
        return pd.DataFrame({"left_id": a["series_id"].to_numpy()[i], "right_id": b["series_id"].to_numpy()[j], "lag": lag[i, j],
                             "correlation": correlation[i, j], "n_months": n_months[i, j]})

    return (met.repartition(n_left * n_right, "left_block", "right_block").groupBy("left_block", "right_block")
            .applyInPandas(run, "left_id long, right_id long, lag int, correlation double, n_months long"))
