"""Year-ahead forecasts of monthly series with a range, and business-cycle regimes.

A series is at most twelve values a year and a country four quarters, so each fits one
group of a pandas function whatever the size of the warehouse.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS_AHEAD = 12
MIN_MONTHS = 36
COVERAGE = 0.8      # share of actual values that the range should hold
RECENT = 120        # months of past errors that the choice of method and the range rest on


def candidates(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Forecasts (method, place, month ahead) made at the places ``at`` from nothing later.

    The methods are: no change, the same month of last year, that month plus the last
    year's change, and the mean of the first two.
    """
    ahead = np.arange(1, MONTHS_AHEAD + 1)
    last = np.repeat(values[at][:, None], MONTHS_AHEAD, axis=1)
    year_ago = values[at[:, None] + ahead - 12]
    return np.stack([last, year_ago, year_ago + last - values[at - 11 - (at >= 12)][:, None], (last + year_ago) / 2])


def forecast(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts for the months after ``values`` (24 or more) and how far the range reaches to both sides.

    Takes the method that would have been best so far; the range comes from its past errors
    at about the same distance.
    """
    n = len(values)
    at = np.arange(max(11, n - 1 - RECENT), n - 1)
    target = at[:, None] + np.arange(1, MONTHS_AHEAD + 1)
    known = target < n
    errors = np.where(known, np.abs(candidates(values, at) - values[np.minimum(target, n - 1)]), np.nan)
    best = int(np.argmin(np.nanmean(errors, axis=(1, 2))))
    reach = [np.nanquantile(errors[best][:, max(0, h - 2):h + 3], COVERAGE) for h in range(MONTHS_AHEAD)]
    return candidates(values, np.array([n - 1]))[best, 0], np.maximum.accumulate(reach)


def forecast_monthly(obs: DataFrame, series: DataFrame) -> DataFrame:
    """Forecasts for the twelve months after each monthly series' last value, and after the month a year before.

    The second origin is a test: nothing after it is used, and ``actual`` holds what came.
    Series with values in fewer than 36 months are left out; missing months are interpolated
    from those before the origin.  Returns ``series_id, origin, month, forecast, lower, upper, actual``.
    """
    monthly = (obs.filter("value is not null").join(series.filter("frequency = 'M'").select("series_id"), "series_id", "left_semi")
               .groupBy("series_id", (F.year("observation_date") * 12 + F.month("observation_date") - 1).alias("n"))
               .agg(F.avg(F.col("value").cast("double")).alias("value")))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("n")
        n, values = rows["n"].to_numpy(), rows["value"].to_numpy()
        parts = []
        for origin in (n[-1], n[-1] - MONTHS_AHEAD) if len(n) >= MIN_MONTHS else ():
            seen = n <= origin
            middle, reach = forecast(np.interp(np.arange(n[0], origin + 1), n[seen], values[seen]))
            months = np.arange(origin + 1, origin + 1 + MONTHS_AHEAD)
            parts.append(pd.DataFrame({"series_id": rows["series_id"].iloc[0], "origin_n": origin, "n": months, "forecast": middle,
                                       "lower": middle - reach, "upper": middle + reach}))
        return pd.concat(parts) if parts else pd.DataFrame(columns=["series_id", "origin_n", "n", "forecast", "lower", "upper"])

    made = monthly.groupBy("series_id").applyInPandas(
        run, "series_id long, origin_n int, n int, forecast double, lower double, upper double")
    month = lambda n: F.make_date((F.col(n) / 12).cast("int"), F.col(n) % 12 + 1, F.lit(1))
    return (made.join(monthly.withColumnRenamed("value", "actual"), ["series_id", "n"], "left")
            .select("series_id", month("origin_n").alias("origin"), month("n").alias("month"), "forecast", "lower", "upper", "actual"))


def quarterly_growth(obs: DataFrame, series: DataFrame, types: dict[str, str]) -> DataFrame:
    """Median year-on-year growth of each country's series per quarter, one column for each of ``types``.

    ``types`` maps column names to series types.  Quarters that lack one of them are left out.
    """
    country = F.split(F.col("geography"), "-")[0]
    wanted = (series.filter(F.col("series_type").isin(*types.values())).select("series_id", "series_type", country.alias("country"))
              .filter(F.col("country").isin("USA", "CAN")))
    quarter = F.trunc("observation_date", "quarter")
    means = (obs.filter("value is not null").join(wanted, "series_id").groupBy("series_id", "series_type", "country", quarter.alias("quarter"))
             .agg(F.avg(F.col("value").cast("double")).alias("value")))
    earlier = means.select("series_id", F.add_months("quarter", 12).alias("quarter"), F.col("value").alias("earlier")).filter("earlier != 0")
    growth = F.col("value") / F.col("earlier") - 1
    return (means.join(earlier, ["series_id", "quarter"]).groupBy("country", "quarter")
            .agg(*[F.median(F.when(F.col("series_type") == kind, growth)).alias(name) for name, kind in types.items()])
            .dropna(subset=list(types)))


def two_groups(points: np.ndarray) -> np.ndarray:
    """Split points around 0 in two so that each is nearest to its own group's mean; all False if all are equal.

    Starts from the points below 0 in the first column that varies, rather than from distant
    points, so that a single odd quarter doesn't become a group.  Neither group can run empty:
    a group's own mean lies on its side of the border, and so does at least one of its points.
    """
    distance = lambda centre: ((points - centre) ** 2).sum(axis=1)
    varies = points.any(axis=0)
    second = points[:, varies.argmax()] < 0
    while second.any():
        mine, theirs = distance(points[~second].mean(axis=0)), distance(points[second].mean(axis=0))
        moved = np.where(second, mine < theirs - 1e-12, theirs < mine - 1e-12)
        if not moved.any():
            break
        second = second ^ moved
    return second


def regimes(growth: DataFrame, leading: str) -> DataFrame:
    """``growth(country, quarter, ...)`` with ``regime``: 'expansion' for the group of quarters with the greater mean ``leading``.

    All columns but country and quarter count alike, each scaled within its country.
    """
    names = sorted((c for c in growth.columns if c not in ("country", "quarter")), key=lambda c: c != leading)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows[names].to_numpy(float)
        spread = values.std(axis=0)
        flat = spread <= 1e-12 * np.abs(values).max(axis=0)
        second = two_groups(np.where(flat, 0.0, (values - values.mean(axis=0)) / np.where(flat, 1.0, spread)))
        lead = rows[leading].to_numpy()
        if second.any() and lead[second].mean() > lead[~second].mean():
            second = ~second
        return rows[["country", "quarter", *names]].assign(regime=np.where(second, "contraction", "expansion"))

    fields = ", ".join(f"{name} double" for name in names)
    return growth.groupBy("country").applyInPandas(run, f"country string, quarter date, {fields}, regime string")
