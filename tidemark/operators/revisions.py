"""Revision history of observations: what was known about a date, and when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def observation_versions(items: DataFrame) -> DataFrame:
    """One row per version of an observation, with the time span in which it was the latest known.

    ``items(series_id, observation_date, value, fetched_at, payload_id, item_index)`` may come in
    any order.  Fetches that repeat the value before them prolong its version; a value that
    returns after another is a new version.  The last version of a date has no ``valid_to``.
    """
    fetched = (items.groupBy("series_id", "observation_date", "fetched_at")
               .agg(F.max_by("value", F.struct("payload_id", "item_index")).alias("value")))
    history = Window.partitionBy("series_id", "observation_date").orderBy("fetched_at")
    changed = (fetched.withColumn("before", F.lag("value").over(history))
               .filter(F.col("before").isNull() | (F.col("value") != F.col("before"))))
    return changed.select("series_id", "observation_date", F.row_number().over(history).cast("int").alias("version"), "value",
                          F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(history).alias("valid_to"))


def known_at_month_ends(versions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What a reader knew of each series at the end of every month from ``first`` to ``last``.

    ``versions`` are those of :func:`observation_versions`.  One row per month end and series
    with anything known by then: the newest date, its value and that of a year before as they
    stood, and what the newest date's value has become since.  A date stays known from its
    first fetch on, so only first fetches are spread over the months, never every version.
    """
    fetched_by = F.greatest(F.last_day(F.col("valid_from").cast("date")), F.last_day(F.lit(first)))
    newest = (versions.filter("version = 1").groupBy("series_id", fetched_by.alias("since"))
              .agg(F.max("observation_date").alias("newest")).filter(F.col("since") <= F.last_day(F.lit(last))))
    months = F.sequence(F.trunc("since", "month"), F.lit(last), F.expr("interval 1 month"))
    known = (newest.select("series_id", "newest", F.explode(months).alias("month"))
             .groupBy(F.last_day("month").alias("month_end"), "series_id").agg(F.max("newest").alias("newest")))
    asked = known.select("*", F.explode(F.array("newest", F.add_months("newest", -12))).alias("observation_date"))
    midnight = F.date_add("month_end", 1).cast("timestamp")
    stood = (F.col("valid_from") < midnight) & (F.col("valid_to").isNull() | (F.col("valid_to") >= midnight))
    now = F.col("observation_date") == F.col("newest")
    return (asked.join(versions, ["series_id", "observation_date"]).groupBy("month_end", "series_id", "newest")
            .agg(F.max(F.when(now & stood, F.col("value"))).alias("known_value"),
                 F.max(F.when(~now & stood, F.col("value"))).alias("year_ago_value"),
                 F.max(F.when(now & F.col("valid_to").isNull(), F.col("value"))).alias("latest_value"))
            .withColumnRenamed("newest", "observation_date"))


def deciding_deliveries(dates: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``dates(series_id, observation_date)`` with the latest delivery that covers each, where there is one.

    ``deliveries(series_id, payload_id, fetched_at, range_start, range_end)``; an open bound is null.
    Deliveries are not compared with every date: one that covers a whole month counts for the
    month, and only the days at its ends are listed one by one.
    """
    span = dates.groupBy("series_id").agg(F.min("observation_date").alias("low"), F.max("observation_date").alias("high"))
    covered = (deliveries.join(span, "series_id")
               .select("series_id", F.struct("fetched_at", "payload_id").alias("delivery"),
                       F.greatest(F.coalesce("range_start", "low"), F.trunc("low", "month")).alias("start"),
                       F.least(F.coalesce("range_end", "high"), F.last_day("high")).alias("end"))
               .filter("start <= end"))
    month = F.col("month")
    by_month = covered.select("*", F.explode(F.sequence(F.trunc("start", "month"), "end", F.expr("interval 1 month"))).alias("month"))
    whole = (F.col("start") <= month) & (F.last_day(month) <= F.col("end"))
    months = by_month.filter(whole).groupBy("series_id", "month").agg(F.max("delivery").alias("of_month"))
    days = (by_month.filter(~whole)
            .select("series_id", "delivery", F.explode(F.sequence(F.greatest("start", month), F.least("end", F.last_day(month))))
                    .alias("observation_date"))
            .groupBy("series_id", "observation_date").agg(F.max("delivery").alias("of_day")))
    return (dates.withColumn("month", F.trunc("observation_date", "month").cast("date"))
            .join(months, ["series_id", "month"], "left").join(days, ["series_id", "observation_date"], "left")
            .select("series_id", "observation_date", F.greatest("of_month", "of_day").alias("delivery"))
            .filter("delivery is not null"))


def warehouse_disagreements(obs: DataFrame, items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Where ``obs`` differs from what the latest delivery covering a date says.

    ``missing``: delivered but not stored; ``different``: stored with another value, or none;
    ``withdrawn``: stored, but the latest delivery no longer has it.  Dates that no delivery
    covers are left out.
    """
    key = ["series_id", "observation_date"]
    stored = obs.groupBy(*key).agg(F.first("value").alias("warehouse_value"))
    decided = deciding_deliveries(items.select(*key).unionByName(stored.select(*key)).distinct(), deliveries)
    delivered = items.groupBy(*key, "payload_id").agg(F.max_by("value", "item_index").alias("source_value"))
    both = (decided.select(*key, "delivery.payload_id").join(delivered, [*key, "payload_id"], "left")
            .join(stored.withColumn("stored", F.lit(True)), key, "left"))
    issue = (F.when(F.col("source_value").isNull(), "withdrawn").when(F.col("stored"), "different").otherwise("missing"))
    return (both.filter(~F.col("source_value").eqNullSafe(F.col("warehouse_value")))
            .select(*key, issue.alias("issue"), "warehouse_value", "source_value"))
