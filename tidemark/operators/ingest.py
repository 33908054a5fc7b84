"""Loading parsed payloads into the warehouse: provider lookup, series registration,
observation upserts and the per-series run log.

All steps are joins and aggregations keyed by natural keys; nothing is collected
to the driver except small run statistics (counts, touched years).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources import payloads as P

OBSERVATION_COLUMNS = ("series_id", "observation_date", "value", "quality_flag", "created_at", "updated_at")
# Order in which a later item wins: newest fetch, then highest payload id, then item position.
WINNER_ORDER = ("fetched_at", "payload_id", "item_index")
ID_HASH_SEED = 42
MAX_ID_ROUNDS = 8


def resolve_source(payloads: DataFrame, providers: DataFrame) -> DataFrame:
    """Provider lookup for every distinct landed source_name, compared exactly.

    Unknown names ('fred ' with a trailing space, say) have a NULL source_id and
    their payloads must not be loaded.
    """
    counts = (payloads.groupBy("source_name")
              .agg(F.count_distinct("payload_id").alias("payload_count")))
    return (counts.join(providers.select("source_name", "source_id"), "source_name", "left")
            .select("source_name", "source_id", "payload_count",
                    F.col("source_id").isNotNull().alias("is_known")))


def provider_ids(providers: DataFrame) -> DataFrame:
    """(provider, source_id) with the normalised provider name used by the parsers."""
    return providers.select(P.provider_name().alias("provider"), "source_id")


def incoming_series(payloads: DataFrame, providers: DataFrame) -> DataFrame:
    """Latest usable metadata per natural key (source_id, source_series_id)."""
    meta = P.parse_all_metadata(payloads).join(provider_ids(providers), "provider")
    return (meta.groupBy("source_id", "source_series_id")
            .agg(F.max_by(F.struct(*[c for c in P.METADATA_COLUMNS if c not in ("source_series_id",)]),
                          F.struct("fetched_at", "payload_id")).alias("m"))
            .select("source_id", "source_series_id", "m.*"))


def _hash_id(salt: F.Column) -> F.Column:
    h = F.xxhash64(F.col("source_id"), F.col("source_series_id"), salt)
    return F.when(h < 0, -(h + 1)).otherwise(h) % F.lit(10 ** 15) + F.lit(10 ** 9)


def assign_new_ids(new_keys: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Give each new natural key a series_id unused by the registry and by other new keys.

    The id is a hash of the natural key, so re-running gives the same ids without
    any global sequence (no single-task numbering).  Colliding keys are rehashed
    with the next salt; each round checks collisions with one join and one
    aggregation.
    """
    pending = new_keys.withColumn("salt", F.lit(0))
    resolved = None
    for _ in range(MAX_ID_ROUNDS):
        cand = pending.withColumn("series_id", _hash_id(F.col("salt")))
        taken = existing_ids.select("series_id")
        if resolved is not None:
            taken = taken.unionByName(resolved.select("series_id"))
        dup_within = (cand.groupBy("series_id").count().filter(F.col("count") > 1).select("series_id"))
        bad = (cand.join(taken, "series_id", "left_semi").select("source_id", "source_series_id")
               .unionByName(cand.join(dup_within, "series_id", "left_semi")
                            .select("source_id", "source_series_id")).distinct())
        ok = cand.join(bad, ["source_id", "source_series_id"], "left_anti")
        resolved = ok if resolved is None else resolved.unionByName(ok)
        if bad.limit(1).count() == 0:
            return resolved.drop("salt")
        pending = (pending.join(bad, ["source_id", "source_series_id"], "left_semi")
                   .withColumn("salt", F.col("salt") + 1))
    raise RuntimeError("could not assign collision-free series ids")


def register_series(series: DataFrame, incoming: DataFrame, now=None) -> tuple[DataFrame, DataFrame]:
    """Insert natural keys the registry lacks; never change existing series.

    Returns ``(registry, new_rows)``: every series with ``is_new``, and the new
    series rows in the registry's full schema (to append to the series table).
    """
    keys = ["source_id", "source_series_id"]
    new = incoming.join(series.select(*keys), keys, "left_anti")
    new = assign_new_ids(new, series.select("series_id"))
    created = F.lit(now).cast("timestamp") if now is not None else F.col("fetched_at")
    cols = []
    for field in series.schema.fields:
        name = field.name
        if name in new.columns and name != "fetched_at":
            cols.append(F.col(name).cast(field.dataType).alias(name))
        elif name in ("created_at", "updated_at", "last_updated"):
            cols.append(created.cast(field.dataType).alias(name))
        elif name == "is_active":
            cols.append(F.lit(True).alias(name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
    new_rows = new.select(*cols)
    registry = (series.select("series_id", *keys, F.lit(False).alias("is_new"))
                .unionByName(new_rows.select("series_id", *keys, F.lit(True).alias("is_new"))))
    return registry, new_rows


def batch_items(items: DataFrame, providers: DataFrame, series: DataFrame) -> DataFrame:
    """Valid parsed items (from :func:`payloads.observation_items`) joined to their series."""
    ok = P.valid_items(items).select(*P.PARSED_COLUMNS, "provider").join(provider_ids(providers), "provider")
    return ok.join(series.select("series_id", "source_id", "source_series_id"),
                   ["source_id", "source_series_id"])


def latest_per_key(items: DataFrame, *key: str) -> DataFrame:
    """The winning item per key, (series_id, observation_date) by default: latest fetch, then payload, then position.

    An aggregation with map-side partial aggregation, so a heavily polled
    series sends one partial winner per task and key rather than every item.
    ``n_items`` counts the items behind each key (their sum is the batch size);
    ``first_seen`` is the earliest fetch that carried the key.  Winners of several
    batches, which have both columns, can be put together in the same way.
    """
    key = key or ("series_id", "observation_date")
    again = "n_items" in items.columns
    return (items.groupBy(*key)
            .agg(F.max(F.struct(*WINNER_ORDER, "value")).alias("w"),
                 (F.sum("n_items") if again else F.count("*")).alias("n_items"),
                 F.min("first_seen" if again else "fetched_at").alias("first_seen"))
            .select(*key, "w.value",
                    F.col("w.fetched_at").alias("fetched_at"), "w.payload_id", "w.item_index", "n_items",
                    "first_seen"))


def merge_observations(obs: DataFrame, winners: DataFrame, run_ts=None) -> DataFrame:
    """Upsert: new keys are inserted, existing keys get the batch value.

    Existing rows keep quality_flag and created_at; value and updated_at change
    even when the value is equal.  ``run_ts`` stamps the changed rows; by default
    updated_at is the winning item's fetch time and a new row's created_at the
    first fetch that carried its key, which makes a replay of the same payloads
    (in any order or split) reproduce the table exactly.
    """
    stamp = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.col("b.fetched_at")
    first = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.col("b.first_seen")
    o = obs.select(*OBSERVATION_COLUMNS).alias("o")
    b = winners.alias("b")
    joined = o.join(b, (F.col("o.series_id") == F.col("b.series_id"))
                    & (F.col("o.observation_date") == F.col("b.observation_date")), "full_outer")
    in_batch = F.col("b.series_id").isNotNull()
    return joined.select(
        F.coalesce(F.col("o.series_id"), F.col("b.series_id")).alias("series_id"),
        F.coalesce(F.col("o.observation_date"), F.col("b.observation_date")).alias("observation_date"),
        F.when(in_batch, F.col("b.value")).otherwise(F.col("o.value")).cast("decimal(20,6)").alias("value"),
        F.col("o.quality_flag").alias("quality_flag"),
        F.coalesce(F.col("o.created_at"), first).alias("created_at"),
        F.when(in_batch, stamp).otherwise(F.col("o.updated_at")).alias("updated_at"))


def run_log(payloads: DataFrame, providers: DataFrame, series: DataFrame, items: DataFrame,
            existing_keys: DataFrame) -> DataFrame:
    """One run row per registered series named by a payload: status and record counts.

    ``items`` is the output of :func:`payloads.observation_items` (valid and
    rejected items).  failed: no usable metadata payload, or no observation
    payload that succeeded (status 200 with a parsable body); partial: some
    observation payload failed or something was rejected; success otherwise.
    """
    ids = provider_ids(providers)
    named = (payloads.select(P.provider_name().alias("provider"), "source_series_id").distinct()
             .join(ids, "provider").select("source_id", "source_series_id"))
    pl_stats = (items.groupBy("provider", "source_series_id")
                .agg(F.count_distinct(F.when(~F.col("payload_failed"), F.col("payload_id"))).alias("ok_payloads"),
                     F.count_distinct(F.when(F.col("payload_failed"), F.col("payload_id"))).alias("failed_payloads"),
                     F.count_if(F.col("reason").isNotNull()).alias("records_rejected"))
                .join(ids, "provider").drop("provider"))
    meta_ok = (P.parse_all_metadata(payloads).join(ids, "provider")
               .select("source_id", "source_series_id").distinct()
               .withColumn("has_meta", F.lit(True)))
    valid = batch_items(items, providers, series)
    keys = valid.select("series_id", "observation_date").distinct()
    marked = keys.join(existing_keys.withColumn("present", F.lit(True)),
                       ["series_id", "observation_date"], "left")
    key_stats = (marked.groupBy("series_id")
                 .agg(F.count_if(F.col("present").isNull()).alias("records_inserted"),
                      F.count_if(F.col("present").isNotNull()).alias("records_updated")))
    fetched = valid.groupBy("series_id").agg(F.count("*").alias("records_fetched"))
    names = providers.select("source_id", "source_name")
    zero = F.lit(0).cast("bigint")
    rows = (named.join(series.select("series_id", "source_id", "source_series_id"),
                       ["source_id", "source_series_id"])
            .join(pl_stats, ["source_id", "source_series_id"], "left")
            .join(meta_ok, ["source_id", "source_series_id"], "left")
            .join(fetched, "series_id", "left")
            .join(key_stats, "series_id", "left")
            .join(names, "source_id", "left"))
    rejected = F.coalesce(F.col("records_rejected"), zero)
    status = (F.when(F.col("has_meta").isNull() | (F.coalesce(F.col("ok_payloads"), zero) == 0), "failed")
              .when((F.coalesce(F.col("failed_payloads"), zero) > 0) | (rejected > 0), "partial")
              .otherwise("success"))
    return rows.select("source_name", "source_series_id", "series_id", status.alias("status"),
                       F.coalesce(F.col("records_fetched"), zero).alias("records_fetched"),
                       F.coalesce(F.col("records_inserted"), zero).alias("records_inserted"),
                       F.coalesce(F.col("records_updated"), zero).alias("records_updated"),
                       rejected.alias("records_rejected"))


def bulk_report(answers: DataFrame, usable: DataFrame, items: DataFrame, existing: DataFrame) -> DataFrame:
    """How loading went for every requested series: ``provider, source_series_id``, status, attempts and record counts.

    ``answers(provider, source_series_id, attempts, succeeded)`` has a row per request,
    ``usable(provider, source_series_id)`` the series with usable metadata, ``items`` what is
    to be stored, as :func:`batch_items` returns it, and ``existing`` the keys stored before.
    """
    key, date = ["provider", "source_series_id"], ["series_id", "observation_date"]
    asked = answers.groupBy(*key).agg(F.sum("attempts").alias("attempts"), F.count_if(~F.col("succeeded")).alias("failed_requests"))
    stored = latest_per_key(items).join(existing.select(*date, F.lit(True).alias("known")), date, "left")
    counts = stored.groupBy("series_id").agg(
        F.sum("n_items").alias("records_fetched"), F.count_if(F.col("known").isNull()).alias("records_inserted"),
        F.count_if("known").alias("records_updated"), F.max("observation_date").alias("last_date"),
        F.max_by("value", "observation_date").alias("last_value"))
    counts = counts.join(items.select("series_id", *key).distinct(), "series_id").drop("series_id")
    status = F.when(F.col("usable").isNull(), "failed").when(F.col("failed_requests") > 0, "partial").otherwise("success")
    return (asked.join(usable.select(*key, F.lit(True).alias("usable")).distinct(), key, "left").join(counts, key, "left")
            .select(*key, status.alias("status"), "attempts", "failed_requests",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("records_fetched", "records_inserted", "records_updated")],
                    "last_date", "last_value"))


def opened_runs(payloads: DataFrame, providers: DataFrame, series: DataFrame) -> DataFrame:
    """A run that has just begun for each registered series that ``payloads`` name, without counts."""
    named = (payloads.select(P.provider_name().alias("provider"), "source_series_id").distinct()
             .join(provider_ids(providers), "provider").drop("provider"))
    counts = [F.lit(None).cast("bigint").alias(f"records_{what}") for what in ("fetched", "inserted", "updated")]
    return (series.select("series_id", "source_id", "source_series_id").join(named, ["source_id", "source_series_id"])
            .select("series_id", "source_id", F.lit("running").alias("status"), *counts))


def log_rows(run: DataFrame, started: dt.datetime, ended: dt.datetime | None, log_schema) -> DataFrame:
    """Run rows in the ingestion_log schema (one row per series, series_count 1); ``ended`` is None while they run.

    The id follows from series and start, so a run has the same one when it is closed.
    """
    log_id = F.pmod(F.xxhash64(F.lit(started.isoformat()), F.col("series_id")), F.lit(10 ** 15))
    values = {
        "log_id": log_id, "source_id": F.col("source_id"), "series_id": F.col("series_id"),
        "series_count": F.lit(1), "ingestion_start": F.lit(started),
        "ingestion_end": F.lit(ended), "records_fetched": F.col("records_fetched"),
        "records_inserted": F.col("records_inserted"), "records_updated": F.col("records_updated"),
        "status": F.col("status"),
        "error_message": F.when(F.col("status") == "failed", F.lit("no usable metadata or observations")),
        "created_at": F.lit(started),
    }
    return run.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in log_schema.fields])


def ingestion_history(log: DataFrame, n: int = 10) -> DataFrame:
    """The latest ``n`` successful runs with durations, plus success count and latest end."""
    ok = log.filter((F.col("status") == "success") & F.col("ingestion_end").isNotNull())
    totals = ok.agg(F.count("*").alias("success_count"),
                    F.max("ingestion_end").alias("latest_success_end"))
    top = ok.orderBy(F.col("ingestion_end").desc(), F.col("log_id").desc()).limit(n)
    dur = F.unix_micros(F.col("ingestion_end")) - F.unix_micros(F.col("ingestion_start"))
    from tidemark.operators.quality import attach_totals
    return (attach_totals(top, totals)
            .select("log_id", "source_id", "series_id", "ingestion_start", "ingestion_end",
                    (dur / 1e6).alias("duration_seconds"), "records_fetched", "success_count",
                    "latest_success_end"))


def failing_series(log: DataFrame, series: DataFrame) -> DataFrame:
    """Series whose latest run did not succeed, with that run and the length of the failing streak.

    A run that was never closed counts as failed.  Bulk runs name no series and are left out.
    """
    succeeded = F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")) == "success"
    runs = log.filter(F.col("series_id").isNotNull()).withColumn("place", F.struct("ingestion_start", "log_id"))
    successes = runs.filter(succeeded).groupBy("series_id").agg(F.max("place").alias("success"))
    since = (runs.join(successes, "series_id", "left")
             .filter(F.col("success").isNull() | (F.col("place") > F.col("success")))
             .groupBy("series_id")
             .agg(F.max_by(F.struct("log_id", "status", "ingestion_start", "error_message"), "place").alias("last"),
                  F.count("*").alias("failures_in_row"), F.max("success.ingestion_start").alias("last_success_start")))
    return (since.join(series.select("series_id", "source_series_id"), "series_id", "left")
            .select("series_id", "source_series_id", "last.*", "failures_in_row", "last_success_start"))
