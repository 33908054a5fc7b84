"""Ingestion jobs: parse landed payloads, register series, upsert observations,
log runs, store and export the fact table."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ingest as ops
from tidemark.operators import quality
from tidemark.operators.custom import ProviderAdapter
from tidemark.operators.custom import ingest_custom_source as register_and_upsert
from tidemark.operators.storage import export_series as export_op
from tidemark.operators.revisions import known_at_month_ends, observation_versions, warehouse_disagreements
from tidemark.operators.storage import stage, write_partitioned
from tidemark.operators.storage import write_observations as write_op
from tidemark.operators.store import WarehouseStore
from tidemark.plans.common import REPORT_AS_OF
from tidemark.session import shared_dir
from tidemark.sources import fetch
from tidemark.sources import payloads as P
from tidemark.sources.tables import Warehouse

log = logging.getLogger(__name__)


def parse_fred_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated decimal observations from landed FRED observation payloads."""
    return P.parse_fred_observations(Warehouse(spark, base_dir).payloads)


def parse_valet_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated decimal observations from landed Valet observation payloads (three item forms)."""
    return P.parse_valet_observations(Warehouse(spark, base_dir).payloads)


def parse_fred_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series metadata from landed FRED metadata payloads."""
    return P.parse_fred_metadata(Warehouse(spark, base_dir).payloads)


def parse_valet_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series metadata from landed Valet metadata payloads."""
    return P.parse_valet_metadata(Warehouse(spark, base_dir).payloads)


def infer_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units label derived from each Valet series' native id."""
    wh = Warehouse(spark, base_dir)
    valet = wh.providers.filter(F.col("source_name") == P.VALET).select("source_id")
    return (wh.series_meta.join(valet, "source_id", "left_semi")
            .select("series_id", "source_series_id",
                    P.infer_units(F.col("source_series_id")).alias("inferred_units")))


def ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every dropped observation payload or item to a quarantine table, with its reason, and return it."""
    return stage(P.ingest_rejects(Warehouse(spark, base_dir).payloads), "quarantine")


def resolve_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider registry lookup for every landed provider name."""
    wh = Warehouse(spark, base_dir)
    return ops.resolve_source(wh.payloads, wh.providers)


def register_series(spark: SparkSession, base_dir: str, store: WarehouseStore | None = None) -> DataFrame:
    """Register series seen in metadata payloads; return every series with its id.

    New series are appended to the store's series table, so running the job
    again on the same payloads registers nothing new.
    """
    wh = Warehouse(spark, base_dir)
    store = store or WarehouseStore.seeded(spark, base_dir, facts=False)
    incoming = ops.incoming_series(wh.payloads, wh.providers)
    registry, new_rows = ops.register_series(store.series(), incoming)
    new_rows = stage(new_rows, "new-series")
    store.append_series(new_rows)
    return stage(registry, "registry")


def upsert_observations(spark: SparkSession, base_dir: str, store: WarehouseStore | None = None) -> DataFrame:
    """Merge every parsed observation into the warehouse; the latest fetch wins."""
    wh = Warehouse(spark, base_dir)
    store = store or WarehouseStore.seeded(spark, base_dir)
    items = ops.batch_items(P.observation_items(wh.payloads), wh.providers, store.series())
    store.upsert(ops.latest_per_key(items))  # logs the batch input count
    return store.observations()


def daily_ingest_run(spark: SparkSession, base_dir: str, store: WarehouseStore | None = None,
                     payloads: DataFrame | None = None) -> DataFrame:
    """The daily update job; returns the per-series run log.

    Steps: register unknown series; log a run per series as running; drop re-landed
    payload copies; quarantine rejected payloads and items; merge the latest item per key
    into the observation table (rewriting only touched years); close the runs with their
    end, status and counts.  A job that is stopped leaves its runs open.  Changed rows are stamped with their item's fetch time, so a
    replay of the same payloads leaves the warehouse as it was.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    wh = Warehouse(spark, base_dir)
    store = store or WarehouseStore.seeded(spark, base_dir)
    landed = payloads if payloads is not None else wh.payloads
    providers = wh.providers

    incoming = ops.incoming_series(landed, providers)
    _, new_rows = ops.register_series(store.series(), incoming)
    store.append_series(stage(new_rows, "new-series"))
    series = store.series()
    log_schema = store.ingestion_log().schema
    store.append_log(ops.log_rows(ops.opened_runs(landed, providers, series), started, None, log_schema))

    # One parse of every observation payload, staged: rejects, run counts and the
    # upsert all read it.
    parsed = stage(P.observation_items(landed), "parsed-items")
    store.quarantine(P.rejects_of(parsed), started)

    items = ops.batch_items(parsed, providers, series)
    # Only the years the batch touches can hold its keys: read just those partitions.
    years = [r[0] for r in items.select(F.year("observation_date")).distinct().collect()]
    existing = store.observations(years).select("series_id", "observation_date")
    run = stage(ops.run_log(landed, providers, series, parsed, existing), "run-log")
    store.upsert(ops.latest_per_key(items))

    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    with_source = run.join(series.select("series_id", "source_id"), "series_id")
    store.append_log(ops.log_rows(with_source, started, ended, log_schema))
    return run


def daily_update_with_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the upsert, then count active series per freshness status on the merged table."""
    wh = Warehouse(spark, base_dir)
    failed_steps = 0
    store = WarehouseStore.seeded(spark, base_dir)
    try:
        upsert_observations(spark, base_dir, store)
    except Exception:  # the report still runs on the last good table, as the scheduled script does
        failed_steps += 1
        log.exception("upsert step failed")
    log.info("daily update finished with %d failed step(s)", failed_steps)
    dash = quality.data_quality_dashboard(store.observations(), store.series(), wh.providers, REPORT_AS_OF)
    return quality.freshness_summary(dash)


def ingestion_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten latest successful runs, with success count and latest end."""
    return ops.ingestion_history(Warehouse(spark, base_dir).ingestion_log, 10)


def fetch_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch every listed request, land the responses and return them.

    The client retries and paces as it does against the live APIs, but reads the
    providers' recorded replies.  Pass requests to :func:`tidemark.sources.fetch.fetch_payloads`
    without ``recorded_at`` to call the APIs.
    """
    return stage(_fetched(Warehouse(spark, base_dir)), "landed-payloads")


def _fetched(wh: Warehouse, **options) -> DataFrame:
    known = wh.providers.select(P.provider_name().alias("provider"), "base_url")
    requests = wh.fetch_requests.withColumn("provider", P.provider_name()).join(known, "provider", "left")
    requests = requests.withColumn("url", fetch.request_url(*[F.col(c) for c in (
        "source_name", "base_url", "source_series_id", "kind", "range_start", "range_end")]))
    limits = {r.provider: r.rate_limit_per_minute for r in wh.providers.select(
        P.provider_name().alias("provider"), "rate_limit_per_minute").collect() if r.rate_limit_per_minute}  # one row per provider
    return fetch.fetch_payloads(fetch.with_replies(requests, wh.api_replies), rate_limits=limits,
                                recorded_at=dt.datetime.combine(REPORT_AS_OF, dt.time()), **options)


def bulk_ingest(spark: SparkSession, base_dir: str, store: WarehouseStore | None = None) -> DataFrame:
    """Load all requested series in one go; returns how it went for each.

    Every answer lands before any is parsed.  Series with usable metadata are registered if
    they are new, and their observations merged: on equal dates the request with the greater
    id wins.  Runs are logged when they start, those of new series once they have an id, and
    closed at the end.  Series that stay unknown have no id to log a run under.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    wh = Warehouse(spark, base_dir)
    store = store or WarehouseStore.seeded(spark, base_dir)
    log_schema = store.ingestion_log().schema
    asked = ops.opened_runs(wh.fetch_requests, wh.providers, store.series())
    store.append_log(ops.log_rows(stage(asked, "runs"), started, None, log_schema))

    landed = stage(_fetched(wh, with_attempts=True), "landed-payloads")
    # From here on answers are told apart, and ordered, by their requests.
    answers = landed.withColumn("payload_id", F.col("request_id")).withColumn("fetched_at", F.lit(started))
    incoming = stage(ops.incoming_series(answers, wh.providers), "incoming-series")
    _, new_rows = ops.register_series(store.series(), incoming)
    new_rows = stage(new_rows, "new-series")
    store.append_series(new_rows)
    store.append_log(ops.log_rows(ops.opened_runs(wh.fetch_requests, wh.providers, new_rows), started, None, log_schema))

    series = store.series()
    usable = series.join(incoming.select("source_id", "source_series_id"), ["source_id", "source_series_id"], "left_semi")
    items = stage(ops.batch_items(P.observation_items(answers), wh.providers, usable), "parsed-items")
    requests = answers.select(P.provider_name().alias("provider"), "source_series_id", "attempts",
                              ((F.col("http_status") == 200) & P.is_json_object(F.col("body"))).alias("succeeded"))
    named = incoming.join(ops.provider_ids(wh.providers), "source_id")
    report = stage(ops.bulk_report(requests.withColumn("succeeded", F.coalesce("succeeded", F.lit(False))), named, items,
                                   store.observations().select("series_id", "observation_date")), "bulk-report")
    store.upsert(ops.latest_per_key(items))

    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ids = series.join(ops.provider_ids(wh.providers), "source_id").select("provider", "source_series_id", "series_id", "source_id")
    store.append_log(ops.log_rows(report.join(ids, ["provider", "source_series_id"]), started, ended, log_schema))
    return report.withColumnRenamed("provider", "source_name")


def ingest_custom_source(spark: SparkSession, base_dir: str, adapter: ProviderAdapter, payloads: DataFrame,
                         store: WarehouseStore | None = None) -> DataFrame:
    """Ingest ``payloads`` of a provider that only ``adapter`` knows; returns its observations in the warehouse.

    The provider and its series are registered if they are new; the upsert is that of all providers.
    """
    store = store or WarehouseStore.seeded(spark, base_dir)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    registry = register_and_upsert(store, payloads, Warehouse(spark, base_dir).providers, adapter, now)
    src = registry.filter(P.provider_name() == adapter.provider).select("source_id")
    ids = store.series().join(src, "source_id", "left_semi").select("series_id")
    return store.observations().join(ids, "series_id", "left_semi")


def ingest_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the warehouse trails the newest landed observation of each series."""
    wh = Warehouse(spark, base_dir)
    items = P.valid_items(P.observation_items(wh.payloads))
    return quality.ingest_lag(items, wh.observations, wh.series_meta, wh.providers)


def write_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the fact table by year (sorted by key) and read it back."""
    path = f"{shared_dir(spark, 'observations')}/observations"
    obs = Warehouse(spark, base_dir).observations
    return write_op(obs, path).select(*ops.OBSERVATION_COLUMNS, F.col("year").cast("int"))


def export_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one date-ordered CSV per series and return its summary statistics."""
    wh = Warehouse(spark, base_dir)
    path = f"{shared_dir(spark, 'exports')}/series_csv"
    return export_op(wh.observations, wh.series_meta, path)


def ingestion_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series whose latest ingestion run failed or never finished."""
    wh = Warehouse(spark, base_dir)
    return ops.failing_series(wh.ingestion_log, wh.series_meta)


def observation_vintages(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the revision history of every observation, from all landed payloads."""
    wh = Warehouse(spark, base_dir)
    items = ops.batch_items(P.observation_items(wh.payloads.filter(P.provider_name().isin(P.FRED, P.VALET))),
                            wh.providers, wh.series_meta)
    path = target or f"{shared_dir(spark, 'vintages')}/observation_vintages"
    versions = observation_versions(items)
    write_partitioned(versions.withColumn("year", F.year("observation_date")), path, "year", ("series_id", "observation_date"))
    return spark.read.parquet(path).select(*versions.columns)


def real_time_panel(spark: SparkSession, base_dir: str, first: dt.date = dt.date(2025, 1, 1),
                    last: dt.date = dt.date(2026, 10, 31)) -> DataFrame:
    """The newest value of every series as an analyst knew it at each month's end, free of later revisions."""
    return known_at_month_ends(observation_vintages(spark, base_dir), first, last)


def reconcile_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations that are missing, different or withdrawn, going by what the providers last delivered."""
    wh = Warehouse(spark, base_dir)
    own = wh.payloads.filter(P.provider_name().isin(P.FRED, P.VALET))
    items = stage(ops.batch_items(P.observation_items(own), wh.providers, wh.series_meta)
                  .select("series_id", "payload_id", "fetched_at", "item_index", "observation_date", "value"), "delivered")
    ranges = own.select("payload_id", "range_start", "range_end").distinct()
    deliveries = items.select("series_id", "payload_id", "fetched_at").distinct().join(ranges, "payload_id")
    return warehouse_disagreements(wh.observations, items, deliveries)


# Expected-result SQL (DuckDB dialect) used by the tests to check the jobs above.

PARSE_FRED_OBSERVATIONS_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payload_id) AS rn
                          FROM payloads WHERE kind = 'observations') WHERE rn = 1),
ok AS (SELECT * FROM p
       WHERE upper(trim(source_name)) = 'FRED' AND http_status = 200 AND body IS NOT NULL
         AND json_valid(body) AND json_type(body) = 'OBJECT'
         AND json_type(json_extract(body, '$.observations')) = 'ARRAY'),
a AS (SELECT payload_id, source_series_id, fetched_at, range_start, range_end,
             CAST(json_extract(body, '$.observations') AS JSON[]) AS arr FROM ok),
i AS (SELECT payload_id, source_series_id, fetched_at, range_start, range_end,
             generate_subscripts(arr, 1) - 1 AS item_index, unnest(arr) AS item FROM a),
v AS (SELECT *, json_extract_string(item, '$.date') AS d, json_extract_string(item, '$.value') AS raw,
             try_cast(json_extract_string(item, '$.date') AS DATE) AS dd FROM i)
SELECT payload_id, CAST(item_index AS INTEGER) AS item_index, source_series_id, fetched_at,
  dd AS observation_date, CAST(raw AS DECIMAL(20,6)) AS value
FROM v
WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dd IS NOT NULL
  AND raw IS NOT NULL AND raw <> '.' AND try_cast(raw AS DECIMAL(20,6)) IS NOT NULL
  AND (range_start IS NULL OR dd >= range_start) AND (range_end IS NULL OR dd <= range_end)"""

PARSE_VALET_OBSERVATIONS_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payload_id) AS rn
                          FROM payloads WHERE kind = 'observations') WHERE rn = 1),
ok AS (SELECT * FROM p
       WHERE upper(trim(source_name)) = 'VALET' AND http_status = 200 AND body IS NOT NULL
         AND json_valid(body) AND json_type(body) = 'OBJECT'
         AND json_type(json_extract(body, '$.observations')) = 'ARRAY'),
a AS (SELECT payload_id, source_series_id, fetched_at, range_start, range_end,
             CAST(json_extract(body, '$.observations') AS JSON[]) AS arr FROM ok),
i AS (SELECT payload_id, source_series_id, fetched_at, range_start, range_end,
             generate_subscripts(arr, 1) - 1 AS item_index, unnest(arr) AS item FROM a),
k AS (SELECT *, '$."' || source_series_id || '"' AS key_path FROM i),
v AS (SELECT *,
        json_extract_string(item, '$.d') AS d,
        CASE WHEN json_exists(item, key_path) THEN
               CASE WHEN json_type(json_extract(item, key_path)) = 'OBJECT'
                    THEN json_extract_string(json_extract(item, key_path), '$.v')
                    ELSE json_extract_string(item, key_path) END
             ELSE json_extract_string(item, '$.v') END AS raw,
        try_cast(json_extract_string(item, '$.d') AS DATE) AS dd
      FROM k)
SELECT payload_id, CAST(item_index AS INTEGER) AS item_index, source_series_id, fetched_at,
  dd AS observation_date, CAST(raw AS DECIMAL(20,6)) AS value
FROM v
WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dd IS NOT NULL
  AND raw IS NOT NULL AND try_cast(raw AS DECIMAL(20,6)) IS NOT NULL
  AND (range_start IS NULL OR dd >= range_start) AND (range_end IS NULL OR dd <= range_end)"""

INGEST_REJECTS_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payload_id) AS rn
                          FROM payloads WHERE kind = 'observations') WHERE rn = 1),
q AS (SELECT *, upper(trim(source_name)) AS prov,
        CASE WHEN http_status <> 200 THEN 'http_error'
             WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
             WHEN json_type(json_extract(body, '$.observations')) IS DISTINCT FROM 'ARRAY'
               OR json_array_length(json_extract(body, '$.observations')) = 0 THEN 'no_observations'
        END AS preason
      FROM p),
pl AS (SELECT payload_id, CAST(NULL AS INTEGER) AS item_index, prov AS source_name, source_series_id,
              preason AS reason FROM q WHERE preason IS NOT NULL),
a AS (SELECT payload_id, prov, source_series_id, range_start, range_end,
             CAST(json_extract(body, '$.observations') AS JSON[]) AS arr FROM q WHERE preason IS NULL),
i AS (SELECT payload_id, prov, source_series_id, range_start, range_end,
             generate_subscripts(arr, 1) - 1 AS item_index, unnest(arr) AS item FROM a),
k AS (SELECT *, '$."' || source_series_id || '"' AS key_path FROM i),
v AS (SELECT *,
        CASE WHEN prov = 'FRED' THEN json_extract_string(item, '$.date')
             ELSE json_extract_string(item, '$.d') END AS d,
        CASE WHEN prov = 'FRED' THEN json_extract_string(item, '$.value')
             WHEN json_exists(item, key_path) THEN
               CASE WHEN json_type(json_extract(item, key_path)) = 'OBJECT'
                    THEN json_extract_string(json_extract(item, key_path), '$.v')
                    ELSE json_extract_string(item, key_path) END
             ELSE json_extract_string(item, '$.v') END AS raw
      FROM k),
r AS (SELECT payload_id, CAST(item_index AS INTEGER) AS item_index, prov AS source_name, source_series_id,
        CASE WHEN d IS NULL THEN 'missing_date'
             WHEN NOT regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_cast(d AS DATE) IS NULL
               THEN 'bad_date'
             WHEN raw IS NULL OR (prov = 'FRED' AND raw = '.') THEN 'missing_value'
             WHEN try_cast(raw AS DECIMAL(20,6)) IS NULL THEN 'non_numeric'
             WHEN (range_start IS NOT NULL AND try_cast(d AS DATE) < range_start)
               OR (range_end IS NOT NULL AND try_cast(d AS DATE) > range_end) THEN 'out_of_range'
        END AS reason
      FROM v)
SELECT * FROM pl
UNION ALL
SELECT * FROM r WHERE reason IS NOT NULL"""

UPSERT_OBSERVATIONS_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payload_id) AS rn
                          FROM payloads WHERE kind = 'observations') WHERE rn = 1),
q AS (SELECT *, upper(trim(source_name)) AS prov FROM p
      WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(json_extract(body, '$.observations')) = 'ARRAY'),
a AS (SELECT payload_id, prov, source_series_id, fetched_at, range_start, range_end,
             CAST(json_extract(body, '$.observations') AS JSON[]) AS arr FROM q),
i AS (SELECT payload_id, prov, source_series_id, fetched_at, range_start, range_end,
             generate_subscripts(arr, 1) - 1 AS item_index, unnest(arr) AS item FROM a),
k AS (SELECT *, '$."' || source_series_id || '"' AS key_path FROM i),
v AS (SELECT *,
        CASE WHEN prov = 'FRED' THEN json_extract_string(item, '$.date')
             ELSE json_extract_string(item, '$.d') END AS d,
        CASE WHEN prov = 'FRED' THEN json_extract_string(item, '$.value')
             WHEN json_exists(item, key_path) THEN
               CASE WHEN json_type(json_extract(item, key_path)) = 'OBJECT'
                    THEN json_extract_string(json_extract(item, key_path), '$.v')
                    ELSE json_extract_string(item, key_path) END
             ELSE json_extract_string(item, '$.v') END AS raw
      FROM k),
ok AS (SELECT payload_id, item_index, prov, source_series_id, fetched_at, CAST(d AS DATE) AS observation_date,
              CAST(raw AS DECIMAL(20,6)) AS value
       FROM v
       WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(d AS DATE) IS NOT NULL
         AND raw IS NOT NULL AND NOT (prov = 'FRED' AND raw = '.') AND try_cast(raw AS DECIMAL(20,6)) IS NOT NULL
         AND (range_start IS NULL OR try_cast(d AS DATE) >= range_start)
         AND (range_end IS NULL OR try_cast(d AS DATE) <= range_end)),
b AS (SELECT s.series_id, ok.* FROM ok
      JOIN providers pr ON upper(trim(pr.source_name)) = ok.prov
      JOIN series_meta s ON s.source_id = pr.source_id AND s.source_series_id = ok.source_series_id),
w AS (SELECT * FROM (SELECT b.*, row_number() OVER (PARTITION BY series_id, observation_date
                                                    ORDER BY fetched_at DESC, payload_id DESC, item_index DESC) AS r,
                            min(fetched_at) OVER (PARTITION BY series_id, observation_date) AS first_seen
                     FROM b) WHERE r = 1)
SELECT coalesce(o.series_id, w.series_id) AS series_id,
  coalesce(o.observation_date, w.observation_date) AS observation_date,
  CASE WHEN w.series_id IS NOT NULL THEN w.value ELSE o.value END AS value,
  o.quality_flag,
  coalesce(o.created_at, w.first_seen) AS created_at,
  CASE WHEN w.series_id IS NOT NULL THEN w.fetched_at ELSE o.updated_at END AS updated_at
FROM observations o FULL OUTER JOIN w
  ON o.series_id = w.series_id AND o.observation_date = w.observation_date"""

PARSE_FRED_METADATA_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payload_id) AS rn
                          FROM payloads WHERE kind = 'metadata') WHERE rn = 1),
ok AS (SELECT * FROM p
       WHERE upper(trim(source_name)) = 'FRED' AND http_status = 200 AND body IS NOT NULL
         AND json_valid(body) AND json_type(body) = 'OBJECT'
         AND json_type(json_extract(body, '$.seriess')) = 'ARRAY'
         AND json_array_length(json_extract(body, '$.seriess')) > 0
         AND json_type(json_extract(body, '$.seriess[0]')) = 'OBJECT')
SELECT payload_id, source_series_id, fetched_at,
  json_extract_string(body, '$.seriess[0].title') AS series_name,
  json_extract_string(body, '$.seriess[0].notes') AS series_description,
  json_extract_string(body, '$.seriess[0].frequency_short') AS frequency,
  json_extract_string(body, '$.seriess[0].units') AS units,
  json_extract_string(body, '$.seriess[0].seasonal_adjustment_short') AS seasonal_adjustment,
  'USA' AS geography
FROM ok"""

PARSE_VALET_METADATA_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payload_id) AS rn
                          FROM payloads WHERE kind = 'metadata') WHERE rn = 1),
ok AS (SELECT * FROM p
       WHERE upper(trim(source_name)) = 'VALET' AND http_status = 200 AND body IS NOT NULL
         AND json_valid(body) AND json_type(body) = 'OBJECT'),
x AS (SELECT *, json_extract(body, '$.seriesDetail."' || source_series_id || '"') AS info,
             upper(source_series_id) AS u FROM ok)
SELECT payload_id, source_series_id, fetched_at,
  coalesce(json_extract_string(info, '$.label'), source_series_id) AS series_name,
  json_extract_string(info, '$.description') AS series_description,
  CASE lower(coalesce(json_extract_string(info, '$.frequency'), 'daily'))
       WHEN 'daily' THEN 'D' WHEN 'business' THEN 'B' WHEN 'weekly' THEN 'W' WHEN 'monthly' THEN 'M'
       WHEN 'quarterly' THEN 'Q' WHEN 'annual' THEN 'A' ELSE 'D' END AS frequency,
  CASE WHEN u LIKE 'FX%' AND length(u) >= 8 THEN substr(u, 6, 3) || ' per ' || substr(u, 3, 3)
       WHEN u LIKE 'FX%' THEN 'Exchange rate'
       WHEN u LIKE 'V12253%' OR u LIKE '%RATE%' THEN 'Percent' END AS units,
  CAST(NULL AS VARCHAR) AS seasonal_adjustment, 'CAN' AS geography
FROM x"""

INFER_UNITS_SQL = """
SELECT s.series_id, s.source_series_id,
  CASE WHEN upper(s.source_series_id) LIKE 'FX%' AND length(s.source_series_id) >= 8
         THEN substr(upper(s.source_series_id), 6, 3) || ' per ' || substr(upper(s.source_series_id), 3, 3)
       WHEN upper(s.source_series_id) LIKE 'FX%' THEN 'Exchange rate'
       WHEN upper(s.source_series_id) LIKE 'V12253%' OR upper(s.source_series_id) LIKE '%RATE%' THEN 'Percent'
  END AS inferred_units
FROM series_meta s JOIN providers p ON p.source_id = s.source_id
WHERE p.source_name = 'VALET'"""

RESOLVE_SOURCE_SQL = """
SELECT l.source_name, p.source_id, count(DISTINCT l.payload_id) AS payload_count,
  p.source_id IS NOT NULL AS is_known
FROM payloads l LEFT JOIN providers p ON p.source_name = l.source_name
GROUP BY l.source_name, p.source_id"""

INGESTION_HISTORY_SQL = """
WITH ok AS (SELECT * FROM ingestion_log WHERE status = 'success' AND ingestion_end IS NOT NULL)
SELECT log_id, source_id, series_id, ingestion_start, ingestion_end,
  epoch_us(ingestion_end) / 1e6 - epoch_us(ingestion_start) / 1e6 AS duration_seconds, records_fetched,
  (SELECT count(*) FROM ok) AS success_count, (SELECT max(ingestion_end) FROM ok) AS latest_success_end
FROM ok ORDER BY ingestion_end DESC, log_id DESC LIMIT 10"""

WRITE_OBSERVATIONS_SQL = """
SELECT series_id, observation_date, value, quality_flag, created_at, updated_at,
  CAST(year(observation_date) AS INTEGER) AS year
FROM observations"""

EXPORT_SERIES_SQL = """
SELECT s.series_id, s.source_series_id, count(*) AS n_rows, count(o.value) AS n_values,
  avg(CAST(o.value AS DOUBLE)) AS mean_value, stddev_samp(CAST(o.value AS DOUBLE)) AS stddev_value,
  min(CAST(o.value AS DOUBLE)) AS min_value, max(CAST(o.value AS DOUBLE)) AS max_value,
  min(o.observation_date) AS first_date, max(o.observation_date) AS last_date
FROM observations o JOIN series_meta s ON s.series_id = o.series_id
GROUP BY s.series_id, s.source_series_id"""


def _daily_report_sql() -> str:
    from tidemark.plans.quality import FRESHNESS_SUMMARY_SQL
    merged = "WITH merged AS (" + UPSERT_OBSERVATIONS_SQL + "),\n"
    body = FRESHNESS_SUMMARY_SQL.replace("FROM observations GROUP BY series_id", "FROM merged GROUP BY series_id")
    assert body.startswith("WITH ")
    return merged + body[len("WITH "):]


DAILY_UPDATE_WITH_REPORT_SQL = _daily_report_sql()


# Valid observation items of both providers, as a WITH list ending in ``ok``.
VALID_ITEMS_CTE = UPSERT_OBSERVATIONS_SQL[:UPSERT_OBSERVATIONS_SQL.index("b AS (SELECT s.series_id")].rstrip().rstrip(",")

INGEST_LAG_SQL = VALID_ITEMS_CTE + """,
landed AS (SELECT pr.source_id, ok.source_series_id, max(ok.observation_date) AS landed_latest,
                  max(ok.fetched_at) AS last_fetched_at
           FROM ok JOIN providers pr ON upper(trim(pr.source_name)) = ok.prov
           GROUP BY pr.source_id, ok.source_series_id),
stored AS (SELECT series_id, max(observation_date) AS warehouse_latest FROM observations GROUP BY series_id)
SELECT s.series_id, s.source_series_id, l.landed_latest, st.warehouse_latest, l.last_fetched_at,
  CAST(date_diff('day', st.warehouse_latest, l.landed_latest) AS INTEGER) AS lag_days
FROM series_meta s JOIN landed l ON l.source_id = s.source_id AND l.source_series_id = s.source_series_id
LEFT JOIN stored st ON st.series_id = s.series_id"""

DAILY_INGEST_RUN_SQL = (
    "WITH rej AS (SELECT * FROM (" + INGEST_REJECTS_SQL + ")),\n"
    "fm AS (SELECT 'FRED' AS prov, source_series_id FROM (" + PARSE_FRED_METADATA_SQL + ")),\n"
    "vm AS (SELECT 'VALET' AS prov, source_series_id FROM (" + PARSE_VALET_METADATA_SQL + ")),\n"
    "items AS (SELECT * FROM (" + VALID_ITEMS_CTE + "\nSELECT * FROM ok)),\n" + """
meta AS (SELECT DISTINCT prov, source_series_id FROM (SELECT * FROM fm UNION ALL SELECT * FROM vm)),
pl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payload_id) AS rn
                      FROM payloads WHERE kind = 'observations') WHERE rn = 1),
plstat AS (
  SELECT prov, source_series_id,
    count(DISTINCT payload_id) FILTER (WHERE NOT failed) AS ok_payloads,
    count(DISTINCT payload_id) FILTER (WHERE failed) AS failed_payloads
  FROM (SELECT payload_id, source_series_id, upper(trim(source_name)) AS prov,
               CASE WHEN http_status <> 200 OR body IS NULL THEN true
                    WHEN NOT json_valid(body) THEN true
                    ELSE json_type(body) <> 'OBJECT' END AS failed
        FROM pl)
  GROUP BY prov, source_series_id),
named AS (SELECT DISTINCT upper(trim(source_name)) AS prov, source_series_id FROM payloads),
ser AS (SELECT s.series_id, s.source_series_id, pr.source_name, upper(trim(pr.source_name)) AS prov
        FROM series_meta s JOIN providers pr ON pr.source_id = s.source_id),
vi AS (SELECT ser.series_id, i.observation_date FROM items i
       JOIN ser ON ser.prov = i.prov AND ser.source_series_id = i.source_series_id),
fetched AS (SELECT series_id, count(*) AS n FROM vi GROUP BY series_id),
keys AS (SELECT DISTINCT series_id, observation_date FROM vi),
present AS (SELECT DISTINCT series_id, observation_date FROM observations),
kstat AS (SELECT k.series_id, count(*) FILTER (WHERE p.series_id IS NULL) AS ins,
                 count(*) FILTER (WHERE p.series_id IS NOT NULL) AS upd
          FROM keys k LEFT JOIN present p ON p.series_id = k.series_id AND p.observation_date = k.observation_date
          GROUP BY k.series_id),
rstat AS (SELECT source_name AS prov, source_series_id, count(*) AS n FROM rej GROUP BY 1, 2)
SELECT ser.source_name, ser.source_series_id, ser.series_id,
  CASE WHEN m.prov IS NULL OR coalesce(ps.ok_payloads, 0) = 0 THEN 'failed'
       WHEN coalesce(ps.failed_payloads, 0) > 0 OR coalesce(r.n, 0) > 0 THEN 'partial'
       ELSE 'success' END AS status,
  coalesce(f.n, 0) AS records_fetched, coalesce(k.ins, 0) AS records_inserted,
  coalesce(k.upd, 0) AS records_updated, coalesce(r.n, 0) AS records_rejected
FROM named n JOIN ser ON ser.prov = n.prov AND ser.source_series_id = n.source_series_id
LEFT JOIN meta m ON m.prov = ser.prov AND m.source_series_id = ser.source_series_id
LEFT JOIN plstat ps ON ps.prov = ser.prov AND ps.source_series_id = ser.source_series_id
LEFT JOIN rstat r ON r.prov = ser.prov AND r.source_series_id = ser.source_series_id
LEFT JOIN fetched f ON f.series_id = ser.series_id
LEFT JOIN kstat k ON k.series_id = ser.series_id""")

INGESTION_ALERTS_SQL = """
WITH r AS (SELECT *, regexp_full_match(status, '(?i)\\s*success\\s*') AS ok FROM ingestion_log WHERE series_id IS NOT NULL),
n AS (SELECT *, row_number() OVER w AS back, sum(CAST(ok AS INT)) OVER w AS successes,
             max(ingestion_start) FILTER (WHERE ok) OVER (PARTITION BY series_id) AS last_success_start
      FROM r WINDOW w AS (PARTITION BY series_id ORDER BY ingestion_start DESC, log_id DESC)),
c AS (SELECT series_id, count(*) AS failures_in_row FROM n WHERE successes = 0 GROUP BY series_id)
SELECT n.series_id, s.source_series_id, n.log_id, n.status, n.ingestion_start, n.error_message, c.failures_in_row,
  n.last_success_start
FROM n JOIN c ON c.series_id = n.series_id LEFT JOIN series_meta s ON s.series_id = n.series_id
WHERE n.back = 1"""

OBSERVATION_VINTAGES_SQL = VALID_ITEMS_CTE + """,
b AS (SELECT s.series_id, ok.* FROM ok JOIN providers pr ON upper(trim(pr.source_name)) = ok.prov
      JOIN series_meta s ON s.source_id = pr.source_id AND s.source_series_id = ok.source_series_id),
f AS (SELECT series_id, observation_date, fetched_at, last(value ORDER BY payload_id, item_index) AS value
      FROM b GROUP BY ALL),
c AS (SELECT *, lag(value) OVER (PARTITION BY series_id, observation_date ORDER BY fetched_at) AS before FROM f)
SELECT series_id, observation_date, CAST(row_number() OVER w AS INTEGER) AS version, value, fetched_at AS valid_from,
  lead(fetched_at) OVER w AS valid_to
FROM c WHERE before IS NULL OR before <> value
WINDOW w AS (PARTITION BY series_id, observation_date ORDER BY fetched_at)"""

REAL_TIME_PANEL_SQL = "WITH v AS (" + OBSERVATION_VINTAGES_SQL + """),
t AS (SELECT last_day(month) AS month_end FROM range(DATE '2025-01-01', DATE '2026-11-01', INTERVAL 1 MONTH) r(month)),
k AS (SELECT t.month_end, v.* FROM t JOIN v ON v.valid_from < t.month_end + 1 AND coalesce(v.valid_to >= t.month_end + 1, true)),
n AS (SELECT month_end, series_id, max(observation_date) AS observation_date, arg_max(value, observation_date) AS known_value
      FROM k GROUP BY ALL)
SELECT n.*, y.value AS year_ago_value, l.value AS latest_value
FROM n JOIN v l ON l.series_id = n.series_id AND l.observation_date = n.observation_date AND l.valid_to IS NULL
LEFT JOIN k y ON y.month_end = n.month_end AND y.series_id = n.series_id AND y.observation_date = n.observation_date - INTERVAL 1 YEAR"""

RECONCILE_SOURCE_SQL = """
WITH i AS (SELECT 'FRED' AS provider, * FROM (""" + PARSE_FRED_OBSERVATIONS_SQL + """)
           UNION ALL SELECT 'VALET', * FROM (""" + PARSE_VALET_OBSERVATIONS_SQL + """)),
s AS (SELECT s.series_id, i.* FROM i JOIN providers p ON upper(trim(p.source_name)) = i.provider
      JOIN series_meta s ON s.source_id = p.source_id AND s.source_series_id = i.source_series_id),
d AS (SELECT DISTINCT s.series_id, s.payload_id, s.fetched_at, p.range_start, p.range_end
      FROM s JOIN payloads p ON p.payload_id = s.payload_id),
k AS (SELECT series_id, observation_date FROM s UNION SELECT series_id, observation_date FROM observations),
c AS (SELECT k.series_id, k.observation_date, arg_max(d.payload_id, (d.fetched_at, d.payload_id)) AS payload_id
      FROM k JOIN d ON d.series_id = k.series_id AND k.observation_date >= coalesce(d.range_start, DATE '0001-01-01')
        AND k.observation_date <= coalesce(d.range_end, DATE '9999-12-31') GROUP BY 1, 2),
v AS (SELECT c.series_id, c.observation_date, arg_max(s.value, s.item_index) AS source_value
      FROM c LEFT JOIN s ON s.series_id = c.series_id AND s.payload_id = c.payload_id AND s.observation_date = c.observation_date
      GROUP BY 1, 2),
r AS (SELECT v.*, o.value AS warehouse_value, o.series_id IS NOT NULL AS stored
      FROM v LEFT JOIN observations o ON o.series_id = v.series_id AND o.observation_date = v.observation_date)
SELECT DISTINCT series_id, observation_date,
  CASE WHEN source_value IS NULL THEN 'withdrawn' WHEN stored THEN 'different' ELSE 'missing' END AS issue,
  warehouse_value, source_value
FROM r WHERE source_value IS DISTINCT FROM warehouse_value"""
