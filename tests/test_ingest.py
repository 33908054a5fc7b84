"""Payload parsing, rejects, registration and upserts on small hand-built payloads.

All payload bodies, ids and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tidemark.operators import ingest as ops
from tidemark.operators.custom import json_array_adapter
from tidemark.operators.store import WarehouseStore
from tidemark.plans import ingest
from tidemark.sources import payloads as P

PAYLOAD_SCHEMA = ("payload_id bigint, source_name string, source_series_id string, kind string, "
                  "range_start date, range_end date, fetched_at timestamp, http_status int, body string")
T0 = dt.datetime(2026, 1, 5, 12, 0, 0)
T1 = dt.datetime(2026, 1, 6, 12, 0, 0)

VALET_BODY = ('{"observations":['
              '{"d":"2020-01-02","FXEURCAD":{"v":"1.45"}},'
              '{"d":"2020-01-03","FXEURCAD":1.46},'
              '{"d":"2020-01-06","v":"1.47"},'
              '{"FXEURCAD":{"v":"1.50"}},'
              '{"d":"2026-02-31","FXEURCAD":{"v":"1.51"}},'
              '{"d":"2020-01-07","FXEURCAD":null,"v":"1.52"},'
              '{"d":"2020-01-08","FXEURCAD":{"v":"n/a"}},'
              '{"d":"2020-01-08","FXEURCAD":{"v":"1.53"}},'
              '{"d":"2019-12-31","FXEURCAD":{"v":"1.54"}}]}')
FRED_BODY = ('{"observations":[{"realtime_start":"x","date":"2020-01-01","value":"1.5"},'
             '{"date":"2020-02-01","value":"."},{"date":"2020-03-01","value":"1.1234567"}]}')


def _payloads(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_valet_three_forms_and_dirty_items(spark):
    rows = [(1, "VALET", "FXEURCAD", "observations", dt.date(2020, 1, 1), None, T0, 200, VALET_BODY),
            (1, "VALET", "FXEURCAD", "observations", dt.date(2020, 1, 1), None, T0, 200, VALET_BODY)]
    df = _payloads(spark, rows)
    got = sorted((r.item_index, str(r.observation_date), r.value)
                 for r in P.parse_valet_observations(df).collect())
    assert got == [(0, "2020-01-02", Decimal("1.450000")), (1, "2020-01-03", Decimal("1.460000")),
                   (2, "2020-01-06", Decimal("1.470000")), (7, "2020-01-08", Decimal("1.530000"))]
    reasons = {r.item_index: r.reason for r in P.ingest_rejects(df).collect()}
    assert reasons == {3: "missing_date", 4: "bad_date", 5: "missing_value", 6: "non_numeric",
                       8: "out_of_range"}


def test_fred_missing_marker_and_rounding(spark):
    df = _payloads(spark, [(7, "fred ", "DGS10", "observations", None, None, T0, 200, FRED_BODY)])
    got = sorted((r.item_index, r.value) for r in P.parse_fred_observations(df).collect())
    assert got == [(0, Decimal("1.500000")), (2, Decimal("1.123457"))]


def test_payload_level_rejects(spark):
    rows = [(1, "FRED", "A", "observations", None, None, T0, 429, None),
            (2, "FRED", "A", "observations", None, None, T0, 200, '{"observations":[{"date"'),
            (3, "VALET", "B", "observations", None, None, T0, 200, '{"observations":[]}'),
            (4, "VALET", "B", "observations", None, None, T0, 200, '{"error":"none"}')]
    got = {r.payload_id: r.reason for r in P.ingest_rejects(_payloads(spark, rows)).collect()}
    assert got == {1: "http_error", 2: "bad_json", 3: "no_observations", 4: "no_observations"}


def test_metadata_parsers(spark):
    rows = [(1, "FRED", "GDP", "metadata", None, None, T0, 200,
             '{"seriess":[{"id":"GDP","title":"Output","notes":"Text","frequency_short":"Q",'
             '"units":"Index","seasonal_adjustment_short":"SA"}]}'),
            (2, "FRED", "X", "metadata", None, None, T0, 200, '{"seriess":[]}'),
            (3, "VALET", "FXEURCAD", "metadata", None, None, T0, 200,
             '{"seriesDetail":{"FXEURCAD":{"label":"EUR/CAD","description":"d","frequency":"MONTHLY"}}}'),
            (4, "VALET", "V122530", "metadata", None, None, T0, 200, '{"terms":{}}'),
            (5, "VALET", "FXGBPCAD", "metadata", None, None, T0, 200,
             '{"seriesDetail":{"FXGBPCAD":{"label":"GBP","frequency":"irregular"}}}')]
    df = _payloads(spark, rows)
    fred = P.parse_fred_metadata(df).collect()
    assert [(r.series_name, r.frequency, r.seasonal_adjustment, r.geography) for r in fred] == \
        [("Output", "Q", "SA", "USA")]
    valet = {r.source_series_id: (r.series_name, r.frequency, r.units)
             for r in P.parse_valet_metadata(df).collect()}
    assert valet == {"FXEURCAD": ("EUR/CAD", "M", "CAD per EUR"),
                     "V122530": ("V122530", "D", "Percent"),
                     "FXGBPCAD": ("GBP", "D", "CAD per GBP")}


def test_latest_item_wins_and_upsert_is_idempotent(spark):
    items = spark.createDataFrame(
        [(1, dt.date(2020, 1, 2), Decimal("1.0"), T0, 10, 0),
         (1, dt.date(2020, 1, 2), Decimal("2.0"), T1, 11, 0),
         (1, dt.date(2020, 1, 2), Decimal("3.0"), T1, 11, 1),
         (2, dt.date(2020, 1, 3), Decimal("5.0"), T0, 12, 0)],
        "series_id bigint, observation_date date, value decimal(20,6), fetched_at timestamp, "
        "payload_id bigint, item_index int")
    winners = ops.latest_per_key(items)
    obs = spark.createDataFrame(
        [(1, dt.date(2020, 1, 2), Decimal("9.0"), "revised", T0, T0),
         (3, dt.date(2020, 1, 1), None, None, T0, T0)],
        "series_id bigint, observation_date date, value decimal(20,6), quality_flag string, "
        "created_at timestamp, updated_at timestamp")
    once = ops.merge_observations(obs, winners)
    twice = ops.merge_observations(once, winners)
    first = sorted(tuple(r) for r in once.collect())
    assert first == sorted(tuple(r) for r in twice.collect())
    by_key = {(r.series_id, r.observation_date): r for r in once.collect()}
    assert by_key[(1, dt.date(2020, 1, 2))].value == Decimal("3.0")
    assert by_key[(1, dt.date(2020, 1, 2))].quality_flag == "revised"
    assert by_key[(2, dt.date(2020, 1, 3))].quality_flag is None
    assert by_key[(3, dt.date(2020, 1, 1))].value is None


def test_register_series_adds_only_missing_keys(spark):
    series = spark.createDataFrame([(5, 1, "GDP", "Output")],
                                   "series_id bigint, source_id bigint, source_series_id string, series_name string")
    incoming = spark.createDataFrame(
        [(1, "GDP", "Other", T0), (1, "NEW", "New one", T0), (2, "GDP", "Valet GDP", T0)],
        "source_id bigint, source_series_id string, series_name string, fetched_at timestamp")
    registry, new_rows = ops.register_series(series, incoming)
    reg = {(r.source_id, r.source_series_id): (r.series_id, r.is_new) for r in registry.collect()}
    assert reg[(1, "GDP")] == (5, False)
    assert reg[(1, "NEW")][1] and reg[(2, "GDP")][1]
    ids = [v[0] for v in reg.values()]
    assert len(set(ids)) == len(ids)
    again, more = ops.register_series(series.unionByName(new_rows.select(*series.columns)), incoming)
    assert more.count() == 0
    assert {(r.source_id, r.source_series_id): r.series_id for r in again.collect()} == \
        {k: v[0] for k, v in reg.items()}


def _python_parse(rows):
    """Straightforward per-payload parse of the observation rules, for comparison."""
    import json
    import re
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
    seen, kept, rejected = set(), set(), {}
    for r in rows:
        if r.kind != "observations" or r.payload_id in seen:
            continue
        seen.add(r.payload_id)
        prov = (r.source_name or "").strip().upper()
        if r.http_status != 200:
            rejected[(r.payload_id, None)] = "http_error"
            continue
        try:
            body = json.loads(r.body) if r.body is not None else None
        except ValueError:
            body = None
        if not isinstance(body, dict):
            rejected[(r.payload_id, None)] = "bad_json"
            continue
        arr = body.get("observations")
        if not isinstance(arr, list) or not arr:
            rejected[(r.payload_id, None)] = "no_observations"
            continue
        for i, item in enumerate(arr):
            if prov == "FRED":
                d, raw = item.get("date"), item.get("value")
                missing = raw is None or raw == "."
            else:
                sid = r.source_series_id
                if sid in item:
                    inner = item[sid]
                    raw = inner.get("v") if isinstance(inner, dict) else inner
                else:
                    raw = item.get("v")
                d = item.get("d")
                missing = raw is None
            if d is None:
                rejected[(r.payload_id, i)] = "missing_date"
                continue
            try:
                day = dt.date.fromisoformat(d) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", str(d)) else None
            except ValueError:
                day = None
            if day is None:
                rejected[(r.payload_id, i)] = "bad_date"
                continue
            if missing:
                rejected[(r.payload_id, i)] = "missing_value"
                continue
            try:
                value = Decimal(str(raw).strip()).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
                if not value.is_finite():
                    raise InvalidOperation
            except (InvalidOperation, ValueError):
                rejected[(r.payload_id, i)] = "non_numeric"
                continue
            if (r.range_start and day < r.range_start) or (r.range_end and day > r.range_end):
                rejected[(r.payload_id, i)] = "out_of_range"
                continue
            kept.add((r.payload_id, i, day, value))
    return kept, rejected


def test_parsers_match_plain_python_on_landed_payloads(spark, sf_dir):
    from tidemark.sources.tables import Warehouse
    payloads = Warehouse(spark, sf_dir).payloads
    want_kept, want_rejected = _python_parse(payloads.collect())
    got_kept = {(r.payload_id, r.item_index, r.observation_date, r.value)
                for r in P.parse_fred_observations(payloads).unionByName(P.parse_valet_observations(payloads)).collect()}
    got_rejected = {(r.payload_id, r.item_index): r.reason for r in P.ingest_rejects(payloads).collect()}
    assert got_kept == want_kept
    assert got_rejected == want_rejected


def test_daily_run_replay_leaves_warehouse_unchanged(spark, small_dir):
    store = WarehouseStore.seeded(spark, small_dir)
    first = {r.series_id: r for r in ingest.daily_ingest_run(spark, small_dir, store=store).collect()}
    after_first = sorted(tuple(r) for r in store.observations().collect())
    series_after_first = store.series().count()
    second = {r.series_id: r for r in ingest.daily_ingest_run(spark, small_dir, store=store).collect()}
    assert sorted(tuple(r) for r in store.observations().collect()) == after_first
    assert store.series().count() == series_after_first
    assert all(r.records_inserted == 0 for r in second.values())
    assert {k: (v.records_fetched, v.status) for k, v in first.items()} == \
        {k: (v.records_fetched, v.status) for k, v in second.items()}
    assert store.quarantined().count() > 0
    assert store.ingestion_log().filter("status <> 'running'").count() >= 2 * len(first)


def test_a_stopped_run_stays_open_in_the_log(spark, small_dir, monkeypatch):
    store = WarehouseStore.seeded(spark, small_dir)
    before = store.ingestion_log().count()

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(WarehouseStore, "upsert", stop)
        ingest.daily_ingest_run(spark, small_dir, store=store)
    log = store.ingestion_log()
    opened = log.filter("ingestion_end is null and ingestion_start > timestamp'2026-12-01'")
    assert {r.status for r in opened.collect()} == {"running"}
    alerts = ops.failing_series(log, store.series())
    assert alerts.join(opened.select("log_id"), "log_id").count() == opened.count() == log.count() - before > 0

    n_open = opened.count()
    run = ingest.daily_ingest_run(spark, small_dir, store=store)
    closed = store.ingestion_log().filter("ingestion_end is not null and ingestion_start > timestamp'2026-12-01'")
    assert closed.count() == run.count() == n_open
    assert store.ingestion_log().count() == before + 2 * n_open


def test_custom_provider_keeps_good_items_beside_odd_ones(spark):
    # A provider reply made up for this test.
    body = '{"rows": [{"day": "2025-01-01", "x": "1.5"}, 5, null, {"day": "2025-01-02", "x": "n/a"}, {"day": "2025-01-03", "x": 2}]}'
    payloads = spark.createDataFrame([(1, " new", "A", "observations", None, None, dt.datetime(2025, 1, 4), 200, body)],
                                     "payload_id long, source_name string, source_series_id string, kind string, range_start date, "
                                     "range_end date, fetched_at timestamp, http_status int, body string")
    items = json_array_adapter("New", "rows", "day", "x").observations(payloads).collect()
    assert [(r.item_index, r.observation_date.day, float(r.value)) for r in items] == [(0, 1, 1.5), (4, 3, 2.0)]
