"""Loading all requested series at once, against a plain-Python version of the same rules."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal, InvalidOperation

from tidemark.operators.store import WarehouseStore
from tidemark.plans import ingest
from tidemark.sources.tables import Warehouse

FINAL = 4
RETRIED = {429, 500, 502, 503, 504, None}


def plain_report(wh):
    replies = {(r.request_id, r.attempt): (r.http_status, r.body) for r in wh.api_replies.collect()}
    source = {r.source_name.strip().upper(): r.source_id for r in wh.providers.collect()}
    ids = {(r.source_id, r.source_series_id): r.series_id for r in wh.series_meta.collect()}
    stored = {(r.series_id, r.observation_date) for r in wh.observations.select("series_id", "observation_date").collect()}
    out = defaultdict(lambda: {"attempts": 0, "failed": 0, "usable": False, "items": []})
    for r in wh.fetch_requests.collect():
        provider = r.source_name.strip().upper()
        row = out[provider, r.source_series_id]
        for attempt in range(1, FINAL + 1):
            status, body = replies.get((r.request_id, attempt), (None, None))
            if status not in RETRIED:
                break
        row["attempts"] += attempt
        try:
            parsed = json.loads(body) if status == 200 and body is not None else None
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            row["failed"] += 1
            continue
        if r.kind == "metadata":
            row["usable"] |= provider in source and (provider != "FRED" or bool(parsed.get("seriess")))
            continue
        for at, item in enumerate(parsed.get("observations") or []):
            date = item.get("date" if provider == "FRED" else "d")
            value = item.get("value") if provider == "FRED" else item.get(r.source_series_id, item.get("v"))
            value = value.get("v") if isinstance(value, dict) else value
            try:
                date, value = dt.date.fromisoformat(date), Decimal(str(value)).quantize(Decimal("0.000001"))
            except (TypeError, ValueError, InvalidOperation):
                continue
            if (r.range_start or date) <= date <= (r.range_end or date):
                row["items"].append((date, r.request_id, at, value))
    report = {}
    for (provider, sid), row in out.items():
        items = sorted(row["items"]) if row["usable"] else []
        dates = {i[0] for i in items}
        known = {d for d in dates if (ids.get((source.get(provider), sid)), d) in stored}
        status = "failed" if not row["usable"] else "partial" if row["failed"] else "success"
        report[provider, sid] = (status, row["attempts"], row["failed"], len(items), len(dates - known), len(known),
                                 items[-1][0] if items else None, items[-1][3] if items else None)
    return report


def test_report_store_and_log(spark, sf_dir):
    store = WarehouseStore.seeded(spark, sf_dir)
    before = store.ingestion_log().count()
    got = {tuple(r)[:2]: tuple(r)[2:] for r in ingest.bulk_ingest(spark, sf_dir, store).collect()}
    want = plain_report(Warehouse(spark, sf_dir))
    assert got == want and {r[0] for r in want.values()} >= {"success", "partial"}
    log = store.ingestion_log()
    assert log.count() > before and log.filter("status = 'running' and series_id is not null").join(
        Warehouse(spark, sf_dir).ingestion_log, "log_id", "left_anti").count() == 0
    values = lambda: {(r.series_id, r.observation_date): r.value for r in store.observations().collect()}
    once = values()
    again = {tuple(r)[:2]: tuple(r)[2:] for r in ingest.bulk_ingest(spark, sf_dir, store).collect()}
    assert values() == once
    assert all(r[4] == 0 for r in again.values()) and again.keys() == got.keys()
