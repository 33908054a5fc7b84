"""Odd payload items, replays after a stop, new providers and exact thresholds.  All payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tidemark.operators import custom, quality
from tidemark.operators.store import WarehouseStore
from tidemark.sources import payloads as P
from tidemark.sources.tables import Warehouse
from tidemark.streaming import ingest as S

PAYLOADS = ("payload_id long, source_name string, source_series_id string, kind string, range_start date, range_end date, "
            "fetched_at timestamp, http_status int, body string")


def payload(at: int, body: str, provider: str = "FRED", kind: str = "observations"):
    return at, provider, "X", kind, None, None, dt.datetime(2026, 1, at), 200, body


MIXED = '{"observations": [{"date": "2026-01-01", "value": "1.5"}, 5, {"date": "2026-01-02", "value": "2"}, null]}'


def test_one_odd_item_leaves_the_others(spark):
    df = spark.createDataFrame([payload(1, MIXED), payload(2, MIXED, "OTHER")], PAYLOADS)
    assert [(r.item_index, str(r.value)) for r in P.parse_fred_observations(df).orderBy("item_index").collect()] == [
        (0, "1.500000"), (2, "2.000000")]
    assert P.parse_all_observations(df).count() == 2
    assert "no_observations" not in {r.reason for r in P.rejects_of(P.observation_items(df)).collect()}


def test_replay_after_a_stop_counts_once(spark, tmp_path, monkeypatch):
    batches = [spark.createDataFrame([payload(i, MIXED), payload(9, MIXED)], PAYLOADS) for i in (1, 2)]
    writer = S.RevisionBatchWriter(str(tmp_path))
    writer(batches[0], 0)
    whole = writer.path
    monkeypatch.setattr(writer, "path", lambda name: 1 / 0 if name.startswith("applied_payloads/") else whole(name))
    with pytest.raises(ZeroDivisionError):  # stops between its two writes
        writer(batches[1], 1)
    monkeypatch.undo()
    writer(batches[1], 1)
    writer(batches[1], 1)
    assert {r.fetch_count for r in S.revision_summary(S.value_state(spark, str(tmp_path))).collect()} == {3}


def test_new_providers_are_stored(spark, small_dir):
    store, wh = WarehouseStore.seeded(spark, small_dir), Warehouse(spark, small_dir)
    now = dt.datetime(2026, 11, 5)
    for name in ("NEW ONE", "NEW TWO", "NEW ONE"):
        adapter = custom.json_array_adapter(name, "observations", "date", "value")
        landed = spark.createDataFrame([payload(1, MIXED, name), payload(2, "{}", name, "metadata")], PAYLOADS)
        registry = custom.ingest_custom_source(store, landed, wh.providers, adapter, now)
    ids = [r.source_id for r in registry.collect()]
    assert len(ids) == len(set(ids)) == wh.providers.count() + 2
    assert store.series().filter("source_series_id = 'X'").count() == 2


def test_half_is_no_jump_and_a_week_is_a_gap(spark):
    day = lambda d: dt.date(2026, 1, d)
    obs = spark.createDataFrame([(1, day(5), "0.6"), (1, day(9), "0.9"), (1, day(12), "1.4"), (1, day(14), "1.4")],
                                "series_id long, observation_date date, value string").selectExpr(
        "series_id", "observation_date", "cast(value as decimal(20,6)) value")
    series = spark.createDataFrame([(1, "A", "D")], "series_id long, source_series_id string, frequency string")
    fx = spark.createDataFrame([], "series_id long, observation_date date, usd_per_fx double")
    flags = quality.red_flags(obs, series, fx, day(15)).filter("flag = 'jump_over_50pct'").collect()
    assert [r.observation_date for r in flags] == [day(12)]
    assert [(r.gap_start, r.gap_end) for r in quality.series_gaps(obs, series).collect()] == [(day(5), day(9))]
