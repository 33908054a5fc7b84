"""Streaming jobs: after restarts, replays and re-landed copies the result equals the batch job."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.plans import ingest as ingest_plans
from tidemark.plans import streams
from tidemark.sources import payloads as P
from tidemark.sources.tables import Warehouse
from tidemark.streaming import ingest as S


def _land_in_parts(payloads, landing, parts):
    """Land the payloads in ``parts`` separate writes (each write adds files)."""
    bucket = F.pmod(F.xxhash64("payload_id"), F.lit(parts))
    for i in range(parts):
        S.land_payloads(payloads.filter(bucket == i), landing, files=2)


def test_stream_ingest_equals_batch_upsert_across_restart(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    root = tempfile.mkdtemp(prefix="stream-root-")
    landing = tempfile.mkdtemp(prefix="landing-")
    S.seed_stream_tables(spark, root, wh.series_meta, wh.observations)
    payloads = wh.payloads
    bucket = F.pmod(F.xxhash64("payload_id"), F.lit(2))
    # First half lands and is applied; then the stream stops.
    _land_in_parts(payloads.filter(bucket == 0), landing, 2)
    streams.stream_ingest_payloads(spark, small_dir, landing=landing, root=root, max_files_per_trigger=1)
    # The rest lands, plus a re-landed copy of some payloads; the stream resumes from its checkpoint.
    _land_in_parts(payloads.filter(bucket == 1), landing, 2)
    S.land_payloads(payloads.filter(bucket == 0).limit(50), landing, files=1)
    got = streams.stream_ingest_payloads(spark, small_dir, landing=landing, root=root, max_files_per_trigger=2)

    want = ingest_plans.upsert_observations(spark, small_dir)
    cols = ["series_id", "observation_date", "value", "quality_flag", "created_at", "updated_at"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == \
        sorted(tuple(r) for r in want.select(*cols).collect())

    rollup = spark.read.parquet(f"{root}/monthly_rollup").drop("year")
    from tidemark.operators.rollups import macro_monthly_summary
    full = macro_monthly_summary(got)
    key = ["series_id", "month"]
    assert rollup.count() == full.count()
    diff = rollup.join(full, key, "full_outer").filter(
        F.abs(rollup.avg_value - full.avg_value) > 1e-9)
    assert diff.count() == 0


def test_revision_summary_stream_equals_batch(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    landing = tempfile.mkdtemp(prefix="landing-")
    _land_in_parts(wh.payloads, landing, 3)
    S.land_payloads(wh.payloads.limit(40), landing, files=1)  # re-landed copies count once
    got = streams.stream_revision_summary(spark, small_dir, landing=landing,
                                          root=tempfile.mkdtemp(prefix="rev-"), max_files_per_trigger=2)
    from tidemark.sources import payloads as P
    items = P.parse_all_observations(wh.payloads)
    key = F.struct("fetched_at", "payload_id", "item_index")
    want = (items.groupBy("source_series_id", "observation_date")
            .agg(F.count("*").alias("fetch_count"), F.count_distinct("value").alias("distinct_values"),
                 F.min_by("value", key).alias("first_value"), F.max_by("value", key).alias("last_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at")))
    cols = want.columns
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.collect())


def test_any_landing_order_builds_the_same_warehouse(spark, small_dir):
    payloads = Warehouse(spark, small_dir).payloads
    meta, rest = payloads.filter("kind = 'metadata'"), payloads.filter("kind <> 'metadata'")
    results = []
    for parts in ([meta, rest], [rest.filter("payload_id % 2 = 0"), meta.filter("payload_id % 3 <> 0"), rest, meta]):
        landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="new-")
        S.create_stream_tables(spark, root)
        for part in parts:  # each part lands after the stream has stopped, and repeats some payloads
            S.land_payloads(part, landing, files=1)
            got = streams.stream_new_series(spark, small_dir, landing=landing, root=root)
        results.append(sorted(map(tuple, got.collect())))
    assert results[0] and results[0] == results[1]


def test_items_wait_for_their_series_and_survive_a_replay(spark, tmp_path):
    def payload(payload_id, kind, body, fetched):
        return (payload_id, "FRED", "NEW1", kind, None, None, dt.datetime(2025, 1, fetched), 200, body)

    # Provider replies made up for this test.
    values = lambda x: '{"observations": [{"date": "2025-01-01", "value": "%s"}, {"date": "2025-01-02", "value": "3"}]}' % x
    schema = "payload_id long, source_name string, source_series_id string, kind string, range_start date, range_end date, " \
             "fetched_at timestamp, http_status int, body string"
    batch = lambda *rows: spark.createDataFrame(list(rows), schema)
    root = str(tmp_path)
    S.create_stream_tables(spark, root)
    writer = S.IngestBatchWriter(root, spark.createDataFrame([(1, "FRED")], "source_id long, source_name string"))
    early, later = batch(payload(1, "observations", values("1.5"), 3)), batch(payload(2, "observations", values("1.0"), 2))
    writer(early, 0)
    writer(early, 0)
    writer(later, 1)
    assert S.observations(spark, root).count() == 0
    assert [(r.source_series_id, r.n_items) for r in S.awaited_series(spark, root).collect()] == [("NEW1", 4)]

    named = batch(payload(3, "metadata", '{"seriess": [{"id": "NEW1", "title": "New"}]}', 4))
    merge, S.IngestBatchWriter.merge = S.IngestBatchWriter.merge, stopped_after(S.IngestBatchWriter.merge)
    try:
        with pytest.raises(KeyboardInterrupt):  # the stream stops between its writes
            writer(named, 2)
    finally:
        S.IngestBatchWriter.merge = merge
    writer(named, 2)
    got = {(r.observation_date.day, float(r.value)) for r in S.observations(spark, root).collect()}
    assert got == {(1, 1.5), (2, 3.0)}
    assert S.awaited_series(spark, root).count() == 0
    assert spark.read.parquet(f"{root}/series_meta").count() == 1


def test_a_batch_takes_each_new_payload_once_and_leaves_bodies_in_place(spark, tmp_path):
    # Provider replies made up for this test; the second one landed twice, the third was applied before.
    body = '{"observations": [{"date": "2025-01-01", "value": "2"}, {"date": "2025-01-02", "value": "none"}]}'
    rows = [(i, "FRED", "NEW1", "observations", None, None, dt.datetime(2025, 1, 3), 200, body) for i in (1, 2, 2, 3)]
    batch = spark.createDataFrame(rows, S.PAYLOAD_SCHEMA.simpleString().replace("timestamp_ntz", "timestamp"))
    fresh, heads = S.new_payloads(batch, spark.createDataFrame([(3,), (9,)], "payload_id long"))
    assert sorted(r.payload_id for r in fresh.collect()) == [1, 2]
    assert sorted((r.payload_id, r.body) for r in heads.collect()) == [(1, None), (2, None)]
    plan = P.observation_items(fresh, unique=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # of the payload that landed twice

    root = str(tmp_path)
    S.create_stream_tables(spark, root)
    S.IngestBatchWriter(root, spark.createDataFrame([(1, "FRED")], "source_id long, source_name string"))(batch, 0)
    rejects = spark.read.parquet(f"{root}/quarantine").collect()
    assert sorted((r.payload_id, r.item_index, r.source_name, r.source_series_id, r.reason) for r in rejects) == \
        [(i, 1, "FRED", "NEW1", "non_numeric") for i in (1, 2, 3)]
    assert [r.n_items for r in S.awaited_series(spark, root).collect()] == [3]


def test_a_batch_of_new_payloads_is_read_once(spark, tmp_path):
    # Provider replies made up for this test.
    body = '{"observations": [{"date": "2025-01-01", "value": "2"}]}'
    rows = [(i, "FRED", "NEW1", "observations", None, None, dt.datetime(2025, 1, 3), 200, body) for i in (1, 2, 3)]
    S.land_payloads(spark.createDataFrame(rows, S.PAYLOAD_SCHEMA.simpleString().replace("timestamp_ntz", "timestamp")), str(tmp_path))
    fresh, heads = S.new_payloads(spark.read.parquet(str(tmp_path)), spark.createDataFrame([(9,)], "payload_id long"))
    assert sorted(r.payload_id for r in fresh.collect()) == sorted(r.payload_id for r in heads.collect()) == [1, 2, 3]
    assert fresh._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_only_full_dates_are_dates(spark):
    texts = ["2025-01-31", "2025-02-31", "2025-1-031", "2025-01-1 ", " 2025-01-1", "2025-01-1T", "0000-01-01", "0001-01-01",
             "+2025-01-1", "-202-01-01", "2025/01/01", "20250101", "2025-01-01T00:00:00", "12025-01-1", "", "epoch"]
    body = '{"observations": [%s]}' % ", ".join('{"date": "%s", "value": "1"}' % t for t in texts)  # made up for this test
    row = [(1, "FRED", "NEW1", "observations", None, None, dt.datetime(2025, 1, 3), 200, body)]
    items = P.observation_items(spark.createDataFrame(row, S.PAYLOAD_SCHEMA.simpleString().replace("timestamp_ntz", "timestamp")))
    valid = {texts[r.item_index] for r in items.filter("reason IS NULL").select("item_index").collect()}
    assert valid == {"2025-01-31", "0001-01-01", "0000-01-01"}
    text = F.col("text")
    by_pattern = spark.createDataFrame([(t,) for t in texts], "text string").filter(
        (F.length(text) == 10) & F.try_to_date(text, "yyyy-MM-dd").isNotNull())
    assert valid == {r.text for r in by_pattern.collect()}


def stopped_after(merge):
    def run(*args):
        merge(*args)
        raise KeyboardInterrupt
    return run
