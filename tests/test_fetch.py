"""Fetching with an injected transport: retries, failures as rows, URLs per provider."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.sources import fetch


def test_fetch_retries_and_lands_failures(spark):
    series = spark.createDataFrame([(1, "DGS10"), (1, "BROKEN"), (2, "FXEURCAD")],
                                   "source_id bigint, source_series_id string")
    providers = spark.createDataFrame(
        [(1, "FRED", "https://fred.example.org/", 120), (2, "VALET", "https://valet.example.org", 30)],
        "source_id bigint, source_name string, base_url string, rate_limit_per_minute int")
    requests = fetch.build_requests(series, providers, dt.date(2024, 1, 1), dt.date(2024, 1, 31),
                                    kinds=("observations",))
    urls = {r.source_series_id: r.url for r in requests.collect()}
    assert urls["DGS10"] == ("https://fred.example.org/series/observations?series_id=DGS10"
                             "&observation_start=2024-01-01&observation_end=2024-01-31&file_type=json")
    assert urls["FXEURCAD"] == ("https://valet.example.org/observations/FXEURCAD/json"
                                "?start_date=2024-01-01&end_date=2024-01-31")

    def transport(url):
        # Made-up responses: a server that always fails for one series.
        if "BROKEN" in url:
            return 503, None
        return 200, '{"observations":[]}'

    landed = fetch.fetch_payloads(requests, transport=transport, rate_limits={"FRED": 60000, "VALET": 60000},
                                  tasks_per_provider=2).collect()
    status = {r.source_series_id: (r.http_status, r.body) for r in landed}
    assert status["DGS10"] == (200, '{"observations":[]}')
    assert status["FXEURCAD"] == (200, '{"observations":[]}')
    assert status["BROKEN"] == (503, None)
    assert len({r.payload_id for r in landed}) == 3


def test_retry_stops_on_success():
    calls = []

    def transport(url):
        calls.append(url)
        return (429, None) if len(calls) == 1 else (200, "{}")

    assert fetch.retrying(transport, sleep=lambda s: None)("u") == (200, "{}")
    assert len(calls) == 2


def test_every_attempt_waits_its_turn_and_lost_connections_are_retried():
    calls, turns = [], []

    def transport(url):
        calls.append(url)
        return (fetch.NO_ANSWER, None) if len(calls) < 3 else (200, "{}")

    assert fetch.retrying(transport, sleep=lambda s: None)("u", lambda: turns.append(len(calls))) == (200, "{}")
    assert turns == [0, 1, 2]


def test_recorded_replies_are_retried_in_turn_and_paced(spark):
    # Made-up replies: the first request succeeds at its second attempt, the second gets no answer at all.
    requests = spark.createDataFrame(
        [(1, "FRED", "A", "metadata", None, None, "u"), (2, "fred ", "B", "metadata", None, None, "u")],
        "request_id long, source_name string, source_series_id string, kind string, range_start date, range_end date, url string")
    replies = spark.createDataFrame([(1, 1, 503, None), (1, 2, 200, "{}"), (1, 2, 200, "{}"), (1, 3, 200, "late"), (1, 9, 200, "never")],
                                    "request_id long, attempt int, http_status int, body string")
    start = dt.datetime(2026, 1, 1)
    landed = fetch.fetch_payloads(fetch.with_replies(requests, replies), rate_limits={"FRED": 6}, tasks_per_provider=1,
                                  recorded_at=start)
    got = {r.source_series_id: (r.http_status, r.body, (r.fetched_at - start).total_seconds()) for r in landed.collect()}
    # Ten seconds between attempts, whichever request they belong to.
    assert got == {"A": (200, "{}", 10.0), "B": (fetch.NO_ANSWER, None, 50.0)}


def test_open_ranges_leave_the_bound_out(spark):
    row = spark.range(1).select(*[fetch.request_url(F.lit(p), F.lit("https://x.example.org"), F.lit("S"), F.lit("observations"),
                                                    F.lit("2024-01-01").cast("date"), F.lit(None).cast("date")).alias(p)
                                  for p in ("FRED", "VALET")]).first()
    assert row.FRED == "https://x.example.org/series/observations?series_id=S&observation_start=2024-01-01&file_type=json"
    assert row.VALET == "https://x.example.org/observations/S/json?start_date=2024-01-01"
