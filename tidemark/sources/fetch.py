"""Fetching provider API responses into the landing zone.

One request row per (provider, native id, kind, date range).  Requests are
spread over tasks per provider and each task paces itself to its share of the
provider's per-minute limit, so the whole job respects the limit however many
tasks run.  Transient failures (429 and 5xx) are retried with exponential
backoff; a request that still fails lands as a row with its status and no body,
which the parsers then reject.

The transport is injected: :func:`http_transport` calls the real APIs from inside
``mapInPandas``.  Without a network the same client reads recorded replies, which
:func:`with_replies` attaches to their requests.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.payloads import provider_name

NO_ANSWER = 599  # status that stands for a failed connection
RETRY_STATUSES = (429, 500, 502, 503, 504, NO_ANSWER)
MAX_ATTEMPTS = 4  # three retries
TIMEOUT_SECONDS = 30
# Requests per minute each provider accepts.
DEFAULT_RATE_LIMITS = {"FRED": 120, "VALET": 30}

LANDED_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("source_name", T.StringType()),
    T.StructField("source_series_id", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("range_start", T.DateType()), T.StructField("range_end", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def build_requests(series: DataFrame, providers: DataFrame, start, end,
                   kinds: tuple[str, ...] = ("metadata", "observations")) -> DataFrame:
    """One request per series, kind and date range, with the provider's URL."""
    s = series.select("source_id", "source_series_id").join(
        providers.select("source_id", "source_name", "base_url", "rate_limit_per_minute"), "source_id")
    req = (s.withColumn("kind", F.explode(F.array(*[F.lit(k) for k in kinds])))
           .withColumn("range_start", F.when(F.col("kind") == "observations", F.lit(start).cast("date")))
           .withColumn("range_end", F.when(F.col("kind") == "observations", F.lit(end).cast("date"))))
    return req.withColumn("url", request_url(F.col("source_name"), F.col("base_url"), F.col("source_series_id"),
                                             F.col("kind"), F.col("range_start"), F.col("range_end")))


def request_url(provider, base_url, sid, kind, start, end) -> F.Column:
    """Provider URL conventions: FRED query parameters, Valet path segments."""
    p = provider_name(provider)
    base = F.regexp_replace(F.coalesce(base_url, F.lit("")), "/+$", "")
    day = lambda name, date: F.concat(F.lit(name), F.date_format(date, "yyyy-MM-dd"))  # null, and left out, if open
    fred = F.when(kind == "metadata", F.concat(base, F.lit("/series?series_id="), sid, F.lit("&file_type=json"))) \
        .otherwise(F.concat_ws("&", F.concat(base, F.lit("/series/observations?series_id="), sid),
                               day("observation_start=", start), day("observation_end=", end), F.lit("file_type=json")))
    valet = F.when(kind == "metadata", F.concat(base, F.lit("/series/"), sid, F.lit("/json"))) \
        .otherwise(F.concat(base, F.lit("/observations/"), sid, F.lit("/json?"),
                            F.concat_ws("&", day("start_date=", start), day("end_date=", end))))
    return F.when(p == "FRED", fred).otherwise(valet)


def http_transport(extra_params: dict[str, str] | None = None, timeout: float = TIMEOUT_SECONDS):
    """A GET function returning (status, body); query parameters such as an API
    key are appended to every URL.  A closure, so it ships to workers by value."""
    extra, no_answer = dict(extra_params or {}), NO_ANSWER

    def get(url: str):
        import urllib.error
        import urllib.request
        from urllib.parse import urlencode as _enc
        if extra:
            url = url + ("&" if "?" in url else "?") + _enc(extra)
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, None
        except Exception:
            return no_answer, None

    return get


def retrying(transport, attempts: int = MAX_ATTEMPTS, backoff: float = 1.0, sleep=None):
    """Wrap a transport: retry 429, 5xx and missing answers with exponential backoff.

    ``before`` is called ahead of every attempt, so that retries keep the pace too.
    Returns a closure (shipped to workers by value); the last answer is returned
    when every attempt fails, so the failure lands as a row.  A call may bring its
    own transport and its own way to pause.
    """
    statuses = RETRY_STATUSES

    def fetch_one(url: str, before=lambda: None, get=None, pause=None):
        import time as _time
        get, pause = get or transport, pause or sleep or _time.sleep
        for attempt in range(attempts):
            before()
            status, body = get(url)
            if status not in statuses:
                return status, body
            if attempt + 1 < attempts:
                pause(backoff * (2 ** attempt))
        return status, body

    return fetch_one


def with_replies(requests: DataFrame, replies: DataFrame, attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """``requests`` with what the provider answered to the first, second, ... attempt of each.

    ``replies(request_id, attempt, http_status, body)`` may repeat rows.  An attempt without
    a row got no answer.  Only the attempts that a client may make are attached.
    """
    made = replies.filter(F.col("attempt").between(1, attempts)).select("request_id", "attempt", "http_status", "body").distinct()
    one_each = [F.max(F.when(F.col("attempt") == i, F.struct("http_status", "body"))) for i in range(1, attempts + 1)]
    answers = made.groupBy("request_id").agg(F.array(*one_each).alias("answers"))
    status = F.transform("answers", lambda a: F.coalesce(a["http_status"], F.lit(NO_ANSWER)))
    return (requests.join(answers, "request_id", "left")
            .withColumn("statuses", F.coalesce(status, F.array())).withColumn("bodies", F.coalesce("answers.body", F.array()))
            .drop("answers"))


def fetch_payloads(requests: DataFrame, transport=None, rate_limits: dict[str, int] | None = None,
                   tasks_per_provider: int = 4, recorded_at=None, with_attempts: bool = False) -> DataFrame:
    """Fetch every request and return landed payload rows.

    Requests are repartitioned so each provider's rows spread over
    ``tasks_per_provider`` tasks; a task waits ``60 * tasks / limit`` seconds
    between calls, keeping the provider's total under its per-minute limit.

    With ``recorded_at`` the answers come from the columns of :func:`with_replies`.  Waits
    then only advance a clock that starts at that time, so ``fetched_at`` is when each
    answer would have come and a rerun lands the same rows.  ``with_attempts`` adds each
    request's ``request_id`` and the number of attempts made.
    """
    limits = {k.upper(): v for k, v in (rate_limits or DEFAULT_RATE_LIMITS).items()}
    fetch_one = retrying(transport or http_transport())
    n, no_answer = tasks_per_provider, NO_ANSWER

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import datetime as _dt
        import time
        last_call: dict[str, float] = {}
        clock = [0.0]

        def advance(seconds):
            clock[0] += seconds

        now, pause = (time.monotonic, time.sleep) if recorded_at is None else (lambda: clock[0], advance)
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                prov = str(row.source_name).strip().upper()
                turns = []

                def wait_turn(prov=prov, turns=turns):
                    turns.append(prov)
                    gap = 60.0 * n / max(limits.get(prov, 60), 1)
                    wait = last_call.get(prov, -gap) + gap - now()
                    if wait > 0:
                        pause(wait)
                    last_call[prov] = now()

                if recorded_at is None:
                    status, body = fetch_one(row.url, wait_turn)
                    fetched = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                else:
                    answers = iter(zip(row.statuses, row.bodies))
                    status, body = fetch_one(row.url, wait_turn, lambda url: next(answers, (no_answer, None)), pause)
                    fetched = recorded_at + _dt.timedelta(seconds=clock[0])
                out.append((row.source_name, row.source_series_id, row.kind, row.range_start, row.range_end,
                            fetched, int(status), body, row.request_id if with_attempts else 0, len(turns)))
            yield pd.DataFrame(out, columns=["source_name", "source_series_id", "kind", "range_start", "range_end",
                                             "fetched_at", "http_status", "body", "request_id", "attempts"])

    schema = ("source_name string, source_series_id string, kind string, range_start date, range_end date, "
              "fetched_at timestamp, http_status int, body string, request_id long, attempts int")
    order = ["source_name", "source_series_id", "kind", "range_start", "range_end"]
    # A busy series is spread like any other: its ranges go to different tasks.
    task = F.pmod(F.xxhash64(*order[1:]), F.lit(n))
    spread = requests.repartition(n * max(len(limits), 1), provider_name(), task).sortWithinPartitions(*order)
    answers = [] if recorded_at is None else ["statuses", "bodies"]
    known = ["request_id"] if with_attempts else []
    fetched = spread.select(*order, "url", *answers, *known).mapInPandas(run, schema)
    return _with_payload_id(fetched, ["request_id", "attempts"] if with_attempts else [])


def _with_payload_id(df: DataFrame, more: list[str]) -> DataFrame:
    pid = F.pmod(F.xxhash64("source_name", "source_series_id", "kind", "range_start", "range_end", "fetched_at"),
                 F.lit(2 ** 62))
    return df.select(pid.alias("payload_id"), *[f.name for f in LANDED_SCHEMA.fields if f.name != "payload_id"], *more)
