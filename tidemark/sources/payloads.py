"""Parsing landed provider API responses.

A landed payload is one API response: ``(payload_id, source_name,
source_series_id, kind, range_start, range_end, fetched_at, http_status, body)``
with the JSON body as text.  Parsing is pure Spark SQL: ``from_json`` with a
fixed schema, ``posexplode`` over the observation array, and ``try_*`` casts, so
it stays in the JVM and runs as a narrow, per-row transformation on every
partition.  A payload copied more than once (same ``payload_id``) counts once.

Both observation parsers share one item table that carries a rejection reason
for every dropped item; the parsers keep the rows without a reason and
:func:`ingest_rejects` reports the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRED = "FRED"
VALET = "VALET"
FRED_MISSING_MARKER = "."

FRED_META_SCHEMA = ("struct<seriess: array<struct<id: string, title: string, notes: string, "
                    "frequency_short: string, units: string, seasonal_adjustment_short: string>>>")
VALET_META_SCHEMA = ("struct<seriesDetail: map<string, struct<label: string, description: string, "
                     "frequency: string>>>")

# Valet frequency words (lower case) and their codes; anything else is daily.
VALET_FREQUENCY_CODES = {"daily": "D", "business": "B", "weekly": "W", "monthly": "M",
                         "quarterly": "Q", "annual": "A"}

PARSED_COLUMNS = ("payload_id", "item_index", "source_series_id", "fetched_at",
                  "observation_date", "value")


def provider_name(col: Column | None = None) -> Column:
    """Normalised provider name: upper case without surrounding spaces."""
    return F.upper(F.trim(F.col("source_name") if col is None else col))


def unique_payloads(payloads: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per payload_id (re-landed copies are identical rows).

    With ``kind`` the filter runs before the de-duplication, so only payloads
    of that kind are shuffled.
    """
    if kind is not None:
        payloads = payloads.filter(F.col("kind") == kind)
    return payloads.dropDuplicates(["payload_id"])


def is_json_object(body: Column) -> Column:
    return F.json_object_keys(body).isNotNull()


def _in_range(d: Column) -> Column:
    lo, hi = F.col("range_start"), F.col("range_end")
    return (lo.isNull() | (d >= lo)) & (hi.isNull() | (d <= hi))


# Both providers' observation arrays parse as arrays of string maps: nested
# objects survive as JSON text, numbers as their text.  A body that is not
# valid JSON of this shape is captured in _corrupt_record instead of failing.
OBS_JSON_SCHEMA = "struct<observations: array<map<string, string>>, _corrupt_record: string>"
PAYLOAD_FAILURES = ("http_error", "bad_json")

ITEM_COLUMNS = ("payload_id", "item_index", "provider", "source_series_id", "fetched_at",
                "observation_date", "value", "reason", "payload_failed", "parse_task")


def items_one_by_one(body: Column, field: str) -> Column:
    """The objects in an array of a JSON body as string maps; null for whatever is no object.

    One such item voids the array when it is read as a whole.
    """
    loose = F.from_json(body, f"struct<`{field}`: array<string>>")[field]
    return F.transform(loose, lambda item: F.from_json(item, "map<string, string>"))


def observation_items(payloads: DataFrame, unique: bool = False) -> DataFrame:
    """Every observation item of every observation payload, with its rejection reason.

    One JSON parse per payload.  Payloads that yield no item at all appear once
    with a NULL item_index and a payload-level reason (http_error, bad_json,
    no_observations).  Item reasons, first that applies: missing_date, bad_date,
    missing_value, non_numeric, out_of_range.  NULL reason = a valid item.  Set ``unique``
    if no payload_id repeats: bodies are then parsed where they lie, without a shuffle.
    """
    base = payloads.filter(F.col("kind") == "observations") if unique else unique_payloads(payloads, "observations")
    base = base.withColumn("provider", provider_name())
    j = F.from_json(F.col("body"), OBS_JSON_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    parsed = base.select("payload_id", "provider", "source_series_id", "fetched_at", "range_start", "range_end",
                         "http_status", "body", j.alias("j"))
    arr = F.coalesce(F.col("j.observations"), items_one_by_one(F.col("body"), "observations"))
    payload_reason = (F.when(F.col("http_status") != 200, F.lit("http_error"))
                      .when(F.col("body").isNull(), F.lit("bad_json"))
                      .when((F.col("j").isNull() | F.col("j._corrupt_record").isNotNull())
                            & ~is_json_object(F.col("body")), F.lit("bad_json"))
                      .when(arr.isNull() | (F.size(arr) == 0), F.lit("no_observations")))
    rows = (parsed.withColumn("payload_reason", payload_reason)
            .select("payload_id", "provider", "source_series_id", "fetched_at", "range_start", "range_end",
                    "payload_reason",
                    F.posexplode_outer(F.when(F.col("payload_reason").isNull(), arr)).alias("pos", "item")))
    item = F.col("item")
    is_fred = F.col("provider") == FRED
    sid = F.col("source_series_id")
    keyed = F.element_at(item, sid)
    nested = F.when(F.ltrim(keyed).startswith("{"), F.get_json_object(keyed, "$.v")).otherwise(keyed)
    valet_raw = F.when(F.map_contains_key(item, sid), nested).otherwise(F.element_at(item, F.lit("v")))
    fred_raw = F.element_at(item, F.lit("value"))
    # Each step is its own projection so every expression is evaluated once per item.
    extracted = rows.select(
        "payload_id", "pos", "provider", "source_series_id", "fetched_at", "range_start", "range_end",
        "payload_reason",
        F.when(is_fred, fred_raw).otherwise(valet_raw).alias("raw"),
        F.when(is_fred, F.element_at(item, F.lit("date"))).otherwise(F.element_at(item, F.lit("d")))
        .alias("date_text"))
    raw, date_text = F.col("raw"), F.col("date_text")
    typed = extracted.select(
        "*", F.col("raw").try_cast("decimal(20,6)").alias("v"),
        F.col("date_text").try_cast("date").alias("any_date"),
        (raw.isNull() | ((F.col("provider") == FRED) & (raw == FRED_MISSING_MARKER))).alias("missing"))
    # Only yyyy-MM-dd, which is how a date is written back; casting is faster than parsing by a pattern.
    typed = typed.withColumn("d", F.when(F.col("any_date").cast("string") == date_text, F.col("any_date")))
    d = F.col("d")
    item_reason = (F.when(date_text.isNull(), F.lit("missing_date"))
                   .when(d.isNull(), F.lit("bad_date"))
                   .when(F.col("missing"), F.lit("missing_value"))
                   .when(F.col("v").isNull(), F.lit("non_numeric"))
                   .when(~_in_range(d), F.lit("out_of_range")))
    # The task id column is non-deterministic, which keeps the optimizer from
    # pushing later filters on ``reason`` below these projections (it would
    # inline and evaluate every parsing expression twice per item).
    return typed.select(
        "payload_id", F.col("pos").cast("int").alias("item_index"), "provider", "source_series_id",
        "fetched_at", d.alias("observation_date"), F.col("v").alias("value"),
        F.coalesce(F.col("payload_reason"), item_reason).alias("reason"),
        F.coalesce(F.col("payload_reason").isin(list(PAYLOAD_FAILURES)), F.lit(False)).alias("payload_failed"),
        F.spark_partition_id().alias("parse_task"))


def _kept_apart(items: DataFrame) -> Column:
    # Referencing the task id keeps it (and the barrier it forms) in the plan when
    # later steps select only a few columns.
    return F.col("parse_task") >= 0 if "parse_task" in items.columns else F.lit(True)


def valid_items(items: DataFrame, provider: str | None = None) -> DataFrame:
    ok = items.filter(F.col("reason").isNull() & _kept_apart(items))
    return ok if provider is None else ok.filter(F.col("provider") == provider)


def parse_observations(payloads: DataFrame, provider: str) -> DataFrame:
    """Valid observation items of one provider: (payload_id, item_index, id, fetched_at, date, value)."""
    own = payloads.filter(provider_name() == provider)  # before parsing: other providers' bodies aren't read
    return valid_items(observation_items(own)).select(*PARSED_COLUMNS)


def parse_fred_observations(payloads: DataFrame) -> DataFrame:
    return parse_observations(payloads, FRED)


def parse_valet_observations(payloads: DataFrame) -> DataFrame:
    return parse_observations(payloads, VALET)


def parse_all_observations(payloads: DataFrame, unique: bool = False) -> DataFrame:
    """Valid items of both providers, with the provider name; ``unique`` as in :func:`observation_items`."""
    known = payloads.filter(provider_name().isin(FRED, VALET))
    return valid_items(observation_items(known, unique)).select(*PARSED_COLUMNS, "provider")


def rejects_of(items: DataFrame) -> DataFrame:
    return (items.filter(F.col("reason").isNotNull() & _kept_apart(items))
            .select("payload_id", "item_index", F.col("provider").alias("source_name"), "source_series_id",
                    "reason"))


def with_rejection(items: DataFrame) -> DataFrame:
    """All items with ``rejected``: payload, position and reason of a dropped one, NULL for a valid one."""
    dropped = F.when(F.col("reason").isNotNull(), F.struct("payload_id", "item_index", "reason"))
    return items.filter(_kept_apart(items)).withColumn("rejected", dropped)


def ingest_rejects(payloads: DataFrame) -> DataFrame:
    """Dropped observation payloads (item_index NULL) and dropped items, with the reason."""
    return rejects_of(observation_items(payloads))


def infer_units(source_series_id: Column) -> Column:
    """Units label derived from a Valet native id (first rule that matches).

    FX id of 8+ characters: 'CAD per EUR' from FXEURCAD; shorter FX id: 'Exchange
    rate'; id starting V12253 or containing RATE: 'Percent'; else NULL.
    """
    u = F.upper(source_series_id)
    return (F.when(u.startswith("FX") & (F.length(u) >= 8),
                   F.concat(F.substring(u, 6, 3), F.lit(" per "), F.substring(u, 3, 3)))
            .when(u.startswith("FX"), F.lit("Exchange rate"))
            .when(u.startswith("V12253") | u.contains("RATE"), F.lit("Percent")))


def _metadata_payloads(payloads: DataFrame, provider: str) -> DataFrame:
    return (unique_payloads(payloads, "metadata").withColumn("provider", provider_name())
            .filter((F.col("provider") == provider)
                    & (F.col("http_status") == 200) & is_json_object(F.col("body"))))


METADATA_COLUMNS = ("payload_id", "source_series_id", "fetched_at", "series_name", "series_description",
                    "frequency", "units", "seasonal_adjustment", "geography")


def parse_fred_metadata(payloads: DataFrame) -> DataFrame:
    """Series metadata from FRED metadata payloads whose 'seriess' array is non-empty."""
    first = F.get(F.from_json("body", FRED_META_SCHEMA)["seriess"], 0)
    return (_metadata_payloads(payloads, FRED).select("*", first.alias("s"))
            .filter(F.col("s").isNotNull())
            .select("payload_id", "source_series_id", "fetched_at",
                    F.col("s.title").alias("series_name"), F.col("s.notes").alias("series_description"),
                    F.col("s.frequency_short").alias("frequency"), F.col("s.units").alias("units"),
                    F.col("s.seasonal_adjustment_short").alias("seasonal_adjustment"),
                    F.lit("USA").alias("geography")))


def valet_frequency_code(word: Column) -> Column:
    w = F.lower(word)
    expr = None
    for name, code in VALET_FREQUENCY_CODES.items():
        expr = F.when(w == name, F.lit(code)) if expr is None else expr.when(w == name, F.lit(code))
    return expr.otherwise(F.lit("D"))


def parse_valet_metadata(payloads: DataFrame) -> DataFrame:
    """Series metadata from Valet metadata payloads; a missing entry means label = id, daily."""
    detail = F.element_at(F.from_json("body", VALET_META_SCHEMA)["seriesDetail"], F.col("source_series_id"))
    sid = F.col("source_series_id")
    return (_metadata_payloads(payloads, VALET).select("*", detail.alias("info"))
            .select("payload_id", "source_series_id", "fetched_at",
                    F.coalesce(F.col("info.label"), sid).alias("series_name"),
                    F.col("info.description").alias("series_description"),
                    valet_frequency_code(F.coalesce(F.col("info.frequency"), F.lit("daily"))).alias("frequency"),
                    infer_units(sid).alias("units"),
                    F.lit(None).cast("string").alias("seasonal_adjustment"),
                    F.lit("CAN").alias("geography")))


def parse_all_metadata(payloads: DataFrame) -> DataFrame:
    """Usable metadata payloads of both providers, with the provider name."""
    return (parse_fred_metadata(payloads).withColumn("provider", F.lit(FRED))
            .unionByName(parse_valet_metadata(payloads).withColumn("provider", F.lit(VALET))))
