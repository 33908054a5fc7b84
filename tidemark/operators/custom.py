"""Plugging a new provider into registration and upserts.

A provider is described by an adapter: one function that turns its landed
metadata payloads into series metadata rows, and one that turns its landed
observation payloads into (native id, date, value) items.  Everything after
that (provider registry, series registration, latest-item-wins merge, run
stamps) is shared with the built-in providers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import ingest as ops
from tidemark.operators.storage import stage
from tidemark.sources import payloads as P

METADATA_FIELDS = ("payload_id", "source_series_id", "fetched_at", "series_name", "series_description",
                   "frequency", "units", "seasonal_adjustment", "geography")
ITEM_FIELDS = ("payload_id", "item_index", "source_series_id", "fetched_at", "observation_date", "value")


@dataclass
class ProviderAdapter:
    provider: str
    metadata: Callable[[DataFrame], DataFrame]
    observations: Callable[[DataFrame], DataFrame]
    base_url: str | None = None
    rate_limit_per_minute: int | None = None


def json_array_adapter(provider: str, array_field: str, date_field: str, value_field: str,
                       missing_marker: str | None = None, title_field: str | None = None,
                       geography: str | None = None) -> ProviderAdapter:
    """An adapter for providers whose observation payloads hold an array of
    objects with a date field and a value field, configured by field names."""
    schema = f"struct<`{array_field}`: array<map<string, string>>>"

    def _own(payloads: DataFrame, kind: str) -> DataFrame:
        return (P.unique_payloads(payloads)
                .filter((P.provider_name() == provider.upper()) & (F.col("kind") == kind)
                        & (F.col("http_status") == 200) & P.is_json_object(F.col("body"))))

    def observations(payloads: DataFrame) -> DataFrame:
        arr = F.coalesce(F.from_json("body", schema)[array_field], P.items_one_by_one(F.col("body"), array_field))
        items = _own(payloads, "observations").select("payload_id", "source_series_id", "fetched_at",
                                                      "range_start", "range_end",
                                                      F.posexplode(arr).alias("item_index", "item"))
        raw = F.element_at(F.col("item"), F.lit(value_field))
        if missing_marker is not None:
            raw = F.when(raw != missing_marker, raw)
        d = F.when(F.element_at(F.col("item"), F.lit(date_field)).rlike(r"^\d{4}-\d{2}-\d{2}$"),
                   F.try_to_date(F.element_at(F.col("item"), F.lit(date_field)), "yyyy-MM-dd"))
        v = raw.try_cast("decimal(20,6)")
        ok = d.isNotNull() & v.isNotNull() & (F.col("range_start").isNull() | (d >= F.col("range_start"))) \
            & (F.col("range_end").isNull() | (d <= F.col("range_end")))
        return items.filter(ok).select("payload_id", F.col("item_index").cast("int").alias("item_index"),
                                       "source_series_id", "fetched_at", d.alias("observation_date"),
                                       v.alias("value"))

    def metadata(payloads: DataFrame) -> DataFrame:
        title = F.get_json_object("body", f"$.{title_field}") if title_field else F.col("source_series_id")
        return _own(payloads, "metadata").select(
            "payload_id", "source_series_id", "fetched_at", F.coalesce(title, F.col("source_series_id")).alias("series_name"),
            F.lit(None).cast("string").alias("series_description"), F.lit(None).cast("string").alias("frequency"),
            F.lit(None).cast("string").alias("units"), F.lit(None).cast("string").alias("seasonal_adjustment"),
            F.lit(geography).cast("string").alias("geography"))

    return ProviderAdapter(provider.upper(), metadata, observations)


def register_provider(providers: DataFrame, adapter: ProviderAdapter, now) -> DataFrame:
    """The registry with the adapter's provider added when its name is absent."""
    exists = providers.filter(F.upper(F.trim(F.col("source_name"))) == adapter.provider)
    new_id = providers.agg((F.coalesce(F.max("source_id"), F.lit(0)) + 1).alias("source_id"))
    row = new_id.select(
        "source_id", F.lit(adapter.provider).alias("source_name"),
        F.lit(None).cast("string").alias("source_description"), F.lit(adapter.base_url).cast("string").alias("base_url"),
        F.lit(None).cast("boolean").alias("api_key_required"),
        F.lit(adapter.rate_limit_per_minute).cast("int").alias("rate_limit_per_minute"),
        F.lit(now).cast("timestamp").alias("created_at"), F.lit(now).cast("timestamp").alias("updated_at"))
    missing = row.filter(F.lit(exists.limit(1).count() == 0))  # one scalar check
    return providers.unionByName(missing.select(*providers.columns))


def adapter_batch(payloads: DataFrame, adapter: ProviderAdapter, providers: DataFrame,
                  series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(incoming series metadata, observation items joined to series ids) for one adapter."""
    src = providers.filter(F.upper(F.trim(F.col("source_name"))) == adapter.provider).select("source_id")
    meta = adapter.metadata(payloads).select(*METADATA_FIELDS)
    incoming = _attach_source(meta, src)
    incoming = (incoming.groupBy("source_id", "source_series_id")
                .agg(F.max_by(F.struct(*[c for c in METADATA_FIELDS if c != "source_series_id"]),
                              F.struct("fetched_at", "payload_id")).alias("m"))
                .select("source_id", "source_series_id", "m.*"))
    items = _attach_source(adapter.observations(payloads).select(*ITEM_FIELDS), src)
    items = items.join(series.select("series_id", "source_id", "source_series_id"),
                       ["source_id", "source_series_id"])
    return incoming, items


def _attach_source(df: DataFrame, src: DataFrame) -> DataFrame:
    """Add the adapter's source_id (``src`` holds one row) as a scalar subquery value."""
    return df.select("*", src.select("source_id").scalar().alias("source_id"))


def ingest_custom_source(store, payloads: DataFrame, providers: DataFrame, adapter: ProviderAdapter,
                         now) -> DataFrame:
    """Register the provider and its series, then upsert its observations into ``store``."""
    known = store.providers(providers)
    added = stage(register_provider(known, adapter, now).join(known.select("source_id"), "source_id", "left_anti")
                  .select(*known.columns), "new-provider")
    store.add_providers(added)
    registry = store.providers(providers)
    incoming, _ = adapter_batch(payloads, adapter, registry, store.series())
    _, new_rows = ops.register_series(store.series(), incoming)
    store.append_series(stage(new_rows, "custom-series"))
    _, items = adapter_batch(payloads, adapter, registry, store.series())
    store.upsert(ops.latest_per_key(items))
    return registry
