"""Structured Streaming over the payload landing zone.

Landed payload files are read as a file stream (``availableNow`` drains what
has landed and stops; a continuous trigger keeps going).  Each micro-batch is
applied with ``foreachBatch``:

* payload ids already applied are skipped (a ledger table records them), so a
  re-landed copy or a replayed batch after a restart changes nothing;
* rejected payloads and items go to the quarantine table;
* series that the batch names for the first time with usable metadata are registered;
* items of series that are not known yet wait, and are released when their series is
  registered, so metadata may land before, with or after the observations;
* the winning item per (series, date) is merged into the observation table,
  keeping for every row the provenance of its value (fetch time, payload id,
  item position).  A stored value is replaced only by a later item, so batches
  may arrive in any order and late revisions of any age still win;
* the monthly rollup buckets and the years of the daily exchange-rate rollup that the
  batch touched are recomputed.  The daily rollup is stored without the change since the
  day before, which is added on reading, so a late day never alters another year.

No watermark is used: a revision can arrive for any past date, and the state
lives in ordinary tables instead of the stream's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import ingest as ops
from tidemark.operators.rollups import fx_daily_stats, refresh_monthly_rollup, with_daily_change
from tidemark.operators.storage import replace_partitions, stage, table_exists, write_partitioned
from tidemark.sources import payloads as P

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("source_name", T.StringType()),
    T.StructField("source_series_id", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("range_start", T.DateType()), T.StructField("range_end", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
PROVENANCE = ("src_fetched_at", "src_payload_id", "src_item_index")
#: Tables of a warehouse that a stream builds from nothing.
SERIES_SCHEMA = ("series_id long, source_id long, source_series_id string, series_name string, series_description string, "
                 "frequency string, units string, seasonal_adjustment string, geography string, created_at timestamp, "
                 "updated_at timestamp, is_active boolean")
OBSERVATIONS_SCHEMA = ("series_id long, observation_date date, value decimal(20,6), quality_flag string, created_at timestamp, "
                       "updated_at timestamp, src_fetched_at timestamp, src_payload_id long, src_item_index int, "
                       "created_by_stream boolean, year int")
WAITING_SCHEMA = ("source_id long, source_series_id string, payload_id long, item_index int, fetched_at timestamp, "
                  "observation_date date, value decimal(20,6), n_items long, first_seen timestamp, batch_id long")


def land_payloads(payloads: DataFrame, landing: str, files: int = 8) -> str:
    """Write payload rows into a landing folder as ``files`` Parquet files.

    This is what the fetcher does with each response; the streams below read
    the folder.  Rows are spread by payload id, so re-landed copies of one
    payload arrive in the same file.
    """
    (payloads.repartition(files, "payload_id")
     .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
     .write.mode("append").parquet(landing))
    return landing


def payload_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed payload files as a stream, with UTC timestamps."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def ledger(spark: SparkSession, path: str) -> DataFrame:
    """Payload ids that were applied, with the batch that did it."""
    return stored_or_empty(spark, path, "payload_id long, batch_id long")


def new_payloads(batch: DataFrame, applied: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The payloads of a batch that ``applied(payload_id)`` lacks, each once.

    Returned twice: in full, and as a small stored table without the bodies of observations.
    Those bodies are nearly all of a batch, so ids alone are compared, and only payloads that
    the batch holds more than once are shuffled.  A batch of new ids alone is read just once.
    """
    heads = stage(batch.withColumn("body", F.when(F.col("kind") == "metadata", F.col("body"))), "stream-batch")
    special = stage(heads.groupBy("payload_id").agg(F.count("*").alias("copies"))
                    .join(applied.select("payload_id", F.lit(True).alias("applied")).distinct(), "payload_id", "left")
                    .filter("applied OR copies > 1"), "stream-repeated")
    if special.isEmpty():
        return batch, heads

    def once(rows: DataFrame) -> DataFrame:
        repeated = rows.join(special.filter("applied IS NULL"), "payload_id", "left_semi")
        return rows.join(special, "payload_id", "left_anti").unionByName(P.unique_payloads(repeated))

    return once(batch), once(heads)


def merge_with_provenance(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Keep, per key, the stored row or the batch winner, whichever comes later.

    Rows without provenance (loaded before streaming started) always yield to a
    batch item, as in a plain upsert.  A row the stream created keeps the earliest
    fetch that carried its key as created_at, whatever order batches arrive in.
    """
    c = current.alias("c")
    b = winners.alias("b")
    joined = c.join(b, (F.col("c.series_id") == F.col("b.series_id"))
                    & (F.col("c.observation_date") == F.col("b.observation_date")), "full_outer")
    c_key = F.struct(F.col("c.src_fetched_at"), F.col("c.src_payload_id"), F.col("c.src_item_index"))
    b_key = F.struct(F.col("b.fetched_at"), F.col("b.payload_id"), F.col("b.item_index"))
    in_b = F.col("b.series_id").isNotNull()
    take_b = in_b & (F.col("c.series_id").isNull() | F.col("c.src_payload_id").isNull() | (b_key > c_key))
    from_stream = F.coalesce(F.col("c.created_by_stream"), F.lit(True))
    created = (F.when(F.col("c.series_id").isNull(), F.col("b.first_seen"))
               .when(from_stream & in_b, F.least(F.col("c.created_at"), F.col("b.first_seen")))
               .otherwise(F.col("c.created_at")))

    def pick(from_batch: F.Column, stored: F.Column) -> F.Column:
        return F.when(take_b, from_batch).otherwise(stored)

    return joined.select(
        F.coalesce(F.col("c.series_id"), F.col("b.series_id")).alias("series_id"),
        F.coalesce(F.col("c.observation_date"), F.col("b.observation_date")).alias("observation_date"),
        pick(F.col("b.value"), F.col("c.value")).cast("decimal(20,6)").alias("value"),
        F.col("c.quality_flag").alias("quality_flag"),
        created.alias("created_at"),
        pick(F.col("b.fetched_at"), F.col("c.updated_at")).alias("updated_at"),
        pick(F.col("b.fetched_at"), F.col("c.src_fetched_at")).alias("src_fetched_at"),
        pick(F.col("b.payload_id"), F.col("c.src_payload_id")).alias("src_payload_id"),
        pick(F.col("b.item_index"), F.col("c.src_item_index")).alias("src_item_index"),
        from_stream.alias("created_by_stream"))


def write_daily_rollup(obs: DataFrame, series: DataFrame, path: str) -> None:
    """Store the daily exchange-rate rollup of the years that ``obs`` holds in full."""
    daily = fx_daily_stats(obs, series).withColumn("year", F.year("day"))
    replace_partitions(daily, path, "year", ("series_id", "day"))


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily exchange-rate rollup with the change since the previous day."""
    return with_daily_change(spark.read.parquet(f"{root.rstrip('/')}/daily_rollup").drop("year"))


class IngestBatchWriter:
    """The ``foreachBatch`` function of the streaming ingest.

    ``root`` holds the tables: ``observations`` (by year, with provenance), ``series_meta``,
    ``waiting`` (items of unknown series), ``quarantine``, ``applied_payloads``,
    ``monthly_rollup`` and ``daily_rollup``.

    A batch can stop anywhere and be replayed: observations are merged before their series
    enters the registry, and the payloads are marked as applied last.  Until then the same
    series are new, get the same ids and release the same items.
    """

    def __init__(self, root: str, providers: DataFrame):
        self.root = root.rstrip("/")
        self.providers = providers

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh, heads = new_payloads(batch, ledger(spark, self.path("applied_payloads")))
        if heads.isEmpty():
            return
        registry = spark.read.parquet(self.path("series_meta"))
        new_series = self.new_series(heads, registry)
        series = registry if new_series is None else registry.unionByName(new_series)
        found = stage(self.latest_items(P.with_rejection(P.observation_items(fresh, unique=True)), series), "stream-items")
        (found.filter("other.rejected IS NOT NULL")
         .select("other.rejected.payload_id", "other.rejected.item_index", F.col("other.provider").alias("source_name"),
                 "other.source_series_id", "other.rejected.reason")
         .write.mode("overwrite").parquet(self.path(f"quarantine/batch_id={batch_id}")))
        winners = self.known_items(found, new_series, batch_id)
        self.merge(winners, series)

        if new_series is not None:
            new_series.write.mode("append").parquet(self.path("series_meta"))
        heads.select("payload_id", F.lit(batch_id).cast("long").alias("batch_id")) \
            .write.mode("append").parquet(self.path("applied_payloads"))

    def new_series(self, fresh: DataFrame, registry: DataFrame) -> DataFrame | None:
        """Registry rows for series whose first usable metadata is in ``fresh``; None if there are none."""
        keys = ["source_id", "source_series_id"]
        unknown = stage(ops.incoming_series(fresh, self.providers).join(registry.select(*keys), keys, "left_anti"), "stream-metadata")
        if unknown.isEmpty():
            return None
        _, rows = ops.register_series(registry, unknown)
        return stage(rows, "stream-series")

    def latest_items(self, parsed: DataFrame, series: DataFrame) -> DataFrame:
        """The winning item per known series and date, and in ``other`` what is no such item.

        That is a rejected item, or the winner of a date of a series that isn't known yet.
        """
        ids = stage(series.join(ops.provider_ids(self.providers), "source_id").select("provider", "source_series_id", "series_id"),
                    "stream-series-ids")
        valid = F.col("rejected").isNull()
        other = F.when(~valid | F.col("series_id").isNull(), F.struct("provider", "source_series_id", "rejected"))
        items = (parsed.join(ids, ["provider", "source_series_id"], "left")
                 .select(F.when(valid, F.col("series_id")).alias("series_id"), "observation_date", other.alias("other"),
                         "value", *ops.WINNER_ORDER))
        return ops.latest_per_key(items, "series_id", "observation_date", "other")

    def known_items(self, found: DataFrame, new_series: DataFrame | None, batch_id: int) -> DataFrame:
        """Winning items of known series, those that waited for the new ones included; the others are put to wait."""
        early = (found.filter("other IS NOT NULL AND other.rejected IS NULL")
                 .select("*", "other.provider", "other.source_series_id").join(ops.provider_ids(self.providers), "provider")
                 .drop("series_id", "other", "provider"))
        if not early.isEmpty():
            early.write.mode("overwrite").parquet(self.path(f"waiting/batch_id={batch_id}"))
        known = found.filter("other IS NULL").drop("other")
        if new_series is None:
            return known
        keys = ["source_id", "source_series_id"]
        waited = (waiting_items(found.sparkSession, self.root).filter(F.col("batch_id") != batch_id)
                  .join(new_series.select("series_id", *keys), keys).drop("batch_id", *keys))
        return stage(ops.latest_per_key(known.unionByName(waited)), "stream-winners")

    def merge(self, winners: DataFrame, series: DataFrame) -> None:
        """Bring observations and rollups up to date with the winning items."""
        spark = winners.sparkSession
        touched = (winners.groupBy(F.year("observation_date").alias("year"))
                   .agg(F.min("observation_date").alias("first"), F.max("observation_date").alias("last")).collect())  # one row per year
        if not touched:
            return
        obs_path = self.path("observations")
        current = observations(spark, self.root).filter(F.col("year").isin([r["year"] for r in touched])).drop("year")
        merged = stage(merge_with_provenance(current, winners)
                       .withColumn("year", F.year("observation_date")), "stream-merged")
        replace_partitions(merged, obs_path, "year", ("series_id", "observation_date"))
        write_daily_rollup(merged, series, self.path("daily_rollup"))
        obs = spark.read.parquet(obs_path).select(*ops.OBSERVATION_COLUMNS)
        refresh_monthly_rollup(obs, self.path("monthly_rollup"), min(r["first"] for r in touched), max(r["last"] for r in touched))


def stored_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows if nothing was written there yet."""
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


def observations(spark: SparkSession, root: str) -> DataFrame:
    return stored_or_empty(spark, f"{root.rstrip('/')}/observations", OBSERVATIONS_SCHEMA)


def waiting_items(spark: SparkSession, root: str) -> DataFrame:
    """Items that had to wait for their series, released or not: the latest of each batch, series and date."""
    return (stored_or_empty(spark, f"{root.rstrip('/')}/waiting", WAITING_SCHEMA)
            .withColumn("n_items", F.coalesce("n_items", F.lit(1))).withColumn("first_seen", F.coalesce("first_seen", "fetched_at")))


def awaited_series(spark: SparkSession, root: str) -> DataFrame:
    """Series that items still wait for: ``source_id, source_series_id, n_items, waiting_since``."""
    keys = ["source_id", "source_series_id"]
    known = spark.read.parquet(f"{root.rstrip('/')}/series_meta").select(*keys)
    return (waiting_items(spark, root).join(known, keys, "left_anti").groupBy(*keys)
            .agg(F.sum("n_items").alias("n_items"), F.min("first_seen").alias("waiting_since")))


def create_stream_tables(spark: SparkSession, root: str) -> None:
    """An empty registry at ``root``; the stream creates the other tables when it first has rows for them."""
    spark.createDataFrame([], SERIES_SCHEMA).write.mode("overwrite").parquet(f"{root.rstrip('/')}/series_meta")


def seed_stream_tables(spark: SparkSession, root: str, series: DataFrame, observations: DataFrame) -> None:
    """Create the tables the streaming ingest maintains, from a warehouse snapshot."""
    root = root.rstrip("/")
    series.write.mode("overwrite").parquet(f"{root}/series_meta")
    prov = [F.lit(None).cast("timestamp").alias("src_fetched_at"),
            F.lit(None).cast("bigint").alias("src_payload_id"),
            F.lit(None).cast("int").alias("src_item_index"),
            F.lit(False).alias("created_by_stream")]
    write_partitioned(observations.select(*ops.OBSERVATION_COLUMNS, *prov).withColumn("year", F.year("observation_date")),
                      f"{root}/observations", "year", ("series_id", "observation_date"))
    refresh_monthly_rollup(observations, f"{root}/monthly_rollup")
    write_daily_rollup(observations, series, f"{root}/daily_rollup")


def run_ingest_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                      providers: DataFrame, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Start the streaming ingest; with ``available_now`` it drains the landing zone and stops."""
    writer = IngestBatchWriter(root, providers)
    q = (payload_stream(spark, landing, max_files_per_trigger).writeStream
         .foreachBatch(writer).option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    query = q.start()
    if available_now:
        query.awaitTermination()
    return query


class RevisionBatchWriter:
    """``foreachBatch`` function that keeps what each batch adds to the revision summary.

    A batch writes its payload ids and its values into partitions of its own.  When it is
    replayed after a stop, wherever that came, it leaves out only what other batches have
    applied and replaces both partitions, so every fetch counts once.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = ledger(spark, self.path("applied_payloads")).filter(F.col("batch_id") != batch_id)
        fresh, heads = new_payloads(batch, earlier)
        key = F.struct("fetched_at", "payload_id", "item_index")
        values = (P.parse_all_observations(fresh, unique=True).groupBy("source_series_id", "observation_date", "value")
                  .agg(F.count("*").alias("n"), F.min(key).alias("first_key"), F.max(key).alias("last_key")))
        values.write.mode("overwrite").parquet(self.path(f"values/batch_id={batch_id}"))
        heads.select("payload_id").write.mode("overwrite").parquet(self.path(f"applied_payloads/batch_id={batch_id}"))


def value_state(spark: SparkSession, root: str) -> DataFrame:
    """Every value seen for a series and date: how often, and its first and last provenance."""
    return (spark.read.parquet(f"{root.rstrip('/')}/values").groupBy("source_series_id", "observation_date", "value")
            .agg(F.sum("n").alias("n"), F.min("first_key").alias("first_key"), F.max("last_key").alias("last_key")))


def revision_summary(state: DataFrame) -> DataFrame:
    """Per (native id, date): fetch count, distinct values, first/last value and fetch times."""
    return (state.groupBy("source_series_id", "observation_date")
            .agg(F.sum("n").alias("fetch_count"), F.count("*").alias("distinct_values"),
                 F.min_by("value", "first_key").alias("first_value"),
                 F.max_by("value", "last_key").alias("last_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.min("first_key.fetched_at").alias("first_fetched_at"),
                 F.max("last_key.fetched_at").alias("last_fetched_at")))


def run_revision_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None):
    writer = RevisionBatchWriter(root)
    query = (payload_stream(spark, landing, max_files_per_trigger).writeStream
             .foreachBatch(writer).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
