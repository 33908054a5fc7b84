"""Governance: validating the asset catalog against the controlled vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Catalog field -> ontology domain that controls its values.
FIELD_DOMAINS = (("asset_type", "Asset Type"), ("source", "Source"), ("category", "Category"),
                 ("sub_category", "Sub Category"), ("granularity", "Granularity"),
                 ("status", "Status"))
# Fields that may be left empty.
OPTIONAL_FIELDS = ("sub_category",)
DONE_STATUSES = ("Ingested", "Deprecated")

ONTOLOGY_SCHEMA = ("domain string, standard string, term string, parent_term string, "
                   "definition string, scope string, version int, is_active boolean")
CATALOG_SCHEMA = ("asset_id string, asset_type string, name string, source string, category string, "
                  "sub_category string, granularity string, status string, rationale string, "
                  "sprint int, created_timestamp timestamp")


def read_controlled_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a hand-maintained CSV list with a fixed schema (no inference, no drift)."""
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def catalog_validate(catalog: DataFrame, ontology: DataFrame) -> DataFrame:
    """Unknown or inactive terms, blank ids and duplicate ids in the catalog.

    Catalog values are unpivoted to (field, value) rows and anti-joined against
    the active terms of each field's domain (exact match, case and spaces kept).
    """
    domains = catalog.sparkSession.createDataFrame(list(FIELD_DOMAINS), "field string, domain string")
    active = (ontology.filter(F.col("is_active") == True)
              .select("domain", F.col("term").alias("value")).distinct()
              .join(F.broadcast(domains), "domain"))  # a fixed six-row mapping
    fields = [f for f, _ in FIELD_DOMAINS]
    long = catalog.select("asset_id", "name", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("kv")) \
        .select("asset_id", "name", "kv.field", "kv.value")
    blank = F.col("value").isNull() | (F.trim(F.col("value")) == "")
    optional = F.col("field").isin(list(OPTIONAL_FIELDS))
    checked = long.filter(~(optional & blank))
    # A blank value in a required field is an issue even if the vocabulary holds a blank term.
    not_in_vocabulary = (checked.filter(~blank)
                         .join(active.select("field", "value"), ["field", "value"], "left_anti"))
    unknown = (not_in_vocabulary.unionByName(checked.filter(blank))
               .select("asset_id", "name", "field", "value", F.lit("unknown_term").alias("issue")))
    id_blank = F.col("asset_id").isNull() | (F.trim(F.col("asset_id")) == "")
    blank_ids = (catalog.filter(id_blank)
                 .select("asset_id", "name", F.lit(None).cast("string").alias("field"),
                         F.lit(None).cast("string").alias("value"), F.lit("blank_id").alias("issue")))
    dup_keys = (catalog.filter(~id_blank).groupBy("asset_id").count().filter(F.col("count") > 1)
                .select("asset_id"))
    dups = (catalog.join(dup_keys, "asset_id")
            .select("asset_id", "name", F.lit(None).cast("string").alias("field"),
                    F.lit(None).cast("string").alias("value"), F.lit("duplicate_id").alias("issue")))
    return unknown.unionByName(blank_ids).unionByName(dups)


def catalog_worklist(catalog: DataFrame, ontology: DataFrame, series: DataFrame) -> DataFrame:
    """Assets per (status, parent category) and how many are still to ingest."""
    id_ok = F.col("asset_id").isNotNull() & (F.trim(F.col("asset_id")) != "")
    latest = (catalog.filter(id_ok)
              .groupBy("asset_id")
              .agg(F.max_by(F.struct("status", "category", "sub_category"),
                            F.struct("created_timestamp", "name")).alias("a"))
              .select("asset_id", "a.status", "a.category", "a.sub_category"))
    parents = (ontology.filter((F.col("is_active") == True) & (F.col("domain") == "Sub Category"))
               .groupBy(F.col("term").alias("sub_category"))
               .agg(F.max("parent_term").alias("parent_term")))
    known = series.select(F.col("source_series_id").alias("asset_id")).distinct()
    known = known.withColumn("is_known", F.lit(True))
    rows = (latest.join(parents, "sub_category", "left")
            .join(known, "asset_id", "left")
            .withColumn("parent_category", F.coalesce(F.col("parent_term"), F.col("category"))))
    pending = (~F.coalesce(F.col("status").isin(list(DONE_STATUSES)), F.lit(False))
               & F.col("is_known").isNull())
    return (rows.groupBy("status", "parent_category")
            .agg(F.count("*").alias("asset_count"), F.count_if(pending).alias("to_ingest")))
