"""Turn raw documents into an encoded training mix.

Every stage reads what the one before it kept, as a stored table:
documents of poor quality go, repeated lines go, one document of each group of
near-duplicates stays, sources are mixed by weight, and the mix is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, jobs, lines, quality, simhash
from tidemark.operators.storage import stage
from tidemark.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents whose lines are good on the whole."""
    scores = quality.score(docs, jobs.quality_model(spark, base_dir))
    return docs.join(scores.filter("score >= 0.5").select("doc_id"), "doc_id", "left_semi")


def unique_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out lines that an earlier document has; all documents stay."""
    return lines.without_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    first = simhash.near_duplicates(docs).filter("doc_id = component_id")
    return docs.join(first.select("doc_id"), "doc_id", "left_semi")


def weighted_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source has its share; a repeated document is several rows."""
    copies = jobs.mixed_copies(docs).filter("copies > 0").select("doc_id", F.col("copies").alias("_copies"))
    return (docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every row of the mix."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality", good_quality), ("lines", unique_lines), ("near-duplicates", one_of_each_group),
          ("mix", weighted_mix), ("encode", encoded)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded mix."""
    docs = read_table(spark, base_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, base_dir), name)
    return docs
