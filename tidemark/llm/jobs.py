"""Ready-made corpus jobs: each reads the tables under one folder and applies an operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import bitsliced, bpe, graphsearch, lexical, lines, mixing, personal, quality, simhash, warc
from tidemark.operators.storage import stage
from tidemark.session import shared_dir
from tidemark.sources.tables import read_table


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a hash of their id, is kept from every fit."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_model(spark: SparkSession, base_dir: str) -> quality.LineModel:
    """The line model fitted on the labelled documents that are not held out."""
    labels = read_table(spark, base_dir, "labels").filter(~held_out(F.col("doc_id")))
    return quality.train(read_table(spark, base_dir, "documents"), labels)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, 1 being best, and whether it passes at 0.5."""
    scores = quality.score(read_table(spark, base_dir, "documents"), quality_model(spark, base_dir))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_good_lines", "n_lines")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def mixed_copies(docs: DataFrame) -> DataFrame:
    """How often each document is repeated when sources, in order of name, weigh 3, 1, 2 and so on.

    The mix holds one and a half times the words of all documents, and no document more than twice.
    """
    sized = stage(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (place - 1) % 3 + 1)))
    targets = stage(mixing.weighted_targets(sources), "mix-targets")
    copies = mixing.mix(sized, targets.select("source", "target"))
    return (copies.join(targets.select(F.col("source").alias("s"), "source_size"),
                        F.col("source").eqNullSafe(F.col("s"))).drop("s"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    return (mixed_copies(read_table(spark, base_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector, by graph search."""
    return graphsearch.nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.expr("vec_id % 20 = 0"), 20)


def best_quantised_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 best vectors by quantised inner product for every fiftieth vector, exactly."""
    return bitsliced.exact_top_k(read_table(spark, base_dir, "embeddings"), F.expr("vec_id % 50 = 0"), 5)


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = bpe.decode(bpe.encode(read_table(spark, base_dir, "documents"), path), path)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line has, up to two edits."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", F.size(F.split("text", "\n", -1)).alias("n_lines"))
    return lines.without_repeated_lines(docs)


def archived_pages(spark: SparkSession, base_dir: str, date: str = "2026-11-05T00:00:00Z") -> DataFrame:
    """Write all pages to web archives, read them back and state how each was recorded."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", payload.alias("payload"))
    pages = warc.with_revisits(pages).withColumn("payload_digest", warc.base32_sha1(F.col("payload")))
    captures = warc.assemble(warc.read_archives(warc.write_archives(pages, shared_dir(spark, "archives"), date)))
    block, page_of = F.col("response.block"), lambda uri: F.split_part(uri, F.lit(":"), F.lit(3)).cast("long")
    stated = F.regexp_extract(warc.http_header(block), r"Content-Length: (\d+)", 1).cast("long")
    return captures.select(page_of("capture_id").alias("page_id"), stated.alias("payload_bytes"),
                           F.split_part("response.payload_digest", F.lit(":"), F.lit(2)).alias("payload_digest"),
                           F.col("response.type").alias("record_type"), page_of("response.refers_to").alias("refers_to"))


def documents_with_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how much personal data of each kind it holds and where."""
    docs = read_table(spark, base_dir, "documents")
    spans = personal.personal_data(docs)
    kinds = F.array(*map(F.lit, personal.KINDS))
    place = F.struct(F.array_position(kinds, F.col("kind")).alias("order"), "start", "end", "kind")
    listed = lambda places: F.array_join(F.transform(F.array_sort(places), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    per_doc = spans.groupBy("doc_id").agg(
        *[F.count_if(F.col("usual") & (F.col("kind") == k)).alias(f"n_{k}") for k in personal.KINDS],
        F.collect_list(F.when(F.col("usual"), place)).alias("usual"), F.collect_list(place).alias("spans"))
    return (docs.select("doc_id").join(per_doc, "doc_id", "left")
            .select("doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in personal.KINDS],
                    F.sha2(F.coalesce(listed("usual"), F.lit("")), 256).alias("base_sha256"),
                    F.coalesce(listed("spans"), F.lit("")).alias("spans")))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that say most about each item of the benchmark, by the terms they share."""
    return lexical.ranked_search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), 10)
