"""The property graph of indicators, providers and countries as vertex and edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.storage import stage

ROUNDS_PER_STAGE = 4   # of the centrality scores, between two stored tables
EDGE_COLUMNS = ("src_label", "src_id", "edge_type", "dst_label", "dst_id", "strength", "lag_months", "correlation")


def country_of(geography: F.Column) -> F.Column:
    return F.split(geography, "-", 2)[0]


def build_edges(series: DataFrame, sources: DataFrame, links: DataFrame) -> DataFrame:
    """Typed edges: PUBLISHED_BY and MEASURES from the dimension, the rest from links."""
    none_d = F.lit(None).cast("double")
    none_i = F.lit(None).cast("int")
    published = (series.join(sources.select("source_id", "source_name"), "source_id")
                 .select(F.lit("Indicator").alias("src_label"), F.col("series_id").cast("string").alias("src_id"),
                         F.lit("PUBLISHED_BY").alias("edge_type"), F.lit("DataSource").alias("dst_label"),
                         F.col("source_name").alias("dst_id"), none_d.alias("strength"),
                         none_i.alias("lag_months"), none_d.alias("correlation")))
    measures = (series.filter(F.col("geography").isNotNull())
                .select(F.lit("Indicator").alias("src_label"), F.col("series_id").cast("string").alias("src_id"),
                        F.lit("MEASURES").alias("edge_type"), F.lit("Country").alias("dst_label"),
                        country_of(F.col("geography")).alias("dst_id"), none_d.alias("strength"),
                        none_i.alias("lag_months"), none_d.alias("correlation")))
    linked = links.select(F.lit("Indicator").alias("src_label"), F.col("src_series_id").cast("string").alias("src_id"),
                          F.upper(F.trim(F.col("link_type"))).alias("edge_type"),
                          F.lit("Indicator").alias("dst_label"), F.col("dst_series_id").cast("string").alias("dst_id"),
                          "strength", "lag_months", "correlation")
    return published.unionByName(measures).unionByName(linked)


def build_vertices(series: DataFrame, sources: DataFrame) -> DataFrame:
    """Vertices: Indicator per series, DataSource per provider, Country per geography prefix."""
    ind = series.select(F.lit("Indicator").alias("label"), F.col("series_id").cast("string").alias("id"),
                        F.col("series_name").alias("name"))
    src = sources.select(F.lit("DataSource").alias("label"), F.col("source_name").alias("id"),
                         F.col("source_name").alias("name"))
    ctry = (series.filter(F.col("geography").isNotNull())
            .select(F.lit("Country").alias("label"), country_of(F.col("geography")).alias("id"))
            .distinct().withColumn("name", F.col("id")))
    return ind.unionByName(src).unionByName(ctry)


def match_nodes(vertices: DataFrame) -> DataFrame:
    return vertices.groupBy("label").agg(F.count("*").alias("node_count"))


def match_edges(series: DataFrame, links: DataFrame, edge_type: str = "INFLUENCES",
                min_strength: float = 0.7) -> DataFrame:
    """One-hop pattern: (a:Indicator)-[edge_type, strength > min]->(b:Indicator), both ends known."""
    names = series.select("series_id", "series_name")
    return (links.filter((F.upper(F.trim(F.col("link_type"))) == edge_type) & (F.col("strength") > min_strength))
            .join(names.select(F.col("series_id").alias("src_series_id"), F.col("series_name").alias("src_name")),
                  "src_series_id")
            .join(names.select(F.col("series_id").alias("dst_series_id"), F.col("series_name").alias("dst_name")),
                  "dst_series_id")
            .select("link_id", "src_series_id", "src_name", "dst_series_id", "dst_name", "strength"))


def influences(series: DataFrame, links: DataFrame, series_type: str = "FX", edge_type: str = "INFLUENCES") -> DataFrame:
    """Indicators of one type with every link of one type that leads to them from a known indicator.

    An indicator without such a link gives one row without link columns.
    """
    sources = series.select(F.col("series_id").alias("src_series_id"), F.col("series_name").alias("src_name"))
    incoming = (links.filter(F.upper(F.trim("link_type")) == edge_type).join(sources, "src_series_id")
                .select(F.col("dst_series_id").alias("series_id"), "link_id", "src_series_id", "src_name", "strength"))
    return (series.filter(F.col("series_type") == series_type).select("series_id", "series_name", "geography")
            .join(incoming, "series_id", "left"))


def strongest_paths(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Everything that ``sources(series_id)`` reach over directed ``links(src_series_id, dst_series_id, strength)``.

    ``effect`` is the greatest product of strengths (each above 0 and at most 1) over all
    paths, ``hops`` the fewest links of any path.  Each round follows links only from where
    the last one found something better, and ends when nothing improves.
    """
    steps = stage(links.filter((F.col("strength") > 0) & (F.col("strength") <= 1) & (F.col("src_series_id") != F.col("dst_series_id")))
                  .groupBy(F.col("src_series_id").alias("at"), F.col("dst_series_id").alias("next"))
                  .agg(F.max("strength").alias("strength")), "path-links")
    best = None
    front = sources.select(F.col("series_id").alias("source"), F.col("series_id").alias("at"),
                           F.lit(1.0).alias("effect"), F.lit(0).alias("hops")).distinct()
    while True:
        found = (front.join(steps, "at").filter(F.col("next") != F.col("source"))
                 .groupBy("source", F.col("next").alias("at"))
                 .agg(F.max(F.col("effect") * F.col("strength")).alias("new_effect"), F.min(F.col("hops") + 1).alias("new_hops")))
        if best is None:
            best = found.select("source", "at", F.lit(None).cast("double").alias("effect"), F.lit(None).cast("int").alias("hops")).limit(0)
        better = (F.col("new_effect") > F.coalesce("effect", F.lit(0.0))) | F.col("hops").isNull() | (F.col("new_hops") < F.col("hops"))
        best = stage(best.drop("better").join(found, ["source", "at"], "full")
                     .select("source", "at", F.greatest("effect", "new_effect").alias("effect"), F.least("hops", "new_hops").alias("hops"),
                             F.coalesce(better, F.lit(False)).alias("better")), "paths")
        front = best.filter("better").drop("better")
        if front.isEmpty():
            return best.drop("better")


def centrality(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """How much each series on ``links(src_series_id, dst_series_id, strength)`` drives the others.

    A series hands its score back to its drivers in proportion to their strength, and a share
    of ``1 - damping`` is spread evenly, as is the score of series that nothing drives.  Both
    even parts are the same for all, so they are 1 while the rounds run and the scores are
    scaled to a total of 1 in the end.  Returns ``series_id, score, drives``.
    """
    pairs = (links.filter((F.col("strength") > 0) & (F.col("strength") <= 1) & (F.col("src_series_id") != F.col("dst_series_id")))
             .groupBy("src_series_id", "dst_series_id").agg(F.sum("strength").alias("strength")))
    totals = pairs.groupBy("dst_series_id").agg(F.sum("strength").alias("total"))
    shares = stage(pairs.join(totals, "dst_series_id")
                   .select("src_series_id", "dst_series_id", (F.col("strength") / F.col("total")).alias("share")), "driver-shares")
    drives = shares.groupBy(F.col("src_series_id").alias("series_id")).agg(F.count("*").alias("drives"))
    driven = shares.select(F.col("dst_series_id").alias("series_id")).distinct()
    nodes = stage(drives.join(driven, "series_id", "full").select("series_id", F.coalesce("drives", F.lit(0)).alias("drives")), "drivers")
    scores = nodes.select("series_id", F.lit(1.0).alias("score"))
    while True:
        following = scores
        for _ in range(ROUNDS_PER_STAGE):
            handed = (shares.join(following.withColumnRenamed("series_id", "dst_series_id"), "dst_series_id")
                      .groupBy(F.col("src_series_id").alias("series_id")).agg(F.sum(F.col("share") * F.col("score")).alias("handed")))
            following = (nodes.join(handed, "series_id", "left")
                         .select("series_id", (1 + damping * F.coalesce("handed", F.lit(0.0))).alias("score")))
        before = scores.select("series_id", F.col("score").alias("before"))
        stored = stage(following.join(before, "series_id"), "driver-scores")
        scores = stored.drop("before")
        if stored.filter(F.abs(F.col("score") - F.col("before")) > tolerance * F.col("score")).isEmpty():
            total = scores.agg(F.sum("score")).first()[0]
            return nodes.join(scores, "series_id").select("series_id", (F.col("score") / F.lit(total)).alias("score"), "drives")
