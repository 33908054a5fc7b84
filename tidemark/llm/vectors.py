"""What the vector searches share: usable vectors, parts of a table, and queries against each part."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS = 1 << 11   # queries that meet one part of the index in one task


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id long, vector array<double>`` of the rows with an id and only finite components."""
    x = F.col(vector_col).cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (table.filter(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & ~odd)
            .select(F.col(id_col).cast("long").alias("vec_id"), x.alias("vector")))


def in_parts(vectors: DataFrame, part_rows: int) -> tuple[DataFrame, dict[int, int]]:
    """Deal vectors of equal length into parts of about ``part_rows`` rows; also the parts per length."""
    parts = {r["width"]: -(-r["count"] // part_rows)
             for r in vectors.groupBy(F.size("vector").alias("width")).count().collect()}  # one row per vector length
    if not parts:
        return vectors.withColumn("width", F.size("vector")).withColumn("part", F.lit(0)), parts
    n = F.element_at(F.create_map(*[F.lit(x) for kv in parts.items() for x in kv]), F.size("vector"))
    return (vectors.withColumn("width", F.size("vector"))
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), n).cast("int"))), parts


def search_parts(index: DataFrame, queries: DataFrame, parts: dict[int, int], found: Callable, k: int,
                 score_type: str) -> DataFrame:
    """The best ``k`` answers to every query over all parts of an index.

    ``index(width, part, ...)`` has one row per part and ``queries(vec_id, vector)`` are
    dealt into batches; ``found(part_row, query_ids, query_vectors)`` returns arrays
    (query_id, vec_id, score) with at most ``k`` answers per query.  Queries meet only
    vectors of their own length.  Returns ``query_id, rank, vec_id, score``, best first,
    ties to the smaller vec_id.
    """
    schema = f"query_id long, vec_id long, score {score_type}"
    if not parts:
        return index.sparkSession.createDataFrame([], f"query_id long, rank int, vec_id long, score {score_type}")
    batches = max(1, -(-queries.count() // QUERY_ROWS))
    n = F.element_at(F.create_map(*[F.lit(x) for kv in parts.items() for x in kv]), F.size("vector"))
    asked = (queries.withColumn("width", F.size("vector")).filter(n.isNotNull())
             .withColumn("part", F.explode(F.sequence(F.lit(0), n - 1)))
             .withColumn("batch", F.pmod(F.xxhash64("vec_id"), F.lit(batches)).cast("int")))
    offered = index.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))

    def answer(part: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        if part.empty or batch.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, others, scores = found(part.iloc[0], batch["vec_id"].to_numpy(), np.stack(batch["vector"].to_numpy()))
        return pd.DataFrame({"query_id": ids, "vec_id": others, "score": scores})

    key = ["width", "part", "batch"]
    hits = offered.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(answer, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
