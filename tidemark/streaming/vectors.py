"""A cell index over description embeddings that takes in new series as they arrive.

The index is three tables of additions, one partition per batch: unit vectors, the cell of
each series, and each cell's vector sum and size.  New series go to the cell whose centre is
nearest.  Only cells that have grown to twice the usual size are clustered again, among
themselves; all other series stay where they are.  A batch reads what came before it and
replaces its own partitions, so one that is repeated after a stop leaves the same index.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import vectors as vec
from tidemark.operators.storage import stage, table_exists

TABLES = {"vectors": "id long, v array<double>", "members": "id long, cell_id int",
          "cells": "cell_id int, total array<double>, size long, clustered long"}


class CellIndex:
    """The stored index under ``root``, as it was before batch ``before`` (by default, with all batches)."""

    def __init__(self, spark: SparkSession, root: str, before: int | None = None):
        self.spark, self.root, self.before = spark, root.rstrip("/"), before

    def table(self, name: str) -> DataFrame:
        path, schema = f"{self.root}/{name}", f"{TABLES[name]}, batch long"
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(path)
        return rows if self.before is None else rows.filter(F.col("batch") < self.before)

    def members(self) -> DataFrame:
        """``id, cell_id``: where each series is now."""
        return self.table("members").groupBy("id").agg(F.max_by("cell_id", "batch").alias("cell_id"))

    def cells(self) -> list[Row]:
        """Vector sum and size of every cell, in order of cell id; their number grows with the root of the series."""
        state = F.max_by(F.struct("total", "size", "clustered"), "batch").alias("c")
        return self.table("cells").groupBy("cell_id").agg(state).select("cell_id", "c.*").orderBy("cell_id").collect()

    def write(self, name: str, rows: DataFrame, batch: int) -> DataFrame:
        path = f"{self.root}/{name}/batch={batch}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(TABLES[name]).parquet(path)


def take_in(root: str):
    """The ``foreachBatch`` function that adds a batch of ``series_id, description_embedding`` to the index.

    A series that is in the index already keeps its vector.  A cell is clustered again once
    it has doubled, so a large group of equal vectors isn't read with every batch.
    """
    def apply(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        index = CellIndex(spark, root, before=number)
        units = vec.unit_vectors(batch.dropDuplicates(["series_id"]))
        new = index.write("vectors", units.join(index.table("vectors").select("id"), "id", "left_anti"), number)
        cells = index.cells()
        n_new = new.count()
        usual = vec.n_cells_for(sum(c.size for c in cells) + n_new)
        changed: dict[int, tuple[np.ndarray, int, int]] = {}  # vector sum, size, size when last clustered
        crowded, kept, again, n_again = [], None, new, n_new
        if cells:
            placed = stage(new.withColumn("cell_id", vec.nearest_centre(np.array([c.total for c in cells]))("v")), "placed-vectors")
            for cell, total, size in placed.groupBy("cell_id").agg(
                    vector_to_array(Summarizer.sum(array_to_vector("v"))), F.count("*")).collect():  # one row per cell
                old = cells[cell]
                changed[cell] = np.add(old.total, total), old.size + size, old.clustered
            crowded = sorted(c for c, (_, size, clustered) in changed.items() if size > 2 * max(usual, clustered))
            full = F.broadcast(spark.createDataFrame([(c,) for c in crowded], "cell_id int"))
            kept = placed.join(full, "cell_id", "left_anti").select("id", "cell_id")
            n_again = sum(changed[c][1] for c in crowded)
            if crowded:
                earlier = index.members().join(full, "cell_id", "left_semi").join(index.table("vectors"), "id")
                again = placed.join(full, "cell_id", "left_semi").select("id", "v").unionByName(earlier.select("id", "v"))
        if n_again:
            found, centres = vec.kmeans_cells(again, math.ceil(n_again / usual))
            sizes = sorted((r.cell_id, r["count"]) for r in found.groupBy("cell_id").count().collect())  # one row per cell
            ids = [*crowded, *range(len(cells), len(cells) + len(sizes))]  # old ids are used again, so there are no gaps
            for cell in crowded:
                changed[cell] = changed[cell][0], 0, 0
            for cell, (at, size) in zip(ids, sizes):
                changed[cell] = centres[at] * size, size, size
            names = spark.createDataFrame([(at, cell) for cell, (at, _) in zip(ids, sizes)], "cell_id int, name int")
            found = found.join(F.broadcast(names), "cell_id").select("id", F.col("name").alias("cell_id"))
            kept = found if kept is None else kept.unionByName(found)
        if kept is not None:
            index.write("members", kept, number)
            rows = [(cell, [float(x) for x in total], size, clustered) for cell, (total, size, clustered) in changed.items()]
            index.write("cells", spark.createDataFrame(rows, TABLES["cells"]), number)

    return apply


def search(spark: SparkSession, root: str, k: int, probes: int, exact: bool = False) -> DataFrame:
    """The ``k`` nearest others of every series in the index, from the ``probes`` cells nearest to it.

    With ``exact`` all cells that can hold a nearer one are searched as well.
    """
    index = CellIndex(spark, root)
    units, members = index.table("vectors").select("id", "v"), stage(index.members(), "cell-members")
    if members.isEmpty():
        return spark.createDataFrame([], "qid long, match_id long, similarity double, rank int")
    cells = stage(vec.cell_table(members, units, np.array([c.total for c in index.cells()])), "cells")
    if not exact:
        cells = cells.withColumn("radius", F.lit(0.0))  # cells then rank by their centres
    return vec.top_k_search(units.toDF("qid", "qv"), units, cells, members, k=k, first_probes=probes, exact=exact)


def run_index_stream(series: DataFrame, root: str, checkpoint: str) -> None:
    """Take all series of the stream that haven't been taken in yet into the index under ``root``."""
    query = (series.select("series_id", "description_embedding").writeStream.foreachBatch(take_in(root))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
