"""Count the tokens of each document in flat token files that have no index.

Documents follow one another, each closed by a separator id.  Files are scanned in
blocks, in any order; a document may begin many blocks before it ends.  A running
maximum of separator positions over a file's blocks tells each block where the document
began that it closes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.storage import stage
from tidemark.sources.files import open_input

BLOCK_BYTES = 1 << 23


def token_counts(files: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """``path, doc_index long, start long, n_tokens long, closed boolean`` for every document.

    ``files(path, length)`` lists token files of little-endian unsigned integers, ``width``
    bytes each (2 or 4); a file's documents are numbered from 0.  Two separators in a row
    enclose an empty document.  Tokens after the last separator are a document that isn't
    closed.  An empty file has no documents; a length that is no multiple of ``width`` fails.
    """
    block = BLOCK_BYTES // width * width
    odd = F.raise_error(F.concat(F.lit("not a whole number of tokens: "), F.col("path")))
    length = F.when(F.col("length") % width == 0, F.col("length")).otherwise(odd.cast("long"))
    blocks = (files.select("path", length.alias("length")).filter("length > 0")
              .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block)))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_input(row["path"]) as file:
                    file.seek(row["offset"])
                    tokens = np.frombuffer(file.read(min(block, row["length"] - row["offset"])), f"<u{width}")
                first = row["offset"] // width
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([first]), pa.array([first + len(tokens)]),
                     pa.array([np.flatnonzero(tokens == separator) + first], pa.list_(pa.int64())),
                     pa.array([row["offset"] + block >= row["length"]])], ["path", "first", "stop", "ends", "last"])

    scanned = stage(blocks.repartition("path", "offset")
                    .mapInArrow(scan, "path string, first long, stop long, ends array<long>, last boolean"), "separators")
    # A file's blocks meet in one task as their last separator and their number of separators only.
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    sums = scanned.select("path", "first", F.array_max("ends").alias("last_end"), F.size("ends").alias("n"))
    carried = sums.select("path", "first", (F.coalesce(F.max("last_end").over(before), F.lit(-1)) + 1).alias("opened"),
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("index"))
    stitched = scanned.join(carried, ["path", "first"])
    tail = F.when(F.col("last") & (F.coalesce(F.array_max("ends") + 1, F.col("opened")) < F.col("stop")),
                  F.array("stop")).otherwise(F.array().cast("array<long>"))
    n_closed = F.size("ends")
    bounds = stitched.select("path", "index", n_closed.alias("n_closed"), F.concat("ends", tail).alias("stops"),
                             F.concat(F.array("opened"), F.transform("ends", lambda x: x + 1)).alias("starts"))
    docs = bounds.select("path", "index", "n_closed", F.posexplode(F.arrays_zip("starts", "stops")).alias("at", "doc"))
    return (docs.filter("doc.stops is not null")
            .select("path", (F.col("index") + F.col("at")).cast("long").alias("doc_index"), F.col("doc.starts").alias("start"),
                    (F.col("doc.stops") - F.col("doc.starts")).alias("n_tokens"), (F.col("at") < F.col("n_closed")).alias("closed")))
