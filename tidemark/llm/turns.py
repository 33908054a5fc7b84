"""Conversations as runs of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame


def sorted_turns(turns: DataFrame, *order: str) -> DataFrame:
    """All rows of a conversation next to each other in one task, sorted by ``order``, nulls first.

    The sort spills to disk, so a task holds no more than its reader keeps.
    """
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """``conv_id, rows`` of each conversation; rows are tuples of the other columns, read as they come."""
    rows = (row for batch in batches for at in range(0, batch.num_rows, 256)
            for row in zip(*(column.to_pylist() for column in batch[at:at + 256].columns)))
    for conv_id, run in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in run)
