"""SimHash near-duplicates: fingerprints of word shingles, linked by Hamming distance.

The links come from a hierarchical index over fingerprints sorted by Gray rank.
Neighbours in that order share most bits, so an index node can hold the bits all of
its members share as one masked pattern.  A search walks down from the top, adds up
the differences to each newly shared pattern and drops a whole group as soon as the
sum passes the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.operators.storage import stage

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
FANOUT = 8
CELL_ROWS = 1 << 16      # larger cells are dealt out over several tasks
SLAB_ROWS = 1 << 17      # rows searched together in a task
FRONTIER = 1 << 22       # (fingerprint, group) pairs held at once during a search


# Fingerprints ----------------------------------------------------------------
def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text: bit i is set if it is in over half the shingle hashes."""
    words = text.lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1:]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, 1 << 16):
        spans = zip(starts[at:at + (1 << 16)].tolist(), last[at:at + (1 << 16)].tolist())
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` for every row of ``docs(doc_id, text)``; null and blank texts get zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            fps = [fingerprint(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


# Gray-order index ------------------------------------------------------------
def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Levels of groups over fingerprints sorted by (cell, Gray rank).

    ``bits`` and ``mask`` of a node are the bits its members share beyond what its
    parent already holds; ``first``/``last`` bound its children one level below.
    """

    def __init__(self, cell: np.ndarray, fp: np.ndarray):
        self.fp = fp
        ones, zeros, owner = fp, ~fp, cell
        levels = []
        while True:
            heads = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            levels.append({"ones": ones, "zeros": zeros})
            if len(heads) == len(owner):
                break
            run = np.repeat(heads, np.diff(np.append(heads, len(owner))))
            first = np.flatnonzero((np.arange(len(owner)) - run) % FANOUT == 0)
            levels[-1]["groups"] = np.append(first, len(owner))
            ones, zeros = np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first)
            owner = owner[first]
        self.top_cell = owner
        self.levels = levels[::-1]
        above = np.zeros(len(self.levels[0]["ones"]), np.uint64)
        rows = None
        for depth, level in enumerate(self.levels):
            shared = level["ones"] | level["zeros"]
            level["mask"] = shared & ~above
            level["bits"] = level["ones"] & level["mask"]
            if depth + 1 < len(self.levels):
                groups = self.levels[depth + 1]["groups"]
                level["first"], level["size"] = groups[:-1], np.diff(groups)
                above = np.repeat(shared, level["size"])
        for level in self.levels[::-1]:  # last row below each node, to search each pair once
            rows = np.arange(len(fp)) if rows is None else rows[level["first"] + level["size"] - 1]
            level["last_row"] = rows

    def pairs(self, lo: int, hi: int, top: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows (i, j), lo <= i < hi, i < j, of one cell whose fingerprints differ in at most ``max_bits`` bits."""
        query, node = np.arange(lo, hi), top[lo:hi]
        differ = np.zeros(hi - lo, np.uint8)
        for depth, level in enumerate(self.levels):
            differ = differ + np.bitwise_count((self.fp[query] ^ level["bits"][node]) & level["mask"][node])
            keep = (differ <= max_bits) & (level["last_row"][node] > query)
            query, node, differ = query[keep], node[keep], differ[keep]
            if depth + 1 < len(self.levels):
                size = level["size"][node]
                at = np.cumsum(size) - size
                node = np.repeat(level["first"][node] - at, size) + np.arange(size.sum())
                query, differ = np.repeat(query, size), np.repeat(differ, size)
        return query, node


def merge_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Union of the pairs (i, j) into ``root``, which maps each row to the smallest row it is linked to."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j = i[apart], j[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(root, root[root]):
            root = root[root]


def link_cells(cell: np.ndarray, fp: np.ndarray, node: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """One link per fingerprint to the first row of its group; cells are compared within themselves only."""
    order = np.lexsort((gray_rank(fp), cell))
    cell, fp, node = cell[order], fp[order], node[order]
    index = GrayIndex(cell, fp)
    heads = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    sizes = np.diff(np.append(heads, len(cell)))
    top = np.repeat(np.arange(len(heads)), sizes)
    work = np.cumsum(np.repeat(sizes, sizes))
    root, lo = np.arange(len(cell)), 0
    while lo < len(cell):
        done = work[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(work, done + FRONTIER, "right")))
        root = merge_roots(root, *index.pairs(lo, hi, top, max_bits))
        lo = hi
    linked = root != np.arange(len(cell))
    return node[linked], node[root[linked]]


# Distributed linking ---------------------------------------------------------
def hamming_links(codes: DataFrame, max_bits: int = MAX_BITS, blocks: int | None = None) -> DataFrame:
    """Links ``src, dst`` that connect all of ``codes(node long, fp long)`` within ``max_bits`` bits.

    Cut into ``blocks`` > max_bits pieces, two such fingerprints agree in at least
    ``blocks - max_bits`` pieces, so they meet in the cell of those pieces.  More blocks
    make more, smaller cells: worth it beyond some 10^9 fingerprints.  A cell of more
    than CELL_ROWS rows is split into parts, and each pair of parts is one task's work.
    Output is at most one link per fingerprint and cell, never all pairs.
    """
    blocks = blocks or max_bits + 1
    edges = [64 * b // blocks for b in range(blocks + 1)]
    pieces = [((1 << edges[b + 1]) - (1 << edges[b])) for b in range(blocks)]
    masks = [sum(pieces[b] for b in chosen) for chosen in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    cells = codes.select("node", "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed]))
                         .alias("piece", "bits"))
    large = (cells.groupBy("piece", "bits").count().filter(F.col("count") > CELL_ROWS)
             .withColumn("parts", F.ceil(F.col("count") / CELL_ROWS).cast("int")).drop("count"))
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    dealt = (cells.join(large, ["piece", "bits"], "left").fillna(1, ["parts"]).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("node", "fp", F.xxhash64("piece", "bits", F.least("part", "other"), F.greatest("part", "other"))
                     .alias("cell")))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= SLAB_ROWS:
                rows = pd.concat(held)
                tail = rows["cell"].to_numpy() == rows["cell"].iloc[-1]  # its rows may go on in the next batch
                held = [rows[tail]]
                if not tail.all():
                    yield links(rows[~tail])
        if held:
            yield links(pd.concat(held))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        src, dst = link_cells(rows["cell"].to_numpy(), rows["fp"].to_numpy().view(np.uint64),
                              rows["node"].to_numpy(), max_bits)
        return pd.DataFrame({"src": src, "dst": dst})

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInPandas(run, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are chained by steps of at most ``max_bits`` bits.

    Takes ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
    Returns ``doc_id long, fingerprint string`` (16 hex digits) and ``component_id long``,
    the smallest doc_id of the group.  Texts without words have fingerprint zero and link
    like any other; equal texts always share a group; an empty table gives an empty result.
    """
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    codes = prints.groupBy("fp").agg(F.min("doc_id").alias("node"))
    groups = connected_components(hamming_links(codes, max_bits))
    found = codes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return (prints.join(found, "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))
