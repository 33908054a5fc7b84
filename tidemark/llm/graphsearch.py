"""Approximate nearest neighbours by inner product over pruned proximity graphs.

The table is dealt into shards, and each shard gets a directed graph.  A greedy search
from the entry point proposes neighbours for every vector; pruning then keeps a
candidate only if no kept neighbour is much closer to it, so that few edges lead in all
directions.  Equal vectors are one point of the graph, since edges among them would lead
nowhere else.  Queries walk every shard with a beam, and the best answers are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import in_parts, search_parts, usable_vectors
from tidemark.operators.storage import stage

SHARD_ROWS = 1 << 14
DEGREE = 32         # edges kept per vector
BEAM = 64           # candidates a search holds
RELAX = 1.2         # how much closer a kept neighbour must be to make a candidate redundant
SPREAD = 4          # candidates a search step expands
BATCH = 512


def beam_search(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nearest points found for each query, nearest first, and their squared distances.

    All queries advance together; each step expands the nearest candidates not yet
    expanded.  Missing places hold -1 and infinity.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    norms = np.einsum("ij,ij->i", points, points)
    near = np.full((n, beam), -1, np.int64)
    far = np.full((n, beam), np.inf, np.float32)
    done = np.ones((n, beam), bool)
    seen = np.zeros((n, len(points) + 1), bool)  # the last column stands for missing edges
    seen[:, entry] = seen[:, -1] = True
    near[:, 0], far[:, 0], done[:, 0] = entry, norms[entry] - 2 * queries @ points[entry], False
    while not done.all():
        pick = np.argsort(np.where(done, np.inf, far), axis=1, kind="stable")[:, :SPREAD]
        fresh = ~done[rows, pick]
        done[rows, pick] = True
        next_to = np.where(fresh[:, :, None], edges[near[rows, pick]], -1).reshape(n, -1)
        next_to = np.sort(next_to, axis=1)
        new = ~seen[rows, next_to]
        new[:, 1:] &= next_to[:, 1:] != next_to[:, :-1]
        seen[rows, next_to] = True
        q, c = np.nonzero(new)
        gap = np.full(next_to.shape, np.inf, np.float32)
        at = next_to[q, c]
        gap[q, c] = norms[at] - 2 * np.einsum("ij,ij->i", queries[q], points[at])
        near, far = np.hstack([near, next_to]), np.hstack([far, gap])
        done = np.hstack([done, ~new])
        best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
        near, far, done = near[rows, best], far[rows, best], done[rows, best]
    order = np.argsort(far, axis=1, kind="stable")
    near, far = near[rows, order], far[rows, order]
    return np.where(np.isinf(far), -1, near), far + np.einsum("ij,ij->i", queries, queries)[:, None]


def pruned(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """At most ``degree`` diverse neighbours for each of the points ``own``, from rows of candidates (-1: none)."""
    n, width = candidates.shape
    rows = np.arange(n)
    candidates = np.sort(np.where(candidates == own[:, None], -1, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    there = points[candidates]
    norms = np.einsum("ijk,ijk->ij", there, there)
    here = points[own]
    gap = norms - 2 * np.einsum("ijk,ik->ij", there, here) + np.einsum("ij,ij->i", here, here)[:, None]
    between = norms[:, :, None] + norms[:, None, :] - 2 * there @ there.transpose(0, 2, 1)
    gap = np.where(candidates < 0, np.inf, gap)
    left, kept = gap.copy(), np.full((n, degree), -1, np.int64)
    for k in range(degree):
        nearest = left.argmin(axis=1)
        open_rows = np.isfinite(left[rows, nearest])
        if not open_rows.any():
            break
        kept[:, k] = np.where(open_rows, candidates[rows, nearest], -1)
        redundant = RELAX**2 * between[rows, nearest] <= gap
        left[redundant & open_rows[:, None]] = np.inf
        left[rows, nearest] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> tuple[np.ndarray, int]:
    """Edges (row, degree) with -1 for none, and the entry point.

    Points join in batches that at most double the graph; each batch searches what is
    there, and the points it links to get an edge back, pruned once they have too many.
    """
    centre = points.mean(axis=0)
    entry = int(np.argmin(((points - centre) ** 2).sum(axis=1)))
    edges = np.full((len(points) + 1, degree), -1, np.int64)
    order = np.random.default_rng(0).permutation(len(points))
    order = np.concatenate(([entry], order[order != entry]))
    lo = 1
    while lo < len(order):
        batch = order[lo:lo + min(lo, BATCH)]
        lo += len(batch)
        near, _ = beam_search(points, edges, entry, points[batch], beam)
        peers = np.broadcast_to(batch[:16], (len(batch), len(batch[:16]))) if lo <= BATCH else near[:, :0]
        edges[batch] = pruned(points, batch, np.hstack([near, peers]), degree)
        source, target = np.repeat(batch, degree), edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        heads, first, counts = np.unique(target, return_index=True, return_counts=True)
        for a in range(0, len(heads), BATCH):  # edges back, for a bounded number of points at a time
            h, c = heads[a:a + BATCH], np.minimum(counts[a:a + BATCH], 2 * degree)
            back = np.full((len(h), int(c.max())), -1, np.int64)
            at = np.arange(back.shape[1])
            inside = at < c[:, None]
            back[inside] = source[(first[a:a + BATCH, None] + at)[inside]]
            both = np.hstack([edges[h], back])
            held = (both >= 0).sum(axis=1)
            packed = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), axis=1)
            full = held > degree
            edges[h[~full]] = packed[~full, :degree]
            if full.any():
                edges[h[full]] = pruned(points, h[full], both[full], degree)
    return edges, entry


def lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors of equal length with one more component: the nearest then has the largest inner product."""
    square = np.einsum("ij,ij->i", vectors, vectors)
    return np.hstack([vectors, np.sqrt(np.maximum(square.max() - square, 0))[:, None]]).astype(np.float32)


def nearest_neighbours(table: DataFrame, is_query, k: int, beam: int = BEAM) -> DataFrame:
    """For each query row, about the ``k`` other rows with the largest inner product.

    Takes ``vec_id`` (unique) and ``embedding``; ``is_query`` is a condition on vec_id.
    Returns ``query_id long, rank int, vec_id long, score double``, best first, ties to the
    smaller vec_id; the scores are exact.  Vectors that are null, empty, zero, or hold null
    or non-finite components take no part.  Only vectors of equal length are compared.
    Every row is in a graph and every query searches all graphs; a wider beam finds more.
    """
    vectors = usable_vectors(table).filter(F.exists("vector", lambda x: x != 0))
    dealt, parts = in_parts(vectors, SHARD_ROWS)
    beam = max(beam, 2 * (k + 1))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        ids, values = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()) + 0.0  # no negative zeros
        point, _ = pd.factorize(np.array([v.tobytes() for v in values], object))
        copy = pd.Series(point).groupby(point).cumcount().to_numpy()
        values = values[copy == 0]
        listed = np.argsort(point, kind="stable")
        listed = listed[copy[listed] <= k]  # a query can be one of the copies and then needs k others
        largest = np.abs(values).max()
        edges, entry = build_graph(lifted(values / largest))
        return pd.DataFrame({"width": rows["width"].iloc[:1], "part": rows["part"].iloc[:1], "entry": [entry],
                             "ids": [ids[listed].tobytes()], "copies": [np.bincount(point[listed]).tobytes()],
                             "vectors": [values.tobytes()],
                             "edges": [edges.astype(np.int32).tobytes()]})

    def found(shard: pd.Series, query_ids: np.ndarray, queries: np.ndarray):
        ids = np.frombuffer(shard["ids"], np.int64)
        copies = np.frombuffer(shard["copies"], np.int64)
        first = np.cumsum(copies) - copies
        values = np.frombuffer(shard["vectors"], np.float64).reshape(len(copies), -1)
        edges = np.frombuffer(shard["edges"], np.int32).reshape(len(copies) + 1, -1).astype(np.int64)
        points = lifted(values / np.abs(values).max())
        out = []
        for a in range(0, len(queries), BATCH):
            asked = queries[a:a + BATCH]
            aim = np.hstack([asked / np.abs(asked).max(axis=1)[:, None], np.zeros((len(asked), 1))]).astype(np.float32)
            near, _ = beam_search(points, edges, int(shard["entry"]), aim, min(beam, len(copies)))
            q, c = np.nonzero(near >= 0)
            point = near[q, c]
            score = np.einsum("ij,ij->i", asked[q], values[point])
            n = copies[point]
            row = np.arange(n.sum()) + np.repeat(first[point] - (np.cumsum(n) - n), n)
            q, other, score = np.repeat(q, n), ids[row], np.repeat(score, n)
            best = np.lexsort((other, -score, q))
            best = best[other[best] != query_ids[a + q[best]]]
            place = np.arange(len(best)) - np.searchsorted(q[best], q[best])
            best = best[place < k]
            out.append((query_ids[a + q[best]], other[best], score[best]))
        return (np.concatenate(x) for x in zip(*out))

    index = stage(dealt.groupBy("width", "part").applyInPandas(
        build, "width int, part int, entry int, ids binary, copies binary, vectors binary, edges binary"), "graphs")
    return search_parts(index, vectors.filter(is_query), parts, found, k, "double")
