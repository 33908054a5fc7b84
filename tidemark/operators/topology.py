"""Simplifying whole boundary layers: a border that two regions share stays shared.

The edges of all rings of a layer form a network.  Where other than two edges meet, rings are
cut into arcs, and each arc is simplified by itself.  The result depends on the arc alone,
not on the region or the direction in which it is read, so neighbours agree on it without
ever being brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.geometry import planar_area_sql
from tidemark.operators.storage import stage

RING = ["layer", "region_code", "polygon", "ring"]


def rings_of(regions: DataFrame) -> DataFrame:
    """``layer, region_code, polygon, ring, points``: all closed rings, without points that repeat the one before."""
    polygons = regions.select("layer", "region_code", F.posexplode("geom").alias("polygon", "rings"))
    rings = polygons.select("layer", "region_code", "polygon", F.posexplode("rings").alias("ring", "all"))
    points = F.filter("all", lambda p, i: (i == 0) | (p != F.get("all", i - 1)))
    return rings.select(*RING, points.alias("points")).filter(F.size("points") > 0)


def junctions(rings: DataFrame) -> DataFrame:
    """Places in each ring where other than two different edges of its layer meet: the ring's columns and ``at array<int>``."""
    vertex = rings.select(*RING, "points", F.posexplode("points").alias("at", "point")).filter(F.col("at") < F.size("points") - 1)
    before = F.when(F.col("at") == 0, F.get("points", F.size("points") - 2)).otherwise(F.get("points", F.col("at") - 1))
    edges = vertex.select("layer", "point", F.explode(F.array(before, F.get("points", F.col("at") + 1))).alias("other"))
    crossings = edges.distinct().groupBy("layer", "point").count().filter("count <> 2").select("layer", "point")
    return vertex.select(*RING, "at", "point").join(crossings, ["layer", "point"]).groupBy(*RING).agg(F.array_sort(F.collect_list("at")).alias("at"))


def farthest(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[int, float]:
    """The point farthest from the segment between two others, the least among equals, and how far it is."""
    a, b = min(tuple(a), tuple(b)), max(tuple(a), tuple(b))  # the same figures in both directions
    along = np.subtract(b, a)
    length = along @ along
    share = np.clip((points - a) @ along / length, 0, 1) if length else np.zeros(len(points))
    away = np.hypot(*(points - a - share[:, None] * along).T)
    ties = np.flatnonzero(away == away.max())
    return int(min(ties, key=lambda k: tuple(points[k]))), float(away.max())


def simplified_ring(points: np.ndarray, cuts: list[int], tolerance: float) -> np.ndarray:
    """A closed ring with its arcs simplified; ``cuts`` are the places of its junctions."""
    open_ring = points[:-1]
    if len(open_ring) < 3:
        return points
    if not cuts:
        first = min(range(len(open_ring)), key=lambda k: tuple(open_ring[k]))
        cuts = sorted({first, farthest(open_ring, open_ring[first], open_ring[first])[0]})
    turned = np.vstack([open_ring[cuts[0]:], open_ring[:cuts[0] + 1]])
    stops = [k - cuts[0] for k in cuts] + [len(open_ring)]
    keep = np.zeros(len(turned), bool)
    keep[stops] = True
    arcs = list(zip(stops, stops[1:]))
    while arcs:
        i, j = arcs.pop()
        if j - i > 1:
            k, away = farthest(turned[i + 1:j], turned[i], turned[j])
            if away > tolerance:
                keep[i + 1 + k] = True
                arcs += [(i, i + 1 + k), (i + 1 + k, j)]
    return turned[keep]


def simplify_layers(regions: DataFrame, tolerance: float) -> DataFrame:
    """Regions of each layer with fewer points and no gaps or overlaps between neighbours.

    ``regions(layer, region_code, geom)`` have closed rings.  A point stays if it is more than
    ``tolerance`` off the line that would replace it.  Rings that shrink to fewer than three
    different points vanish, an outer one with its holes, and so do regions without rings.
    Adds ``points_before``, ``points_after`` and ``area_sq_deg``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rings = []
            for points, cuts in zip(batch.column("points"), batch.column("at")):
                xy = np.column_stack([points.values.field(k).to_numpy() for k in (0, 1)])
                rings.append(simplified_ring(xy, cuts.as_py() or [], tolerance))
            offsets = pa.array(np.append(0, np.cumsum([len(ring) for ring in rings])), pa.int32())
            x, y = np.concatenate([np.zeros((0, 2)), *rings]).T
            simple = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(x.copy()), pa.array(y.copy())], ["x", "y"]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*RING, "n_points")), simple], [*RING, "n_points", "simple"])

    rings = stage(rings_of(regions), "rings")
    cut = rings.join(junctions(rings), RING, "left").select(*RING, "points", "at", F.size("points").alias("n_points"))
    simple = stage(cut.mapInArrow(run, "layer string, region_code string, polygon int, ring int, n_points int, "
                                       "simple array<struct<x:double,y:double>>"), "simple-rings")
    lasting = F.size(F.array_distinct("simple")) >= 3
    in_order = lambda rows, value: F.transform(F.array_sort(F.collect_list(rows)), lambda row: row[value])
    polygons = (simple.groupBy("layer", "region_code", "polygon")
                .agg(F.sum("n_points").alias("n"), F.max(F.when(F.col("ring") == 0, lasting)).alias("lasts"),
                     in_order(F.when(lasting, F.struct("ring", "simple")), "simple").alias("rings")))
    whole = (polygons.groupBy("layer", "region_code")
             .agg(F.sum("n").cast("int").alias("points_before"), in_order(F.when(F.col("lasts"), F.struct("polygon", "rings")), "rings").alias("geom")))
    return whole.filter(F.size("geom") > 0).select(
        "layer", "region_code", "geom", "points_before", F.size(F.flatten(F.flatten("geom"))).alias("points_after"),
        F.expr(planar_area_sql("geom")).alias("area_sq_deg"))
