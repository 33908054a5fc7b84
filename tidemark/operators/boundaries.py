"""Preparing boundary layers for publication: reprojection, filtering,
simplification and GeoJSON export."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.geometry import close_rings_sql
from tidemark.functions.projection import PROJECTIONS, to_lonlat_sql

GEOM_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.StructType([
    T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]))))


def reproject_boundaries(layer: DataFrame, source_crs: str, geom_col: str = "geom") -> DataFrame:
    """The layer with ``geom`` converted from ``source_crs`` to longitude/latitude."""
    return layer.withColumn(geom_col, F.expr(to_lonlat_sql(geom_col, source_crs)))


def simplify_udf(tolerance: float):
    """Douglas-Peucker simplification of every ring, as a pandas UDF.

    Ring endpoints stay; a ring that would drop below four vertices keeps its
    original vertices, so no ring collapses.  A closure over numpy only, so it
    ships to Python workers by value.
    """
    tol2 = tolerance * tolerance

    def dp(points: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(points), dtype=bool)
        keep[0] = keep[-1] = True
        stack = [(0, len(points) - 1)]
        while stack:
            i, j = stack.pop()
            if j <= i + 1:
                continue
            a, b = points[i], points[j]
            seg = b - a
            pts = points[i + 1:j]
            denom = float(seg @ seg)
            if denom == 0.0:
                d2 = ((pts - a) ** 2).sum(axis=1)
            else:
                u = np.clip(((pts - a) @ seg) / denom, 0.0, 1.0)
                proj = a + np.outer(u, seg)
                d2 = ((pts - proj) ** 2).sum(axis=1)
            k = int(np.argmax(d2))
            if d2[k] > tol2:
                keep[i + 1 + k] = True
                stack.append((i, i + 1 + k))
                stack.append((i + 1 + k, j))
        return points[keep]

    def simplify_ring(ring):
        pts = np.array([[v["x"], v["y"]] for v in ring], dtype=np.float64)
        if len(pts) <= 4:
            return [{"x": float(x), "y": float(y)} for x, y in pts]
        out = dp(pts)
        if len(out) < 4:
            out = pts
        return [{"x": float(x), "y": float(y)} for x, y in out]

    @F.pandas_udf(T.StringType())
    def simplify_json(geoms: pd.Series) -> pd.Series:
        import json
        res = []
        for text in geoms:
            if text is None:
                res.append(None)
                continue
            g = json.loads(text)
            res.append(json.dumps([[simplify_ring(r) for r in poly] for poly in g]))
        return pd.Series(res, dtype=object)

    def simplify(geom: F.Column) -> F.Column:
        # Nested arrays travel as JSON text: Arrow-to-pandas conversion of ragged
        # nested arrays is not reliable, and the JSON round trip stays cheap.
        return F.from_json(simplify_json(F.to_json(geom)), GEOM_TYPE)

    return simplify


def geojson_feature(props: dict[str, str], geom_col: str = "geom") -> F.Column:
    """A GeoJSON Feature with a MultiPolygon geometry and the given properties."""
    coords = F.transform(F.col(geom_col), lambda poly: F.transform(
        poly, lambda r: F.transform(r, lambda p: F.array(p["x"], p["y"]))))
    return F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[F.col(c).alias(k) for k, c in props.items()]).alias("properties"),
        F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")).alias("geometry")))


def prepare_boundaries(counties: DataFrame, states: DataFrame, tolerance: float = 0.01,
                       max_state_code: str = "56") -> DataFrame:
    """Counties of the states (codes up to 56, territories excluded) with four id
    columns, simplified outlines and a GeoJSON feature per row."""
    keep_states = states.filter(F.col("statefp") <= max_state_code).select("statefp")
    base = (counties.filter((F.col("statefp") <= max_state_code) & F.col("geom").isNotNull())
            .join(keep_states, "statefp", "left_semi")
            .select("geoid", "statefp", "name", "namelsad", F.expr(close_rings_sql("geom")).alias("geom")))
    simplified = base.withColumn("simple", simplify_udf(tolerance)(F.col("geom")))

    def count(c: str) -> F.Column:
        return F.size(F.flatten(F.flatten(F.col(c))))

    return simplified.select(
        "geoid", "statefp", "name", "namelsad", count("geom").alias("n_vertices"),
        count("simple").alias("n_vertices_simplified"),
        geojson_feature({"GEOID": "geoid", "STATEFP": "statefp", "NAME": "name", "NAMELSAD": "namelsad"},
                        "simple").alias("geojson"))


def usable_features(features: DataFrame, layer: str, code: str, name: str) -> DataFrame:
    """Features read from shapefiles as rows of the boundary table, in longitude/latitude.

    ``features`` are those of :func:`tidemark.sources.shapefiles.read_shapefiles`; ``code`` and
    ``name`` are the attributes that identify and name a region.
    """
    projected = F.lit(None)
    for crs in PROJECTIONS:
        projected = F.when(F.col("crs") == crs, F.expr(to_lonlat_sql("geom", crs))).otherwise(projected)
    geom = F.coalesce(projected, F.col("geom"))
    good = features.filter("problem is null").select(
        F.lit(layer).alias("layer"), F.col("attributes")[code].alias("region_code"), F.col("attributes")[name].alias("region_name"),
        geom.alias("geom"))
    rings = F.flatten("geom")
    counted = good.withColumn("points", F.flatten(rings)).select(
        "*", F.size("geom").alias("n_polygons"), (F.size(rings) - F.size("geom")).alias("n_holes"), F.size("points").alias("n_points"),
        *[edge(f"points.{axis}").alias(f"{label}_{axis}")
          for axis in "xy" for label, edge in (("min", F.array_min), ("max", F.array_max))])
    return counted.drop("points")
