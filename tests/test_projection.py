"""Reprojection against the defining properties of the projection, not against its own formulas."""

from __future__ import annotations

import math

import pytest

from tidemark.operators.boundaries import reproject_boundaries
from tidemark.plans import geo

LAYER = "geom array<array<array<struct<x: double, y: double>>>>"


def to_lonlat(spark, points):
    layer = spark.createDataFrame([([[points]],)], LAYER)
    return [(p.x, p.y) for p in reproject_boundaries(layer, "EPSG:3347").first().geom[0][0]]


def test_false_origin_is_where_the_projection_is_defined(spark):
    (lon, lat), = to_lonlat(spark, [(6200000.0, 3000000.0)])
    assert (lon, lat) == pytest.approx((-91.8666666667, 63.390675), abs=1e-7)


def test_angles_are_kept_and_standard_parallels_have_true_length(spark):
    """Ground metres per map metre, from the ellipsoid's radii of curvature."""
    a, e2, step = 6378137.0, 0.00669438002290, 100.0
    places = [(x, y) for x in (4000000.0, 6200000.0, 8500000.0) for y in range(1000000, 5000001, 50000)]
    found = to_lonlat(spark, [(float(p[0]), float(p[1])) for x, y in places for p in ((x, y), (x + step, y), (x, y + step))])
    near = {49: [], 77: []}
    for i in range(0, len(found), 3):
        (lon, lat), *moved = found[i:i + 3]
        w = 1 - e2 * math.sin(math.radians(lat)) ** 2
        east, north = a / math.sqrt(w) * math.cos(math.radians(lat)), a * (1 - e2) / w ** 1.5
        ratios = [math.hypot(math.radians(p[0] - lon) * east, math.radians(p[1] - lat) * north) / step for p in moved]
        assert ratios[0] == pytest.approx(ratios[1], rel=1e-4)
        for parallel, kept in near.items():
            if abs(lat - parallel) < 0.25:
                kept.append(ratios[0])
    assert all(kept and kept == pytest.approx([1.0] * len(kept), abs=2e-3) for kept in near.values())


def test_divisions_land_in_canada(spark, sf_dir):
    shapes = [r.geom for r in geo.reproject_boundaries(spark, sf_dir).collect() if r.geom]
    assert shapes and all(-142 < p.x < -52 and 41 < p.y < 84 for g in shapes for poly in g for ring in poly for p in ring)
