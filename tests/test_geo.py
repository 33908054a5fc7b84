"""Spatial jobs against brute-force Python versions, plus hand-built odd shapes."""

from __future__ import annotations

import math

import pytest

from tidemark.functions import geometry as G
from tidemark.operators import geo as ops
from tidemark.plans import geo as plans

SQUARE_WITH_HOLE = [[[{"x": 0.0, "y": 0.0}, {"x": 10.0, "y": 0.0}, {"x": 10.0, "y": 10.0}, {"x": 0.0, "y": 10.0}],
                     [{"x": 4.0, "y": 4.0}, {"x": 6.0, "y": 4.0}, {"x": 6.0, "y": 6.0}, {"x": 4.0, "y": 6.0},
                      {"x": 4.0, "y": 4.0}]],
                    [[{"x": 20.0, "y": 0.0}, {"x": 22.0, "y": 0.0}, {"x": 22.0, "y": 2.0}, {"x": 20.0, "y": 0.0}]]]
GEOM_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def _haversine(lat1, lon1, lat2, lon2, r=G.EARTH_RADIUS_KM):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(a)))


def test_known_distance(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(43.6532, -79.3832, 40.7128, -74.0060)], "a double, b double, c double, d double")
    km = df.select(G.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(km - 550.44) < 0.05


def _regions(spark, geom):
    shapes = spark.createDataFrame([("01", "A", "Alpha", geom)], f"statefp string, stusps string, name string, geom {GEOM_TYPE}")
    return ops.prepare_layer(shapes, "us_states")


def test_open_ring_closed_and_area_centroid_with_hole(spark):
    reg = _regions(spark, SQUARE_WITH_HOLE).first()
    assert reg.geom[0][0][-1] == reg.geom[0][0][0]
    assert reg.geom[1][0][-1] == reg.geom[1][0][0]
    area = ops.region_area(_regions(spark, SQUARE_WITH_HOLE)).first()
    assert area.area_sq_deg == pytest.approx(100 - 4 + 2)
    c = ops.region_centroid(_regions(spark, SQUARE_WITH_HOLE)).first()
    # square minus hole has centroid (5,5) with area 96; triangle area 2 centroid (21.333, 0.667)
    assert c.cx == pytest.approx((96 * 5 + 2 * (64 / 3)) / 98)
    assert c.cy == pytest.approx((96 * 5 + 2 * (2 / 3)) / 98)


def test_point_in_polygon_boundaries_and_holes(spark):
    regions = _regions(spark, SQUARE_WITH_HOLE)
    pts = spark.createDataFrame(
        [(1, 1.0, 1.0), (2, 5.0, 5.0), (3, 0.0, 5.0), (4, 4.0, 5.0), (5, 21.5, 1.0), (6, 30.0, 1.0), (7, 10.0, 10.0)],
        "series_id bigint, lon double, lat double")
    hits = {r.series_id for r in ops.points_in_regions(pts, regions).collect()}
    assert hits == {1, 5}


def _inside(ring, x, y):
    c = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            c = not c
    return c


def _on_edge(ring, x, y):
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) == 0 and min(x1, x2) <= x <= max(x1, x2) \
                and min(y1, y2) <= y <= max(y1, y2):
            return True
    return False


def _strictly_inside(geom, x, y):
    for poly in geom:
        outer = [(p["x"], p["y"]) for p in poly[0]]
        if _inside(outer, x, y) and not _on_edge(outer, x, y):
            holes = [[(p["x"], p["y"]) for p in h] for h in poly[1:]]
            if not any(_inside(h, x, y) or _on_edge(h, x, y) for h in holes):
                return True
    return False


def test_points_in_regions_matches_brute_force(spark, sf_dir):
    from tidemark.sources.tables import Warehouse
    wh = Warehouse(spark, sf_dir)
    admin = ops.admin1_regions(ops.admin1_boundaries(wh.state_shapes, wh.province_shapes))
    pts = ops.located_series(wh.series_meta).select("series_id", "lon", "lat")
    got = {(r.series_id, r.layer, r.region_code) for r in ops.points_in_regions(pts, admin).collect()}
    regions = [(r.layer, r.region_code, [[[{"x": v.x, "y": v.y} for v in ring] for ring in poly] for poly in r.geom])
               for r in admin.collect()]
    want = set()
    for p in pts.collect():
        for layer, code, geom in regions:
            if _strictly_inside(geom, p.lon, p.lat):
                want.add((p.series_id, layer, code))
    assert got == want


def test_radius_and_nearest_match_brute_force(spark, sf_dir):
    probes = plans._state_probes(spark, sf_dir).collect()
    points = plans._series_points(spark, sf_dir).collect()
    within = {(r.statefp, r.series_id) for r in plans.series_within_radius(spark, sf_dir).collect()}
    want = {(p.probe_id, q.point_id) for p in probes for q in points
            if _haversine(p.p_lat, p.p_lon, q.lat, q.lon) <= 250.0}
    assert within == want
    near = {(r.statefp, r.rank): r.series_id for r in plans.nearest_series(spark, sf_dir).collect()}
    for p in probes:
        ranked = sorted(points, key=lambda q: (_haversine(p.p_lat, p.p_lon, q.lat, q.lon), q.point_id))[:5]
        for i, q in enumerate(ranked, start=1):
            assert near[(p.probe_id, i)] == q.point_id


def _segments(geom):
    for poly in geom:
        for ring in poly:
            for a, b in zip(ring, ring[1:]):
                yield (a["x"], a["y"], b["x"], b["y"])


def _touch(s, t):
    def o(ax, ay, bx, by, cx, cy):
        v = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
        return (v > 0) - (v < 0)
    o1, o2 = o(s[0], s[1], s[2], s[3], t[0], t[1]), o(s[0], s[1], s[2], s[3], t[2], t[3])
    o3, o4 = o(t[0], t[1], t[2], t[3], s[0], s[1]), o(t[0], t[1], t[2], t[3], s[2], s[3])
    box = (max(s[0], s[2]) >= min(t[0], t[2]) and max(t[0], t[2]) >= min(s[0], s[2])
           and max(s[1], s[3]) >= min(t[1], t[3]) and max(t[1], t[3]) >= min(s[1], s[3]))
    return o1 * o2 <= 0 and o3 * o4 <= 0 and box


def test_intersects_join_matches_brute_force(spark, small_dir):
    from tidemark.sources.tables import Warehouse
    wh = Warehouse(spark, small_dir)
    counties = ops.prepare_layer(wh.county_shapes, "us_counties").collect()
    states = ops.prepare_layer(wh.state_shapes, "us_states").collect()
    got = {(r.geoid, r.statefp) for r in plans.intersects_join(spark, small_dir).collect()}

    def as_geom(g):
        return [[[{"x": v.x, "y": v.y} for v in ring] for ring in poly] for poly in g]
    want = set()
    for c in counties:
        cg = as_geom(c.geom)
        cseg = list(_segments(cg))
        for s in states:
            if c.max_x < s.min_x or s.max_x < c.min_x or c.max_y < s.min_y or s.max_y < c.min_y:
                continue
            sg = as_geom(s.geom)
            hit = any(_touch(a, b) for a in cseg for b in _segments(sg))
            hit = hit or any(_strictly_inside(sg, p[0][0]["x"], p[0][0]["y"]) for p in cg if p and p[0])
            hit = hit or any(_strictly_inside(cg, p[0][0]["x"], p[0][0]["y"]) for p in sg if p and p[0])
            if hit:
                want.add((c.region_code, s.region_code))
    assert got == want


def test_spherical_area_of_one_degree_cell_at_equator(spark):
    cell = [[[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0}, {"x": 0.0, "y": 1.0},
              {"x": 0.0, "y": 0.0}]]]
    area = ops.region_area(_regions(spark, cell)).first()
    assert area.area_sq_deg == pytest.approx(1.0)
    assert area.area_km2 == pytest.approx(12363.7, rel=0.01)


def test_prepare_boundaries_simplifies_and_exports(spark, sf_dir):
    import json
    out = plans.prepare_boundaries(spark, sf_dir).collect()
    assert out and all(r.statefp <= "56" for r in out)
    for r in out:
        assert r.n_vertices_simplified <= r.n_vertices
        feature = json.loads(r.geojson)
        assert feature["type"] == "Feature" and feature["geometry"]["type"] == "MultiPolygon"
        assert set(feature["properties"]) == {"GEOID", "STATEFP", "NAME", "NAMELSAD"}
        for poly in feature["geometry"]["coordinates"]:
            for ring in poly:
                assert len(ring) >= 4 and ring[0] == ring[-1]
