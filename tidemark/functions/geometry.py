"""Planar and spherical geometry as Spark SQL expressions.

Geometries are ``array<array<array<struct<x,y>>>>``: polygons, their rings (the
first ring is the outer boundary, the rest are holes) and vertices as
longitude/latitude.  Every function here builds a higher-order-function
expression (``transform``, ``aggregate``, ``exists``), so the work runs inside
the JVM and whole-stage code generation, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def close_rings_sql(geom: str) -> str:
    """Append the first vertex to every ring whose last vertex differs from it."""
    return (f"transform({geom}, poly -> transform(poly, r -> "
            f"CASE WHEN size(r) > 0 AND (r[0].x <> element_at(r, -1).x OR r[0].y <> element_at(r, -1).y) "
            f"THEN concat(r, array(r[0])) ELSE r END))")


def close_rings(geom: Column | str) -> Column:
    name = geom if isinstance(geom, str) else None
    if name is None:
        raise TypeError("pass the geometry column name")
    return F.expr(close_rings_sql(name))


def _ring_sum(ring: str, term: str) -> str:
    """Sum of ``term`` over consecutive vertex pairs (i, i+1) of a closed ring."""
    return (f"CASE WHEN size({ring}) < 2 THEN CAST(0 AS DOUBLE) ELSE "
            f"aggregate(sequence(0, size({ring}) - 2), CAST(0 AS DOUBLE), (acc, i) -> acc + ({term})) END")


def ring_signed_area_sql(ring: str) -> str:
    cross = f"{ring}[i].x * {ring}[i + 1].y - {ring}[i + 1].x * {ring}[i].y"
    return f"({_ring_sum(ring, cross)}) / 2"


def planar_area_sql(geom: str) -> str:
    """Shoelace area: per polygon |outer| minus |holes|, summed over polygons."""
    ring_area = f"abs({ring_signed_area_sql('r')})"
    poly = (f"aggregate(transform(poly, (r, j) -> CASE WHEN j = 0 THEN {ring_area} ELSE -{ring_area} END), "
            f"CAST(0 AS DOUBLE), (a, b) -> a + b)")
    return f"aggregate(transform({geom}, poly -> {poly}), CAST(0 AS DOUBLE), (a, b) -> a + b)"


def _centroid_parts_sql(geom: str) -> tuple[str, str, str]:
    """(A, Mx, My) with ring areas taken positive for outer rings and negative for holes."""
    signed = ring_signed_area_sql("r")
    cross = "r[i].x * r[i + 1].y - r[i + 1].x * r[i].y"
    mx = _ring_sum("r", f"(r[i].x + r[i + 1].x) * ({cross})")
    my = _ring_sum("r", f"(r[i].y + r[i + 1].y) * ({cross})")

    def total(expr: str) -> str:
        per_ring = (f"transform(poly, (r, j) -> (CASE WHEN j = 0 THEN 1 ELSE -1 END) * "
                    f"signum({signed}) * ({expr}))")
        poly = f"aggregate({per_ring}, CAST(0 AS DOUBLE), (a, b) -> a + b)"
        return f"aggregate(transform({geom}, poly -> {poly}), CAST(0 AS DOUBLE), (a, b) -> a + b)"

    return total(signed), total(f"({mx}) / 6"), total(f"({my}) / 6")


def centroid(geom: str) -> tuple[Column, Column]:
    """Planar area-weighted centroid (holes subtract)."""
    a, mx, my = _centroid_parts_sql(geom)
    return F.expr(f"({mx}) / ({a})"), F.expr(f"({my}) / ({a})")


def spherical_area_km2_sql(geom: str, radius_km: float = EARTH_RADIUS_KM) -> str:
    """Area on a sphere: per ring R^2/2 * |sum (lon2 - lon1) * (2 + sin lat1 + sin lat2)|."""
    term = ("radians(r[i + 1].x - r[i].x) * (2 + sin(radians(r[i].y)) + sin(radians(r[i + 1].y)))")
    ring_area = f"abs({_ring_sum('r', term)}) * {radius_km} * {radius_km} / 2"
    poly = (f"aggregate(transform(poly, (r, j) -> CASE WHEN j = 0 THEN {ring_area} ELSE -{ring_area} END), "
            f"CAST(0 AS DOUBLE), (a, b) -> a + b)")
    return f"aggregate(transform({geom}, poly -> {poly}), CAST(0 AS DOUBLE), (a, b) -> a + b)"


def bbox_sql(geom: str) -> dict[str, str]:
    v = f"flatten(flatten({geom}))"
    return {"min_x": f"array_min(transform({v}, p -> p.x))", "max_x": f"array_max(transform({v}, p -> p.x))",
            "min_y": f"array_min(transform({v}, p -> p.y))", "max_y": f"array_max(transform({v}, p -> p.y))"}


def _on_segment(ring: str, px: str, py: str) -> str:
    """Point lies on some edge of the ring (collinear and within the edge's box)."""
    a, b = f"{ring}[i]", f"{ring}[i + 1]"
    return (f"exists(sequence(0, greatest(size({ring}) - 2, 0)), i -> size({ring}) >= 2 AND "
            f"(({b}.x - {a}.x) * ({py} - {a}.y) - ({b}.y - {a}.y) * ({px} - {a}.x)) = 0 AND "
            f"{px} BETWEEN least({a}.x, {b}.x) AND greatest({a}.x, {b}.x) AND "
            f"{py} BETWEEN least({a}.y, {b}.y) AND greatest({a}.y, {b}.y))")


def _ray_inside(ring: str, px: str, py: str) -> str:
    """Even-odd ray casting: the point is inside the closed ring (boundary undefined)."""
    a, b = f"{ring}[i]", f"{ring}[i + 1]"
    crossing = (f"CASE WHEN (({a}.y > {py}) <> ({b}.y > {py})) AND "
                f"({px} < ({b}.x - {a}.x) * ({py} - {a}.y) / ({b}.y - {a}.y) + {a}.x) THEN 1 ELSE 0 END")
    return (f"(CASE WHEN size({ring}) < 4 THEN 0 ELSE aggregate(sequence(0, size({ring}) - 2), 0, "
            f"(acc, i) -> acc + {crossing}) END) % 2 = 1")


def strictly_inside_sql(geom: str, px: str, py: str) -> str:
    """Point strictly inside some polygon: inside its outer ring, off its boundary,
    and neither inside nor on any of its holes."""
    outer = f"poly[0]"
    holes_ok = (f"NOT exists(slice(poly, 2, greatest(size(poly) - 1, 1)), h -> size(poly) > 1 AND "
                f"(({_ray_inside('h', px, py)}) OR ({_on_segment('h', px, py)})))")
    return (f"exists({geom}, poly -> size(poly) > 0 AND ({_ray_inside(outer, px, py)}) AND "
            f"NOT ({_on_segment(outer, px, py)}) AND {holes_ok})")


def edges_sql(geom: str) -> str:
    """All ring edges of a geometry as array<struct<x1,y1,x2,y2>>."""
    return (f"flatten(transform(flatten({geom}), r -> CASE WHEN size(r) < 2 THEN "
            f"CAST(array() AS array<struct<x1:double,y1:double,x2:double,y2:double>>) ELSE "
            f"transform(sequence(0, size(r) - 2), i -> named_struct('x1', r[i].x, 'y1', r[i].y, "
            f"'x2', r[i + 1].x, 'y2', r[i + 1].y)) END))")


def segments_touch_sql(a: str, b: str) -> str:
    """Segments a and b share at least one point (crossing, touching or overlapping)."""
    # o1..o4: side of each endpoint relative to the other segment (sign of a cross product).
    o1 = f"(({a}.x2 - {a}.x1) * ({b}.y1 - {a}.y1) - ({a}.y2 - {a}.y1) * ({b}.x1 - {a}.x1))"
    o2 = f"(({a}.x2 - {a}.x1) * ({b}.y2 - {a}.y1) - ({a}.y2 - {a}.y1) * ({b}.x2 - {a}.x1))"
    o3 = f"(({b}.x2 - {b}.x1) * ({a}.y1 - {b}.y1) - ({b}.y2 - {b}.y1) * ({a}.x1 - {b}.x1))"
    o4 = f"(({b}.x2 - {b}.x1) * ({a}.y2 - {b}.y1) - ({b}.y2 - {b}.y1) * ({a}.x2 - {b}.x1))"
    box = (f"greatest({a}.x1, {a}.x2) >= least({b}.x1, {b}.x2) AND greatest({b}.x1, {b}.x2) >= least({a}.x1, {a}.x2) "
           f"AND greatest({a}.y1, {a}.y2) >= least({b}.y1, {b}.y2) AND greatest({b}.y1, {b}.y2) >= least({a}.y1, {a}.y2)")
    return f"(signum({o1}) * signum({o2}) <= 0 AND signum({o3}) * signum({o4}) <= 0 AND {box})"


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
