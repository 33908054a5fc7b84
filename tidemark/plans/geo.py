"""Geospatial jobs over the boundary layers and the located series."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import geometry as G
from tidemark.operators import boundaries, topology
from tidemark.operators import geo as ops
from tidemark.operators.storage import stage
from tidemark.session import shared_dir
from tidemark.sources.shapefiles import read_shapefiles
from tidemark.sources.tables import Warehouse

log = logging.getLogger(__name__)


def _layers(wh: Warehouse) -> dict[str, DataFrame]:
    return {"us_states": wh.state_shapes, "ca_provinces": wh.province_shapes,
            "us_counties": wh.county_shapes}


def regions(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse(spark, base_dir)
    return ops.load_boundaries(_layers(wh))[0]


def load_boundaries(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the three layers into one region table, replacing it on each run.

    Features without geometry are skipped and counted per layer in the log.
    """
    wh = Warehouse(spark, base_dir)
    loaded, skipped = ops.load_boundaries(_layers(wh))
    path = target or f"{shared_dir(spark, 'boundaries')}/regions"
    loaded.write.mode("overwrite").partitionBy("layer").parquet(path)
    for row in skipped.collect():  # one row per layer
        log.info("layer %s: %d feature(s) skipped", row["layer"], row["skipped_features"])
    return spark.read.parquet(path).select(*ops.REGION_COLUMNS)


def admin1_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """States and provinces stacked into one first-level administrative table."""
    wh = Warehouse(spark, base_dir)
    return ops.admin1_boundaries(wh.state_shapes, wh.province_shapes)


def region_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area-weighted centroid of every region."""
    return ops.region_centroid(regions(spark, base_dir))


def region_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five largest regions of each layer with planar and spherical areas."""
    return ops.region_area(regions(spark, base_dir), 5)


def points_in_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located series per state or province with the mean of their latest values."""
    wh = Warehouse(spark, base_dir)
    admin1 = ops.admin1_boundaries(wh.state_shapes, wh.province_shapes)
    return ops.region_value_summary(wh.series_meta, wh.observations, admin1)


def intersects_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every county-state pair whose shapes touch or overlap."""
    wh = Warehouse(spark, base_dir)
    counties = ops.prepare_layer(wh.county_shapes, "us_counties")
    states = ops.prepare_layer(wh.state_shapes, "us_states")
    pairs = ops.intersects_join(counties, states)
    return (pairs.join(counties.select(F.col("region_code").alias("l_code"),
                                       F.col("parent_code").alias("county_state")), "l_code")
            .select(F.col("l_code").alias("geoid"), F.col("r_code").alias("statefp"),
                    (F.col("county_state") == F.col("r_code")).alias("same_state")))


def _centroids(spark: SparkSession, base_dir: str, layers=("us_states", "ca_provinces")) -> DataFrame:
    wh = Warehouse(spark, base_dir)
    chosen = {k: v for k, v in _layers(wh).items() if k in layers}
    return ops.region_centroid(ops.load_boundaries(chosen)[0])


def pair_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle distance from each located series to the centroid of its named region."""
    wh = Warehouse(spark, base_dir)
    cents = _centroids(spark, base_dir).select(
        F.when(F.col("layer") == "us_states", F.lit("USA")).otherwise(F.lit("CAN")).alias("country"),
        "region_code", "cx", "cy")
    pts = (ops.located_series(wh.series_meta)
           .filter(F.col("geography").rlike("^(USA|CAN)-"))
           .withColumn("country", F.split(F.col("geography"), "-", 2)[0])
           .withColumn("region_code", F.split(F.col("geography"), "-", 2)[1]))
    return (pts.join(cents, ["country", "region_code"])
            .select("series_id", "geography",
                    G.haversine_km(F.col("lat"), F.col("lon"), F.col("cy"), F.col("cx")).alias("distance_km")))


def _state_probes(spark: SparkSession, base_dir: str) -> DataFrame:
    return (_centroids(spark, base_dir, ("us_states",))
            .select(F.col("region_code").alias("probe_id"), F.col("cx").alias("p_lon"),
                    F.col("cy").alias("p_lat")))


def _series_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.located_series(Warehouse(spark, base_dir).series_meta).select(
        F.col("series_id").alias("point_id"), "lon", "lat")


def series_within_radius(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located series within 250 km of each state centroid, nearest first."""
    hits = ops.within_distance(_state_probes(spark, base_dir), _series_points(spark, base_dir), 250.0)
    return (hits.select(F.col("probe_id").alias("statefp"), F.col("point_id").alias("series_id"),
                        "distance_km")
            .orderBy("statefp", "distance_km", "series_id"))


def nearest_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest located series to each state centroid."""
    top = ops.nearest_k(_state_probes(spark, base_dir), _series_points(spark, base_dir), 5)
    return top.select(F.col("probe_id").alias("statefp"), F.col("rank").cast("int").alias("rank"),
                      F.col("point_id").alias("series_id"), "distance_km")


def series_by_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series count and sorted series types per geography."""
    return ops.series_by_geography(Warehouse(spark, base_dir).series_meta)


def series_type_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centre point and geographies of the located series of each type."""
    return ops.series_type_centroid(Warehouse(spark, base_dir).series_meta)


def regional_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, centre and bounding box of located series per geography and type."""
    return ops.regional_clusters(Warehouse(spark, base_dir).series_meta)


def series_map_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map markers for every located series."""
    wh = Warehouse(spark, base_dir)
    return ops.series_map_data(wh.series_meta, wh.observations)


def reproject_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census divisions in longitude/latitude; the agency ships them in its conformal conic projection."""
    return boundaries.reproject_boundaries(Warehouse(spark, base_dir).division_shapes, "EPSG:3347")


def prepare_boundaries(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Counties of the 50 states and DC: four id columns, outlines simplified at 0.01
    degrees, exported as GeoJSON features (one per line)."""
    from tidemark.operators.boundaries import prepare_boundaries as prepare
    wh = Warehouse(spark, base_dir)
    out = prepare(wh.county_shapes, wh.state_shapes, 0.01)
    path = target or f"{shared_dir(spark, 'geojson')}/counties"
    out.select("geojson").write.mode("overwrite").text(path)
    return out


def simplify_layers(spark: SparkSession, base_dir: str, target: str | None = None, tolerance: float = 0.01) -> DataFrame:
    """All boundary layers for maps, simplified so that neighbours still fit together, also as GeoJSON by layer."""
    out = stage(topology.simplify_layers(regions(spark, base_dir), tolerance), "simple-layers")
    path = target or f"{shared_dir(spark, 'geojson')}/layers"
    feature = boundaries.geojson_feature({"region_code": "region_code"})
    out.select("layer", feature.alias("geojson")).write.mode("overwrite").partitionBy("layer").text(path)
    return out


@dataclass(frozen=True)
class ShapefileLayer:
    """A boundary layer as the agency ships it: a folder of zipped shapefiles.

    ``code`` and ``name`` are attributes in lower case.  ``archives`` names the files that
    should be there, so that a missing one is reported.
    """

    layer: str
    folder: str
    code: str
    name: str
    archives: tuple[str, ...] = ()


def load_shapefiles(spark: SparkSession, layers: list[ShapefileLayer], target: str | None = None) -> DataFrame:
    """Load all archives of all layers into one boundary table, replacing what ``target`` held.

    Unusable features and archives are left out and a missing archive doesn't stop the rest.
    The table ``<target>_report`` says for each archive how many features were loaded and what
    was wrong with the others.
    """
    target = target or f"{shared_dir(spark, 'boundaries')}/regions"
    loaded, reports = [], []
    for layer in layers:
        features = stage(read_shapefiles(spark, layer.folder), "features")
        loaded.append(boundaries.usable_features(features, layer.layer, layer.code, layer.name))
        found = features.groupBy("archive").agg(F.count_if(F.isnull("problem")).alias("n_loaded"), F.count("problem").alias("n_bad"),
                                                F.array_sort(F.collect_set("problem")).alias("problems"))
        expected = spark.createDataFrame([(a,) for a in layer.archives], "archive string")
        missing = expected.join(found, "archive", "left_anti").select(
            "archive", F.lit(0).alias("n_loaded"), F.lit(0).alias("n_bad"), F.array(F.lit("missing archive")).alias("problems"))
        reports.append(found.unionByName(missing).withColumn("layer", F.lit(layer.layer)))
    stage(reduce(DataFrame.unionByName, loaded), "regions").write.mode("overwrite").partitionBy("layer").parquet(target)
    reduce(DataFrame.unionByName, reports).write.mode("overwrite").parquet(f"{target}_report")
    for row in spark.read.parquet(f"{target}_report").filter("size(problems) > 0").groupBy("layer").agg(
            F.count("*").alias("n"), F.sum("n_bad").alias("bad")).collect():  # one row per layer
        log.warning("layer %s: %d archive(s) with problems, %d feature(s) left out", row["layer"], row["n"], row["bad"])
    return spark.read.parquet(target).select(*loaded[0].columns)


# Expected-result SQL (DuckDB dialect) used by the tests to check the jobs above.

SERIES_BY_GEOGRAPHY_SQL = """
SELECT geography, count(*) AS series_count,
  coalesce(list_sort(list_distinct(list(series_type) FILTER (WHERE series_type IS NOT NULL))), []) AS series_types
FROM series_meta GROUP BY geography"""

SERIES_TYPE_CENTROID_SQL = """
SELECT series_type, count(*) AS n_series, avg(location.lon) AS center_lon, avg(location.lat) AS center_lat,
  coalesce(list_sort(list_distinct(list(geography) FILTER (WHERE geography IS NOT NULL))), []) AS geographies
FROM series_meta WHERE location.lon IS NOT NULL AND location.lat IS NOT NULL
GROUP BY series_type"""

REGIONAL_CLUSTERS_SQL = """
SELECT geography, series_type, count(*) AS n_series, avg(location.lon) AS center_lon,
  avg(location.lat) AS center_lat, min(location.lon) AS min_lon, max(location.lon) AS max_lon,
  min(location.lat) AS min_lat, max(location.lat) AS max_lat
FROM series_meta WHERE location.lon IS NOT NULL AND location.lat IS NOT NULL
GROUP BY geography, series_type"""

SERIES_MAP_DATA_SQL = """
WITH st AS (SELECT series_id, max(observation_date) AS d, count(*) AS n FROM observations GROUP BY series_id)
SELECT s.series_id, s.source_series_id, s.series_name, s.location.lon AS lon, s.location.lat AS lat,
  '{"type":"Point","coordinates":[' || s.location.lon || ',' || s.location.lat || ']}' AS geojson,
  st.d AS last_observation_date, coalesce(st.n, 0) AS row_count
FROM series_meta s LEFT JOIN st ON st.series_id = s.series_id
WHERE s.location.lon IS NOT NULL AND s.location.lat IS NOT NULL"""

ADMIN1_BOUNDARIES_SQL = """
SELECT 'USA' AS country_code, statefp AS admin_1_code, name AS admin_1_name, geom FROM state_shapes
UNION ALL
SELECT 'CAN', pruid, prname, geom FROM province_shapes"""

_RINGS_CTE = """
layers AS (
  SELECT 'us_states' AS layer, statefp AS region_code, geom FROM state_shapes
  UNION ALL SELECT 'ca_provinces', pruid, geom FROM province_shapes
  UNION ALL SELECT 'us_counties', geoid, geom FROM county_shapes),
ok AS (SELECT * FROM layers WHERE geom IS NOT NULL AND len(flatten(flatten(geom))) > 0),
polys AS (SELECT layer, region_code, unnest(geom) AS poly FROM ok),
rings0 AS (SELECT layer, region_code, unnest(poly) AS ring, generate_subscripts(poly, 1) AS ring_i FROM polys),
rings AS (SELECT layer, region_code, ring_i,
            CASE WHEN len(ring) > 0 AND (ring[1].x <> ring[len(ring)].x OR ring[1].y <> ring[len(ring)].y)
                 THEN list_append(ring, ring[1]) ELSE ring END AS r
          FROM rings0),
ring_terms AS (
  SELECT layer, region_code, CASE WHEN ring_i = 1 THEN 1 ELSE -1 END AS s,
    coalesce(list_sum(list_transform(range(1, len(r)), lambda i: r[i].x * r[i + 1].y - r[i + 1].x * r[i].y)), 0) / 2 AS a,
    coalesce(list_sum(list_transform(range(1, len(r)), lambda i: (r[i].x + r[i + 1].x) * (r[i].x * r[i + 1].y - r[i + 1].x * r[i].y))), 0) / 6 AS mx,
    coalesce(list_sum(list_transform(range(1, len(r)), lambda i: (r[i].y + r[i + 1].y) * (r[i].x * r[i + 1].y - r[i + 1].x * r[i].y))), 0) / 6 AS my
  FROM rings),
centroids AS (
  SELECT layer, region_code, sum(s * sign(a) * mx) / sum(s * abs(a)) AS cx, sum(s * sign(a) * my) / sum(s * abs(a)) AS cy
  FROM ring_terms GROUP BY layer, region_code)"""

REGION_CENTROID_SQL = "WITH " + _RINGS_CTE + """
SELECT layer, region_code, cx, cy, printf('POINT(%.10f %.10f)', cx, cy) AS wkt FROM centroids"""

_HAVERSINE = ("2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
              "cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))")

PAIR_DISTANCE_SQL = "WITH " + _RINGS_CTE + """
SELECT s.series_id, s.geography, """ + _HAVERSINE.format(lat1="s.location.lat", lon1="s.location.lon",
                                                          lat2="c.cy", lon2="c.cx") + """ AS distance_km
FROM series_meta s JOIN centroids c
  ON c.layer = CASE split_part(s.geography, '-', 1) WHEN 'USA' THEN 'us_states' WHEN 'CAN' THEN 'ca_provinces' END
 AND c.region_code = substr(s.geography, 5)
WHERE s.location.lon IS NOT NULL AND s.location.lat IS NOT NULL
  AND (s.geography LIKE 'USA-%' OR s.geography LIKE 'CAN-%')"""

SERIES_WITHIN_RADIUS_SQL = "WITH " + _RINGS_CTE + """,
d AS (SELECT c.region_code AS statefp, s.series_id, """ + _HAVERSINE.format(
    lat1="c.cy", lon1="c.cx", lat2="s.location.lat", lon2="s.location.lon") + """ AS distance_km
      FROM centroids c, series_meta s
      WHERE c.layer = 'us_states' AND s.location.lon IS NOT NULL AND s.location.lat IS NOT NULL)
SELECT * FROM d WHERE distance_km <= 250 ORDER BY statefp, distance_km, series_id"""

NEAREST_SERIES_SQL = "WITH " + _RINGS_CTE + """,
d AS (SELECT c.region_code AS statefp, s.series_id, """ + _HAVERSINE.format(
    lat1="c.cy", lon1="c.cx", lat2="s.location.lat", lon2="s.location.lon") + """ AS distance_km
      FROM centroids c, series_meta s
      WHERE c.layer = 'us_states' AND s.location.lon IS NOT NULL AND s.location.lat IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY statefp ORDER BY distance_km, series_id) AS INTEGER) AS rank FROM d)
SELECT statefp, rank, series_id, distance_km FROM r WHERE rank <= 5"""

REGION_AREA_SQL = "WITH " + _RINGS_CTE + """,
sph AS (
  SELECT layer, region_code, CASE WHEN ring_i = 1 THEN 1 ELSE -1 END AS s,
    abs(coalesce(list_sum(list_transform(range(1, len(r)), lambda i: radians(r[i + 1].x - r[i].x)
        * (2 + sin(radians(r[i].y)) + sin(radians(r[i + 1].y))))), 0)) * 6371.0088 * 6371.0088 / 2 AS km2
  FROM rings),
areas AS (
  SELECT t.layer, t.region_code, t.area_sq_deg, s.area_km2 FROM
    (SELECT layer, region_code, sum(s * abs(a)) AS area_sq_deg FROM ring_terms GROUP BY layer, region_code) t
    JOIN (SELECT layer, region_code, sum(s * km2) AS area_km2 FROM sph GROUP BY layer, region_code) s
      ON s.layer = t.layer AND s.region_code = t.region_code),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY layer ORDER BY area_sq_deg DESC, region_code)
                          AS INTEGER) AS rank_in_layer FROM areas)
SELECT layer, region_code, area_sq_deg, area_km2, rank_in_layer FROM ranked WHERE rank_in_layer <= 5"""

LOAD_BOUNDARIES_SQL = """
WITH layers AS (
  SELECT 'us_states' AS layer, statefp AS region_code, name AS region_name,
         CAST(NULL AS VARCHAR) AS parent_code, geom FROM state_shapes
  UNION ALL SELECT 'ca_provinces', pruid, prname, NULL, geom FROM province_shapes
  UNION ALL SELECT 'us_counties', geoid, namelsad, statefp, geom FROM county_shapes),
ok AS (SELECT * FROM layers WHERE geom IS NOT NULL AND len(flatten(flatten(geom))) > 0),
closed AS (
  SELECT layer, region_code, region_name, parent_code,
    list_transform(geom, lambda poly: list_transform(poly, lambda ring:
      CASE WHEN len(ring) > 0 AND (ring[1].x <> ring[len(ring)].x OR ring[1].y <> ring[len(ring)].y)
           THEN list_append(ring, ring[1]) ELSE ring END)) AS geom
  FROM ok)
SELECT layer, region_code, region_name, parent_code, geom,
  list_min(list_transform(flatten(flatten(geom)), lambda p: p.x)) AS min_x,
  list_max(list_transform(flatten(flatten(geom)), lambda p: p.x)) AS max_x,
  list_min(list_transform(flatten(flatten(geom)), lambda p: p.y)) AS min_y,
  list_max(list_transform(flatten(flatten(geom)), lambda p: p.y)) AS max_y
FROM closed"""


def _inside_sql(ring: str, px: str, py: str) -> str:
    cross = (f"CASE WHEN (({ring}[i].y > {py}) <> ({ring}[i + 1].y > {py})) AND ({px} < ({ring}[i + 1].x - {ring}[i].x)"
             f" * ({py} - {ring}[i].y) / ({ring}[i + 1].y - {ring}[i].y) + {ring}[i].x) THEN 1 ELSE 0 END")
    return (f"(len({ring}) >= 4 AND list_sum(list_transform(range(1, len({ring})), lambda i: {cross})) % 2 = 1)")


def _on_edge_sql(ring: str, px: str, py: str) -> str:
    a, b = f"{ring}[i]", f"{ring}[i + 1]"
    cond = (f"(({b}.x - {a}.x) * ({py} - {a}.y) - ({b}.y - {a}.y) * ({px} - {a}.x)) = 0 "
            f"AND {px} BETWEEN least({a}.x, {b}.x) AND greatest({a}.x, {b}.x) "
            f"AND {py} BETWEEN least({a}.y, {b}.y) AND greatest({a}.y, {b}.y)")
    return f"(len({ring}) >= 2 AND len(list_filter(range(1, len({ring})), lambda i: {cond})) > 0)"


POINTS_IN_REGIONS_SQL = ("""
WITH admin AS (
  SELECT 'USA' AS country_code, statefp AS admin_1_code, geom FROM state_shapes
  UNION ALL SELECT 'CAN', pruid, geom FROM province_shapes),
closed AS (
  SELECT country_code, admin_1_code,
    list_transform(geom, lambda poly: list_transform(poly, lambda ring:
      CASE WHEN len(ring) > 0 AND (ring[1].x <> ring[len(ring)].x OR ring[1].y <> ring[len(ring)].y)
           THEN list_append(ring, ring[1]) ELSE ring END)) AS geom
  FROM admin WHERE geom IS NOT NULL AND len(flatten(flatten(geom))) > 0),
polys AS (SELECT country_code, admin_1_code, unnest(geom) AS poly FROM closed),
pts AS (SELECT series_id, location.lon AS px, location.lat AS py FROM series_meta
        WHERE location.lon IS NOT NULL AND location.lat IS NOT NULL),
hits AS (
  SELECT DISTINCT p.series_id, g.country_code, g.admin_1_code
  FROM pts p, polys g
  WHERE len(g.poly) > 0
    AND """ + _inside_sql("g.poly[1]", "p.px", "p.py") + """
    AND NOT """ + _on_edge_sql("g.poly[1]", "p.px", "p.py") + """
    AND len(list_filter(list_slice(g.poly, 2, len(g.poly)), lambda h: """
    + _inside_sql("h", "p.px", "p.py") + " OR " + _on_edge_sql("h", "p.px", "p.py") + """)) = 0),
last_day AS (SELECT series_id, max(observation_date) AS d FROM observations WHERE value IS NOT NULL GROUP BY series_id),
latest AS (SELECT o.series_id, CAST(o.value AS DOUBLE) AS v FROM observations o
           JOIN last_day l ON l.series_id = o.series_id AND l.d = o.observation_date)
SELECT h.country_code, h.admin_1_code, count(*) AS n_series, count(l.v) AS n_with_value, avg(l.v) AS avg_latest_value
FROM hits h LEFT JOIN latest l ON l.series_id = h.series_id
GROUP BY h.country_code, h.admin_1_code""")


def _strictly_inside_geom_sql(geom: str, px: str, py: str) -> str:
    holes_clear = (f"len(list_filter(list_slice(q, 2, len(q)), lambda h: {_inside_sql('h', px, py)} "
                   f"OR {_on_edge_sql('h', px, py)})) = 0")
    return (f"(len(list_filter({geom}, lambda q: len(q) > 0 AND {_inside_sql('q[1]', px, py)} "
            f"AND NOT {_on_edge_sql('q[1]', px, py)} AND {holes_clear})) > 0)")


def _first_vertex_inside_sql(inner: str, outer: str) -> str:
    return (f"(len(list_filter({inner}, lambda p: len(p) > 0 AND len(p[1]) > 0 AND "
            f"{_strictly_inside_geom_sql(outer, 'p[1][1].x', 'p[1][1].y')})) > 0)")


_CLOSE = ("list_transform(geom, lambda poly: list_transform(poly, lambda ring: "
          "CASE WHEN len(ring) > 0 AND (ring[1].x <> ring[len(ring)].x OR ring[1].y <> ring[len(ring)].y) "
          "THEN list_append(ring, ring[1]) ELSE ring END))")
_EDGES = ("unnest(flatten(list_transform(flatten(geom), lambda r: list_transform(range(1, len(r)), "
          "lambda i: {'x1': r[i].x, 'y1': r[i].y, 'x2': r[i + 1].x, 'y2': r[i + 1].y}))))")
_BOX = ", ".join(f"list_{f}(list_transform(flatten(flatten(geom)), lambda v: v.{a})) AS {a}{s}"
                 for f, a, s in (("min", "x", "0"), ("max", "x", "1"), ("min", "y", "0"), ("max", "y", "1")))


def _touch_sql(a: str, b: str) -> str:
    """Segments a and b (x1, y1, x2, y2 fields) share a point, given overlapping boxes."""
    def side(seg: str, px: str, py: str) -> str:
        return f"sign(({seg}.x2 - {seg}.x1) * ({py} - {seg}.y1) - ({seg}.y2 - {seg}.y1) * ({px} - {seg}.x1))"
    return (f"{side(a, b + '.x1', b + '.y1')} * {side(a, b + '.x2', b + '.y2')} <= 0 AND "
            f"{side(b, a + '.x1', a + '.y1')} * {side(b, a + '.x2', a + '.y2')} <= 0")


INTERSECTS_JOIN_SQL = ("""
WITH cc AS (SELECT geoid AS code, statefp AS parent, """ + _CLOSE + """ AS geom FROM county_shapes
            WHERE geom IS NOT NULL AND len(flatten(flatten(geom))) > 0),
sc AS (SELECT statefp AS code, """ + _CLOSE + """ AS geom FROM state_shapes
       WHERE geom IS NOT NULL AND len(flatten(flatten(geom))) > 0),
cb AS (SELECT code, parent, geom, """ + _BOX + """ FROM cc),
sb AS (SELECT code, geom, """ + _BOX + """ FROM sc),
ce AS (SELECT code, """ + _EDGES + """ AS e FROM cc),
se AS (SELECT code, """ + _EDGES + """ AS f FROM sc),
ce2 AS (SELECT code, {'x1': e.x1, 'y1': e.y1, 'x2': e.x2, 'y2': e.y2} AS e,
               least(e.x1, e.x2) AS lx, greatest(e.x1, e.x2) AS hx, least(e.y1, e.y2) AS ly, greatest(e.y1, e.y2) AS hy
        FROM ce),
se2 AS (SELECT code, f, least(f.x1, f.x2) AS lx, greatest(f.x1, f.x2) AS hx,
               least(f.y1, f.y2) AS ly, greatest(f.y1, f.y2) AS hy FROM se),
touch AS (
  SELECT DISTINCT ce2.code AS geoid, se2.code AS statefp
  FROM ce2 JOIN se2 ON ce2.hx >= se2.lx AND se2.hx >= ce2.lx AND ce2.hy >= se2.ly AND se2.hy >= ce2.ly
  WHERE """ + _touch_sql("ce2.e", "se2.f") + """),
boxes AS (
  SELECT cb.code AS geoid, sb.code AS statefp, cb.parent, cb.geom AS cg, sb.geom AS sg
  FROM cb JOIN sb ON cb.x1 >= sb.x0 AND sb.x1 >= cb.x0 AND cb.y1 >= sb.y0 AND sb.y1 >= cb.y0),
hits AS (
  SELECT geoid, statefp FROM touch
  UNION
  SELECT b.geoid, b.statefp FROM boxes b
  WHERE (b.geoid, b.statefp) NOT IN (SELECT (geoid, statefp) FROM touch)
    AND (""" + _first_vertex_inside_sql("b.cg", "b.sg") + " OR " + _first_vertex_inside_sql("b.sg", "b.cg") + """))
SELECT h.geoid, h.statefp, c.parent = h.statefp AS same_state
FROM hits h JOIN cc c ON c.code = h.geoid""")
