"""Boundary layers, spatial joins and distance queries.

Spatial joins never compare every point with every region.  Regions (or
search discs) are spread over the grid cells their bounding boxes cover, points
fall into one cell, and the equi join on the cell id yields candidate pairs that
an exact test then filters.  Exact tests are higher-order SQL expressions from
:mod:`tidemark.functions.geometry`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import geometry as G

LAYERS = {
    # layer: (table, code column, name column, parent column)
    "us_states": ("state_shapes", "statefp", "name", None),
    "ca_provinces": ("province_shapes", "pruid", "prname", None),
    "us_counties": ("county_shapes", "geoid", "namelsad", "statefp"),
}
REGION_COLUMNS = ("layer", "region_code", "region_name", "parent_code", "geom",
                  "min_x", "max_x", "min_y", "max_y")
MAX_STATE_CODE = "56"  # codes above are territories


def prepare_layer(shapes: DataFrame, layer: str) -> DataFrame:
    """One region table layer: closed rings and a bounding box; NULL or empty geometry dropped."""
    _, code, name, parent = LAYERS[layer]
    geom_ok = F.col("geom").isNotNull() & (F.size(F.flatten(F.flatten(F.col("geom")))) > 0)
    df = (shapes.filter(geom_ok)
          .select(F.lit(layer).alias("layer"), F.col(code).alias("region_code"),
                  F.col(name).alias("region_name"),
                  (F.col(parent) if parent else F.lit(None).cast("string")).alias("parent_code"),
                  F.expr(G.close_rings_sql("geom")).alias("geom")))
    box = G.bbox_sql("geom")
    return df.select("*", *[F.expr(v).alias(k) for k, v in box.items()])


def skipped_features(shapes: DataFrame, layer: str) -> DataFrame:
    geom_ok = F.col("geom").isNotNull() & (F.size(F.flatten(F.flatten(F.col("geom")))) > 0)
    return shapes.agg(F.count_if(~geom_ok).alias("skipped_features")).select(
        F.lit(layer).alias("layer"), "skipped_features")


def load_boundaries(layers: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Stack the given layers into one region table; returns (regions, skipped per layer)."""
    regions, skipped = None, None
    for layer, shapes in layers.items():
        r, s = prepare_layer(shapes, layer), skipped_features(shapes, layer)
        regions = r if regions is None else regions.unionByName(r)
        skipped = s if skipped is None else skipped.unionByName(s)
    return regions, skipped


def admin1_boundaries(states: DataFrame, provinces: DataFrame) -> DataFrame:
    """States and provinces as one first-level administrative table (territories included)."""
    us = states.select(F.lit("USA").alias("country_code"), F.col("statefp").alias("admin_1_code"),
                       F.col("name").alias("admin_1_name"), "geom")
    ca = provinces.select(F.lit("CAN").alias("country_code"), F.col("pruid").alias("admin_1_code"),
                          F.col("prname").alias("admin_1_name"), "geom")
    return us.unionByName(ca)


def region_centroid(regions: DataFrame) -> DataFrame:
    """Planar area-weighted centroid of every region, with a WKT point."""
    cx, cy = G.centroid("geom")
    return (regions.select("layer", "region_code", cx.alias("cx"), cy.alias("cy"))
            .withColumn("wkt", F.format_string("POINT(%.10f %.10f)", F.col("cx"), F.col("cy"))))


def region_area(regions: DataFrame, k: int = 5) -> DataFrame:
    """Planar (square degrees) and spherical (km2) area; the ``k`` largest per layer."""
    w = Window.partitionBy("layer").orderBy(F.col("area_sq_deg").desc(), F.col("region_code"))
    return (regions.select("layer", "region_code",
                           F.expr(G.planar_area_sql("geom")).alias("area_sq_deg"),
                           F.expr(G.spherical_area_km2_sql("geom")).alias("area_km2"))
            .withColumn("rank_in_layer", F.row_number().over(w))
            .filter(F.col("rank_in_layer") <= k))


def _cells_of_boxes(df: DataFrame, cell_deg: float) -> DataFrame:
    """Explode each row over the grid cells its bounding box covers (cx, cy columns)."""
    c = F.lit(cell_deg)
    return (df.withColumn("cx", F.explode(F.sequence(F.floor(F.col("min_x") / c).cast("long"),
                                                       F.floor(F.col("max_x") / c).cast("long"))))
            .withColumn("cy", F.explode(F.sequence(F.floor(F.col("min_y") / c).cast("long"),
                                                     F.floor(F.col("max_y") / c).cast("long")))))


def located_series(series: DataFrame) -> DataFrame:
    return (series.filter(F.col("location").isNotNull() & F.col("location.lon").isNotNull()
                          & F.col("location.lat").isNotNull())
            .withColumn("lon", F.col("location.lon")).withColumn("lat", F.col("location.lat")))


def points_in_regions(points: DataFrame, regions: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Pairs (point, region) where the point lies strictly inside the region.

    ``points`` needs ``lon``/``lat``; ``regions`` needs ``geom`` and a bounding
    box.  Grid-cell equi join, bounding-box filter, then ray casting.
    """
    c = F.lit(cell_deg)
    pts = points.withColumn("cx", F.floor(F.col("lon") / c).cast("long")) \
        .withColumn("cy", F.floor(F.col("lat") / c).cast("long"))
    boxes = regions.select("layer", "region_code", "min_x", "max_x", "min_y", "max_y")
    key = ["layer", "region_code"]
    cand = pts.join(_cells_of_boxes(boxes, cell_deg).select(*key, "cx", "cy").join(boxes, key), ["cx", "cy"])
    in_box = (F.col("lon").between(F.col("min_x"), F.col("max_x"))
              & F.col("lat").between(F.col("min_y"), F.col("max_y")))
    # Outlines join last, once per point in their box; no cell carries one.
    return (cand.filter(in_box).join(regions.select(*key, "geom"), key)
            .filter(F.expr(G.strictly_inside_sql("geom", "lon", "lat")))
            .drop("cx", "cy", "geom", "min_x", "max_x", "min_y", "max_y"))


def admin1_regions(admin1: DataFrame) -> DataFrame:
    df = admin1.select(F.col("country_code").alias("layer"), F.col("admin_1_code").alias("region_code"),
                       F.expr(G.close_rings_sql("geom")).alias("geom"))
    df = df.filter(F.size(F.flatten(F.flatten(F.col("geom")))) > 0)
    return df.select("*", *[F.expr(v).alias(k) for k, v in G.bbox_sql("geom").items()])


def latest_values(obs: DataFrame) -> DataFrame:
    return (obs.filter(F.col("value").isNotNull()).groupBy("series_id")
            .agg(F.max_by("value", "observation_date").alias("latest_value")))


def region_value_summary(series: DataFrame, obs: DataFrame, admin1: DataFrame) -> DataFrame:
    """Located series per state or province, and the mean of their latest values."""
    pts = located_series(series).select("series_id", "lon", "lat")
    hits = points_in_regions(pts, admin1_regions(admin1))
    return (hits.join(latest_values(obs), "series_id", "left")
            .groupBy(F.col("layer").alias("country_code"), F.col("region_code").alias("admin_1_code"))
            .agg(F.count("*").alias("n_series"),
                 F.count("latest_value").alias("n_with_value"),
                 F.avg(F.col("latest_value").cast("double")).alias("avg_latest_value")))


def _edge_cells(regions: DataFrame, code: str, cell_deg: float) -> DataFrame:
    """Every ring edge of every region, placed in each grid cell its box covers."""
    c = F.lit(cell_deg)
    e = (regions.select(F.col("region_code").alias(code), F.explode(F.expr(G.edges_sql("geom"))).alias("e"))
         .select(code, "e", F.least("e.x1", "e.x2").alias("min_x"), F.greatest("e.x1", "e.x2").alias("max_x"),
                 F.least("e.y1", "e.y2").alias("min_y"), F.greatest("e.y1", "e.y2").alias("max_y")))
    return (e.withColumn("cx", F.explode(F.sequence(F.floor(F.col("min_x") / c).cast("long"),
                                                      F.floor(F.col("max_x") / c).cast("long"))))
            .withColumn("cy", F.explode(F.sequence(F.floor(F.col("min_y") / c).cast("long"),
                                                     F.floor(F.col("max_y") / c).cast("long"))))
            .select(code, "e", "cx", "cy"))


def intersects_join(left: DataFrame, right: DataFrame, cell_deg: float = 0.5) -> DataFrame:
    """Pairs of regions whose areas share at least one point (boundaries included).

    Boundaries that touch or cross are found edge by edge: every edge is placed
    in the grid cells its box covers, edges of both sides meeting in a cell are
    tested, so the work follows the edges near each other rather than the
    product of two outlines.  Pairs whose boxes overlap but whose boundaries
    never meet are then tested for containment with one vertex per polygon.
    """
    le = _edge_cells(left, "l_code", cell_deg)
    re_ = _edge_cells(right, "r_code", cell_deg).withColumnRenamed("e", "f")
    touching = (le.join(re_, ["cx", "cy"])
                .filter(F.expr(G.segments_touch_sql("e", "f")))
                .select("l_code", "r_code").distinct())

    lb = _cells_of_boxes(left.select("region_code", "min_x", "max_x", "min_y", "max_y"), 1.0) \
        .select(F.col("region_code").alias("l_code"), "cx", "cy")
    rb = _cells_of_boxes(right.select("region_code", "min_x", "max_x", "min_y", "max_y"), 1.0) \
        .select(F.col("region_code").alias("r_code"), "cx", "cy")
    boxes = lb.join(rb, ["cx", "cy"]).select("l_code", "r_code").distinct()
    l = left.select(F.col("region_code").alias("l_code"), F.col("geom").alias("lg"),
                    F.col("min_x").alias("lx0"), F.col("max_x").alias("lx1"),
                    F.col("min_y").alias("ly0"), F.col("max_y").alias("ly1"))
    r = right.select(F.col("region_code").alias("r_code"), F.col("geom").alias("rg"),
                     F.col("min_x").alias("rx0"), F.col("max_x").alias("rx1"),
                     F.col("min_y").alias("ry0"), F.col("max_y").alias("ry1"))
    overlap = (F.col("lx1") >= F.col("rx0")) & (F.col("rx1") >= F.col("lx0")) \
        & (F.col("ly1") >= F.col("ry0")) & (F.col("ry1") >= F.col("ly0"))
    l_in_r = F.expr(f"exists(lg, p -> size(p) > 0 AND size(p[0]) > 0 AND "
                    f"{G.strictly_inside_sql('rg', 'p[0][0].x', 'p[0][0].y')})")
    r_in_l = F.expr(f"exists(rg, p -> size(p) > 0 AND size(p[0]) > 0 AND "
                    f"{G.strictly_inside_sql('lg', 'p[0][0].x', 'p[0][0].y')})")
    nested = (boxes.join(touching, ["l_code", "r_code"], "left_anti")
              .join(l, "l_code").join(r, "r_code").filter(overlap)
              .filter(l_in_r | r_in_l).select("l_code", "r_code"))
    return touching.unionByName(nested)


def _disc_cells(probes: DataFrame, km: float, cell_deg: float) -> DataFrame:
    """Cells covering each probe's search disc (wraps across the antimeridian)."""
    dlat = km / 111.19
    n_lon = int(round(360 / cell_deg))
    lat0 = F.greatest(F.lit(-90.0), F.col("p_lat") - dlat)
    lat1 = F.least(F.lit(90.0), F.col("p_lat") + dlat)
    edge = F.greatest(F.abs(lat0), F.abs(lat1))
    cos_edge = F.cos(F.radians(edge))
    dlon = F.when((edge >= 89.999) | (F.lit(dlat) / F.greatest(cos_edge, F.lit(1e-9)) >= 180), F.lit(180.0)) \
        .otherwise(F.lit(dlat) / cos_edge)
    c = F.lit(cell_deg)
    lon_cells = F.when(dlon >= 180, F.sequence(F.lit(0).cast("long"), F.lit(n_lon - 1).cast("long"))) \
        .otherwise(F.sequence(F.floor((F.col("p_lon") - dlon) / c).cast("long"),
                              F.floor((F.col("p_lon") + dlon) / c).cast("long")))
    return (probes.withColumn("cx", F.explode(lon_cells))
            .withColumn("cx", F.pmod(F.col("cx"), F.lit(n_lon)))
            .withColumn("cy", F.explode(F.sequence(F.floor(lat0 / c).cast("long"),
                                                     F.floor(lat1 / c).cast("long"))))
            .dropDuplicates(["probe_id", "cx", "cy"]))


def within_distance(probes: DataFrame, points: DataFrame, km: float,
                    cell_deg: float | None = None) -> DataFrame:
    """All (probe, point) pairs within ``km`` great-circle kilometres.

    ``probes``: probe_id, p_lon, p_lat.  ``points``: point_id, lon, lat.
    Band join on grid cells, then the exact haversine filter.
    """
    cell = cell_deg or max(0.25, min(30.0, km / 111.19))
    n_lon = int(round(360 / cell))
    pts = (points.withColumn("cx", F.pmod(F.floor(F.col("lon") / F.lit(cell)).cast("long"), F.lit(n_lon)))
           .withColumn("cy", F.floor(F.col("lat") / F.lit(cell)).cast("long")))
    cand = _disc_cells(probes, km, cell).join(pts, ["cx", "cy"])
    dist = G.haversine_km(F.col("p_lat"), F.col("p_lon"), F.col("lat"), F.col("lon"))
    return (cand.select("probe_id", "point_id", dist.alias("distance_km"))
            .filter(F.col("distance_km") <= km))


def nearest_k(probes: DataFrame, points: DataFrame, k: int, start_km: float | None = None) -> DataFrame:
    """Exact ``k`` nearest points per probe by an expanding search radius.

    A probe is settled once at least ``k`` points lie within the radius: no point
    outside can be nearer.  Unsettled probes retry with four times the radius, up
    to half the Earth's circumference, which covers every point.  The first
    radius comes from the points' density (one small aggregate), so most probes
    settle in the first round.  Each round's results are staged to cut lineage.
    Ties by point id.
    """
    from tidemark.operators.storage import stage

    max_km = math.pi * G.EARTH_RADIUS_KM
    if start_km is None:
        st = points.agg(F.count("*").alias("n"), F.min("lat").alias("a"), F.max("lat").alias("b"),
                        F.min("lon").alias("c"), F.max("lon").alias("d")).first()
        if not st["n"]:
            return points.sparkSession.createDataFrame(
                [], "probe_id string, point_id bigint, distance_km double, rank int")
        span_km2 = max((st["b"] - st["a"]) * 111.19, 1.0) * max((st["d"] - st["c"]) * 111.19, 1.0)
        start_km = min(max(2.0 * math.sqrt(k * span_km2 / (math.pi * st["n"])), 25.0), max_km)
    pending = probes
    parts = []
    km = start_km
    w = Window.partitionBy("probe_id").orderBy("distance_km", "point_id")
    while True:
        last = km >= max_km
        found = within_distance(pending, points, km)
        ranked = (found.withColumn("n_found", F.count("*").over(Window.partitionBy("probe_id")))
                  .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k))
        if not last:
            ranked = ranked.filter(F.col("n_found") >= k)
        top = stage(ranked.drop("n_found"), "nearest")
        parts.append(top)
        if last:
            break
        pending = stage(pending.join(top.select("probe_id").distinct(), "probe_id", "left_anti"),
                        "nearest-pending")
        if pending.limit(1).count() == 0:
            break
        km = min(km * 4, max_km)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def series_by_geography(series: DataFrame) -> DataFrame:
    return (series.groupBy("geography")
            .agg(F.count("*").alias("series_count"),
                 F.sort_array(F.collect_set("series_type")).alias("series_types")))


def series_type_centroid(series: DataFrame) -> DataFrame:
    return (located_series(series).groupBy("series_type")
            .agg(F.count("*").alias("n_series"), F.avg("lon").alias("center_lon"),
                 F.avg("lat").alias("center_lat"),
                 F.sort_array(F.collect_set("geography")).alias("geographies")))


def regional_clusters(series: DataFrame) -> DataFrame:
    return (located_series(series).groupBy("geography", "series_type")
            .agg(F.count("*").alias("n_series"), F.avg("lon").alias("center_lon"),
                 F.avg("lat").alias("center_lat"), F.min("lon").alias("min_lon"),
                 F.max("lon").alias("max_lon"), F.min("lat").alias("min_lat"),
                 F.max("lat").alias("max_lat")))


def series_map_data(series: DataFrame, obs: DataFrame) -> DataFrame:
    stats = obs.groupBy("series_id").agg(F.max("observation_date").alias("last_observation_date"),
                                         F.count("*").alias("row_count"))
    geojson = F.to_json(F.struct(F.lit("Point").alias("type"),
                                 F.array(F.col("lon"), F.col("lat")).alias("coordinates")))
    return (located_series(series).join(stats, "series_id", "left")
            .select("series_id", "source_series_id", "series_name", "lon", "lat", geojson.alias("geojson"),
                    "last_observation_date", F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count")))
