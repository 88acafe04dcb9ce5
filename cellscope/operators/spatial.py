"""Zones, neighbourhoods, hot spots and density clusters.

Proximity is found with grid equi-joins: points and shapes are keyed by
integer grid cells so that only nearby candidates are compared, and the
exact distance or containment test runs as a column expression on those
candidates.  No operator compares all pairs of two large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions import calendar, geo
from cellscope.operators import graph
from cellscope.session import broadcast_if_small


def circle_zones(zones: DataFrame) -> DataFrame:
    return zones.where(F.col("kind") == "circle")


def polygon_zones(zones: DataFrame) -> DataFrame:
    return zones.where(F.col("kind") == "polygon")


def landmark_distance(points: DataFrame, landmarks: DataFrame, point_id: str = "id",
                      landmark_id: str = "zone_id") -> DataFrame:
    """Planar distance from every point with coordinates to every landmark centre.

    The result is all (point, landmark) pairs by definition; Spark picks the
    join by the size of the sides.
    """
    lm = landmarks.select(landmark_id, "center_lat", "center_lon")
    pts = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(point_id, "lat", "lon")
    return pts.join(lm, how="cross").select(
        point_id, landmark_id,
        geo.planar_km(F.col("lat"), F.col("lon"), F.col("center_lat"), F.col("center_lon")).alias("dist_km"))


def _circle_cells(circles: DataFrame, cell_km: float) -> DataFrame:
    """Every grid cell that a circle's bounding box touches, one row each."""
    dlat = F.col("radius_km") / geo.KM_PER_DEG_LAT
    dlon = F.col("radius_km") / geo.KM_PER_DEG_LON
    y0, x0 = geo.grid_cell(F.col("center_lat") - dlat, F.col("center_lon") - dlon, cell_km)
    y1, x1 = geo.grid_cell(F.col("center_lat") + dlat, F.col("center_lon") + dlon, cell_km)
    return (circles.select("*", F.explode(F.sequence(y0, y1)).alias("gy"), x0.alias("_x0"), x1.alias("_x1"))
            .select("*", F.explode(F.sequence("_x0", "_x1")).alias("gx")).drop("_x0", "_x1"))


def _points_in_circles(points: DataFrame, circles: DataFrame, cell_km: float, strict: bool) -> DataFrame:
    cells = broadcast_if_small(_circle_cells(circles.where(F.col("radius_km").isNotNull()), cell_km))
    gy, gx = geo.grid_cell(F.col("lat"), F.col("lon"), cell_km)
    pts = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("*", gy.alias("gy"), gx.alias("gx"))
    d = geo.planar_km(F.col("lat"), F.col("lon"), F.col("center_lat"), F.col("center_lon"))
    inside = d < F.col("radius_km") if strict else d <= F.col("radius_km")
    return pts.join(cells, ["gy", "gx"]).where(inside)


def classify_zone(stations: DataFrame, zones: DataFrame, default: str = "elsewhere",
                  cell_km: float = 1.0) -> DataFrame:
    """First circle zone by priority with dist < radius for every station with coordinates."""
    circles = circle_zones(zones).select(F.col("zone_id"), F.col("name").alias("zone"), "priority",
                                         "center_lat", "center_lon", "radius_km")
    st = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("id", "lat", "lon")
    hits = (_points_in_circles(st, circles, cell_km, strict=True)
            .groupBy("id").agg(F.min(F.struct("priority", "zone_id", "zone")).alias("z")))
    return (st.join(hits, "id", "left")
            .select("id", F.col("z.zone_id").alias("zone_id"),
                    F.coalesce(F.col("z.zone"), F.lit(default)).alias("zone")))


def within_radius(points: DataFrame, zones: DataFrame, cell_km: float = 1.0) -> DataFrame:
    """(event_id, imsi, zone_id) for every point inside a circle zone (boundary included)."""
    circles = circle_zones(zones).select("zone_id", "center_lat", "center_lon", "radius_km")
    pts = points.select("event_id", "imsi", "lat", "lon")
    return _points_in_circles(pts, circles, cell_km, strict=False).select("event_id", "imsi", "zone_id")


def polygon_cells(zones: DataFrame, cell_km: float = 1.0) -> DataFrame:
    """(gy, gx, zone_id, inside, sides) for every grid cell that a polygon zone may reach.

    A point lies inside when a ray from it to the east crosses the ring an
    odd number of times.  Sides of the ring that every such ray from the
    cell crosses are counted once, for the whole cell, in ``inside``; only
    sides that some of them cross are kept in ``sides``.  Cells away from
    the ring have none of these, and need no test at all.
    """
    n = F.size("polygon")
    ring = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        F.element_at("polygon", i + 1).alias("p"), F.element_at("polygon", F.pmod(i + 1, n) + 1).alias("q")))
    sides = polygon_zones(zones).where(n >= 3).select("zone_id", F.array_min("polygon.lon").alias("west"), F.inline(ring)).select(
        "zone_id", "west", F.struct("p", "q").alias("side"),
        *[f(F.col(f"p.{c}"), F.col(f"q.{c}")).alias(f"{c}_{name}") for c in ("lat", "lon") for name, f in (("low", F.least), ("high", F.greatest))])
    y0, x0 = geo.grid_cell(F.col("lat_low"), F.col("west"), cell_km)
    y1, x1 = geo.grid_cell(F.col("lat_high"), F.col("lon_high"), cell_km)
    cells = (sides.where("lat_low < lat_high")  # a ray never crosses a side that runs east
             .select("*", F.explode(F.sequence(y0, y1)).alias("gy"), x0.alias("x0"), x1.alias("x1"))
             .select("*", F.explode(F.sequence("x0", "x1")).alias("gx")))
    # Bounds of the cell are a little wide, so that rounding never puts a point outside them.
    tiny = 1e-9
    south, north = (((F.col("gy") + i) * cell_km / geo.KM_PER_DEG_LAT + d) for i, d in ((0, -tiny), (1, tiny)))
    east = (F.col("gx") + 1) * cell_km / geo.KM_PER_DEG_LON + tiny
    always = (F.col("lat_low") < south) & (F.col("lat_high") > north) & (F.col("lon_low") > east)
    return (cells.groupBy("gy", "gx", "zone_id")
            .agg((F.count(F.when(always, 1)) % 2 == 1).alias("inside"),
                 F.collect_list(F.when(~always, F.col("side"))).alias("sides"))
            .where(F.col("inside") | (F.size("sides") > 0)))


def _points_in_polygons(points: DataFrame, zones: DataFrame, cell_km: float) -> DataFrame:
    gy, gx = geo.grid_cell(F.col("lat"), F.col("lon"), cell_km)
    pts = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("*", gy.alias("gy"), gx.alias("gx"))
    crossed = F.size(F.filter("sides", lambda s: geo.ray_crosses(F.col("lat"), F.col("lon"), s["p"], s["q"]))) % 2 == 1
    return pts.join(broadcast_if_small(polygon_cells(zones, cell_km)), ["gy", "gx"]).where(F.col("inside") != crossed)


def within_polygon(points: DataFrame, zones: DataFrame, cell_km: float = 1.0) -> DataFrame:
    """(event_id, imsi, zone_id) for every point inside a polygon zone, by even-odd ray casting.

    Polygons are cut up by a grid beforehand (see :func:`polygon_cells`), so
    a point is tested against the few sides near it.
    """
    pts = points.select("event_id", "imsi", "lat", "lon")
    return _points_in_polygons(pts, zones, cell_km).select("event_id", "imsi", "zone_id")


def zone_footfall(points: DataFrame, zones: DataFrame, cell_km: float = 1.0) -> DataFrame:
    """Distinct subscribers per zone and clock hour, and how many of them were ever there at night.

    Zones may overlap; each counts its own visitors.  Repeated positions
    change nothing.
    """
    pts = points.select("imsi", calendar.hour_start(F.col("ts")).alias("hour_ts"), "lat", "lon")
    circles = circle_zones(zones).select("zone_id", "center_lat", "center_lon", "radius_km")
    visits = (_points_in_circles(pts, circles, cell_km, strict=False).select("zone_id", "hour_ts", "imsi")
              .unionByName(_points_in_polygons(pts, zones, cell_km).select("zone_id", "hour_ts", "imsi")).distinct())
    nights = visits.where(calendar.is_night(F.col("hour_ts"))).select("zone_id", "imsi", F.lit(1).alias("night")).distinct()
    per_hour = visits.join(nights, ["zone_id", "imsi"], "left").groupBy("zone_id", "hour_ts").agg(
        F.count(F.lit(1)).alias("n_imsi"), F.count("night").alias("n_overnight"))
    return per_hour.join(zones.select("zone_id", "name"), "zone_id").select("zone_id", "hour_ts", "name", "n_imsi", "n_overnight")


def neighbour_pairs(points: DataFrame, km: float, id_col: str = "id") -> DataFrame:
    """(i, j) for every two points with coordinates within ``km``, each point with itself included.

    Each point is copied into its 3x3 grid neighbourhood of ``km`` cells and
    equi-joined on the cell, so only nearby pairs are compared.
    """
    gy, gx = geo.grid_cell(F.col("lat"), F.col("lon"), km)
    p = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col(id_col).alias("i"), F.col("lat").alias("lat_i"), F.col("lon").alias("lon_i"),
        gy.alias("gy"), gx.alias("gx"))
    spread = p.select("*", F.explode(geo.neighbour_offsets()).alias("o")).select(
        "i", "lat_i", "lon_i", (F.col("gy") + F.col("o.dy")).alias("gy"), (F.col("gx") + F.col("o.dx")).alias("gx"))
    q = p.select(F.col("i").alias("j"), F.col("lat_i").alias("lat_j"), F.col("lon_i").alias("lon_j"), "gy", "gx")
    return (spread.join(q, ["gy", "gx"])
            .where(geo.planar_km(F.col("lat_i"), F.col("lon_i"), F.col("lat_j"), F.col("lon_j")) <= km)
            .select("i", "j"))


def getis_ord(values: DataFrame, stations: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Gi* z-score per station with coordinates, binary weights, the station itself included.

    ``values`` holds (id, x); stations without a value count as 0.
    gi_z = (sum_nbr x - xbar W) / (S sqrt((n W - W^2)/(n - 1))), null when
    the denominator is 0.
    """
    st = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("id", "lat", "lon")
    xs = st.join(values.select("id", "x"), "id", "left").select(
        "id", F.coalesce(F.col("x"), F.lit(0)).cast("long").alias("x"))
    n, xbar, sdev = xs.agg(F.count(F.lit(1)), F.avg("x"), F.stddev_pop("x")).first()
    pairs = neighbour_pairs(st, radius_km)
    sums = (pairs.join(xs.select(F.col("id").alias("j"), "x"), "j")
            .groupBy(F.col("i").alias("id"))
            .agg(F.count(F.lit(1)).alias("neighbors"), F.sum("x").alias("sx")))
    w = F.col("neighbors").cast("double")
    denom = F.lit(sdev if sdev is not None else 0.0) * F.sqrt(
        F.try_divide(F.lit(float(n)) * w - w * w, F.lit(float(n - 1))))
    num = F.col("sx") - F.lit(float(xbar or 0.0)) * w
    return (xs.join(sums, "id")
            .select("id", "neighbors", "x",
                    F.when(denom.isNotNull() & (denom != 0), num / denom).alias("gi_z")))


def dbscan(points: DataFrame, eps_km: float = 0.5, min_pts: int = 5, by: str = "imsi") -> DataFrame:
    """DBSCAN of each group's points (Ester et al., 1996); cluster label = smallest core event_id.

    Points at identical coordinates collapse to one weighted location, so a
    subscriber seen a million times on one cell is one location.  Locations
    within eps are found by a grid equi-join per group; core locations are
    linked by weak components; a border point joins the smallest adjacent
    cluster; noise gets a null cluster.
    """
    pts = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("event_id", by, "lat", "lon")
    locs = pts.groupBy(by, "lat", "lon").agg(F.count(F.lit(1)).alias("w"), F.min("event_id").alias("loc"))
    gy, gx = geo.grid_cell(F.col("lat"), F.col("lon"), eps_km)
    a = locs.select(by, "loc", "lat", "lon", "w", gy.alias("gy"), gx.alias("gx"))
    spread = a.select(by, "loc", "lat", "lon", F.explode(geo.neighbour_offsets()).alias("o"), "gy", "gx").select(
        by, F.col("loc").alias("i"), F.col("lat").alias("lat_i"), F.col("lon").alias("lon_i"),
        (F.col("gy") + F.col("o.dy")).alias("gy"), (F.col("gx") + F.col("o.dx")).alias("gx"))
    b = a.select(by, F.col("loc").alias("j"), F.col("lat").alias("lat_j"), F.col("lon").alias("lon_j"),
                 F.col("w").alias("w_j"), "gy", "gx")
    near = (spread.join(b, [by, "gy", "gx"])
            .where(geo.planar_km(F.col("lat_i"), F.col("lon_i"), F.col("lat_j"), F.col("lon_j")) <= eps_km)
            .select("i", "j", "w_j"))
    near = graph.cut_lineage(near)
    core = near.groupBy("i").agg(F.sum("w_j").alias("mass")).where(F.col("mass") >= min_pts).select(F.col("i").alias("loc"))
    core = graph.cut_lineage(core)
    core_edges = (near.where(F.col("i") < F.col("j"))
                  .join(core.withColumnRenamed("loc", "i"), "i", "left_semi")
                  .join(core.withColumnRenamed("loc", "j"), "j", "left_semi")
                  .select(F.col("i").alias("src"), F.col("j").alias("dst")))
    comp = graph.connected_components(graph.Graph(core.select(F.col("loc").alias("id")), core_edges))
    core_label = comp.select(F.col("id").alias("loc"), F.col("component").alias("cluster"))
    border = (near.join(core_label.select(F.col("loc").alias("j"), "cluster"), "j")
              .join(core.withColumnRenamed("loc", "i"), "i", "left_anti")
              .groupBy(F.col("i").alias("loc")).agg(F.min("cluster").alias("cluster")))
    labels = core_label.unionByName(border)
    return (pts.join(locs.select(by, "lat", "lon", "loc"), [by, "lat", "lon"])
            .join(labels, "loc", "left")
            .select("event_id", by, F.col("cluster").cast("long").alias("cluster")))
