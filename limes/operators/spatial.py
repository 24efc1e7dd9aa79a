"""Spatial operators on edge tables.

A polygon column (``array<array<array<struct<lon,lat>>>>``: parts, rings,
vertices) is turned into an edge table with one row per segment. Dissolves,
shared borders and holes are then grouping and equi-joins on undirected
segments, and distance predicates are equi-joins on grid cells followed by an
exact great-circle test, so no step pairs every row of one side with every
row of the other and no geometry is ever gathered into one value.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limes.functions.geo import (EARTH_RADIUS_M, METRES_PER_DEGREE, arc_vector_columns, haversine_m,
                                 point_to_arc_distance, unit_vector, with_arc_vectors, with_unit_vector)

SEGMENT = ["lon1", "lat1", "lon2", "lat2"]


# ---------------------------------------------------------------- edge tables
def boundary_edges(df: DataFrame, id_cols: Sequence[str], geom: str = "geom") -> DataFrame:
    """One row per pair of consecutive vertices of every ring of every part.

    ``part``, ``ring`` and ``seq`` are 0-based; ``seq`` is the start vertex.
    The closing pair is included and zero-length edges are dropped.
    """
    ids = [F.col(c) for c in id_cols]
    parts = df.select(*ids, F.posexplode(geom).alias("part", "_rings"))
    rings = parts.select(*id_cols, "part", F.posexplode("_rings").alias("ring", "_v"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.size("_v") - 1),
        lambda i: F.struct(i.alias("seq"), F.element_at("_v", i + 1).alias("a"),
                           F.element_at("_v", F.pmod(i + 1, F.size("_v")) + 1).alias("b")),
    )
    e = rings.filter(F.size("_v") >= 2).select(*id_cols, "part", "ring", F.explode(pairs).alias("_e"))
    e = e.select(*id_cols, "part", "ring", F.col("_e.seq").alias("seq"),
                 F.col("_e.a.lon").alias("lon1"), F.col("_e.a.lat").alias("lat1"),
                 F.col("_e.b.lon").alias("lon2"), F.col("_e.b.lat").alias("lat2"))
    return e.filter(~((F.col("lon1") == F.col("lon2")) & (F.col("lat1") == F.col("lat2"))))


def undirected(edges: DataFrame) -> DataFrame:
    """Order each segment's endpoints so (lon1, lat1) < (lon2, lat2) lexicographically."""
    swap = (F.col("lon1") > F.col("lon2")) | ((F.col("lon1") == F.col("lon2")) & (F.col("lat1") > F.col("lat2")))
    return edges.withColumns({
        "lon1": F.when(swap, F.col("lon2")).otherwise(F.col("lon1")),
        "lat1": F.when(swap, F.col("lat2")).otherwise(F.col("lat1")),
        "lon2": F.when(swap, F.col("lon1")).otherwise(F.col("lon2")),
        "lat2": F.when(swap, F.col("lat1")).otherwise(F.col("lat2")),
    })


def dissolve(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Outline of the union of polygons (per key): undirected segments used exactly once.

    Segments shared by two neighbouring polygons cancel. Partial counts are
    combined map-side, so a hot key costs no more than its distinct segments.
    """
    seg = undirected(edges).groupBy(*keys, *SEGMENT).agg(F.count(F.lit(1)).alias("_uses"))
    return seg.filter(F.col("_uses") == 1).drop("_uses")


def merge_lines(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct undirected segments per key."""
    return undirected(edges).select(*keys, *SEGMENT).distinct()


def segment_length_m(df: DataFrame, out: str = "length_m") -> DataFrame:
    return df.withColumn(out, haversine_m(F.col("lon1"), F.col("lat1"), F.col("lon2"), F.col("lat2")))


# ------------------------------------------------------------------ grid cells
def _cell_of(lon: Column, lat: Column, cell_deg: float) -> tuple[Column, Column]:
    return F.floor(lat / F.lit(cell_deg)).cast("long"), F.floor(lon / F.lit(cell_deg)).cast("long")


def segment_cells(segments: DataFrame, cell_deg: float, pad_m: float) -> DataFrame:
    """Explode each segment to the grid cells within ``pad_m`` of it.

    Long segments are cut along their great circle into pieces about a cell
    long before padding, so a segment covers a band of cells rather than its
    whole bounding box. Each piece is itself a great-circle arc, so the margin
    for the gap between an arc and the straight line between its ends in
    degrees depends only on the piece's own span. Longitude padding is
    widened by ``1/cos(lat)``.
    """
    pad_deg = pad_m / METRES_PER_DEGREE
    c = F.col
    span = F.greatest(F.abs(c("lon2") - c("lon1")), F.abs(c("lat2") - c("lat1")))
    ax, ay, az = unit_vector(c("lon1"), c("lat1"))
    bx, by, bz = unit_vector(c("lon2"), c("lat2"))
    g = segments.withColumns({"_gax": ax, "_gay": ay, "_gaz": az, "_gbx": bx, "_gby": by, "_gbz": bz,
                              "_gn": F.greatest(F.lit(1), F.ceil(span / F.lit(cell_deg)).cast("int"))})
    cosine = c("_gax") * c("_gbx") + c("_gay") * c("_gby") + c("_gaz") * c("_gbz")
    g = g.withColumn("_gom", F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cosine))))
    g = g.withColumn("_gso", F.sin("_gom"))

    # Each step below maps the pieces' structs to the next ones, so a value is
    # written once in the plan however often later steps read it.
    def weight(t):
        return F.when(c("_gso") > F.lit(1e-12), F.sin(t * c("_gom")) / c("_gso")).otherwise(t)

    def weights(k):
        ends = {"0": k / c("_gn"), "1": (k + 1) / c("_gn")}
        return F.struct(*[w for e, t in ends.items()
                          for w in (weight(F.lit(1.0) - t).alias(f"a{e}"), weight(t).alias(f"b{e}"))])

    def vectors(w):
        return F.struct(*[(w[f"a{e}"] * c(f"_ga{k}") + w[f"b{e}"] * c(f"_gb{k}")).alias(f"{k}{e}")
                          for e in "01" for k in "xyz"])

    def ends(v):
        """Both ends in degrees, longitude continuous with the segment's own."""
        out = []
        for e in "01":
            x, y, z = (v[f"{k}{e}"] for k in "xyz")
            lon = F.degrees(F.atan2(y, x)) - c("lon1")
            out += [(c("lon1") + F.pmod(lon + F.lit(540.0), F.lit(360.0)) - F.lit(180.0)).alias(f"x{e}"),
                    F.degrees(F.atan2(z, F.sqrt(x * x + y * y))).alias(f"y{e}")]
        return F.struct(*out)

    def extents(p):
        widest = F.greatest(F.abs(p["x1"] - p["x0"]), F.abs(p["y1"] - p["y0"]))
        return F.struct(F.least(p["x0"], p["x1"]).alias("x0"), F.greatest(p["x0"], p["x1"]).alias("x1"),
                        F.least(p["y0"], p["y1"]).alias("y0"), F.greatest(p["y0"], p["y1"]).alias("y1"),
                        (widest * widest * F.lit(math.pi / 180.0) + F.lit(1e-9)).alias("m"))

    def latitudes(p):
        return F.struct(p["x0"].alias("x0"), p["x1"].alias("x1"), p["m"].alias("m"),
                        F.greatest(F.lit(-90.0), p["y0"] - F.lit(pad_deg) - p["m"]).alias("y0"),
                        F.least(F.lit(90.0), p["y1"] + F.lit(pad_deg) + p["m"]).alias("y1"))

    def corners(p):
        narrowest = F.greatest(F.lit(1e-3), F.cos(F.radians(F.greatest(F.abs(p["y0"]), F.abs(p["y1"])))))
        wide = F.least(F.lit(360.0), F.lit(pad_deg) / narrowest) + p["m"]
        i0, j0 = _cell_of(F.greatest(F.lit(-180.0), p["x0"] - wide), p["y0"], cell_deg)
        i1, j1 = _cell_of(F.least(F.lit(180.0), p["x1"] + wide), p["y1"], cell_deg)
        return F.struct(i0.alias("i0"), i1.alias("i1"), j0.alias("j0"), j1.alias("j1"))

    def packed(p):
        return F.flatten(F.transform(F.sequence(p["i0"], p["i1"]), lambda i: F.transform(
            F.sequence(p["j0"], p["j1"]),
            lambda j: (i + F.lit(_CELL_OFFSET)) * F.lit(_CELL_RADIX) + (j + F.lit(_CELL_OFFSET)))))

    pieces = F.sequence(F.lit(0), c("_gn") - 1)
    for step in (weights, vectors, ends, extents, latitudes, corners, packed):
        pieces = F.transform(pieces, step)
    # Cells are packed into one bigint each so that removing the cells two
    # pieces share is a hash-set pass, not a pairwise comparison of structs.
    out = g.withColumn("_cell", F.explode(F.array_distinct(F.flatten(pieces))))
    out = out.withColumns({"ci": F.floor(c("_cell") / F.lit(_CELL_RADIX)).cast("long") - F.lit(_CELL_OFFSET),
                           "cj": F.pmod(c("_cell"), F.lit(_CELL_RADIX)) - F.lit(_CELL_OFFSET)})
    return out.drop("_cell", "_gax", "_gay", "_gaz", "_gbx", "_gby", "_gbz", "_gn", "_gom", "_gso")


# Packing of a cell (ci, cj) into one bigint; cells are at least 0.02 degrees,
# so both indices lie well inside +-2^21.
_CELL_RADIX = 1 << 22
_CELL_OFFSET = 1 << 21


def point_cells(points: DataFrame, lon: str, lat: str, cell_deg: float) -> DataFrame:
    ci, cj = _cell_of(F.col(lon), F.col(lat), cell_deg)
    return points.withColumns({"ci": ci, "cj": cj})


def _cell_size(distance_m: float, floor_deg: float = 0.02) -> float:
    return max(distance_m / METRES_PER_DEGREE, floor_deg)


# ------------------------------------------------------------ distance joins
def vertices(df: DataFrame, id_col: str, geom: str = "geom") -> DataFrame:
    """Distinct vertices of each polygon: ``id, lon, lat``."""
    v = df.select(F.col(id_col).alias("id"), F.explode(F.flatten(F.flatten(geom))).alias("_p"))
    return v.select("id", F.col("_p.lon").alias("lon"), F.col("_p.lat").alias("lat")).distinct()


def points_near_segments(points: DataFrame, segments: DataFrame, distance_m: float) -> DataFrame:
    """Pairs ``(id, seg_id)`` of a point and a segment within ``distance_m``, with the distance."""
    return _points_and_arcs(points, segments, distance_m).select("id", "seg_id", "distance_m")


def _points_and_arcs(points: DataFrame, segments: DataFrame, distance_m: float) -> DataFrame:
    """As ``points_near_segments``, with the segment's arc vectors."""
    cell = _cell_size(distance_m)
    pc = point_cells(with_unit_vector(points, "lon", "lat", "_p"), "lon", "lat", cell)
    sc = segment_cells(_arc_vectors(segments), cell, distance_m).select("seg_id", *ARC, "ci", "cj")
    cand = pc.join(sc, ["ci", "cj"])
    d = cand.select("id", "seg_id", *ARC, point_to_arc_distance("_p", "_s").alias("distance_m"))
    return d.filter(F.col("distance_m") <= F.lit(distance_m))


def points_near_lines(points: DataFrame, segments: DataFrame, distance_m: float) -> DataFrame:
    """Distinct pairs ``(id, seg_id)`` where a point of ``id`` lies within ``distance_m`` of any segment of ``seg_id``.

    Points are judged by small squares first. If the middle of a square is so
    near a line that all of the square lies within the distance, its points
    need no test of their own. Only in squares that the limit may run through
    are points compared, and only with the segments that can decide. So the
    work does not grow with the product of points and segments in reach.
    """
    side = _cell_size(distance_m) / 16
    reach = 1.001 * side * METRES_PER_DEGREE * math.sqrt(0.5)  # from a square's middle to its corners, at most
    i, j = _cell_of(F.col("lon"), F.col("lat"), side)
    placed = points.filter(~F.isnan("lon") & ~F.isnan("lat")).select(F.struct(i.alias("i"), j.alias("j")).alias("_square"), "id", "lon", "lat")
    middles = placed.groupBy(F.col("_square").alias("id")).agg(*[((F.min(k) + F.max(k)) / 2).alias(k) for k in ("lon", "lat")])
    met = _points_and_arcs(middles, segments, distance_m + reach).withColumnRenamed("id", "_square")
    nearest = met.groupBy("_square", "seg_id").agg(F.min("distance_m").alias("_least"))
    inside = F.col("_least") <= F.lit(distance_m - reach)
    whole = placed.select("_square", "id").distinct().join(nearest.filter(inside), "_square").select("id", "seg_id")
    open_arcs = met.select("_square", "seg_id", *ARC).join(nearest.filter(~inside).select("_square", "seg_id"), ["_square", "seg_id"])
    tested = with_unit_vector(placed, "lon", "lat", "_p").join(open_arcs, "_square") \
        .filter(point_to_arc_distance("_p", "_s") <= F.lit(distance_m)).select("id", "seg_id")
    return whole.unionByName(tested).distinct()


ARC = arc_vector_columns("_s")


def _arc_vectors(segments: DataFrame) -> DataFrame:
    """Segments with their end vectors and unit normal, computed once per segment."""
    return with_arc_vectors(segments, ("lon1", "lat1"), ("lon2", "lat2"), "_s")


def _crossing_pairs(left_edges: DataFrame, right_edges: DataFrame) -> DataFrame:
    """Pairs of polygons whose edges properly cross or touch (planar test in degrees)."""
    cell = 0.05
    lc = segment_cells(left_edges.select("id", *SEGMENT), cell, 0.0)
    rc = segment_cells(right_edges.select(F.col("id").alias("rid"), *SEGMENT), cell, 0.0) \
        .withColumnsRenamed({"lon1": "rlon1", "lat1": "rlat1", "lon2": "rlon2", "lat2": "rlat2"})
    j = lc.join(rc, ["ci", "cj"])
    c = F.col

    def orient(ax, ay, bx, by, px, py):
        return F.signum((bx - ax) * (py - ay) - (by - ay) * (px - ax))

    o1 = orient(c("lon1"), c("lat1"), c("lon2"), c("lat2"), c("rlon1"), c("rlat1"))
    o2 = orient(c("lon1"), c("lat1"), c("lon2"), c("lat2"), c("rlon2"), c("rlat2"))
    o3 = orient(c("rlon1"), c("rlat1"), c("rlon2"), c("rlat2"), c("lon1"), c("lat1"))
    o4 = orient(c("rlon1"), c("rlat1"), c("rlon2"), c("rlat2"), c("lon2"), c("lat2"))
    return j.filter((o1 * o2 < 0) & (o3 * o4 < 0)).select("id", "rid").distinct()


def _points_and_rings(points: DataFrame, polygons: DataFrame, poly_id: str, geom: str, band_deg: float) -> DataFrame:
    """Each point beside the edges in its latitude band of every polygon whose bounding box holds it.

    ``_crosses`` marks edges that a ray from the point crosses, ``_touches``
    those that the point lies on (within a tenth of a micrometre).
    """
    c = F.col
    box = polygons.select(F.col(poly_id).alias("rid"), F.explode(F.flatten(F.flatten(geom))).alias("_p")) \
        .groupBy("rid").agg(F.min("_p.lon").alias("x0"), F.max("_p.lon").alias("x1"),
                            F.min("_p.lat").alias("y0"), F.max("_p.lat").alias("y1"))
    bcell = 1.0
    boxes = box.withColumn("_c", F.explode(F.flatten(F.transform(
        F.sequence(F.floor(c("y0") / bcell).cast("long"), F.floor(c("y1") / bcell).cast("long")),
        lambda i: F.transform(F.sequence(F.floor(c("x0") / bcell).cast("long"), F.floor(c("x1") / bcell).cast("long")),
                              lambda j: F.struct(i.alias("ci"), j.alias("cj")))))))
    boxes = boxes.select("rid", "x0", "x1", "y0", "y1", c("_c.ci").alias("ci"), c("_c.cj").alias("cj"))
    pts = point_cells(points, "lon", "lat", bcell)
    cand = pts.join(boxes, ["ci", "cj"]).filter(
        (c("lon") >= c("x0")) & (c("lon") <= c("x1")) & (c("lat") >= c("y0")) & (c("lat") <= c("y1"))
    ).select("id", "lon", "lat", "rid").distinct()
    e = boundary_edges(polygons.select(F.col(poly_id).alias("rid"), F.col(geom).alias("geom")), ["rid"])
    e = e.withColumn("_band", F.explode(F.sequence(F.floor(F.least("lat1", "lat2") / band_deg).cast("long"),
                                                   F.floor(F.greatest("lat1", "lat2") / band_deg).cast("long"))))
    cand = cand.withColumn("_band", F.floor(c("lat") / band_deg).cast("long"))
    j = cand.join(e.select("rid", "_band", *SEGMENT), ["rid", "_band"])
    straddle = (c("lat1") > c("lat")) != (c("lat2") > c("lat"))
    dx, dy = c("lon2") - c("lon1"), c("lat2") - c("lat1")
    x_at = c("lon1") + F.try_divide((c("lat") - c("lat1")) * dx, dy)
    beside = F.abs(dx * (c("lat") - c("lat1")) - dy * (c("lon") - c("lon1"))) <= F.greatest(F.abs(dx), F.abs(dy)) * 1e-12
    touches = beside & c("lon").between(F.least("lon1", "lon2"), F.greatest("lon1", "lon2")) \
        & c("lat").between(F.least("lat1", "lat2"), F.greatest("lat1", "lat2"))
    return j.select("id", "lon", "lat", "rid", (straddle & (c("lon") < x_at)).alias("_crosses"), touches.alias("_touches"))


def points_in_polygons(points: DataFrame, polygons: DataFrame, poly_id: str, geom: str = "geom",
                       band_deg: float = 0.5) -> DataFrame:
    """Pairs ``(id, rid)`` where a point of ``id`` lies inside polygon ``rid``.

    An id may have several points; each that lies inside gives a row.
    Ray-crossing parity over all rings of the polygon (holes subtract). Only
    polygons whose bounding box holds the point are tested, and each test
    reads only the polygon's edges in the point's latitude band.
    """
    hits = _points_and_rings(points, polygons, poly_id, geom, band_deg).filter("_crosses")
    return hits.groupBy("id", "lon", "lat", "rid").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") % 2 == 1).select("id", "rid")


def locate_points(points: DataFrame, polygons: DataFrame, poly_id: str, geom: str = "geom",
                  band_deg: float = 0.5) -> DataFrame:
    """As ``points_in_polygons``, but a point on an edge also counts as inside."""
    met = _points_and_rings(points, polygons, poly_id, geom, band_deg).groupBy("id", "lon", "lat", "rid").agg(
        F.count_if("_crosses").alias("_n"), F.max("_touches").alias("_edge"))
    return met.filter((F.col("_n") % 2 == 1) | F.col("_edge")).select("id", "rid")


def within_distance(left: DataFrame, left_id: str, right: DataFrame, right_id: str,
                    distance_m: float, geom: str = "geom") -> DataFrame:
    """Distinct pairs ``(id, rid)`` of polygons that come within ``distance_m``.

    Touching, crossing and containment count as distance 0. The test is the
    union of vertex-to-edge distances in both directions, edge crossings and
    a containment test of one vertex of every part in the other polygon, since
    a part that crosses no edge lies wholly inside or wholly outside.
    """
    lv = vertices(left, left_id, geom)
    rv = vertices(right, right_id, geom)
    le = boundary_edges(left.select(F.col(left_id).alias("id"), F.col(geom).alias("geom")), ["id"])
    re_ = boundary_edges(right.select(F.col(right_id).alias("id"), F.col(geom).alias("geom")), ["id"])
    a = points_near_lines(lv, re_.withColumn("seg_id", F.col("id")), distance_m) \
        .select("id", F.col("seg_id").alias("rid"))
    b = points_near_lines(rv, le.withColumn("seg_id", F.col("id")), distance_m) \
        .select(F.col("seg_id").alias("id"), F.col("id").alias("rid"))
    def part_points(polygons: DataFrame, key: str) -> DataFrame:
        first = polygons.select(F.col(key).alias("id"), F.explode(geom).alias("_part")).select("id", F.col("_part")[0][0].alias("_p"))
        return first.select("id", F.col("_p.lon").alias("lon"), F.col("_p.lat").alias("lat"))

    ci = points_in_polygons(part_points(left, left_id), right, right_id, geom, band_deg=0.05)
    cj = points_in_polygons(part_points(right, right_id), left, left_id, geom).select(F.col("rid").alias("id"), F.col("id").alias("rid"))
    out = a
    for p in (b, _crossing_pairs(le, re_), ci, cj):
        out = out.unionByName(p)
    return out.distinct()


def nearest_segment_distance(points: DataFrame, segments: DataFrame, first_radius_m: float = 50000.0,
                             growth: float = 8.0, max_radius_m: float = 2.1e7) -> DataFrame:
    """Shortest great-circle distance from each point (``id, lon, lat``) to a set of segments.

    Search rings grow geometrically: at radius ``r`` segments are joined to
    the points on grid cells padded by ``r``; a point whose nearest candidate
    lies within ``r`` is final, since every segment within ``r`` is among its
    candidates. Only unresolved points go on to the next, wider radius, so
    the work per point stays proportional to the segments near it. Each round
    writes its resolved points once (a checkpoint) and counts them there.
    """
    seg = _arc_vectors(segments.select(*SEGMENT))
    points = points.select("id", "lon", "lat")
    total = points.select("id").distinct().count()
    pending = points
    found = None
    resolved = 0
    r = first_radius_m
    while True:
        cell = max(r / METRES_PER_DEGREE, 0.02)
        pc = point_cells(with_unit_vector(pending, "lon", "lat", "_p"), "lon", "lat", cell)
        sc = segment_cells(seg, cell, r).select(*ARC, "ci", "cj")
        cand = pc.join(sc, ["ci", "cj"])
        best = cand.groupBy("id").agg(F.min(point_to_arc_distance("_p", "_s")).alias("distance_m"))
        done = best.filter(F.col("distance_m") <= F.lit(r)) if r < max_radius_m else best
        done = done.checkpoint(eager=True)
        found = done if found is None else found.unionByName(done)
        resolved += done.count()
        if r >= max_radius_m or resolved >= total:
            break
        pending = pending.join(done.select("id"), "id", "left_anti")
        r = min(r * growth, max_radius_m)
    return found


# ------------------------------------------------------------- shared outlines
def _unit_vectors(lon: pd.Series, lat: pd.Series) -> np.ndarray:
    lam, phi = np.radians(lon.to_numpy()), np.radians(lat.to_numpy())
    return np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)])


def _flat_map(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A flat map around each segment, on which great circles are straight lines: the unit vector
    of the segment's middle, its direction there, and half its length on the map in metres."""
    a, b = _unit_vectors(rows["lon1"], rows["lat1"]), _unit_vectors(rows["lon2"], rows["lat2"])
    middle, along = a + b, b - a
    m, e = np.linalg.norm(middle, axis=0), np.linalg.norm(along, axis=0)
    return middle / m, along / np.maximum(e, 1e-300), EARTH_RADIUS_M * e / m


def _stretches(tolerance_m: float):
    """For pairs of segments, the stretch ``_from`` to ``_to`` of the first that lies within the tolerance of
    the second; ``_beside`` if the second stays within it for as long as the two run side by side."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            middle, along, half = _flat_map(rows)
            beside = np.cross(middle, along, axis=0)
            p, q = _unit_vectors(rows["_lon1"], rows["_lat1"]), _unit_vectors(rows["_lon2"], rows["_lat2"])
            (px, py), (qx, qy) = ([EARTH_RADIUS_M * (v * d).sum(axis=0) / (v * middle).sum(axis=0) for d in (along, beside)] for v in (p, q))
            low, high = np.maximum(-half, np.minimum(px, qx)), np.minimum(half, np.maximum(px, qx))
            with np.errstate(divide="ignore", invalid="ignore"):
                slope = (qy - py) / (qx - px)
                ends = np.stack([px + (side - py) / slope for side in (-tolerance_m, tolerance_m)])
            start, end = np.fmax(low, ends.min(axis=0)), np.fmin(high, ends.max(axis=0))
            off = np.abs(py + slope * ((start + end) / 2 - px))
            near = (start + 1e-3 < end) & (off <= tolerance_m)  # lines that only touch overlap by rounding errors
            yield rows.loc[near, SEGMENT].assign(_half=half[near], _from=start[near], _to=end[near],
                                                 _beside=((start == low) & (end == high))[near])

    return find


def _cut_out(tolerance_m: float):
    """The stretches as segments; ends within the tolerance of the whole segment's keep its coordinates."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            middle, along, half = _flat_map(rows)
            out = rows[SEGMENT].copy()
            for n, at, whole in (("1", rows["_from"], rows["_from"] <= tolerance_m - half), ("2", rows["_to"], rows["_to"] >= half - tolerance_m)):
                x, y, z = middle + at.to_numpy() / EARTH_RADIUS_M * along
                out[f"lon{n}"] = np.where(whole, rows[f"lon{n}"], np.degrees(np.arctan2(y, x)))
                out[f"lat{n}"] = np.where(whole, rows[f"lat{n}"], np.degrees(np.arctan2(z, np.hypot(x, y))))
            yield out

    return cut


def parts_along(line: DataFrame, other: DataFrame, tolerance_m: float = 1.0) -> DataFrame:
    """The parts of ``line``'s segments that run within ``tolerance_m`` of ``other``'s, as undirected segments.

    Vertices need not match. Where two lines only meet or cross at an angle,
    the few metres around that point are no common stretch and are left out.
    """
    c, cell = F.col, _cell_size(tolerance_m, 0.1)
    line, other = undirected(line.select(*SEGMENT)), undirected(other.select(*SEGMENT))
    same = line.join(other, SEGMENT, "left_semi")
    lc = segment_cells(line.join(other, SEGMENT, "left_anti"), cell, tolerance_m)
    oc = segment_cells(other, cell, 0.0).withColumnsRenamed({k: f"_{k}" for k in SEGMENT})
    pairs = lc.join(oc, ["ci", "cj"]).select(*SEGMENT, *[f"_{k}" for k in SEGMENT])
    doubles = ", ".join(f"{k} double" for k in SEGMENT)
    near = pairs.mapInPandas(_stretches(tolerance_m), f"{doubles}, _half double, _from double, _to double, _beside boolean").distinct()

    order = Window.partitionBy(*SEGMENT).orderBy("_from", "_to")
    reached = F.max("_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = near.withColumn("_new", F.coalesce(c("_from") > reached + 2 * tolerance_m, F.lit(True)).cast("int")) \
        .withColumn("_part", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*SEGMENT, "_half", "_part").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.max("_beside").alias("_beside"))
    length = c("_to") - c("_from")
    whole = length >= 2 * c("_half") - 2 * tolerance_m
    parts = parts.filter((c("_beside") & ((length > tolerance_m) | whole)) | (length >= 100 * tolerance_m))
    return same.unionByName(undirected(parts.select(*SEGMENT, "_from", "_to").mapInPandas(_cut_out(tolerance_m), doubles)))


# -------------------------------------------------------- reference systems
# Coordinate reference systems whose lon/lat are WGS84 lon/lat to well under
# a metre (WGS84 itself and SIRGAS 2000), and spherical Web Mercator.
GEOGRAPHIC_CRS = {"EPSG:4326", "EPSG:4674"}
WEB_MERCATOR_CRS = {"EPSG:3857", "EPSG:900913"}
WEB_MERCATOR_RADIUS_M = 6378137.0


def _degrees(p: Column) -> Column:
    """A point in Web Mercator metres as longitude and latitude."""
    r = F.lit(WEB_MERCATOR_RADIUS_M)
    return F.struct(F.degrees(p["lon"] / r).alias("lon"),
                    F.degrees(F.lit(2.0) * F.atan(F.exp(p["lat"] / r)) - F.lit(math.pi / 2)).alias("lat"))


def _polygon_degrees(geom: str) -> Column:
    return F.transform(geom, lambda part: F.transform(part, lambda ring: F.transform(ring, _degrees)))


def to_wgs84(df: DataFrame, crs: str, geom: str = "geom") -> DataFrame:
    """Express a point or polygon column in WGS84 lon/lat degrees.

    Geographic systems pass through; Web Mercator metres are converted in
    closed form vertex by vertex; any other system is rejected.
    """
    code = crs.upper()
    if code in GEOGRAPHIC_CRS:
        return df
    if code not in WEB_MERCATOR_CRS:
        raise ValueError(f"unsupported coordinate reference system: {crs}")
    point = df.schema[geom].dataType.typeName() == "struct"
    return df.withColumn(geom, _degrees(F.col(geom)) if point else _polygon_degrees(geom))


def known_crs(crs: str) -> Column:
    """True where the column ``crs`` names a system that can be expressed in WGS84, never null."""
    return F.coalesce(F.col(crs).isin(*GEOGRAPHIC_CRS, *WEB_MERCATOR_CRS), F.lit(False))


def polygons_to_wgs84(df: DataFrame, crs: str, geom: str = "geom") -> DataFrame:
    """As ``to_wgs84`` for polygons whose rows each name their system in the
    column ``crs``; rows without a known system get a null polygon."""
    return df.withColumn(geom, F.when(F.col(crs).isin(*GEOGRAPHIC_CRS), F.col(geom))
                         .when(F.col(crs).isin(*WEB_MERCATOR_CRS), _polygon_degrees(geom)))
