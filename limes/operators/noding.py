"""Union of polygons from layers whose vertices do not match.

Two surveys of one border rarely share its vertices, so their edges do not
cancel and a union would keep a seam. Here vertices within a tolerance of each
other become one, and every edge is cut at the vertices that lie beside it.
What both sides of a border then use is the same edge in opposite directions,
and it cancels. Edges are straight lines in longitude and latitude.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limes.functions.geo import EARTH_RADIUS_M, METRES_PER_DEGREE, haversine_m
from limes.operators.spatial import SEGMENT, points_in_polygons, undirected
from limes.operators.topology import label_rings

VERTEX_CELL, EDGE_CELL = 0.001, 0.01
RINGS = "array<array<struct<lon:double,lat:double>>>"


def _with_cells(lines: DataFrame, cell: float, pad_m: float) -> DataFrame:
    """Each line once for every grid cell ``ci, cj`` that it comes within ``pad_m`` of.

    A line is cut into pieces of a cell's length, so it covers a band of cells,
    not its bounding box. Within half a degree of a pole the padding is too small.
    """
    c, pad = F.col, pad_m / METRES_PER_DEGREE
    widest = F.greatest(F.abs(c("lon2") - c("lon1")), F.abs(c("lat2") - c("lat1")))
    pieces = F.greatest(F.lit(1), F.ceil(widest / cell).cast("int"))
    wide = pad / F.greatest(F.lit(0.01), F.cos(F.radians(F.greatest(F.abs("lat1"), F.abs("lat2")) + pad)))

    def reach(k: Column, axis: str, more: Column) -> Column:
        a, step = c(f"{axis}1"), (c(f"{axis}2") - c(f"{axis}1")) / pieces
        ends = a + step * k, a + step * (k + 1)
        return F.sequence(F.floor((F.least(*ends) - more) / cell), F.floor((F.greatest(*ends) + more) / cell))

    cells = F.transform(F.sequence(F.lit(0), pieces - 1), lambda k: F.flatten(F.transform(
        reach(k, "lat", F.lit(pad)), lambda i: F.transform(reach(k, "lon", wide), lambda j: i * F.lit(1 << 20) + j))))
    return lines.withColumn("cell", F.explode(F.array_distinct(F.flatten(cells))))


def _own_cell(cell: float) -> Column:
    return (F.floor(F.col("lat") / cell) * F.lit(1 << 20) + F.floor(F.col("lon") / cell)).alias("cell")


def matched_vertices(points: DataFrame, tolerance_m: float) -> DataFrame:
    """``(lon, lat, to_lon, to_lat)``: where each vertex goes so that no two stay within the tolerance.

    Every vertex moves to the smallest one within reach, again and again until
    none has a neighbour left. Rounds are few unless vertices lie in dense
    chains, which then shrink towards one end.
    """
    moves = points.select("lon", "lat", F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat")).distinct().checkpoint()
    while True:
        left = moves.select(F.col("to_lon").alias("lon"), F.col("to_lat").alias("lat")).distinct()
        others = _with_cells(left.select(*[F.col(k).alias(f"{k}{n}") for n in "12" for k in ("lon", "lat")]), VERTEX_CELL, tolerance_m)
        near = left.select("lon", "lat", _own_cell(VERTEX_CELL)).join(others, "cell").where(
            (F.struct("lon1", "lat1") < F.struct("lon", "lat")) & (haversine_m(F.col("lon"), F.col("lat"), F.col("lon1"), F.col("lat1")) <= tolerance_m)
        ).groupBy(F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat")).agg(F.min(F.struct("lon1", "lat1")).alias("next")).checkpoint()
        if near.isEmpty():
            return moves
        moves = moves.join(near, ["to_lon", "to_lat"], "left").select(
            "lon", "lat", F.coalesce("next.lon1", "to_lon").alias("to_lon"), F.coalesce("next.lat1", "to_lat").alias("to_lat")).checkpoint()


def align_vertices(polygons: DataFrame, keys: Sequence[str], tolerance_m: float, geom: str = "geom") -> DataFrame:
    """Polygons whose vertices within the tolerance of each other have become exactly equal.

    Only polygons with a vertex that moves are touched.
    """
    point = F.explode(F.flatten(F.flatten(geom))).alias("p")
    moves = matched_vertices(polygons.select(point).select("p.lon", "p.lat"), tolerance_m).where("lon != to_lon or lat != to_lat")
    moves = moves.select(F.struct("lon", "lat").alias("p"), F.struct(F.col("to_lon").alias("lon"), F.col("to_lat").alias("lat")).alias("to"))
    moved = polygons.select(*keys, point).distinct().join(moves, "p").groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("p", "to"))).alias("_to"))
    turned = F.transform(geom, lambda part: F.transform(part, lambda ring: F.transform(ring, lambda p: F.coalesce(F.try_element_at("_to", p), p))))
    return polygons.join(moved, list(keys), "left").withColumn(geom, F.when(F.col("_to").isNull(), F.col(geom)).otherwise(turned)).drop("_to")


def _net(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Undirected edges with how much more often they run forwards than backwards, where that differs."""
    start = [F.col(c).alias(f"_{c}") for c in ("lon1", "lat1")]
    turned = undirected(edges.select(*keys, *SEGMENT, "times", *start))
    same = (F.col("lon1") == F.col("_lon1")) & (F.col("lat1") == F.col("_lat1"))
    return turned.groupBy(*keys, *SEGMENT).agg(F.sum(F.when(same, F.col("times")).otherwise(-F.col("times"))).alias("times")).where("times != 0")


def union_outline(edges: DataFrame, keys: Sequence[str], tolerance_m: float = 1.0) -> DataFrame:
    """Outline of the union of polygons for each key, with the interior on the left.

    ``edges`` are the polygons' own, directed alike (``interior_left_edges``).
    Gaps and overlaps narrower than the tolerance vanish; wider overlaps keep
    the edges of both polygons.
    """
    c = F.col
    ends = edges.select(F.explode(F.array(*[F.struct(c(f"lon{n}").alias("lon"), c(f"lat{n}").alias("lat")) for n in "12"])).alias("p")).select("p.*")
    moves = matched_vertices(ends, tolerance_m)
    moved = edges.withColumn("times", F.lit(1))
    for n in "12":
        to = moves.select(c("lon").alias(f"lon{n}"), c("lat").alias(f"lat{n}"), c("to_lon").alias("x"), c("to_lat").alias("y"))
        moved = moved.join(to, [f"lon{n}", f"lat{n}"]).drop(f"lon{n}", f"lat{n}").withColumnsRenamed({"x": f"lon{n}", "y": f"lat{n}"})
    moved = _net(moved.where((c("lon1") != c("lon2")) | (c("lat1") != c("lat2"))), keys).checkpoint()

    # Vertices beside each edge, on a plane around the vertex.
    vertices = moves.select(c("to_lon").alias("lon"), c("to_lat").alias("lat")).distinct()
    shrink = F.cos(F.radians("lat"))
    ax, ay, dx, dy = (c("lon1") - c("lon")) * shrink, c("lat1") - c("lat"), (c("lon2") - c("lon1")) * shrink, c("lat2") - c("lat1")
    square = dx * dx + dy * dy
    beside = (
        _with_cells(moved.select(*SEGMENT).distinct(), EDGE_CELL, tolerance_m)
        .join(vertices.select("lon", "lat", _own_cell(EDGE_CELL)), "cell")
        .where(~((c("lon") == c("lon1")) & (c("lat") == c("lat1"))) & ~((c("lon") == c("lon2")) & (c("lat") == c("lat2"))))
        .withColumns({"at": -(ax * dx + ay * dy) / square, "off": F.abs(ax * dy - ay * dx) / F.sqrt(square) * METRES_PER_DEGREE})
        .where((c("at") > 0) & (c("at") < 1) & (c("off") <= tolerance_m))
        .groupBy(*SEGMENT).agg(F.array_sort(F.collect_list(F.struct("at", "lon", "lat"))).alias("via"))
    )
    stop = lambda at, n: F.array(F.struct(F.lit(at).alias("at"), c(f"lon{n}").alias("lon"), c(f"lat{n}").alias("lat")))
    stops = F.when(c("via").isNull(), F.concat(stop(0.0, 1), stop(1.0, 2))).otherwise(F.concat(stop(0.0, 1), c("via"), stop(1.0, 2)))
    cut = moved.join(beside, SEGMENT, "left").select(*keys, "times", stops.alias("s")).select(
        *keys, "times", F.explode(F.arrays_zip(F.expr("slice(s, 1, size(s) - 1)").alias("a"), F.expr("slice(s, 2, size(s) - 1)").alias("b"))).alias("e"))
    cut = cut.select(*keys, "times", *[c(f"e.{p}.{k}").alias(f"{k}{n}") for p, n in ("a1", "b2") for k in ("lon", "lat")])
    turn = lambda k, n, m: F.when(c("times") > 0, c(f"{k}{n}")).otherwise(c(f"{k}{m}")).alias(f"{k}{n}")
    return _net(cut, keys).select(*keys, turn("lon", 1, 2), turn("lat", 1, 2), turn("lon", 2, 1), turn("lat", 2, 1))


def left_area_km2() -> Column:
    """Sum over closed directed rings: the area on their left, on a sphere."""
    width = F.radians(F.col("lon1") - F.col("lon2"))
    return F.sum(width * (F.sin(F.radians("lat1")) + F.sin(F.radians("lat2"))) / 2) * (EARTH_RADIUS_M / 1000) ** 2


def simple_rings(edges: pd.DataFrame) -> list[list[tuple[float, float]]]:
    """The closed rings that a boundary consists of, cut apart where it meets itself in a vertex."""
    leaving, rings = defaultdict(list), []
    for x1, y1, x2, y2 in sorted(edges[SEGMENT].itertuples(index=False, name=None), reverse=True):
        leaving[x1, y1].append((x2, y2))
    for start in sorted(leaving):
        path, place = [start], {start: 0}
        while leaving[path[-1]]:
            vertex = leaving[path[-1]].pop()
            if vertex in place:
                first = place[vertex]
                rings.append([*path[first:], vertex])
                for gone in path[first + 1 :]:
                    del place[gone]
                del path[first + 1 :]
            else:
                place[vertex] = len(path)
                path.append(vertex)
    return rings


def outline_polygons(outline: DataFrame, key: str) -> DataFrame:
    """``(key, part, geom)``: the separate parts of each outline, each as its shell followed by its holes.

    Areas that only meet in a point are separate parts. A part is one value in
    one task, as in the tables that hold polygons. Boundaries that do not
    close, as where units overlap widely, give no polygon.
    """
    def closed(edges: pd.DataFrame) -> pd.DataFrame:
        area = lambda ring: sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))
        rings = sorted(simple_rings(edges), key=area, reverse=True)
        if not rings:
            return pd.DataFrame()
        first = edges.sort_values(SEGMENT).iloc[0]
        return pd.DataFrame([{
            key: edges[key].iloc[0], "part": edges["ring_id"].iloc[0], "shell": area(rings[0]) > 0, "size": area(rings[0]),
            "lon": (first.lon1 + first.lon2) / 2, "lat": (first.lat1 + first.lat2) / 2,
            "rings": [[{"lon": x, "lat": y} for x, y in ring] for ring in rings]}])

    walks = label_rings(outline, keys=[key], inside=True)
    walks = walks.groupBy(key, "ring_id").applyInPandas(
        closed, f"{key} string, part long, shell boolean, size double, lon double, lat double, rings {RINGS}").checkpoint()
    shells, holes = walks.where("shell"), walks.where("not shell")
    inside = points_in_polygons(holes.select(F.col("part").alias("id"), "lon", "lat"), shells.select("part", F.array("rings").alias("geom")), "part")
    around = inside.join(shells.select(F.col("part").alias("rid"), F.col(key).alias("_key"), "size"), "rid") \
        .join(holes.select(F.col("part").alias("id"), F.col(key).alias("_of"), "rings"), "id").where("_key = _of") \
        .groupBy("id").agg(F.min_by(F.struct("rid", "rings"), F.struct("size", "rid")).alias("h"))
    more = around.groupBy(F.col("h.rid").alias("part")).agg(F.flatten(F.array_sort(F.collect_list("h.rings"))).alias("more"))
    geom = F.when(F.col("more").isNull(), F.col("rings")).otherwise(F.concat("rings", "more"))
    return shells.join(more, "part", "left").select(key, "part", geom.alias("geom"))


def outline_measures(outline: DataFrame, key: str) -> DataFrame:
    """``(key, n_parts, n_holes, area_km2, perimeter_km)`` of each outline.

    A part is an area whose inside hangs together, a hole an enclosed area
    outside all polygons. Holes are no part of the area; their edges count in
    the perimeter.
    """
    def rings(inside: bool, wanted: str, name: str) -> DataFrame:
        sizes = label_rings(outline, keys=[key], inside=inside).groupBy(key, "ring_id").agg(left_area_km2().alias("size"))
        return sizes.groupBy(key).agg(F.count_if(F.expr(wanted)).alias(name))

    length = F.sum(haversine_m(F.col("lon1"), F.col("lat1"), F.col("lon2"), F.col("lat2"))) / 1000
    total = outline.groupBy(key).agg(left_area_km2().alias("area_km2"), length.alias("perimeter_km"))
    return rings(True, "size > 0", "n_parts").join(rings(False, "size < 0", "n_holes"), key).join(total, key)
