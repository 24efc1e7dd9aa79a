import math
from collections import defaultdict

from pyspark.sql import functions as F

from limes.operators import spatial as sp
from limes.operators import topology as tp
from limes.plans import spatial_job as sj
from limes.plans import topology_job as tj


def _walk_rings(edges):
    """Sequential ring walk over directed outline edges."""
    nxt = defaultdict(list)
    for e in edges:
        nxt[(e[0], e[1])].append(e)
    seen, rings = set(), []
    for e in sorted(edges):
        if e in seen:
            continue
        ring, cur = [], e
        while cur not in seen:
            seen.add(cur)
            ring.append(cur)
            back = math.atan2(cur[1] - cur[3], cur[0] - cur[2])
            cur = min(nxt[cur[2:]], key=lambda f: (math.atan2(f[3] - f[1], f[2] - f[0]) - back) % (2 * math.pi))
        rings.append(ring)
    return rings


def test_remove_holes_keeps_counter_clockwise_rings(spark, root001):
    directed = tp.oriented_outline(tp.interior_left_edges(spark.read.parquet(f"{root001}/strip_units.parquet"),
                                                          ["cd_mun"])).collect()
    edges = [tuple(r) for r in directed]
    keep = set()
    for ring in _walk_rings(edges):
        area = sum(x1 * y2 - x2 * y1 for x1, y1, x2, y2 in ring)
        if area > 0:
            keep |= {tuple(sorted([(a, b), (c, d)])) for a, b, c, d in ring}
    got = {((r.lon1, r.lat1), (r.lon2, r.lat2)) for r in tj.remove_holes(spark, root001).collect()}
    assert got == keep
    outline = {((r.lon1, r.lat1), (r.lon2, r.lat2)) for r in sj.dissolve_treated_region(spark, root001).collect()}
    assert got <= outline


def test_simplify_keeps_shared_borders_and_shapes(spark, root001):
    s = tj.simplify_coverage(spark, root001)
    units = spark.read.parquet(f"{root001}/unit_shapes.parquet")
    before = sp.dissolve(sp.boundary_edges(units, ["code_muni"])).count()
    e = sp.boundary_edges(s, ["code_muni"])
    stats = s.agg(F.sum("vertices_before").alias("b"), F.sum("vertices_after").alias("a"), F.count("*").alias("n")).collect()[0]
    assert stats.n == units.count()
    assert stats.a < stats.b
    # Every simplified edge shared by two units cancels exactly as before: the
    # outline of the simplified coverage is no longer than the original's.
    assert sp.dissolve(e).count() <= before
    rings = s.select(F.explode(F.flatten("geom")).alias("r")).select(F.size("r").alias("k"))
    assert rings.filter("k < 4").count() == 0


POLYGONS = "id string, geom array<array<array<struct<lon:double,lat:double>>>>"


def test_hole_touching_the_outline_is_filled(spark):
    # Unit squares around a missing one that touches the outline at a corner, in all four corners.
    for gap, corner in (((1, 1), (0, 0)), ((1, 1), (2, 0)), ((1, 1), (0, 2)), ((1, 1), (2, 2))):
        squares = [(i, j) for i in range(3) for j in range(3) if (i, j) not in (gap, corner)]
        rows = [(str(s), [[[(i, j), (i + 1, j), (i + 1, j + 1), (i, j + 1), (i, j)]]]) for s in squares for i, j in [tuple(map(float, s))]]
        outline = tp.oriented_outline(tp.interior_left_edges(spark.createDataFrame(rows, POLYGONS), ["id"]))
        assert outline.count() == 16 and tp.fill_holes(outline).count() == 12


def test_round_island_and_its_sea_keep_their_shape(spark):
    ring = lambda r, n: [(r * math.cos(2 * math.pi * (k % n) / n), r * math.sin(2 * math.pi * (k % n) / n)) for k in range(n + 1)]
    island, shore = ring(1.0, 400), ring(3.0, 800)
    start = 123  # the sea's hole starts elsewhere and runs the other way
    hole = [*island[start:-1], *island[: start + 1]][::-1]
    units = spark.createDataFrame([("island", [[island]]), ("sea", [[shore, hole]])], POLYGONS)
    got = {r.id: r.geom for r in tp.simplify_coverage(units, "id").collect()}
    area = lambda r: abs(sum(a.lon * b.lat - b.lon * a.lat for a, b in zip(r, r[1:]))) / 2
    assert area(got["island"][0][0]) > 0.6 * math.pi and set(got["island"][0][0]) == set(got["sea"][0][1])
    assert area(got["sea"][0][0]) > 0.6 * 9 * math.pi and len(got["sea"][0][0]) < 20
