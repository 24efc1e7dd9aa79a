"""Distance operators against a dense all-pairs computation in NumPy.

The NumPy side measures angles with atan2 of cross and dot products and finds
the foot of the perpendicular explicitly, a different formulation from the
one the Spark expressions use, and it pairs every point with every segment
instead of joining on grid cells.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from limes.functions.geo import EARTH_RADIUS_M
from limes.operators import spatial as sp
from limes.sources.tables import read_table


def _vec(lon, lat):
    lam, phi = np.radians(lon), np.radians(lat)
    return np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=-1)


def _angle(u, v):
    return np.arctan2(np.linalg.norm(np.cross(u, v), axis=-1), np.sum(u * v, axis=-1))


def dense_distances(points: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Metres from every point (lon, lat) to every segment (lon1, lat1, lon2, lat2)."""
    p = _vec(points[:, 0], points[:, 1])[:, None, :]
    a = _vec(segments[:, 0], segments[:, 1])[None, :, :]
    b = _vec(segments[:, 2], segments[:, 3])[None, :, :]
    n = np.cross(a, b)
    nn = np.linalg.norm(n, axis=-1, keepdims=True)
    ends = np.minimum(_angle(p, a), _angle(p, b))
    with np.errstate(invalid="ignore", divide="ignore"):
        nu = n / nn
        foot = p - np.sum(p * nu, axis=-1, keepdims=True) * nu
        foot = foot / np.linalg.norm(foot, axis=-1, keepdims=True)
        on_arc = (nn[..., 0] > 1e-15) & (np.abs(_angle(a, foot) + _angle(foot, b) - _angle(a, b)) < 1e-12)
        across = _angle(p, foot)
    return np.where(on_arc, across, ends) * EARTH_RADIUS_M


# Made-up geometry for the test: a short zig-zag line, a zero-length segment,
# a long segment spanning several degrees and one far from everything else.
SEGMENTS = np.array([
    [-54.0, -25.0, -53.9, -25.05], [-53.9, -25.05, -53.8, -24.98], [-53.8, -24.98, -53.8, -24.98],
    [-60.0, -10.0, -52.0, -12.5], [10.0, 45.0, 10.5, 45.2],
])
# Points: on a vertex, on a segment's interior, repeated, past an endpoint,
# near the long segment, and thousands of kilometres from any segment.
POINTS = np.array([
    [-54.0, -25.0], [-53.95, -25.025], [-53.95, -25.025], [-53.75, -24.97], [-56.0, -11.0],
    [-53.0, -30.0], [-45.0, -5.0], [120.0, 30.0], [-53.85, -25.2],
])


@pytest.fixture(scope="module")
def frames(spark):
    pts = spark.createDataFrame([(str(i), float(x), float(y)) for i, (x, y) in enumerate(POINTS)],
                                "id string, lon double, lat double")
    segs = spark.createDataFrame([tuple(float(v) for v in s) + (i,) for i, s in enumerate(SEGMENTS)],
                                 "lon1 double, lat1 double, lon2 double, lat2 double, seg_id long")
    return pts, segs


def test_nearest_segment_distance_equals_dense_minimum(spark, frames):
    pts, segs = frames
    got = {r["id"]: r["distance_m"] for r in sp.nearest_segment_distance(pts, segs).collect()}
    want = dense_distances(POINTS, SEGMENTS).min(axis=1)
    assert sorted(got) == sorted(str(i) for i in range(len(POINTS)))
    for i, w in enumerate(want):
        assert got[str(i)] == pytest.approx(w, rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("distance_m", [0.5, 5000.0, 150000.0, 600000.0])
def test_points_near_segments_equals_dense_pairs(spark, frames, distance_m):
    pts, segs = frames
    got = {(r["id"], r["seg_id"]): r["distance_m"] for r in sp.points_near_segments(pts, segs, distance_m).collect()}
    dense = dense_distances(POINTS, SEGMENTS)
    want = {(str(i), j): dense[i, j] for i in range(len(POINTS)) for j in range(len(SEGMENTS))
            if dense[i, j] <= distance_m}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k] == pytest.approx(w, rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("distance_m", [5000.0, 150000.0])
def test_points_near_lines_equals_dense_pairs(spark, distance_m):
    rng = np.random.default_rng(3)
    pts = rng.uniform([-56.0, -26.0], [-52.0, -24.0], (400, 2))
    starts = rng.uniform([-56.0, -26.0], [-54.5, -24.0], (60, 2))
    segs = np.hstack([starts, starts + rng.uniform(-0.2, 0.2, (60, 2))])
    near = dense_distances(pts, segs) <= distance_m
    want = {(i // 2, j // 6) for i, j in zip(*np.nonzero(near))}
    points = spark.createDataFrame([(i // 2, *map(float, p)) for i, p in enumerate(pts)], "id long, lon double, lat double")
    lines = spark.createDataFrame([(*map(float, s), j // 6) for j, s in enumerate(segs)], "lon1 double, lat1 double, lon2 double, lat2 double, seg_id long")
    got = [tuple(r) for r in sp.points_near_lines(points, lines, distance_m).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_within_distance_does_not_compare_every_vertex_with_every_edge(spark, monkeypatch):
    distance, compared = sp.point_to_arc_distance, spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(metres):
        compared.add(1)
        return metres

    monkeypatch.setattr(sp, "point_to_arc_distance", lambda *a: counted(distance(*a)))
    units = [(str(i), [[[(x, 0.0), (x + 0.004, 0.0), (x, 0.004), (x, 0.0)]]]) for i in range(200) for x in [0.005 * i]]
    coast = [(-0.1 - 0.01 * (i % 2), 0.002 * i) for i in range(200)]
    strip = [("s", [[[(-0.5, 0.0), *coast, (-0.5, 0.4), (-0.5, 0.0)]]])]
    schema = "id string, geom array<array<array<struct<lon double, lat double>>>>"
    near = sp.within_distance(spark.createDataFrame(units, schema), "id", spark.createDataFrame(strip, schema), "id", 150000.0)
    assert near.count() == 200
    assert compared.value < 200 * 3 * 200 / 2  # each way alone has 200 * 3 * 200 pairs


def test_seat_distances_on_the_tables_equal_dense_minimum(spark, root0001):
    seats = read_table(spark, root0001, "unit_seats").select(
        F.col("code_muni").cast("string").alias("id"), F.col("geom.lon").alias("lon"), F.col("geom.lat").alias("lat"))
    countries = read_table(spark, root0001, "country_shapes")
    line = sp.merge_lines(sp.boundary_edges(countries, ["country"]), [])
    seg = np.array(line.select(*sp.SEGMENT).collect(), dtype=float)
    pts = seats.toPandas()
    want = dense_distances(pts[["lon", "lat"]].to_numpy(dtype=float), seg).min(axis=1)
    got = {r["id"]: r["distance_m"] for r in sp.nearest_segment_distance(seats, line).collect()}
    assert len(got) == len(pts)
    for pid, w in zip(pts["id"], want):
        assert got[pid] == pytest.approx(w, rel=1e-9, abs=1e-6)


def _rings(geom):
    return [np.array([[v["lon"], v["lat"]] for v in ring], dtype=float) for part in geom for ring in part]


def _edges(rings):
    return np.concatenate([np.hstack([r, np.roll(r, -1, axis=0)]) for r in rings if len(r) >= 2])


def _inside(pt, rings):
    """Even-odd ray casting over every ring (holes subtract)."""
    e = _edges(rings)
    straddle = (e[:, 1] > pt[1]) != (e[:, 3] > pt[1])
    with np.errstate(invalid="ignore", divide="ignore"):
        x_at = e[:, 0] + (pt[1] - e[:, 1]) * (e[:, 2] - e[:, 0]) / (e[:, 3] - e[:, 1])
    return bool(np.sum(straddle & (pt[0] < x_at)) % 2)


def _cross(e, f):
    def orient(a, b, p):
        return np.sign((b[..., 0] - a[..., 0]) * (p[..., 1] - a[..., 1]) - (b[..., 1] - a[..., 1]) * (p[..., 0] - a[..., 0]))
    a, b = e[:, None, 0:2], e[:, None, 2:4]
    c, d = f[None, :, 0:2], f[None, :, 2:4]
    return bool(np.any((orient(a, b, c) * orient(a, b, d) < 0) & (orient(c, d, a) * orient(c, d, b) < 0)))


def dense_within(left, right, distance_m):
    """Pairs of polygons within ``distance_m``: every vertex against every edge
    of the other polygon in both directions, any edge crossing, or one polygon
    holding a vertex of the other."""
    out = set()
    for lid, lg in left:
        lr = _rings(lg)
        le = _edges(lr)
        lv = np.concatenate(lr)
        for rid, rg in right:
            rr = _rings(rg)
            re_ = _edges(rr)
            rv = np.concatenate(rr)
            near = dense_distances(lv, re_).min() <= distance_m or dense_distances(rv, le).min() <= distance_m
            if near or _cross(le, re_) or _inside(lv[0], rr) or _inside(rv[0], lr):
                out.add((lid, rid))
    return out


@pytest.mark.parametrize("distance_m", [5000.0, 150000.0])
def test_within_distance_on_the_tables_equals_dense_pairs(spark, root0001, distance_m):
    units = read_table(spark, root0001, "unit_shapes").select(F.col("code_muni").cast("string").alias("id"), "geom")
    strip = read_table(spark, root0001, "strip_states").select(F.col("sigla_uf").alias("rid"), "geom")
    got = {(r["id"], r["rid"]) for r in sp.within_distance(units, "id", strip, "rid", distance_m).collect()}
    want = dense_within([(r["id"], r["geom"]) for r in units.collect()],
                        [(r["rid"], r["geom"]) for r in strip.collect()], distance_m)
    assert got == want and len(want) > 0


def test_parts_along_a_line_with_other_vertices(spark):
    """Made-up borders: an extra vertex and a few centimetres' shift, a line shared half-way, one that only meets the other."""
    cm = 1e-7
    line = [(0.0, 0.0, 0.0, 0.05), (1.0, 0.0, 1.0, 0.05), (2.0, 0.0, 2.0, 0.05), (3.0, 0.0, 3.0, 0.05), (4.0, 0.0, 4.0, 0.05)]
    other = [(0.0, 0.0, cm, 0.02), (cm, 0.02, 3 * cm, 0.05), (1.0, 0.02, 1.0, 0.09), (2.0, 0.0, 2.01, 0.02), (2.0, -0.05, 2.0, 0.0), (3.0, 0.0, 3.0, 0.05),
             (4.00005, 0.0, 4.00005, 0.05)]
    got = sorted(tuple(r) for r in sp.parts_along(*(spark.createDataFrame(x, sp.SEGMENT) for x in (line, other))).collect())
    assert len(got) == 3 and got[0] == line[0] and got[2] == line[3]
    assert np.allclose(got[1], (1.0, 0.02, 1.0, 0.05), atol=1e-9)
