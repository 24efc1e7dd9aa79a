import math

import numpy as np
import pytest

from limes.functions.geo import EARTH_RADIUS_M
from limes.operators.buffer_share import share_within
from limes.plans import spatial_job as sj

POLYGONS = "id string, geom array<array<array<struct<lon:double,lat:double>>>>"


def _vectors(lon, lat):
    lon, lat = np.radians(lon), np.radians(lat)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], -1)


def dense_share(geom, lines, distance_m, n=260):
    """The share by testing a point in every cell of a fine grid against all rings and all segments."""
    rings = [np.array([(p[0], p[1]) for p in ring]) for part in geom for ring in part]
    every = np.concatenate(rings)
    (x0, y0), (x1, y1) = every.min(0), every.max(0)
    x, y = (np.stack(np.meshgrid(np.arange(n), np.arange(n))) + np.random.default_rng(1).random((2, n, n))).reshape(2, -1) / n
    x, y, inside = x0 + (x1 - x0) * x, y0 + (y1 - y0) * y, np.zeros(n * n, bool)
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, np.roll(ring, -1, 0)):
            if ay != by:
                inside ^= ((ay > y) != (by > y)) & (x < ax + (y - ay) * (bx - ax) / (by - ay))
    x, y = x[inside], y[inside]
    points, least = _vectors(x, y), np.full(len(x), np.inf)
    for ax, ay, bx, by in lines:
        a, b = _vectors(ax, ay), _vectors(bx, by)
        pole = np.cross(a, b) / np.linalg.norm(np.cross(a, b))
        to_a, to_b = points @ a, points @ b
        beside = (to_b >= a @ b * to_a) & (to_a >= a @ b * to_b)
        angle = np.where(beside, np.abs(np.arcsin(points @ pole)), np.arccos(np.clip(np.maximum(to_a, to_b), -1, 1)))
        least = np.minimum(least, angle * EARTH_RADIUS_M)
    weight = np.cos(np.radians(y))
    return weight[least <= distance_m].sum() / weight.sum(), least


def test_shares_equal_a_dense_grid(spark):
    # Made-up shapes: a star, a square with a hole, two parts, both ring directions, one far away, one close by.
    star = [(1 + (0.8 if k % 2 else 0.3) * math.cos(k * math.pi / 7), (0.8 if k % 2 else 0.3) * math.sin(k * math.pi / 7)) for k in range(14)]
    square = lambda x, y, r: [(x - r, y - r), (x + r, y - r), (x + r, y + r), (x - r, y + r)]
    close = lambda ring: [*map(lambda p: tuple(map(float, p)), ring), tuple(map(float, ring[0]))]
    shapes = {"star": [[star]], "hole": [[square(1.2, -2, 0.9), square(1.4, -2, 0.5)]], "turned": [[square(1.2, -2, 0.9)[::-1], square(1.4, -2, 0.5)]],
              "parts": [[square(0.2, 3, 0.2)], [square(2, 3, 0.3)[::-1]]], "far": [[square(9, 0, 0.5)]], "near": [[square(0.3, 0, 0.2)]],
              "line": [[[(1.0, 1.0), (2.0, 1.0), (1.0, 1.0)]]], "south": [[square(1.3, -40, 0.8)]]}
    rows = [(k, [[close(ring) for ring in part] for part in g]) for k, g in shapes.items()]
    lines = [(0.0, float(y), 0.0, y + 2.0) for y in range(-42, 4, 2)] + [(0.0, 4.0, 0.5, 4.5)]
    got = {r.id: r.share for r in share_within(spark.createDataFrame(rows, POLYGONS), "id", spark.createDataFrame(
        lines, "lon1 double, lat1 double, lon2 double, lat2 double"), 111_000.0).collect()}
    assert got["far"] == 0 and got["near"] == 1 and got["line"] == 0 and len(got) == len(rows)
    for key, geom in rows:
        if key != "line":
            assert got[key] == pytest.approx(dense_share(geom, lines, 111_000.0)[0], abs=0.004), key


def test_strip_shares_of_the_map(spark, root0001):
    got = {r.id_municipio: r for r in sj.strip_share_from_geometry(spark, root0001).collect()}
    lines = [(r.lon1, r.lat1, r.lon2, r.lat2) for r in sj.land_border_line(spark, root0001).collect()]
    units = spark.read.parquet(f"{root0001}/unit_shapes.parquet").collect()
    assert len(got) == len(units)
    for unit in units:
        row = got[str(unit.code_muni)]
        share, least = dense_share(unit.geom, lines, 150_000.0, 300)
        assert row.share_pct == pytest.approx(100 * share, abs=0.2) and 0 <= row.share_pct <= 100
        assert row.share_pct == 0 or least.min() < 151_000
        assert row.share_pct == 100 or least.max() > 149_000
        assert row.listed == (row.official_pct is not None)
