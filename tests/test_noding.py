import pytest

from limes.plans import topology_job as tj

UNITS = "cd_mun string, sigla_uf string, geom array<array<array<struct<lon:double,lat:double>>>>"
D = 0.000004  # under half a metre


def square(x, y, size=1.0, *holes):
    ring = lambda x, y, s: [(x, y), (x + s, y), (x + s, y + s), (x, y + s), (x, y)]
    return [ring(float(x), float(y), size), *[ring(*h)[::-1] for h in holes]]


def merged(spark, tmp_path, shapes):
    rows = [(str(i), state, [rings]) for i, (state, rings) in enumerate(shapes)]
    saved = str(tmp_path / "merged")
    got = {r.scope: r for r in tj.merge_unmatched_layers(spark.createDataFrame(rows, UNITS), saved=saved).collect()}
    polygons = {}
    for r in spark.read.parquet(saved).collect():
        polygons.setdefault(r.scope, []).append([[tuple(p) for p in ring] for ring in r.geom])
    return got, polygons


def signed(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) / 2


def test_borders_with_other_vertices_leave_no_seam(spark, tmp_path):
    left = [[(0.0, 0.0), (1.0, 0.0), (1.0, 0.3), (1.0 + D, 0.7), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]]
    right = [[(1.0 + D, D), (2.0, 0.0), (2.0, 1.0), (1.0 - D, 1.0), (1.0 - D, 0.5), (1.0 + D, D)]]
    got, polygons = merged(spark, tmp_path, [("A", left), ("B", right)])
    assert {k: (r.n_parts, r.n_holes) for k, r in got.items()} == {"A": (1, 0), "B": (1, 0), "all": (1, 0)}
    (shell,), = polygons["all"]
    assert len(shell) == 7 and signed(shell) == pytest.approx(2, rel=1e-4)
    assert got["all"].area_km2 == pytest.approx(got["A"].area_km2 + got["B"].area_km2, rel=1e-5)
    assert got["all"].perimeter_km == pytest.approx(6 * 111.195, rel=1e-3)


def test_parts_and_holes_that_touch_in_a_point(spark, tmp_path):
    # Eight squares around a gap that meets a missing corner, a square touching the far corner, and an island in a hole.
    around = [("A", square(i, j)) for i in range(3) for j in range(3) if (i, j) not in ((1, 1), (0, 0))]
    island = [("B", square(10, 10, 5.0, (11.0, 11.0, 3.0))), ("B", square(12, 12))]
    got, polygons = merged(spark, tmp_path, [*around, ("A", square(3, 3)), *island])
    assert {k: (r.n_parts, r.n_holes) for k, r in got.items()} == {"A": (2, 1), "B": (2, 1), "all": (4, 2)}
    for scope, want in (("A", [(1.0, []), (8.0, [-1.0])]), ("B", [(1.0, []), (25.0, [-9.0])])):
        assert sorted((round(signed(p[0]), 6), [round(signed(h), 6) for h in p[1:]]) for p in polygons[scope]) == want
    assert len(polygons["all"]) == 4


def test_repeated_units_and_no_units(spark, tmp_path):
    got, polygons = merged(spark, tmp_path, [("A", square(0, 0)), ("A", square(0, 0)), ("A", square(1, 0))])
    assert (got["all"].n_parts, got["all"].n_holes, len(polygons["all"])) == (1, 0, 1)
    assert merged(spark, tmp_path / "none", []) == ({}, {})
