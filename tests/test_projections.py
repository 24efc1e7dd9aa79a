import math

import numpy as np
import pytest

from limes.operators import projections as pr
from limes.plans import sources_job

E2, A = pr.E2, pr.AXIS_M


def arc(lat):
    """Metres along a meridian from the equator, by quadrature."""
    nodes, weights = np.polynomial.legendre.leggauss(20)
    return A * lat / 2 * sum(w * (1 - E2) / (1 - E2 * math.sin(lat * (u + 1) / 2) ** 2) ** 1.5 for u, w in zip(nodes, weights))


def test_utm_keeps_angles_and_its_meridian_has_true_steps():
    # The projection is the only one that keeps angles and maps its meridian to a line of even scale.
    for lat in (-33.7, -10.0, 0.0, 5.2):
        lon, got = pr.utm_degrees(np.array([5e5]), np.array([1e7 + 0.9996 * arc(math.radians(lat))]), 21, True)
        assert abs(lon[0] + 57) < 1e-10 and abs(got[0] - lat) < 1e-10
    for x, y in ((5.4e5, 9.1e6), (-1.5e6, 7.2e6), (3.1e6, 1.02e7)):
        d = 50.0
        lon, lat = pr.utm_degrees(np.array([x - d, x + d, x, x]), np.array([y, y, y - d, y + d]), 21, True)
        phi = math.radians(lat.mean())
        m, n = (1 - E2) / (1 - E2 * math.sin(phi) ** 2) ** 1.5, 1 / math.sqrt(1 - E2 * math.sin(phi) ** 2)
        east, north = ((n * math.cos(phi) * (lon[k + 1] - lon[k]), m * (lat[k + 1] - lat[k])) for k in (0, 2))
        assert east[0] == pytest.approx(north[1], rel=1e-6) and abs(east[1] + north[0]) < 1e-6 * math.hypot(*east)


def test_polyconic_points_come_back():
    for lon, lat in ((-74.0, -9.1), (-35.0, 5.2), (-54.0, -33.0), (-60.0, 0.0), (-34.8, -0.000001)):
        lam, phi = math.radians(lon + 54), math.radians(lat)
        turn = lam * math.sin(phi)
        cot = A / math.sqrt(1 - E2 * math.sin(phi) ** 2) / math.tan(phi) if phi else 0.0
        x, y = (cot * math.sin(turn), arc(phi) + 2 * cot * math.sin(turn / 2) ** 2) if phi else (A * lam, 0.0)
        got = pr.polyconic_degrees(np.array([5e6 + x]), np.array([1e7 + y]))
        assert abs(got[0][0] - lon) < 1e-8 and abs(got[1][0] - lat) < 1e-8


def test_zones_and_unknown_codes():
    assert [pr.utm_zone(c) for c in (31976, 31977, 31985, 32601, 32760, 4326)] == [(22, False), (17, True), (25, True), (1, False), (60, True), None]
    with pytest.raises(ValueError, match="EPSG:2154"):
        pr.to_degrees(np.zeros(1), np.zeros(1), 2154)


def test_imported_neighbours_share_their_border(spark):
    # Two invented triangles on one border, each given in another zone's metres, 0.2 mm off; and a row without a shape.
    def metres(points, zone):  # inverse of the tested function by Newton steps
        x, y = np.full(len(points), 5e5), np.full(len(points), 9e6)
        want = np.array(points).T
        for _ in range(30):
            at = np.array(pr.utm_degrees(x, y, zone, True))
            dx, dy = ((np.array(pr.utm_degrees(x + a, y + b, zone, True)) - at) for a, b in ((1, 0), (0, 1)))
            det, miss = dx[0] * dy[1] - dx[1] * dy[0], want - at
            x, y = x + (miss[0] * dy[1] - miss[1] * dy[0]) / det, y + (dx[0] * miss[1] - dx[1] * miss[0]) / det
        return [(float(a), float(b)) for a, b in zip(x + 0.0002 * (zone == 20), y)]

    border = [(-60.123456785, -10.0), (-60.2, -10.987654325)]
    rows = [("a", "1", 31980, [[metres([*border, (-61.0, -10.5), border[0]], 20)]]),
            ("b", "2", 31981, [[metres([*border, (-59.0, -10.5), border[0]], 21)]]), ("b", "3", 31981, None)]
    layers = spark.createDataFrame(rows, "source string, id string, epsg int, geom array<array<array<struct<lon:double,lat:double>>>>")
    got = {r.id: r for r in sources_job.import_projected_layers(layers).collect()}
    a, b = got["1"].geom[0][0], got["2"].geom[0][0]
    assert a[:2] == b[:2] and a[2] != b[2] and got["3"].geom is None
    assert max(abs(p.lon - q[0]) + abs(p.lat - q[1]) for p, q in zip(a, border)) < 1e-7
    assert got["1"].x_min == pytest.approx(min(p[0] for p in rows[0][3][0][0])) and got["2"].lon_max == pytest.approx(-59.0)
