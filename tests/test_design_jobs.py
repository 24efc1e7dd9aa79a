"""The design's jobs against the raw tables, pair by pair in NumPy."""

import numpy as np
import pytest

from limes.functions.geo import EARTH_RADIUS_M
from limes.operators import design as dz
from limes.plans import spatial_job as sj
from limes.sources.tables import Tables
from tests.test_distances import dense_distances


@pytest.fixture(scope="module")
def tables(spark, root0001):
    return Tables(spark, root0001)


def outline(geom):
    """Vertices and edges of a polygon."""
    edges = [(a.lon, a.lat, b.lon, b.lat) for part in geom for ring in part for a, b in zip(ring, ring[1:])]
    return np.array(edges)[:, :2], np.array(edges)


def nearest(a, b):
    return min(dense_distances(a[0], b[1]).min(), dense_distances(b[0], a[1]).min())


def test_sample_flags_and_labels(spark, root0001, tables):
    units = {str(r.code_muni): r for r in tables.unit_shapes.collect()}
    treated = {r.cd_mun for r in tables.strip_units.collect()}
    shapes = {u: outline(r.geom) for u, r in units.items()}
    strip = [outline(r.geom) for r in tables.strip_states.collect()]
    countries = [(r.country.replace(" ", "_"), outline(r.geom)) for r in tables.country_shapes.collect()]
    sample = {r.id_municipio: r for r in sj.study_sample(spark, root0001).collect()}
    for u, shape in shapes.items():
        # Units inside the strip lie near its outline too or are treated themselves.
        assert (u in sample) == (u in treated or min(nearest(shape, s) for s in strip) <= 150000), u
    for u, r in sample.items():
        assert r.groups == ("treatment" if u in treated else "control")
        assert r.arcos == next((a for a, states in dz.ARCS.items() if units[u].abbrev_state in states), None)

    flags = {r.id_municipio: r for r in sj.neighbour_country_flags(spark, root0001).collect()}
    near = {u: {c for c, shape in countries if nearest(shapes[u], shape) <= 5000} for u in sample}
    assert {u: {c for c in dz.COUNTRY_FLAGS if r[c]} for u, r in flags.items()} == {u: near[u] & set(dz.COUNTRY_FLAGS) for u in sample}

    border = {r.id_municipio: r.distancia_fronteira_terrestre for r in sj.seat_distance_to_land_border(spark, root0001).collect()}
    for r in sj.exposure_labels(spark, root0001).collect():
        u = r.id_municipio
        if u not in treated:
            want = f"0{int(bool(near[u]))}0"
        else:
            want = None if u not in border else f"1{int(bool(near[u]))}{int(border[u] < 150000)}"
        assert r.label == want, u


def test_distances_and_the_saved_design(spark, root0001, tables):
    seats = {str(r.code_muni): (r.geom.lon, r.geom.lat) for r in tables.unit_seats.collect()}
    line = np.array([tuple(r) for r in sj.rd_cutoff_line(spark, root0001).collect()])
    signed = {r.id_municipio: r for r in sj.signed_distance_to_cutoff(spark, root0001).collect()}
    sample = {r.id_municipio: r.groups for r in sj.study_sample(spark, root0001).collect()}
    assert set(signed) == set(sample) & set(seats)
    for u, r in signed.items():
        want = dense_distances(np.array([seats[u]]), line).min() * (1 if sample[u] == "treatment" else -1)
        assert abs(want) < np.pi * EARTH_RADIUS_M and r.distancia_fronteira_interior == pytest.approx(want, rel=1e-9, abs=1e-3)
    missing = {r.id_municipio for r in sj.units_without_seat(spark, root0001).collect()}
    assert missing == set(sample) - set(seats)
    saved = {r.id_municipio: r for r in sj.build_spatial_design(spark, root0001).collect()}
    assert set(saved) == set(sample)
    for u, r in saved.items():
        assert (r.longitude, r.latitude) == seats.get(u, (None, None)) and (r.area_municipio is None) == (sample[u] == "control")
        assert r.distancia_fronteira_interior == (signed[u].distancia_fronteira_interior if u in signed else None)
