"""The sample's descriptive jobs against plain Python over the same or small made-up rows."""

import math

import numpy as np
import pandas as pd
import pytest

from limes.operators import autocorrelation, cohort
from limes.operators.spatial import locate_points
from limes.plans import indicator_job as ij
from limes.plans import sample_job as job
from limes.plans import spatial_job as sj
from limes.sources.tables import Tables
from tests.helpers import duck


def dense_moran(values, neighbours):
    """Moran's I and its randomisation p-value from a full weight matrix."""
    n = len(values)
    w = np.zeros((n, n))
    for i, j in neighbours:
        w[i, j] = w[j, i] = 1
    w = w / np.maximum(w.sum(1, keepdims=True), 1)
    z = np.asarray(values, float) - np.mean(values)
    s0, s1 = w.sum(), ((w + w.T) ** 2).sum() / 2
    s2 = ((w.sum(0) + w.sum(1)) ** 2).sum()
    k = n * (z ** 4).sum() / (z ** 2).sum() ** 2
    i = n / s0 * (z @ w @ z) / (z @ z)
    square = (n * ((n * n - 3 * n + 3) * s1 - n * s2 + 3 * s0 ** 2) - k * ((n * n - n) * s1 - 2 * n * s2 + 6 * s0 ** 2)) \
        / ((n - 1) * (n - 2) * (n - 3) * s0 ** 2)
    return i, math.erfc(abs(i + 1 / (n - 1)) / math.sqrt(square - 1 / (n - 1) ** 2) / math.sqrt(2))


def test_morans_i_equals_the_dense_formula(spark):
    values = [3.0, 8.0, 2.5, 9.0, 7.0, 1.0, 4.0]
    links = [(0, 1), (1, 2), (2, 3), (3, 4), (0, 4), (1, 3)]
    rows = [("most", i, v) for i, v in enumerate(values)] + [("flat", i, 5.1) for i in range(4)] + [("one", 0, 2.0)]
    units = spark.createDataFrame(rows, "scope string, id int, value double")
    got = {r.scope: r for r in autocorrelation.morans_i(units, spark.createDataFrame(links, "a int, b int")).collect()}
    i, p = dense_moran(values, links)
    assert (got["most"].n, got["most"].n_links) == (7, 6)
    assert got["most"].moran_i == pytest.approx(i) and got["most"].p_value == pytest.approx(p)
    assert (got["flat"].n_links, got["flat"].moran_i, got["flat"].p_value) == (4, None, None)
    assert (got["one"].n, got["one"].n_links, got["one"].expected, got["one"].moran_i) == (1, 0, None, None)


def test_autocorrelation_of_the_study_units(spark, root001):
    sample = sj.study_sample(spark, root001).toPandas()
    rates = ij.rates_per_100k(spark, root001).toPandas().dropna(subset="mortes_violentas")
    units = sample.merge(rates, on="id_municipio")
    uses: dict = {}
    for e in sj.unit_boundary_edges(spark, root001).collect():
        uses.setdefault(frozenset([(e.lon1, e.lat1), (e.lon2, e.lat2)]), set()).add(str(e.code_muni))
    pairs = {tuple(sorted(u)) for u in uses.values() if len(u) == 2}
    got = {r.scope: r for r in job.violence_spatial_autocorrelation(spark, root001).collect()}
    assert set(got) == set(units.arcos.dropna()) | {"all"}
    for scope, row in got.items():
        part = units if scope == "all" else units[units.arcos == scope]
        index = {u: i for i, u in enumerate(part.id_municipio)}
        inside = [(index[a], index[b]) for a, b in pairs if a in index and b in index]
        i, p = dense_moran(part.mortes_violentas.to_numpy(), inside)
        assert (row.n, row.n_links) == (len(part), len(inside))
        assert row.moran_i == pytest.approx(i) and row.p_value == pytest.approx(p)


def test_attrition_takes_the_row_that_gets_furthest(spark):
    sample = spark.createDataFrame([(u, None if u == "f" else "A", "control") for u in "abcdefg"],
                                   "id_municipio string, arcos string, groups string")
    seats = spark.createDataFrame([(u,) for u in "bcdefg"], "id_municipio string")
    rows = [("a", 5, 1.0, 1.0), ("c", 0, None, 1.0), ("d", 5, None, 1.0), ("e", 5, 1.0, None), ("e", None, None, None),
            ("f", 5, 1.0, 1.0), ("g", 5, 1.0, None), ("g", 5, 1.0, 2.0)]
    table = spark.createDataFrame(rows, "id_municipio string, populacao long, mortes_violentas double, gini double")
    got = {(r.arcos, r.status): (r.n_units, round(r.share_pct, 6)) for r in
           cohort.attrition(sample, seats, table, ["gini"]).collect()}
    sixth = (1, round(100 / 6, 6))
    assert got == {("A", s): sixth for s in cohort.ATTRITION} | {(None, "kept"): (1, 100.0)}


def test_attrition_covers_the_whole_sample(spark, root001):
    got = job.sample_attrition(spark, root001).toPandas()
    assert got.n_units.sum() == sj.study_sample(spark, root001).count()
    assert np.allclose(got.groupby(["arcos", "groups"], dropna=False).share_pct.sum(), 100)


def test_trend_equals_a_loop_over_units(spark, root001):
    sample = sj.study_sample(spark, root001).toPandas()
    people = duck(root001, "SELECT DISTINCT id_municipio, ano, populacao FROM population_counts WHERE populacao > 0")
    deaths = duck(root001, ij.VIOLENT_DEATHS_BY_UNIT_YEAR_SQL)
    rows = sample.merge(people, on="id_municipio").merge(deaths, on=["id_municipio", "ano"], how="left")
    rows["arcos"] = rows.arcos.fillna("-")
    want = rows.groupby(["arcos", "groups", "ano"]).agg(
        n=("ano", "size"), deaths=("mortes_violentas", "sum"), people=("populacao", "sum"))
    rate = (want.deaths / want.people * 1e5).to_dict()
    got = job.violence_trend_by_group(spark, root001).collect()
    assert len(got) == len(want)
    for r in got:
        key = (r.arcos or "-", r.groups, r.ano)
        assert (r.n_units, r.deaths, r.population) == tuple(want.loc[key]) and r.rate == pytest.approx(rate[key])
        last, t, c = (rate.get(k) for k in ((*key[:2], r.ano - 1), (key[0], "treatment", r.ano), (key[0], "control", r.ano)))
        assert r.change == (None if last is None else pytest.approx(rate[key] - last))
        assert r.gap == (None if t is None or c is None else pytest.approx(t - c))


def test_points_on_edges_corners_and_in_holes(spark):
    def ring(x0, y0, x1, y1):
        return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]

    shapes = [("a", [[ring(0., 0., 4., 4.), ring(1., 1., 2., 2.)], [ring(10., 0., 11., 1.)]]), ("b", [[ring(4., 0., 8., 4.)]])]
    polygons = spark.createDataFrame(shapes, "unit string, geom array<array<array<struct<lon:double,lat:double>>>>")
    points = {"inside": (3., 3.), "hole": (1.5, 1.5), "rim": (1., 1.5), "shared": (4., 2.), "corner": (0., 0.),
              "top": (2., 4.), "island": (10.5, .5), "away": (9., 2.)}
    table = spark.createDataFrame([(k, *p) for k, p in points.items()], "id string, lon double, lat double")
    got = sorted((r.id, r.rid) for r in locate_points(table, polygons, "unit").collect())
    assert got == [("corner", "a"), ("inside", "a"), ("island", "a"), ("rim", "a"), ("shared", "a"), ("shared", "b"), ("top", "a")]


def test_seats_on_the_map(spark, root001):
    shapes = Tables(spark, root001).unit_shapes.filter("year = 2020").select("code_muni", "geom").collect()
    seats = {str(r.code_muni): r.geom for r in Tables(spark, root001).unit_seats.filter("year = 2010").collect()}

    def holds(geom, p):
        odd = False
        for ring in (r for part in geom for r in part):
            for a, b in zip(ring, ring[1:]):
                if (a.lat > p.lat) != (b.lat > p.lat) and p.lon < a.lon + (p.lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat):
                    odd = not odd
        return odd

    got = job.match_seats_to_map(spark, root001).toPandas().set_index("id_municipio")
    assert set(got.index) == {str(s.code_muni) for s in shapes} | set(seats)
    for unit, row in got.iterrows():
        seat = seats.get(unit)
        inside = [str(s.code_muni) for s in shapes if seat is not None and holds(s.geom, seat)]
        located = unit if unit in inside else min(inside, default=None)
        status = "no_seat" if seat is None else "outside" if not inside else "own_unit" if located == unit else "other_unit"
        assert row.status == status and (located is None) == pd.isna(row.located_in) and (located is None or row.located_in == located)
