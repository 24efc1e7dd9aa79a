"""Comparisons among bordering units against dense or pairwise versions."""

import math

import numpy as np
import pytest

from limes.operators import bordering
from limes.operators.indicators import COVARIATES
from limes.operators.linear import OLSModel
from limes.plans import estimation_job as ej
from limes.plans import indicator_job as ij
from limes.plans import neighbour_job as job
from limes.plans import spatial_job as sj
from limes.plans.analysis_job import analysis_frame
from tests.helpers import duck


@pytest.fixture(scope="module")
def neighbours(spark, root001):
    uses: dict = {}
    for e in sj.unit_boundary_edges(spark, root001).collect():
        uses.setdefault(frozenset([(e.lon1, e.lat1), (e.lon2, e.lat2)]), set()).add(str(e.code_muni))
    return {(a, b) for units in uses.values() for a in units for b in units if a != b}


def contrast(pairs):
    """Mean and standard error from every couple of pairs with a common unit."""
    mean = sum(d for *_, d in pairs) / len(pairs)
    total = sum((p[2] - mean) * (q[2] - mean) for p in pairs for q in pairs if p[0] == q[0] or p[1] == q[1])
    common = set.intersection(*({p[0], p[1]} for p in pairs))
    return mean, None if common or total <= 1e-9 else math.sqrt(total) / len(pairs)


def test_pair_contrasts_with_shared_units(spark):
    # Made-up pairs: shared units, one unit in every pair, equal differences, a single pair.
    groups = {"mixed": [("a", "x", 1.0), ("a", "y", 4.0), ("b", "y", -2.0), ("c", "z", 0.5)],
              "star": [("a", "x", 1.0), ("a", "y", 4.0)], "flat": [("a", "x", 0.1), ("b", "y", 0.1), ("c", "z", 0.1)],
              "one": [("a", "x", 3.0)]}
    rows = spark.createDataFrame([(k, *p) for k, ps in groups.items() for p in ps], "scope string, treated string, control string, d double")
    got = {r.scope: r for r in bordering.pair_contrasts(rows, ["scope"]).collect()}
    for scope, pairs in groups.items():
        mean, se = contrast(pairs)
        r = got[scope]
        assert (r.n_pairs, r.n_treated, r.n_control) == (len(pairs), len({p[0] for p in pairs}), len({p[1] for p in pairs}))
        assert r.difference == pytest.approx(mean) and r.se == (None if se is None else pytest.approx(se))
        assert r.p_value == (None if se is None else pytest.approx(math.erfc(abs(mean / se) / math.sqrt(2))))


def test_border_pairs_of_the_study(spark, root001, neighbours):
    people = {(r.id_municipio, r.ano): r.populacao for r in duck(root001, "SELECT * FROM population_counts WHERE populacao > 0").itertuples()}
    deaths = {(r.id_municipio, r.ano): r.mortes_violentas for r in duck(root001, ij.VIOLENT_DEATHS_BY_UNIT_YEAR_SQL).itertuples()}
    treated = set(duck(root001, "SELECT cd_mun FROM strip_units").cd_mun)
    got = {r.ano: r for r in job.border_pair_comparison(spark, root001).collect() if r.scope == "all"}
    rate = {k: deaths.get(k, 0) / p * 1e5 for k, p in people.items()}
    assert set(got) <= {year for _, year in people} and got
    for year, row in got.items():
        pairs = [(t, c, rate[t, year] - rate[c, year]) for t, c in neighbours
                 if t in treated and c not in treated and (t, year) in rate and (c, year) in rate]
        mean, se = contrast(pairs)
        assert row.n_pairs == len(pairs) and row.difference == pytest.approx(mean)
        assert row.se == (None if se is None else pytest.approx(se))


def test_smoothed_rates(spark, root001, neighbours):
    people = {r.id_municipio: r.populacao for r in duck(root001, "SELECT * FROM population_counts WHERE ano = 2019 AND populacao > 0").itertuples()}
    deaths = {r.id_municipio: r.mortes_violentas for r in ij.violent_deaths_by_unit(spark, root001).collect()}
    shapes = {str(c) for c in duck(root001, "SELECT code_muni FROM unit_shapes").code_muni}
    got = {r.id_municipio: r for r in job.smoothed_violence_rates(spark, root001).collect()}
    assert set(got) == shapes & set(people)
    for unit, row in got.items():
        area = [unit, *(b for a, b in neighbours if a == unit and b in got)]
        p, d = (np.array([table.get(u, 0) for u in area], float) for table in (people, deaths))
        m = d.sum() / p.sum()
        a = max(0.0, (p * (d / p - m) ** 2).sum() / p.sum() - m / p.mean())
        weight = a / (a + m / p[0]) if m else 0.0
        assert row.n_neighbours == len(area) - 1 and row.rate == pytest.approx(d[0] / p[0] * 1e5)
        assert row.weight == pytest.approx(weight, abs=1e-9)
        assert row.smoothed_rate == pytest.approx((m + weight * (d[0] / p[0] - m)) * 1e5)


def dense_lag_fit(x, y, w):
    """Two-stage least squares with the full weight matrix and pseudo-inverses."""
    h = np.column_stack([x, w @ x, w @ w @ x])
    z = np.column_stack([x, w @ y])
    first = h @ np.linalg.lstsq(h, z, rcond=None)[0]
    beta = np.linalg.lstsq(first, y, rcond=None)[0]
    rest = y - z @ beta
    se = np.sqrt(np.diag(np.linalg.inv(first.T @ first)) * (rest @ rest) / (len(y) - z.shape[1]))
    return beta, se, np.linalg.solve(np.eye(len(y)) - beta[-1] * w, np.ones(len(y))).mean()


def test_spatial_lag_fit_equals_the_dense_one(spark):
    # Made-up units on a ring and five without neighbours; one regressor repeats another.
    rng = np.random.default_rng(3)
    n, ring = 120, 115
    w = np.zeros((n, n))
    for i in range(ring):
        w[i, (i + 1) % ring] = w[i, (i - 1) % ring] = 0.5
    x, arc = rng.normal(size=n), rng.integers(0, 3, n)
    y = np.linalg.solve(np.eye(n) - 0.4 * w, 1 + 2 * x + (arc == 2) + rng.normal(size=n) / 4)
    rows = spark.createDataFrame([(str(i), float(y[i]), float(x[i]), float(2 * x[i]), "ABC"[arc[i]]) for i in range(n)]
                                 + [("lost", None, 1.0, 2.0, "A")], "id string, y double, x double, again double, arc string")
    pairs = spark.createDataFrame([(str(i), str((i + 1) % ring)) for i in range(ring)] + [("lost", "3")], "a string, b string")
    model = OLSModel("m", "y", ("x", "again", "arc"), ("arc",))
    got = {r.term: r for r in bordering.spatial_lag_fit(rows, pairs, "id", model, {"arc": list("ABC")}).collect()}
    beta, se, spill = dense_lag_fit(np.column_stack([np.ones(n), x, arc == 1, arc == 2]).astype(float), y, w)
    for term, b, s in zip(["(Intercept)", "x", "arcB", "arcC", "spatial_lag"], beta, se):
        assert got[term].estimate == pytest.approx(b) and got[term].std_error == pytest.approx(s) and got[term].n == n
    assert got["x"].total_effect == pytest.approx(beta[1] * spill) and got["spatial_lag"].total_effect is None
    assert (got["again"].estimate, got["again"].total_effect) == (None, None) and len(got) == 6
    alone = bordering.spatial_lag_fit(rows, pairs.filter("a = 'lost'"), "id", model, {"arc": list("ABC")}).collect()
    assert {(r.estimate, r.p_value, r.n) for r in alone} == {(None, None, n)} and len(alone) == 6


def test_spatial_lag_regression_has_the_terms_of_the_plain_fit(spark, root001):
    got = {r.term: r for r in job.spatial_lag_regression(spark, root001).collect()}
    plain = {r.term: r for r in ej.ols_group_effect(spark, root001).collect()}
    assert set(got) == {*plain, "spatial_lag"} and set(COVARIATES) < set(got)
    assert {r.n for r in got.values()} == {r.n for r in plain.values()}
    rows = analysis_frame(spark, root001).filter("label in ('101', '111', '000')").dropna(subset=["valor_2019", *ej.OLS_NUMERIC, "arcos"])
    assert got["gini"].n == rows.count()
