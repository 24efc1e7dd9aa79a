"""The study's RD and OLS jobs against dense fits of the same analysis rows."""

import numpy as np
import pytest

from limes.operators import design as dz
from limes.operators.indicators import COVARIATES
from limes.plans import estimation_job as ej
from limes.plans.analysis_job import analysis_frame
from tests.rd_oracle import rd_fit


@pytest.fixture(scope="module")
def frame(spark, root001):
    return analysis_frame(spark, root001).toPandas()


def check(row, rows, x, covariates=()):
    rows = rows.dropna(subset=[x, row.outcome, *covariates])
    want = rd_fit(rows[x], rows[row.outcome], row.cutoff, row.p, row.h, row.b, rows[list(covariates)] if covariates else None)
    for name in ("n_left", "n_right", "n_eff_left", "n_eff_right"):
        assert getattr(row, name) == want[name], (row.spec_id, name)
    for name in ("estimate", "se", "estimate_bc", "se_robust"):
        assert getattr(row, name) == pytest.approx(want[name], rel=1e-4, abs=1e-6), (row.spec_id, name)


# Job, number of fits, order, bandwidth and covariates.
FITS = [
    (ej.rd_local_linear_fixed_h, 3, 1, 40000.0, ()),
    (ej.rd_covariate_adjusted, 3, 1, 60000.0, COVARIATES),
    (ej.rd_placebo_cutoffs, 6, 1, 40000.0, ()),
    (ej.rd_outcome_sweep, 54, 1, 60000.0, ()),
]


@pytest.mark.parametrize("job,count,p,h,covariates", FITS, ids=[f[0].__name__ for f in FITS])
def test_arc_fits(spark, root001, frame, job, count, p, h, covariates):
    got = job(spark, root001).collect()
    assert len(got) == count and {(r.p, r.h, r.b) for r in got} == {(p, h, h)}
    fitted = [r for r in got if r.status == "ok"]
    assert len(fitted) > count // 2
    for r in fitted:
        arc = next(a for a in dz.ARCS if r.spec_id.startswith(a))
        check(r, frame[frame.arcos == arc], ej.X, covariates)


def test_seat_design(spark, root001, frame):
    (row,) = ej.seat_design_rd_fixed_h(spark, root001).collect()
    distance = frame[ej.SEAT_X]
    check(row, frame[(frame.groups == "control") | ((frame.groups == "treatment") & (distance < 150000))], ej.SEAT_X)


def test_group_effect_equals_least_squares(spark, root001, frame):
    got = {r.term: r for r in ej.ols_group_effect(spark, root001).collect()}
    rows = frame[frame.label.isin(["101", "111", "000"])].dropna(subset=["valor_2019", *ej.OLS_NUMERIC, "arcos"])
    arcs = sorted(rows.arcos.unique())[1:]
    columns = [np.ones(len(rows)), rows.label != "000", *(rows[c] for c in ej.OLS_NUMERIC), *(rows.arcos == a for a in arcs)]
    want = np.linalg.lstsq(np.column_stack(columns).astype(float), rows.valor_2019, rcond=None)[0]
    (group,) = (r for term, r in got.items() if term.startswith("Grupos"))
    assert group.estimate == pytest.approx(want[1], rel=1e-5)
    assert got["gini"].estimate == pytest.approx(want[2 + ej.OLS_NUMERIC.index("gini")], rel=1e-5)
