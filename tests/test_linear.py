import numpy as np
import pandas as pd
import pytest

from limes.operators.linear import OLSModel, ols, ols_fit_statistics
from tests.fixtures import rd_fixture


def test_ols_matches_least_squares_and_reports_aliased_terms(spark, root0001):
    fx = rd_fixture(spark, root0001).cache()
    model = OLSModel("m", "y", ("region", "x", "z", "z2"), ("region",), where="k % 7 <> 3")
    coefs = {r.term: r for r in ols(fx, [model]).collect()}
    pdf = fx.toPandas()
    pdf = pdf[pdf.k % 7 != 3]
    X = np.column_stack([np.ones(len(pdf)), pdf.region == "1", pdf.region == "2", pdf.x, pdf.z]).astype(float)
    beta, *_ = np.linalg.lstsq(X, pdf.y.values, rcond=None)
    resid = pdf.y.values - X @ beta
    sigma2 = resid @ resid / (len(pdf) - X.shape[1])
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * sigma2)
    for name, b, s in zip(["(Intercept)", "region1", "region2", "x", "z"], beta, se):
        assert coefs[name].estimate == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert coefs[name].std_error == pytest.approx(s, rel=1e-6)
    assert coefs["z2"].estimate is None  # z2 = 2 z + 1 is aliased
    fit = ols_fit_statistics(fx, [model]).collect()[0]
    n, k = len(pdf), X.shape[1]
    rss = resid @ resid
    tss = ((pdf.y - pdf.y.mean()) ** 2).sum()
    assert (fit.n, fit.k) == (n, k)
    assert fit.r_squared == pytest.approx(1 - rss / tss, rel=1e-9)
    ll = -n / 2 * (np.log(2 * np.pi * rss / n) + 1)
    assert fit.loglik == pytest.approx(ll, rel=1e-9)
    assert fit.aic == pytest.approx(-2 * ll + 2 * (k + 1), rel=1e-9)
    assert fit.bic == pytest.approx(-2 * ll + np.log(n) * (k + 1), rel=1e-9)
    assert fit.rmse == pytest.approx(np.sqrt(rss / n), rel=1e-9)


def test_nearly_dependent_terms_and_scattered_levels(spark):
    """Made-up rows: two columns that differ by a hundred thousandth, a factor whose levels
    never share a task, and outcomes missing on different rows."""
    rng = np.random.default_rng(5)
    n = 600
    near = 1e3 + rng.normal(size=n)
    rows = pd.DataFrame({"near": near, "nearer": near + 1e-2 * rng.normal(size=n), "level": np.repeat(["b", "a", "c"], n // 3)})
    rows["y"] = 2 + 3 * (rows.near - 1e3) + (rows.level == "c") + rng.normal(size=n)
    rows["late"] = rows.y.where(rows.level != "a")
    table = spark.createDataFrame(rows).repartition(7, "level")
    terms = ("near", "nearer", "level")
    got = ols(table, [OLSModel("all", "y", terms, ("level",)), OLSModel("some", "late", terms, ("level",)),
                      OLSModel("none", "y", terms, ("level",), where="near < 0")]).toPandas().set_index(["spec_id", "term"])
    for spec, part, base in (("all", rows, "a"), ("some", rows[rows.level != "a"], "b")):
        others = [v for v in "abc" if v != base and (part.level == v).any()]
        columns = [np.ones(len(part)), part.near - 1e3, part.nearer - part.near, *((part.level == v) for v in others)]
        want = np.linalg.lstsq(np.column_stack(columns).astype(float), part.y, rcond=None)[0]
        fit = got.loc[spec]
        assert set(fit.index) == {"(Intercept)", "near", "nearer", *(f"level{v}" for v in others)}
        assert fit.n.unique() == [len(part)]
        assert fit.estimate["nearer"] == pytest.approx(want[2], rel=1e-6)
        assert fit.estimate["near"] + fit.estimate["nearer"] == pytest.approx(want[1], rel=1e-6)
        assert fit.estimate["levelc"] == pytest.approx(want[-1], rel=1e-6)
    assert "none" not in got.index.get_level_values(0)
