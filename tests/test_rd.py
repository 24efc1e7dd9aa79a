import math

import pytest

from limes.operators.rd import RDSpec, rd_estimate
from tests import rd_oracle as orc
from tests.fixtures import rd_fixture


@pytest.fixture(scope="module")
def fx(spark, root0001):
    return rd_fixture(spark, root0001).cache()


@pytest.fixture(scope="module")
def pdf(fx):
    return fx.toPandas()


def _rows(df):
    return {r["spec_id"]: r.asDict() for r in df.collect()}


def test_planted_jump_known_values(fx):
    res = _rows(rd_estimate(fx, [RDSpec("p1", "y", 0.0, 1, 60000.0), RDSpec("p2", "y", 0.0, 2, 60000.0)], "x"))
    assert (res["p1"]["n_eff_left"], res["p1"]["n_eff_right"]) == (28, 32)
    assert res["p1"]["estimate"] == pytest.approx(10.995942, abs=1e-6)
    assert res["p2"]["estimate"] == pytest.approx(8.571101, abs=1e-6)
    # With b = h the bias-corrected order-1 estimate is the order-2 estimate.
    assert res["p1"]["estimate_bc"] == pytest.approx(res["p2"]["estimate"], rel=1e-9)
    assert res["p1"]["status"] == "ok"


SPECS = [
    RDSpec("p1", "y", 0.0, 1, 60000.0, 40000.0),
    RDSpec("p2", "y", 0.0, 2, 70000.0),
    RDSpec("cov", "y", 0.0, 1, 60000.0, covariates=("z",)),
    RDSpec("region0", "y", 0.0, 1, 80000.0, sample="0"),
    RDSpec("placebo", "y", -40000.0, 1, 50000.0),
    RDSpec("ties", "y", 0.0, 1, 60000.0),
]


def _oracle(pdf, s: RDSpec, x="x"):
    d = pdf if s.sample is None else pdf[pdf.region == s.sample]
    Z = d[list(s.covariates)].values if s.covariates else None
    return orc.rd_fit(d[x].values, d[s.outcome].values, s.cutoff, s.p, s.h, s.b or s.h, Z)


def test_sweep_matches_dense_oracle(fx, pdf):
    res = _rows(rd_estimate(fx, SPECS[:-1], "x", "region"))
    for s in SPECS[:-1]:
        want = _oracle(pdf, s)
        got = res[s.spec_id]
        for k in ("estimate", "estimate_bc", "se", "se_robust"):
            assert got[k] == pytest.approx(want[k], rel=1e-7), (s.spec_id, k)
        for k in ("n_left", "n_right", "n_eff_left", "n_eff_right"):
            assert got[k] == want[k]
        assert got["ci_low"] == pytest.approx(got["estimate_bc"] - 1.959963984540054 * got["se_robust"])
        assert got["p_value"] == pytest.approx(math.erfc(abs(got["estimate"] / got["se"]) / math.sqrt(2)))


def test_tied_running_values_match_oracle(fx, pdf):
    got = _rows(rd_estimate(fx, [RDSpec("ties", "y", 0.0, 1, 60000.0)], "xr"))["ties"]
    want = orc.rd_fit(pdf.xr.values, pdf.y.values, 0.0, 1, 60000.0, 60000.0)
    for k in ("estimate", "se", "se_robust"):
        assert got[k] == pytest.approx(want[k], rel=1e-7)


def test_automatic_bandwidth_matches_oracle(fx, pdf):
    res = _rows(rd_estimate(fx, [RDSpec("a1", "y", 0.0, 1), RDSpec("a2", "y", 0.0, 2)], "x"))
    for sid, p in (("a1", 1), ("a2", 2)):
        h, b = orc.mserd(pdf.x.values, pdf.y.values, 0.0, p)
        assert res[sid]["h"] == pytest.approx(h, rel=1e-4)
        assert res[sid]["b"] == pytest.approx(b, rel=1e-4)


def test_independent_of_partitioning_and_rescaling(fx):
    spec = [RDSpec("s", "y", 0.0, 1, 60000.0, covariates=("z",))]
    base = _rows(rd_estimate(fx, spec, "x"))["s"]
    shuffled = _rows(rd_estimate(fx.repartition(5, "k"), spec, "x"))["s"]
    scaled = _rows(rd_estimate(fx.withColumn("xk", fx.x / 1000), [RDSpec("s", "y", 0.0, 1, 60.0, covariates=("z",))],
                               "xk"))["s"]
    for k in ("estimate", "se", "estimate_bc", "se_robust"):
        assert shuffled[k] == pytest.approx(base[k], rel=1e-9)
        assert scaled[k] == pytest.approx(base[k], rel=1e-7)


def test_mirroring_flips_the_sign(fx):
    spec = [RDSpec("s", "y", 0.0, 1, 60000.0)]
    base = _rows(rd_estimate(fx, spec, "x"))["s"]
    mirrored = _rows(rd_estimate(fx.withColumn("xm", -fx.x), spec, "xm"))["s"]
    assert mirrored["estimate"] == pytest.approx(-base["estimate"], rel=1e-9)
    assert mirrored["se"] == pytest.approx(base["se"], rel=1e-9)


def test_redundant_covariate_is_dropped(fx):
    one = _rows(rd_estimate(fx, [RDSpec("s", "y", 0.0, 1, 60000.0, covariates=("z",))], "x"))["s"]
    two = _rows(rd_estimate(fx, [RDSpec("s", "y", 0.0, 1, 60000.0, covariates=("z", "z2"))], "x"))["s"]
    assert two["estimate"] == pytest.approx(one["estimate"], rel=1e-7)


def test_too_few_rows_gives_status(fx):
    res = _rows(rd_estimate(fx, [RDSpec("narrow", "y", 0.0, 2, 3000.0), RDSpec("none", "y", 1e9, 1, 10.0)], "x"))
    assert res["narrow"]["estimate"] is None and res["narrow"]["status"] != "ok"
    assert res["none"]["estimate"] is None and res["none"]["status"] != "ok"
