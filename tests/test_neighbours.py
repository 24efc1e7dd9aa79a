import numpy as np
import pytest

from limes.operators.neighbours import nn_residuals
from tests import rd_oracle as orc


def test_matches_sequential_walk_with_ties_and_tiny_buckets(spark):
    rng = np.random.default_rng(7)
    rows = []
    for key in ("a", "b"):
        x = np.round(rng.normal(size=300), 1)  # many ties
        y = rng.normal(size=300)
        rows += [(key, i, float(xi), float(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    rows.append(("c", 0, 1.0, 2.0))  # a key with one row
    df = spark.createDataFrame(rows, "key string, i int, x double, y double")
    for buckets in (4, 64):
        got = {(r.key, r.i): r.e for r in nn_residuals(df, ["key"], "x", "y", "e", buckets=buckets).collect()}
        for key in ("a", "b"):
            sub = [r for r in rows if r[0] == key]
            want = orc.nn_resid(np.array([r[2] for r in sub]), np.array([r[3] for r in sub]))
            for r, w in zip(sub, want):
                assert got[(key, r[1])] == pytest.approx(w, rel=1e-9, abs=1e-12)
        assert got[("c", 0)] is None
