"""Effects along the cutoff and permutation tests against dense and exhaustive versions."""

import math
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from limes.operators.bandwidth import bandwidth_table
from limes.operators.boundary_effect import effect_along_line
from limes.operators.permutation import permutation_test, shuffled_places
from limes.operators.rd import RDSpec
from limes.plans import estimation_job as ej
from limes.plans.analysis_job import analysis_frame
from limes.plans.spatial_job import rd_cutoff_line
from tests.rd_oracle import kweight, mserd, nn_resid


def metres(lon1, lat1, lon2, lat2):
    a, b, c, d = (np.radians(v) for v in (lon1, lat1, lon2, lat2))
    return 6371010.0 * np.arccos(np.clip(np.sin(b) * np.sin(d) + np.cos(b) * np.cos(d) * np.cos(a - c), -1, 1))


def dense_side(x, y, h):
    """Rows, intercept and its variance of one side's weighted line."""
    if len(set(x)) < 2:
        return len(x), None, None
    w, design = kweight(x, 0.0, h), np.column_stack([np.ones_like(x), x / h])
    inverse = np.linalg.inv(design.T @ (design * w[:, None]))
    scores = design * (w * nn_resid(x, y))[:, None]
    return len(x), (inverse @ design.T @ (w * y))[0], (inverse @ scores.T @ scores @ inverse)[0, 0] if len(x) > 3 else None


def check_line(got, rows, h):
    lon, lat, treated, y = (np.array(v) for v in zip(*rows))
    fitted = 0
    for r in got:
        d = metres(lon, lat, r.lon, r.lat)
        left, right = (dense_side(np.where(treated, d, -d)[m], y[m], h) for m in ((d < h) & ~treated, (d < h) & treated))
        assert (r.n_eff_left, r.n_eff_right) == (left[0], right[0])
        if left[1] is None or right[1] is None:
            assert r.estimate is None and r.se is None and r.p_value is None
            continue
        fitted += 1
        assert r.estimate == pytest.approx(right[1] - left[1], rel=1e-4, abs=1e-3)
        if left[2] is None or right[2] is None:
            assert r.se is None and r.p_value is None
        else:
            assert r.se == pytest.approx(math.sqrt(left[2] + right[2]), rel=1e-3)
            assert r.p_value == pytest.approx(math.erfc(abs(r.estimate / r.se) / math.sqrt(2)), abs=1e-6)
    return fitted


def test_effect_along_a_made_up_line(spark):
    rng = np.random.default_rng(5)
    rows = [(float(a), float(b), bool(a > 0), float(y)) for a, b, y in
            zip(rng.uniform(-1, 1, 300), rng.uniform(-1, 1, 300), rng.normal(10, 3, 300))]
    rows += rows[:20] + [(5.1, 0.0, True, 2.0), (4.9, 0.0, False, 1.0)]
    points = [(0.0, k / 10) for k in range(-9, 10)] + [(0.0, 0.0), (5.0, 0.0), (9.0, 9.0)]
    got = effect_along_line(spark.createDataFrame(points, "lon double, lat double"),
                            spark.createDataFrame(rows, "longitude double, latitude double, treated boolean, y double"), 40000.0)
    got = got.collect()
    assert len(got) == 21 and check_line(got, rows, 40000.0) == 19


def test_effect_along_the_study_cutoff(spark, root001):
    frame = analysis_frame(spark, root001).selectExpr("longitude", "latitude", "groups = 'treatment'", "mortes_violentas")
    got, line = ej.rd_effect_along_cutoff(spark, root001).collect(), rd_cutoff_line(spark, root001).collect()
    ends = {(r.lon1, r.lat1) for r in line} | {(r.lon2, r.lat2) for r in line}
    assert {(r.lon, r.lat) for r in got} == ends and len(got) == len(ends)
    check_line(got, [tuple(r) for r in frame.dropna().collect()], 40000.0)


def test_places_are_permutations_and_subsets_equally_likely():
    for n in (1, 2, 3, 7, 100):
        drawn = shuffled_places(np.arange(n), n, 500)
        assert (np.sort(drawn, axis=0) == np.arange(n)[:, None]).all()
    chosen = shuffled_places(np.arange(6), 6, 20000) < 3
    counts = np.unique(chosen.T @ (1 << np.arange(6)), return_counts=True)[1]
    assert len(counts) == 20 and np.abs(counts / 1000 - 1).max() < 0.15


def exhaustive_p(treated, control):
    values, k = np.array(treated + control), len(treated)
    total, seen = values.sum(), abs(np.mean(treated) - np.mean(control))
    sums = np.array([sum(c) for c in combinations(values, k)])
    return np.mean(np.abs(sums / k - (total - sums) / (len(values) - k)) >= seen - 1e-9)


def test_permutation_test_equals_all_reassignments(spark):
    cases = {"apart": ([9.0, 8.0, 7.5, 9.5], [1.0, 2.0, 1.5, 3.0, 2.5]), "mixed": ([1.0, 5.0, 3.0], [2.0, 4.0, 3.5, 1.0]),
             "pair": ([1.0], [2.0]), "same": ([4.1, 4.1], [4.1, 4.1, 4.1]), "ties": ([1.0, 0.0, 0.0, 1.0], [0.0, 0.0, 1.0, 0.0, 0.0])}
    rows = [(k, side == 0, v) for k, sides in cases.items() for side in (0, 1) for v in sides[side]]
    rows += [("alone", True, 3.0), ("alone", False, None)]
    table = spark.createDataFrame(rows, "k string, t boolean, y double")
    got = {r.k: r for r in permutation_test(table, ["k"], "t", "y").collect()}
    assert (got["alone"].n_treated, got["alone"].n_control, got["alone"].difference, got["alone"].p_value) == (1, 0, None, None)
    for k, (treated, control) in cases.items():
        assert got[k].difference == pytest.approx(np.mean(treated) - np.mean(control))
        assert got[k].p_value == pytest.approx(exhaustive_p(treated, control), abs=0.035)


def test_large_groups_are_drawn_whole_and_soon(spark):
    values = np.random.default_rng(4).exponential(size=30_000)
    rows = [(float(v + 0.02 * (i % 3 == 0)), i % 3 == 0) for i, v in enumerate(values)]
    table, began = spark.createDataFrame(rows, "y double, t boolean").withColumn("k", F.lit("all")), time.monotonic()
    got = permutation_test(table, ["k"], "t", "y").first()
    assert time.monotonic() - began < 20
    y, treated = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    spread = math.sqrt(y.var(ddof=1) * (1 / treated.sum() + 1 / (~treated).sum()))
    assert (got.n_treated, got.n_control) == (10_000, 20_000) and got.difference == pytest.approx(y[treated].mean() - y[~treated].mean())
    assert got.p_value == pytest.approx(math.erfc(abs(got.difference) / spread / math.sqrt(2)), abs=0.035)


def test_windows_around_the_cutoff(spark, root001):
    got = ej.rd_local_randomization(spark, root001).toPandas()
    frame = analysis_frame(spark, root001).toPandas().dropna(subset=[ej.X, ej.Y, "arcos"])
    assert len(got) == 60 and (got.groupby("arcos").chosen.sum() <= 1).all()
    for r in got.itertuples():
        rows = frame[(frame.arcos == r.arcos) & (frame[ej.X].abs() <= r.window_m)]
        treated = rows[ej.X] >= 0
        assert (r.n_treated, r.n_control) == (treated.sum(), (~treated).sum())
        if r.n_treated and r.n_control:
            assert r.difference == pytest.approx(rows[ej.Y][treated].mean() - rows[ej.Y][~treated].mean())
    for _, arc in got.sort_values("window_m").groupby("arcos"):
        fine = arc[arc.balance_p.notna() & ~(arc.balance_p < 0.15).cummax()]
        assert list(arc[arc.chosen].window_m) == list(fine.window_m[-1:])


def test_repeated_distances_widen_the_bandwidth(spark):
    rng = np.random.default_rng(3)
    spread, steps = rng.uniform(-1, 1, 400), np.round(rng.uniform(-1, 1, 400) * 12) / 12 + 0.01
    rows = [(s, float(x), float(np.sin(5 * x) + (x >= 0) + rng.normal(0, 0.1))) for s, xs in (("spread", spread), ("steps", steps)) for x in xs]
    frame = spark.createDataFrame(rows, "s string, x double, y double")
    specs = [RDSpec(s, "y", sample=s) for s in ("spread", "steps", "none")]
    got = {r.spec_id: r for r in bandwidth_table(frame, specs, "x", "s").collect()}
    h, b = mserd(*(np.array([r[k] for r in rows if r[0] == "spread"]) for k in (1, 2)), 0.0, 1)
    assert (got["spread"].h, got["spread"].b) == (pytest.approx(h, rel=1e-2), pytest.approx(b, rel=1e-2))
    reach = max(np.unique(np.abs(steps[side]))[9] for side in (steps < 0, steps >= 0))
    assert got["steps"].n == 400 and got["steps"].n_distinct == len(np.unique(steps)) and got["steps"].h >= reach
    assert (got["none"].n, got["none"].h) == (0, None) and got["none"].status != "ok"


def test_bandwidths_of_the_study_fits(spark, root001):
    got = {r.spec_id: r for r in ej.rd_bandwidth_selection(spark, root001).collect()}
    frame = analysis_frame(spark, root001).toPandas()
    assert len(got) == 16
    for arc in ej.ARC_NAMES:
        rows = frame[frame.arcos == arc].dropna(subset=[ej.X, ej.Y])
        r = got[f"{arc}|none|p1"]
        assert (r.n, r.n_distinct) == (len(rows), rows[ej.X].nunique()) and 0 < r.h <= rows[ej.X].abs().max() + 1
