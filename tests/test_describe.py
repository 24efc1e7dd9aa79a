"""Descriptive jobs against reference SQL over a saved analysis frame."""

import os
import tempfile

import duckdb
import numpy as np
import pytest

from limes.operators import describe as ds
from limes.plans import describe_job as dj
from limes.plans.analysis_job import analysis_frame
from limes.plans.spatial_job import design_for
from tests.helpers import rows, close


@pytest.fixture(scope="module")
def saved(spark, root001):
    folder = tempfile.mkdtemp(prefix="limes-frame-")
    analysis_frame(spark, root001).write.mode("overwrite").parquet(f"{folder}/frame")
    design_for(spark, root001).design.drop("geom").write.mode("overwrite").parquet(f"{folder}/design")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW frame AS SELECT * FROM read_parquet('{folder}/frame/*.parquet')")
    con.execute(f"CREATE VIEW design AS SELECT * FROM read_parquet('{folder}/design/*.parquet')")
    return con


def _check(df, con, sql, tol=1e-9):
    got = rows(df.toPandas(), df.columns)
    want = rows(con.execute(sql).df(), df.columns)
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert all(close(a, b, tol) for a, b in zip(g, w)), (g, w)


VARS = ["taxa_analfabetismo", "taxa_desemprego", "gini", "pibpc", "taxa_renda_pobre", "taxa_trab_infantil",
        "taxa_homens_jovens", "mortes_violentas"]


def test_balance_table(spark, root001, saved):
    sql = " UNION ALL ".join(
        f"SELECT '{v}' AS variable, groups, avg({v}) AS mean, stddev_samp({v}) AS sd, min({v}) AS min, "
        f"max({v}) AS max, count({v}) AS n FROM frame WHERE groups IS NOT NULL GROUP BY groups" for v in VARS)
    _check(dj.balance_table(spark, root001), saved, sql)


def test_seat_design_balance(spark, root001, saved):
    keep = "(groups = 'control' OR (groups = 'treatment' AND distancia_fronteira_terrestre < 150000))"
    sql = " UNION ALL ".join(
        f"SELECT '{v}' AS variable, groups, avg({v}) AS mean, stddev_samp({v}) AS sd, min({v}) AS min, "
        f"max({v}) AS max, count({v}) AS n FROM frame WHERE {keep} GROUP BY groups" for v in VARS)
    _check(dj.seat_design_balance(spark, root001), saved, sql)


def test_difference_in_means(spark, root001, saved):
    sql = """
    WITH r AS (SELECT arcos, groups, mortes_violentas y FROM frame WHERE mortes_violentas IS NOT NULL AND groups IS NOT NULL),
    a AS (SELECT arcos, avg(y) FILTER (groups='control') mc, avg(y) FILTER (groups='treatment') mt,
                 count(*) FILTER (groups='control') n0, count(*) FILTER (groups='treatment') n1,
                 var_samp(y) FILTER (groups='control') v0, var_samp(y) FILTER (groups='treatment') v1, count(*) n
          FROM r GROUP BY arcos)
    SELECT arcos, mc AS mean_control, mt AS mean_treated, mt - mc AS difference,
           CASE WHEN n0 > 0 AND n1 > 0 AND n0 + n1 > 2 THEN
             sqrt((coalesce((n0-1)*v0, 0) + coalesce((n1-1)*v1, 0)) / (n0+n1-2) * (1.0/n0 + 1.0/n1)) END AS std_error, n
    FROM a"""
    _check(dj.difference_in_means(spark, root001), saved, sql)


def test_binned_scatter(spark, root001, saved):
    sql = """
    WITH r AS (SELECT arcos, distancia_fronteira_interior x, mortes_violentas y,
                      CASE WHEN distancia_fronteira_interior < 0 THEN 'left' ELSE 'right' END side
               FROM frame WHERE distancia_fronteira_interior IS NOT NULL AND mortes_violentas IS NOT NULL),
    e AS (SELECT arcos, side, min(x) mn, max(x) mx FROM r GROUP BY ALL),
    b AS (SELECT r.*, CASE WHEN r.side='left' THEN e.mn ELSE 0 END lo, CASE WHEN r.side='left' THEN 0 ELSE e.mx END hi
          FROM r JOIN e ON r.arcos IS NOT DISTINCT FROM e.arcos AND r.side = e.side),
    c AS (SELECT *, (hi - lo) / 50 w, greatest(1, least(50, CASE WHEN (hi-lo)/50 > 0 THEN CAST(floor((x - lo) / ((hi-lo)/50)) AS INT) + 1 ELSE 1 END)) bin FROM b)
    SELECT arcos, side, bin, any_value(lo) + (bin - 0.5) * any_value(w) AS mid, avg(x) mean_x, avg(y) mean_y, count(*) n
    FROM c GROUP BY arcos, side, bin"""
    _check(dj.rd_binned_scatter(spark, root001), saved, sql, tol=1e-7)


def test_crosstab_and_label_frequency(spark, root001, saved):
    sql = """
    WITH t AS (SELECT arcos, CASE WHEN m_sedeff THEN 'inside' WHEN NOT m_sedeff THEN 'outside' ELSE 'missing' END status
               FROM design WHERE groups = 'treatment'),
    c AS (SELECT arcos, status, count(*) n FROM t GROUP BY ALL)
    SELECT arcos, status, n, n * 100.0 / sum(n) OVER (PARTITION BY arcos) pct FROM c"""
    got = dj.seat_inside_crosstab(spark, root001)
    _check(got.drop("cell"), saved, sql)
    for r in got.collect():
        assert r.cell == f"{r.n} ({round(r.pct, 1):.1f}%)" or abs(round(r.pct, 1) - r.pct) > 0.04
    freq = dj.label_frequency(spark, root001).collect()
    want = saved.execute("SELECT label, count(*) n FROM design GROUP BY label ORDER BY n DESC, label NULLS LAST").fetchall()
    assert [(r.label, r.n) for r in freq] == [(a, b) for a, b in want]


def test_exact_quantiles_match_numpy(spark, root001):
    df = spark.read.parquet(os.path.join(root001, "unit_covariates.parquet"))
    q = ds.exact_quantiles(df.withColumn("g", (df.gini > 0.5).cast("string")), ["g"], "pib_per_capita",
                           [0.0, 0.25, 0.5, 0.75, 1.0]).collect()
    pdf = df.toPandas()
    pdf["g"] = (pdf.gini > 0.5).astype(str).where(pdf.gini.notna(), None).str.lower()
    for r in q:
        vals = pdf.loc[(pdf.g == r.g) if r.g is not None else pdf.g.isna(), "pib_per_capita"].dropna().values
        want = np.quantile(vals, [0.0, 0.25, 0.5, 0.75, 1.0])
        assert [r.q0, r.q1, r.q2, r.q3, r.q4] == pytest.approx(list(want), rel=1e-12)


def test_density_matches_direct_sum(spark, root001):
    frame = analysis_frame(spark, root001)
    got = dj.outcome_density_by_group(spark, root001).toPandas()
    pdf = frame.select("groups", "mortes_violentas").toPandas().dropna()
    lo, hi = pdf.mortes_violentas.min(), pdf.mortes_violentas.max()
    grid = np.linspace(lo, hi, 512)
    for g, sub in pdf.groupby("groups"):
        y = sub.mortes_violentas.values
        iqr = np.quantile(y, 0.75) - np.quantile(y, 0.25)
        bw = 0.9 * min(np.std(y, ddof=1), iqr / 1.34) * len(y) ** (-0.2)
        dens = np.exp(-0.5 * ((grid[:, None] - y[None, :]) / bw) ** 2).sum(axis=1) / (len(y) * bw * np.sqrt(2 * np.pi))
        mine = got[got.groups == g].sort_values("point")
        assert len(mine) == 512
        assert np.allclose(mine.density.values, dens, rtol=1e-9, atol=1e-15)
        assert np.allclose(mine.y.values, grid, rtol=1e-12)


def test_density_test_matches_direct_computation(spark, root0001):
    import pandas as pd
    from tests.fixtures import rd_fixture

    fx = rd_fixture(spark, root0001)
    got = ds.density_discontinuity(fx, "region", "x", 0.0, 60000.0).toPandas().set_index("region")
    pdf = fx.toPandas()
    for g, sub in pdf.groupby("region"):
        x = sub.x.values
        n = len(x)
        b = 2 * np.std(x, ddof=1) / np.sqrt(n)
        j = np.floor(x / b).astype(int)
        bins = np.arange(j.min(), j.max() + 1)
        counts = pd.Series(j).value_counts().reindex(bins, fill_value=0).values
        mid, yv = (bins + 0.5) * b, counts / (n * b)
        f = {}
        for side, m in (("left", bins < 0), ("right", bins >= 0)):
            u = mid[m] / 60000.0
            w = np.where(np.abs(u) < 1, 1 - np.abs(u), 0.0)
            X = np.column_stack([np.ones(m.sum()), u])
            f[side] = np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * yv[m]))[0]
        r = got.loc[g]
        assert r.f_left == pytest.approx(f["left"], rel=1e-9)
        assert r.f_right == pytest.approx(f["right"], rel=1e-9)
        assert r.log_difference == pytest.approx(np.log(f["right"]) - np.log(f["left"]), rel=1e-9)
        se = np.sqrt(24 / 5 * (1 / f["right"] + 1 / f["left"]) / (n * 60000.0))
        assert r.se == pytest.approx(se, rel=1e-9)


def test_previous_row_across_bucket_edges(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=400), 2)
    y = rng.normal(size=400)
    df = spark.createDataFrame([("k", float(a), float(b)) for a, b in zip(x, y)], "g string, x double, y double")
    got = ds.with_previous(df, ["g"], "x", ["x", "y"], buckets=8).toPandas().sort_values(["x", "y"])
    order = np.lexsort((y, x))
    xs, ys = x[order], y[order]
    assert np.isnan(got.prev_x.values[0]) or got.prev_x.values[0] is None
    assert np.allclose(got.prev_x.values[1:].astype(float), xs[:-1])
    assert np.allclose(got.prev_y.values[1:].astype(float), ys[:-1])
