"""Hidden homicides, seizures and corrected p-values against plain Python."""

import math

import numpy as np
import pandas as pd
import pytest

from limes.functions.stats import corrected_p_values
from limes.operators.panel import lagged_panel_fits
from limes.operators.undetermined import ALIKE, hidden_homicides
from limes.plans import indicator_job as job
from limes.sources.tables import SCHEMAS
from tests.helpers import duck


def kind(code):
    short = (code or "")[:3]
    if len(short) < 3 or short[0] not in "VWXY" or not (short[1:].isascii() and short[1:].isdigit()):
        return None
    ranges = {"accident": ("V01", "X59"), "suicide": ("X60", "X84"), "homicide": ("X85", "Y09"), "undetermined": ("Y10", "Y34")}
    return next((name for name, (lo, hi) in ranges.items() if lo <= short <= hi), None)


def looped(records):
    """Hidden homicides death by death."""
    counts: dict = {}
    rows = [(r, kind(r["causa_basica"]), max(r["numero_obitos"] or 0, 0)) for r in records]
    for r, cause, n in rows:
        for depth in (5, 2, 1):
            key = tuple(r[k] for k in ALIKE[:depth])
            if cause and cause != "undetermined":
                h, total = counts.get(key, (0, 0))
                counts[key] = h + n * (cause == "homicide"), total + n
    out: dict = {}
    for r, cause, n in rows:
        if cause in ("homicide", "undetermined"):
            found = (counts.get(tuple(r[k] for k in ALIKE[:depth]), (0, 0)) for depth in (5, 2, 1))
            share = next((h / total for h, total in found if total), 0.0)
            have = out.setdefault((r["id_municipio"], r["ano"]), [0, 0, 0.0])
            have[0] += n * (cause == "homicide")
            have[1] += n * (cause == "undetermined")
            have[2] += n * share * (cause == "undetermined")
    return out


def check_hidden(frame, records):
    got = {(r.id_municipio, r.ano): (r.homicides, r.undetermined, r.hidden) for r in frame.collect()}
    want = looped(records)
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key] == pytest.approx(tuple(values), abs=1e-9)


def test_hidden_homicides_fall_back_to_wider_groups(spark):
    # Made-up deaths: (year, state, unit, cause, count, sex).
    deaths = [(2019, "A", "1", "X95", 3, "m"), (2019, "A", "1", "V010", 1, "m"), (2019, "A", "1", "Y20", 4, "m"), (2019, "A", "1", "Y20", 4, "m"),
              (2019, "A", None, "Y34", 2, "f"), (2019, "B", "2", "Y10", 5, None), (2018, "B", "2", "Y10", 5, None),
              (2018, "B", "2", "y10", 9, "m"), (2018, "B", "3", None, 9, "m"), (2019, "A", "4", "Y09", None, "m"), (2019, "A", "5", "X60", -3, "f")]
    records = [dict(zip(("ano", "sigla_uf", "id_municipio", "causa_basica", "numero_obitos", "sexo"), d), faixa_etaria=None,
                    local_ocorrencia="home", carregado_em=None) for d in deaths]
    table = spark.createDataFrame([tuple(r[f.name] for f in SCHEMAS["death_counts"]) for r in records], SCHEMAS["death_counts"])
    check_hidden(hidden_homicides(table), records)


def test_hidden_homicides_of_the_table(spark, root0001):
    columns = ", ".join(["id_municipio", "causa_basica", "numero_obitos", *ALIKE])
    rows = duck(root0001, f"SELECT {columns} FROM death_counts").astype(object)
    check_hidden(job.estimate_hidden_homicides(spark, root0001), rows.where(rows.notna(), None).to_dict("records"))


def test_corrections_equal_their_definitions(spark):
    ps = [0.01, 0.04, 0.04, 0.03, 0.9, 0.6, 0.001]
    tests = spark.createDataFrame([(str(i), p) for i, p in enumerate(ps)] + [("none", None)], "id string, p double")
    got = {r.id: r for r in corrected_p_values(tests, "p").collect()}
    ranked, n = sorted(ps), len(ps)
    assert len(got) == n
    for i, p in enumerate(ps):
        holm = max(min(1, (n - j) * q) for j, q in enumerate(ranked) if q <= p)
        fdr = min(min(1, n / (j + 1) * q) for j, q in enumerate(ranked) if q >= p)
        assert got[str(i)].p_holm == pytest.approx(holm) and got[str(i)].p_fdr == pytest.approx(fdr)


def dense_panel_fit(rows, terms):
    """Least squares with a column for every unit and period but one, errors clustered by unit."""
    x = np.column_stack([rows[terms], pd.get_dummies(rows.unit), pd.get_dummies(rows.period).iloc[:, 1:]]).astype(float)
    beta, bread = np.linalg.pinv(x) @ rows.y, np.linalg.pinv(x.T @ x)
    rest = rows.y - x @ beta
    meat = sum(np.outer(s, s) for s in (x[rows.unit == u].T @ rest[rows.unit == u] for u in rows.unit.unique()))
    return beta[:len(terms)], np.sqrt(np.diag(bread @ meat @ bread))[:len(terms)]


def test_panel_fits_equal_the_dense_one(spark):
    # Made-up panel with gaps in the outcome; "fixed" never changes within a unit.
    rng = np.random.default_rng(8)
    panel = pd.DataFrame([(u, t) for u in "abcdef" for t in range(20)], columns=["unit", "period"])
    panel["x"], panel["z"], panel["fixed"] = rng.normal(size=120), rng.normal(size=120), panel.unit.map(ord).astype(float)
    panel["y"] = panel.x + panel.period / 5 + rng.normal(size=120)
    panel.loc[::11, "y"] = None
    table = spark.createDataFrame(panel)
    table = table.selectExpr("unit", "period", "x", "z", "fixed", "nanvl(y, null) AS y")
    got = {(r.lag, r.term): r for r in lagged_panel_fits(table, "unit", "period", "y", ["x", "z"], [-1, 0, 2, 40]).collect()}
    for lag in (-1, 0, 2):
        shifted = panel[["unit", "period", "x", "z"]].assign(period=panel.period + lag)
        rows = panel[["unit", "period", "y"]].dropna().merge(shifted, on=["unit", "period"])
        for term, b, s in zip(["x", "z"], *dense_panel_fit(rows, ["x", "z"])):
            r = got[lag, term]
            assert (r.estimate, r.std_error) == (pytest.approx(b), pytest.approx(s)) and r.n == len(rows)
            assert r.p_value == pytest.approx(math.erfc(abs(b / s) / math.sqrt(2)))
    assert (got[40, "x"].estimate, got[40, "x"].n) == (None, 0)
    fixed = lagged_panel_fits(table, "unit", "period", "y", ["x", "fixed"], [0]).collect()
    assert [(r.estimate, r.n) for r in fixed] == [(None, int(panel.y.notna().sum()))] * 2


def test_seizure_fits_cover_every_lag(spark, root001):
    got = job.seizures_and_homicides(spark, root001).toPandas()
    assert set(zip(got.lag, got.term)) == {(k, t) for k in range(-3, 4) for t in job.SEIZURES}
    assert got.estimate.notna().all() and (got.groupby("lag").n.nunique() == 1).all() and (got.n > 0).all()
