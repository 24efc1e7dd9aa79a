"""Ordinary least squares for many models at once, by tall-skinny QR.

A *model* names an outcome, a row filter and its regressors in order, some of
them factors. Each task turns its complete rows into columns of terms, a
factor giving one column for every level it meets, and keeps only their
triangular factor: as many rows as there are terms, however many it read. The
triangles are stacked and reduced again by model, so what is shuffled follows
the number of tasks, not of rows, and the fit never squares its columns as
sums of products do. Conventions are those of usual linear models: an
intercept, factors against the first sorted level among the model's own rows
(named factor + level, e.g. ``arcosArco Norte``), complete cases only, terms
dependent on earlier ones reported as aliased with null values, classical
standard errors and two-sided t p-values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limes.functions.stats import t_two_sided_p


@dataclass(frozen=True)
class OLSModel:
    """``regressors`` stand in the order in which dependent ones are dropped;
    ``factors`` names those that are factors. ``where`` is a SQL condition choosing the model's rows (``None``: all);
    ``derived`` maps extra column names to SQL expressions computed first."""

    spec_id: str
    outcome: str
    regressors: tuple[str, ...] = ()
    factors: tuple[str, ...] = ()
    where: str | None = None
    derived: tuple[tuple[str, str], ...] = field(default_factory=tuple)


COEF_SCHEMA = T.StructType([
    T.StructField("spec_id", T.StringType()), T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()), T.StructField("std_error", T.DoubleType()),
    T.StructField("t_value", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
    T.StructField("n", T.LongType()), T.StructField("r_squared", T.DoubleType()),
    T.StructField("term_index", T.IntegerType()),
])
FIT_SCHEMA = T.StructType([
    T.StructField("spec_id", T.StringType()), T.StructField("n", T.LongType()), T.StructField("k", T.IntegerType()),
    T.StructField("r_squared", T.DoubleType()), T.StructField("adj_r_squared", T.DoubleType()),
    T.StructField("loglik", T.DoubleType()), T.StructField("aic", T.DoubleType()), T.StructField("bic", T.DoubleType()),
    T.StructField("f_statistic", T.DoubleType()), T.StructField("rmse", T.DoubleType()),
])


def _clean(c: Column) -> Column:
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


# Triangles are merged in this many groups a model before the last merge, so
# that no task receives one from every task before it.
MERGE_GROUPS = 64
# A term is aliased when this share of its length or less is left beside earlier terms.
ALIASED = 1e-7
TRIANGLES = "spec_id string, places array<int>, levels array<string>, triangle array<double>, n long"


def _triangle(tables: Sequence[pd.DataFrame]) -> pd.DataFrame:
    """The triangular factor of stacked tables whose columns are terms; a term
    that a table lacks is zero in its rows."""
    rows = pd.concat(tables).fillna(0.0).sort_index(axis=1)
    return pd.DataFrame(np.linalg.qr(rows.to_numpy(dtype=float), mode="r"), columns=rows.columns)


def _packed(spec_id: str, table: pd.DataFrame, n: int) -> pd.DataFrame:
    places, levels = zip(*table.columns)
    return pd.DataFrame({"spec_id": [spec_id], "places": [list(places)], "levels": [list(levels)],
                         "triangle": [table.to_numpy().ravel()], "n": [n]})


def merged_triangle(pdf: pd.DataFrame) -> tuple[pd.DataFrame, int]:
    tables = [pd.DataFrame(np.reshape(r.triangle, (-1, len(r.places))), columns=pd.MultiIndex.from_arrays([r.places, r.levels]))
              for r in pdf.itertuples()]
    return _triangle(tables), int(pdf.n.sum())


def _merge(pdf: pd.DataFrame) -> pd.DataFrame:
    return _packed(pdf.spec_id.iloc[0], *merged_triangle(pdf))


def _task_triangles(regressors: Sequence[str], factors: Sequence[str], specs: Sequence[str]):
    """Reduce a task's rows (``x1..``, ``y0..``) to one triangle a model. A term
    is a regressor's place (0: intercept, last: the outcome) and its level."""
    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple[pd.DataFrame, int]] = {}
        for pdf in batches:
            columns = {(0, ""): np.ones(len(pdf))}
            for place, name in enumerate(regressors, 1):
                values = pdf[f"x{place}"]
                columns |= {(place, level): (values == level).to_numpy(dtype=float) for level in values.unique()} \
                    if name in factors else {(place, ""): values.to_numpy(dtype=float)}
            terms = pd.DataFrame(columns)
            for i, spec_id in enumerate(specs):
                rows = terms.copy()
                rows[(len(regressors) + 1, "")] = pdf[f"y{i}"].to_numpy(dtype=float)
                rows = rows.dropna()
                rows = rows.loc[:, [not level or rows[place, level].any() for place, level in rows.columns]]
                if len(rows):
                    table, n = held.get(spec_id, (None, 0))
                    held[spec_id] = _triangle([rows] if table is None else [table, rows]), n + len(rows)
        for spec_id, (table, n) in held.items():
            yield _packed(spec_id, table, n)

    return reduce_rows


def term_triangles(frame: DataFrame, models: Sequence[OLSModel]) -> DataFrame:
    """A few triangles for each model; models that share their regressors and rows share a scan."""
    alike: dict[tuple, list[OLSModel]] = {}
    for m in models:
        alike.setdefault((m.regressors, m.factors, m.where, m.derived), []).append(m)
    parts = []
    for (regressors, factors, where, derived), group in alike.items():
        base = frame.withColumns({name: F.expr(e) for name, e in derived}) if derived else frame
        if where:
            base = base.filter(F.expr(where))
        x = [(F.col(c).cast("string") if c in factors else _clean(F.col(c))).alias(f"x{i}") for i, c in enumerate(regressors, 1)]
        y = [_clean(F.col(m.outcome)).alias(f"y{i}") for i, m in enumerate(group)]
        rows = base.select(*x, *y).dropna(subset=[f"x{i}" for i in range(1, len(x) + 1)]) if x else base.select(*y)
        parts.append(rows.mapInPandas(_task_triangles(regressors, factors, [m.spec_id for m in group]), TRIANGLES))
    stacked = reduce(DataFrame.unionByName, parts).withColumn("_group", F.spark_partition_id() % MERGE_GROUPS)
    return stacked.groupBy("spec_id", "_group").applyInPandas(_merge, TRIANGLES)


def independent_columns(columns: np.ndarray) -> list[int]:
    """The columns, in order, that the ones kept before them do not explain."""
    kept, basis = [], np.zeros((len(columns), 0))
    for j, column in enumerate(columns.T):
        rest = column - basis @ (basis.T @ column)
        rest -= basis @ (basis.T @ rest)
        length = np.linalg.norm(rest)
        if length > ALIASED * np.linalg.norm(column):
            kept.append(j)
            basis = np.column_stack([basis, rest / length])
    return kept


def named_terms(present: Sequence[tuple[int, str]], model: OLSModel) -> tuple[list[tuple[int, str]], list[str]]:
    """The terms of a fit, without each factor's first level, and their names."""
    baseline = {k: min(level for other, level in present if other == k)
                for k, _ in present if k and model.regressors[k - 1] in model.factors}
    terms = [t for t in present if baseline.get(t[0]) != t[1]]
    return terms, ["(Intercept)" if k == 0 else model.regressors[k - 1] + level for k, level in terms]


def _solve(pdf: pd.DataFrame, models: dict[str, OLSModel]):
    """Term names and the fit of one model from its triangles."""
    model = models[pdf.spec_id.iloc[0]]
    table, n = merged_triangle(pdf)
    terms, names = named_terms(list(table.columns)[:-1], model)
    small = _triangle([table[[*terms, table.columns[-1]]]]).to_numpy()
    x, y = small[:, :-1], small[:, -1]
    kept = independent_columns(x)
    k = len(kept)
    q, r = np.linalg.qr(x[:, kept])
    b = np.linalg.solve(r, q.T @ y)
    rss = float(np.sum((y - x[:, kept] @ b) ** 2))
    # The first row belongs to the intercept; what is left of the outcome below it is its spread.
    tss = float(np.sum(y[1:] ** 2))
    if tss <= 1e-24 * float(y @ y):
        tss = 0.0
    dof = n - k
    beta = np.full(len(terms), np.nan)
    se = np.full(len(terms), np.nan)
    beta[kept] = b
    if dof > 0:
        se[kept] = np.sqrt(np.sum(np.linalg.inv(r) ** 2, axis=1) * rss / dof)
    return names, beta, se, n, k, rss, tss, dof


def _coef_solver(models: dict[str, OLSModel]):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        spec_id = pdf.spec_id.iloc[0]
        names, beta, se, n, k, rss, tss, dof = _solve(pdf, models)
        r2 = 1.0 - rss / tss if tss and tss > 0 else float("nan")
        out = []
        for i, name in enumerate(names):
            b, s = beta[i], se[i]
            ok = np.isfinite(b) and np.isfinite(s) and s > 0
            t = b / s if ok else float("nan")
            out.append((spec_id, name, None if not np.isfinite(b) else float(b),
                        None if not np.isfinite(s) else float(s), float(t) if ok else None,
                        t_two_sided_p(t, dof) if ok else None, n, None if math.isnan(r2) else r2, i))
        return pd.DataFrame(out, columns=[f.name for f in COEF_SCHEMA.fields])

    return solve


def _fit_solver(models: dict[str, OLSModel]):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        _, _, _, n, k, rss, tss, dof = _solve(pdf, models)
        vals = dict(spec_id=pdf.spec_id.iloc[0], n=n, k=k, r_squared=None, adj_r_squared=None, loglik=None,
                    aic=None, bic=None, f_statistic=None, rmse=None)
        if n > 0 and k > 0 and rss == rss:
            r2 = 1.0 - rss / tss if tss > 0 else float("nan")
            vals["r_squared"] = r2
            vals["adj_r_squared"] = 1.0 - (1.0 - r2) * (n - 1) / dof if dof > 0 else None
            if rss > 0:
                ll = -n / 2.0 * (math.log(2 * math.pi * rss / n) + 1.0)
                vals.update(loglik=ll, aic=-2 * ll + 2 * (k + 1), bic=-2 * ll + math.log(n) * (k + 1))
            if k > 1 and dof > 0 and rss > 0:
                vals["f_statistic"] = ((tss - rss) / (k - 1)) / (rss / dof)
            vals["rmse"] = math.sqrt(rss / n)
        return pd.DataFrame([vals], columns=[f.name for f in FIT_SCHEMA.fields])

    return solve


def ols(frame: DataFrame, models: Sequence[OLSModel]) -> DataFrame:
    """Coefficient rows: ``spec_id, term, estimate, std_error, t_value,
    p_value, n, r_squared``; aliased terms have null values."""
    by_id = {m.spec_id: m for m in models}
    return term_triangles(frame, models).groupBy("spec_id").applyInPandas(_coef_solver(by_id), COEF_SCHEMA)


def ols_fit_statistics(frame: DataFrame, models: Sequence[OLSModel]) -> DataFrame:
    """One row per model: n, k, R², adjusted R², log-likelihood, AIC, BIC, F, RMSE."""
    by_id = {m.spec_id: m for m in models}
    return term_triangles(frame, models).groupBy("spec_id").applyInPandas(_fit_solver(by_id), FIT_SCHEMA)

