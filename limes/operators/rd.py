"""Sharp regression discontinuity (RD) estimation as grouped Spark jobs.

A *spec* names one fit: outcome, sample, cutoff ``c``, polynomial order
``p``, bandwidths ``h`` (point estimate) and ``b`` (bias correction) and a
covariate list. Any number of specs run together: observation rows join a
broadcast spec table, and every quantity of every fit is a kernel-weighted
power sum per (spec, side), so 80 fits take the same number of passes as one
and no observation row reaches the driver. Only the per-spec sums (a few
hundred numbers) meet in a small ``applyInPandas`` solve.

Definitions (Calonico, Cattaneo and Titiunik 2014; Calonico, Cattaneo,
Farrell and Titiunik 2019):

* left is ``x < c``, right is ``x >= c``; triangular kernel
  ``w = max(0, 1 - |x - c| / h)``; rows must be complete on ``y``, ``x`` and
  the spec's covariates.
* each side fits ``y`` on ``1, (x-c), ..., (x-c)^p`` by weighted least
  squares; the estimate is the right intercept minus the left one.
* covariates get one coefficient vector for both sides, from the weighted
  regression of ``y`` on ``Z`` after the side's polynomial is partialled out
  of both; ``y - Z gamma`` then replaces ``y``. Collinear covariates are
  dropped in listed order.
* the bias-corrected estimate subtracts the order ``p + 1`` term estimated at
  bandwidth ``b``; the robust variance accounts for it.
* variances use nearest-neighbour residuals (at least 3 neighbours) of the
  rows within ``max(h, b)`` on each side.

Polynomials use ``t = (x - c) / max(h, b)``, which leaves intercepts and
their variances unchanged and keeps powers of metres out of the sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limes.functions.stats import normal_two_sided_p
from limes.operators.neighbours import nn_residuals

Z975 = 1.959963984540054
ALL = "__all__"
MATCHES = 3
# Spec tables up to this many rows are broadcast to the observation rows.
BROADCAST_SPECS = 100000


@dataclass(frozen=True)
class RDSpec:
    """One RD fit. ``h=None`` selects the MSE-optimal bandwidth from the data;
    ``b=None`` means ``b = h``. ``sample`` is a value of the sample column,
    or ``None`` for every row."""

    spec_id: str
    outcome: str
    cutoff: float = 0.0
    p: int = 1
    h: float | None = None
    b: float | None = None
    covariates: tuple[str, ...] = ()
    sample: str | None = None


RESULT_FIELDS = [
    ("spec_id", T.StringType()), ("outcome", T.StringType()), ("cutoff", T.DoubleType()),
    ("p", T.IntegerType()), ("h", T.DoubleType()), ("b", T.DoubleType()),
    ("n_left", T.LongType()), ("n_right", T.LongType()), ("n_eff_left", T.LongType()),
    ("n_eff_right", T.LongType()), ("estimate", T.DoubleType()), ("se", T.DoubleType()),
    ("p_value", T.DoubleType()), ("estimate_bc", T.DoubleType()), ("se_robust", T.DoubleType()),
    ("p_robust", T.DoubleType()), ("ci_low", T.DoubleType()), ("ci_high", T.DoubleType()),
    ("status", T.StringType()),
]
RESULT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RESULT_FIELDS])
RESULT_COLUMNS = [n for n, _ in RESULT_FIELDS]


def _maybe_broadcast(df: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(df) if n_rows <= BROADCAST_SPECS else df


def _clean(col: Column) -> Column:
    """Double with NaN turned into null, so comparisons behave as missing."""
    c = col.cast("double")
    return F.when(~F.isnan(c), c)


# --------------------------------------------------------------- observations
class _Plan:
    """Specs, their covariate layout and the complete observation rows."""

    def __init__(self, frame: DataFrame, specs: Sequence[RDSpec], x: str, sample_col: str | None):
        if not specs:
            raise ValueError("at least one spec is needed")
        ids = [s.spec_id for s in specs]
        if len(set(ids)) != len(ids):
            raise ValueError("spec ids must be unique")
        self.spark: SparkSession = frame.sparkSession
        self.specs = list(specs)
        self.covs = sorted({c for s in specs for c in s.covariates})
        self.cov_index = {c: i for i, c in enumerate(self.covs)}
        self.K = max(len(s.covariates) for s in specs)
        self.P = max(s.p for s in specs)
        self.n_specs = len(specs)
        self.spec_table = self._spec_table()
        self.obs = self._observations(frame, x, sample_col)

    def _spec_table(self) -> DataFrame:
        schema = T.StructType([
            T.StructField("spec_id", T.StringType()), T.StructField("outcome", T.StringType()),
            T.StructField("sample_key", T.StringType()), T.StructField("c", T.DoubleType()),
            T.StructField("p", T.IntegerType()), T.StructField("h_fixed", T.DoubleType()),
            T.StructField("b_fixed", T.DoubleType()), T.StructField("ncov", T.IntegerType()),
            T.StructField("cov_idx", T.ArrayType(T.IntegerType())),
        ])
        rows = []
        for s in self.specs:
            h = None if s.h is None else float(s.h)
            b = None if h is None else float(s.b if s.b is not None else s.h)
            rows.append((s.spec_id, s.outcome, ALL if s.sample is None else str(s.sample), float(s.cutoff),
                         int(s.p), h, b, len(s.covariates), [self.cov_index[c] for c in s.covariates]))
        return self.spark.createDataFrame(rows, schema)

    def _observations(self, frame: DataFrame, x: str, sample_col: str | None) -> DataFrame:
        outcomes = sorted({s.outcome for s in self.specs})
        sample = F.col(sample_col).cast("string") if sample_col else F.lit(None).cast("string")
        base = frame.select(
            _clean(F.col(x)).alias("x"), sample.alias("_sample"),
            F.array(*[_clean(F.col(c)) for c in self.covs]).alias("_covs") if self.covs
            else F.array().cast("array<double>").alias("_covs"),
            F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), _clean(F.col(o)).alias("y"))
                                for o in outcomes])).alias("_o"),
        )
        base = base.select("x", "_covs", F.col("_o.outcome").alias("outcome"), F.col("_o.y").alias("y"),
                           F.explode(F.array(F.lit(ALL), F.col("_sample"))).alias("sample_key"))
        base = base.filter(F.col("sample_key").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull())
        j = base.join(_maybe_broadcast(self.spec_table, self.n_specs), ["outcome", "sample_key"])
        z = {f"z{k}": F.when(F.col("ncov") > k, F.element_at("_covs", F.element_at("cov_idx", k + 1) + 1))
             for k in range(self.K)}
        j = j.withColumns(z)
        complete = reduce(lambda a, b: a & b,
                          [(F.col("ncov") <= k) | F.col(f"z{k}").isNotNull() for k in range(self.K)], F.lit(True))
        j = j.filter(complete).withColumns({f"z{k}": F.coalesce(F.col(f"z{k}"), F.lit(0.0)) for k in range(self.K)})
        side = F.when(F.col("x") < F.col("c"), F.lit("left")).otherwise(F.lit("right"))
        return j.select("spec_id", side.alias("side"), "x", "y", "c", "p", "h_fixed", "b_fixed",
                        *[f"z{k}" for k in range(self.K)])


# ------------------------------------------------------------- linear algebra
def _hankel(sums: Sequence[float], n: int) -> np.ndarray:
    return np.array([[sums[i + j] for j in range(n)] for i in range(n)], dtype=float)


def _inv(m: np.ndarray) -> np.ndarray | None:
    if m.size == 0 or not np.all(np.isfinite(m)):
        return None
    scale = np.sqrt(np.abs(np.diag(m)))
    if np.any(scale == 0):
        return None
    ms = m / np.outer(scale, scale)
    if np.linalg.cond(ms) > 1e12:
        return None
    return np.linalg.inv(ms) / np.outer(scale, scale)


def _keep_independent(m: np.ndarray, tol: float = 1e-8) -> list[int]:
    """Columns of a Gram matrix kept in listed order: a column is dropped when
    its part not explained by the kept ones has relative variance <= tol."""
    kept: list[int] = []
    for j in range(m.shape[0]):
        d = m[j, j]
        if not (d > 0) or not math.isfinite(d):
            continue
        if kept:
            a = m[np.ix_(kept, kept)]
            v = m[np.ix_(kept, [j])]
            r = d - float(v.T @ np.linalg.solve(a, v))
        else:
            r = d
        if r > tol * d:
            kept.append(j)
    return kept


def _get(row, name: str, default: float = 0.0) -> float:
    v = row.get(name)
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return default
    return float(v)


# ---------------------------------------------------------------- pass one
def _with_weights(rows: DataFrame) -> DataFrame:
    d = F.abs(F.col("x") - F.col("c"))
    s = F.greatest("h", "b")
    return rows.withColumns({
        "t": (F.col("x") - F.col("c")) / s,
        "wh": F.when(d < F.col("h"), F.lit(1.0) - d / F.col("h")).otherwise(F.lit(0.0)),
        "wb": F.when(d < F.col("b"), F.lit(1.0) - d / F.col("b")).otherwise(F.lit(0.0)),
        "inside": d < s,
    })


# Aggregates per grouped pass: wider ones exceed the size of one generated
# method and run without code generation.
AGG_CHUNK = 64


def grouped_sums(rows: DataFrame, keys: Sequence[str], aggs: Sequence[Column], chunk: int = AGG_CHUNK) -> DataFrame:
    """``rows.groupBy(keys).agg(aggs)``, split into passes of at most
    ``chunk`` aggregates joined on the keys (the results are one row per key)."""
    keys = list(keys)
    parts = [rows.groupBy(*keys).agg(*aggs[i:i + chunk]) for i in range(0, len(aggs), chunk)]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, keys)
    return out


def _pass_one(rows: DataFrame, P: int, K: int) -> DataFrame:
    """Counts and weighted power sums per (spec, side) for the point
    estimates, the bias correction and the covariate coefficients."""
    Q = P + 1
    t, wh, wb, y = F.col("t"), F.col("wh"), F.col("wb"), F.col("y")
    pw = [F.lit(1.0)] + [F.pow(t, k) for k in range(1, 2 * Q + 2)]
    z = [F.col(f"z{k}") for k in range(K)]
    aggs = [F.count(F.lit(1)).alias("n_all"),
            F.count(F.when(wh > 0, 1)).alias("n_eff_h"),
            F.count(F.when(wb > 0, 1)).alias("n_eff_b"),
            F.count(F.when(F.col("inside"), 1)).alias("n_inside")]
    aggs += [F.sum(wh * pw[k]).alias(f"Sh{k}") for k in range(2 * P + 2)]
    aggs += [F.sum(wb * pw[k]).alias(f"Sb{k}") for k in range(2 * Q + 1)]
    aggs += [F.sum(wh * pw[k] * y).alias(f"Thy{k}") for k in range(P + 1)]
    aggs += [F.sum(wb * pw[k] * y).alias(f"Tby{k}") for k in range(Q + 1)]
    for j in range(K):
        aggs += [F.sum(wh * pw[k] * z[j]).alias(f"Thz{k}_{j}") for k in range(P + 1)]
        aggs += [F.sum(wb * pw[k] * z[j]).alias(f"Tbz{k}_{j}") for k in range(Q + 1)]
        aggs += [F.sum(wh * z[i] * z[j]).alias(f"Zz{i}_{j}") for i in range(j + 1)]
        aggs.append(F.sum(wh * z[j] * y).alias(f"Zy{j}"))
    return grouped_sums(rows, ["spec_id", "side"], aggs)


def _side_matrices(row, p: int, ncov: int):
    Gp = _hankel([_get(row, f"Sh{k}") for k in range(2 * p + 1)], p + 1)
    Thz = np.array([[_get(row, f"Thz{k}_{j}") for j in range(ncov)] for k in range(p + 1)]).reshape(p + 1, ncov)
    Thy = np.array([_get(row, f"Thy{k}") for k in range(p + 1)])
    Zz = np.zeros((ncov, ncov))
    for j in range(ncov):
        for i in range(j + 1):
            Zz[i, j] = Zz[j, i] = _get(row, f"Zz{i}_{j}")
    Zy = np.array([_get(row, f"Zy{j}") for j in range(ncov)])
    return Gp, Thz, Thy, Zz, Zy


def _solve_gamma(K: int):
    """Per spec: the common covariate coefficients (zeros for dropped ones)."""

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf.to_dict("records")
        spec, p, ncov = rows[0]["spec_id"], int(rows[0]["p"]), int(rows[0]["ncov"])
        gamma = [0.0] * K
        status = None
        if ncov > 0:
            M = np.zeros((ncov, ncov))
            My = np.zeros(ncov)
            for r in rows:
                Gp, Thz, Thy, Zz, Zy = _side_matrices(r, p, ncov)
                Gi = _inv(Gp)
                if Gi is None:
                    status = "singular design"
                    break
                M += Zz - Thz.T @ Gi @ Thz
                My += Zy - Thz.T @ Gi @ Thy
            if status is None and len(rows) == 2:
                kept = _keep_independent(M)
                if kept:
                    g = np.linalg.solve(M[np.ix_(kept, kept)], My[kept])
                    for i, j in enumerate(kept):
                        gamma[j] = float(g[i])
        return pd.DataFrame({"spec_id": [spec], "gamma": [gamma]})

    return solve


# ---------------------------------------------------------------- pass two
def _pass_two(rows: DataFrame, gamma: DataFrame, P: int, K: int, n_specs: int) -> DataFrame:
    """Nearest-neighbour residuals of ``y - Z gamma`` inside ``max(h, b)`` and
    the power sums of the conventional and robust variances."""
    Q = P + 1
    r = rows.filter("inside").join(_maybe_broadcast(gamma, n_specs), "spec_id")
    adj = reduce(lambda a, k: a - F.element_at("gamma", k + 1) * F.col(f"z{k}"), range(K), F.col("y"))
    r = r.withColumn("D", adj)
    r = nn_residuals(r, ["spec_id", "side"], "x", "D", "e", MATCHES, n_keys=2 * n_specs)
    t, wh, wb, e2 = F.col("t"), F.col("wh"), F.col("wb"), F.col("e") * F.col("e")
    pw = [F.lit(1.0)] + [F.pow(t, k) for k in range(1, 2 * Q + 1)]
    aggs = [F.sum(e2 * wh * wh * pw[k]).alias(f"A{k}") for k in range(2 * P + 1)]
    aggs += [F.sum(e2 * wh * wb * pw[k]).alias(f"B{k}") for k in range(P + Q + 1)]
    aggs += [F.sum(e2 * wb * wb * pw[k]).alias(f"C{k}") for k in range(2 * Q + 1)]
    return r.groupBy("spec_id", "side").agg(*aggs)


def _solve_effects(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per spec: point, bias-corrected and robust results from both sides' sums."""
    rows = {r["side"]: r for r in pdf.to_dict("records")}
    first = next(iter(rows.values()))
    p, ncov = int(first["p"]), int(first["ncov"])
    q = p + 1
    out = {n: None for n in RESULT_COLUMNS}
    out.update(spec_id=first["spec_id"], outcome=first["outcome"], cutoff=float(first["c"]), p=p,
               h=first["h"], b=first["b"])
    left, right = rows.get("left", {}), rows.get("right", {})
    out.update(n_left=int(_get(left, "n_all")), n_right=int(_get(right, "n_all")),
               n_eff_left=int(_get(left, "n_eff_h")), n_eff_right=int(_get(right, "n_eff_h")))

    def finish(status):
        out["status"] = status
        return pd.DataFrame([out], columns=RESULT_COLUMNS)

    if first["h"] is None or (isinstance(first["h"], float) and math.isnan(first["h"])):
        return finish(first.get("bw_status") or "no bandwidth")
    if set(rows) != {"left", "right"}:
        return finish("empty side")
    for r in rows.values():
        if _get(r, "n_eff_h") < p + 1:
            return finish("too few effective rows")
    # The conventional estimate needs p + 1 rows a side; the correction, one order up, one more.
    corrected = all(_get(r, "n_eff_b") >= q + 1 for r in rows.values())
    gamma = np.array(list(first["gamma"])[:ncov], dtype=float) if ncov else np.zeros(0)
    res = {}
    for side, r in rows.items():
        Gp = _hankel([_get(r, f"Sh{k}") for k in range(2 * p + 1)], p + 1)
        Gq = _hankel([_get(r, f"Sb{k}") for k in range(2 * q + 1)], q + 1)
        Gpi, Gqi = _inv(Gp), _inv(Gq) if corrected else None
        if Gpi is None:
            return finish("singular design")
        corrected = Gqi is not None
        if not corrected:
            Gqi = np.zeros_like(Gq)
        Th = np.array([_get(r, f"Thy{k}") - sum(gamma[j] * _get(r, f"Thz{k}_{j}") for j in range(ncov))
                       for k in range(p + 1)])
        Tb = np.array([_get(r, f"Tby{k}") - sum(gamma[j] * _get(r, f"Tbz{k}_{j}") for j in range(ncov))
                       for k in range(q + 1)])
        beta_p = Gpi @ Th
        beta_q = Gqi @ Tb
        L = np.array([_get(r, f"Sh{k + p + 1}") for k in range(p + 1)])
        beta_bc = beta_p - Gpi @ L * beta_q[p + 1]
        g = Gqi[p + 1, :]
        A = [_get(r, f"A{k}") for k in range(2 * p + 1)]
        B = [_get(r, f"B{k}") for k in range(p + q + 1)]
        C = [_get(r, f"C{k}") for k in range(2 * q + 1)]
        s_cl = _hankel(A, p + 1)
        gB = np.array([sum(g[k] * B[i + k] for k in range(q + 1)) for i in range(p + 1)])
        gCg = sum(g[k] * g[m] * C[k + m] for k in range(q + 1) for m in range(q + 1))
        s_rb = s_cl - np.outer(gB, L) - np.outer(L, gB) + np.outer(L, L) * gCg
        v_cl = (Gpi @ s_cl @ Gpi)[0, 0]
        v_rb = (Gpi @ s_rb @ Gpi)[0, 0]
        res[side] = (beta_p[0], beta_bc[0], v_cl, v_rb)
    est = res["right"][0] - res["left"][0]
    est_bc = res["right"][1] - res["left"][1]
    v_cl = res["right"][2] + res["left"][2]
    v_rb = res["right"][3] + res["left"][3]
    se = math.sqrt(v_cl) if v_cl >= 0 else float("nan")
    se_rb = math.sqrt(v_rb) if v_rb >= 0 else float("nan")
    out.update(estimate=est, se=se, p_value=normal_two_sided_p(est / se) if se > 0 else None)
    if not corrected:
        return finish("no bias correction")
    out.update(estimate_bc=est_bc, se_robust=se_rb,
               p_robust=normal_two_sided_p(est_bc / se_rb) if se_rb > 0 else None,
               ci_low=est_bc - Z975 * se_rb, ci_high=est_bc + Z975 * se_rb)
    return finish("ok")


# ------------------------------------------------------------ entry points
def _estimate_with_bandwidths(plan: _Plan, bw: DataFrame) -> DataFrame:
    """``bw``: one row per spec with ``h``, ``b`` (null when selection failed)
    and ``bw_status``."""
    rows = plan.obs.join(_maybe_broadcast(bw, plan.n_specs), "spec_id")
    rows = _with_weights(rows.filter(F.col("h").isNotNull()))
    one = _pass_one(rows, plan.P, plan.K)
    info = plan.spec_table.select("spec_id", "outcome", "c", "p", "ncov").join(bw, "spec_id")
    # The per-(spec, side) sums and the covariate coefficients feed several
    # later steps; writing them once (a few rows per spec) keeps those steps
    # from recomputing the observation passes.
    one_info = one.join(F.broadcast(info) if plan.n_specs <= BROADCAST_SPECS else info, "spec_id") \
        .checkpoint(eager=True)
    gamma_schema = T.StructType([T.StructField("spec_id", T.StringType()),
                                 T.StructField("gamma", T.ArrayType(T.DoubleType()))])
    gamma = one_info.groupBy("spec_id").applyInPandas(_solve_gamma(plan.K), gamma_schema).checkpoint(eager=True)
    two = _pass_two(rows, gamma, plan.P, plan.K, plan.n_specs)
    sums = one_info.join(two, ["spec_id", "side"], "left").join(gamma, "spec_id", "left")
    # Specs without any complete row still get a result row.
    missing = info.join(one_info.select("spec_id").distinct(), "spec_id", "left_anti") \
        .withColumn("side", F.lit("left")).withColumn("gamma", F.array().cast("array<double>"))
    sums = sums.unionByName(missing, allowMissingColumns=True)
    return sums.groupBy("spec_id").applyInPandas(_solve_effects, RESULT_SCHEMA)


def rd_estimate(frame: DataFrame, specs: Sequence[RDSpec], x: str, sample_col: str | None = None) -> DataFrame:
    """Run every spec over ``frame`` and return one result row per spec.

    ``x`` is the running variable column; outcome and covariate names in the
    specs are columns of ``frame``; ``sample_col`` holds the values that
    ``RDSpec.sample`` selects. Specs with ``h=None`` get the MSE-optimal
    common bandwidth (``mserd``) first, in passes shared by all of them.
    """
    from limes.operators.bandwidth import select_bandwidths

    plan = _Plan(frame, specs, x, sample_col)
    fixed = plan.spec_table.filter(F.col("h_fixed").isNotNull()).select(
        "spec_id", F.col("h_fixed").alias("h"), F.col("b_fixed").alias("b"),
        F.lit(None).cast("string").alias("bw_status"))
    auto_specs = [s for s in specs if s.h is None]
    if auto_specs:
        bw = fixed.unionByName(select_bandwidths(plan, [s.spec_id for s in auto_specs]))
    else:
        bw = fixed
    return _estimate_with_bandwidths(plan, bw).select(*RESULT_COLUMNS)

