"""MSE-optimal common bandwidth (``mserd``) for sharp RD, for many specs at once.

The selector follows Calonico, Cattaneo and Titiunik (2014) and the defaults
of their software: a pilot bandwidth ``g = 2.576 * min(sd, IQR/1.349) * M^(-1/5)``
(``M`` distinct running values), then three stages, each of the form
``((V_l + V_r) / ((B_r - B_l)^2 + R_l + R_r))^(1/(2o+3))``:

========  =========  ==============  ==================================
stage     order o    derivative v    bandwidth of the order o+1 fit
========  =========  ==============  ==================================
d         q + 1      q + 1           the side's whole range (no R term)
b         q          p + 1           d
h         p          0               b
========  =========  ==============  ==================================

``V`` comes from the order ``o`` fit at ``g`` and its nearest-neighbour
variance, ``B`` and ``R`` from the order ``o + 1`` fit. Every bandwidth is
capped at the longer side's range. Each stage is one pass of weighted power
sums over all specs together, followed by a per-spec solve on the sums.

With covariates, the outcome is first adjusted by the common covariate
coefficients of the order ``p`` fit at the pilot bandwidth, and the stages
run on the adjusted outcome.

Where many rows repeat a distance, a bandwidth can hold plenty of rows but too
few distinct distances to fit a curve. On request every bandwidth therefore
reaches at least the tenth distinct distance on both sides as soon as a fifth
of a side's rows are repeats.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limes.operators import rd
from limes.operators.neighbours import nn_residuals

PILOT_CONSTANT = 2.576  # triangular kernel


def _fit_sums(rows: DataFrame, bw: DataFrame, order: int, with_var: bool, prefix: str, n_specs: int) -> DataFrame:
    """Per (spec, side): rows inside ``bw``, and sums ``S_k = Σ w t^k``
    (k <= 2·order+1), ``T_k = Σ w t^k y`` (k <= order) and, with
    ``with_var``, ``V_k = Σ w² e² t^k`` (k <= 2·order), with ``t = (x-c)/bw``."""
    r = rows.join(rd._maybe_broadcast(bw, 2 * n_specs), ["spec_id", "side"])
    d = F.abs(F.col("x") - F.col("c"))
    r = r.filter(d < F.col("bw")).withColumns({
        "t": (F.col("x") - F.col("c")) / F.col("bw"),
        "w": F.lit(1.0) - d / F.col("bw"),
    })
    if with_var:
        r = nn_residuals(r, ["spec_id", "side"], "x", "y", "e", rd.MATCHES, n_keys=2 * n_specs)
    t, w = F.col("t"), F.col("w")
    pw = [F.lit(1.0)] + [F.pow(t, k) for k in range(1, 2 * order + 2)]
    aggs = [F.count(F.lit(1)).alias(f"{prefix}n")]
    aggs += [F.sum(w * pw[k]).alias(f"{prefix}S{k}") for k in range(2 * order + 2)]
    aggs += [F.sum(w * pw[k] * F.col("y")).alias(f"{prefix}T{k}") for k in range(order + 1)]
    if with_var:
        e2 = F.col("e") * F.col("e")
        aggs += [F.sum(w * w * e2 * pw[k]).alias(f"{prefix}V{k}") for k in range(2 * order + 1)]
    return r.groupBy("spec_id", "side").agg(*aggs)


def _stage(o_of_p, nu_of_p, scale: float):
    """Per-spec solve of one stage; ``o`` and ``nu`` depend on the spec's ``p``."""

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        recs = {r["side"]: r for r in pdf.to_dict("records")}
        spec = pdf["spec_id"].iloc[0]
        value = None
        try:
            if set(recs) == {"left", "right"}:
                parts = {}
                for side, r in recs.items():
                    p = int(r["p"])
                    o, nu = o_of_p(p), nu_of_p(p)
                    g = float(r["g"])
                    vS = [rd._get(r, f"vS{k}") for k in range(2 * o + 2)]
                    vV = [rd._get(r, f"vV{k}") for k in range(2 * o + 1)]
                    Gi = rd._inv(rd._hankel(vS, o + 1))
                    kS = [rd._get(r, f"kS{k}") for k in range(2 * o + 3)]
                    kT = np.array([rd._get(r, f"kT{k}") for k in range(o + 2)])
                    Gbi = rd._inv(rd._hankel(kS, o + 2))
                    if Gi is None or Gbi is None:
                        raise ValueError("singular")
                    var_t = Gi @ rd._hankel(vV, o + 1) @ Gi
                    bconst = float((Gi @ np.array([vS[i + o + 1] for i in range(o + 1)]))[nu])
                    V = (2 * nu + 1) * g * var_t[nu, nu]
                    hb = float(r["hb"])
                    beta = float((Gbi @ kT)[o + 1]) / hb ** (o + 1)
                    R = 0.0
                    if scale > 0:
                        kV = [rd._get(r, f"kV{k}") for k in range(2 * o + 3)]
                        var_b = (Gbi @ rd._hankel(kV, o + 2) @ Gbi)[o + 1, o + 1] / hb ** (2 * (o + 1))
                        R = scale * 2 * (o + 1 - nu) * 3 * bconst ** 2 * var_b
                    B = math.sqrt(2 * (o + 1 - nu)) * bconst * beta
                    parts[side] = (V, B, R, o)
                (vl, bl, rl, o), (vr, br, rr, _) = parts["left"], parts["right"]
                den = (br - bl) ** 2 + rl + rr
                if den > 0 and vl + vr > 0:
                    value = min(((vl + vr) / den) ** (1.0 / (2 * o + 3)), float(recs["left"]["bw_max"]))
                    value = max(value, float(recs["left"]["bw_min"]))
        except (ValueError, np.linalg.LinAlgError):
            value = None
        if value is not None and not (math.isfinite(value) and value > 0):
            value = None
        return pd.DataFrame({"spec_id": [spec], "bw": [value]})

    return solve


_BW_SCHEMA = T.StructType([T.StructField("spec_id", T.StringType()), T.StructField("bw", T.DoubleType())])


def _both_sides(df: DataFrame, col: str) -> DataFrame:
    """Spec rows -> (spec, side) rows carrying the same bandwidth on both sides."""
    return df.select("spec_id", F.explode(F.array(F.lit("left"), F.lit("right"))).alias("side"),
                     F.col(col).alias("bw"))


REPEATED_SHARE, LEAST_DISTINCT = 0.2, 10


def distinct_distances(obs: DataFrame) -> DataFrame:
    """Per spec: ``n`` rows, ``n_distinct`` distances and ``bw_min``, the least
    bandwidth that repeated distances allow (0 where few rows repeat one)."""
    seen = obs.groupBy("spec_id", "side", F.abs(F.col("x") - F.col("c")).alias("d")).agg(F.count(F.lit(1)).alias("n"))
    nearest = seen.withColumn("_rn", F.row_number().over(Window.partitionBy("spec_id", "side").orderBy("d"))) \
        .filter(F.col("_rn") <= LEAST_DISTINCT).groupBy("spec_id", "side").agg(F.max("d").alias("reach"))
    sides = seen.groupBy("spec_id", "side").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("m")) \
        .join(nearest, ["spec_id", "side"])
    repeated = F.max(1 - F.col("m") / F.col("n")) >= REPEATED_SHARE
    return sides.groupBy("spec_id").agg(F.sum("n").alias("n"), F.sum("m").alias("n_distinct"),
                                        F.when(repeated, F.max("reach") + 1e-8).otherwise(0.0).alias("bw_min"))


def bandwidth_table(frame: DataFrame, specs: Sequence[rd.RDSpec], x: str, sample_col: str | None = None) -> DataFrame:
    """The bandwidths that each spec would choose, repeated distances taken into account.

    One row per spec with ``n`` complete rows and ``n_distinct`` distances; a
    spec without rows, or whose selection fails, has null bandwidths.
    """
    plan = rd._Plan(frame, specs, x, sample_col)
    rows = distinct_distances(plan.obs).checkpoint()
    chosen = select_bandwidths(plan, [s.spec_id for s in specs], rows)
    out = plan.spec_table.join(rows, "spec_id", "left").join(chosen, "spec_id", "left")
    return out.select("spec_id", "outcome", F.col("c").alias("cutoff"), "p", F.col("ncov").alias("n_covariates"),
                      *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n", "n_distinct")], "h", "b",
                      F.coalesce("bw_status", F.lit("ok")).alias("status"))


def select_bandwidths(plan: "rd._Plan", spec_ids: Sequence[str], least: DataFrame | None = None) -> DataFrame:
    """``spec_id, h, b, bw_status`` for the given specs of ``plan``; ``least``
    may give each spec a ``bw_min`` that no bandwidth falls below."""
    spark = plan.spark
    n = len(spec_ids)
    ids = spark.createDataFrame([(s,) for s in spec_ids], "spec_id string")
    obs = plan.obs.join(F.broadcast(ids) if n <= rd.BROADCAST_SPECS else ids, "spec_id", "left_semi")

    q = F.percentile_approx("x", [0.25, 0.75], 10000)
    pilot = obs.groupBy("spec_id").agg(
        F.count(F.lit(1)).alias("N"), F.stddev_samp("x").alias("sd"), q.alias("_q"),
        F.min("x").alias("xmin"), F.max("x").alias("xmax"), F.countDistinct("x").alias("M"),
        F.first("c").alias("c"), F.first("p").alias("p"))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    bw_max = F.greatest(F.abs(F.col("c") - F.col("xmin")), F.abs(F.col("xmax") - F.col("c")))
    g = F.lit(PILOT_CONSTANT) * F.least(F.col("sd"), iqr / 1.349) * F.pow(F.col("M").cast("double"), -0.2)
    pilot = pilot.withColumn("bw_min", F.lit(0.0)) if least is None else pilot.join(least.select("spec_id", "bw_min"), "spec_id")
    pilot = pilot.select("spec_id", "p", bw_max.alias("bw_max"), "bw_min", F.greatest(F.least(g, bw_max), "bw_min").alias("g"),
                         (F.abs(F.col("c") - F.col("xmin")) + 1e-8).alias("range_l"),
                         (F.abs(F.col("xmax") - F.col("c")) + 1e-8).alias("range_r")).checkpoint(eager=True)

    rows = obs.select("spec_id", "side", "x", "c", "y", *[f"z{k}" for k in range(plan.K)])
    if plan.K > 0:
        # Adjust the outcome by the covariate coefficients at the pilot bandwidth.
        pil = pilot.select("spec_id", F.col("g").alias("h"), F.col("g").alias("b"))
        wrows = rd._with_weights(obs.join(F.broadcast(pil) if n <= rd.BROADCAST_SPECS else pil, "spec_id"))
        one = rd._pass_one(wrows, plan.P, plan.K)
        info = plan.spec_table.select("spec_id", "p", "ncov")
        gamma = one.join(info, "spec_id").groupBy("spec_id").applyInPandas(
            rd._solve_gamma(plan.K), "spec_id string, gamma array<double>")
        rows = rows.join(F.broadcast(gamma) if n <= rd.BROADCAST_SPECS else gamma, "spec_id", "left")
        adj = F.col("y")
        for k in range(plan.K):
            adj = adj - F.coalesce(F.element_at("gamma", k + 1), F.lit(0.0)) * F.col(f"z{k}")
        rows = rows.withColumn("y", adj).drop("gamma")
    rows = rows.select("spec_id", "side", "x", "c", "y").checkpoint(eager=True)

    P = plan.P
    side_info = pilot.select("spec_id", "p", "g", "bw_max", "bw_min", F.explode(F.array(
        F.struct(F.lit("left").alias("side"), F.col("range_l").alias("range")),
        F.struct(F.lit("right").alias("side"), F.col("range_r").alias("range")))).alias("_s")) \
        .select("spec_id", "p", "g", "bw_max", "bw_min", F.col("_s.side").alias("side"), F.col("_s.range").alias("range"))
    vfit = _fit_sums(rows, _both_sides(pilot, "g"), P + 2, True, "v", n).checkpoint(eager=True)

    def run_stage(bias_bw: DataFrame, bias_order: int, with_var: bool, o_of_p, nu_of_p, scale) -> DataFrame:
        kfit = _fit_sums(rows, bias_bw, bias_order, with_var, "k", n)
        joined = side_info.join(vfit, ["spec_id", "side"], "left").join(kfit, ["spec_id", "side"], "left") \
            .join(bias_bw.select("spec_id", "side", F.col("bw").alias("hb")), ["spec_id", "side"], "left")
        return joined.groupBy("spec_id").applyInPandas(_stage(o_of_p, nu_of_p, scale), _BW_SCHEMA) \
            .checkpoint(eager=True)

    ranges = side_info.select("spec_id", "side", F.col("range").alias("bw"))
    d = run_stage(ranges, P + 3, False, lambda p: p + 2, lambda p: p + 2, 0.0)
    b = run_stage(_both_sides(d.filter(F.col("bw").isNotNull()), "bw"), P + 2, True,
                  lambda p: p + 1, lambda p: p + 1, 1.0)
    h = run_stage(_both_sides(b.filter(F.col("bw").isNotNull()), "bw"), P + 1, True,
                  lambda p: p, lambda p: 0, 1.0)
    out = ids.join(h.select("spec_id", F.col("bw").alias("h")), "spec_id", "left") \
        .join(b.select("spec_id", F.col("bw").alias("b")), "spec_id", "left")
    ok = F.col("h").isNotNull() & F.col("b").isNotNull()
    return out.select("spec_id", F.when(ok, F.col("h")).alias("h"), F.when(ok, F.col("b")).alias("b"),
                      F.when(~ok, F.lit("bandwidth selection failed")).alias("bw_status"))
