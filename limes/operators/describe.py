"""Descriptive tables: balance, shares with a total row, crosstabs, frequency
tables, differences in means, kernel densities and RD plot tables.

All are grouped aggregates over the rows; where a statistic needs an order
(quantiles, consecutive differences), the order is computed in bounded
pieces so that no group is gathered into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limes.functions.stats import normal_p, one_decimal
from limes.operators.relational import with_totals


def _clean(c: Column) -> Column:
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


# ------------------------------------------------------------------ balance
def balance(frame: DataFrame, variables: Sequence[str], group: str) -> DataFrame:
    """Mean, sample SD, min, max and count of non-null values for each
    variable and non-null group; SD is null with fewer than two values."""
    long = frame.filter(F.col(group).isNotNull()).select(
        F.col(group).alias("groups"),
        F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), _clean(F.col(v)).alias("value"))
                            for v in variables])).alias("_v"))
    return long.groupBy(F.col("_v.variable").alias("variable"), "groups").agg(
        F.avg("_v.value").alias("mean"), F.stddev_samp("_v.value").alias("sd"),
        F.min("_v.value").alias("min"), F.max("_v.value").alias("max"),
        F.count("_v.value").alias("n"))


# ------------------------------------------------------------ shares, totals
def totals_with_shares(rows: DataFrame, key: str, counts: dict[str, Column], shares: dict[str, str]) -> DataFrame:
    """Per-key sums plus a grand-total row (``is_total``), with each share the
    percent of the total (100 on the total row).

    ``rollup`` computes both levels in one aggregate; ``grouping`` tells the
    total row from a group whose key is null. The total is attached to the
    (few) aggregated rows by a window over them.
    """
    agg = rows.rollup(key).agg(*[c.alias(n) for n, c in counts.items()],
                               F.grouping(key).cast("boolean").alias("is_total"))
    w = Window.partitionBy(F.lit(1))
    out = agg
    for share, of in shares.items():
        total = F.max(F.when(F.col("is_total"), F.col(of))).over(w)
        out = out.withColumn(share, F.try_divide(F.col(of).cast("double") * 100.0, total.cast("double")))
    return out


def crosstab_percent(rows: DataFrame, by: str, status: str) -> DataFrame:
    """Counts per (by, status), the percent of each ``by`` group and a
    ``n (p%)`` cell with the percent rounded half-even to one decimal."""
    counts = rows.groupBy(by, status).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(by)
    pct = F.col("n") * 100.0 / F.sum("n").over(w)
    out = counts.withColumn("pct", pct)
    return out.withColumn("cell", F.concat(F.col("n").cast("string"), F.lit(" ("), one_decimal(F.col("pct")),
                                           F.lit("%)")))


def frequency(rows: DataFrame, col: str) -> DataFrame:
    """Rows per value (null its own value), most frequent first, then by value with nulls last."""
    return rows.groupBy(col).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc_nulls_last(col))


def difference_in_means(rows: DataFrame, by: str, group: str, y: str, treated: str, control: str) -> DataFrame:
    """Per ``by`` value: control and treated means, their difference and its
    classical pooled-variance standard error (the slope of ``y`` on a
    treated dummy), and the number of rows used."""
    r = rows.select(by, F.col(group).alias("_g"), _clean(F.col(y)).alias("_y")) \
        .filter(F.col("_y").isNotNull() & F.col("_g").isNotNull())
    is_t, is_c = F.col("_g") == treated, F.col("_g") == control
    a = r.groupBy(by).agg(
        F.avg(F.when(is_c, F.col("_y"))).alias("mean_control"),
        F.avg(F.when(is_t, F.col("_y"))).alias("mean_treated"),
        F.count(F.when(is_c, 1)).alias("_n0"), F.count(F.when(is_t, 1)).alias("_n1"),
        F.var_samp(F.when(is_c, F.col("_y"))).alias("_v0"), F.var_samp(F.when(is_t, F.col("_y"))).alias("_v1"),
        F.count(F.when(is_c | is_t, 1)).alias("n"))
    n0, n1 = F.col("_n0"), F.col("_n1")
    pooled = (F.coalesce((n0 - 1) * F.col("_v0"), F.lit(0.0)) + F.coalesce((n1 - 1) * F.col("_v1"), F.lit(0.0))) \
        / (n0 + n1 - 2)
    se = F.when((n0 > 0) & (n1 > 0) & (n0 + n1 > 2), F.sqrt(pooled * (F.lit(1.0) / n0 + F.lit(1.0) / n1)))
    return a.select(by, "mean_control", "mean_treated",
                    (F.col("mean_treated") - F.col("mean_control")).alias("difference"), se.alias("std_error"), "n")


# --------------------------------------------------------- exact quantiles
def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    margin: float = 0.002, accuracy: int = 100000) -> DataFrame:
    """Quantiles with linear interpolation between order statistics
    (position ``(n-1)p``), per key, without sorting a whole group in one task.

    An approximate quantile sketch brackets each target position; rows below
    the bracket are only counted, and the few distinct values inside it are
    ranked exactly. When a bracket misses its target (tiny groups), that
    probability falls back to the whole range of the group.
    Returns ``keys..., q0, q1, ...`` in the order of ``probs``.
    """
    keys = list(keys)
    v = F.col(value)
    r = rows.select(*keys, _clean(v).alias("_v")).filter(F.col("_v").isNotNull())
    lo = [max(0.0, p - margin) for p in probs]
    hi = [min(1.0, p + margin) for p in probs]
    stats = r.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
                                 F.percentile_approx("_v", lo + hi, accuracy).alias("_b"))
    m = len(probs)
    targets = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(p)
        targets.append(F.struct(F.lit(i).alias("qi"), F.lit(p).alias("p"), pos.alias("pos"),
                                F.col("_b")[i].alias("lo"), F.col("_b")[m + i].alias("hi")))
    tgt = stats.select(*keys, "_n", "_min", "_max", F.explode(F.array(*targets)).alias("_t")) \
        .select(*keys, "_n", "_min", "_max", "_t.*")

    def attempt(tg: DataFrame) -> DataFrame:
        j = r.join(F.broadcast(tg), keys)
        below = j.groupBy(*keys, "qi").agg(F.count(F.when(F.col("_v") < F.col("lo"), 1)).alias("_below"))
        inside = j.filter((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi"))) \
            .groupBy(*keys, "qi", "_v").agg(F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy(*keys, "qi").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        inside = inside.withColumn("_cum", F.sum("_c").over(w))
        x = inside.join(below, [*keys, "qi"]).join(tg.select(*keys, "qi", "pos", "_n"), [*keys, "qi"])
        # Rank (0-based) of the first and last copy of each distinct value.
        x = x.withColumns({"_first": F.col("_below") + F.col("_cum") - F.col("_c"),
                           "_last": F.col("_below") + F.col("_cum") - 1})
        k0 = F.floor("pos")
        k1 = F.least(k0 + 1, F.col("_n") - 1)
        pick = x.groupBy(*keys, "qi").agg(
            F.min(F.when((F.col("_first") <= k0) & (F.col("_last") >= k0), F.col("_v"))).alias("_a"),
            F.min(F.when((F.col("_first") <= k1) & (F.col("_last") >= k1), F.col("_v"))).alias("_b2"),
            F.first("pos").alias("pos"))
        frac = F.col("pos") - F.floor("pos")
        return pick.select(*keys, "qi", (F.col("_a") + (F.col("_b2") - F.col("_a")) * frac).alias("q"),
                           (F.col("_a").isNotNull() & F.col("_b2").isNotNull()).alias("_ok"))

    first = attempt(tgt).checkpoint(eager=True)
    ok = first.filter("_ok").select(*keys, "qi", "q")
    retry = tgt.join(ok.select(*keys, "qi"), [*keys, "qi"], "left_anti") \
        .withColumns({"lo": F.col("_min"), "hi": F.col("_max")})
    again = attempt(retry).select(*keys, "qi", "q")
    allq = ok.unionByName(again)
    return allq.groupBy(*keys).pivot("qi", list(range(m))).agg(F.first("q")) \
        .withColumnsRenamed({str(i): f"q{i}" for i in range(m)})


# ------------------------------------------------------------------ density
def kernel_density(rows: DataFrame, group: str, value: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density per group on one grid of ``points`` evenly
    spaced values from the smallest to the largest value of all groups.

    Bandwidth ``0.9 * min(sd, IQR/1.34) * n^(-1/5)`` per group. The sum over
    rows is exact: each row only visits grid points within 40 bandwidths,
    beyond which the Gaussian kernel is below the smallest double.
    """
    r = rows.select(F.col(group).alias("groups"), _clean(F.col(value)).alias("_y")) \
        .filter(F.col("_y").isNotNull() & F.col("groups").isNotNull())
    q = exact_quantiles(r, ["groups"], "_y", [0.25, 0.75])
    g = r.groupBy("groups").agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_y").alias("_sd")).join(q, "groups")
    bw = F.lit(0.9) * F.least(F.col("_sd"), (F.col("q1") - F.col("q0")) / 1.34) * F.pow(F.col("_n").cast("double"), -0.2)
    g = g.select("groups", "_n", bw.alias("_bw"))
    rng = r.agg(F.min("_y").alias("_lo"), F.max("_y").alias("_hi"))
    grid = with_totals(g, rng).withColumn("_step", (F.col("_hi") - F.col("_lo")) / (points - 1))
    j = r.join(F.broadcast(grid), "groups").filter(F.col("_bw") > 0)
    reach = F.lit(40.0) * F.col("_bw")
    i0 = F.greatest(F.lit(0), F.ceil((F.col("_y") - reach - F.col("_lo")) / F.col("_step")).cast("int"))
    i1 = F.least(F.lit(points - 1), F.floor((F.col("_y") + reach - F.col("_lo")) / F.col("_step")).cast("int"))
    same = F.col("_step") == 0
    j = j.withColumn("point", F.explode(F.when(same, F.sequence(F.lit(0), F.lit(points - 1)))
                                        .otherwise(F.sequence(i0, F.greatest(i0, i1)))))
    j = j.filter(F.col("point") <= F.lit(points - 1))
    yv = F.col("_lo") + F.col("point") * F.col("_step")
    u = (yv - F.col("_y")) / F.col("_bw")
    kern = F.exp(-0.5 * u * u) / F.lit(math.sqrt(2 * math.pi))
    sums = j.groupBy("groups", "point").agg(F.sum(kern).alias("_k"))
    full = grid.select("groups", "_n", "_bw", "_lo", "_step",
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = full.join(sums, ["groups", "point"], "left")
    dens = F.when(F.col("_bw") > 0, F.coalesce(F.col("_k"), F.lit(0.0)) / (F.col("_n") * F.col("_bw")))
    return out.select("groups", F.col("point").cast("int").alias("point"),
                      (F.col("_lo") + F.col("point") * F.col("_step")).alias("y"), dens.alias("density"))


# ----------------------------------------------------------------- RD plots
def _sides(rows: DataFrame, by: str, x: str, y: str, cutoff: float) -> DataFrame:
    r = rows.select(F.col(by).alias(by), _clean(F.col(x)).alias("_x"), _clean(F.col(y)).alias("_y")) \
        .filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    return r.withColumn("side", F.when(F.col("_x") < F.lit(cutoff), F.lit("left")).otherwise(F.lit("right")))


def binned_scatter(rows: DataFrame, by: str, x: str, y: str, cutoff: float, nbins: int | None = 50,
                   bins_col: str | None = None) -> DataFrame:
    """Evenly spaced bins on each side of the cutoff: ``[min, c)`` on the left
    and ``[c, max]`` on the right, the maximum falling in the last bin. One
    row per non-empty bin with its midpoint, mean x, mean y and count.

    The bin count is ``nbins`` or, with ``bins_col``, a per-(by, side)
    column of the rows."""
    r = _sides(rows, by, x, y, cutoff) if bins_col is None else rows
    ext = r.groupBy(by, "side").agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    r = r.join(ext, [by, "side"])
    nb = F.lit(nbins) if bins_col is None else F.col(bins_col)
    lo = F.when(F.col("side") == "left", F.col("_min")).otherwise(F.lit(cutoff))
    hi = F.when(F.col("side") == "left", F.lit(cutoff)).otherwise(F.col("_max"))
    width = (hi - lo) / nb
    raw = F.when(width > 0, F.floor((F.col("_x") - lo) / width).cast("int") + 1).otherwise(F.lit(1))
    b = F.greatest(F.lit(1), F.least(nb, raw))
    r = r.withColumns({"bin": b, "_lo": lo, "_w": width})
    return r.groupBy(by, "side", "bin").agg(
        (F.first("_lo") + (F.col("bin") - 0.5) * F.first("_w")).alias("mid"),
        F.avg("_x").alias("mean_x"), F.avg("_y").alias("mean_y"), F.count(F.lit(1)).alias("n"))


def with_previous(rows: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], buckets: int = 64) -> DataFrame:
    """Add ``prev_<col>``: the value of ``col`` on the previous row by ``order``
    within ``keys``.

    Rows are ordered inside quantile buckets; the first row of a bucket takes
    the last row of the nearest earlier non-empty bucket from a window over
    one row per bucket, so no window spans a whole key.
    """
    keys = list(keys)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = rows.groupBy(*keys).agg(F.percentile_approx(order, probs, 10000).alias("_bounds"))
    r = rows.join(bounds, keys).withColumn("_bucket", F.size(F.filter("_bounds", lambda v: v < F.col(order)))) \
        .drop("_bounds")
    # Ties on ``order`` are broken by the carried values themselves, so a
    # recomputed task gives the same answer; rows equal in all of them are
    # interchangeable.
    w = Window.partitionBy(*keys, "_bucket").orderBy(order, *cols)
    r = r.withColumns({f"prev_{c}": F.lag(c).over(w) for c in cols}).withColumn("_rn", F.row_number().over(w))
    wl = Window.partitionBy(*keys, "_bucket").orderBy(F.desc(order), *[F.desc(c) for c in cols])
    last = r.withColumn("_rl", F.row_number().over(wl)).filter(F.col("_rl") == 1) \
        .select(*keys, "_bucket", *[F.col(c).alias(f"_last_{c}") for c in cols])
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    last = last.select(*keys, "_bucket", *[F.lag(f"_last_{c}").over(wb).alias(f"_carry_{c}") for c in cols])
    r = r.join(last, [*keys, "_bucket"], "left")
    r = r.withColumns({f"prev_{c}": F.when(F.col("_rn") == 1, F.col(f"_carry_{c}")).otherwise(F.col(f"prev_{c}"))
                       for c in cols})
    return r.drop("_bucket", "_rn", *[f"_carry_{c}" for c in cols])


def auto_bin_counts(rows: DataFrame, by: str, x: str, y: str, cutoff: float) -> DataFrame:
    """Data-driven evenly spaced bin count per side, mimicking the variance
    of the outcome: ``ceil(var(y) / V * n / ln(n)^2)`` with
    ``V = Σ Δx·Δy² / (2·range)`` over consecutive rows of the side sorted by
    x, and ``n`` the rows of both sides."""
    r = _sides(rows, by, x, y, cutoff)
    p = with_previous(r, [by, "side"], "_x", ["_x", "_y"])
    contrib = (F.col("_x") - F.col("prev__x")) * F.pow(F.col("_y") - F.col("prev__y"), 2)
    s = p.groupBy(by, "side").agg(F.sum(contrib).alias("_sv"), F.var_samp("_y").alias("_var"),
                                  F.min("_x").alias("_min"), F.max("_x").alias("_max"),
                                  F.count(F.lit(1)).alias("_ns"))
    w = Window.partitionBy(by)
    s = s.withColumn("_n", F.sum("_ns").over(w))
    rng = F.when(F.col("side") == "left", F.lit(cutoff) - F.col("_min")).otherwise(F.col("_max") - F.lit(cutoff))
    v = F.col("_sv") / (2 * rng)
    n = F.col("_n").cast("double")
    j = F.ceil(F.col("_var") / v * n / F.pow(F.log(n), 2))
    return s.select(by, "side", F.when((v > 0) & (n > 1), F.greatest(F.lit(1), j.cast("int"))).alias("nbins"))


def binned_scatter_auto(rows: DataFrame, by: str, x: str, y: str, cutoff: float) -> DataFrame:
    counts = auto_bin_counts(rows, by, x, y, cutoff)
    r = _sides(rows, by, x, y, cutoff).join(counts, [by, "side"]).filter(F.col("nbins").isNotNull())
    out = binned_scatter(r, by, x, y, cutoff, bins_col="nbins")
    return out.join(counts, [by, "side"]).select(by, "side", "nbins", "bin", "mid", "mean_x", "mean_y", "n")


def polynomial_curve(rows: DataFrame, by: str, x: str, y: str, cutoff: float, order: int = 4,
                     points: int = 100) -> DataFrame:
    """Unweighted least-squares polynomial of ``order`` on each side,
    evaluated at ``points`` evenly spaced x from the side's min to max.
    A side with fewer than ``order + 1`` distinct x gets a null fit."""
    r = _sides(rows, by, x, y, cutoff)
    ext = r.groupBy(by, "side").agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"),
                                    F.countDistinct("_x").alias("_m"))
    # Powers of (x - c) / s with s the side's largest distance keep sums near 1.
    r = r.join(ext, [by, "side"]).withColumn(
        "_s", F.greatest(F.abs(F.col("_min") - F.lit(cutoff)), F.abs(F.col("_max") - F.lit(cutoff)), F.lit(1e-300)))
    t = (F.col("_x") - F.lit(cutoff)) / F.col("_s")
    sums = r.groupBy(by, "side").agg(
        *[F.sum(F.pow(t, k)).alias(f"S{k}") for k in range(2 * order + 1)],
        *[F.sum(F.pow(t, k) * F.col("_y")).alias(f"T{k}") for k in range(order + 1)],
        F.first("_s").alias("_s"))
    sums = sums.join(ext, [by, "side"])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for rec in pdf.to_dict("records"):
            coef = None
            if rec["_m"] >= order + 1:
                G = np.array([[rec[f"S{i + j}"] for j in range(order + 1)] for i in range(order + 1)])
                Tv = np.array([rec[f"T{k}"] for k in range(order + 1)])
                try:
                    coef = [float(v) for v in np.linalg.solve(G, Tv)]
                except np.linalg.LinAlgError:
                    coef = None
            out.append((rec[by], rec["side"], float(rec["_min"]), float(rec["_max"]), float(rec["_s"]), coef))
        return pd.DataFrame(out, columns=[by, "side", "_min", "_max", "_s", "coef"])

    schema = T.StructType([T.StructField(by, rows.schema[by].dataType), T.StructField("side", T.StringType()),
                           T.StructField("_min", T.DoubleType()), T.StructField("_max", T.DoubleType()),
                           T.StructField("_s", T.DoubleType()), T.StructField("coef", T.ArrayType(T.DoubleType()))])
    fits = sums.groupBy(by, "side").applyInPandas(solve, schema)
    g = fits.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    xv = F.col("_min") + (F.col("_max") - F.col("_min")) * F.col("point") / F.lit(points - 1)
    g = g.withColumn("x", F.when(F.col("point") == points - 1, F.col("_max")).otherwise(xv))
    tv = (F.col("x") - F.lit(cutoff)) / F.col("_s")
    fit = F.aggregate(F.reverse("coef"), F.lit(0.0), lambda acc, c: acc * tv + c)
    return g.select(by, "side", F.col("point").cast("int").alias("point"), "x",
                    F.when(F.col("coef").isNotNull(), fit).alias("fit"))


# ------------------------------------------------------------ density test
def density_discontinuity(rows: DataFrame, by: str, x: str, cutoff: float, h: float,
                          bin_width: float | None = None) -> DataFrame:
    """Test for a jump in the density of the running variable at the cutoff
    (McCrary 2008), per ``by`` value.

    Rows are binned on a grid anchored at the cutoff (default width
    ``2 sd(x) n^(-1/2)``), empty bins included; each side's bin heights
    ``count / (n·width)`` get a triangular-kernel local-linear fit at the
    cutoff with bandwidth ``h``. The statistic is the log difference of the
    right and left density limits, with standard error
    ``sqrt(24/5 · (1/f_right + 1/f_left) / (n·h))``.
    """
    r = rows.select(F.col(by).alias(by), _clean(F.col(x)).alias("_x")).filter(F.col("_x").isNotNull())
    s = r.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("_x").alias("_sd"),
                          F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    width = F.lit(bin_width) if bin_width else F.lit(2.0) * F.col("_sd") * F.pow(F.col("n").cast("double"), -0.5)
    s = s.withColumn("bin_width", width).filter(F.col("bin_width") > 0)
    c = F.lit(cutoff)
    counts = r.join(s.select(by, "bin_width"), by).withColumn(
        "_j", F.floor((F.col("_x") - c) / F.col("bin_width")).cast("long")).groupBy(by, "_j").agg(
        F.count(F.lit(1)).alias("_k"))
    grid = s.select(by, "n", "bin_width", F.explode(F.sequence(
        F.floor((F.col("_min") - c) / F.col("bin_width")).cast("long"),
        F.floor((F.col("_max") - c) / F.col("bin_width")).cast("long"))).alias("_j"))
    bins = grid.join(counts, [by, "_j"], "left").withColumns({
        "_mid": c + (F.col("_j") + 0.5) * F.col("bin_width"),
        "_yv": F.coalesce(F.col("_k"), F.lit(0)) / (F.col("n") * F.col("bin_width")),
        "side": F.when(F.col("_j") < 0, F.lit("left")).otherwise(F.lit("right"))})
    u = (F.col("_mid") - c) / F.lit(h)
    w = F.when(F.abs(u) < 1, F.lit(1.0) - F.abs(u)).otherwise(F.lit(0.0))
    fit = bins.groupBy(by, "side").agg(
        F.sum(w).alias("S0"), F.sum(w * u).alias("S1"), F.sum(w * u * u).alias("S2"),
        F.sum(w * F.col("_yv")).alias("T0"), F.sum(w * u * F.col("_yv")).alias("T1"),
        F.first("n").alias("n"), F.first("bin_width").alias("bin_width"))
    det = F.col("S0") * F.col("S2") - F.col("S1") * F.col("S1")
    fit = fit.withColumn("f", F.when(det > 0, (F.col("S2") * F.col("T0") - F.col("S1") * F.col("T1")) / det))
    wide = fit.groupBy(by).pivot("side", ["left", "right"]).agg(F.first("f")) \
        .join(s.select(by, "n", "bin_width"), by)
    ok = (F.col("left") > 0) & (F.col("right") > 0)
    theta = F.when(ok, F.log(F.col("right")) - F.log(F.col("left")))
    se = F.when(ok, F.sqrt(F.lit(24.0 / 5.0) * (1 / F.col("right") + 1 / F.col("left")) / (F.col("n") * F.lit(h))))
    out = wide.select(by, "n", "bin_width", F.lit(float(h)).alias("h"), F.col("left").alias("f_left"),
                      F.col("right").alias("f_right"), theta.alias("log_difference"), se.alias("se"))
    return out.withColumn("p_value", normal_p(F.col("log_difference") / F.col("se")))
