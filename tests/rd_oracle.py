"""Dense row-by-row RD reference for tests.

Works on NumPy arrays of rows in the original units of ``x``: explicit
design matrices, explicit weights including the ``1/h`` factor, a sequential
nearest-neighbour loop and matrix sandwiches. It shares no code with the
engine, which works on power sums of a rescaled running variable.
"""

from __future__ import annotations

import math

import numpy as np


def kweight(x, c, h):
    u = (x - c) / h
    return np.where(np.abs(u) < 1, (1 - np.abs(u)) / h, 0.0)


def nn_resid(x, y, matches=3):
    """Residuals along sorted x: whole tie groups, nearer side first, both when equal."""
    order = np.argsort(x, kind="stable")
    xs, ys = x[order], y[order]
    n = len(xs)
    out = np.empty(n)
    for pos in range(n):
        lo = pos
        while lo > 0 and xs[lo - 1] == xs[pos]:
            lo -= 1
        hi = pos
        while hi < n - 1 and xs[hi + 1] == xs[pos]:
            hi += 1
        target = min(matches, n - 1)
        while (hi - lo) < target:
            left_ok, right_ok = lo > 0, hi < n - 1
            if not left_ok:
                take_l, take_r = False, True
            elif not right_ok:
                take_l, take_r = True, False
            else:
                dl, dr = xs[pos] - xs[lo - 1], xs[hi + 1] - xs[pos]
                take_l, take_r = dl <= dr, dr <= dl
            if take_l:
                v = xs[lo - 1]
                while lo > 0 and xs[lo - 1] == v:
                    lo -= 1
            if take_r:
                v = xs[hi + 1]
                while hi < n - 1 and xs[hi + 1] == v:
                    hi += 1
        J = hi - lo
        others = ys[lo:hi + 1].sum() - ys[pos]
        out[order[pos]] = math.sqrt(J / (J + 1)) * (ys[pos] - others / J) if J > 0 else np.nan
    return out


def rd_fit(x, y, c, p, h, b, Z=None):
    """Point, bias-corrected and robust results of a sharp RD fit."""
    q = p + 1
    x, y = np.asarray(x, float), np.asarray(y, float)
    Z = np.zeros((len(x), 0)) if Z is None else np.asarray(Z, float).reshape(len(x), -1)
    sides = {}
    for name, mask in (("left", x < c), ("right", x >= c)):
        xs, ys, zs = x[mask], y[mask], Z[mask]
        wh, wb = kweight(xs, c, h), kweight(xs, c, b)
        keep = (wh > 0) | (wb > 0)
        xs, ys, zs, wh, wb = xs[keep], ys[keep], zs[keep], wh[keep], wb[keep]
        Rq = np.vander(xs - c, q + 1, increasing=True)
        Rp = Rq[:, : p + 1]
        sides[name] = dict(x=xs, y=ys, z=zs, wh=wh, wb=wb, Rp=Rp, Rq=Rq,
                           n_all=int(mask.sum()), n_eff=int((wh > 0).sum()))
    k = Z.shape[1]
    gamma = np.zeros(k)
    if k:
        ZWZ = np.zeros((k, k))
        ZWY = np.zeros(k)
        for s in sides.values():
            W = s["wh"]
            Gi = np.linalg.inv(s["Rp"].T @ (W[:, None] * s["Rp"]))
            P = s["Rp"] @ Gi @ (s["Rp"].T * W)  # weighted projection onto the polynomial
            zr = s["z"] - P @ s["z"]
            yr = s["y"] - P @ s["y"]
            ZWZ += zr.T @ (W[:, None] * zr)
            ZWY += zr.T @ (W * yr)
        gamma = np.linalg.solve(ZWZ, ZWY)
    res = {}
    for name, s in sides.items():
        D = s["y"] - s["z"] @ gamma
        Wh, Wb = s["wh"], s["wb"]
        Gp = np.linalg.inv(s["Rp"].T @ (Wh[:, None] * s["Rp"]))
        Gq = np.linalg.inv(s["Rq"].T @ (Wb[:, None] * s["Rq"]))
        u = (s["x"] - c) / h
        L = (s["Rp"] * Wh[:, None]).T @ (u ** (p + 1))
        e_p1 = np.zeros(q + 1)
        e_p1[p + 1] = 1
        Q = (s["Rp"] * Wh[:, None]).T - h ** (p + 1) * np.outer(L, e_p1) @ ((Gq @ s["Rq"].T) * Wb)
        beta_p = Gp @ ((s["Rp"] * Wh[:, None]).T @ D)
        beta_bc = Gp @ (Q @ D)
        e = nn_resid(s["x"], D)
        RW = s["Rp"] * Wh[:, None]
        v_cl = Gp @ (RW.T @ (RW * (e ** 2)[:, None])) @ Gp
        v_rb = Gp @ ((Q * e ** 2) @ Q.T) @ Gp
        res[name] = (beta_p[0], beta_bc[0], v_cl[0, 0], v_rb[0, 0])
    est = res["right"][0] - res["left"][0]
    est_bc = res["right"][1] - res["left"][1]
    se = math.sqrt(res["right"][2] + res["left"][2])
    se_rb = math.sqrt(res["right"][3] + res["left"][3])
    return dict(estimate=est, estimate_bc=est_bc, se=se, se_robust=se_rb,
                n_left=sides["left"]["n_all"], n_right=sides["right"]["n_all"],
                n_eff_left=sides["left"]["n_eff"], n_eff_right=sides["right"]["n_eff"])


def _bw_side(x, y, c, o, nu, o_b, h_v, h_b, scale):
    w = kweight(x, c, h_v)
    keep = w > 0
    ex, ey, ew = x[keep], y[keep], w[keep]
    R = np.vander(ex - c, o + 1, increasing=True)
    Gi = np.linalg.inv(R.T @ (ew[:, None] * R))
    e = nn_resid(ex, ey)
    RW = R * ew[:, None]
    V_V = (Gi @ (RW.T @ (RW * (e ** 2)[:, None])) @ Gi)[nu, nu]
    v = RW.T @ (((ex - c) / h_v) ** (o + 1))
    bconst = (h_v ** np.arange(o + 1) * (Gi @ v))[nu]
    w = kweight(x, c, h_b)
    keep = w > 0
    ex, ey, ew = x[keep], y[keep], w[keep]
    RB = np.vander(ex - c, o_b + 1, increasing=True)
    GBi = np.linalg.inv(RB.T @ (ew[:, None] * RB))
    beta_b = GBi @ ((RB * ew[:, None]).T @ ey)
    R_term = 0.0
    if scale > 0:
        e = nn_resid(ex, ey)
        RBW = RB * ew[:, None]
        V_B = (GBi @ (RBW.T @ (RBW * (e ** 2)[:, None])) @ GBi)[o + 1, o + 1]
        R_term = scale * 2 * (o + 1 - nu) * 3 * bconst ** 2 * V_B
    B = math.sqrt(2 * (o + 1 - nu)) * bconst * beta_b[o + 1]
    V = (2 * nu + 1) * h_v ** (2 * nu + 1) * V_V
    return V, B, R_term


def mserd(x, y, c, p):
    """Common MSE-optimal bandwidths (h, b) without covariates."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    q = p + 1
    sd = np.std(x, ddof=1)
    iqr = np.quantile(x, 0.75) - np.quantile(x, 0.25)
    M = len(np.unique(x))
    bw_max = max(abs(c - x.min()), abs(x.max() - c))
    g = min(2.576 * min(sd, iqr / 1.349) * M ** (-0.2), bw_max)
    xl, yl, xr, yr = x[x < c], y[x < c], x[x >= c], y[x >= c]
    rl, rr = abs(c - x.min()) + 1e-8, abs(x.max() - c) + 1e-8

    def stage(o, nu, hb_l, hb_r, scale):
        Vl, Bl, Rl = _bw_side(xl, yl, c, o, nu, o + 1, g, hb_l, scale)
        Vr, Br, Rr = _bw_side(xr, yr, c, o, nu, o + 1, g, hb_r, scale)
        return min(((Vl + Vr) / ((Br - Bl) ** 2 + Rl + Rr)) ** (1 / (2 * o + 3)), bw_max)

    d = stage(q + 1, q + 1, rl, rr, 0.0)
    b = stage(q, p + 1, d, d, 1.0)
    h = stage(p, 0, b, b, 1.0)
    return h, b
