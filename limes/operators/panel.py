"""Fixed-effects regressions on a panel of units and periods."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limes.functions.stats import normal_two_sided_p
from limes.operators.linear import independent_columns

PANEL_FIT = "lag int, term string, estimate double, std_error double, p_value double, n long"


def _fit(terms: Sequence[str]):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["unit", "period"])
        effects = pd.get_dummies(pdf[["unit", "period"]].astype(str)).to_numpy(dtype=float)
        columns = np.column_stack([effects, pdf[list(terms)].to_numpy(dtype=float)])
        kept, k = independent_columns(columns), len(terms)
        out = pd.DataFrame({"lag": pdf["lag"].iloc[0], "term": terms, "estimate": None, "std_error": None, "p_value": None, "n": len(pdf)})
        if kept[-k:] == list(range(columns.shape[1] - k, columns.shape[1])):
            x, y = columns[:, kept], pdf["y"].to_numpy(dtype=float)
            q, r = np.linalg.qr(x)
            beta = np.linalg.solve(r, q.T @ y)
            inverse = np.linalg.inv(r)
            scores = pd.DataFrame(x * (y - x @ beta)[:, None]).groupby(pdf["unit"].to_numpy()).sum().to_numpy()
            se = np.sqrt(np.sum((scores @ inverse @ inverse.T) ** 2, axis=0))
            out["estimate"], out["std_error"] = beta[-k:], se[-k:]
            out["p_value"] = [normal_two_sided_p(b / s) if s > 0 else None for b, s in zip(beta[-k:], se[-k:])]
        return out

    return solve


def lagged_panel_fits(panel: DataFrame, unit: str, period: str, y: str, terms: Sequence[str], lags: Iterable[int]) -> DataFrame:
    """For each lag, ``y`` on the ``terms`` of that many periods before, with
    unit and period effects and errors clustered by unit.

    ``panel`` holds one row for each unit and whole-numbered period. Rows
    without ``y`` or without a row that many periods before are left out. If
    the terms are dependent beside the effects, all but ``n`` is null. A lag is
    fitted in one task: it gets one row a unit and period, however many records
    were summed into them.
    """
    c = F.col
    panel = panel.withColumnsRenamed({unit: "unit", period: "period", y: "y"}).checkpoint()
    lag = F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag")
    before = panel.select("unit", "period", *terms, lag).withColumn("period", c("period") + c("lag"))
    rows = panel.select("unit", "period", "y").filter(c("y").isNotNull()).join(before, ["unit", "period"])
    fits = rows.groupBy("lag").applyInPandas(_fit(terms), PANEL_FIT)
    wanted = panel.sparkSession.createDataFrame([(k, t) for k in lags for t in terms], "lag int, term string")
    return wanted.join(fits, ["lag", "term"], "left").fillna(0, ["n"])
