"""Comparisons among units that border on each other.

``pairs`` always holds each pair of neighbours ``(a, b)`` once, as
``autocorrelation.bordering_units`` returns them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limes.functions.stats import normal_p, normal_two_sided_p
from limes.operators.linear import OLSModel, independent_columns, merged_triangle, named_terms, term_triangles


def both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def pair_contrasts(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean difference within pairs, with a standard error that allows for shared units.

    ``pairs`` holds ``treated``, ``control`` and their difference ``d``, each
    pair once per ``keys``. Deviations of two pairs count as correlated when
    the pairs have a unit in common. Summing deviations by unit first gives
    the sum over all such couples of pairs without listing them. The error is
    null if one unit is in every pair or if that sum isn't positive.
    """
    c = F.col
    means = pairs.groupBy(*keys).agg(F.avg("d").alias("difference"), F.sum(c("d") ** 2).alias("_size"))
    off = pairs.join(means, keys).withColumn("e", c("d") - c("difference"))
    sides = F.explode(F.array(F.struct(F.lit(True).alias("treated"), c("treated").alias("unit")),
                              F.struct(F.lit(False).alias("treated"), c("control").alias("unit"))))
    by_unit = off.select(*keys, "e", sides.alias("u")).groupBy(*keys, "u").agg(
        F.sum("e").alias("e"), F.sum(c("e") ** 2).alias("own"), F.count(F.lit(1)).alias("n"))
    # Every pair stands under both of its units, so its own square is in `own` twice.
    sums = by_unit.groupBy(*keys).agg(
        (F.sum("n") / 2).cast("long").alias("n_pairs"), F.count_if("u.treated").alias("n_treated"),
        F.count_if(~c("u.treated")).alias("n_control"), F.max("n").alias("_most"),
        F.sum(c("e") ** 2).alias("_shared"), (F.sum("own") / 2).alias("_own")).join(means, keys)
    total = c("_shared") - c("_own")
    # Sums this small are what rounding leaves of zero.
    positive = (total > 1e-12 * c("_shared")) & (total > 1e-20 * c("_size"))
    out = sums.withColumn("se", F.when((c("_most") < c("n_pairs")) & positive, F.sqrt(total) / c("n_pairs")))
    return out.select(*keys, "n_pairs", "n_treated", "n_control", "difference", "se",
                      normal_p(c("difference") / c("se")).alias("p_value"))


def smoothed_rates(units: DataFrame, pairs: DataFrame, per: float = 100000.0) -> DataFrame:
    """Each unit's rate drawn towards the rate of its neighbourhood, the more so the fewer people it has.

    ``units`` holds ``id, deaths, people``, each id once and ``people`` above
    0. A neighbourhood is the unit and its neighbours; its variance beyond
    what chance alone would give decides the weight of the unit's own rate
    (Marshall's local empirical Bayes estimator, 1991).
    """
    c = F.col
    own = units.withColumn("r", c("deaths") / c("people"))
    links = both_ways(pairs).unionByName(units.select(c("id").alias("a"), c("id").alias("b")))
    around = links.join(own.withColumnRenamed("id", "b"), "b").groupBy(c("a").alias("id")).agg(
        (F.count(F.lit(1)) - 1).alias("n_neighbours"), (F.sum("deaths") / F.sum("people")).alias("m"),
        (F.sum(c("deaths") * c("r")) / F.sum("people")).alias("_square"), F.avg("people").alias("_people"))
    spread = F.greatest(F.lit(0.0), c("_square") - c("m") ** 2 - c("m") / c("_people"))
    t = own.join(around, "id").withColumn("_a", spread)
    t = t.withColumn("weight", F.when(c("m") > 0, c("_a") / (c("_a") + c("m") / c("people"))).otherwise(0.0))
    smoothed = F.when(c("n_neighbours") == 0, c("r")).otherwise(c("m") + c("weight") * (c("r") - c("m")))
    return t.select("id", "n_neighbours", (c("r") * per).alias("rate"), (smoothed * per).alias("smoothed_rate"), "weight")


def with_neighbour_means(rows: DataFrame, pairs: DataFrame, unit: str, columns: dict[str, str]) -> DataFrame:
    """Add the mean of each column over the rows of bordering units (0 without
    any); ``columns`` maps a new name to the column that it averages."""
    c = F.col
    by_unit = rows.groupBy(c(unit).alias("b")).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(k) for k, v in columns.items()])
    means = both_ways(pairs).join(by_unit, "b").groupBy(c("a").alias(unit)).agg(
        *[(F.sum(k) / F.sum("_n")).alias(k) for k in columns])
    return rows.join(means, unit, "left").fillna(0.0, list(columns))


SPATIAL_LAG = "spatial_lag"
LAG_TERMS = "term string, estimate double, std_error double, p_value double, total_effect double, n long"


def _two_stage(model: OLSModel, wide: OLSModel):
    """Two-stage least squares from the triangle of regressors, lags and outcome."""
    n_regressors = len(model.regressors)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        table, n = merged_triangle(pdf)
        present = [t for t in table.columns if t[0] <= n_regressors]
        terms, names = named_terms(present, model)
        x, y = table[terms].to_numpy(), table.iloc[:, -1].to_numpy()
        lag = table[[(wide.regressors.index(SPATIAL_LAG) + 1, "")]].to_numpy()
        instruments = table.drop(columns=[(wide.regressors.index(SPATIAL_LAG) + 1, ""), table.columns[-1]]).to_numpy()
        kept = independent_columns(x)
        z = np.column_stack([x[:, kept], lag])
        basis = np.linalg.qr(instruments[:, independent_columns(instruments)])[0]
        first = basis @ (basis.T @ z)
        out = pd.DataFrame({"term": [*names, SPATIAL_LAG], "estimate": np.nan, "std_error": np.nan, "p_value": np.nan,
                            "total_effect": np.nan, "n": n})
        k = z.shape[1]
        if len(independent_columns(first)) == k and n > k:
            q, r = np.linalg.qr(first)
            beta = np.linalg.solve(r, q.T @ y)
            se = np.sqrt(np.sum(np.linalg.inv(r) ** 2, axis=1) * np.sum((y - z @ beta) ** 2) / (n - k))
            fitted = [*kept, len(names)]
            out.loc[fitted, "estimate"], out.loc[fitted, "std_error"] = beta, se
            out.loc[fitted, "p_value"] = [normal_two_sided_p(b / s) if s > 0 else np.nan for b, s in zip(beta, se)]
            # An effect of 1 everywhere grows to 1 / (1 - rho) in every row that has neighbours.
            linked = float(table[0, ""].to_numpy() @ table[wide.regressors.index("_w_one") + 1, ""].to_numpy()) / n
            if abs(beta[-1]) < 1:
                effects = out.estimate * (linked / (1 - beta[-1]) + 1 - linked)
                out["total_effect"] = effects.where(~out.term.isin(["(Intercept)", SPATIAL_LAG]))
        return out.astype(object).where(out.notna(), None)

    return solve


def spatial_lag_fit(rows: DataFrame, pairs: DataFrame, unit: str, model: OLSModel, levels: dict[str, Sequence[str]]) -> DataFrame:
    """A linear model whose outcome also depends on its mean over bordering units.

    Two-stage least squares with the regressors, their neighbour means and
    those means' neighbour means as instruments (Kelejian and Prucha 1998).
    ``levels`` lists what each factor of ``model`` can hold. Neighbours count
    if their rows are complete. ``total_effect`` adds the spillovers that a
    change in every unit sets off. Terms dependent on earlier ones are null,
    and so is everything but ``n`` if the instruments can't tell the outcome's
    neighbour mean from the regressors.
    """
    c = F.col
    rows = rows.withColumns({name: F.expr(e) for name, e in model.derived})
    rows = rows.filter(F.expr(model.where)) if model.where else rows
    rows = rows.dropna(subset=[unit, model.outcome, *model.regressors]).select(unit, model.outcome, *model.regressors)
    numbers = {"one": F.lit(1.0)} | {v: c(v).cast("double") for v in model.regressors if v not in model.factors}
    numbers |= {f"{f}_{i}": (c(f) == level).cast("double") for f, all_ in levels.items() for i, level in enumerate(all_)}
    lagged = {f"_w_{name}": f"_x_{name}" for name in numbers}
    rows = rows.withColumns({f"_x_{name}": value for name, value in numbers.items()})
    rows = with_neighbour_means(rows, pairs, unit, lagged | {SPATIAL_LAG: model.outcome}).checkpoint()
    twice = {f"_w{name}": name for name in lagged}
    rows = with_neighbour_means(rows, pairs, unit, twice)
    wide = OLSModel(model.spec_id, model.outcome, (*model.regressors, *lagged, *twice, SPATIAL_LAG), model.factors)
    return term_triangles(rows, [wide]).groupBy("spec_id").applyInPandas(_two_stage(model, wide), LAG_TERMS)
