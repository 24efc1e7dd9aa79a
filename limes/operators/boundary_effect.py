"""The treatment effect at each point of a boundary line.

At a point, the running variable is the distance from each observation to that
point, negative for controls, and the effect is a local-linear jump at zero
with a triangular kernel. Points meet only the observations within the
bandwidth, through grid cells, and all fits share the same grouped passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limes.functions.geo import METRES_PER_DEGREE, haversine_m
from limes.functions.stats import normal_p
from limes.operators.neighbours import nn_residuals
from limes.operators.spatial import point_cells, segment_cells

POINT = ["lon", "lat"]


def effect_along_line(points: DataFrame, rows: DataFrame, h: float) -> DataFrame:
    """One row per distinct point ``(lon, lat)`` with the jump there.

    ``rows`` holds ``longitude, latitude, treated, y`` without nulls; repeated
    rows count each time. ``se`` uses nearest-neighbour residuals. A side with
    fewer than two distinct distances leaves the estimate null, one with fewer
    than four rows the standard error; a point near no row has counts of 0.
    """
    c = F.col
    points = points.select(*POINT).distinct()
    cell = h / METRES_PER_DEGREE
    spots = segment_cells(points.select(*POINT, c("lon").alias("lon1"), c("lat").alias("lat1"),
                                        c("lon").alias("lon2"), c("lat").alias("lat2")), cell, h).select(*POINT, "ci", "cj")
    near = point_cells(rows, "longitude", "latitude", cell).join(spots, ["ci", "cj"]) \
        .withColumn("_d", haversine_m(c("longitude"), c("latitude"), c("lon"), c("lat"))).filter(c("_d") < h)
    x = F.when(c("treated"), c("_d")).otherwise(-c("_d"))
    near = near.select(*POINT, x.alias("x"), "y", (1 - c("_d") / h).alias("w"))
    near = near.withColumn("right", c("x") >= 0).checkpoint()

    keys = [*POINT, "right"]
    centre = near.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), (F.max("x") > F.min("x")).alias("_spread"), F.sum("w").alias("_sw"),
        (F.sum(c("w") * c("x")) / F.sum("w")).alias("_mx"), (F.sum(c("w") * c("y")) / F.sum("w")).alias("_my"))
    # Distances are centred before they are squared, which keeps close ones apart.
    u, we = c("x") - c("_mx"), c("w") * c("e")
    sums = nn_residuals(near, keys, "x", "y", "e").join(centre, keys).groupBy(*keys).agg(
        *[F.first(k).alias(k) for k in ("n", "_spread", "_sw", "_mx", "_my")],
        F.sum(c("w") * u * u).alias("_uu"), F.sum(c("w") * u * (c("y") - c("_my"))).alias("_uy"),
        *[F.sum(we * we * F.pow(u, F.lit(k))).alias(f"_a{k}") for k in range(3)])
    lever = F.try_divide(c("_mx"), c("_uu"))
    sums = sums.select(*keys, "n", F.when(c("_spread"), c("_my") - c("_uy") * lever).alias("at0"),
                       F.when(c("n") >= 4, c("_a0") / c("_sw") ** 2 - 2 * lever * c("_a1") / c("_sw")
                              + lever * lever * c("_a2")).alias("variance"))

    def side(right: bool, name: str):
        return F.max(F.when(c("right") == right, c(name)))

    fits = sums.groupBy(*POINT).agg(
        side(False, "n").alias("n_eff_left"), side(True, "n").alias("n_eff_right"),
        (side(True, "at0") - side(False, "at0")).alias("estimate"),
        F.sqrt(side(True, "variance") + side(False, "variance")).alias("se"))
    out = points.join(fits, POINT, "left").withColumn("se", F.when(c("estimate").isNotNull(), c("se")))
    return out.select(*POINT, *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_eff_left", "n_eff_right")],
                      "estimate", "se", normal_p(F.when(c("se") > 0, c("estimate") / c("se"))).alias("p_value"))
