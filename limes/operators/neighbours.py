"""Nearest-neighbour residuals along a sorted running variable.

For every row, the residual compares its outcome with the mean outcome of
its nearest neighbours in ``x`` within the same key: at least ``matches``
other rows, taken as whole groups of tied ``x`` values, the nearer side
first and both sides when they are equally far. The residual is
``sqrt(J/(J+1)) * (y - mean of the J others)``.

A window over a whole key would put every row of a key into one task, so
the order is split twice. Rows are first reduced to distinct ``x`` values
per key; distinct values are cut into quantile buckets and ordered inside
their bucket; only the first and last ``matches`` values of each bucket
("edge" values) are ordered across buckets, in a second window whose size is
bounded by the number of buckets, not by the data. Every neighbour a value
can need is either inside its bucket or among those edge values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64
# Keys above this count are joined to their bucket bounds by a shuffle
# instead of a broadcast.
BROADCAST_KEYS = 200000


def _neighbour(fn, w, x: str, k: int):
    return F.struct(fn(x, k).over(w).alias("x"), fn("_cnt", k).over(w).alias("cnt"),
                    fn("_sum", k).over(w).alias("sum"))


def nn_residuals(rows: DataFrame, keys: Sequence[str], x: str = "x", y: str = "y", out: str = "e",
                 matches: int = 3, buckets: int = BUCKETS, n_keys: int | None = None) -> DataFrame:
    """Add column ``out``: the nearest-neighbour residual of ``y`` within ``keys``.

    ``rows`` must already be the rows that count as neighbours (for an RD fit:
    one side of the cutoff, inside the bandwidth). A key with a single row
    gets a null residual. ``n_keys``, when known, bounds the size of the
    per-key bounds table and decides whether it is broadcast.
    """
    keys = list(keys)
    m = matches
    groups = rows.groupBy(*keys, x).agg(F.count(F.lit(1)).alias("_cnt"), F.sum(y).alias("_sum"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = groups.groupBy(*keys).agg(F.sum("_cnt").alias("_n"),
                                       F.percentile_approx(x, probs, 10000).alias("_bounds"))
    if n_keys is not None and n_keys <= BROADCAST_KEYS:
        bounds = F.broadcast(bounds)
    g = groups.join(bounds, keys).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda v: v < F.col(x)))).drop("_bounds")

    wb = Window.partitionBy(*keys, "_bucket").orderBy(x)
    g = g.withColumns({
        "_rn": F.row_number().over(wb),
        "_nb": F.count(F.lit(1)).over(Window.partitionBy(*keys, "_bucket")),
        "_bl": F.array(*[_neighbour(F.lag, wb, x, k) for k in range(1, m + 1)]),
        "_br": F.array(*[_neighbour(F.lead, wb, x, k) for k in range(1, m + 1)]),
    })
    edge = g.filter((F.col("_rn") <= m) | (F.col("_rn") > F.col("_nb") - m)).select(*keys, x, "_cnt", "_sum")
    we = Window.partitionBy(*keys).orderBy(x)
    edge = edge.select(*keys, x,
                       F.array(*[_neighbour(F.lag, we, x, k) for k in range(1, m + 1)]).alias("_el"),
                       F.array(*[_neighbour(F.lead, we, x, k) for k in range(1, m + 1)]).alias("_er"))
    g = g.join(edge, [*keys, x], "left")
    g = g.withColumns({
        "_L": F.when(F.col("_rn") <= m, F.col("_el")).otherwise(F.col("_bl")),
        "_R": F.when(F.col("_rn") > F.col("_nb") - m, F.col("_er")).otherwise(F.col("_br")),
    })
    target = F.least(F.lit(m), F.col("_n") - 1)
    xv = F.col(x)

    def step(acc, _):
        # Take the nearer neighbouring group, or both when equally far, until
        # ``target`` other rows are in the window.
        left = F.try_element_at(F.col("_L"), acc["li"])
        right = F.try_element_at(F.col("_R"), acc["ri"])
        lx, rx = left["x"], right["x"]
        need = acc["J"] < target
        take_l = need & lx.isNotNull() & (rx.isNull() | ((xv - lx) <= (rx - xv)))
        take_r = need & rx.isNotNull() & (lx.isNull() | ((rx - xv) <= (xv - lx)))
        return F.struct(
            (acc["li"] + take_l.cast("int")).alias("li"),
            (acc["ri"] + take_r.cast("int")).alias("ri"),
            (acc["J"] + F.when(take_l, left["cnt"]).otherwise(F.lit(0).cast("long"))
             + F.when(take_r, right["cnt"]).otherwise(F.lit(0).cast("long"))).alias("J"),
            (acc["S"] + F.when(take_l, left["sum"]).otherwise(F.lit(0.0))
             + F.when(take_r, right["sum"]).otherwise(F.lit(0.0))).alias("S"),
        )

    start = F.struct(F.lit(1).alias("li"), F.lit(1).alias("ri"), (F.col("_cnt") - 1).cast("long").alias("J"),
                     F.col("_sum").cast("double").alias("S"))
    # Each step adds at least one row until ``target`` others are taken, so
    # ``m`` steps always suffice.
    g = g.withColumn("_w", F.aggregate(F.sequence(F.lit(1), F.lit(m)), start, step))
    g = g.withColumns({"_J": F.col("_w.J"), "_S": F.col("_w.S")})
    window = g.select(*keys, x, F.col("_J").cast("double").alias("_J"), "_S")
    joined = rows.join(window, [*keys, x])
    J, S, yv = F.col("_J"), F.col("_S"), F.col(y)
    resid = F.when(J > 0, F.sqrt(J / (J + 1)) * (yv - (S - yv) / J))
    return joined.withColumn(out, resid).drop("_J", "_S")
