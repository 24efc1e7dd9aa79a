"""Spatial autocorrelation of a unit-level value over neighbouring units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limes.functions.stats import normal_p
from limes.operators.spatial import SEGMENT, merge_lines


def bordering_units(edges: DataFrame, id_col: str) -> DataFrame:
    """Distinct pairs ``(a, b)``, ``a < b``, of units whose polygons share an edge in either direction."""
    lines = merge_lines(edges, [id_col])
    return lines.withColumnRenamed(id_col, "a").join(lines.withColumnRenamed(id_col, "b"), SEGMENT) \
        .filter(F.col("a") < F.col("b")).select("a", "b").distinct()


def morans_i(units: DataFrame, pairs: DataFrame) -> DataFrame:
    """Moran's I of ``value`` per ``scope`` with row-standardised weights.

    ``units`` holds ``scope, id, value``, each id once a scope and no null
    value; ``pairs`` holds each pair of neighbours ``(a, b)`` once. Only
    neighbours within the scope count, and units without any still count in
    ``n``. The p-value is the two-sided normal one with the variance under
    randomisation (Cliff and Ord 1981). Without links or with equal values the
    statistic is null; the p-value also below four units.
    """
    c, zero = F.col, F.lit(0.0)
    stats = units.groupBy("scope").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("_mean"),
                                       (F.max("value") - F.min("value")).alias("_range"))
    # Values are scaled by their range, so that no power of them over- or underflows.
    z = units.join(stats, "scope").select(
        "scope", "id", F.coalesce(F.try_divide(c("value") - c("_mean"), c("_range")), zero).alias("z"))
    both = pairs.unionByName(pairs.select(c("b").alias("a"), c("a").alias("b")))
    links = z.withColumnRenamed("id", "a").join(both, "a") \
        .join(z.select("scope", c("id").alias("b"), c("z").alias("_zb")), ["scope", "b"])
    degree = links.groupBy("scope", c("a").alias("id")).agg(F.count(F.lit(1)).alias("d"), F.sum("_zb").alias("around"))
    weights = links.select("scope", "a", "b") \
        .join(degree.select("scope", c("id").alias("a"), (1 / c("d")).alias("w_ab")), ["scope", "a"]) \
        .join(degree.select("scope", c("id").alias("b"), (1 / c("d")).alias("w_ba")), ["scope", "b"])
    received = weights.groupBy("scope", c("a").alias("id")).agg(
        F.sum("w_ba").alias("w_in"), F.sum((c("w_ab") + c("w_ba")) ** 2).alias("s1"))
    sums = z.join(degree, ["scope", "id"], "left").join(received, ["scope", "id"], "left").groupBy("scope").agg(
        F.coalesce(F.sum("d"), F.lit(0)).alias("ordered"), F.count("d").cast("double").alias("s0"),
        F.sum(c("z") * c("around") / c("d")).alias("cross"), F.sum(c("z") ** 2).alias("m2"), F.sum(c("z") ** 4).alias("m4"),
        (F.sum("s1") / 2).alias("s1"), F.sum((1 + c("w_in")) ** 2).alias("s2"))
    t = stats.join(sums, "scope").withColumn("n_", c("n").cast("double"))
    n, s0, s1, s2 = c("n_"), c("s0"), c("s1"), c("s2")
    t = t.withColumns({
        "moran_i": F.when((c("_range") > 0) & (s0 > 0), F.try_divide(n * c("cross"), s0 * c("m2"))),
        "expected": F.when(n > 1, F.try_divide(F.lit(-1.0), n - 1)),
        "_kurtosis": F.try_divide(n * c("m4"), c("m2") ** 2)})
    second = F.try_divide(
        n * ((n * n - 3 * n + 3) * s1 - n * s2 + 3 * s0 * s0)
        - c("_kurtosis") * ((n * n - n) * s1 - 2 * n * s2 + 6 * s0 * s0), (n - 1) * (n - 2) * (n - 3) * s0 * s0)
    t = t.withColumn("_variance", F.when(n > 3, second - c("expected") ** 2))
    score = F.when(c("_variance") > 0, (c("moran_i") - c("expected")) / F.sqrt("_variance"))
    return t.withColumn("_score", score).select(
        "scope", "n", (c("ordered") / 2).cast("long").alias("n_links"), "moran_i", "expected",
        normal_p(c("_score")).alias("p_value"))
