"""Permutation tests of a difference in means, for many groups at once.

Every draw reassigns the treatment among a group's rows with group sizes kept.
A group's rows are cut into blocks. How many treated rows a half of the group
gets in a draw is hypergeometric, and so on down to the blocks, so a task finds
the numbers of its own blocks without seeing the rest of the group. Within a
block the treated rows are the first ones of a random order. Each task adds up
its treated values per draw and the sums are combined by group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DRAWS = 4000
BLOCK = 256  # rows ordered at a time, which bounds a task's memory
PART = 16 * BLOCK  # rows of a group that are handed to a task together


def shuffled_places(places: np.ndarray | slice, n: int, draws: int, seed: int = 0) -> np.ndarray:
    """Where each of ``places`` (of ``0 .. n-1``, at most ``BLOCK``) goes in each draw: one row a place, one column a draw."""
    low = np.uint32((1 << int(n).bit_length()) - 1)
    # Sorting random numbers whose lowest bits name their place puts the places in random order.
    keys = np.random.default_rng((seed, n)).integers(0, 1 << 32, (draws, n), np.uint32) & ~low | np.arange(n, dtype=np.uint32)
    return (np.sort(keys, axis=1) & low)[:, places].T


def treated_sums(values: np.ndarray, start: int, first: int, n: int, treated: np.ndarray) -> np.ndarray:
    """Sum of the treated ones of ``values`` in each draw.

    ``values`` lie at the places from ``start`` on. ``treated`` says how many of
    the ``n`` places from ``first`` on are treated in each draw.
    """
    if first + n <= start or start + len(values) <= first:
        return np.zeros(len(treated))
    if n <= BLOCK:
        own = values[first - start:first - start + n]
        return own @ (shuffled_places(slice(None), n, len(treated), first) < treated).astype(float)
    left = BLOCK << (((n - 1) // BLOCK).bit_length() - 1)
    in_left = np.random.default_rng((first, n, left)).hypergeometric(treated, n - treated, left)
    return treated_sums(values, start, first, left, in_left) + treated_sums(values, start, first + left, n - left, treated - in_left)


def _sums_of_parts(draws: int):
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                total = treated_sums(np.asarray(r.ys), r.part * PART, 0, r.n, np.full(draws, r.treated))
                yield pd.DataFrame({"_group": [r.group], "_sums": [total]})

    return sums


def permutation_test(rows: DataFrame, keys: Sequence[str], treated: str, y: str, draws: int = DRAWS) -> DataFrame:
    """Per group of ``keys``: ``n_control, n_treated, difference, p_value``.

    ``difference`` is the treated rows' mean minus the controls'. ``p_value``
    is the share of ``draws`` reassignments whose absolute difference is at
    least as large; its standard error is at most ``0.5 / sqrt(draws)``.
    Rows with a null ``y`` are left out. A group with one side only has a null
    difference and p-value. The same rows always give the same result.
    """
    c = F.col
    rows = rows.filter(c(y).isNotNull()).select(*keys, c(treated).alias("_t"), c(y).cast("double").alias("_v"))
    groups = rows.groupBy(*keys).agg(
        F.count_if(~c("_t")).alias("n_control"), F.count_if("_t").alias("n_treated"), F.avg("_v").alias("_mean"),
        (F.avg(F.when(c("_t"), c("_v"))) - F.avg(F.when(~c("_t"), c("_v")))).alias("difference"),
        (F.max("_v") - F.min("_v")).alias("_range")).withColumn("_group", F.to_json(F.struct(*keys))).checkpoint()
    order = Window.partitionBy(*keys).orderBy("_v", "_t")
    parts = rows.withColumn("_place", F.row_number().over(order) - 1) \
        .join(groups.filter("n_control > 0 AND n_treated > 0"), list(keys)) \
        .groupBy(c("_group").alias("group"), (c("n_control") + c("n_treated")).alias("n"), c("n_treated").alias("treated"),
                 F.floor(c("_place") / PART).alias("part")) \
        .agg(F.sort_array(F.collect_list(c("_v") - c("_mean"))).alias("ys"))
    # Parts are small but take long, so they are dealt to a fixed number of tasks.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = parts.repartition(tasks, "group", "part") \
        .mapInPandas(_sums_of_parts(draws), "_group string, _sums array<double>") \
        .select("_group", F.posexplode("_sums").alias("_draw", "_s")).groupBy("_group", "_draw").agg(F.sum("_s").alias("_s"))
    # Values are centred, so the controls' sum is minus the treated ones'.
    reached = F.abs(c("_s") * (1 / c("n_treated") + 1 / c("n_control"))) >= F.abs("difference") - c("_range") * 1e-10
    shares = drawn.join(groups, "_group").groupBy("_group").agg(F.avg(reached.cast("double")).alias("p_value"))
    return groups.join(shares, "_group", "left").select(*keys, "n_control", "n_treated", "difference", "p_value")
