"""Relational helpers with the semantics of the study's data-frame code."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def natural_left_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on every column name the two sides share, where missing
    values match each other (null-safe equality), keeping the left columns
    and then the right side's other columns once."""
    keys = [c for c in left.columns if c in set(right.columns)]
    if not keys:
        raise ValueError("the two tables share no column")
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in keys])
    extra = [c for c in right.columns if c not in keys]
    return left.join(r, cond, "left").select(*left.columns, *[F.col(f"_r_{c}").alias(c) for c in extra])


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a global aggregate (one row, no grouping keys) to
    every row of ``df``.

    The aggregate has exactly one row whatever the input size, so it is
    broadcast and joined on a constant key: a hash join, never a cartesian
    product.
    """
    key = "_totals_key"
    return df.withColumn(key, F.lit(0)).join(F.broadcast(totals.withColumn(key, F.lit(0))), key).drop(key)
