"""Joins that stay balanced when one key holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of all rows is hot; so there are fewer hot keys than its inverse.
HOT_SHARE = 1 / 1000


def join_counted(rows: DataFrame, groups: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row for each key and how many ``rows`` share it in ``count``.

    The groups of hot keys are under a thousand, whatever the tables' size, so
    they are sent to the rows; only the rows of other keys are shuffled. Both
    tables are read more than once: pass written ones.
    """
    total = groups.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    hot = F.broadcast(groups.where(F.col(count) > HOT_SHARE * total))
    rest = rows.join(hot.select(*keys), keys, "left_anti").join(groups.where(F.col(count) <= HOT_SHARE * total), keys)
    return rows.join(hot, keys).unionByName(rest)
