"""Inputs built from the ``customer`` table for estimator tests.

The RD fixture plants a jump of 12 at x = 0: unit ``k`` has running value
``(7919 k mod 300007) - 150003`` metres (all distinct), a covariate from its
account balance and a deterministic noise term.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def rd_fixture(spark: SparkSession, root: str) -> DataFrame:
    k = F.col("c_custkey")
    fx = spark.read.parquet(f"{root}/customer.parquet").select(
        k.alias("k"), (F.col("c_nationkey") % 3).cast("string").alias("region"),
        (((k * 7919) % 300007) - 150003).cast("double").alias("x"),
        ((F.col("c_acctbal") - 4500) / 1000).alias("z"),
        (((31 * k * k + 17 * k) % 1009) / 250.0 - 2).alias("e"))
    y = 30 + F.col("x") / 25000 + F.pow(F.col("x") / 100000, 2) + 12 * (F.col("x") >= 0).cast("double") \
        + F.col("z") + F.col("e")
    return fx.withColumns({"y": y, "z2": F.col("z") * 2 + 1, "xr": F.round(F.col("x") / 5000) * 5000})
