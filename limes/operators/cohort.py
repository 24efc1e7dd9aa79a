"""What becomes of the sampled units: where they drop out, and how their rates move over the years."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limes.operators import design as dz
from limes.operators.indicators import per_capita

# What a unit can lack, in the order in which the study joins its tables.
ATTRITION = ["no_seat", "no_indicators", "no_population", "no_deaths", "no_covariates", "kept"]


def attrition(sample: DataFrame, seats: DataFrame, indicators: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """Units of ``sample`` per arc, group and the first thing that they lack.

    A unit with several indicator rows takes the row that gets furthest.
    ``share_pct`` is the percent of all units of the same arc and group.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in covariates])
    reached = (F.when(F.coalesce("populacao", F.lit(0)) == 0, 2).when(F.col("mortes_violentas").isNull(), 3)
               .when(~complete, 4).otherwise(5))
    rows = indicators.groupBy("id_municipio").agg(F.max(reached).alias("_row"))
    step = F.when(F.col("_seat").isNull(), 0).otherwise(F.coalesce("_row", F.lit(1)))
    units = sample.select("id_municipio", "arcos", "groups") \
        .join(seats.select("id_municipio", F.lit(True).alias("_seat")).distinct(), "id_municipio", "left") \
        .join(rows, "id_municipio", "left")
    status = F.element_at(F.array(*map(F.lit, ATTRITION)), step + 1)
    counts = units.groupBy("arcos", "groups", status.alias("status")).agg(F.count(F.lit(1)).alias("n_units"))
    total = F.sum("n_units").over(Window.partitionBy("arcos", "groups"))
    return counts.withColumn("share_pct", F.col("n_units") * 100.0 / total)


def yearly_rates(sample: DataFrame, population: DataFrame, deaths: DataFrame) -> DataFrame:
    """Violent-death rate per arc, group and year over units with inhabitants.

    ``change`` compares a row with the calendar year before, ``gap`` is the
    treated units' rate minus the controls' in the same arc and year. The
    windows run over the aggregate, a few rows per arc.
    """
    people = population.filter(F.col("populacao") > 0).select("id_municipio", "ano", "populacao") \
        .dropDuplicates(["id_municipio", "ano"])
    rows = sample.select("id_municipio", "arcos", "groups").join(people, "id_municipio") \
        .join(deaths.select("id_municipio", "ano", "mortes_violentas"), ["id_municipio", "ano"], "left")
    out = rows.groupBy("arcos", "groups", "ano").agg(
        F.count(F.lit(1)).alias("n_units"), F.coalesce(F.sum("mortes_violentas"), F.lit(0)).alias("deaths"),
        F.sum("populacao").alias("population"))
    out = out.withColumn("rate", per_capita(F.col("deaths"), F.col("population")))
    before = Window.partitionBy("arcos", "groups").orderBy("ano").rangeBetween(-1, -1)
    year = Window.partitionBy("arcos", "ano")
    rate_of = {g: F.max(F.when(F.col("groups") == g, F.col("rate"))).over(year) for g in (dz.TREATMENT, dz.CONTROL)}
    return out.withColumns({"change": F.col("rate") - F.max("rate").over(before),
                            "gap": rate_of[dz.TREATMENT] - rate_of[dz.CONTROL]})
