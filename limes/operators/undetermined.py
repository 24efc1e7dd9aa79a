"""Homicides hidden among deaths whose intent was never determined."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limes.functions.codes import external_cause

# What makes two deaths alike, year and state first.
ALIKE = ["ano", "sigla_uf", "sexo", "faixa_etaria", "local_ocorrencia"]


def hidden_homicides(deaths: DataFrame) -> DataFrame:
    """Recorded homicides and the estimated hidden ones, per unit and year.

    Each undetermined death counts as a homicide to the degree that homicides
    make up the accidents, suicides and homicides among deaths alike: of the
    same year, state, sex, age band and place of death. Where there are none,
    the state's share in that year is taken, then the year's, else 0. Missing
    values, the unit's too, form groups of their own, negative and missing
    counts are 0, and repeated rows count each time.
    """
    c = F.col
    n = F.greatest(F.coalesce("numero_obitos", F.lit(0)), F.lit(0))
    rows = deaths.select("id_municipio", *ALIKE, n.alias("n"), external_cause(c("causa_basica")).alias("cause")) \
        .filter(c("cause").isNotNull())
    total = {cause: F.sum(F.when(c("cause") == cause, c("n")).otherwise(0)) for cause in ("homicide", "undetermined")}
    groups = rows.groupBy(*ALIKE).agg(total["homicide"].alias("_h"), F.sum(F.when(c("cause") != "undetermined", c("n")).otherwise(0)).alias("_all"))
    # The windows run over these groups, whose number follows the categories and not the deaths.
    shares = [F.try_divide(c("_h"), c("_all"))] + [
        F.try_divide(F.sum("_h").over(w), F.sum("_all").over(w)) for w in (Window.partitionBy("ano", "sigla_uf"), Window.partitionBy("ano"))]
    groups = groups.select(*[c(k).alias(f"_{k}") for k in ALIKE], F.coalesce(*shares, F.lit(0.0)).alias("share"))
    units = rows.filter(c("cause").isin("homicide", "undetermined")).groupBy("id_municipio", *ALIKE).agg(
        *[v.alias(k) for k, v in total.items()])
    same = [c(k).eqNullSafe(c(f"_{k}")) for k in ALIKE]
    out = units.join(groups, same).groupBy("id_municipio", "ano").agg(
        F.sum("homicide").alias("homicides"), F.sum("undetermined").alias("undetermined"),
        F.sum(c("undetermined") * c("share")).alias("hidden"))
    return out.withColumn("estimated", c("homicides") + c("hidden"))
