"""Jobs that set units beside those they border on: the strip's effect between
neighbours, rates steadied by the neighbourhood, and violence that spills over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limes.operators import design as dz
from limes.operators.autocorrelation import bordering_units
from limes.operators.bordering import pair_contrasts, smoothed_rates, spatial_lag_fit
from limes.operators.indicators import latest_population, per_capita
from limes.plans.analysis_job import analysis_frame
from limes.plans.estimation_job import ols_model
from limes.plans.indicator_job import STUDY_YEAR, violent_deaths_by_unit, violent_deaths_by_unit_year
from limes.plans.spatial_job import design_for
from limes.sources.tables import Tables


def _neighbours(spark: SparkSession, root: str) -> DataFrame:
    return bordering_units(design_for(spark, root).unit_edges, "id_municipio")


def border_pair_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Yearly violent-death rates of treated units minus those of the control
    units they border on, per arc and for all."""
    design, c = design_for(spark, root), F.col
    treated = design.treated_ids.withColumn("treated", F.lit(True))
    units = design.units.select("id_municipio", dz.arc_of(c("abbrev_state")).alias("arc")) \
        .join(treated, "id_municipio", "left").fillna(False, ["treated"])
    sides = _neighbours(spark, root).join(units.toDF("a", "arc_a", "treated_a"), "a").join(units.toDF("b", "arc_b", "treated_b"), "b") \
        .filter(c("treated_a") != c("treated_b"))
    pairs = sides.select(*[F.when(c("treated_a"), c(x)).otherwise(c(y)).alias(name) for name, x, y in
                           (("treated", "a", "b"), ("control", "b", "a"), ("arc", "arc_a", "arc_b"))])
    people = Tables(spark, root).population_counts.filter("populacao > 0").dropDuplicates(["id_municipio", "ano"])
    rates = people.join(violent_deaths_by_unit_year(spark, root), ["id_municipio", "ano"], "left").select(
        "id_municipio", "ano", per_capita(F.coalesce("mortes_violentas", F.lit(0)), c("populacao")).alias("rate"))
    yearly = pairs.join(rates.toDF("treated", "ano", "rate_t"), "treated").join(rates.toDF("control", "ano", "rate_c"), ["control", "ano"])
    scopes = F.explode(F.array_compact(F.array(F.lit("all"), "arc")))
    rows = yearly.select(scopes.alias("scope"), "ano", "treated", "control", (c("rate_t") - c("rate_c")).alias("d")).checkpoint()
    return pair_contrasts(rows, ["scope", "ano"])


def smoothed_violence_rates(spark: SparkSession, root: str, year: int = STUDY_YEAR) -> DataFrame:
    """Violent-death rates of one year, with those of small units steadied by their neighbours'."""
    people = latest_population(Tables(spark, root).population_counts, year).filter("populacao > 0")
    units = design_for(spark, root).units.select("id_municipio").join(people, "id_municipio") \
        .join(violent_deaths_by_unit(spark, root, year), "id_municipio", "left") \
        .select(F.col("id_municipio").alias("id"), F.coalesce("mortes_violentas", F.lit(0)).alias("deaths"), F.col("populacao").alias("people"))
    return smoothed_rates(units, _neighbours(spark, root)).withColumnRenamed("id", "id_municipio")


def spatial_lag_regression(spark: SparkSession, root: str, sample: str = "seats_inside_strip", outcome: str = "valor_2019") -> DataFrame:
    """The strip's effect on a yearly homicide rate when violence may spill over between bordering units."""
    model = ols_model(sample, outcome)
    group, arcs = model.factors
    fit = spatial_lag_fit(analysis_frame(spark, root), _neighbours(spark, root).checkpoint(), "id_municipio", model,
                          {group: [dz.CONTROL, dz.TREATMENT], arcs: list(dz.ARCS)})
    return fit.withColumn("term", F.regexp_replace("term", f"^{group}", "Grupos"))
