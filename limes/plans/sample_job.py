"""Jobs that examine the study sample before any regression: who drops out,
how violence moved over the years, whether neighbours resemble each other, and
whether the town points lie in their own units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limes.operators import autocorrelation, cohort
from limes.operators.indicators import COVARIATES
from limes.operators.spatial import locate_points
from limes.plans.indicator_job import municipal_table, rates_per_100k, violent_deaths_by_unit_year
from limes.plans.spatial_job import design_for
from limes.sources.tables import Tables, read_vintage

MAP_YEAR, SEAT_YEAR = 2020, 2010


def _with_unit_id(features: DataFrame) -> DataFrame:
    return features.select(F.col("code_muni").cast("string").alias("id_municipio"), "geom")


def sample_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Per arc and group, how many sampled units the regressions keep and what the others lack."""
    return cohort.attrition(design_for(spark, root).sample, _with_unit_id(Tables(spark, root).unit_seats),
                            municipal_table(spark, root), COVARIATES)


def violence_trend_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Yearly violent-death rates of treated and control units per arc, with their gap."""
    return cohort.yearly_rates(design_for(spark, root).sample, Tables(spark, root).population_counts,
                               violent_deaths_by_unit_year(spark, root))


def violence_spatial_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    """Moran's I of violent-death rates over bordering sampled units, per arc and for all."""
    design = design_for(spark, root)
    rates = rates_per_100k(spark, root).filter(F.col("mortes_violentas").isNotNull())
    units = design.sample.join(rates, "id_municipio").select(
        F.col("id_municipio").alias("id"), F.col("mortes_violentas").alias("value"),
        F.explode(F.array_compact(F.array("arcos", F.lit("all")))).alias("scope")).checkpoint()
    edges = design.unit_edges.join(design.sample.select("id_municipio"), "id_municipio", "left_semi")
    return autocorrelation.morans_i(units, autocorrelation.bordering_units(edges, "id_municipio").checkpoint())


def match_seats_to_map(spark: SparkSession, root: str) -> DataFrame:
    """The unit of the 2020 map that holds each 2010 town point, beside the point's own unit."""
    units = _with_unit_id(read_vintage(spark, root, "unit_shapes", MAP_YEAR))
    seats = _with_unit_id(read_vintage(spark, root, "unit_seats", SEAT_YEAR))
    points = seats.select(F.col("id_municipio").alias("id"), "geom.lon", "geom.lat").dropna()
    held = locate_points(points, units, "id_municipio")
    own = F.max(F.when(F.col("id") == F.col("rid"), F.col("rid")))
    located = held.groupBy(F.col("id").alias("id_municipio")).agg(F.coalesce(own, F.min("rid")).alias("located_in"))
    placed = points.select(F.col("id").alias("id_municipio"), F.lit(True).alias("_placed")).distinct()
    codes = units.select("id_municipio").union(seats.select("id_municipio")).distinct()
    status = (F.when(F.col("_placed").isNull(), "no_seat").when(F.col("located_in").isNull(), "outside")
              .when(F.col("located_in") == F.col("id_municipio"), "own_unit").otherwise("other_unit"))
    return codes.join(placed, "id_municipio", "left").join(located, "id_municipio", "left") \
        .select("id_municipio", "located_in", status.alias("status"))
