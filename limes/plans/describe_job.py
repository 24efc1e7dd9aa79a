"""Descriptive jobs: balance, totals and shares by arc, crosstabs, label
frequencies, outcome densities and the tables behind RD plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limes.operators import describe as ds
from limes.operators import design as dz
from limes.operators.indicators import COVARIATES
from limes.plans.analysis_job import analysis_frame, seat_sample
from limes.plans.spatial_job import design_for
from limes.sources.tables import Tables

X = "distancia_fronteira_interior"
Y = "mortes_violentas"
STUDY_YEAR = 2019


def balance_table(spark: SparkSession, root: str) -> DataFrame:
    """Mean, SD, min and max of each covariate and the outcome, by treatment group."""
    return ds.balance(analysis_frame(spark, root), list(COVARIATES) + [Y], "groups")


def seat_design_balance(spark: SparkSession, root: str) -> DataFrame:
    """The balance table of the seat design's sample: every control unit and
    the treated units whose seat lies under 150 km from the land border, so
    the groups the seat-distance RD compares can be checked side by side."""
    return ds.balance(seat_sample(analysis_frame(spark, root)), list(COVARIATES) + [Y], "groups")


def arc_totals_and_shares(spark: SparkSession, root: str, year: int = STUDY_YEAR) -> DataFrame:
    """Treated units, their population and strip area by arc, with shares of the total."""
    t = Tables(spark, root)
    pop = t.population_counts.filter(F.col("ano") == year) \
        .select(F.col("id_municipio").alias("cd_mun"), "populacao").dropDuplicates(["cd_mun"])
    units = t.strip_units.select("cd_mun", "sigla_uf", "area_int").join(pop, "cd_mun", "left") \
        .withColumn("arcos", dz.arc_of(F.col("sigla_uf")))
    out = ds.totals_with_shares(
        units, "arcos",
        {"units": F.count(F.lit(1)), "populacao": F.coalesce(F.sum("populacao"), F.lit(0)).cast("bigint"),
         "area_int": F.sum("area_int")},
        {"pct_pop": "populacao", "pct_area": "area_int"})
    return out.select("arcos", "is_total", "units", "populacao", "area_int", "pct_pop", "pct_area")


def seat_inside_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Per arc, treated units whose seat is inside, outside or missing the 150 km band."""
    d = design_for(spark, root).design.filter(F.col("groups") == dz.TREATMENT)
    status = F.when(F.col("m_sedeff"), "inside").when(~F.col("m_sedeff"), "outside").otherwise("missing")
    return ds.crosstab_percent(d.withColumn("status", status), "arcos", "status") \
        .select("arcos", "status", "n", "pct", "cell")


def label_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Exposure labels by frequency."""
    return ds.frequency(design_for(spark, root).design, "label")


def difference_in_means(spark: SparkSession, root: str) -> DataFrame:
    """Treated minus control mean of violent deaths per arc, with its classical standard error."""
    return ds.difference_in_means(analysis_frame(spark, root), "arcos", "groups", Y, dz.TREATMENT, dz.CONTROL)


def outcome_density_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of violent-death rates per treatment group on a common grid."""
    return ds.kernel_density(analysis_frame(spark, root), "groups", Y)


def rd_binned_scatter(spark: SparkSession, root: str, nbins: int = 50) -> DataFrame:
    """50 evenly spaced bins per side of the cutoff, per arc."""
    return ds.binned_scatter(analysis_frame(spark, root), "arcos", X, Y, 0.0, nbins) \
        .select("arcos", "side", "bin", "mid", "mean_x", "mean_y", "n")


def rd_binned_scatter_auto_bins(spark: SparkSession, root: str) -> DataFrame:
    """Evenly spaced bins per side with a data-driven count, per arc."""
    return ds.binned_scatter_auto(analysis_frame(spark, root), "arcos", X, Y, 0.0)


def rd_density_test(spark: SparkSession, root: str, h: float = 60000.0) -> DataFrame:
    """Per arc, the jump in the density of the signed distance at the cutoff:
    a sorting of units across the line would show here."""
    return ds.density_discontinuity(analysis_frame(spark, root), "arcos", X, 0.0, h)


def rd_global_polynomial_curve(spark: SparkSession, root: str, order: int = 4) -> DataFrame:
    """Fourth-order polynomial per side of the cutoff, per arc, on a 100-point grid."""
    return ds.polynomial_curve(analysis_frame(spark, root), "arcos", X, Y, 0.0, order)


def _arc_case_sql(col: str) -> str:
    return "CASE " + " ".join(
        f"WHEN {col} IN ({', '.join(repr(s) for s in states)}) THEN '{arc}'" for arc, states in dz.ARCS.items()
    ) + " END"


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# share table above; the tests compare the job with it.
ARC_TOTALS_AND_SHARES_SQL = f"""
WITH pop AS (SELECT DISTINCT id_municipio, populacao FROM population_counts WHERE ano = {STUDY_YEAR}),
u AS (SELECT s.cd_mun, {_arc_case_sql("s.sigla_uf")} AS arcos, s.area_int, p.populacao
      FROM strip_units s LEFT JOIN pop p ON s.cd_mun = p.id_municipio),
g AS (SELECT arcos, false AS is_total, count(*) AS units, CAST(coalesce(sum(populacao), 0) AS BIGINT) AS populacao,
             sum(area_int) AS area_int FROM u GROUP BY arcos
      UNION ALL
      SELECT NULL, true, count(*), CAST(coalesce(sum(populacao), 0) AS BIGINT), sum(area_int) FROM u)
SELECT arcos, is_total, units, populacao, area_int,
       populacao * 100.0 / (SELECT populacao FROM g WHERE is_total) AS pct_pop,
       area_int * 100.0 / (SELECT area_int FROM g WHERE is_total) AS pct_area
FROM g
"""
