"""The analysis frame: the spatial design joined to the municipal table, with
arc dummies and the two treatment schemes. The estimation and descriptive
jobs all start from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limes.operators import design as dz
from limes.operators.indicators import COVARIATES
from limes.plans.indicator_job import municipal_table
from limes.plans.spatial_job import design_for
from limes.sources.sinks import run_folder
from limes.sources.tables import table_stamps

FRAME_COLUMNS = ["id_municipio", "arcos", "label", "distancia_fronteira_interior", "mortes_violentas",
                 "dummy_arco_central", "dummy_arco_norte", "dummy_arco_sul", "Grupos", "Grupo"]


_FRAMES: dict[tuple, DataFrame] = {}


def analysis_frame(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the design table (polygons dropped) and of the municipal
    table, with arc dummies and the treatment schemes.

    Checkpointed once per application and state of the tables' files, since
    every estimation and descriptive job of a run starts from it.
    """
    key = (spark.sparkContext.applicationId, table_stamps(spark, root))
    if key not in _FRAMES:
        design = design_for(spark, root).design.drop("geom")
        muni = municipal_table(spark, root).drop("nome", "sigla_uf").filter(F.col("id_municipio").isNotNull())
        frame = design.join(muni, "id_municipio", "left")
        _FRAMES[key] = dz.with_analysis_columns(frame).checkpoint(eager=True)
    return _FRAMES[key]


def forget_frames() -> None:
    """Drop the reused analysis frames (and design stages)."""
    from limes.plans.spatial_job import forget_designs

    _FRAMES.clear()
    forget_designs()


def build_analysis_frame(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save the analysis frame as Parquet for the estimation jobs and return its key columns."""
    out = out or run_folder(spark, "analysis-frame")
    analysis_frame(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*FRAME_COLUMNS)


def moderator_columns(spark: SparkSession, root: str) -> DataFrame:
    """The seven covariates and each one times the signed distance to the cutoff."""
    f = analysis_frame(spark, root).filter(F.col("id_municipio").isNotNull())
    f = dz.moderator_columns(f, COVARIATES, "distancia_fronteira_interior")
    cols = [n for c in COVARIATES for n in (f"z_{c}", f"xz_{c}")]
    return f.select("id_municipio", *cols)


def seat_design_sample(spark: SparkSession, root: str) -> DataFrame:
    """All controls plus treated units whose seat lies strictly under 150 km of the land border."""
    return seat_sample(analysis_frame(spark, root)).select(
        "id_municipio", "groups", (F.col("distancia_fronteira_terrestre") / 1000.0).alias("x_km"))


def seat_sample(f: DataFrame) -> DataFrame:
    """All controls plus treated units whose seat is strictly under 150 km
    from the land border (a treated unit without a seat distance is left out)."""
    keep = (F.col("groups") == dz.CONTROL) | (
        (F.col("groups") == dz.TREATMENT) & (F.col("distancia_fronteira_terrestre") < F.lit(150000.0)))
    return f.filter(keep)
