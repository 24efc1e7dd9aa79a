"""Topology jobs over unit polygons: the hole-free treated region, the
coverage simplification and the union of layers whose vertices differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limes.operators import noding as nd
from limes.operators import topology as tp
from limes.session import checkpoint_dir
from limes.sources.sinks import run_folder
from limes.sources.tables import Tables


def remove_holes(spark: SparkSession, root: str) -> DataFrame:
    """Outline of the union of the treated units with every hole filled."""
    checkpoint_dir(spark)
    directed = tp.interior_left_edges(Tables(spark, root).strip_units, ["cd_mun"])
    return tp.fill_holes(tp.oriented_outline(directed))


def simplify_coverage(spark: SparkSession, root: str, keep: float = 0.01) -> DataFrame:
    """Unit polygons simplified to about 1% of their vertices, with shared
    borders kept shared and every ring kept."""
    return tp.simplify_coverage(Tables(spark, root).unit_shapes, "code_muni", keep)


def merge_unmatched_layers(units: DataFrame, tolerance_m: float = 1.0, saved: str | None = None) -> DataFrame:
    """Union of units from several surveys, for each state and as a whole (``all``), without seams.

    ``units`` has ``cd_mun``, ``sigla_uf`` and ``geom``. The outlines are
    written as polygons with their holes (``scope, part, geom``, Parquet)
    under ``saved``; the result counts and measures them. Gaps and overlaps
    narrower than ``tolerance_m`` vanish. Repeated rows count once.
    """
    spark = units.sparkSession
    checkpoint_dir(spark)
    edges = tp.interior_left_edges(units.dropDuplicates(["cd_mun", "geom"]), ["cd_mun", "sigla_uf"], keep=["sigla_uf"])
    edges = edges.withColumn("scope", F.explode(F.array(F.lit("all"), "sigla_uf"))).drop("sigla_uf")
    outline = nd.union_outline(edges, ["scope"], tolerance_m).checkpoint()
    nd.outline_polygons(outline, "scope").write.parquet(saved or run_folder(spark, "merged-layers"))
    return nd.outline_measures(outline, "scope").select("scope", "n_parts", "n_holes", "area_km2", "perimeter_km")
