"""Ingest jobs: folders of event workbooks and of polygon layers into typed
tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limes.operators.noding import align_vertices
from limes.operators.projections import from_projected
from limes.operators.spatial import known_crs, polygons_to_wgs84
from limes.session import checkpoint_dir
from limes.sources.layers import read_layers
from limes.sources.sinks import run_folder
from limes.sources.tables import SCHEMAS
from limes.sources.workbooks import read_workbooks


def ingest_event_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The event sheets of every workbook in ``folder`` as one table with the
    event-sheet schema (15 columns in sheet order) and the source file."""
    return read_workbooks(spark, folder, SCHEMAS["security_events"])


def ingest_polygon_layers(spark: SparkSession, folder: str, layer_schema: T.StructType) -> DataFrame:
    """Every record of every polygon layer in ``folder``, attributes typed by
    position with ``layer_schema``; coordinates stay as delivered, with the
    declared reference system in ``crs``."""
    return read_layers(spark, folder, layer_schema)


def unify_layer_reference_systems(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Every feature of the layers under ``folder`` in WGS84, with its bounds.

    A layer's files lie in a folder with the layer's name, and a feature's id
    is its first attribute as text. Layer files whose reference system is
    missing or unknown give no rows: they are listed, with what they declare,
    as Parquet under ``report`` and counted in the log.
    """
    layers = read_layers(spark, folder, T.StructType([T.StructField("id", T.StringType())]))
    report = report or run_folder(spark, "unplaced-layers")
    layers.filter(~known_crs("crs")).groupBy(F.col("folder").alias("layer"), F.col("layer").alias("file"), "crs") \
        .agg(F.count(F.lit(1)).alias("features")).write.parquet(report)
    left_out = spark.read.parquet(report).count()
    if left_out:
        logging.getLogger(__name__).warning("%d layer files have no known reference system; see %s", left_out, report)
    placed = polygons_to_wgs84(layers.filter(known_crs("crs")), "crs")
    points = F.flatten(F.flatten("geom"))
    bounds = [fn(points[k]).alias(f"{k}_{name}")
              for k in ("lon", "lat") for name, fn in (("min", F.array_min), ("max", F.array_max))]
    return placed.select(F.col("folder").alias("layer"), "id", "geom", *bounds)


def import_projected_layers(layers: DataFrame) -> DataFrame:
    """Polygon layers in projected metres as one WGS84 map, with bounds in metres and degrees.

    ``layers`` has ``source``, ``id``, the declared code ``epsg`` and ``geom``
    in that system's metres. A border that reached two systems comes back with
    tiny differences; its vertices are made exactly equal again, so that
    neighbours still share it. A code that is not known is an error.
    """
    checkpoint_dir(layers.sparkSession)
    points = F.flatten(F.flatten("geom"))
    bounds = lambda names: [fn(points[k]).alias(f"{name}_{end}") for k, name in names for end, fn in (("min", F.array_min), ("max", F.array_max))]
    measured = layers.select("source", "id", "epsg", *bounds((("lon", "x"), ("lat", "y"))), "geom")
    placed = align_vertices(from_projected(measured, "epsg").checkpoint(), ["source", "id"], 0.003)
    return placed.select("source", "id", "epsg", "x_min", "x_max", "y_min", "y_max", *bounds((("lon", "lon"), ("lat", "lat"))), "geom")
