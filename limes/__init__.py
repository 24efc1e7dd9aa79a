"""limes: measure what changes at a geographic boundary, on Spark.

The package turns event and death records into per-unit indicators, derives a
spatial design (treatment groups, border lines, signed distances) from polygon
and point tables, and estimates boundary effects with regression discontinuity
and linear models, sweeping many specifications in shared distributed passes.

Subpackages
-----------
sources    typed scans, ingest jobs and sinks
functions  column expressions (cause codes, great-circle geometry, formatting)
operators  DataFrame -> DataFrame building blocks (indicators, spatial, design,
           rd, linear, describe)
plans      the jobs that compose operators over the study tables
streaming  incremental maintenance of the yearly death series
"""

__version__ = "0.1.0"
