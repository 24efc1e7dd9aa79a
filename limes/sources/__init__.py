"""Typed scans of the study tables, ingest jobs and sinks."""

from limes.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
