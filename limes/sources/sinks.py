"""Sinks: CSV tables, one folder per category, and run folders for job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limes.session import checkpoint_dir


#: Values come back as they were: the writer trims white space unless told not to, and
#: a text may hold line breaks.
EXACT = {"header": True, "nullValue": "NA", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _replaced(df: DataFrame, pattern: str, by: str) -> DataFrame:
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), pattern, by) for c in texts})


def _marked(df: DataFrame) -> DataFrame:
    """Texts that would read as missing (``NA``, or that behind backslashes) get one more backslash."""
    return _replaced(df, r"\A(\\*NA)\z", r"\\$1")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header; missing values written as ``NA``, the text ``NA`` as ``\\NA``."""
    _marked(df).write.mode(mode).options(**EXACT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What ``write_csv`` or ``write_by_category`` wrote, value for value."""
    return _replaced(spark.read.schema(schema).options(**EXACT, multiLine=True).csv(path), r"\A\\(\\*NA)\z", "$1")


def write_by_category(df: DataFrame, path: str, column: str, mode: str = "overwrite") -> None:
    """One CSV folder per value of ``column`` in a single pass; a null value gets its own folder."""
    _marked(df).write.mode(mode).partitionBy(column).options(**EXACT).csv(path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/limes-runs/{job}-{uuid.uuid4().hex[:12]}"
