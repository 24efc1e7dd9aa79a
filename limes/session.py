"""Session helpers: a configured local session for tests and a checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "limes") -> SparkSession:
    """A local session sized for tests and benchmarks (AQE on, UI off, UTC)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent in a local session (tests), a fresh folder is
    made and registered, so ``DataFrame.checkpoint()`` works the same way. On
    a cluster the setting is required: a folder on one machine would not
    survive the loss of that machine, and other executors could not read it.
    """
    shared, context = spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext
    if not context.getCheckpointDir():
        if not shared and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder (HDFS, S3, ...) on a cluster")
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="limes-ckpt-"))
    return shared or context.getCheckpointDir()
