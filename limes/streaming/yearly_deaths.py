"""Keep the per-unit, per-year violent-death table current as records arrive.

The saved table is a folder of versions, ``version=<n>/data`` (Parquet) and
``version=<n>/loads`` (the load ids it contains). A version counts once both
parts are written, so a job stopped half-way leaves the previous version in
force and a rerun rewrites the same version: neither path counts a record
twice.

* ``maintain_violent_deaths`` streams death records from a folder. The
  running sums per (unit, year) live in the stream's state store under its
  checkpoint; each micro-batch emits the keys it changed (late records
  included, so a year loaded years later is updated). The saved table keeps
  the stream's part of each count in a column of its own, so batch loads and
  stream batches may follow each other in any order.
* ``merge_load`` adds one batch load of records to the saved table by
  (unit, year); a load id already in the table is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from limes.functions.codes import is_violent_cause
from limes.sources.tables import SCHEMAS

KEYS = ["id_municipio", "ano"]
VALUE = "mortes_violentas"
#: The part of a count that came from the stream.
STREAMED = "streamed"
#: The state has one small row per (unit, year), however many records arrive, and every
#: batch loads and saves each of its partitions: many partitions cost more than the rows.
STATE_PARTITIONS = 12


def violent_rows(deaths: DataFrame) -> DataFrame:
    return deaths.filter(F.col("id_municipio").isNotNull() & is_violent_cause(F.col("causa_basica"))) \
        .select(*KEYS, F.coalesce(F.col("numero_obitos"), F.lit(0)).cast("bigint").alias("_n"))


def yearly_counts(deaths: DataFrame) -> DataFrame:
    """Violent deaths per (unit, year); null counts add 0, repeats count each time."""
    return violent_rows(deaths).groupBy(*KEYS).agg(F.sum("_n").cast("bigint").alias(VALUE))


# ----------------------------------------------------------------- versions
def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, table: str) -> list[int]:
    """Committed versions of ``table``, ascending."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            base = f"{table.rstrip('/')}/{name}"
            if all(fs.exists(_fs(spark, f"{base}/{p}/_SUCCESS")[1]) for p in ("data", "loads")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _version_path(table: str, v: int) -> str:
    return f"{table.rstrip('/')}/version={v:012d}"


def _latest(spark: SparkSession, table: str) -> int | None:
    vs = _versions(spark, table)
    return vs[-1] if vs else None


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest committed version of the saved table."""
    v = _latest(spark, table)
    if v is None:
        raise FileNotFoundError(f"no committed version under {table}")
    return spark.read.parquet(f"{_version_path(table, v)}/data").select(*KEYS, VALUE)


def _loads(spark: SparkSession, table: str, v: int | None) -> DataFrame:
    if v is None:
        return spark.createDataFrame([], "load_id string")
    return spark.read.parquet(f"{_version_path(table, v)}/loads")


def _write_version(spark: SparkSession, table: str, v: int, data: DataFrame, loads: DataFrame) -> None:
    path = _version_path(table, v)
    data.select(*KEYS, VALUE, STREAMED).write.mode("overwrite").parquet(f"{path}/data")
    loads.select("load_id").coalesce(1).write.mode("overwrite").parquet(f"{path}/loads")


def save_initial(spark: SparkSession, table: str, deaths: DataFrame, load_id: str) -> None:
    """Start a saved table from a first load of records (version 0)."""
    _write_version(spark, table, 0, yearly_counts(deaths).withColumn(STREAMED, F.lit(0).cast("bigint")),
                   spark.createDataFrame([(load_id,)], "load_id string"))


def merge_load(spark: SparkSession, table: str, deaths: DataFrame, load_id: str) -> bool:
    """Merge one load of death records into the saved table by (unit, year).

    Keys in the load get the old value plus the load's count; other keys stay.
    Returns False, changing nothing, when ``load_id`` is already in the table.
    """
    v = _latest(spark, table)
    if v is None:
        save_initial(spark, table, deaths, load_id)
        return True
    loads = _loads(spark, table, v)
    if loads.filter(F.col("load_id") == load_id).limit(1).count() > 0:
        return False
    current = spark.read.parquet(f"{_version_path(table, v)}/data")
    delta = yearly_counts(deaths).withColumnRenamed(VALUE, "_add")
    merged = current.join(delta, KEYS, "full_outer").select(
        *KEYS, (F.coalesce(F.col(VALUE), F.lit(0)) + F.coalesce(F.col("_add"), F.lit(0))).cast("bigint").alias(VALUE),
        F.coalesce(STREAMED, F.lit(0)).cast("bigint").alias(STREAMED))
    _write_version(spark, table, v + 1, merged,
                   loads.unionByName(spark.createDataFrame([(load_id,)], "load_id string")))
    return True


# ---------------------------------------------------------------- streaming
def _upsert_batch(table: str, checkpoint: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, load = batch.sparkSession, f"{checkpoint}#{batch_id}"
        last = _latest(spark, table)
        loads = _loads(spark, table, last)
        if loads.filter(F.col("load_id") == load).limit(1).count() > 0:
            return  # written before the stream stopped
        now = batch.select(*KEYS, F.col(VALUE).cast("bigint").alias("_now"))
        if last is None:
            data = now.select(*KEYS, F.col("_now").alias(VALUE), F.col("_now").alias(STREAMED))
        else:
            old = spark.read.parquet(f"{_version_path(table, last)}/data")
            streamed = F.coalesce("_now", STREAMED)
            other = F.coalesce(VALUE, F.lit(0)) - F.coalesce(STREAMED, F.lit(0))
            data = old.join(now, KEYS, "full_outer").select(*KEYS, (other + streamed).alias(VALUE), streamed.alias(STREAMED))
        _write_version(spark, table, 0 if last is None else last + 1, data,
                       loads.unionByName(spark.createDataFrame([(load,)], "load_id string")))

    return write


def maintain_violent_deaths(spark: SparkSession, source: str, table: str, checkpoint: str,
                            files_per_batch: int | None = None) -> StreamingQuery:
    """Process every record file now in ``source`` and stop.

    Records are read with the death-record schema; state and progress live
    under ``checkpoint``, so a later call picks up only files that arrived
    since and a stopped run resumes without counting any file twice. The
    state has at most ``STATE_PARTITIONS`` partitions, a number that stays as
    it was when the checkpoint was first used.
    """
    reader = spark.readStream.schema(SCHEMAS["death_counts"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = violent_rows(reader.parquet(source)).groupBy(*KEYS).agg(F.sum("_n").alias(VALUE))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert_batch(table, checkpoint)).trigger(availableNow=True))
    # The stream copies the session's settings when it starts.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), STATE_PARTITIONS))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
