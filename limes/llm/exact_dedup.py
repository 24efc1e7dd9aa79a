"""Exact deduplication as a stream: a disk-backed index of every text seen so far.

``update_index`` reads the files that arrived since its last run and keeps, for
each distinct text, its digest, how often it came, and which document stays
with the place of its content. That state lives in RocksDB under the index
folder and never expires. ``labelled`` reads the index and says for every
document which one stays, after comparing the full texts behind equal digests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limes.llm.joins import join_counted
from limes.llm.stores import new_folder

#: Characters that do not count when texts are compared: ASCII white space.
SPACES = " \t\n\x0b\f\r"
SCHEMA = "doc_id long, text string"
#: State on disk instead of in memory, without the 4 MB that each partition's store else reserves.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
PLACE = ["file", "row"]


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _digested(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Each document's id, place in its file, length, text without white space, and digest."""
    body = F.translate(F.coalesce("text", F.lit("")), SPACES, "")
    return docs.select(
        "doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
        F.coalesce(F.length("text"), F.lit(0)).alias("characters"), body.alias("body"), digest(body).alias("digest"))


def _keeper() -> Column:
    """The document that stays: the most characters, then the smallest id, then one fixed place."""
    return F.max(F.struct("characters", F.bitwise_not("doc_id").alias("id"), "file", "row"))


def update_index(spark: SparkSession, source: str, index: str, digest: Callable[[Column], Column] = sha256,
                 files_per_batch: int = 10_000) -> None:
    """Add the Parquet files of ``source`` that are new since the last call to the index.

    ``source`` names a folder or a pattern. Progress is kept with the state, so
    a stopped run goes on where it was and counts no file twice.
    """
    before = {k: spark.conf.get(k, None) for k in STATE}
    for key, value in STATE.items():
        spark.conf.set(key, value)
    try:
        arriving = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
        (_digested(arriving, digest).groupBy("digest").agg(_keeper().alias("keeper"), F.count("*").alias("group_size"))
         .writeStream.format("noop").outputMode("update").option("checkpointLocation", index)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """``(digest, keep_id, keep_file, keep_row, group_size)`` for every distinct text seen so far."""
    state = spark.read.format("statestore").load(index).select("key.digest", "value.*").toDF("digest", "keeper", "group_size")
    return state.select("digest", F.bitwise_not("keeper.id").alias("keep_id"), F.col("keeper.file").alias("keep_file"),
                        F.col("keeper.row").alias("keep_row"), "group_size")


def _false_hits(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Digests that differing texts share.

    The text of every document in a group is fetched by its place and compared
    in full. Each task first reduces its equal texts to one, so a group of any
    size moves at most one text for each task.
    """
    hits = found.where("group_size > 1").select(*PLACE, "digest")
    texts = docs.select(*PLACE, "body").join(hits.hint("shuffle_hash"), PLACE)
    return texts.select("digest", "body").distinct().groupBy("digest").count().where("count > 1").select("digest")


def labelled(spark: SparkSession, source: str, index: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` for every document of ``source``, which the index must cover.

    Of texts that are equal without their ASCII white space, the one with the
    most characters stays (ties: the smallest id). A null text counts as
    empty. Of repeated rows with the same id one is ``kept``; a null id stays
    only if no other row of its group has one. Texts that merely share a
    digest are told apart. Other columns are never read.
    """
    docs = _digested(spark.read.schema(SCHEMA).parquet(source), digest)
    groups = read_index(spark, index).checkpoint()
    rows = docs.select("doc_id", *PLACE, "digest").checkpoint()
    found = join_counted(rows, groups, ["digest"], "group_size").checkpoint()
    shared = _false_hits(docs, found).checkpoint()
    if not shared.isEmpty():
        mixed = docs.join(shared, "digest", "left_semi")
        exact = mixed.groupBy("digest", "body").agg(_keeper().alias("k"), F.count("*").alias("group_size"))
        again = mixed.join(exact, ["digest", "body"]).select(
            "digest", "doc_id", *PLACE, F.bitwise_not("k.id").alias("keep_id"), F.col("k.file").alias("keep_file"),
            F.col("k.row").alias("keep_row"), "group_size")
        found = found.join(shared, "digest", "left_anti").unionByName(again)
    stays = (F.col("file") == F.col("keep_file")) & (F.col("row") == F.col("keep_row"))
    return found.select("doc_id", "keep_id", "group_size", stays.alias("kept"), "digest")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table, by a new index over it."""
    # A stream reads a table that is one file only through a pattern.
    source, index = f"{root}/documents.{{parquet}}", new_folder(spark, "text-index")
    update_index(spark, source, index)
    return labelled(spark, source, index).withColumnRenamed("digest", "text_sha256")
