"""Mixing sources to target weights by random order and exact budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Weights dealt to the sources in the order of their names, again and again.
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
#: Documents in one range of random keys; a source has as many ranges as it needs.
RANGE_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Words (runs without ASCII white space) in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``(source, source_size, source_rows, target)``: one row for each source.

    The sources share the size of all documents by weight. No target exceeds
    ``max_epochs`` times its source's size; what is above goes to the others by
    weight until none is above. With the sources in order of limit over
    weight, that end state is one common level: each source gets the smaller
    of its limit and its weight times the level. Windows here run over one
    row for each source. Names sort by code point, a null name last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    before = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    level = (F.sum("source_size").over(every) - earlier("limit")) / (F.sum("weight").over(every) - earlier("weight"))
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")).cast("double"))
        .withColumn("limit", F.col("source_size") * max_epochs)
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(every))
        .select("source", "source_size", "source_rows",
                F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target"))
    )


def mix(docs: DataFrame, seed: int = 11, weights: tuple = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``(doc_id, key, size, source_size, target, taken)``: what the mix takes of each document.

    Each document gets a random key from a hash of its id and text, so reruns
    agree. A source is taken whole as often as its target allows; the rest
    comes from its documents in key order until the budget is used up, the
    last one in part. The running totals are distributed: keys are cut into
    ranges, the ranges' sums are added up first, and each range then adds its
    own documents, so a source with most of the rows uses many tasks. Null
    texts have size 0 and are taken with 0 words; null sources form one source.
    """
    sized = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")
    ).checkpoint()
    targets = source_targets(sized, weights, max_epochs)
    ranges = F.ceil(F.col("source_rows") / RANGE_ROWS) * 16
    dealt = (
        sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("range", F.floor((F.shiftrightunsigned("key", 1) / F.lit(float(2**63))) * ranges))
    )
    sums = dealt.groupBy("name", "range").agg(F.sum("size").alias("range_size"))
    up_to = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("name").alias("of"), F.col("range").alias("nth"),
                       F.coalesce(F.sum("range_size").over(up_to), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("name", "range").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.expr("floor(target) div source_size")).otherwise(0)
    left = budget - F.col("epochs") * F.col("source_size") - F.col("ahead") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    return (
        dealt.withColumn("order", F.shiftrightunsigned("key", 1))
        .join(sums, F.col("name").eqNullSafe(F.col("of")) & (F.col("range") == F.col("nth")))
        .withColumn("epochs", epochs)
        .withColumn("left", left)
        .select("doc_id", "key", "size", "source_size", "target",
                (F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", "left"))).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, seed: int = 11, weights: tuple = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The documents of the mix, with all their columns, each as often as it is taken.

    The one document of a source that its budget cuts goes in whole, so no
    text is shortened and a source exceeds its target by less than a document.
    Documents without words are not taken.
    """
    parts = mix(docs, seed, weights, max_epochs).where("taken > 0")
    times = parts.groupBy("key").agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("times"))
    return (  # a document travels as one value, so its columns may have any names
        docs.select(F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"), F.struct("*").alias("document")).join(times, "key")
        .select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")
    )


def mixed_source_budgets(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of the ``documents`` table by the standard weights takes of each document."""
    return mix(spark.read.parquet(f"{root}/documents.parquet")).drop("key")
