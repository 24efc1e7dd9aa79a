"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out():
    """Whether a document's label is kept back for measuring: a quarter of all ids, by their checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``(text, label)``: distinct texts of about ``limit`` labelled documents at most.

    Labels are chosen by a hash of their ``doc_id``, so reruns agree. As their
    number is bounded, they are sent to the documents and no text is shuffled
    before it is chosen. Labels that are null or have no id are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(
        F.max(label).cast("double").alias("label"))
    share = min(1.0, limit / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    chosen = known.where(place < int(share * 1_000_000))
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
        .groupBy("text").agg(F.max("label").alias("label")).checkpoint()
    )
