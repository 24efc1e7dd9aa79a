"""From raw documents to token ids for training, in five stages.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, sf_dir)``,
where ``docs`` is what the stage before left and ``sf_dir`` the folder of the
tables, and returns a DataFrame. ``run`` writes each stage's result as Parquet
and reads it again for the next, so a lost executor costs one stage's tasks at
most and every stage plans with known sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from limes.llm import byte_bpe, mixture, neighbour_quality, simhash, toxicity
from limes.llm.labelled import held_out
from limes.llm.stores import new_folder


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that the toxicity classifier rejects."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, _labels(spark, sf_dir)))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that the quality classifier rejects."""
    return neighbour_quality.with_quality(docs, neighbour_quality.fit_neighbours(docs, _labels(spark, sf_dir)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources by their weights; documents of short sources come more than once."""
    return mixture.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return byte_bpe.encode_documents(docs, byte_bpe.default_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
