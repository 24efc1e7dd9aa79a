"""Quality rules: text statistics and an n-gram likelihood ratio to trusted text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limes.llm.texts import Grams, slices

GRAM, BITS = 3, 16
#: Runs of buckets in which tasks hand over their counts.
PARTS = 64
#: Lowest mean log ratio, trusted over raw, of a text's n-grams.
MIN_RATIO = -0.4
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def statistics(text: str) -> tuple[int, ...]:
    """Words (runs without ASCII white space), code points in words, symbol
    characters, lines with a word that equal an earlier line, and words inside
    three-word windows that occur at least twice."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each hashed n-gram occurs in all texts.

    Each task adds up its own texts and returns its counts in ``PARTS`` runs
    of buckets, one row each; the runs of all tasks are then added in as many places.
    """
    width = (1 << BITS) // PARTS

    def count(batches):
        total = np.zeros(1 << BITS, np.int64)
        for _, texts in slices(batches):
            total += np.bincount(Grams(texts, GRAM).buckets(GRAM, BITS), minlength=1 << BITS)
        yield rows(dict(enumerate(total.reshape(PARTS, width))))

    def add(batches):
        total = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield rows(total)

    def rows(total):
        runs = [run.tobytes() for run in total.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(runs, pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    found = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    out = np.zeros((PARTS, width))
    for part, counts in found.collect():
        out[part] = np.frombuffer(counts, np.int64)
    return out.ravel()


def log_ratios(trusted: DataFrame, raw: DataFrame) -> np.ndarray:
    """The log ratio of each n-gram's share in ``trusted`` to its share in ``raw``, with one added to every count."""
    target, corpus = gram_counts(trusted) + 1, gram_counts(raw) + 1
    return np.log(target / target.sum()) - np.log(corpus / corpus.sum())


def apply_rules(docs: DataFrame, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``(doc_id, statistics..., ratio, base_failed, kept)`` for every document.

    ``base_failed`` marks texts under 50 words and texts with over half of
    their words in repeated windows. Others are kept when the mean log ratio
    of their n-grams is at least ``min_ratio``; the mean makes long and short
    texts comparable. Null texts count as empty ones and fail.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def score(batches):
        for batch, texts in slices(batches):
            grams = Grams(texts, GRAM)
            ratio = np.add.reduceat(shared.value[grams.buckets(GRAM, BITS)], grams.bounds) / grams.sizes
            found = np.array([statistics(t) for t in texts], np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *map(pa.array, found), pa.array(ratio)], ["doc_id", *STATISTICS, "ratio"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS) + ", ratio double"
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        docs.select("doc_id", "text").mapInArrow(score, schema)
        .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio))
    )


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules for every document, against all documents labelled as good.

    Copies count on both sides, so a text does not look rare among trusted ones for being frequent.
    """
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    # Labels grow with the documents, so they are never broadcast; hashing them spares sorting texts.
    trusted = docs.join(labels.where("quality = 1").select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")
    return apply_rules(docs, log_ratios(trusted, docs))
