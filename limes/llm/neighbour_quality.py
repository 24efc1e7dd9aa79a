"""Quality: nearest-neighbour voting among latent-semantic vectors."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limes.llm.labelled import held_out, labelled_sample
from limes.llm.texts import Grams, runs, slices

BITS = 11
#: Labelled documents kept as neighbours at most, their latent dimensions, and voters for each text.
NEIGHBOURS, DIMENSIONS, VOTERS = 8_000, 64, 15
THRESHOLD = 0.7
#: Characters of text whose terms are counted at once; each takes about a hundred bytes.
CHARACTERS = 100_000


def term_shares(texts: list[str]) -> np.ndarray:
    """A row for each text: the square root of each term's share of the text.

    Terms are hashed three-character runs, case kept, and one last column for
    words that repeat the word before them.
    """
    size = 1 << BITS
    shares = np.empty((len(texts), size + 1), np.float32)
    for start, end in runs(list(map(len, texts)), CHARACTERS):
        grams = Grams(texts[start:end], 3)
        counts = np.bincount(grams.owner * size + grams.buckets(3, BITS), minlength=(end - start) * size).reshape(-1, size)
        shares[start:end, :size] = np.sqrt(counts / grams.sizes[:, None])
    for i, text in enumerate(texts):
        words = text.split()
        shares[i, size] = np.sqrt(sum(map(eq, words, words[1:])) / max(1, len(words)))
    return shares


@dataclass
class NeighbourModel:
    """Term weights, the latent directions, and the labelled vectors with their labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    voters: int = VOTERS

    def embed(self, shares: np.ndarray) -> np.ndarray:
        latent = (shares * self.weights) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def scores(self, texts: list[str], block: int = 256) -> np.ndarray:
        """The share of label 1 among each text's nearest neighbours, each weighted by its cosine."""
        out = np.full(len(texts), 0.5)
        if not len(self.labels):
            return out
        voters = min(self.voters, len(self.labels))
        for low in range(0, len(texts), block):
            cosine = self.embed(term_shares(texts[low : low + block])) @ self.vectors.T
            nearest = np.argpartition(cosine, -voters, axis=1)[:, -voters:]
            vote = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 1e-6).astype(np.float64) ** 8
            out[low : low + block] = (vote * self.labels[nearest]).sum(axis=1) / vote.sum(axis=1)
        return out


def fit_neighbours(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = NEIGHBOURS,
                   dimensions: int = DIMENSIONS) -> NeighbourModel:
    """Latent-semantic vectors of at most about ``limit`` labelled documents.

    The term rows of this bounded sample come to the driver, where a
    decomposition of their term-by-term products gives the directions.
    Without labels the model scores every text 0.5.
    """

    def shares(batches):
        for batch, texts in slices(batches):
            for low in range(0, len(texts), 512):
                rows = term_shares(texts[low : low + 512]).astype(np.float16)
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(low, 512), pa.array([r.tobytes() for r in rows])], ["label", "terms"])

    sample = labelled_sample(docs, labels, label, limit)
    found = sample.mapInArrow(shares, "label double, terms binary").orderBy(F.xxhash64("terms")).toArrow()
    labels, terms = found.column("label").to_numpy(), np.empty((found.num_rows, (1 << BITS) + 1), np.float16)
    if not len(terms):
        return NeighbourModel(np.empty(0), np.empty(0), np.empty(0), np.empty(0))
    for i, row in enumerate(found.column("terms")):
        terms[i] = np.frombuffer(row.as_buffer(), np.float16)
    del found
    blocks = [terms[low : low + 500] for low in range(0, len(terms), 500)]  # whole copies in 32 bits would double the driver's memory
    seen = sum((block > 0).sum(axis=0) for block in blocks)
    weights = np.log((1 + len(terms)) / (1 + seen)).astype(np.float32) + 1
    products = np.zeros((terms.shape[1],) * 2, np.float32)
    for block in blocks:
        weighted = block * weights
        products += weighted.T @ weighted
    directions = np.linalg.eigh(products)[1][:, -dimensions:].copy()
    model = NeighbourModel(weights, directions, np.empty(0), labels)
    model.vectors = np.vstack([model.embed(block) for block in blocks])
    return model


def score_quality(docs: DataFrame, model: NeighbourModel, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(shared.value.scores(texts))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def with_quality(docs: DataFrame, model: NeighbourModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns, in one pass and without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch, texts in slices(batches):
            yield batch.filter(pa.array(shared.value.scores(texts) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out labels."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_neighbours(docs, labels.where(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
