"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limes.llm.labelled import held_out, labelled_sample
from limes.llm.texts import Grams, slices

GRAMS = (4, 5, 6)
BITS = 20
#: Labelled documents that a model is fitted on at most.
TRAINING_DOCUMENTS = 12_000
#: Standard errors by which an n-gram's share in toxic texts must differ from that in clean ones.
#: With a tenth of the texts toxic, an n-gram that two toxic texts and no clean one hold passes.
MIN_DIFFERENCE = 3.0
THRESHOLD = 0.3
#: Characters of text whose n-grams are worked on at once; each takes hundreds of bytes.
CHARACTERS = 100_000


@dataclass
class ToxicityModel:
    """The weights of the n-gram buckets that matter; all others weigh nothing."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        owner, feature = present(texts, self.buckets)
        total = np.bincount(owner, self.weights[feature], len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def present(texts: list[str], chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(text, bucket)`` for every n-gram bucket present in each text, once; with
    ``chosen`` (sorted) only those, by their position in it."""
    grams = Grams([t.lower() for t in texts], max(GRAMS))
    place = None
    if chosen is not None:
        place = np.full(1 << BITS, -1, np.int32)
        place[chosen] = np.arange(len(chosen))
    found = []
    for n in GRAMS:
        bucket, owner = grams.buckets(n, BITS), grams.owner
        if place is not None:
            bucket = place[bucket]
            hit = np.flatnonzero(bucket >= 0)
            bucket, owner = bucket[hit], owner[hit]
        found.append(np.unique((owner.astype(np.int64) << BITS) | bucket))
    both = np.unique(np.concatenate(found))
    return both >> BITS, both & ((1 << BITS) - 1)


def gram_ratios(sample: DataFrame, least: float = MIN_DIFFERENCE) -> DataFrame:
    """``(bucket, ratio)`` of all n-grams in two texts or more that tell toxic from clean
    ones. The ratio is the naive Bayes log-count ratio. There are ``2**BITS`` buckets at most."""

    def count(batches):
        for batch, texts in slices(batches, characters=CHARACTERS):
            label = batch.column("label").to_numpy()
            owner, bucket = present(texts)
            buckets, at = np.unique(bucket, return_inverse=True)
            toxic = np.bincount(at, label[owner], len(buckets)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets), pa.array(toxic), pa.array(np.bincount(at, minlength=len(buckets)))], ["bucket", "toxic", "every"])

    counts = sample.mapInArrow(count, "bucket long, toxic long, every long").groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("every").alias("every"))
    n, n_toxic = sample.agg(F.count("*"), F.sum("label")).first()
    n_clean, clean, rate = n - n_toxic, F.col("every") - F.col("toxic"), F.col("every") / n
    spread = F.sqrt(rate * (1 - rate) * (1 / (n_toxic + 1) + 1 / (n_clean + 1)) + 1e-12)
    sure = (F.col("toxic") / (n_toxic + 1) - clean / (n_clean + 1)) / spread
    ratio = F.log((F.col("toxic") + 1) / (n_toxic + 2)) - F.log((clean + 1) / (n_clean + 2))
    return counts.where((F.col("every") > 1) & (F.abs(sure) >= least)).select("bucket", ratio.alias("ratio"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit the classifier on at most about ``limit`` labelled documents.

    Without labels of both kinds the model gives every text the share of
    toxic labels seen (one half if there are none).
    """
    sample = labelled_sample(docs, labels, label, limit)
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    chosen = sorted(gram_ratios(sample).collect()) if 0 < toxic < n else []
    if not chosen:
        share = min(max((toxic + 1e-9) / (n + 2e-9), 1e-6), 1 - 1e-6)
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log(share / (1 - share))))
    buckets = np.array([r.bucket for r in chosen], np.int64)
    ratios = np.array([r.ratio for r in chosen])

    def features(batches):
        for batch, texts in slices(batches, characters=CHARACTERS):
            owner, feature = present(texts, buckets)
            cuts = np.searchsorted(owner, np.arange(1, len(texts)))
            rows = [f.tobytes() for f in np.split(feature.astype(np.int32), cuts)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "found"])

    @F.udf(VectorUDT())
    def scaled(found):  # one call for each labelled document
        at = np.frombuffer(found, np.int32)
        return SparseVector(len(ratios), at, ratios[at])

    # Written once: the fit reads the rows more than once, and n-grams and vectors would each take Python workers at the same time.
    found = sample.mapInArrow(features, "label double, found binary").checkpoint()
    rows = found.select("label", scaled("found").alias("features"))
    fitted = LogisticRegression(regParam=0.0003, standardization=False, maxIter=60).fit(rows)
    return ToxicityModel(buckets, fitted.coefficients.toArray() * ratios, float(fitted.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document; null texts score as empty ones."""

    def score(batches):
        for batch, texts in slices(batches, characters=CHARACTERS):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(model.scores(texts))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns, in one pass and without a shuffle."""

    def keep(batches):
        for batch, texts in slices(batches, characters=CHARACTERS):
            yield batch.filter(pa.array(model.scores(texts) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out labels."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
