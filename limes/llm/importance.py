"""Importance resampling: drawing documents whose word runs look like a target text."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKETS = 10_000
#: Longest run of words that counts as a feature.
LONGEST = 3
#: Percent of the eligible documents that are drawn, and words that make a document eligible.
PERCENT, MIN_WORDS = 5, 20
#: Runs of buckets in which the tasks' counts are added up.
PARTS = 16
#: Features of more bytes than this are too rare for a matrix of their own.
MATRIX_BYTES = 256

#: What each byte of a text becomes: digits, letters and all bytes of other scripts stay
#: (A to Z in lower case), everything else separates words.
WORD_BYTES = np.array([c if c >= 128 or chr(c).isalnum() else 0 for c in range(256)], np.uint8)
WORD_BYTES[ord("A") : ord("Z") + 1] += 32


def _crc_table() -> np.ndarray:
    """The CRC-32 of every single byte, without the inversions at start and end."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = (crc >> 1) ^ np.where(crc & 1, np.uint32(0xEDB88320), np.uint32(0))
    return crc


CRC_TABLE = _crc_table()


def crc32s(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of many byte strings ``data[start:start + length]``.

    Strings of equal length form the rows of one matrix, and all their
    checksums advance together, one column at a time.
    """
    out = np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for low, high in zip(cuts, cuts[1:]):
        rows, length = order[low:high], int(lengths[order[low]])
        if length > MATRIX_BYTES:
            out[rows] = [zlib.crc32(data[s : s + length]) for s in starts[rows].tolist()]
            continue
        matrix = data[starts[rows] + np.arange(length)[:, None]]  # one column of the strings in each row
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[rows] = ~crc
    return out


def text_runs(batches: Iterable[pa.RecordBatch], size: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Runs of rows that hold about ``size`` bytes of text, with the texts, each ended by a line break."""
    for batch in batches:
        texts = batch.column("text")
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            part = pc.fill_null(texts.slice(start, stop - start), "")
            yield batch.slice(start, stop - start), pc.binary_join_element_wise(part, "", "\n")
            start = stop


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, owner, bucket)``: each text's number of words, and for every feature its text and bucket.

    Features are the runs of one to ``LONGEST`` words of a text, joined by one
    space. Only distinct ones are hashed; their buckets are then scattered back.
    """
    first = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = WORD_BYTES[np.frombuffer(texts.buffers()[2], np.uint8)[first[0] : first[-1]]]
    inside = np.concatenate(([False], data != 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[::2], edges[1::2]
    owner = np.searchsorted(first[1:] - first[0], begin, "right")
    # Words one after another, each followed by one space: any run of words is one stretch of bytes.
    keep = data != 0
    keep[end] = True
    clean = data[keep]
    clean[clean == 0] = 32
    at = np.concatenate(([0], np.cumsum(end - begin + 1)))
    words = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(clean)])
    single = code = _codes(words)
    owners, buckets = [], []
    for n in range(1, LONGEST + 1):
        if n > 1:  # a run is known by the run without its last word, and that word
            code = _codes(pa.array(code[:-1].astype(np.int64) * (int(single.max(initial=0)) + 1) + single[n - 1 :]))
        start = np.flatnonzero(owner[: max(0, len(owner) - n + 1)] == owner[n - 1 :])
        sample = np.full(int(code.max(initial=-1)) + 1, -1)
        sample[code[start]] = start
        seen = np.flatnonzero(sample >= 0)
        hashed = np.zeros(len(sample), np.int64)
        hashed[seen] = crc32s(clean, at[sample[seen]], at[sample[seen] + n] - 1 - at[sample[seen]]) % BUCKETS
        owners.append(owner[start])
        buckets.append(hashed[code[start]])
    return np.bincount(owner, minlength=len(texts)), np.concatenate(owners), np.concatenate(buckets)


def _codes(values: pa.Array) -> np.ndarray:
    """A number for each value, equal for equal values only."""
    return values.dictionary_encode().indices.to_numpy()


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Each task adds up its own texts; the tasks' counts are then added in
    ``PARTS`` places, so the driver gets one row for each part.
    """

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for _, run in text_runs(batches):
            total += np.bincount(feature_buckets(run)[2], minlength=BUCKETS)
        yield rows(dict(enumerate(total.reshape(PARTS, -1))))

    def add(batches):
        total = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield rows(total)

    def rows(total):
        return pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    out = np.zeros((PARTS, BUCKETS // PARTS), np.int64)
    for part, counts in texts.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        out[part] = np.frombuffer(counts, np.int64)
    return out.ravel()


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target to its share in the corpus, in thousandths, rounded down."""
    t, s = target.astype(float), corpus.astype(float)
    ratio = ((t + 1) * (s.sum() + BUCKETS)) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)``: the sum of gains over all features of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches):
        for batch, run in text_runs(batches):
            words, owner, bucket = feature_buckets(run)
            weight = np.zeros(len(run), np.int64)
            np.add.at(weight, owner, shared.value[bucket])
            columns = [words, np.bincount(owner, minlength=len(run)), weight]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns)],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = 42) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every document.

    A document's score is its weight plus Gumbel noise from a hash of its id,
    so the highest scores are a random draw by weight without replacement and
    reruns agree. ``rank`` numbers the drawn documents from the highest score
    (ties: smaller id first) and is null for all others. Only documents of at
    least ``min_words`` words can be drawn. Null texts count as empty: no
    features, weight 0. Repeated rows are weighed and drawn one by one; a null
    id is hashed as an empty one and comes last among ties. An empty target
    makes all buckets alike but for their counts in the corpus. Other columns
    are ignored.
    """
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
               .cast("double") + 0.5) / F.lit(4294967296.0)
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")]
    scored = (
        weigh(docs, bucket_gains(bucket_counts(target), bucket_counts(docs))).checkpoint()  # sorting by range reads it twice
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
        .withColumn("eligible", F.col("n_words") >= min_words)
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()).checkpoint()
    )
    # The place holds the range's number above bit 33 and the row's place in its range below.
    ranges = scored.groupBy(F.shiftright("place", 33).alias("range")).agg(F.count("*").alias("rows"), F.count_if("eligible").alias("able"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each range
    ahead = ranges.select("range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("ahead"),
                          F.floor(F.sum("able").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("ahead") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (
        scored.withColumn("range", F.shiftright("place", 33)).join(F.broadcast(ahead), "range")
        .select("doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & (rank <= F.col("drawn")), rank).alias("rank"))
    )


def benchmark_resampling(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn for their likeness to the texts of the ``benchmark`` table."""
    docs, target = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return resample(docs, target)
