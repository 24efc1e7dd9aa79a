"""Near-duplicate documents by SimHash fingerprints compared bit-sliced."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limes.llm.components import connected_components, spanning_links
from limes.llm.texts import slices

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints of one bucket that are compared in one task step.
BLOCK = 2048
ALL_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is the majority among the XXH64 values of
    its word shingles. A text without words has fingerprint zero."""
    found = text.encode().lower().split()
    if not found:
        return 0
    parts = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    shingles = list(map(b" ".join, parts))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.dtype("<u8"), len(shingles))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, row, bits)``: the fingerprint of every document as a bigint; ``row`` is a hash of its id and text."""

    def compute(batches):
        for batch, texts in slices(batches):
            bits = np.fromiter((fingerprint(t, words) for t in texts), np.uint64, len(texts)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("row"), pa.array(bits)],
                                             ["doc_id", "row", "bits"])

    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text").mapInArrow(compute, "doc_id long, row long, bits long")


def linked_lanes(bits: np.ndarray, max_bits: int, rows: int = 256) -> np.ndarray:
    """Which fingerprints differ in at most ``max_bits`` bits, as packed rows.

    The fingerprints are stored vertically, one plane for each bit, so one
    64-bit word holds that bit of 64 fingerprints. Differences are added in
    carry-save counters, one word operation for 64 distances; the counters
    start so high that they overflow just beyond the radius. Queries whose
    every lane has overflowed are abandoned after each eight planes.
    """
    n = len(bits)
    lanes = -(-n // 64) * 64
    padded = np.zeros(lanes, np.uint64)
    padded[:n] = bits
    planes = np.stack([np.packbits((padded >> np.uint64(p)) & np.uint64(1) != 0).view(np.uint64) for p in range(64)])
    depth = max(1, int(max_bits).bit_length())
    start = (1 << depth) - 1 - max_bits
    itself = np.zeros((n, lanes), bool)
    itself[np.arange(n), np.arange(n)] = True
    itself[:, n:] = True
    beyond = np.packbits(itself, axis=1).view(np.uint64)
    out = np.zeros((n, lanes // 64), np.uint64)
    for low in range(0, n, rows):
        alive = np.arange(low, min(low + rows, n))
        over = beyond[alive]
        counters = [np.full_like(over, ALL_ONES if start >> k & 1 else 0) for k in range(depth)]
        for plane in range(64):
            flip = np.where(bits[alive] >> np.uint64(plane) & np.uint64(1) != 0, ALL_ONES, np.uint64(0))
            carry = planes[plane] ^ flip[:, None]
            for k in range(depth):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over |= carry
            if plane % 8 == 7:
                near = (over != ALL_ONES).any(axis=1)
                if not near.all():
                    alive, over, counters = alive[near], over[near], [c[near] for c in counters]
                if not len(alive):
                    break
        out[alive] = ~over
    return out.view(np.uint8)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within ``max_bits`` bits.

    ``prints`` holds distinct fingerprints ``bits``. The 64 bits are cut into
    ``max_bits + 2`` bands; two fingerprints in reach agree on at least two of
    them, so each fingerprint is dealt to one bucket for each pair of bands and
    no link is missed. A bucket of more than ``block`` fingerprints is cut into
    parts, and every two parts meet in a task of their own. Each comparison
    returns a spanning forest of its links, never all pairs.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(cuts, cuts[1:])]
    pairs = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(masks, 2)]
    keyed = prints.select("bits", F.explode(F.array(*[
        F.struct(F.lit(i).alias("bands"), F.col("bits").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(pairs)
    ])).alias("key")).select("bits", "key.*")
    sizes = keyed.groupBy("bands", "value").count().where("count > 1")
    part = F.pmod(F.xxhash64("bits"), F.col("parts"))
    blocks = (
        keyed.join(sizes, ["bands", "value"])
        .withColumn("parts", F.ceil(F.col("count") / block))
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .groupBy("bands", "value", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list("bits").alias("members"))
        .select("members")
    )

    def compare(batches):
        held, size = [], 0
        for batch in batches:
            for members in batch.column("members"):
                held.append(members.values.to_numpy())
                size += len(held[-1])
                if size >= block // 2:  # small buckets share one comparison: a link is a link in any company
                    yield edges(held)
                    held, size = [], 0
        if held:
            yield edges(held)

    def edges(held):
        bits = np.unique(np.concatenate(held).view(np.uint64))
        found = np.array(list(spanning_links(linked_lanes(bits, max_bits))), np.int64).reshape(-1, 2)
        signed = bits.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(signed[found[:, 0]]), pa.array(signed[found[:, 1]])], ["a", "b"])

    return blocks.mapInArrow(compare, "a long, b long")


def grouped_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> tuple[DataFrame, DataFrame]:
    """The documents' ``fingerprints``, and ``(bits, root, component_id)`` for each distinct one.

    ``root`` names the group that a fingerprint belongs to, and
    ``component_id`` is the group's smallest ``doc_id``. Equal fingerprints
    are reduced to one before any comparison, so large groups of copies cost
    one row.
    """
    prints = fingerprints(docs, words).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "bits")
    root = F.coalesce("component", "bits")
    rooted = distinct.join(groups, "bits", "left").select("bits", "first_id", root.alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints, rooted.join(names, "root").select("bits", "root", "component_id")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents link when their fingerprints differ in at most ``max_bits`` of
    64 bits; ``component_id`` is the smallest ``doc_id`` reachable by links.
    Texts that are null or hold no word share fingerprint zero; a repeated row
    is returned as often as it occurs; a null ``doc_id`` keeps its row and
    never names a group unless all its members lack an id. Other columns are
    ignored.
    """
    prints, named = grouped_fingerprints(docs, words, max_bits)
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest ``doc_id``.

    Rows without an id come last. Of different texts with the smallest id, a
    hash of the text decides; of rows equal in id and text, one stays.
    """
    prints, named = grouped_fingerprints(docs, words, max_bits)
    named = named.checkpoint()
    first = prints.join(named, "bits").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    staying = first.groupBy("root", "row").agg(F.count("*").alias("rows")).groupBy("root").agg(
        F.min("row").alias("kept"), F.min_by("rows", "row").alias("rows")).checkpoint()
    copies = prints.join(named.join(staying, "root").select("bits", "kept"), "bits").where("row != kept").select("row").distinct()
    repeated = staying.where("rows > 1").select(F.col("kept").alias("row"))
    # A document travels as one value, so its columns may have any names.
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("document"))
    once = rows.join(copies.unionByName(repeated), "row", "left_anti")
    return once.unionByName(rows.join(repeated, "row", "left_semi").dropDuplicates(["row"])).select("document.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: three-word shingles, three bits."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
