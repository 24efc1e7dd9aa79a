"""Near-duplicate vectors: sign hashing, exact cosine check, components."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limes.llm.components import connected_components, spanning_links

MIN_COSINE = 0.9
#: Share of the pairs exactly at the threshold that meet in some table; closer pairs meet more surely.
RECALL = 0.995
#: Vectors that one bucket should hold on average, and that are compared at once.
BUCKET, BLOCK = 256, 1024


def table_count(bits: int, cosine: float, recall: float) -> int:
    """Hash tables needed so that a pair at ``cosine`` shares a bucket with
    probability ``recall`` when each table has ``bits`` hyperplanes."""
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - same)) if same < 1 else 1


def _matrix(column: pa.Array, kind) -> np.ndarray:
    """A list column whose rows have one length as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1)


def signatures(vectors: DataFrame, bits: int, tables: int, seed: int = 7) -> DataFrame:
    """Add ``signature``: for each table the signs of ``bits`` random projections as one int."""
    schema = "node long, copies long, embedding array<double>, signature array<int>"

    def sign(batches):
        weights = (1 << np.arange(bits)).astype(np.int32)
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                planes = np.random.default_rng([seed, int(size)]).standard_normal((int(size), tables * bits))
                signs = _matrix(part.column("embedding"), np.float64) @ planes > 0
                codes = (signs.reshape(-1, tables, bits) * weights).sum(axis=2, dtype=np.int32)
                lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, tables, dtype=np.int32), codes.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, lists], ["node", "copies", "embedding", "signature"])

    return vectors.select("node", "copies", "embedding").mapInArrow(sign, schema)


def vector_links(vectors: DataFrame, min_cosine: float, bits: int, tables: int, block: int = BLOCK) -> DataFrame:
    """``(a, b, links)``: links counted for vector ``a``, and an edge to ``b``.

    Every bucket compares its members by exact cosine. A pair that meets in
    several tables is counted in the first one only. The result has at most
    one row for each vector in each comparison; ``b`` is null where ``a`` is
    the root that others point to. Buckets over ``block`` vectors are cut into
    parts that meet two at a time.
    """
    signed = signatures(vectors, bits, tables)
    member = signed.select(
        F.struct("node", "copies", "embedding", "signature").alias("member"), F.size("embedding").alias("size"),
        F.posexplode("signature").alias("table", "code"))
    key = ["size", "table", "code"]
    sizes = signed.select(F.size("embedding").alias("size"), F.posexplode("signature").alias("table", "code")).groupBy(*key).count()
    blocks = (
        member.join(sizes.where("count > 1"), key)
        .withColumn("parts", F.ceil(F.col("count") / block))
        .withColumn("part", F.pmod(F.xxhash64("member.node"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .groupBy(*key, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list(F.struct("part", "member.*")).alias("members"))
        .select("table", (F.col("low") != F.col("high")).alias("across"), "members")
    )

    def compare(batches):
        for batch in batches:
            tables_, across = batch.column("table").to_pylist(), batch.column("across").to_pylist()
            for table, cross, members in zip(tables_, across, batch.column("members")):
                yield links(table, cross, members.values)

    def links(table, cross, members):
        part, node, copies, embedding, signature = (members.field(i) for i in range(5))
        node, copies, part = node.to_numpy(), copies.to_numpy(), part.to_numpy()
        unit = _matrix(embedding, np.float64)
        unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
        near = unit @ unit.T >= min_cosine
        near = near | near.T
        np.fill_diagonal(near, False)
        if cross:
            near &= part[:, None] != part[None, :]
        codes = _matrix(signature, np.int32)
        for earlier in range(table):
            if not near.any():
                break
            near &= codes[:, earlier, None] != codes[None, :, earlier]
        count = near @ copies
        to = {member: root for member, root in spanning_links(np.packbits(near, axis=1))}
        at = np.flatnonzero(count)
        return pa.RecordBatch.from_arrays([
            pa.array(node[at]), pa.array([int(node[to[i]]) if i in to else None for i in at.tolist()], pa.int64()),
            pa.array(count[at].astype(np.int64))], ["a", "b", "links"])

    return blocks.mapInArrow(compare, "a long, b long, links long")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding)``.

    Two vectors link when their cosine in double precision is at least
    ``min_cosine``; ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable and ``kept`` marks the row
    that bears it. Vectors that are null, empty or zero, or that hold null,
    NaN or infinite components, link with nothing, and so do vectors of
    different lengths. Equal vectors are one row with a count until the end,
    so a vector with very many copies costs no more than any other. The
    number of hyperplanes follows the number of vectors, which keeps buckets
    alike at every size, and the number of tables follows from the recall.
    Rows without an id are returned and never name a component that has one.
    """
    plain = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    plain = plain.withColumn("usable", usable).withColumn("digest", F.when(F.col("usable"), F.xxhash64("embedding")))
    distinct = (
        plain.where("usable").groupBy("digest", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.coalesce(F.xxhash64("digest", "embedding"))).checkpoint()
    )
    bits = min(24, max(4, math.ceil(math.log2(max(distinct.count(), 1) / BUCKET + 1e-9))))
    found = vector_links(distinct, min_cosine, bits, table_count(bits, min_cosine, recall)).checkpoint()
    counts = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    groups = connected_components(found.where("b is not null").select("a", "b"))
    rooted = (
        distinct.join(groups, "node", "left").join(counts, "node", "left")
        .select("digest", "embedding", "first_id", F.coalesce("component", "node").alias("root"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    named = named.select("digest", F.col("embedding").alias("same"), "n_links", "component_id")
    joined = plain.join(named, (plain.digest == named.digest) & (plain.embedding == named.same), "left")
    component = F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id"))
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate vectors of the ``embeddings`` table at cosine 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
