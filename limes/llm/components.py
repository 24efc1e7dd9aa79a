"""Connected components: inside one block of rows, and over a whole table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spanning_links(links: np.ndarray) -> Iterator[tuple[int, int]]:
    """(member, root) for each component of a symmetric link matrix whose rows
    are packed bits; at most one link a row, however dense the matrix is."""
    n = len(links)
    seen = np.zeros(n, bool)
    for root in np.flatnonzero(links.any(axis=1)):
        if seen[root]:
            continue
        seen[root] = True
        frontier = np.array([root])
        while len(frontier):
            reached = np.unpackbits(np.bitwise_or.reduce(links[frontier], axis=0), count=n).astype(bool)
            frontier = np.flatnonzero(reached & ~seen)
            seen[frontier] = True
            for member in frontier:
                yield int(member), int(root)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for undirected edges ``(a, b)`` of bigint nodes.

    The component is the smallest node reachable. Alternates two steps until
    the edges stand still: every larger neighbour of a node moves to the
    smallest node it sees, then every smaller one does, which leaves one star
    around each component's smallest node after about log(n) passes. Each pass
    is written to the checkpoint folder, so lost executors cost one pass. A
    node with very many edges meets one row in the joins, so the adaptive
    planner can split it. Loops and repeated edges are ignored; no edges, no rows.
    """
    stars = (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b").distinct().checkpoint()
    )
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        stars = (
            small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a > b").distinct().checkpoint()
        )
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
