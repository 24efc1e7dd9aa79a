"""Conversations as a trie of shared openings, with totals rolled up over its subtrees."""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limes.llm.joins import join_counted

#: Turn numbers that one window orders; longer conversations take several.
SPAN = 4096
#: Turns behind the nodes that one task rolls up. Larger components are first cut at their
#: centroids by all tasks together; there are never more than ``LARGE`` of them at a time.
BLOCK, LARGE = 20_000, 100_000
EMPTY_DIGEST = hashlib.sha256().hexdigest()


def placed_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, slice, place, length, role, text)``: every turn with its place (from 1) in its conversation.

    Turns are ordered by number, a null one first, then by role and text; null
    roles and texts become empty. Windows span ``SPAN`` turn numbers, and what
    stands before them is added, so a very long conversation uses many tasks.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(1 << 62))).alias("slice"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    every = Window.partitionBy("conv_id")
    earlier = every.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("conv_id", "slice").count().select(
        "conv_id", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"), F.sum("count").over(every).alias("length"))
    inside = Window.partitionBy("conv_id", "slice").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return rows.join(slices, ["conv_id", "slice"]).select(
        "conv_id", "slice", (F.col("before") + F.row_number().over(inside)).alias("place"), "length", "role", "text")


def _prefixes(placed: DataFrame) -> DataFrame:
    """``(conv_id, depth, length, words, a, b)``: a 128-bit key for the first ``depth`` turns of each conversation.

    The key is the exclusive or of a hash of each turn and its place, so the
    keys of a conversation's slices can be found apart and then combined.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    inside = Window.partitionBy("conv_id", "slice").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = placed.select("conv_id", "slice", F.col("place").alias("depth"), "length", words.alias("words"),
                         F.xxhash64("place", "role", "text").alias("a"), F.xxhash64("text", F.lit("."), "role", "place").alias("b"))
    rows = rows.withColumns({k: F.bit_xor(k).over(inside) for k in "ab"}).checkpoint()
    ends = rows.groupBy("conv_id", "slice").agg(
        F.max_by("a", "depth").alias("a"), F.max_by("b", "depth").alias("b"), F.min("depth").alias("first"),
        F.max("depth").alias("last"), F.max("length").alias("length")).where("first > 1 or last < length")
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ahead = ends.select("conv_id", "slice", *[F.bit_xor(k).over(earlier).alias(f"{k}_ahead") for k in "ab"])
    return rows.join(ahead, ["conv_id", "slice"], "left").select(
        "conv_id", "depth", "length", "words",
        *[F.col(k).bitwiseXOR(F.coalesce(f"{k}_ahead", F.lit(0))).alias(k) for k in "ab"])


def centroid_sums(up: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each node's subtree, by centroid decomposition.

    ``up`` holds each node's parent, itself for tops; parents come first.
    ``weight`` is any positive node weight summed over the subtree. The nodes
    with more than half of their component's weight form the path from its top
    down to its centroid. Each round adds the centroid's total to that path
    and cuts the component around the centroid, which halves it at least.
    """
    up, weight, sums, left = up.copy(), weight.copy(), values.copy(), np.arange(len(up))
    top = _tops(up)
    while len(left):
        path = left[2 * weight[left] > weight[top[left]]]
        centroid = np.zeros(len(up), np.int64)
        np.maximum.at(centroid, top[path], path)
        cut = centroid[top[left]]
        up[left] = np.where((up[left] == cut) | (left == cut), left, up[left])
        tops = _tops(up)
        below = (tops[left] != top[left]) | (cut == top[left])
        total = np.zeros_like(values)
        np.add.at(total, cut[below], values[left[below]])
        centres, path = np.unique(cut), path[path != centroid[top[path]]]
        sums[centres] += total[centres] - values[centres]
        sums[path] += total[centroid[top[path]]]
        weight[path] -= weight[centroid[top[path]]]
        top, left = tops, left[left != cut]
    return sums


def _tops(up: np.ndarray) -> np.ndarray:
    """The top above each node; steps double in length each time."""
    while True:
        further = up[up]
        if (further == up).all():
            return further
        up = further


def _roll_up(nodes: pd.DataFrame) -> pd.DataFrame:
    """Finish whole components inside one task."""
    nodes = nodes.sort_values(["depth", "conv_id"], ignore_index=True)
    place = pd.Series(nodes.index, index=pd.MultiIndex.from_arrays([nodes.top, nodes.top_depth, nodes.conv_id, nodes.depth]))
    above = place.reindex(pd.MultiIndex.from_arrays([nodes.top, nodes.top_depth, nodes.parent.fillna(-1).astype("int64"), nodes.depth - 1])).to_numpy()
    own = nodes.index.to_numpy()
    up = np.where((nodes.depth == nodes.top_depth) | np.isnan(above), own, np.nan_to_num(above)).astype(np.int64)
    sums = centroid_sums(up, nodes.weight.to_numpy(), nodes[["leaf", "saved"]].to_numpy())
    return pd.DataFrame({"conv_id": nodes.conv_id, "depth": nodes.depth,
                         "n_leaves": sums[:, 0] + nodes.more_leaves, "saved_tokens": sums[:, 1] + nodes.more_saved})


def _cut_large(nodes: DataFrame, members: DataFrame, block: int) -> DataFrame:
    """Cut components at their centroids until none weighs more than ``block``.

    One round does what a round of ``centroid_sums`` does, for the large
    components only. Which nodes hang below a centroid is looked up in
    ``members``: a node's smallest conversation passes through all its ancestors.
    """
    top, ready = ["top", "top_depth"], []
    at = members.select("conv_id", (F.col("depth") - 1).alias("c_depth"), F.col("node").alias("child"), F.col("parent").alias("above"))
    while True:
        large = nodes.where((F.col("conv_id") == F.col("top")) & (F.col("depth") == F.col("top_depth")) & (F.col("weight") > block))
        large = F.broadcast(large.select(*top, F.col("weight").alias("total")))
        ready.append(nodes.join(large, top, "left_anti"))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, ready)
        parts = nodes.join(large, top)
        on_path = 2 * F.col("weight") > F.col("total")
        centroids = parts.where(on_path).groupBy(*top).agg(F.max_by(F.struct("conv_id", "depth", "weight"), "depth").alias("c")).select(
            *top, *[F.col(f"c.{k}").alias(f"c_{k.removesuffix('_id')}") for k in ("conv_id", "depth", "weight")])
        is_centroid = (F.col("conv_id") == F.col("c_conv")) & (F.col("depth") == F.col("c_depth"))
        below = (F.col("depth") > F.col("c_depth")) & F.col("above").eqNullSafe(F.col("c_conv"))
        parts = (
            parts.join(F.broadcast(centroids), top).join(at, ["conv_id", "c_depth"], "left")
            .withColumns({"is_centroid": is_centroid, "below": below, "on_path": on_path & ~is_centroid & ~below}).checkpoint()
        )
        totals = parts.where("below or is_centroid").groupBy(*top).agg(F.sum("leaf").alias("c_leaves"), F.sum("saved").alias("c_saved"))
        parts = parts.join(F.broadcast(totals), top)
        more = lambda own, kept, total: (F.when(F.col("is_centroid"), F.col(kept) + F.col(total) - F.col(own))
                                         .when(F.col("on_path"), F.col(kept) + F.col(total)).otherwise(F.col(kept)).alias(kept))
        nodes = parts.select(
            "conv_id", "depth", "parent", "leaf", "saved", more("leaf", "more_leaves", "c_leaves"), more("saved", "more_saved", "c_saved"),
            F.when(F.col("is_centroid"), 1).when(F.col("on_path"), F.col("weight") - F.col("c_weight")).otherwise(F.col("weight")).alias("weight"),
            F.when(F.col("is_centroid"), F.col("conv_id")).when(F.col("below"), F.col("child")).otherwise(F.col("top")).alias("top"),
            F.when(F.col("is_centroid"), F.col("depth")).when(F.col("below"), F.col("c_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
        ).checkpoint()


def _id_digests(ends: DataFrame) -> DataFrame:
    """``(node, depth, ends_sha256)``: digest of each node's ``conv_id`` values in ascending order, joined by commas.

    Ids are sorted by all tasks and joined to short runs, so the one task that
    must read a node's whole list gets a row for thousands of ids.
    """
    order = ["node", "depth", "conv_id"]

    def join(batches):
        for batch in batches:
            if len(batch):
                node, depth, ids = (batch.column(c).to_numpy() for c in order)
                cuts = np.flatnonzero((np.diff(node, prepend=node[0] - 1) != 0) | (np.diff(depth, prepend=depth[0]) != 0))
                text = list(map(str, ids.tolist()))
                runs = [",".join(text[a:b]) for a, b in zip(cuts, [*cuts[1:], len(text)])]
                yield pa.RecordBatch.from_arrays([*(pa.array(c[cuts]) for c in (node, depth, ids)), pa.array(runs)], [*order, "ids"])

    def digest(batches):
        key = held = None
        for batch in batches:
            out = []
            for node, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "depth", "ids"))):
                if (node, depth) == key:
                    held.update(b"," + ids.encode())
                    continue
                out += [(*key, held.hexdigest())] if key else []
                key, held = (node, depth), hashlib.sha256(ids.encode())
            yield rows(out)
        yield rows([(*key, held.hexdigest())] if key else [])

    def rows(out):
        columns = zip(*out) if out else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                          ["node", "depth", "ends_sha256"])

    runs = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "node long, depth long, conv_id long, ids string")
    return (runs.repartition("node", "depth").sortWithinPartitions(*order)
            .mapInArrow(digest, "node long, depth long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row for each distinct opening (the first ``depth`` turns) that conversations share.

    ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256)``. A node is named by its smallest conversation
    and its depth; the root (depth 0) has all conversations and no parent.
    ``n_leaves`` and ``saved_tokens`` are summed over the subtree: childless
    nodes, and words that need no second reading where openings are shared.
    ``ends_sha256`` digests the ids of the conversations that end at the node.

    ``conversations`` may list further ``conv_id`` values, so that those without
    turns count too. Repeated turns count as often as they occur; null ids are
    left out; two empty tables give no rows. Other columns are ignored.
    """
    ids = turns.select(F.col("conv_id").cast("long"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long")))
    ids = ids.where("conv_id is not null").distinct()
    rows = _prefixes(placed_turns(turns.withColumn("conv_id", F.col("conv_id").cast("long")))).checkpoint()
    first, n = ids.agg(F.min("conv_id"), F.count("*")).first()
    if not n:
        return turns.sparkSession.createDataFrame([], (
            "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"))
    total = n + rows.count()

    # Every conversation's way through the trie; a node belongs to its smallest conversation.
    found = rows.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight")).checkpoint()
    ways = join_counted(rows, found, ["depth", "a", "b"], "n_convs").drop("a", "b").checkpoint()
    before = ways.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    members = ways.join(before, ["conv_id", "depth"], "left").withColumn("parent", F.coalesce("parent", F.lit(first))).checkpoint()
    saved = ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    root = turns.sparkSession.range(1).select(F.lit(first).alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent"),
                                              F.lit(n).alias("n_convs"), F.lit(total).alias("weight"), F.lit(0).cast("long").alias("saved"))
    nodes = members.where("conv_id = node").select("conv_id", "depth", "parent", "n_convs", "weight", saved).unionByName(root)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]).checkpoint()

    zero = F.lit(0).cast("long")
    whole = nodes.select(
        "conv_id", "depth", "parent", (F.col("n_children") == 0).cast("long").alias("leaf"), "saved", zero.alias("more_leaves"),
        zero.alias("more_saved"), "weight", F.lit(first).alias("top"), zero.alias("top_depth"))
    parts = _cut_large(whole, members, max(block, -(-total // LARGE)))
    bundle = F.pmod(F.xxhash64("top", "top_depth"), F.lit(-(-total // block)))
    sums = parts.groupBy(bundle.alias("bundle")).applyInPandas(
        _roll_up, "conv_id long, depth long, n_leaves long, saved_tokens long")

    turnless = ids.join(rows.select("conv_id").where("depth = 1"), "conv_id", "left_anti")
    ends = members.where("depth = length").select("node", "depth", "conv_id").unionByName(
        turnless.select(F.lit(first).alias("node"), zero.alias("depth"), "conv_id"))
    return (
        nodes.join(sums, ["conv_id", "depth"]).join(_id_digests(ends).withColumnRenamed("node", "conv_id"), ["conv_id", "depth"], "left")
        .select("conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST)).alias("ends_sha256"))
    )
