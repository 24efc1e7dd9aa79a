"""Ring-level topology on edge tables: orienting a dissolved outline,
labelling its rings and removing holes.

Rings are found by pointer jumping: every outline edge points to the edge
that starts where it ends, and each round doubles how far an edge has looked
along its ring, keeping the smallest edge id seen. A ring of ``n`` edges is
labelled after about ``log2(n)`` self-joins, with no ring ever gathered into
one task.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limes.operators.spatial import SEGMENT, boundary_edges, undirected


def _cross() -> F.Column:
    return F.col("lon1") * F.col("lat2") - F.col("lon2") * F.col("lat1")


def interior_left_edges(polygons: DataFrame, id_cols: Sequence[str], geom: str = "geom", keep: Sequence[str] = ()) -> DataFrame:
    """Every edge directed so that its polygon's interior lies on its left, with the ``keep`` columns.

    A shell ring's interior is on the left when the ring runs
    counter-clockwise; a hole's when it runs clockwise (the sign of the
    ring's shoelace sum in lon/lat tells which).
    """
    e = boundary_edges(polygons, id_cols, geom)
    ring = [*id_cols, "part", "ring"]
    area = e.groupBy(*ring).agg(F.sum(_cross()).alias("_a2"))
    e = e.join(area, ring)
    flip = (F.col("ring") == 0) != (F.col("_a2") > 0)
    return e.select(
        *keep, F.when(flip, F.col("lon2")).otherwise(F.col("lon1")).alias("lon1"),
        F.when(flip, F.col("lat2")).otherwise(F.col("lat1")).alias("lat1"),
        F.when(flip, F.col("lon1")).otherwise(F.col("lon2")).alias("lon2"),
        F.when(flip, F.col("lat1")).otherwise(F.col("lat2")).alias("lat2"))


def oriented_outline(directed: DataFrame) -> DataFrame:
    """Edges used exactly once (the outline of the union), keeping their direction."""
    u = undirected(directed.select(*SEGMENT, *[F.col(c).alias(f"_d{c}") for c in SEGMENT]))
    once = u.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("_uses"),
                                   *[F.first(f"_d{c}").alias(f"_d{c}") for c in SEGMENT])
    return once.filter(F.col("_uses") == 1).select(*[F.col(f"_d{c}").alias(c) for c in SEGMENT])


def label_rings(edges: DataFrame, max_rounds: int = 64, keys: Sequence[str] = (), inside: bool = False) -> DataFrame:
    """Add ``ring_id`` to directed edges that form closed rings, for each of the ``keys``.

    Edges have the interior on their left. Where rings touch, several edges
    leave one vertex; the next edge is then the first one counter-clockwise
    from the way back, which bounds the same piece of outside. So each edge
    has one successor and one predecessor, and a hole that touches the outer
    ring stays a ring of its own. With ``inside`` it is the first one
    clockwise, which bounds the same piece of inside: areas that only touch
    have rings of their own, and a touching hole joins the outer ring.
    """
    e = edges.withColumn("id", F.xxhash64(*keys, *SEGMENT))
    ahead = F.atan2(F.col("lat2") - F.col("lat1"), F.col("lon2") - F.col("lon1"))
    back = F.atan2(F.col("lat1") - F.col("lat2"), F.col("lon1") - F.col("lon2"))
    leaving = e.select(*keys, F.col("lon1").alias("lon2"), F.col("lat1").alias("lat2"), ahead.alias("_out"), F.col("id").alias("_next"))
    turn = F.pmod((F.col("_back") - F.col("_out")) if inside else (F.col("_out") - F.col("_back")), F.lit(2 * math.pi))
    cur = (
        e.select(*keys, "id", "lon2", "lat2", back.alias("_back")).join(leaving, [*keys, "lon2", "lat2"], "left")
        .groupBy("id").agg(F.min_by("_next", F.struct(turn, "_next")).alias("nxt"))
        .select("id", F.coalesce("nxt", "id").alias("nxt"), F.col("id").alias("lab")).checkpoint(eager=True)
    )
    for _ in range(max_rounds):
        step = cur.alias("a").join(cur.alias("b"), F.col("a.nxt") == F.col("b.id")).select(
            F.col("a.id").alias("id"), F.col("b.nxt").alias("nxt"),
            F.least(F.col("a.lab"), F.col("b.lab")).alias("lab"),
            (F.col("a.lab") != F.least(F.col("a.lab"), F.col("b.lab"))).alias("_changed")).checkpoint(eager=True)
        # Ids are distinct, so labels stand still only once every edge has seen its whole ring.
        done = step.filter("_changed").limit(1).count() == 0
        cur = step.select("id", "nxt", "lab")
        if done:
            break
    return e.join(cur.select("id", F.col("lab").alias("ring_id")), "id").drop("id")


def fill_holes(directed_outline: DataFrame) -> DataFrame:
    """Outline edges of rings that enclose area (counter-clockwise with the
    interior on the left); rings running clockwise bound holes and are dropped."""
    rings = label_rings(directed_outline)
    area = rings.groupBy("ring_id").agg(F.sum(_cross()).alias("_a2"))
    kept = rings.join(area.filter(F.col("_a2") > 0), "ring_id", "left_semi")
    return undirected(kept.select(*SEGMENT))


#: Vertices that a ring keeps at least. One of under nine keeps two thirds of them, but four.
RING_VERTICES = 6


def effective_areas(x: np.ndarray, y: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    """How much area each vertex of a closed ring is worth when the least ones go first.

    Vertices leave one at a time, the one with the smallest triangle first;
    its neighbours' triangles then grow and are measured again. ``fixed`` ones
    never leave, nor do the last ones that a ring keeps (``RING_VERTICES``); they are worth infinity.
    The result does not depend on the ring's start or direction.
    """
    n = len(x)
    least = min(RING_VERTICES, max(4, 2 * n // 3))
    before, after = np.roll(np.arange(n), 1).tolist(), np.roll(np.arange(n), -1).tolist()
    xs, ys, worth, left = x.tolist(), y.tolist(), [math.inf] * n, n

    def triangle(i: int) -> float:
        p, q = before[i], after[i]
        return abs((xs[p] - xs[i]) * (ys[q] - ys[i]) - (xs[q] - xs[i]) * (ys[p] - ys[i])) / 2

    now = [math.inf if f else triangle(i) for i, f in enumerate(fixed.tolist())]
    queue = [(a, xs[i], ys[i], i) for i, a in enumerate(now) if a < math.inf]
    heapq.heapify(queue)
    while queue and left > least:
        area, _, _, i = heapq.heappop(queue)
        if now[i] != area or worth[i] < math.inf:
            continue
        worth[i], p, q = area, before[i], after[i]
        after[p], before[q], left = q, p, left - 1
        for j in (p, q):
            if now[j] < math.inf:
                now[j] = max(area, triangle(j))
                heapq.heappush(queue, (now[j], xs[j], ys[j], j))
    return np.array(worth)


def simplify_coverage(polygons: DataFrame, id_col: str, keep: float = 0.01, geom: str = "geom",
                      accuracy: int = 10000) -> DataFrame:
    """Simplify a polygon coverage to about ``keep`` of its vertices.

    Each vertex is worth the area that the shape loses when it goes
    (``effective_areas``, one ring at a time), and one global quantile says
    which stay. Junctions, where the set of units owning the adjacent edges
    changes, always stay. So the border between two junctions is thinned alike
    in both units' rings and stays shared. Every ring keeps at least
    ``RING_VERTICES`` vertices (small ones fewer), and a vertex that any ring
    keeps stays in all rings that have it.
    """
    p = polygons.select(F.col(id_col).alias("_id"), F.posexplode(geom).alias("part", "_rings"))
    r = p.select("_id", "part", F.posexplode("_rings").alias("ring", "_v"))
    # Rings are closed: drop the repeated last vertex, then walk the ring cyclically.
    r = r.withColumn("_v", F.when((F.size("_v") > 1) & (F.element_at("_v", 1) == F.element_at("_v", -1)),
                                  F.slice("_v", 1, F.size("_v") - 1)).otherwise(F.col("_v")))
    n, rings = F.size("_v"), ["_id", "part", "ring"]
    at = lambda i: F.element_at("_v", F.pmod(i, n) + 1)
    beside = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        at(i)["lon"].alias("x"), at(i)["lat"].alias("y"), at(i - 1)["lon"].alias("px"), at(i - 1)["lat"].alias("py"),
        at(i + 1)["lon"].alias("nx"), at(i + 1)["lat"].alias("ny")))
    pts = r.where(n > 0).select(*rings, n.alias("_n"), F.posexplode(beside).alias("seq", "_p")).select(*rings, "_n", "seq", "_p.*")

    # Owners of each undirected edge, to find junctions.
    def key(ax, ay, bx, by):
        a, b = F.struct(F.col(ax).alias("x"), F.col(ay).alias("y")), F.struct(F.col(bx).alias("x"), F.col(by).alias("y"))
        return F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))

    owners = pts.select(key("x", "y", "nx", "ny").alias("_e"), "_id").groupBy("_e") \
        .agg(F.array_sort(F.collect_set("_id")).alias("_own"))
    pts = pts.withColumns({"_ein": key("px", "py", "x", "y"), "_eout": key("x", "y", "nx", "ny")})
    pts = pts.join(owners.withColumnsRenamed({"_e": "_ein", "_own": "_oin"}), "_ein", "left") \
        .join(owners.withColumnsRenamed({"_e": "_eout", "_own": "_oout"}), "_eout", "left")
    pts = pts.select(*rings, "_n", "seq", "x", "y", (~F.coalesce(F.col("_oin") == F.col("_oout"), F.lit(False))).alias("junction"))

    def measured(ring: pd.DataFrame) -> pd.DataFrame:  # one ring, as it came in one value
        ring = ring.sort_values("seq")
        return ring.assign(worth=effective_areas(ring.x.to_numpy(), ring.y.to_numpy(), ring.junction.to_numpy()))

    ids = polygons.schema[id_col].dataType.simpleString()
    pts = pts.groupBy(*rings).applyInPandas(
        measured, f"_id {ids}, part int, ring int, _n int, seq int, x double, y double, junction boolean, worth double").checkpoint()
    least = pts.agg(F.percentile_approx("worth", 1.0 - keep, accuracy)).first()[0]
    staying = pts.where(F.col("worth") >= F.lit(least)).select("x", "y").distinct()
    kept = pts.join(staying, ["x", "y"])
    ring = kept.groupBy("_id", "part", "ring").agg(
        F.array_sort(F.collect_list(F.struct("seq", F.struct(F.col("x").alias("lon"), F.col("y").alias("lat")).alias("p"))))
        .alias("_s"), F.first("_n").alias("_n"))
    ring = ring.withColumn("_pts", F.transform("_s", lambda s: s["p"]))
    ring = ring.withColumn("_pts", F.concat("_pts", F.slice("_pts", 1, 1)))
    parts = ring.groupBy("_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("ring", "_pts"))).alias("_r"), F.sum("_n").alias("_n"),
        F.sum(F.size("_pts") - 1).alias("_k"))
    parts = parts.withColumn("_r", F.transform("_r", lambda s: s["_pts"]))
    out = parts.groupBy("_id").agg(F.array_sort(F.collect_list(F.struct("part", "_r"))).alias("_g"),
                                   F.sum("_n").alias("vertices_before"), F.sum("_k").alias("vertices_after"))
    return out.select(F.col("_id").alias(id_col), F.transform("_g", lambda s: s["_r"]).alias(geom),
                      "vertices_before", "vertices_after")
