"""The share of a polygon's area that lies within a distance of a set of lines.

A polygon's bounding box is cut into cells step by step. How far a cell's
middle lies from the lines settles most cells at once: all of the cell is
within the distance, or none of it. Only cells that the buffer's edge may cross
are cut again, down to a thirty-second of the box, and those left then count in
part. The polygon itself is measured exactly along meridians through the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limes.functions.geo import METRES_PER_DEGREE
from limes.operators.spatial import boundary_edges, nearest_segment_distance
from limes.operators.topology import interior_left_edges

#: Into how many rows and columns a cell is cut at each step, and meridians through each last cell.
STEPS, MERIDIANS = (8, 4), 8
CELLS = STEPS[0] * STEPS[1]
#: How close to the distance (in metres) the outline of a polygon may come and still count as wholly on one side.
SLACK_M = 300.0
BOX = ["x0", "y0", "wide", "high"]


def _sine(lat: Column) -> Column:
    return F.sin(F.radians(lat))


def _measured(cells: DataFrame, lines: DataFrame, distance_m: float) -> DataFrame:
    """Add ``ahead``, how far inside the distance a cell's middle lies (cells: ``id, i, j, n`` and the box),
    and ``within``: 1 or 0 if the whole cell lies inside or outside, else null."""
    cells = cells.withColumns({
        "lon": F.col("x0") + F.col("wide") * (F.col("i") + 0.5) / F.col("n"),
        "lat": F.col("y0") + F.col("high") * (F.col("j") + 0.5) / F.col("n"),
    }).checkpoint()
    far = nearest_segment_distance(cells.select(F.struct("id", "i", "j").alias("id"), "lon", "lat"), lines, 1.5 * distance_m)
    far = far.select("id.*", "distance_m")
    tall = METRES_PER_DEGREE * F.col("high") / F.col("n")
    across = METRES_PER_DEGREE * F.col("wide") / F.col("n") * F.cos(F.radians(F.greatest(F.lit(0.0), F.abs("lat") - F.col("high") / F.col("n") / 2)))
    reach = 0.51 * F.sqrt(tall * tall + across * across)
    ahead = F.lit(distance_m) - F.coalesce("distance_m", F.lit(float("inf")))
    return cells.join(far, ["id", "i", "j"], "left").withColumns({
        "ahead": ahead, "within": F.when(ahead >= reach, 1.0).when(ahead < -reach, 0.0),
    }).drop("lon", "lat", "distance_m").checkpoint()


def _parts(cells: DataFrame, times: int) -> DataFrame:
    """Add ``inside``, the share of each cell within the distance, taking the buffer's edge as straight there.

    From one cell to the next, ``ahead`` changes by the cell's extent towards
    the lines, which says over which range the share goes from 0 to 1.
    """
    def change(along: str, other: str) -> Column:
        beside = Window.partitionBy("id", F.floor(F.col(along) / times), other).orderBy(along)  # over ``times`` rows
        return F.abs(F.coalesce(F.lead("ahead").over(beside), F.lag("ahead").over(beside)) - F.col("ahead"))

    share = 0.5 + F.col("ahead") / F.greatest(change("i", "j") + change("j", "i"), F.lit(1e-3))
    return cells.withColumn("inside", F.coalesce("within", F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))))


def _cut(cells: DataFrame, times: int) -> DataFrame:
    """Each cell as ``times`` rows and columns of smaller ones."""
    some = F.sequence(F.lit(0), F.lit(times - 1))
    return cells.withColumn("a", F.explode(some)).withColumn("b", F.explode(some)).select(
        "id", *BOX, (F.col("i") * times + F.col("a")).alias("i"), (F.col("j") * times + F.col("b")).alias("j"), (F.col("n") * times).alias("n"),
        *[c for c in cells.columns if c == "within"])


def share_within(polygons: DataFrame, id_col: str, lines: DataFrame, distance_m: float, geom: str = "geom") -> DataFrame:
    """``(id, share)``: the share (0 to 1) of each polygon's surface within ``distance_m`` of ``lines``.

    ``lines`` holds segments ``lon1, lat1, lon2, lat2``. Holes count on
    neither side; order of vertices and direction of rings do not matter. The
    share is exactly 0 or 1 where the whole outline lies more than
    ``SLACK_M`` beyond or inside the distance. All get 0 if there are no lines,
    and so do polygons without area unless their box lies within the distance. Only polygons that the buffer's edge may
    cross are measured in detail.
    """
    shapes = polygons.select(F.col(id_col).alias("id"), F.col(geom).alias("geom"))
    box = shapes.select("id", F.explode(F.flatten(F.flatten("geom"))).alias("p")).groupBy("id").agg(
        F.min("p.lon").alias("x0"), F.min("p.lat").alias("y0"),
        (F.max("p.lon") - F.min("p.lon")).alias("wide"), (F.max("p.lat") - F.min("p.lat")).alias("high"))
    one = F.lit(1)
    whole = _measured(box.select("id", *BOX, (one - 1).alias("i"), (one - 1).alias("j"), one.alias("n")), lines, distance_m)
    is_split = F.col("within").isNull() & (F.col("wide") > 0) & (F.col("high") > 0)
    coarse = _measured(_cut(whole.where(is_split).drop("within"), STEPS[0]), lines, distance_m)
    fine = _measured(_cut(coarse.where("within is null").drop("within"), STEPS[1]), lines, distance_m)
    settled = _cut(coarse.where("within is not null"), STEPS[1]).withColumnRenamed("within", "inside")
    top = lambda j: _sine(F.col("y0") + F.col("high") * j / CELLS)
    up_to = Window.partitionBy("id", "i").orderBy("j").rowsBetween(Window.unboundedPreceding, -1)  # over CELLS rows
    cells = settled.unionByName(_parts(fine, STEPS[1]).select(settled.columns))
    below = F.coalesce(F.sum(F.col("inside") * (top(F.col("j") + 1) - top(F.col("j")))).over(up_to), F.lit(0.0))
    cells = cells.select("id", "i", "j", "inside", top(F.col("j")).alias("floor"), below.alias("below"))

    # Along a meridian, an edge running west has the polygon below it and adds what lies below, one running east takes it away.
    split = whole.where(is_split).select("id", *BOX)
    edges = interior_left_edges(shapes.join(split.select("id"), "id", "left_semi"), ["id"], keep=["id"]).join(split, "id")
    step = F.col("wide") / (CELLS * MERIDIANS)
    place = lambda lon: F.ceil((lon - F.col("x0")) / step - 0.5)
    met = (
        edges.where("lon1 != lon2").withColumn("k", F.explode(F.filter(
            F.sequence(place(F.least("lon1", "lon2")), place(F.greatest("lon1", "lon2"))), lambda k: k < place(F.greatest("lon1", "lon2")))))
        .withColumn("t", (F.col("x0") + (F.col("k") + 0.5) * step - F.col("lon1")) / (F.col("lon2") - F.col("lon1")))
        .withColumn("y", F.col("lat1") + F.col("t") * (F.col("lat2") - F.col("lat1")))
        .select("id", F.signum(F.col("lon1") - F.col("lon2")).alias("sign"), _sine(F.col("y")).alias("height"),
                F.floor(F.col("k") / MERIDIANS).cast("int").alias("i"),
                F.greatest(F.lit(0), F.least(F.lit(CELLS - 1), F.floor((F.col("y") - F.col("y0")) / F.col("high") * CELLS))).cast("int").alias("j"))
    )
    covered = F.col("below") + F.col("inside") * (F.col("height") - F.col("floor"))
    shares = met.join(cells, ["id", "i", "j"]).groupBy("id").agg(
        F.try_divide(F.sum(F.col("sign") * covered), F.sum(F.col("sign") * F.col("height"))).alias("share"))
    shares = split.select("id").join(shares, "id", "left").select(
        "id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce("share", F.lit(0.0)))).alias("share")).checkpoint()

    # Nearly empty or full ones: does any of the outline lie on the other side?
    nearly = shares.where("(share > 0 and share < 0.01) or (share > 0.99 and share < 1)")
    outline = boundary_edges(shapes.join(nearly, "id", "left_semi"), ["id"]).withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(31))))
    points = outline.select(F.struct("id", "part", "ring", "seq", "t").alias("id"),
                            *[(F.col(f"{c}1") + F.col("t") / 32 * (F.col(f"{c}2") - F.col(f"{c}1"))).alias(c) for c in ("lon", "lat")])
    reached = nearest_segment_distance(points, lines, 1.5 * distance_m).groupBy(F.col("id.id").alias("id")).agg(
        F.min("distance_m").alias("least"), F.max("distance_m").alias("most"))
    exact = (F.when((F.col("share") < 0.5) & (F.col("least") > distance_m + SLACK_M), 0.0)
             .when((F.col("share") > 0.5) & (F.col("most") < distance_m - SLACK_M), 1.0).otherwise(F.col("share")))
    return whole.where(~is_split).select("id", F.coalesce("within", F.lit(0.0)).alias("share")).unionByName(
        shares.join(reached, "id", "left").select("id", exact.alias("share")))
