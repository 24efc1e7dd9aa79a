"""Great-circle geometry as Spark column expressions.

Coordinates are WGS84 longitude and latitude in degrees, treated as points on
a sphere of radius ``EARTH_RADIUS_M``. Everything here is a built-in
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371010.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180.0


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres between two points."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi, dlam = p2 - p1, F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Cartesian unit vector (x, y, z) of a point given in degrees."""
    lam, phi = F.radians(lon), F.radians(lat)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def with_unit_vector(df: DataFrame, lon: str, lat: str, prefix: str) -> DataFrame:
    """Add the Cartesian unit vector of a point as ``{prefix}x, {prefix}y, {prefix}z``."""
    x, y, z = unit_vector(F.col(lon), F.col(lat))
    return df.withColumns({f"{prefix}x": x, f"{prefix}y": y, f"{prefix}z": z})


def with_arc_vectors(df: DataFrame, a: tuple[str, str], b: tuple[str, str], prefix: str = "_s") -> DataFrame:
    """Add what a point-to-arc distance needs from the arc from ``a`` to ``b``.

    Columns: the end unit vectors ``{prefix}a{x,y,z}`` and ``{prefix}b{x,y,z}``,
    their dot product ``{prefix}ab`` and the unit normal of the arc's great
    circle ``{prefix}n{x,y,z}`` (all zero for a zero-length arc). Computing
    these once per arc, before a candidate join, leaves only arithmetic and
    one arcsine per point-arc pair.
    """
    d = with_unit_vector(df, *a, f"{prefix}a")
    d = with_unit_vector(d, *b, f"{prefix}b")
    c = F.col
    ax, ay, az = c(f"{prefix}ax"), c(f"{prefix}ay"), c(f"{prefix}az")
    bx, by, bz = c(f"{prefix}bx"), c(f"{prefix}by"), c(f"{prefix}bz")
    d = d.withColumns({
        f"{prefix}ab": ax * bx + ay * by + az * bz,
        "_rnx": ay * bz - az * by, "_rny": az * bx - ax * bz, "_rnz": ax * by - ay * bx,
    })
    d = d.withColumn("_rnn", F.sqrt(c("_rnx") * c("_rnx") + c("_rny") * c("_rny") + c("_rnz") * c("_rnz")))
    scale = F.when(c("_rnn") > F.lit(1e-15), F.lit(1.0) / c("_rnn")).otherwise(F.lit(0.0))
    d = d.withColumns({f"{prefix}n{k}": c(f"_rn{k}") * scale for k in "xyz"})
    return d.drop("_rnx", "_rny", "_rnz", "_rnn")


def arc_vector_columns(prefix: str = "_s") -> list[str]:
    return [f"{prefix}{e}{k}" for e in "abn" for k in "xyz"] + [f"{prefix}ab"]


def point_to_arc_distance(p: str = "_p", s: str = "_s") -> Column:
    """Metres from the point with unit vector ``{p}x,y,z`` to the arc described
    by ``with_arc_vectors(..., prefix=s)``.

    When the foot of the perpendicular falls on the arc the cross-track
    distance is used, otherwise the distance to the nearer endpoint (from the
    chord length). A zero-length arc is a point.
    """
    c = F.col
    px, py, pz = c(f"{p}x"), c(f"{p}y"), c(f"{p}z")

    def dot(e: str) -> Column:
        return px * c(f"{s}{e}x") + py * c(f"{s}{e}y") + pz * c(f"{s}{e}z")

    def chord(e: str) -> Column:
        dx, dy, dz = px - c(f"{s}{e}x"), py - c(f"{s}{e}y"), pz - c(f"{s}{e}z")
        return F.sqrt(dx * dx + dy * dy + dz * dz)

    pa, pb, ab, pn = dot("a"), dot("b"), c(f"{s}ab"), dot("n")
    has_normal = (c(f"{s}nx") != 0) | (c(f"{s}ny") != 0) | (c(f"{s}nz") != 0)
    on_arc = has_normal & (pb - ab * pa >= 0) & (pa - ab * pb >= 0)
    cross = F.lit(EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.abs(pn)))
    ends = F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.least(chord("a"), chord("b")) / 2))
    return F.when(on_arc, cross).otherwise(ends)


def point_to_arc_m(df: DataFrame, p: tuple[str, str], a: tuple[str, str], b: tuple[str, str],
                   out: str = "distance_m") -> DataFrame:
    """Distance in metres from point ``p`` to the great-circle arc from ``a`` to ``b``.

    Each argument is a (lon, lat) column pair. For a candidate join, add the
    vectors to each side before the join instead (``with_unit_vector`` and
    ``with_arc_vectors``) and use ``point_to_arc_distance`` on the result.
    """
    d = with_arc_vectors(with_unit_vector(df, *p, "_p"), a, b, "_s")
    d = d.withColumn(out, point_to_arc_distance("_p", "_s"))
    return d.drop("_px", "_py", "_pz", *arc_vector_columns("_s"))
