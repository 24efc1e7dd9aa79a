"""Polygons in projected metres to longitude and latitude.

Covers the UTM zones of SIRGAS 2000 and WGS84 (Krueger's series, exact to well
under a millimetre even 30 degrees from a zone's meridian) and Brazil's
polyconic grid (Newton's method). Both datums count as WGS84.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

AXIS_M, FLATTENING = 6378137.0, 1 / 298.257222101  # the GRS80 ellipsoid
E2 = FLATTENING * (2 - FLATTENING)
THIRD = FLATTENING / (2 - FLATTENING)
BRAZIL_POLYCONIC = 5880
#: Decimals of a degree that results keep: about a millimetre.
DECIMALS = 8


def utm_zone(epsg: int) -> tuple[int, bool] | None:
    """Zone and whether it is a southern one, for codes of UTM systems."""
    for first, last, zone, south in ((31965, 31976, 11, False), (31977, 31985, 17, True), (32601, 32660, 1, False), (32701, 32760, 1, True)):
        if first <= epsg <= last:
            return zone + epsg - first, south
    return None


def utm_degrees(x: np.ndarray, y: np.ndarray, zone: int, south: bool) -> tuple[np.ndarray, np.ndarray]:
    n = THIRD
    radius = 0.9996 * AXIS_M / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    north, east = (y - 1e7 * south) / radius, (x - 5e5) / radius
    series = (n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360, n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
              17 * n**3 / 480 - 37 * n**4 / 840, 4397 * n**4 / 161280)
    xi = north - sum(b * np.sin(2 * k * north) * np.cosh(2 * k * east) for k, b in enumerate(series, 1))
    eta = east - sum(b * np.cos(2 * k * north) * np.sinh(2 * k * east) for k, b in enumerate(series, 1))
    level, e = np.arcsinh(np.sin(xi) / np.hypot(np.sinh(eta), np.cos(xi))), math.sqrt(E2)
    sine = np.tanh(level)
    for _ in range(8):  # each step gains two digits
        sine = np.tanh(level + e * np.arctanh(e * sine))
    return np.degrees(np.arctan2(np.sinh(eta), np.cos(xi))) + 6 * zone - 183, np.degrees(np.arcsin(sine))


def meridian_arc(lat: np.ndarray) -> np.ndarray:
    """Distance from the equator along a meridian, in ellipsoid axes; ``lat`` in radians."""
    n = THIRD
    return (lat * (1 + n**2 / 4 + n**4 / 64) - (3 * n / 2 - 3 * n**3 / 16) * np.sin(2 * lat) + (15 * n**2 / 16 - 15 * n**4 / 64) * np.sin(4 * lat)
            - 35 * n**3 / 48 * np.sin(6 * lat) + 315 * n**4 / 512 * np.sin(8 * lat)) / (1 + n)


def polyconic_degrees(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A point lies on the circle of its latitude; Newton's method finds the latitude whose circle meets it."""
    east, north = (x - 5e6) / AXIS_M, (y - 1e7) / AXIS_M
    flat = np.abs(north) < 1e-12
    lat, square = np.where(flat, 1e-12, north), east**2 + north**2
    for _ in range(12):
        root = np.sqrt(1 - E2 * np.sin(lat) ** 2)
        c, arc, slope = root * np.tan(lat), meridian_arc(lat), (1 - E2) / root**3
        miss = north * (c * arc + 1) - arc - (arc**2 + square) * c / 2
        change = E2 * np.sin(2 * lat) * (arc**2 + square - 2 * north * arc) / (4 * c) + (north - arc) * (c * slope - 2 / np.sin(2 * lat)) - slope
        lat = np.where(flat, lat, lat - miss / change)
    c = np.sqrt(1 - E2 * np.sin(lat) ** 2) * np.tan(lat)
    return np.degrees(np.where(flat, east, np.arcsin(east * c) / np.sin(lat))) - 54, np.degrees(np.where(flat, 0.0, lat))


def to_degrees(x: np.ndarray, y: np.ndarray, epsg: int) -> tuple[np.ndarray, np.ndarray]:
    zone = utm_zone(epsg)
    if zone is None and epsg != BRAZIL_POLYCONIC:
        raise ValueError(f"unsupported coordinate reference system: EPSG:{epsg}")
    lon, lat = utm_degrees(x, y, *zone) if zone else polyconic_degrees(x, y)
    return np.round(lon, DECIMALS), np.round(lat, DECIMALS)


def from_projected(df: DataFrame, epsg: str, geom: str = "geom") -> DataFrame:
    """Polygons whose rows each name their system's code in the column ``epsg``, in degrees; null polygons stay null."""
    def placed(shapes: pa.Array, code: int) -> pa.Array:
        if pa.types.is_list(shapes.type):
            inner = placed(shapes.flatten(), code)
            sizes = np.nan_to_num(shapes.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            return pa.ListArray.from_arrays(offsets, inner, type=shapes.type, mask=shapes.is_null())
        x, y = (shapes.field(k).to_numpy(zero_copy_only=False) for k in ("lon", "lat"))
        return pa.StructArray.from_arrays([pa.array(v, pa.float64()) for v in to_degrees(x, y, code)], fields=list(shapes.type))

    def convert(batches):
        for batch in batches:
            codes, at = batch.column(epsg), batch.schema.get_field_index(geom)
            for code in codes.unique().to_pylist():
                rows = batch.filter(pa.array([c == code for c in codes.to_pylist()]))
                yield rows.set_column(at, batch.schema.field(at), placed(rows.column(at), code))

    return df.mapInArrow(convert, df.schema)
