"""Ingest a folder of polygon layers (ESRI shapefiles: ``.shp`` geometry,
``.dbf`` attributes and an optional ``.prj`` reference system sharing a file
stem) into one feature table.

The files of a layer are matched by an equi-join on their stem, and each
layer is decoded inside a task. Shells are the clockwise rings of a record;
each counter-clockwise ring is a hole of the smallest shell that holds its
first vertex, wherever it stands. A deleted record is left out with its shape. Attributes are
typed by position with the given schema; coordinates stay as the layer has
them, beside the name of the reference system that it declares.
"""

from __future__ import annotations

import re
import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limes.sources.tables import POLYGON
from limes.sources.workbooks import _typed


def _signed_area(ring) -> float:
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1])) / 2.0


def _holds(ring, point) -> bool:
    """Whether a closed ring encloses a point, by crossings of a ray."""
    (x, y), inside = point, False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def shp_polygons(content: bytes) -> list:
    """Polygons of a ``.shp`` file in record order (None for a null shape)."""
    out = []
    pos = 100
    while pos + 8 <= len(content):
        _, words = struct.unpack(">ii", content[pos:pos + 8])
        body = content[pos + 8:pos + 8 + 2 * words]
        pos += 8 + 2 * words
        kind = struct.unpack("<i", body[:4])[0]
        if kind == 0:
            out.append(None)
            continue
        nparts, npoints = struct.unpack("<ii", body[36:44])
        starts = list(struct.unpack(f"<{nparts}i", body[44:44 + 4 * nparts]))
        coords = struct.unpack(f"<{2 * npoints}d", body[44 + 4 * nparts:44 + 4 * nparts + 16 * npoints])
        pts = list(zip(coords[0::2], coords[1::2]))
        rings = [pts[a:b] for a, b in zip(starts, starts[1:] + [npoints])]
        parts = [[ring] for ring in rings if _signed_area(ring) <= 0]
        for hole in (ring for ring in rings if _signed_area(ring) > 0):
            around = [part for part in parts if _holds(part[0], hole[0])]
            if around:
                min(around, key=lambda part: abs(_signed_area(part[0]))).append(hole)
            else:
                parts.append([hole])  # a shell written in the wrong direction
        out.append([[[{"lon": x, "lat": y} for x, y in ring] for ring in part] for part in parts])
    return out


def dbf_records(content: bytes) -> list[list[str | None] | None]:
    """Attribute records of a ``.dbf`` file as text, in record order; None for a deleted one."""
    n, header, size = struct.unpack("<IHH", content[4:12])
    fields = []
    off = 32
    while content[off] != 0x0D:
        fields.append(content[off + 16])
        off += 32
    out = []
    for r in range(n):
        rec = content[header + r * size: header + (r + 1) * size]
        if rec[:1] == b"*":
            out.append(None)
            continue
        vals, p = [], 1
        for length in fields:
            raw = rec[p:p + length].decode("utf-8", errors="replace").strip()
            vals.append(raw or None)
            p += length
        out.append(vals)
    return out


# Names that ``.prj`` files give to reference systems, often without a code.
CRS_NAMES = {
    "GCS_WGS_1984": "EPSG:4326",
    "WGS 84": "EPSG:4326",
    "GCS_SIRGAS_2000": "EPSG:4674",
    "SIRGAS 2000": "EPSG:4674",
    "WGS_1984_Web_Mercator_Auxiliary_Sphere": "EPSG:3857",
    "WGS 84 / Pseudo-Mercator": "EPSG:3857",
}


def declared_crs(wkt: str | None) -> str | None:
    """The reference system that a ``.prj`` text declares: its EPSG code where the
    text or its name gives one, else the name; None for no text or one without a name."""
    code = re.search(r'\[\s*"EPSG"\s*,\s*"?(\d+)"?\s*\]\s*\]\s*$', wkt or "")
    name = re.match(r'\s*\w+\s*\[\s*"([^"]+)"', wkt or "")
    if code:
        return f"EPSG:{code[1]}"
    return CRS_NAMES.get(name[1], name[1]) if name else None


def read_layers(spark: SparkSession, folder: str, schema: T.StructType, geom: str = "geom") -> DataFrame:
    """One row per record of every layer under ``folder``: ``layer`` (file
    stem), ``folder`` (the name of its folder), ``record`` (0-based), ``crs``
    (the declared reference system, see ``declared_crs``), the attributes typed
    with ``schema`` and the polygon."""
    fields = list(schema.fields)
    out_schema = T.StructType([T.StructField("layer", T.StringType()), T.StructField("folder", T.StringType()),
                               T.StructField("record", T.IntegerType()), T.StructField("crs", T.StringType())] + fields + [T.StructField(geom, POLYGON)])

    def files(ext: str) -> DataFrame:
        df = spark.read.format("binaryFile").option("pathGlobFilter", f"*.{ext}") \
            .option("recursiveFileLookup", "true").load(folder)
        return df.select(F.regexp_extract("path", rf"^(.*)\.{ext}$", 1).alias("stem"),
                         F.col("content").alias(ext))

    def decode(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(out_schema)
        for batch in batches:
            rows = []
            for rec in batch.to_pylist():
                polys = shp_polygons(rec["shp"])
                attrs = dbf_records(rec["dbf"])
                parent, name = rec["stem"].split("/")[-2:]
                crs = declared_crs(rec["prj"].decode("utf-8", errors="replace") if rec["prj"] else None)
                for i, (poly, vals) in enumerate(zip(polys, attrs, strict=True)):
                    if vals is None:
                        continue
                    row = {"layer": name, "folder": parent, "record": i, "crs": crs, geom: poly}
                    for k, f in enumerate(fields):
                        row[f.name] = _typed(vals[k] if k < len(vals) else None, f.dataType)
                    rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    layers = files("shp").join(files("dbf"), "stem").join(files("prj"), "stem", "left")
    return layers.mapInArrow(decode, out_schema)
