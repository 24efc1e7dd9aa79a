"""Ingest a folder of spreadsheet workbooks (Office Open XML, ``.xlsx``) into
one typed table.

Files are listed by a ``binaryFile`` scan and decoded inside tasks, one file
at a time, so the work spreads over the cluster by file. The first sheet of
each workbook is read; its first row is the header and columns are typed by
position from the given schema: text stays text, numbers become doubles
(text that is not a number becomes null), and dates may be day serials
counted from 1899-12-30 or ISO text. Rows leave the task in pieces, so beside
the files of one scan partition it holds no more than a piece.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from itertools import islice, zip_longest

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
EPOCH = dt.date(1899, 12, 30)
# Rows handed to Spark at once, however long a sheet is.
PIECE_ROWS = 10000
_CELL = re.compile(r"([A-Z]+)(\d+)")


def _col_index(ref: str) -> int:
    letters = _CELL.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{NS}si"):
        out.append("".join(t.text or "" for t in si.iter(f"{NS}t")))
    return out


def _first_sheet(z: zipfile.ZipFile) -> str:
    names = sorted(n for n in z.namelist() if n.startswith("xl/worksheets/sheet") and n.endswith(".xml"))
    return names[0]


def sheet_rows(content: bytes):
    """Cell values of the first sheet, row by row, as text (None when empty)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        with z.open(_first_sheet(z)) as f:
            data = None
            for when, el in ET.iterparse(f, ("start", "end")):
                if when == "start":
                    data = el if el.tag == f"{NS}sheetData" else data
                    continue
                if el.tag != f"{NS}row":
                    continue
                cells = {}
                for c in el.iter(f"{NS}c"):
                    kind = c.get("t")
                    if kind == "inlineStr":
                        val = "".join(t.text or "" for t in c.iter(f"{NS}t"))
                    else:
                        v = c.find(f"{NS}v")
                        val = None if v is None else v.text
                        if kind == "s" and val is not None:
                            val = shared[int(val)]
                    cells[_col_index(c.get("r"))] = val
                data.clear()  # rows passed on would otherwise stay below it
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i) for i in range(width)]


def _typed(value: str | None, dtype: T.DataType):
    if value is None or value == "":
        return None
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        try:
            return float(value)
        except ValueError:
            return None
    if isinstance(dtype, T.DateType):
        try:
            return EPOCH + dt.timedelta(days=int(float(value)))
        except ValueError:
            try:
                return dt.date.fromisoformat(value[:10])
            except ValueError:
                return None
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        try:
            return int(float(value))
        except ValueError:
            return None
    return value


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType, source_col: str = "source_file") -> DataFrame:
    """Every data row of every ``*.xlsx`` file under ``folder``, typed by
    position with ``schema``, plus the file it came from."""
    fields = list(schema.fields)
    out_schema = T.StructType(fields + [T.StructField(source_col, T.StringType())])

    def decode(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = islice(sheet_rows(content), 1, None)
                while piece := list(islice(rows, PIECE_ROWS)):
                    typed = [[_typed(v, f.dataType) for v, f in zip_longest(cells[:len(fields)], fields)] + [path] for cells in piece]
                    yield pd.DataFrame(typed, columns=out_schema.names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx") \
        .option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "content").mapInPandas(decode, out_schema)
