"""Reading one sheet of many spreadsheet workbooks (.xlsx) as text.

Spark lists the workbooks (``binaryFile``) and every task parses its own files with the standard ``zipfile`` and
XML modules inside ``mapInPandas``; only file paths pass through the driver. A sheet that carries a title row and a
header row, repeated every so many data rows, yields its data rows only.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Rows are handed to Spark in batches of this size, so a large sheet never sits whole in a task's memory.
BATCH_ROWS = 50_000
MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def sheet_rows(content: bytes, sheet: str) -> Iterator[list[str | None]]:
    """Rows of the named sheet as lists of cell texts (None for an empty or missing cell)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        rid = next((s.get(f"{REL}id") for s in wb.iter(f"{MAIN}sheet") if s.get("name") == sheet), None)
        if rid is None:
            return
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship") if r.get("Id") == rid)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]
        with zf.open(path) as fh:
            for _, row in ET.iterparse(fh):
                if row.tag != f"{MAIN}row":
                    continue
                cells: dict[int, str | None] = {}
                for c in row.iter(f"{MAIN}c"):
                    kind, v = c.get("t"), c.find(f"{MAIN}v")
                    if kind == "inlineStr":
                        value = _text(c)
                    elif kind == "s" and v is not None:
                        value = shared[int(v.text)]
                    else:
                        value = v.text if v is not None else None
                    cells[_column_index(c.get("r"))] = value if value != "" else None
                row.clear()
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i) for i in range(width)]


def read_workbooks(spark: SparkSession, folder: str, sheet: str, columns: Sequence[str],
                   banners: Sequence[str] = (), glob: str = "*.xlsx") -> DataFrame:
    """Data rows of ``sheet`` in every workbook of ``folder``, every column as text, empty cells NULL.

    Header rows (cells equal to ``columns``) and banner rows (first cell in ``banners``, others empty) are dropped
    wherever they occur. A row with cells beyond ``columns`` is an error, not cut. So titles and headers repeated inside a sheet never appear as data.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    header = list(columns)
    banner_set = set(banners)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("content")

    def parse(batches):
        for pdf in batches:
            for content in pdf["content"]:
                rows = []
                for cells in sheet_rows(bytes(content), sheet):
                    if cells and cells[0] in banner_set and all(x is None for x in cells[1:]):
                        continue
                    if any(x is not None for x in cells[len(header):]):
                        raise ValueError(f"a row of sheet {sheet} has more cells than the {len(header)} columns named")
                    padded = (cells + [None] * len(header))[: len(header)]
                    if padded == header:
                        continue
                    if all(x is None for x in padded):
                        continue
                    rows.append(padded)
                    if len(rows) >= BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=header, dtype="object")
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=header, dtype="object")

    return files.mapInPandas(parse, schema)
