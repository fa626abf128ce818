"""Read the first sheet of ``.xlsx`` workbooks, in parallel across files.

Files are listed by Spark's ``binaryFile`` source, so each task reads whole files; the cells are
parsed with ``zipfile`` and ``xml.etree`` from the standard library (shared strings, inline
strings, numbers, booleans and skipped cells), the first row giving the column names.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def first_sheet_cells(data: bytes) -> list[tuple[int, list[str | None]]]:
    """``(row number, cell texts)`` of the workbook's first sheet, in row order."""
    z = zipfile.ZipFile(io.BytesIO(data))
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rid)
    path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
        posixpath.join("xl", target))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", _NS)]
    sheet = ElementTree.fromstring(z.read(path))
    out = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        r_num = int(row.get("r")) if row.get("r") else len(out) + 1
        for pos, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else pos
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                val = shared[int(v.text)]
            elif kind == "inlineStr":
                is_el = c.find("m:is", _NS)
                val = _text(is_el) if is_el is not None else None
            elif kind == "b" and v is not None:
                val = "true" if v.text == "1" else "false"
            else:
                val = v.text if v is not None else None
            cells[col] = val
        width = max(cells) + 1 if cells else 0
        out.append((r_num, [cells.get(i) for i in range(width)]))
    return out


def _typed(field: T.StructField) -> Column:
    """A cell's text as the field's type. Workbooks store days as numbers counted from
    1899-12-30, with the time of day as fraction, and whole numbers sometimes as ``3.0``."""
    text = F.col(field.name)
    number = text.try_cast("double")
    if isinstance(field.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        seconds = F.round((number - 25569) * 86400).cast("bigint")
        stamp = F.timestamp_seconds(seconds)
        if isinstance(field.dataType, T.DateType):
            day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
            return F.when(number.isNotNull(), day).otherwise(text.try_cast("date"))
        return F.when(number.isNotNull(), stamp.cast(field.dataType)).otherwise(
            text.try_cast(field.dataType))
    if isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType)):
        whole = F.when(number == F.floor(number), number.try_cast(field.dataType))
        return F.coalesce(text.try_cast(field.dataType), whole)
    return text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)


def workbook_scan(spark: SparkSession, path_glob: str, schema: T.StructType,
                  path_col: str = "workbook", row_col: str = "sheet_row") -> DataFrame:
    """One row per data row of each workbook's first sheet. Columns named in ``schema`` are
    taken from the header row by name (as text, then cast to the schema's type); the workbook
    path and the sheet row number are added."""
    names = [f.name for f in schema.fields]
    text_schema = T.StructType([T.StructField(path_col, T.StringType()),
                                T.StructField(row_col, T.IntegerType())]
                               + [T.StructField(n, T.StringType()) for n in names])

    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                records = []
                rows = first_sheet_cells(bytes(content))
                if not rows:
                    continue
                header = [h.strip() if h else h for h in rows[0][1]]
                pos = {h: i for i, h in enumerate(header) if h}
                for r_num, vals in rows[1:]:
                    rec = [path, r_num]
                    for n in names:
                        i = pos.get(n)
                        rec.append(vals[i] if i is not None and i < len(vals) else None)
                    records.append(rec)
                yield pd.DataFrame(records, columns=[path_col, row_col, *names])

    files = spark.read.format("binaryFile").options(
        pathGlobFilter="*.xlsx", recursiveFileLookup=True).load(path_glob)
    parsed = files.select("path", "content").mapInPandas(parse, text_schema)
    return parsed.select(path_col, row_col,
                         *[_typed(f).alias(f.name) for f in schema.fields])
