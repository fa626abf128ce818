"""The workbook reader on small .xlsx files written here with the standard library."""

from __future__ import annotations

import os
import zipfile
from datetime import date, datetime, timezone

from pyspark.sql import types as T

from funnelchurn.plans.workbooks import exported_workbook_rows, workbook_rows_load_job
from funnelchurn.sources.workbook import workbook_scan

_CT = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/'
       'package/2006/content-types"><Default Extension="xml" ContentType="application/xml"/>'
       '</Types>')
_WB = ('<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/'
       '2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
       '<sheets><sheet name="Funnel" sheetId="1" r:id="rId1"/><sheet name="Other" sheetId="2" '
       'r:id="rId2"/></sheets></workbook>')
_RELS = ('<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/'
         '2006/relationships"><Relationship Id="rId1" Type="worksheet" '
         'Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Type="worksheet" '
         'Target="worksheets/sheet2.xml"/></Relationships>')
_SST = ('<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/'
        'main"><si><t>Status</t></si><si><t>Amount</t></si><si><t>Lead</t></si>'
        '<si><r><t>Wo</t></r><r><t>n</t></r></si></sst>')


def _sheet(rows: str) -> str:
    return ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/'
            f'spreadsheetml/2006/main"><sheetData>{rows}</sheetData></worksheet>')


FIRST = _sheet('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
               '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>10.5</v></c></row>'
               '<row r="3"><c r="B3"><v>3</v></c></row>'
               '<row r="4"><c r="A4" t="inlineStr"><is><t>Lost</t></is></c></row>'
               '<row r="6"><c r="A6" t="s"><v>3</v></c><c r="B6"><v>7</v></c></row>')
SECOND = _sheet('<row r="1"><c r="A1" t="inlineStr"><is><t>ignored</t></is></c></row>')


def _write(path: str, first: str = FIRST) -> None:
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", _CT)
        z.writestr("xl/workbook.xml", _WB)
        z.writestr("xl/_rels/workbook.xml.rels", _RELS)
        z.writestr("xl/sharedStrings.xml", _SST)
        z.writestr("xl/worksheets/sheet1.xml", first)
        z.writestr("xl/worksheets/sheet2.xml", SECOND)


def test_reads_first_sheet_of_each_file(spark, scratch_dir):
    for name in ("one.xlsx", "two.xlsx"):
        _write(os.path.join(scratch_dir, name))
    schema = T.StructType([T.StructField("Status", T.StringType()),
                           T.StructField("Amount", T.DoubleType())])
    rows = workbook_scan(spark, scratch_dir, schema).collect()
    assert len(rows) == 8
    one = sorted((r.sheet_row, r.Status, r.Amount) for r in rows if r.workbook.endswith("one.xlsx"))
    assert one == [(2, "Lead", 10.5), (3, None, 3.0), (4, "Lost", None), (6, "Won", 7.0)]


def test_numbers_become_days_and_whole_numbers(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "one.xlsx"), FIRST.replace("10.5", "45292").replace(
        "<c r=\"B3\"><v>3</v>", "<c r=\"B3\"><v>3.0</v>"))
    as_type = {t.simpleString(): [r.Amount for r in workbook_scan(
        spark, scratch_dir, T.StructType([T.StructField("Amount", t)])).orderBy("sheet_row").collect()]
        for t in (T.DateType(), T.IntegerType())}
    assert as_type["date"][0] == date(2024, 1, 1)
    assert as_type["int"] == [45292, 3, None, 7]


def test_load_job_reads_files_and_replaces_an_earlier_load(spark, scratch_dir):
    folder, root = os.path.join(scratch_dir, "files"), os.path.join(scratch_dir, "tables")
    os.mkdir(folder)
    _write(os.path.join(folder, "one.xlsx"))
    loads = [exported_workbook_rows(spark, folder, date(2024, 1, day),
                                    datetime(2024, 1, day, tzinfo=timezone.utc)) for day in (5, 6)]
    rows = workbook_rows_load_job(spark, loads[0].union(loads[1]), root).collect()
    assert sorted((r.sheet_row, r.status, r.exported_on.day) for r in rows) == [
        (2, "Lead", 6), (3, None, 6), (4, "Lost", 6), (6, "Won", 6)]
