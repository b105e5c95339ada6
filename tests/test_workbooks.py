"""Reading workbooks: first sheet only, shared and inline strings, skipped cells, exact ids."""

import os
from decimal import Decimal

import pytest

from ledgerlens.sources.workbooks import read_workbooks
from ledgerlens.schemas import wide_ledger_schema
from tests.xlsx_writer import write_xlsx

SCHEMA = wide_ledger_schema(months=range(1, 3))
HEADER = [f.name for f in SCHEMA.fields if f.name not in ("source_file", "source_row")]


def _line(jshshir, region, inspection, code, a1, p1, a2, p2, surname="Aliyeva", name="Ra'no"):
    return [jshshir, region, inspection, code, a1, p1, a2, p2, surname, name, None, None]


def test_workbooks_round_trip(spark, scratch_dir):
    # Made-up taxpayer lines for the test.
    write_xlsx(os.path.join(scratch_dir, "a.xlsx"), HEADER, [
        (2, _line(90015640784045.0, 26, 1, 100, "100.50", "90", None, "40")),
        (3, _line(None, 27, 2, 46, "5", None, "-5", "0", name="  spaced  ")),
        (7, _line(30012345678901.0, 26, 12, 130, None, None, "80", "80")),
    ])
    write_xlsx(os.path.join(scratch_dir, "b.xlsx"), HEADER, [
        (2, _line(12345678901234.0, 26, 3, 51, "1", "1", "2", "2", surname='Qo"shiq, <b>')),
    ])
    df = read_workbooks(spark, scratch_dir, SCHEMA)
    rows = {(r.source_file, r.source_row): r for r in df.collect()}
    assert set(rows) == {("a.xlsx", 2), ("a.xlsx", 3), ("a.xlsx", 7), ("b.xlsx", 2)}
    r = rows[("a.xlsx", 2)]
    assert r.JSHSHIR == 90015640784045.0 and r.Boshqarma == 26 and r.Soliq_kodi == 100
    assert r.Hisoblandi_01_2026 == Decimal("100.50") and r.Hisoblandi_02_2026 is None
    assert r.Tolandi_02_2026 == Decimal("40.00") and r.Sharif is None
    assert rows[("a.xlsx", 3)].JSHSHIR is None and rows[("a.xlsx", 3)].Ism == "  spaced  "
    assert rows[("b.xlsx", 2)].Familiya == 'Qo"shiq, <b>'
    assert df.schema == SCHEMA


def test_missing_workbook_fails(spark, scratch_dir):
    write_xlsx(os.path.join(scratch_dir, "a.xlsx"), HEADER, [(2, _line(1.0, 26, 1, 100, "1", "1", "1", "1"))])
    with pytest.raises(FileNotFoundError):
        read_workbooks(spark, scratch_dir, SCHEMA, required_files=["a.xlsx", "missing.xlsx"])
    with pytest.raises(FileNotFoundError):
        read_workbooks(spark, os.path.join(scratch_dir, "nowhere"), SCHEMA)


def test_unreadable_workbook_fails(spark, scratch_dir):
    # A deliberately corrupt workbook, made up for the test.
    with open(os.path.join(scratch_dir, "broken.xlsx"), "wb") as fh:
        fh.write(b"this is not a zip archive")
    with pytest.raises(Exception):
        read_workbooks(spark, scratch_dir, SCHEMA).collect()


def test_sheet_cell_kinds_and_missing_columns(spark, scratch_dir):
    import zipfile
    from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType
    from ledgerlens.sources.workbooks import iter_sheet_rows
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    # A made-up sheet with a formula string, a boolean, an error and no column letters on one row.
    sheet = (f'<worksheet {ns}><sheetData>'
             '<row r="1"><c r="A1" t="inlineStr"><is><t>name</t></is></c>'
             '<c r="B1" t="inlineStr"><is><t>flag</t></is></c><c r="C1" t="inlineStr"><is><t>n</t></is></c></row>'
             '<row r="2"><c r="A2" t="str"><f>A1</f><v>computed</v></c><c r="B2" t="b"><v>1</v></c>'
             '<c r="C2"><v>7</v></c></row>'
             '<row r="5"><c t="inlineStr"><is><t>x</t></is></c><c t="e"><v>#N/A</v></c><c><v>8.0</v></c></row>'
             '</sheetData></worksheet>')
    path = os.path.join(scratch_dir, "kinds.xlsx")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/'
                   'package/2006/relationships"><Relationship Id="rId1" Type="worksheet" '
                   'Target="/xl/worksheets/s.xml"/></Relationships>')
        z.writestr("xl/worksheets/s.xml", sheet)
    with open(path, "rb") as fh:
        rows = list(iter_sheet_rows(fh.read()))
    assert rows == [(1, {0: "name", 1: "flag", 2: "n"}), (2, {0: "computed", 1: "1", 2: "7"}),
                    (5, {0: "x", 1: "#N/A", 2: "8.0"})]
    schema = StructType([StructField("source_file", StringType()), StructField("source_row", LongType()),
                         StructField("name", StringType()), StructField("n", IntegerType()),
                         StructField("absent", StringType())])
    got = sorted(read_workbooks(spark, scratch_dir, schema).collect())
    assert [(r.source_row, r.name, r.n, r.absent) for r in got] == [(2, "computed", 7, None), (5, "x", 8, None)]
