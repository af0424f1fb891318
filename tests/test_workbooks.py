"""Uploaded workbooks, made up here as zipped XML, against the lines they hold."""

import io
import tempfile
import zipfile
from datetime import datetime
from decimal import Decimal
from xml.sax.saxutils import escape

import pytest

from tillsight.plans.uploads import SHEET_LINES_SCHEMA, ingest, validated
from tillsight.sources import workbooks
from tillsight.streaming.store import BatchLog

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADER = ["InvoiceNo", "Quantity", " InvoiceDate ", "UnitPrice", "CustomerID"]


def workbook(sheets, inline=False):
    """``sheets`` maps names in tab order to rows of values; None leaves a cell out. File numbers run against tab order."""
    shared, files = [], {}

    def cell(value, column, row):
        place = f'r="{chr(65 + column)}{row}"'
        if isinstance(value, (int, float)):
            return f"<c {place}><v>{value}</v></c>"
        if inline:
            return f'<c {place} t="inlineStr"><is><r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r></is></c>'
        shared.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c {place} t="s"><v>{len(shared) - 1}</v></c>'

    for i, rows in enumerate(sheets.values()):
        body = "".join(f'<row r="{n}">' + "".join(cell(v, c, n) for c, v in enumerate(row) if v is not None) + "</row>"
                       for n, row in enumerate(rows, 1) if row)
        files[f"xl/worksheets/sheet{len(sheets) - i}.xml"] = f"<worksheet {MAIN}><sheetData>{body}</sheetData></worksheet>"
    names = "".join(f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets))
    files["xl/workbook.xml"] = f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets>{names}</sheets></workbook>'
    files["xl/_rels/workbook.xml.rels"] = "<Relationships>" + "".join(
        f'<Relationship Id="r{i}" Target="worksheets/sheet{len(sheets) - i}.xml"/>' for i in range(len(sheets))) + "</Relationships>"
    if shared:
        files["xl/sharedStrings.xml"] = f"<sst {MAIN}>{''.join(shared)}</sst>"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        for name, text in files.items():
            book.writestr(name, f'<?xml version="1.0" encoding="UTF-8"?>{text}')
    return out.getvalue()


FIRST = [HEADER, [489434, 12, 40148.32291666667, 6.95, 13085], ["C489435", -1, 40148.5, 2.0, 13085], None,
         [489436.0, 2, 40148.5, 2.5499999999999998, "13086.0"]]
SECOND = [["customer id", "invoice", "quantity", "invoicedate", "price", "extra"], [13085, "489434", 12, "2009-12-01 07:45:00", 6.95, "x"]]
BOOKS = {
    "two.xlsx": workbook({"Notes": [["read me"]], "Year 2010-2011": SECOND, "Year 2009-2010": FIRST}),
    "one.xlsx": workbook({"Year 2010-2011": SECOND, "Notes": [["read me"]]}, inline=True),
    "notes_first.xlsx": workbook({"Notes": [["read me"]], "Year 2010-2011": SECOND}),
    "bad_id.xlsx": workbook({"s": [HEADER, [1, 1, 40148, 1, "CUST"]]}),
    "returns.xlsx": workbook({"s": [HEADER, ["C1", 1, 40148, 1, 5]]}),
    "no_rows.xlsx": workbook({"s": [HEADER]}),
    "empty_sheet.xlsx": workbook({"s": []}),
    "cut.xlsx": workbook({"s": FIRST})[:400],
    "text.xlsx": b"not a workbook",
}
REPORT = {
    "two.xlsx": (None, 4, 3), "one.xlsx": (None, 1, 1), "notes_first.xlsx": ("missing_column", 0, 0),
    "bad_id.xlsx": ("bad_customer_id", 1, 0), "returns.xlsx": ("empty", 1, 0), "no_rows.xlsx": ("empty", 0, 0),
    "empty_sheet.xlsx": ("missing_column", 0, 0), "cut.xlsx": ("unsupported_format", 0, 0), "text.xlsx": ("unsupported_format", 0, 0),
}


@pytest.fixture(scope="module")
def uploads(spark):
    return spark.createDataFrame([(p, bytearray(b)) for p, b in BOOKS.items()], "path string, content binary")


@pytest.mark.parametrize("block", [2000, 1])
def test_lines_and_reasons(uploads, monkeypatch, block):
    monkeypatch.setattr(workbooks, "ROWS_PER_BLOCK", block)
    report, lines = validated(workbooks.raw_workbook_lines(uploads), ("sheet", "row_number"))
    assert {r.path: (r.reason, r.lines_read, r.lines_kept) for r in report.collect()} == REPORT
    found = sorted((r.path, r.sheet, r.row_number, r.customer_id, r.invoice, r.invoice_date, r.quantity, r.price) for r in lines.collect())
    early = datetime(2009, 12, 1, 7, 45)
    second = (2, "13085", "489434", early, Decimal(12), Decimal("6.95"))
    assert found == [
        ("one.xlsx", "Year 2010-2011", *second),
        ("two.xlsx", "Year 2009-2010", *second),
        ("two.xlsx", "Year 2009-2010", 5, "13086", "489436", datetime(2009, 12, 1, 12), Decimal(2), Decimal("2.55")),
        ("two.xlsx", "Year 2010-2011", *second),
    ]


def test_workbooks_are_taken_once(spark, uploads):
    table = tempfile.mkdtemp(prefix="ingest-")
    args = (table, workbooks.raw_workbook_lines, ("sheet", "row_number"))
    assert ingest(spark, uploads.where("path > 'o'"), *args) == 4
    assert ingest(spark, uploads, *args) == len(BOOKS) - 4
    assert ingest(spark, uploads, *args) == 0
    assert BatchLog(spark, table).read("lines", SHEET_LINES_SCHEMA).count() == 4
