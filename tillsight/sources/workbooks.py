"""Uploaded Excel workbooks: zipped XML, read sheet by sheet as a stream of rows.

Reading only turns XML into cells. Which columns a header names, what numbers and dates mean and which lines are kept is
decided in Spark.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.cleaning import REQUIRED_COLUMNS, normalize_header_column
from tillsight.sources.uploads import present_columns

# Workbooks that hold both of these sheets are read whole; of others, the first sheet is.
YEARLY_SHEETS = ("Year 2009-2010", "Year 2010-2011")
ROWS_PER_BLOCK = 2000
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

_CELL = pa.struct([("text", pa.string()), ("is_number", pa.bool_())])
_BLOCK = pa.schema([("path", pa.string()), ("sheet", pa.string()), ("header", pa.list_(pa.string())),
                    ("rows", pa.list_(pa.struct([("row_number", pa.int64()), ("cells", pa.list_(_CELL))])))])
BLOCK_SCHEMA = ("path string, sheet string, header array<string>, "
                "rows array<struct<row_number: bigint, cells: array<struct<text: string, is_number: boolean>>>>")


def _texts(element: ElementTree.Element) -> str:
    """The text of a string item, whose parts may be formatted apart; pronunciation hints are left out."""
    parts = [element.find(f"{_MAIN}t"), *(run.find(f"{_MAIN}t") for run in element.findall(f"{_MAIN}r"))]
    return "".join(p.text or "" for p in parts if p is not None)


def _elements(stream: io.IOBase, tag: str) -> Iterator[ElementTree.Element]:
    """Elements of one kind as they are read; each is emptied afterwards, so that a long sheet needs little memory."""
    events = ElementTree.iterparse(stream, events=("start", "end"))
    _, root = next(events)
    for event, element in events:
        if event == "end" and element.tag == _MAIN + tag:
            yield element
            element.clear()
            if tag == "row":
                root.find(f"{_MAIN}sheetData").clear()


def _column(reference: str) -> int:
    """The column of a cell reference such as ``AB12``, from 0."""
    place = 0
    for letter in reference.rstrip("0123456789"):
        place = place * 26 + ord(letter) - 64
    return place - 1


def _cells(row: ElementTree.Element, shared: list[str]) -> list[dict | None]:
    cells: list[dict | None] = []
    for cell in row.iter(f"{_MAIN}c"):
        kind, value = cell.get("t", "n"), cell.find(f"{_MAIN}v")
        text = _texts(cell.find(f"{_MAIN}is")) if kind == "inlineStr" else None if value is None else value.text
        if kind == "s" and text is not None:
            text = shared[int(text)]
        at = _column(cell.get("r")) if cell.get("r") else len(cells)
        cells += [None] * (at + 1 - len(cells))
        cells[at] = {"text": text, "is_number": kind == "n"} if text else None
    return cells


def _sheets(book: zipfile.ZipFile) -> dict[str, str]:
    """Sheet names in tab order, and their files."""
    links = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    files = {}
    for sheet in ElementTree.fromstring(book.read("xl/workbook.xml")).iter(f"{_MAIN}sheet"):
        target = links[sheet.get(_LINK)]
        files[sheet.get("name")] = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return files


def _blocks(path: str, content: bytes) -> Iterator[dict]:
    book = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in book.namelist():
        with book.open("xl/sharedStrings.xml") as stream:
            shared = [_texts(item) for item in _elements(stream, "si")]
    files = _sheets(book)
    for name in YEARLY_SHEETS if set(YEARLY_SHEETS) <= set(files) else list(files)[:1]:
        header, rows, number = [], [], 0
        with book.open(files[name]) as stream:
            for row in _elements(stream, "row"):
                number = int(row.get("r", number + 1))
                cells = _cells(row, shared)
                if number == 1:
                    header = [c and c["text"] for c in cells]
                elif any(cells):
                    rows.append({"row_number": number, "cells": cells})
                if len(rows) == ROWS_PER_BLOCK:
                    yield {"path": path, "sheet": name, "header": header, "rows": rows}
                    rows = []
        yield {"path": path, "sheet": name, "header": header, "rows": rows}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            path = path.as_py()
            try:
                for block in _blocks(path, content.as_py()):
                    yield pa.RecordBatch.from_pylist([block], _BLOCK)
            except (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, KeyError, IndexError, ValueError):
                # damaged; a block without a sheet marks the whole workbook, whatever was read before
                yield pa.RecordBatch.from_pylist([{"path": path}], _BLOCK)


def _plain(cell: Column) -> Column:
    """A cell's text; whole numbers have no decimals."""
    number = cell["text"].try_cast("double")
    whole = cell["is_number"] & (number == F.floor(number)) & (F.abs(number) < 1e15)
    return F.when(whole, number.cast("bigint").cast("string")).otherwise(cell["text"])


def _date(cell: Column) -> Column:
    """A date cell as text; date numbers count days from 1899-12-30 and are taken to the nearest second."""
    seconds = F.round(cell["text"].try_cast("double") * 86400).cast("bigint")
    start = F.lit("1899-12-30 00:00:00").cast("timestamp_ntz")
    moment = start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))
    return F.when(cell["is_number"], moment.cast("string")).otherwise(cell["text"])


def raw_workbook_lines(uploads: DataFrame) -> DataFrame:
    """Lines of the sales sheets of all workbooks (``path, content``), as raw text fields.

    Columns: path, unsupported, present, sheet, row_number, then the required ones. A workbook without lines has one row
    without ``row_number``; an unreadable one also has a row marked ``unsupported``.
    """
    # Reading a workbook takes far longer than moving its bytes, and one file can hold very many.
    blocks = uploads.select("path", "content").repartition("path").mapInArrow(_read, BLOCK_SCHEMA)
    names = F.transform("header", normalize_header_column)
    blocks = blocks.withColumn("_pos", F.transform(
        F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), lambda c: F.coalesce(F.array_position(names, c).cast("int"), F.lit(0))))
    # a workbook is one row at first; its lines are dealt out before they are parsed
    lines = blocks.select("path", F.col("sheet").isNull().alias("unsupported"), present_columns("_pos").alias("present"), "sheet",
                          "_pos", F.explode_outer("rows").alias("_row")).repartition("path", "sheet", "_row.row_number")
    cell = {c: F.get("_row.cells", F.get("_pos", F.lit(i)) - 1) for i, c in enumerate(REQUIRED_COLUMNS)}
    return lines.select("path", "unsupported", "present", "sheet", "_row.row_number",
                        *[(_date if c == "invoicedate" else _plain)(cell[c]).alias(c) for c in REQUIRED_COLUMNS])
