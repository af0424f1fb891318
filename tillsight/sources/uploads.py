"""Uploaded sales exports: CSV bytes stored one file per row, read inside Spark.

Each file's bytes are decoded as Latin-1 and split into lines; the header
line is parsed on the file's own row, so header positions travel with the
lines without any join, and the data lines are exploded with their 1-based
line number. Records and fields are cut by regular expressions that honour
quoted fields with commas, line breaks and doubled quotes; any number of columns is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.cleaning import REQUIRED_COLUMNS, normalize_header_column

# A CSV field: a quoted field with doubled quotes inside, or a run without commas and line ends. No part gives
# back what it has matched, so long fields need neither stack nor retries.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|[^,\n]*+)'
# A record with the line end that closes it.
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\n|\z)"
# Path endings of spreadsheet workbooks, which are not read as CSV.
WORKBOOK_SUFFIXES = (".xlsx", ".xls")
# First bytes of a zip archive, the container of a modern workbook.
ZIP_MAGIC_HEX = "504B"

UNSUPPORTED = "unsupported_format"
MISSING_COLUMN = "missing_column"
EMPTY = "empty"


def csv_records(text: Column) -> Column:
    """CSV text as an array of records, without their line ends (LF or CRLF); the last one is empty."""
    found = F.regexp_extract_all(text, F.lit(_RECORD), 1)
    return F.transform(found, lambda r: F.when(r.endswith("\r"), F.substring(r, F.lit(1), F.length(r) - 1)).otherwise(r))


def csv_fields(record: Column) -> Column:
    """A CSV record as an array of field values; empty fields are null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).when(f != "", f)

    return F.transform(raw, unquote)


def is_unsupported(path: Column, content: Column) -> Column:
    lower = F.lower(path)
    workbook = None
    for suffix in WORKBOOK_SUFFIXES:
        hit = lower.endswith(suffix)
        workbook = hit if workbook is None else (workbook | hit)
    return workbook | (F.hex(F.substring(content, 1, 2)) == F.lit(ZIP_MAGIC_HEX))


def present_columns(positions: str) -> Column:
    """A bit for each required column whose header position isn't 0."""
    return F.aggregate(F.transform(positions, lambda p, i: F.when(p > 0, F.pow(F.lit(2), i).cast("int")).otherwise(0)),
                       F.lit(0), lambda x, y: x + y)


def raw_upload_lines(uploads: DataFrame) -> DataFrame:
    """Data lines of all files (``path, content``), as raw text fields; blank lines don't count.

    Columns: path, unsupported, present (see :func:`present_columns`), line_number, then the required ones. A file without
    lines, as any unsupported one, has one row without ``line_number``, so that no file is lost.
    """
    files = uploads.select(
        "path", is_unsupported(F.col("path"), F.col("content")).alias("unsupported"),
        csv_records(F.decode(F.col("content"), "ISO-8859-1")).alias("_lines"))
    names = F.transform(csv_fields(F.get(F.col("_lines"), 0)), normalize_header_column)
    body = F.filter(F.slice(F.col("_lines"), 2, F.greatest(F.size("_lines") - 1, F.lit(1))), lambda line: line != "")
    files = files.select(
        "path", "unsupported",
        F.transform(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), lambda c: F.array_position(names, c).cast("int")).alias("_pos"),
        F.when(~F.col("unsupported"), body).alias("_data"))
    # A file is one row, so all its lines start in one task; dealing the lines
    # out by (path, line) spreads the parsing of even a very large file.
    lines = files.select("path", "unsupported", present_columns("_pos").alias("present"), "_pos",
                         F.posexplode_outer("_data").alias("_i", "_line")).repartition("path", "_i")
    lines = lines.select("path", "unsupported", "present", (F.col("_i") + 1).cast("bigint").alias("line_number"), "_pos",
                         csv_fields(F.col("_line")).alias("_fields"))
    return lines.select(
        "path", "unsupported", "present", "line_number",
        *[F.when(F.get("_pos", F.lit(i)) > 0, F.try_element_at(F.col("_fields"), F.greatest(F.get("_pos", F.lit(i)), F.lit(1)))).alias(c)
          for i, c in enumerate(REQUIRED_COLUMNS)])
