"""Uploaded CSV exports: validation reasons, cleaned lines and restartable ingestion."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillsight.plans.uploads import LINES_SCHEMA, accepted_lines, ingest, validation_report
from tillsight.streaming.store import BatchLog

HEAD = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
# Made-up sales exports, one per case.
GOOD = (HEAD + "\r\n"
        '5001,A1,"MUG, ""BIG"" CAFÉ",2,2023-01-05 10:00:00,3.50,12345.0,France\r\n'
        "5001,A2,PLATE,1,2023-01-05 10:00:00,1.25,12345.0,France\r\n"
        "C5002,A2,PLATE,1,2023-01-05 10:00:00,1.25,12345.0,France\r\n"
        "5003,A3,BOWL,3,2023-02-07 09:30:00,2.00,,France\r\n"
        "5004,A3,BOWL,3,2023-02-07 09:30:00,2.00, 777 ,France\r\n").encode("latin-1")
OLD = ("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
       "9001,B1,CUP,4,1/5/2023 10:00,1.00,42.0,UK\n"
       "9002,B1,CUP,1,2/6/2023 8:05,1.00,43,UK\n").encode("latin-1")
FILES = {
    "in/a.csv": GOOD,
    "in/a_copy.CSV": GOOD,
    "in/old.csv": OLD,
    "in/book.xlsx": b"PK\x03\x04 not a real workbook",
    "in/zip.csv": b"PK\x03\x04 zipped",
    "in/no_price.csv": b"Invoice,Quantity,InvoiceDate,Customer ID\n1,1,2023-01-05 10:00:00,1\n",
    "in/bad_id.csv": (HEAD + "\n1,A,X,1,2023-01-05 10:00:00,1.00,CUST-1,UK\n").encode(),
    "in/bad_number.csv": (HEAD + "\n1,A,X,one,2023-01-05 10:00:00,1.00,5,UK\n").encode(),
    "in/bad_date.csv": (HEAD + "\n1,A,X,1,05.01.2023,1.00,5,UK\n").encode(),
    "in/returns.csv": (HEAD + "\nC1,A,X,1,2023-01-05 10:00:00,1.00,5,UK\n").encode(),
    "in/header_only.csv": (HEAD + "\n").encode(),
}
EXPECTED = {
    "in/a.csv": ("accepted", None, 5, 3),
    "in/a_copy.CSV": ("accepted", None, 5, 3),
    "in/old.csv": ("accepted", None, 2, 2),
    "in/book.xlsx": ("rejected", "unsupported_format", 0, 0),
    "in/zip.csv": ("rejected", "unsupported_format", 0, 0),
    "in/no_price.csv": ("rejected", "missing_column", 1, 0),
    "in/bad_id.csv": ("rejected", "bad_customer_id", 1, 0),
    "in/bad_number.csv": ("rejected", "bad_number", 1, 0),
    "in/bad_date.csv": ("rejected", "bad_date", 1, 0),
    "in/returns.csv": ("rejected", "empty", 1, 0),
    "in/header_only.csv": ("rejected", "empty", 0, 0),
}


@pytest.fixture(scope="module")
def uploads(spark):
    rows = [(p, datetime(2024, 1, 1), len(b), bytearray(b)) for p, b in FILES.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_validation_report(uploads):
    got = {r.path: (r.status, r.reason, r.lines_read, r.lines_kept) for r in validation_report(uploads).collect()}
    assert got == EXPECTED


def test_accepted_lines(uploads):
    lines = accepted_lines(uploads).collect()
    by_path = {}
    for r in lines:
        by_path.setdefault(r.path, []).append(r)
    assert sorted(by_path) == ["in/a.csv", "in/a_copy.CSV", "in/old.csv"]
    a = sorted(by_path["in/a.csv"], key=lambda r: r.line_number)
    assert [r.line_number for r in a] == [1, 2, 5]
    assert [r.customer_id for r in a] == ["12345", "12345", "777"]
    assert float(sum(r.revenue for r in a)) == pytest.approx(7.0 + 1.25 + 6.0)
    old = sorted(by_path["in/old.csv"], key=lambda r: r.line_number)
    assert [r.invoice_date for r in old] == [datetime(2023, 1, 5, 10, 0), datetime(2023, 2, 6, 8, 5)]


def test_unusual_csv_fields(spark):
    # A made-up export: an empty first field, a very long quoted text, a line break inside quotes and a stray quote.
    long_text = 'x""' * 50_000
    text = (HEAD + "\r\n"
            ",A1,MUG,2,2023-01-05 10:00:00,3.50,1,France\r\n"
            f'5001,A2,"{long_text}",1,2023-01-05 10:00:00,1.25,2,France\r\n'
            '5002,A3,"two\r\nlines, ""one"" field",1,2023-01-05 10:00:00,1.25,3,France\r\n'
            '5003,A4,12" PLATE,1,2023-01-05 10:00:00,1.25,4,""\r\n')
    rows = spark.createDataFrame([("odd.csv", bytearray(text.encode("latin-1")))], "path string, content binary")
    report = validation_report(rows).first()
    assert (report.status, report.lines_read, report.lines_kept) == ("accepted", 4, 4)
    found = sorted((r.line_number, r.invoice, r.customer_id) for r in accepted_lines(rows).collect())
    assert found == [(1, None, "1"), (2, "5001", "2"), (3, "5002", "3"), (4, "5003", "4")]


def test_blank_lines_do_not_count(spark):
    text = HEAD + "\n\n1,A,X,1,2023-01-05 10:00:00,1.00,5,UK\n\n\n2,A,X,1,2023-01-05 10:00:00,1.00,5,UK\n"
    rows = spark.createDataFrame([("blank.csv", bytearray(text.encode()))], "path string, content binary")
    assert validation_report(rows).first().lines_read == 2
    assert sorted(r.line_number for r in accepted_lines(rows).collect()) == [1, 2]


def test_ingest_takes_each_path_once(spark, uploads):
    table = tempfile.mkdtemp(prefix="ingest-")
    assert ingest(spark, uploads.filter(F.col("path").isin("in/a.csv", "in/bad_id.csv")), table) == 2
    # a batch that stopped before its commit is never read
    log = BatchLog(spark, table)
    validation_report(uploads).write.parquet(f"{table}/batches/{1:012d}-unfinished/files")
    assert ingest(spark, uploads, table) == len(FILES) - 2
    assert ingest(spark, uploads, table) == 0
    once = log.read("lines", LINES_SCHEMA)
    assert once.count() == accepted_lines(uploads).count()
    assert once.select("path", "line_number").distinct().count() == once.count()
    rejected = {r.path: r.reason for r in log.read("quarantine", "path string, reason string").collect()}
    assert rejected == {path: reason for path, (_, reason, _, _) in EXPECTED.items() if reason}


def test_unreadable_log_stops_the_run(spark, uploads):
    table = tempfile.mkdtemp(prefix="ingest-")
    one = uploads.filter(F.col("path") == "in/a.csv")
    assert ingest(spark, one, table) == 1
    [folder] = BatchLog(spark, table).committed().values()
    for name in os.listdir(f"{folder}/files"):
        if name.endswith(".parquet"):
            with open(f"{folder}/files/{name}", "wb") as file:
                file.write(b"damaged for this test")
    with pytest.raises(Exception, match="(?i)parquet|checksum"):
        ingest(spark, one, table)
    assert len(BatchLog(spark, table).committed()) == 1
