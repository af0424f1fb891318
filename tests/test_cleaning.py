"""Cleaning rules on a hand-built dirty export, and the failures they must raise."""

import pytest
from pyspark.errors import PySparkException

from tillsight.operators.cleaning import CleaningError, clean_transactions, cleaning_audit, union_extracts

HEADER = ["Invoice", "Customer ID", "Quantity", "Price", "InvoiceDate", "Note"]
# Made-up export lines covering each rule.
DIRTY = [
    ("5001", "12345.0", "2", "3.50", "2023-01-05 10:00:00", 'café "x", y'),
    ("5001", "12345.0", "2", "3.50", "2023-01-05 10:00:00", None),
    ("C5002", "12345.0", "1", "3.50", "2023-01-05 10:00:00", None),
    ("A5003", "12345.0", "1", "9.00", "2023-01-05 10:00:00", None),
    ("c5004", "12345.0", "1", "1.00", "2023-01-05 10:00:00", None),
    ("5005", "", "1", "2.00", "2023-01-05 10:00:00", None),
    ("5006", "NA", "1", "2.00", "2023-01-05 10:00:00", None),
    ("5007", "12346", "0", "2.00", "2023-01-05 10:00:00", None),
    ("5008", "12346", "1", "-1.00", "2023-01-05 10:00:00", None),
    ("5009", "12346", "1", "", "2023-01-05 10:00:00", None),
    (None, "12346", "1", "4.00", "1/5/2023 10:00", None),
    ("5010", " 00042.9 ", "1", "5.00", "2023-01-05 10:00:00", None),
]


def export(spark, rows, header=HEADER):
    return spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in header))


def test_dirty_export(spark):
    clean = clean_transactions(export(spark, DIRTY)).collect()
    assert len(clean) == 5
    assert sorted({r.customer_id for r in clean}) == ["12345", "12346", "42"]
    assert sum(float(r.revenue) for r in clean) == pytest.approx(24.0)
    assert all(r.invoice_date.hour == 10 for r in clean)
    assert {r.note for r in clean} >= {'café "x", y'}


def test_old_header_spellings(spark):
    old = ["InvoiceNo", " CustomerID ", "Quantity", "UnitPrice", "InvoiceDate", "Note"]
    assert clean_transactions(export(spark, DIRTY, old)).count() == 5


@pytest.mark.parametrize("bad", [
    ("5011", "CUST-1", "1", "1.00", "2023-01-05 10:00:00", None),
    ("5012", "12", "x", "1.00", "2023-01-05 10:00:00", None),
    ("5013", "12", "1", "1.00", "05.01.2023", None),
])
def test_bad_line_fails_the_job(spark, bad):
    with pytest.raises((PySparkException, CleaningError)):
        clean_transactions(export(spark, DIRTY + [bad])).collect()


def test_bad_line_after_a_dropping_rule_is_ignored(spark):
    # a return with an unreadable id never reaches the id rule
    rows = DIRTY + [("C9", "CUST-1", "1", "1.00", "2023-01-05 10:00:00", None)]
    assert clean_transactions(export(spark, rows)).count() == 5


def test_missing_column_and_empty_result(spark):
    with pytest.raises(CleaningError):
        clean_transactions(export(spark, [r[:5] for r in DIRTY], HEADER[:2] + ["Qty"] + HEADER[3:5]))
    with pytest.raises(CleaningError):
        clean_transactions(export(spark, DIRTY[2:4]))


def test_audit_adds_up(spark):
    raw = export(spark, DIRTY, ["invoice", "customer_id", "quantity", "price", "invoice_date", "note"])
    audit = {r.rule: (r.lines, r.revenue) for r in cleaning_audit(raw).collect()}
    assert audit == {"reversal": (2, None), "no_customer": (2, None), "not_positive": (3, None),
                     "kept": (5, pytest.approx(24.0))}


def test_union_extracts_aligns_headers(spark):
    a = export(spark, DIRTY[:3])
    b = export(spark, DIRTY[3:], ["InvoiceNo", "CustomerID ", "Quantity", "UnitPrice", "Invoice Date", "NOTE"])
    both = union_extracts(a, b)
    assert both.count() == len(DIRTY)
    assert set(both.columns) == {"invoice", "customer_id", "quantity", "price", "invoicedate", "invoice_date", "note"}


def test_csv_file_round_trip(spark, tmp_path):
    from tillsight.sources.csv_exports import load_sales_csv

    # made-up export written as Latin-1 with CRLF line ends and a quoted field
    text = ("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\r\n"
            '1,A,"CAFÉ ""X"", Y",2,1/5/2023 10:00,3.50,12345.0,France\r\n'
            "C2,A,PLATE,1,1/5/2023 10:00,3.50,12345.0,France\r\n"
            "3,B,NA,1,1/6/2023 11:30,2.00,NA,France\r\n")
    path = tmp_path / "export.csv"
    path.write_bytes(text.encode("latin-1"))
    rows = load_sales_csv(spark, str(path)).collect()
    assert [(r.customer_id, float(r.revenue), r.description) for r in rows] == [("12345", 7.0, 'CAFÉ "X", Y')]


def test_clean_job_writes_nothing_on_a_bad_line(spark, tmp_path):
    from tillsight.plans.retail import clean_retail_export

    cols = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country",
            "extract_date"]
    # made-up landed lines; the second has an unreadable buyer id
    rows = [("1", "A", "MUG", "2", "2023-01-05 10:00:00", "3.50", "12345.0", "UK", "2023-01-06"),
            ("2", "A", "MUG", "1", "2023-01-05 10:00:00", "3.50", "CUST-9", "UK", "2023-01-06")]
    data = tmp_path / "tables"
    (spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
     .selectExpr(*cols[:-1], "cast(extract_date as date) as extract_date")
     .write.parquet(str(data / "retail_lines.parquet")))
    out = tmp_path / "clean"
    with pytest.raises(PySparkException):
        clean_retail_export(spark, str(data), str(out))
    assert not (out / "_SUCCESS").exists()
    assert not out.exists() or not list(out.glob("part-*"))
