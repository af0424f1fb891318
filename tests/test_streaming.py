"""Stream jobs and the daily refresh: results equal the batch jobs, also across a restart."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tillsight.operators import cleaning, cohorts, funnel
from tillsight.operators.metrics import as_reported_metrics, customer_metrics
from tillsight.operators.rfm import reported, score_transactions
from tillsight.streaming import retail
from tillsight.streaming.incremental import refresh_customer_metrics, rescored
from tillsight.streaming.retail import RETAIL_SCHEMA, run_retail_stream

# Made-up landed lines: invoice, stock, description, quantity, date, price, customer, country, extract day.
BATCHES = [
    [("100", "A", "MUG", "2", "2023-01-01 10:00:00", "5.00", "1.0", "UK", "2023-01-02"),
     ("101", "A", "MUG", "1", "2023-01-01 11:00:00", "5.00", "2", "UK", "2023-01-02")],
    [("100", "B", "CUP", "1", "2023-01-01 10:00:00", "2.50", "1.0", "UK", "2023-01-03"),
     ("102", "B", "CUP", "1", "2023-01-02 09:00:00", "2.50", "CUST-1", "UK", "2023-01-03"),
     ("103", "B", "CUP", "3", "1/2/2023 9:00", "2.50", "3", "UK", "2023-01-03"),
     ("C104", "B", "CUP", "1", "2023-01-02 09:00:00", "2.50", "3", "UK", "2023-01-03")],
    [("105", "C", "JUG", "1", "2022-12-15 12:00:00", "9.00", "2", "UK", "2023-03-01"),
     ("106", "C", "JUG", "1", "2023-02-20 12:00:00", "9.00", "3", "UK", "2023-03-01"),
     (None, "C", "JUG", "1", "2023-02-21 12:00:00", "1.00", "4", "UK", "2023-03-01")],
]


def frame(spark, rows):
    return spark.createDataFrame(rows, RETAIL_SCHEMA.replace("extract_date date", "extract_date string")) \
        .withColumn("extract_date", F.col("extract_date").cast("date"))


@pytest.fixture(scope="module")
def landed(spark):
    return frame(spark, [r for b in BATCHES for r in b])


@pytest.fixture(scope="module")
def clean(landed):
    tagged = cleaning.tag_lines(cleaning.retail_as_export(landed))
    return cleaning.kept_lines(tagged, passthrough=list(cleaning.RETAIL_PASSTHROUGH))


def rows_of(df, cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


def land(spark, landing, batches):
    for rows in batches:
        frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)


@pytest.mark.parametrize("job", ["clean", "metrics", "cohorts", "second_purchase", "rfm"])
def test_stream_equals_batch_across_restart(spark, clean, job):
    work = tempfile.mkdtemp(prefix=f"stream-{job}-")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/checkpoint"
    land(spark, landing, BATCHES[:2])
    run_retail_stream(spark, job, landing, out, ckpt)
    land(spark, landing, BATCHES[2:])
    handler = run_retail_stream(spark, job, landing, out, ckpt)
    got = handler.result()
    expected = {
        "clean": clean,
        "metrics": as_reported_metrics(customer_metrics(clean)),
        "cohorts": cohorts.cohort_counts(clean),
        "second_purchase": funnel.second_purchase(clean),
        "rfm": reported(score_transactions(clean)),
    }[job]
    assert rows_of(got, expected.columns) == rows_of(expected, expected.columns)
    bad = handler.quarantine().collect()
    assert [(r.customer_id, r.reason) for r in bad] == [("CUST-1", "bad_customer_id")]


def test_refresh_resumes_without_double_counting(spark, landed, clean):
    store = tempfile.mkdtemp(prefix="refresh-")
    assert refresh_customer_metrics(spark, landed, store, max_batches=1) == 1
    assert refresh_customer_metrics(spark, landed, store) == 2
    assert refresh_customer_metrics(spark, landed, store) == 0
    expected = reported(score_transactions(clean))
    assert rows_of(rescored(spark, store), expected.columns) == rows_of(expected, expected.columns)


def test_files_that_land_together_are_one_batch(spark):
    work = tempfile.mkdtemp(prefix="stream-together-")
    land(spark, f"{work}/landing", BATCHES)
    handler = run_retail_stream(spark, "clean", f"{work}/landing", f"{work}/out", f"{work}/checkpoint", files_per_batch=None)
    assert len(handler.log.committed()) == 1
    assert handler.result().count() == 7


@pytest.mark.parametrize(("job", "most"), [("metrics", 20), ("cohorts", 10), ("second_purchase", 10), ("rfm", 20)])
def test_streams_write_folded_lines_only(spark, monkeypatch, job, most):
    written, write = [], retail.written_table

    def counted(df, *args, **kwargs):
        table = write(df, *args, **kwargs)
        written.append(table.count())
        return table

    monkeypatch.setattr(retail, "written_table", counted)
    # Made-up lines: ten customers with two invoices on one day, of 25 lines each, and five lines without a customer.
    lines = [(str(100 + n % 20), "A", "MUG", "1", "2023-01-01 10:00:00", "5.00", str(n % 10), "UK", "2023-01-02") for n in range(500)]
    lines += [("900", "A", "MUG", "1", "2023-01-01 10:00:00", "5.00", None, "UK", "2023-01-02")] * 5
    work = tempfile.mkdtemp(prefix=f"stream-folded-{job}-")
    land(spark, f"{work}/landing", [lines])
    handler = run_retail_stream(spark, job, f"{work}/landing", f"{work}/out", f"{work}/checkpoint")
    assert written == [most + 1]
    assert handler.quarantine().count() == 0


@pytest.mark.parametrize("job", ["metrics", "cohorts", "second_purchase"])
def test_stream_of_bad_lines_only_sets_all_aside(spark, job):
    work = tempfile.mkdtemp(prefix=f"stream-bad-{job}-")
    # Made-up lines whose id, price or date is deliberately unreadable.
    bad = [("1", "A", "MUG", "1", "2023-01-01 10:00:00", "5.00", "CUST-1", "UK", "2023-01-02"),
           ("2", "A", "MUG", "1", "2023-01-01 10:00:00", "five", "2", "UK", "2023-01-02"),
           ("3", "A", "MUG", "1", "yesterday", "5.00", "3", "UK", "2023-01-02")]
    land(spark, f"{work}/landing", [bad])
    handler = run_retail_stream(spark, job, f"{work}/landing", f"{work}/out", f"{work}/checkpoint")
    assert handler.result().count() == 0
    assert sorted((r.invoice, r.reason) for r in handler.quarantine().collect()) == [
        ("1", "bad_customer_id"), ("2", "bad_number"), ("3", "bad_date")]


def test_refresh_reads_every_line_once(spark, landed):
    read = spark.sparkContext.accumulator(0)

    def counted(invoice):
        read.add(1)
        return invoice

    lines = landed.withColumn("invoice", F.udf(counted, "string")("invoice"))
    assert refresh_customer_metrics(spark, lines, tempfile.mkdtemp(prefix="refresh-once-")) == 3
    assert read.value == sum(len(b) for b in BATCHES)
