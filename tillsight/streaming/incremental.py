"""Daily refresh of a stored per-customer metrics table.

Landed retail lines are taken in batches of extract dates, in ascending
order. Each batch is cleaned and merged into the stored table by customer id
(update or insert); the batch's extract dates are recorded with it, in the
same commit. A run that stops after any batch resumes with the first date not
yet committed, so no batch is lost or counted twice. After the last batch all
customers are rescored, which equals scoring every line at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.rfm import reported, score_customers
from tillsight.sources.sinks import written_table
from tillsight.streaming.retail import METRICS_SCHEMA, merge_metrics, parsed_lines, set_aside
from tillsight.streaming.store import BatchLog

DATES_SCHEMA = "extract_date date"


def done_dates(log: BatchLog) -> DataFrame:
    return log.read("dates", DATES_SCHEMA)


def refresh_customer_metrics(spark: SparkSession, landed: DataFrame, store_dir: str, dates_per_batch: int = 1,
                             max_batches: int | None = None) -> int:
    """Merge the pending extract dates of ``landed`` into the store; returns the batches merged.

    ``dates_per_batch`` extract dates go into one merge (1 = strictly daily);
    ``max_batches`` stops early, as a scheduled run would.
    """
    log = BatchLog(spark, store_dir)
    pending = (
        landed.select("extract_date").distinct()
        .join(done_dates(log), "extract_date", "left_anti")
        .orderBy("extract_date")
    )
    # One row per landing day: the calendar of the data, not the data itself.
    dates = [r.extract_date for r in pending.collect()]
    chunks = [dates[start:start + dates_per_batch] for start in range(0, len(dates), dates_per_batch)][:max_batches]
    if not chunks:
        return 0
    numbered = spark.createDataFrame([(d, i) for i, chunk in enumerate(chunks) for d in chunk], f"{DATES_SCHEMA}, batch int")
    # All pending lines are read and parsed once, not once per merge.
    parsed = written_table(parsed_lines(landed.join(F.broadcast(numbered), "extract_date"), ["batch"]), "pending-lines",
                           partition_by=("batch",))
    for i, chunk in enumerate(chunks):
        last = log.last()

        def write(folder: str, i=i, chunk=chunk) -> None:
            merge_metrics(spark, log, set_aside(parsed.filter(F.col("batch") == i), folder), folder)
            spark.createDataFrame([(d,) for d in chunk], DATES_SCHEMA).write.parquet(f"{folder}/dates")

        log.run_once(0 if last is None else last[0] + 1, write)
    return len(chunks)


def stored_metrics(spark: SparkSession, store_dir: str) -> DataFrame:
    return BatchLog(spark, store_dir).read_last("metrics", METRICS_SCHEMA)


def rescored(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every stored customer scored as in the batch segmentation."""
    return reported(score_customers(stored_metrics(spark, store_dir)))
