"""Continuous jobs over retail lines as they land.

Lines arrive as Parquet files in a landing folder, read with Structured
Streaming's file source in arrival order. Each micro-batch is handed to a
``foreachBatch`` handler that merges it into state kept in a
:class:`~tillsight.streaming.store.BatchLog`, so a restart from the stream's
checkpoint neither loses nor repeats a batch.

Lines are cleaned by the batch rules. A line that the batch job would fail on
is set aside in the batch's quarantine table, with its raw values and a reason,
instead of stopping the stream.

State per job:

* clean lines: append-only cleaned and quarantined lines;
* customer metrics: the per-customer table, rewritten each batch, plus an
  append-only set of (customer, invoice) pairs already counted, so an invoice
  spread over two batches counts once and late lines count in full;
* cohort counts: an append-only set of distinct (customer, month) pairs, from
  which the counts are recomputed, so a late line that moves a customer's first
  month moves all of that customer's cells;
* second purchase: each customer's two earliest distinct days;
* RFM segments: the customer metrics, rescored over the whole population
  after every batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_start
from tillsight.operators import cohorts
from tillsight.operators.cleaning import (
    ERROR_TAGS,
    KEPT,
    RETAIL_PASSTHROUGH,
    kept_lines,
    purchase_fields,
    retail_as_export,
    tag_lines,
)
from tillsight.operators.rfm import reported, score_customers
from tillsight.sources.sinks import written_table
from tillsight.sources.tables import RETAIL_COLUMNS
from tillsight.streaming.store import BatchLog

RETAIL_SCHEMA = ("invoice string, stock_code string, description string, quantity string, invoice_date string, "
                 "price string, customer_id string, country string, extract_date date")
CLEAN_SCHEMA = ("customer_id string, invoice string, invoice_date timestamp_ntz, quantity decimal(18,4), "
                "price decimal(18,4), revenue decimal(38,8), stock_code string, description string, "
                "country string, extract_date date")
QUARANTINE_SCHEMA = RETAIL_SCHEMA + ", reason string"
METRICS_SCHEMA = "customer_id string, last_purchase timestamp_ntz, frequency bigint, monetary decimal(38,8)"
PAIRS_SCHEMA = "customer_id string, invoice string"
MONTHS_SCHEMA = "customer_id string, order_month date"
COUNTS_SCHEMA = "cohort_month date, cohort_index int, customers bigint"
FIRST_DAYS_SCHEMA = "customer_id string, first_date date, second_date date"
SCORED_SCHEMA = ("customer_id string, last_purchase timestamp_ntz, recency bigint, frequency bigint, monetary double, "
                 "r_score int, f_score int, m_score int, rfm_score string, rfm_numeric int, segment string")


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Raw retail lines as a stream over the landing folder, oldest files first; None takes all new files at once."""
    reader = spark.readStream.schema(RETAIL_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process every file available now, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def parsed_lines(lines: DataFrame, passthrough=()) -> DataFrame:
    """Raw lines with their fields parsed and tagged; ``raw`` holds the given values of those with a bad id, number or date."""
    tagged = tag_lines(retail_as_export(lines))
    given = F.struct(*[F.col("invoicedate").alias(c) if c == "invoice_date" else F.col(c) for c in RETAIL_COLUMNS])
    return tagged.select("invoice", "_customer_id", "_quantity", "_price", "_invoice_date", "clean_tag", *passthrough,
                         F.when(F.col("clean_tag").isin(*ERROR_TAGS), given).alias("raw"))


def write_quarantine(parsed: DataFrame, folder: str) -> None:
    """Write a parsed table's lines with a bad id, number or date to ``folder``/quarantine with the reason."""
    parsed.filter(F.col("raw").isNotNull()).select("raw.*", F.col("clean_tag").alias("reason")).write.parquet(f"{folder}/quarantine")


def set_aside(parsed: DataFrame, folder: str, passthrough=()) -> DataFrame:
    """Kept lines of a parsed table; those with a bad id, number or date go to ``folder``/quarantine with the reason."""
    write_quarantine(parsed, folder)
    return kept_lines(parsed, passthrough=list(passthrough))


def clean_batch(batch: DataFrame, folder: str, passthrough=()) -> DataFrame:
    """As :func:`set_aside`, for raw lines, which are parsed once and written before they are read for several tables."""
    return set_aside(written_table(parsed_lines(batch, passthrough), "parsed-lines"), folder, passthrough)


def folded_batch(batch: DataFrame, folder: str, keys: dict[str, Column], measures: tuple[Column, ...] = ()) -> DataFrame:
    """Kept lines of a batch, folded to one row per customer and ``keys``, with ``measures``; bad lines are set aside.

    Lines are folded as they are parsed, so only the folded rows are written. All lines that are not kept fold into one row
    without a customer, which tells whether any has a bad id, number or date. Only then is the batch parsed again, for these.
    """
    parsed = parsed_lines(batch)
    kept = F.col("clean_tag") == KEPT
    lines = parsed.select(*[F.when(kept, c).alias(name) for name, c in purchase_fields().items()],
                          F.col("clean_tag").isin(*ERROR_TAGS).alias("_bad"))
    rows = lines.groupBy("customer_id", *[c.alias(name) for name, c in keys.items()]).agg(F.max("_bad").alias("_bad"), *measures)
    folded = written_table(rows, "folded-lines")
    if not folded.filter("_bad").isEmpty():
        write_quarantine(parsed, folder)
    return folded.filter(F.col("customer_id").isNotNull()).drop("_bad")


def folded_invoices(batch: DataFrame, folder: str) -> DataFrame:
    """Kept lines folded to one per customer and invoice: the latest time and the whole revenue."""
    return folded_batch(batch, folder, {"invoice": F.col("invoice")},
                        (F.max("invoice_date").alias("invoice_date"), F.sum("revenue").alias("revenue")))


class RetailJob:
    """A job's batch log, and the lines its batches have set aside."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.log = BatchLog(spark, out_dir)

    def quarantine(self) -> DataFrame:
        return self.log.read("quarantine", QUARANTINE_SCHEMA)


class CleanLines(RetailJob):
    """Cleaned lines appended per batch; unparseable lines quarantined with a reason."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.log.run_once(
            batch_id, lambda folder: clean_batch(batch, folder, RETAIL_PASSTHROUGH).write.parquet(f"{folder}/clean"))

    def result(self) -> DataFrame:
        return self.log.read("clean", CLEAN_SCHEMA)


def merge_metrics(spark: SparkSession, log: BatchLog, clean: DataFrame, folder: str) -> DataFrame:
    """Write this batch's new invoice pairs and merged metrics under ``folder``; return the metrics."""
    seen = log.read("pairs", PAIRS_SCHEMA)
    pairs = clean.filter(F.col("invoice").isNotNull()).select("customer_id", "invoice").distinct()
    pairs.join(seen, ["customer_id", "invoice"], "left_anti").write.parquet(f"{folder}/pairs")
    new_invoices = spark.read.schema(PAIRS_SCHEMA).parquet(f"{folder}/pairs").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_new")
    )
    delta = clean.groupBy("customer_id").agg(
        F.max("invoice_date").alias("_last"), F.sum("revenue").alias("_spend")
    )
    old = log.read_last("metrics", METRICS_SCHEMA)
    merged = old.join(delta, "customer_id", "full_outer").join(new_invoices, "customer_id", "left").select(
        "customer_id",
        F.greatest("last_purchase", "_last").alias("last_purchase"),
        (F.coalesce("frequency", F.lit(0)) + F.coalesce("_new", F.lit(0))).cast("bigint").alias("frequency"),
        (F.coalesce("monetary", F.lit(0)) + F.coalesce("_spend", F.lit(0))).cast("decimal(38,8)").alias("monetary"),
    )
    merged.write.parquet(f"{folder}/metrics")
    return spark.read.schema(METRICS_SCHEMA).parquet(f"{folder}/metrics")


class CustomerMetrics(RetailJob):
    """Per-customer latest purchase, distinct invoices and revenue, merged batch by batch."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.log.run_once(batch_id, lambda folder: merge_metrics(self.spark, self.log, folded_invoices(batch, folder), folder))

    def result(self) -> DataFrame:
        return self.log.read_last("metrics", METRICS_SCHEMA).select(
            "customer_id", "last_purchase", "frequency", F.col("monetary").cast("double").alias("monetary")
        )


class RfmSegments(CustomerMetrics):
    """Customer metrics merged per batch, and every customer rescored after each batch."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        def write(folder: str) -> None:
            metrics = merge_metrics(self.spark, self.log, folded_invoices(batch, folder), folder)
            reported(score_customers(metrics)).write.parquet(f"{folder}/scored")

        self.log.run_once(batch_id, write)

    def result(self) -> DataFrame:
        return self.log.read_last("scored", SCORED_SCHEMA)


class CohortCounts(RetailJob):
    """Cohort activity counts recomputed after each batch from the distinct (customer, month) pairs."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        def write(folder: str) -> None:
            seen = self.log.read("months", MONTHS_SCHEMA)
            months = folded_batch(batch, folder, {"order_month": month_start(F.col("invoice_date"))})
            months.join(seen, ["customer_id", "order_month"], "left_anti").write.parquet(f"{folder}/months")
            every = seen.unionByName(self.spark.read.schema(MONTHS_SCHEMA).parquet(f"{folder}/months"))
            as_lines = every.select("customer_id", F.col("order_month").cast("timestamp_ntz").alias("invoice_date"))
            cohorts.cohort_counts(as_lines).write.parquet(f"{folder}/counts")

        self.log.run_once(batch_id, write)

    def result(self) -> DataFrame:
        return self.log.read_last("counts", COUNTS_SCHEMA)


class SecondPurchase(RetailJob):
    """Each customer's two earliest distinct purchase days, kept current batch by batch."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        def write(folder: str) -> None:
            old = self.log.read_last("first_days", FIRST_DAYS_SCHEMA)
            known = old.select("customer_id", F.explode(F.array("first_date", "second_date")).alias("order_date"))
            days = folded_batch(batch, folder, {"order_date": F.to_date("invoice_date")})
            every = known.filter(F.col("order_date").isNotNull()).unionByName(days).distinct()
            order = Window.partitionBy("customer_id").orderBy("order_date")
            two = every.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= 2)
            two.groupBy("customer_id").agg(
                F.min(F.when(F.col("_n") == 1, F.col("order_date"))).alias("first_date"),
                F.min(F.when(F.col("_n") == 2, F.col("order_date"))).alias("second_date"),
            ).write.parquet(f"{folder}/first_days")

        self.log.run_once(batch_id, write)

    def result(self) -> DataFrame:
        return self.log.read_last("first_days", FIRST_DAYS_SCHEMA).withColumn(
            "days_to_second_purchase", F.datediff("second_date", "first_date").cast("int")
        )


JOBS = {
    "clean": CleanLines,
    "metrics": CustomerMetrics,
    "cohorts": CohortCounts,
    "second_purchase": SecondPurchase,
    "rfm": RfmSegments,
}


def run_retail_stream(spark: SparkSession, job: str, landing_dir: str, out_dir: str, checkpoint: str,
                      files_per_batch: int | None = 1):
    """Run one of :data:`JOBS` over everything in the landing folder and return the handler.

    Every micro-batch has the cost of updating the job's state. Where many files land together, ``files_per_batch=None``
    takes all that are new in one micro-batch.
    """
    handler = JOBS[job](spark, out_dir)
    run_to_end(landing_stream(spark, landing_dir, files_per_batch), handler, checkpoint)
    return handler
