"""Segments over time: migration between two points and a month-end trend.

Both rescore customers on the data known at a point in time, each point with
its own snapshot, population n and ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_start
from tillsight.operators.rfm import score_customers, score_transactions


def segment_migration(tx: DataFrame, cutoff: str = "2022-03-01 00:00:00") -> DataFrame:
    """Customers per (segment before the cut-off, segment on all data).

    ``from_segment`` is null for customers with no line before the cut-off. Counts add up to the customers scored on all data.
    Lines are folded once by customer and invoice, and one pass scores both points in time.
    """
    early = F.col("invoice_date") < F.lit(cutoff).cast("timestamp_ntz")
    folded = tx.groupBy("customer_id", "invoice", early.alias("early")).agg(
        F.max("invoice_date").alias("invoice_date"), F.sum("revenue").alias("revenue"))
    points = F.when(F.col("early"), F.array(F.lit("from"), F.lit("to"))).otherwise(F.array(F.lit("to")))
    scored = score_transactions(folded.withColumn("point", F.explode(points)), ["point"])
    return scored.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("point") == p, F.col("segment"))).alias(f"{p}_segment") for p in ("from", "to")]
    ).groupBy("from_segment", "to_segment").agg(F.count("*").alias("customers"))


def month_end_metrics(tx: DataFrame) -> DataFrame:
    """Per customer and month-end: metrics over all lines dated before the next month.

    Every customer gets one row for each month from their first month to the
    last month of the data. Lines are folded to (customer, month) totals and
    to each invoice's first month before the per-customer running window, so a
    window partition holds at most one row per month.
    """
    month = month_start(F.col("invoice_date"))
    monthly = tx.groupBy("customer_id", month.alias("month")).agg(
        F.max("invoice_date").alias("_last"), F.sum("revenue").alias("_spend")
    )
    first_seen = (
        tx.filter(F.col("invoice").isNotNull())
        .groupBy("customer_id", "invoice").agg(F.min(month).alias("month"))
        .groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("_new_invoices"))
    )
    last_month = tx.agg(F.max(month).alias("_end"))
    starts = monthly.groupBy("customer_id").agg(F.min("month").alias("_start"))
    grid = starts.crossJoin(F.broadcast(last_month)).select(  # one-row table: the data's last month
        "customer_id",
        F.explode(F.sequence("_start", "_end", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    filled = (
        grid.join(monthly, ["customer_id", "month"], "left")
        .join(first_seen, ["customer_id", "month"], "left")
    )
    running = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "month", "customer_id",
        F.max("_last").over(running).alias("last_purchase"),
        F.coalesce(F.sum("_new_invoices").over(running), F.lit(0)).cast("bigint").alias("frequency"),
        F.sum("_spend").over(running).alias("monetary"),
    )


def segment_trend_monthly(tx: DataFrame) -> DataFrame:
    """Segment sizes and revenue at every month-end, rescoring everyone seen so far."""
    scored = score_customers(month_end_metrics(tx), group_cols=["month"])
    return scored.groupBy("month", "segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("monetary").cast("double").alias("revenue"),
    )


def segment_revenue_trend(tx: DataFrame, scored: DataFrame) -> DataFrame:
    """Monthly revenue of each segment's customers, each in the segment that ``scored`` gives for all months."""
    monthly = tx.groupBy("customer_id", month_start(F.col("invoice_date")).alias("month")).agg(
        F.sum("revenue").alias("_spend"))
    return monthly.join(scored.select("customer_id", "segment"), "customer_id").groupBy("month", "segment").agg(
        F.sum("_spend").cast("double").alias("revenue"))


def customer_segment_history(tx: DataFrame) -> DataFrame:
    """Each customer's segments as dated periods: ``customer_id, segment, valid_from, valid_to, months``.

    Customers are scored at every month-end, as in :func:`segment_trend_monthly`; a scoring holds from the first day of the
    next month until the next one. Scorings in a row with the same segment make one period, and the last one is open.
    """
    scored = score_customers(month_end_metrics(tx), group_cols=["month"]).select("customer_id", "month", "segment")
    in_order = Window.partitionBy("customer_id").orderBy("month")  # a row per month at most
    changed = F.coalesce(F.col("segment") != F.lag("segment").over(in_order), F.lit(True))
    periods = scored.withColumn("changed", changed).withColumn("period", F.count_if("changed").over(in_order)).groupBy(
        "customer_id", "period", "segment").agg(F.add_months(F.min("month"), 1).alias("valid_from"), F.count("*").alias("months"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return periods.select("customer_id", "segment", "valid_from", valid_to.alias("valid_to"), "months")
