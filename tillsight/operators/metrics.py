"""Per-customer purchase metrics: latest purchase, distinct invoices and spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_metrics(tx: DataFrame, group_cols=()) -> DataFrame:
    """One row per customer (within each group): last_purchase, frequency, monetary.

    ``frequency`` counts distinct non-null invoices, so a customer whose lines
    all lack an invoice has 0. ``monetary`` sums revenue over every line,
    repeated lines included, as an exact decimal.

    The work is two aggregations: first per (customer, invoice), then per
    customer. Both combine map-side, so a customer holding a large share of all
    lines is folded down before any shuffle, and the first shuffle spreads such
    a customer over its invoices.
    """
    group_cols = list(group_cols)
    per_invoice = tx.groupBy(*group_cols, "customer_id", "invoice").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.sum("revenue").alias("monetary"),
    )
    return per_invoice.groupBy(*group_cols, "customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.count("invoice").alias("frequency"),
        F.sum("monetary").alias("monetary"),
    )


def as_reported_metrics(metrics: DataFrame, group_cols=()) -> DataFrame:
    """Metrics with spend as a double, the reporting type."""
    return metrics.select(
        *group_cols, "customer_id", "last_purchase",
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
    )
