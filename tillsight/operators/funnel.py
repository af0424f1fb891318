"""First-to-second purchase funnel.

A purchase day is a distinct (customer, calendar day) pair, so several
invoices on one day count once. Lines are folded to distinct days before the
per-customer window, which then keeps only the first two (a window group
limit), so no task holds more than one customer's distinct days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numbers import round_half_even
from tillsight.operators.reports import equal_width_histogram


def purchase_days(tx: DataFrame, group_cols=()) -> DataFrame:
    """Distinct (customer, calendar day) pairs; lines without an invoice count too."""
    return tx.select(*group_cols, "customer_id", F.to_date("invoice_date").alias("order_date")).distinct()


def second_purchase(tx: DataFrame, group_cols=()) -> DataFrame:
    """Per customer: first and second purchase days and the days between them."""
    group_cols = list(group_cols)
    days = purchase_days(tx, group_cols)
    order = Window.partitionBy(*group_cols, "customer_id").orderBy("order_date")
    first_two = days.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= 2)
    per = first_two.groupBy(*group_cols, "customer_id").agg(
        F.min(F.when(F.col("_n") == 1, F.col("order_date"))).alias("first_date"),
        F.min(F.when(F.col("_n") == 2, F.col("order_date"))).alias("second_date"),
    )
    return per.withColumn(
        "days_to_second_purchase", F.datediff("second_date", "first_date").cast("int")
    )


def split_repeat_buyers(funnel: DataFrame) -> DataFrame:
    """Each customer flagged as a repeat buyer (converted) or single-purchase."""
    return funnel.select(
        "customer_id", "first_date", F.col("second_date").isNotNull().alias("converted"),
        "days_to_second_purchase",
    )


def funnel_summary(funnel: DataFrame, group_cols=(), fast_days: int = 30) -> DataFrame:
    """Conversion to a second purchase, the exact median gap and the share within ``fast_days``."""
    days = F.col("days_to_second_purchase")
    converted = F.count("second_date")
    return funnel.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        converted.cast("bigint").alias("converted"),
        (F.count(F.lit(1)) - converted).cast("bigint").alias("single_only"),
        (F.lit(100.0) * F.try_divide(converted.cast("double"), F.count(F.lit(1)).cast("double")))
        .alias("conversion_pct"),
        F.median(days).cast("double").alias("median_days"),
        (F.lit(100.0) * F.try_divide(F.count_if(days <= fast_days).cast("double"), converted.cast("double")))
        .alias("within_30_pct"),
    )


def approx_funnel_median(funnel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact converted count and an approximate median gap (rank error about 1/accuracy)."""
    days = F.col("days_to_second_purchase")
    return funnel.agg(
        F.count(days).cast("bigint").alias("converted"),
        F.percentile_approx(days, 0.5, accuracy).cast("double").alias("median_days"),
    )


def second_purchase_histogram(funnel: DataFrame, bins: int = 50, max_days: int = 365) -> DataFrame:
    """Gaps of at most ``max_days`` in equal-width bins; longer gaps are left out."""
    gaps = funnel.filter(F.col("days_to_second_purchase") <= max_days)
    return equal_width_histogram(gaps, "days_to_second_purchase", bins)


def funnel_by_segment(funnel: DataFrame, scored: DataFrame) -> DataFrame:
    """Per segment: customers, converted, exact median gap and percent converted (1 dp)."""
    joined = funnel.join(scored.select("customer_id", "segment"), "customer_id", "left")
    converted = F.count("second_date")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        converted.cast("bigint").alias("converted"),
        F.median("days_to_second_purchase").cast("double").alias("median_days"),
        round_half_even(F.try_divide(100 * converted.cast("double"), F.count(F.lit(1)).cast("double")), 1)
        .alias("pct_converted"),
    ).orderBy(F.col("pct_converted").desc(), "segment")
