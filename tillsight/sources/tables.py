"""Reading the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data folder.
Reading selects only the columns a job needs, so the scan reads no others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.numbers import money_decimal

RETAIL_COLUMNS = ("invoice", "stock_code", "description", "quantity", "invoice_date", "price",
                  "customer_id", "country", "extract_date")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# The fields cleaning needs to type a purchase line.
RETAIL_REQUIRED = ("invoice", "quantity", "invoice_date", "price", "customer_id")


def read_retail_lines(spark: SparkSession, data_dir: str, columns=RETAIL_COLUMNS) -> DataFrame:
    """The web shop's sales export, one row per exported line, all fields as text.

    Jobs that only score or count pass ``RETAIL_REQUIRED`` so the scan skips
    the product text and other fields they do not use.
    """
    return read_table(spark, data_dir, "retail_lines").select(*columns)


def feed_transactions(feed: DataFrame) -> DataFrame:
    """An already typed order feed as purchase lines, without any cleaning.

    Feeds such as grocery orders and subscription charges carry ``customer_id``,
    ``invoice``, ``invoicedate`` and a ``revenue`` of their own; spend is the
    feed's revenue, held as an exact decimal.
    """
    return feed.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("invoice").cast("string").alias("invoice"),
        F.col("invoicedate").cast("timestamp_ntz").alias("invoice_date"),
        money_decimal(F.col("revenue")).alias("revenue"),
    )


def read_grocery_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grocery delivery baskets as purchase lines."""
    return feed_transactions(read_table(spark, data_dir, "grocery_orders"))


def read_subscription_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription plan charges as purchase lines."""
    return feed_transactions(read_table(spark, data_dir, "subscription_payments"))
