"""Sales exports stored as CSV files: read every field as text, then clean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.cleaning import clean_transactions


def read_sales_csv(spark: SparkSession, *paths: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Raw export lines from CSV files with a header; all fields stay text.

    Files are decoded as Latin-1 by default; a doubled quote inside a quoted
    field is a literal quote, and a line break there belongs to the field. No schema is inferred, so every column is a
    string until cleaning types it, and an empty field is null.
    """
    return (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .csv(list(paths))
    )


def load_sales_csv(spark: SparkSession, *paths: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read CSV exports and clean them into typed purchase lines (any header spelling)."""
    return clean_transactions(read_sales_csv(spark, *paths, encoding=encoding))
