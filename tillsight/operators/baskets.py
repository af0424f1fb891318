"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.outlook import SERVICE_CODES
from tillsight.sources.sinks import written_table


def bought_together(tx: DataFrame, most: int = 5) -> DataFrame:
    """Each product's companions: those most often in the same basket beyond what chance would give.

    ``tx`` has ``invoice`` and ``stock_code``. A basket is an invoice; quantities and repeated lines don't matter, and lines
    without an invoice and service charges are left out. Pairs meet within their baskets only.
    """
    items = written_table(tx.where(F.col("invoice").isNotNull() & ~F.col("stock_code").isin(*SERVICE_CODES)).select(
        "invoice", "stock_code").distinct(), "basket-items")
    baskets = items.select("invoice").distinct().count()
    counts = written_table(items.groupBy("stock_code").agg(F.count("*").alias("n")), "product-baskets")
    one, other = items.withColumnRenamed("stock_code", "a"), items.withColumnRenamed("stock_code", "b")
    pairs = one.join(other, "invoice").where("a < b").groupBy("a", "b").agg(F.count("*").alias("together"))
    pairs = pairs.join(counts.toDF("a", "n_a"), "a").join(counts.toDF("b", "n_b"), "b")
    # whole numbers, so that ties are exact
    beyond = F.col("together").cast("decimal(19,0)") * baskets - F.col("n_a").cast("decimal(19,0)") * F.col("n_b")
    pairs = pairs.withColumn("beyond", beyond).where("beyond > 0")
    both = pairs.select("a", "b", "n_a", "n_b", "together", "beyond").union(pairs.select("b", "a", "n_b", "n_a", "together", "beyond"))
    position = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("beyond"), "b"))
    return both.withColumn("position", position).where(F.col("position") <= most).select(
        F.col("a").alias("stock_code"), F.col("b").alias("companion"), "position", "together",
        (F.lit(100.0) * F.col("together") / F.col("n_a")).alias("share_pct"),
        (F.col("together").cast("double") * baskets / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))
