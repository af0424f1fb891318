"""Returned goods, traced to the purchases that they take back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import elapsed_days
from tillsight.functions.numbers import is_missing_token
from tillsight.operators.cleaning import retail_as_export, tag_lines


def return_lines(retail_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed return lines, and the raw lines that can't be read as one.

    A return has an invoice that starts with an upper-case ``C``, a customer and a negative quantity.
    """
    lines = tag_lines(retail_as_export(retail_lines))
    unread = [~is_missing_token(F.col(c)) & F.col(f"_{c}").isNull() for c in ("quantity", "price")]
    lines = lines.where(F.col("invoice").startswith("C") & ~is_missing_token(F.col("customer_id")) & (unread[0] | (F.col("_quantity") < 0)))
    bad = F.col("_customer_id").isNull() | unread[0] | unread[1] | F.col("_invoice_date").isNull()
    good = lines.where(~bad).select(
        F.col("_customer_id").alias("customer_id"), F.col("invoice").alias("return_invoice"), "stock_code",
        F.col("_invoice_date").alias("returned_at"), (-F.col("_quantity")).cast("decimal(18,4)").alias("quantity"),
        (-F.col("_quantity") * F.col("_price")).cast("decimal(38,8)").alias("refund"))
    return good, lines.where(bad).select(*[c for c in lines.columns if not c.startswith("_") and c != "clean_tag"])


def trace_returns(returns: DataFrame, tx: DataFrame) -> DataFrame:
    """Each return with the latest purchase of the same product by the same customer up to then.

    ``tx`` has cleaned lines with ``stock_code``. Purchases and returns of a customer and product stand in one ordered
    stream, where running totals tell the last purchase and whether more was returned than bought; rows of the same time
    count together. Purchases are folded by time first.
    """
    item = ["customer_id", "stock_code"]
    bought = tx.groupBy(*item, F.col("invoice_date").alias("at")).agg(
        F.min("invoice").alias("purchase_invoice"), F.sum("quantity").alias("units"))
    stream = bought.select(*item, "at", F.struct("at", "purchase_invoice").alias("purchase"), "units").unionByName(
        returns.select(*item, F.col("returned_at").alias("at"), (-F.col("quantity")).alias("units"),
                       F.struct("return_invoice", "returned_at", "quantity", "refund").alias("returned")), allowMissingColumns=True)
    so_far = Window.partitionBy(*item).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    traced = stream.withColumns({"last": F.max("purchase").over(so_far), "balance": F.sum("units").over(so_far)})
    purchased = F.col("last.at")
    return traced.where("returned is not null").select(
        "customer_id", "returned.return_invoice", "stock_code", "returned.returned_at", "returned.quantity", "returned.refund",
        purchased.alias("purchased_at"), "last.purchase_invoice",
        elapsed_days(purchased, F.col("returned.returned_at")).alias("days_to_return"), (F.col("balance") < 0).alias("over_returned"))
