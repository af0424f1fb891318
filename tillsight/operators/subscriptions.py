"""Recurring revenue of subscription accounts, year against year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_start


def revenue_bridge(tx: DataFrame) -> DataFrame:
    """What changed each month's yearly revenue since the year before: new, lost, growing and shrinking accounts.

    A month stands for the 12 months that end with it, so that monthly and yearly plans count alike; the first one has 24
    months of history. Charges are folded by account and month. Each fold enters the current year in its month, moves to the
    year before after 12 months and leaves after 24; between such steps an account's sums stay as they are. Accounts
    that return after a year without charges are new. A month without charges around it has a row of zeros.
    """
    charges = tx.select("customer_id", month_start(F.col("invoice_date")).alias("charged"), "revenue")
    # Dealt out before they are folded, so that no task has to hold the accounts of a whole file.
    monthly = charges.repartition("customer_id", "charged").groupBy("customer_id", "charged").agg(F.sum("revenue").alias("revenue"))
    steps = F.inline(F.array(*[F.struct(F.lit(after).alias("after"), F.lit(now).alias("in_now"), F.lit(before).alias("in_before"))
                               for after, now, before in ((0, 1, 0), (12, -1, 1), (24, 0, -1))]))
    moves = monthly.where("charged is not null").repartition("customer_id").select("customer_id", "charged", "revenue", steps).withColumn(
        "from", F.add_months("charged", F.col("after")))
    by_month = Window.partitionBy("customer_id").orderBy("from")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def running(move: str):
        amount = F.when(F.col(move) == 1, F.col("revenue")).when(F.col(move) == -1, -F.col("revenue"))
        charged = F.sum(F.when(F.col("revenue").isNotNull(), F.col(move))).over(so_far)
        return F.when(charged > 0, F.sum(amount).over(so_far))

    # Of several steps in one month only the last has months before the next step.
    until = F.col("until")
    accounts = moves.select("from", F.lead("from").over(by_month).alias("until"), running("in_now").alias("now"), running("in_before").alias("before")).select(
        F.explode(F.when(until > F.col("from"), F.sequence("from", F.add_months(until, -1), F.expr("INTERVAL 1 MONTH")))).alias("month"), "now", "before")
    change = F.col("now") - F.col("before")
    sums = {
        "previous_revenue": F.col("before"), "new_revenue": F.when(F.col("before").isNull(), F.col("now")),
        "expansion": F.when(change > 0, change), "contraction": F.when(change < 0, -change),
        "lost_revenue": F.when(F.col("now").isNull(), F.col("before")), "current_revenue": F.col("now"),
    }
    bridge = accounts.groupBy("month").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    span = charges.agg(F.min("charged").alias("first"), F.max("charged").alias("last")).where(F.add_months("first", 23) <= F.col("last"))
    months = span.select(F.explode(F.sequence(F.add_months("first", 23), "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    total = {name: F.coalesce(F.col(name), F.lit(0)) for name in sums}
    retained = F.try_divide((total["current_revenue"] - total["new_revenue"]).cast("double") * 100, total["previous_revenue"].cast("double"))
    return months.join(bridge, "month", "left").select(
        "month", *[value.cast("double").alias(name) for name, value in total.items()], retained.alias("retained_pct"))
