"""How likely customers are to buy again soon, learned from what similar customers did in earlier periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import elapsed_days
from tillsight.operators.outlook import snapshot_of
from tillsight.sources.sinks import written_table

PERIOD_DAYS = 90
# A rate among few customers is drawn towards that of a wider group, which counts as this many customers.
PRIOR = 10


def _points(tx: DataFrame, snapshot: Column, days: int) -> DataFrame:
    """Each customer as known at points in time ``days`` days apart, counted back from the snapshot.

    ``silence`` is the number of whole days since the last purchase, ``active_days`` that of days with a purchase, and
    ``again`` says whether the customer bought before the next point. Customers appear once they have bought.
    """
    ago = elapsed_days(F.col("invoice_date"), snapshot - F.expr("INTERVAL 1 MICROSECOND"))
    by_period = (
        tx.select("customer_id", ago.alias("ago")).distinct()
        .groupBy("customer_id", F.expr(f"ago div {days}").alias("period"))
        .agg(F.min("ago").alias("ago"), F.count("*").alias("active_days"))
    )
    known = F.col("point") <= F.col("period")
    return by_period.withColumn("point", F.explode(F.sequence(F.lit(0), F.col("period") + 1))).groupBy("customer_id", "point").agg(
        F.min(F.when(known, F.col("ago") - F.col("point") * days)).alias("silence"),
        F.sum(F.when(known, F.col("active_days"))).alias("active_days"),
        F.max(~known).alias("again"),
    ).where("active_days > 0")


def _doublings(count: Column) -> Column:
    """How often one doubles before it exceeds ``count``: the number of binary digits, without the first."""
    return F.length(F.bin(count)) - 1


def _drawn_to(wider: Column) -> Column:
    return (F.col("buyers") + PRIOR * wider) / (F.col("customers") + PRIOR)


def repurchase_forecast(tx: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """``as_of, customer_id, probability, bought_again``: the chance of a purchase in the ``days`` days from ``as_of`` on.

    There are two forecasts: one from the end of the data, and one from ``days`` days before it, which ``bought_again`` tests.
    Customers are alike if the days since their last purchase and their number of purchase days have doubled as often. The
    share of them that bought again is learned from all periods that had ended by ``as_of``, and is null without any.
    Customers silent for longer than any seen before count as those silent for longest.
    """
    snapshot = snapshot_of(tx)
    points = written_table(_points(tx, snapshot, days), "customer-points").withColumns(
        {"quiet": _doublings(F.col("silence") + 1), "active": _doublings(F.col("active_days"))})
    counts = [F.count_if("again").alias("buyers"), F.count("*").alias("customers")]
    # a few hundred rows at most: doublings of days and of purchase days, for two forecasts
    alike = written_table(
        points.where("point > 0").withColumn("forecast", F.explode(F.expr("slice(array(0, 1), 1, point)")))
        .groupBy("forecast", "quiet", "active").agg(*counts), "repurchase-counts")
    sums = [F.sum(c).alias(c) for c in ("buyers", "customers")]
    overall = alike.groupBy("forecast").agg(*sums, F.max("quiet").alias("longest")).select(
        "forecast", "longest", (F.col("buyers") / F.col("customers")).alias("overall"))
    by_silence = alike.groupBy("forecast", "quiet").agg(*sums).join(overall, "forecast").select(
        "forecast", "quiet", _drawn_to(F.col("overall")).alias("of_silence"))
    rates = alike.join(by_silence, ["forecast", "quiet"]).select(
        "forecast", "quiet", "active", _drawn_to(F.col("of_silence")).alias("rate"))
    return (
        points.where("point <= 1").withColumnRenamed("point", "forecast")
        .join(F.broadcast(overall), "forecast", "left").withColumn("quiet", F.least("quiet", "longest"))
        .join(F.broadcast(by_silence), ["forecast", "quiet"], "left").join(F.broadcast(rates), ["forecast", "quiet", "active"], "left")
        .select((snapshot - F.make_dt_interval((F.col("forecast") * days).cast("int"))).alias("as_of"), "customer_id",
                F.coalesce("rate", "of_silence", "overall").alias("probability"),
                F.when(F.col("forecast") == 1, F.col("again")).alias("bought_again"))
    )
