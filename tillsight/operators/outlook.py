"""What to expect of customers next, and whom to approach: expected spend, drift between segments, and the win-back list."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.ranking import add_rank
from tillsight.operators.rfm import score_transactions
from tillsight.operators.segments import AT_RISK_SEGMENTS, DRIFT
from tillsight.sources.sinks import written_table

# Product codes of charges that aren't goods.
SERVICE_CODES = ("POST", "SHIP", "M", "FEE")


def snapshot_of(tx: DataFrame) -> Column:
    """The latest purchase time plus one day, as a literal."""
    latest = tx.agg(F.max("invoice_date")).first()[0]
    return F.lit(latest and latest.isoformat(sep=" ")).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")


def _days_before(moment: Column, days: int) -> Column:
    return moment - F.make_dt_interval(F.lit(days))


def customer_lifetime_value(tx: DataFrame) -> DataFrame:
    """Expected spend of every customer in ``tx`` over the year after the data.

    A kept rate says what share of its yearly orders a customer with given recency and frequency scores makes again in the
    next year. It is learned from the year before the last one and applied to the last one: expected spend is last year's
    orders times their average value times the kept rate. A customer without orders last year is expected to spend
    nothing; where nobody gives a rate, the value is null.
    """
    snapshot = snapshot_of(tx)
    year = F.when(F.col("invoice_date") >= _days_before(snapshot, 365), "last").when(
        F.col("invoice_date") >= _days_before(snapshot, 730), "prior")
    dated = tx.withColumn("year", year)
    scored = written_table(score_transactions(dated.where("year is not null"), ["year"]).select(
        "year", "customer_id", "frequency", "recency", "r_score", "f_score"), "yearly-scores")
    prior, last = (scored.where(F.col("year") == y).drop("year") for y in ("prior", "last"))
    again = F.coalesce(F.col("again"), F.lit(0)) / F.col("frequency")
    rates = prior.where("frequency > 0").join(
        last.select("customer_id", F.col("frequency").alias("again")), "customer_id", "left"
    ).groupBy("r_score", "f_score").agg(F.avg(again).alias("kept"))
    ordered = F.when((F.col("year") == "last") & F.col("invoice").isNotNull(), F.col("revenue"))
    everyone = dated.groupBy("customer_id").agg(F.sum(ordered).alias("spend"))
    frequency = F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint")
    average = F.when(frequency > 0, F.col("spend").cast("double") / frequency)
    return (
        everyone.join(last, "customer_id", "left")
        .join(F.broadcast(rates), ["r_score", "f_score"], "left")  # a row per pair of scores: 25 at most
        .select("customer_id", frequency.alias("frequency"), "recency", "r_score", "f_score", average.alias("avg_order_value"),
                F.when(frequency == 0, 0.0).otherwise(frequency * average * F.col("kept")).alias("expected_spend"))
    )


def _drift_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([row for row in DRIFT if row[1]], "segment string, next_segment string, days_to_act int")


def segment_drift_check(tx: DataFrame) -> DataFrame:
    """How many neglected customers of each segment really moved to the segment that the playbook predicts, in time.

    Every segment has its own cut-off, ``days_to_act`` before the end of the data. Lines are folded once by customer,
    invoice and the stretch between two cut-offs; the folded rows then count at every cut-off after them, and one pass
    scores the customers at all cut-offs and at the end. A segment that nobody was in has a row of zeros.
    """
    cutoffs = sorted({days for _, _, days in DRIFT if days})
    snapshot = snapshot_of(tx)
    known_at = reduce(lambda a, b: a + b, [(F.col("invoice_date") < _days_before(snapshot, d)).cast("int") for d in cutoffs])
    folded = tx.groupBy("customer_id", "invoice", known_at.alias("known_at")).agg(
        F.max("invoice_date").alias("invoice_date"), F.sum("revenue").alias("revenue"))
    days = F.slice(F.array(F.lit(0), *[F.lit(d) for d in cutoffs]), F.lit(1), F.col("known_at") + 1)
    scored = written_table(score_transactions(folded.withColumn("days", F.explode(days)), ["days"]).select(
        "days", "customer_id", "segment", "last_purchase"), "cut-off-segments")
    now = scored.where("days = 0").select("customer_id", F.col("segment").alias("now"), F.col("last_purchase").alias("latest"))
    then = scored.where("days > 0").withColumnRenamed("days", "days_to_act").drop("last_purchase")
    inactive = F.col("latest") < snapshot - F.make_dt_interval(F.col("days_to_act"))
    drift = _drift_table(tx.sparkSession)
    counted = then.join(now, "customer_id").join(drift, ["segment", "days_to_act"]).groupBy("segment").agg(
        F.count("*").alias("customers"), F.count_if(inactive).alias("inactive"),
        F.count_if(inactive & (F.col("now") == F.col("segment"))).alias("stayed"),
        F.count_if(inactive & (F.col("now") == F.col("next_segment"))).alias("drifted"))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("customers", "inactive", "stayed", "drifted")]
    return drift.join(counted, "segment", "left").select(
        "segment", "next_segment", "days_to_act", *counts,
        F.try_divide(F.lit(100.0) * F.col("drifted"), F.col("inactive")).alias("drifted_pct"))


def win_back_list(tx: DataFrame, scored: DataFrame) -> DataFrame:
    """Lapsed valuable customers in the order to contact them, by when, and what they bought last.

    ``tx`` also has ``stock_code``. Cannot Lose Them come before At Risk, and higher spend first. The products are those of
    the customer's latest purchase time, without service charges; repeated lines don't matter.
    """
    advice = _drift_table(tx.sparkSession).select("segment", "days_to_act")
    end = F.to_date(F.lit(str(scored.agg(F.max("last_purchase")).first()[0])).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"))
    lapsed = add_rank(
        scored.where(F.col("segment").isin(*AT_RISK_SEGMENTS)).select("customer_id", "segment", "recency", "monetary", "last_purchase"),
        [(F.col("segment") == "At Risk").asc(), F.col("monetary").desc(), F.col("customer_id").asc()], "priority")
    bought = tx.where(~F.col("stock_code").isin(*SERVICE_CODES)).select(
        "customer_id", F.col("invoice_date").alias("last_purchase"), "stock_code")
    products = lapsed.select("customer_id", "last_purchase").join(bought, ["customer_id", "last_purchase"]).groupBy(
        "customer_id").agg(F.sort_array(F.collect_set("stock_code")).alias("last_products"))
    return lapsed.join(products, "customer_id", "left").join(advice, "segment").select(
        "priority", "customer_id", "segment", "recency", F.col("monetary").cast("double").alias("monetary"),
        F.date_add(end, F.col("days_to_act")).alias("act_by"),
        F.coalesce("last_products", F.array().cast("array<string>")).alias("last_products"))
