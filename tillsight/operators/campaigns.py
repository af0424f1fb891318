"""What came of exported targeting lists: who on them bought in the days after the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.rfm import score_customers
from tillsight.sources.sinks import written_table

RESPONSE_DAYS = 30


def _moments(exports: DataFrame, latest: DataFrame) -> DataFrame:
    """``dataset, moments``: the times at which customers are scored, ascending; a few per row of the request table.

    All exports after a data set's last purchase see the same customers, so they share one moment, a day after it.
    """
    return exports.join(latest, "dataset").groupBy("dataset").agg(
        F.sort_array(F.collect_set(F.least("requested_at", F.col("latest") + F.expr("INTERVAL 1 DAY")))).alias("moments"))


def _activity(tx: DataFrame, moments: DataFrame, days: int) -> DataFrame:
    """Purchases by customer and stretch of time: last purchase, spend and invoices not seen in an earlier stretch.

    A stretch lies between two moments or ends of response windows: ``past`` moments lie at or before its purchases,
    and the windows of ``closed`` of them have ended by then.
    """
    def passed(after: int):
        return F.size(F.filter("moments", lambda m: m + F.make_dt_interval(F.lit(after)) <= F.col("invoice_date")))

    # Dealt out first, so that no task has to hold the invoices of a whole file.
    dealt = tx.repartition("dataset", "customer_id", "invoice").join(F.broadcast(moments), "dataset").select(
        "dataset", "customer_id", "invoice", "invoice_date", "revenue", passed(0).alias("past"), passed(days).alias("closed"))
    earliest = F.row_number().over(Window.partitionBy("dataset", "customer_id", "invoice").orderBy("past", "closed")) == 1
    return dealt.withColumn("new", earliest & F.col("invoice").isNotNull()).groupBy(
        "dataset", "customer_id", "past", "closed"
    ).agg(F.max("invoice_date").alias("last_purchase"), F.sum("revenue").alias("spend"), F.count_if("new").alias("invoices"))


def _standings(activity: DataFrame) -> DataFrame:
    """What each customer had bought before a moment, and ``spend`` in the response window after it.

    One row holds for the moments ``nth`` (from 1) to ``until``, its end excluded, null being the last moment's; nothing changes
    between them. So customers aren't repeated for every moment before their purchases are summed. ``frequency`` is null where a
    customer had not bought yet, ``spend`` where nothing was bought in the window.
    """
    responds = F.col("closed") < F.col("past")
    paid = F.col("spend").isNotNull().cast("int")

    def change(nth, counts, response, *known):
        names = ("last_purchase", "invoices", "total")
        return F.struct((nth + 1).alias("nth"), counts.alias("counts"), response.alias("response"), *[k.alias(n) for k, n in zip(known, names, strict=True)])

    # A purchase answers the moments whose windows it is in, and is known at all later ones.
    none = [F.lit(None).cast(activity.schema[c].dataType) for c in ("last_purchase", "invoices", "spend")]
    opened = change(F.col("closed"), F.when(responds, paid), F.when(responds, F.col("spend")), *none)
    known = change(F.col("past"), F.when(responds, -paid), F.when(responds, -F.col("spend")), F.col("last_purchase"), F.col("invoices"), F.col("spend"))
    changes = activity.repartition("dataset", "customer_id").select("dataset", "customer_id", F.inline(F.array(opened, known)))
    order = Window.partitionBy("dataset", "customer_id").orderBy("nth")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "dataset", "customer_id", "nth", F.lead("nth").over(order).alias("until"),
        F.max("last_purchase").over(so_far).alias("last_purchase"), F.sum("invoices").over(so_far).alias("frequency"),
        F.sum("total").over(so_far).alias("monetary"),
        F.when(F.sum("counts").over(so_far) > 0, F.sum("response").over(so_far)).alias("spend"),
    ).where("until is null or until > nth")


def campaign_results(requests: DataFrame, tx: DataFrame, days: int = RESPONSE_DAYS) -> DataFrame:
    """Per export request and requested segment: customers listed, how many bought within ``days`` days, and their spend.

    ``tx`` holds the purchase lines of all data sets, named in ``dataset``. Customers are scored on what they had bought
    before the request. Where a data set ends before the days are over, the outcome isn't known yet and is null.
    """
    exports = requests.where("request_kind = 'export'").select(
        "request_id", "dataset", F.col("requested_at").cast("timestamp_ntz").alias("requested_at"),
        F.explode(F.array_distinct("segments")).alias("segment"))
    latest = written_table(tx.groupBy("dataset").agg(F.max("invoice_date").alias("latest")), "latest-purchases")
    moments = written_table(_moments(exports, latest), "scoring-moments")
    standings = written_table(_standings(_activity(tx, moments, days)), "customer-standings").join(F.broadcast(moments), "dataset")
    moment = F.explode(F.expr("slice(moments, nth, coalesce(until, size(moments) + 1) - nth)")).alias("moment")
    scored = score_customers(standings.where("frequency is not null").select(
        "dataset", moment, "customer_id", "last_purchase", "frequency", "monetary"), ["dataset", "moment"])
    bought = standings.where("spend is not null").select("dataset", moment, "customer_id", "spend")
    outcome = scored.join(bought, ["dataset", "moment", "customer_id"], "left").groupBy("dataset", "moment", "segment").agg(
        F.count("*").alias("listed"), F.count("spend").alias("bought"), F.sum("spend").alias("revenue"))

    ended = F.col("latest") >= F.col("requested_at") + F.make_dt_interval(F.lit(days))
    listed, buyers = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("listed", "bought"))
    return (
        exports.join(latest, "dataset", "left")
        .withColumn("moment", F.least("requested_at", F.col("latest") + F.expr("INTERVAL 1 DAY")))
        .join(outcome, ["dataset", "moment", "segment"], "left")
        .select("request_id", "segment", listed.alias("listed"), F.when(ended, buyers).alias("bought"),
                F.when(ended, F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))).alias("revenue"),
                F.when(ended, F.try_divide(F.lit(100.0) * buyers, listed)).alias("bought_pct"))
    )
