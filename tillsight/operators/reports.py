"""Reports over scored customers and purchase lines.

Each report is one aggregation (partial then final, so skewed keys fold down
before the shuffle). Shares of a total use a window over the already
aggregated rows (at most ten per data set), never over customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numbers import round_half_even
from tillsight.operators.segments import AT_RISK_SEGMENTS, SEGMENTS


def _mean(total, count):
    return F.try_divide(total.cast("double"), count.cast("double"))


def dataset_summary(tx: DataFrame, group_cols=()) -> DataFrame:
    """Lines (repeats included), distinct customers, first and last purchase day."""
    return tx.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("customer_id").alias("customers"),
        F.to_date(F.min("invoice_date")).alias("first_date"),
        F.to_date(F.max("invoice_date")).alias("last_date"),
    )


def approx_dataset_summary(tx: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """As :func:`dataset_summary`, counting distinct customers with HyperLogLog++.

    The default relative standard deviation keeps the estimate within 2% of the
    exact count with a wide margin, at a fixed few kilobytes of state.
    """
    return tx.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("customer_id", relative_sd).alias("customers"),
        F.to_date(F.min("invoice_date")).alias("first_date"),
        F.to_date(F.max("invoice_date")).alias("last_date"),
    )


def segment_summary(scored: DataFrame, group_cols=()) -> DataFrame:
    """Per segment: customers, mean recency/frequency/spend, revenue and both shares (1 dp)."""
    group_cols = list(group_cols)
    per = scored.groupBy(*group_cols, "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("recency").alias("_rec"),
        F.sum("frequency").alias("_freq"),
        F.sum("monetary").alias("_spend"),
    )
    whole = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    summary = per.select(
        *group_cols,
        "segment",
        F.col("customers").cast("bigint").alias("customers"),
        _mean(F.col("_rec"), F.col("customers")).alias("avg_recency"),
        _mean(F.col("_freq"), F.col("customers")).alias("avg_frequency"),
        _mean(F.col("_spend"), F.col("customers")).alias("avg_monetary"),
        F.col("_spend").cast("double").alias("total_revenue"),
        round_half_even(_mean(100 * F.col("customers"), F.sum("customers").over(whole)), 1)
        .alias("pct_customers"),
        round_half_even(_mean(100 * F.col("_spend").cast("double"), F.sum("_spend").over(whole)), 1)
        .alias("pct_revenue"),
    )
    # at most ten rows per data set: highest revenue first
    return summary.orderBy(*group_cols, F.col("total_revenue").desc(), "segment")


def customers_by_spend(scored: DataFrame) -> DataFrame:
    """Customers ordered by descending spend, ties by id; a range-partitioned sort, for output only."""
    return scored.orderBy(F.col("monetary").desc(), F.col("customer_id").asc())


def revenue_at_risk(scored: DataFrame, group_cols=()) -> DataFrame:
    """Customers and lifetime revenue in the lapsed valuable segments, and their share."""
    risky = F.col("segment").isin(*AT_RISK_SEGMENTS)
    at_risk_revenue = F.coalesce(F.sum(F.when(risky, F.col("monetary"))), F.lit(0))
    return scored.groupBy(*group_cols).agg(
        F.count_if(risky).cast("bigint").alias("at_risk_customers"),
        at_risk_revenue.cast("double").alias("at_risk_revenue"),
        (F.lit(100.0) * F.try_divide(at_risk_revenue.cast("double"), F.sum("monetary").cast("double")))
        .alias("pct_of_total"),
    )


def average_order_value(tx: DataFrame) -> DataFrame:
    """Mean summed revenue per distinct invoice; lines without an invoice are left out."""
    with_invoice = tx.filter(F.col("invoice").isNotNull())
    return with_invoice.agg(
        _mean(F.sum("revenue"), F.countDistinct("invoice")).alias("avg_order_value")
    )


def headline_kpis(tx: DataFrame, scored: DataFrame) -> DataFrame:
    """Customers, total revenue, average order value, mean orders and mean recency."""
    customers = scored.agg(
        F.count(F.lit(1)).alias("customers"),
        _mean(F.sum("frequency"), F.count(F.lit(1))).alias("avg_frequency"),
        _mean(F.sum("recency"), F.count(F.lit(1))).alias("avg_recency"),
    )
    revenue = tx.agg(F.sum("revenue").cast("double").alias("total_revenue"))
    return (
        customers.crossJoin(revenue).crossJoin(average_order_value(tx))
        .select("customers", "total_revenue", "avg_order_value", "avg_frequency", "avg_recency")
    )


def rf_spend_matrix(scored: DataFrame) -> DataFrame:
    """All 25 (r_score, f_score) pairs: customers and mean spend, 0 where empty."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(r, f) for r in range(1, 6) for f in range(1, 6)], "r_score int, f_score int")
    cells = scored.groupBy("r_score", "f_score").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("monetary").alias("_spend")
    )
    return grid.join(cells, ["r_score", "f_score"], "left").select(
        "r_score", "f_score",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(_mean(F.col("_spend"), F.col("_n")), F.lit(0.0)).alias("avg_monetary"),
    )


def equal_width_histogram(values: DataFrame, value_col: str, bins: int, group_cols=()) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the minimum and maximum of each group.

    Bin b covers [lo + b·w, lo + (b+1)·w) with w = (hi - lo) / bins; the maximum
    falls in the last bin, and everything is in bin 0 when lo = hi. Only
    non-empty bins have a row.
    """
    group_cols = list(group_cols)
    v = F.col(value_col).cast("double")
    values = values.select(*group_cols, v.alias("_v")).filter(F.col("_v").isNotNull())
    bounds = values.groupBy(*group_cols).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    if group_cols:
        joined = values.join(bounds, group_cols)
    else:
        joined = values.crossJoin(F.broadcast(bounds))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.lit(bins - 1), F.floor((F.col("_v") - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo"))).cast("int"))
    )
    binned = joined.select(*group_cols, b.alias("bin"), width.alias("_w"), "_lo")
    return binned.groupBy(*group_cols, "bin").agg(
        F.first("_lo").alias("_lo"), F.first("_w").alias("_w"), F.count(F.lit(1)).alias("customers")
    ).select(
        *group_cols,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.col("customers").cast("bigint").alias("customers"),
    )


def metric_histograms(scored: DataFrame, bins: int = 40) -> DataFrame:
    """Customer counts in equal-width bins for recency, frequency and monetary value."""
    long = scored.select(
        F.expr(
            "stack(3, 'recency', CAST(recency AS DOUBLE), 'frequency', CAST(frequency AS DOUBLE), "
            "'monetary', CAST(monetary AS DOUBLE)) AS (metric, value)"
        )
    )
    return equal_width_histogram(long, "value", bins, ["metric"])


def sample_customers(scored: DataFrame, size: int = 2000, seed: int = 42) -> DataFrame:
    """A repeatable sample of min(size, n) customers, each equally likely.

    Customers are ordered by a seeded 64-bit hash of their id and the first
    ``size`` are kept: a per-partition top-k merged once, never a full sort.
    """
    key = F.xxhash64(F.lit(seed), F.col("customer_id"))
    return (
        scored.select("customer_id", "recency", "frequency", F.col("monetary").cast("double").alias("monetary"),
                      key.alias("_key"))
        .orderBy("_key", "customer_id")
        .limit(size)
        .drop("_key")
    )


def segment_mix(scored_by_dataset: DataFrame, dataset_names: tuple[str, ...]) -> DataFrame:
    """Every pair of a named data set and one of the ten segments: customers, revenue and shares.

    ``scored_by_dataset`` holds scored customers with a ``dataset`` column.
    Shares are not rounded and add up to 100 within a data set.
    """
    spark = scored_by_dataset.sparkSession
    per = scored_by_dataset.groupBy("dataset", "segment").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("monetary").alias("_spend")
    )
    names = spark.createDataFrame([(s,) for s in SEGMENTS], "segment string")
    datasets = spark.createDataFrame([(d,) for d in dataset_names], "dataset string")
    grid = datasets.crossJoin(F.broadcast(names))  # data sets × the ten fixed segment names
    full = grid.join(per, ["dataset", "segment"], "left").select(
        "dataset", "segment",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(F.col("_spend"), F.lit(0)).alias("_spend"),
    )
    whole = Window.partitionBy("dataset")
    return full.select(
        "dataset", "segment", "customers",
        F.col("_spend").cast("double").alias("revenue"),
        (F.lit(100.0) * _mean(F.col("customers"), F.sum("customers").over(whole))).alias("pct_customers"),
        (F.lit(100.0) * _mean(F.col("_spend"), F.sum("_spend").over(whole))).alias("pct_revenue"),
    )
