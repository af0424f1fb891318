"""Monthly cohort retention.

A customer's cohort is the calendar month of their first purchase; a line's
``cohort_index`` counts calendar months from that month to the line's month
(31 January to 1 February is 1). Lines are first folded to distinct
(customer, month) pairs, so a customer with a very large share of lines holds
at most one row per month before the per-customer window runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import calendar_month_index, month_start
from tillsight.functions.numbers import round_half_even

MAX_COHORTS = 18
MAX_INDEXES = 13


def active_months(tx: DataFrame, group_cols=()) -> DataFrame:
    """Distinct (customer, month) pairs with the customer's cohort month and the index."""
    group_cols = list(group_cols)
    pairs = tx.select(*group_cols, "customer_id", month_start(F.col("invoice_date")).alias("order_month")).distinct()
    per_customer = Window.partitionBy(*group_cols, "customer_id")
    pairs = pairs.withColumn("cohort_month", F.min("order_month").over(per_customer))
    return pairs.withColumn(
        "cohort_index",
        (calendar_month_index(F.col("order_month")) - calendar_month_index(F.col("cohort_month"))).cast("int"),
    )


def cohort_counts(tx: DataFrame, group_cols=()) -> DataFrame:
    """Distinct active customers per (cohort_month, cohort_index), untrimmed."""
    group_cols = list(group_cols)
    return active_months(tx, group_cols).groupBy(*group_cols, "cohort_month", "cohort_index").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )


def approx_cohort_counts(tx: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Cohort activity counts with HyperLogLog++ distinct counts per cell.

    Cohorts are still exact (each customer's first month over distinct
    months); only the count per cell is estimated, with fixed-size sketch state
    per cell however many customers it holds, merged map-side before the
    shuffle.
    """
    return active_months(tx).groupBy("cohort_month", "cohort_index").agg(
        F.approx_count_distinct("customer_id", relative_sd).cast("bigint").alias("customers")
    )


def retention_matrix(counts: DataFrame, group_cols=(), max_cohorts: int = MAX_COHORTS,
                     max_indexes: int = MAX_INDEXES) -> DataFrame:
    """Trimmed retention cells: the latest cohorts and smallest indexes that occur.

    Both lists are chosen on the untrimmed counts, by position: with gaps, the
    13 smallest indexes seen need not be 0..12. Each cell is divided by its
    cohort's index-0 size and rounded to 3 decimals, halves to even. Months with
    no returning customer have no row (null, not 0). The counts table is small
    (months × months per data set), so the windows here are cheap.
    """
    group_cols = list(group_cols)
    scope = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    cohorts = counts.select(*group_cols, "cohort_month").distinct().withColumn(
        "_recent", F.row_number().over(scope.orderBy(F.col("cohort_month").desc()))
    ).filter(F.col("_recent") <= max_cohorts).drop("_recent")
    indexes = counts.select(*group_cols, "cohort_index").distinct().withColumn(
        "_low", F.row_number().over(scope.orderBy(F.col("cohort_index").asc()))
    ).filter(F.col("_low") <= max_indexes).drop("_low")
    size = Window.partitionBy(*group_cols, "cohort_month")
    with_size = counts.withColumn(
        "_size", F.max(F.when(F.col("cohort_index") == 0, F.col("customers"))).over(size)
    )
    kept = (
        with_size.join(cohorts, [*group_cols, "cohort_month"], "left_semi")
        .join(indexes, [*group_cols, "cohort_index"], "left_semi")
    )
    return kept.select(
        *group_cols, "cohort_month", "cohort_index", "customers",
        (F.rint(F.try_divide(1000 * F.col("customers").cast("double"), F.col("_size").cast("double"))) / 1000)
        .alias("retention"),
    )


def retention_curve(matrix: DataFrame, group_cols=()) -> DataFrame:
    """Mean retention per index, in percent, over the cohorts that have a cell there.

    Missing cells are skipped rather than taken as 0, so sparse data overstates
    retention; ``cohorts`` says how many values each point averages.
    """
    return matrix.groupBy(*group_cols, "cohort_index").agg(
        (F.lit(100.0) * F.avg("retention")).alias("retention_pct"),
        F.count("retention").cast("bigint").alias("cohorts"),
    )


def retention_highlights(curve: DataFrame, strong_above: float = 30.0) -> DataFrame:
    """Month-1 and month-3 retention: the second and fourth points of the curve.

    Points are positions, not offsets. No row with fewer than two points;
    month 3 is 0 (index null) with fewer than four.
    """
    points = curve.withColumn("_point", F.row_number().over(Window.orderBy("cohort_index")))
    row = points.agg(
        F.count(F.lit(1)).alias("_points"),
        F.max(F.when(F.col("_point") == 2, F.col("cohort_index"))).alias("month1_index"),
        F.max(F.when(F.col("_point") == 2, F.col("retention_pct"))).alias("month1_pct"),
        F.max(F.when(F.col("_point") == 4, F.col("cohort_index"))).alias("month3_index"),
        F.max(F.when(F.col("_point") == 4, F.col("retention_pct"))).alias("month3_pct"),
    )
    return row.filter(F.col("_points") >= 2).select(
        F.col("month1_index").cast("int"),
        "month1_pct",
        F.col("month3_index").cast("int"),
        F.coalesce(F.col("month3_pct"), F.lit(0.0)).alias("month3_pct"),
        (F.col("month1_pct") > F.lit(strong_above)).alias("strong"),
    )
