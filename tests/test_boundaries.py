"""Values that lie exactly on a rounding or bin boundary, worked out by hand."""

from datetime import date

from pyspark.sql import functions as F

from tillsight.functions.numbers import truncated_integer_text
from tillsight.operators import cohorts, funnel, reports


def test_ids_are_cut_not_rounded(spark):
    ids = spark.createDataFrame([("42.9999999",), (" 10000211.0 ",), ("-3.7",), ("NA",)], "id string")
    assert [r[0] for r in ids.select(truncated_integer_text(F.col("id"))).collect()] == ["42", "10000211", "-3", None]


def test_23_of_80_is_28_point_8_percent(spark):
    customers = spark.range(80).select(
        F.col("id").alias("customer_id"), F.when(F.col("id") < 23, "A").otherwise("B").alias("segment"), F.lit(1).alias("recency"),
        F.lit(1).alias("frequency"), F.lit(1).cast("decimal(10,2)").alias("monetary"))
    shares = {r.segment: (r.pct_customers, r.pct_revenue) for r in reports.segment_summary(customers).collect()}
    assert shares == {"A": (28.8, 28.8), "B": (71.2, 71.2)}
    gaps = customers.select("customer_id", F.when(F.col("customer_id") < 23, F.current_date()).alias("second_date"), F.lit(1).alias("days_to_second_purchase"))
    found = funnel.funnel_by_segment(gaps, customers.withColumn("segment", F.lit("A"))).first()
    assert (found.converted, found.pct_converted) == (23, 28.8)


def test_203_of_400_is_retention_0_508(spark):
    counts = spark.createDataFrame([(date(2023, 1, 1), 0, 400), (date(2023, 1, 1), 1, 203)], "cohort_month date, cohort_index int, customers long")
    assert {r.cohort_index: r.retention for r in cohorts.retention_matrix(counts).collect()} == {0: 1.0, 1: 0.508}


def test_a_value_on_a_bin_edge_opens_the_bin(spark):
    values = spark.createDataFrame([(1,), (265,), (705,)], "recency int")
    assert sorted(r.bin for r in reports.equal_width_histogram(values, "recency", 40).collect()) == [0, 15, 39]
