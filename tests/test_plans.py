"""Physical plans: native expressions only, pruned scans, and no single-partition step on the range path."""

from pyspark.sql import functions as F

from tillsight.operators.ranking import add_rank
from tillsight.plans import retail


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_and_pruned_scan(spark, small_dir):
    for job in (retail.rfm_segmentation, retail.cohort_retention_report, retail.funnel_summary):
        plan = executed_plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    scan = retail.cohort_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "description" not in scan and "stock_code" not in scan


def test_range_path_has_no_single_partition_exchange(spark):
    rows = spark.range(5000).select(
        (F.col("id") % 3).alias("metric"), F.col("id").cast("string").alias("customer_id"))
    ranked = add_rank(rows, [F.col("metric").asc(), F.col("customer_id").asc()], "rank")
    plan = executed_plan(ranked)
    assert "SinglePartition" not in plan
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, 5001))
