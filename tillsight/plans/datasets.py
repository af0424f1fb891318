"""Jobs over the grocery order feed and the subscription charges, and across data sets.

These feeds arrive typed and are scored as they are, without cleaning: each
exact repeated row adds its revenue again, while frequency counts distinct
invoices.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import cohorts, funnel, reports, subscriptions
from tillsight.operators.rfm import reported, score_transactions
from tillsight.plans.retail import clean_lines
from tillsight.sources.tables import read_grocery_transactions, read_subscription_transactions


def dataset_transactions(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Purchase lines of one data set: ``retail``, ``grocery`` or ``subscription``."""
    if dataset == "retail":
        return clean_lines(spark, data_dir)
    if dataset == "grocery":
        return read_grocery_transactions(spark, data_dir)
    if dataset == "subscription":
        return read_subscription_transactions(spark, data_dir)
    raise ValueError(f"unknown data set: {dataset}")


def rfm_segmentation_grocery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grocery customers scored and segmented from the order feed as it is."""
    return reported(score_transactions(read_grocery_transactions(spark, data_dir)))


def rfm_segmentation_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription accounts scored and segmented from their plan charges as they are."""
    return reported(score_transactions(read_subscription_transactions(spark, data_dir)))


def subscription_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed monthly cohort retention of subscription accounts."""
    return cohorts.retention_matrix(cohorts.cohort_counts(read_subscription_transactions(spark, data_dir)))


def subscription_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's yearly subscription revenue explained against the year before."""
    return subscriptions.revenue_bridge(read_subscription_transactions(spark, data_dir))


def grocery_second_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and second distinct order days of every grocery customer."""
    return funnel.second_purchase(read_grocery_transactions(spark, data_dir))


DATASETS = ("retail", "grocery", "subscription")


def scored_by_dataset(spark: SparkSession, data_dir: str, datasets=DATASETS) -> DataFrame:
    """Scored customers of each data set, each scored on its own, with a ``dataset`` column."""
    parts = [
        score_transactions(dataset_transactions(spark, data_dir, name)).withColumn("dataset", F.lit(name))
        for name in datasets
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def segment_mix_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers and revenue spread over the ten segments in each data set."""
    return reports.segment_mix(scored_by_dataset(spark, data_dir), tuple(DATASETS))
