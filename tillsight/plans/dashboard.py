"""Refreshing every table behind the dashboard, for all data sets, in one run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import cohorts, funnel, reports
from tillsight.operators.rfm import reported, score_transactions
from tillsight.plans.datasets import DATASETS, dataset_transactions
from tillsight.session import checkpoint_dir
from tillsight.sources.sinks import written_table
from tillsight.streaming.store import BatchLog

HEADLINE_SCHEMA = ("dataset string, transactions bigint, customers bigint, total_revenue double, avg_order_value double, "
                   "at_risk_revenue double, conversion_pct double, month1_pct double")


class NoLines(RuntimeError):
    """Raised when a data set has no purchase line; nothing is published then."""


def dashboard_tables(tx: DataFrame, scored: DataFrame) -> dict[str, DataFrame]:
    """The report tables of one data set, by name."""
    days = written_table(funnel.second_purchase(tx), "second-purchases")
    matrix = written_table(cohorts.retention_matrix(cohorts.cohort_counts(tx)), "retention")
    return {
        "rfm_segmentation": reported(scored),
        "segment_summary": reports.segment_summary(scored),
        "rf_spend_matrix": reports.rf_spend_matrix(scored),
        "metric_histograms": reports.metric_histograms(scored),
        "cohort_retention_report": matrix,
        "retention_curve": cohorts.retention_curve(matrix),
        "second_purchase_funnel": days,
        "second_purchase_histogram": funnel.second_purchase_histogram(days),
        "funnel_by_segment": funnel.funnel_by_segment(days, scored),
    }


def headline(tx: DataFrame, scored: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row of headline figures; each part is a single row, the last one possibly missing."""
    return (
        reports.dataset_summary(tx).select("transactions", "customers")
        .crossJoin(reports.headline_kpis(tx, scored).select("total_revenue", "avg_order_value"))
        .crossJoin(reports.revenue_at_risk(scored).select("at_risk_revenue"))
        .crossJoin(funnel.funnel_summary(tables["second_purchase_funnel"]).select("conversion_pct"))
        .join(cohorts.retention_highlights(tables["retention_curve"]).select("month1_pct"), F.lit(True), "left")
    )


def publish(spark: SparkSession, lines: dict[str, DataFrame], out_dir: str) -> BatchLog:
    """Write ``<data set>/<table>`` for every data set in ``lines`` as one new version under ``out_dir``.

    The version counts once its commit marker stands, which comes last: readers see either all of its tables or the version
    before. A data set without lines fails the run before that.
    """
    log = BatchLog(spark, out_dir)

    def write(folder: str) -> None:
        for name, tx in lines.items():
            tx = written_table(tx.select("customer_id", "invoice", "invoice_date", "revenue"), "dashboard-lines")
            if tx.isEmpty():
                raise NoLines(name)
            scored = written_table(score_transactions(tx), "dashboard-customers")
            tables = dashboard_tables(tx, scored)
            for table, rows in tables.items():
                rows.write.parquet(f"{folder}/{name}/{table}")
            headline(tx, scored, tables).withColumn("dataset", F.lit(name)).write.mode("append").parquet(f"{folder}/headline")

    last = log.last()
    log.run_once(0 if last is None else last[0] + 1, write)
    return log


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish all report tables of the retail, grocery and subscription data; returns each data set's headline figures.

    Without ``out_dir`` they go to a new folder under the session's shared checkpoint folder.
    """
    out_dir = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/dashboard-{uuid.uuid4().hex}"
    log = publish(spark, {name: dataset_transactions(spark, data_dir, name) for name in DATASETS}, out_dir)
    return log.read_last("headline", HEADLINE_SCHEMA)
