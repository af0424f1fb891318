"""Jobs over the web shop's retail export (``retail_lines``).

Each function takes a session and the folder holding the tables and returns
the job's result as a DataFrame; nothing is collected. All of them start from
the cleaned lines (see :mod:`tillsight.operators.cleaning`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import approx, baskets, cleaning, cohorts, forecast, funnel, history, outlook, reports, returns, segments
from tillsight.operators.metrics import as_reported_metrics, customer_metrics
from tillsight.operators.rfm import rank_customers, reported, score_transactions
from tillsight.sources.sinks import written_table
from tillsight.sources.tables import RETAIL_REQUIRED, read_retail_lines

CLEAN_OUTPUT = ("customer_id", "invoice", "invoice_date", "quantity", "price", "revenue",
                "stock_code", "description", "country", "extract_date")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned purchase lines with only the fields the analytics use."""
    raw = read_retail_lines(spark, data_dir, RETAIL_REQUIRED)
    return cleaning.clean_retail_lines(raw, passthrough=())


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored retail customers, spend kept exact for further reports."""
    return score_transactions(clean_lines(spark, data_dir))


def clean_retail_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write typed purchase lines, without returns, adjustments, guest and non-positive lines, as a new table.

    A bad line fails the job and nothing is committed.
    """
    clean = cleaning.clean_retail_lines(read_retail_lines(spark, data_dir)).select(*CLEAN_OUTPUT)
    return written_table(clean, "clean-retail-lines", out_path)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines removed by each cleaning rule in order, and the lines and revenue kept."""
    return cleaning.cleaning_audit(read_retail_lines(spark, data_dir))


def rfm_segmentation(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every retail customer, scored 1-5 on recency, frequency and monetary value, with a segment, as a new table."""
    return written_table(reported(scored_customers(spark, data_dir)), "scored-customers", out_path)


def customer_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: latest purchase, distinct invoices and total revenue."""
    return as_reported_metrics(customer_metrics(clean_lines(spark, data_dir)))


def global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three unique ranks behind the quintile scores."""
    ranked = rank_customers(customer_metrics(clean_lines(spark, data_dir)))
    return ranked.select("customer_id", "recency_rank", "frequency_rank", "monetary_rank")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, customers, first and last purchase day of the cleaned data."""
    return reports.dataset_summary(clean_lines(spark, data_dir))


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`dataset_summary`, with an estimated distinct customer count."""
    return reports.approx_dataset_summary(clean_lines(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: customers, means, revenue and shares."""
    return reports.segment_summary(scored_customers(spark, data_dir))


def segment_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer with where its segment drifts if neglected, how soon, and what to do."""
    return segments.segment_playbook(scored_customers(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue in the At Risk and Cannot Lose Them segments."""
    return reports.revenue_at_risk(scored_customers(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, total revenue, average order value, mean orders and mean recency."""
    tx = _written_lines(spark, data_dir)
    return reports.headline_kpis(tx, score_transactions(tx))


def rf_spend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spend for each recency-score and frequency-score pair."""
    return reports.rf_spend_matrix(scored_customers(spark, data_dir))


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in 40 equal-width bins of recency, frequency and monetary value."""
    return reports.metric_histograms(scored_customers(spark, data_dir))


def sample_customers(spark: SparkSession, data_dir: str, size: int = 2000, seed: int = 42) -> DataFrame:
    """A repeatable sample of scored customers for plotting recency against spend."""
    return reports.sample_customers(scored_customers(spark, data_dir), size=size, seed=seed)


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per first-purchase month and months since, untrimmed."""
    return cohorts.cohort_counts(clean_lines(spark, data_dir))


def approx_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort activity counts with sketch-based distinct counting."""
    return cohorts.approx_cohort_counts(clean_lines(spark, data_dir))


def cohort_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed monthly cohort retention matrix."""
    return cohorts.retention_matrix(cohorts.cohort_counts(clean_lines(spark, data_dir)))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean retention across cohorts per month since first purchase."""
    return cohorts.retention_curve(cohort_retention_report(spark, data_dir))


def retention_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-1 and month-3 retention and whether early retention is strong."""
    return cohorts.retention_highlights(retention_curve(spark, data_dir))


def second_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and second distinct purchase days per customer and the gap between them."""
    return funnel.second_purchase(clean_lines(spark, data_dir))


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion to a second purchase, median gap and share within 30 days."""
    return funnel.funnel_summary(second_purchase_funnel(spark, data_dir))


def approx_funnel_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted customers and an approximate median gap."""
    return funnel.approx_funnel_median(second_purchase_funnel(spark, data_dir))


def second_purchase_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps to the second purchase, up to a year, in 50 equal-width bins."""
    return funnel.second_purchase_histogram(second_purchase_funnel(spark, data_dir))


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-purchase conversion per segment."""
    tx = _written_lines(spark, data_dir)
    return funnel.funnel_by_segment(funnel.second_purchase(tx), score_transactions(tx))


def split_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers flagged as repeat buyers or single-purchase customers."""
    return funnel.split_repeat_buyers(second_purchase_funnel(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and segments from sampled cut points, for very many customers."""
    return approx.approx_rfm_scores(customer_metrics(clean_lines(spark, data_dir)))


def segment_migration_matrix(spark: SparkSession, data_dir: str, cutoff: str = "2022-03-01 00:00:00") -> DataFrame:
    """Customers moving between segments from a cut-off date to the end of the data."""
    return history.segment_migration(clean_lines(spark, data_dir), cutoff)


def segment_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sizes and revenue at every month-end, rescored on the data known then."""
    return history.segment_trend_monthly(_written_lines(spark, data_dir))


def segment_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by segment, with every customer in the segment they hold at the end of the data."""
    tx = _written_lines(spark, data_dir)
    return history.segment_revenue_trend(tx, score_transactions(tx))


def _written_lines(spark: SparkSession, data_dir: str, columns=("customer_id", "invoice", "invoice_date", "revenue")) -> DataFrame:
    """Cleaned lines written once, for jobs that read them several times."""
    raw = read_retail_lines(spark, data_dir, (*RETAIL_REQUIRED, *[c for c in columns if c == "stock_code"]))
    clean = cleaning.clean_retail_lines(raw, passthrough=[c for c in columns if c == "stock_code"])
    return written_table(clean.select(*columns), "purchase-lines")


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected spend of every customer over the next year."""
    return outlook.customer_lifetime_value(_written_lines(spark, data_dir))


def repurchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every customer is to buy again within 90 days, with a test on the last 90 days."""
    return forecast.repurchase_forecast(_written_lines(spark, data_dir, ("customer_id", "invoice_date")))


def segment_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many neglected customers moved to the segment that the playbook predicts, in time."""
    return outlook.segment_drift_check(_written_lines(spark, data_dir))


def win_back_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lapsed valuable customers: whom to contact first, by when, and what they bought last."""
    tx = _written_lines(spark, data_dir, ("customer_id", "invoice", "invoice_date", "revenue", "stock_code"))
    return outlook.win_back_list(tx, written_table(score_transactions(tx), "scored-customers"))


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's segments as dated periods, rescored at each month-end."""
    return history.customer_segment_history(_written_lines(spark, data_dir))


def trace_returns(spark: SparkSession, data_dir: str, unread_path: str | None = None) -> DataFrame:
    """Every return with the purchase that it takes back; return lines that can't be read go to a table of their own."""
    found, unread = returns.return_lines(read_retail_lines(spark, data_dir))
    written_table(unread, "unread-returns", unread_path)
    tx = cleaning.clean_retail_lines(read_retail_lines(spark, data_dir, (*RETAIL_REQUIRED, "stock_code")), passthrough=("stock_code",))
    return returns.trace_returns(found, tx)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the five most often bought with it beyond chance."""
    return baskets.bought_together(
        cleaning.clean_retail_lines(read_retail_lines(spark, data_dir, (*RETAIL_REQUIRED, "stock_code")), passthrough=("stock_code",)))


def union_extracts(*extracts: DataFrame) -> DataFrame:
    """Append raw extracts with differently spelled headers into one raw table."""
    return cleaning.union_extracts(*extracts)
