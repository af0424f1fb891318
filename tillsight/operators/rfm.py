"""RFM scoring: recency, frequency and monetary scores 1..5 and segments.

For each data set (the whole table, or each group such as one uploaded file or
one month-end cut-off):

* snapshot = latest purchase time in the data set plus one day;
* recency = whole 24-hour periods from the customer's last purchase to it;
* the n customers are ranked three times: recency descending, frequency and
  monetary ascending, ties by customer id in binary string order;
* each rank k becomes a score by :func:`~tillsight.operators.ranking.quintile_score`,
  so 5 is always best;
* the segment is the first rule of :data:`~tillsight.operators.segments.SEGMENT_RULES`
  the scores satisfy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import elapsed_days
from tillsight.operators.metrics import customer_metrics
from tillsight.operators.ranking import add_rank, quintile_score
from tillsight.operators.segments import segment_of
from tillsight.sources.sinks import written_table

SCORED_COLUMNS = ("customer_id", "last_purchase", "recency", "frequency", "monetary", "r_score", "f_score",
                  "m_score", "rfm_score", "rfm_numeric", "segment")


# Each rank's measure, ascending; ties go by customer id.
RANKED_BY = {"recency_rank": "-recency", "frequency_rank": "frequency", "monetary_rank": "monetary"}


def with_recency(metrics: DataFrame, group_cols=()) -> DataFrame:
    """Attach ``n_customers`` and ``recency`` per data set.

    Without groups, both come from one small aggregate and enter the plan as literals. With groups, a table of one row per
    data set is joined.
    """
    stats = metrics.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_customers"), F.max("last_purchase").alias("_latest"))
    if group_cols:
        joined = metrics.join(written_table(stats, "data-set-sizes"), list(group_cols))
    else:
        row = stats.first()
        latest = F.lit(row._latest.isoformat(sep=" ") if row._latest else None).cast("timestamp_ntz")
        joined = metrics.withColumn("n_customers", F.lit(row.n_customers).cast("bigint")).withColumn("_latest", latest)
    snapshot = F.col("_latest") + F.expr("INTERVAL 1 DAY")
    return joined.withColumn("recency", elapsed_days(F.col("last_purchase"), snapshot).cast("bigint")).drop("_latest")


def rank_customers(metrics: DataFrame, group_cols=()) -> DataFrame:
    """Metrics with recency, n_customers and the three unique ranks.

    The metrics are written first, so that the purchase lines are scanned once. Every customer then stands in three rows,
    one per measure, which a single pass ranks; only one of them carries the customer's other columns.
    """
    table = with_recency(written_table(metrics, "customer-metrics"), group_cols)
    carried = [c for c in table.columns if c not in (*group_cols, "customer_id")]
    rows = [F.struct(F.lit(rank).alias("_rank"), F.expr(measure).cast("decimal(38,10)").alias("_measure"),
                     *[(F.col(c) if i == 0 else F.lit(None).cast(table.schema[c].dataType)).alias(c) for c in carried])
            for i, (rank, measure) in enumerate(RANKED_BY.items())]
    stacked = table.select(*group_cols, "customer_id", F.inline(F.array(*rows)))
    ranked = add_rank(stacked, [F.col("_measure").asc(), F.col("customer_id").asc()], "_place", [*group_cols, "_rank"])
    return ranked.groupBy(*group_cols, "customer_id").agg(
        *[F.max(c).alias(c) for c in carried],
        *[F.max(F.when(F.col("_rank") == rank, F.col("_place"))).alias(rank) for rank in RANKED_BY])


def score_ranked(ranked: DataFrame, group_cols=()) -> DataFrame:
    """Scores, code, score sum and segment from the three ranks."""
    r = quintile_score("recency_rank", "n_customers")
    f = quintile_score("frequency_rank", "n_customers")
    m = quintile_score("monetary_rank", "n_customers")
    scored = ranked.select(
        *group_cols, "customer_id", "last_purchase", "recency",
        F.col("frequency").cast("bigint").alias("frequency"), "monetary",
        r.alias("r_score"), f.alias("f_score"), m.alias("m_score"),
    )
    return scored.select(
        "*",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm_score"),
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).alias("rfm_numeric"),
        segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment"),
    )


def score_customers(metrics: DataFrame, group_cols=()) -> DataFrame:
    """Scored customers from per-customer metrics; spend stays an exact decimal."""
    return score_ranked(rank_customers(metrics, group_cols), group_cols)


def score_transactions(tx: DataFrame, group_cols=()) -> DataFrame:
    """Scored customers straight from purchase lines."""
    return score_customers(customer_metrics(tx, group_cols), group_cols)


def reported(scored: DataFrame, group_cols=()) -> DataFrame:
    """The scored customer table as published: spend as a double."""
    return scored.select(
        *group_cols,
        *[F.col(c).cast("double").alias(c) if c == "monetary" else F.col(c) for c in SCORED_COLUMNS],
    )
