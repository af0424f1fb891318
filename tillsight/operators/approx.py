"""RFM scores from approximate cut points, for very many customers.

An exact score needs each customer's exact rank. A score only changes where a
rank crosses one of four cut ranks c_j = 1 + floor(j(n - 1)/5), so it is
enough to know the sort key found at each cut: score = 1 + the number of cut
keys strictly below the customer's key.

Here the cut keys come from a uniform Bernoulli sample of about
``sample_size`` keys (the whole table when it is smaller), taken with one scan
and sorted on the driver. The key is (metric, customer id), so heavy ties in a
metric are still split by id, as in the exact scores. With s sampled keys the
rank error of a cut is about n / (2·sqrt(s)); the default keeps it far inside
1% of n. Scoring is then a projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.rfm import with_recency
from tillsight.operators.segments import segment_of
from tillsight.session import checkpoint_dir

DEFAULT_SAMPLE = 200_000

# (metric, ascending): recency ranks descending, so that 5 is always best.
_METRICS = (("recency", False), ("frequency", True), ("monetary", True))


def _beyond(metric: str, ascending: bool, cut) -> Column:
    """True where the row's (metric, customer id) key sorts after the cut key."""
    value, cid = cut
    m, c = F.col(metric), F.col("customer_id")
    past = (m > F.lit(value)) if ascending else (m < F.lit(value))
    return past | ((m == F.lit(value)) & (c > F.lit(cid)))


def sample_cut_keys(table: DataFrame, metric: str, ascending: bool, n: int, sample_size: int, seed: int):
    """The sampled keys at the four cut positions, in rank order."""
    fraction = min(1.0, sample_size / max(1, n))
    rows = table.select(metric, "customer_id")
    if fraction < 1.0:
        rows = rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    keys = [(r[0], r[1]) for r in rows.collect()]
    keys.sort(key=lambda kv: kv[1])
    keys.sort(key=lambda kv: kv[0], reverse=not ascending)
    s = len(keys)
    if s < 2:
        return []
    return [keys[(j * (s - 1)) // 5] for j in range(1, 5)]


def approx_rfm_scores(metrics: DataFrame, sample_size: int = DEFAULT_SAMPLE, seed: int = 7) -> DataFrame:
    """customer_id, r_score, f_score, m_score and segment from sampled cut keys."""
    checkpoint_dir(metrics.sparkSession)
    table = with_recency(metrics.checkpoint(eager=True))
    n = table.count()
    scores = {}
    for metric, ascending in _METRICS:
        cuts = sample_cut_keys(table, metric, ascending, n, sample_size, seed)
        score = F.lit(1)
        for cut in cuts:
            score = score + F.when(_beyond(metric, ascending, cut), F.lit(1)).otherwise(F.lit(0))
        scores[metric] = score.cast("int")
    r, f, m = scores["recency"], scores["frequency"], scores["monetary"]
    return table.select(
        "customer_id", r.alias("r_score"), f.alias("f_score"), m.alias("m_score"),
    ).withColumn("segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))
