"""Reports, histories and approximate variants against brute-force versions on small populations."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.operators import approx, cohorts, history, reports
from tillsight.operators.metrics import customer_metrics
from tillsight.operators.rfm import score_transactions


def lines(spark, n_customers=60, seed=3):
    import random

    rnd = random.Random(seed)
    rows = []
    for c in range(n_customers):
        for k in range(rnd.randint(1, 6)):
            when = datetime(2022, rnd.randint(1, 12), rnd.randint(1, 28), rnd.randint(0, 23))
            inv = None if rnd.random() < 0.05 else f"{c}-{k}"
            rows.append((str(c), inv, when, Decimal(rnd.randint(1, 500)) / 4))
        if c % 7 == 0:
            rows.append(rows[-1])  # an exact repeat
    return spark.createDataFrame(rows, "customer_id string, invoice string, invoice_date timestamp_ntz, "
                                       "revenue decimal(38,8)")


@pytest.fixture(scope="module")
def tx(spark):
    return lines(spark)


@pytest.fixture(scope="module")
def scored(tx):
    return score_transactions(tx)


def test_histogram_laws(scored):
    hist = reports.metric_histograms(scored).collect()
    n = scored.count()
    for metric in ("recency", "frequency", "monetary"):
        mine = [r for r in hist if r.metric == metric]
        assert sum(r.customers for r in mine) == n
        assert all(0 <= r.bin <= 39 and r.lower <= r.upper for r in mine)


def test_sample_is_repeatable_and_sized(scored):
    a = sorted(r.customer_id for r in reports.sample_customers(scored, size=25, seed=5).collect())
    b = sorted(r.customer_id for r in reports.sample_customers(scored, size=25, seed=5).collect())
    c = sorted(r.customer_id for r in reports.sample_customers(scored, size=25, seed=6).collect())
    assert a == b and len(set(a)) == 25 and a != c
    assert reports.sample_customers(scored, size=10_000).count() == scored.count()


def test_segment_summary_adds_up(scored):
    rows = reports.segment_summary(scored).collect()
    assert sum(r.customers for r in rows) == scored.count()
    total = float(scored.agg(F.sum("monetary")).first()[0])
    assert sum(r.total_revenue for r in rows) == pytest.approx(total)


def test_rf_matrix_has_all_pairs(scored):
    rows = reports.rf_spend_matrix(scored).collect()
    assert len(rows) == 25 and sum(r.customers for r in rows) == scored.count()


def test_migration_against_brute_force(tx):
    cutoff = "2022-07-01 00:00:00"
    got = {(r.from_segment, r.to_segment): r.customers for r in history.segment_migration(tx, cutoff).collect()}
    early = {r.customer_id: r.segment for r in score_transactions(
        tx.filter(F.col("invoice_date") < F.lit(cutoff).cast("timestamp_ntz"))).collect()}
    late = {r.customer_id: r.segment for r in score_transactions(tx).collect()}
    want = {}
    for cid, seg in late.items():
        key = (early.get(cid), seg)
        want[key] = want.get(key, 0) + 1
    assert got == want


def test_monthly_trend_against_brute_force(spark, tx):
    got = {(str(r.month), r.segment): (r.customers, r.revenue)
           for r in history.segment_trend_monthly(tx).collect()}
    want = {}
    for m in range(1, 13):
        end = datetime(2022 + m // 12, m % 12 + 1, 1)
        for r in reports.segment_summary(score_transactions(tx.filter(F.col("invoice_date") < F.lit(end)))) \
                .collect():
            want[(f"2022-{m:02d}-01", r.segment)] = (r.customers, r.total_revenue)
    assert got.keys() == want.keys()
    for key, (n, rev) in want.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(rev)


def test_approx_scores_exact_when_sample_covers_all(tx, scored):
    got = {r.customer_id: (r.r_score, r.f_score, r.m_score, r.segment)
           for r in approx.approx_rfm_scores(customer_metrics(tx)).collect()}
    want = {r.customer_id: (r.r_score, r.f_score, r.m_score, r.segment) for r in scored.collect()}
    assert got == want


def test_approx_scores_within_bound(spark):
    n = 20_000
    metrics = spark.range(n).select(
        F.col("id").cast("string").alias("customer_id"),
        F.lit(datetime(2023, 1, 1)).cast("timestamp_ntz").alias("last_purchase"),
        (F.col("id") % 13).alias("frequency"),
        (F.col("id") * 7919 % 1000).cast("decimal(38,8)").alias("monetary"),
    )
    got = {r.customer_id: r.f_score for r in approx.approx_rfm_scores(metrics, sample_size=5_000).collect()}
    # exact frequency ranks, by (frequency, id) in binary string order
    ordered = sorted(((int(c) % 13, c) for c in got), key=lambda t: (t[0], t[1]))
    rank = {c: i + 1 for i, (_, c) in enumerate(ordered)}
    cuts = [1 + j * (n - 1) / 5 for j in range(1, 5)]
    for cid, score in got.items():
        k = rank[cid]
        true = max(1, -(-5 * (k - 1) // (n - 1)))
        if score != true:
            assert abs(score - true) == 1 and min(abs(k - c) for c in cuts) <= 0.01 * n
    assert len(got) == n


def test_retention_highlights_read_positions(spark):
    curve = spark.createDataFrame([(0, 100.0, 4), (1, 40.0, 3), (3, 20.0, 2)],
                                  "cohort_index int, retention_pct double, cohorts long")
    row = cohorts.retention_highlights(curve).first()
    assert (row.month1_index, row.month1_pct, row.month3_index, row.month3_pct, row.strong) == (1, 40.0, None, 0.0,
                                                                                                  True)
    assert cohorts.retention_highlights(curve.limit(1)).count() == 0
