"""One customer holding a third of all lines: metrics, cohorts and the funnel against pandas."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd

from tillsight.operators import cohorts, funnel
from tillsight.operators.metrics import customer_metrics


def test_hot_customer(spark):
    rnd = random.Random(11)
    rows = []
    start = datetime(2022, 1, 1)
    for i in range(3000):
        cid = "HOT" if i % 3 == 0 else str(rnd.randint(1, 200))
        when = start + timedelta(minutes=rnd.randint(0, 60 * 24 * 500))
        inv = None if rnd.random() < 0.02 else f"I{rnd.randint(1, 800)}"
        rows.append((cid, inv, when, Decimal(rnd.randint(1, 9999)) / 100))
    tx = spark.createDataFrame(rows, "customer_id string, invoice string, invoice_date timestamp_ntz, "
                                     "revenue decimal(38,8)").repartition(6)
    pdf = pd.DataFrame(rows, columns=["customer_id", "invoice", "invoice_date", "revenue"])

    got = {r.customer_id: (r.last_purchase, r.frequency, r.monetary) for r in customer_metrics(tx).collect()}
    want = pdf.groupby("customer_id").agg(last_seen=("invoice_date", "max"), freq=("invoice", "nunique"),
                                          spend=("revenue", "sum"))
    assert got == {c: (r.last_seen.to_pydatetime(), r.freq, r.spend) for c, r in want.iterrows()}

    pdf["month"] = pdf.invoice_date.dt.to_period("M")
    pdf["cohort"] = pdf.groupby("customer_id").month.transform("min")
    pdf["offset"] = (pdf.month - pdf.cohort).apply(lambda d: d.n)
    want_cells = pdf.groupby(["cohort", "offset"]).customer_id.nunique()
    got_cells = {(str(r.cohort_month)[:7], r.cohort_index): r.customers for r in cohorts.cohort_counts(tx).collect()}
    assert got_cells == {(str(c), i): n for (c, i), n in want_cells.items()}

    days = pdf.assign(day=pdf.invoice_date.dt.date).groupby("customer_id").day.apply(lambda s: sorted(set(s))[:2])
    got_days = {r.customer_id: (r.first_date, r.second_date) for r in funnel.second_purchase(tx).collect()}
    assert got_days == {c: (d[0], d[1] if len(d) > 1 else None) for c, d in days.items()}
