"""Publishing dashboard tables together, and the lists written for uploads."""

import csv
import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest

from tillsight.plans import dashboard, retail, uploads

# Made-up purchases: customer, invoice, time, revenue.
LINES = [(str(c), f"{c}-{n}", datetime(2023, 1 + n, c), Decimal(10 * c + n)) for c in range(1, 9) for n in range(c % 4 + 1)]
SCHEMA = "customer_id string, invoice string, invoice_date timestamp_ntz, revenue decimal(38,8)"


def test_nothing_is_published_without_lines(spark):
    out = tempfile.mkdtemp(prefix="dashboard-")
    shop, none = spark.createDataFrame(LINES, SCHEMA), spark.createDataFrame([], SCHEMA)
    log = dashboard.publish(spark, {"shop": shop}, out)
    before = log.committed()
    with pytest.raises(dashboard.NoLines):
        dashboard.publish(spark, {"shop": shop.limit(3), "closed": none}, out)
    assert log.committed() == before  # the tables of the stopped run stay unread
    [row] = log.read_last("headline", dashboard.HEADLINE_SCHEMA).collect()
    assert (row.dataset, row.transactions, row.customers, row.total_revenue) == ("shop", len(LINES), 8, float(sum(r[3] for r in LINES)))
    assert row.conversion_pct == 100 * 6 / 8
    assert sorted(os.listdir(f"{log.last()[1]}/shop")) == sorted([
        "rfm_segmentation", "segment_summary", "rf_spend_matrix", "metric_histograms", "cohort_retention_report",
        "retention_curve", "second_purchase_funnel", "second_purchase_histogram", "funnel_by_segment"])


def test_segment_history_has_no_gaps(spark, small_dir):
    history = retail.customer_segment_history(spark, small_dir).collect()
    periods = {}
    for r in history:
        periods.setdefault(r.customer_id, []).append(r)
    for rows in periods.values():
        rows.sort(key=lambda r: r.valid_from)
        assert all(a.valid_to == b.valid_from and a.segment != b.segment for a, b in zip(rows, rows[1:]))
        assert rows[-1].valid_to is None
    assert {c: rows[-1].segment for c, rows in periods.items()} == {
        r.customer_id: r.segment for r in retail.rfm_segmentation(spark, small_dir).collect()}
    for month in retail.segment_trend_monthly(spark, small_dir).collect():
        then = month.month.replace(year=month.month.year + month.month.month // 12, month=month.month.month % 12 + 1)
        valid = [r for r in history if r.segment == month.segment and r.valid_from <= then and (r.valid_to is None or then < r.valid_to)]
        assert len(valid) == month.customers


def test_every_upload_gets_its_lists(spark, small_dir):
    out = tempfile.mkdtemp(prefix="lists-")
    found = {}
    for r in uploads.upload_targeting_run(spark, small_dir, out).collect():
        found.setdefault(r.path, []).append(r)
    assert any(p.lower().endswith(".xlsx") for p in found) and any(p.lower().endswith(".csv") for p in found)
    for path, rows in found.items():
        rows.sort(key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.total_spend >= b.total_spend for a, b in zip(rows, rows[1:]))
        for name, header, chosen in (
                ("customers.csv", "Customer ID,Segment,Days Since Last Order,Orders,Total Spend (£),R,F,M,RFM", rows),
                ("rfm_targeting_champions_at_risk_cannot_lose_them.csv", "Customer ID,Segment,Days Since Last Purchase,"
                 "Number of Orders,Total Spend (£),R Score,F Score,M Score,RFM Score", [r for r in rows if r.exported])):
            with open(os.path.join(out, path.lstrip("/"), name), encoding="utf-8") as file:
                lines = list(csv.reader(file))
            assert ",".join(lines[0]) == header
            assert [(x[0], x[1], float(x[4])) for x in lines[1:]] == [(r.customer_id, r.segment, r.total_spend) for r in chosen]
