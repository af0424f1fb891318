"""Yearly revenue against the year before, worked out by hand."""

import re
from datetime import date

from tillsight.operators.subscriptions import revenue_bridge


def charges(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, at string, amount int").selectExpr(
        "customer_id", "cast(at as timestamp_ntz) invoice_date", "cast(amount as decimal(28,10)) revenue")


def test_accounts_come_grow_shrink_and_leave(spark):
    tx = charges(spark, [
        ("a", "2020-01-15 00:00:00", 10), ("a", "2021-01-01 00:00:00", 15), ("a", "2021-01-31 00:00:00", 1),
        ("b", "2020-02-01 00:00:00", 7), ("b", "2022-03-01 00:00:00", 9),
        ("c", "2020-12-01 00:00:00", 4), ("c", "2021-12-01 00:00:00", 3), ("d", "2021-05-01 00:00:00", None), (None, "2021-06-01 00:00:00", 2),
        ("e", None, 5)])
    found = {r.month: tuple(r)[1:7] for r in revenue_bridge(tx).collect()}
    # previous, new, expansion, contraction, lost, current
    assert found == {
        date(2021, 12, 1): (21.0, 2.0, 6.0, 1.0, 7.0, 21.0),
        date(2022, 1, 1): (27.0 - 10.0 + 10.0 - 6.0 + 6.0 - 0.0, 2.0, 0.0, 1.0, 23.0, 5.0),
        date(2022, 2, 1): (20.0, 2.0, 0.0, 1.0, 16.0, 5.0),
        date(2022, 3, 1): (20.0, 11.0, 0.0, 1.0, 16.0, 14.0)}


def test_accounts_are_not_folded_for_every_month(spark):
    plan = revenue_bridge(charges(spark, [("a", "2020-01-15 00:00:00", 10)]))._jdf.queryExecution().executedPlan().toString()
    assert "month#" in plan
    assert not re.search(r"HashAggregate\(keys=\[month#\d+, customer_id", plan)
