"""Repurchase forecast: a case worked out by hand, and how well it does on the last 90 days of the shop's data."""

import os
from datetime import datetime, timedelta

import pytest

from tillsight.operators.forecast import repurchase_forecast
from tillsight.plans import retail

LAST = datetime(2023, 12, 31)
END = LAST + timedelta(days=1)


def bought(spark, rows):
    return spark.createDataFrame([(c, END - timedelta(days=ago)) for c, ago in rows], "customer_id string, invoice_date timestamp_ntz")


def test_rates_are_learned_from_ended_periods_only(spark):
    # 1 buys in every period; 2 bought once, 200 days before the end; 3 is new.
    tx = bought(spark, [("1", 1), ("1", 91), ("1", 181), ("2", 200), ("3", 5)])
    found = {(r.as_of, r.customer_id): (r.probability, r.bought_again) for r in repurchase_forecast(tx).collect()}
    earlier = END - timedelta(days=90)
    # Before the earlier time, 180 days before the end, 1 and 2 were known, and only 1 bought again.
    # 1 had been silent for less than a day and 2 for 19 days; both had one purchase day.
    # 1 was silent for less than a day again, now with two purchase days: only the rate by silence is known.
    assert found[earlier, "1"] == (pytest.approx((1 + 10 * 0.5) / 11), True)
    # 2 was silent for 109 days, longer than anybody before.
    assert found[earlier, "2"] == (pytest.approx((0 + 10 * (0 + 10 * 0.5) / 11) / 11), False)
    assert {c for at, c in found if at == earlier} == {"1", "2"}
    assert {c: again for (at, c), (_, again) in found.items() if at == END} == {"1": None, "2": None, "3": None}
    assert all(0 < p < 1 for p, _ in found.values())


def test_without_an_ended_period_nothing_is_known(spark):
    rows = repurchase_forecast(bought(spark, [("1", 1), ("1", 90), ("2", 30)])).collect()
    assert {(r.as_of, r.customer_id, r.probability) for r in rows} == {(END, "1", None), (END, "2", None)}
    assert repurchase_forecast(bought(spark, [("1", 1)]).where("false")).count() == 0


def test_the_forecast_tells_buyers_from_others(spark, data_root):
    rows = [r for r in retail.repurchase_forecast(spark, os.path.join(data_root, "sf0.01")).collect() if r.bought_again is not None]
    buyers, others = ([r.probability for r in rows if r.bought_again is again] for again in (True, False))
    pairs = sum((b > o) + (b == o) / 2 for b in buyers for o in others)
    assert pairs >= 0.85 * len(buyers) * len(others)
    share = len(buyers) / len(rows)
    error = sum((r.probability - r.bought_again) ** 2 for r in rows) / len(rows)
    assert error <= 0.75 * share * (1 - share)
