"""What listed customers bought after an export, worked out by hand."""

from datetime import datetime

from tillsight.operators.campaigns import _standings, campaign_results


def purchases(spark, rows):
    return spark.createDataFrame(rows, "dataset string, customer_id string, invoice string, at string, amount int").selectExpr(
        "dataset", "customer_id", "invoice", "cast(at as timestamp_ntz) invoice_date", "cast(amount as decimal(38,10)) revenue")


def exports(spark, rows):
    return spark.createDataFrame(
        [(i, name, at, "export", segments) for i, name, at, segments in rows],
        "request_id long, dataset string, at string, request_kind string, segments array<string>",
    ).selectExpr("request_id", "dataset", "cast(at as timestamp_ntz) requested_at", "request_kind", "segments")


def results(requests, tx):
    return {(r.request_id, r.segment): (r.listed, r.bought, r.revenue, r.bought_pct) for r in campaign_results(requests, tx).collect()}


def test_purchases_count_from_the_request_until_thirty_days_later(spark):
    # One customer alone scores 1-1-1, which is Lost.
    tx = purchases(spark, [
        ("shop", "1", "a", "2023-01-01 00:00:00", 5),
        ("shop", "1", "b", "2023-02-01 00:00:00", 7), ("shop", "1", "b", "2023-02-01 00:00:00", 7),
        ("shop", "1", None, "2023-03-02 23:59:59", 11), ("shop", "1", "c", "2023-03-03 00:00:00", 13)])
    requests = exports(spark, [
        (1, "shop", "2023-02-01 00:00:00", ["Lost", "Champions", "Lost"]),
        (2, "shop", "2023-02-01 00:00:01", ["Lost"]),
        (3, "shop", "2022-12-01 00:00:00", ["Lost"]),
        (4, "shop", "2024-01-01 00:00:00", ["Lost"]),
        (5, "shop", "2024-01-02 00:00:00", []),
        (6, "none", "2023-02-01 00:00:00", ["Lost"])])
    assert results(requests, tx) == {
        (1, "Lost"): (1, 1, 25.0, 100.0), (1, "Champions"): (0, 0, 0.0, None),
        (2, "Lost"): (1, None, None, None),  # the data ends a second too early
        (3, "Lost"): (0, 0, 0.0, None),  # nobody had bought yet
        (4, "Lost"): (1, None, None, None), (6, "Lost"): (0, None, None, None)}


def test_windows_that_overlap_each_count_their_purchases(spark):
    tx = purchases(spark, [("shop", "1", "a", "2023-01-01 00:00:00", 1), ("shop", "1", "b", "2023-01-20 00:00:00", 2),
                           ("shop", "1", "c", "2023-02-05 00:00:00", 4), ("shop", "2", "d", "2023-06-01 00:00:00", 8)])
    requests = exports(spark, [(1, "shop", "2023-01-10 00:00:00", ["Lost"]), (2, "shop", "2023-01-15 00:00:00", ["Lost"]),
                               (3, "shop", "2023-02-01 00:00:00", ["Lost"]), (4, "shop", "2023-03-01 00:00:00", ["Lost"])])
    assert results(requests, tx) == {(1, "Lost"): (1, 1, 6.0, 100.0), (2, "Lost"): (1, 1, 6.0, 100.0),
                                     (3, "Lost"): (1, 1, 4.0, 100.0), (4, "Lost"): (1, 0, 0.0, 0.0)}


def test_customers_are_not_repeated_for_every_moment(spark):
    # Bought before the 2nd moment, whose window was closed for the 1st, and again before the 51st.
    activity = spark.createDataFrame(
        [("shop", "1", 1, 1, datetime(2023, 1, 1), 3, 1), ("shop", "1", 50, 48, datetime(2023, 9, 1), 4, 2)],
        "dataset string, customer_id string, past int, closed int, last_purchase timestamp_ntz, spend int, invoices long")
    assert sorted((r.nth, r.until, r.frequency, r.monetary, r.spend) for r in _standings(activity).collect() if r.until) == [
        (2, 49, 1, 3, None), (49, 51, 1, 3, 4)]
    assert [(r.nth, r.frequency, r.monetary, r.spend) for r in _standings(activity).where("until is null").collect()] == [(51, 3, 7, None)]
