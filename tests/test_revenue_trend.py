"""Monthly revenue by final segment, worked out by hand."""

from datetime import date

from tillsight.operators.history import segment_revenue_trend


def test_customers_keep_their_final_segment_in_all_months(spark):
    tx = spark.createDataFrame(
        [("1", "2023-01-31 23:59:00", 2), ("1", "2023-02-01 00:00:00", 3), ("2", "2023-01-05 10:00:00", 5), ("3", "2023-01-05 10:00:00", 7)],
        "customer_id string, at string, amount int",
    ).selectExpr("customer_id", "cast(at as timestamp_ntz) invoice_date", "cast(amount as decimal(38,8)) revenue")
    scored = spark.createDataFrame([("1", "Champions"), ("2", "Champions"), ("3", "Lost")], "customer_id string, segment string")
    found = {(r.month, r.segment): r.revenue for r in segment_revenue_trend(tx, scored).collect()}
    assert found == {(date(2023, 1, 1), "Champions"): 7.0, (date(2023, 2, 1), "Champions"): 3.0, (date(2023, 1, 1), "Lost"): 7.0}
