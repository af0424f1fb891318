"""RFM scoring on hand-built populations: scores, segments and both ranking paths."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.operators.metrics import customer_metrics
from tillsight.operators.ranking import add_rank, quintile_score
from tillsight.operators.rfm import rank_customers, score_transactions
from tillsight.operators.segments import SEGMENTS, segment_of

SEVEN = [
    ("1", "1001", "2023-01-31 10:00:00", 2, 50), ("1", "1001", "2023-01-31 10:00:00", 1, 20),
    ("1", "1002", "2023-02-01 09:00:00", 1, 300), ("1", "1003", "2023-04-10 12:00:00", 4, 25),
    ("1", "1004", "2024-03-01 12:00:00", 10, 48), ("2", "1005", "2023-01-10 08:00:00", 5, 100),
    ("2", "1006", "2023-02-09 08:00:00", 1, 200), ("2", "1007", "2023-02-20 08:00:00", 1, 100),
    ("3", "1008", "2023-01-15 09:00:00", 1, 40), ("3", "1009", "2024-02-20 09:00:00", 1, 60),
    ("4", "1010", "2023-02-05 10:00:00", 3, 50), ("4", "1011", "2023-03-08 10:00:00", 1, 50),
    ("5", "1012", "2023-06-01 09:00:00", 1, 30), ("5", "1013", "2023-06-01 17:00:00", 1, 45),
    ("9", "1014", "2024-02-29 18:00:00", 1, 10), ("10", "1015", "2023-06-20 11:00:00", 1, 10),
]


def lines(spark, rows):
    data = [(c, i, datetime.fromisoformat(t), Decimal(q) * Decimal(p)) for c, i, t, q, p in rows]
    return spark.createDataFrame(data, "customer_id string, invoice string, invoice_date timestamp_ntz, "
                                       "revenue decimal(38,8)")


@pytest.fixture(scope="module")
def seven(spark):
    return lines(spark, SEVEN)


def test_seven_customers(spark, seven):
    got = {r.customer_id: r for r in score_transactions(seven).collect()}
    expected = {
        "1": (1, 4, 1000, "555", "Champions"),
        "2": (376, 3, 800, "155", "Cannot Lose Them"),
        "4": (360, 2, 200, "134", "At Risk"),
        "3": (11, 2, 100, "423", "New Customers"),
        "5": (274, 2, 75, "242", "At Risk"),
        "10": (256, 1, 10, "311", "Promising"),
        "9": (1, 1, 10, "511", "New Customers"),
    }
    assert set(got) == set(expected)
    for cid, (rec, freq, spend, code, seg) in expected.items():
        r = got[cid]
        assert (r.recency, r.frequency, float(r.monetary), r.rfm_score, r.segment) == (rec, freq, spend, code, seg)


@pytest.mark.parametrize("n,expected", [
    (2, [1, 5]), (3, [1, 3, 5]), (4, [1, 2, 4, 5]), (5, [1, 2, 3, 4, 5]),
    (7, [1, 1, 2, 3, 4, 5, 5]), (12, [1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 5]), (1, [1]),
])
def test_score_formula(spark, n, expected):
    df = spark.range(1, n + 1).select(F.col("id").alias("k"), F.lit(n).cast("bigint").alias("n"))
    got = [r.s for r in df.select("k", quintile_score("k", "n").alias("s")).orderBy("k").collect()]
    assert got == expected


def test_segment_grid(spark):
    grid = spark.range(125).select(
        (F.col("id") / 25 + 1).cast("int").alias("r"),
        ((F.col("id") / 5) % 5 + 1).cast("int").alias("f"),
        (F.col("id") % 5 + 1).cast("int").alias("m"),
    )
    seg = grid.select("r", "f", "m", segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s"))
    cells = {r.s: r["count"] for r in seg.groupBy("s").count().collect()}
    assert cells == {
        "Champions": 8, "Loyal Customers": 19, "New Customers": 20, "Potential Loyalists": 13, "Promising": 3,
        "Need Attention": 9, "Cannot Lose Them": 4, "At Risk": 19, "Hibernating": 3, "Lost": 27,
    }
    spot = {(r.r, r.f, r.m): r.s for r in seg.collect()}
    assert spot[(4, 2, 2)] == "New Customers"
    assert spot[(2, 5, 5)] == "Need Attention"
    assert spot[(3, 2, 2)] == "Potential Loyalists"
    assert spot[(2, 1, 2)] == "Hibernating"
    assert spot[(5, 5, 1)] == "Lost"
    assert set(cells) == set(SEGMENTS)


def test_ranks_with_hot_group(spark):
    # one group holds most rows, so it spans many range partitions
    rows = spark.range(3000).select(
        F.when(F.col("id") < 2000, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")).alias("g"),
        (F.col("id") * 7919 % 211).alias("metric"),
        F.col("id").cast("string").alias("customer_id"),
    )
    groups = {}
    for r in rows.collect():
        groups.setdefault(r.g, []).append((-r.metric, r.customer_id))
    expected = {(g, cid): n for g, keys in groups.items() for n, (_, cid) in enumerate(sorted(keys), 1)}
    found = add_rank(rows, [F.col("metric").desc(), F.col("customer_id").asc()], "rank", ["g"]).collect()
    assert {(r.g, r.customer_id): r["rank"] for r in found} == expected


def test_three_ranks_of_customers(seven):
    found = rank_customers(customer_metrics(seven)).collect()
    for rank, key in (("recency_rank", lambda r: (-r.recency, r.customer_id)), ("frequency_rank", lambda r: (r.frequency, r.customer_id)),
                      ("monetary_rank", lambda r: (r.monetary, r.customer_id))):  # in string order, '10' ranks before '9'
        assert [r[rank] for r in sorted(found, key=key)] == list(range(1, 8))


def test_single_customer_scores_one(spark):
    one = lines(spark, [("7", "1", "2023-01-01 00:00:00", 1, 5)])
    row = score_transactions(one).first()
    assert (row.r_score, row.f_score, row.m_score, row.segment) == (1, 1, 1, "Lost")
