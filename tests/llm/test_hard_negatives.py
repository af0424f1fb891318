"""Hard negatives against scoring every pair."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tillsight.llm import hard_negatives, topk
from tillsight.llm.vectors import scaled_vectors


def negatives_by_comparing(rows, scale):
    rows = [(i, label, [math.floor(scale * x) for x in v]) for i, v, label in rows]
    out = []
    for at, (anchor, label, vector) in enumerate(rows):
        if anchor % 10:
            continue
        scores = [(-sum(a * b for a, b in zip(vector, v)), i, k) for k, (i, _, v) in enumerate(rows)]
        for positive, p, _ in sorted(s for s in scores if rows[s[2]][1] == label and s[2] != at)[:5]:
            fit = [s for s in scores if rows[s[2]][1] != label and -50 * positive <= -100 * s[0] <= -95 * positive]
            out += [(anchor, p, n, i, -positive, -s) for n, (s, i, _) in enumerate(sorted(fit)[:3], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors close to a few centres, with ties, a repeated row, a repeated id and very large components."""
    draw = random.Random(8)
    centres = [[draw.uniform(-1, 1) for _ in range(20)] for _ in range(4)]
    out = [(i, [x + draw.gauss(0, 0.3) for x in draw.choice(centres)], draw.randrange(4)) for i in range(300)]
    out += [(300 + i, [round(x) for x in out[i][1]], i % 4) for i in range(40)]
    return [*out, out[7], (7, out[20][1], 2), (400, [9000001.5] * 20, 1), (401, [7000003.25] * 20, 2), (402, [9000000.75] * 20, 1)]


ODD = [(None, [1.0] * 20, 1), (500, None, 1), (501, [1.0] * 20, None), (502, [None] * 20, 1), (503, [math.nan] * 20, 2),
       (504, [math.inf] * 20, 2), (505, [], 2), (510, [1.0, 2.0], 3)]


@pytest.mark.parametrize("block", [8192, 50])
def test_equal_to_scoring_every_pair(spark, monkeypatch, rows, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    table = spark.createDataFrame([(i, [float(x) for x in v], label, 1) for i, v, label in rows]
                                  + [(*r, 1) for r in ODD], "vec_id long, embedding array<double>, label int, row int")
    found = hard_negatives.mine(scaled_vectors(table, 16), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == negatives_by_comparing(rows, 16)
    assert hard_negatives.mine(scaled_vectors(table.limit(0), 16), F.lit(True)).count() == 0


def test_top_k_takes_large_components_and_repeated_ids(spark, rows):
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v, _ in rows], "vec_id long, embedding array<double>")
    found = topk.top_k(scaled_vectors(table, 16), F.col("vec_id") == 20, 9)
    whole = [(i, [math.floor(16 * x) for x in v]) for i, v, _ in rows]
    query = whole[20][1]
    best = sorted((-sum(a * b for a, b in zip(query, v)), i) for k, (i, v) in enumerate(whole) if k != 20)[:9]
    assert sorted(map(tuple, found.collect())) == [(20, n, i, -s) for n, (s, i) in enumerate(best, 1)]


@pytest.mark.parametrize("search", [topk.top_k, hard_negatives.mine])
def test_blocks_meet_without_a_broadcast(spark, search):
    vectors = spark.range(100).select(
        F.col("id").alias("vec_id"), (F.col("id") % 2).alias("label"), F.array(F.col("id").cast("double"), F.lit(1.0)).alias("vector"))
    plan = search(vectors, F.col("vec_id") % 10 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [block" in plan and "BroadcastHashJoin [block" not in plan
