"""Exact top-k search by inner product, in three phases.

Vectors are packed into blocks; every block of queries meets every block of candidates. First each meeting reports only
its few best scores per query. The k-th highest of those is a cutoff that k candidates are known to reach, so it is safe.
Then the meetings report just the entries at or above the cutoff, and a last ranking resolves order and ties.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.sql_text import stored
from tillsight.llm.vectors import EXACT, whole_numbers

QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 4096
OWN = -np.iinfo(np.int64).max  # the score of a query's own row, below all others


def _block_of(id_column: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(blocks).cast("long"))


def _packed(vectors: DataFrame, blocks: int) -> DataFrame:
    """Vectors dealt into blocks: a row per block and vector length with the ids, ascending, and the components."""
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        values = table["vector"].combine_chunks().flatten().to_numpy()
        return pa.table({"block": table["block"][:1], "width": table["width"][:1],
                         "rows": pa.array([table["row"].to_numpy().tobytes()], pa.binary()),
                         "ids": pa.array([table["vec_id"].to_numpy().tobytes()], pa.binary()),
                         "data": pa.array([values.tobytes()], pa.binary())})

    dealt = vectors.withColumns({"width": F.size("vector"), "block": _block_of("row", blocks)})
    return dealt.groupBy("block", "width").applyInArrow(pack, "block long, width int, rows binary, ids binary, data binary")


def _pack_cutoffs(table: pa.Table) -> pa.Table:
    """The cutoffs of a block's queries, to travel with the block."""
    return pa.table({"q_block": table["q_block"][:1],
                     "cut_rows": pa.array([table["query"].to_numpy().tobytes()], pa.binary()),
                     "cuts": pa.array([table["cutoff"].to_numpy().tobytes()], pa.binary())})


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the queries and their scores with all candidates; a query's own row scores ``OWN``."""
    q_rows, c_rows = (np.frombuffer(row[k], np.int64) for k in ("q_rows", "rows"))
    q, c = (np.frombuffer(row[k], np.float64).reshape(-1, row["width"]) for k in ("q_data", "data"))
    if float(np.abs(q).max()) * float(np.abs(c).max()) * row["width"] < EXACT:  # doubles then hold every sum exactly
        scores = (q @ c.T).astype(np.int64)
    else:  # scores beyond 64 bits are reported as the largest or smallest number
        scores = np.clip(whole_numbers(q) @ whole_numbers(c).T, OWN + 1, -OWN).astype(np.int64)
    scores[q_rows[:, None] == c_rows[None, :]] = OWN
    return q_rows, scores


def _best_scores(row: dict, n: int) -> pa.RecordBatch:
    """The ``n`` best scores of each query in one meeting."""
    queries, scores = _scores(row)
    n = min(n, scores.shape[1])
    best = np.partition(scores, scores.shape[1] - n, axis=1)[:, scores.shape[1] - n:].ravel()
    return pa.RecordBatch.from_pydict({"query": np.repeat(queries, n)[best > OWN], "score": best[best > OWN]})


def _entries(row: dict, k: int) -> pa.RecordBatch:
    """The entries of one meeting that reach their query's cutoff, at most the ``k`` best of a query."""
    queries, scores = _scores(row)
    q_ids, c_ids = (np.frombuffer(row[x], np.int64) for x in ("q_ids", "ids"))
    cutoff = np.full(len(queries), OWN + 1)
    if row["cut_rows"]:
        cut = dict(zip(*(np.frombuffer(row[x], np.int64).tolist() for x in ("cut_rows", "cuts")), strict=True))
        cutoff = np.array([cut.get(q, OWN + 1) for q in queries.tolist()])
    reached = scores >= cutoff[:, None]
    for i in np.flatnonzero(reached.sum(axis=1) > k):  # candidates stand by id, so a stable sort breaks ties
        reached[i] = False
        reached[i, np.argsort(-scores[i], kind="stable")[:k]] = True
    q, c = np.nonzero(reached)
    return pa.RecordBatch.from_pydict({"query": queries[q], "query_id": q_ids[q], "vec_id": c_ids[c], "score": scores[q, c]})


def _each_row(work: Callable[[dict], pa.RecordBatch]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield work(batch.slice(i, 1).to_pylist()[0])
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """Each query's ``k`` best other vectors: ``query_id, rank, vec_id, score``.

    ``vectors`` has ids in ``vec_id`` and arrays of whole numbers, held as doubles, in ``vector``. Every row is a candidate
    for every query but itself, so rows that repeat an id count each. Ties go to the smaller id; a query with fewer
    candidates gets all of them. Rows without an id take no part, and vectors of different lengths don't meet.
    """
    vectors = vectors.where("vec_id is not null and size(vector) > 0").select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "vector")
    vectors = stored(vectors, "top-k-vectors")
    blocks = max(1, -(-vectors.count() // CANDIDATE_BLOCK))
    query_blocks = max(1, -(-vectors.where(is_query).count() // QUERY_BLOCK))
    candidates = stored(_packed(vectors, blocks), "top-k-candidates")
    queries = stored(_packed(vectors.where(is_query), query_blocks).select(
        F.col("block").alias("q_block"), "width", F.col("rows").alias("q_rows"), F.col("ids").alias("q_ids"), F.col("data").alias("q_data")), "top-k-queries")

    def meetings(asking: DataFrame) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
        # sorted and merged: Spark would broadcast the repeated queries by the size they have once
        return asking.withColumn("block", everywhere).join(candidates.hint("merge"), ["block", "width"])

    few = -(-k // blocks) + 1  # of each block, so that all blocks together give k
    local = meetings(queries).mapInArrow(_each_row(lambda row: _best_scores(row, few)), "query long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    cutoffs = (
        local.withColumn("place", place).where(F.col("place") <= k)
        .groupBy("query").agg(F.min("score").alias("cutoff"), F.count("*").alias("n")).where(F.col("n") == k)
        .withColumn("q_block", _block_of("query", query_blocks))
        .groupBy("q_block").applyInArrow(_pack_cutoffs, "q_block long, cut_rows binary, cuts binary")
    )
    reached = meetings(queries.join(cutoffs, "q_block", "left")).mapInArrow(
        _each_row(lambda row: _entries(row, k)), "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return reached.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
