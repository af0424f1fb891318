"""Hard negatives for contrastive training: different-label vectors that score just below an anchor's positives.

Vectors lie in blocks stored by dimension. An anchor reads the dimensions in the order of its own descending magnitude and
adds up partial scores. What the unread dimensions can still add lies between sums of the block's smallest and largest
values, which bounds every final score. A bitmap of candidates shrinks whenever a bound falls out of what is asked for; the
few that are left get their whole score. One pass over the blocks finds the positives, a second one the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.sql_text import stored
from tillsight.llm.vectors import EXACT, whole_numbers

BLOCK, ANCHORS = 8192, 128  # rows of a block, and anchors that meet it together
STEP = 8  # dimensions read between two looks at the bounds
POSITIVES, NEGATIVES = 5, 3
LARGEST = (1 << 63) - 1  # scores beyond 64 bits count as this
LOW, HIGH = 50, 95  # a negative's score in percent of the positive's


class Columns:
    """The vectors of one block, by dimension."""

    def __init__(self, row: dict):
        self.rows, self.ids, self.labels = (np.frombuffer(row[k], np.int64) for k in ("rows", "ids", "labels"))
        self.data = np.frombuffer(row["data"], np.float64).reshape(row["width"], len(self.ids))
        self.low, self.high = self.data.min(axis=1), self.data.max(axis=1)
        self.largest = float(max(-self.low.min(), self.high.max()))

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, cutoffs: Callable) -> tuple[np.ndarray, np.ndarray]:
        """The candidates that no bound rules out, and their exact scores.

        ``cutoffs(lower, upper)`` takes bounds of all remaining candidates' scores and returns the lowest and the highest
        score that is still of interest.
        """
        data, low, high = self.data, self.low, self.high
        if float(np.abs(anchor).max()) * self.largest * len(anchor) >= EXACT:  # doubles would round the sums
            anchor, data, low, high = (whole_numbers(x) for x in (anchor, data, low, high))
        order = np.argsort(-np.abs(anchor), kind="stable")
        weights = anchor[order]
        least, most = np.minimum(weights * low[order], weights * high[order]), np.maximum(weights * low[order], weights * high[order])
        least, most = np.cumsum(least[::-1])[::-1], np.cumsum(most[::-1])[::-1]  # from each dimension on
        partial = np.zeros(len(candidates), data.dtype)
        for at in range(0, len(order), STEP):
            read = order[at:at + STEP]
            partial = partial + weights[at:at + STEP] @ (data[read] if len(candidates) == data.shape[1] else data[np.ix_(read, candidates)])
            rest = at + STEP < len(order)
            lower, upper = (partial + least[at + STEP], partial + most[at + STEP]) if rest else (partial, partial)
            floor, ceiling = cutoffs(lower, upper)
            stay = (upper >= floor) & (lower <= ceiling)
            candidates, partial = candidates[stay], partial[stay]
            if not len(candidates):
                break
        return candidates, partial


def _highest(values: np.ndarray, k: int) -> float:
    """The k-th highest value; minus infinity if there are fewer."""
    if len(values) < k:
        return -np.inf
    return np.sort(values)[-k] if values.dtype == object else np.partition(values, len(values) - k)[len(values) - k]


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best scores, ties by smaller id."""
    near = np.flatnonzero(scores >= _highest(scores, k))
    near = near[np.argsort(ids[near], kind="stable")]
    return near[np.argsort(-scores[near], kind="stable")][:k]


def _positives(block: Columns, anchor: dict) -> Iterator[tuple]:
    same = np.flatnonzero((block.labels == anchor["label"]) & (block.rows != anchor["row"]))
    found, scores = block.scan(np.array(anchor["vector"]), same, lambda low, high: (_highest(low, POSITIVES), np.inf))
    for i in _first(scores, block.ids[found], POSITIVES):
        yield anchor["row"], anchor["vec_id"], int(block.rows[found[i]]), int(block.ids[found[i]]), int(scores[i])


def _negatives(block: Columns, anchor: dict) -> Iterator[tuple]:
    positives = [(p, -(-LOW * p["score"] // 100), HIGH * p["score"] // 100) for p in anchor["positives"]]
    positives = [x for x in positives if x[1] <= x[2]]
    if not positives:
        return

    def cutoffs(lower: np.ndarray, upper: np.ndarray) -> tuple[float, float]:
        floors = [max(low, _highest(lower[(lower >= low) & (upper <= high)], NEGATIVES)) for _, low, high in positives]
        return min(floors), max(high for _, _, high in positives)

    others = np.flatnonzero(block.labels != anchor["label"])
    found, scores = block.scan(np.array(anchor["vector"]), others, cutoffs)
    for positive, low, high in positives:
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        for i in inside[_first(scores[inside], block.ids[found[inside]], NEGATIVES)]:
            yield (anchor["row"], anchor["vec_id"], positive["row"], positive["vec_id"], positive["score"],
                   int(block.rows[found[i]]), int(block.ids[found[i]]), int(scores[i]))


def _packed(vectors: DataFrame, blocks: int) -> DataFrame:
    """A row per block and vector length with the block's vectors laid out by dimension."""
    def pack(table: pa.Table) -> pa.Table:
        width = table["width"][0].as_py()
        values = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        flat = {name: [table[column].to_numpy().astype(np.int64).tobytes()]
                for name, column in (("rows", "row"), ("ids", "vec_id"), ("labels", "label"))}
        return pa.table({"block": table["block"][:1], "width": table["width"][:1],
                         **{name: pa.array(value, pa.binary()) for name, value in flat.items()},
                         "data": pa.array([np.ascontiguousarray(values.T).tobytes()], pa.binary())})

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks).cast("long")))
    return dealt.groupBy("block", "width").applyInArrow(
        pack, "block long, width int, rows binary, ids binary, labels binary, data binary")


def _met(anchors: DataFrame, candidates: DataFrame, blocks: int, find: Callable, schema: str) -> DataFrame:
    """What ``find`` yields for every anchor and block; anchors travel in groups."""
    groups = F.pmod(F.xxhash64("row"), F.ceil(F.lit(anchors.count() / ANCHORS)))
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Columns(row)
                found = [[max(-LARGEST, min(LARGEST, x)) for x in values] for a in row["anchors"] for values in find(block, a)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[c] for x in found], pa.int64()) for c in range(len(names))], names=names)

    asking = anchors.groupBy("width", groups.alias("part")).agg(
        F.collect_list(F.struct(*[c for c in anchors.columns if c != "width"])).alias("anchors"))
    asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    # sorted and merged: Spark would broadcast the repeated anchors by the size they have once
    return asking.join(candidates.hint("merge"), ["block", "width"]).mapInArrow(run, schema)


def mine(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """The hard negatives of every anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, a whole-number ``label`` and ``vector``, an array of whole numbers held as doubles; the
    score is the inner product. An anchor's positives are its 5 best other rows of the same label. For each of them, the 3
    best rows of other labels that score 50 to 95 percent of the positive are returned. Ties go to the smaller id; where
    fewer rows qualify, all are returned, and a positive with a negative score has none. Rows with a null id or label take
    no part. Rows that repeat an id count as rows of their own. Vectors of different lengths don't meet.
    """
    vectors = vectors.where("vec_id is not null and label is not null and size(vector) > 0").select(
        F.monotonically_increasing_id().alias("row"), "vec_id", F.col("label").cast("long").alias("label"),
        F.size("vector").alias("width"), "vector", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    vectors = stored(vectors, "hard-negative-vectors")
    blocks = max(1, -(-vectors.count() // BLOCK))
    candidates = stored(_packed(vectors.drop("is_anchor"), blocks), "hard-negative-blocks")
    anchors = vectors.where("is_anchor").drop("is_anchor")

    def best(found: DataFrame, k: int, owner: list[str], score: str, other: str, other_row: str) -> DataFrame:
        order = Window.partitionBy(*owner).orderBy(F.desc(score), other, other_row)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    positives = best(
        _met(anchors, candidates, blocks, _positives, "row long, anchor_id long, positive_row long, positive_id long, score long"),
        POSITIVES, ["row"], "score", "positive_id", "positive_row")
    positives = positives.groupBy("row").agg(F.collect_list(F.struct(
        F.col("positive_row").alias("row"), F.col("positive_id").alias("vec_id"), "score")).alias("positives"))
    asking = stored(anchors.join(positives, "row"), "hard-negative-anchors")
    negatives = _met(asking, candidates, blocks, _negatives,
                     "row long, anchor_id long, positive_row long, positive_id long, positive_score long, "
                     "negative_row long, negative_id long, negative_score long")
    return best(negatives, NEGATIVES, ["row", "positive_row"], "negative_score", "negative_id", "negative_row").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
