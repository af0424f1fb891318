"""Exact unique ranks, with or without groups, by one plan at any scale.

A rank orders rows by a key that is unique within its group (the metric, then the customer id), so every group gets the
permutation 1..n. Rows are range-partitioned on (group, key), sorted and numbered within each partition, and written as a
table, so that the sampled range bounds are fixed once. The number of rows in each block (partition and group) gives
each block's offset within its group; a row's rank is its block's offset plus its position inside the block. A group that
holds a third of all rows is spread over many partitions, and no task ever holds more than one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.sources.sinks import written_table

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def add_rank(df: DataFrame, order: list[Column], rank_col: str, group_cols=()) -> DataFrame:
    """Add ``rank_col``: 1..n within each group, in ``order`` (which must be unique per group)."""
    keys = [*[F.col(g).asc() for g in group_cols], *order]
    laid = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    laid = written_table(laid.withColumn("_pos", F.monotonically_increasing_id()), "ranked-rows")
    part = F.shiftright(F.col("_pos"), _POSITION_BITS).alias("_part")
    blocks = laid.groupBy(part, *group_cols).agg(F.count("*").alias("_rows"), F.min("_pos").alias("_first"))
    # at most a row per partition and group
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    offsets = written_table(blocks.select("_part", *group_cols, (before - F.col("_first") + 1).alias("_offset")), "rank-offsets")
    ranked = laid.withColumn("_part", part).join(offsets, ["_part", *group_cols])
    return ranked.withColumn(rank_col, F.col("_pos") + F.col("_offset")).drop("_pos", "_part", "_offset")


def quintile_score(rank_col: str, n_col: str) -> Column:
    """Score 1..5 for rank k of n: max(1, ceil(5(k - 1) / (n - 1))); 1 when n is 1.

    The ranks are cut at the interpolated quantiles 1 + j(n - 1)/5, right-closed,
    so all five scores occur whenever n >= 5, and equal metrics may score apart.
    Integer division keeps the result exact for any n.
    """
    k, n = f"`{rank_col}`", f"`{n_col}`"
    return F.expr(
        f"CAST(CASE WHEN {n} <= 1 THEN 1 ELSE greatest(1, (5 * ({k} - 1) + {n} - 2) div ({n} - 1)) END AS INT)"
    )
