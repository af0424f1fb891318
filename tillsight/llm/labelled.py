"""Labelled documents for training, and splitting documents into folds."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether ``crc32`` of the id's decimal text leaves ``fold`` modulo ``folds``; a null id counts as empty text."""
    text = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: dict[int, int]) -> tuple[pa.Array, list[int]]:
    """Texts and labels of at most ``per_class[y]`` documents of each class ``y``, collected for training.

    The sample is drawn by a hash of ``doc_id`` among the rows of ``labels``, so it is the same in every run and its size
    doesn't follow the corpus. Unlabelled and null rows are left out; exact copies count once.
    """
    drawn = None
    for y, most in per_class.items():
        rows = labels.where((F.col(label) == y) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("y"))
        rows = rows.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        drawn = rows if drawn is None else drawn.union(rows)
    # per_class bounds the rows that are broadcast
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where("text is not null")
    rows = rows.groupBy("text").agg(F.max("y").alias("y")).orderBy(F.xxhash64("text"), "text").toArrow()
    return rows["text"].combine_chunks(), rows["y"].to_pylist()
