"""Column expressions for words and lines of whole texts, and tables shared between stages."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import checkpoint_dir

WHITE_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The runs of characters outside ``[\\x20\\x09-\\x0D]``; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), "")


def word_count(text: Column) -> Column:
    """How many words a text has; 0 for a null text."""
    return F.size(words(text)).cast("long")


def lines(text: Column) -> Column:
    """A text cut at line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content; nulls count by their position."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c).isNull(), F.col(c))])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the session's shared checkpoint folder and read it back.

    The result no longer depends on the executors that computed it, and its size is known to the optimizer.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
