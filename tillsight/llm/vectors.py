"""Vectors of whole numbers, held as doubles so that inner products can use fast arithmetic and stay exact."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = float(1 << 53)  # doubles hold every whole number below this


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """Doubles without fractions as Python integers, for sums that doubles would round."""
    return np.vectorize(int, otypes=[object])(values)


def scaled_vectors(vectors: DataFrame, scale: int, embedding: str = "embedding") -> DataFrame:
    """``vectors`` with ``vector``, every component x of ``embedding`` turned into ``floor(scale * x)``, as a double.

    Rows whose ``embedding`` is null, empty, or holds a null or non-finite component are left out.
    """
    def scaled(x: Column) -> Column:
        value = x.cast("double") * scale
        return F.when(F.abs(value) < EXACT, F.floor(value).cast("double")).otherwise(value)  # larger ones are whole

    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where((F.size(embedding) > 0) & finite).withColumn("vector", F.transform(embedding, scaled))
