"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.sql_text import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node reachable from it.

    Each round, a node takes the smallest label among its neighbours, then the label of that label's own node, so labels
    cross long chains in few rounds. Links and labels stay in tables; only a count of changes is collected.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        offered = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("offer"))
        taken = labels.join(offered, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "offer").alias("near"))
        onward = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        new = stored(taken.join(onward, "near").select("node", "old", F.least("near", "far").alias("component")), "labels")
        labels = new.select("node", "component")
        if new.where("old != component").isEmpty():
            return labels
