"""Mixing sources to target weights.

Every source gets a number of words to contribute. Whole copies that all its documents are due are certain; the
rest is drawn by Pareto order sampling: documents are ranked by random odds divided by their
inclusion odds, and the lowest ranks are taken until the words are filled. Ranks follow from a hash of the
row, so reruns agree. No source is ever ordered in one task: words are summed per band of ranks, and only the band in
which a source's words run out is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.sql_text import row_key, stored, word_count

BANDS = 1 << 16


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight`` to a table with a row per source: the given weights in turn, by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(cycle, place % len(weights)))


def targets(sources: DataFrame, share: float, max_copies: float) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size, weight``.

    The sources share ``share`` times all words by weight; a target stops at ``max_copies`` times its source's
    words and the excess goes to the others by weight. In the order in which sources reach their limit, the
    words left per unit of weight rise up to the first source that doesn't reach it and fall
    afterwards, so their maximum is the final rate. The table has one row per source.
    """
    limit = F.col("source_size") * max_copies
    everything = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rated = sources.withColumn("rate", left / weight_left)
    return rated.withColumn("target", F.least(limit, F.max("rate").over(everything) * F.col("weight"))).drop("rate")


def _rank() -> Column:
    """Random odds over inclusion odds, folded into 0 to 1.

    Shorter documents are likelier to be taken: the same words then repeat more different documents.
    """
    chance = (F.shiftrightunsigned("key", 12) + 0.5) / float(1 << 52)
    inclusion = F.col("fraction") / (1 - F.col("fraction")) / F.sqrt(F.greatest("size", F.lit(1)))
    odds = chance / (1 - chance) / inclusion
    return F.when(F.col("fraction") > 0, odds / (1 + odds))


def _ranked(docs: DataFrame, rules: DataFrame) -> DataFrame:
    joined = docs.join(rules.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")), "left")
    return joined.drop("__source").withColumn("rank", _rank()).withColumn("band", F.floor(F.col("rank") * BANDS))


def sampling_rules(sized: DataFrame, weights: tuple[float, ...], share: float, max_copies: float) -> DataFrame:
    """One row per source: its target and which documents give a copy beyond the certain ones.

    ``sized`` has ``source, size, key``.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    plan = stored(
        targets(cyclic_weights(totals, weights), share, max_copies)
        .withColumn("certain", F.floor(ratio))
        .withColumn("fraction", ratio - F.col("certain"))
        .withColumn("drawn", F.col("target") - F.col("certain") * F.col("source_size")), "mix-targets")
    ranked = _ranked(sized, plan.where("fraction > 0")).where("fraction > 0")

    by_rank = Window.partitionBy("source").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    last_band = (
        ranked.groupBy("source", "band").agg(F.sum("size").alias("words"), F.first("drawn").alias("drawn"))
        .withColumn("before", F.coalesce(F.sum("words").over(by_rank), F.lit(0)))
        .where("before <= drawn and drawn < before + words")
        .select(F.col("source").alias("__s"), F.col("band").alias("last_band"), "before")
    )
    in_order = Window.partitionBy("source").orderBy("rank", "key").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        ranked.join(last_band, F.col("source").eqNullSafe(F.col("__s")) & (F.col("band") == F.col("last_band")))
        .withColumn("filled", F.col("before") + F.sum("size").over(in_order))
        .groupBy("source", "last_band")
        .agg(F.max(F.when(F.col("filled") <= F.col("drawn"), F.struct("rank", "key"))).alias("cut"),
             F.max(F.when(F.col("filled") <= F.col("drawn"), F.col("filled"))).alias("filled"), F.first("before").alias("before"))
        .select("source", "last_band", "cut", F.coalesce("filled", "before").alias("filled"))
    )
    rules = stored(
        plan.join(cut.withColumnRenamed("source", "__s"), F.col("source").eqNullSafe(F.col("__s")), "left").drop("__s"),
        "mix-cuts")
    # one more document, the nearest in size, closes the gap that whole documents leave
    gap = F.col("drawn") - F.col("filled")
    closing = (
        _ranked(sized, rules.where("last_band is not null")).where(F.col("last_band").isNotNull() & ~_drawn())
        .where(F.abs(gap - F.col("size")) < gap)
        .groupBy("source").agg(F.min(F.struct(F.abs(gap - F.col("size")).alias("miss"), "rank", "key")).alias("closing"))
        .select(F.col("source").alias("__s"), F.col("closing.key").alias("closing"))
    )
    return stored(rules.join(closing, F.col("source").eqNullSafe(F.col("__s")), "left").drop("__s"), "mix-rules")


def _drawn() -> Column:
    """Whether a ranked document lies at or below its source's cut."""
    in_last = (F.col("band") == F.col("last_band")) & (F.struct("rank", "key") <= F.col("cut"))
    return F.coalesce((F.col("band") < F.col("last_band")) | in_last, F.lit(False))


def with_copies(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                max_copies: float = 2.0) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (its source's) and ``copies``.

    ``copies`` is how often the mix repeats the document; 0 leaves it out. ``docs`` needs
    ``doc_id, source, text``; a null source is a source of its own, a null or empty text has size 0. Columns
    named like the added ones are replaced. Repeated rows get the same copies each.
    """
    added = ("size", "source_size", "target", "copies")
    # the row travels as one value, so that no working column meets one of its own
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added])
    keyed = docs.select(others.alias("row"), "source", word_count(F.col("text")).alias("size"), row_key("doc_id", "text").alias("key"))
    rules = sampling_rules(stored(keyed.select("source", "size", "key"), "mix-sizes"), weights, share, max_copies)
    extra = F.coalesce(_drawn() | (F.col("key") == F.col("closing")), F.lit(False))
    return _ranked(keyed, rules).withColumn("copies", F.col("certain") + extra.cast("long")).select(
        "row.*", *added)


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as many times as it is due, with the columns of ``docs``."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "doc_id", "source", "text")
    due = with_copies(whole, **options).where("copies > 0")
    return due.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
