"""Dropping lines that many documents share.

Lines travel as hashes with their document and position, range-partitioned by hash with a secondary sort
by document and position. A line held by very many documents is thereby spread over several tasks and folded
there before its holders meet. A hash aggregation then finds the document that keeps the line, the one with the largest id;
nothing depends on the order of the rows. What comes back is a bitmap of kept lines per document, not text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.sql_text import WHITE_SPACE, lines, lower_ascii
from tillsight.sources.sinks import written_table

BITS = 64


def _line_refs(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row per line that is long enough: a 128-bit hash of its key, its document and its position."""
    key = lower_ascii(F.btrim("line", F.lit(WHITE_SPACE)))
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines(F.col("text"))).alias("at", "line"))
        .where(F.length("line") >= min_chars)
        .select("doc_id", "text_hash", "at", key.alias("key"))
        .where(F.length("key") >= min_chars)
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "text_hash", "at")
    )


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Which lines stay in the documents that lose any.

    A line's key is the line without outer white space, A-Z lower-cased. Keys of ``min_chars`` or more that
    ``min_documents`` or more documents hold stay only in the largest ``doc_id`` holding them, with all
    their lines there. Rows with one ``doc_id`` count as one document, null being the smallest id.

    Returns ``doc_id, text_hash, n_dropped, keep_bits``: bit ``i % 64`` of element ``i / 64`` tells whether
    line ``i`` stays. Lines beyond the last element stay, as does every line of a document without a row.
    """
    order = ("h1", "h2", F.col("doc_id").desc(), "at")
    # Written first: the range bounds, the count of holders and the bitmaps all read the hashes, and texts are cut only once.
    hashes = written_table(_line_refs(docs, min_chars), "line-hashes")
    refs = hashes.repartitionByRange(*order).sortWithinPartitions(*order)
    # the range partitioning already brings a line's rows of one document together
    holders = refs.groupBy("h1", "h2", "doc_id").agg(F.count("*").alias("n_lines"))
    shared = (
        holders.groupBy("h1", "h2").agg(F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_documents") >= min_documents)
        .select("h1", "h2", "keeper")
    )
    one = F.lit(1).cast("long")
    words = (
        refs.join(shared, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_hash", F.expr(f"at div {BITS}").alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", one, F.col("at") % BITS)).alias("dropped"))
    )
    sparse = words.groupBy("doc_id", "text_hash").agg(
        F.sum(F.bit_count("dropped")).alias("n_dropped"), F.sort_array(F.collect_list(F.struct("word", "dropped"))).alias("words"))

    def with_gap(x, i):
        gap = x["word"] - F.coalesce(F.get("words", i - 1)["word"], F.lit(-1)) - 1
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), gap.cast("int")), F.array(F.bitwise_not(x["dropped"])))

    return sparse.select("doc_id", "text_hash", "n_dropped", F.flatten(F.transform("words", with_gap)).alias("keep_bits"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``docs`` with only the kept lines in ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line and stays as it is. All columns of ``docs`` stay; columns
    called ``n_lines`` or ``n_dropped`` are replaced. Repeated rows are treated alike.
    """
    kept = keep_bitmaps(docs, min_chars, min_documents).withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"})
    joined = docs.drop("n_lines", "n_dropped", "keep_bits").join(
        kept, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")), "left")
    stays = F.filter(lines(F.col("text")), lambda line, i: F.coalesce(
        F.getbit(F.get("keep_bits", F.call_function("div", i, F.lit(BITS)).cast("int")), i % BITS) == 1, F.lit(True)))
    return joined.withColumns({
        "n_lines": F.size(lines(F.col("text"))).cast("long"),
        "n_dropped": F.coalesce("n_dropped", F.lit(0)).cast("long"),
        "text": F.when(F.col("keep_bits").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")),
    }).drop("__id", "__hash", "keep_bits")
