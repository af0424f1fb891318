"""Packing documents into training sequences of several permitted lengths.

Documents are cut into pieces that fit the longest sequence. Pieces are dealt to shards by a hash, so a shard is a
fair sample of all lengths and of bounded size, and each shard is packed in a task of its own. Only lengths travel
there; texts join their places afterwards, if they are wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.sql_text import row_key, word_count

SHARD_PIECES = 20_000
CAPACITIES = (512, 1024, 2048, 4096)
_WORD_IN_PLACE = r"[ \t-\r]*[^ \t-\r]+(?:[ \t-\r]+\z)?"  # with the white space before it, and after the last one


def sequence_cost(capacity: int) -> float:
    """What a sequence costs to train on: its positions, attention among them, and a fixed overhead."""
    return capacity * (1 + capacity / 16384) + 32


def pack(lengths: np.ndarray, capacities: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit packing of pieces into bins of several capacities.

    Longest pieces come first. A piece goes into the open bin that it leaves with the least room. If none has room, the
    bin size opens that costs least per token it can still receive. At the end each bin shrinks to the smallest
    capacity that holds its contents. Returns each piece's bin and offset, and each bin's capacity.
    """
    sizes = sorted(capacities)
    costs = {c: sequence_cost(c) for c in sizes}
    order = np.argsort(-lengths, kind="stable")
    left = int(lengths.sum())
    bin_of, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used: list[int] = []
    open_bins: dict[int, list[int]] = {}  # room -> bins with just that room
    room_bits = 0  # bit r is set if a bin with room r is open
    for piece in order.tolist():
        length = int(lengths[piece])
        fitting = room_bits >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = open_bins[room].pop()
            if not open_bins[room]:
                room_bits &= ~(1 << room)
        else:
            room = min((c for c in sizes if c >= length), key=lambda c: (costs[c] / max(1, min(c, left)), c))
            target = len(used)
            used.append(0)
        bin_of[piece], offset[piece] = target, used[target]
        used[target] += length
        left -= length
        room -= length
        open_bins.setdefault(room, []).append(target)
        room_bits |= 1 << room
    final = np.asarray(sizes)[np.searchsorted(sizes, used)] if used else np.zeros(0, np.int64)
    return bin_of, offset, final


def pieces_of(docs: DataFrame, size: Column, longest: int) -> DataFrame:
    """A row per piece of a document: ``doc_id, key, piece, start, length``. Documents without tokens have none."""
    sized = docs.select("doc_id", size.alias("size"), row_key("doc_id", "text").alias("key")).where("size > 0")
    last = F.expr(f"(size - 1) div {longest}")
    return sized.select("doc_id", "key", "size", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece")).select(
        "doc_id", "key", "piece", (F.col("piece") * longest).alias("start"),
        F.least(F.lit(longest).cast("long"), F.col("size") - F.col("piece") * longest).alias("length"))


def pack_documents(docs: DataFrame, capacities: Sequence[int] = CAPACITIES, size: Column | None = None) -> DataFrame:
    """Place every document of ``docs`` (``doc_id, text``) in training sequences.

    ``size`` is a document's number of tokens, by default its words. A document longer than the largest capacity is cut
    into pieces of that capacity and a rest. Null and empty texts take no place; repeated rows are
    placed once each. Other columns of ``docs`` are left out.

    Returns ``shard, sequence, capacity, offset, doc_id, piece, start, length``: tokens ``start`` to
    ``start + length`` of the document stand at ``offset`` in the sequence that ``shard`` and ``sequence`` name.
    """
    return _placed(docs, capacities, word_count(F.col("text")) if size is None else size).drop("key")


def pack_texts(docs: DataFrame, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """The places that ``pack_documents`` gives, counted in words, with the ``text`` of each piece.

    Texts keep their white space: the pieces of a document, end to end, are its text.
    """
    placed, longest = _placed(docs, capacities, word_count(F.col("text"))), max(capacities)
    # a text with more words than the longest sequence has at least so many characters; each is cut into words once
    cut = F.when(F.length("text") > 2 * longest, F.regexp_extract_all("text", F.lit(_WORD_IN_PLACE), F.lit(0)))
    texts = docs.select(row_key("doc_id", "text").alias("key"), "text", cut.alias("words"))
    last = F.floor((F.greatest(F.size("words"), F.lit(1)) - 1) / longest)
    pieces = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.array_join(
        F.slice("words", (i * longest + 1).cast("int"), F.lit(longest)), ""))
    whole = F.col("words").isNull() | (F.size("words") <= longest)
    texts = texts.select("key", F.posexplode(F.when(whole, F.array("text")).otherwise(pieces)).alias("piece", "text"))
    # repeated rows have a place each but share their text
    texts = texts.withColumn("piece", F.col("piece").cast("long")).dropDuplicates(["key", "piece"])
    return placed.join(texts, ["key", "piece"]).select(*[c for c in placed.columns if c != "key"], "text")


def _placed(docs: DataFrame, capacities: Sequence[int], size: Column) -> DataFrame:
    """What ``pack_documents`` returns, with the ``key`` of each document's row."""
    pieces = pieces_of(docs, size, max(capacities))
    shards = max(2, -(-pieces.count() // SHARD_PIECES))
    schema = ("shard long, sequence long, capacity long, offset long, doc_id long, piece long, start long, length long, key long")

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("key", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_numpy()
        bins, offsets, final = pack(lengths, capacities)
        return pa.table({"shard": table["shard"], "sequence": bins, "capacity": final[bins], "offset": offsets,
                         **{c: table[c] for c in ("doc_id", "piece", "start", "length", "key")}})

    # copies of a row go to different shards, so that no sequence repeats a text
    copy = F.row_number().over(Window.partitionBy("key", "piece").orderBy("start"))
    dealt = pieces.withColumn("copy", copy).withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(7), "key", "piece") % shards + F.col("copy"), F.lit(shards))).drop("copy")
    return dealt.groupBy("shard").applyInArrow(pack_shard, schema)
