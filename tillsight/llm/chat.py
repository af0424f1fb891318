"""Formatting conversations into training windows.

A turn reads ``<|im_start|>role``, a line feed, its text and ``<|im_end|>``. Long conversations become
several windows: prefix sums of turn tokens place every turn in one window, the leading system turn and a limited
history are repeated before it, and only assistant texts that are new in a window carry loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.sql_text import word_count

START, END = "<|im_start|>", "<|im_end|>"
_TURN_TOKENS = 4  # what the template adds to a turn


def escape(text: Column) -> Column:
    """Break up control strings inside a text, so that ``unescape`` can restore them."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def escape_role(role: Column) -> Column:
    """As ``escape``, and on one line."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n"))


def unescape(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("<\\n"), F.lit("\n"))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def _spans(turns: DataFrame, max_tokens: int, history: int) -> DataFrame:
    """Every turn once per window that shows it: ``conv_id, span, at, fresh, role, text``.

    The conversation's tokens are cut into cells; turns inside one cell share a window, and a turn that crosses into
    the next cell has a window of its own. So no window exceeds its budget unless a single turn does.
    """
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    body = F.when(F.col("lead"), F.lit(0)).otherwise(F.col("tokens"))
    placed = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tokens", word_count(F.col("text")) + _TURN_TOKENS)
        .withColumn("at", F.row_number().over(in_order))
        .withColumn("lead", (F.col("at") == 1) & (F.col("role") == "system"))
        .withColumn("till", F.sum(body).over(so_far))
        .withColumn("since", F.col("till") - body)
        .withColumn("lead_tokens", F.max(F.when(F.col("lead"), F.col("tokens")).otherwise(0)).over(conversation))
        .withColumn("cell", F.greatest(F.lit(history), F.lit(max_tokens - history) - F.col("lead_tokens")))
        .withColumn("first_cell", F.expr("since div cell"))
        .withColumn("own", 2 * F.col("first_cell") + F.when(F.expr("(till - 1) div cell") > F.col("first_cell"), 1).otherwise(0))
        .withColumn("first_span", F.coalesce(F.min(F.when(~F.col("lead"), F.col("own"))).over(conversation), F.lit(0)))
        .withColumn("end", F.max("till").over(conversation))
    )
    # a turn is history where a later window starts at most `history` tokens after the turn's start
    shown = F.when(F.col("lead"), F.sequence("first_span", F.expr("2 * (end div cell) + 1"))).otherwise(F.array_union(
        F.array("own"), F.filter(F.sequence(F.expr("2 * (till div cell)"), F.expr(f"2 * (greatest(till, since + {history}) div cell) + 1")),
                                 lambda span: span > F.col("own"))))
    own = F.when(F.col("lead"), F.col("first_span")).otherwise(F.col("own"))
    window = Window.partitionBy("conv_id", "span")
    return (
        placed.withColumn("span", F.explode(shown)).withColumn("fresh", F.col("span") == own)
        .withColumn("starts", F.min(F.when(F.col("fresh"), F.col("since"))).over(window))
        .where(F.col("fresh") | (F.col("starts").isNotNull() & (F.col("lead") | (F.col("starts") - F.col("since") <= history))))
        .select("conv_id", "span", "at", "fresh", "role", "text")
    )


def format_conversations(turns: DataFrame, max_tokens: int = 2048, history: int = 512) -> DataFrame:
    """Training windows of all conversations.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out. Turns follow ``turn``, null first; equal
    numbers follow role and text, and repeated rows are turns of their own. Null roles and texts
    are empty; rows without ``conv_id`` form one conversation. ``max_tokens`` bounds a window in words plus
    the template's share, save for one that a single long turn or system turn exceeds.

    Returns ``conv_id, span, text, n_repeated, loss_spans``: windows follow ``span``, the first ``n_repeated`` turns of a
    window are repeats from earlier ones, and each loss span is a ``start`` (from 0) and ``length`` in code points.
    """
    piece = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"),
        (t["fresh"] & (t["role"] == "assistant")).alias("loss")))
    tail = f"{END}\n"
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["head"])
        span = F.struct(start.alias("start"), F.length(x["body"]).alias("length"))
        return F.struct((start + F.length(x["body"]) + len(tail)).alias("at"),
                        F.when(x["loss"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return (
        _spans(turns, max_tokens, history).groupBy("conv_id", "span")
        .agg(F.sort_array(F.collect_list(F.struct("at", "fresh", "role", "text"))).alias("turns"))
        .withColumn("pieces", piece)
        .select("conv_id", "span",
                F.array_join(F.transform("pieces", lambda x: F.concat(x["head"], x["body"], F.lit(tail))), "").alias("text"),
                F.size(F.filter("turns", lambda t: ~t["fresh"])).alias("n_repeated"),
                F.aggregate("pieces", nothing, add, lambda done: done["spans"]).alias("loss_spans"))
    )


def read_back(windows: DataFrame) -> DataFrame:
    """What formatted windows hold: ``fresh_turns`` (role and text of each turn shown first here) and ``targets``
    (the text under the loss mask), both unescaped."""
    turns = F.split("text", r"<\|im_start\|>")
    fresh = F.slice(turns, F.col("n_repeated") + 2, F.greatest(F.size(turns) - F.col("n_repeated") - 1, F.lit(0)))
    return windows.withColumns({
        "fresh_turns": F.transform(fresh, lambda t: unescape(F.substring_index(t, END, 1))),
        "targets": F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"]))),
    })
