"""Quality rules with a ledger of failures.

Every rule is tested once per document. The ledger keeps the measurements and one bit per failed rule,
so policies (which rules count, from which version on) and ablations (what a rule removes by itself) are
bitwise operations on a narrow table; texts are read once. All measuring stays within a document's own
row, so the ledger needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.sql_text import lines, words

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_text_lines", "n_dup_lines",
                "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``failed`` is a condition on the measurements. A bit keeps its meaning for ever: append, never reuse."""

    bit: int
    name: str
    failed: Column


@dataclass(frozen=True)
class Policy:
    """A version of the filter: a document that fails one of these rules is dropped."""

    version: str
    rules: tuple[str, ...]


BASE = Policy("base", ("few_words", "repeated_phrases"))
STRICT = Policy("strict", (*BASE.rules, "symbols", "shouting", "repeated_lines", "word_length"))


def default_rules() -> list[Rule]:
    n = F.col("n_words")
    return [
        Rule(0, "few_words", n < 50),
        Rule(1, "repeated_phrases", 100 * F.col("n_repeat_words") > 50 * n),
        Rule(2, "symbols", 5 * F.col("n_symbols") > n),
        Rule(3, "shouting", 5 * F.col("n_exclamations") > n),
        Rule(4, "repeated_lines", 2 * F.col("n_dup_lines") > F.col("n_text_lines")),
        Rule(5, "word_length", (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 20 * n)),
    ]


def measure(docs: DataFrame) -> DataFrame:
    """The documents' measurements in place of their ``text``; other columns stay.

    ``n_repeat_words`` counts the words inside three-word windows that the text holds twice or more,
    ``n_dup_lines`` the lines with a word that equal an earlier line. A null or empty text measures 0
    throughout. Columns of ``docs`` named like a measurement are replaced. Repeated rows are measured alike.
    """
    text, w, keys, ranked, twice = (F.col(c) for c in ("__text", "__words", "__keys", "__ranked", "__twice"))
    last = F.size(w) - 3

    def window(i: Column) -> Column:
        return F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))

    def same_as(i: Column, x: Column) -> Column:
        return F.coalesce(F.get(ranked, i)["key"] == x["key"], F.lit(False))

    staged = (
        docs.drop(*MEASUREMENTS)
        .withColumn("__text", F.coalesce("text", F.lit("")))
        .withColumn("__words", words(text))
        .withColumn("__lines", F.filter(lines(text), lambda line: line.rlike("[^ \\t-\\r]")))
        .withColumn("__keys", F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window)))
        # only texts that repeat a window pay for sorting: equal windows then become neighbours
        .withColumn("__ranked", F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.sort_array(F.transform(
            keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))))
        .withColumn("__twice", F.sort_array(F.transform(
            F.filter(ranked, lambda x, i: same_as(i - 1, x) | same_as(i + 1, x)), lambda x: x["at"])))
    )
    # each repeated window adds the words that the next one doesn't cover
    covered = F.aggregate(
        F.transform(twice, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(twice, i + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    # a row made by a generator: filters on measurements stay above it instead of measuring again and again
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (*MEASUREMENTS, "text")]
    return staged.select(*others, F.explode(F.array(F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        F.size("__lines").cast("long").alias("n_text_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    ))).alias("__measured")).select(*others, "__measured.*")


def rule_ledger(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Measurements and ``failed_rules``, a bit mask of the rules that each document fails."""
    bits = F.lit(0).cast("long")
    for rule in rules or default_rules():
        bits = bits.bitwiseOR(F.when(rule.failed, F.lit(1 << rule.bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return measure(docs).withColumn("failed_rules", bits)


def mask_of(policy: Policy, rules: Sequence[Rule] | None = None) -> int:
    bits = {rule.name: 1 << rule.bit for rule in rules or default_rules()}
    return sum(bits[name] for name in policy.rules)


def passes(policy: Policy, rules: Sequence[Rule] | None = None) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask_of(policy, rules)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: Policy, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only it drops.

    One row of counts is aggregated over the ledger, then turned into a row per rule.
    """
    mask = mask_of(policy, rules)
    own = [r for r in rules or default_rules() if r.name in policy.rules]
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long"))
    counts = ledger.agg(*[x for r in own for x in (
        F.count_if(failed.bitwiseAND(F.lit(1 << r.bit).cast("long")) != 0).alias(f"{r.name}_any"),
        F.count_if(failed == 1 << r.bit).alias(f"{r.name}_only"))])
    return counts.select(F.explode(F.array(*[F.struct(
        F.lit(policy.version).alias("version"), F.lit(r.name).alias("rule"), F.col(f"{r.name}_any").alias("n_failed"),
        F.col(f"{r.name}_only").alias("n_dropped_by_it_alone")) for r in own])).alias("x")).select("x.*")
