"""Jobs over the text tables: each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    chat, hard_negatives, language_id, language_model, line_dedup, mixing, packing, periodic_runs, quality_classifier,
    quality_rules, similarity_join, topk, toxicity,
)
from tillsight.llm.labelled import in_fold, labelled_sample
from tillsight.llm.vectors import scaled_vectors
from tillsight.sources.tables import read_table


def filter_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, whether it fails the base rules, and whether the strict policy keeps it."""
    ledger = quality_rules.rule_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STRICT).alias("kept"), "failed_rules")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as shared with others, and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of 150% of all words, sources weighing 3, 1, 2 in turn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.with_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns`` formatted into training windows, and what reading the windows back yields."""
    windows = chat.read_back(chat.format_conversations(turns))
    parts = F.struct("span", F.array_join(F.transform("fresh_turns", lambda t: F.concat(t, F.lit("\n"))), "").alias("turns"),
                     F.array_join("targets", "").alias("loss"))
    return windows.groupBy("conv_id").agg(
        F.sum(F.size("fresh_turns")).alias("n_turns"), F.sort_array(F.collect_list(parts)).alias("parts"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
    ).select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(F.array_join("parts.loss", "")).cast("long").alias("loss_chars"),
        F.sha2(F.array_join("parts.loss", ""), 256).alias("loss_sha256"), "formatted_chars")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document stands in training sequences of 512 to 4096 words."""
    return packing.pack_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners, by inner product, of every vector whose id is divisible by 20."""
    vectors = scaled_vectors(read_table(spark, data_dir, "embeddings"), 64)
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0)


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every document under links of 90% or more common three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return similarity_join.similarity_classes(docs, width=3, percent=90).select("doc_id", "n_shingles", "component_id")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled documents outside the held-out fold."""
    held_out = in_fold("doc_id", 4, 2)
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = quality_classifier.train(*labelled_sample(docs, labels.where(~held_out), "quality", quality_classifier.SAMPLE))
    scored = quality_classifier.score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def tag_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and the toxic spans of every document, learned outside the held-out fold."""
    held_out = in_fold("doc_id", 3, 1)
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = toxicity.train(*labelled_sample(docs, labels.where(~held_out), "toxic", toxicity.SAMPLE))
    scored = toxicity.score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic_spans")


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document under a word count baseline and a backoff model of the training fold."""
    held_out = in_fold("doc_id", 7, 2)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return language_model.score_documents(docs, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    held_out = in_fold("doc_id", 4, 2)
    docs = read_table(spark, data_dir, "documents")
    net = language_id.train(*language_id.language_sample(docs.where(~held_out)))
    return language_id.identify(docs.select("doc_id", "text"), net).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mine_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every vector whose id is divisible by 50; ``vectors`` has ``vec_id, embedding, label``."""
    return hard_negatives.mine(scaled_vectors(vectors, 256), F.col("vec_id") % 50 == 0)


def find_repetitions(docs: DataFrame) -> DataFrame:
    """Per document: its runs of repeated words, the one that repeats most often, and a digest of the text without them."""
    def repeats_more(a: Column, b: Column) -> Column:
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(left != right, F.when(left > right, -1).otherwise(1)).when(
            a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1)).otherwise(
            F.signum(a["period"] - b["period"]).cast("int"))

    line = lambda r: F.concat_ws(",", *[r[x].cast("string") for x in ("start", "length", "period")])
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.get(F.array_sort("runs", repeats_more), F.lit(0)).alias("most"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "most.*", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
