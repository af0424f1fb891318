"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept. Its result is written as
Parquet to the session's shared checkpoint folder and read again, so a lost executor repeats no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import line_dedup, mixing, packing, quality_classifier, similarity_join
from tillsight.llm.labelled import labelled_sample
from tillsight.llm.sql_text import stored
from tillsight.sources.tables import read_table

GOOD = 0.5  # documents that are likelier bad than good are rejected


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", quality_classifier.SAMPLE)
    scored = quality_classifier.score_documents(docs, quality_classifier.train(*sample))
    return scored.where(F.col("score") >= GOOD).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each widely shared line in one document only."""
    return line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similarity_join.without_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents until the sources have their target weights."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in training sequences, with the text of every piece."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
