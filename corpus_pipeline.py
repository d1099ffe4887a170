"""Prepares a document table for language-model training, stage by stage.

Every stage takes (spark, docs, tables_root) and works on all documents
that the one before it kept; its result is written as Parquet and read
again as the next one's input. All stages but the last return the columns
of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cogspark.llm import language, line_dedup, minhash_dedup, mixing, queries
from cogspark.llm.stored import free_name, stored


def recognised_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a recognisable language go."""
    return language.detected(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lines that an earlier document or line holds go, and so do documents of which nothing stays."""
    cleaned = line_dedup.without_repeated_lines(docs, free_name(docs, "repeats")).where(F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents with mostly the same wording, the one with the smallest doc_id stays."""
    return minhash_dedup.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources are repeated or thinned out to their target weights."""
    mixed = mixing.mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token counts and digests of the final texts."""
    return queries.tokenized(docs)


STAGES = [
    ("language ID", recognised_language),
    ("line dedup", unrepeated_lines),
    ("near-duplicate documents", one_of_near_duplicates),
    ("source mix", mixed_sources),
    ("BPE tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the document table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
