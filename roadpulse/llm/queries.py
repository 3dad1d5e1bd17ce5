"""The corpus operators applied to whole tables of a folder, each as ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (
    centroid_clusters,
    decontamination,
    exact_copies,
    fill_in_middle,
    language_id,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    substring_dedup,
    token_counts,
    toxicity,
)
from roadpulse.llm.tables import read_table

#: A document with more tokens needs more than one window of a short-context model.
SHORT_CONTEXT_TOKENS = 512


def byte_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is."""
    return toxicity.toxicity_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.passage_report(docs, benchmark)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats an earlier passage."""
    return substring_dedup.repeat_report(read_table(spark, tables_dir, "documents"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each web page."""
    return language_id.identify_languages(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, and whether they exceed a short context."""
    counts = token_counts.token_counts(read_table(spark, tables_dir, "documents"), byte_vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > SHORT_CONTEXT_TOKENS)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document is by the trained classifier."""
    return quality_classifier.quality_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), byte_vocabulary())
    return pieces.withColumn("ids", F.crc32("ids")).select(
        "doc_id", "start", "length", F.col("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return near_duplicates.near_duplicate_report(read_table(spark, tables_dir, "documents"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether rules and outlier test keep it."""
    return quality_rules.quality_verdicts(read_table(spark, tables_dir, "documents"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding vector."""
    return centroid_clusters.cluster_report(read_table(spark, tables_dir, "embeddings"))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut for fill-in-middle training."""
    return fill_in_middle.fill_in_middle_report(read_table(spark, tables_dir, "documents"))


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of each document."""
    return exact_copies.copy_report(read_table(spark, tables_dir, "documents"))
