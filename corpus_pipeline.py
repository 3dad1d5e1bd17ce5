"""Training-text pipeline: from raw documents to packed token sequences.

Each stage takes the documents that the stage before it kept and returns those
that it keeps, with the same columns; the last one returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.decontamination import without_contaminated
from roadpulse.llm.near_duplicates import one_of_each_group
from roadpulse.llm.packing import pack_documents
from roadpulse.llm.quality_classifier import good_documents
from roadpulse.llm.queries import byte_vocabulary
from roadpulse.llm.substring_dedup import without_repeats
from roadpulse.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on ``labels``, rejects."""
    return good_documents(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already has."""
    kept = without_repeats(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a ``benchmark`` item."""
    return without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay what is left into token sequences of fixed length."""
    return pack_documents(docs, byte_vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over ``documents``; each stage's result is written once and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
