"""Reading the corpus tables and passing their texts to Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.plans.workspace import write_and_read

#: Rows handed to a task's Python code at a time, so that long texts never pile up.
ROWS_AT_A_TIME = 512


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<name>.parquet`` in the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def texts_as_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text as UTF-8 bytes; a missing text becomes an empty one."""
    text = F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary")
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), text.alias("text"))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_A_TIME) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def stored(rows: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so that later steps read them from there."""
    return write_and_read(rows, "corpus")
