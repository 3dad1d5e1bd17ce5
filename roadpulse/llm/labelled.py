"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls into one of ``folds`` parts by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` documents with each label, 0 and 1, picked by a hash of their ids.

    Columns: ``doc_id``, ``text``, ``label`` and ``weight``, which restores the
    share that the label has among all usable rows.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = known.where(usable & F.col("label").isin(0, 1)).dropna()
    sizes = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    picked = [
        known.where(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(per_class)
        .withColumn("weight", F.lit(size / min(size, per_class) / sum(sizes.values())))
        for value, size in sorted(sizes.items())
    ]
    if not picked:
        picked = [known.withColumn("weight", F.lit(1.0))]
    chosen = reduce(DataFrame.unionByName, picked)
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
