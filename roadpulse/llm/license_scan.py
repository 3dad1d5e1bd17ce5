"""Licences of files: by their own notices, else by the licence file of the nearest folder above.

A file's own notices are full licence texts, standard headers, sentences that name
a licence and SPDX identifiers.  A file without any inherits what the licence files
of its nearest ancestor folder say, found by joining folder paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.licence_notices import NOTICE, LicenceNotices
from roadpulse.llm.tables import small_batches, stored

#: File names that speak for their whole folder.
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|notice)[^/]*$"


def file_licenses(files: DataFrame) -> DataFrame:
    """One row per file: ``doc_id``, ``path``, ``licenses``, ``origin`` and ``folder``.

    ``files`` has ``doc_id``, ``path`` (parts joined by ``/``) and ``text``.
    ``licenses`` lists the names found, sorted; ``origin`` is ``own`` for notices in
    the file's text, ``inherited`` for those of the licence files in ``folder``, the
    nearest folder at or above the file that has any, and null if neither exists.
    Missing texts have no notices, and files without a path inherit nothing.
    """
    shared = files.sparkSession.sparkContext.broadcast(LicenceNotices())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = shared.value
        for batch in small_batches(batches):
            own = [notices.of(text) or None if text else None for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["path"], pa.array(own, pa.list_(pa.string()))], ["doc_id", "path", "own"])

    text = files["text"].cast("string")
    speaking = files.select(
        files["doc_id"].cast("long").alias("doc_id"), files["path"].cast("string").alias("path"), F.when(text.rlike(NOTICE), text).alias("text")
    )
    rows = stored(speaking.mapInArrow(find, "doc_id long, path string, own array<string>"))

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    by_folder = rows.where(F.col("path").rlike(LICENCE_FILE)).select(folder.alias("folder"), F.explode("own").alias("license"))
    by_folder = by_folder.groupBy("folder").agg(F.array_sort(F.collect_set("license")).alias("granted"))
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    # Folders hold many files each, so the search runs over distinct folders.
    folders = rows.select(folder.alias("own_folder"), F.array_distinct(above).alias("above")).dropna().distinct()
    nearest = folders.select("own_folder", F.explode("above").alias("folder")).join(by_folder, "folder")
    nearest = nearest.groupBy("own_folder").agg(
        F.max_by(F.struct("folder", "granted"), F.length("folder") + F.when(F.col("folder") == "", -1).otherwise(0)).alias("nearest")
    )
    joined = rows.withColumn("own_folder", folder).join(nearest, "own_folder", "left")
    has_own = F.col("own").isNotNull()
    return joined.select(
        "doc_id",
        "path",
        F.coalesce("own", "nearest.granted").alias("licenses"),
        F.when(has_own, "own").when(F.col("nearest").isNotNull(), "inherited").alias("origin"),
        F.when(~has_own, F.col("nearest.folder")).alias("folder"),
    )
