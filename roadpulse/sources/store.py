"""The bronze store: day partitions, a snapshot kept apart, and a load log.

Layout under one root folder::

    <root>/days/situation_date=YYYY-MM-DD/part-*.parquet   one partition per delivery day
    <root>/snapshot/part-*.parquet                          all days up to a date, replaced whole
    <root>/load_log/part-*.parquet                          one row per event of a load attempt
    <root>/manifest/part-*.parquet                          every listed file of the last load, and why it was rejected

Day partitions are written with dynamic partition overwrite: a load replaces
exactly the days it writes and nothing else, and a write that dies leaves no
partial day behind (Spark's commit protocol moves files in at job commit).
Before a write, rows that don't come from files of one day each are rebalanced on the delivery day; adaptive
execution then splits a day too large for one task and merges small ones, so
a day holding a third of all rows still spreads over many tasks.

The load log records, for every day a load writes, the attempt's start and
then its end and status.  A day is landed when its latest attempt
committed; that is what the next load uses to skip days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from roadpulse.sources.bronze import DELIVERY_DATE

LOG_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType(), False),
    T.StructField("situation_date", T.DateType(), False),
    T.StructField("started_at", T.TimestampNTZType(), False),
    T.StructField("finished_at", T.TimestampNTZType(), True),
    T.StructField("status", T.StringType(), True),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("situation_date", T.DateType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("header", T.StringType()),
])

STATUS_COMMITTED = "committed"
STATUS_FAILED = "failed"


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


class BronzeStore:
    """Day-partitioned bronze, its snapshot and its load log under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def days_path(self) -> str:
        return f"{self.root}/days"

    @property
    def snapshot_path(self) -> str:
        return f"{self.root}/snapshot"

    @property
    def log_path(self) -> str:
        return f"{self.root}/load_log"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    # -- reading -----------------------------------------------------------

    def _read(self, path: str, schema: T.StructType | None = None) -> DataFrame | None:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            df = reader.option("mergeSchema", "true").parquet(path)
            df.schema  # resolve now so a missing folder fails here
            return df
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def days(self, columns: list[str] | None = None) -> DataFrame | None:
        """All day partitions as one table, or None when there are none.

        With ``columns``, text but for the delivery date, no file is opened to learn its
        schema, days without a column have NULLs in it, and an empty store gives no rows.
        """
        if columns is None:
            return self._read(self.days_path)
        fields = [T.StructField(c, T.StringType()) for c in columns if c != DELIVERY_DATE]
        schema = T.StructType([*fields, T.StructField(DELIVERY_DATE, T.DateType())])
        days = self._read(self.days_path, schema)
        return (self.spark.createDataFrame([], schema) if days is None else days).select(*columns)

    def days_between(self, first: dt.date, last: dt.date, columns: list[str] | None = None) -> DataFrame | None:
        """Day partitions with ``first <= situation_date <= last``; others are not read."""
        df = self.days(columns)
        if df is None:
            return None
        return df.where(F.col(DELIVERY_DATE).between(F.lit(first), F.lit(last)))

    def snapshot(self) -> DataFrame | None:
        return self._read(self.snapshot_path)

    def manifest(self) -> DataFrame | None:
        """The files that the last load listed, with their headers and the reasons of rejected ones."""
        return self._read(self.manifest_path, MANIFEST_SCHEMA)

    def log(self) -> DataFrame:
        """One row per attempt: its latest event wins (an end beats a start)."""
        events = self._read(self.log_path, LOG_SCHEMA)
        if events is None:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return events.groupBy("attempt_id").agg(
            F.max_by(F.struct("situation_date", "started_at", "finished_at", "status"),
                     F.col("finished_at").isNotNull().cast("int")).alias("e")
        ).select("attempt_id", "e.*")

    # -- writing -----------------------------------------------------------

    def write_manifest(self, manifest: DataFrame) -> None:
        manifest.write.mode("overwrite").parquet(self.manifest_path)

    def append_log(self, rows: list[tuple]) -> None:
        if rows:
            self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def seed_log(self, events: DataFrame) -> None:
        """Adopt attempt history from an earlier loader (same columns as the log)."""
        events.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields]).write.mode("append").parquet(self.log_path)

    def _next_attempt_id(self) -> int:
        current = self.log().agg(F.max("attempt_id")).first()[0]
        return (current or 0) + 1

    def write_days(self, bronze: DataFrame, days: Iterable[dt.date], in_day_files: bool = False) -> list[dt.date]:
        """Replace the partitions of ``days`` with their rows in ``bronze``.

        Every written day gets a started event before the write and a
        committed (or failed) event after it.  Days not listed are not
        touched.  ``in_day_files`` is that of :meth:`replace_days`.  Returns the days written.
        """
        days = sorted(set(days))
        if not days:
            return []
        first_id = self._next_attempt_id()
        started = _now()
        attempts = [(first_id + i, d, started, None, None) for i, d in enumerate(days)]
        self.append_log(attempts)
        try:
            self.replace_days(bronze, days, in_day_files)
        except Exception:
            self.append_log([(a, d, s, _now(), STATUS_FAILED) for a, d, s, _, _ in attempts])
            raise
        self.append_log([(a, d, s, _now(), STATUS_COMMITTED) for a, d, s, _, _ in attempts])
        return days

    def _first_files(self, days: Iterable[dt.date]) -> dict[dt.date, str]:
        """One file name of each of ``days`` that has rows; a write gives a day's files new names."""
        stored = self._read(self.days_path, T.StructType([T.StructField(DELIVERY_DATE, T.DateType())]))
        if stored is None or not days:
            return {}
        named = stored.where(F.col(DELIVERY_DATE).isin(list(days))).select(DELIVERY_DATE, F.col("_metadata.file_name").alias("name"))
        return {row[0]: row[1] for row in named.groupBy(DELIVERY_DATE).agg(F.min("name")).collect()}

    def replace_days(self, bronze: DataFrame, days: list[dt.date], in_day_files: bool = False) -> None:
        """Write the partitions of ``days`` anew, without a log entry.

        The write leaves days without rows alone.  Those that still have
        their earlier files are emptied after it.  Rows read from files that
        hold one day each (``in_day_files``) are written as they come, not shuffled.
        """
        before = self._first_files(days)
        rows = bronze.where(F.col(DELIVERY_DATE).isin(days))
        if not in_day_files:
            rows = rows.hint("rebalance", DELIVERY_DATE)
        (rows.write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(DELIVERY_DATE)
             .parquet(self.days_path))
        after = self._first_files(before)
        for day in sorted(day for day, name in before.items() if after.get(day) == name):
            nothing = self.spark.createDataFrame([], rows.drop(DELIVERY_DATE).schema)
            nothing.write.mode("overwrite").parquet(f"{self.days_path}/{DELIVERY_DATE}={day.isoformat()}")

    def refresh_snapshot(self, as_of: dt.date, columns: list[str] | None = None) -> None:
        """Replace the snapshot with every stored day on or before ``as_of``."""
        days = self.days(columns)
        if days is None:
            return
        # Stored day files are already sized by the day writes, so the copy
        # keeps their splits instead of shuffling all of bronze again.
        days.where(F.col(DELIVERY_DATE) <= F.lit(as_of)).write.mode("overwrite").parquet(self.snapshot_path)
