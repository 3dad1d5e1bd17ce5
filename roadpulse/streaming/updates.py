"""Notices of changed delivery days, passed from one layer's stream to the next.

Each layer is stored by day.  After writing days, a layer appends a notice that
names them; notices are never changed.  The next layer's stream reads the notices
and works those days out anew from what is stored.  A day that is loaded again, a
repeated notice and a batch that is run again after a failure all lead to the same
stored days, so rows are neither lost nor counted twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

NOTICE_SCHEMA = "situation_date date"


def announce(spark: SparkSession, notices_dir: str, days: list[dt.date]) -> None:
    """Append a notice that ``days`` were written."""
    spark.createDataFrame([(day,) for day in days], NOTICE_SCHEMA).coalesce(1).write.mode("append").parquet(notices_dir)


def follow(spark: SparkSession, notices_dir: str, checkpoint: str, update: Callable[[list[dt.date]], None],
           notices_per_batch: int = 50, available_now: bool = True) -> StreamingQuery:
    """Call ``update`` with the days of new notices; ``available_now`` handles what is there and stops."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        days = sorted(row[0] for row in batch.distinct().collect())
        if days:
            update(days)

    notices = spark.readStream.schema(NOTICE_SCHEMA).option("maxFilesPerTrigger", notices_per_batch).parquet(notices_dir)
    writer = notices.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
