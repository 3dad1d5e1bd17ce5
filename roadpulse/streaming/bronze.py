"""Landing deliveries into bronze as a stream of file arrivals.

The source is a folder of arrival notices: Parquet rows with the listing
columns (``file_name``, ``received_at``, ``header``), one row per file that
reached the landing folder.  Each micro-batch judges its files, reports the
rejected ones, and writes each accepted file's records into its day
partition.  A batch reads only the records of its own files: from the
record store filtered on those file names (a pushed-down ``IN`` filter), or
straight from the CSV files in the landing folder.

Exactly once: the stream's checkpoint fixes which notices belong to which
micro-batch; a batch replaces its days' partitions (dynamic partition
overwrite), so re-running a batch after a failure rewrites the same rows;
and a log of loaded file names, tagged by batch id, keeps a file name seen
in an earlier batch from being loaded again.  Written days are announced to the
layers that follow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from roadpulse.sources.bronze import DELIVERY_DATE, bronze_from_records, bronze_layout
from roadpulse.sources.delivery_csv import read_delivery_csvs
from roadpulse.sources.manifest import accepted_deliveries, load_manifest
from roadpulse.sources.store import BronzeStore
from roadpulse.streaming.updates import announce

LISTING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("header", T.StringType(), True),
])


# Records of a batch's files: (file names, their listing rows) -> records.
RecordReader = Callable[[list[str], DataFrame], DataFrame]


def records_from_table(records: DataFrame) -> RecordReader:
    """Read a batch's records from the record store, by file name."""
    return lambda names, listing: records.where(F.col("source_file").isin(names))


def records_from_csv(spark: SparkSession, landing_dir: str, columns: list[str]) -> RecordReader:
    """Read a batch's records from its CSV files in the landing folder."""
    return lambda names, listing: read_delivery_csvs(spark, landing_dir, listing, columns)


class BronzeStream:
    """A bronze store fed by a stream of delivery arrivals."""

    def __init__(self, spark: SparkSession, arrivals_dir: str, read_records: RecordReader, root: str):
        self.spark = spark
        self.arrivals_dir = arrivals_dir
        self.read_records = read_records
        self.root = root.rstrip("/")
        self.store = BronzeStore(spark, f"{self.root}/bronze")

    @property
    def loaded_path(self) -> str:
        return f"{self.root}/loaded_files"

    @property
    def notices(self) -> str:
        """Folder of notices that name the days written."""
        return f"{self.root}/updated_days"

    @property
    def rejected_path(self) -> str:
        return f"{self.root}/rejected_files"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def _loaded_before(self, epoch_id: int) -> DataFrame | None:
        try:
            loaded = self.spark.read.schema("file_name string, situation_date date, epoch_id long").parquet(self.loaded_path)
            loaded.schema
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return loaded.where(F.col("epoch_id") < epoch_id).select("file_name")

    def land_batch(self, arrivals: DataFrame, epoch_id: int) -> None:
        """Judge one micro-batch of arrivals and land its new accepted files."""
        rejected = load_manifest(arrivals).where(~F.col("accepted")).select("file_name", "received_at", "reason")
        (rejected.withColumn("epoch_id", F.lit(epoch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch_id").parquet(self.rejected_path))

        # A file may be announced more than once, also within one batch.
        accepted = accepted_deliveries(arrivals).dropDuplicates(["file_name"])
        seen = self._loaded_before(epoch_id)
        if seen is not None:
            accepted = accepted.join(seen, "file_name", "left_anti")
        rows = accepted.collect()
        if rows:
            local = self.spark.createDataFrame(rows, accepted.schema)
            names = [r["file_name"] for r in rows]
            records = self.read_records(names, arrivals.where(F.col("file_name").isin(names)))
            # Spark can't tell how small the list is; without the hint it shuffles the records to join them.
            bronze = bronze_from_records(records, F.broadcast(local), bronze_layout(local))
            self.store.write_days(bronze, [r[DELIVERY_DATE] for r in rows])
        announce(self.spark, self.notices, [r[DELIVERY_DATE] for r in rows])
        loaded = self.spark.createDataFrame(
            [(r["file_name"], r[DELIVERY_DATE], epoch_id) for r in rows],
            "file_name string, situation_date date, epoch_id long",
        )
        (loaded.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch_id").parquet(self.loaded_path))

    def start(self, files_per_batch: int = 10, available_now: bool = True) -> StreamingQuery:
        """Start consuming arrivals; ``available_now`` processes what is there and stops."""
        arrivals = (self.spark.readStream.schema(LISTING_SCHEMA)
                    .option("maxFilesPerTrigger", files_per_batch)
                    .option("recursiveFileLookup", "true")
                    .parquet(self.arrivals_dir))
        writer = arrivals.writeStream.foreachBatch(self.land_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def bronze(self, columns: list[str]) -> DataFrame | None:
        """Bronze as landed so far, with ``columns`` (merged across days)."""
        return self.store.days(columns)

    def rejected(self) -> DataFrame:
        """Each rejected file once, with the reason and the number of the batch in which it first arrived."""
        reports = self.spark.read.schema("file_name string, received_at timestamp_ntz, reason string, epoch_id long").parquet(self.rejected_path)
        return reports.groupBy("file_name").agg(
            F.min_by("reason", "epoch_id").alias("reason"), F.min("epoch_id").cast("long").alias("batch_id")
        )
