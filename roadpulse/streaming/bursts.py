"""One alert for every hour in which many incidents start in one city, as deliveries land.

The stream follows the days that bronze announces.  What each delivery says of an hour is
stored by the day of the hour, so a batch reads the days it touches only, however late a
record is.  Alerts are stored under the delivery that completed the burst; a batch that runs
again after a failure writes the same ones.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.parsing import parse_wall_clock_seconds_ts
from roadpulse.sources.bronze import DELIVERY_DATE
from roadpulse.sources.store import BronzeStore
from roadpulse.streaming.updates import follow

HOUR = ("State", "City", "hour_start")
ALERTS_SCHEMA = "State string, City string, hour_start timestamp_ntz, alert_day date, n_incidents long"


def starts_by_hour(bronze: DataFrame) -> DataFrame:
    """Each ID once per city, hour and delivery, as ``n`` = 1; records without an ID are counted together."""
    hour = F.concat(F.substring("Start_Time", 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz")
    rows = bronze.where(parse_wall_clock_seconds_ts(F.col("Start_Time")).isNotNull()).withColumn("hour_start", hour)
    starts = rows.groupBy(*HOUR, "ID", DELIVERY_DATE).agg(F.count(F.lit(1)).alias("n"))
    return starts.withColumn("n", F.when(F.col("ID").isNull(), F.col("n")).otherwise(1)).withColumn("start_day", F.to_date("hour_start"))


def bursts(starts: DataFrame, arrivals: DataFrame, min_incidents: int) -> DataFrame:
    """The delivery with which each city and hour reached ``min_incidents``, and its incidents by then.

    ``arrivals`` gives the order of deliveries: ``situation_date``, ``received_at``, ``file_name``.
    """
    arrival = F.struct("received_at", "file_name", DELIVERY_DATE)
    ordered = starts.join(arrivals, DELIVERY_DATE).withColumn("arrival", arrival)
    first_seen = ordered.where("ID IS NOT NULL").groupBy(*HOUR, "ID").agg(F.min("arrival").alias("arrival"), F.lit(1).cast("long").alias("n"))
    without_id = ordered.where("ID IS NULL").select(*HOUR, "ID", "arrival", "n")
    new = first_seen.unionByName(without_id).groupBy(*HOUR, "arrival").agg(F.sum("n").alias("n"))
    so_far = new.withColumn("n_incidents", F.sum("n").over(Window.partitionBy(*HOUR).orderBy("arrival")))
    reached = so_far.where(F.col("n_incidents") >= min_incidents).groupBy(*HOUR).agg(F.min(F.struct("arrival", "n_incidents")).alias("first"))
    return reached.select(*HOUR, F.col(f"first.arrival.{DELIVERY_DATE}").alias(DELIVERY_DATE), "first.n_incidents")


@dataclass
class BurstStream:
    """Alerts under ``root`` that follow a bronze store whose deliveries land in order of arrival."""

    spark: SparkSession
    bronze: BronzeStore
    bronze_notices: str
    bronze_columns: list[str]
    arrivals: DataFrame
    root: str
    min_incidents: int = 3

    @property
    def alerts(self) -> BronzeStore:
        return BronzeStore(self.spark, f"{self.root}/alerts")

    def update(self, days: list[dt.date]) -> None:
        """Take in the deliveries of ``days`` and store the alerts that they complete."""
        bronze = self.bronze.days(self.bronze_columns)
        if bronze is None:
            return
        starts_path = f"{self.root}/starts"
        starts = starts_by_hour(bronze.where(F.col(DELIVERY_DATE).isin(days)))
        writer = starts.repartition("start_day", DELIVERY_DATE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("start_day", DELIVERY_DATE).parquet(starts_path)
        stored = self.spark.read.schema(starts.schema).parquet(starts_path)
        touched = [row[0] for row in stored.where(F.col(DELIVERY_DATE).isin(days)).select("start_day").distinct().collect()]
        found = bursts(stored.where(F.col("start_day").isin(touched)), self.arrivals, self.min_incidents)
        self.alerts.replace_days(found.where(F.col(DELIVERY_DATE).isin(days)), days)

    def start(self, notices_per_batch: int = 50, available_now: bool = True) -> StreamingQuery:
        return follow(self.spark, self.bronze_notices, f"{self.root}/_checkpoint", self.update, notices_per_batch, available_now)

    def result(self) -> DataFrame:
        """All alerts so far, one row per burst."""
        alerts = self.alerts.days()
        if alerts is None:
            return self.spark.createDataFrame([], ALERTS_SCHEMA)
        return alerts.select(*HOUR, F.col(DELIVERY_DATE).alias("alert_day"), "n_incidents")
