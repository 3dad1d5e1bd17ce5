"""Keeping the silver tables current as bronze days land.

Both tables are stored by delivery day.  For each day that bronze announces, its
rows go through the same silver rules as in the batch build and replace that day.
Bronze files hold one day each, so the rows need no shuffle on their way.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.silver import silver_accidents, silver_weather
from roadpulse.sources.bronze import DELIVERY_DATE
from roadpulse.sources.store import BronzeStore
from roadpulse.streaming.updates import announce, follow

TABLES = {"silver_accidents": silver_accidents, "silver_weather": silver_weather}


@dataclass
class SilverStream:
    """Two silver tables under ``root`` that follow the days of a bronze store."""

    spark: SparkSession
    bronze: BronzeStore
    bronze_notices: str
    bronze_columns: list[str]
    root: str

    @property
    def notices(self) -> str:
        """Folder of this layer's own notices."""
        return f"{self.root}/updated_days"

    def store(self, table: str) -> BronzeStore:
        return BronzeStore(self.spark, f"{self.root}/{table}")

    def update(self, days: list[dt.date]) -> None:
        """Work out ``days`` of both tables from bronze as it is now."""
        bronze = self.bronze.days(self.bronze_columns)
        if bronze is not None:
            for table, build in TABLES.items():
                self.store(table).replace_days(build(bronze.where(F.col(DELIVERY_DATE).isin(days)), DELIVERY_DATE), days, in_day_files=True)
        announce(self.spark, self.notices, days)

    def start(self, notices_per_batch: int = 50, available_now: bool = True) -> StreamingQuery:
        return follow(self.spark, self.bronze_notices, f"{self.root}/_checkpoint", self.update, notices_per_batch, available_now)

    def table(self, table: str) -> DataFrame | None:
        """A silver table as it stands, or None before any of its rows landed."""
        rows = self.store(table).days()
        return None if rows is None else rows.drop(DELIVERY_DATE)
