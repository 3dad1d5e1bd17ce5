"""Keeping the gold marts current as silver days change.

A mart is made from sums (:mod:`roadpulse.operators.marts`).  They are stored per
delivery day: for each day that silver announces, its sums are worked out anew, and
the mart is written from the sums of all days.  Late days thus update earlier
groups, and accident and weather rows meet on their ID whatever order they came in.
An ID's pairs are never built, so a hot ID costs no more than its rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.marts import MARTS
from roadpulse.sources.bronze import DELIVERY_DATE
from roadpulse.sources.store import BronzeStore
from roadpulse.streaming.silver import SilverStream
from roadpulse.streaming.updates import follow


@dataclass
class MartStream:
    """One mart, named as in ``MARTS``, kept under ``root``."""

    spark: SparkSession
    silver: SilverStream
    mart: str
    root: str

    @property
    def path(self) -> str:
        return f"{self.root}/{self.mart}"

    def update(self, days: list[dt.date]) -> None:
        """Replace the sums of ``days``, then the mart."""
        mart, sums = MARTS[self.mart], []
        for side in mart.sides:
            rows = self.silver.store(side.table).days()
            if rows is None:
                return
            store = BronzeStore(self.spark, f"{self.path}_sums/{side.table}")
            parts = side.parts(rows.where(F.col(DELIVERY_DATE).isin(days)), DELIVERY_DATE)
            store.replace_days(parts, days, in_day_files=side.by_id)
            sums.append(store.days())
        if all(parts is not None for parts in sums):
            mart.finish(*(side.add_up(parts) for side, parts in zip(mart.sides, sums, strict=True))).write.mode("overwrite").parquet(self.path)

    def start(self, notices_per_batch: int = 50, available_now: bool = True) -> StreamingQuery:
        return follow(self.spark, self.silver.notices, f"{self.path}_checkpoint", self.update, notices_per_batch, available_now)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path)
