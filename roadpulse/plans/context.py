"""One run's inputs and the layers derived from them.

Every job starts from the landing listing (``delivery_files``) and the
parsed delivery records (``accident_reports``).  :class:`Deliveries` builds
the layers lazily and once per run: the accepted files, the bronze column
plan, bronze rows and the two silver tables.  Nothing is computed until a
job asks for it, so a job that needs only marts never writes bronze.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators.incidents import current_incidents
from roadpulse.operators.silver import silver_accidents, silver_weather
from roadpulse.plans.workspace import write_and_read
from roadpulse.sources.bronze import BronzeColumn, bronze_from_records, bronze_layout
from roadpulse.sources.manifest import accepted_deliveries, delivery_manifest
from roadpulse.sources.tables import read_table

DELIVERY_FILES = "delivery_files"
DELIVERY_RECORDS = "accident_reports"
LOAD_LOG = "landed_days"
REQUEST_LOG = "api_requests"


class Deliveries:
    """Input tables of one run and the bronze and silver layers over them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def delivery_files(self) -> DataFrame:
        return self.table(DELIVERY_FILES)

    @cached_property
    def records(self) -> DataFrame:
        return self.table(DELIVERY_RECORDS)

    @cached_property
    def manifest(self) -> DataFrame:
        return delivery_manifest(self.delivery_files)

    @cached_property
    def accepted(self) -> DataFrame:
        """Accepted deliveries, one row per file.

        Written once, so that plans joining records to it read the list with
        its measured size instead of judging file names again.
        """
        return write_and_read(accepted_deliveries(self.delivery_files), "accepted-files")

    @cached_property
    def layout(self) -> list[BronzeColumn]:
        return bronze_layout(self.accepted)

    @cached_property
    def bronze(self) -> DataFrame:
        return bronze_from_records(self.records, self.accepted, self.layout)

    @cached_property
    def incidents(self) -> DataFrame:
        """The latest delivered version of every incident."""
        return current_incidents(self.bronze)

    @cached_property
    def accidents(self) -> DataFrame:
        return silver_accidents(self.bronze)

    @cached_property
    def weather(self) -> DataFrame:
        return silver_weather(self.bronze)
