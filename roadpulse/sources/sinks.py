"""Where marts and silver tables are published: catalog tables or a JDBC database.

Publishing a table drops, recreates and fills it with exactly the frame's
rows and columns.  The database address and credentials always come from the
caller; nothing here names a host, a user or a password.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


class TableSink:
    """A place that stores named tables."""

    def write(self, df: DataFrame, table: str) -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        raise NotImplementedError


@dataclass
class CatalogSink(TableSink):
    """Managed Parquet tables in a catalog database, created when missing.

    ``location`` places a newly created database; an existing database keeps
    its own location.
    """

    database: str
    location: str | None = None

    def ensure_database(self, spark: SparkSession) -> None:
        where = f" LOCATION '{self.location}'" if self.location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def write(self, df: DataFrame, table: str) -> None:
        self.ensure_database(df.sparkSession)
        df.write.mode("overwrite").format("parquet").saveAsTable(self.qualified(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(self.qualified(table))


@dataclass
class JdbcSink(TableSink):
    """Tables in a relational database reached over JDBC.

    ``properties`` carries the driver class, user and password.  Writes use
    at most ``write_partitions`` concurrent connections.
    """

    url: str
    properties: dict = field(default_factory=dict)
    write_partitions: int = 8

    def write(self, df: DataFrame, table: str) -> None:
        props = dict(self.properties)
        props.setdefault("numPartitions", str(self.write_partitions))
        df.write.jdbc(self.url, table, mode="overwrite", properties=props)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=dict(self.properties))
