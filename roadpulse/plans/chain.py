"""The layered chain: bronze, silver tables, published marts and the classifier.

Every stage runs on the caller's session and never starts, stops or
reconfigures it.  Paths, database names and sinks are arguments.  Silver is
saved as catalog tables and the later stages read those tables, so each
stage's output is a durable cut in the lineage: a lost executor costs at
most the stage it was running.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.model import severity
from roadpulse.operators import audits, marts
from roadpulse.operators.silver import silver_accidents, silver_weather
from roadpulse.plans.context import Deliveries
from roadpulse.plans.ingest import load
from roadpulse.plans.workspace import new_run_dir, write_and_read
from roadpulse.sources.bronze import bronze_column_names
from roadpulse.sources.sinks import CatalogSink, JdbcSink, TableSink
from roadpulse.sources.store import BronzeStore

log = logging.getLogger(__name__)

SILVER_DATABASE = "silver"
GOLD_DATABASE = "gold"
SILVER_ACCIDENTS_TABLE = "silver_accidents"
SILVER_WEATHER_TABLE = "silver_weather"
# Published mart tables, in publishing order.
MART_TABLES = {
    marts.SEVERITY_BY_CITY_DAY_WEATHER: "dmAcc_severity_by_city_day_weather",
    marts.ACCIDENTS_BY_HOUR_AND_STATE: "dmAcc_accidents_by_hour_and_state",
    marts.WEATHER_IMPACT_ON_SEVERITY: "dmAcc_weather_impact_on_severity",
    marts.TEMPORAL_ANALYSIS_ACCIDENTS: "dmAcc_temporal_analysis_accidents",
}
STATUS_WRITTEN = "written"
STATUS_FAILED = "failed"


class StageFailed(RuntimeError):
    """A stage of the chain, or part of one, failed."""


class RunFailed(RuntimeError):
    """A run ended with failures; ``statuses`` has a row for each of its parts."""

    def __init__(self, message: str, statuses: list[tuple[str, str, int | None]]) -> None:
        super().__init__(f"{message}: {statuses}")
        self.statuses = statuses


def catalog_sink(spark: SparkSession, database: str) -> CatalogSink:
    """A catalog database; when it has to be created, it gets a new folder in the shared checkpoint area.

    An existing database keeps its location, so with a persistent metastore
    every run writes to the same tables.
    """
    return CatalogSink(database, f"{new_run_dir(spark, 'warehouse')}/{database}.db")


def silver_sink(spark: SparkSession, database: str = SILVER_DATABASE) -> CatalogSink:
    """The silver catalog database."""
    return catalog_sink(spark, database)


def build_silver(bronze: DataFrame, sink: CatalogSink) -> DataFrame:
    """Save both silver tables (each replaced whole) and report their row counts read back."""
    spark = bronze.sparkSession
    sink.write(silver_accidents(bronze), SILVER_ACCIDENTS_TABLE)
    sink.write(silver_weather(bronze), SILVER_WEATHER_TABLE)
    counts = [
        sink.read(spark, t).agg(F.lit(f"{sink.database}.{t}").alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
        for t in (SILVER_ACCIDENTS_TABLE, SILVER_WEATHER_TABLE)
    ]
    return counts[0].unionByName(counts[1])


def marts_from_silver(accidents: DataFrame, weather: DataFrame) -> dict[str, DataFrame]:
    return {
        marts.SEVERITY_BY_CITY_DAY_WEATHER: marts.severity_by_city_day_weather(accidents, weather),
        marts.ACCIDENTS_BY_HOUR_AND_STATE: marts.accidents_by_hour_and_state(accidents),
        marts.WEATHER_IMPACT_ON_SEVERITY: marts.weather_impact_on_severity(accidents, weather),
        marts.TEMPORAL_ANALYSIS_ACCIDENTS: marts.temporal_analysis_accidents(accidents),
    }


@dataclass
class PublishResult:
    statuses: list[tuple[str, str, int | None]]

    @property
    def ok(self) -> bool:
        return all(status == STATUS_WRITTEN for _, status, _ in self.statuses)

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.statuses, "table_name string, status string, n_rows bigint")


def publish_marts(mart_frames: Mapping[str, DataFrame], sink: TableSink) -> PublishResult:
    """Write each mart to its table; one failing mart does not stop the others."""
    statuses = []
    for name, table in MART_TABLES.items():
        df = mart_frames[name]
        try:
            sink.write(df, table)
            n = sink.read(df.sparkSession, table).count()
            statuses.append((table, STATUS_WRITTEN, n))
            log.info("published %s (%d rows)", table, n)
        except Exception as exc:
            statuses.append((table, STATUS_FAILED, None))
            log.error("publishing %s failed: %s", table, exc)
    return PublishResult(statuses)


def read_back_marts(spark: SparkSession, sink: TableSink) -> DataFrame:
    """Each published mart read back in full: table_name, n_rows, n_columns."""
    rows = []
    for table in MART_TABLES.values():
        df = sink.read(spark, table)
        rows.append(df.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                           F.lit(len(df.columns)).alias("n_columns")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def gold_stage(spark: SparkSession, silver: CatalogSink, gold: TableSink) -> PublishResult:
    """Build the four marts from the silver tables and publish them.

    Missing silver tables stop all four before anything is written.
    """
    try:
        accidents = silver.read(spark, SILVER_ACCIDENTS_TABLE)
        weather = silver.read(spark, SILVER_WEATHER_TABLE)
    except Exception as exc:
        raise StageFailed(f"silver tables are not readable: {exc}") from exc
    return publish_marts(marts_from_silver(accidents, weather), gold)


STAGES = ("bronze", "silver", "gold", "model")


def run_chain(spark: SparkSession, tables_dir: str, bronze_root: str, silver: CatalogSink,
              gold: TableSink) -> tuple[list[tuple[str, str, int | None]], bool]:
    """Deliveries to bronze, silver tables, published marts and the classifier, in order.

    A failing stage stops the later ones, which report 'skipped'.  Returns
    (stage, status, n_rows) rows and whether every stage succeeded.
    """
    d = Deliveries(spark, tables_dir)
    store = BronzeStore(spark, bronze_root)
    results: list[tuple[str, str, int | None]] = []

    def bronze_stage() -> int:
        load(d, store)
        return store.days().count()

    def silver_stage() -> int:
        stored = store.days(bronze_column_names(d.layout))
        counts = {r["table_name"]: r["n_rows"] for r in build_silver(stored, silver).collect()}
        return counts[f"{silver.database}.{SILVER_ACCIDENTS_TABLE}"]

    def gold_stage_rows() -> int:
        published = gold_stage(spark, silver, gold)
        if not published.ok:
            raise StageFailed(f"marts failed: {[t for t, s, _ in published.statuses if s != STATUS_WRITTEN]}")
        return sum(n for _, _, n in published.statuses)

    def model_stage() -> int:
        accidents = silver.read(spark, SILVER_ACCIDENTS_TABLE)
        weather = silver.read(spark, SILVER_WEATHER_TABLE)
        split = severity.hash_split(severity.training_set(accidents, weather))
        _, report = severity.train_and_evaluate(split)
        return report.first()["n_scored"]

    steps = {"bronze": bronze_stage, "silver": silver_stage, "gold": gold_stage_rows, "model": model_stage}
    failed = False
    for stage in STAGES:
        if failed:
            results.append((stage, "skipped", None))
            continue
        try:
            results.append((stage, "succeeded", int(steps[stage]())))
        except Exception as exc:
            log.error("stage %s failed: %s", stage, exc)
            results.append((stage, "failed", None))
            failed = True
    return results, not failed


# --- jobs ------------------------------------------------------------------

def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build both silver tables from bronze and save them in catalog database ``silver``."""
    d = Deliveries(spark, tables_dir)
    return build_silver(d.bronze, silver_sink(spark))


def silver_catalog_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save silver, then read both tables back by name with the training stage's projections."""
    d = Deliveries(spark, tables_dir)
    sink = silver_sink(spark)
    build_silver(d.bronze, sink).collect()
    acc = spark.sql(f"SELECT ID, Severity, City, State, Country, Timezone FROM {sink.qualified(SILVER_ACCIDENTS_TABLE)}")
    wea = spark.sql(
        "SELECT ID, Temperature_F_, Humidity_pct_, Visibility_mi_, Wind_Speed_mph_ "
        f"FROM {sink.qualified(SILVER_WEATHER_TABLE)}"
    )
    return acc.agg(F.lit(SILVER_ACCIDENTS_TABLE).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                   F.lit(len(acc.columns)).alias("n_columns")).unionByName(
        wea.agg(F.lit(SILVER_WEATHER_TABLE).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                F.lit(len(wea.columns)).alias("n_columns")))


def gold_marts_publish(spark: SparkSession, tables_dir: str, sink: TableSink | None = None) -> DataFrame:
    """Build and publish the four marts, one status row per table.

    Raises :class:`RunFailed` with these rows if a mart fails, after trying all four.

    ``sink`` is the caller's database (for example a :class:`JdbcSink`);
    without one, the marts go to catalog database ``gold``.
    """
    d = Deliveries(spark, tables_dir)
    silver = silver_sink(spark)
    build_silver(d.bronze, silver).collect()
    gold = sink or catalog_sink(spark, GOLD_DATABASE)
    published = gold_stage(spark, silver, gold)
    if not published.ok:
        raise RunFailed("a mart was not published", published.statuses)
    return published.frame(spark)


def mart_jdbc_round_trip(spark: SparkSession, tables_dir: str, url: str, properties: dict) -> DataFrame:
    """Publish the marts to a JDBC database and read all four back in full."""
    sink = JdbcSink(url, properties)
    gold_marts_publish(spark, tables_dir, sink).collect()
    return read_back_marts(spark, sink)


def full_refresh_run(spark: SparkSession, tables_dir: str, gold: TableSink | None = None) -> DataFrame:
    """Run bronze, silver, gold and model on one session; one status row per stage.

    Raises :class:`RunFailed` with these rows if a stage fails.
    """
    bronze_root = new_run_dir(spark, "bronze")
    gold = gold or catalog_sink(spark, GOLD_DATABASE)
    rows, succeeded = run_chain(spark, tables_dir, bronze_root, silver_sink(spark), gold)
    if not succeeded:
        raise RunFailed("a stage failed", rows)
    return spark.createDataFrame(rows, "stage string, status string, n_rows bigint")


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every layer, from bronze through the marts and the model split."""
    d = Deliveries(spark, tables_dir)
    # Silver is written once: every count below reads it.
    accidents, weather = write_and_read(d.accidents, "silver"), write_and_read(d.weather, "silver")
    split = severity.hash_split(severity.training_set(accidents, weather))
    split_counts = split.agg(F.array(*[
        F.struct(F.lit(side).alias("dataset"), F.count(F.when(F.col("split") == side, 1)).alias("n_rows"))
        for side in ("train", "test")
    ]).alias("a")).select(F.explode("a").alias("s")).select("s.*")

    def rows(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("n_rows"))

    parts = [
        rows("bronze", d.bronze),
        rows("silver_accidents", accidents),
        rows("silver_weather", weather),
        audits.join_row_count(accidents, weather).select(
            F.lit("accident_weather_join").alias("dataset"), F.col("source_rows").alias("n_rows")
        ),
        *[rows(name, df) for name, df in marts_from_silver(accidents, weather).items()],
        rows("training_set", severity.training_set(accidents, weather)),
        split_counts,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
