"""Plan shape (no Python evaluation, no cartesian products, pushdown) and stream restarts."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.marts import WEATHER_IMPACT_ON_SEVERITY, temporal_analysis_accidents
from roadpulse.operators.silver import ACCIDENT_REQUIRED, ACCIDENT_TEXT, WEATHER_READINGS, WEATHER_REQUIRED
from roadpulse.plans import model_jobs, reports
from roadpulse.plans.context import Deliveries
from roadpulse.plans.workspace import new_run_dir
from roadpulse.sources.bronze import bronze_column_names
from roadpulse.sources.store import BronzeStore
from roadpulse.streaming.bronze import LISTING_SCHEMA, BronzeStream, records_from_table
from roadpulse.streaming.marts import MartStream
from roadpulse.streaming.silver import SilverStream
from roadpulse.streaming.updates import announce

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    reports.severity_by_city_day_weather, reports.accidents_by_hour_and_state, reports.weather_impact_on_severity,
    reports.temporal_analysis_accidents, reports.api_request_replay, reports.mart_reconciliation,
    reports.bronze_day_counts, reports.silver_cast_failures, model_jobs.unseen_category_rows,
    model_jobs.scaled_features, reports.page_city_weather, reports.weather_impact_with_snapshot_overlap,
])
def test_plans_stay_in_the_jvm(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_silver_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(reports.silver_accidents(spark, small_dir))
    assert "PushedFilters: [IsNotNull(start_time), IsNotNull(end_time), IsNotNull(start_lat), IsNotNull(start_lng)" in plan
    assert "description" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_bronze_stream_survives_restart(spark, small_dir):
    d = Deliveries(spark, small_dir)
    root = new_run_dir(spark, "test-stream")
    listing = d.delivery_files.select("file_name", "received_at", "header")
    first_half = listing.where(F.col("received_at") < F.lit(dt.datetime(2024, 1, 20)))
    second_half = listing.where(F.col("received_at") >= F.lit(dt.datetime(2024, 1, 20)))
    stream = BronzeStream(spark, f"{root}/arrivals", records_from_table(d.records), root)
    first_half.write.parquet(f"{root}/arrivals/a")
    q = stream.start(files_per_batch=1)
    q.awaitTermination()
    # A stop, then more arrivals, then a restart from the same checkpoint.
    second_half.write.parquet(f"{root}/arrivals/b")
    q = BronzeStream(spark, f"{root}/arrivals", records_from_table(d.records), root).start(files_per_batch=1)
    q.awaitTermination()
    got = stream.bronze(bronze_column_names(d.layout))
    want = d.bronze.select(*bronze_column_names(d.layout))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_day_written_again_is_counted_once_downstream(spark):
    """Made-up bronze days; the first is announced twice and changed in between, and one ID has many rows."""
    root = new_run_dir(spark, "test-stream")
    bronze, notices = BronzeStore(spark, f"{root}/bronze"), f"{root}/bronze_days"
    columns = ["ID", "Severity", *ACCIDENT_TEXT, "Distance_mi_", *WEATHER_READINGS, "Weather_Condition", "situation_date"]

    def land(day, ids):
        rows = [(i, "2", "2024-01-01 05:00:00", "2024-01-01 06:00:00", "1", "1", "C", "S", "US", "T", "1", "50", "60", "1", "1", "Rain", day) for i in ids]
        bronze.replace_days(spark.createDataFrame(rows, columns), [day])
        announce(spark, notices, [day])

    silver = SilverStream(spark, bronze, notices, columns, f"{root}/silver")
    mart = MartStream(spark, silver, WEATHER_IMPACT_ON_SEVERITY, f"{root}/gold")
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    for day, ids, pairs in [(first, ["a", "b"], 2), (second, ["a"] * 50, 51**2 + 1), (first, ["b"], 50**2 + 1), (first, ["b"], 50**2 + 1)]:
        land(day, ids)
        silver.start().awaitTermination()
        mart.start().awaitTermination()
        assert [tuple(r) for r in mart.result().collect()] == [("Rain", 2.0, pairs)]


def test_silver_stream_writes_days_without_a_shuffle(spark, tmp_path):
    columns = [*dict.fromkeys([*ACCIDENT_REQUIRED, *WEATHER_REQUIRED, *WEATHER_READINGS, *ACCIDENT_TEXT, "ID", "Severity", "Distance_mi_", "Weather_Condition"])]
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    rows = spark.range(6).select(*[F.lit("1").alias(name) for name in columns], F.date_add(F.lit(days[0]), (F.col("id") % 2).cast("int")).alias("situation_date"))
    bronze = BronzeStore(spark, f"{tmp_path}/bronze")
    bronze.replace_days(rows, days)
    silver = SilverStream(spark, bronze, f"{tmp_path}/notices", [*columns, "situation_date"], f"{tmp_path}/silver")
    spark.sparkContext.setJobGroup("silver-days", "")
    try:
        silver.update(days)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    assert {len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("silver-days")} == {1}
    assert silver.table("silver_accidents").count() == silver.table("silver_weather").count() == 6


def test_bronze_stream_joins_records_to_their_files_without_a_shuffle(spark, tmp_path):
    # Made-up delivery of two records, and a record of a file that isn't in the batch.
    records = spark.createDataFrame([("A-1", "01-01-2024.csv"), ("A-2", "01-01-2024.csv"), ("A-3", "02-01-2024.csv")], "id string, source_file string")
    arrivals = spark.createDataFrame([("01-01-2024.csv", dt.datetime(2024, 1, 2), "ID")], LISTING_SCHEMA)
    stream = BronzeStream(spark, f"{tmp_path}/arrivals", records_from_table(records), str(tmp_path))
    written = []
    stream.store.write_days = lambda bronze, days: written.append(bronze)
    stream.land_batch(arrivals, 0)
    assert "BroadcastHashJoin" in _plan(written[0]) and "Exchange hashpartitioning" not in _plan(written[0])
    assert sorted(row.ID for row in written[0].collect()) == ["A-1", "A-2"]


def test_temporal_mart_groups_by_date_and_names_its_parts_afterwards(spark):
    start, end = "2024-03-02 10:00:00", "2024-03-02 10:30:00"
    rows = [(2, start, end, 1.5, dt.date(2024, 3, 2)), (3, start, end, 0.5, dt.date(2024, 3, 2)), (1, "x", end, 1.0, None)]
    mart = temporal_analysis_accidents(spark.createDataFrame(rows, "Severity int, Start_Time string, End_Time string, Distance_mi_ double, event_date date"))
    grouped = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", _plan(mart))
    assert grouped and all(re.fullmatch(r"event_date#\d+", keys) for keys in grouped)
    assert sorted(map(tuple, mart.collect()), key=str) == [
        (None, None, None, None, None, False, 1, 1.0, 1.0, None), (dt.date(2024, 3, 2), 2024, 3, 2, "Saturday", True, 2, 2.5, 2.0, 30.0),
    ]
