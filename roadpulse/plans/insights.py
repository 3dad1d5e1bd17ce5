"""Jobs for road safety work: what is open, what is near, what is unusual, and what to expect.

Each takes the session and the folder of input tables, like those of :mod:`roadpulse.plans.reports`.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import incidents, proximity, timelines
from roadpulse.plans.context import Deliveries
from roadpulse.plans.workspace import new_run_dir, write_and_read
from roadpulse.sources.day_summaries import DaySummaries
from roadpulse.sources.map_store import MapStore


def regional_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, severity and duration of every city, state and country, and of all together."""
    return incidents.regional_totals(Deliveries(spark, tables_dir).accidents)


def busiest_streets(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The streets with most incidents in every state."""
    return incidents.busiest_streets(Deliveries(spark, tables_dir).incidents, k)


def open_incidents_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many incidents were open in each city, period by period."""
    return timelines.open_incidents_by_city(Deliveries(spark, tables_dir).incidents)


def street_pileups(spark: SparkSession, tables_dir: str, max_gap_min: int = 120) -> DataFrame:
    """Chains of incidents that followed each other on one street."""
    return timelines.street_pileups(Deliveries(spark, tables_dir).incidents, max_gap_min)


def unusual_days_by_state(spark: SparkSession, tables_dir: str, factor: float = 5) -> DataFrame:
    """Days with far more or fewer incidents in a state than on the same weekday around."""
    d = Deliveries(spark, tables_dir)
    return timelines.unusual_days_by_state(d.bronze, d.incidents, factor)


def incident_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected incidents per state for the coming week, with forecasts of the last four weeks to judge them by."""
    d = Deliveries(spark, tables_dir)
    return timelines.incident_forecast(d.bronze, d.incidents)


def secondary_incidents(spark: SparkSession, tables_dir: str, max_miles: float = 1) -> DataFrame:
    """Incidents that started near another one that was still open."""
    return proximity.secondary_incidents(Deliveries(spark, tables_dir).incidents, max_miles)


def distinct_incidents_by_period(
    spark: SparkSession, tables_dir: str, ranges: Iterable[tuple[date, date]] | None = None
) -> DataFrame:
    """Distinct incidents of ranges of delivery days, from summaries stored per day."""
    summaries = DaySummaries(spark, new_run_dir(spark, "day-summaries"))
    summaries.renew(Deliveries(spark, tables_dir).bronze)
    return summaries.distinct_incidents(ranges)


def map_window_incidents(
    spark: SparkSession, tables_dir: str, south: float = 28, north: float = 29, west: float = -82, east: float = -81
) -> DataFrame:
    """Incidents inside a map window, read from a copy stored by location."""
    store = MapStore(spark, new_run_dir(spark, "map"))
    # Written first, as laying rows out by range reads them twice.
    store.write(write_and_read(Deliveries(spark, tables_dir).accidents, "silver"))
    return store.window(south, north, west, east)
