"""Read-only jobs over the input tables: manifest, silver, marts, pages and audits.

Each function takes the session and the folder holding the input tables and
returns a lazy DataFrame; nothing is written.  Bronze is derived on the fly
from the delivery records (see :mod:`roadpulse.sources.bronze`), so these
jobs read only the record columns they need.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import audits, incidents, layout_replay, marts, paging, requests
from roadpulse.operators import silver as silver_ops
from roadpulse.plans.context import REQUEST_LOG, Deliveries
from roadpulse.plans.workspace import write_and_read
from roadpulse.sources import manifest


# --- landing folder -------------------------------------------------------

def delivery_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed file judged by its name; accepted ones ranked by date."""
    return Deliveries(spark, tables_dir).manifest


def rejected_delivery_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that will not be loaded, why, and how many records each carries."""
    d = Deliveries(spark, tables_dir)
    return manifest.rejected_deliveries(d.delivery_files, d.records)


def clean_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header name of every listed file, cleaned, with collisions flagged."""
    return manifest.header_names(Deliveries(spark, tables_dir).delivery_files)


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted delivery's columns compared with the earliest delivery's."""
    return manifest.header_drift(Deliveries(spark, tables_dir).delivery_files)


# --- bronze (derived, not written) ---------------------------------------

def bronze_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct IDs, NULL IDs and late records per delivery day."""
    return audits.bronze_day_counts(Deliveries(spark, tables_dir).bronze)


def approx_distinct_ids_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and estimated distinct IDs per delivery day."""
    return audits.approx_distinct_ids_by_day(Deliveries(spark, tables_dir).bronze)


def severity_text_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw severity text with its parsed integer and row count."""
    return audits.severity_text_profile(Deliveries(spark, tables_dir).bronze)


def record_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident IDs delivered on more than one day, and whether their severity or end time changed."""
    return audits.record_revisions(Deliveries(spark, tables_dir).bronze)


def current_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered version of every incident."""
    return incidents.current_incidents(Deliveries(spark, tables_dir).bronze)


def weather_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather readings per record, gaps filled from the same station's latest complete report."""
    return incidents.weather_gap_fill(Deliveries(spark, tables_dir).bronze)


# --- silver -----------------------------------------------------------------

def silver_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed incident table."""
    return Deliveries(spark, tables_dir).accidents


def silver_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed weather table."""
    return Deliveries(spark, tables_dir).weather


def silver_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsed silver column: kept rows, NULL raw texts, failed parses and NaNs."""
    return audits.silver_cast_failures(Deliveries(spark, tables_dir).bronze)


def silver_drop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows each silver table keeps and drops."""
    return audits.silver_drop_counts(Deliveries(spark, tables_dir).bronze)


def accident_weather_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incident row paired with the weather rows of the same ID."""
    d = Deliveries(spark, tables_dir)
    return silver_ops.accident_weather_join(d.accidents, d.weather)


def join_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDs whose repeated rows multiply in the accident-weather join."""
    d = Deliveries(spark, tables_dir)
    return audits.join_fanout(d.accidents, d.weather)


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and weather labels that differ only in case or surrounding spaces."""
    d = Deliveries(spark, tables_dir)
    return audits.label_variants(d.accidents, d.weather)


def city_and_state_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked within their state, and states ranked, by number of incidents."""
    return incidents.city_and_state_ranking(Deliveries(spark, tables_dir).accidents)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, calendar parts, weekday, weekend flag and duration per incident row."""
    return marts.calendar_features(Deliveries(spark, tables_dir).accidents)


def approx_duration_quantiles_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 incident duration per accident day."""
    return audits.approx_duration_quantiles_by_day(marts.calendar_features(Deliveries(spark, tables_dir).accidents))


# --- marts ----------------------------------------------------------------

def build_marts(d: Deliveries, accidents: DataFrame | None = None, weather: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four gold marts of a run, by name (from given silver frames, or the run's own)."""
    accidents = d.accidents if accidents is None else accidents
    weather = d.weather if weather is None else weather
    return {
        marts.SEVERITY_BY_CITY_DAY_WEATHER: marts.severity_by_city_day_weather(accidents, weather),
        marts.ACCIDENTS_BY_HOUR_AND_STATE: marts.accidents_by_hour_and_state(accidents),
        marts.WEATHER_IMPACT_ON_SEVERITY: marts.weather_impact_on_severity(accidents, weather),
        marts.TEMPORAL_ANALYSIS_ACCIDENTS: marts.temporal_analysis_accidents(accidents),
    }


def severity_by_city_day_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean severity, rows, mean temperature and humidity per city, day and weather."""
    d = Deliveries(spark, tables_dir)
    return marts.severity_by_city_day_weather(d.accidents, d.weather)


def accidents_by_hour_and_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident rows per state and hour of day."""
    return marts.accidents_by_hour_and_state(Deliveries(spark, tables_dir).accidents)


def weather_impact_on_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean severity and rows per weather condition."""
    d = Deliveries(spark, tables_dir)
    return marts.weather_impact_on_severity(d.accidents, d.weather)


def temporal_analysis_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts, rows, mean severity, distance and duration per accident day."""
    return marts.temporal_analysis_accidents(Deliveries(spark, tables_dir).accidents)


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mart's summed incident counts against the silver rows it came from."""
    d = Deliveries(spark, tables_dir)
    accidents, weather = write_and_read(d.accidents, "silver"), write_and_read(d.weather, "silver")
    joined_rows = audits.join_row_count(accidents, weather)
    accident_rows = audits.row_count(accidents)
    sources = {
        marts.SEVERITY_BY_CITY_DAY_WEATHER: joined_rows,
        marts.ACCIDENTS_BY_HOUR_AND_STATE: accident_rows,
        marts.WEATHER_IMPACT_ON_SEVERITY: joined_rows,
        marts.TEMPORAL_ANALYSIS_ACCIDENTS: accident_rows,
    }
    return audits.mart_reconciliation(build_marts(d, accidents, weather), sources)


# --- pages and the request log ---------------------------------------------

def _page(spark: SparkSession, tables_dir: str, mart_name: str, page_offset: int, page_limit: int) -> DataFrame:
    paging.check_page_request(page_offset, page_limit)
    mart = build_marts(Deliveries(spark, tables_dir))[mart_name]
    return paging.top_page(mart, marts.MART_KEYS[mart_name], page_offset, page_limit)


def page_city_weather(spark: SparkSession, tables_dir: str, page_offset: int = 0,
                      page_limit: int = paging.DEFAULT_PAGE_LIMIT) -> DataFrame:
    """One page of severity by city, day and weather (``/severity-by-city-weather``)."""
    return _page(spark, tables_dir, marts.SEVERITY_BY_CITY_DAY_WEATHER, page_offset, page_limit)


def page_hourly_state(spark: SparkSession, tables_dir: str, page_offset: int = 0,
                      page_limit: int = paging.DEFAULT_PAGE_LIMIT) -> DataFrame:
    """One page of incidents by state and hour (``/accidents-hourly-state``)."""
    return _page(spark, tables_dir, marts.ACCIDENTS_BY_HOUR_AND_STATE, page_offset, page_limit)


def page_weather_impact(spark: SparkSession, tables_dir: str, page_offset: int = 0,
                        page_limit: int = paging.DEFAULT_PAGE_LIMIT) -> DataFrame:
    """One page of severity by weather condition (``/weather-impact-severity``)."""
    return _page(spark, tables_dir, marts.WEATHER_IMPACT_ON_SEVERITY, page_offset, page_limit)


def page_temporal(spark: SparkSession, tables_dir: str, page_offset: int = 0,
                  page_limit: int = paging.DEFAULT_PAGE_LIMIT) -> DataFrame:
    """One page of the per-day mart (``/temporal-analysis``)."""
    return _page(spark, tables_dir, marts.TEMPORAL_ANALYSIS_ACCIDENTS, page_offset, page_limit)


def stored_mart_pages(spark: SparkSession, tables_dir: str, page_limit: int = paging.MAX_PAGE_LIMIT) -> DataFrame:
    """The four marts, each stored once and read back in full as consecutive pages."""
    d = Deliveries(spark, tables_dir)
    silver = write_and_read(d.accidents, "silver"), write_and_read(d.weather, "silver")
    paged = [
        paging.all_pages(paging.numbered(mart, marts.MART_KEYS[name]), page_limit).withColumn("mart", F.lit(name))
        for name, mart in build_marts(d, *silver).items()
    ]
    everything = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), paged)
    return everything.select("mart", "page", "position", *marts.MART_COLUMNS)


def api_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged page request judged: known endpoint, integer and in-bounds parameters."""
    return requests.validate_requests(Deliveries(spark, tables_dir).table(REQUEST_LOG))


def api_request_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request answered against the marts, with each answer's size.

    Silver and each mart are written once; the answers, page rows included,
    are written too, and the report is read from them.
    """
    d = Deliveries(spark, tables_dir)
    silver = write_and_read(d.accidents, "silver"), write_and_read(d.weather, "silver")
    answers = write_and_read(requests.replay_requests(d.table(REQUEST_LOG), build_marts(d, *silver), marts.MART_KEYS), "answers")
    return answers.drop("rows")


# --- the legacy loader's folder layout -------------------------------------

def reference_layout_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of each delivery day silver would read after one run of the legacy loader."""
    d = Deliveries(spark, tables_dir)
    return layout_replay.copies_report(d.bronze, layout_replay.one_run_copies(d.accepted))


def daily_run_snapshot_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of each delivery day after the legacy loader ran at every arrival."""
    d = Deliveries(spark, tables_dir)
    return layout_replay.copies_report(d.bronze, layout_replay.daily_run_copies(d.accepted))


def weather_impact_with_snapshot_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather impact mart over bronze as the legacy layout leaves it."""
    d = Deliveries(spark, tables_dir)
    copied = layout_replay.with_copies(d.bronze, layout_replay.one_run_copies(d.accepted))
    return marts.weather_impact_on_severity(silver_ops.silver_accidents(copied), silver_ops.silver_weather(copied))
