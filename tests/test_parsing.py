"""Edge cases of the field parsers, header cleaning and the file-name rule."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.names import clean_header_name, clean_header_name_col, record_column_name
from roadpulse.functions.parsing import (
    duration_minutes,
    leading_date,
    parse_decimal,
    parse_event_date,
    parse_local_timestamp,
    parse_severity,
)
from roadpulse.sources.manifest import delivery_manifest, header_names


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_severity_texts(spark):
    got = one_column(spark, [" 3 ", "2.7", "x", "unknown", "2.0", "0", None, "\t4\n", "-1", "2.", ".5", "99999999999"],
                     parse_severity)
    assert got == [3, 2, None, None, 2, 0, None, 4, -1, None, None, None]


def test_decimal_texts(spark):
    got = one_column(spark, ["0.5", " 12 ", "n/a", "-", "NaN", "1e3", "-2.5E-1", "", None, "1,5"], parse_decimal)
    assert got[:4] == [0.5, 12.0, None, None]
    assert math.isnan(got[4])
    assert got[5:] == [1000.0, -0.25, None, None, None]


def test_event_date(spark):
    got = one_column(spark, ["2024-01-05 10:00:00", "2024-01-05T10:00:00", "2024-01-05", "2024-13-45 25:61:00",
                             "unknown", "2024-01-05x", None], parse_event_date)
    assert got == [dt.date(2024, 1, 5)] * 3 + [None, None, None, None]


def test_trailing_line_breaks_are_not_ignored(spark):
    assert one_column(spark, ["0\n", "12 "], parse_decimal) == [None, 12.0]
    assert one_column(spark, ["2024-01-05\n", "2024-01-05"], parse_event_date) == [None, dt.date(2024, 1, 5)]
    assert one_column(spark, ["2024-01-05 10:00:00\n"], lambda c: F.hour(parse_local_timestamp(c))) == [None]


def test_leading_date_ignores_what_follows(spark):
    got = one_column(spark, ["2024-01-05x", "2024-01-05 10:00:00", "2024-02-30", "2024-1-05 1", None], leading_date)
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None]


def test_dates_ignore_legacy_time_parser(spark):
    policy = spark.conf.get("spark.sql.legacy.timeParserPolicy", "CORRECTED")
    try:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
        assert one_column(spark, ["2024-13-45 25:61:00", "2024-02-30", "2024-01-05"], parse_event_date) == [
            None, None, dt.date(2024, 1, 5)]
        listing = spark.createDataFrame([("31-02-2024.csv",), ("29-02-2024.csv",)], "file_name string")
        got = {r.file_name: r.situation_date for r in delivery_manifest(
            listing.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))).collect()}
        assert got == {"31-02-2024.csv": None, "29-02-2024.csv": dt.date(2024, 2, 29)}
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", policy)


def test_local_timestamp_hour(spark):
    got = one_column(spark, ["2024-01-05 07:30:00", "2024-01-05T23:59:59.123", "2024-01-05", "2024-01-05 25:00:00", "N/A"],
                     lambda c: F.hour(parse_local_timestamp(c)))
    assert got == [7, 23, 0, None, None]


@pytest.mark.parametrize("start,end,minutes", [
    ("2024-01-01 10:00:00", "2024-01-01 09:30:00", -30.0),
    ("2024-01-01 00:00:00.9", "2024-01-01 00:00:01.1", 1 / 60),
    ("2024-03-10 01:30:00", "2024-03-10 03:30:00", 120.0),
    ("2024-01-01T10:00:00", "2024-01-01 10:30:00", None),
    ("2024-01-01", "2024-01-01 10:30:00", None),
    ("junk", "2024-01-01 10:30:00", None),
])
def test_duration_minutes(spark, start, end, minutes):
    df = spark.createDataFrame([(start, end)], "s string, e string")
    got = df.select(duration_minutes(F.col("s"), F.col("e"))).first()[0]
    assert got == (pytest.approx(minutes) if minutes is not None else None)


def test_duration_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2024-03-10 01:30:00", "2024-03-10 03:30:00")], "s string, e string")
        assert df.select(duration_minutes(F.col("s"), F.col("e"))).first()[0] == 120.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("raw,clean", [
    ("Humidity(%)", "Humidity_pct_"), ("a.b c", "a_b_c"), ("x[0];{y}:z", "x0yz"),
    ("Wind Speed(mph)", "Wind_Speed_mph_"), ("Distance(mi)", "Distance_mi_"), ("ID", "ID"),
])
def test_clean_header_name(spark, raw, clean):
    assert clean_header_name(raw) == clean
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(clean_header_name_col(F.col("v"))).first()[0] == clean


def test_record_column_name():
    assert record_column_name("Humidity(%)") == "humidity_pct"
    assert record_column_name("Temperature(F)") == "temperature_f"
    assert record_column_name("Weather_Condition") == "weather_condition"


def test_header_collision_is_flagged(spark):
    listing = spark.createDataFrame([("01-01-2024.csv", "a b,a.b,c")], "file_name string, header string")
    got = [(r.raw_name, r.collides) for r in header_names(listing).orderBy("position").collect()]
    assert got == [("a b", True), ("a.b", True), ("c", False)]


def test_file_name_rule(spark):
    names = ["01-01-2024.csv", "1-1-2024.csv", "31-02-2024.csv", "accidents-all.csv", "export_08-03-2024.CSV",
             "15-03-2024.csv.tmp", "2024-02-15.csv", "notes.txt", "29-02-2024.csv", "30-12-2023.csv"]
    listing = spark.createDataFrame(
        [(n, dt.datetime(2024, 4, 1, 0, i)) for i, n in enumerate(names)], "file_name string, received_at timestamp_ntz"
    )
    got = {r.file_name: (r.reason, r.delivery_rank, r.is_newest) for r in delivery_manifest(listing).collect()}
    assert got["01-01-2024.csv"] == (None, 2, False)
    assert got["30-12-2023.csv"] == (None, 1, False)
    assert got["29-02-2024.csv"] == (None, 3, True)
    assert got["1-1-2024.csv"][0] == "short_name"
    assert got["31-02-2024.csv"][0] == "bad_date"
    assert got["accidents-all.csv"][0] == "bad_date"
    assert got["2024-02-15.csv"][0] == "bad_date"
    assert got["export_08-03-2024.CSV"][0] == "not_csv"
    assert got["15-03-2024.csv.tmp"][0] == "not_csv"
    assert got["notes.txt"][0] == "not_csv"
