"""Silver: typed incident and weather tables built from bronze.

Both tables are narrow projections of the same bronze rows, filtered on the
raw text of their required fields (``IS NOT NULL`` on strings reaches the
Parquet scan as a pushed filter) and parsed with the lenient parsers, so junk
text becomes NULL instead of failing the job.  Rows and IDs are never
deduplicated: a repeated delivery record stays repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.parsing import parse_decimal, parse_event_date, parse_severity

ACCIDENT_REQUIRED = ("Start_Time", "End_Time", "Start_Lat", "Start_Lng")
WEATHER_REQUIRED = ("Start_Time", "Temperature_F_", "Humidity_pct_")
WEATHER_READINGS = ("Temperature_F_", "Humidity_pct_", "Visibility_mi_", "Wind_Speed_mph_")
ACCIDENT_TEXT = ("Start_Time", "End_Time", "Start_Lat", "Start_Lng", "City", "State", "Country", "Timezone")


def all_present(names) -> Column:
    return reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])


def silver_accidents(bronze: DataFrame, *keep: str) -> DataFrame:
    """Incident rows with start, end and start coordinates present.

    Columns: ID, Severity int, Start_Time, End_Time, Start_Lat, Start_Lng,
    City, State, Country, Timezone (text as delivered), Distance_mi_ double,
    event_date date, and the bronze columns named in ``keep``.
    """
    return bronze.where(all_present(ACCIDENT_REQUIRED)).select(
        "ID",
        parse_severity(F.col("Severity")).alias("Severity"),
        *ACCIDENT_TEXT,
        parse_decimal(F.col("Distance_mi_")).alias("Distance_mi_"),
        parse_event_date(F.col("Start_Time")).alias("event_date"),
        *keep,
    )


def silver_weather(bronze: DataFrame, *keep: str) -> DataFrame:
    """Weather rows with start time, temperature and humidity text present.

    ``Start_Time`` keeps its name but holds the accident date.  Columns: ID,
    Start_Time date, Temperature_F_, Humidity_pct_, Visibility_mi_,
    Wind_Speed_mph_ (doubles), Weather_Condition and the bronze columns named in ``keep``.
    """
    return bronze.where(all_present(WEATHER_REQUIRED)).select(
        "ID",
        parse_event_date(F.col("Start_Time")).alias("Start_Time"),
        *[parse_decimal(F.col(c)).alias(c) for c in WEATHER_READINGS],
        "Weather_Condition",
        *keep,
    )


def accident_weather_join(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner equi-join of the silver tables on ``ID``.

    NULL IDs never match and an ID with ``a`` accident rows and ``w`` weather
    rows gives ``a * w`` rows.  The two ``Start_Time`` columns are told apart
    as ``Start_Time_acc`` (text) and ``Start_Time_weather`` (date).  Skewed
    IDs are split by adaptive execution's skew-join handling.
    """
    a = accidents.withColumnRenamed("Start_Time", "Start_Time_acc")
    w = weather.withColumnRenamed("Start_Time", "Start_Time_weather")
    return a.join(w, "ID", "inner").select(
        "ID", "Severity", "Start_Time_acc", "End_Time", "Start_Lat", "Start_Lng",
        "City", "State", "Country", "Timezone", "Distance_mi_", "event_date",
        "Start_Time_weather", *WEATHER_READINGS, "Weather_Condition",
    )
