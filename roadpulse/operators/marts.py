"""Gold marts: grouped summaries of the silver tables.

Two marts summarise the accident-weather join.  Instead of materialising the
join (which multiplies rows for repeated IDs, and squares a hot ID), each side
is first reduced to one row per ID and mart key with its counts and sums.
Joining those partial aggregates and weighting each side's sums by the other
side's row count gives exactly the sums over the join's pairs, so the result
equals grouping the join itself, while no key can blow up the shuffle.

The other two marts group ``silver_accidents`` alone; Spark's partial
(map-side) aggregation keeps their shuffles to one row per key per task.

Every mart is made from such sums, and sums of different days add up, so a mart
can also be kept current from stored sums per day (:mod:`roadpulse.streaming.marts`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.parsing import duration_minutes, parse_local_timestamp

SEVERITY_BY_CITY_DAY_WEATHER = "severity_by_city_day_weather"
ACCIDENTS_BY_HOUR_AND_STATE = "accidents_by_hour_and_state"
WEATHER_IMPACT_ON_SEVERITY = "weather_impact_on_severity"
TEMPORAL_ANALYSIS_ACCIDENTS = "temporal_analysis_accidents"

# Mart name -> its key columns, which are also its page order.
MART_KEYS = {
    SEVERITY_BY_CITY_DAY_WEATHER: ("City", "event_date", "Weather_Condition"),
    ACCIDENTS_BY_HOUR_AND_STATE: ("State", "hour"),
    WEATHER_IMPACT_ON_SEVERITY: ("Weather_Condition",),
    TEMPORAL_ANALYSIS_ACCIDENTS: ("event_date",),
}

# All columns that a mart may have, in the order in which a table of several marts lists them.
MART_COLUMNS = (
    "City", "event_date", "Weather_Condition", "State", "hour", "year", "month", "day", "day_of_week", "is_weekend",
    "nb_accidents", "avg_severity", "avg_temp", "avg_humidity", "total_distance", "avg_duration_min",
)

def _calendar_parts():
    d = F.col("event_date")
    return [
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.coalesce(F.dayofweek(d).isin(1, 7), F.lit(False)).alias("is_weekend"),
    ]


def calendar_features(accidents: DataFrame) -> DataFrame:
    """Hour, calendar parts, weekday, weekend flag and duration per incident row.

    Columns: ID, event_date, hour, year, month, day, day_of_week,
    is_weekend, duration_min.  A NULL date gives NULL parts and is_weekend
    false.
    """
    return accidents.select(
        "ID",
        "event_date",
        F.hour(parse_local_timestamp(F.col("Start_Time"))).cast("int").alias("hour"),
        *_calendar_parts(),
        duration_minutes(F.col("Start_Time"), F.col("End_Time")).alias("duration_min"),
    )


@dataclass(frozen=True)
class Side:
    """What a mart takes from one silver table: group keys and summed measures."""

    table: str
    keys: tuple[str, ...]
    measures: tuple[str, ...] = ()
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def sums(self, rows: DataFrame, *by: str) -> DataFrame:
        """Rows, and per measure its sum and non-NULL count, per group (and per value of ``by``)."""
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for m in self.measures:
            aggs += [F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_n")]
        return self.prepare(rows).groupBy(*by, *self.keys).agg(*aggs)

    @property
    def by_id(self) -> bool:
        """Whether groups are those of one ID, which seldom has several rows."""
        return "ID" in self.keys

    def parts(self, rows: DataFrame, *by: str) -> DataFrame:
        """Rows to be added up later: sums per group or, where groups hardly ever have several rows, every row by itself."""
        if not self.by_id:
            return self.sums(rows, *by)
        types = dict(rows.dtypes)
        values = [F.lit(1).cast("long").alias("n_rows")]
        for m in self.measures:
            values += [F.col(m).cast("long" if types[m] == "int" else types[m]).alias(f"{m}_sum"), F.col(m).isNotNull().cast("long").alias(f"{m}_n")]
        return self.prepare(rows).select(*by, *self.keys, *values)

    def add_up(self, parts: DataFrame) -> DataFrame:
        """Sums of parts of the rows, put together per group."""
        names = ["n_rows", *(f"{m}_{kind}" for m in self.measures for kind in ("sum", "n"))]
        return parts.groupBy(*self.keys).agg(*(F.sum(name).alias(name) for name in names))


@dataclass(frozen=True)
class Mart:
    """A mart as sums of one or two silver tables and what is made of them."""

    sides: tuple[Side, ...]
    finish: Callable[..., DataFrame]

    def build(self, *tables: DataFrame) -> DataFrame:
        return self.finish(*(side.sums(rows) for side, rows in zip(self.sides, tables, strict=True)))


def _with_id(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("ID").isNotNull())


def _with_hour(accidents: DataFrame) -> DataFrame:
    return accidents.withColumn("hour", F.hour(parse_local_timestamp(F.col("Start_Time"))).cast("int"))


def _with_duration(accidents: DataFrame) -> DataFrame:
    return accidents.select("*", duration_minutes(F.col("Start_Time"), F.col("End_Time")).alias("duration_min"))


def _mean(measure: str) -> Column:
    return F.when(F.col(f"{measure}_n") > 0, F.col(f"{measure}_sum").cast("double") / F.col(f"{measure}_n"))


def _paired(accidents: DataFrame, weather: DataFrame, *keys: str) -> DataFrame:
    """Sums over the accident-weather join per ``keys``, from both sides' sums per ID, without building the join."""
    pairs = accidents.withColumnRenamed("n_rows", "_a").join(weather.withColumnRenamed("n_rows", "_w"), "ID")
    aggs = [F.sum(F.col("_a") * F.col("_w")).alias("n_rows")]
    for side, others in ((accidents, "_w"), (weather, "_a")):
        measures = [name for name in side.columns if name.endswith(("_sum", "_n"))]
        aggs += [F.sum(F.col(name) * F.col(others)).alias(name) for name in measures]
    return pairs.groupBy(*keys).agg(*aggs).where(F.col("Severity_n") > 0)


def _finish_city_day_weather(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    keys = MART_KEYS[SEVERITY_BY_CITY_DAY_WEATHER]
    return _paired(accidents, weather, *keys).select(
        *keys,
        _mean("Severity").alias("avg_severity"),
        F.col("n_rows").alias("nb_accidents"),
        _mean("Temperature_F_").alias("avg_temp"),
        _mean("Humidity_pct_").alias("avg_humidity"),
    )


def _finish_weather_impact(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    return _paired(accidents, weather, "Weather_Condition").select(
        "Weather_Condition", _mean("Severity").alias("avg_severity"), F.col("n_rows").alias("nb_accidents")
    )


def _finish_hour_and_state(accidents: DataFrame) -> DataFrame:
    return accidents.select("State", "hour", F.col("n_rows").alias("nb_accidents"))


def _finish_temporal(accidents: DataFrame) -> DataFrame:
    return accidents.select(
        "event_date",
        *_calendar_parts(),
        F.col("n_rows").alias("nb_accidents"),
        _mean("Severity").alias("avg_severity"),
        F.col("Distance_mi__sum").alias("total_distance"),
        _mean("duration_min").alias("avg_duration_min"),
    )


_ACCIDENTS, _WEATHER = "silver_accidents", "silver_weather"
MARTS = {
    SEVERITY_BY_CITY_DAY_WEATHER: Mart(
        (
            Side(_ACCIDENTS, ("ID", "City", "event_date"), ("Severity",), _with_id),
            Side(_WEATHER, ("ID", "Weather_Condition"), ("Temperature_F_", "Humidity_pct_"), _with_id),
        ),
        _finish_city_day_weather,
    ),
    WEATHER_IMPACT_ON_SEVERITY: Mart(
        (Side(_ACCIDENTS, ("ID",), ("Severity",), _with_id), Side(_WEATHER, ("ID", "Weather_Condition"), (), _with_id)),
        _finish_weather_impact,
    ),
    ACCIDENTS_BY_HOUR_AND_STATE: Mart((Side(_ACCIDENTS, ("State", "hour"), (), _with_hour),), _finish_hour_and_state),
    TEMPORAL_ANALYSIS_ACCIDENTS: Mart(
        (Side(_ACCIDENTS, ("event_date",), ("Severity", "Distance_mi_", "duration_min"), _with_duration),), _finish_temporal
    ),
}


def severity_by_city_day_weather(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Per (City, event_date, Weather_Condition) of the join: mean severity, rows, mean temperature and humidity.

    Groups whose mean severity is NULL are left out.
    """
    return MARTS[SEVERITY_BY_CITY_DAY_WEATHER].build(accidents, weather)


def weather_impact_on_severity(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Per Weather_Condition of the join: mean severity and rows; NULL means left out."""
    return MARTS[WEATHER_IMPACT_ON_SEVERITY].build(accidents, weather)


def accidents_by_hour_and_state(accidents: DataFrame) -> DataFrame:
    """Incident rows per (State, hour of start); hours without rows are absent."""
    return MARTS[ACCIDENTS_BY_HOUR_AND_STATE].build(accidents)


def temporal_analysis_accidents(accidents: DataFrame) -> DataFrame:
    """Per accident day: calendar parts, rows, mean severity, total distance, mean duration.

    A NULL date is one group; groups with a NULL mean severity stay.
    """
    return MARTS[TEMPORAL_ANALYSIS_ACCIDENTS].build(accidents)
