"""Data-quality reports over bronze, silver and the marts.

Each report is one grouped aggregate (partial aggregation on the map side,
one small shuffle), so it costs about one scan of its input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.parsing import leading_date, parse_decimal, parse_severity
from roadpulse.operators.silver import ACCIDENT_REQUIRED, WEATHER_READINGS, WEATHER_REQUIRED, all_present
from roadpulse.plans.workspace import write_and_read

SILVER_ACCIDENTS = "silver_accidents"
SILVER_WEATHER = "silver_weather"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def severity_text_profile(bronze: DataFrame) -> DataFrame:
    """Each distinct raw severity text, the integer it parses to and its row count."""
    return bronze.groupBy(F.col("Severity").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("n_rows")
    ).select("raw_value", parse_severity(F.col("raw_value")).alias("severity"), "n_rows")


def silver_drop_counts(bronze: DataFrame) -> DataFrame:
    """Rows each silver table keeps and drops under its required-field rule."""
    totals = bronze.agg(
        F.count(F.lit(1)).alias("n_bronze"),
        F.count(F.when(all_present(ACCIDENT_REQUIRED), 1)).alias("acc"),
        F.count(F.when(all_present(WEATHER_REQUIRED), 1)).alias("wea"),
    )
    rows = totals.select(
        F.explode(F.array(
            F.struct(F.lit(SILVER_ACCIDENTS).alias("table_name"), "n_bronze", F.col("acc").alias("n_kept")),
            F.struct(F.lit(SILVER_WEATHER).alias("table_name"), "n_bronze", F.col("wea").alias("n_kept")),
        )).alias("r")
    ).select("r.*")
    return rows.select(
        "table_name",
        F.col("n_bronze").cast("long"),
        F.col("n_kept").cast("long"),
        (F.col("n_bronze") - F.col("n_kept")).cast("long").alias("n_dropped"),
    )


def silver_cast_failures(bronze: DataFrame) -> DataFrame:
    """Per parsed silver column: kept rows, NULL raw text, failed parses and NaNs."""

    def stats(table: str, name: str, parsed, required):
        raw = F.col(name)
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count(F.when(required, 1)).cast("long").alias("n_rows"),
            F.count(F.when(required & raw.isNull(), 1)).cast("long").alias("n_raw_null"),
            F.count(F.when(required & raw.isNotNull() & parsed.isNull(), 1)).cast("long").alias("n_failed"),
            F.count(F.when(required & parsed.isNotNull() & F.isnan(parsed.cast("double")), 1)).cast("long").alias("n_nan"),
        )

    acc = all_present(ACCIDENT_REQUIRED)
    wea = all_present(WEATHER_REQUIRED)
    specs = [
        stats(SILVER_ACCIDENTS, "Severity", parse_severity(F.col("Severity")), acc),
        stats(SILVER_ACCIDENTS, "Distance_mi_", parse_decimal(F.col("Distance_mi_")), acc),
    ] + [stats(SILVER_WEATHER, c, parse_decimal(F.col(c)), wea) for c in WEATHER_READINGS]
    one_row = bronze.agg(F.array(*specs).alias("s"))
    return one_row.select(F.explode("s").alias("r")).select("r.*")


def join_fanout(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    """IDs giving more than one accident-weather join row, with the blow-up size."""
    a = accidents.where(F.col("ID").isNotNull()).groupBy("ID").agg(F.count(F.lit(1)).alias("n_accident_rows"))
    w = weather.where(F.col("ID").isNotNull()).groupBy("ID").agg(F.count(F.lit(1)).alias("n_weather_rows"))
    return a.join(w, "ID").select(
        "ID", "n_accident_rows", "n_weather_rows",
        (F.col("n_accident_rows") * F.col("n_weather_rows")).alias("n_join_rows"),
    ).where(F.col("n_join_rows") > 1)


def bronze_day_counts(bronze: DataFrame) -> DataFrame:
    """Per delivery day: rows, distinct non-NULL IDs, NULL IDs and late records."""
    accident_day = leading_date(F.col("Start_Time"))
    return bronze.groupBy("situation_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ID").alias("n_ids"),
        F.count(F.when(F.col("ID").isNull(), 1)).alias("n_null_ids"),
        F.count(F.when(accident_day < F.col("situation_date"), 1)).alias("late_rows"),
    )


def approx_distinct_ids_by_day(bronze: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per delivery day: exact rows and a HyperLogLog++ estimate of distinct IDs."""
    return bronze.groupBy("situation_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("ID", relative_sd).cast("double").alias("approx_ids"),
    )


def approx_duration_quantiles_by_day(calendar: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per accident day: duration count and approximate median, p90 and p99."""
    rows = calendar.where(F.col("event_date").isNotNull() & F.col("duration_min").isNotNull())
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_durations"),
        F.percentile_approx("duration_min", [0.5, 0.9, 0.99], accuracy).alias("q"),
    ).select(
        "event_date", "n_durations",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def join_row_count(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Rows of the accident-weather join, counted from per-ID row counts.

    One row, ``source_rows``.  Counting ``a * w`` per ID avoids building the
    join, so a hot ID costs nothing extra.
    """
    a = accidents.where(F.col("ID").isNotNull()).groupBy("ID").agg(F.count(F.lit(1)).alias("a"))
    w = weather.where(F.col("ID").isNotNull()).groupBy("ID").agg(F.count(F.lit(1)).alias("w"))
    return a.join(w, "ID").agg(F.coalesce(F.sum(F.col("a") * F.col("w")), F.lit(0)).cast("long").alias("source_rows"))


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``source_rows``: the rows of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("source_rows"))


def mart_reconciliation(marts: dict[str, DataFrame], source_rows: dict[str, DataFrame]) -> DataFrame:
    """Per mart: groups, summed incident counts and the source rows it was built from.

    ``source_rows`` maps each mart name to a one-row frame with column
    ``source_rows``.
    """
    frames = []
    for name, mart in marts.items():
        groups = mart.select(
            F.lit(1).alias("g"), F.col("nb_accidents").cast("long").alias("nb"), F.lit(None).cast("long").alias("src")
        )
        source = source_rows[name].select(
            F.lit(0).alias("g"), F.lit(None).cast("long").alias("nb"), F.col("source_rows").alias("src")
        )
        frames.append(groups.unionByName(source).agg(
            F.lit(name).alias("mart_name"),
            F.sum("g").cast("long").alias("n_groups"),
            F.coalesce(F.sum("nb"), F.lit(0)).cast("long").alias("sum_nb_accidents"),
            F.coalesce(F.sum("src"), F.lit(0)).cast("long").alias("source_rows"),
        ))
    return _union_all(frames)


def record_revisions(bronze: DataFrame) -> DataFrame:
    """Incident IDs delivered on more than one day, and whether they were revised.

    Feeds re-send records with a revised severity or end time; silver keeps
    every copy, so these IDs multiply in the accident-weather join.  Columns:
    ID, n_rows, n_deliveries, first_delivery, last_delivery,
    n_severity_values and n_end_time_values (distinct non-NULL raw texts)
    and revised (either count above one).

    Most IDs come on one day only.  They are found by their first and last day, so that
    distinct values are gathered for the few others alone.
    """
    known = bronze.where(F.col("ID").isNotNull()).select("ID", "situation_date", "Severity", "End_Time")
    spans = known.groupBy("ID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("situation_date").alias("first_delivery"),
        F.max("situation_date").alias("last_delivery"),
    )
    resent = write_and_read(spans.where("first_delivery < last_delivery"), "resent-ids")
    values = known.join(resent.select("ID"), "ID", "left_semi").groupBy("ID").agg(
        F.count_distinct("situation_date").alias("n_deliveries"),
        F.count_distinct("Severity").alias("n_severity_values"),
        F.count_distinct("End_Time").alias("n_end_time_values"),
    )
    return resent.join(values, "ID").select(
        "ID", "n_rows", "n_deliveries", "first_delivery", "last_delivery", "n_severity_values", "n_end_time_values"
    ).withColumn(
        "revised", (F.col("n_severity_values") > 1) | (F.col("n_end_time_values") > 1)
    )


LABEL_COLUMNS = ("City", "Weather_Condition")


def label_variants(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Group-key labels that differ only in case or surrounding spaces.

    The marts compare ``City`` and ``Weather_Condition`` exactly, so such
    variants become separate groups.  One row per column and normalised
    label (lower case, trimmed) with more than one raw spelling: the
    spellings (sorted), their number and the silver rows carrying them.
    """
    pairs = accidents.select(F.lit("City").alias("column_name"), F.col("City").alias("value")).unionByName(
        weather.select(F.lit("Weather_Condition").alias("column_name"), F.col("Weather_Condition").alias("value"))
    ).where(F.col("value").isNotNull())
    spelled = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    grouped = spelled.groupBy("column_name", F.lower(F.trim("value")).alias("normalized")).agg(
        F.sort_array(F.collect_list("value")).alias("variants"),
        F.count(F.lit(1)).cast("int").alias("n_variants"),
        F.sum("n").cast("long").alias("n_rows"),
    )
    return grouped.where(F.col("n_variants") > 1)
