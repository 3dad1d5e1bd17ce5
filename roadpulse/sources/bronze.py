"""Bronze: delivery records under cleaned column names, one partition per delivery day.

Parsed delivery records come with one column per header name in its
record-store form (``temperature_f`` for ``Temperature(F)``) plus
``source_file``.  A delivery's header says which of those fields it carries;
bronze keeps them under the cleaned header names (``Temperature_F_``), NULL
for a column the file lacks, and stamps the delivery day parsed from the file
name.  Files are matched by name, not by position, so reordered headers line
up.

The column plan (which record column feeds which bronze column) is decided
from the header names of the accepted deliveries: a few dozen names, however
many records there are.  The records themselves only pass through one
broadcast-hash join with the accepted-file list and a projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.names import clean_header_name, record_column_name

DELIVERY_DATE = "situation_date"


@dataclass(frozen=True)
class BronzeColumn:
    """One bronze column and the header names that feed it."""

    name: str
    raw_names: tuple[str, ...]
    in_every_file: bool = False


#: Header names of the feed, for bronze without any accepted delivery.
FEED_HEADER = (
    "ID", "Source", "Severity", "Start_Time", "End_Time", "Start_Lat", "Start_Lng", "End_Lat", "End_Lng", "Distance(mi)",
    "Description", "Street", "City", "County", "State", "Zipcode", "Country", "Timezone", "Airport_Code", "Weather_Timestamp",
    "Temperature(F)", "Wind_Chill(F)", "Humidity(%)", "Pressure(in)", "Visibility(mi)", "Wind_Direction", "Wind_Speed(mph)",
    "Precipitation(in)", "Weather_Condition", "Sunrise_Sunset",
)


def _ordered_layout(first_seen: dict[str, tuple], in_every_file: set[str]) -> list[BronzeColumn]:
    """Columns from {raw header name: (first date, position)}, in first-appearance order."""
    firsts: dict[str, tuple] = {}
    raws: dict[str, list[str]] = {}
    for raw, key in first_seen.items():
        clean = clean_header_name(raw)
        raws.setdefault(clean, []).append(raw)
        if clean not in firsts or key < firsts[clean]:
            firsts[clean] = key
    ordered = sorted(firsts, key=lambda c: firsts[c])
    return [BronzeColumn(c, tuple(sorted(raws[c])), len(raws[c]) == 1 and raws[c][0] in in_every_file) for c in ordered]


def bronze_layout(accepted: DataFrame) -> list[BronzeColumn]:
    """Bronze columns in first-appearance order over deliveries sorted by date.

    Reads only the distinct header names of the accepted deliveries (a
    schema-sized list) to the driver.  Without any, the feed's usual columns are taken.
    """
    names = (
        accepted.select(DELIVERY_DATE, F.posexplode("raw_names").alias("pos", "raw_name"))
        .groupBy("raw_name")
        .agg(F.min(F.struct(DELIVERY_DATE, "pos")).alias("first"), F.count(F.lit(1)).alias("n_files"))
        .collect()
    )
    if not names:
        return [BronzeColumn(clean_header_name(raw), (raw,), True) for raw in FEED_HEADER]
    n_files = accepted.count()
    # An accepted header has each name once, so the count of a name is that of its files.
    return _ordered_layout({r["raw_name"]: (r["first"][DELIVERY_DATE], r["first"]["pos"]) for r in names},
                           {r["raw_name"] for r in names if r["n_files"] == n_files})


def bronze_from_records(records: DataFrame, accepted: DataFrame, layout: list[BronzeColumn] | None = None) -> DataFrame:
    """Map delivery records of accepted files to bronze rows.

    One output row per record whose ``source_file`` is an accepted delivery,
    repeats included; nothing is deduplicated or required and values are
    copied unchanged.  A column that every file carries is the record column
    itself, so filters on it reach the scan.
    """
    if layout is None:
        layout = bronze_layout(accepted)
    files = accepted.select(
        F.col("file_name").alias("_file"),
        F.col(DELIVERY_DATE).alias("_day"),
        F.col("raw_names").alias("_raw_names"),
    )
    joined = records.join(files, records["source_file"] == files["_file"], "inner")
    available = set(records.columns)
    exprs = []
    for column in layout:
        candidates = [
            _sql_ident(record_column_name(raw)) if column.in_every_file else
            f"CASE WHEN array_contains(_raw_names, {_sql_string(raw)}) THEN {_sql_ident(record_column_name(raw))} END"
            for raw in column.raw_names
            if record_column_name(raw) in available
        ]
        if not candidates:
            value = "CAST(NULL AS STRING)"
        elif len(candidates) == 1:
            value = candidates[0]
        else:
            value = f"coalesce({', '.join(candidates)})"
        exprs.append(f"CAST({value} AS STRING) AS {_sql_ident(column.name)}")
    exprs.append(f"_day AS {DELIVERY_DATE}")
    # One expression list for the whole projection: a single call into the
    # JVM however many columns the deliveries carry.
    return joined.selectExpr(*exprs)


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def bronze_column_names(layout: list[BronzeColumn]) -> list[str]:
    return [c.name for c in layout] + [DELIVERY_DATE]
