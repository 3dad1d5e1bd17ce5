"""Tables about incidents beyond the marts: current versions, city ranking and filled weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.parsing import duration_minutes, parse_decimal, parse_severity, parse_wall_clock_seconds_ts
from roadpulse.operators.silver import WEATHER_READINGS
from roadpulse.sources.bronze import DELIVERY_DATE


def current_incidents(bronze: DataFrame) -> DataFrame:
    """One whole bronze record per ID: that of its latest delivery day.

    Among several of that day, the greatest in column order wins (NULL is
    lowest), so the choice does not depend on the order of loading.  Adds
    ``first_day`` and ``n_records`` of the ID.  Records without an ID cannot be
    matched and stay as they are.
    """
    record = F.struct(DELIVERY_DATE, *[name for name in bronze.columns if name != DELIVERY_DATE])
    known = bronze.where("ID IS NOT NULL").groupBy("ID").agg(
        F.max(record).alias("_latest"), F.min(DELIVERY_DATE).alias("first_day"), F.count(F.lit(1)).alias("n_records")
    )
    unknown = bronze.where("ID IS NULL").withColumns({"first_day": F.col(DELIVERY_DATE), "n_records": F.lit(1).cast("long")})
    latest = known.select(*[F.col("_latest")[name].alias(name) for name in bronze.columns], "first_day", "n_records")
    return latest.unionByName(unknown)


def _ranks(groups: DataFrame, size: str, rank: str, *within: str) -> DataFrame:
    """``within``, ``size`` and its ``rank``: 1 plus the number of larger groups.

    Groups are counted by size first, so that the window sees distinct sizes, not groups.
    """
    sizes = groups.groupBy(*within, size).agg(F.count(F.lit(1)).alias("_groups"))
    larger = Window.partitionBy(*within).orderBy(F.col(size).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(*within, size, (F.coalesce(F.sum("_groups").over(larger), F.lit(0)) + 1).alias(rank))


def city_and_state_ranking(accidents: DataFrame) -> DataFrame:
    """Cities ranked within their state, and states ranked, by number of incidents.

    NULL is a city or state of its own.  Equal counts share a rank and the next rank is skipped.
    """
    cities = accidents.groupBy("State", "City").agg(
        F.count(F.lit(1)).alias("nb_accidents"), F.avg("Severity").alias("avg_severity")
    )
    states = cities.groupBy("State").agg(F.sum("nb_accidents").alias("state_accidents"))
    ranked_states = states.join(_ranks(states, "state_accidents", "state_rank"), "state_accidents")
    city_ranks = _ranks(cities, "nb_accidents", "city_rank", "State")
    c, r, s = cities.alias("c"), city_ranks.alias("r"), ranked_states.alias("s")
    return (
        c.join(r, F.col("c.State").eqNullSafe(F.col("r.State")) & (F.col("c.nb_accidents") == F.col("r.nb_accidents")))
        .join(s, F.col("c.State").eqNullSafe(F.col("s.State")))
        .select("c.State", "c.City", "c.nb_accidents", "c.avg_severity", "r.city_rank", "s.state_accidents", "s.state_rank")
    )


def busiest_streets(incidents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` streets with most incidents in every State, with all that tie for the last place.

    A street belongs to its city; NULL is a State or city of its own.
    """
    severity = parse_severity(F.col("Severity"))
    streets = incidents.where("Street IS NOT NULL").groupBy("State", "City", "Street").agg(
        F.count(F.lit(1)).alias("n_incidents"), F.avg(severity).alias("avg_severity")
    )
    ranks = _ranks(streets, "n_incidents", "street_rank", "State").where(F.col("street_rank") <= k)
    s, r = streets.alias("s"), ranks.alias("r")
    same = F.col("s.State").eqNullSafe(F.col("r.State")) & (F.col("s.n_incidents") == F.col("r.n_incidents"))
    return s.join(r, same).select("s.State", "s.City", "s.Street", "r.street_rank", "s.n_incidents", "s.avg_severity")


def regional_totals(accidents: DataFrame) -> DataFrame:
    """Rows, distinct IDs, mean severity and duration of each city, state and country, and of everything."""
    places = ("Country", "State", "City")
    rows = accidents.select(*places, "ID", "Severity", duration_minutes(F.col("Start_Time"), F.col("End_Time")).alias("minutes"))
    totals = rows.rollup(*places).agg(
        F.grouping_id().alias("_left_out"), F.count(F.lit(1)).alias("nb_accidents"), F.count_distinct("ID").alias("n_incidents"),
        F.avg("Severity").alias("avg_severity"), F.avg("minutes").alias("avg_duration_min"),
    )
    # Each place left out sets a bit, the last one the lowest.
    level = F.element_at(F.create_map(*map(F.lit, (0, "city", 1, "state", 3, "country", 7, "all"))), F.col("_left_out").cast("int"))
    return totals.select(level.alias("level"), *places, "nb_accidents", "n_incidents", "avg_severity", "avg_duration_min")


def weather_gap_fill(bronze: DataFrame) -> DataFrame:
    """Missing readings taken from the latest earlier complete report of the same station.

    A report at the same time counts as earlier; of several at one time the one
    with the greatest readings is used.  Reports are first reduced to one per
    station and time, so the window over a station grows with time covered, not
    with the number of records.  Without station, time or complete report, gaps stay.
    """
    number = {name: parse_decimal(F.col(name)) for name in WEATHER_READINGS}
    rows = bronze.select(
        "ID", "Airport_Code", parse_wall_clock_seconds_ts(F.col("Weather_Timestamp")).alias("observed_at"),
        *[F.when(~F.isnan(value), value).alias(name) for name, value in number.items()],
    )
    complete = F.lit(True)
    for name in WEATHER_READINGS:
        complete &= F.col(name).isNotNull()
    times = rows.where("Airport_Code IS NOT NULL AND observed_at IS NOT NULL").groupBy("Airport_Code", "observed_at").agg(
        F.max(F.when(complete, F.struct("observed_at", *WEATHER_READINGS))).alias("_report")
    )
    so_far = Window.partitionBy("Airport_Code").orderBy("observed_at").rowsBetween(Window.unboundedPreceding, 0)
    donors = times.select("Airport_Code", "observed_at", F.last("_report", ignorenulls=True).over(so_far).alias("_donor"))
    age = F.timestamp_diff("SECOND", F.col("_donor.observed_at"), F.col("observed_at"))
    return rows.join(donors, ["Airport_Code", "observed_at"], "left").select(
        "ID", "Airport_Code", "observed_at",
        *[F.coalesce(F.col(name), F.col("_donor")[name]).alias(name) for name in WEATHER_READINGS],
        F.when(~complete, age).alias("donor_age_s"),
    )
