"""Incidents along time: how many are open, chains on one street, unusual days and a forecast.

Rows are first reduced to one per place and moment or day, so a city that holds a
third of all records sends no more to a window than its moments.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.parsing import parse_event_date, parse_severity, parse_wall_clock_seconds_ts
from roadpulse.sources.bronze import DELIVERY_DATE

CITY = ("State", "City")
STREET = ("State", "City", "Street")
#: Weeks before and after a day that it is compared with.
COMPARED_WEEKS = 8
#: Days whose forecasts are tested, days ahead that are forecast, and days from which a forecast takes the level.
TESTED_DAYS, AHEAD_DAYS, LEVEL_DAYS = 28, 7, 28


def open_incidents_by_city(incidents: DataFrame) -> DataFrame:
    """Periods with the same number of open incidents in each city, none left out but those with no open incident.

    Every incident adds one at its start and takes one away at its end.  Changes are
    summed within each day of a city, and a day begins with what the days before left open.
    """
    start, end = (parse_wall_clock_seconds_ts(F.col(name)) for name in ("Start_Time", "End_Time"))
    spans = incidents.select(*CITY, start.alias("start"), end.alias("end")).where("start < end")
    steps = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    changes = spans.select(*CITY, F.inline(steps)).groupBy(*CITY, "at").agg(F.sum("step").alias("step")).where("step <> 0")
    changes = changes.withColumn("day", F.to_date("at"))
    days = changes.groupBy(*CITY, "day").agg(F.sum("step").alias("step"), F.min("at").alias("first_at"))
    in_order = Window.partitionBy(*CITY).orderBy("day")
    before = F.sum("step").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(*CITY, "day", F.coalesce(before, F.lit(0)).alias("left_open"), F.lead("first_at").over(in_order).alias("next_day_at"))
    within = Window.partitionBy(*CITY, "day").orderBy("at")
    moments = changes.select("*", F.sum("step").over(within).alias("more"), F.lead("at").over(within).alias("next_at"))
    m, d = moments.alias("m"), days.alias("d")
    same_day = F.col("m.State").eqNullSafe(F.col("d.State")) & F.col("m.City").eqNullSafe(F.col("d.City")) & (F.col("m.day") == F.col("d.day"))
    return m.join(d, same_day).select(
        "m.State", "m.City", F.col("at").alias("open_from"), F.coalesce("next_at", "next_day_at").alias("open_to"),
        (F.col("left_open") + F.col("more")).alias("n_open"),
    ).where("n_open > 0")


def street_pileups(incidents: DataFrame, max_gap_min: int = 120) -> DataFrame:
    """Chains of two or more incidents on one street, each at most ``max_gap_min`` minutes after the one before."""
    starts = incidents.where("Street IS NOT NULL").select(
        *STREET, parse_wall_clock_seconds_ts(F.col("Start_Time")).alias("at"), parse_severity(F.col("Severity")).alias("severity")
    )
    moments = starts.where("at IS NOT NULL").groupBy(*STREET, "at").agg(F.count(F.lit(1)).alias("n"), F.max("severity").alias("severity"))
    # Times are whole seconds, so half a second more keeps a gap of exactly the limit in the chain.
    chain = F.session_window("at", f"{60 * max_gap_min} seconds 500 milliseconds")
    chains = moments.groupBy(*STREET, chain).agg(
        F.min("at").alias("chain_start"), F.max("at").alias("chain_end"), F.sum("n").alias("n_incidents"), F.max("severity").alias("max_severity")
    )
    return chains.where("n_incidents > 1").drop("session_window")


def delivery_calendar(bronze: DataFrame) -> tuple[date | None, date | None]:
    """First and last delivery day of bronze."""
    return tuple(bronze.agg(F.min(DELIVERY_DATE), F.max(DELIVERY_DATE)).first())


def daily_incidents(incidents: DataFrame, first: date | None, last: date | None, ahead: int = 0) -> DataFrame:
    """``n`` incidents of every State on every day of the calendar, 0 when none, and NULL on ``ahead`` days after it."""
    end = None if last is None else last + timedelta(days=ahead)
    first_day, last_day, end_day = (F.lit(day).cast("date") for day in (first, last, end))
    found = incidents.select("State", parse_event_date(F.col("Start_Time")).alias("event_date"))
    found = found.where(F.col("event_date").between(first_day, last_day)).groupBy("State", "event_date").agg(F.count(F.lit(1)).alias("n"))
    none = found.select("State").distinct().select("State", F.explode(F.sequence(first_day, end_day)).alias("event_date"), F.lit(0).cast("long").alias("n"))
    every = found.unionByName(none).groupBy("State", "event_date").agg(F.sum("n").alias("n"))
    return every.withColumn("n", F.when(F.col("event_date") <= last_day, F.col("n")))


def _median(values: Column) -> Column:
    """Median of an array, the mean of the middle two if their number is even."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def unusual_days_by_state(bronze: DataFrame, incidents: DataFrame, factor: float = 5) -> DataFrame:
    """Days on which a State's incidents are far from the median of the same weekday in the weeks around."""
    days = daily_incidents(incidents, *delivery_calendar(bronze))
    weekday = Window.partitionBy("State", F.dayofweek("event_date")).orderBy("event_date")
    around = F.concat(
        F.collect_list("n").over(weekday.rowsBetween(-COMPARED_WEEKS, -1)), F.collect_list("n").over(weekday.rowsBetween(1, COMPARED_WEEKS))
    )
    judged = days.withColumn("around", around).withColumn("expected", _median(F.col("around")))
    judged = judged.withColumn("spread", _median(F.transform("around", lambda n: F.abs(n - F.col("expected")))))
    unusual = F.abs(F.col("n") - F.col("expected")) > factor * F.greatest(F.col("spread"), F.lit(1.0))
    return judged.where((F.size("around") > 0) & unusual).select("State", "event_date", F.col("n").alias("n_incidents"), "expected", "spread")


def incident_forecast(bronze: DataFrame, incidents: DataFrame) -> DataFrame:
    """Expected incidents per State for the week after the calendar and, to test it, for its last four weeks.

    A forecast is the State's mean of four weeks times the share of the weekday, taken
    from eight weeks of all States together.  It uses days at least a week earlier only.
    """
    first, last = delivery_calendar(bronze)
    days = daily_incidents(incidents, first, last, AHEAD_DAYS)
    by_day = Window.partitionBy("State").orderBy("event_date")
    by_weekday = Window.partitionBy("State", F.dayofweek("event_date")).orderBy("event_date")
    until = -AHEAD_DAYS
    days = days.select(
        "*",
        F.coalesce(F.lag("n", AHEAD_DAYS).over(by_day), F.lit(0)).alias("naive"),
        F.avg("n").over(by_day.rowsBetween(until - LEVEL_DAYS + 1, until)).alias("level"),
        F.avg("n").over(by_day.rowsBetween(until - 7 * COMPARED_WEEKS + 1, until)).alias("usual"),
        F.avg("n").over(by_weekday.rowsBetween(-COMPARED_WEEKS, -1)).alias("usual_weekday"),
    )
    wanted = F.lit(last).cast("date")
    days = days.where(F.col("event_date") > F.date_sub(wanted, TESTED_DAYS))
    shares = days.groupBy("event_date").agg(F.try_divide(F.sum("usual_weekday"), F.sum("usual")).alias("share"))
    expected = F.coalesce(F.col("level") * F.coalesce("share", F.lit(1.0)), F.lit(0.0))
    return days.join(shares, "event_date").select("State", "event_date", F.col("n").alias("n_incidents"), "naive", expected.alias("forecast"))
