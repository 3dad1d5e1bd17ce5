"""Incidents near each other in place and time: follow-up crashes and records sent again under another ID.

Places are points in space on the earth's sphere, dealt into cubes.  One side of a
join stands in its own cube, the other in every cube within reach, so near pairs meet
by equality, also across cube borders, the poles and the 180th meridian.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.parsing import parse_decimal, parse_wall_clock_seconds_ts
from roadpulse.operators.components import connected_components
from roadpulse.plans.workspace import write_and_read

EARTH_MILES = 3958.8
#: Distances are rounded to so many decimals; cubes reach a little further, so that rounding loses no pair.
MILE_DECIMALS, REACH_MARGIN = 4, 0.001
AXES = ("x", "y", "z")
#: Shortest time slot in seconds; each level's slots are so many times as long as those of the one below.
SLOT_SECONDS, LEVEL_FACTOR = 6 * 3600, 4
#: Sent again: at most so far apart in time and place, with so many percent of their words in common.
RESENT_SECONDS, RESENT_MILES, SHARED_WORDS_PERCENT = 600, 0.1, 80


def located(incidents: DataFrame, *keep: Column) -> DataFrame:
    """``ID``, ``start`` (seconds), ``lat`` and ``lng`` (radians) and the point in miles, of incidents with usable start and place."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    start = F.timestamp_diff("SECOND", epoch, parse_wall_clock_seconds_ts(F.col("Start_Time")))
    lat, lng = parse_decimal(F.col("Start_Lat")), parse_decimal(F.col("Start_Lng"))
    rows = incidents.where("ID IS NOT NULL").select("ID", start.alias("start"), lat.alias("lat"), lng.alias("lng"), *keep)
    rows = rows.where("start IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180")
    rows = rows.withColumns({"lat": F.radians("lat"), "lng": F.radians("lng")})
    return rows.withColumns({
        "x": EARTH_MILES * F.cos("lat") * F.cos("lng"), "y": EARTH_MILES * F.cos("lat") * F.sin("lng"), "z": EARTH_MILES * F.sin("lat"),
    })


def miles_between(a: str, b: str) -> Column:
    """Great-circle distance of two joined rows, by their aliases."""
    lat_a, lat_b = F.col(f"{a}.lat"), F.col(f"{b}.lat")
    half = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin((F.col(f"{b}.lng") - F.col(f"{a}.lng")) / 2) ** 2
    return F.round(2 * EARTH_MILES * F.asin(F.least(F.lit(1.0), F.sqrt(half))), MILE_DECIMALS)


def _own_cell(value: Column, reach: float) -> Column:
    return F.floor(value / (4 * reach))


def _cells_in_reach(value: Column, reach: float) -> Column:
    return F.sequence(_own_cell(value - reach, reach), _own_cell(value + reach, reach))


def in_own_cube(rows: DataFrame, miles: float) -> DataFrame:
    """Rows with the cube they stand in, as ``cell_x``, ``cell_y`` and ``cell_z``."""
    return rows.withColumns({f"cell_{axis}": _own_cell(F.col(axis), miles + REACH_MARGIN) for axis in AXES})


def in_near_cubes(rows: DataFrame, miles: float) -> DataFrame:
    """Rows once for every cube that comes within ``miles`` of them."""
    for axis in AXES:
        rows = rows.select("*", F.explode(_cells_in_reach(F.col(axis), miles + REACH_MARGIN)).alias(f"cell_{axis}"))
    return rows


def _equal(names: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"a.{name}") == F.col(f"b.{name}") for name in names])


def secondary_incidents(incidents: DataFrame, max_miles: float = 1) -> DataFrame:
    """Incidents that started within ``max_miles`` of another one still open, each with the nearest such one.

    An open span belongs to the level whose time slots are at least as long as it is, so it lies in
    two slots at most however long it lasts; a start is looked up once at every level in use.
    """
    end = parse_wall_clock_seconds_ts(F.col("End_Time"))
    rows = located(incidents, end.alias("end_time")).where("end_time IS NOT NULL")
    rows = write_and_read(rows.withColumn("end", F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("end_time"))), "located")
    level = F.greatest(F.ceil(F.log((F.col("end") - F.col("start")) / SLOT_SECONDS) / F.log(F.lit(float(LEVEL_FACTOR)))), F.lit(0)).cast("int")
    spans = rows.where("start < end").withColumn("level", level)
    levels = [row.level for row in spans.select("level").distinct().collect()]
    length = SLOT_SECONDS * F.pow(F.lit(LEVEL_FACTOR), F.col("level"))
    slots = F.sequence(F.floor(F.col("start") / length), F.floor((F.col("end") - 1) / length))
    open_ones = in_near_cubes(spans.select("*", F.explode(slots).alias("slot")), max_miles)
    starts = in_own_cube(rows, max_miles).select("*", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("level"))
    starts = starts.withColumn("slot", F.floor(F.col("start") / length))
    a, b = open_ones.alias("a"), starts.alias("b")
    meeting = _equal(["cell_x", "cell_y", "cell_z", "level", "slot"])
    still_open = (F.col("a.start") < F.col("b.start")) & (F.col("b.start") < F.col("a.end"))
    pairs = a.join(b, meeting & still_open).select(
        F.col("b.ID").alias("ID"),
        F.struct(miles_between("a", "b").alias("miles"), (F.col("b.start") - F.col("a.start")).alias("lag"), F.col("a.ID").alias("primary_ID")).alias("near"),
    )
    nearest = pairs.where(F.col("near.miles") <= max_miles).groupBy("ID").agg(F.min("near").alias("near"))
    return nearest.select("ID", "near.primary_ID", "near.miles", (F.col("near.lag") / 60.0).alias("lag_min"))


def resent_incidents(incidents: DataFrame) -> DataFrame:
    """Groups of incidents that tell of the same event under different IDs.

    Two match if they started within ten minutes and a tenth of a mile of each other and
    share four fifths of the words of their descriptions; matches chain into groups.
    Incidents equal in all of that are one node, so many copies make no pairs.
    Words stay behind while near nodes are sought in several cubes, and join only the pairs found.
    """
    words = F.array_sort(F.array_distinct(F.filter(F.split(F.lower("Description"), r"[^\p{L}\p{Nd}]+"), lambda word: word != "")))
    rows = write_and_read(located(incidents, words.alias("words")).where("size(words) > 0"), "described")
    same = ["start", "lat", "lng", "x", "y", "z", "words"]
    nodes = write_and_read(rows.groupBy(*same).agg(F.min("ID").alias("node"), F.count(F.lit(1)).alias("n")), "described")
    placed = nodes.select("node", "start", "lat", "lng", *AXES)
    a = in_near_cubes(placed, RESENT_MILES).select("*", F.explode(_cells_in_reach(F.col("start"), RESENT_SECONDS)).alias("slot")).alias("a")
    b = in_own_cube(placed, RESENT_MILES).withColumn("slot", _own_cell(F.col("start"), RESENT_SECONDS)).alias("b")
    near = (F.abs(F.col("a.start") - F.col("b.start")) <= RESENT_SECONDS) & (miles_between("a", "b") <= RESENT_MILES)
    meeting = _equal(["cell_x", "cell_y", "cell_z", "slot"]) & (F.col("a.node") < F.col("b.node"))
    pairs = write_and_read(a.join(b, meeting & near).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")), "near-pairs")
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("words").alias(f"{side}_words")), side)
    shared = F.size(F.array_intersect("a_words", "b_words"))
    alike = 100 * shared >= SHARED_WORDS_PERCENT * (F.size("a_words") + F.size("b_words") - shared)
    links = pairs.where(alike).select("a", "b")
    grouped = nodes.select("node", "n").join(connected_components(links), "node", "left").withColumn("first_ID", F.coalesce("component", "node"))
    sizes = grouped.groupBy("first_ID").agg(F.sum("n").alias("group_size")).where("group_size > 1")
    found = write_and_read(grouped.join(sizes, "first_ID").select("node", "n", "first_ID", "group_size"), "resent-groups")
    # A node of one incident is named after it; only equal incidents have to be looked up.
    several = write_and_read(nodes.where("n > 1").drop("n").join(found.drop("n"), "node"), "equal-incidents")
    alone = found.where("n = 1").select(F.col("node").alias("ID"), "first_ID", "group_size")
    return alone.unionByName(rows.join(several, same).select("ID", "first_ID", "group_size"))
