"""Incidents stored by location, so that a map window reads only what lies near it.

Folders hold squares of some degrees; within them rows follow a space-filling curve,
so that each file and row group covers a small area and its statistics rule it out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.functions.parsing import parse_decimal

#: Side of a folder's square, in degrees.
SQUARE_DEGREES = 4
#: Bits per axis of the place on the curve.
CURVE_BITS = 15
#: Coordinates beyond this are stored with those at it, so that junk makes no folders of its own.
LARGEST_DEGREES = 180.0


def _clipped(degrees: Column) -> Column:
    return F.greatest(F.least(degrees, F.lit(LARGEST_DEGREES)), F.lit(-LARGEST_DEGREES))


def _square(degrees: Column) -> Column:
    return F.floor(_clipped(degrees) / SQUARE_DEGREES).cast("int")


def curve_place(lat: Column, lng: Column) -> Column:
    """Place on a Z-shaped curve: the bits of both coordinates in turn."""
    steps = [F.floor((_clipped(degrees) + LARGEST_DEGREES) / (2 * LARGEST_DEGREES) * ((1 << CURVE_BITS) - 1)) for degrees in (lat, lng)]
    bits = [F.shiftleft(F.shiftright(axis, k).bitwiseAND(F.lit(1)), 2 * k + 1 - at) for at, axis in enumerate(steps) for k in range(CURVE_BITS)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


class MapStore:
    """A folder of incidents laid out by location."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.schema: StructType | None = None

    def write(self, accidents: DataFrame) -> None:
        """Store silver incidents; those without a readable place lie in a folder of their own."""
        lat, lng = (parse_decimal(F.col(name)) for name in ("Start_Lat", "Start_Lng"))
        usable = lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)
        rows = accidents.select("*", F.when(usable, lat).alias("lat"), F.when(usable, lng).alias("lng"))
        rows = rows.select("*", curve_place(F.col("lat"), F.col("lng")).alias("place"), _square(F.col("lat")).alias("lat_square"), _square(F.col("lng")).alias("lng_square"))
        # Rows at one place may be many; the ID spreads them, and those without any place, over tasks.
        order = ["lat_square", "lng_square", "place", F.xxhash64("ID", "Start_Time")]
        laid_out = rows.repartitionByRange(*order).sortWithinPartitions("lat_square", "lng_square", "place").drop("place")
        # Kept for reading, as a store without rows has no file to learn it from.
        self.schema = laid_out.schema
        laid_out.write.partitionBy("lat_square", "lng_square").parquet(self.path)

    def window(self, south: float, north: float, west: float, east: float) -> DataFrame:
        """Incidents inside a window, borders included; with ``west`` beyond ``east`` it crosses the 180th meridian."""

        def between(name: str, low: float, high: float) -> Column:
            squares = F.col(f"{name}_square").between(_square(F.lit(float(low))), _square(F.lit(float(high))))
            return squares & F.col(name).between(low, high)

        across = between("lng", west, east) if west <= east else between("lng", west, float("inf")) | between("lng", float("-inf"), east)
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        stored = reader.parquet(self.path)
        return stored.where(between("lat", south, north) & across).drop("lat", "lng", "lat_square", "lng_square")
