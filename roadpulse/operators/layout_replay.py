"""How many copies of each delivery day the legacy folder layout stores.

The legacy loader wrote every day to its own folder, except the newest
delivery day, whose folder received all days loaded so far; its silver step
then read every folder.  Older days were therefore read more than once.
This module computes the number of stored copies per day from the delivery
list alone (one row per file), so the inflated results can be reproduced,
or audited, by weighting bronze rows instead of writing the folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_run_copies(accepted: DataFrame) -> DataFrame:
    """Copies per day after one run over all files: 1 for the newest day, 2 otherwise.

    Columns: situation_date, copies.
    """
    return accepted.select(
        "situation_date",
        F.when(F.col("is_newest"), F.lit(1)).otherwise(F.lit(2)).cast("int").alias("copies"),
    )


def daily_run_copies(accepted: DataFrame) -> DataFrame:
    """Copies per day when a run follows every arrival, in ``received_at`` order.

    A run rewrites the folder of the newest day received so far with all
    received days, gives every other new day its own folder and never
    touches existing folders.  A file whose day is later than every earlier
    arrival opens a new cumulative folder; the folder it opens keeps growing
    until the next such file arrives.  A day is then stored once in its own
    folder (unless it opened a cumulative one) and once in every cumulative
    folder still growing when it arrived or opened after it.

    Columns: situation_date, copies.
    """
    by_arrival = Window.orderBy("received_at", "file_name")
    so_far = by_arrival.rowsBetween(Window.unboundedPreceding, -1)
    marked = accepted.select(
        "situation_date",
        "received_at",
        "file_name",
        F.coalesce(F.col("situation_date") > F.max("situation_date").over(so_far), F.lit(True)).alias("opens"),
    )
    counted = marked.select(
        "situation_date",
        "opens",
        F.sum(F.col("opens").cast("int")).over(by_arrival.rowsBetween(Window.unboundedPreceding, 0)).alias("opened_by_now"),
        F.sum(F.col("opens").cast("int")).over(Window.partitionBy()).alias("opened_total"),
    )
    copies = (F.col("opened_total") - F.col("opened_by_now") + 1) + F.when(F.col("opens"), 0).otherwise(1)
    return counted.select("situation_date", copies.cast("int").alias("copies"))


def copies_report(bronze: DataFrame, copies: DataFrame) -> DataFrame:
    """Per bronze day: copies and the rows silver would read (day rows times copies)."""
    days = bronze.groupBy("situation_date").agg(F.count(F.lit(1)).alias("day_rows"))
    return days.join(copies, "situation_date", "inner").select(
        "situation_date", "copies", (F.col("day_rows") * F.col("copies")).cast("long").alias("n_rows")
    )


def with_copies(bronze: DataFrame, copies: DataFrame) -> DataFrame:
    """Bronze rows repeated as often as the layout stores them."""
    joined = bronze.join(copies, "situation_date", "inner")
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy", "copies")
