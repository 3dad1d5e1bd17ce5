"""The delivery manifest: which landed files are daily deliveries, and their headers.

A landing-folder listing has one row per file: ``file_name``,
``received_at`` and ``header`` (the file's first line, names joined by
commas).  A file is a daily delivery when its name is ``dd-MM-yyyy.csv`` for
a real calendar date; bronze additionally refuses a file whose header has two
names that clean to the same column name.  Everything here is a DataFrame
transformation of the listing, so it runs on the cluster however many files
have landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.names import clean_header_name_col

# Smallest accepted file name: "dd-MM-yyyy.csv".
MIN_NAME_LENGTH = 14
# Reasons a file is not a daily delivery, in the order the tests are applied.
REASON_NOT_CSV = "not_csv"
REASON_SHORT_NAME = "short_name"
REASON_BAD_DATE = "bad_date"
REASON_HEADER_COLLISION = "header_collision"
REASON_UNLISTED = "unlisted"


def _name_date(file_name):
    # dd-MM-yyyy rewritten as yyyy-MM-dd and cast, so no date pattern (and no
    # session time-parser setting) is involved.
    iso = F.regexp_replace(file_name, r"^([0-9]{2})-([0-9]{2})-([0-9]{4})\.csv\z", "$3-$2-$1")
    return F.when(file_name.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\.csv\z"), iso.try_cast("date"))


def delivery_manifest(delivery_files: DataFrame) -> DataFrame:
    """Judge every listed file by its name and order the accepted ones by date.

    Columns: file_name, received_at, situation_date, accepted, reason,
    delivery_rank (1, 2, 3 ... by situation_date among accepted files) and
    is_newest (the accepted file with the latest situation_date).
    """
    name = F.col("file_name")
    parsed = _name_date(name)
    reason = (
        F.when(~name.endswith(".csv"), F.lit(REASON_NOT_CSV))
        .when(F.length(name) < MIN_NAME_LENGTH, F.lit(REASON_SHORT_NAME))
        .when(parsed.isNull(), F.lit(REASON_BAD_DATE))
    )
    judged = delivery_files.select(
        "file_name", "received_at", reason.alias("reason"), parsed.alias("_date")
    ).select(
        "file_name",
        "received_at",
        F.when(F.col("reason").isNull(), F.col("_date")).alias("situation_date"),
        F.col("reason").isNull().alias("accepted"),
        "reason",
    )
    # One row per listed file: the window spans the listing, not the records.
    by_date = Window.partitionBy("accepted").orderBy("situation_date", "file_name")
    latest = F.max(F.when(F.col("accepted"), F.col("situation_date"))).over(Window.partitionBy())
    return judged.select(
        "file_name",
        "received_at",
        "situation_date",
        "accepted",
        "reason",
        F.when(F.col("accepted"), F.row_number().over(by_date)).cast("int").alias("delivery_rank"),
        F.coalesce(F.col("accepted") & (F.col("situation_date") == latest), F.lit(False)).alias("is_newest"),
    )


def _cleaned_header(header):
    return F.transform(F.split(header, ",", -1), clean_header_name_col)


def has_collision(header) -> "F.Column":
    """True when two names of a header clean to the same column name.

    Evaluated per listed file on its header array, so it needs no shuffle.
    """
    cleaned = _cleaned_header(header)
    return F.coalesce(F.size(F.array_distinct(cleaned)) < F.size(cleaned), F.lit(False))


def header_names(delivery_files: DataFrame) -> DataFrame:
    """One row per name of every non-NULL header, with its cleaned form.

    Columns: file_name, position (1-based), raw_name, clean_name and
    collides (another name of the same header cleans to the same name).
    """
    exploded = delivery_files.where(F.col("header").isNotNull()).select(
        "file_name",
        _cleaned_header(F.col("header")).alias("_cleaned"),
        F.posexplode(F.split("header", ",", -1)).alias("pos", "raw_name"),
    )
    clean = clean_header_name_col(F.col("raw_name"))
    return exploded.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        clean.alias("clean_name"),
        (F.size(F.filter("_cleaned", lambda x: x == clean)) > 1).alias("collides"),
    )


def header_collisions(delivery_files: DataFrame) -> DataFrame:
    """File names whose header has at least one colliding clean name."""
    return delivery_files.where(has_collision(F.col("header"))).select("file_name")


def accepted_deliveries(delivery_files: DataFrame, with_newest: bool = True) -> DataFrame:
    """Deliveries that bronze loads: valid name and no header collision.

    Columns: file_name, received_at, situation_date, raw_names (the header
    names in file order) and, unless ``with_newest`` is false, is_newest
    (latest date among these files).
    """
    date = _name_date(F.col("file_name"))
    accepted = delivery_files.where(
        F.col("file_name").endswith(".csv")
        & (F.length("file_name") >= MIN_NAME_LENGTH)
        & date.isNotNull()
        & ~has_collision(F.col("header"))
    ).select(
        "file_name", "received_at", date.alias("situation_date"), F.split("header", ",", -1).alias("raw_names")
    )
    if not with_newest:
        return accepted
    latest = F.max("situation_date").over(Window.partitionBy())
    return accepted.withColumn("is_newest", F.col("situation_date") == latest)


def load_manifest(delivery_files: DataFrame) -> DataFrame:
    """What a load does with each listed file: file_name, received_at, situation_date, accepted, reason and header.

    Unlike :func:`delivery_manifest`, a header collision rejects a file too.
    """
    headers = delivery_files.groupBy("file_name").agg(
        F.max(has_collision(F.col("header"))).alias("_collides"), F.max_by("header", "received_at").alias("header")
    )
    judged = delivery_manifest(delivery_files).join(headers, "file_name")
    reason = F.coalesce("reason", F.when(F.col("_collides"), F.lit(REASON_HEADER_COLLISION)))
    return judged.select(
        "file_name", "received_at", "situation_date", reason.isNull().alias("accepted"), reason.alias("reason"), "header"
    )


def rejected_deliveries(delivery_files: DataFrame, records: DataFrame) -> DataFrame:
    """Every delivery that will not be loaded, why, and its record count.

    Listed files rejected by name or for a header collision, plus any
    ``source_file`` of the records that the listing lacks ('unlisted').
    Columns: file_name, reason, n_rows.
    """
    manifest = delivery_manifest(delivery_files)
    by_name = manifest.where(~F.col("accepted")).select("file_name", "reason")
    collided = (
        manifest.where("accepted")
        .join(header_collisions(delivery_files), "file_name", "left_semi")
        .select("file_name", F.lit(REASON_HEADER_COLLISION).alias("reason"))
    )
    counts = records.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    unlisted = counts.join(delivery_files.select("file_name"), "file_name", "left_anti").select(
        "file_name", F.lit(REASON_UNLISTED).alias("reason")
    )
    rejected = by_name.unionByName(collided).unionByName(unlisted)
    return rejected.join(counts, "file_name", "left").select(
        "file_name", "reason", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )


def header_drift(delivery_files: DataFrame) -> DataFrame:
    """Compare each name-accepted delivery's columns with the earliest one's.

    Columns: file_name, situation_date, n_columns, added, missing (sorted,
    without repeats), same_order (shared names keep the baseline's relative
    order) and has_collision.
    """
    files = delivery_manifest(delivery_files).where("accepted").join(
        delivery_files.select("file_name", "header"), "file_name"
    ).select(
        "file_name",
        "situation_date",
        F.when(F.col("header").isNotNull(), _cleaned_header(F.col("header"))).alias("names"),
        has_collision(F.col("header")).alias("has_collision"),
    )
    # One row per accepted file: the baseline window spans the listing only.
    first = Window.orderBy("situation_date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_base = files.withColumn("base", F.first("names").over(first))
    names_col = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    base_col = F.coalesce(F.col("base"), F.array().cast("array<string>"))
    shared_in_file = F.filter(names_col, lambda n: F.array_contains(base_col, n))
    shared_in_base = F.filter(base_col, lambda n: F.array_contains(names_col, n))
    return with_base.select(
        "file_name",
        "situation_date",
        F.size(names_col).cast("int").alias("n_columns"),
        F.array_sort(F.array_distinct(F.array_except(names_col, base_col))).alias("added"),
        F.array_sort(F.array_distinct(F.array_except(base_col, names_col))).alias("missing"),
        (F.array_distinct(shared_in_file) == F.array_distinct(shared_in_base)).alias("same_order"),
        F.coalesce("has_collision", F.lit(False)).alias("has_collision"),
    )
