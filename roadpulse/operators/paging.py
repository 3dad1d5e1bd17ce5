"""Stable pages of a mart, ordered by its keys.

A mart's keys are unique, so ordering by them ascending (NULLs last, text by
code point, which is Spark's binary string order) is total and a page is the
rows at places ``offset + 1 .. offset + limit``.

A mart is numbered once: it is sorted over range partitions and written, and each
partition's first place is the number of rows before it.  No task sees more than
its own range, and any number of pages is then read from the written table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.plans.workspace import write_and_read

MAX_PAGE_LIMIT = 100
DEFAULT_PAGE_LIMIT = 10
DEEPEST_TOP = 10_000


class PageRequestError(ValueError):
    """Raised for a page request outside ``0 <= offset`` and ``0 <= limit <= 100``."""


def check_page_request(offset: int, limit: int) -> None:
    if offset is None or limit is None or offset < 0 or limit < 0 or limit > MAX_PAGE_LIMIT:
        raise PageRequestError(
            f"page request needs 0 <= offset and 0 <= limit <= {MAX_PAGE_LIMIT}; got offset={offset}, limit={limit}"
        )


def numbered(mart: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The mart with ``position``, its 1-based place in key order, first; it is written once and read back."""
    ordered = mart.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    # The id holds the partition above bit 33 and the row's place in it below.
    stored = write_and_read(ordered.withColumn("_id", F.monotonically_increasing_id()), "numbered-mart")
    part = F.shiftright("_id", 33)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return stored.withColumn("_part", part).join(starts, "_part").select(place.cast("long").alias("position"), *mart.columns)


def page(numbered_mart: DataFrame, offset: int = 0, limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """Rows at places ``offset + 1 .. offset + limit`` of a mart from :func:`numbered`.

    Fewer or no rows past the end; consecutive pages rebuild the whole mart.
    """
    check_page_request(offset, limit)
    # The distance from the offset cannot overflow, however large the offset is.
    distance = F.col("position") - offset
    return numbered_mart.where((distance > 0) & (distance <= limit)).orderBy("position")


def top_page(mart: DataFrame, keys: Sequence[str], offset: int = 0, limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """The same page straight from a mart that is not numbered; each task keeps its first rows only and nothing is written.

    Pages beyond ``DEEPEST_TOP`` rows number the mart instead, as one task would have to hold all before them.
    """
    check_page_request(offset, limit)
    if offset > DEEPEST_TOP:
        return page(numbered(mart, keys), offset, limit)
    order = [F.col(k).asc_nulls_last() for k in keys]
    rows = mart.orderBy(*order).offset(offset).limit(limit)
    place = (F.row_number().over(Window.orderBy(*order)) + offset).cast("long")
    return rows.select(place.alias("position"), *mart.columns).orderBy("position")


def all_pages(numbered_mart: DataFrame, limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """Every row of a mart from :func:`numbered` with its ``page``, counted from 1, in pages of ``limit`` rows."""
    check_page_request(0, limit)
    if limit == 0:
        raise PageRequestError("pages of 0 rows never end")
    return numbered_mart.withColumn("page", F.expr(f"(position - 1) DIV {limit} + 1"))
