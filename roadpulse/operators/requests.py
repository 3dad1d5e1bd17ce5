"""Mart page requests: validation and replay of a request log.

The reading service answers ``GET <endpoint>?offset=..&limit=..`` with one
page of a mart.  A request log row carries the endpoint and the two
parameters exactly as sent (text, NULL when absent).

Replaying a log answers every valid request with its page rows.  Requests
repeat a lot (a few callers ask for the same first pages), so each distinct
(mart, offset, limit) is answered once and the answer is joined back to every
request that asked for it.  Page rows are found with a bucketed range join:
places are grouped into buckets of ``MAX_PAGE_LIMIT``, a page spans at most
two buckets, and the equi-join on (mart, bucket) is followed by a range
filter, so no request is ever paired with more than two buckets of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.marts import (
    ACCIDENTS_BY_HOUR_AND_STATE,
    SEVERITY_BY_CITY_DAY_WEATHER,
    TEMPORAL_ANALYSIS_ACCIDENTS,
    WEATHER_IMPACT_ON_SEVERITY,
)
from roadpulse.operators.paging import DEFAULT_PAGE_LIMIT, MAX_PAGE_LIMIT, numbered

# Endpoint paths of the reading service and the mart each one serves.
ENDPOINT_MARTS = {
    "/severity-by-city-weather": SEVERITY_BY_CITY_DAY_WEATHER,
    "/accidents-hourly-state": ACCIDENTS_BY_HOUR_AND_STATE,
    "/weather-impact-severity": WEATHER_IMPACT_ON_SEVERITY,
    "/temporal-analysis": TEMPORAL_ANALYSIS_ACCIDENTS,
}

OUTCOME_OK = "ok"
OUTCOME_UNKNOWN_ENDPOINT = "unknown_endpoint"
OUTCOME_INVALID_PARAMS = "invalid_params"


def _integer_param(text: Column, default: int) -> Column:
    return (
        F.when(text.isNull(), F.lit(default).cast("long"))
        .when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("long"))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Judge each logged request.

    Columns: request_id, endpoint, mart (NULL for an unknown endpoint),
    page_offset and page_limit (0 and 10 when absent, NULL when not an
    integer) and outcome ('ok', 'unknown_endpoint' or 'invalid_params').
    """
    mart = F.lit(None).cast("string")
    for path, name in reversed(list(ENDPOINT_MARTS.items())):
        mart = F.when(F.col("endpoint") == path, F.lit(name)).otherwise(mart)
    judged = requests.select(
        "request_id",
        "endpoint",
        mart.alias("mart"),
        _integer_param(F.col("offset_param"), 0).alias("page_offset"),
        _integer_param(F.col("limit_param"), DEFAULT_PAGE_LIMIT).alias("page_limit"),
    )
    o, n = F.col("page_offset"), F.col("page_limit")
    outcome = (
        F.when(F.col("mart").isNull(), F.lit(OUTCOME_UNKNOWN_ENDPOINT))
        .when(o.isNull() | n.isNull() | (o < 0) | (n < 0) | (n > MAX_PAGE_LIMIT), F.lit(OUTCOME_INVALID_PARAMS))
        .otherwise(F.lit(OUTCOME_OK))
    )
    return judged.withColumn("outcome", outcome)


def numbered_rows(marts: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """All marts' rows as (mart, position, row, bucket); ``row`` is the JSON object that the service sends."""
    parts = [
        numbered(df, keys[name]).select(
            F.lit(name).alias("mart"), "position", F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row")
        )
        for name, df in marts.items()
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("bucket", F.floor((F.col("position") - 1) / MAX_PAGE_LIMIT))


def page_answers(validated: DataFrame, rows: DataFrame) -> DataFrame:
    """Page rows of every distinct valid (mart, offset, limit) request.

    Columns: mart, page_offset, page_limit, position, row -- one row per page row.
    """
    pages = validated.where(F.col("outcome") == OUTCOME_OK).select("mart", "page_offset", "page_limit").distinct()
    # Places are compared by their distance from the offset, which cannot overflow.
    first_bucket = F.expr(f"page_offset div {MAX_PAGE_LIMIT}")
    buckets_more = F.expr(f"(page_offset % {MAX_PAGE_LIMIT} + page_limit - 1) div {MAX_PAGE_LIMIT}")
    spans = pages.where(F.col("page_limit") > 0).withColumn(
        "bucket", F.explode(F.sequence(first_bucket, first_bucket + buckets_more))
    )
    distance = F.col("position") - F.col("page_offset")
    return spans.join(rows, ["mart", "bucket"], "inner").where(
        (distance > 0) & (distance <= F.col("page_limit"))
    ).select("mart", "page_offset", "page_limit", "position", "row")


def replay_requests(requests: DataFrame, marts: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Answer every logged request.

    Columns: request_id, outcome, page_offset, page_limit, n_rows,
    first_position (NULL for an empty answer) and rows, the page's JSON
    objects in order (at most ``MAX_PAGE_LIMIT``; NULL unless 'ok').
    """
    validated = validate_requests(requests)
    pages = page_answers(validated, numbered_rows(marts, keys)).groupBy("mart", "page_offset", "page_limit").agg(
        F.array_sort(F.collect_list(F.struct("position", "row"))).alias("page")
    )
    replied = validated.join(pages, ["mart", "page_offset", "page_limit"], "left")
    page = F.when(F.col("outcome") == OUTCOME_OK, F.coalesce("page", F.array().cast(pages.schema["page"].dataType)))
    return replied.withColumn("page", page).select(
        "request_id",
        "outcome",
        "page_offset",
        "page_limit",
        F.when(F.col("page").isNotNull(), F.size("page")).otherwise(0).cast("long").alias("n_rows"),
        F.get("page", F.lit(0))["position"].alias("first_position"),
        F.col("page.row").alias("rows"),
    )
