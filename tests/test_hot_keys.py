"""One incident ID holding thousands of rows on both silver sides.

The rows are made up for this test.  The joined marts must equal grouping
the materialised join (here 4 million pairs) while reducing each side to one
row per ID and key first.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import audits, marts
from roadpulse.operators.silver import accident_weather_join, silver_accidents, silver_weather

HOT_ROWS = 2000
OTHER_IDS = 5000


@pytest.fixture(scope="module")
def silver(spark):
    hot = spark.range(HOT_ROWS).select(
        F.lit("A-HOT").alias("ID"),
        ((F.col("id") % 4) + 1).cast("string").alias("Severity"),
        F.when(F.col("id") % 2 == 0, "Snow").otherwise("Rain").alias("Weather_Condition"),
        F.lit("Marrowgate").alias("City"),
        (F.col("id") % 50).cast("string").alias("Temperature_F_"),
    )
    others = spark.range(OTHER_IDS).select(
        F.concat(F.lit("A-"), F.col("id").cast("string")).alias("ID"),
        F.lit("2").alias("Severity"),
        F.lit("Fair").alias("Weather_Condition"),
        F.concat(F.lit("City-"), (F.col("id") % 7).cast("string")).alias("City"),
        F.lit("60").alias("Temperature_F_"),
    )
    bronze = hot.unionByName(others).select(
        "ID", "Severity", "City", "Weather_Condition", "Temperature_F_",
        F.lit("2024-01-05 08:00:00").alias("Start_Time"), F.lit("2024-01-05 08:30:00").alias("End_Time"),
        F.lit("30.1").alias("Start_Lat"), F.lit("-97.7").alias("Start_Lng"), F.lit("TX").alias("State"),
        F.lit("US").alias("Country"), F.lit("US/Central").alias("Timezone"), F.lit("1.0").alias("Distance_mi_"),
        F.lit("50").alias("Humidity_pct_"), F.lit("10").alias("Visibility_mi_"), F.lit("5").alias("Wind_Speed_mph_"),
    )
    return silver_accidents(bronze), silver_weather(bronze)


def test_weather_impact_with_hot_id(spark, silver):
    acc, wea = silver
    got = {r.Weather_Condition: (r.avg_severity, r.nb_accidents) for r in marts.weather_impact_on_severity(acc, wea).collect()}
    half = HOT_ROWS // 2
    assert got["Snow"] == (pytest.approx(2.5), HOT_ROWS * half)
    assert got["Rain"] == (pytest.approx(2.5), HOT_ROWS * half)
    assert got["Fair"] == (2.0, OTHER_IDS)


def test_paired_marts_equal_grouping_the_join(spark, silver):
    acc, wea = silver
    joined = accident_weather_join(acc, wea)
    direct = joined.groupBy("City", "event_date", "Weather_Condition").agg(
        F.avg("Severity").alias("avg_severity"), F.count(F.lit(1)).alias("nb_accidents"),
        F.avg("Temperature_F_").alias("avg_temp"), F.avg("Humidity_pct_").alias("avg_humidity"),
    ).where(F.col("avg_severity").isNotNull())
    ours = marts.severity_by_city_day_weather(acc, wea)
    key = ["City", "event_date", "Weather_Condition"]
    a = {tuple(r[k] for k in key): r for r in ours.collect()}
    b = {tuple(r[k] for k in key): r for r in direct.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k].nb_accidents == b[k].nb_accidents
        for m in ("avg_severity", "avg_temp", "avg_humidity"):
            assert a[k][m] == pytest.approx(b[k][m], rel=1e-12)


def test_join_count_and_fanout_without_the_join(spark, silver):
    acc, wea = silver
    assert audits.join_row_count(acc, wea).first().source_rows == HOT_ROWS * HOT_ROWS + OTHER_IDS
    fan = audits.join_fanout(acc, wea).collect()
    assert [(r.ID, r.n_join_rows) for r in fan] == [("A-HOT", HOT_ROWS * HOT_ROWS)]
