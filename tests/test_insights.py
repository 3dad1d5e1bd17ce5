"""Road safety jobs against plain re-computations, on made-up incidents and on whole tables."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import audits, proximity, timelines
from roadpulse.plans import insights
from roadpulse.plans.context import Deliveries
from roadpulse.plans.workspace import new_run_dir
from roadpulse.sources.map_store import MapStore
from roadpulse.streaming.bursts import bursts, starts_by_hour

START = dt.datetime(2024, 2, 28, 20)


def miles(a, b) -> float:
    half = math.sin((b[0] - a[0]) / 2) ** 2 + math.cos(a[0]) * math.cos(b[0]) * math.sin((b[1] - a[1]) / 2) ** 2
    return round(2 * 3958.8 * math.asin(min(1, math.sqrt(half))), 4)


@pytest.fixture(scope="module")
def made_up():
    """Invented incidents around a city, a pole and the 180th meridian, some lasting months, some unusable."""
    draw = random.Random(4)
    rows = []
    for i in range(400):
        lat, lng = draw.choice([(40.0, -80.0), (89.995, 0.0), (10.0, 179.999)])
        lat = min(lat + draw.gauss(0, 0.01), 90)
        lng = draw.uniform(-180, 180) if lat > 80 else (lng + draw.gauss(0, 0.01) + 180) % 360 - 180
        start = START + dt.timedelta(minutes=draw.randint(0, 600))
        end = start + dt.timedelta(minutes=draw.choice([-5, 0, 20, 90, 400, 200_000]))
        words = " ".join(draw.sample(["Crash", "ahead", "near", "exit", "Nine", "blocked", "Straße", "7"], draw.randint(0, 8)))
        rows.append((f"A-{i}", str(start), str(end), f"{lat:.5f}", f"{lng:.5f}", words))
    wordy = next(row for row in rows if len(row[5].split()) > 4)
    rows += [(f"C-{i}", *wordy[1:]) for i in range(30)]
    return [*rows, (None, *rows[0][1:]), ("B-1", "unknown", None, "x", None, None), ("B-2", str(START), str(START), "NaN", "200", "Crash")]


@pytest.fixture(scope="module")
def incidents(spark, made_up):
    return spark.createDataFrame(made_up, "ID string, Start_Time string, End_Time string, Start_Lat string, Start_Lng string, Description string")


def usable(made_up):
    for row in made_up:
        if row[0] is not None and row[0] not in ("B-1", "B-2"):
            yield row[0], *map(dt.datetime.fromisoformat, row[1:3]), tuple(math.radians(float(x)) for x in row[3:5]), row[5]


@pytest.mark.parametrize("max_miles", [0.3, 1, 5])
def test_secondary_incidents_equal_brute_force(incidents, made_up, max_miles):
    rows = list(usable(made_up))
    expected = {}
    for own, start, _, place, _ in rows:
        near = [(miles(p, place), start - s, i) for i, s, e, p, _ in rows if s < start < e and miles(p, place) <= max_miles]
        if near:
            distance, lag, primary = min(near)
            expected[own] = (primary, distance, lag.total_seconds() / 60)
    got = {r.ID: (r.primary_ID, r.miles, r.lag_min) for r in proximity.secondary_incidents(incidents, max_miles).collect()}
    assert got.keys() == expected.keys() and len(expected) > 50
    assert all(got[i][0] == e[0] and got[i][1:] == pytest.approx(e[1:], abs=2e-4) for i, e in expected.items())


def test_resent_incidents_equal_brute_force(incidents, made_up):
    rows = [(i, s, p, set(re.findall(r"[^\W_]+", text.lower()))) for i, s, _, p, text in usable(made_up)]
    group = {row[0]: row[0] for row in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, s, p, words in rows:
        for b, t, q, others in rows:
            if a < b and words and others and abs(s - t) <= dt.timedelta(minutes=10) and miles(p, q) <= 0.1:
                if 100 * len(words & others) >= 80 * len(words | others):
                    low, high = sorted((root(a), root(b)))
                    group[high] = low
    members = defaultdict(list)
    for i in group:
        members[root(i)].append(i)
    expected = {(i, first, len(own)) for first, own in members.items() if len(own) > 1 for i in own}
    assert {tuple(r) for r in proximity.resent_incidents(incidents).collect()} == expected and len(expected) > 31


def test_open_incidents_equal_a_count_at_any_moment(spark, medium_dir):
    rows = Deliveries(spark, medium_dir).incidents.select("State", "City", "Start_Time", "End_Time").collect()
    form = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?")
    spans = defaultdict(list)
    for state, city, *times in rows:
        if all(t and form.fullmatch(t) for t in times):
            try:
                start, end = (dt.datetime.fromisoformat(t[:19]) for t in times)
            except ValueError:
                continue
            if start < end:
                spans[state, city].append((start, end))
    periods = defaultdict(list)
    for row in insights.open_incidents_by_city(spark, medium_dir).collect():
        periods[row.State, row.City].append((row.open_from, row.open_to, row.n_open))
    assert periods.keys() == spans.keys()
    draw = random.Random(2)
    for place, own in spans.items():
        assert sum((b - a).total_seconds() * n for a, b, n in periods[place]) == sum((e - s).total_seconds() for s, e in own)
        for moment in [draw.choice(own)[draw.randint(0, 1)] for _ in range(5)]:
            assert sum(n for a, b, n in periods[place] if a <= moment < b) == sum(s <= moment < e for s, e in own)


def test_forecasts_beat_last_week_and_see_no_later_day(spark, medium_dir):
    d = Deliveries(spark, medium_dir)
    bronze, current = d.bronze, d.incidents
    rows = timelines.incident_forecast(bronze, current).collect()
    judged = [r for r in rows if r.n_incidents is not None]
    last = max(r.event_date for r in judged)
    assert len(rows) == 35 * len({r.State for r in rows}) and max(r.event_date for r in rows) == last + dt.timedelta(days=7)
    assert all(r.forecast >= 0 for r in rows)
    errors = [sum(abs(value - r.n_incidents) for r, value in zip(judged, values, strict=True)) for values in ([r.forecast for r in judged], [r.naive for r in judged])]
    assert errors[0] < errors[1]
    day = last - dt.timedelta(days=10)
    later = F.substring("Start_Time", 1, 10) > str(day - dt.timedelta(days=7))
    changed = timelines.incident_forecast(bronze, current.unionByName(current.where(later)))
    before = {r.State: r.forecast for r in rows if r.event_date == day}
    assert {r.State: r.forecast for r in changed.where(F.col("event_date") == str(day)).collect()} == pytest.approx(before)


def test_map_window_reads_few_files(spark, medium_dir):
    accidents = Deliveries(spark, medium_dir).accidents
    odd = accidents.limit(5).withColumns({"Start_Lat": F.lit("28.5"), "Start_Lng": F.when(F.col("Severity") == 2, "179.5").otherwise("-179.5")})
    store = MapStore(spark, new_run_dir(spark, "test-map"))
    store.write(accidents.unionByName(odd).unionByName(accidents.limit(3).withColumn("Start_Lat", F.lit("junk"))))
    everything = spark.read.parquet(store.path)
    assert everything.count() == accidents.count() + 8
    window = store.window(28, 29, -82, -81)
    assert window.columns == accidents.columns
    files = everything.select(F.input_file_name()).distinct().count()
    scan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in scan and "lat_square" in scan.split("PartitionFilters: [")[1].split("]")[0]
    near = "lat_square = 7 AND lng_square BETWEEN -21 AND -21"
    assert everything.where(near).select(F.input_file_name()).distinct().count() < files / 5
    assert store.window(28, 29, 179, -179).count() == 5


def test_bursts_count_each_incident_once_by_arrival(spark):
    """Made-up starts in one city; the second delivery arrives last."""
    rows = [("A", 1), ("A", 3), ("B", 3), (None, 3), ("C", 2), ("D", 4)]
    days = [dt.date(2024, 1, day) for day in range(1, 5)]
    bronze = spark.createDataFrame(
        [("X", None, i, "2024-01-01 05:59:59.1", days[day - 1]) for i, day in rows] + [("X", "Y", "E", "2024-01-01T05:00:00", days[0])],
        "State string, City string, ID string, Start_Time string, situation_date date",
    )
    received = [1, 9, 2, 3]
    arrivals = spark.createDataFrame([(day, at, f"{day}.csv") for day, at in zip(days, received, strict=True)], "situation_date date, received_at int, file_name string")
    got = [tuple(r) for r in bursts(starts_by_hour(bronze), arrivals, 3).collect()]
    assert got == [("X", None, dt.datetime(2024, 1, 1, 5), days[2], 3)]
    assert [r.situation_date for r in bursts(starts_by_hour(bronze), arrivals, 5).collect()] == [days[1]]


def test_revisions_gather_distinct_values_of_ids_with_several_days_only(spark, capsys):
    rows = spark.createDataFrame(
        [("A", "2024-01-01", "2", "x"), ("A", "2024-01-02", "3", "x"), ("A", "2024-01-02", None, "x"),
         ("B", "2024-01-01", "2", "x"), ("B", "2024-01-01", "3", "y"), (None, "2024-01-01", "2", "x"), (None, "2024-01-02", "2", "x")],
        "ID string, situation_date string, Severity string, End_Time string",
    ).withColumn("situation_date", F.to_date("situation_date"))
    revisions = audits.record_revisions(rows)
    first, last = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert [tuple(row) for row in revisions.collect()] == [("A", 3, 2, first, last, 2, 1, True)]
    capsys.readouterr()
    revisions.explain("simple")
    plan = capsys.readouterr().out
    assert plan.index("Expand") < plan.index("LeftSemi")
