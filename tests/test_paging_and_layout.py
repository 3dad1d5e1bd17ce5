"""Pages rebuild a mart; request replay agrees with paging; layout copies match a brute-force replay."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest

from roadpulse.operators import layout_replay, paging, requests
from roadpulse.operators.marts import MART_KEYS, WEATHER_IMPACT_ON_SEVERITY
from roadpulse.plans import reports
from roadpulse.plans.context import Deliveries
from roadpulse.sources.manifest import header_drift


def _nan_safe(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_pages_rebuild_mart(spark, small_dir):
    d = Deliveries(spark, small_dir)
    mart = reports.build_marts(d)["severity_by_city_day_weather"].cache()
    numbered = paging.numbered(mart, MART_KEYS["severity_by_city_day_weather"])
    total = mart.count()
    seen = []
    for offset in range(0, total + 100, 100):
        seen += [tuple(r) for r in paging.page(numbered, offset, 100).collect()]
    assert [r[0] for r in seen] == list(range(1, total + 1))
    expected = sorted(
        (tuple(r) for r in mart.collect()),
        key=lambda r: tuple((v is None, v if v is not None else "") for v in r[:3]),
    )
    assert [_nan_safe(r[1:]) for r in seen] == [_nan_safe(r) for r in expected]
    mart.unpersist()


def test_page_bounds(spark):
    mart = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    numbered = paging.numbered(mart, ["k"])
    assert [r.k for r in paging.page(numbered, 0, 10).collect()] == ["a", "b", None]
    assert paging.page(numbered, 5, 10).count() == 0
    assert paging.page(numbered, 0, 0).count() == 0
    assert paging.numbered(mart.limit(0), ["k"]).count() == 0
    for offset, limit in [(-1, 10), (0, 101), (0, -1)]:
        with pytest.raises(paging.PageRequestError):
            paging.page(numbered, offset, limit)


def test_replay_matches_paging(spark):
    rng = random.Random(7)
    mart = spark.createDataFrame([(f"w{i:03d}", float(i), i) for i in range(257)],
                                 "Weather_Condition string, avg_severity double, nb_accidents bigint")
    reqs = [(i, "/weather-impact-severity", str(rng.choice([0, 10, 95, 190, 250, 300])), str(rng.choice([0, 5, 10, 100])))
            for i in range(40)]
    # Made-up requests, including repeats and an unknown endpoint.
    reqs += [(43, "/weather-impact-severity", str(2**63 - 1), "100")]
    reqs += [(40, "/docs", None, None), (41, "/weather-impact-severity", "abc", "10"), (42, "/weather-impact-severity", None, "101")]
    log = spark.createDataFrame(reqs, "request_id long, endpoint string, offset_param string, limit_param string")
    got = {r.request_id: r for r in requests.replay_requests(
        log, {WEATHER_IMPACT_ON_SEVERITY: mart}, MART_KEYS).collect()}
    numbered = paging.numbered(mart, ["Weather_Condition"])
    for rid, _, o, n in reqs[:41]:
        page = paging.page(numbered, int(o), int(n)).collect()
        assert got[rid].n_rows == len(page)
        assert [json.loads(row) for row in got[rid].rows] == [{k: r[k] for k in mart.columns} for r in page]
        assert got[rid].first_position == (page[0].position if page else None)
    assert got[40].outcome == "unknown_endpoint" and got[40].n_rows == 0
    assert got[41].outcome == "invalid_params"
    assert got[42].outcome == "invalid_params"


def _brute_force_daily_runs(files):
    """Simulate the legacy loader after every arrival: folder -> set of days it holds."""
    folders: dict[dt.date, set] = {}
    received = []
    for name, day, _ in sorted(files, key=lambda f: (f[2], f[0])):
        received.append(day)
        newest = max(received)
        folders[newest] = set(received)
        for d in received:
            if d != newest and d not in folders:
                folders[d] = {d}
    return {d: sum(d in held for held in folders.values()) for d in set(received)}


def test_daily_run_copies_match_brute_force(spark):
    rng = random.Random(3)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    arrivals = []
    for i, day in enumerate(days):
        late = rng.random() < 0.2
        arrivals.append((day.strftime("%d-%m-%Y") + ".csv", day,
                         dt.datetime.combine(day, dt.time(3)) + dt.timedelta(days=rng.randint(3, 9) if late else 1)))
    accepted = spark.createDataFrame(arrivals, "file_name string, situation_date date, received_at timestamp_ntz")
    got = {r.situation_date: r.copies for r in layout_replay.daily_run_copies(accepted).collect()}
    assert got == _brute_force_daily_runs(arrivals)


def test_header_drift_against_python(spark, small_dir):
    d = Deliveries(spark, small_dir)
    got = {r.file_name: r for r in header_drift(d.delivery_files).collect()}
    manifest = {r.file_name: r.situation_date for r in d.manifest.where("accepted").collect()}
    headers = {r.file_name: r.header for r in d.delivery_files.collect()}
    from roadpulse.functions.names import clean_header_name

    base_file = min(manifest, key=lambda f: manifest[f])
    base = [clean_header_name(h) for h in headers[base_file].split(",")]
    assert set(got) == set(manifest)
    for name in manifest:
        names = [clean_header_name(h) for h in headers[name].split(",")]
        r = got[name]
        assert r.n_columns == len(names)
        assert r.added == sorted(set(names) - set(base))
        assert r.missing == sorted(set(base) - set(names))
        shared = [n for n in dict.fromkeys(names) if n in base]
        assert r.same_order == (shared == [n for n in dict.fromkeys(base) if n in names])
        assert r.has_collision == (len(set(names)) < len(names))


def test_one_run_copies(spark):
    accepted = spark.createDataFrame(
        [("01-01-2024.csv", dt.date(2024, 1, 1), False), ("02-01-2024.csv", dt.date(2024, 1, 2), True)],
        "file_name string, situation_date date, is_newest boolean",
    )
    got = {r.situation_date: r.copies for r in layout_replay.one_run_copies(accepted).collect()}
    assert got == {dt.date(2024, 1, 1): 2, dt.date(2024, 1, 2): 1}
    bronze = spark.createDataFrame([(dt.date(2024, 1, 1), "x")] * 3 + [(dt.date(2024, 1, 2), "y")],
                                   "situation_date date, v string")
    assert layout_replay.with_copies(bronze, layout_replay.one_run_copies(accepted)).count() == 7
