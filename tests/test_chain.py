"""Publishing isolates failures per mart; the chain stops and reports skipped stages after a failure."""

from __future__ import annotations

import pytest

from roadpulse.plans import chain
from roadpulse.plans.context import Deliveries
from roadpulse.plans.reports import build_marts
from roadpulse.plans.workspace import new_run_dir
from roadpulse.sources.sinks import CatalogSink, TableSink


class FailingFor(TableSink):
    """A sink that refuses one table and keeps the others in a catalog database."""

    def __init__(self, inner: CatalogSink, refused: str):
        self.inner = inner
        self.refused = refused

    def write(self, df, table):
        if table == self.refused:
            raise RuntimeError(f"refusing {table}")
        self.inner.write(df, table)

    def read(self, spark, table):
        return self.inner.read(spark, table)


def test_one_failing_mart_does_not_stop_the_others(spark, small_dir):
    d = Deliveries(spark, small_dir)
    sink = FailingFor(CatalogSink("gold_isolation", f"{new_run_dir(spark, 'wh')}/gold_isolation.db"),
                      "dmAcc_accidents_by_hour_and_state")
    result = chain.publish_marts(build_marts(d), sink)
    statuses = {t: (s, n) for t, s, n in result.statuses}
    assert not result.ok
    assert statuses["dmAcc_accidents_by_hour_and_state"] == ("failed", None)
    for table in ("dmAcc_severity_by_city_day_weather", "dmAcc_weather_impact_on_severity",
                  "dmAcc_temporal_analysis_accidents"):
        assert statuses[table][0] == "written" and statuses[table][1] > 0


def test_failed_stage_skips_the_rest(spark, small_dir):
    silver = CatalogSink("silver_chain_test", f"{new_run_dir(spark, 'wh')}/silver_chain_test.db")
    gold = FailingFor(CatalogSink("gold_chain_test", f"{new_run_dir(spark, 'wh')}/gold_chain_test.db"),
                      "dmAcc_temporal_analysis_accidents")
    rows, ok = chain.run_chain(spark, small_dir, new_run_dir(spark, "bronze"), silver, gold)
    got = {stage: status for stage, status, _ in rows}
    assert not ok
    assert got == {"bronze": "succeeded", "silver": "succeeded", "gold": "failed", "model": "skipped"}


def test_publishing_with_a_refusing_sink_fails_with_all_statuses(spark, small_dir):
    sink = FailingFor(CatalogSink("gold_publish_test", f"{new_run_dir(spark, 'wh')}/gold_publish_test.db"),
                      "dmAcc_accidents_by_hour_and_state")
    with pytest.raises(chain.RunFailed) as failure:
        chain.gold_marts_publish(spark, small_dir, sink)
    assert sorted(status for _, status, _ in failure.value.statuses) == ["failed", "written", "written", "written"]
