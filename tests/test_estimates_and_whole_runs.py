"""Jobs whose results may vary within bounds: estimates, random splits, model samples and the whole run."""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel

from roadpulse.model import severity
from roadpulse.plans import chain, model_jobs, reports
from roadpulse.plans.context import Deliveries


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_estimated_distinct_ids_stay_within_five_percent(spark, tables_dir):
    ids, rows = defaultdict(set), Counter()
    for row in Deliveries(spark, tables_dir).bronze.select("situation_date", "ID").toLocalIterator():
        rows[row.situation_date] += 1
        ids[row.situation_date] |= {row.ID} - {None}
    got = reports.approx_distinct_ids_by_day(spark, tables_dir).collect()
    assert {r.situation_date: r.n_rows for r in got} == rows
    for r in got:
        assert abs(r.approx_ids - len(ids[r.situation_date])) <= 0.05 * len(ids[r.situation_date])


def test_estimated_duration_quantiles_have_nearly_the_exact_rank(spark, tables_dir):
    durations = defaultdict(list)
    for row in reports.calendar_features(spark, tables_dir).select("event_date", "duration_min").dropna().toLocalIterator():
        bisect.insort(durations[row.event_date], row.duration_min)
    got = reports.approx_duration_quantiles_by_day(spark, tables_dir).collect()
    assert {r.event_date: r.n_durations for r in got} == {day: len(values) for day, values in durations.items()}
    for r in got:
        values = durations[r.event_date]
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            first, last = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            rank, slack = math.ceil(share * len(values)), 0.01 * len(values)
            assert first <= last and first - slack <= rank <= last + slack


def test_random_split_covers_the_training_rows(spark, medium_dir):
    split = model_jobs.reference_random_split(spark, medium_dir).collect()
    whole = model_jobs.training_set(spark, medium_dir).collect()
    assert Counter(tuple(r)[:-1] for r in split) == Counter(map(tuple, whole))
    share = sum(r.split == "train" for r in split) / len(split)
    assert abs(share - 0.8) < 4 * math.sqrt(0.16 / len(split))


def test_sampled_predictions_and_saved_forest_are_those_of_the_fitted_one(spark, small_dir):
    shown = ("City", "Temperature_F_", "Humidity_pct_", "Severity", "prediction")
    split = model_jobs.train_test_split(spark, small_dir)
    scored = Counter(map(tuple, severity.fit_forest(split).predictions.select(*shown).collect()))
    sample = Counter(map(tuple, model_jobs.prediction_sample(spark, small_dir).collect()))
    assert sample.total() == min(10, scored.total()) and sample <= scored

    saved = model_jobs.severity_forest_model(spark, small_dir).collect()
    assert [r.feature for r in saved] == list(severity.FEATURES) and {r.num_trees for r in saved} == {100}
    loaded = PipelineModel.load(saved[0].model_path)
    again = loaded.transform(split.where("split = 'test'")).select(*shown).collect()
    assert Counter(map(tuple, again)) == scored


def test_whole_run_reports_the_rows_of_every_stage(spark, small_dir):
    layers = {r.dataset: r.n_rows for r in chain.layer_row_counts(spark, small_dir).collect()}
    got = {r.stage: (r.status, r.n_rows) for r in chain.full_refresh_run(spark, small_dir).collect()}
    marts = sum(mart.count() for mart in reports.build_marts(Deliveries(spark, small_dir)).values())
    scored = model_jobs.majority_baseline_f1(spark, small_dir).first().n_scored
    assert got == {
        "bronze": ("succeeded", layers["bronze"]),
        "silver": ("succeeded", layers["silver_accidents"]),
        "gold": ("succeeded", marts),
        "model": ("succeeded", scored),
    }
