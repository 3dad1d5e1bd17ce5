"""Bronze store behaviour (reruns, reloads, pruning) and the severity model's checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadpulse.model import severity
from roadpulse.plans import model_jobs, reports
from roadpulse.plans.workspace import new_run_dir
from roadpulse.sources.store import BronzeStore


def _multiset(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_written_day_without_rows_is_emptied(spark):
    store = BronzeStore(spark, new_run_dir(spark, "test-bronze"))
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    rows = spark.createDataFrame([("A-1", days[0]), ("A-2", days[1]), ("A-3", days[2])], "ID string, situation_date date")
    store.write_days(rows, days)
    store.write_days(rows.where("ID = 'A-2'"), days[:2])
    assert _multiset(store.days(["ID"])) == [("A-2",), ("A-3",)]
    store.write_days(rows.limit(0), days)
    assert _multiset(store.days(["ID"])) == []


def test_category_values_are_numbered_per_column(spark):
    train = spark.createDataFrame([
        ("Troy", "NY", "US", "US/Eastern"), ("Troy", "OH", "US", "US/Eastern"), ("Avon", "NY", "US", "US/Eastern"),
        ("Bath", "ME", "US", "US/Central"),
    ], "City string, State string, Country string, Timezone string")
    got = {(r.column_name, r.value): (r["index"], r.n_rows) for r in severity.category_index(train).collect()}
    assert got == {
        ("City", "Troy"): (0, 2), ("City", "Avon"): (1, 1), ("City", "Bath"): (2, 1),
        ("State", "NY"): (0, 2), ("State", "ME"): (1, 1), ("State", "OH"): (2, 1),
        ("Country", "US"): (0, 4), ("Timezone", "US/Eastern"): (0, 3), ("Timezone", "US/Central"): (1, 1),
    }


def test_random_split_keeps_every_row_once(spark):
    rows = spark.range(20_000).repartition(7)
    split = severity.random_split(rows)
    assert split.select("id").distinct().count() == split.count() == 20_000
    assert 0.18 < split.where("split = 'test'").count() / 20_000 < 0.22


def test_weighted_f1_example(spark):
    scored = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 2.0), (2, 2.0), (2, 2.0), (3, 2.0)],
                                   "Severity int, prediction double")
    assert severity.weighted_f1(scored).first()["f1"] == pytest.approx(43 / 72)


def test_weighted_f1_reads_the_scored_rows_once(spark, tmp_path, capsys):
    spark.createDataFrame([(1, 1.0), (2, 1.0), (2, 3.0)], "Severity int, prediction double").write.parquet(f"{tmp_path}/scored")
    severity.weighted_f1(spark.read.parquet(f"{tmp_path}/scored")).explain("simple")
    assert capsys.readouterr().out.count("FileScan") == 1


def test_forests_of_several_depths_share_indexes_and_equal_those_fitted_alone(spark):
    rows = spark.range(400).selectExpr(
        "concat('A-', id) AS ID", "int(1 + id % 3) AS Severity", "concat('c', id % 7) AS City", "concat('s', id % 3) AS State",
        "'US' AS Country", "'t' AS Timezone", "double(id % 11) AS Temperature_F_", "double(id % 13) AS Humidity_pct_",
        "double(id % 5) AS Visibility_mi_", "double(id % 17) AS Wind_Speed_mph_", "if(id % 5 = 0, 'test', 'train') AS split")
    shallow, deep = severity.fit_forests(rows, [1, 3])
    assert shallow.model.stages[0] is deep.model.stages[0]
    alone = severity.forest_of(severity.fit_forest(rows, max_depth=3).model)
    assert severity.forest_of(deep.model).toDebugString.split("\n")[1:] == alone.toDebugString.split("\n")[1:]


def test_hash_split_keeps_ids_together(spark, small_dir):
    split = model_jobs.train_test_split(spark, small_dir)
    sides = split.groupBy("ID").agg(F.countDistinct("split").alias("n"))
    assert sides.where("n > 1").count() == 0


def test_category_index_order(spark):
    rows = spark.createDataFrame([(v, "S", "US", "TZ") for v in ["b", "a", "z", "z"]],
                                 "City string, State string, Country string, Timezone string")
    got = {r["value"]: r["index"] for r in severity.category_index(rows).where("column_name = 'City'").collect()}
    assert got == {"z": 0, "a": 1, "b": 2}


def test_scaled_features_match_spark_ml(spark, small_dir):
    split = model_jobs._split(spark, small_dir)
    ours = {(r.ID, round(r.f4, 9), round(r.f0, 9)) for r in model_jobs.scaled_features(spark, small_dir)
            .where("split = 'train'").collect()}
    train = split.where("split = 'train'")
    severities = sorted(row[0] for row in train.select("Severity").distinct().collect())
    fitted = severity.forest_pipeline(severities).fit(severity.with_class(train, severities))
    prefix = severity.PipelineModel(stages=fitted.stages[:-2])
    theirs = {(r.ID, round(float(r.features[4]), 9), round(float(r.features[0]), 9))
              for r in prefix.transform(split.where("split = 'train'")).collect()}
    assert ours == theirs


def test_model_beats_majority_baseline(spark, medium_dir):
    report = model_jobs.severity_model_training(spark, medium_dir).first()
    baseline = model_jobs.majority_baseline_f1(spark, medium_dir).first()
    assert report.n_scored == baseline.n_scored
    assert report.n_train + report.n_test == model_jobs.training_set(spark, medium_dir).count()
    assert report.f1 > baseline.f1


def test_unusual_severities_train_and_are_predicted_as_they_are(spark):
    rows = [(f"A-{i}", value, "C", "S", "US", "TZ", float(value), 50.0, 10.0, 5.0, "train" if i % 4 else "test")
            for i, value in enumerate([-1, 150, 2] * 40)]
    names = ["ID", "Severity", *severity.CATEGORIES, *severity.READINGS, "split"]
    fitted = severity.fit_forest(spark.createDataFrame(rows, names))
    scored = severity.prediction_rows(fitted.predictions, "ID", "Severity")
    assert {r.prediction for r in scored.collect()} == {-1.0, 150.0, 2.0}
    assert scored.where("prediction <> Severity").count() == 0


def test_reported_f1_is_that_of_the_predictions(spark, small_dir):
    report = model_jobs.severity_model_training(spark, small_dir).first()
    predictions = model_jobs.severity_predictions(spark, small_dir)
    again = severity.weighted_f1(predictions).first()
    assert again["n"] == report.n_scored and again["f1"] == pytest.approx(report.f1)


def test_a_day_that_became_empty_loses_its_old_rows(spark):
    store = BronzeStore(spark, new_run_dir(spark, "emptied-day"))
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = spark.createDataFrame([("a", first), ("b", second)], "ID string, situation_date date")
    store.write_days(rows, [first, second])
    store.write_days(rows.where("ID = 'b'"), [first])
    assert [(r.ID, r.situation_date) for r in store.days().collect()] == [("b", second)]


def test_feature_importances_are_shares(spark, small_dir):
    rows = model_jobs.severity_model_feature_importance(spark, small_dir).orderBy("position").collect()
    assert [(r.position, r.feature) for r in rows] == list(enumerate(severity.FEATURES))
    assert all(0 <= r.importance <= 1 for r in rows) and abs(sum(r.importance for r in rows) - 1) < 1e-6
    assert rows[severity.FEATURES.index("Country")].importance == 0  # all incidents are in one country


def test_loaded_model_scores_every_incident_without_severity(spark, medium_dir):
    got = model_jobs.missing_severity_scoring(spark, medium_dir).collect()
    train = [r for r in model_jobs.train_test_split(spark, medium_dir).collect() if r.split == "train"]
    seen = {name: {r[name] for r in train} for name in severity.CATEGORIES}
    joined = reports.accident_weather_join(spark, medium_dir).where("Severity IS NULL").collect()
    want = [(r.ID, r.event_date, r.City, r.State) for r in joined
            if all(r[name] in seen[name] for name in severity.CATEGORIES)
            and all(r[name] is not None and r[name] == r[name] for name in severity.READINGS)]
    assert want and sorted(map(str, want)) == sorted(str((r.ID, r.event_date, r.City, r.State)) for r in got)
    classes = {float(r.Severity) for r in train}
    assert all(r.prediction in classes and 1 / len(classes) - 1e-9 <= r.probability <= 1 for r in got)


def test_backtest_fits_on_earlier_months_only(spark, medium_dir):
    got = model_jobs.severity_model_backtest(spark, medium_dir, ["2023-01", "2024-02"]).collect()
    rows = reports.accident_weather_join(spark, medium_dir).dropna(
        subset=["Severity", "event_date", *severity.FEATURES]).collect()
    before = [r for r in rows if r.event_date < dt.date(2024, 2, 1)]
    during = [r for r in rows if (r.event_date.year, r.event_date.month) == (2024, 2)]
    seen = {name: {r[name] for r in before} for name in severity.CATEGORIES}
    known = [r for r in during if all(r[name] in seen[name] for name in severity.CATEGORIES)]
    assert tuple(got[0]) == (dt.date(2023, 1, 1), 0, 0, 0, None, None)
    assert (got[1].n_train, got[1].n_test, got[1].n_scored) == (len(before), len(during), len(known))
    assert got[1].f1 > got[1].baseline_f1
