"""Severity-model jobs over the input tables.

Each function takes the session and the input tables' folder.  The training
rows come from the silver tables derived on the fly; the split is the seeded
ID hash unless stated otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.model import severity
from roadpulse.plans.context import Deliveries
from roadpulse.plans.workspace import new_run_dir, write_and_read


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = Deliveries(spark, tables_dir)
    return severity.training_set(d.accidents, d.weather)


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return severity.hash_split(_rows(spark, tables_dir))


def _written_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split training rows, written once for jobs that read them several times.

    Index, scaling statistics and the scaled rows each read the training
    rows; building them means two scans of the records and a shuffle join,
    so the rows are written once and the three steps read that table.
    """
    return write_and_read(_split(spark, tables_dir), "training-rows")


def _train(split_rows: DataFrame) -> DataFrame:
    return split_rows.where(F.col("split") == "train")


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete training rows: incident categories joined with weather readings."""
    return _rows(spark, tables_dir)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with ``split`` from the seeded ID hash (80/20)."""
    return _split(spark, tables_dir)


def reference_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with ``split`` from a seeded random draw per row, as the legacy loader did."""
    return severity.random_split(_rows(spark, tables_dir))


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency rank of each categorical value among train rows."""
    return severity.category_index(_train(_split(spark, tables_dir)))


def feature_scaling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of each model feature over train rows."""
    split = _written_split(spark, tables_dir)
    train = _train(split)
    return severity.scaling_stats(severity.with_indexes(train, severity.category_index(train)))


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled features f0..f7 of train rows and scorable test rows."""
    split = _written_split(spark, tables_dir)
    train = _train(split)
    index = severity.category_index(train)
    stats = severity.scaling_stats(severity.with_indexes(train, index))
    return severity.scaled_features(split, index, stats)


def unseen_category_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows skipped at scoring because a category never occurs in training."""
    return severity.unseen_category_counts(_split(spark, tables_dir))


def majority_baseline_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 of always predicting the majority train severity."""
    split = _written_split(spark, tables_dir)
    index = severity.category_index(_train(split))
    scored_test = severity.scorable(split, index).where(F.col("split") == "test")
    return severity.majority_baseline(split, scored_test)


def severity_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest on train rows, score test rows: counts and weighted F1."""
    _, report = severity.train_and_evaluate(_split(spark, tables_dir))
    return report


def severity_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted severity and its probability for every scored test row."""
    fitted = severity.fit_forest(_written_split(spark, tables_dir))
    return severity.prediction_rows(fitted.predictions, "ID", "Severity")


def prediction_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten scored test rows with their prediction, for a quick look."""
    fitted = severity.fit_forest(_written_split(spark, tables_dir))
    return fitted.predictions.select(
        "City", "Temperature_F_", "Humidity_pct_", F.col("Severity").cast("int").alias("Severity"),
        F.col("prediction").cast("double"),
    ).limit(10)


def _saved_forest(spark: SparkSession, split_rows: DataFrame) -> str:
    """Fit the forest pipeline, save it for later runs and return its folder."""
    path = new_run_dir(spark, "severity-forest")
    severity.fit_forest(split_rows).model.write().save(path)
    return path


def severity_forest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest pipeline and save it for reuse; report where and each feature's importance."""
    path = _saved_forest(spark, _written_split(spark, tables_dir))
    model = PipelineModel.load(path)
    rows = [(path, *feature, severity.forest_of(model).getNumTrees) for feature in severity.feature_importances(model)]
    return spark.createDataFrame(rows, "model_path string, position int, feature string, importance double, num_trees int")


def severity_model_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each feature contributes to the fitted forest."""
    model = severity.fit_forest(_written_split(spark, tables_dir)).model
    return spark.createDataFrame(severity.feature_importances(model), "position int, feature string, importance double")


def missing_severity_scoring(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Predict the severity of incidents delivered without a readable one, with a saved model.

    Without ``model_path`` a model is fitted and saved first.  Rows with a category
    that the model has not seen are skipped; their number is printed.
    """
    d = Deliveries(spark, tables_dir)
    model = PipelineModel.load(model_path or _saved_forest(spark, _written_split(spark, tables_dir)))
    rows = write_and_read(severity.missing_severity_rows(d.accidents, d.weather), "missing-severity")
    scored = write_and_read(
        severity.prediction_rows(model.transform(rows), "ID", "event_date", "City", "State"), "scored-severity"
    )
    n_rows, n_scored = rows.count(), scored.count()
    print(f"{n_scored} of {n_rows} incidents without a severity scored; {n_rows - n_scored} skipped for unseen categories")
    return scored


def severity_model_backtest(spark: SparkSession, tables_dir: str,
                            test_months: Sequence[str] = ("2024-01", "2024-02", "2024-03")) -> DataFrame:
    """The classifier fitted on all rows before each test month and scored on that month."""
    d = Deliveries(spark, tables_dir)
    dated = write_and_read(severity.training_set(d.accidents, d.weather, "event_date"), "training-rows")
    results = [severity.backtest(dated, dt.date.fromisoformat(f"{month}-01")) for month in test_months]
    return spark.createDataFrame(
        results, "test_month date, n_train bigint, n_test bigint, n_scored bigint, baseline_f1 double, f1 double"
    )


def severity_model_selection(spark: SparkSession, tables_dir: str, depths: Sequence[int] = (3, 5, 8)) -> DataFrame:
    """Forests of several depths cross-validated on the train rows, and the best one tested."""
    results = severity.depth_selection(_written_split(spark, tables_dir), depths)
    return spark.createDataFrame(results, "max_depth int, n_scored bigint, mean_f1 double, chosen boolean, test_f1 double")
