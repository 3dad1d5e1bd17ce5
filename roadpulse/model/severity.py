"""Severity classifier: training rows, split, features, forest and scoring.

Features are four categorical columns encoded by descending frequency among
training rows (City, State, Country, Timezone), then four weather readings,
all divided by their sample standard deviation without centring.  The label
is the parsed severity.  A 100-tree random forest of depth 5 is fitted with
Spark ML and scored by weighted F1.

The deterministic parts -- training rows, the split, the category index,
the scaling statistics and the scaled vectors -- are also written as plain
DataFrame expressions, so they can be audited and compared with SQL; the
forest itself uses the equivalent Spark ML stages.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.paging import numbered
from roadpulse.plans.workspace import write_and_read

log = logging.getLogger(__name__)

CATEGORIES = ("City", "State", "Country", "Timezone")
READINGS = ("Temperature_F_", "Humidity_pct_", "Visibility_mi_", "Wind_Speed_mph_")
FEATURES = CATEGORIES + READINGS
LABEL = "Severity"
CLASS = "severity_class"
SPLIT_SEED = 42
TEST_PERCENT = 20
NUM_TREES = 100
MAX_DEPTH = 5
FOREST_SEED = 42
#: Train rows that a task holds while trees are fitted, and the least number of tasks.
ROWS_PER_TASK, LEAST_TASKS = 100_000, 8
FOLDS = 3


def training_set(accidents: DataFrame, weather: DataFrame, *keep: str) -> DataFrame:
    """Incident categories joined with weather readings on ID, complete cases only.

    NaN readings count as missing.  Columns: ID, Severity, the four
    categories, the incident columns named in ``keep`` and the four readings.
    """
    a = accidents.select("ID", LABEL, *CATEGORIES, *keep).dropna()
    w = weather.select("ID", *READINGS).dropna()
    return a.join(w, "ID", "inner")


def missing_severity_rows(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Joined rows without a readable severity whose eight features are all there."""
    a = accidents.where(F.col(LABEL).isNull()).select("ID", "event_date", *CATEGORIES).dropna(subset=list(CATEGORIES))
    w = weather.select("ID", *READINGS).dropna()
    return a.join(w, "ID", "inner")


def id_hash(seed: int = SPLIT_SEED) -> Column:
    """The first eight hex digits of ``md5('<seed>:' || ID)`` as an unsigned integer."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("ID"))), 1, 8), 16, 10).cast("long")


def hash_split(rows: DataFrame, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Add ``split``: 'test' when the seeded MD5 of the ID lands in the top percent, else 'train'.

    All rows of one ID fall on the same side, whatever the partitioning.
    """
    return rows.withColumn("split", F.when(id_hash(seed) % 100 >= 100 - test_percent, "test").otherwise("train"))


def random_split(rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` from one seeded random 80/20 draw per row (depends on partitioning)."""
    return rows.withColumn("split", F.when(F.rand(seed) < 0.8, "train").otherwise("test"))


def category_index(train: DataFrame) -> DataFrame:
    """Index of each categorical value: 0 for the most frequent among train rows.

    Ties go to the smaller value in code point order.  Columns: column_name,
    value, index, n_rows.  All values are sorted and numbered together over
    range partitions, so no task ranks a whole column.
    """
    pairs = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORIES
    ])).alias("p")).select("p.*")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    places = numbered(counts.withColumn("_rarity", -F.col("n_rows")), ["column_name", "_rarity", "value"])
    first = places.groupBy("column_name").agg(F.min("position").alias("_first"))
    return places.join(F.broadcast(first), "column_name").select(
        "column_name", "value", (F.col("position") - F.col("_first")).cast("int").alias("index"), "n_rows"
    )


def with_indexes(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``<category>_idx`` per category (NULL for a value unseen in training)."""
    table = write_and_read(index.select("column_name", "value", "index"), "category-index")
    out = rows
    for c in CATEGORIES:
        lookup = table.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_{c}_value"), F.col("index").alias(f"{c}_idx")
        )
        out = out.join(lookup, out[c] == lookup[f"_{c}_value"], "left").drop(f"_{c}_value")
    return out


def feature_columns() -> list[str]:
    return [f"{c}_idx" for c in CATEGORIES] + list(READINGS)


def scaling_stats(indexed_train: DataFrame) -> DataFrame:
    """Sample standard deviation of each of the eight features over train rows (0 when constant)."""
    cols = feature_columns()
    stats = indexed_train.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)])
    return stats.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(FEATURES[i]).alias("feature"),
                 F.coalesce(F.col(f"s{i}"), F.lit(0.0)).alias("stddev"))
        for i in range(len(cols))
    ])).alias("s")).select(F.col("s.position").cast("int").alias("position"), "s.feature", "s.stddev")


def scorable(split_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Train rows and test rows whose four categories all occur among train rows, indexed."""
    indexed = with_indexes(split_rows, index)
    seen = F.lit(True)
    for c in CATEGORIES:
        seen = seen & F.col(f"{c}_idx").isNotNull()
    return indexed.where((F.col("split") == "train") | seen)


def scaled_features(split_rows: DataFrame, index: DataFrame, stats: DataFrame) -> DataFrame:
    """Scaled feature vector f0..f7 of every train row and scorable test row.

    The eight standard deviations are read to the driver (a fixed-size
    summary, as Spark ML's scaler does) and applied as literals.
    """
    rows = scorable(split_rows, index)
    sds = [r["stddev"] for r in stats.orderBy("position").collect()]
    out = [F.col("ID"), F.col("split"), F.col(LABEL)]
    for i, c in enumerate(feature_columns()):
        value = F.lit(0.0) if not sds[i] else F.col(c).cast("double") / F.lit(float(sds[i]))
        out.append(value.alias(f"f{i}"))
    return rows.select(*out)


def unseen_category_counts(split_rows: DataFrame) -> DataFrame:
    """Test rows per category whose value never occurs among train rows, plus 'any'."""
    train = split_rows.where(F.col("split") == "train")
    test = split_rows.where(F.col("split") == "test")
    seen_values = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORIES
    ])).alias("p")).select("p.*").distinct()
    table = write_and_read(seen_values, "seen-categories")
    flagged = test
    for c in CATEGORIES:
        seen = table.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_{c}_seen"), F.lit(True).alias(f"_{c}_hit")
        )
        flagged = flagged.join(seen, flagged[c] == seen[f"_{c}_seen"], "left").drop(f"_{c}_seen")
    unseen = {c: F.col(f"_{c}_hit").isNull() for c in CATEGORIES}
    any_unseen = unseen[CATEGORIES[0]]
    for c in CATEGORIES[1:]:
        any_unseen = any_unseen | unseen[c]
    totals = flagged.agg(*[F.count(F.when(u, 1)).alias(c) for c, u in unseen.items()],
                         F.count(F.when(any_unseen, 1)).alias("any"))
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n_rows")) for c in (*CATEGORIES, "any")
    ])).alias("s")).select("s.*")


def weighted_f1(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Weighted F1 over the true classes of ``scored``: one row with ``f1`` and ``n``."""
    pairs = scored.groupBy(F.col(label).cast("double").alias("y"), F.col(prediction).cast("double").alias("p")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # A pair counts once for its true class and once for the predicted one, so the rows are scored only once.
    none, hit = F.lit(0).cast("long"), F.when(F.col("y") == F.col("p"), F.col("n")).otherwise(0)
    counts = pairs.select(F.explode(F.array(
        F.struct(F.col("y").alias("c"), F.col("n").alias("n_true"), none.alias("n_pred"), hit.alias("tp")),
        F.struct(F.col("p").alias("c"), none.alias("n_true"), F.col("n").alias("n_pred"), none.alias("tp")),
    )).alias("count")).select("count.*")
    per_class = counts.groupBy("c").agg(*(F.sum(name).alias(name) for name in ("n_true", "n_pred", "tp"))).where("n_true > 0")
    precision = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    recall = F.col("tp") / F.col("n_true")
    f1_c = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return per_class.agg(
        (F.sum(F.col("n_true") * f1_c) / F.sum("n_true")).alias("f1"), F.sum("n_true").cast("long").alias("n")
    )


def majority_class(split_rows: DataFrame) -> int | None:
    """Most frequent train severity, ties to the smaller value."""
    top = (split_rows.where(F.col("split") == "train").groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col(LABEL).asc()).first())
    return None if top is None else top[LABEL]


def majority_baseline(split_rows: DataFrame, scored_test: DataFrame) -> DataFrame:
    """F1 of always predicting the most frequent train severity on the scored test rows."""
    majority = majority_class(split_rows)
    predicted = scored_test.withColumn("prediction", F.lit(majority).cast("double"))
    return weighted_f1(predicted).select(
        F.lit(majority).cast("int").alias("majority_class"), F.coalesce("n", F.lit(0)).cast("long").alias("n_scored"), "f1"
    )


def feature_stages() -> list:
    """Indexers, assembler and scaler: from training rows to the scaled ``features``."""
    # One indexer for all four columns: a single pass over the training rows.
    indexer = StringIndexer(inputCols=list(CATEGORIES), outputCols=[f"{c}_idx" for c in CATEGORIES],
                            handleInvalid="skip", stringOrderType="frequencyDesc")
    assembler = VectorAssembler(inputCols=feature_columns(), outputCol="features_raw")
    scaler = StandardScaler(inputCol="features_raw", outputCol="features", withMean=False, withStd=True)
    return [indexer, assembler, scaler]


def forest_stages(severities: Sequence[int], seed: int = FOREST_SEED, max_depth: int = MAX_DEPTH) -> list:
    """The 100-tree forest over ``features``, and the severity that it predicts.

    ``severities`` are the values to tell apart.  The forest numbers them in this
    order, whatever their size or sign; ``prediction`` holds the value itself.
    """
    forest = RandomForestClassifier(labelCol=CLASS, featuresCol="features", predictionCol="predicted_class",
                                    numTrees=NUM_TREES, maxDepth=max_depth, seed=seed)
    values = ", ".join(f"{float(value)}D" for value in severities)
    named = SQLTransformer(statement=f"SELECT *, array({values})[int(predicted_class)] AS prediction FROM __THIS__")
    return [forest, named]


def forest_pipeline(severities: Sequence[int], seed: int = FOREST_SEED, max_depth: int = MAX_DEPTH) -> Pipeline:
    """Indexers, assembler, scaler and the 100-tree forest, as one Spark ML pipeline."""
    return Pipeline(stages=[*feature_stages(), *forest_stages(severities, seed, max_depth)])


def with_class(train: DataFrame, severities: Sequence[int]) -> DataFrame:
    """Train rows with ``severity_class``, the place of their severity in ``severities``."""
    values = F.array(*(F.lit(int(value)) for value in severities))
    return train.withColumn(CLASS, (F.array_position(values, F.col(LABEL).cast("int")) - 1).cast("double"))


@dataclass
class FittedForest:
    model: PipelineModel
    train: DataFrame
    test: DataFrame
    predictions: DataFrame


def _spread(df: DataFrame) -> DataFrame:
    """Rows dealt by ID over tasks and put in order, so that every fit on them samples alike.

    Trees draw their rows task by task; the number of tasks follows the rows, not the cores.
    """
    tasks = max(LEAST_TASKS, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(tasks, "ID").sortWithinPartitions("ID", LABEL, *CATEGORIES, *READINGS)


def forest_of(model: PipelineModel) -> RandomForestClassificationModel:
    """The forest among a fitted pipeline's stages."""
    return next(stage for stage in model.stages if isinstance(stage, RandomForestClassificationModel))


def fit_forests(split_rows: DataFrame, max_depths: Sequence[int], seed: int = FOREST_SEED) -> list[FittedForest]:
    """Fit one pipeline per depth on train rows and score test rows (unseen categories are skipped).

    The train rows are cached while the stages are fitted (indexing,
    scaling statistics and every forest read them again) and released
    afterwards; the returned predictions are lazy over ``split_rows``.
    Indexes and scaling don't depend on the depth and are fitted once.
    """
    train = split_rows.where(F.col("split") == "train").withColumn(LABEL, F.col(LABEL).cast("int"))
    test = split_rows.where(F.col("split") == "test").withColumn(LABEL, F.col(LABEL).cast("int"))
    cached = _spread(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        severities = sorted(row[0] for row in cached.select(LABEL).distinct().collect())
        classed = with_class(cached, severities)
        features = Pipeline(stages=feature_stages()).fit(classed)
        ready = features.transform(classed).select(CLASS, "features")
        forests = [Pipeline(stages=forest_stages(severities, seed, depth)).fit(ready) for depth in max_depths]
    finally:
        cached.unpersist()
    models = [PipelineModel([*features.stages, *forest.stages]) for forest in forests]
    return [FittedForest(model, train, test, model.transform(test)) for model in models]


def fit_forest(split_rows: DataFrame, seed: int = FOREST_SEED, max_depth: int = MAX_DEPTH) -> FittedForest:
    """Fit the pipeline of one depth on train rows and score test rows."""
    return fit_forests(split_rows, [max_depth], seed)[0]


def prediction_rows(predictions: DataFrame, *copied: str) -> DataFrame:
    """The ``copied`` columns, the predicted severity and the probability of it."""
    probs = vector_to_array("probability")
    return predictions.select(
        *copied, F.col("prediction").cast("double"),
        F.element_at(probs, F.col("predicted_class").cast("int") + 1).alias("probability"),
    )


def feature_importances(model: PipelineModel) -> list[tuple[int, str, float]]:
    """Position, name and share of the forest's impurity reduction of each feature."""
    shares = forest_of(model).featureImportances.toArray().tolist()
    return [(i, name, float(share)) for i, (name, share) in enumerate(zip(FEATURES, shares, strict=True))]


def month_split(dated: DataFrame, month: dt.date) -> DataFrame:
    """Rows before ``month``, its first day, as 'train' and those of the month as 'test'; later rows are left out."""
    day = F.col("event_date")
    split = F.when(day < F.lit(month), "train").when(F.trunc(day, "month") == F.lit(month), "test")
    return dated.withColumn("split", split).where("split IS NOT NULL")


def backtest(dated: DataFrame, month: dt.date) -> tuple[dt.date, int, int, int, float | None, float | None]:
    """Fit on the rows before ``month`` and score the month.

    Gives month, n_train, n_test, n_scored, the F1 of always predicting the most
    frequent severity, and the forest's F1; both are None when nothing can be scored.
    """
    split = month_split(dated, month)
    sizes = {row["split"]: row["count"] for row in split.groupBy("split").count().collect()}
    n_train, n_test = sizes.get("train", 0), sizes.get("test", 0)
    if not n_train or not n_test:
        return month, n_train, n_test, 0, None, None
    scored = write_and_read(fit_forest(split).predictions.select(LABEL, "prediction"), "backtest")
    reached = weighted_f1(scored).first()
    return month, n_train, n_test, reached["n"] or 0, majority_baseline(split, scored).first()["f1"], reached["f1"]


def fold_scores(split_rows: DataFrame, max_depths: Sequence[int]) -> list[tuple[int, float | None]]:
    """Scored rows and weighted F1 of a forest of each depth fitted on the 'train' rows; nothing without rows on both sides."""
    if len(split_rows.select("split").distinct().collect()) < 2:
        return [(0, None)] * len(max_depths)
    reached = [weighted_f1(fitted.predictions).first() for fitted in fit_forests(split_rows, max_depths)]
    return [(row["n"] or 0, row["f1"]) for row in reached]


def depth_selection(split_rows: DataFrame, depths: Sequence[int]) -> list[tuple[int, int, float | None, bool, float | None]]:
    """Cross-validate each depth over the train rows, then test the best one on the test rows.

    Gives max_depth, n_scored, mean_f1, whether it was chosen, and the chosen one's F1 on the
    test rows.  Folds follow the ID's hash, so rows of one ID are never on both sides.
    """
    train = split_rows.where(F.col("split") == "train").withColumn("fold", F.floor(id_hash() / 100) % FOLDS)
    depths = sorted(set(depths))
    by_fold = [fold_scores(train.withColumn("split", F.when(F.col("fold") == k, "test").otherwise("train")), depths) for k in range(FOLDS)]
    candidates = []
    for depth, *folds in zip(depths, *by_fold, strict=True):
        reached = [f1 for _, f1 in folds if f1 is not None]
        candidates.append((depth, sum(n for n, _ in folds), sum(reached) / len(reached) if reached else None))
    scored = [(f1, -depth) for depth, _, f1 in candidates if f1 is not None]
    best = -max(scored)[1] if scored else None
    return [(*row, row[0] == best, fold_scores(split_rows, [best])[0][1] if row[0] == best else None) for row in candidates]


def train_and_evaluate(split_rows: DataFrame, seed: int = FOREST_SEED, show: bool = True) -> tuple[FittedForest, DataFrame]:
    """Fit, score and report: n_train, n_test, n_skipped, n_scored and weighted f1."""
    cached = split_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if show:
            cached.show(10, truncate=False)
        fitted = fit_forest(cached, seed)
        scored = fitted.predictions
        if show:
            scored.select("City", "Temperature_F_", "Humidity_pct_", LABEL, "prediction").show(10, truncate=False)
        sizes = cached.agg(
            F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
            F.count(F.when(F.col("split") == "test", 1)).alias("n_test"),
        ).first()
        n_train, n_test = sizes["n_train"], sizes["n_test"]
        f1 = weighted_f1(scored).first()
        n_scored = f1["n"] or 0
        report = cached.sparkSession.createDataFrame(
            [(n_train, n_test, n_test - n_scored, n_scored, float(f1["f1"]) if f1["f1"] is not None else None)],
            "n_train bigint, n_test bigint, n_skipped bigint, n_scored bigint, f1 double",
        )
        log.info("weighted F1 %.4f over %d scored test rows; %d test rows skipped for unseen categories",
                 report.first()["f1"] or 0.0, n_scored, n_test - n_scored)
        return fitted, report
    finally:
        cached.unpersist()
