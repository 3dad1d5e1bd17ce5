"""Text quality classifier on supervised subword embeddings.

Every word stands for itself and its character n-grams, and a word that follows
itself for one more feature.  Each of these is hashed to a learned
vector; a document is the mean of its vectors, and a softmax over it gives the
probability that the text is good.  The vectors and the softmax are trained
together by stochastic gradient descent on a bounded labelled sample.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from roadpulse.llm.labelled import in_fold, labelled_sample
from roadpulse.llm.tables import ROWS_AT_A_TIME, small_batches
from roadpulse.llm.word_values import WordValues, sums_by_text

#: Hash buckets, each with a learned vector of so many dimensions.
BUCKETS, DIMENSIONS = 1 << 16, 10
#: Character n-grams, in bytes, of a word with its end marks.
GRAMS = (3, 4)
#: All pairs of a word and itself again share this bucket; each counts as so many features.
REPEAT_BUCKET, REPEAT_WEIGHT = 0, 10
#: Neutral features that every text is taken to have besides its own, so that a few odd words don't decide.
PRIOR_FEATURES = 100
#: Labelled documents of each class that the model is fitted on at most.
SAMPLE_PER_CLASS = 2000
#: Training steps, one document each, and the first step's size.
STEPS, LEARNING_RATE = 20_000, 0.1
#: Every fifth labelled document is kept from training to measure the model on.
FOLDS, HELD_OUT_FOLD = 5, 0
#: From this score on a document counts as good.
GOOD_FROM = 0.3


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket ids of all words' features, and how many each word has."""
    marked = np.frombuffer(b"".join(b"<" + word + b">" for word in words), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(words)), lengths)
    ids = [np.fromiter(map(crc32, words), np.uint64, len(words)) % np.uint64(BUCKETS)]
    owners = [np.arange(len(words))]
    for n in GRAMS:
        starts = np.flatnonzero(np.arange(len(marked)) + n <= ends[owner]) if len(marked) else np.zeros(0, np.int64)
        gram = np.full(len(starts), n, np.uint64)
        for k in range(n):
            gram = gram << np.uint64(8) | marked[starts + k]
        ids.append((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKETS.bit_length() + 1))
        owners.append(owner[starts])
    every = np.concatenate(owners)
    order = np.argsort(every, kind="stable")
    return np.concatenate(ids)[order].astype(np.int64), np.bincount(every, minlength=len(words))


@dataclass
class QualityModel:
    """What each bucket adds to the log-odds of a good text, for scoring; ``bias`` is that of an empty text."""

    margins: np.ndarray
    bias: float

    def word_rows(self, words: list[bytes]) -> np.ndarray:
        """Per word: the sum of its features' margins, and their number."""
        ids, counts = word_features(words)
        sums = np.concatenate([[0.0], np.cumsum(self.margins[ids])])
        ends = np.cumsum(counts)
        return np.column_stack([sums[ends] - sums[ends - counts], counts])

    def scores(self, texts: list[list[bytes]], values: WordValues) -> np.ndarray:
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        numbers, rows = values.of(texts)
        again = np.zeros(len(numbers), bool)
        again[1:] = numbers[1:] == numbers[:-1]
        again[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
        totals = sums_by_text(np.column_stack([rows, REPEAT_WEIGHT * again]), lengths)
        margins = totals[:, 0] + totals[:, 2] * self.margins[REPEAT_BUCKET]
        margins /= totals[:, 1] + totals[:, 2] + PRIOR_FEATURES
        return 1 / (1 + np.exp(-np.clip(self.bias + margins, -30, 30)))


def train(documents: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 17) -> QualityModel:
    """Fit vectors and softmax on documents given as bucket ids, their shares of the text, and the label."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = random.uniform(-1, 1, (2, DIMENSIONS)).astype(np.float32), np.zeros(2, np.float32)
    rounds = -(-STEPS // len(documents))
    order = np.concatenate([random.permutation(len(documents)) for _ in range(rounds)])[:STEPS]
    for step, at in enumerate(order.tolist()):
        ids, shares, label = documents[at]
        rate = LEARNING_RATE * (1 - step / STEPS)
        rows = vectors[ids]
        mean = shares @ rows
        odds = softmax @ mean + bias
        chances = np.exp(odds - odds.max())
        error = chances / chances.sum()
        error[label] -= 1
        pull = error @ softmax
        softmax -= rate * np.outer(error, mean)
        bias -= rate * error
        # Scaled so that a document's mean moves by rate * pull, however many features it has.
        vectors[ids] = rows - np.outer(rate * shares / (shares @ shares), pull)
    return QualityModel(vectors @ (softmax[1] - softmax[0]), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Train on at most ``per_class`` labelled documents of each class outside the held-out fold.

    The bias is set to the share of good texts among all usable labels, so that
    scores mean the same however many of each class were left out of the sample.
    Without any usable label every text gets the score 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", ~in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD), per_class)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, counts = [], []
            for text in batch["text"].to_pylist():
                words = text.split()
                times = Counter(words)
                found, each = word_features(list(times))
                total = np.bincount(found, np.repeat(list(times.values()), each), BUCKETS)
                total[REPEAT_BUCKET] += REPEAT_WEIGHT * sum(a == b for a, b in pairwise(words))
                kept = np.flatnonzero(total)
                ids.append(kept.astype("<i4").tobytes())
                counts.append(total[kept].astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(counts, pa.binary()), batch["label"], batch["weight"]],
                ["doc_id", "ids", "counts", "label", "weight"],
            )

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    schema = "doc_id long, ids binary, counts binary, label int, weight double"
    rows = sample.select("doc_id", text, "label", "weight").mapInArrow(features, schema)
    documents, weights = [], {}
    for row in sorted(rows.toLocalIterator(), key=lambda r: r.doc_id):
        counts = np.frombuffer(row.counts, "<f4")
        if len(counts):
            documents.append((np.frombuffer(row.ids, "<i4"), counts / (counts.sum() + PRIOR_FEATURES), row.label))
            weights[row.label] = row.weight
    if not documents:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    model = train(documents)
    if len(weights) == 2:
        # Each good document of the sample stands for so many times the labelled ones that a poor one does.
        model.bias += float(np.log(weights[1] / weights[0]))
    return model


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """The score (0 to 1, higher is better) of each row of ``docs``, as a column of it.

    Missing and empty texts have no features and get the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        values = WordValues(shared.value.word_rows)
        for batch in texts:
            parts = (batch.slice(at, ROWS_AT_A_TIME).to_pylist() for at in range(0, len(batch), ROWS_AT_A_TIME))
            scores = [shared.value.scores([text.split() for text in part], values) for part in parts]
            yield pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())

    return score(F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary"))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document; rows that repeat an id are scored each."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), quality_score(docs, model).alias("score"))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document and say whether it was held out of training."""
    scored = quality_scores(docs, fit_quality(docs, labels))
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that the classifier accepts, with all their columns; each is judged by its own text."""
    return docs.where(quality_score(docs, fit_quality(docs, labels)) >= GOOD_FROM)
