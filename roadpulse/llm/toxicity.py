"""Toxicity scores from gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The lexicon is learned: among labelled documents, words and word beginnings that
occur mostly in toxic ones are kept with their log-odds.  A text's features are
the density and strength of its lexicon words, how near they stand to words of
address, and its rates of capitals, punctuation and disguised words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.labelled import in_fold, labelled_sample
from roadpulse.llm.tables import small_batches, texts_as_bytes
from roadpulse.llm.word_values import WordValues, sums_by_text

#: Labelled documents of each class that lexicon, trees and calibration are fitted on at most.
SAMPLE_PER_CLASS = 3000
#: Every fourth labelled document is kept from training to measure the model on.
FOLDS, HELD_OUT_FOLD = 4, 2
#: From this score on a document counts as toxic.
TOXIC_FROM = 0.3
#: Lexicon entries at most, the toxic documents that each must occur in, and its least log-odds.
LEXICON_SIZE, LEAST_DOCUMENTS, LEAST_LOG_ODDS = 5000, 4, 1.5
#: Lengths of word beginnings that may enter the lexicon, in bytes.
BEGINNINGS = (4, 5, 6)
#: A lexicon word within so many words of a word of address counts as aimed at someone.
ADDRESS_WINDOW = 4
#: Second-person pronouns and possessives of English, German, French and Spanish.
ADDRESS_WORDS = (
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros"
).split()
#: Digits and signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FEATURES = (
    "lexicon_density", "lexicon_strength", "lexicon_words", "strongest_word", "aimed_density",
    "capitals", "exclamations", "punctuation", "disguised_words", "length",
)

_PLAIN = bytes.maketrans("".join(DISGUISES).encode(), "".join(DISGUISES.values()).encode())
_SIGNS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
_ADDRESS = {word.encode() for word in ADDRESS_WORDS}


def plain_word(word: bytes) -> bytes:
    """The word lower-cased, without signs around it, disguising digits and signs inside it undone."""
    core = word.strip(_SIGNS).lower()
    return core.translate(_PLAIN, b"*.-_") if core and not core.isdigit() else core


def entries(word: bytes) -> list[bytes]:
    """What a plain word may match in the lexicon: itself, and its beginnings marked by a star."""
    return [word, *(word[:n] + b"*" for n in BEGINNINGS if len(word) > n)] if word else []


@dataclass
class Lexicon:
    """Log-odds of toxicity by word or word beginning."""

    weights: dict[bytes, float]

    def word_rows(self, words: list[bytes]) -> np.ndarray:
        """Per word: its weight, whether it has one, whether it addresses someone, whether it is disguised."""
        rows = np.zeros((len(words), 4), np.float32)
        for at, word in enumerate(words):
            plain = plain_word(word)
            weight = max((self.weights.get(e, 0.0) for e in entries(plain)), default=0.0)
            rows[at] = weight, weight > 0, plain in _ADDRESS, plain.isalpha() and plain != word.strip(_SIGNS).lower()
        return rows

    def features(self, texts: list[bytes], values: WordValues) -> np.ndarray:
        """One row of ``FEATURES`` per text."""
        words = [text.split() for text in texts]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        _, rows = values.of(words)
        # A word is aimed when a word of address stands within the window on either side, in the same text.
        owner = np.repeat(np.arange(len(words)), lengths)
        address = np.concatenate([[0], np.cumsum(rows[:, 2])])
        ends = np.cumsum(lengths)
        place = np.arange(len(rows))
        first = np.maximum(place - ADDRESS_WINDOW, (ends - lengths)[owner])
        past = np.minimum(place + ADDRESS_WINDOW + 1, ends[owner])
        aimed = (rows[:, 1] > 0) & (address[past] > address[first])
        sums = sums_by_text(np.column_stack([rows, aimed]), lengths)
        strongest = np.zeros(len(words))
        np.maximum.at(strongest, owner[rows[:, 1] > 0], rows[rows[:, 1] > 0, 0])
        n = np.maximum(lengths, 1)
        size = np.maximum(np.fromiter(map(len, texts), np.int64, len(texts)), 1)
        signs = np.array([[len(t) - len(t.translate(None, kind)) for kind in (_CAPITALS, b"!", _SIGNS)] for t in texts])
        signs = signs.reshape(len(texts), 3)
        return np.column_stack(
            [
                sums[:, 1] / n, sums[:, 0] / n, sums[:, 1], strongest, sums[:, 4] / n,
                signs[:, 0] / size, signs[:, 1] / size, signs[:, 2] / size, sums[:, 3] / n, np.log1p(lengths),
            ]
        )


_CAPITALS = bytes(range(0x41, 0x5B))


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Words and beginnings of the sample's texts that mark toxic ones, by document frequency."""

    def mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for label in (0, 1):
                found: dict[bytes, int] = {}
                for text, own in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                    if own == label:
                        for entry in {e for word in set(text.split()) for e in entries(plain_word(word))}:
                            found[entry] = found.get(entry, 0) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.binary()), pa.array([label] * len(found), pa.int32()), pa.array(found.values(), pa.int64())],
                    ["entry", "label", "n"],
                )

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    toxic = F.col("label") == 1
    total = sample.agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean")).first()
    counts = (
        sample.select(text, "label")
        .mapInArrow(mentions, "entry binary, label int, n long")
        .groupBy("entry")
        .agg(F.sum(F.when(toxic, F.col("n")).otherwise(0)).alias("t"), F.sum(F.when(toxic, 0).otherwise(F.col("n"))).alias("c"))
        .where(F.col("t") >= LEAST_DOCUMENTS)
    )
    odds = F.log((F.col("t") + 0.5) / (total.toxic + 1)) - F.log((F.col("c") + 0.5) / (total.clean + 1))
    best = counts.withColumn("weight", odds).where(F.col("weight") >= LEAST_LOG_ODDS)
    rows = best.orderBy(F.desc(F.col("t") * F.col("weight")), "entry").limit(LEXICON_SIZE).collect()
    return Lexicon({bytes(row.entry): row.weight for row in rows})


def text_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and a double column for each of ``FEATURES``; missing texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = WordValues(shared.value.word_rows)
        for batch in small_batches(batches):
            rows = shared.value.features(batch["text"].to_pylist(), values)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(column, pa.float64()) for column in rows.T)], ["doc_id", *FEATURES]
            )

    return texts_as_bytes(docs).mapInArrow(compute, "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES))


def toxicity_scores(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every document.

    The model is fitted on at most ``per_class`` labelled documents of each class
    outside the held-out fold: three quarters of them grow the trees, the others
    calibrate.  Missing and empty texts are scored by their all-zero features.  If
    the usable labels lack a class, every score is 0.
    """
    sample = labelled_sample(docs, labels, "toxic", ~in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD), per_class)
    sample = sample.repartition(8, "doc_id").persist()
    calibrates = F.xxhash64("doc_id") % 4 == 0
    classes = sample.where(~calibrates).agg(F.count_distinct("label")).first()[0]
    if classes < 2:
        sample.unpersist()
        return docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.lit(0.0).alias("score"))
    lexicon = learn_lexicon(sample.where(~calibrates))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    known = text_features(sample, lexicon).join(sample.select("doc_id", "label", "weight"), "doc_id")
    known = assembler.transform(known).withColumn("label", F.col("label").cast("double")).persist()
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.4, seed=17, weightCol="weight").fit(known.where(~calibrates))
    chance = vector_to_array("probability")[1]
    held = trees.transform(known.where(calibrates)).withColumn("chance", chance)
    isotonic = IsotonicRegression(featuresCol="chance", labelCol="label", weightCol="weight").fit(held.select("chance", "label", "weight"))
    known.unpersist()
    sample.unpersist()
    scored = trees.transform(assembler.transform(text_features(docs, lexicon))).select("doc_id", chance.alias("chance"))
    # Calibration makes steps; a small share of the trees' own value keeps the order inside each.
    calibrated = 0.98 * F.col("prediction") + 0.02 * F.col("chance")
    return isotonic.transform(scored).select("doc_id", calibrated.alias("score"))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document and say whether it was held out of training."""
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out")
    scored = toxicity_scores(docs, labels)
    return scored.select("doc_id", held_out, "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
