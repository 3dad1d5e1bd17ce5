"""Fill-in-middle rearrangement of texts, cut between words and signs.

A text's units are runs of ASCII letters and single other characters.  Every byte has
a class, and a wavelet matrix over the classes counts any class up to any place in a
few steps.  The counts of classes that begin a unit add up to the number of units
begun, and bisection over it finds the byte at which a given unit begins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Marks before prefix, suffix and middle.  A text that has one already stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that are rearranged, and percent of those that have the suffix first.
REARRANGED_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
#: Texts that are indexed at a time.
INDEXED_TEXTS = 128

#: Classes of bytes: inside a character, inside a word, first letter of a word, any other character.
CONTINUED, LETTER, WORD, SIGN = range(4)
_CLASSES = np.full(256, SIGN, np.uint8)
_CLASSES[0x80:0xC0] = CONTINUED
_CLASSES[ord("A") : ord("Z") + 1] = _CLASSES[ord("a") : ord("z") + 1] = LETTER


class WaveletMatrix:
    """Counts of each class before any place, in one step per bit of the class."""

    def __init__(self, classes: np.ndarray, bits: int = 2) -> None:
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (classes >> bit & 1).astype(bool)
            words = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, len(ones) - int(before[-1])))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, kind: int, places: np.ndarray) -> np.ndarray:
        """How many of the elements before each place are of the class."""
        first, past = np.zeros(1, np.int64), places
        for bit, words, before, zeros in self.levels:

            def moved(at: np.ndarray) -> np.ndarray:
                below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                ones = before[at >> 6] + np.bitwise_count(words[at >> 6] & below)
                return zeros + ones if kind >> bit & 1 else at - ones

            first, past = moved(first), moved(past)
        return past - first


class UnitIndex:
    """Units and characters of several UTF-8 texts, laid one after the other."""

    def __init__(self, texts: list[bytes]) -> None:
        self.ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        self.begins = np.concatenate([[0], self.ends[:-1]])
        classes = _CLASSES[np.frombuffer(b"".join(texts), np.uint8)]
        letter = classes == LETTER
        inside = np.concatenate([[False], letter[:-1]])[: len(letter)]
        inside[self.begins[self.begins < self.ends]] = False
        classes[letter & ~inside] = WORD
        self.classes = WaveletMatrix(classes)

    def units(self, places: np.ndarray) -> np.ndarray:
        """Units that begin before each place."""
        return self.classes.rank(WORD, places) + self.classes.rank(SIGN, places)

    def characters(self, places: np.ndarray) -> np.ndarray:
        """Characters that begin before each place."""
        return self.units(places) + self.classes.rank(LETTER, places)

    def cuts(self, units: np.ndarray) -> np.ndarray:
        """The place in each text after its first ``units`` units: the last before which no more begin."""
        wanted = self.units(self.begins) + units
        low, high = self.begins, self.ends
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.units(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


@F.arrow_udf(StructType([StructField(name, LongType()) for name in ("n", "prefix_chars", "middle_chars")]))
def _cut(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Units of each text, and the characters before and between the cuts that two random numbers choose."""
    columns: list[list[np.ndarray]] = [[], [], []]
    for at in range(0, len(text), INDEXED_TEXTS):
        index = UnitIndex(text.slice(at, INDEXED_TEXTS).to_pylist())
        n = index.units(index.ends) - index.units(index.begins)
        draws = [draw.slice(at, INDEXED_TEXTS).to_numpy() % (n + 1) for draw in (one, other)]
        begin, first, second = map(index.characters, (index.begins, index.cuts(np.minimum(*draws)), index.cuts(np.maximum(*draws))))
        for column, values in zip(columns, (n, first - begin, second - first), strict=True):
            column.append(values)
    return pa.StructArray.from_arrays([np.concatenate(values) for values in columns], ["n", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """Each document's text with its middle part moved to the end.

    Columns: ``doc_id``, ``text``, ``form``, ``n`` (units), ``prefix_chars`` and
    ``middle_chars``.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``
    for texts that stay as they are: empty and missing ones, which become empty, those that
    have a mark already, and a tenth of the rest.  Cuts depend on ``doc_id`` alone, so
    repeated rows are cut alike; rows without an id share one draw.
    """
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))), 256)
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"), digest.alias("digest"))
    draws = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    rows = rows.withColumn("cut", _cut(F.col("text").cast("binary"), draws[0], draws[1]))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (
        F.when((F.col("text") == "") | marked | (draws[2] % 100 >= REARRANGED_PERCENT), "plain")
        .when(draws[3] % 100 < SUFFIX_FIRST_PERCENT, "spm")
        .otherwise("psm")
    )
    before, between = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix, middle = F.substring("text", F.lit(1), before), F.substring("text", before + 1, between)
    suffix = F.substring("text", before + between + 1, F.lit(2**31 - 1))
    moved = F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    moved = moved.when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    cut = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id",
        moved.otherwise(F.col("text")).alias("text"),
        "form",
        F.col("cut.n").alias("n"),
        F.when(cut, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(cut, F.col("cut.middle_chars")).alias("middle_chars"),
    )


def restored_text(text: Column, form: Column) -> Column:
    """The text as it was before ``fill_in_middle``, from its result alone."""
    first = F.when(form == "psm", F.position(F.lit(SUFFIX), text)).otherwise(F.position(F.lit(PREFIX), text))
    second = F.position(F.lit(MIDDLE), text)
    parts = F.substring(text, F.lit(4), first - 4), F.substring(text, first + 3, second - first - 3)
    middle = F.substring(text, second + 3, F.lit(2**31 - 1))
    return (
        F.when(form == "psm", F.concat(parts[0], middle, parts[1]))
        .when(form == "spm", F.concat(parts[1], middle, parts[0]))
        .otherwise(text)
    )


def fill_in_middle_report(docs: DataFrame) -> DataFrame:
    """Form and parts of each document, with digests of the new text and of the old one rebuilt from it."""
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )
