"""Benchmark decontamination: find and remove passages of test items in training texts.

Test items are normalised into words and cut into windows of consecutive words.
The windows go to every task as a hash set; a task slides over the words of its
documents, looks each window up and confirms a hit on the words themselves.  A
block of windows has a fixed largest size; a benchmark with more windows is
looked up in several blocks, whose hits are merged in each row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from roadpulse.llm.tables import ROWS_AT_A_TIME, small_batches

#: Words in a window; an item with fewer words is one window.
WINDOW_WORDS = 10
#: Windows that are sent to every task at once.
BLOCK_WINDOWS = 500_000

#: Digits, lower-cased letters and every non-ASCII byte make words; all else separates them.
_WORD_BYTES = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_HITS = StructType(
    [
        StructField("n_words", LongType()),
        StructField("spans", ArrayType(StructType([StructField("first", LongType()), StructField("past", LongType())]))),
        StructField("items", ArrayType(StringType())),
    ]
)


def normalised_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: A-Z lower-cased, split at every other ASCII character but digits."""
    return text.translate(_WORD_BYTES).split()


class PassageIndex:
    """Windows of test items by length, with the items that hold each."""

    def __init__(self, windows: Iterable[tuple[bytes, str | None]]) -> None:
        self.items: dict[bytes, set[str]] = defaultdict(set)
        for window, item in windows:
            self.items[window].update([] if item is None else [item])
        self.ids: dict[bytes, int] = {}
        by_length: dict[int, list[int]] = defaultdict(list)
        for window in self.items:
            words = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in window.split()], np.uint64)
            by_length[len(words)].append(int(self._hashes(words, np.zeros(1, np.int64), len(words))[0]))
        self.hashes = {length: np.unique(np.array(values, np.uint64)) for length, values in by_length.items()}

    @staticmethod
    def _hashes(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        value = np.zeros(len(starts), np.uint64)
        for k in range(length):
            value = (value ^ ids[starts + k]) * _MULTIPLIER
            value ^= value >> np.uint64(29)
        return value

    def search(self, texts: list[list[bytes]]) -> list[tuple[list[tuple[int, int]], set[str]]]:
        """For each text's words, the merged word ranges covered by windows and the items found."""
        # All texts are laid in one array, an unknown word after each, so that no window crosses two.
        words = [word for text in texts for word in (*text, b"")]
        ends = np.cumsum([len(text) + 1 for text in texts])
        ids = np.fromiter(map(self.ids.get, words, repeat(0)), np.uint64, len(words))
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        found: list[tuple[list[tuple[int, int]], set[str]]] = [([], set()) for _ in texts]
        for length, hashes in self.hashes.items():
            starts = np.flatnonzero(known[length:] - known[:-length] == length)
            values = self._hashes(ids, starts, length)
            nearest = np.minimum(np.searchsorted(hashes, values), len(hashes) - 1)
            starts = starts[hashes[nearest] == values]
            for start, text in zip(starts.tolist(), np.searchsorted(ends, starts, "right").tolist(), strict=True):
                window = b" ".join(words[start : start + length])
                if window in self.items:
                    first = start - int(ends[text]) + len(texts[text]) + 1
                    found[text][0].append((first, first + length))
                    found[text][1].update(self.items[window])
        return [(merged(spans), items) for spans, items in found]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for first, past in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(past, out[-1][1]))
        else:
            out.append((first, past))
    return out


def item_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct (window, item_id) rows of all items; items without words have none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = set()
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = normalised_words(text)
                for start in range(max(1, len(words) - window_words + 1) if words else 0):
                    rows.add((b" ".join(words[start : start + window_words]), item))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                ["window", "item_id"],
            )

    text = F.coalesce(benchmark["text"].cast("string"), F.lit("")).cast("binary").alias("text")
    rows = benchmark.select(benchmark["item_id"].cast("string").alias("item_id"), text)
    return rows.mapInArrow(cut, "window binary, item_id string").distinct()


def _hits(docs: DataFrame, index: PassageIndex) -> Column:
    """Words, hit ranges and found items of each row of ``docs``, as a column of it."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf(_HITS)
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(texts), ROWS_AT_A_TIME):
            part = [normalised_words(text) for text in texts.slice(at, ROWS_AT_A_TIME).to_pylist()]
            for words, (spans, items) in zip(part, shared.value.search(part), strict=True):
                rows.append({"n_words": len(words), "spans": [{"first": a, "past": b} for a, b in spans], "items": sorted(items)})
        return pa.array(rows, to_arrow_type(_HITS))

    return scan(F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary"))


def _joined(spans: Column) -> Column:
    """Sorted ranges with overlapping or touching ones merged."""

    def add(out: Column, span: Column) -> Column:
        last = F.try_element_at(out, F.lit(-1))
        longer = F.struct(last["first"].alias("first"), F.greatest(span["past"], last["past"]).alias("past"))
        touches = (F.size(out) > 0) & (span["first"] <= last["past"])
        return F.when(touches, F.concat(F.slice(out, 1, F.size(out) - 1), F.array(longer))).otherwise(F.concat(out, F.array(span)))

    return F.aggregate(spans, F.array().cast("array<struct<first:bigint,past:bigint>>"), add)


def with_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """The rows of ``docs`` with a column ``_passages`` that says where each repeats test items.

    Its fields are ``n_words``, ``spans`` (ranges of word numbers inside an occurring
    window, merged) and ``items`` (ids of the items that own such a window, as sorted
    text).  Every row is scanned by itself, for all blocks of windows in one pass.
    """
    windows = item_windows(benchmark, window_words)
    blocks = max(1, -(-windows.count() // block_windows))
    block = F.pmod(F.xxhash64("window"), F.lit(blocks))
    names = [f"_passages_{k}" for k in range(blocks)]
    scans = {
        name: _hits(docs, PassageIndex((bytes(r.window), r.item_id) for r in windows.where(block == k).toLocalIterator()))
        for k, name in enumerate(names)
    }
    scanned = docs.select("*", *(scan.alias(name) for name, scan in scans.items()))
    if blocks == 1:
        return scanned.withColumnRenamed(names[0], "_passages")
    spans, items = (F.flatten(F.array(*(F.col(name)[field] for name in names))) for field in ("spans", "items"))
    merged_hits = F.struct(
        F.col(names[0])["n_words"].alias("n_words"),
        _joined(F.array_sort(spans)).alias("spans"),
        F.array_sort(F.array_distinct(items)).alias("items"),
    )
    return scanned.withColumn("_passages", merged_hits).drop(*names)


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Where each document repeats test items: ``doc_id``, ``n_words``, ``spans`` and ``items``, one row per document.

    Missing and empty texts have no words and no hits; so do all documents when the
    benchmark is empty.  Items with a missing id count for the spans but are not
    listed.  Rows that repeat a ``doc_id`` or have none stay apart.
    """
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return with_passages(rows, benchmark, window_words, block_windows).select("doc_id", "_passages.*")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows that repeat no window of a test item, with all their columns; each is judged by its own text."""
    return with_passages(docs, benchmark, window_words).where(F.size("_passages.spans") == 0).drop("_passages")


def passage_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside test windows, items found and a digest of their ids."""
    hits = benchmark_passages(docs, benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["past"] - s["first"])
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
