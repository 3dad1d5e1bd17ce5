"""Removal of passages that repeat an earlier passage word for word, across all documents.

Blocks of words at fixed distances in every document are the index; every rolling
block of every document is looked up in it.  A passage of ``WINDOW_WORDS`` words
holds a whole block of the index wherever it stands, so only windows around a hit
can repeat.  These are compared as a whole, and each that has an earlier twin is
removed; overlapping ones add up to maximal repeats.

Documents are handled in chunks.  A chunk sends each of its different hashes once,
packed by hash range, one row per range, and gets one bit per hash back.  A passage
that stands in very many documents so costs a range no more than one hash per chunk.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.word_hashes import SECOND_BASE, Words, hashed_words

#: A run of so many words that occurs before is removed.
WINDOW_WORDS = 20
#: Length of the index's blocks; a window always holds a whole one.
BLOCK_WORDS = 10
#: Bytes of text in a chunk, about; a longer document is a chunk by itself.
CHUNK_BYTES = 5_000_000
#: Chunks' worth of hashes in a range; comparing hashes takes less memory than making them.
RANGE_CHUNKS = 4

_QUESTIONS = "part int, chunk long, step int, keys binary, indexed binary, again binary, checks binary, docs binary"
_ANSWERS = "chunk long, step int, part int, found binary"


class Distinct:
    """The different hashes of a chunk in order, dealt into ranges."""

    def __init__(self, keys: np.ndarray, parts: int) -> None:
        self.keys, self.first, self.number = np.unique(keys, return_index=True, return_inverse=True)
        part = ((self.keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
        self.parts, begins = np.unique(part, return_index=True)
        self.ranges = list(zip(begins.tolist(), [*begins[1:].tolist(), len(part)], strict=True)) if len(part) else []

    def packed(self, values: np.ndarray) -> list[bytes]:
        """Values of the different hashes as bytes, a piece per range; truth values take a bit each."""
        pack = np.packbits if values.dtype == bool else np.ascontiguousarray
        return [pack(values[a:b]).tobytes() for a, b in self.ranges]

    def answered(self, answers: pa.Table, step: int) -> np.ndarray:
        """The bits of one step, for every hash of the chunk."""
        rows = sorted((r for r in answers.select(["step", "part", "found"]).to_pylist() if r["step"] == step), key=lambda r: r["part"])
        found = [np.unpackbits(np.frombuffer(r["found"], np.uint8), count=b - a) for r, (a, b) in zip(rows, self.ranges, strict=True)]
        return np.concatenate([np.zeros(0, np.uint8), *found]).astype(bool)[self.number]


def _chunk_words(chunk: pa.Table) -> tuple[pa.Table, Words]:
    """A chunk's rows in order of document, then text, with their words."""
    chunk = chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return chunk, hashed_words(chunk["text"].to_pylist())


def _blocks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rolling blocks: first words, hashes, and which of them belong to the index."""
    first, keys = words.windows(BLOCK_WORDS)
    start = np.repeat(words.begins, words.ends - words.begins)
    return first, keys, (first - start[first]) % BLOCK_WORDS == 0


def _suspects(words: Words, answers: pa.Table, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that hold a block found elsewhere: first words and hashes."""
    first, keys, _ = _blocks(words)
    hit = np.zeros(len(words.hashes) + 1, np.int32)
    hit[first[Distinct(keys, parts).answered(answers, 1)] + 1] = 1
    hits = np.cumsum(hit)
    first, keys = words.windows(WINDOW_WORDS)
    near = hits[first + WINDOW_WORDS - BLOCK_WORDS + 1] > hits[first]
    return first[near], keys[near]


def _questions(step: int, chunk: int, asked: Distinct, **columns: np.ndarray) -> pa.Table:
    size = len(asked.parts)
    ids = [pa.array(asked.parts, pa.int32()), pa.array([chunk] * size, pa.int64()), pa.array([step] * size, pa.int32())]
    names = ["keys", "indexed", "again", "checks", "docs"]
    packed = [pa.array(asked.packed(columns[name]) if name in columns else [None] * size, pa.binary()) for name in names]
    return pa.table([*ids, *packed], ["part", "chunk", "step", *names])


def _ask_blocks(parts: int) -> Callable[[pa.Table], pa.Table]:
    def ask(chunk: pa.Table) -> pa.Table:
        _, words = _chunk_words(chunk)
        _, keys, indexed = _blocks(words)
        asked = Distinct(keys, parts)
        size = len(asked.keys)
        return _questions(
            1,
            chunk["chunk"][0].as_py(),
            asked,
            keys=asked.keys.astype(np.uint32),
            indexed=np.bincount(asked.number[indexed], minlength=size) > 0,
            again=np.bincount(asked.number, minlength=size) > 1,
        )

    return ask


def _ask_windows(parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def ask(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        if not chunk.num_rows:
            return _questions(2, 0, Distinct(np.zeros(0, np.uint64), parts))
        chunk, words = _chunk_words(chunk)
        first, keys = _suspects(words, answers, parts)
        asked = Distinct(keys, parts)
        first = first[asked.first]
        doc_ids = chunk["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        docs = doc_ids[np.searchsorted(words.ends, first, "right")]
        checks = words.runs(first, first + WINDOW_WORDS, SECOND_BASE)
        return _questions(2, chunk["chunk"][0].as_py(), asked, keys=asked.keys, checks=checks, docs=docs)

    return ask


def _answer(questions: pa.Table) -> pa.Table:
    """One bit per key: whether its block is found elsewhere (step 1), or its window stands in an earlier chunk (step 2)."""
    questions = questions.sort_by([("chunk", "ascending")])
    first_step = questions["step"][0].as_py() == 1

    def values(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(questions[name].to_pylist()), kind)

    keys = values("keys", np.uint32 if first_step else np.uint64)
    sizes = [len(piece.as_py()) // keys.itemsize for piece in questions["keys"]]
    new = np.ones(len(keys), bool)
    found = np.empty(len(keys), bool)
    if first_step:
        order = np.argsort(keys, kind="stable")
        new[1:] = keys[order[1:]] != keys[order[:-1]]
        begins = np.flatnonzero(new)
        indexed, again = (
            np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(questions[name].to_pylist(), sizes, strict=True)])
            for name in ("indexed", "again")
        )
        times = np.diff(np.append(begins, len(keys)))
        repeated = ((times > 1) | (np.maximum.reduceat(again[order], begins) > 0)) & (np.maximum.reduceat(indexed[order], begins) > 0)
        found[order] = np.repeat(repeated, times)
    else:
        checks = values("checks", np.uint64)
        order = np.lexsort((values("docs", np.int64), checks, keys))
        new[1:] = (keys[order[1:]] != keys[order[:-1]]) | (checks[order[1:]] != checks[order[:-1]])
        found[order] = ~new
    ends = np.cumsum(sizes)
    bits = [np.packbits(found[end - size : end]).tobytes() for end, size in zip(ends, sizes, strict=True)]
    return questions.select(["chunk", "step", "part"]).append_column("found", pa.array(bits, pa.binary()))


def _remove(parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def remove(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, words = _chunk_words(chunk)
        first, keys = _suspects(words, answers, parts)
        asked = Distinct(keys, parts)
        # Within a chunk only the first of equal windows can be the earliest of all.
        later = first[(asked.first[asked.number] != np.arange(len(first))) | asked.answered(answers, 2)]
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(cover, later, 1)
        np.add.at(cover, later + WINDOW_WORDS, -1)
        gone = np.cumsum(cover[:-1]) > 0
        removed = np.concatenate([[0], np.cumsum(gone)])
        removed = removed[words.ends] - removed[words.begins]
        texts = chunk["text"].to_pylist()
        for at in np.flatnonzero(removed).tolist():
            texts[at] = _cut(words, gone, int(words.begins[at]), int(words.ends[at]))
        counts = [pa.array(words.ends - words.begins, pa.int64()), pa.array(removed, pa.int64())]
        return pa.table([chunk["row"], pa.array(texts, pa.binary()), *counts], ["row", "text", "n_words", "n_removed"])

    return remove


def _cut(words: Words, gone: np.ndarray, begin: int, end: int) -> bytes:
    """The text from its first kept word on, without removed words and the blanks after them."""
    kept = np.flatnonzero(np.diff(np.concatenate([[True], gone[begin:end], [True]]))) + begin
    pieces = []
    for first, past in zip(kept[::2].tolist(), kept[1::2].tolist(), strict=True):
        # Blanks after the last kept word stay unless the text ends there.
        stop = int(words.first_byte[past]) if past < end else int(words.past_byte[past - 1])
        pieces.append(words.data[int(words.first_byte[first]) : stop])
    return b"".join(pieces).rstrip(b" \t\n\x0b\x0c\r")


def without_repeats(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """All rows of ``docs`` with repeated passages cut from ``text``, plus ``n_words`` and ``n_removed``.

    Earlier means a smaller ``doc_id``, or the same document and an earlier word;
    rows that share an id count in the order of their texts, those without one
    last.  Untouched texts stay as they are; a missing text has no words and
    becomes an empty one.  Counts in ``docs`` of the same names are replaced.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // (RANGE_CHUNKS * chunk_bytes)))
    others = [name for name in docs.columns if name not in ("text", "n_words", "n_removed")]
    chunks = docs.select(
        F.pmod(F.xxhash64(docs["doc_id"]), F.lit(max(1, -(-size // chunk_bytes)))).alias("chunk"),
        docs["doc_id"].cast("long").alias("doc_id"),
        text.alias("text"),
        F.struct(*(docs[name] for name in others)).alias("row"),
    )
    grouped = chunks.groupBy("chunk")
    blocks = grouped.applyInArrow(_ask_blocks(parts), _QUESTIONS).groupBy("part").applyInArrow(_answer, _ANSWERS)
    windows = grouped.cogroup(blocks.groupBy("chunk")).applyInArrow(_ask_windows(parts), _QUESTIONS)
    repeats = windows.groupBy("part").applyInArrow(_answer, _ANSWERS)
    answers = blocks.unionByName(repeats).groupBy("chunk")
    row_type = chunks.schema["row"].dataType.simpleString()
    schema = f"row {row_type}, text binary, n_words long, n_removed long"
    out = grouped.cogroup(answers).applyInArrow(_remove(parts), schema)
    columns = [F.col("text").cast("string").alias("text") if n == "text" else F.col(f"row.`{n}`") for n in docs.columns if n in others or n == "text"]
    return out.select(*columns, "n_words", "n_removed")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: words, removed words, and a digest of the kept words joined by single spaces."""
    kept = without_repeats(docs.select("doc_id", "text"))
    words = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
