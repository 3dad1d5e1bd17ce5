"""Packing documents into fixed-length token sequences, in order and with little padding.

Each task lays the tokens of its documents end to end and chooses where windows
are cut.  A cut may fall at the end of a document, of a sentence, or, inside very
long sentences, at spaced places; the last two cost a little.  The cheapest set
of cuts under padding plus these penalties is found by dynamic programming, where
a monotone queue holds the useful window starts.  What remains at a task's end is
split into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from roadpulse.llm.tables import small_batches, texts_as_bytes
from roadpulse.llm.token_counts import byte_letters

SEQUENCE_TOKENS = 2048
#: Id that closes each document.
END_ID = 1
#: What a cut costs, in tokens of padding: after a sentence, and inside one.
SENTENCE_CUT, INNER_CUT = 1, 6
#: Inside a longer stretch without a sentence end, places this far apart may be cut.
INNER_GAP = 32
#: Tokens that are laid out at a time.
BLOCK_TOKENS = 1_000_000

_PIECE_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_NAMES = [column.split()[0] for column in _SCHEMA.split(", ")]


class Encoder:
    """Token ids of a byte-level vocabulary whose ids follow its merge order."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if set(token) <= byte_of.keys()}
        specials = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
        for special in specials:
            ranks.pop(special.encode(), None)
        merged = [spec["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids do not follow its merge order")
        self.encoding = tiktoken.Encoding("corpus", pat_str=_PIECE_PATTERN, mergeable_ranks=ranks, special_tokens=specials)
        self.ends_sentence = np.zeros(max([*ranks.values(), *specials.values()]) + 1, bool)
        for token, i in ranks.items():
            self.ends_sentence[i] = token.rstrip(b" ")[-1:] in (b".", b"!", b"?", b"\n")

    def ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def cut_places(
    ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, gap: int = INNER_GAP
) -> tuple[np.ndarray, np.ndarray]:
    """Where windows may be cut, from 0 to the end, and what each cut costs."""
    cost = np.full(len(ids) + 1, -1, np.int64)
    cost[1:][ends_sentence[ids]] = SENTENCE_CUT
    cost[doc_ends] = 0
    cost[[0, -1]] = 0
    places = np.flatnonzero(cost >= 0)
    for k in np.flatnonzero(np.diff(places) > gap).tolist():
        inner = np.arange(places[k] + gap, places[k + 1], gap)
        cost[inner] = INNER_CUT
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def choose_cuts(places: list[int], costs: list[int], length: int, last: bool) -> list[int]:
    """Ends of the cheapest windows of at most ``length`` tokens.

    If ``last`` is false the cuts stop at the cheapest place within one window of
    the end.  Otherwise what follows the last full window is cut into powers of two.
    """
    total, came_from = [0] * len(places), [0] * len(places)
    starts: deque[int] = deque([0])
    for j in range(1, len(places)):
        here = places[j]
        while places[starts[0]] < here - length:
            starts.popleft()
        best = starts[0]
        came_from[j] = best
        value = total[j] = total[best] + places[best] + length - here + costs[j]
        value += here
        while starts and total[starts[-1]] + places[starts[-1]] >= value:
            starts.pop()
        starts.append(j)
    end = places[-1]
    near = [j for j in range(len(places) - 1, -1, -1) if end - places[j] <= length]
    if last:
        at = min(near, key=lambda j: total[j] + 2 * (end - places[j]).bit_count())
    else:
        at = min(near, key=lambda j: total[j])
    cuts = []
    j = at
    while j:
        cuts.append(places[j])
        j = came_from[j]
    cuts.reverse()
    if last:
        at = places[at]
        while at < end:
            at += 1 << ((end - at).bit_length() - 1)
            cuts.append(at)
    return cuts


class Packer:
    """Packs a stream of documents; rows are pieces (document, its part, its place in a sequence)."""

    def __init__(self, length: int, ends_sentence: np.ndarray, first_sequence: int) -> None:
        self.length, self.ends_sentence, self.sequence = length, ends_sentence, first_sequence
        self.parts: list[np.ndarray] = []
        self.docs: list[tuple[int | None, int, int]] = []  # id, tokens packed earlier, tokens in all
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.parts.append(ids)
        self.docs.append((doc_id, 0, len(ids)))
        self.tokens += len(ids)

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of the sequences that are settled; the rest waits for more documents."""
        if not self.tokens:
            return []
        ids = np.concatenate(self.parts)
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in self.parts])])
        places, costs = cut_places(ids, bounds, self.ends_sentence, min(INNER_GAP, -(-self.length // 8)))
        cuts = choose_cuts(places.tolist(), costs.tolist(), self.length, last)
        rows, doc, at = [], 0, 0
        for cut in cuts:
            begin = at
            while at < cut:
                while bounds[doc + 1] <= at:
                    doc += 1
                doc_id, earlier, doc_tokens = self.docs[doc]
                to = min(cut, int(bounds[doc + 1]))
                start = earlier + at - int(bounds[doc])
                rows.append((doc_id, start, to - at, doc_tokens, self.sequence, at - begin, ids[at:to].tobytes()))
                at = to
            self.sequence += 1
        while doc < len(self.docs) and bounds[doc + 1] <= at:
            doc += 1
        rest = self.docs[doc:]
        if rest:
            doc_id, earlier, doc_tokens = rest[0]
            rest[0] = (doc_id, earlier + at - int(bounds[doc]), doc_tokens)
        self.parts = [ids[max(at, int(a)) : int(b)] for a, b in zip(bounds[doc:-1], bounds[doc + 1 :], strict=True)]
        self.docs, self.tokens = rest, len(ids) - at
        return rows


def pack_documents(docs: DataFrame, vocabulary_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents cut and laid into sequences of at most ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` and ``length`` (the piece within its
    document's tokens), ``doc_tokens``, ``sequence_id``, ``offset`` (its place in
    the sequence) and ``ids`` (little-endian unsigned 32-bit token ids).  A missing
    or empty text is its closing id alone.  Documents keep the order in which they
    are stored; rows that repeat a ``doc_id`` are packed like any other.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        packer = Packer(length, encoder.ends_sentence, TaskContext.get().partitionId() << 40)
        end = np.array([END_ID], "<u4")

        def pieces(last: bool) -> Iterator[pa.RecordBatch]:
            rows = packer.pack(last)
            for k in range(0, len(rows), 10_000):
                columns = zip(*rows[k : k + 10_000], strict=True)
                kinds = [pa.int64()] * 6 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], _NAMES)

        for batch in small_batches(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = encoder.ids(text.decode("utf-8", "replace"))
                packer.add(doc_id, np.concatenate([ids.astype("<u4", copy=False), end]))
                if packer.tokens >= BLOCK_TOKENS:
                    yield from pieces(last=False)
        yield from pieces(last=True)

    return texts_as_bytes(docs).mapInArrow(pack, _SCHEMA)
