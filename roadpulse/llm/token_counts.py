"""Token counts of texts under a byte-level byte-pair vocabulary, without making token ids.

A text is split into pieces; each distinct piece is merged once per worker.  The
merge keeps its symbols in a linked list and its adjacent pairs in a heap: the
pair of lowest rank, leftmost first, is joined until no pair of the vocabulary is
left.  The count is the number of first symbols less the number of merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from roadpulse.llm.tables import small_batches, texts_as_bytes

#: How byte-level vocabularies cut a text before merging: contractions, words, numbers, signs, white space.
PIECES = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Distinct pieces whose counts a worker remembers at most.
REMEMBERED_PIECES = 1_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class PieceCounts(dict):
    """Number of tokens by piece, worked out when first asked for."""

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        self.first = [ids[letter] for letter in byte_letters()]
        self.ranks: dict[int, int] = {}  # by left id, then right id in the low 32 bits
        self.joined: list[int] = []
        for pair in spec["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left] << 32 | ids[right]] = len(self.joined)
            self.joined.append(ids[left + right])
        specials = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.specials = regex.compile("|".join(map(regex.escape, specials))) if specials else None
        self.pieces = regex.compile(PIECES)

    def __missing__(self, piece: str) -> int:
        count = self[piece] = self.merged_length(piece.encode())
        return count

    def merged_length(self, piece: bytes) -> int:
        """Symbols left after all merges of one piece."""
        symbols = [self.first[b] for b in piece]
        rank_of, joined, size = self.ranks.get, self.joined, len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        #: Rank of the pair that starts at each symbol, to tell outdated heap entries.
        ranks = [rank_of(a << 32 | b, -1) for a, b in pairwise(symbols)]
        ranks.append(-1)
        heap = [rank * size + i for i, rank in enumerate(ranks) if rank >= 0]
        heapify(heap)
        merges = 0
        while heap:
            rank, left = divmod(heappop(heap), size)
            if ranks[left] != rank:
                continue
            merges += 1
            right = after[left]
            symbol = symbols[left] = joined[rank]
            following = after[left] = after[right]
            ranks[right] = ranks[left] = -1
            if following < size:
                before[following] = left
                if (new := rank_of(symbol << 32 | symbols[following], -1)) >= 0:
                    ranks[left] = new
                    heappush(heap, new * size + left)
            previous = before[left]
            if previous >= 0:
                new = ranks[previous] = rank_of(symbols[previous] << 32 | symbol, -1)
                if new >= 0:
                    heappush(heap, new * size + previous)
        return size - merges

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string inside it is one token."""
        parts = self.specials.split(text) if self.specials else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pieces.findall(part))) for part in parts)


@lru_cache(maxsize=2)
def _counts(vocabulary: str) -> PieceCounts:
    return PieceCounts(vocabulary)


def token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``vocabulary_path`` names a byte-level vocabulary file (JSON) that the driver
    reads.  Missing and empty texts have no bytes and no tokens.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(vocabulary.value)
        for batch in small_batches(batches):
            texts = batch["text"].to_pylist()
            tokens = [counts.count(text.decode("utf-8", "replace")) for text in texts]
            if len(counts) > REMEMBERED_PIECES:
                counts.clear()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return texts_as_bytes(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
