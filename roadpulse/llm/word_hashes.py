"""64-bit hashes of all words, and of all runs of consecutive words, of many texts at once.

Both are polynomial hashes modulo 2**64 over random 64-bit values, taken as
differences of running sums, so the cost is a few array passes whatever the length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Bytes of text that are hashed in one go.
SLICE_BYTES = 1 << 18

_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES[[b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)]]
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
#: For a second hash of the same words, where 64 bits leave too many chance matches.
SECOND_BASE = 0xA0761D6478BD642F


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""

    def powers(of: int) -> np.ndarray:
        steps = np.full(size, of, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return powers(base), powers(pow(base, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Each value spread over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _run_sums(values: np.ndarray, base: int, first: np.ndarray, past: np.ndarray) -> np.ndarray:
    power, inverse = _powers(base, 1 << len(values).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return (sums[past] - sums[first]) * inverse[first]


@dataclass
class Words:
    """Words of several texts in order: hashes, byte ranges in ``data``, and where each text's words begin and end."""

    data: bytes
    hashes: np.ndarray
    first_byte: np.ndarray
    past_byte: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``size`` words within one text, and the hashes of the runs."""
        room = np.repeat(self.ends, self.ends - self.begins)
        first = np.flatnonzero(np.arange(len(self.hashes)) + size <= room)
        return first, self.runs(first, first + size)

    def runs(self, first: np.ndarray, past: np.ndarray, base: int = _WORD_BASE) -> np.ndarray:
        """Hashes of the words from ``first`` up to ``past``, element by element."""
        if not len(first):
            return np.zeros(0, np.uint64)
        return mixed(_run_sums(self.hashes, base, first, past) + (past - first).astype(np.uint64))


def hashed_words(texts: list[bytes], lower: bool = False) -> Words:
    """Words are what stands between blanks: space, tab, line feed, vertical tab, form feed, carriage return."""
    data = b" ".join([*texts, b""])
    table = _LOWER_VALUES if lower else _BYTE_VALUES
    codes = np.frombuffer(data, np.uint8)
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    hashes, firsts, pasts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while at < len(codes):
        # Whole texts up to SLICE_BYTES, or one longer text, so that the working arrays stay small.
        until = int(text_ends[max(np.searchsorted(text_ends, at + SLICE_BYTES, "right") - 1, np.searchsorted(text_ends, at, "right"))])
        part = codes[at:until]
        blank = np.concatenate([[True], _BLANK[part]])
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        first, past = edges[::2], edges[1::2]
        if len(first):
            hashes.append(mixed(_run_sums(table[part], _BYTE_BASE, first, past)))
            firsts.append(first + at)
            pasts.append(past + at)
        at = until
    first = np.concatenate(firsts)
    ends = np.searchsorted(first, text_ends)
    begins = np.concatenate([[0], ends])[: len(texts)]
    return Words(data, np.concatenate(hashes), first, np.concatenate(pasts), begins, ends)
