"""Numbers attached to words, worked out once per distinct word and worker."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

#: Distinct words that a worker remembers at most between batches.
REMEMBERED_WORDS = 1_000_000


class WordValues(dict):
    """Rows of numbers by word; ``compute`` gets the new words of a batch at once."""

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], remembered: int = REMEMBERED_WORDS) -> None:
        super().__init__()
        self.compute, self.remembered = compute, remembered
        self.new: list[bytes] = []
        self.rows: np.ndarray | None = None

    def __missing__(self, word: bytes) -> int:
        at = self[word] = len(self)
        self.new.append(word)
        return at

    def of(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """For each word of all texts, in order, its number among the distinct words and its row."""
        if len(self) > self.remembered:
            self.clear()
            self.rows = None
        known = 0 if self.rows is None else len(self.rows)
        size = sum(map(len, texts))
        at = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, size)
        if self.new or self.rows is None:
            values = self.compute(self.new)
            self.new = []
            total = known + len(values)
            rows = self._room if known and total <= len(self._room) else np.empty((2 * total + 1024, values.shape[1]), np.float32)
            if known and rows is not self._room:
                rows[:known] = self.rows
            rows[known:total] = values
            self._room, self.rows = rows, rows[:total]
        return at, self.rows[at]


def sums_by_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Column sums of the rows of each text, given how many rows each has."""
    totals = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=np.float64)])
    ends = np.cumsum(lengths)
    return totals[ends] - totals[ends - lengths]
