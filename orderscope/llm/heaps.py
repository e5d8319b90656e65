"""Short lists of the best partners of many rows at once."""

from __future__ import annotations

import numpy as np

LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def first_of_each(row: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each row, highest first, equal ones by id."""
    order = np.lexsort((ids, ~scores, row))
    ordered = row[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


class Heaps:
    """The ``k`` best partners of every row of a score matrix that comes in tiles of columns."""

    def __init__(self, k: int):
        self.k, self.row, self.ids, self.scores = k, *(np.zeros(0, np.int64) for _ in range(3))

    def edges(self, rows: int) -> np.ndarray:
        """The score that a new partner of each row must reach: its ``k``-th best, or any if it has fewer."""
        out = np.full(rows, LOWEST)
        full = np.arange(self.k - 1, len(self.row))
        full = full[self.row[full] == self.row[full - self.k + 1]]
        out[self.row[full]] = self.scores[full]
        return out

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Merge a tile: its scores, which of them may rank, and the ids of its columns."""
        allowed = allowed & (scores >= self.edges(len(scores))[:, None])
        # Later tiles hold few scores that still count. Where many do, the tile's own best are found before they are sorted.
        if np.count_nonzero(allowed) > 4 * self.k * len(scores):
            edge = np.partition(np.where(allowed, scores, LOWEST), -self.k, axis=1)[:, -self.k]
            allowed &= scores >= edge[:, None]
        row, column = np.divmod(np.flatnonzero(allowed), scores.shape[1])
        parts = (self.row, row), (self.ids, ids[column]), (self.scores, scores[row, column])
        row, ids, scores = (np.concatenate(x) for x in parts)
        best = first_of_each(row, ids, scores, self.k)
        self.row, self.ids, self.scores = row[best], ids[best], scores[best]
