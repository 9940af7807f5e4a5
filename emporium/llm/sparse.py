"""Sparse matrices in compressed rows, and their product."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Rows:
    """A sparse matrix: row ``i`` has ``value[k]`` in column ``column[k]``, for ``k`` from ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    column: np.ndarray
    value: np.ndarray
    width: int

    @classmethod
    def of(cls, first: np.ndarray, column: np.ndarray, width: int) -> Rows:
        """An incidence matrix: ones at the given columns."""
        return cls(first, column, np.ones(len(column), np.int64), width)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.first) - 1), self.sizes)

    def __matmul__(self, other: Rows) -> Rows:
        """Gustavson's product: each row is the sum of the other matrix's rows that its entries name.

        These rows are laid out one after the other, and equal columns of a row are added up.
        """
        n = other.sizes[self.column]
        ends = np.cumsum(n)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(other.first[self.column] - ends + n, n)
        key = np.repeat(self.row * other.width, n) + other.column[at]
        value = np.repeat(self.value, n) * other.value[at]
        if (key[1:] < key[:-1]).any():
            by = np.argsort(key, kind="stable")
            key, value = key[by], value[by]
        new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
        total = np.add.reduceat(value, new) if len(new) else value
        row, column = np.divmod(key[new], max(other.width, 1))
        return Rows(np.searchsorted(row, np.arange(len(self.first))), column, total, other.width)


def in_rows(row: np.ndarray, column: np.ndarray, height: int, width: int) -> Rows:
    """The matrix that counts how often each pair of a row and a column is given."""
    key, n = np.unique(row * width + column, return_counts=True)
    row, column = np.divmod(key, max(width, 1))
    return Rows(np.searchsorted(row, np.arange(height + 1)), column, n, width)
