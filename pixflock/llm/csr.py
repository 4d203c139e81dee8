"""A minimal compressed sparse row (CSR) integer matrix for token alignment."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pixflock.llm import arrays

_COLUMN_MASK = (1 << 32) - 1


class CsrMatrix(NamedTuple):
    """A CSR matrix. Row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``values`` and ``columns`` (ascending)."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_ranges(cls, bounds: np.ndarray) -> CsrMatrix:
        """Build the incidence matrix of consecutive ranges: row ``i`` has ones in ``bounds[i]:bounds[i + 1]``."""
        return cls(
            bounds,
            np.arange(bounds[-1]),
            np.ones(bounds[-1], np.int64),
            int(bounds[-1]),
        )

    @classmethod
    def of_entries(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        height: int,
        width: int,
    ) -> CsrMatrix:
        """Build a matrix from coordinate (COO) entries in any order, summing duplicates."""
        cells = rows << 32 | columns
        if (cells[1:] < cells[:-1]).any():
            order = cells.argsort(kind="stable")
            cells, values = cells[order], values[order]
        group_starts = np.flatnonzero(arrays.changes(cells))
        cells, values = cells[group_starts], arrays.sums(
            values, np.append(group_starts, len(cells))
        )
        return cls(
            arrays.counts_to_bounds(np.bincount(cells >> 32, minlength=height)),
            cells & _COLUMN_MASK,
            values,
            width,
        )

    @property
    def height(self) -> int:
        return len(self.bounds) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored value."""
        return arrays.bounds_to_group_ids(self.bounds)

    def transposed(self) -> CsrMatrix:
        order = self.columns.argsort(kind="stable")
        bounds = arrays.counts_to_bounds(
            np.bincount(self.columns, minlength=self.width)
        )
        return CsrMatrix(bounds, self.rows[order], self.values[order], self.height)

    def __matmul__(self, other: CsrMatrix) -> CsrMatrix:
        """Multiply row by row (Gustavson 1978): each value in column ``k`` scales row ``k`` of ``other``.

        All partial products are materialized at once, then summed by output cell.
        """
        lengths = np.diff(other.bounds)[self.columns]
        indices = arrays.ranges(other.bounds[self.columns], lengths)
        products = self.values.repeat(lengths) * other.values[indices]
        return CsrMatrix.of_entries(
            self.rows.repeat(lengths),
            other.columns[indices],
            products,
            self.height,
            other.width,
        )
