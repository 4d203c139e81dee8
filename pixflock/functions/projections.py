"""Locality-sensitive hashing by random projections (Charikar 2002), with buckets of bounded size.

A vector's hash code has one sign bit per hyperplane. Buckets are ranges of codes, split where the leading bits
change, so an oversized bucket is subdivided by additional hyperplanes (Bawa et al. 2005). The low-order bits of
a code are derived from the id, so even points that no hyperplane separates can be split across buckets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pixflock.functions import draws

PLANES, ID_BITS = 40, 22
_BIT_WEIGHTS = 1 << np.arange(PLANES + ID_BITS)[: ID_BITS - 1 : -1]


class LshTable(NamedTuple):
    """Hyperplanes through ``origin``, with ``borders`` that partition codes into regions of about ``buckets`` buckets."""

    number: int
    origin: np.ndarray
    normals: np.ndarray
    borders: np.ndarray = np.empty(0, np.int64)
    buckets: float = 1.0

    @classmethod
    def drawn(cls, table_index: int, origin: np.ndarray, seed: int) -> LshTable:
        """Create a table with random normals, orthogonal as far as the dimension allows to reduce bit redundancy."""
        rng = np.random.default_rng([seed, table_index])
        dim = len(origin)
        blocks = (
            rng.standard_normal((dim, min(dim, PLANES)))
            for _ in range(-(-PLANES // dim))
        )
        return cls(
            table_index,
            origin,
            np.hstack([np.linalg.qr(block)[0] for block in blocks])[:, :PLANES],
        )

    def codes(self, matrix: np.ndarray, ids: np.ndarray) -> np.ndarray:
        salt = draws.uniform(ids, "bucket", self.number) * 2**ID_BITS
        return (self._margins(matrix) > 0) @ _BIT_WEIGHTS | salt.astype(np.int64)

    def regions(self, codes: np.ndarray) -> np.ndarray:
        return self.borders.searchsorted(codes, "right")

    def probes(
        self, matrix: np.ndarray, codes: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and hash codes for multi-probe LSH (Lv et al. 2007).

        Each row probes up to ``count`` additional buckets by flipping the bits of its nearest hyperplanes.
        """
        flip_masks = _BIT_WEIGHTS[
            np.abs(self._margins(matrix)).argsort(axis=1, kind="stable")
        ]
        probe_codes = codes[:, None] ^ flip_masks
        base_regions = self.regions(codes)
        is_other_bucket = self.regions(probe_codes) != base_regions[:, None]
        if self.buckets > 1:
            region_widths = np.diff(self.borders, prepend=0, append=2 * _BIT_WEIGHTS[0])
            is_other_bucket |= (
                flip_masks >= region_widths[base_regions, None] / self.buckets
            )
        rows, columns = np.nonzero(
            is_other_bucket & (is_other_bucket.cumsum(axis=1) <= count)
        )
        return rows, probe_codes[rows, columns]

    def _margins(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.origin) @ self.normals


def compute_bucket_boundaries(codes: np.ndarray, capacity: int) -> np.ndarray:
    """Return boundaries that split sorted codes into buckets at the most significant bits possible.

    Each split bucket holds at most ``capacity`` codes and at least a third of that.
    """
    boundaries = []
    start = 0
    min_size = max(1, capacity // 3)
    changed_bits = codes[1:] ^ codes[:-1]
    while len(codes) - start > capacity:
        earliest_split = start + min_size
        start = (
            earliest_split
            + changed_bits[
                earliest_split - 1 : min(start + capacity, len(codes) - min_size)
            ].argmax()
        )
        shift = max(0, int(changed_bits[start - 1]).bit_length() - 1)
        boundaries.append(codes[start] >> shift << shift)
    return np.array(boundaries, np.int64)
