"""A binary fuse filter (Graf and Lemire, 2022) for a static set of 64-bit keys, at 18 bits per key.

Each key maps to one cell in each of three consecutive segments, and its fingerprint equals the XOR
of those cells. There are no false negatives, and the false positive rate is 1 in 65,536.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from farelake.llm.arrays import mix64

_CELL = np.dtype("<u2")
_ARITY = 3


@dataclass(frozen=True)
class FuseFilter:
    """A membership filter with a hash ``seed`` and ``cells`` in segments of ``segment_length``."""

    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from unsigned keys. Duplicate keys are allowed."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Sizing formulas from the paper for a 3-wise filter.
        segment_length = 2 ** min(math.floor(math.log(size, 3.33) + 2.25), 18)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(math.ceil(capacity / segment_length), _ARITY)
        for seed in count():
            fuse_filter = cls(
                seed, segment_length, np.zeros(num_segments * segment_length, _CELL)
            )
            if fuse_filter._fill(keys):
                return fuse_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        """Deserialize a filter written by :meth:`to_bytes`."""
        seed, segment_length = np.frombuffer(data, "<u4", 2).tolist()
        return cls(seed, segment_length, np.frombuffer(data, _CELL, offset=8))

    def to_bytes(self) -> bytes:
        """Serialize the seed, segment length and cells in little-endian byte order."""
        return (
            np.array([self.seed, self.segment_length], "<u4").tobytes()
            + self.cells.tobytes()
        )

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        cell_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' cell indices (one row per hash function) and their fingerprints."""
        key_hash = mix64(keys + np.uint64(self.seed))
        offset_hash = mix64(key_hash)
        segment = (key_hash >> 16) % (
            len(self.cells) // self.segment_length - _ARITY + 1
        )
        cell_indices = [
            (segment + i) * self.segment_length
            + (offset_hash >> 20 * i) % self.segment_length
            for i in range(_ARITY)
        ]
        return np.array(cell_indices, np.intp), key_hash.astype(_CELL)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells, then assign those cells in reverse order.

        Returns False if some keys cannot be peeled with this seed.
        """
        cell_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        # Once a cell has a single key left, its sum of key indices is that key's index.
        key_index_sums = np.zeros(len(self.cells), np.intp)
        np.add.at(
            key_index_sums, cell_indices.ravel(), np.tile(np.arange(len(keys)), _ARITY)
        )

        peel_rounds = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            peel_rounds.append((peeled, singletons[first_indices]))
            affected_cells = cell_indices[:, peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, _ARITY))
            singletons = affected_cells[key_counts[affected_cells] == 1]
        if key_counts.any():
            return False

        for peeled, assigned_cells in reversed(peel_rounds):
            other_cells_xor = np.bitwise_xor.reduce(self.cells[cell_indices[:, peeled]])
            self.cells[assigned_cells] = fingerprints[peeled] ^ other_cells_xor
        return True
