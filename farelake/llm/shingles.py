"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures.

The probability Jaccard similarity (Moulton and Jiang, 2018) of weights *x* and *y* is the sum, over
the shared elements *i*, of ``1 / sum(max(x[j] / x[i], y[j] / y[i]) for all j)``. If no shingle
repeats, it reduces to the standard Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from farelake.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    hash_strings,
    concat_ranges,
    mix64,
)

# Target number of arrivals per step. When few shingles remain active, each draws several at once.
_ARRIVALS_PER_STEP = 32_768


@dataclass(frozen=True)
class ShingleBags:
    """The sorted ``hashes`` and the ``counts`` of the distinct shingles of each text in a batch."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleBags:
        """Build shingles of ``width`` lowercase words. A shorter text yields a single shingle."""
        word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        words = word_lists.flatten().dictionary_encode()
        word_hashes = hash_strings(pc.utf8_lower(words.dictionary))[
            words.indices.to_numpy()
        ]
        lengths = word_lists.value_lengths().to_numpy()

        # Zero-pad each text so that short texts still fill one shingle.
        starts = sizes_to_offsets(lengths + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = word_hashes
        window_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            window_hashes = (
                window_hashes * GOLDEN_GAMMA
                + padded[shift : shift + len(window_hashes)]
            )

        sizes = np.maximum(lengths - width + 1, 1)
        shingles = mix64(window_hashes[concat_ranges(starts[:-1], sizes)])
        offsets = sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_group_start = np.ones(len(shingles) + 1, bool)
        is_group_start[1:-1] = shingles[1:] != shingles[:-1]
        is_group_start[offsets] = True
        group_starts = np.flatnonzero(is_group_start)
        return cls(
            shingles[group_starts[:-1]],
            np.diff(group_starts),
            np.searchsorted(group_starts, offsets),
        )

    def sizes(self) -> np.ndarray:
        """Return the number of distinct shingles in each text."""
        return np.diff(self.bounds)

    def weights(self) -> np.ndarray:
        """Return the total number of shingles in each text, including duplicates."""
        return np.add.reduceat(self.counts, self.bounds[:-1])

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each text's shingles and their counts."""
        weighted = self.hashes + mix64(self.counts.astype(np.uint64))
        return [
            xxhash.xxh3_128_digest(part)
            for part in np.split(weighted, self.bounds[1:-1])
        ]

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute one ProbMinHash (Ertl, 2020) signature row per text.

        Two signatures match in a register with probability equal to the texts' similarity. Each
        shingle is a Poisson process whose rate is its count. Every arrival goes to a random
        register, which keeps the earliest shingle. A shingle stops once its arrival time passes
        the maximum over its text's registers.
        """
        n_texts = len(self.bounds) - 1
        min_times = np.full(n_texts * n_registers, np.inf)
        register_hashes = np.zeros(n_texts * n_registers, np.uint64)
        text_indices = np.repeat(np.arange(n_texts), self.sizes())
        hashes = self.hashes
        rates = self.counts
        last_times = np.zeros(len(text_indices))
        n_draws = 0
        while len(text_indices):
            step_size = min(
                max(_ARRIVALS_PER_STEP // len(text_indices), 1), n_registers
            )
            counters = np.arange(n_draws + 1, n_draws + step_size + 1, dtype=np.uint64)[
                :, None
            ]
            bits = (mix64(hashes + counters * GOLDEN_GAMMA) >> 1).view(np.int64)
            wait_times = -np.log(((bits >> 24) + 0.5) / 2**39) / rates
            times = last_times + (
                np.cumsum(wait_times, axis=0) if step_size > 1 else wait_times
            )
            register_indices = text_indices * n_registers + (
                (bits & (2**24 - 1)) * n_registers >> 24
            )
            np.minimum.at(min_times, register_indices.ravel(), times.ravel())
            min_indices = np.flatnonzero(min_times[register_indices] == times)
            register_hashes[register_indices.ravel()[min_indices]] = hashes[
                min_indices % len(hashes)
            ]

            stop_times = min_times.reshape(n_texts, n_registers).max(axis=1)
            active = np.flatnonzero(times[-1] < stop_times[text_indices])
            text_indices = text_indices[active]
            hashes = hashes[active]
            rates = rates[active]
            last_times = times[-1][active]
            n_draws = n_draws + step_size
        return register_hashes.reshape(n_texts, n_registers)

    def similarities(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Compute the exact probability Jaccard similarity of the query text to each candidate."""
        query_slice = slice(self.bounds[query], self.bounds[query + 1])
        sizes = self.bounds[candidates + 1] - self.bounds[candidates]
        candidate_positions = concat_ranges(self.bounds[candidates], sizes)
        pair_indices = np.repeat(np.arange(len(candidates)), sizes)
        query_positions = query_slice.start + np.searchsorted(
            self.hashes[query_slice][:-1], self.hashes[candidate_positions]
        )
        is_shared = self.hashes[query_positions] == self.hashes[candidate_positions]
        unshared_weights = np.bincount(
            pair_indices, self.counts[candidate_positions] * ~is_shared, len(candidates)
        )

        pair_indices = pair_indices[is_shared]
        x = self.counts[query_positions[is_shared]]
        y = self.counts[candidate_positions[is_shared]]
        # Once sorted by x / y, the maximum is y[j] / y[i] for j < i and x[j] / x[i] for j >= i.
        order = np.lexsort((x / y, pair_indices))
        x, y = x[order], y[order]
        pair_starts = sizes_to_offsets(
            np.bincount(pair_indices, minlength=len(candidates))
        )[pair_indices]
        x_sums = sizes_to_offsets(x)
        y_sums = sizes_to_offsets(y)
        x_suffix = self.counts[query_slice].sum() - (x_sums[:-1] - x_sums[pair_starts])
        y_prefix = unshared_weights[pair_indices] + y_sums[:-1] - y_sums[pair_starts]
        return np.bincount(
            pair_indices, 1 / (x_suffix / x + y_prefix / y), len(candidates)
        )
