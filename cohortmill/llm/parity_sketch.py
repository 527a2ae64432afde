"""Shingle sets and their XOR parity sketches, in which shared shingles cancel out.

A sketch is an array of blocks, and each shingle is XORed into the block selected by its hash. Two
sketches can differ only where one set has a shingle that the other lacks. Their Hamming distance is
therefore a lower bound on the size of the symmetric difference, for both 64-bit and 1-bit blocks.
"""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortmill.llm.batches import (
    hash_strings,
    splitmix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    split_words,
)

BAND_MASK = 63
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Sets of sorted 64-bit hashes. Set ``i`` is ``hashes[offsets[i] : offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def overlap(self, a: int, b: int) -> int:
        """Return the intersection size of the sets at indices ``a`` and ``b``."""
        first, second = (
            self.hashes[self.offsets[i] : self.offsets[i + 1]] for i in (a, b)
        )
        return np.count_nonzero(
            first.take(np.searchsorted(first, second), mode="clip") == second
        )

    def bit_sketches(self) -> np.ndarray:
        """Build one row of 64-bit words per set, in which each shingle flips one bit."""
        n_words = len(self.hashes) // len(self.sizes) // 8 + 1
        bit_idx = self.hashes % np.uint64(64 * n_words)
        sketches = np.zeros(len(self.sizes) * n_words, np.uint64)
        word_idx = offsets_to_parent_indices(self.offsets) * n_words + (
            bit_idx >> np.uint64(6)
        ).view(np.int64)
        np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (bit_idx & np.uint64(63)))
        return sketches.reshape(-1, n_words)


class Sketches(NamedTuple):
    """Sketch ``i`` belongs to set ``owner[i]`` and holds ``blocks[offsets[i] : offsets[i + 1]]``.

    Each block is stored as a hash of its position and value, with the band in the lowest bits. A
    similar set shares at least one block, even after dropping the last ``spare[i]`` blocks under
    any global ordering (prefix filtering).
    """

    owner: np.ndarray
    band: np.ndarray
    spare: np.ndarray
    blocks: np.ndarray
    offsets: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's distinct ``width``-word shingles. Shorter non-empty texts yield one."""
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded[concat_ranges(starts, word_counts)] = hash_strings(words.distinct)[
        words.codes
    ]
    window_hashes = padded[:-width].copy()
    for shift in range(1, width):
        window_hashes ^= window_hashes >> np.uint64(29)
        window_hashes *= _HASH_FACTOR
        window_hashes += padded[shift : shift - width]
    sizes = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    hashes = splitmix64(window_hashes[concat_ranges(starts, sizes)])
    offsets = sizes_to_offsets(sizes)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return ShingleSets(hashes[is_first[:-1]], sizes_to_offsets(is_first)[offsets])


def max_symmetric_difference(
    size_a: np.ndarray, size_b: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the largest symmetric difference that meets the Jaccard threshold at these sizes."""
    ratio = (1 - threshold) / (1 + threshold)
    return (size_a + size_b) * ratio.numerator // ratio.denominator


def sketch_by_band(sets: ShingleSets, threshold: Fraction) -> Sketches:
    """Sketch each non-empty set with 64-bit blocks, in every band needed to match similar sets.

    Band ``b`` covers sizes in ``(2 ** (b - 1), 2 ** b]``. Two sets are compared in the band of the
    smaller one, so each set is also sketched for the lower bands that may contain a match. If two
    sets differ in at most ``d`` shingles, any ``d + 1`` blocks of one include a matching block.
    Empty blocks also match in unrelated sets, so they are included only to pad to that number.
    """
    non_empty = np.flatnonzero(sets.sizes)
    sizes = sets.sizes[non_empty]
    min_band = _size_band(-(-sizes * threshold.numerator // threshold.denominator))
    n_bands = _size_band(sizes) - min_band + 1
    set_idx = np.repeat(non_empty, n_bands)
    set_sizes = np.repeat(sizes, n_bands)
    bands = concat_ranges(min_band, n_bands)

    def get_max_match_size(size: np.ndarray) -> np.ndarray:
        return size * threshold.denominator // threshold.numerator

    band_max = 1 << bands
    max_match_size = np.where(
        set_sizes > band_max, band_max, get_max_match_size(set_sizes)
    )
    n_required = max_symmetric_difference(set_sizes, max_match_size, threshold) + 1
    n_blocks = (
        max_symmetric_difference(band_max, get_max_match_size(band_max), threshold)
        * 3
        // 2
        + 64
    )

    # Blocks range-partition the hash space, so each one is a contiguous run of a sorted set.
    hashes = sets.hashes[concat_ranges(sets.offsets[set_idx], set_sizes)]
    bounds = sizes_to_offsets(n_blocks)
    block_idx = (hashes >> np.uint64(33)).view(np.int64) * np.repeat(
        n_blocks, set_sizes
    ) >> 31
    block_idx += np.repeat(bounds[:-1], set_sizes)
    runs = run_offsets(block_idx)
    prefix_xor = np.concatenate(
        [np.zeros(1, np.uint64), np.bitwise_xor.accumulate(hashes)]
    )[runs]
    block_idx, values = block_idx[runs[:-1]], prefix_xor[1:] ^ prefix_xor[:-1]

    offsets = np.searchsorted(block_idx, bounds)
    n_missing = n_required - np.diff(offsets)
    if len(to_pad := np.flatnonzero(n_missing > 0)):
        all_and_used = (
            (range(bounds[i], bounds[i + 1]), block_idx[offsets[i] : offsets[i + 1]])
            for i in to_pad
        )
        empty_idx = np.concatenate(
            [
                np.setdiff1d(*pair)[:n]
                for pair, n in zip(all_and_used, n_missing[to_pad])
            ]
        )
        insert_at = np.searchsorted(block_idx, empty_idx)
        block_idx, values = np.insert(block_idx, insert_at, empty_idx), np.insert(
            values, insert_at, 0
        )
        offsets = np.searchsorted(block_idx, bounds)
    n_stored = np.diff(offsets)
    values += (block_idx - np.repeat(bounds[:-1], n_stored) + 1).view(
        np.uint64
    ) * _HASH_FACTOR
    blocks = values.view(np.int64) & ~BAND_MASK | np.repeat(bands, n_stored)
    return Sketches(set_idx, bands, n_stored - n_required, blocks, offsets)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << np.arange(40), sizes)
