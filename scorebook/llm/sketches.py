"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from scorebook.llm.blocks import (
    RaggedArray,
    hash_pairs,
    concat_ranges,
    mix64,
    combine_windows,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
# Hash bits per bin value. The pass index is stored in the higher bits so that earlier passes always compare lower.
_VALUE_BITS = 48


def build_shingle_sets(
    words: RaggedArray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> RaggedArray:
    """Return each text's sorted, distinct `width`-word shingles. Shorter texts yield one shingle, empty texts none."""
    lengths = np.where(words.lengths > 0, np.maximum(words.lengths, width), 0)
    padded = RaggedArray(np.zeros(lengths.sum(), words.values.dtype), lengths)
    padded.values[concat_ranges(padded.offsets[:-1], words.lengths)] = words.values + 1
    return combine_windows(padded, width, combine).tally()[0]


def compute_sketches(sets: RaggedArray, size: int, seed: int = 0) -> np.ndarray:
    """Compute a sketch with `size` bins for each set of 64-bit hashes, one row per set.

    Each of the first `size` passes hashes every element to a bin and a value. A bin keeps the
    minimum value from the earliest pass that fills it. If empty bins remain, up to `size` more passes
    each assign all elements to a single bin, which guarantees a full sketch for any non-empty set.
    A set is skipped once its sketch is full, after O(n + size log size) updates. Two sketches match in
    a bin with probability equal to their sets' Jaccard similarity, and the match count obeys Chernoff bounds.
    """
    sketches = np.full((len(sets.lengths), size), _EMPTY_BIN)
    flat_sketches = sketches.reshape(-1)
    salts = hash_pairs(
        mix64(np.arange(1, 2 * size + 1, dtype=np.uint64)), np.uint64(seed % 2**64)
    )
    active_rows = np.flatnonzero(sets.lengths)
    elements = sets.values
    row_offsets = sets.owners * size
    for pass_idx, salt in enumerate(salts):
        if not len(active_rows):
            break
        hashes = mix64(elements ^ salt)
        bins = (
            ((hashes >> np.uint64(32)).view(np.int64) * size) >> 32
            if pass_idx < size
            else pass_idx - size
        )
        values = (hashes & np.uint64((1 << _VALUE_BITS) - 1)) | np.uint64(
            pass_idx << _VALUE_BITS
        )
        np.minimum.at(flat_sketches, row_offsets + bins, values)
        has_empty_bins = sketches[active_rows].max(axis=1) == _EMPTY_BIN
        if not has_empty_bins.all():
            is_active = np.repeat(has_empty_bins, sets.lengths[active_rows])
            active_rows = active_rows[has_empty_bins]
            elements = elements[is_active]
            row_offsets = row_offsets[is_active]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into `n_bands` equal LSH bands and return one hash per band."""
    n_sketches, size = sketches.shape
    bin_hashes = hash_pairs(sketches, mix64(np.arange(size, dtype=np.uint64)))
    return (
        bin_hashes.reshape(n_sketches, n_bands, size // n_bands)
        .sum(axis=2)
        .view(np.int64)
    )
