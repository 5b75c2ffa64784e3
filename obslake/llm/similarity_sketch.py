"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, FOCS 2017) and LSH banding of the sketches."""

import math

import numpy as np

from obslake.llm.ragged import Ragged, splitmix64

# Probability that two sets exactly at the similarity threshold share no band. It falls steeply above the threshold.
FALSE_NEGATIVE_RATE = 1e-6

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48
# When few elements remain, several passes are batched into one hash call.
_HASH_BATCH_SIZE = 1 << 15


def sketch(sets: Ragged, size: int) -> np.ndarray:
    """Compute a sketch of `size` bins per set. Two sets match in a bin with probability equal to their Jaccard index.

    Each pass hashes every element to a bin and a value, and a bin keeps the minimum value from the first pass to hit
    it. After `size` passes, all elements are assigned to each bin in turn, so every bin of a non-empty set is filled.
    A set is skipped once its sketch is full, which takes O(size log size + elements) hashes instead of the
    size x elements of standard MinHash.
    """
    sketches = np.full((len(sets), size), _EMPTY_BIN)
    elements = sets.values
    rows = sets.rows
    is_active = sets.lengths > 0
    completed_passes = 0
    while len(elements):
        num_passes = min(
            max(_HASH_BATCH_SIZE // len(elements), 1), 2 * size - completed_passes
        )
        pass_ids = np.arange(
            completed_passes, completed_passes + num_passes, dtype=np.uint64
        )[:, None]
        hashes = splitmix64(elements ^ splitmix64(pass_ids + 1))
        bins = (((hashes >> 32) * size) >> 32).view(np.int64)
        has_fixed_bin = pass_ids[:, 0] >= size
        bins[has_fixed_bin] = pass_ids[has_fixed_bin] - size
        values = (pass_ids << _VALUE_BITS) | (hashes & ((1 << _VALUE_BITS) - 1))
        np.minimum.at(
            sketches.reshape(-1), (rows * size + bins).ravel(), values.ravel()
        )

        completed_passes += num_passes
        is_active[is_active] = sketches[is_active].max(axis=1) == _EMPTY_BIN
        element_mask = is_active[rows]
        elements = elements[element_mask]
        rows = rows[element_mask]
    return sketches


def band_shape(threshold: float) -> tuple[int, int]:
    """Return the number of LSH bands and the bins per band for a Jaccard threshold, e.g. (46, 6) for 0.8."""
    threshold = min(threshold, 0.9)
    band_size = max(int(math.log(0.25, threshold)), 1)
    return (
        math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-(threshold**band_size))),
        band_size,
    )


def band_hashes(sets: Ragged, threshold: float) -> Ragged:
    """Return one hash per LSH band of each set's sketch. Empty sets produce no hashes."""
    num_bands, band_size = band_shape(threshold)
    hashes = (
        splitmix64(sketch(sets, num_bands * band_size))
        .reshape(len(sets), num_bands, band_size)
        .sum(axis=2)
    )
    is_nonempty = sets.lengths > 0
    return Ragged.from_lengths(hashes[is_nonempty].ravel(), num_bands * is_nonempty)
