"""NumPy helpers for ragged arrays, stored as contiguous segments of one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The multiplier and shift of the SplitMix64 finaliser's first step.
_MIX_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SHIFT = np.uint64(30)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values across the sorted key arrays."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def run_lengths(starts: np.ndarray, total_length: int) -> np.ndarray:
    """Return the length of each run, given the start indices and the total array length."""
    return np.diff(starts, append=total_length)


def invert_permutation(permutation: np.ndarray) -> np.ndarray:
    """Return the inverse permutation, which maps each item to its position."""
    inverse = np.empty(len(permutation), np.int64)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stably sorted non-negative 64-bit keys and their argsort. May overwrite ``keys``."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Packing the index into each key's low bits and sorting is several times faster than argsort.
    order = np.arange(len(keys))
    keys <<= index_bits
    keys |= order
    keys.sort()
    np.bitwise_and(keys, (1 << index_bits) - 1, out=order)
    keys >>= index_bits
    return keys, order


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and each key's index into them. May overwrite ``keys``."""
    keys, order = sort_with_indices(keys)
    is_run_start = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_run_start[1:])
    unique_keys = keys.compress(is_run_start)
    codes = keys
    is_run_start[:1] = False
    codes[order] = is_run_start.cumsum(dtype=np.min_scalar_type(len(keys)))
    return unique_keys, codes


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``budget``. An oversized item gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective (collision-free) bit mixer to unsigned 64-bit values."""
    mixed = (values ^ (values >> _MIX_SHIFT)) * _MIX_FACTOR
    return (mixed ^ (mixed >> _MIX_SHIFT)) * _MIX_FACTOR


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
