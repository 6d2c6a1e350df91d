"""NumPy routines for the Jaccard join: shingle sets, inverted index probing and overlap computation.

Index-level and answer-level skipping follow Wang, Qin, Lin, Zhang and Chang, "Leveraging Set
Relations in Exact Set Similarity Join" (VLDB 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from careflow.llm.arrays import (
    lengths_to_offsets,
    slice_by_budget,
    lengths_to_segment_ids,
    concat_ranges,
    run_lengths,
    run_starts,
)
from careflow.llm.words import hash_shingles, split_words

# Width of a shingle hash. The shingle's frequency level (log2 of its frequency) is stored in the
# higher bits, so sorting a set puts its rarest shingles first.
HASH_BITS = 58
HASH_MASK = (1 << HASH_BITS) - 1

# A posting list entry; `remaining` is the length of the set's suffix starting at this shingle.
ENTRY_DTYPE = np.dtype(
    [("shingle", "<i8"), ("family", "<i8"), ("size", "<i4"), ("remaining", "<i4")]
)

_PAIRS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold and its derived filter bounds, computed in exact integer arithmetic."""

    threshold: Fraction

    def overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets of the given sizes to meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-numerator * (size + other_size) // (numerator + denominator))

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set needs to match another set of any size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-numerator * size // denominator)

    @staticmethod
    def witnesses(overlap: np.ndarray) -> np.ndarray:
        """Return the number of index matches a candidate pair needs, to prune chance matches."""
        return np.minimum(overlap, 2 + overlap // 32)

    @classmethod
    def least_remaining(cls, overlap: np.ndarray) -> np.ndarray:
        """Return the positional filter bound: both sets' minimum suffix length at a prefix match."""
        return overlap - cls.witnesses(overlap) + 1


class ShingleFrequencyLevels:
    """Approximate log-frequencies of common shingles. Errors affect performance, not correctness."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray) -> None:
        self._mask = (1 << (32 * len(shingles)).bit_length()) - 1
        self._table = np.zeros(self._mask + 1, np.uint8)
        levels = np.minimum(np.log2(counts), 31).astype(np.uint8)
        np.maximum.at(self._table, shingles & self._mask, levels)

    def rank(self, shingles: np.ndarray) -> np.ndarray:
        """Return the shingle hashes with their frequency levels packed into the high bits."""
        return (
            self._table.take(shingles & self._mask).astype(np.int64) << HASH_BITS
            | shingles
        )


@dataclass(frozen=True)
class ShingleSets:
    """Sorted shingle sets, concatenated into one flat array."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, width: int, levels: ShingleFrequencyLevels | None = None
    ) -> ShingleSets:
        """Build the set of distinct ``width``-word shingles for each text."""
        hashes, counts = hash_shingles(split_words(texts), width)
        shingles = (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
        multisets = cls(levels.rank(shingles) if levels else shingles, counts)
        for multiset in multisets:
            multiset.sort()
        offsets = lengths_to_offsets(counts)
        is_first = np.ones(offsets[-1] + 1, bool)
        is_first[1:-1] = multisets.shingles[1:] != multisets.shingles[:-1]
        is_first[offsets] = True
        duplicate_counts = np.diff(np.searchsorted(np.flatnonzero(~is_first), offsets))
        return cls(multisets.shingles[is_first[:-1]], counts - duplicate_counts)

    def __iter__(self) -> Iterator[np.ndarray]:
        offsets = lengths_to_offsets(self.sizes).tolist()
        return (self.shingles[start:stop] for start, stop in zip(offsets, offsets[1:]))

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each set."""
        return [xxhash.xxh3_128_digest(shingle_set) for shingle_set in self]

    def families(self, similarity: JaccardThreshold) -> np.ndarray:
        """Return each set's family, an LSH key that highly similar sets very likely share.

        The key combines a size bucket with a MinHash. The MinHash only covers shingles about as
        frequent as the last prefix shingle for matching a set of equal size, which leaves out the
        rarer shingles introduced by a near-duplicate's edits. Empty sets get key 0.
        """
        sizes = self.sizes[self.sizes > 0]
        offsets = lengths_to_offsets(sizes)
        levels = (self.shingles >> HASH_BITS).astype(np.int8)
        last_prefix_idx = offsets[1:] - similarity.least_remaining(
            similarity.overlap(sizes, sizes)
        )
        has_similar_level = abs(levels - levels[last_prefix_idx].repeat(sizes)) <= 1
        hashes = np.where(has_similar_level, self.shingles & HASH_MASK, HASH_MASK)
        size_buckets = np.log2(sizes).astype(np.int64) << HASH_BITS
        keys = np.zeros(len(self.sizes), np.int64)
        keys[self.sizes > 0] = size_buckets | np.minimum.reduceat(hashes, offsets[:-1])
        return keys

    def commonness(self) -> np.ndarray:
        """Return each set's mean frequency level; among near-duplicates, the original's is highest."""
        level_sums = np.diff(
            lengths_to_offsets(self.shingles >> HASH_BITS)[
                lengths_to_offsets(self.sizes)
            ]
        )
        return level_sums / np.maximum(self.sizes, 1)

    def prefix_entries(self, similarity: JaccardThreshold) -> np.ndarray:
        """Return an index entry for each shingle in each set's prefix, for prefix filtering."""
        min_remaining = similarity.least_remaining(similarity.least_overlap(self.sizes))
        prefix_lengths = self.sizes - min_remaining + 1
        offsets = lengths_to_offsets(self.sizes)
        positions = concat_ranges(offsets[:-1], prefix_lengths)
        set_idx = lengths_to_segment_ids(prefix_lengths)
        entries = np.empty(len(positions), ENTRY_DTYPE)
        entries["shingle"] = self.shingles[positions]
        entries["family"] = self.families(similarity)[set_idx]
        entries["size"] = self.sizes[set_idx]
        entries["remaining"] = offsets[set_idx + 1] - positions
        return entries


def merge_entries(entries: np.ndarray) -> np.ndarray:
    """Merge entries by (shingle, family); a merged entry passes the filters if any input does."""
    entries = entries[np.lexsort((entries["family"], entries["shingle"]))]
    starts = run_starts(entries["shingle"], entries["family"])
    merged = entries[starts]
    merged["size"] = np.minimum.reduceat(entries["size"], starts)
    merged["remaining"] = np.maximum.reduceat(entries["remaining"], starts)
    return merged


def _shared(entries: np.ndarray) -> np.ndarray:
    """Keep only the entries of posting lists with more than one entry."""
    order = np.argsort(np.ascontiguousarray(entries["shingle"]))
    lengths = run_lengths(run_starts(entries["shingle"][order]), len(entries))
    return entries[order[np.repeat(lengths > 1, lengths)]]


def generate_candidate_pairs(
    entries: np.ndarray, similarity: JaccardThreshold
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of family pairs that co-occur in posting lists.

    Each batch holds both family keys, the match counts and the required match counts.

    Posting lists are split into blocks by set size, each sorted by position. An entry probes every
    block up to and including its own. It skips a whole block if it fails the positional filter for
    that size, and otherwise stops at the first entry in the block that fails the filter.
    """
    entries = _shared(merge_entries(_shared(entries)))
    entries = entries[
        np.lexsort((-entries["remaining"], entries["size"], entries["shingle"]))
    ]
    shingles, families, sizes, remaining = (
        entries[name].astype(np.int64) for name in ENTRY_DTYPE.names
    )
    block_starts = run_starts(shingles, sizes)
    list_starts = run_starts(shingles)
    block_ids = lengths_to_segment_ids(run_lengths(block_starts, len(entries)))
    first_blocks = block_ids[list_starts].repeat(run_lengths(list_starts, len(entries)))
    sort_keys = (block_ids << 32) - remaining
    probe_counts = block_ids - first_blocks + 1

    for entry_slice in slice_by_budget(probe_counts, _PAIRS_PER_BATCH):
        probes = lengths_to_segment_ids(probe_counts[entry_slice]) + entry_slice.start
        blocks = concat_ranges(first_blocks[entry_slice], probe_counts[entry_slice])
        min_overlaps = similarity.overlap(sizes[probes], sizes[block_starts[blocks]])
        min_remaining = similarity.least_remaining(min_overlaps)
        passes_filter = remaining[probes] >= min_remaining
        probes = probes[passes_filter]
        blocks = blocks[passes_filter]
        min_remaining = min_remaining[passes_filter]
        stops = np.minimum(
            np.searchsorted(sort_keys, (blocks << 32) - min_remaining, "right"), probes
        )
        pair_counts = stops - block_starts[blocks]
        for probe_slice in slice_by_budget(pair_counts, _PAIRS_PER_BATCH):
            left = probes[probe_slice].repeat(pair_counts[probe_slice])
            right = concat_ranges(
                block_starts[blocks[probe_slice]], pair_counts[probe_slice]
            )
            min_matches = similarity.witnesses(
                similarity.overlap(sizes[left], sizes[right])
            )
            yield _count_pair_matches(families[left], families[right], min_matches)


def _count_pair_matches(
    left: np.ndarray, right: np.ndarray, min_matches: np.ndarray
) -> tuple[np.ndarray, ...]:
    low = np.minimum(left, right)
    high = np.maximum(left, right)
    order = np.lexsort((high, low))
    starts = run_starts(low[order], high[order])
    first_idx = order[starts]
    match_counts = run_lengths(starts, len(order))
    return (
        low[first_idx],
        high[first_idx],
        match_counts,
        np.minimum.reduceat(min_matches[order], starts),
    )


def compute_overlap_matrix(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact intersection size of every ``left`` set with every ``right`` set.

    ``left`` and ``right`` are indices into ``sets``, and the left sets are expected to be similar
    to each other. Only the most representative left set, the base, is compared in full. All other
    overlaps are derived from the base's using each set's symmetric difference with the base:
    ``|L & R| = |B & L| + |B & R| - |B| + |(B ^ L) & (B ^ R)|``.
    """
    unique_shingles, shingle_ids, frequency = np.unique(
        sets.shingles, return_inverse=True, return_counts=True
    )
    set_idx = lengths_to_segment_ids(sets.sizes)
    centrality = np.bincount(set_idx, 2 * frequency[shingle_ids] - len(sets.sizes))
    base = shingle_ids[set_idx == left[centrality[left].argmax()]]
    base_positions = np.full(len(unique_shingles), -1)
    base_positions[base] = np.arange(len(base))
    in_base = base_positions[shingle_ids] >= 0
    is_missing = np.ones((len(sets.sizes), len(base)), bool)
    is_missing[set_idx[in_base], base_positions[shingle_ids[in_base]]] = False
    base_overlaps = len(base) - is_missing.sum(axis=1)
    overlaps = base_overlaps[left, None] + base_overlaps[right] - len(base)

    missing_set_idx, missing_positions = np.nonzero(is_missing)
    diff_shingles = np.concatenate([base[missing_positions], shingle_ids[~in_base]])
    order = np.argsort(diff_shingles)
    diff_shingles, diff_set_idx = (
        diff_shingles[order],
        np.concatenate([missing_set_idx, set_idx[~in_base]])[order],
    )

    def select_diffs(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.full(len(sets.sizes), -1)
        positions[side] = np.arange(len(side))
        in_side = positions[diff_set_idx] >= 0
        return diff_shingles[in_side], positions[diff_set_idx[in_side]]

    (left_diffs, rows), (right_diffs, columns) = select_diffs(left), select_diffs(right)
    starts = np.searchsorted(right_diffs, left_diffs)
    match_counts = np.searchsorted(right_diffs, left_diffs, "right") - starts
    for diff_slice in slice_by_budget(match_counts, _PAIRS_PER_BATCH):
        matched_columns = columns[
            concat_ranges(starts[diff_slice], match_counts[diff_slice])
        ]
        np.add.at(
            overlaps.reshape(-1),
            rows[diff_slice].repeat(match_counts[diff_slice]) * len(right)
            + matched_columns,
            1,
        )
    return overlaps
