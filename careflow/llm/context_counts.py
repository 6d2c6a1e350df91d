"""Exact next-byte counts for every context, in shards whose number scales with the corpus.

A shard stores bigram pieces and expands them into byte events only inside its task, one batch at a
time. It holds the complete counts for its pieces' previous-word contexts and for their non-hot word
prefixes. Counts are broadcast for hot prefixes, for the two low-order contexts, whose cardinality
is bounded by the alphabet, and for frequent four-byte contexts. Counts for all other four-byte
contexts are joined to the shards that need them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careflow.llm import context_mixing as cm
from careflow.llm.arrays import (
    lengths_to_offsets,
    slice_by_budget,
    factorize_keys,
    lengths_to_segment_ids,
    invert_permutation,
    concat_ranges,
    run_lengths,
    run_starts,
    sort_with_indices,
)
from careflow.llm.step_packets import (
    PacketCodec,
    WordPieces,
    ShardingScheme,
    BigramPacket,
)
from careflow.llm.words import get_text_buffer, hash_words

# Keys for hot prefixes start at this offset, above the keys of all fixed-order contexts.
WORD_CONTEXT_KEY_OFFSET = 2 << 9 * max(cm.CONTEXT_ORDERS)
# Costs are fixed-point integers with this many units per bit, so sums are order-independent.
COST_SCALE = 1 << 24

_KEYS_PER_BATCH = 1 << 13
_NODE_KEY_BITS = 40


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices, deduplicating before the sort."""
    encoded = pa.array(values).dictionary_encode()
    unique_values, inverse = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return unique_values, inverse.take(encoded.indices.to_numpy())


class ByteCounts:
    """Next-byte frequencies for each context, indexed by the full context key."""

    def __init__(
        self, contexts: np.ndarray, outcomes: np.ndarray, weights: np.ndarray
    ) -> None:
        self._contexts, context_ids = np.unique(contexts, return_inverse=True)
        self._keys, key_ids = np.unique(
            context_ids << 8 | outcomes, return_inverse=True
        )
        self._running = lengths_to_offsets(
            np.bincount(key_ids, weights).astype(np.int64)
        )

    def lacks(self, contexts: np.ndarray) -> np.ndarray:
        """Return the distinct ``contexts`` that are missing from this table."""
        return np.setdiff1d(
            pc.unique(contexts).to_numpy(), self._contexts, assume_unique=True
        )

    def of_bits(self, contexts: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
        """Return the zero and one counts for each bit of ``outcomes``, shaped (2, bytes, 8)."""
        unique_contexts, inverse = _unique_with_inverse(contexts)
        context_ids, ends = (
            self._contexts.searchsorted(unique_contexts, side)
            for side in ("left", "right")
        )
        context_ids[context_ids == ends] = len(self._contexts)
        keys, inverse = factorize_keys(context_ids[inverse] << 8 | outcomes)
        # Bytes with the same leading bits form a contiguous key range, which each further bit halves.
        low = self._below(keys & ~0xFF)
        high = self._below((keys | 0xFF) + 1)
        counts = np.empty((2, len(keys), 8), np.float32)
        for bit, shift in enumerate(range(7, -1, -1)):
            middle = self._below((keys >> shift | 1) << shift)
            is_one = keys >> shift & 1 > 0
            counts[0, :, bit], counts[1, :, bit] = middle - low, high - middle
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return counts.take(inverse, 1)

    def _below(self, keys: np.ndarray) -> np.ndarray:
        return self._running.take(self._keys.searchsorted(keys))


class RareContextCounts(NamedTuple):
    """Counts that are joined, not broadcast. Each key packs a four-byte context and the next byte."""

    keys: np.ndarray
    weights: np.ndarray


class Answer(NamedTuple):
    """One shard's partial costs for the texts in a block, and the counts of their rare words."""

    distances: list[bytes]
    costs: list[bytes]
    rare_distances: list[bytes]
    rare_counts: list[bytes]


def compact_packets(
    packets: Iterable[bytes], sharding: ShardingScheme, budget: int
) -> list[bytes]:
    """Aggregate the bigram count packets after every ``budget`` bytes of input.

    The shard of a very frequent word receives many duplicate pieces, but stores each only once.
    """
    bigram_packets = []
    other_packets = []
    buffered_bytes = 0
    for packet in packets:
        (
            bigram_packets
            if isinstance(pickle.loads(packet), BigramPacket)
            else other_packets
        ).append(packet)
        buffered_bytes += len(packet)
        if buffered_bytes >= budget and len(bigram_packets) > 1:
            aggregated = BigramPacket.summed(
                list(map(pickle.loads, bigram_packets)), sharding
            )
            bigram_packets = [pickle.dumps(aggregated)]
            buffered_bytes = 0
    return bigram_packets + other_packets


def _segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(
        values.cumsum().take(np.append(starts, len(values))[1:] - 1), prepend=0
    )


def _shares_context(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted (context, byte) keys that share their context with another key."""
    same_context = np.zeros(len(keys) + 1, bool)
    same_context[1:-1] = keys[1:] ^ keys[:-1] < 256
    return same_context[1:] | same_context[:-1]


def _compute_bit_votes(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Count the votes for and against each bit. The sorted keys must cover whole contexts."""
    cumulative = lengths_to_offsets(weights)
    adjacent_xor = np.full(len(keys) + 1, 256, np.int16)
    adjacent_xor[1:-1] = np.minimum(keys[1:] ^ keys[:-1], 256)
    votes = np.empty((2, 8, len(keys)), np.float32)
    matching = weights
    for bit in reversed(range(8)):
        is_boundary = adjacent_xor >= 256 >> bit
        totals = np.diff(cumulative.compress(is_boundary), prepend=0).take(
            is_boundary[:-1].cumsum()
        )
        votes[0, bit], votes[1, bit] = matching, totals - matching
        matching = totals
    return votes


def _predict_from_counts(
    keys: np.ndarray, weights: np.ndarray, leave_out: bool
) -> cm.PredictorOutput:
    """Compute predictions for sorted (context, byte) keys that cover every byte of each context."""
    is_ambiguous = _shares_context(keys)
    ambiguous_idx = np.flatnonzero(is_ambiguous)
    # For a deterministic context (only one byte observed), the prediction depends only on the count.
    encoded = pa.array(weights * ~is_ambiguous).dictionary_encode()
    counts = encoded.dictionary.to_numpy()
    rows = encoded.indices.to_numpy().astype(np.intp) + len(ambiguous_idx)
    rows[ambiguous_idx] = np.arange(len(ambiguous_idx))
    tables = [
        np.empty((len(ambiguous_idx) + len(counts), 8), dtype)
        for dtype in (np.float32, np.uint8)
    ]
    deterministic_votes = np.array([counts, np.zeros_like(counts)], np.float32)
    for table, values in zip(tables, cm.weigh(deterministic_votes, leave_out)):
        table[len(ambiguous_idx) :] = values[:, None]
    keys = keys[ambiguous_idx]
    weights = weights[ambiguous_idx]
    for lo, hi in pairwise(
        [*keys.searchsorted(keys[::_KEYS_PER_BATCH] & ~0xFF), len(keys)]
    ):
        for table, values in zip(
            tables, cm.weigh(_compute_bit_votes(keys[lo:hi], weights[lo:hi]), leave_out)
        ):
            table[lo:hi] = values.T
    return cm.PredictorOutput(*tables, rows)


class _EventBatch(NamedTuple):
    """The distinct events in a slice of ``pieces``, sorted by previous-word context.

    ``users`` lists the pieces that contain each event, and ``starts`` holds each event's offset in it.
    """

    pieces: slice
    users: np.ndarray
    starts: np.ndarray
    nodes: np.ndarray
    keys: np.ndarray
    weights: np.ndarray


class CountShard:
    """The piece counts of one or more complete shards, plus any pieces routed there for scoring.

    A node is either a byte following a word prefix, regardless of the previous word, or the first
    byte following a word. The first four predictors are looked up once per node.
    """

    def __init__(
        self,
        sharding: ShardingScheme,
        broadcast_counts: ByteCounts,
        packets: Iterable[bytes],
    ) -> None:
        packets = [pickle.loads(packet) for packet in packets]
        bigram_packets = [
            packet for packet in packets if isinstance(packet, BigramPacket)
        ]
        self._sharding = sharding
        self._shared = broadcast_counts
        self._codec = PacketCodec()
        self._joined = [
            packet for packet in packets if isinstance(packet, RareContextCounts)
        ]
        self._asked = [packet for packet in bigram_packets if packet.block is not None]
        piece_texts = self._merge(
            [packet for packet in bigram_packets if packet.block is None]
        )
        self._add_openings(*self._find_nodes(piece_texts))
        pa.default_memory_pool().release_unused()

    def _merge(self, count_packets: list[BigramPacket]) -> pa.Array:
        """Deduplicate the pieces, sum their counts, and return the piece texts."""
        prev_words, piece_texts, prev_ids, piece_text_ids = WordPieces.of(
            count_packets + self._asked, self._sharding
        )
        # Assign words to batches round-robin, so that each batch is representative of the shard.
        n_batches = len(prev_ids) * 8 // self._sharding.part_events + 1
        _, order = sort_with_indices(np.arange(len(prev_words)) % n_batches)
        id_bits = len(piece_texts).bit_length()
        pa.default_memory_pool().release_unused()
        keys = (invert_permutation(order) << id_bits)[prev_ids]
        keys |= piece_text_ids
        del prev_ids, piece_text_ids
        unique_keys, piece_ids = factorize_keys(keys)
        self._previous = prev_words.take(order)
        self._before = (unique_keys >> id_bits).astype(np.int32)
        self._after = (unique_keys & (1 << id_bits) - 1).astype(np.int32)
        self._counts, start = np.zeros(len(unique_keys), np.int64), 0
        for runs in (
            runs for packet in count_packets for runs in (packet.heads, packet.tails)
        ):
            counts = self._codec.numbers(runs.counts)
            np.add.at(self._counts, piece_ids[start : start + len(counts)], counts)
            start += len(counts)
        self._asked_pieces = piece_ids[start:].astype(np.int32)
        return piece_texts

    def _find_nodes(self, piece_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Build the within-word nodes and paths. Return the head mask and each text's first byte."""
        buffer, offsets = get_text_buffer(piece_texts)
        data = np.frombuffer(buffer, np.uint8)
        lengths = np.diff(offsets)
        stem_lengths, _ = self._sharding.stems(data, offsets)
        is_head = stem_lengths == lengths
        n_skipped = np.where(is_head, 0, stem_lengths - 1)
        self._path_lengths = lengths - 1 - n_skipped
        self._path_starts = lengths_to_offsets(self._path_lengths)
        positions = concat_ranges(offsets[:-1] + n_skipped, self._path_lengths)
        depths, prefix_hashes = cm.hash_prefixes(data, offsets)
        events, event_ids = cm.build_next_byte_events(
            positions, data, depths, prefix_hashes, prefix_hashes
        )
        context_ids = (
            pa.array(events.whole)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        self._node_keys, order = sort_with_indices(context_ids << 8 | events.outcomes)
        self._nodes = cm.ByteEvents(*(field[order] for field in events))
        self._paths = invert_permutation(order).astype(np.int32)[event_ids]
        path_weights = np.bincount(self._after, self._counts, len(piece_texts)).repeat(
            self._path_lengths
        )
        self._node_weights = np.bincount(self._paths, path_weights).astype(np.int64)
        head_nodes = self._paths[is_head.repeat(self._path_lengths)]
        self._busy_nodes = np.flatnonzero(np.bincount(head_nodes))
        return is_head, data[offsets[:-1]]

    def _add_openings(self, is_head: np.ndarray, first_bytes: np.ndarray) -> None:
        """Add nodes for the first byte of each head piece, and count the preceding words."""
        heads = np.flatnonzero(is_head[self._after])
        keys = (
            self._before[heads].astype(np.int64) << 8 | first_bytes[self._after[heads]]
        )
        starts = run_starts(keys)
        n_inner = len(self._node_keys)
        keys = keys[starts]
        counts = _segment_sums(self._counts[heads], starts)
        self._openings = np.full(len(self._after), -1, np.int32)
        self._openings[heads] = n_inner + lengths_to_segment_ids(
            run_lengths(starts, len(heads))
        )
        self.word_counts = np.bincount(keys >> 8, counts, len(self._previous)).astype(
            np.int64
        )
        # Use each word's shard-local index as its key to avoid hashing it.
        word_ids = np.arange(len(self._previous), dtype=np.uint64)
        first_byte_events = cm.build_first_byte_events(
            self._previous, word_ids, keys >> 8, keys & 0xFF
        )
        self._opening_nodes = slice(n_inner, None)
        self._nodes = cm.ByteEvents(*map(np.append, self._nodes, first_byte_events))
        self._node_keys = np.append(self._node_keys, keys + (n_inner << 8))
        self._node_weights = np.append(self._node_weights, counts)

    @cached_property
    def word_keys(self) -> np.ndarray:
        """Word hashes, aligned with ``word_counts``."""
        return hash_words(self._previous)

    def recent_contexts(self) -> np.ndarray:
        """Return the four-byte context key of each node."""
        return self._nodes.last(max(cm.CONTEXT_ORDERS))

    def common_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return this shard's partial counts for four-byte contexts and hot prefixes."""
        nodes = self._nodes
        weights = self._node_weights
        hot_nodes = self._busy_nodes
        contexts = np.append(
            self.recent_contexts(), self._whole_keys(nodes.whole[hot_nodes])
        )
        keys, inverse = _unique_with_inverse(
            contexts << 8 | np.append(nodes.outcomes, nodes.outcomes[hot_nodes])
        )
        return keys, np.bincount(
            inverse, np.append(weights, weights[hot_nodes])
        ).astype(np.int64)

    def _whole_keys(self, prefix_hashes: np.ndarray) -> np.ndarray:
        """Return the broadcast key of each prefix, or 0 if it is counted by a single shard."""
        indices = pc.index_in(prefix_hashes, self._sharding.busy_hashes()).cast(
            pa.int64()
        )
        return pc.add(indices, WORD_CONTEXT_KEY_OFFSET).fill_null(0).to_numpy()

    @cached_property
    def _rare(self) -> ByteCounts:
        keys, weights = map(np.concatenate, zip(*self._joined))
        keys, first_idx = np.unique(keys, return_index=True)
        return ByteCounts(keys >> 8, keys & 0xFF, weights[first_idx])

    def _short_counts(self, order: int, keys: np.ndarray) -> np.ndarray:
        counts = self._shared.of_bits(keys >> 8, keys & 0xFF)
        if order == max(cm.CONTEXT_ORDERS) and self._joined:
            counts += self._rare.of_bits(keys >> 8, keys & 0xFF)
        return counts

    def _evidence(self, leave_out: bool) -> cm.SharedPredictions:
        """Compute the outputs of the first four predictors for every node."""
        nodes = self._nodes
        hot_nodes = self._busy_nodes
        predictions = []
        keys = self.recent_contexts() << 8 | nodes.outcomes
        rows = slice(None)
        for order in reversed(cm.CONTEXT_ORDERS):
            marker_bit = 1 << 9 * order + 8
            keys, inverse = _unique_with_inverse(keys & marker_bit - 1 | marker_bit)
            votes = cm.counts_to_votes(self._short_counts(order, keys), keys & 0xFF)
            rows = inverse[rows]
            predictions.insert(0, cm.PredictorOutput(*cm.weigh(votes, leave_out), rows))
        *local_tables, rows = _predict_from_counts(
            self._node_keys, self._node_weights, leave_out
        )
        counts = self._shared.of_bits(
            self._whole_keys(nodes.whole[hot_nodes]), nodes.outcomes[hot_nodes]
        )
        hot_tables = cm.weigh(
            cm.counts_to_votes(counts, nodes.outcomes[hot_nodes]), leave_out
        )
        rows[hot_nodes] = len(local_tables[0]) + np.arange(len(hot_nodes))
        predictions.append(
            cm.PredictorOutput(
                *map(np.concatenate, zip(local_tables, hot_tables)), rows
            )
        )
        return cm.SharedPredictions.of(nodes, predictions)

    def _parts(self) -> Iterator[_EventBatch]:
        """Expand the pieces into events, yielding one batch of previous words at a time."""
        word_starts = run_starts(self._before)
        sizes = _segment_sums(
            self._path_lengths[self._after] + (self._openings >= 0), word_starts
        )
        offsets = np.append(word_starts, len(self._before))
        node_bits = len(self._node_keys).bit_length()
        for word_slice in slice_by_budget(sizes, self._sharding.part_events):
            pieces = slice(offsets[word_slice.start], offsets[word_slice.stop])
            piece_text_ids = self._after[pieces]
            first_nodes = self._openings[pieces]
            lengths = self._path_lengths[piece_text_ids]
            heads = np.flatnonzero(first_nodes >= 0)
            piece_ids = np.concatenate([lengths_to_segment_ids(lengths), heads])
            shifts = (
                self._path_starts[piece_text_ids] - lengths_to_offsets(lengths)[:-1]
            )
            n_inner = lengths.sum()
            prev_ids = self._before[pieces].astype(np.int64)
            keys = (prev_ids - prev_ids[0] << node_bits).take(piece_ids)
            keys[:n_inner] |= self._paths.take(
                np.arange(n_inner) + shifts.take(piece_ids[:n_inner])
            )
            keys[n_inner:] |= first_nodes.take(heads)
            keys, order = sort_with_indices(keys)
            starts = run_starts(keys)
            piece_ids = piece_ids.take(order)
            keys = keys.take(starts)
            weights = _segment_sums(self._counts[pieces].take(piece_ids), starts)
            nodes = keys & (1 << node_bits) - 1
            keys = keys >> node_bits << _NODE_KEY_BITS | self._node_keys.take(nodes)
            yield _EventBatch(pieces, piece_ids, starts, nodes, keys, weights)

    def counts(self, events: cm.ByteEvents) -> list[np.ndarray]:
        """Return each predictor's per-bit zero and one counts for events belonging to this shard."""
        nodes = self._nodes
        outcomes = events.outcomes
        weights = self._node_weights.copy()
        order_counts = [
            self._short_counts(n, events.last(n) << 8 | outcomes)
            for n in cm.CONTEXT_ORDERS
        ]
        weights[self._busy_nodes], prefix_hashes = 0, nodes.whole.copy()
        prefix_hashes[self._opening_nodes] = self.word_keys[
            prefix_hashes[self._opening_nodes]
        ]
        prefix_counts = ByteCounts(prefix_hashes, nodes.outcomes, weights).of_bits(
            events.whole, outcomes
        )
        prefix_counts += self._shared.of_bits(self._whole_keys(events.whole), outcomes)
        pair_counts = np.zeros_like(prefix_counts)
        for batch in self._parts():
            prev_hashes = self.word_keys[
                self._before[batch.pieces][batch.users[batch.starts]]
            ]
            node_hashes = prefix_hashes[batch.nodes]
            keys = np.where(
                node_hashes == prev_hashes,
                prev_hashes,
                cm.hash_pairs(prev_hashes, node_hashes),
            )
            batch_counts = ByteCounts(keys, nodes.outcomes[batch.nodes], batch.weights)
            pair_counts += batch_counts.of_bits(events.pair, outcomes)
        return [*order_counts, prefix_counts, pair_counts]

    def teach(self, mixer: cm.ContextMixer) -> None:
        """Train the mixer on every counted event."""
        shared_predictions = self._evidence(leave_out=True)
        for batch in self._parts():
            pair_predictions = _predict_from_counts(
                batch.keys, batch.weights, leave_out=True
            )
            samples, inverse = cm.MixerInputs(
                shared_predictions, batch.nodes, pair_predictions
            ).merged()
            mixer.learn_cases(samples, np.bincount(inverse, batch.weights))

    def _piece_costs(self, mixer: cm.ContextMixer) -> np.ndarray:
        shared_predictions = self._evidence(leave_out=False)
        totals = np.empty(len(self._after))
        for batch in self._parts():
            pair_predictions = _predict_from_counts(
                batch.keys, batch.weights, leave_out=False
            )
            samples, inverse = cm.MixerInputs(
                shared_predictions, batch.nodes, pair_predictions
            ).merged()
            costs = mixer.case_costs(samples)[inverse]
            occurrence_costs = np.rint(costs * COST_SCALE).repeat(
                run_lengths(batch.starts, len(batch.users))
            )
            totals[batch.pieces] = np.bincount(batch.users, occurrence_costs)
        return totals

    def answers(
        self, mixer: cm.ContextMixer, rare_threshold: float
    ) -> Iterator[tuple[int, Answer]]:
        """Yield (block, answer) per query packet. Known words below ``rare_threshold`` are rare."""
        costs = self._piece_costs(mixer)
        codec = self._codec
        start = 0
        rare_word_counts = self.word_counts * (self.word_counts < rare_threshold)
        is_rare = (rare_word_counts > 0)[self._before] & (self._openings >= 0)
        for packet in self._asked:
            counts, text_ids = packet.uses(codec)
            pieces = (
                self._asked_pieces[start : start + len(counts)]
                .astype(np.intp)
                .repeat(counts)
            )
            start += len(counts)
            text_costs = np.bincount(text_ids, costs[pieces]).astype(np.int64)
            scored_ids = np.flatnonzero(text_costs)
            rare_idx = np.flatnonzero(is_rare[pieces])
            rare_text_ids, order = sort_with_indices(text_ids[rare_idx])
            rare_counts = rare_word_counts[self._before[pieces[rare_idx[order]]]]
            columns = (
                np.diff(scored_ids, prepend=0),
                text_costs[scored_ids],
                np.diff(rare_text_ids, prepend=0),
                rare_counts,
            )
            yield packet.block, Answer(
                *(codec.pack_numbers(c, [0, len(c)])[0] for c in columns)
            )
