"""Predict text bit by bit using logistic mixing of hashed contexts.

A text is encoded as its words, each followed by a space, and then an end byte. Every byte is
predicted from five contexts: the last one, two and four bytes of the current word prefix, the full
prefix, and the full prefix combined with the previous word. A word's first byte is predicted in the
same way from the previous word alone. Each context keeps its own counts of the zero and one bits
that follow it. A mixer sums their log-odds using one of several weight sets, gated by the confidence
of the longest contexts, and an adaptive probability map (APM) refines the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from careflow.llm.arrays import (
    factorize_keys,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
    mix_hash64,
    sigmoid,
)
from careflow.llm.words import GOLDEN_RATIO_64, SPACE, get_text_buffer

END_BYTE = ord("\n")
CONTEXT_ORDERS = (1, 2, 4)
NUM_PREDICTORS = len(CONTEXT_ORDERS) + 2

# Per-byte lookup tables: its bits (MSB first), and the bits preceding each one, prefixed with a 1.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_BIT_SIGNS = 2 * _BYTE_BITS.astype(np.float32) - 1
_BIT_TREE_NODES = (np.arange(256)[:, None] + 256) >> np.arange(8, 0, -1)

# A context's confidence level is the number of these thresholds that its count reaches.
_CONFIDENCE_THRESHOLDS = (1, 3, 8, 32, 256)
_NUM_CONFIDENCE_LEVELS = 6
_NUM_GATING_PREDICTORS = 3
_NUM_GATES = 2 * _NUM_CONFIDENCE_LEVELS**_NUM_GATING_PREDICTORS
_MAX_LOGIT = 12
_NUM_CELLS = 256 * (2 * _MAX_LOGIT + 1)
# APM cell offset for each bit of a byte. The signed version indexes the observed zero/one counts.
_CELL_OFFSETS = (_BIT_TREE_NODES * (2 * _MAX_LOGIT + 1)).astype(np.int32)
_SIGNED_CELL_OFFSETS = _BIT_SIGNS * (
    _CELL_OFFSETS + _NUM_CELLS * (_BYTE_BITS > 0)
).astype(np.float32)
_PSEUDO_COUNT = np.float32(0.2)
_PRIOR_CURVATURE = 5.0
_PRIOR_OUTCOMES = 20.0
_MAX_STEP = 0.2
_EVENTS_PER_BATCH = 4_096
_BYTES_PER_BATCH = 1 << 15

SUMMARY_SIZE = _NUM_GATES * NUM_PREDICTORS * (NUM_PREDICTORS + 1) + 3 * _NUM_CELLS


class ByteEvents(NamedTuple):
    """Bytes to predict, each with its four preceding bytes and its word prefix hash (``whole``).

    ``recent`` uses nine bits per byte: the byte value plus one, or 0 before the start of the word.
    ``pair`` is the hash of the previous word combined with the current word prefix.
    """

    recent: np.ndarray
    whole: np.ndarray
    pair: np.ndarray
    outcomes: np.ndarray

    def last(self, order: int) -> np.ndarray:
        """Return a collision-free context key for the last ``order`` bytes of each event."""
        return self.recent.view(np.int64) & (1 << 9 * order) - 1 | 1 << 9 * order


def _encode_with_spaces(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of the words, each with a trailing space, and the word offsets."""
    buffer, offsets = get_text_buffer(words)
    data = np.insert(np.frombuffer(buffer, np.uint8), offsets[1:], SPACE)
    return data, offsets + np.arange(len(offsets))


def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes to predict and the word offsets. The empty word encodes as ``END_BYTE``."""
    data, offsets = _encode_with_spaces(words)
    data[offsets[:-1][np.diff(offsets) == 1]] = END_BYTE
    return data, offsets


def byte_hash_terms(depths: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return each byte's additive term in the prefix hash, given its depth within its word."""
    return mix_hash64((depths << 8 | data).view(np.uint64) + GOLDEN_RATIO_64)


def _pack_recent_bytes(
    data: np.ndarray, positions: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Pack the last few bytes ending at each position, using ``depths`` to stay within the word."""
    recent = np.zeros(len(positions), np.uint64)
    for lag in reversed(range(max(CONTEXT_ORDERS))):
        lagged_bytes = (data.take(positions - lag, mode="clip") + np.uint16(1)) * (
            depths >= lag
        )
        recent = recent << np.uint64(9) | lagged_bytes
    return recent


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on the argument order."""
    return mix_hash64(mix_hash64(first + GOLDEN_RATIO_64) + second)


def hash_prefixes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's depth within its word and the hash of the word prefix ending at it."""
    lengths = np.diff(offsets)
    depths = np.empty(len(data), np.int32)
    hashes = np.empty(len(data), np.uint64)
    batch_starts = np.unique(
        offsets.searchsorted(np.arange(0, len(data), _BYTES_PER_BATCH), "right") - 1
    )
    for lo, hi in pairwise([*batch_starts, len(lengths)]):
        batch = slice(offsets[lo], offsets[hi])
        starts = offsets[lo:hi] - offsets[lo]
        depths[batch] = batch_depths = concat_ranges(0, lengths[lo:hi])
        terms = byte_hash_terms(batch_depths, data[batch])
        cumulative = np.cumsum(terms)
        hashes[batch] = cumulative - np.repeat(
            cumulative[starts] - terms[starts], lengths[lo:hi]
        )
    return depths, hashes


def build_next_byte_events(
    positions: np.ndarray,
    data: np.ndarray,
    depths: np.ndarray,
    prefix_hashes: np.ndarray,
    pair_hashes: np.ndarray,
) -> tuple[ByteEvents, np.ndarray]:
    """Return the distinct events that follow ``positions``, and the event index of each position."""
    encoded = pa.array(pair_hashes[positions + 1]).dictionary_encode()
    event_ids = encoded.indices.to_numpy()
    idx = np.empty(len(encoded.dictionary), np.int64)
    idx[event_ids] = positions
    return (
        ByteEvents(
            _pack_recent_bytes(data, idx, depths[idx]),
            prefix_hashes[idx],
            pair_hashes[idx],
            data[idx + 1],
        ),
        event_ids,
    )


def build_within_word_events(
    words: pa.Array, prev_hashes: np.ndarray
) -> tuple[ByteEvents, np.ndarray, np.ndarray]:
    """Return distinct events after each word's first byte, and each occurrence's event and word index.

    ``prev_hashes`` holds the hash of the word preceding each word.
    """
    data, offsets = _encode_with_spaces(words)
    lengths = np.diff(offsets)
    depths, prefix_hashes = hash_prefixes(data, offsets)
    # Words with a common prefix and the same previous word share the events of that prefix.
    pair_hashes = hash_pairs(prev_hashes.repeat(lengths), prefix_hashes)
    events, event_ids = build_next_byte_events(
        concat_ranges(offsets[:-1], lengths - 1),
        data,
        depths,
        prefix_hashes,
        pair_hashes,
    )
    return events, event_ids, lengths_to_segment_ids(lengths - 1)


def build_first_byte_events(
    words: pa.Array,
    word_keys: np.ndarray,
    prev_ids: np.ndarray,
    first_bytes: np.ndarray,
) -> ByteEvents:
    """Build events for the bytes following the words at ``prev_ids``. ``word_keys`` are word hashes."""
    data, offsets = _encode_with_spaces(words)
    positions = offsets[prev_ids + 1] - 1
    recent = _pack_recent_bytes(data, positions, positions - offsets[prev_ids])
    return ByteEvents(
        recent, word_keys[prev_ids], word_keys[prev_ids], first_bytes.astype(np.uint8)
    )


def counts_to_votes(counts: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    """Convert per-bit zero and one counts into votes for and against each observed bit."""
    return np.where(_BYTE_BITS.take(outcomes, 0).view(bool), counts[::-1], counts)


def weigh(votes: np.ndarray, leave_out: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return one predictor's log-odds for the observed bits, and its confidence levels."""
    votes_for, votes_against = votes
    if leave_out:
        votes_for = np.maximum(votes_for - 1, 0)
    total = votes_for + votes_against
    confidence = sum(
        (total >= threshold).view(np.uint8) for threshold in _CONFIDENCE_THRESHOLDS
    )
    return (
        np.log((votes_for + _PSEUDO_COUNT) / (votes_against + _PSEUDO_COUNT)),
        confidence,
    )


class PredictorOutput(NamedTuple):
    """One predictor's per-bit log-odds and confidence. ``rows`` maps events to rows of both tables."""

    log_odds: np.ndarray
    confidence: np.ndarray
    rows: np.ndarray


class SharedPredictions(NamedTuple):
    """Outputs of all predictors but the last, shared between events with different previous words.

    Each row of ``places`` holds one event's row index into every ``log_odds`` table.
    """

    outcomes: np.ndarray
    log_odds: list[np.ndarray]
    places: np.ndarray
    gates: np.ndarray

    @classmethod
    def of(
        cls, events: ByteEvents, predictions: Sequence[PredictorOutput]
    ) -> SharedPredictions:
        """Combine the predictors' outputs and compute their part of the gate indices."""
        is_word_start = events.recent & np.uint64(0x1FF) == SPACE + 1
        gates = is_word_start.astype(np.uint8).repeat(8).reshape(-1, 8)
        for prediction in predictions[NUM_PREDICTORS - _NUM_GATING_PREDICTORS :]:
            gates = gates * _NUM_CONFIDENCE_LEVELS + prediction.confidence.take(
                prediction.rows, 0
            )
        row_indices = np.stack(
            [prediction.rows for prediction in predictions], axis=1, dtype=np.int32
        )
        return cls(
            events.outcomes,
            [prediction.log_odds for prediction in predictions],
            row_indices,
            gates,
        )


class MixerInputs(NamedTuple):
    """Samples for the mixer: each event's row in ``evidence``, and the ``last`` predictor's output."""

    evidence: SharedPredictions
    rows: np.ndarray
    last: PredictorOutput

    @classmethod
    def of(
        cls, events: ByteEvents, counts: Sequence[np.ndarray], leave_out: bool
    ) -> MixerInputs:
        """Build inputs from raw counts, with a separate row of predictions for each event."""
        rows = np.arange(len(events.outcomes))
        votes = (counts_to_votes(bit_counts, events.outcomes) for bit_counts in counts)
        *others, last = (
            PredictorOutput(*weigh(bit_votes, leave_out), rows) for bit_votes in votes
        )
        return cls(SharedPredictions.of(events, others), rows, last)

    def merged(self) -> tuple[MixerInputs, np.ndarray]:
        """Return the deduplicated samples and the inverse indices."""
        row_bits = len(self.evidence.outcomes).bit_length()
        keys, inverse = factorize_keys(self.last.rows << row_bits | self.rows)
        last = self.last._replace(rows=keys >> row_bits)
        return MixerInputs(self.evidence, keys & (1 << row_bits) - 1, last), inverse

    def inputs(
        self, batch: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray, Iterator]:
        """Return the outcome bytes, per-bit gates and per-predictor log-odds for a batch of events."""
        shared, last = self.evidence, self.last
        rows = self.rows[batch]
        last_rows = last.rows[batch]
        gates = shared.gates.take(rows, 0).astype(np.int32) * _NUM_CONFIDENCE_LEVELS
        gates += last.confidence.take(last_rows, 0)
        row_indices = [*shared.places.take(rows, 0).T, last_rows]
        tables = [*shared.log_odds, last.log_odds]
        inputs = (table.take(idx, 0).ravel() for table, idx in zip(tables, row_indices))
        return shared.outcomes.take(rows), gates.ravel(), inputs


class ContextMixer:
    """Gated weight sets and an adaptive probability map that turn counts into predictions.

    Events are passed with ``counts``: each predictor's zero and one counts, shaped (2, events, 8).
    """

    def __init__(self, summary: np.ndarray | None = None) -> None:
        """Initialise from the prior, or from the sum of several mixers' summaries."""
        summary = np.zeros(SUMMARY_SIZE) if summary is None else summary.copy()
        equations = summary[: -3 * _NUM_CELLS].reshape(
            _NUM_GATES, NUM_PREDICTORS, NUM_PREDICTORS + 1
        )
        self._curvature = equations[..., :-1] + _PRIOR_CURVATURE * np.eye(
            NUM_PREDICTORS
        )
        rhs = equations[..., -1:] + _PRIOR_CURVATURE / NUM_PREDICTORS
        self.weights = np.linalg.solve(self._curvature, rhs)[..., 0]
        # Per APM cell: the observed zero and one counts, and the expected number of ones.
        self._came = summary[-3 * _NUM_CELLS : -_NUM_CELLS]
        self._expected_ones = summary[-_NUM_CELLS:]

    def summary(self) -> np.ndarray:
        """Return the learned state. Summing summaries gives a precision-weighted mean of the weights."""
        curvature = self._curvature - _PRIOR_CURVATURE * np.eye(NUM_PREDICTORS)
        equations = np.concatenate(
            [curvature, curvature @ self.weights[..., None]], axis=2
        )
        return np.concatenate([equations.ravel(), self._came, self._expected_ones])

    def learn(
        self, events: ByteEvents, counts: Sequence[np.ndarray], weights: np.ndarray
    ) -> None:
        """Train for one epoch, updating the weights and the APM after each mini-batch.

        Counts are leave-one-out: each event is excluded from the counts that predict it. Otherwise
        a context seen only once would look like a perfect predictor.
        """
        self.learn_cases(MixerInputs.of(events, counts, leave_out=True), weights)

    def learn_cases(self, samples: MixerInputs, weights: np.ndarray) -> None:
        """Like :meth:`learn`, for events whose counts are already converted to log-odds."""
        order = np.random.default_rng(0).permutation(len(weights))
        batch_size = min(len(order) // 32 + 1, _EVENTS_PER_BATCH)
        for batch in (
            order[start : start + batch_size]
            for start in range(0, len(order), batch_size)
        ):
            self._correct(*samples.inputs(batch), weights[batch].astype(np.float64))

    def _correct(
        self,
        outcomes: np.ndarray,
        gates: np.ndarray,
        log_odds: Iterator,
        weights: np.ndarray,
    ) -> None:
        """Apply an online Newton step to each weight set. No learning rate is needed."""
        # Sort the bits by gate so that each weight set needs only a few matrix products.
        sort_keys = np.sort(gates << 16 | np.arange(len(gates), dtype=np.int32))
        order = (sort_keys & 0xFFFF).astype(np.intp)
        starts = run_starts(sort_keys >> 16)
        active_gates = sort_keys[starts] >> 16
        runs = list(pairwise([*starts.tolist(), len(order)]))
        inputs = np.empty((NUM_PREDICTORS, len(order)), np.float32)
        for values, row in zip(log_odds, inputs):
            values.take(order, out=row, mode="clip")
        weight_sets = zip(self.weights[active_gates].astype(np.float32), runs)
        mixed = np.concatenate(
            [gate_weights @ inputs[:, lo:hi] for gate_weights, (lo, hi) in weight_sets]
        )
        mixed.clip(-_MAX_LOGIT, _MAX_LOGIT, out=mixed)

        signed_offsets = _SIGNED_CELL_OFFSETS.take(outcomes, 0).take(order, mode="clip")
        logits = np.sign(signed_offsets) * mixed
        bit_weights = weights.take(order >> 3, mode="clip")
        cells = _get_cell_indices(abs(signed_offsets).astype(np.int32), logits)
        probs = sigmoid(logits)
        np.add.at(self._came, cells, bit_weights)
        expected_ones = np.zeros(2 * _NUM_CELLS)
        np.add.at(expected_ones, cells, bit_weights * probs)
        self._expected_ones += expected_ones[:_NUM_CELLS] + expected_ones[_NUM_CELLS:]

        errors = abs((signed_offsets > 0).astype(np.float32) - probs)
        bit_weights = bit_weights.astype(np.float32)
        terms = np.empty((NUM_PREDICTORS + 1, len(order)), np.float32)
        squared_errors = errors**2
        np.multiply(
            inputs,
            bit_weights * np.maximum(errors - squared_errors, squared_errors / 4),
            out=terms[:-1],
        )
        np.multiply(bit_weights, errors, out=terms[-1])
        sums = np.array([inputs[:, lo:hi] @ terms[:, lo:hi].T for lo, hi in runs])
        self._curvature[active_gates] += sums[..., :-1]
        steps = np.linalg.solve(self._curvature[active_gates], sums[..., -1:])[..., 0]
        self.weights[active_gates] += steps / np.maximum(
            abs(steps).max(1, keepdims=True) / _MAX_STEP, 1
        )

    def costs(self, events: ByteEvents, counts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the code length of each event, in bits."""
        return self.case_costs(MixerInputs.of(events, counts, leave_out=False))

    def case_costs(self, samples: MixerInputs) -> np.ndarray:
        """Return the code length of each sample, in bits."""
        zeros, ones = self._came.reshape(2, _NUM_CELLS) + _PRIOR_OUTCOMES
        expected_ones = self._expected_ones + _PRIOR_OUTCOMES
        correction = np.log(
            ones / zeros * (zeros + ones - expected_ones) / expected_ones
        ).astype(np.float32)
        costs = np.empty(len(samples.rows))
        for start in range(0, len(costs), _EVENTS_PER_BATCH):
            batch = slice(start, start + _EVENTS_PER_BATCH)
            outcomes, gates, inputs = samples.inputs(batch)
            signs = _BIT_SIGNS.take(outcomes, 0).ravel()
            logits = signs * self._mix(inputs, gates)
            cells = _get_cell_indices(_CELL_OFFSETS.take(outcomes, 0).ravel(), logits)
            bit_losses = np.log1p(
                np.exp(-signs * (logits + correction.take(cells, mode="clip")))
            )
            costs[batch] = sum(bit_losses.reshape(-1, 8).T)
        return costs / np.log(2)

    def _mix(self, inputs: Iterable[np.ndarray], gates: np.ndarray) -> np.ndarray:
        predictor_weights = np.ascontiguousarray(self.weights.T, np.float32)
        gate_idx = gates.astype(np.intp)
        mixed = sum(
            weights.take(gate_idx, mode="clip") * x
            for weights, x in zip(predictor_weights, inputs)
        )
        return mixed.clip(-_MAX_LOGIT, _MAX_LOGIT)


def _get_cell_indices(cell_offsets: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Return APM cell indices, determined by the byte's preceding bits and the rounded log-odds."""
    return (cell_offsets + (logits + (_MAX_LOGIT + 0.5)).astype(np.int32)).astype(
        np.intp
    )
