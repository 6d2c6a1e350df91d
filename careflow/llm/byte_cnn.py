"""A small byte-level convolutional network for binary text classification.

Each text is split into chunks with 50% overlap. Filter activations are max-pooled per chunk and
fed to a hidden layer, then averaged over chunks, weighted by byte count, to give one probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from careflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sigmoid,
)
from careflow.llm.words import get_text_buffer

KERNEL_SIZE = 4
NUM_FILTERS = 32
HIDDEN_SIZE = 16
STRIDE = 64
CHUNK_BYTES = 2 * STRIDE + KERNEL_SIZE - 1

# This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF
_STRIDES_PER_BATCH = 64
_DOCUMENTS_PER_BATCH = 32
_CHUNKS_PER_DOCUMENT = 6
_LEARNING_RATE = 0.01


class TextChunks(NamedTuple):
    """Texts padded to a multiple of ``STRIDE`` and split into overlapping chunks.

    Each chunk spans strides ``first`` and ``first + 1``. ``fill`` is its length in bytes,
    excluding trailing padding.
    """

    data: np.ndarray
    first: np.ndarray
    fill: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextChunks:
        """Pad and chunk the texts. An empty text produces a single all-padding chunk."""
        buffer, offsets = get_text_buffer(texts)
        lengths = np.diff(offsets)
        stride_counts = np.maximum(-(-(lengths + KERNEL_SIZE - 1) // STRIDE), 2)
        stride_offsets = lengths_to_offsets(stride_counts)[:-1]
        pad = bytes([_PAD_BYTE])
        spans = zip(
            offsets.tolist(), offsets[1:].tolist(), (stride_counts * STRIDE).tolist()
        )
        # Left padding keeps the previous text's last convolution windows from reading this text.
        left_pad = pad * (KERNEL_SIZE - 1)
        padded = b"".join(
            (left_pad + buffer[start:end]).ljust(size, pad)
            for start, end, size in spans
        )
        chunk_indices = concat_ranges(0, stride_counts - 1)
        text_ids = lengths_to_segment_ids(stride_counts - 1)
        chunk_lengths = np.minimum(
            len(left_pad) + lengths[text_ids] - chunk_indices * STRIDE, 2 * STRIDE
        )
        data = np.frombuffer(padded + pad * KERNEL_SIZE, np.uint8)
        return cls(
            data,
            stride_offsets[text_ids] + chunk_indices,
            chunk_lengths,
            stride_counts - 1,
        )

    def rows(self, indices: np.ndarray) -> np.ndarray:
        """Return the bytes of the selected chunks, one row per chunk."""
        windows = np.lib.stride_tricks.sliding_window_view(self.data, CHUNK_BYTES)
        return windows[self.first[indices] * STRIDE]


class ByteCnn(NamedTuple):
    """Model parameters. ``filters[offset, byte]`` holds each filter's weight for that input."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteCnn:
        """Initialise random weights with a zero output layer, so every prediction is 0.5."""
        filters = rng.normal(0, 0.1, (KERNEL_SIZE, 256, NUM_FILTERS))
        hidden = rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_SIZE))
        params = (
            filters,
            hidden,
            np.full(HIDDEN_SIZE, 0.1),
            np.zeros(HIDDEN_SIZE),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in params))

    @classmethod
    def fit(
        cls,
        chunks: np.ndarray,
        chunks_per_text: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> ByteCnn:
        """Train with Adam on mini-batches, estimating each document's mean from sampled chunks."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        chunk_offsets = lengths_to_offsets(chunks_per_text)
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in model]
        for step in range(1, steps + 1 if len(labels) else 0):
            batch = rng.integers(len(labels), size=(_DOCUMENTS_PER_BATCH, 1))
            chunk_indices = rng.integers(
                chunks_per_text[batch], size=(len(batch), _CHUNKS_PER_DOCUMENT)
            )
            gradients = model.gradients(
                chunks[chunk_offsets[batch] + chunk_indices], labels[batch[:, 0]]
            )
            step_size = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
            step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for param, gradient, (first_moment, second_moment) in zip(
                model, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks = TextChunks.of(texts)
        # Overlapping chunks share their strides, so each byte is convolved only once.
        stride_maxima = self._pool_strides(chunks.data)
        pooled = np.maximum(
            stride_maxima[chunks.first], stride_maxima[chunks.first + 1]
        )
        weighted_logits = (
            self._hidden_layer(pooled.astype(np.float64)) @ self.output * chunks.fill
        )
        chunk_offsets = lengths_to_offsets(chunks.per_text)[:-1]
        mean_logits = np.add.reduceat(weighted_logits, chunk_offsets) / np.add.reduceat(
            chunks.fill, chunk_offsets
        )
        return sigmoid(mean_logits + self.output_bias)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> ByteCnn:
        """Compute mean log loss gradients for a batch of shape (documents, chunks, CHUNK_BYTES)."""
        batch_size, chunks_per_doc, _ = chunks.shape
        inputs = chunks.reshape(-1, CHUNK_BYTES).astype(np.intp)
        activations = self.filters[0].take(inputs[:, : 2 * STRIDE], axis=0)
        for offset in range(1, KERNEL_SIZE):
            activations += self.filters[offset].take(
                inputs[:, offset : offset + 2 * STRIDE], axis=0
            )
        max_indices = activations.argmax(axis=1)
        pooled = np.take_along_axis(activations, max_indices[:, None], axis=1)[:, 0]
        hidden = self._hidden_layer(pooled)
        mean_hidden = hidden.reshape(batch_size, chunks_per_doc, HIDDEN_SIZE).mean(
            axis=1
        )

        grad_logits = (
            sigmoid(mean_hidden @ self.output + self.output_bias) - labels
        ) / batch_size
        grad_hidden = np.outer(
            grad_logits.repeat(chunks_per_doc) / chunks_per_doc, self.output
        ) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_filters = np.zeros(self.filters.shape)
        for offset, grad_table in enumerate(grad_filters):
            bytes_at_max = np.take_along_axis(inputs, max_indices + offset, axis=1)
            np.add.at(grad_table, (bytes_at_max, np.arange(NUM_FILTERS)), grad_pooled)
        grad_bias = grad_logits.sum(keepdims=True)
        return ByteCnn(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(0),
            grad_logits @ mean_hidden,
            grad_bias,
        )

    def _hidden_layer(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def _pool_strides(self, data: np.ndarray) -> np.ndarray:
        """Max-pool each filter's activations per stride, using byte-pair lookup tables."""
        pair_weights = self.filters[0::2, :, None] + self.filters[1::2, None]
        pair_tables = pair_weights.reshape(-1, 1 << 16, NUM_FILTERS)
        pair_codes = data[:-1].astype(np.uint16) << 8 | data[1:]
        pooled = np.empty((len(data) // STRIDE, NUM_FILTERS), np.float32)
        size = len(pooled) * STRIDE
        shifted_codes = [
            pair_codes[offset : offset + size].reshape(-1, STRIDE)
            for offset in range(0, KERNEL_SIZE, 2)
        ]
        for start in range(0, len(pooled), _STRIDES_PER_BATCH):
            batch = slice(start, start + _STRIDES_PER_BATCH)
            activations = pair_tables[0].take(shifted_codes[0][batch].T, axis=0)
            for table, codes in zip(pair_tables[1:], shifted_codes[1:]):
                activations += table.take(codes[batch].T, axis=0)
            pooled[batch] = activations.max(axis=0)
        return pooled
