"""Tokenize and shingle batches of texts without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from careflow.llm.arrays import lengths_to_offsets, concat_ranges, mix_hash64

SPACE = 0x20
_SPARK_SEED = 42

# An odd multiplier: 2 ** 64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_SPLIT_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch of texts, stored contiguously.

    ``ids`` index the distinct words in ``vocabulary``, and the words of text ``i`` run from
    ``bounds[i]`` to ``bounds[i + 1]``. ``starts`` and ``ends`` are byte offsets into the text buffer.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def get_text_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Texts must not be null."""
    if len(texts) == 0:
        return b"", np.zeros(1, np.int64)
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def slice_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of ``data`` sliced at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_bytes(
    data: bytes, offsets: np.ndarray, translation_table: bytes
) -> WordBatch:
    """Tokenize the texts delimited by ``offsets`` in ``data``."""
    normalized = data.translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != SPACE
    is_continuation = np.zeros(len(normalized) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    encoded = slice_bytes(
        normalized.translate(None, b" "), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    ids = encoded.indices.to_numpy()
    return WordBatch(
        encoded.dictionary, ids, np.searchsorted(starts, offsets), starts, ends
    )


def split_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_SPLIT_TABLE
) -> WordBatch:
    """Tokenize each text into words, lowercasing A-Z."""
    return split_bytes(*get_text_buffer(texts), translation_table)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned hash of each word, bit-identical to Spark's ``xxhash64``."""
    digests = map(
        xxhash.xxh64_intdigest,
        words.to_numpy(zero_copy_only=False),
        repeat(_SPARK_SEED),
    )
    return np.fromiter(digests, np.uint64, len(words))


def hash_shingles(words: WordBatch, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word shingle and the number of shingles per text.

    A non-empty text with fewer than ``shingle_size`` words yields one shingle of all its words.
    """
    word_hashes = hash_words(words.vocabulary)
    lengths = words.counts
    # Zero-pad each text so that no shingle extends into the next one.
    offsets = lengths_to_offsets(lengths + shingle_size - 1)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = word_hashes[words.ids]
    rolling_hashes = padded[: offsets[-1]].copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : offsets[-1] + shift]
    shingle_counts = np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
    return (
        mix_hash64(rolling_hashes[concat_ranges(offsets[:-1], shingle_counts)]),
        shingle_counts,
    )
