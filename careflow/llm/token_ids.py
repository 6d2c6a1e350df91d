"""Encode batches of texts as token IDs using a ``tokenizers`` vocabulary file.

A byte-level tokenizer never merges across the start of a whitespace run, or between a letter and
the punctuation after it. Texts are split at those points, and each distinct segment is encoded once
and cached.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from careflow.llm.arrays import lengths_to_offsets, invert_permutation
from careflow.llm.words import SPACE, slice_bytes, get_text_buffer

ID_TYPE = np.dtype("<u4")

# Above this cache size, a worker keeps only the older half, which holds the common segments.
_MEMORY_BYTES = 24 * 1024 * 1024
_CUTS_PER_CALL = 2_000


class TextEncoder:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Special-token strings in the input are encoded as plain text, so documents cannot inject them.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        # Cache in Arrow: Python objects use four times the memory, which a worker never releases.
        self._known_cuts = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, eos_id: int) -> pa.Array:
        """Return each text's token IDs followed by ``eos_id``, packed as little-endian uint32."""
        encoded = (
            self._encode_by_cuts(texts) if self._can_cut else self._encode_whole(texts)
        )
        eos = pa.scalar(np.array(eos_id, ID_TYPE).tobytes(), encoded.type)
        return pc.binary_join_element_wise(encoded, eos, pa.scalar(b"", encoded.type))

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(enc.ids, ID_TYPE).tobytes() for enc in encodings],
            pa.large_binary(),
        )

    def _encode_by_cuts(self, texts: pa.Array) -> pa.Array:
        data, bounds = get_text_buffer(texts)
        split_points = _find_split_points(np.frombuffer(data, np.uint8), bounds)
        segments = slice_bytes(data, split_points).dictionary_encode()
        ids, id_bounds = get_text_buffer(
            self._encode_distinct(segments.dictionary).take(segments.indices)
        )
        return slice_bytes(ids, id_bounds[np.searchsorted(split_points, bounds)])

    def _encode_distinct(self, segments: pa.Array) -> pa.Array:
        """Return the token IDs of each segment, encoding and caching any cache misses."""
        if self._known_cuts.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            half = len(self._known_cuts) // 2
            self._known_cuts, self._known_ids = (
                self._known_cuts[:half],
                self._known_ids[:half],
            )
        indices = pc.index_in(self._known_cuts, segments)
        hits = indices.drop_null().to_numpy()
        cached_ids = self._known_ids.filter(indices.is_valid())
        misses = np.delete(np.arange(len(segments)), hits)
        uncached = segments.take(misses)
        batch_starts = range(0, len(misses), _CUTS_PER_CALL)
        new_ids = [
            self._learn(uncached[start : start + _CUTS_PER_CALL])
            for start in batch_starts
        ]
        self._known_cuts = pa.concat_arrays([self._known_cuts, uncached])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        # The arrays grow on each call, so their old buffers would otherwise accumulate in the pool.
        pa.default_memory_pool().release_unused()
        order = invert_permutation(np.concatenate([hits, misses]))
        return pa.concat_arrays([cached_ids, *new_ids]).take(order)

    def _learn(self, segments: pa.Array) -> pa.Array:
        """Encode segments in one call, then split the IDs per segment using token byte lengths."""
        strings = (
            segments.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        (encoding,) = self._tokenizer.encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        segment_bounds = lengths_to_offsets(pc.binary_length(segments).to_numpy())
        id_bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), segment_bounds
        )
        return slice_bytes(ids, id_bounds * ID_TYPE.itemsize)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _find_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the texts can be split safely.

    These are the text boundaries, each space or newline that definitely does not follow whitespace,
    and each period or comma that follows an ASCII letter.
    """
    space_idx = np.flatnonzero((data == SPACE) | (data == ord("\n")))
    prev1, prev2, prev3 = (data.take(space_idx - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, all non-ASCII whitespace starts with C2, E1, E2 or E3.
    may_follow_space = (
        (prev1 <= SPACE) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[space_idx[~may_follow_space]] = True
    punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = data.take(punct_idx - 1, mode="clip") | 0x20
    is_split[punct_idx[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = True
    is_split[bounds] = True
    return np.flatnonzero(is_split)


@dataclass
class Vocabulary:
    """The contents of a vocabulary file. Broadcast it so workers reuse one encoder per job."""

    definition: str

    @cached_property
    def encoder(self) -> TextEncoder:
        """The encoder, created lazily on first access."""
        return TextEncoder(self.definition)
