"""Partition the word bigrams of texts across the shards that compute their byte-level counts.

A word's stem is its shortest prefix that is not a hot prefix. Each bigram is split into two pieces,
both paired with the previous word. The head (the stem's bytes) is partitioned by the previous word,
and the tail (any remaining bytes) by the stem. A single shard therefore sees every occurrence of a
context that includes the previous word, or of a prefix that is not hot. Pieces are shuffled as
compressed text, which is much smaller than the hashed contexts of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from zstandard import ZstdCompressor, ZstdDecompressor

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
from careflow.llm.words import slice_bytes, get_text_buffer

# Words never contain whitespace, so a tab is a safe delimiter within a packet.
_SEPARATOR = ord("\t")
_SPLIT_BYTES = 1 << 18


class TokenizedTexts(NamedTuple):
    """Texts as ``ids`` into ``words``, split at ``bounds``. The empty word marks start and end."""

    words: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize an array of non-null texts."""
        chunks, counts = [], []
        for batch_slice in slice_by_budget(
            pc.binary_length(texts).to_numpy(), _SPLIT_BYTES
        ):
            # Prepend a space so that splitting yields the empty word as the first token.
            padded = pc.binary_replace_slice(
                pc.ascii_lower(texts[batch_slice]), 0, 0, " "
            )
            tokens = pc.ascii_split_whitespace(pc.ascii_rtrim_whitespace(padded))
            chunks.append(tokens.flatten())
            counts.append(tokens.value_lengths())
        encoded = pa.chunked_array(chunks).dictionary_encode().chunks
        ids = np.concatenate([chunk.indices for chunk in encoded])
        words = encoded[0].dictionary.cast(pa.large_binary())
        return cls(words, ids, lengths_to_offsets(np.concatenate(counts)))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, indexed by word ID, over the tokens of each text."""
        return np.add.reduceat(word_values.take(self.ids), self.bounds[:-1])


class PacketCodec:
    """Compresses and decompresses arrays of words and integers."""

    def __init__(self) -> None:
        self._compress = ZstdCompressor(1).compress
        self._expand = ZstdDecompressor().decompress

    def pack_numbers(
        self, values: np.ndarray, offsets: Sequence[int]
    ) -> list[list[bytes]]:
        """Compress each slice of ``values``, split into byte planes for better compression."""
        shifts = range(0, int(values.max(initial=1)).bit_length(), 8)
        planes = [(values >> shift).astype(np.uint8).data for shift in shifts]
        return [
            [self._compress(plane[a:b]) for plane in planes]
            for a, b in pairwise(offsets)
        ]

    def numbers(self, planes: list[bytes], dtype: type = np.int64) -> np.ndarray:
        """Decode the integers of one slice from its compressed byte planes."""
        values = np.frombuffer(self._expand(planes[-1]), np.uint8).astype(dtype)
        for plane in planes[-2::-1]:
            values <<= 8
            values |= np.frombuffer(self._expand(plane), np.uint8)
        return values

    def pack_codes(
        self, codes: np.ndarray, ids: np.ndarray, offsets: Sequence[int]
    ) -> list:
        """Look up the codes for ``ids`` and compress each slice between ``offsets``."""
        return self.pack_numbers(codes.astype(np.int32).take(ids), offsets)

    def pack_words(
        self, words: pa.Array, ids: np.ndarray, offsets: Sequence[int]
    ) -> list[bytes]:
        """Look up the words for ``ids`` and compress each slice between ``offsets``."""
        content, bounds = get_text_buffer(words)
        delimited = np.insert(np.frombuffer(content, np.uint8), bounds[1:], _SEPARATOR)
        words = slice_bytes(delimited, bounds + np.arange(len(bounds)))
        parts = (words.take(ids[a:b]) for a, b in pairwise(offsets))
        return [
            self._compress(part.buffers()[-1][: part.total_values_length])
            for part in parts
        ]

    def words(self, parts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Decode ``parts`` into a sorted vocabulary and each word's index in it."""
        chunks = [np.frombuffer(self._expand(part), np.uint8) for part in parts]
        chunks = [
            slice_bytes(c, np.flatnonzero(np.append(True, c == _SEPARATOR)))
            for c in chunks
        ]
        encoded = pa.chunked_array(chunks, pa.large_binary()).dictionary_encode().chunks
        if not encoded:
            return pa.array([], pa.large_binary()), np.zeros(0, np.int32)
        del chunks
        content, bounds = get_text_buffer(encoded[0].dictionary)
        content = content.translate(None, bytes([_SEPARATOR]))
        words = slice_bytes(content, bounds - np.arange(len(bounds)))
        order = pc.sort_indices(words).to_numpy()
        ranks = invert_permutation(order).astype(np.int32)
        return words.take(order), np.concatenate(
            [ranks.take(chunk.indices) for chunk in encoded]
        )


class BigramRuns(NamedTuple):
    """Compressed, run-length encoded word pairs: each of ``firsts`` has a run of ``seconds``.

    For heads, ``seconds`` holds stem codes. ``texts`` holds the delta-encoded text index of each
    occurrence of a pair.
    """

    firsts: bytes
    lengths: list[bytes]
    seconds: bytes | list[bytes]
    counts: list[bytes]
    texts: list[bytes] | None = None


class BigramPacket(NamedTuple):
    """One shard's bigrams from a batch of texts, for counting or (if ``block`` is set) scoring."""

    heads: BigramRuns
    tails: BigramRuns
    n_texts: int
    block: int | None

    @classmethod
    def summed(
        cls, packets: Sequence[BigramPacket], sharding: ShardingScheme
    ) -> BigramPacket:
        """Merge packets by summing their counts. All pieces are stored in the tail format."""
        codec, (prev_words, pieces, prev_ids, piece_ids) = PacketCodec(), WordPieces.of(
            packets, sharding
        )
        all_runs = (runs for packet in packets for runs in (packet.heads, packet.tails))
        counts = np.concatenate([codec.numbers(runs.counts) for runs in all_runs])
        pairs, pair_ids = factorize_keys(
            piece_ids.astype(np.int64) * len(prev_words) + prev_ids
        )
        piece_ids, prev_ids = np.divmod(pairs, len(prev_words))
        starts = run_starts(piece_ids)
        run_offsets, pair_offsets = (
            np.array([0, 0, len(arr)]) for arr in (starts, pairs)
        )
        empty_runs, merged_runs = map(
            BigramRuns,
            codec.pack_words(pieces, piece_ids[starts], run_offsets),
            codec.pack_numbers(run_lengths(starts, len(pairs)), run_offsets),
            codec.pack_words(prev_words, prev_ids, pair_offsets),
            codec.pack_numbers(
                np.bincount(pair_ids, counts).astype(np.int64), pair_offsets
            ),
        )
        return cls(empty_runs._replace(seconds=empty_runs.counts), merged_runs, 0, None)

    def uses(self, codec: PacketCodec) -> tuple[np.ndarray, np.ndarray]:
        """Return the count of each piece, heads first, and the text index of each occurrence."""
        all_runs = (self.heads, self.tails)
        mask = _mask(self.n_texts)
        counts = [codec.numbers(runs.counts) for runs in all_runs]
        text_ids = [codec.numbers(runs.texts).cumsum() & mask for runs in all_runs]
        return np.concatenate(counts), np.concatenate(text_ids)

    def with_tails_summed(self, codec: PacketCodec) -> BigramPacket:
        """Aggregate counts as if every tail followed the empty word, which is faster to expand."""
        starts = lengths_to_offsets(codec.numbers(self.tails.lengths))
        counts = np.diff(lengths_to_offsets(codec.numbers(self.tails.counts))[starts])
        offsets = np.array([0, len(counts)])
        (seconds,) = codec.pack_words(pa.array([b""]), np.zeros_like(counts), offsets)
        (lengths,), (counts,) = (
            codec.pack_numbers(n, offsets) for n in (np.sign(counts), counts)
        )
        return BigramPacket(
            self.heads, BigramRuns(self.tails.firsts, lengths, seconds, counts), 0, None
        )


class WordPieces(NamedTuple):
    """Dictionary-encoded heads and tails.

    For each piece, ``before`` is the index of its previous word in ``previous``, and ``after`` is
    the index of its bytes in ``spelled``.
    """

    previous: pa.Array
    spelled: pa.Array
    before: np.ndarray
    after: np.ndarray

    @classmethod
    def of(
        cls, packets: Sequence[BigramPacket], sharding: ShardingScheme
    ) -> WordPieces:
        """Decode and concatenate the pieces of each packet, heads before tails."""
        codec = PacketCodec()
        code_to_id = np.zeros(len(sharding.busy) + 1 << 8, np.int32)
        stem_codes = [
            codec.numbers(packet.heads.seconds, np.int32) for packet in packets
        ]
        for codes in stem_codes:
            code_to_id[codes] = 1
        used_codes = np.flatnonzero(code_to_id)
        packed_stems = codec.pack_words(
            sharding.spell_stems(used_codes),
            np.arange(len(used_codes)),
            [0, len(used_codes)],
        )
        pieces, indices = codec.words(
            [*packed_stems, *(packet.tails.firsts for packet in packets)]
        )
        code_to_id[used_codes], tail_ids = np.split(indices, [len(used_codes)])
        parts = [
            part
            for packet in packets
            for part in (packet.heads.firsts, packet.tails.seconds)
        ]
        prev_words, pending_ids = codec.words(parts)
        prev_ids = [pending_ids[:0]]
        piece_ids = [tail_ids[:0]]
        for (heads, tails, *_), codes in zip(packets, stem_codes):
            head_runs = codec.numbers(heads.lengths)
            tail_runs = codec.numbers(tails.lengths)
            head_end = len(head_runs)
            tail_end = len(head_runs) + tail_runs.sum()
            prev_ids += [
                pending_ids[:head_end].repeat(head_runs),
                pending_ids[head_end:tail_end],
            ]
            piece_ids += [
                code_to_id.take(codes),
                tail_ids[: len(tail_runs)].repeat(tail_runs),
            ]
            pending_ids = pending_ids[tail_end:]
            tail_ids = tail_ids[len(tail_runs) :]
        return cls(
            prev_words, pieces, np.concatenate(prev_ids), np.concatenate(piece_ids)
        )


def _mask(n_values: int) -> int:
    return (1 << (n_values - 1).bit_length()) - 1


class ShardingScheme(NamedTuple):
    """The shard count, the number of events a shard expands at once, and the hot word prefixes.

    The hot prefixes (``busy``) affect only which shard stores a count, never its value.
    """

    n_shards: int
    part_events: int
    busy: pa.Array

    def busy_hashes(self) -> pa.Array:
        """Return the context hash of each hot prefix, computed over all of its bytes."""
        content, bounds = get_text_buffer(self.busy)
        _, hashes = cm.hash_prefixes(np.frombuffer(content, np.uint8), bounds)
        return pa.array(hashes[bounds[1:] - 1])

    def stems(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the stem length and stem code of each encoded word.

        A code packs the 1-based index of a hot prefix (0 for none) with the stem's last byte.
        """
        lengths = np.diff(bounds)
        parents = np.zeros(len(bounds) - 1, np.int64)
        active = np.flatnonzero(lengths > 1)
        hashes = 0
        hot_hashes = self.busy_hashes()
        depth = 0
        while len(active):
            hashes = hashes + cm.byte_hash_terms(
                np.int64(depth), data[bounds[active] + depth]
            )
            prefix_ids = pc.index_in(hashes, hot_hashes).fill_null(-1).to_numpy() + 1
            depth = depth + 1
            matched = np.flatnonzero(prefix_ids)
            lengths[active.compress(prefix_ids == 0)], parents[active[matched]] = (
                depth,
                prefix_ids[matched],
            )
            still_active = lengths[active] > depth + 1
            active = active.compress(still_active)
            hashes = hashes.compress(still_active)
        return lengths, parents << 8 | data[bounds[:-1] + lengths - 1]

    def spell_stems(self, codes: np.ndarray) -> pa.Array:
        """Decode stem codes into their byte strings."""
        parents = pa.concat_arrays([pa.array([b""], self.busy.type), self.busy])
        content, bounds = get_text_buffer(parents.take(codes >> 8))
        data = np.insert(np.frombuffer(content, np.uint8), bounds[1:], codes & 0xFF)
        return slice_bytes(data, bounds + np.arange(len(bounds)))

    def deal(
        self, tokens: TokenizedTexts, block: int | None = None
    ) -> Iterator[tuple[int, BigramPacket]]:
        """Partition the bigrams of ``tokens``, yielding ``(shard, packet)`` per non-empty shard."""
        words = tokens.words
        prev_ids = tokens.ids
        next_ids = np.roll(tokens.ids, -1)
        data, bounds = cm.encode_words(words)
        lengths, codes = self.stems(data, bounds)
        stems, stem_ids = factorize_keys(codes)
        word_keys, stem_keys = (
            n << 32 | stem_ids for n in self._shards_of(data, bounds, lengths)
        )
        n_texts = len(tokens.bounds) - 1
        text_ids = (
            None
            if block is None
            else lengths_to_segment_ids(np.diff(tokens.bounds)).astype(np.int32)
        )
        heads = self._runs(
            word_keys,
            (words, prev_ids),
            (stems, stem_ids.take(next_ids)),
            text_ids,
            n_texts,
        )
        encoded_words = slice_bytes(data, bounds)
        tail_idx = np.flatnonzero((lengths < np.diff(bounds))[next_ids])
        text_ids = None if block is None else text_ids[tail_idx]
        tails = self._runs(
            stem_keys,
            (encoded_words, next_ids[tail_idx]),
            (words, prev_ids[tail_idx]),
            text_ids,
            n_texts,
        )
        for shard, ((n_heads, head), (n_tails, tail)) in enumerate(zip(heads, tails)):
            if n_heads or n_tails:
                yield shard, BigramPacket(head, tail, n_texts, block)

    def _shards_of(
        self, data: np.ndarray, bounds: np.ndarray, stem_lengths: np.ndarray
    ) -> list:
        """Return the shard IDs of the encoded words and the shard IDs of their stems."""
        _, hashes = cm.hash_prefixes(data, bounds)
        ends = bounds[1:] - 1, bounds[:-1] + stem_lengths - 1
        return [(hashes[end] % np.uint64(self.n_shards)).view(np.int64) for end in ends]

    def _runs(
        self,
        sort_keys: np.ndarray,
        first: tuple[pa.Array, np.ndarray],
        second: tuple[pa.Array | np.ndarray, np.ndarray],
        text_ids: np.ndarray | None,
        n_texts: int,
    ) -> Iterator[tuple[int, BigramRuns]]:
        """Return ``(run count, runs)`` for each shard.

        ``sort_keys`` orders the first words and holds their shard IDs in its upper 32 bits.
        """
        (firsts, first_ids), (seconds, second_ids) = first, second
        _, shard_order = sort_with_indices(sort_keys.copy())
        codec = PacketCodec()
        id_bits = len(seconds).bit_length()
        mask = _mask(n_texts)
        keys = (invert_permutation(shard_order) << id_bits)[first_ids]
        keys |= second_ids
        if text_ids is None:
            keys.sort()
        else:
            keys, order = sort_with_indices(keys)
            text_ids = np.append(text_ids.take(order), np.int32(0))
        starts = run_starts(keys)
        pairs = keys.take(starts)
        runs = run_starts(pairs >> id_bits)
        run_first_ids = shard_order[pairs[runs] >> id_bits]
        run_offsets = np.searchsorted(
            sort_keys[run_first_ids] >> 32, np.arange(self.n_shards + 1)
        )
        pair_offsets = np.append(runs, len(pairs))[run_offsets]
        packed_text_ids = [None] * self.n_shards
        if text_ids is not None:
            occurrence_offsets = np.append(starts, len(keys))[pair_offsets]
            deltas = np.diff(text_ids, prepend=np.int32(0)) & mask
            deltas[occurrence_offsets] = text_ids[occurrence_offsets]
            packed_text_ids = codec.pack_numbers(deltas, occurrence_offsets)
        pack_seconds = (
            codec.pack_words if isinstance(seconds, pa.Array) else codec.pack_codes
        )
        packed = map(
            BigramRuns,
            codec.pack_words(firsts, run_first_ids, run_offsets),
            codec.pack_numbers(run_lengths(runs, len(pairs)), run_offsets),
            pack_seconds(seconds, pairs & (1 << id_bits) - 1, pair_offsets),
            codec.pack_numbers(run_lengths(starts, len(keys)), pair_offsets),
            packed_text_ids,
        )
        return zip(np.diff(run_offsets), packed)
