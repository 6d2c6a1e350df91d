"""Check that step packets are lossless and compaction bounds shard size by distinct entries."""

import pickle
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from careflow.llm.arrays import factorize_keys
from careflow.llm.context_counts import (
    WORD_CONTEXT_KEY_OFFSET,
    CountShard,
    compact_packets,
)
from careflow.llm.step_packets import ShardingScheme, TokenizedTexts
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, words_of

TEXTS = [*EDGE_CASE_TEXTS[1:], "\v lead and\ftrail \r", generate_text(Random(1), 500)]


def test_tokenization_yields_end_marker_and_words():
    vocabulary, ids, bounds = TokenizedTexts.of(pa.array(TEXTS))
    actual = [
        vocabulary.take(token_ids).to_pylist()
        for token_ids in np.split(ids, bounds[1:-1])
    ]
    assert actual == [[b"", *map(str.encode, words_of(text))] for text in TEXTS]


def test_compaction_merges_duplicates_and_preserves_counts():
    sharding = ShardingScheme(1, 1000, pa.array([b"k", b"ka", b"o", b"on", b"one"]))
    (packet,) = (
        pickle.dumps(steps)
        for _, steps in sharding.deal(TokenizedTexts.of(pa.array(TEXTS)))
    )
    compacted = compact_packets([packet] * 100, sharding, budget=3 * len(packet))
    assert sum(map(len, compacted)) < 4 * len(packet)
    single_shard, compacted_shard = (
        CountShard(sharding, None, packets) for packets in ([packet], compacted)
    )
    keys, counts = single_shard.common_counts()
    n_bytes = sum(len(" ".join([*words_of(text), "\n"]).encode()) for text in TEXTS)
    assert counts[keys >> 8 < WORD_CONTEXT_KEY_OFFSET].sum() == n_bytes
    assert np.array_equal(compacted_shard.common_counts(), (keys, 100 * counts))


@pytest.mark.parametrize("largest", [10, 2**62])
def test_factorize_keys_matches_numpy_unique(largest):
    keys = np.random.default_rng(0).integers(largest, size=300).repeat(2)
    for actual, expected in zip(
        factorize_keys(keys.copy()), np.unique(keys, return_inverse=True)
    ):
        assert np.array_equal(actual, expected)
