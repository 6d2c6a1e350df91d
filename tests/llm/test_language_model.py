"""Test unigram scores against reference counts, and context mixing invariants and held-out loss."""

import math
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from careflow.llm import context_mixing as cm
from careflow.llm import language_model
from careflow.llm.context_counts import CountShard
from careflow.llm.language_model import score_texts, train_language_model
from careflow.llm.words import hash_words
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    words_of,
)

RNG = Random(1)
TRAINING = (
    [generate_text(RNG, RNG.randint(1, 300)) for _ in range(200)]
    + ["new york"] * 60
    + EDGE_CASE_TEXTS
)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_documents(spark, TRAINING, "word", "count"))


def counts_of(model, events):
    contexts = model.contexts
    packets = [row.packet for row in contexts.table.collect()]
    return CountShard(contexts.sharding, contexts.shared.value, packets).counts(events)


def reference_bit_contexts(text):
    """Yield each bit of a text with its five contexts and the preceding bits of the same byte."""
    context = bigram_context = b" "
    for byte in "".join(f"{word} " for word in words_of(text)).encode() + bytes(
        [cm.END_BYTE]
    ):
        keys = [
            *((order, context[-order:]) for order in cm.CONTEXT_ORDERS),
            ("whole", context),
        ]
        keys.append(("pair", bigram_context))
        for pos, bit in enumerate(f"{byte:08b}"):
            yield [(key, f"{byte:08b}"[:pos]) for key in keys], int(bit)
        context = (b"" if context.endswith(b" ") else context) + bytes([byte])
        bigram_context = (
            context if context.endswith(b" ") else bigram_context + bytes([byte])
        )


@pytest.mark.parametrize(
    "shard_events, n_broadcast",
    [(500, 0), (500, 20), (10**6, 10**4), (50, 0), (50, 3), (50, 10**4)],
)
def test_scores_use_exact_counts_for_any_shard_and_broadcast_size(
    spark, shard_events, n_broadcast
):
    rng = Random(7)
    texts = [
        f"{generate_text(rng, 40)} {rng.getrandbits(64):x}" for _ in range(50)
    ] + EDGE_CASE_TEXTS[:7]
    bit_counts = Counter(
        (key, bit)
        for text in texts[::2]
        for keys, bit in reference_bit_contexts(text)
        for key in keys
    )
    model = train_language_model(
        make_documents(spark, texts[::2]), shard_events, n_broadcast
    )
    expected = []
    for text in texts:
        contexts, bits = zip(*reference_bit_contexts(text))
        counts = [
            [[bit_counts[key, bit] for key in keys] for bit in (0, 1)]
            for keys in zip(*contexts)
        ]
        last_bytes = np.array(
            [last[0] + 1 for ((_, last), _), *_ in contexts[::8]], np.uint64
        )
        events = cm.ByteEvents(last_bytes, None, None, np.packbits(bits))
        counts = np.array(counts, np.float32).reshape(cm.NUM_PREDICTORS, 2, -1, 8)
        expected.append(cm.ContextMixer(model.summary).costs(events, counts).sum())
    scored = score_texts(make_documents(spark, texts), model, n_broadcast)
    assert collect_by_id(scored, "bits") == pytest.approx(expected, rel=1e-5)


def test_unseen_context_has_zero_counts(model):
    words = pa.array([f"unseen{i}".encode() for i in range(5000)])
    events = cm.build_first_byte_events(
        words, hash_words(words), np.arange(5000), np.full(5000, ord("k"))
    )
    assert not np.any(counts_of(model, events)[-2:])


def test_previous_word_disambiguates_words_with_same_prefix(spark):
    model = train_language_model(make_documents(spark, ["new york", "last year"] * 50))
    docs = make_documents(spark, ["new york", "last year", "new year", "last york"])
    bits = collect_by_id(score_texts(docs, model), "bits")
    assert max(bits[:2]) + 2 < min(bits[2:])


def test_near_certain_bits_still_update_mixer_weights():
    words = pa.array([b"word"])
    events = cm.build_first_byte_events(
        words, hash_words(words), *np.zeros((2, 1000), int)
    )
    counts = np.zeros((cm.NUM_PREDICTORS, 2, 1000, 8), np.float32)
    counts[:, 0] = 21
    mixer = cm.ContextMixer()
    mixer.learn(events, counts, np.ones(1000))
    assert (mixer.weights - cm.ContextMixer().weights).max() > 0.01


@pytest.mark.parametrize("max_broadcast_words", [0, 40, 10**6])
def test_unigram_scores_are_exact_for_any_broadcast_limit(
    spark, model, max_broadcast_words
):
    counts = Counter(token for text in TRAINING for token in [*words_of(text), None])
    texts = [
        *EDGE_CASE_TEXTS,
        TRAINING[0],
        generate_text(Random(2), 500),
        "never seen, never",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token] for token in [*words_of(text), None]]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), np.count_nonzero(token_counts).item(), score)
        )
    docs = make_documents(spark, texts, "row", "bits", "others")
    scored = score_texts(docs.union(docs), model, max_broadcast_words)
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    assert_rows_equal(scored.select(scored.columns[:4]), expected * 2)


def test_next_byte_probabilities_sum_to_one(model):
    mixer = cm.ContextMixer(model.summary)
    for word in (b"", b"ka", b"unheard-of"):
        words = pa.array([word])
        events = cm.build_first_byte_events(
            words, hash_words(words), np.zeros(256, int), np.arange(256)
        )
        costs = mixer.costs(events, counts_of(model, events))
        assert (0.5**costs).sum() == pytest.approx(1, 1e-4)


def test_bits_per_byte_is_low_for_held_out_text_and_high_for_noise(spark, model):
    rng = Random(3)
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789 ", k=2000))
    scored = score_texts(
        make_documents(
            spark, [generate_text(rng, 2000), noise, "new york", "york new"]
        ),
        model,
    )
    held_out_bpb, noise_bpb, in_order_bpb, reversed_bpb = collect_by_id(
        scored, "bits_per_byte"
    )
    # The text generator has an entropy of about 1.5 bits per byte.
    assert 1.4 < held_out_bpb < 1.75 and noise_bpb > 5
    assert in_order_bpb < reversed_bpb / 2


def test_online_learning_beats_equal_weights_on_held_out_words(model):
    counts = Counter(pairwise(["", *words_of(generate_text(Random(4), 3000))]))
    previous, words = map(pa.array, zip(*counts))
    events, event_indices, word_indices = cm.build_within_word_events(
        words, hash_words(previous)
    )
    weights = np.bincount(event_indices, np.array(list(counts.values()))[word_indices])
    trained_loss, baseline_loss = (
        cm.ContextMixer(summary).costs(events, counts_of(model, events)) @ weights
        for summary in (model.summary, None)
    )
    assert trained_loss < 0.98 * baseline_loss


def test_score_depends_only_on_normalised_text(spark, model):
    text = generate_text(Random(5), 40)
    texts = [text, *EDGE_CASE_TEXTS, "\n" + text.replace(" ", " \t").replace("k", "K")]
    coalesced = collect_by_id(
        score_texts(make_documents(spark, texts).coalesce(1), model), "bits", "n_bytes"
    )
    partitioned = collect_by_id(
        score_texts(make_documents(spark, texts), model), "bits", "n_bytes"
    )
    assert np.allclose(coalesced, partitioned) and np.allclose(
        coalesced[0], coalesced[-1]
    )
    assert coalesced[0][1] == len(text.encode()) + 2
    assert coalesced[1] == coalesced[2] == coalesced[3] and coalesced[1][1] == 1


def test_empty_training_set_gives_uniform_probabilities(spark):
    model = train_language_model(make_documents(spark, []))
    scored = score_texts(make_documents(spark, ["some text", None]), model)
    assert (
        collect_by_id(scored, "n_known", "unigram_log10_probability") == [(0, 0.0)] * 2
    )
    assert collect_by_id(scored, "bits_per_byte") == pytest.approx([8, 8])
    assert score_texts(make_documents(spark, []), model).count() == 0


def test_cached_costs_match_uncached_costs(spark, model):
    text = generate_text(Random(6), 2000) * 150
    scored = score_texts(make_documents(spark, [text] * 4).coalesce(1), model)
    assert len(set(collect_by_id(scored, "bits"))) == 1


def test_stored_counts_are_smaller_than_training_text(spark):
    rng = Random(8)
    texts = [generate_text(rng, 500) for _ in range(100)]
    model = train_language_model(
        make_documents(spark, texts).coalesce(2), shard_events=5000
    )
    assert model.contexts.sharding.n_shards > 1
    stored_bytes = sum(len(row.packet) for row in model.contexts.table.collect())
    assert stored_bytes < len(" ".join(texts).encode())


def test_shard_replication_and_batching_do_not_change_scores(spark, model, monkeypatch):
    rng = Random(9)
    docs = make_documents(
        spark, [generate_text(rng, 200) for _ in range(60)] + EDGE_CASE_TEXTS[:7]
    )
    expected = collect_by_id(score_texts(docs, model, 40), "bits", "n_known")
    for limit in ("SHARD_EVENTS", "_SUMMED_BYTES", "_PRICED_BYTES"):
        monkeypatch.setattr(language_model, limit, 1000)
    sharding = model.contexts.sharding._replace(part_events=1000)
    small_batch_model = replace(
        model, contexts=replace(model.contexts, sharding=sharding)
    )
    assert (
        collect_by_id(score_texts(docs, small_batch_model, 40), "bits", "n_known")
        == expected
    )
