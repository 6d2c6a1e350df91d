"""Quality model tests: reference forward pass, numerical gradient check and held-out accuracy."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careflow.llm import tables
from careflow.llm.byte_cnn import STRIDE, KERNEL_SIZE, ByteCnn, TextChunks
from careflow.llm.quality import train_quality_model, score_quality
from careflow.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)


def random_network():
    rng = np.random.default_rng(1)
    return ByteCnn(
        *(rng.normal(0, 0.2, param.shape) for param in ByteCnn.untrained(rng))
    )


def reference_chunk_logit(model, chunk):
    windows = [chunk[start : start + KERNEL_SIZE] for start in range(2 * STRIDE)]
    activations = [
        model.filters[range(KERNEL_SIZE), list(window)].sum(axis=0)
        for window in windows
    ]
    hidden = np.maximum(
        np.max(activations, axis=0) @ model.hidden + model.hidden_bias, 0
    )
    return hidden @ model.output + model.output_bias[0]


def test_strided_prediction_matches_per_chunk_reference():
    model = random_network()
    texts = [
        "",
        "é",
        *(generate_text(Random(size), 200)[:size] for size in (60, 122, 128, 190, 500)),
    ]
    chunks = TextChunks.of(pa.array(texts))
    text_indices = np.repeat(range(len(texts)), chunks.per_text)
    for i, score in enumerate(model.predict(pa.array(texts))):
        text_chunks = chunks.rows(np.flatnonzero(text_indices == i))
        reconstructed = (
            text_chunks[:, :STRIDE].tobytes() + text_chunks[-1, STRIDE:].tobytes()
        )
        assert reconstructed.strip(b"\xff") == texts[i].encode()
        chunk_logits = [reference_chunk_logit(model, chunk) for chunk in text_chunks]
        logit = np.average(chunk_logits, weights=chunks.fill[text_indices == i])
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), rel=1e-5)
        assert score == pytest.approx(model.predict(pa.array([texts[i]]))[0], rel=1e-9)


def test_gradients_match_finite_differences():
    model = random_network()
    rng = np.random.default_rng(2)
    chunks = rng.integers(256, size=(2, 2, 2 * STRIDE + KERNEL_SIZE - 1))
    labels = np.array([0, 1])

    def compute_loss(network):
        logits = np.array(
            [
                np.mean([reference_chunk_logit(network, c) for c in doc])
                for doc in chunks
            ]
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in model.gradients(chunks, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss(
            model._replace(**{name: getattr(model, name) + step})
        ) - compute_loss(model)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_held_out_accuracy(spark, medium_dir):
    scored_df = quality_scores(spark, medium_dir).filter("held_out")
    labeled_df = scored_df.join(tables.read(spark, medium_dir, "labels"), "doc_id")
    positive_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[0] <= 0.1 and positive_rates[1] >= 0.97


def test_scoring_uses_full_text_and_handles_edge_cases(spark):
    rng = Random(3)
    # The low-quality text is synthetic: prose with symbols between its words.
    texts = [
        generate_text(rng, 80).replace(" ", " " if n % 2 else "### ") for n in range(60)
    ] + [None]
    rows = [(n, n % 2) for n in range(61)] + [(0, 0), (1, None), (None, 1), (999, 1)]
    labels_df = spark.createDataFrame(rows, "doc_id long, label int")
    model = train_quality_model(
        make_documents(spark, texts, "label", "chunks"), labels_df, steps=60
    )
    clean_prefix = generate_text(rng, 2000)
    eval_texts = [
        clean_prefix,
        clean_prefix + generate_text(rng, 20_000).replace(" ", "### "),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_quality(make_documents(spark, eval_texts, "quality"), model)
    clean_score, noisy_score, *edge_scores = collect_by_id(scored_df, "quality")
    assert clean_score > 0.9 > 0.1 > noisy_score
    assert edge_scores[0] == edge_scores[1] and all(
        0 <= score <= 1 for score in edge_scores
    )


def test_model_trained_without_labels_scores_one_half(spark):
    model = train_quality_model(
        make_documents(spark, []), spark.createDataFrame([], "doc_id long, label int")
    )
    assert collect_by_id(
        score_quality(make_documents(spark, ["a", None]), model), "quality"
    ) == [0.5, 0.5]
    assert score_quality(make_documents(spark, []), model).collect() == []
