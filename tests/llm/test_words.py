"""Tests for tokenization and shingle hashing, with regular expressions as the reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from careflow.llm.arrays import slice_by_budget
from careflow.llm.runtime import add_computed_columns, text_or_empty
from careflow.llm.tables import filter_most_frequent, sample_labels
from careflow.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    hash_shingles,
    split_words,
)
from tests.llm.corpus import collect_by_id, make_documents, words_of

TEXTS = st.lists(st.text("aAbÉ1_. \n\x0b\x00\x85\U0001f600", max_size=30), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_regex_reference(texts):
    patterns = {
        WHITESPACE_SPLIT_TABLE: r"[^\x20\x09-\x0D]+",
        PUNCTUATION_SPLIT_TABLE: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for split_table, pattern in patterns.items():
        words = split_words(pa.array(["skipped", *texts])[1:], split_table)
        decoded = [
            word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
        ]
        actual = [
            decoded[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
        ]
        assert actual == [words_of(text, pattern) for text in texts]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_consistent_and_collision_free(texts, width):
    hashes, _ = hash_shingles(split_words(pa.array(texts, pa.string())), width)
    shingles = [
        tuple(words[start : start + width])
        for words in filter(None, map(words_of, texts))
        for start in range(max(len(words) - width + 1, 1))
    ]
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_slices_respect_budget_except_for_oversized_items():
    slices = slice_by_budget(np.array([2, 3, 0, 9, 1, 4, 1]), 5)
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_rows_stay_aligned_across_slices_and_invalid_utf8_is_replaced(spark):
    docs_df = make_documents(
        spark, ["x" * 2_000_000] * 3 + [None, "ab"], "size", "a.b"
    ).coalesce(1)
    text_col = text_or_empty(F.concat("text", F.lit(b"\xff").cast("string")))
    result_df = add_computed_columns(
        docs_df,
        lambda texts: [list(map(len, texts.to_pylist()))],
        "size long",
        text_col,
    )
    assert result_df.columns == docs_df.columns
    assert collect_by_id(result_df, "size") == [2_000_001] * 3 + [0, 3]


def test_filter_most_frequent_respects_row_limit(spark):
    counts_df = spark.createDataFrame(
        [(n,) for n in (1, 1, 2, 3, 4, 7, 8)], "count long"
    )
    assert [
        filter_most_frequent(counts_df, limit).count() for limit in (0, 2, 3, 6, 7)
    ] == [0, 1, 3, 5, 7]


def test_label_sample_is_bounded_and_independent_of_partitioning(spark):
    labels_df = spark.range(3000).selectExpr("id % 2000 AS doc_id", "id % 3 AS label")
    sample_a, sample_b = (
        set(sample_labels(labels_df.repartition(n), 50).collect()) for n in (1, 5)
    )
    assert sample_a == sample_b and len({row.doc_id for row in sample_a}) == 50
    assert {row.label for row in sample_a} == {0, 1}
