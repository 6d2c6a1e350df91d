"""Test token ids against the tokenizer, first-fit against linear search, and packing round trips."""

import os
import tracemalloc
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from careflow.llm import token_ids
from careflow.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    pack_first_fit,
    pack_documents,
)
from careflow.llm.queries import packed_sequences
from careflow.llm.token_ids import ID_TYPE, TextEncoder
from tests.compare import to_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

TEXT_FRAGMENTS = [*"  \n\n\t\r\x1c\x85\xa0 ᠎  　aé日1.\x00", "'s", "<|endoftext|>"]


def load(name=TOKENIZER_FILE):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return TextEncoder(tokenizer_json), tokenizer


@pytest.fixture(scope="module")
def loaded():
    return load()


def encode_to_bytes(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], ID_TYPE).tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_segment_encoding_matches_full_text_encoding(loaded, texts):
    encoder, tokenizer = loaded
    assert encoder.encode(pa.array(texts), 1).to_pylist() == [
        encode_to_bytes(tokenizer, t) for t in texts
    ]


def test_segment_cache_has_low_memory_overhead():
    encoder, _ = load()
    encoder.encode(pa.array(["a first text"]), 1)
    num_words = 30_000
    texts = pa.array([" ".join(f"w{i}" for i in range(num_words))])
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts, 1)
        python_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        python_bytes + pa.total_allocated_bytes() - initial_arrow_bytes < 60 * num_words
    )


def test_cache_eviction_bounds_memory_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(token_ids, "_MEMORY_BYTES", 8_000)
    monkeypatch.setattr(token_ids, "_CUTS_PER_CALL", 7)
    encoder, tokenizer = load()
    rng = Random(1)
    initial_arrow_bytes = pa.total_allocated_bytes()
    for text in ["x" * 20_000, "", *(generate_text(rng, 100) for _ in range(60))]:
        assert encoder.encode(pa.array([text]), 1).to_pylist() == [
            encode_to_bytes(tokenizer, text)
        ]
    assert pa.total_allocated_bytes() - initial_arrow_bytes < 16_000


@pytest.mark.parametrize(("chosen", "used"), [(None, "false"), ("true", "true")])
def test_vectored_io_is_disabled_unless_explicitly_enabled(spark, chosen, used):
    session = spark.newSession()
    conf_key = "parquet.hadoop.vectored.io.enabled"
    if chosen:
        session.conf.set(conf_key, chosen)
    pack_documents(make_documents(session, ["a"]))
    assert session.conf.get(conf_key, None) == used


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    encoder, tokenizer = load("word_bpe_49k.json")
    texts = ["Two  Words", ""]
    assert encoder.encode(pa.array(texts), 1).to_pylist() == [
        encode_to_bytes(tokenizer, t) for t in texts
    ]


@given(st.lists(st.integers(1, 16), max_size=70))
def test_first_fit_matches_linear_search(lengths):
    bin_loads = [0] * len(lengths)
    for length, bin_index, offset in zip(
        lengths, *pack_first_fit(lengths, 16), strict=True
    ):
        assert bin_index == next(
            n for n, filled in enumerate(bin_loads) if filled + length <= 16
        )
        assert offset == bin_loads[bin_index]
        bin_loads[bin_index] += length


def test_documents_round_trip_through_packed_sequences(spark, loaded):
    rng = Random(1)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(rng, rng.randint(1, 60)) for _ in range(150)]
        + ["tie"] * 30
    )
    docs = make_documents(spark, texts, "length", "offset", "sequence_id")
    chunks = pack_documents(docs, capacity=96, group_pieces=700)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(chunks, 96, 7).collect()
    }
    restored = [b""] * len(texts)
    placements = sorted(to_sorted_rows(chunks))
    for doc_id, start, length, _, _, sequence_id, offset in placements:
        assert 4 * start == len(restored[doc_id])
        restored[doc_id] += sequences[sequence_id].ids[
            4 * offset : 4 * (offset + length)
        ]
    assert restored == [encode_to_bytes(loaded[1], text) for text in texts]
    for row in sequences.values():
        padding = np.frombuffer(row.ids, ID_TYPE)[row.n_tokens :].tolist()
        assert padding == [7] * (
            0 if row.n_tokens.bit_count() == 1 else 96 - row.n_tokens
        )
    repacked = pack_documents(docs.repartition(3), capacity=96, group_pieces=700)
    assert sorted(to_sorted_rows(repacked)) == placements


def test_corpus_is_packed_contiguously_with_little_padding(spark, medium_dir, loaded):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    ids = {
        doc_id: encode_to_bytes(loaded[1], text)
        for doc_id, text in zip(docs["doc_id"], docs["text"])
    }
    chunks = (
        packed_sequences(spark, medium_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    for chunk in chunks.itertuples():
        encoded_doc = ids[chunk.doc_id]
        assert chunk.ids_crc32 == zlib.crc32(
            encoded_doc[4 * chunk.start :][: 4 * chunk.length]
        )
        assert 4 * chunk.doc_tokens == len(encoded_doc)
    end_offsets = chunks.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == chunks.offset + chunks.length
    ).all() and end_offsets.max() <= 2048
    assert 4 * chunks.length.sum() == sum(map(len, ids.values()))
    assert chunks.length.sum() > 0.99 * 2048 * chunks.sequence_id.nunique()


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, None)], "doc_id long, text string"
    )
    placements = pack_documents(docs).select("offset", "doc_id", "length")
    assert sorted(to_sorted_rows(placements)) == [(0, 1, 2), (2, 1, 2), (4, None, 1)]
    assert assemble_sequences(pack_documents(docs.limit(0))).collect() == []
