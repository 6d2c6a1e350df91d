"""Pack tokenized documents into fixed-length training sequences with little padding.

Each document is split into full-length chunks and a shorter remainder. Chunks are hash-partitioned
into groups of a few thousand, and each group is packed independently with first-fit decreasing bin
packing, using a tournament tree to find the first sequence with enough free space. The number of
groups grows with the corpus, so group size stays bounded.

Token ids are stored as binary: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import math
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from careflow.llm.runtime import map_text_slices, prepare_workers
from careflow.llm.token_ids import ID_TYPE, Vocabulary
from careflow.llm.words import slice_bytes, get_text_buffer

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
PAD_TOKEN_ID = 0
CHUNKS_PER_GROUP = 5_000
TOKENIZER_FILE = "byte_bpe_50k.json"

_SEQUENCE_BITS = 32


def pack_first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the first bin that fits it; return the bin indices and in-bin offsets."""
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    # Each tree node stores the maximum free space of any bin in its subtree.
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        if length > capacity:
            raise ValueError(
                f"a piece of {length} tokens exceeds the capacity of {capacity}"
            )
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``; other input columns are ignored. A null or empty text yields one
    chunk containing only the EOS token. Duplicate rows are not removed. ``tokenizer_path`` defaults
    to ``TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable. The
    vocabulary is broadcast, so the file is only needed on the driver.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary(path.read_text("utf-8"))
    )

    def chunk_batches(batches):
        encoder = vocabulary.value.encoder
        for batch in batches:
            ids, byte_offsets = get_text_buffer(encoder.encode(batch["text"], eos_id))
            token_counts = np.diff(byte_offsets) // ID_TYPE.itemsize
            chunk_counts = -(-token_counts // capacity)
            doc_idx = lengths_to_segment_ids(chunk_counts)
            starts = concat_ranges(0, chunk_counts) * capacity
            lengths = np.minimum(token_counts[doc_idx] - starts, capacity)
            chunks = slice_bytes(ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize)
            yield batch["doc_id"].take(doc_idx), starts, lengths, token_counts[
                doc_idx
            ], chunks

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_text_slices(docs.select("doc_id", "text"), chunk_batches, schema)


def estimate_num_groups(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_pieces: int = CHUNKS_PER_GROUP,
) -> int:
    """Estimate the group count for at most about ``group_pieces`` chunks each, at one token per byte."""
    num_docs, total_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return max(1, math.ceil((num_docs + (total_bytes or 0) / capacity) / group_pieces))


def assign_chunks_to_sequences(
    chunks: DataFrame, num_groups: int, capacity: int = SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, each chunk's position within its sequence.

    Only ``doc_id``, ``start`` and ``length`` are read; other columns are passed through. Ties in
    length are broken by ``doc_id`` and ``start``, so the result is independent of the partitioning.
    """
    prepare_workers(chunks.sparkSession)
    unassigned_df = chunks.drop("sequence_id", "offset")
    group_id = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "start", "length"), F.lit(num_groups)
    )
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
    ]

    def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.drop_columns("sequence_id").sort_by(sort_keys)
        bins, offsets = pack_first_fit(table["length"].to_pylist(), capacity)
        sequence_ids = pa.array(
            np.array(bins, np.int64) + (key[0].as_py() << _SEQUENCE_BITS)
        )
        assigned = table.append_column("sequence_id", sequence_ids)
        return assigned.append_column("offset", pa.array(offsets, pa.int64()))

    schema = (
        StructType([*unassigned_df.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    grouped = unassigned_df.withColumn("sequence_id", group_id).groupBy("sequence_id")
    return grouped.applyInArrow(pack_group, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    group_pieces: int = CHUNKS_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Run :func:`tokenize_and_chunk`, then :func:`assign_chunks_to_sequences`.

    Empty input yields an empty result.
    """
    chunks = tokenize_and_chunk(docs, tokenizer_path, capacity, eos_id)
    return assign_chunks_to_sequences(
        chunks, estimate_num_groups(docs, capacity, group_pieces), capacity, seed
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = PAD_TOKEN_ID
) -> DataFrame:
    """Concatenate assigned chunks into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``. A sequence is
    padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            n_tokens,
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.concat(token_ids, padding).alias("ids"),
        )
    )
