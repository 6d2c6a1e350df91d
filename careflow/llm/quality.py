"""Score document quality with a byte-level convolutional neural network (CNN).

The model is trained on a bounded sample of the labelled documents. It is small enough to be
serialized in the task closure, and inference runs over the full text of every document without
shuffling any text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from careflow.llm.byte_cnn import CHUNK_BYTES, ByteCnn, TextChunks
from careflow.llm.runtime import (
    Columns,
    add_computed_columns,
    map_text_slices,
    text_or_empty,
)
from careflow.llm.tables import sample_labels
from careflow.llm.words import slice_bytes, get_text_buffer

QUALITY_THRESHOLD = 0.5
MAX_TRAINING_DOCUMENTS = 6_000
MAX_TRAINING_CHUNKS = 24
TRAINING_STEPS = 600


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_chunks: int = MAX_TRAINING_CHUNKS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteCnn:
    """Train the model on ``labels`` (``doc_id``, ``label`` 0 or 1), with text as the only feature.

    Samples at most ``max_documents`` documents and up to ``max_chunks`` evenly spaced chunks from
    each (19 MB by default). Null labels are ignored and documents are deduplicated by id. If there
    are no labelled documents, the model predicts 0.5 for every text.
    """

    def sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunks = TextChunks.of(batch["text"])
            sample_sizes = np.minimum(chunks.per_text, max_chunks)
            doc_idx = lengths_to_segment_ids(sample_sizes)
            chunk_positions = (concat_ranges(0, sample_sizes) + 0.5) * (
                chunks.per_text / sample_sizes
            )[doc_idx]
            chunk_matrix = chunks.rows(
                lengths_to_offsets(chunks.per_text)[doc_idx]
                + chunk_positions.astype(np.int64)
            )
            yield batch["doc_id"], batch["label"], slice_bytes(
                chunk_matrix, lengths_to_offsets(sample_sizes) * CHUNK_BYTES
            )

    sampled_labels = F.broadcast(sample_labels(labels, max_documents))
    labelled_df = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    chunked_df = map_text_slices(
        labelled_df, sample_chunks, "doc_id long, label int, chunks binary"
    )
    examples = chunked_df.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    data, offsets = get_text_buffer(examples["chunks"].combine_chunks())
    chunk_matrix = np.frombuffer(data, np.uint8).reshape(-1, CHUNK_BYTES)
    chunks_per_doc = np.diff(offsets) // CHUNK_BYTES
    return ByteCnn.fit(
        chunk_matrix, chunks_per_doc, examples["label"].to_numpy(), steps, seed
    )


def score_quality(docs: DataFrame, model: ByteCnn) -> DataFrame:
    """Add or replace ``quality``, the predicted probability of label 1 for the full ``text``.

    All rows are preserved and scored independently. Null text is treated as an empty string.
    """
    return add_computed_columns(
        docs, lambda texts: [model.predict(texts)], "quality double", text_or_empty()
    )
