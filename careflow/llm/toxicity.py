"""Score toxicity clause by clause with a weighted finite-state grammar.

A lexicon assigns each word a class, and the composed grammar scores each clause that contains an
insult or a harm word: higher if it targets a person, lower if it is negated or reported speech.
Insults beyond the built-in English ones, in any language, are learned by counting words and stems
in labelled documents. Scoring requires no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm import transducers as fst
from careflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_starts,
    mix_hash64,
)
from careflow.llm.runtime import (
    Columns,
    add_computed_columns,
    map_text_slices,
    text_or_empty,
)
from careflow.llm.tables import sample_labels
from careflow.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WordBatch,
    hash_shingles,
    split_bytes,
    get_text_buffer,
)
from careflow.session import checkpoint, run_with_metrics

TOXICITY_THRESHOLD = 0.7
MAX_TRAINING_DOCUMENTS = 40_000
MAX_LEARNED_TERMS = 50_000

# One isolated hostile word scores below the threshold; two, or one targeting a person, reach it.
DEFAULT_SEVERITY = 0.8

# English words by class. Contractions are split at the apostrophe, which leaves "ll" and "t".
WORD_CLASSES = {
    fst.INSULT: """asshole assholes bastard bastards bitch clown clowns cretin disgusting dumb
        dumbass filth fool fools idiot idiotic idiots imbecile jerk loser losers moron morons
        pathetic scum scumbag stupid trash vermin worthless""",
    fst.HARM: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle torture",
    fst.INTENT: "go going gonna ll must shall should wanna want will",
    fst.PERSON: "he her him she them they u you your yours yourself yourselves",
    fst.COPULA: "are aren is isn look looks re s sound sounds was were",
    fst.NEGATION: "cannot hardly neither never no nor not t",
    fst.REPORT: "alleged called calling claimed quoted reported said says shouted told wrote",
    fst.CONTRAST: "but however yet",
}

# A term is a word prefix of one of these lengths: two stem lengths, and effectively the whole word.
_TERM_WIDTHS = (5, 7, 40)
_INSULT_PRIOR = 1 / 2_000
_P_TOXIC_GIVEN_INSULT = 0.99
_MIN_SEVERITY = 0.01
_NUM_MINHASHES = 4
_PASSAGE_WORDS = 400
_CLAUSE_END_TABLE = bytes(byte in b".!?;\n" for byte in range(256))
_UNICODE_PUNCTUATION_PATTERN = re.compile(rb"\xe2\x80[\x80-\xaf]")


@dataclass(frozen=True)
class Lexicon:
    """Word lists by class, and severities of learned insults keyed by term width and term."""

    word_classes: Mapping[int, str] = field(default_factory=WORD_CLASSES.copy)
    learned: Mapping[int, Mapping[str, float]] = field(default_factory=dict)

    def classify(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the class and severity of each word."""
        class_by_word = {
            word: class_id
            for class_id, words in self.word_classes.items()
            for word in words.split()
        }
        classes = _lookup_values(vocabulary, class_by_word, fst.WORD)
        severities = np.where(
            np.isin(classes, (fst.INSULT, fst.HARM)), DEFAULT_SEVERITY, 0.0
        )
        for width, terms in self.learned.items():
            term_severities = _lookup_values(
                pc.utf8_slice_codeunits(vocabulary, 0, width), terms, 0.0
            )
            severities = np.where(
                classes == fst.WORD, np.maximum(severities, term_severities), severities
            )
        return (
            np.where((classes == fst.WORD) & (severities > 0), fst.INSULT, classes),
            severities,
        )


def _lookup_values(
    keys: pa.Array, table: Mapping[str, float], default: float
) -> np.ndarray:
    positions = (
        pc.index_in(keys, pa.array(list(table), keys.type)).fill_null(-1).to_numpy()
    )
    return np.array([*table.values(), default])[positions]


def _tokenize(texts: pa.Array) -> tuple[bytes, WordBatch, pa.Array]:
    """Return the raw text bytes, the tokenized words and the lowercased vocabulary."""
    data, bounds = get_text_buffer(texts)
    words = split_bytes(
        _UNICODE_PUNCTUATION_PATTERN.sub(b"   ", data), bounds, PUNCTUATION_SPLIT_TABLE
    )
    return data, words, pc.utf8_lower(words.vocabulary.cast(pa.large_string()))


def _compute_minhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield MinHash values for each document. Near-duplicates very likely share at least one."""
    for batch in batches:
        hashes, counts = hash_shingles(_tokenize(batch["text"])[1], 5)
        doc_ids = batch["doc_id"].filter(counts > 0)
        starts = lengths_to_offsets(counts[counts > 0])[:-1]
        for _ in range(_NUM_MINHASHES):
            hashes = mix_hash64(hashes)
            yield doc_ids, np.minimum.reduceat(hashes, starts).view(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield total and toxic occurrence counts per term, counting each word once per document."""
    for batch in batches:
        _, words, vocabulary = _tokenize(batch["text"])
        pairs = np.sort(lengths_to_segment_ids(words.counts) << 32 | words.ids)
        doc_indices, word_ids = np.divmod(pairs[run_starts(pairs)], 1 << 32)
        labels, (classes, _) = batch["label"].to_numpy()[
            doc_indices
        ], Lexicon().classify(vocabulary)
        # Exclude toxic documents with a known insult: they give no evidence about their other words.
        excluded_docs = doc_indices[(classes[word_ids] == fst.INSULT) & (labels == 1)]
        is_included = ~np.isin(doc_indices, excluded_docs)
        for width in _TERM_WIDTHS:
            encoded = pc.utf8_slice_codeunits(vocabulary, 0, width).dictionary_encode()
            term_ids = encoded.indices.to_numpy()[word_ids]
            total_counts, toxic_counts = (
                np.bincount(term_ids, weights).astype(int)
                for weights in (is_included, is_included * labels)
            )
            yield np.full(
                len(total_counts), width
            ), encoded.dictionary, total_counts, toxic_counts


def learn_lexicon(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_terms: int = MAX_LEARNED_TERMS,
) -> Lexicon:
    """Learn insults from up to ``max_documents`` of ``labels_df`` (``doc_id``, ``label`` 0 or 1).

    Each term is weighted by the odds that its occurrences are nearly always toxic rather than toxic
    at the base rate. Near-duplicates count once; otherwise every rare word in a heavily duplicated
    toxic text would qualify. Returns the built-in lexicon unless both label values are present.
    """
    sample_df = sample_labels(labels_df, max_documents)
    texts_df = docs_df.select("doc_id", "text")
    minhashes_df = map_text_slices(
        texts_df.join(F.broadcast(sample_df), "doc_id"),
        _compute_minhashes,
        "doc_id long, hash long",
    )
    min_ids_df = minhashes_df.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
    deduped_df = (
        min_ids_df.groupBy("doc_id").count().filter(F.col("count") == _NUM_MINHASHES)
    )
    sample_df, (base_rate,) = run_with_metrics(
        checkpoint,
        deduped_df.select("doc_id").join(F.broadcast(sample_df), "doc_id"),
        F.avg("label"),
    )
    if base_rate in (None, 0, 1):
        return Lexicon()

    schema = "width int, term string, uses long, toxic long"
    counts_df = map_text_slices(
        texts_df.join(F.broadcast(sample_df), "doc_id"), _count_terms, schema
    )
    toxic_count = F.sum("toxic")
    total_count = F.sum("uses")
    log_odds = (
        math.log(_INSULT_PRIOR)
        + toxic_count * math.log(_P_TOXIC_GIVEN_INSULT / base_rate)
        + (total_count - toxic_count)
        * math.log((1 - _P_TOXIC_GIVEN_INSULT) / (1 - base_rate))
    )
    # A term that also occurs in non-toxic documents is weaker evidence, however frequent it is.
    severity = (
        DEFAULT_SEVERITY
        * F.try_divide(toxic_count, total_count) ** 4
        / (1 + F.exp(-log_odds))
    )
    terms_df = counts_df.groupBy("width", "term").agg(severity.alias("severity"))
    candidates_df = terms_df.filter(F.col("severity") >= _MIN_SEVERITY)
    learned: dict[int, dict[str, float]] = {}
    for width, term, weight in candidates_df.orderBy(
        F.desc("severity"), "width", "term"
    ).take(max_terms):
        learned.setdefault(width, {})[term] = weight
    return Lexicon(learned=learned)


def _score_batch(texts: pa.Array, lexicon: Lexicon, grammar: fst.Transducer) -> Columns:
    data, words, vocabulary = _tokenize(texts)
    classes, severities = lexicon.classify(vocabulary)
    delimiter_idx = np.flatnonzero(
        np.frombuffer(data.translate(_CLAUSE_END_TABLE), bool)
    )
    clause_bounds = np.sort(
        np.concatenate([np.searchsorted(words.starts, delimiter_idx), words.bounds])
    )
    hostile_words = np.flatnonzero((severities > 0)[words.ids])
    hostile_clauses = np.unique(np.searchsorted(clause_bounds, hostile_words, "right"))
    doc_indices = (
        np.searchsorted(words.bounds, clause_bounds[hostile_clauses - 1], "right") - 1
    )

    clauses: list[list[tuple[str, float]]] = [[] for _ in range(len(texts))]
    total_weight = np.zeros(len(texts))
    max_weight = np.zeros(len(texts))
    for doc_idx, start, stop in zip(
        doc_indices, clause_bounds[hostile_clauses - 1], clause_bounds[hostile_clauses]
    ):
        word_ids = words.ids[start:stop]
        weight = grammar.weigh(
            classes[word_ids].tolist(), severities[word_ids].tolist()
        )
        clauses[doc_idx].append(
            (data[words.starts[start] : words.ends[stop - 1]].decode(), weight)
        )
        total_weight[doc_idx] += weight
        max_weight[doc_idx] = max(max_weight[doc_idx], weight)
    length_norm = np.sqrt(np.maximum(words.counts / _PASSAGE_WORDS, 1))
    return 1 - np.exp(-max_weight - (total_weight - max_weight) / length_norm), clauses


def score_toxicity(
    docs_df: DataFrame,
    lexicon: Lexicon = Lexicon(),
    grammar: fst.ClauseGrammar = fst.ClauseGrammar(),
) -> DataFrame:
    """Add or replace ``toxicity`` (0 to 1) and the contributing ``clauses`` (text, weight).

    The score is ``1 - exp(-evidence)``. The highest-weighted clause counts in full; the others are
    down-weighted in long texts, where spurious matches are more likely. All rows are preserved, and
    each is scored independently on its full ``text``. A null or empty text scores 0.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        (lexicon, grammar.compile())
    )
    schema = "toxicity double, clauses array<struct<text: string, weight: double>>"
    return add_computed_columns(
        docs_df,
        lambda texts: _score_batch(texts, *broadcast_model.value),
        schema,
        text_or_empty(),
    )
