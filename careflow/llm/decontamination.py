"""Find and remove passages of benchmark items in training documents.

The items' words are indexed in a generalised suffix automaton. Each task streams its documents
through it, tracking the longest match that ends at every word. Documents are never shuffled. The
automaton is broadcast, so its size is bounded: a benchmark larger than ``shard_bytes`` is sharded.
The documents are then scanned once per shard and only the matches are carried forward, which gives
the same result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.hashing import fingerprint_columns
from careflow.llm.runtime import (
    Columns,
    add_computed_columns,
    temp_column_name,
    text_or_empty,
)
from careflow.llm.suffix_automaton import ROOT_STATE, SuffixAutomaton
from careflow.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WordBatch,
    split_bytes,
    split_words,
    get_text_buffer,
)
from careflow.operators.joins import lookup_join
from careflow.session import materialize

MIN_WORDS = 10
SHARD_BYTES = 2 * 1024 * 1024

Span = tuple[int, int]

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_PARTIAL_MATCH_TYPE = (
    f"struct<hit_spans: {_SPANS_TYPE}, longest_match: long, item_ids: array<string>>"
)
_MATCH_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {_SPANS_TYPE}, longest_match long, "
    "item_ids array<string>, clean_text string"
)


class _BenchmarkMatcher:
    """Suffix automaton over benchmark items, with each item's n-grams marked on their states."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float) -> None:
        words = split_words(items["text"].combine_chunks(), PUNCTUATION_SPLIT_TABLE)
        sequences = [ids.tolist() for ids in np.split(words.ids, words.bounds[1:-1])]
        self.vocabulary = words.vocabulary
        self.automaton = automaton = SuffixAutomaton(sequences)
        self.shortest = min_words
        self.marks: dict[int, dict[int, set[str | None]]] = defaultdict(dict)
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            ngram_size = (
                min(min_words, math.ceil(min_coverage * len(sequence))) or min_words
            )
            self.shortest = min(self.shortest, ngram_size)
            for state in automaton.windows(sequence, ngram_size):
                self.marks[state].setdefault(ngram_size, set()).add(item_id)
        # The nearest marked state on each state's suffix-link chain, or the root if there is none.
        self.marked = [ROOT_STATE] * len(automaton.link)
        for state in sorted(
            range(1, len(self.marked)), key=automaton.longest.__getitem__
        ):
            marked_ancestor = self.marked[automaton.link[state]]
            self.marked[state] = state if state in self.marks else marked_ancestor

    def matches(self, words: WordBatch) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, end word, n-gram size, state, full match length) per n-gram match."""
        ids = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        # Out-of-vocabulary words reset the automaton, so short runs between them can be skipped.
        oov_positions = np.flatnonzero(ids < 0)
        starts = np.sort(
            np.concatenate([words.bounds[:-1], oov_positions + 1]), kind="stable"
        )
        stops = np.sort(
            np.concatenate([words.bounds[1:], oov_positions]), kind="stable"
        )
        is_candidate = stops - starts >= self.shortest
        starts = starts[is_candidate]
        stops = stops[is_candidate]
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        for text_idx, start, stop in zip(
            text_indices.tolist(), starts.tolist(), stops.tolist()
        ):
            transitions = self.automaton.stream(ids[start:stop].tolist())
            for end, (state, length) in enumerate(
                transitions, start - int(words.bounds[text_idx]) + 1
            ):
                while (state := self.marked[state]) != ROOT_STATE:
                    for ngram_size in self.marks[state]:
                        if ngram_size <= length:
                            yield text_idx, end, ngram_size, state, length
                    state = self.automaton.link[state]

    def scan(self, texts: pa.Array, prior_matches: pa.Array) -> Columns:
        """Scan the texts and merge this shard's matches with those from previous shards."""
        data, offsets = get_text_buffer(texts)
        words = split_bytes(data, offsets, PUNCTUATION_SPLIT_TABLE)
        prior_spans, prior_longest, prior_item_ids = prior_matches.flatten()
        hits = [
            [(span["start"], span["end"]) for span in row or ()]
            for row in prior_spans.to_pylist()
        ]
        max_lengths = prior_longest.fill_null(0).to_pylist()
        ngrams_by_text = defaultdict(set)
        item_ids = [row or [] for row in prior_item_ids.to_pylist()]
        for text_idx, end, ngram_size, state, length in self.matches(words):
            hits[text_idx].append((end - ngram_size, end))
            max_lengths[text_idx] = max(max_lengths[text_idx], length)
            ngrams_by_text[text_idx].add((state, ngram_size))
        for text_idx, ngrams in ngrams_by_text.items():
            item_ids[text_idx] += set().union(
                *(self.marks[state][ngram_size] for state, ngram_size in ngrams)
            )
        item_ids = [sorted(set(row) - {None}) for row in item_ids]
        hits = [_merge(row) for row in hits]
        n_hit = [sum(end - start for start, end in row) for row in hits]
        clean_texts = [
            _remove_spans(data, offsets, words, text_idx, row)
            for text_idx, row in enumerate(hits)
        ]
        return words.counts, n_hit, hits, max_lengths, item_ids, clean_texts


def _merge(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    data: bytes, offsets: np.ndarray, words: WordBatch, text_idx: int, spans: list[Span]
) -> str | None:
    """Return the text with the given word spans removed, or None if there are no spans."""
    if not spans:
        return None
    first_word = words.bounds[text_idx]
    starts = [
        offsets[text_idx],
        *(words.ends[first_word + end - 1] for _, end in spans),
    ]
    stops = [
        *(words.starts[first_word + start] for start, _ in spans),
        offsets[text_idx + 1],
    ]
    return b"".join(data[start:stop] for start, stop in zip(starts, stops)).decode()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    min_coverage: float = 1.0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find where the ``text`` of ``docs`` overlaps that of a ``benchmark`` item (``item_id``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A match counts
    if it has at least ``min_words`` words or covers at least ``min_coverage`` of its item.

    Every row is evaluated independently and returned with these columns added or replaced:
    ``n_words``; ``n_hit``, the number of matched words; ``hit_spans``, their word positions;
    ``longest_match``; ``item_ids``, as sorted strings; and ``clean_text``, the text with those spans
    removed. A null text has no words and stays null. Items without words match nothing, and items
    with a null id match but are omitted from ``item_ids``.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    (total_bytes,) = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    n_shards = max(1, math.ceil((total_bytes or 0) / shard_bytes))

    def build_matcher(shard: int) -> _BenchmarkMatcher:
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        return _BenchmarkMatcher(shard_df.distinct().toArrow(), min_words, min_coverage)

    prior_matches_col = temp_column_name()
    partial_df = _add_match_column(
        docs, map(build_matcher, range(1, n_shards)), prior_matches_col
    )
    result_df = _scan(partial_df, build_matcher(0), F.col(prior_matches_col)).drop(
        prior_matches_col
    )
    return result_df.withColumn("clean_text", F.coalesce("clean_text", "text"))


def _scan(
    docs: DataFrame, matcher: _BenchmarkMatcher, prior_matches: Column
) -> DataFrame:
    broadcast_matcher = docs.sparkSession.sparkContext.broadcast(matcher)
    typed_matches = prior_matches.cast(_PARTIAL_MATCH_TYPE)
    return add_computed_columns(
        docs,
        lambda *columns: broadcast_matcher.value.scan(*columns),
        _MATCH_SCHEMA,
        text_or_empty(),
        typed_matches,
    )


def _add_match_column(
    docs: DataFrame, matchers: Iterable[_BenchmarkMatcher], output_col: str
) -> DataFrame:
    """Add each text's combined matches from ``matchers`` as ``output_col``, or null if it has none."""
    join_key = temp_column_name()
    null_literal = F.lit(None)
    keyed_df = docs.withColumn(
        join_key, F.array(*fingerprint_columns([F.col("text")]).values())
    )
    shard_results = []
    for matcher in matchers:
        hits_df = _scan(keyed_df, matcher, null_literal).filter("n_hit > 0")
        hits_df = hits_df.select(join_key, "hit_spans", "longest_match", "item_ids")
        shard_results.append(materialize(hits_df.distinct()))
    if not shard_results:
        return docs.withColumn(output_col, null_literal)
    spans, item_ids = (
        F.flatten(F.collect_list(col_name)) for col_name in ("hit_spans", "item_ids")
    )
    merged_matches = F.struct(spans, F.max("longest_match"), item_ids).alias(output_col)
    matches_df = (
        reduce(DataFrame.union, shard_results).groupBy(join_key).agg(merged_matches)
    )
    return lookup_join(keyed_df, matches_df, [join_key], "left").drop(join_key)
