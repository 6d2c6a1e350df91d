"""Train a context-mixing language model on a corpus, and score documents in bits per byte.

Contexts extend back to the start of the previous word, so everything the model can learn is in one
table of word bigram counts, which grows with the corpus. The table is shuffled once, into shards
that provide exact counts for all contexts. One mixer per shard is then trained online, and the
mixers are merged. Scoring uses the frozen model, so held-out text never leaks into it and scores do
not depend on row order. The bigrams of the scored texts are routed to the same shards, which
compute the cost of each distinct bigram and return partial costs for each text.

A unigram model with add-one smoothing is also scored, as a baseline. Frequent words are broadcast
and all others are looked up in the shards, so it is exact for any vocabulary size.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import RDD, Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm import context_mixing as cm
from careflow.llm.arrays import factorize_keys
from careflow.llm.context_counts import (
    COST_SCALE,
    WORD_CONTEXT_KEY_OFFSET,
    ByteCounts,
    RareContextCounts,
    CountShard,
    compact_packets,
)
from careflow.llm.runtime import SLICE_BYTES, Columns, map_partitions, map_text_slices
from careflow.llm.step_packets import PacketCodec, ShardingScheme, TokenizedTexts
from careflow.llm.tables import filter_most_frequent
from careflow.llm.words import get_text_buffer, hash_words
from careflow.session import materialize, run_with_metrics

MAX_BUSY_CONTEXTS = 4_096
SHARD_EVENTS = 1 << 19
MAX_BROADCAST_WORDS = 1_000_000

_PARTS_IN_SHARD = 24
_BLOCK_BYTES = 4 * SLICE_BYTES
_SAMPLED_BYTES = 1 << 22
_SAMPLE_PARTS = 4
_SUMMED_BYTES = 16 << 20
_PRICED_BYTES = 24 << 20
_NO_COUNTS = ByteCounts(*np.zeros((3, 0), np.int64))

# A packet's first byte tags its type: model counts, a scoring request, or pass-through data.
_KNOWN, _ASKED, _PASSING = b"k", b"a", b"p"


@dataclass(frozen=True)
class ContextCounts:
    """Bigram count ``packets``, with one partition per shard, and the counts shared across shards.

    ``shared`` is the broadcast part of those counts. ``rare`` holds the ``key`` and ``weight`` of
    the rest, or is None if all were broadcast.
    """

    packets: RDD
    sharding: ShardingScheme
    shared: Broadcast
    rare: DataFrame | None

    @property
    def table(self) -> DataFrame:
        """The bigram counts as a DataFrame with one ``packet`` per row."""
        return _zip_partitions(self.packets)


@dataclass(frozen=True)
class LanguageModel:
    """A trained context-mixing model and its unigram baseline.

    ``word_counts`` holds each word's hash ``key`` and ``count``. The empty word is the end token.
    """

    word_counts: DataFrame
    n_tokens: int
    n_types: int
    contexts: ContextCounts
    summary: np.ndarray


def _map_blocks(
    docs: DataFrame,
    func: Callable[[int, pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block of a few slices, passing the block's index within its task."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = _batch_by_size(batches, lambda batch: batch.nbytes, _BLOCK_BYTES)
        for block_index, block in enumerate(blocks):
            yield from func(block_index, pa.concat_batches(block))

    return map_text_slices(docs, process_partition, schema)


def _batch_by_size(
    items: Iterable, size_of: Callable[..., int], budget: int
) -> Iterator[list]:
    """Group items into lists, yielding each as soon as its total size reaches ``budget``."""
    buffer, size = [], 0
    for item in items:
        buffer.append(item)
        size += size_of(item)
        if size >= budget:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _partition_packets(packets: DataFrame, n_partitions: int) -> RDD:
    """Shuffle each ``packet`` to the partition given by its ``place``.

    Unlike a DataFrame, an RDD reuses its shuffle output and partitioner in all later jobs.
    """
    return packets.rdd.partitionBy(n_partitions)


def _zip_partitions(first: RDD, *others: RDD) -> DataFrame:
    """Concatenate co-partitioned RDDs partition-wise, in argument order, without a shuffle."""
    df = first.context.union([first, *others]).toDF("place long, packet binary")
    kind = F.expr("substring(packet, 1, 1)")
    packet = F.expr("substring(packet, 2)")
    return df.select("place", kind.alias("kind"), packet.alias("packet"))


def _count_text_bytes(docs: DataFrame) -> int:
    """Return an upper bound on the number of bytes to predict."""
    return (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 2)).first()[0]
        or 0
    )


def _find_hot_prefixes(docs: DataFrame, size: int, max_contexts: int) -> pa.Array:
    """Return the word prefixes that occur in the most distinct bigrams of a sample."""

    def count_prefixes(_: int, block: pa.RecordBatch) -> Iterator[Columns]:
        words, ids, _ = TokenizedTexts.of(block["text"])
        bigrams, _ = factorize_keys(
            ids.astype(np.int64) * len(words) + np.roll(ids, -1)
        )
        bigrams_per_word = np.bincount(bigrams % len(words), minlength=len(words))
        events, event_ids, word_ids = cm.build_within_word_events(
            words, np.zeros(len(words), np.uint64)
        )
        _, first, inverse = np.unique(
            events.whole[event_ids], return_index=True, return_inverse=True
        )
        (content, offsets), counts = get_text_buffer(words), np.bincount(
            inverse, bigrams_per_word[word_ids]
        )
        top = np.lexsort((first, -counts))[:max_contexts]
        spans = zip(offsets[word_ids[first[top]]], first[top] + 1)
        yield [content[start:stop] for start, stop in spans], counts[top]

    sample = docs.sample(min(1.0, _SAMPLED_BYTES / size), seed=0).repartition(
        _SAMPLE_PARTS
    )
    by_prefix = _map_blocks(sample, count_prefixes, "key binary, steps double").groupBy(
        "key"
    )
    ranked = by_prefix.agg(F.sum("steps").alias("steps")).orderBy(
        F.desc("steps"), "key"
    )
    return pa.array([row.key for row in ranked.take(max_contexts)], pa.binary())


def _count_bigrams(docs: DataFrame, sharding: ShardingScheme) -> RDD:
    def shard_block(_: int, block: pa.RecordBatch) -> Iterator[Columns]:
        shards, packets = zip(*sharding.deal(TokenizedTexts.of(block["text"])))
        yield shards, [_KNOWN + pickle.dumps(packet) for packet in packets]

    return _partition_packets(
        _map_blocks(docs, shard_block, "place long, packet binary"), sharding.n_shards
    )


def _build_shard_index(sharding: ShardingScheme, rows: Iterable[tuple]) -> CountShard:
    """Build a shard of words and nodes only, with tail counts summed over the preceding words."""
    codec = PacketCodec()
    summed = (pickle.loads(packet).with_tails_summed(codec) for *_, packet in rows)
    return CountShard(
        sharding,
        _NO_COUNTS,
        compact_packets(map(pickle.dumps, summed), sharding, _SUMMED_BYTES),
    )


def _aggregate_shard_counts(packets: RDD, sharding: ShardingScheme) -> DataFrame:
    """Return each shard's word counts and its partial counts for contexts shared across shards."""

    def count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_id, rows in groupby(_rows(batches), itemgetter(0)):
            shard = _build_shard_index(sharding, rows)
            is_owned = shard.word_counts > 0
            words = (
                shard.word_keys[is_owned].view(np.int64),
                shard.word_counts[is_owned],
            )
            for is_word, (keys, counts) in (
                (True, words),
                (False, shard.common_counts()),
            ):
                yield np.full(len(keys), shard_id), np.full(
                    len(keys), is_word
                ), keys, counts

    schema = "place long, is_word boolean, key long, count long"
    return map_partitions(_zip_partitions(packets), count_shards, schema)


def _broadcast_shared_counts(
    shard_counts: DataFrame, max_rows: int
) -> tuple[Broadcast, DataFrame | None]:
    """Sum the per-shard counts and broadcast them.

    Four-byte contexts beyond ``max_rows`` are not broadcast, and are returned as a DataFrame.
    """
    key = F.col("key")
    weight = F.sum("weight").alias("weight")
    context = F.shiftright("key", 8)
    totals = shard_counts.groupBy("key").agg(F.sum("count").alias("weight"))
    context_total = F.expr("sum(weight) OVER (PARTITION BY shiftright(key, 8))")
    totals = materialize(totals.withColumn("count", context_total))
    byte_contexts = totals.filter(context < WORD_CONTEXT_KEY_OFFSET)
    frequent = filter_most_frequent(byte_contexts, max_rows).toArrow()
    markers = [1 << 9 * order + 8 for order in cm.CONTEXT_ORDERS[:-1]]
    lower_order_keys = F.explode(
        F.array(*[key % marker + marker for marker in markers])
    ).alias("key")
    lower_order = (
        byte_contexts.select(lower_order_keys, "weight").groupBy("key").agg(weight)
    )
    others = lower_order.union(
        totals.filter(context >= WORD_CONTEXT_KEY_OFFSET).drop("count")
    ).toArrow()
    keys, weights = (
        np.append(frequent[name], others[name]) for name in ("key", "weight")
    )
    shared = totals.sparkSession.sparkContext.broadcast(
        ByteCounts(keys >> 8, keys & 0xFF, weights)
    )
    min_count = pc.min(frequent["count"]).as_py()
    rare = (
        byte_contexts.filter(F.col("count") < min_count) if min_count else byte_contexts
    )
    return shared, None if rare.isEmpty() else rare.drop("count")


def _join_rare_counts(rare: DataFrame, requested: DataFrame, n_partitions: int) -> RDD:
    """Send each partition the rare counts for the contexts it requested.

    ``requested`` must be unique on ``place`` and ``context``.
    """

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for partition_id, counts in zip(*batch.columns):
                packet = RareContextCounts(
                    *(column.to_numpy() for column in counts.values.flatten())
                )
                yield [partition_id.as_py()], [_KNOWN + pickle.dumps(packet)]

    joined = requested.hint("merge").join(
        rare.withColumn("context", F.shiftright("key", 8)), "context"
    )
    grouped = joined.groupBy("place").agg(
        F.collect_list(F.struct("key", "weight")).alias("counts")
    )
    return _partition_packets(
        map_partitions(grouped, build_packets, "place long, packet binary"),
        n_partitions,
    )


def _train_mixers(contexts: ContextCounts, shard_counts: DataFrame) -> np.ndarray:
    sharding = contexts.sharding
    shared = contexts.shared
    model_rdds = [contexts.packets]

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, rows in groupby(_rows(batches), itemgetter(0)):
            mixer = cm.ContextMixer()
            packets = (row[-1] for row in rows)
            CountShard(
                sharding,
                shared.value,
                compact_packets(packets, sharding, _SUMMED_BYTES),
            ).teach(mixer)
            summary = mixer.summary()
            yield np.flatnonzero(summary), summary[summary != 0]

    if contexts.rare is not None:
        requested = shard_counts.select(
            "place", F.shiftright("key", 8).alias("context")
        ).distinct()
        model_rdds.append(
            _join_rare_counts(contexts.rare, requested, sharding.n_shards)
        )
    summaries = map_partitions(
        _zip_partitions(*model_rdds), train_shards, "position int, value double"
    )
    sums = summaries.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    merged = np.zeros(cm.SUMMARY_SIZE)
    merged[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return merged


def train_language_model(
    docs: DataFrame,
    shard_events: int = SHARD_EVENTS,
    max_busy_contexts: int = MAX_BUSY_CONTEXTS,
) -> LanguageModel:
    """Train on the full ``text`` of every row. Null counts as empty, and duplicates count again.

    Every context is counted exactly, using as many shards as needed; each shard expands about
    ``shard_events`` events at a time. With empty input, every bit has probability 0.5. Lost shards
    are recomputed, so ``docs`` must return the same rows for as long as the model is in use.
    """
    texts = docs.select("text")
    n_bytes = _count_text_bytes(texts)
    n_shards = n_bytes // (shard_events * _PARTS_IN_SHARD) + 1
    hot_prefixes = pa.array([], pa.binary())
    if n_shards > 1:
        hot_prefixes = _find_hot_prefixes(texts, n_bytes, max_busy_contexts)
    sharding = ShardingScheme(n_shards, shard_events, hot_prefixes)
    packets = _count_bigrams(texts, sharding)
    is_word = F.col("is_word")
    metrics = F.sum(F.when(is_word, F.col("count"))), F.count_if(is_word)
    counts, (n_tokens, n_types) = run_with_metrics(
        materialize, _aggregate_shard_counts(packets, sharding), *metrics
    )
    word_counts = counts.filter(is_word).select("key", "count")
    counts = counts.filter(~is_word)
    contexts = ContextCounts(
        packets, sharding, *_broadcast_shared_counts(counts, 256 * max_busy_contexts)
    )
    summary = _train_mixers(contexts, counts)
    return LanguageModel(word_counts, n_tokens or 0, n_types, contexts, summary)


class _FrequentKeyTable(NamedTuple):
    """A table's most frequent keys, sorted by key, with their counts and a trailing sentinel."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, max_rows: int) -> _FrequentKeyTable:
        frequent = (
            filter_most_frequent(table, max_rows)
            .select("key", "count")
            .toArrow()
            .sort_by("key")
        )
        return cls(*(np.append(column.to_numpy(), 0) for column in frequent.columns))

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each key, or 0 for keys that are not in the table."""
        order = np.argsort(keys)
        counts = np.empty(len(keys), np.int64)
        indices = np.searchsorted(self.keys[:-1], keys[order])
        counts[order] = self.counts[indices] * (self.keys[indices] == keys[order])
        return counts


def _build_score_requests(
    docs: DataFrame, sharding: ShardingScheme, frequent_words: Broadcast, copies: int
) -> RDD:
    """Route each block's bigrams to the shards as scoring requests.

    The block's document ids, sizes and frequent-word totals are sent in a pass-through packet.
    """

    def build_requests(block_index: int, block: pa.RecordBatch) -> Iterator[Columns]:
        tokens = TokenizedTexts.of(block["text"])
        counts = frequent_words.value.look_up(hash_words(tokens.words).view(np.int64))
        word_stats = (
            pc.binary_length(tokens.words).to_numpy() + 1,
            np.sign(counts),
            np.log10(counts + 1),
        )
        doc_totals = map(tokens.totals, word_stats)
        metadata = pickle.dumps((block["doc_id"], np.diff(tokens.bounds), *doc_totals))
        # Hash the content into the id, so a block never gets the results of one split differently.
        seed = TaskContext.get().partitionId() << 32 | block_index
        block_id = xxhash.xxh64_intdigest(tokens.ids.data, seed) >> 1
        shards, packets = zip(*sharding.deal(tokens, block_id))
        partition_ids = [shard * copies + block_id % copies for shard in shards]
        yield partition_ids, [_ASKED + pickle.dumps(packet) for packet in packets]
        yield [block_id % (sharding.n_shards * copies)], [
            _PASSING + pickle.dumps((block_id, metadata))
        ]

    return _partition_packets(
        _map_blocks(docs, build_requests, "place long, packet binary"),
        sharding.n_shards * copies,
    )


def _process_score_requests(
    requests: RDD, model: LanguageModel, copies: int, rare_threshold: float
) -> DataFrame:
    """Return a response ``packet`` per ``block`` and queried shard, plus each block's metadata."""
    contexts, summary = model.contexts, model.summary
    sharding = contexts.sharding
    shared = contexts.shared
    model_rdds = [contexts.packets]
    n_partitions = sharding.n_shards * copies

    def find_missing_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for row in _rows(batches) if row[1] == _ASKED)
        for chunk in _batch_by_size(rows, lambda row: len(row[-1]), _PRICED_BYTES):
            missing = shared.value.lacks(
                _build_shard_index(sharding, chunk).recent_contexts()
            )
            yield np.full(len(missing), chunk[0][0]), missing

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        model_packets = []
        for is_model, rows in groupby(_rows(batches), lambda row: row[1] == _KNOWN):
            if is_model:
                model_packets = compact_packets(
                    (row[-1] for row in rows), sharding, _SUMMED_BYTES
                )
                continue
            for chunk in _batch_by_size(rows, lambda row: len(row[-1]), _PRICED_BYTES):
                for block_id, metadata in (
                    pickle.loads(row[-1]) for row in chunk if row[1] == _PASSING
                ):
                    yield [block_id], [False], [metadata]
                if packets := [packet for _, kind, packet in chunk if kind == _ASKED]:
                    yield build_responses(model_packets + packets)

    def build_responses(packets: list[bytes]) -> Columns:
        shard = CountShard(sharding, shared.value, packets)
        block_ids, responses = zip(
            *shard.answers(cm.ContextMixer(summary), rare_threshold)
        )
        return block_ids, [True] * len(block_ids), list(map(pickle.dumps, responses))

    def replicate(row: tuple[int, bytes]) -> list[tuple[int, bytes]]:
        return [(row[0] * copies + replica, row[1]) for replica in range(copies)]

    if copies > 1:
        model_rdds = [contexts.packets.flatMap(replicate).partitionBy(n_partitions)]
    if contexts.rare is not None:
        requested = map_partitions(
            _zip_partitions(requests), find_missing_contexts, "place long, context long"
        )
        model_rdds.append(
            _join_rare_counts(contexts.rare, requested.distinct(), n_partitions)
        )
    schema = "block long, is_answer boolean, packet binary"
    return map_partitions(
        _zip_partitions(*model_rdds, requests), score_partition, schema
    )


def _sum_partial_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Sum shard responses per document. Each block's metadata row must precede its responses."""
    codec = PacketCodec()
    for _, group in groupby(_rows(batches), itemgetter(0)):
        _, is_response, metadata = next(group)
        if is_response:
            raise RuntimeError(
                "the documents came in another order when they were read again"
            )
        doc_ids, n_tokens, n_bytes, n_known, log_counts = pickle.loads(metadata)
        scaled_costs = np.zeros(len(n_tokens), np.int64)
        for *_, packet in group:
            doc_deltas, costs, rare_doc_deltas, counts = map(
                codec.numbers, pickle.loads(packet)
            )
            scaled_costs[doc_deltas.cumsum()] += costs
            rare_doc_indices = rare_doc_deltas.cumsum()
            np.add.at(n_known, rare_doc_indices, 1)
            np.add.at(log_counts, rare_doc_indices, np.log10(counts + 1))
        yield doc_ids, n_tokens, n_bytes, n_known, log_counts, scaled_costs / COST_SCALE


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Score the full ``text`` of each row, returning one row per input row with its ``doc_id``.

    Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one end token. ``n_bytes``
    covers the words, one space after each, and the end token. The mixing model produces ``bits``,
    ``bits_per_byte`` and ``log10_probability``. The unigram model produces ``n_known``, how many of
    the ``n_tokens`` were seen in training, and ``unigram_log10_probability``. A null or empty text
    has only the end token. Other columns are ignored. ``docs`` is read twice and must return the
    same rows both times.
    """
    docs = docs.select("doc_id", "text")
    sharding = model.contexts.sharding
    frequent_words = _FrequentKeyTable.of(model.word_counts, max_broadcast_words)
    # Replicate a small model's shards so that a large corpus can be scored by many tasks.
    capacity = (
        sharding.n_shards * max(sharding.part_events, SHARD_EVENTS) * _PARTS_IN_SHARD
    )
    copies = max(1, _count_text_bytes(docs) // capacity)
    requests = _build_score_requests(
        docs, sharding, docs.sparkSession.sparkContext.broadcast(frequent_words), copies
    )
    rare_threshold = frequent_words.counts[:-1].min(initial=model.n_tokens + 1)
    responses = _process_score_requests(
        requests, model, copies, rare_threshold
    ).repartition("block")
    scored = map_partitions(
        responses.sortWithinPartitions("block", "is_answer", "packet"),
        _sum_partial_scores,
        f"{docs.select('doc_id').schema.toDDL()}, n_tokens long, n_bytes long, n_known long,"
        " log_counts double, bits double",
    )
    n_tokens, bits = F.col("n_tokens"), F.col("bits")
    log_normalizer = n_tokens * math.log10(model.n_tokens + model.n_types + 1)
    return scored.select(
        "doc_id",
        n_tokens,
        "n_known",
        (F.col("log_counts") - log_normalizer).alias("unigram_log10_probability"),
        (-bits * math.log10(2)).alias("log10_probability"),
        "n_bytes",
        bits,
        (bits / F.col("n_bytes")).alias("bits_per_byte"),
    )
