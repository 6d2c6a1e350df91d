"""Exact Jaccard similarity self-join on word shingles, with prefix filtering and pivot pruning.

1. Identical sets are deduplicated, and highly similar sets are clustered into a *family*. Families
   are only an optimization: any clustering produces the same links.
2. Each set's rarest shingles go into an inverted index, with one entry per family. The posting
   lists are probed block by block, with positional filtering, to find candidate family pairs.
3. Each *host* family is compared with its *guests*: its own sets and those of its smaller candidate
   families. A large family is partitioned into rings by distance to its most representative set,
   the pivot. Where the triangle inequality allows, a guest is accepted or rejected for a whole ring
   from the pivot distances alone, so close duplicates need no pairwise comparison.
4. The remaining pairs are verified in bounded-size tiles, with overlaps derived from those of one
   reference set. A tile returns link counts and a spanning forest, never the individual pairs.

Texts are rehashed on each pass, which is cheaper than storing all their shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm import set_index
from careflow.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
)
from careflow.llm.components import connected_components
from careflow.llm.runtime import Columns, map_groups, map_text_slices, temp_column_name
from careflow.llm.set_index import (
    ENTRY_DTYPE,
    HASH_BITS,
    ShingleSets,
    ShingleFrequencyLevels,
    JaccardThreshold,
)
from careflow.llm.tables import filter_most_frequent
from careflow.llm.words import slice_bytes, get_text_buffer
from careflow.operators.joins import BROADCAST_THRESHOLD_BYTES, LookupTable
from careflow.operators.nested import column
from careflow.session import get_fixed_partition_count, materialize, run_with_metrics

_SHINGLES_PER_COUNT = 4_000_000
_ENTRIES_PER_BUCKET = 500_000
_MAX_MERGED_ENTRIES = 100_000
_RING_WIDTH = 1 / 64
_FLOAT_TOLERANCE = 1e-9
_HOST, _MEMBER_GUEST, _OUTSIDE_GUEST = 1, 2, 4


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose ``width``-word shingle sets have a similarity of at least ``threshold``.

    The other settings limit the work per task and never affect the result. ``tile_sets`` and
    ``tile_shingles`` bound one side of a tile, ``common_shingles`` caps the number of broadcast
    shingle frequencies, and ``hot_level`` is the log2 frequency above which a posting list is
    salted.
    """

    width: int = 5
    threshold: float = 0.75
    tile_sets: int = 512
    tile_shingles: int = 500_000
    common_shingles: int = 500_000
    hot_level: int = 19
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES

    def __post_init__(self) -> None:
        if self.width < 1 or not 0.001 <= self.threshold <= 1:
            raise ValueError("width must be positive, and threshold from 0.001 to 1")

    @property
    def similarity(self) -> JaccardThreshold:
        """The threshold as an exact ratio."""
        return JaccardThreshold(Fraction(self.threshold).limit_denominator(1_000_000))

    def link(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

        Texts are split on ASCII whitespace, with A-Z lowercased, and a text of fewer than ``width``
        words is a single shingle. ``n_links`` counts the other rows that meet the threshold, and
        ``component_id`` is the smallest id in the connected component. A text that is null or has
        no words has no links, and a repeated row is treated like any other duplicate. Rows with a
        null id are dropped, and other columns are ignored.
        """
        return self._join(docs, counts_links=True)

    def group(self, docs: DataFrame) -> DataFrame:
        """Like :meth:`link`, but without ``n_links``.

        Two sets that are both linked to a pivot then need no comparison, regardless of their
        distance, so any number of near-duplicates of one text are grouped in linear time.
        """
        return self._join(docs, counts_links=False).drop("n_links")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` in each component, with all its columns.

        Rows with a null id or no words are always kept. Other repeated rows are reduced to one.
        """
        drop_col = temp_column_name()
        is_duplicate = F.col("component_id") < F.col("doc_id")
        duplicate_flags = (
            self.group(docs)
            .filter(F.col("n_shingles") > 0)
            .groupBy("doc_id")
            .agg(F.max(is_duplicate).alias(drop_col), F.count("*").alias("rows"))
            .filter(F.col(drop_col) | (F.col("rows") > 1))
        )
        flag_lookup = self._lookup(duplicate_flags.drop("rows"), "doc_id")
        flagged = flag_lookup.join_to(docs, "left")
        deduped = flagged.filter(F.isnull(drop_col))
        if not flag_lookup.rows.filter(~F.col(drop_col)).isEmpty():
            deduped = deduped.union(
                flagged.filter(~F.col(drop_col)).dropDuplicates(["doc_id"])
            )
        return deduped.select(*map(column, docs.columns))

    def _join(self, docs: DataFrame, counts_links: bool) -> DataFrame:
        texts = docs.filter(F.isnotnull("doc_id")).select(
            F.col("doc_id").cast("long"), "text"
        )
        levels = docs.sparkSession.sparkContext.broadcast(self._shingle_levels(texts))
        doc_stats, (total_shingles,) = run_with_metrics(
            materialize, self._describe(texts, levels), F.sum("size")
        )
        sets = materialize(
            doc_stats.filter("size > 0")
            .groupBy("fingerprint", "family", "size", "commonness")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        )
        candidates = self._candidate_families(texts, levels, total_shingles or 0)
        guests, shingles = self._guests(texts, levels, sets, candidates)
        links = materialize(self._verify(guests, shingles, counts_links))

        edges = links.select(
            F.col("first_id").alias("a"), F.col("linked_id").alias("b")
        )
        components = connected_components(edges, self.broadcast_bytes)
        duplicate_links = sets.filter("copies > 1").withColumn(
            "links", F.col("copies") - 1
        )
        set_results = (
            links.unionByName(duplicate_links, allowMissingColumns=True)
            .groupBy("fingerprint", F.col("first_id").alias("node"))
            .agg(F.sum("links").alias("links"))
            .join(components, "node", "left")
        )
        return (
            self._lookup(set_results, "fingerprint")
            .join_to(doc_stats, "left")
            .select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("component", "node", "doc_id").alias("component_id"),
                F.coalesce("links", F.lit(0)).alias("n_links"),
            )
        )

    def _lookup(self, df: DataFrame, *keys: str) -> LookupTable:
        return LookupTable(df, keys, self.broadcast_bytes)

    def _shingle_levels(self, texts: DataFrame) -> ShingleFrequencyLevels:
        """Estimate shingle frequencies from the repeats within chunks of a few million shingles.

        This is sufficient because every frequent shingle repeats within a chunk.
        """

        def count_repeats(arrays: list[np.ndarray]) -> Columns:
            shingles = np.concatenate(arrays)
            shingles.sort()
            repeats = shingles[1:][shingles[1:] == shingles[:-1]]
            starts = run_starts(repeats)
            return repeats[starts], run_lengths(starts, len(repeats)) + 1

        def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            buffer = []
            for batch in batches:
                buffer.append(ShingleSets.of(batch["text"], self.width).shingles)
                if sum(map(len, buffer)) >= _SHINGLES_PER_COUNT:
                    yield count_repeats(buffer)
                    buffer = []
            if buffer:
                yield count_repeats(buffer)

        counts = map_text_slices(
            texts.select("text"), count_shingles, "shingle long, count long"
        )
        totals = materialize(
            counts.groupBy("shingle").agg(F.sum("count").alias("count"))
        )
        common = filter_most_frequent(totals, self.common_shingles).toArrow()
        return ShingleFrequencyLevels(
            common["shingle"].to_numpy(), common["count"].to_numpy()
        )

    def _describe(self, texts: DataFrame, levels: Broadcast) -> DataFrame:
        def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                sets = ShingleSets.of(batch["text"], self.width, levels.value)
                families = sets.families(self.similarity)
                yield batch[
                    "doc_id"
                ], sets.fingerprints(), sets.sizes, families, sets.commonness()

        schema = (
            "doc_id long, fingerprint binary, size long, family long, commonness double"
        )
        return map_text_slices(texts, compute_stats, schema)

    def _candidate_families(
        self, texts: DataFrame, levels: Broadcast, total_shingles: int
    ) -> DataFrame:
        """Return the pairs (``low``, ``high``) of distinct families that may have linked sets."""
        similarity = self.similarity
        n_tasks = get_fixed_partition_count(texts.sparkSession)
        n_buckets = max(
            n_tasks,
            math.ceil(total_shingles * (1.05 - self.threshold) / _ENTRIES_PER_BUCKET),
        )

        def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            # Merge the entries of common shingles by family across the task, before the shuffle.
            common = np.empty(0, ENTRY_DTYPE)
            for batch in batches:
                sets = ShingleSets.of(batch["text"], self.width, levels.value)
                entries = sets.prefix_entries(similarity)
                is_common = entries["shingle"] >> HASH_BITS > 0
                yield _group_by_bucket(entries[~is_common], 0, n_buckets)
                common = set_index.merge_entries(
                    np.concatenate([common, entries[is_common]])
                )
                if len(common) >= _MAX_MERGED_ENTRIES:
                    yield _group_by_bucket(
                        *self._split_hot_lists(common, n_buckets), n_buckets
                    )
                    common = common[:0]
            yield _group_by_bucket(*self._split_hot_lists(common, n_buckets), n_buckets)

        def probe_bucket(bucket: pa.Table) -> Columns:
            entries = np.frombuffer(
                get_text_buffer(bucket["entries"].combine_chunks())[0], ENTRY_DTYPE
            )
            pair_chunks = [
                np.stack(pairs)
                for pairs in set_index.generate_candidate_pairs(entries, similarity)
            ]
            return list(np.hstack([np.empty((4, 0), np.int64), *pair_chunks]))

        postings = map_text_slices(
            texts.select("text"), build_index, "bucket int, entries binary"
        )
        schema = "low long, high long, seen long, needed long"
        # Assign buckets round-robin; hash partitioning would give some tasks several times as many.
        matches = map_groups(
            postings.repartitionById(n_tasks, "bucket"),
            ["bucket"],
            probe_bucket,
            schema,
        )
        is_candidate = (F.sum("seen") >= F.min("needed")).alias("is_enough")
        return (
            matches.groupBy("low", "high")
            .agg(is_candidate)
            .filter("is_enough")
            .drop("is_enough")
        )

    def _split_hot_lists(
        self, entries: np.ndarray, n_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries with salts that spread each hot posting list over several buckets.

        An entry that a larger set can match is replicated to all of those buckets. The other
        entries only probe for smaller sets, so they go to a single bucket.
        """
        excess_levels = np.maximum(
            (entries["shingle"] >> HASH_BITS) - self.hot_level, 0
        )
        n_splits = np.minimum(1 << excess_levels, n_buckets)
        sizes = entries["size"].astype(np.int64)
        min_remaining = self.similarity.least_remaining(
            self.similarity.overlap(sizes, sizes)
        )
        n_replicas = np.where(entries["remaining"] >= min_remaining, n_splits, 1)
        salts = concat_ranges(
            entries["family"] % n_splits, n_replicas
        ) % n_splits.repeat(n_replicas)
        return entries.repeat(n_replicas), salts

    def _guests(
        self,
        texts: DataFrame,
        levels: Broadcast,
        sets: DataFrame,
        candidates: DataFrame,
    ) -> tuple[DataFrame, DataFrame]:
        """Return each host's guests with their ``distance`` to its pivot, and their shingles."""
        pivot = F.min_by("first_id", F.struct(-F.col("commonness"), "first_id")).alias(
            "pivot_id"
        )
        families = materialize(
            sets.groupBy("family")
            .agg(F.count("*").alias("members"), pivot)
            .filter("members > 1")
        )
        guests = (
            self._lookup(self._visits(families, candidates), "family")
            .join_to(sets)
            .withColumn("is_member", F.col("host") == F.col("family"))
            .drop("family", "commonness")
        )
        guest_ids = guests.select(F.col("first_id").alias("doc_id")).distinct()
        shingles = materialize(
            self._shingle(self._lookup(guest_ids, "doc_id").join_to(texts), levels)
        )
        large_families = families.filter(F.col("members") > self.tile_sets)
        distances = self._distances(large_families, guests, shingles)
        return (
            materialize(guests.join(distances, ["host", "fingerprint"], "left")),
            shingles,
        )

    def _visits(self, families: DataFrame, candidates: DataFrame) -> DataFrame:
        """Pair each ``host`` with every ``family`` to compare: itself and its smaller candidates.

        ``families`` lists only families with multiple sets. Singletons get a null size, which
        sorts first.
        """
        sizes = self._lookup(families.select("family", "members"), "family")
        for side in ("low", "high"):
            with_sizes = sizes.join_to(
                candidates.withColumnRenamed(side, "family"), "left"
            )
            candidates = with_sizes.withColumn(side, F.struct("members", "family"))
            candidates = candidates.drop("members", "family")
        assignments = candidates.select(
            F.greatest("low", "high")["family"].alias("host"),
            F.least("low", "high")["family"].alias("family"),
        )
        hosts = assignments.select("host").union(families.select("family")).distinct()
        return assignments.union(hosts.select("host", "host"))

    def _distances(
        self, families: DataFrame, guests: DataFrame, shingles: DataFrame
    ) -> DataFrame:
        """Compute the Jaccard distance from each given family's pivot to each of its guests."""
        pivot_ids = families.select(
            F.col("family").alias("host"), F.col("pivot_id").alias("doc_id")
        )
        pivots = self._lookup(pivot_ids, "doc_id").join_to(shingles)
        # Several texts may share an id. Any of them works, as long as each host has only one pivot.
        pivots = pivots.groupBy("host").agg(F.min("shingles").alias("pivot"))
        guest_keys = guests.join(pivot_ids, "host", "left_semi").select(
            "host", "fingerprint"
        )
        guest_shingles = self._lookup(guest_keys, "fingerprint").join_to(shingles)
        overlap = F.size(F.array_intersect("shingles", "pivot"))
        distance = (
            1 - overlap / (F.size("shingles") + F.size("pivot") - overlap)
        ).alias("distance")
        pairs = self._lookup(pivots, "host").join_to(guest_shingles)
        return pairs.select("host", "fingerprint", distance).distinct()

    def _shingle(self, texts: DataFrame, levels: Broadcast) -> DataFrame:
        def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                sets = ShingleSets.of(batch["text"], self.width, levels.value)
                shingle_lists = pa.ListArray.from_arrays(
                    lengths_to_offsets(sets.sizes), sets.shingles
                )
                yield batch["doc_id"], sets.fingerprints(), shingle_lists

        schema = "doc_id long, fingerprint binary, shingles array<long>"
        return map_text_slices(texts, compute_shingles, schema)

    def _verify(
        self, guests: DataFrame, shingles: DataFrame, counts_links: bool
    ) -> DataFrame:
        """Return partial ``links`` counts per set, with a ``linked_id`` in the same component."""
        copies = F.col("copies")
        distance = F.col("distance")
        ring = F.coalesce(F.floor(distance / _RING_WIDTH), F.lit(-1))
        members = guests.filter("is_member").withColumn("ring", ring)
        rings = members.groupBy("host", "ring").agg(
            F.min(distance).alias("inner"),
            F.max(distance).alias("outer"),
            F.min("first_id").alias("linked_id"),
            F.sum(copies).alias("ring_rows"),
            self._parts().alias("host_parts"),
        )
        # By the triangle inequality, a guest's distance to a ring's sets lies between the
        # difference and the sum of their distances to the pivot. Without a pivot, all are null.
        max_distance = 1 - float(self.similarity.threshold)
        lower_bound = F.greatest(distance - F.col("outer"), F.col("inner") - distance)
        upper_bound = (
            distance + F.col("outer") if counts_links else F.greatest(distance, "outer")
        )
        all_linked = F.coalesce(
            upper_bound < max_distance - _FLOAT_TOLERANCE, F.lit(False)
        )
        none_linked = F.coalesce(
            lower_bound > max_distance + _FLOAT_TOLERANCE, F.lit(False)
        )
        ring_guests = self._lookup(rings, "host").join_to(guests).filter(~none_linked)
        # Per ring: the links its members get from accepted guests, and the tile grid for the rest.
        ring_stats = ring_guests.groupBy("host", "ring").agg(
            F.min(F.when(all_linked, F.col("linked_id"))).alias("tied_to"),
            F.sum(F.when(all_linked & ~F.col("is_member"), copies)).alias("visitors"),
            F.max("host_parts").alias("rows"),
            self._parts(~all_linked).alias("columns"),
        )
        ring_stats = self._lookup(ring_stats, "host", "ring")
        members = ring_stats.join_to(members)
        unresolved = ring_stats.join_to(ring_guests.filter(~all_linked))

        own_copies = F.when(
            F.col("is_member") & (F.col("ring") == ring), copies
        ).otherwise(0)
        guest_links = ring_guests.filter(all_linked).withColumn(
            "links", F.col("ring_rows") - own_copies
        )
        member_links = members.filter(F.isnotnull("tied_to"))
        return (
            self._verify_tiles(members.filter("columns > 0"), unresolved, shingles)
            .union(guest_links.select("fingerprint", "first_id", "linked_id", "links"))
            .union(
                member_links.select("fingerprint", "first_id", "tied_to", "visitors")
            )
        )

    def _parts(self, condition: Column | bool = True) -> Column:
        """Build an aggregate for the number of splits needed to fit sets on one side of a tile."""
        size = F.when(F.lit(condition), F.col("size"))
        return F.ceil(
            F.greatest(F.count(size) / self.tile_sets, F.sum(size) / self.tile_shingles)
        )

    def _verify_tiles(
        self, members: DataFrame, guests: DataFrame, shingles: DataFrame
    ) -> DataFrame:
        """Partition each ring's members and unresolved guests into a grid and verify each tile."""

        def assign_tiles(
            sets: DataFrame, axis: str, other_axis: str, role: Column
        ) -> DataFrame:
            index = F.pmod(F.xxhash64("fingerprint"), F.col(f"{axis}s")).alias(axis)
            other_index = F.explode(
                F.sequence(F.lit(0), F.col(f"{other_axis}s") - 1)
            ).alias(other_axis)
            return sets.select(
                *ring_keys, *set_cols, index, other_index, role.alias("roles")
            )

        ring_keys = ["host", "ring"]
        set_cols = ["fingerprint", "first_id", "copies"]
        tile_keys = [*ring_keys, "row", "column"]
        guest_role = F.when(F.col("is_member"), _MEMBER_GUEST).otherwise(_OUTSIDE_GUEST)
        assignments = (
            assign_tiles(members, "row", "column", F.lit(_HOST))
            .unionByName(assign_tiles(guests, "column", "row", guest_role))
            .groupBy(*tile_keys, *set_cols)
            .agg(F.bit_or("roles").alias("roles"))
        )
        tiles = self._lookup(assignments, "fingerprint").join_to(
            shingles.drop("doc_id")
        )
        schema = "fingerprint binary, first_id long, linked_id long, links long"
        similarity = self.similarity
        return map_groups(
            tiles, tile_keys, lambda tile: _verify_tile(tile, similarity), schema
        )


def _group_by_bucket(
    entries: np.ndarray, salts: np.ndarray | int, n_buckets: int
) -> Columns:
    """Pack the entries into one row per non-empty bucket."""
    bucket_ids = ((entries["shingle"] % n_buckets + salts) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = run_starts(bucket_ids[order])
    offsets = np.append(starts, len(order)) * ENTRY_DTYPE.itemsize
    return bucket_ids[order[starts]], slice_bytes(
        entries.take(order).view(np.uint8), offsets
    )


def _verify_tile(tile: pa.Table, similarity: JaccardThreshold) -> Columns:
    # Deduplicate by fingerprint, since a repeated input row contributes its set twice.
    unique_rows = {key: i for i, key in enumerate(tile["fingerprint"].to_pylist())}
    tile = (
        tile if len(unique_rows) == len(tile) else tile.take(list(unique_rows.values()))
    )
    roles, ids, copies = (
        tile[name].to_numpy() for name in ("roles", "first_id", "copies")
    )
    hosts = np.flatnonzero(roles & _HOST)
    guests = np.flatnonzero(roles > _HOST)
    if not (len(hosts) and len(guests)):
        return [], [], [], []
    shingles = tile["shingles"].combine_chunks()
    sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
    overlaps = set_index.compute_overlap_matrix(
        ShingleSets(shingles.flatten().to_numpy(), sizes), hosts, guests
    )
    linked = overlaps >= similarity.overlap(sizes[hosts, None], sizes[guests])
    linked &= hosts[:, None] != guests

    # Members are compared in both roles, so hosts count only outside guests to avoid double counts.
    links = np.zeros(len(tile), np.int64)
    links[guests] += copies[hosts] @ linked
    links[hosts] += linked @ np.where(roles[guests] & _OUTSIDE_GUEST, copies[guests], 0)
    labels, prev_labels = ids.copy(), None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels.copy()
        for side, other_side, adjacency in (
            (hosts, guests, linked),
            (guests, hosts, linked.T),
        ):
            neighbor_min = np.where(
                adjacency, labels[other_side], labels[side, None]
            ).min(axis=1)
            labels[side] = np.minimum(labels[side], neighbor_min)
    matched = np.flatnonzero((links > 0) | (labels < ids))
    return (
        tile["fingerprint"].combine_chunks().take(matched),
        ids[matched],
        labels[matched],
        links[matched],
    )
