"""Test the Jaccard join and its building blocks against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from careflow.llm.components import connected_components
from careflow.llm.jaccard import JaccardJoin
from careflow.llm.set_index import (
    ShingleSets,
    JaccardThreshold,
    compute_overlap_matrix,
    generate_candidate_pairs,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
    words_of,
)


def get_shingles(text, width):
    words = words_of(text)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(texts, width, threshold):
    sets = [get_shingles(text, width) for text in texts]
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def reference_component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    previous_labels = None
    while labels != previous_labels:
        previous_labels = list(labels)
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_near_duplicate_texts(seed):
    """Generate exact and near duplicates, an edit chain, a shared passage and borderline pairs."""
    rng = Random(seed)
    original, passage, revision = (
        generate_text(rng, 130),
        generate_text(rng, 60),
        generate_text(rng, 80),
    )
    texts = [original] * 15 + [
        apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(120)
    ]
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(30)]
    texts += [f"{passage} {generate_text(rng, rng.randint(0, 25))}" for _ in range(60)]
    for length in (3, 6, 8, 20, 44, 404):
        words = generate_text(rng, length).split()
        prefix_lengths = {length, length - 1, 3 * length // 4 + 1, 3 * length // 4}
        texts += [" ".join(words[:end]) for end in prefix_lengths]
    texts += EDGE_CASE_TEXTS * 2 + [
        generate_text(rng, rng.randint(1, 90)) for _ in range(30)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(tile_sets=8, hot_level=2),
        JaccardJoin(
            width=2, threshold=0.6, tile_sets=30, common_shingles=60, broadcast_bytes=0
        ),
    ],
    ids=["crowded", "nothing_broadcast"],
)
def test_components_and_link_counts_are_exact(spark, join):
    texts = make_near_duplicate_texts(join.width)
    edges = brute_force_similar_pairs(texts, join.width, join.similarity.threshold)
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        (
            doc_id,
            len(get_shingles(texts[doc_id], join.width)),
            component,
            degrees[doc_id],
        )
        for doc_id, component in enumerate(
            reference_component_labels(len(texts), edges)
        )
    ]
    assert_rows_equal(
        join.link(make_documents(spark, texts, "size", "family", "n_links")), expected
    )


def test_components_are_exact_without_counting_links(spark):
    texts = make_near_duplicate_texts(7)
    expected = reference_component_labels(
        len(texts), brute_force_similar_pairs(texts, 5, Fraction(3, 4))
    )
    result = JaccardJoin(tile_sets=8).group(make_documents(spark, texts))
    assert_rows_equal(result.drop("n_shingles"), list(enumerate(expected)))


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
@pytest.mark.parametrize("width", [1, 5])
def test_index_pruning_has_no_false_negatives(threshold, width):
    texts = [text or "" for text in make_near_duplicate_texts(1)]
    similarity = JaccardThreshold(threshold)
    sets = ShingleSets.of(pa.array(texts), width)
    match_counts, required = Counter(), {}
    for batch in generate_candidate_pairs(sets.prefix_entries(similarity), similarity):
        for low, high, matches, min_matches in zip(*batch):
            match_counts[low, high] += matches
            required[low, high] = min(
                min_matches, required.get((low, high), min_matches)
            )
    families = sets.families(similarity)
    family_pairs = {
        tuple(sorted(families[list(pair)]))
        for pair in brute_force_similar_pairs(texts, width, threshold)
    }
    assert all(
        low == high or match_counts[low, high] >= required[low, high]
        for low, high in family_pairs
    )


def test_shared_passage_alone_produces_no_candidates():
    rng = Random(2)
    texts = [
        f"{generate_text(rng, 200)} this line is on every page {generate_text(rng, 5)}"
        for _ in range(200)
    ]
    similarity = JaccardJoin().similarity
    entries = ShingleSets.of(pa.array(texts), 5).prefix_entries(similarity)
    assert all(
        (matches < required).all()
        for *_, matches, required in generate_candidate_pairs(entries, similarity)
    )


def test_overlap_matrix_matches_set_intersections():
    texts = [text for text in make_near_duplicate_texts(3) if words_of(text)][:90]
    left_indices = np.arange(50)
    right_indices = np.arange(30, 90)
    overlaps = compute_overlap_matrix(
        ShingleSets.of(pa.array(texts), 5), left_indices, right_indices
    )
    sets = [get_shingles(text, 5) for text in texts]
    assert overlaps.tolist() == [
        [len(sets[i] & sets[j]) for j in right_indices] for i in left_indices
    ]


def test_near_duplicate_cluster_is_linked_without_pairwise_comparison(
    spark, monkeypatch
):
    original = generate_text(Random(4), 300)
    tile_row_counts = []
    verify_tiles = JaccardJoin._verify_tiles

    def spy_verify_tiles(self, members, probes, shingles):
        tile_row_counts.append(probes.count())
        return verify_tiles(self, members, probes, shingles)

    monkeypatch.setattr(JaccardJoin, "_verify_tiles", spy_verify_tiles)
    docs = make_documents(spark, [f"{original} visitor {i}" for i in range(1500)])
    result = JaccardJoin().link(docs).groupBy("component_id", "n_links").count()
    assert_rows_equal(result, [(0, 1499, 1500)])
    assert tile_row_counts == [0]


def test_deduplicate_keeps_one_document_per_group(spark):
    text = generate_text(Random(5), 50)
    rows = [(7, text), (9, None), (10, None), (None, text)] + [(3, f"{text} more")] * 2
    schema = "rows string, doc_id long, text string"
    docs = spark.createDataFrame([("x", *row) for row in rows], schema)
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(deduplicated.select("doc_id"), [(3,), (9,), (10,), (None,)])


def test_connected_components_on_chains_stars_and_random_edges(spark):
    rng = Random(6)
    shuffled_nodes = rng.sample(range(100, 200), 100)
    edges = (
        [(n, n + 1) for n in range(99)]
        + list(zip(shuffled_nodes, shuffled_nodes[1:]))
        + [(399, 399)]
    )
    edges += [(250, n) for n in range(200, 250)]
    edges += [(rng.randrange(260, 400), rng.randrange(260, 400)) for _ in range(80)]
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    labels = enumerate(reference_component_labels(400, edges))
    assert_rows_equal(result, [(node, label) for node, label in labels if label < node])
