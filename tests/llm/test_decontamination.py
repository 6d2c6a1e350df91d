"""Test the suffix automaton and contamination detection against a brute-force n-gram search."""

import math
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from careflow.llm.decontamination import find_contamination
from careflow.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents, words_of

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=25))
def test_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if any(text[start:end] in item for item in ["", *items])
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.stream(text.encode())] == expected
    assert len(automaton.link) <= 2 * sum(map(len, items)) + 1


@pytest.mark.parametrize(
    "coverage, shard_bytes", [(1.0, 10**6), (1.0, 200), (0.7, 10**6)]
)
def test_hits_match_brute_force_ngram_search(spark, coverage, shard_bytes):
    rng = Random(1)

    def make_random_text(num_words):
        return "".join(
            rng.choice("abC") + rng.choice([" ", ", ", "_\n"]) for _ in range(num_words)
        )

    items = [(n, make_random_text(rng.randint(4, 12))) for n in range(5, 20)]
    items += [items[0], (2, items[1][1]), (3, "ONE"), (4, "?!"), (1, None), (None, "ß")]
    texts = [make_random_text(rng.randint(0, 60)) for _ in range(80)] + EDGE_CASE_TEXTS
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text, WORD_PATTERN)
        width = min(6, math.ceil(coverage * len(words)))
        for pos in range(len(words) - width + 1 if words else 0):
            ngram_index.setdefault(tuple(words[pos : pos + width]), set()).add(item_id)
    expected = []
    for words in (words_of(text, WORD_PATTERN) for text in texts):
        spans = [
            (a, b)
            for a in range(len(words))
            for b in range(a + 1, min(a + 6, len(words)) + 1)
        ]
        hits = {
            (a, b): ngram_index[key]
            for a, b in spans
            if (key := tuple(words[a:b])) in ngram_index
        }
        covered = {pos for span in hits for pos in range(*span)}
        matched_ids = sorted(map(str, set().union(*hits.values()) - {None}))
        clean_words = [word for pos, word in enumerate(words) if pos not in covered]
        expected.append((len(words), len(covered), matched_ids, clean_words))

    docs = make_documents(spark, texts, "item_ids")
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    result = find_contamination(docs, benchmark, 6, coverage, shard_bytes)
    rows = collect_by_id(result, "n_words", "n_hit", "item_ids", "clean_text")
    assert [(*row[:3], words_of(row[3], WORD_PATTERN)) for row in rows] == expected


def test_removes_only_the_matched_passage(spark):
    benchmark = spark.createDataFrame([(1, "one two three four five")], ITEMS_SCHEMA)
    docs = make_documents(
        spark, ["Él: TWO, three\nfour-five! Então.", "two three, no more", None]
    )
    result = find_contamination(docs, benchmark, min_words=3)
    assert collect_by_id(result, "clean_text", "longest_match", "hit_spans") == [
        ("Él: ! Então.", 4, [(1, 5)]),
        ("two three, no more", 0, []),
        (None, 0, []),
    ]
    assert collect_by_id(find_contamination(docs, benchmark.limit(0)), "n_hit") == [
        0,
        0,
        0,
    ]
    assert find_contamination(docs.limit(0), benchmark).collect() == []
