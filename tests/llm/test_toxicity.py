"""Tests for the toxicity grammar and lexicon. All insults and threats are synthetic test data."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from careflow.llm import tables
from careflow.llm.queries import toxicity_scores
from careflow.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Lexicon,
    learn_lexicon,
    score_toxicity,
)
from careflow.llm.transducers import SYMBOLS, Transducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    generate_text,
)

TOXIC_TEXTS = [
    "You are an IDIOT.",
    "I’ll kill you",
    "Go kill yourself!",
    "What a pathetic loser",
    "Your idea is just so dumb",
    "He said nothing, but you are a moron",
    "That is not true. You idiot!",
    "calm words. " * 20_000 + "You are scum",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "You aren’t stupid",
    "I will never hurt you",
    "The witness said that he was an idiot",
    "Take out the trash. You know where it goes.",
    "The script will kill the process.",
    "She will beat the record, and he took out the trash",
    "They beat them last week.",
    "A scummy, idiotypic classic",
    "the trash. " + "calm words. " * 20_000 + "a clown.",
]


def paths(transducer, symbols, state=0):
    if not symbols:
        return [((), transducer.final_weights[state])]
    return [
        ((output, *suffix), weight * suffix_weight)
        for output, weight, target in transducer.arcs[state][symbols[0]]
        for suffix, suffix_weight in paths(transducer, symbols[1:], target)
    ]


@settings(deadline=None)
@given(st.integers(0, 99), st.lists(st.sampled_from(SYMBOLS), max_size=4))
def test_composition_weight_matches_sequential_application(seed, symbols):
    rng = Random(seed)

    def generate_arcs(*_):
        targets = rng.choices(range(3), k=rng.randrange(3))
        return [(rng.choice(SYMBOLS), rng.random(), target) for target in targets]

    first, second = (
        Transducer.explore(0, generate_arcs, lambda _: rng.random()) for _ in range(2)
    )
    expected = sum(
        w * v
        for intermediate, w in paths(first, symbols)
        for _, v in paths(second, intermediate)
    )
    assert first.compose(second).weigh(symbols, [1.0] * len(symbols)) == pytest.approx(
        expected
    )


def test_toxicity_depends_on_clause_context(spark):
    texts = TOXIC_TEXTS + NON_TOXIC_TEXTS + EDGE_CASE_TEXTS
    scored = collect_by_id(
        score_toxicity(make_documents(spark, texts, "toxicity")), "toxicity", "clauses"
    )
    assert [
        text for text, (score, _) in zip(texts, scored) if score >= TOXICITY_THRESHOLD
    ] == TOXIC_TEXTS
    assert [clause.text for clause in scored[6][1]] == ["You idiot"]
    assert scored[-len(EDGE_CASE_TEXTS) :] == [(0.0, [])] * len(EDGE_CASE_TEXTS)


def test_lexicon_learns_insult_stems_and_ignores_near_duplicates(spark):
    rng = Random(1)
    duplicated_text = f"{generate_text(rng, 150)} grumblot bystander onlooker grumblot"
    toxic_texts = [
        f"{generate_text(rng, 30)} Grumblot{rng.choice(['', 'en', 'a'])}"
        for _ in range(15)
    ]
    toxic_texts += [apply_random_edits(rng, duplicated_text, 1) for _ in range(25)]
    texts = toxic_texts + [generate_text(rng, 150) for _ in range(150)] + [None]
    rows = [(n, int(n < len(toxic_texts))) for n in range(len(texts))] + [
        (0, 1),
        (1, None),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, label int")
    lexicon = learn_lexicon(make_documents(spark, texts, "label", "term"), labels_df)
    eval_texts = [
        "you grumblotiest one",
        "you are not a grumblot",
        "you bystander, you onlooker",
    ]
    scores = collect_by_id(
        score_toxicity(make_documents(spark, eval_texts), lexicon), "toxicity"
    )
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [True, False, False]


@pytest.mark.parametrize("rows", [[], [(0, 1)], [(0, 0)]])
def test_empty_or_single_class_labels_yield_default_lexicon(spark, rows):
    labels_df = spark.createDataFrame(rows, "doc_id long, label int")
    assert learn_lexicon(make_documents(spark, ["some words"]), labels_df) == Lexicon()


def test_held_out_accuracy(spark, large_dir):
    scored_df = toxicity_scores(spark, large_dir).filter("held_out")
    labeled_df = scored_df.join(tables.read(spark, large_dir, "labels"), "doc_id")
    # Some low-quality documents are labeled toxic even though no insults remain in their text.
    labeled_df = labeled_df.filter("toxic = 0 OR quality = 1")
    positive_rates = dict(labeled_df.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert positive_rates[0] <= 0.005 and positive_rates[1] >= 0.95
