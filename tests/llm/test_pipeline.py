"""Corpus pipeline tests on handcrafted cases. All text, including the insult, is synthetic."""

from random import Random

import pytest

import corpus_pipeline
from tests.compare import to_sorted_rows
from tests.llm.corpus import generate_text

SCHEMA = (
    "doc_id long, text string, source string, n_chars long, toxicity string, row string"
)

RNG = Random(1)
ITEM = generate_text(RNG, 30).replace(".", "")
ORIGINAL = generate_text(RNG, 100)
FOOTER = generate_text(RNG, 60)
CLEAN_TEXTS = {doc_id: generate_text(RNG, 50) for doc_id in range(10, 16)}
TEXTS = {
    1: f"You are an idiot. {ORIGINAL}",
    2: ORIGINAL,
    3: f"{ORIGINAL} indeed\n{FOOTER}",
    4: f"{CLEAN_TEXTS[10][::-1]} ({ITEM})",
    5: f"Answer: {ITEM}",
    6: None,
    7: "",
} | {doc_id: f"{text}\n{FOOTER}" for doc_id, text in CLEAN_TEXTS.items()}


@pytest.fixture
def land_corpus(spark, tmp_path):
    def write_corpus(texts):
        docs = [
            (n, text, "site", len(text or ""), "mine", None)
            for n, text in texts.items()
        ]
        tables = {
            "documents": spark.createDataFrame(docs, SCHEMA),
            "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
            "benchmark": spark.createDataFrame(
                [(1, ITEM)], "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.coalesce(2).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_consumes_previous_stage_output(spark, land_corpus, tmp_path):
    base_dir = tmp_path / "stages"
    result_df = corpus_pipeline.run(spark, land_corpus(TEXTS), str(base_dir))
    stage_dfs = [
        spark.read.parquet(str(base_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    expected_changes = [
        ([1], {}),
        ([], CLEAN_TEXTS | {3: f"{ORIGINAL} indeed"}),
        ([3], {}),
        ([5], {4: TEXTS[4].replace(ITEM, "")}),
    ]
    texts = TEXTS
    for stage_df, (dropped_ids, edits) in zip(stage_dfs, expected_changes, strict=True):
        texts = {n: text for n, text in (texts | edits).items() if n not in dropped_ids}
        assert stage_df.schema == spark.createDataFrame([], SCHEMA).schema
        expected = [
            (n, text, "site", len(text or ""), "mine", None)
            for n, text in texts.items()
        ]
        assert sorted(to_sorted_rows(stage_df)) == expected
    assert {row.doc_id for row in result_df.collect()} == set(texts)


def test_empty_corpus_returns_no_rows(spark, land_corpus):
    assert corpus_pipeline.run(spark, land_corpus({})).collect() == []
