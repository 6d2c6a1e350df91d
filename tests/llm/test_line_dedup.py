"""Test per-site boilerplate line removal."""

import re

import pytest

import corpus_pipeline
from careflow.llm.line_dedup import drop_boilerplate
from careflow.llm.queries import texts_without_boilerplate
from careflow.llm.url_filter import url_host
from tests.compare import assert_rows_equal

SCHEMA = "source string, text string, n_lines string, site string"
LONG_TEXT = "\n".join(f"line {i}" for i in range(20_000))

# (source, input text, expected text, input line count, dropped line count)
PAGES = [
    ("a", "menu\nfirst\n\nhalf\n menu \r", "first\n\nhalf", 5, 2),
    ("a", "menu\n\nsecond\nhalf\nhalf\nhalf", "\nsecond\nhalf\nhalf\nhalf", 6, 1),
    ("a", f"{LONG_TEXT}\nmenu\n\nMenu\nhalf", f"{LONG_TEXT}\n\nMenu\nhalf", 20_004, 1),
    ("a", "menu", "", 1, 1),
    ("a", "", "", 1, 0),
    ("a", None, None, 0, 0),
    ("b", "menu\nalone", "menu\nalone", 2, 0),
    (None, "twice", "", 1, 1),
    (None, "twice", "", 1, 1),
    (None, "menu", "menu", 1, 0),
]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_drops_only_lines_above_per_site_frequency_threshold(spark, broadcast_bytes):
    pages = spark.createDataFrame(
        [(source, text, "", "x") for source, text, *_ in PAGES], SCHEMA
    )
    cleaned = drop_boilerplate(pages, "source", 0.5, 2, broadcast_bytes)
    assert_rows_equal(
        cleaned,
        [(source, text, n, "x", n_dropped) for source, _, text, n, n_dropped in PAGES],
    )


def test_accepts_url_host_and_avoids_python_udfs_and_hash_shuffles(spark, capsys):
    rows = [(f"http://A.test/{i}", f"footer\n{i}") for i in range(6)]
    cleaned = drop_boilerplate(
        spark.createDataFrame(rows, "url string, text string"), url_host()
    )
    assert_rows_equal(cleaned.select("text"), [(str(i),) for i in range(6)])
    cleaned.explain()
    assert not re.search(
        "Python|Pandas|Arrow|hashpartitioning", capsys.readouterr().out
    )


def test_cleans_long_pages_that_are_half_boilerplate(spark):
    unique_lines = [
        [f"page {page}, line {n}" for n in range(30_000)] for page in range(5)
    ]
    texts = [
        "\n".join(f"shared {n}\n{line}" for n, line in enumerate(lines))
        for lines in unique_lines
    ]
    pages = spark.createDataFrame([("a", text, "", "") for text in texts], SCHEMA)
    assert_rows_equal(
        drop_boilerplate(pages).select("text"),
        [("\n".join(lines),) for lines in unique_lines],
    )


def test_drops_infrequent_footer_and_preserves_duplicate_documents(spark, tmp_path):
    bodies = [f"page {i}" for i in range(460)] + ["a story\nthat was copied"] * 40
    footer = "\nAll rights reserved."
    rows = [(n, "a", text + footer * (n % 50 == 0)) for n, text in enumerate(bodies)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for cleaned in (
        texts_without_boilerplate(spark, str(tmp_path)),
        corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path)),
    ):
        assert_rows_equal(cleaned.select("doc_id", "text"), list(enumerate(bodies)))


def test_handles_empty_input(spark):
    assert drop_boilerplate(spark.createDataFrame([], SCHEMA)).collect() == []
