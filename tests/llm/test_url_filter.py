"""URL filter tests, with regular expressions as the glob reference. All URLs are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careflow.llm.queries import SITE_VERDICTS
from careflow.llm.url_filter import (
    GlobAutomaton,
    UrlRule,
    filter_urls,
    build_host_word_rules,
    build_site_rules,
)
from tests.compare import assert_rows_equal

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*b": "[^/]*b",
    "**": ".*",
    r"\*": r"\*",
}

EXPECTED_URL_DECISIONS = {
    "https://M.EXAMPLE.net/en/1?x=/de/": (
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/#top": ("badexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net?to=/": ("example.net", "", None, "allow"),
    "http://magnet/": ("magnet", "/", None, "allow"),
    "http://a.test/example.net/://b": ("a.test", "/example.net/://b", None, "allow"),
    "ftp://É.big-casino.test": ("É.big-casino.test", "", "host:casino", "block"),
    "http://casinos.test/casino.html": ("casinos.test", "/casino.html", None, "allow"),
    "http://a.org/fr/\n"
    + "x" * 9000: ("a.org", "/fr/\n" + "x" * 9000, "org/fr/", "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=6), max_size=50),
    st.lists(st.text("abé/*", max_size=6), max_size=30),
)
def test_first_match_agrees_with_regex_reference(globs, texts):
    patterns = [re.compile("".join(map(GLOB_TO_REGEX.get, glob))) for glob in globs]
    expected = [
        next((n for n, p in enumerate(patterns) if p.fullmatch(text)), -1)
        for text in texts
    ]
    automaton = GlobAutomaton(["".join(glob) for glob in globs])
    assert automaton.first_match(pa.array(texts, pa.string())).tolist() == expected


def test_patterns_match_across_machine_word_boundaries():
    automaton = GlobAutomaton(
        [f"*.site{n}.test/{'p' * (n % 150)}**" for n in range(700)]
    )
    urls = [f"www.site{n}.test/{'p' * (n % 150)}/x" for n in range(701)]
    assert automaton.first_match(pa.array(urls)).tolist() == [*range(700), -1]


def test_filter_urls_returns_host_path_and_verdict(spark):
    pages_df = spark.createDataFrame(
        [(url, 1) for url in EXPECTED_URL_DECISIONS] * 2, "url string, host int"
    )
    rules = build_site_rules(SITE_VERDICTS) + build_host_word_rules(["casino"])
    assert_rows_equal(
        filter_urls(pages_df, rules),
        [(url, *row) for url, row in EXPECTED_URL_DECISIONS.items()] * 2,
    )
    assert filter_urls(pages_df.limit(0), rules).collect() == []
    assert_rows_equal(
        filter_urls(pages_df, [], "block").select("verdict").distinct(), [("block",)]
    )


def test_unknown_verdict_raises():
    with pytest.raises(ValueError):
        UrlRule("any", "maybe", ("**",))
