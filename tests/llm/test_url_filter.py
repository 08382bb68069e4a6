"""Tests for URL filtering. All URLs are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import physical_plan
from tests.support import values
from zonecover.llm.url_filter import (
    GlobAutomaton,
    UrlRule,
    filter_urls,
    build_site_rules,
)

WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def first_match(globs: list[str], text: str) -> int:
    for index, glob in enumerate(globs):
        tokens = re.findall(r"\\.|\*\*|.", glob)
        if re.fullmatch(
            "".join(WILDCARDS.get(t, re.escape(t[-1])) for t in tokens), text
        ):
            return index
    return len(globs)


def create_pages_df(spark, *urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab/é*?\\", max_size=7), max_size=40),
    st.lists(st.text("abc/é😀*", max_size=8), max_size=20),
)
def test_automaton_matches_regex_reference(globs, texts):
    matches = GlobAutomaton(globs).first_matches(texts)
    assert matches.tolist() == [first_match(globs, text) for text in texts]


def test_handles_thousands_of_globs_and_globs_longer_than_machine_word():
    globs = [f"*.site{n}.test/**" for n in range(3000)] + ["a" * 100 + "*" + "b" * 100]
    texts = [f"www.site{n}.test/x/y" for n in range(0, 3000, 7)]
    texts += ["a" * 150 + "b" * 100, "a" * 99 + "b" * 150]
    assert GlobAutomaton(globs).first_matches(texts).tolist() == [
        *range(0, 3000, 7),
        3000,
        3001,
    ]


def test_longest_matching_site_rule_applies_to_host_and_subdomains(spark):
    rules = build_site_rules(
        [("test", "/", "block"), ("a.test", "/e*/", "allow"), ("b", "", "block")]
    )
    expected = {
        "http://A.Test/e*/x": ("a.test", "/e*/x", "a.test/e*/", "allow"),
        "x://w.a.test/e*/?q#f": ("w.a.test", "/e*/", "a.test/e*/", "allow"),
        "x://a.test/en/": ("a.test", "/en/", "test/", "block"),
        "x://aa.test/e*/": ("aa.test", "/e*/", "test/", "block"),
        "x://a.test?/e*/": ("a.test", "", None, "unsure"),
        "x://other/a.test/e*/": ("other", "/a.test/e*/", None, "unsure"),
        "x://É.b": ("É.b", "", "b", "block"),
        "x://b.c/": ("b.c", "/", None, "unsure"),
        "a.test/e*/": ("", "", None, "unsure"),
        "": ("", "", None, "unsure"),
        None: ("", "", None, "unsure"),
    }
    result_df = filter_urls(
        create_pages_df(spark, *expected), rules, default="unsure"
    ).drop("page_id")
    assert {row.url: row[1:] for row in result_df.collect()} == expected


def test_handles_long_duplicate_urls_and_column_collisions(spark):
    url = "http://a.test/" + "x/" * 20_000 + "setup.exe"
    df = create_pages_df(spark, url, url).withColumns(
        dict.fromkeys(["verdict", "outcome"], F.lit(1))
    )
    result_df = filter_urls(df, [UrlRule("programs", ["**.exe"], "block")])
    assert (
        values(result_df, "outcome", "rule", "verdict")
        == [(1, "programs", "block")] * 2
    )
    assert "Exchange" not in physical_plan(result_df)


def test_handles_empty_rules_and_empty_input(spark):
    assert values(
        filter_urls(create_pages_df(spark, "http://a.test/"), []), "verdict"
    ) == ["allow"]
    assert filter_urls(
        create_pages_df(spark), build_site_rules([("test", "/", "block")])
    ).isEmpty()
