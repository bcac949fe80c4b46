"""Tests for URL classification. All URLs and labels are synthetic."""

from __future__ import annotations

import itertools

import pytest

from roadtally.llm.urls import Rule, fit_url_model, classify_urls, with_host_and_path
from roadtally.sources.literals import create_local_df
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.rows import values

RULES = (
    Rule("allow", "shop.test"),
    Rule("block", "shop.test", "/cart/"),
    Rule("allow", "help.shop.test", "/cart/"),
    Rule("allow", "a.tie.test"),
    Rule("block", "tie.test", "/xy"),
)


def make_urls_df(spark, urls):
    return create_local_df(spark, [(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def model(spark):
    topics = {"casino": 1, "poker": 1, "library": 0, "museum": 0, "garden": 0}
    pairs = itertools.product(topics, ("best", "city", "open", "grand", "my", "old"))
    rows = [
        (f"https://{word}-{topic}.test/{word}", topics[topic]) for topic, word in pairs
    ]
    rows += [(None, 1), ("https://museum.test/", None), rows[0]]
    labelled = create_local_df(spark, rows, "url string, label int")
    return fit_url_model(with_conflicting_columns(labelled, "host", "text", "doc_id"))


def test_parses_host_and_path_after_first_scheme_separator(spark):
    expected = {
        "HTTP://Ünï.Example.TEST:80/A/b?c=/d#e": ("Ünï.example.test:80", "/A/b"),
        "x://host?next=y://other/": ("host", ""),
        "://#/": ("", ""),
        "a://b/line\nbreak": ("b", "/line\nbreak"),
        "no.separator/path": ("", ""),
        None: ("", ""),
    }
    parsed = with_host_and_path(make_urls_df(spark, expected)).collect()
    assert {row.url: (row.host, row.path) for row in parsed} == expected


def test_applies_longest_matching_rule_or_falls_back_to_model(spark, model):
    expected = {
        "https://casino.shop.test/": ("shop.test/", "allow"),
        "https://www.shop.test/cart/1": ("shop.test/cart/", "block"),
        "https://x.help.shop.test/cart/": ("help.shop.test/cart/", "allow"),
        "https://a.tie.test/xyz": ("tie.test/xy", "block"),
        "https://workshop.test/cart/": (None, "allow"),
        "https://shop.test": (None, "allow"),
        "https://lucky7-casino.example/": (None, "block"),
        f"https://{'x' * 700_000}.poker.test/": (None, "block"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    input_df = with_conflicting_columns(
        make_urls_df(spark, [*expected, None]), "rule", "verdict", "host", "score"
    )
    result_df = classify_urls(input_df, model, RULES)
    assert {row.url: (row.rule, row.verdict) for row in result_df.collect()} == expected
    assert result_df.count() == len(
        expected
    ) + 1 and "Exchange" not in get_physical_plan(result_df)


def test_allows_all_urls_without_training_data_or_rules(spark):
    model = fit_url_model(create_local_df(spark, [], "url string, label int"))
    assert values(
        classify_urls(make_urls_df(spark, ["a://casino.test"]), model), "verdict"
    ) == ["allow"]
    assert classify_urls(make_urls_df(spark, []), model, RULES).isEmpty()
