"""Tests for URL classification with allow/block rules and term blocklists. All URLs are synthetic."""

import re

import pytest

from marque.llm.queries import URL_RULES
from marque.llm.urls import Rule, TermBlocklist, classify_urls
from marque.sources.tables import create_local_dataframe
from tests.llm.corpus import generate_random_strings
from tests.support import assert_same_rows


def pages(spark, urls):
    return create_local_dataframe(spark, zip(urls), "url string")


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    expected = [
        ("https://a.example.org/es/1", "example.org/es/", "block"),
        ("https://a.example.org/en/12", "example.org/en/1", "block"),
        ("https://xxx.example.org/en/2", "org/", "allow"),
        ("https://example.com/de/", "com/de/", "block"),
        ("https://XXX.example.net/", None, "block"),
        ("https://example.net/?q=%78xx1", None, "block"),
        ("https://example.net/Online__Casino", None, "block"),
        ("https://maxxxi.example.net/essex/better-adults", None, "allow"),
        ("https://casino.example.net/casino/casino", None, "allow"),
        ("https://example.net/free-bonus", None, "allow"),
        ("https://poker.example.net/bet365", None, "block"),
        (f"https://example.net/{'a/' * 500_000}warez", None, "block"),
        (None, None, "allow"),
    ]
    classified_df = classify_urls(
        pages(spark, [url for url, _, _ in expected]), URL_RULES
    )
    assert_same_rows(classified_df.select("url", "rule", "verdict"), expected)


def test_overlapping_terms_match_per_term_regex_search(spark):
    blocklist = TermBlocklist(
        strict=["abab"], soft={"a": 0.5, "ab": 1.0, "ba": 1.0, "a-b": 2.0}
    )
    urls = generate_random_strings(0, ["a", "b", "-", "1", "é", "ab"], 2000, 12)
    expected = []
    for url in urls:
        strict_terms, soft_terms = (
            [
                term
                for term in sorted(terms)
                if re.search(rf"(?<![abé]){term.replace('-', '-+')}(?![abé])", url)
            ]
            for terms in (blocklist.strict, blocklist.soft)
        )
        blocked = (
            strict_terms
            or len(soft_terms) >= 2
            and sum(map(blocklist.soft.get, soft_terms)) >= 2
        )
        expected.append(
            (url, strict_terms, soft_terms, "block" if blocked else "allow")
        )
    classified_df = classify_urls(pages(spark, urls), vocabulary=blocklist)
    assert_same_rows(
        classified_df.select("url", "strict_terms", "soft_terms", "verdict"), expected
    )


def test_block_rule_wins_ties_and_empty_blocklist_allows_unmatched_urls(spark):
    rules = [Rule("allow", "a.net", "/"), Rule("block", "net", "/ab")]
    classified_df = classify_urls(
        pages(spark, ["x://a.net/ab", "x://xxx.net/"]), rules, TermBlocklist([], {})
    )
    assert_same_rows(
        classified_df.select("rule", "verdict"), [("net/ab", "block"), (None, "allow")]
    )
    with pytest.raises(ValueError):
        classify_urls(pages(spark, []), [Rule("deny", "net")])
