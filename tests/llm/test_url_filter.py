"""Tests for site rules and association rules mined from labelled URLs. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starloom.llm.queries import SITE_RULES, read_table, url_verdicts
from starloom.llm.url_filter import filter_urls, mine_url_rules, url_tokens
from tests.llm.corpus import column
from tests.support import create_df, collect_tuples

EXAMPLES_SCHEMA = "url string, blocked boolean"


def labelled(rng: random.Random, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) rows, blocking "casino" hosts and "free" plus "download" together."""
    rows = []
    for page_id in range(count):
        host = rng.choice(["free", "news", "shop", "wiki", "casino"])
        section = rng.choice(["download", "blog", "help", "about"])
        blocked = host == "casino" or (host, section) == ("free", "download")
        rows.append((f"https://{host}.example.net/{section}/{page_id}", blocked))
    return rows


@pytest.fixture(scope="module")
def examples(spark):
    long_url = "https://long.example.net/" + "/".join(
        a + b for a in "abcdefgh" for b in "stuvwxyz"
    )
    edge_cases = [
        (None, True),
        ("nonsense", False),
        ("https://casino.example.net/", None),
    ]
    return create_df(
        spark,
        EXAMPLES_SCHEMA,
        labelled(random.Random(14), 800) + [(long_url, True)] * 400 + edge_cases,
    )


@pytest.fixture(scope="module")
def mined(examples):
    return mine_url_rules(examples)


def test_classifies_held_out_urls_correctly(spark, mined):
    held_out_df = create_df(spark, EXAMPLES_SCHEMA, labelled(random.Random(15), 300))
    results = collect_tuples(
        filter_urls(held_out_df, mined, {}), "blocked", "verdict", "mined_rule"
    )
    assert {row[:2] for row in results} == {(True, "block"), (False, "allow")}
    assert {row[2] for row in results if row[0]} == {
        "host:casino",
        "host:free path:download",
    }


def test_support_and_confidence_match_brute_force(examples, mined):
    baskets = collect_tuples(
        examples.dropna(subset="blocked").select(url_tokens(F.col("url")), "blocked")
    )
    for rule in mined.collect():
        matched_labels = [
            blocked for tokens, blocked in baskets if set(rule.tokens) <= set(tokens)
        ]
        n_correct = matched_labels.count(rule.verdict == "block")
        assert (rule.support, rule.confidence) == (
            n_correct / len(baskets),
            n_correct / len(matched_labels),
        )


def brute_force_rules(
    baskets: list[tuple[list[str], bool]], min_count: int
) -> list[tuple]:
    counts = Counter(
        (itemset, blocked)
        for tokens, blocked in baskets
        for size in range(1, len(tokens) + 1)
        for itemset in combinations(tokens, size)
    )

    def compute_confidence(itemset: tuple, blocked: bool) -> float:
        return counts[itemset, blocked] / max(
            counts[itemset, True] + counts[itemset, False], 1
        )

    return sorted(
        (
            list(itemset),
            "block" if blocked else "allow",
            support_count / len(baskets),
            confidence,
        )
        for (itemset, blocked), support_count in counts.items()
        if support_count >= min_count
        and (confidence := compute_confidence(itemset, blocked)) >= 0.8
        and all(
            confidence - compute_confidence(parent, blocked) >= 0.02
            for parent in combinations(itemset, len(itemset) - 1)
        )
    )


@pytest.mark.parametrize("basket_tokens", [0, 6, 12])
def test_mines_all_rules_regardless_of_basket_size_limit(spark, basket_tokens):
    rng, rows = random.Random(19), []
    for _ in range(400):
        words = [word for word in "abcdefg" if rng.random() < 0.5]
        # The label is a noisy XOR of "a" and "b", so neither token is predictive on its own.
        blocked = (("a" in words) != ("b" in words)) != (rng.random() < 0.15)
        rows.append((f"https://example.net/{'/'.join(words)}", blocked))
    labelled_df = create_df(spark, EXAMPLES_SCHEMA, rows)
    baskets = collect_tuples(labelled_df.select(url_tokens(F.col("url")), "blocked"))
    rules_df = mine_url_rules(labelled_df, min_count=15, basket_tokens=basket_tokens)
    expected = brute_force_rules(baskets, 15)
    assert {len(rule[0]) for rule in expected} >= {3, 4}
    assert (
        collect_tuples(rules_df, "tokens", "verdict", "support", "confidence")
        == expected
    )


def test_longest_matching_site_rule_takes_precedence_over_mined_rules(spark, mined):
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        (
            "HTTP://É.Example.ORG/es/A#b",
            "É.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17?u=a://b",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        (
            "http://casino.example.org/ES/",
            "casino.example.org",
            "/ES/",
            "org/",
            "allow",
        ),
        ("http://com/de/\nx", "com", "/de/\nx", "com/de/", "block"),
        ("http://casino.com:80/fr/", "casino.com:80", "/fr/", None, "block"),
        (
            "http://a.com/de/" + "x/" * 50_000,
            "a.com",
            "/de/" + "x/" * 50_000,
            "com/de/",
            "block",
        ),
    ] * 2
    pages_df = create_df(
        spark, "best long, url string", enumerate(case[0] for case in cases)
    )
    verdicts_df = filter_urls(
        pages_df.selectExpr("*", "1 AS host", "2 AS url_tokens"), mined, SITE_RULES
    )
    actual_df = verdicts_df.select(
        "best", F.array("url", "host", "path", "rule", "verdict").alias("found")
    )
    assert list(map(tuple, column(actual_df, "found", "best"))) == cases


def test_handles_empty_tables(spark):
    empty_df = create_df(spark, EXAMPLES_SCHEMA, [])
    rules_df = mine_url_rules(empty_df)
    assert collect_tuples(filter_urls(empty_df, rules_df, SITE_RULES)) == []
    single_url_df = create_df(spark, EXAMPLES_SCHEMA, [("http://example.net/", None)])
    assert collect_tuples(
        filter_urls(single_url_df, rules_df, SITE_RULES), "verdict"
    ) == [("allow",)]


def test_query_returns_verdict_for_every_page(spark, sample_folder):
    results = collect_tuples(
        url_verdicts(spark, sample_folder), "page_id", "rule", "verdict"
    )
    assert [row[:1] for row in results] == collect_tuples(
        read_table(spark, sample_folder, "pages"), "page_id"
    )
    assert all(verdict == SITE_RULES[rule] for _, rule, verdict in results if rule)
