"""Tests for site rules and mined URL rules against brute-force matching and mining."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from marketloom.llm import queries, url_rules
from marketloom.llm.queries import SITE_RULES
from marketloom.llm.url_rules import (
    RuleMiningSettings,
    classify_urls,
    mine_url_rules,
    url_tokens,
)
from marketloom.operators import skew
from tests.llm.corpora import count_distinct_rows, with_conflicting_columns

LONG_HOST = "a." * 50_000 + "net"
# Each case is (URL, expected host, expected path, expected site rule).
URL_CASES = [
    (
        "https://Blog.EXAMPLE.net/en/1?x=/de/#y",
        "blog.example.net",
        "/en/1",
        "example.net/en/",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/"),
    ("ftp://net/", "net", "/", "net/"),
    ("http://example.net", "example.net", "", None),
    ("http://example.net?a/b", "example.net", "", None),
    ("http://example.net:80/", "example.net:80", "/", None),
    ("http://internet/", "internet", "/", None),
    ("http://a.example.com/de/\nx", "a.example.com", "/de/\nx", "example.com/de/"),
    ("http://a.example.com/de", "a.example.com", "/de", None),
    ("x?u=http://É.ORG/fr/a://b.net/", "É.org", "/fr/a://b.net/", "org/fr/"),
    (f"http://{LONG_HOST}/", LONG_HOST, "/", "net/"),
    ("example.net/de/", "", "", None),
    ("://", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    (None, "", "", None),
]


def make_pages_df(spark, urls):
    rows = [(i or None, url, "extra", "extra") for i, url in enumerate(urls)]
    schema = "page_id bigint, url string, host string, verdict string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


@pytest.fixture(scope="module")
def labelled(spark):
    """Return synthetic URLs that are blocked exactly when they contain both ``free`` and ``prize``."""
    rng = random.Random(1)
    paths = [
        rng.sample(["free", "prize", "news", "shop", "blog"], 3) for _ in range(400)
    ]
    rows = [
        (f"http://s{i % 3}.test/{'/'.join(path)}", {"free", "prize"} <= set(path))
        for i, path in enumerate(paths)
    ]
    rows = [(url, "block" if blocked else "allow") for url, blocked in rows]
    rows += [(None, "allow"), ("http://s1.test/free", None)]
    return spark.createDataFrame(rows, "url string, verdict string")


@pytest.fixture(scope="module")
def mined(labelled):
    return mine_url_rules(labelled, RuleMiningSettings(min_support=0.05))


def reference_rule_metrics(labelled, max_tokens):
    rows = labelled.dropna(subset="verdict").select(url_tokens(), "verdict").collect()
    subsets = [
        (subset, verdict)
        for tokens, verdict in rows
        for size in range(1, (max_tokens or len(tokens)) + 1)
        for subset in combinations(sorted(tokens), size)
    ]
    antecedent_counts = Counter(subset for subset, _ in subsets)
    return {
        rule: (n / len(rows), n / antecedent_counts[rule[0]])
        for rule, n in Counter(subsets).items()
    }


def reference_rules(labelled, confidence=0.9, max_tokens=None):
    metrics_by_rule = reference_rule_metrics(labelled, max_tokens)
    strong_rules = {
        rule: m
        for rule, m in metrics_by_rule.items()
        if m[0] >= 0.05 and m[1] >= confidence
    }
    return {
        (tokens, verdict): metrics
        for (tokens, verdict), metrics in strong_rules.items()
        if not any(
            set(other_tokens) < set(tokens)
            for other_tokens, other_verdict in strong_rules
            if other_verdict == verdict
        )
    }


def collect_rule_metrics(rules_df):
    return {
        (tuple(r.tokens), r.verdict): (r.support, r.confidence)
        for r in rules_df.collect()
    }


def test_edge_case_urls_match_longest_site_rule(spark, mined):
    verdicts = {rule.host + rule.path: rule.verdict for rule in SITE_RULES}
    classified_df = classify_urls(
        make_pages_df(spark, [case[0] for case in URL_CASES]), SITE_RULES, mined
    )
    expected = Counter((*case, verdicts.get(case[3], "allow")) for case in URL_CASES)
    assert (
        count_distinct_rows(classified_df, "url", "host", "path", "rule", "verdict")
        == expected
    )


def test_mines_most_general_rules_meeting_thresholds(labelled, mined):
    expected = reference_rules(labelled)
    assert (("path:free", "path:prize"), "block") in expected
    assert collect_rule_metrics(mined) == expected


@pytest.mark.parametrize("mined_tokens", [1, 3])
def test_small_basket_size_preserves_all_rules(labelled, mined_tokens):
    rules_df = mine_url_rules(
        labelled, RuleMiningSettings(min_support=0.05, mined_tokens=mined_tokens)
    )
    assert collect_rule_metrics(rules_df) == reference_rules(labelled)


def test_mined_rules_apply_only_when_no_site_rule_matches(spark, mined):
    urls = [
        "http://new.test/x/PRIZE-free",
        "http://new.test/free",
        "http://a.org/fr/free/prize",
    ]
    classified_df = classify_urls(
        make_pages_df(spark, urls), SITE_RULES, mined
    ).orderBy("page_id")
    assert [tuple(row)[-2:] for row in classified_df.collect()] == [
        ("block", "path:free path:prize"),
        ("allow", None),
        ("allow", None),
    ]


def test_repeated_long_url_avoids_combinatorial_explosion(spark):
    url = "http://long.test/" + "/".join(f"part{i}" for i in range(60))
    rows = [(url, "block")] * 50 + [("http://long.test/part1", "allow")] * 50
    rules = collect_rule_metrics(
        mine_url_rules(spark.createDataFrame(rows, "url string, verdict string"))
    )
    assert rules == {
        ((f"path:part{i}",), "block"): (0.5, 1.0) for i in range(60) if i != 1
    }


def test_uninformative_nested_paths_avoid_combinatorial_explosion(spark):
    parts = [f"part{i}" for i in range(40)]
    urls = [
        "http://deep.test/" + "/".join(parts[:depth]) for depth in range(len(parts))
    ]
    rows = [(url, verdict) for url in urls for verdict in ("allow", "block")] * 5
    assert mine_url_rules(
        spark.createDataFrame(rows, "url string, verdict string")
    ).isEmpty()


@pytest.mark.parametrize("indexes_fit", [True, False])
def test_rules_and_verdicts_match_brute_force_for_many_long_urls(
    spark, monkeypatch, indexes_fit
):
    if not indexes_fit:
        monkeypatch.setattr(url_rules, "MAX_LITERAL_ENTRIES", 0)
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(1)
    words = [f"word{i}" for i in range(20)]
    urls = ["http://long.test/" + "/".join(rng.sample(words, 12)) for _ in range(1000)]
    rows = [
        (i, url, rng.choice(url_rules.VERDICTS)) for i, url in enumerate([*urls, None])
    ]
    labelled_df = spark.createDataFrame(
        rows, "page_id bigint, url string, verdict string"
    )
    rules_df = mine_url_rules(
        labelled_df, RuleMiningSettings(min_support=0.05, min_confidence=0.56)
    )
    expected = reference_rules(labelled_df, confidence=0.56, max_tokens=3)
    assert collect_rule_metrics(rules_df) == expected and len(expected) > 20

    expected_verdicts = Counter()
    for page_id, tokens in labelled_df.select("page_id", url_tokens()).collect():
        matching_rules = [
            (*expected[rule][::-1], rule[1])
            for rule in expected
            if {*rule[0]} <= {*tokens}
        ]
        expected_verdicts[page_id, max(matching_rules, default=["allow"])[-1]] += 1
    assert (
        count_distinct_rows(
            classify_urls(labelled_df, [], rules_df), "page_id", "verdict"
        )
        == expected_verdicts
    )


def test_handles_empty_input_and_empty_rules(spark, labelled):
    empty_rules_df = mine_url_rules(labelled.limit(0))
    assert classify_urls(make_pages_df(spark, []), SITE_RULES, empty_rules_df).isEmpty()
    assert (
        classify_urls(make_pages_df(spark, ["http://a.net/"]), [], empty_rules_df)
        .first()
        .verdict
        == "allow"
    )


def test_url_verdicts_query_classifies_stored_pages(spark, data_dir):
    rows = queries.url_verdicts(spark, data_dir).toPandas()
    net_pages = rows[rows.host.str.endswith(".net")]
    assert rows.page_id.is_unique and set(rows.verdict) == {"allow", "block"}
    assert (
        (net_pages.verdict == "allow") == net_pages.path.str.startswith("/en/")
    ).all()
    assert (
        rows.mined_rule.notna().any()
        and not (rows.rule.notna() & rows.mined_rule.notna()).any()
    )
