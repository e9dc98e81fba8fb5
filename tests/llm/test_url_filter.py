"""Test URL rules on hand-computed cases and the model on held-out URLs. All URLs are synthetic."""

import random

import pytest

from holdshort.llm.queries import URL_RULES
from holdshort.llm.url_examples import generate_starter_urls
from holdshort.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from holdshort.sources.scratch import materialize
from holdshort.sources.tables import read_table, create_small_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(generate_starter_urls(spark))


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(
        create_small_dataframe(
            spark, [("http://a/", None)], "url string, blocked boolean"
        )
    )


def pages(spark, urls):
    return with_conflicting_columns(
        create_small_dataframe(spark, [(url,) for url in urls], "url string")
    )


def test_parses_host_and_path_from_edge_case_urls(spark, untrained):
    long_path = "/" + "é" * 100_000
    expected = [
        (None, "", ""),
        ("", "", ""),
        ("example.com/en/", "", ""),
        ("://", "", ""),
        ("HTTP://Ärger.EXAMPLE.org/A/b?x=/y#z", "Ärger.example.org", "/A/b"),
        ("http://a.org?next=http://b.org/c", "a.org", ""),
        ("http://me@a.org:80#/top", "me@a.org:80", ""),
        ("x\n://a\n.org/b\nc", "a\n.org", "/b\nc"),
        *[(f"http://a.org{long_path}", "a.org", long_path)] * 2,
    ]
    classified_df = classify_urls(
        pages(spark, [url for url, *_ in expected]), URL_RULES, untrained
    )
    actual_df = classified_df.select("url", "host", "path", "rule", "verdict")
    assert_rows_equal(actual_df, [(*row, None, ALLOW) for row in expected])


def test_longest_matching_rule_overrides_other_rules_and_model(spark, model):
    expected = [
        ("http://casino-poker.example.com/de/", "com/", ALLOW),
        ("http://com/", "com/", ALLOW),
        ("http://example.com/en", "com/", ALLOW),
        ("http://example.com/EN/", "com/", ALLOW),
        ("http://anexample.com/en/", "com/", ALLOW),
        ("http://library.EXAMPLE.com/en/1", "example.com/en/", BLOCK),
        ("http://a.www.example.com/en/1", "www.example.com/en/", ALLOW),
        ("http://library.example.net/fr/", "net/fr/", BLOCK),
        ("http://library.example.com", None, ALLOW),
        ("http://library.example.net/de/es/", None, ALLOW),
        ("http://casino-poker.example.net/de/", None, BLOCK),
    ]
    classified_df = classify_urls(
        pages(spark, [url for url, *_ in expected]), URL_RULES, model
    )
    assert_rows_equal(classified_df.select("url", "rule", "verdict"), expected)


def test_rule_length_ties_prefer_longer_host_then_block(spark, untrained):
    rules = [
        UrlRule(ALLOW, "org", "/ab"),
        *(UrlRule(v, "a.org", "/") for v in (ALLOW, BLOCK)),
    ]
    classified_df = classify_urls(pages(spark, ["http://a.org/ab"]), rules, untrained)
    assert_rows_equal(classified_df.select("rule", "verdict"), [("a.org/", BLOCK)])


def test_large_rule_set_matches_brute_force_reference(spark, untrained):
    rng = random.Random(0)

    def make_host_and_path(max_labels):
        host = ".".join(
            rng.choices(["", "é", *"abcdefgh", "ab"], k=rng.randint(2, max_labels))
        )
        return host, "/" + "".join(rng.choices("xyz", k=rng.randint(1, 4)))

    def get_priority(rule):
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def find_best_match(host, path):
        matches = (
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        )
        rule = max(matches, key=get_priority, default=None)
        return (rule.host + rule.path, rule.verdict) if rule else (None, ALLOW)

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *make_host_and_path(5))
        for _ in range(10_000)
    ]
    expected = [
        (f"http://{h}{p}", *find_best_match(h, p))
        for h, p in (make_host_and_path(7) for _ in range(500))
    ]
    pages_df = materialize(pages(spark, [url for url, *_ in expected]), "pages")
    assert_rows_equal(
        classify_urls(pages_df, rules, untrained).select("url", "rule", "verdict"),
        expected,
    )


def test_model_classifies_held_out_urls_accurately(spark, model):
    holdout_df = generate_starter_urls(spark, 9000).join(
        generate_starter_urls(spark), "url", "anti"
    )
    classified_df = classify_urls(holdout_df, [], model)
    assert (
        classified_df.selectExpr(f"avg(int(blocked = (verdict = '{BLOCK}')))").first()[
            0
        ]
        > 0.97
    )


def test_classification_plan_has_no_python_udf_or_shuffle(
    spark, small_dir, untrained, capsys
):
    classify_urls(read_table(spark, small_dir, "pages"), URL_RULES, untrained).drop(
        "html"
    ).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange", "html")
    )


def test_empty_input_returns_no_rows(spark, untrained):
    assert classify_urls(pages(spark, []), URL_RULES, untrained).isEmpty()
