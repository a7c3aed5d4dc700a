"""All URLs in these tests are synthetic."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from forecourt.llm import queries, url_model
from forecourt.llm.urls import Rule, classify_urls
from forecourt.operators import lookup
from tests.comparing import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "page_id long, url string"


def reference_rule_match(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    host_rules = [
        rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    best = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, best and best.host + best.path, best and best.verdict


def assert_verdicts_match_reference(classified_df, pages):
    rows = classified_df.collect()
    assert {row.verdict for row in rows} <= {"allow", "block"}
    expected = [(page_id, *reference_rule_match(url)) for page_id, url in pages]
    assert_same_rows([(*row[:4], row.rule and row.verdict) for row in rows], expected)


def random_url(rng: random.Random, is_spam: bool, tld: str) -> str:
    topics = (
        "casino xx win free pills 777" if is_spam else "news school library garden wiki"
    ).split()
    return f"https://{'-'.join(rng.choices(topics, k=2))}.{tld}/{'/'.join(rng.choices(topics, k=3))}"


def test_edge_case_urls_match_reference(spark):
    urls = [
        None,
        "",
        "a.net/x",
        "://",
        "http://a.net",
        "http://net/",
        "http://anet/",
        "HTTP://A.Example.NET/en/x?y#z",
    ]
    urls += [
        "x://example.net/EN/",
        "x://É.org/fr/\n",
        "x://a.net:80/",
        "x://a.com?u=x://b.net/",
    ]
    urls += ["x://a.net/" + "é" * 700_000]
    pages = [
        *enumerate(urls),
        (None, "x://example.com/de/"),
        (99, "x://b.org/fr/"),
        (99, "x://b.org/fr/"),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(spark.createDataFrame(pages, SCHEMA)),
        queries.URL_RULES,
    )
    assert_verdicts_match_reference(classified_df, pages)


def test_model_generalizes_to_urls_without_matching_rule(spark):
    rng = random.Random(1)
    labels = [rng.random() < 0.3 for _ in range(2000)]
    tlds = [
        ("bad" if is_spam else "good") if page_id < 1500 else "example"
        for page_id, is_spam in enumerate(labels)
    ]
    pages_df = spark.createDataFrame(
        enumerate(random_url(rng, *page) for page in zip(labels, tlds)), SCHEMA
    )
    unmatched = (
        classify_urls(pages_df, [Rule("block", "bad"), Rule("allow", "good")])
        .filter("rule IS NULL")
        .collect()
    )
    assert len(unmatched) == 500
    assert (
        np.mean([(row.verdict == "block") == labels[row.page_id] for row in unmatched])
        >= 0.99
    )
    assert (
        np.mean(
            [(row.block_probability - labels[row.page_id]) ** 2 for row in unmatched]
        )
        <= 0.01
    )


def assert_scores_match_reference_witten_bell(
    spark, labelled: list[tuple[str, bool]], urls: list[str], order: int
):
    def extract_ngrams(url: str) -> list[tuple[tuple, object]]:
        symbols = [*["start"] * order, *url.encode(), "end"]
        return [
            (tuple(symbols[i - order : i]), symbols[i])
            for i in range(order, len(symbols))
        ]

    train_df = spark.createDataFrame(labelled, "url string, rejected boolean")
    ngram_counts = defaultdict(Counter)
    for url, rejected in train_df.filter(
        pmod(xxhash64("url"), lit(url_model.CALIBRATION_FOLDS)) != 0
    ).collect():
        for context, symbol in extract_ngrams(url):
            for offset in range(order + 1):
                ngram_counts[rejected, context[offset:]][symbol] += 1

    def prob(rejected: bool, context: tuple, symbol: object) -> float:
        backoff = prob(rejected, context[1:], symbol) if context else 1 / 257
        counts = ngram_counts[rejected, context]
        return (
            (counts[symbol] + len(counts) * backoff) / (counts.total() + len(counts))
            if counts
            else backoff
        )

    model = url_model.fit_url_model(train_df, order)
    rows = (
        classify_urls(spark.createDataFrame(enumerate(urls), SCHEMA), [], model)
        .orderBy("page_id")
        .collect()
    )
    expected = [
        np.mean(
            [math.log(prob(True, *ng) / prob(False, *ng)) for ng in extract_ngrams(url)]
        )
        for url in urls
    ]
    assert [row.score for row in rows] == pytest.approx(expected)


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_scores_match_reference_witten_bell(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    labelled = [
        (random_url(rng, is_spam, "example"), is_spam) for is_spam in [True, False] * 30
    ]
    assert_scores_match_reference_witten_bell(
        spark, labelled, ["", "https://win.example/é", "ftp://wiki"], order=2
    )


def test_rare_ngrams_are_retained_in_vocabulary_over_500k(spark):
    rng = random.Random(3)
    diverse_urls = [
        f"x://good/{''.join(rng.choices(string.ascii_letters, k=1000))}"
        for _ in range(400)
    ]
    rare_urls = [random_url(rng, True, "bad") for _ in range(5)]
    labelled = [(url, url in rare_urls) for url in diverse_urls + rare_urls]
    assert_scores_match_reference_witten_bell(
        spark, labelled, diverse_urls[:3] + rare_urls, order=4
    )


def test_block_rule_wins_length_tie_and_single_class_model_is_neutral(spark):
    pages_df = spark.createDataFrame(enumerate(["x://a.b/cd", "x://other/"]), SCHEMA)
    classified_df = classify_urls(
        pages_df, [Rule("allow", "a.b", "/"), Rule("block", "b", "/cd")]
    )
    expected = [("b/cd", "block", 0.5), (None, "allow", 0.5)]
    assert_same_rows(
        classified_df.select("rule", "verdict", "block_probability"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(spark.createDataFrame([], SCHEMA), []).collect() == []


def test_url_verdicts_query_matches_reference(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pydict()
    assert_verdicts_match_reference(
        queries.url_verdicts(spark, sample_dir), zip(pages["page_id"], pages["url"])
    )
