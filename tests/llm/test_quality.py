import random
import re
from collections import Counter
from itertools import cycle

import numpy as np
import pyarrow.parquet as pq
import pytest

from forecourt.llm import quality, quantiles, queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)


def reference_counts(text: str | None) -> tuple:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * n_repeat > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_edge_case_counts_match_reference(spark, no_python_workers):
    rng = random.Random(1)
    ngram = random_text(rng, 5)
    long_text = random_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        f"{long_text} {long_text[:9000]}",
        "x" * 500_000,
        "<#>\n \n \n<#>\n<#> ",
    ]
    texts += [f"{ngram} {random_text(rng, count)} {ngram}" for count in (39, 40)] + [
        random_text(rng, count) for count in (9, 10)
    ]
    texts += ["".join(rng.choices(["a ", "b ", "\n", "|"], k=60)) for _ in range(200)]
    evaluated = quality.evaluate_documents(documents(spark, texts)).collect()
    assert_same_rows(
        [row[:7] for row in evaluated],
        [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)],
    )
    assert not any(row.kept and row.base_failed for row in evaluated)


def test_uses_per_group_thresholds_with_fallback_for_small_groups(
    spark, no_python_workers
):
    rng = random.Random(2)

    def make_code_text() -> str:
        return " ".join(word + "&" * (rng.random() < 0.6) for word in words(rng, 300))

    def make_long_word_text() -> str:
        return " ".join(words(rng, 300, longest=22))

    good = [(random_text(rng, 300), "en", "web") for _ in range(300)] + [
        (make_code_text(), "en", None) for _ in range(60)
    ]
    good += [(make_long_word_text(), None, "web") for _ in range(60)]
    good += [
        (make_long_word_text(), None, "rare source"),
        (random_text(rng, 300), "rare language", "web"),
    ]
    bad = [
        (make_code_text(), "en", "web"),
        (make_long_word_text(), "en", "web"),
        (random_text(rng, 300).upper(), "en", "web"),
    ]
    bad += [
        (random_text(rng, 300), None, "rare source"),
        (make_code_text(), "rare language", "web"),
        (None, None, None),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(good)] + [
        (0, *good[0]),
        (None, *good[1]),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(
            rows + [(n or None, *row) for n, row in enumerate(bad)], SCHEMA
        )
    )
    filtered = quality.filter_documents(docs)
    assert filtered.columns == docs.columns
    assert_same_rows([row[:4] for row in filtered.collect()], rows)


def test_sketches_merge_exactly_and_stay_within_error_bound(spark):
    values = np.random.default_rng(3).lognormal(sigma=2, size=3000)
    df = spark.createDataFrame(
        zip(cycle(range(7)), [*values.tolist(), None]), "part int, x double"
    )
    merged = quantiles.merge_sketches(quantiles.build_sketches(df, ["part"], "x"), [])
    assert_same_rows(merged, quantiles.build_sketches(df, [], "x").collect())
    total, *estimates = quantiles.estimate_quantiles(
        merged, [], low=0.01, middle=0.5, high=0.99
    ).first()
    assert total == 3000
    assert estimates == pytest.approx(
        np.quantile(values, [0.01, 0.5, 0.99], method="inverted_cdf"), rel=0.0101
    )


def test_empty_input(spark):
    assert quality.evaluate_documents(documents(spark, [])).collect() == []


def test_query_matches_reference_counts_and_held_out_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = [(doc["doc_id"], *reference_counts(doc["text"])) for doc in docs]
    assert_same_rows([row[:7] for row in rows_by_id.values()], expected)

    label_rows = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labelled_results = [
        (rows_by_id[row["doc_id"]], row["quality"]) for row in label_rows
    ]
    assert (
        np.mean(
            [
                row.kept
                for row, is_good in labelled_results
                if is_good and not row.base_failed
            ]
        )
        >= 0.98
    )
    assert (
        np.mean([row.kept for row, is_good in labelled_results if not is_good]) <= 0.05
    )
