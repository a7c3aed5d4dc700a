import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.llm import near_duplicates, queries
from forecourt.llm.minhash import CirculantMinHash
from forecourt.llm.shingles import build_shingle_sets
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    apply_random_edits,
    random_text,
    connected_components,
    with_conflicting_columns,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_groups(texts: dict[int, str | None], threshold_pct: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_similar(a: set, b: set) -> bool:
        smaller, larger = sorted([len(a), len(b)])
        return 100 * smaller >= threshold_pct * larger > 0 and 100 * len(
            a & b
        ) >= threshold_pct * len(a | b)

    groups = connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in groups.items()
    ]


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(n_bands=4, band_rows=2, universe=64)
    initial_perm, shifted_perms = minhash.permutations()
    circulant = shifted_perms[1:, -1]
    elements = np.array([3, 17, 40], np.uint64)
    assert sorted(initial_perm) == sorted(circulant) == list(range(64))
    expected = [
        np.roll(circulant, shift)[initial_perm[elements]].min()
        for shift in range(8, 0, -1)
    ]
    assert (
        minhash.signature(
            elements << np.uint64(32), initial_perm, shifted_perms
        ).tolist()
        == expected
    )


def test_shared_band_counts_follow_assumed_binomial_distribution():
    rng = random.Random(1)
    minhash = CirculantMinHash()
    originals = [random_text(rng, 104) for _ in range(500)]
    texts = originals + [" ".join(text.split()[:89]) for text in originals]
    signatures = pa.Table.from_batches(
        minhash.sign([pa.record_batch({"doc_id": range(1000), "text": texts})])
    )
    buckets = np.array(signatures["buckets"].to_pylist())
    shared_bands = (buckets[:500] == buckets[500:]).sum(axis=1)
    p = 0.85**4
    assert shared_bands.mean() == pytest.approx(48 * p, rel=0.03)
    assert shared_bands.var() == pytest.approx(48 * p * (1 - p), rel=0.25)
    assert shared_bands.min() >= minhash.least_shared_bands(0.85, 1e-6)


def test_rejects_band_config_exceeding_miss_rate():
    with pytest.raises(ValueError, match="miss too many"):
        CirculantMinHash().least_shared_bands(0.3, 1e-6)


def test_shingle_counts():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["a b c d e a b c d e", " A b\x0bc\x0cd\te ", "a\x1cb\x85c d e f g h i"]
    assert list(map(len, build_shingle_sets(pa.array(texts), 5))) == [
        len(shingles(text)) for text in texts
    ]


def test_edge_case_texts_and_threshold_boundary(spark):
    rng = random.Random(2)
    at_threshold = random_text(rng, 104).split()
    below_threshold = random_text(rng, 104).split()
    long_text = random_text(rng, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É a",
        "é a",
        long_text,
        apply_random_edits(rng, long_text, 100),
    ]
    texts += map(
        " ".join,
        [at_threshold, at_threshold[:89], below_threshold, below_threshold[:88]],
    )
    grouped = near_duplicates.group_near_duplicates(
        with_conflicting_columns(documents(spark, texts)), 0.85
    )
    assert_same_rows(grouped, brute_force_groups(dict(enumerate(texts)), 85))


def test_large_clusters_chains_and_boilerplate_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "DOCUMENTS_PER_BLOCK", 8)
    rng = random.Random(3)
    base = random_text(rng, 200)
    boilerplate = random_text(rng, 80)
    chain = [random_text(rng, 200)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    near_misses = [apply_random_edits(rng, base, 4) for _ in range(40)]
    texts = (
        [base] * 50
        + chain
        + near_misses
        + [apply_random_edits(rng, text, 3) for text in near_misses]
    )
    texts += [apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(80)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(5, 40))}" for _ in range(120)
    ]
    rng.shuffle(texts)
    grouped = near_duplicates.group_near_duplicates(documents(spark, texts), 0.85)
    assert_same_rows(grouped, brute_force_groups(dict(enumerate(texts)), 85))


def test_deduplicates_with_null_and_duplicate_ids(spark):
    rng = random.Random(4)
    text = random_text(rng, 100)
    other = random_text(rng, 100)
    rows = [
        (1, text),
        (1, text),
        (2, apply_random_edits(rng, text, 1)),
        (None, text),
        (None, text),
        (3, other),
        (4, None),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    )
    deduplicated = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(1, text), (None, text), (None, text), (3, other), (4, None)],
    )


def test_empty_input(spark):
    assert near_duplicates.group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir), brute_force_groups(texts, 85)
    )
