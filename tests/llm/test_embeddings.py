import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from forecourt.llm import cosine_tiles, embeddings, queries
from forecourt.operators import lookup
from tests.comparing import assert_same_rows
from tests.llm.corpora import connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_groups(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    groups = connected_components(ids, np.array(ids)[np.argwhere(adjacency)].tolist())
    return [
        (id_, int(degree), groups[id_], groups[id_] == id_)
        for id_, degree in zip(ids, adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize("length", [3, 24])
def test_multiple_tiles_match_brute_force(spark, monkeypatch, length):
    monkeypatch.setattr(embeddings, "COMPONENTS_PER_TILE", 40 * length)
    monkeypatch.setattr(cosine_tiles, "VECTORS_PER_STEP", 16)
    rng = np.random.default_rng(length)
    centres = rng.normal(size=(30, length)) * np.linspace(2, 0.5, length)
    scattered = centres[rng.integers(30, size=300)] + rng.normal(
        scale=0.28, size=(300, length)
    )
    dense_cluster = centres[0] + rng.normal(scale=0.01, size=(150, length))
    vectors = rng.permutation(
        np.vstack([scattered, dense_cluster, np.tile(centres[1], (150, 1))])
    )
    grouped = embeddings.group_similar_vectors(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    )
    assert_same_rows(grouped, brute_force_groups(list(range(len(vectors))), vectors))


def test_batching_preserves_chain_and_dense_cluster_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "COMPONENTS_PER_TILE", 40 * 8)
    monkeypatch.setattr(embeddings, "TILES_PER_CORE", 0)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 30)
    original_condensed = embeddings._condensed
    batch_results = []

    def record_batch_result(matches):
        batch_results.append(original_condensed(matches))
        return batch_results[-1]

    monkeypatch.setattr(embeddings, "_condensed", record_batch_result)
    rng = np.random.default_rng(2)
    angles = np.arange(20) * 0.3
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 6)))
    dense_cluster = chain[7] + rng.normal(scale=0.01, size=(200, 8))
    vectors = rng.permutation(
        np.vstack([chain, dense_cluster, np.tile(np.eye(8)[7], (110, 1))])
    )
    grouped = embeddings.group_similar_vectors(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    )
    assert_same_rows(grouped, brute_force_groups(list(range(len(vectors))), vectors))
    assert len(batch_results) > 1
    assert batch_results[-1].count() < 1.2 * (len(chain) + len(dense_cluster))


def test_positive_and_negative_zero_are_equal(spark):
    grouped = embeddings.group_similar_vectors(
        spark.createDataFrame([(1, [0.0, 1.0]), (2, [-0.0, 1.0])], SCHEMA)
    )
    assert_same_rows(grouped, [(1, 1, 1, True), (2, 1, 1, False)])


def test_edge_case_vectors(spark):
    def make_unit_vector(cosine: float, sign: int) -> list[float]:
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid),
        (10, [1.0, 0.0]),
        (11, make_unit_vector(0.95 + 1e-12, 1)),
        (12, make_unit_vector(0.95 - 1e-12, -1)),
    ]
    rows += [
        (13, [-1e300, 1e300]),
        (14, [-1e-300, 1e-300]),
        (15, [1.0, 0.0, 0.0]),
        (16, [2.0, 0.0, 0.0]),
    ]
    rows += [(17, [0.0, -1.0]), (17, [0.0, -1.0]), (None, [1.0, 0.0])]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid)), 12, None)
    ]
    expected += [
        (group_id + offset, 1, group_id, not offset)
        for group_id in (10, 13, 15)
        for offset in (0, 1)
    ]
    grouped = embeddings.group_similar_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert_same_rows(grouped, [*expected, (17, 1, 17, True), (17, 1, 17, True)])


def test_principal_axes_are_sorted_by_descending_energy(spark):
    vectors = np.random.default_rng(1).normal(size=(400, 3)) * [1, 9, 3]
    axes = embeddings.compute_principal_axes(
        spark.createDataFrame(zip(vectors.tolist()), "vector array<double>")
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0]


def test_empty_input(spark):
    assert (
        embeddings.group_similar_vectors(spark.createDataFrame([], SCHEMA)).collect()
        == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    expected = brute_force_groups(table["vec_id"], np.array(table["embedding"]))
    assert_same_rows(queries.similar_vector_groups(spark, sample_dir), expected)
