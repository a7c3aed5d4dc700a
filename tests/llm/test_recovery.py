"""Tests that ranking operators are deterministic when lost shuffle output is recomputed."""

import pytest

from forecourt.llm import queries
from forecourt.session import setting
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "query", [queries.hilbert_shards, queries.similar_vector_groups]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, request, query
):
    baseline = collect_rows(query(spark, sample_dir))
    request.getfixturevalue("lost_shuffle_output")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert_same_rows(query(spark, sample_dir), baseline)
