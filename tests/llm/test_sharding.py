import random
import zlib
from collections import defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, least, lit

from forecourt.llm import queries, sharding
from forecourt.llm.frames import with_prefix_sums
from forecourt.session import setting
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    with_conflicting_columns,
)


def group_by_shard(rows) -> list[list]:
    """Group rows by shard, asserting that slots are consecutive and each shard is a contiguous Hilbert curve range."""
    rows, shards = sorted(rows, key=lambda row: (row.shard, row.slot)), defaultdict(
        list
    )
    for row in rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(rows))
    return list(shards.values())


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n_axes, bits):
    axes = [f"x{i}" for i in range(n_axes)]
    cells = list(product(range(2**bits), repeat=n_axes))
    points = spark.createDataFrame(cells, axes).withColumn("cell", array(*axes))
    curve = sorted(
        sharding.with_hilbert_index(points, axes, bits)
        .select("curve_index", "cell")
        .collect()
    )
    assert [index for index, _ in curve] == list(range(len(cells)))
    assert all(
        sum(abs(x - y) for x, y in zip(a.cell, b.cell)) == 1 for a, b in pairwise(curve)
    )


def test_prefix_sums_carry_across_range_partitions(spark):
    df = spark.range(3000).select(least("id", lit(1000)).alias("key"))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        prefix_sums = with_prefix_sums(
            df, ["key"], rank=lit(1), before=col("key")
        ).collect()
    keys = [min(i, 1000) for i in range(3000)]
    assert_same_rows(
        prefix_sums, [(key, rank, sum(keys[:rank])) for rank, key in enumerate(keys)]
    )


def test_filter_on_either_dimension_skips_most_files(
    spark, tmp_path, no_python_workers
):
    grid = spark.range(4096).selectExpr(
        "id AS doc_id", "pow(id % 64, 3) AS x", "printf('%02d', id div 64) AS y"
    )
    sharded = sharding.assign_shards(grid, ["x", "y"], 16)
    ranges = sharding.compute_shard_ranges(sharded, ["x", "y"]).collect()
    assert {shard.n_rows for shard in ranges} == {256}
    assert sum(shard.min_x <= 27 <= shard.max_x for shard in ranges) == 4
    assert sum(shard.min_y <= "40" <= shard.max_y for shard in ranges) == 4

    sharding.write_shards(sharded, str(tmp_path / "shards"))
    assert pq.read_table(tmp_path / "shards" / "shard=5")["slot"].to_pylist() == list(
        range(256)
    )


def test_shards_stay_balanced_with_edge_case_rows_and_skewed_key(
    spark, no_python_workers
):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice(EDGE_CASE_TEXTS), rng.choice(["de", "en", None]), None)
        for doc_id in range(60)
    ]
    rows += [(7, "same", "en", None)] * 41 + [(None, "x" * 1_000_000, "fr", None)]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).withColumn(
        "shard", lit("replaced")
    )
    sharded = sharding.assign_shards(docs, ["lang", "source"], 7).collect()
    assert_same_rows([row[:-3] for row in sharded], docs.drop("shard").collect())
    assert sorted(map(len, group_by_shard(sharded))) == [14] * 3 + [15] * 4


def test_empty_input(spark):
    assert (
        sharding.assign_shards(
            documents(spark, []), ["lang", "doc_id"], 4, sharding.stored_size()
        ).collect()
        == []
    )


def test_query_balances_shards_by_byte_size(spark, sample_dir, no_python_workers):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: (doc["text"] or "").encode() for doc in docs}
    rows = queries.hilbert_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    sizes = [sum(row.size for row in shard) for shard in group_by_shard(rows)]
    assert {row.shard for row in rows} == set(range(24))
    assert all(
        abs(size - sum(sizes) / 24) <= max(row.size for row in rows) for size in sizes
    )
