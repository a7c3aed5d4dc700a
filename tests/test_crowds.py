"""Test the code paths for large or skewed data by lowering the thresholds that trigger them."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    when,
)

from forecourt.analytics import competition, queries
from forecourt.cli import discover_queries
from forecourt.functions.geo import to_cartesian
from forecourt.operators import components, lookup, neighbours, series
from forecourt.session import setting
from tests import brute_force
from tests.builders import price, write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
    read_sql,
)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 20)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a spatially skewed price dataset and return its directory.

    A third of the stations share the same coordinates. The rest include a cluster a few centimetres wide,
    a dense town and its sparse outskirts.
    """
    rng = random.Random(3)

    def jitter(latitude, longitude, degrees, n):
        return [
            tuple(
                centre + rng.uniform(-degrees, degrees)
                for centre in (latitude, longitude)
            )
            for _ in range(n)
        ]

    positions = (
        [(45.0, 0.0)] * 150
        + jitter(45.0179, 0.0, 1e-7, 40)
        + jitter(45.0, 0.0, 0.015, 120)
    )
    positions += (
        jitter(45.0, 0.1, 0.08, 80)
        + jitter(46.0, 2.0, 0.001, 30)
        + jitter(46.0105, 2.0, 0.001, 30)
    )
    rng.shuffle(positions)
    fuels = ["E10", "Gazole"]
    rows = [
        price(
            s_id,
            time,
            rng.choice([1.7, 1.75, 1.8, 1.9]),
            rng.choice(fuels),
            s_latitude=lat,
            s_longitude=lon,
        )
        for s_id, (lat, lon) in enumerate(positions)
        for time in (
            datetime(2024, 2, 5) + timedelta(hours=rng.randrange(24)) for _ in range(5)
        )
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), daily_prices=rows)


@pytest.mark.parametrize("comparisons", [4, 300])
@pytest.mark.parametrize("name", ["local_competition", "price_follower_pairs"])
def test_competitor_queries_match_sql_with_spatial_skew(
    spark, crowded_dir, monkeypatch, name, comparisons
):
    monkeypatch.setattr(neighbours, "DIRECT_COMPARISONS", comparisons)
    assert_matches_sql(
        getattr(queries, name)(spark, crowded_dir), connect(crowded_dir), read_sql(name)
    )


@pytest.mark.parametrize("per_share", [1, 40])
@pytest.mark.parametrize("folder", ["crowded_dir", "awkward_dir"])
def test_follower_pairs_match_sql_with_salted_timelines(
    spark, request, monkeypatch, folder, per_share
):
    monkeypatch.setattr(competition, "CHANGES_PER_SHARE", per_share)
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        queries.price_follower_pairs(spark, data_dir),
        connect(data_dir),
        read_sql("price_follower_pairs"),
    )


def test_skewed_competitor_timeline_is_salted(spark, monkeypatch):
    monkeypatch.setattr(competition, "CHANGES_PER_SHARE", 500)
    sellers_df = spark.range(50).select(
        col("id").alias("s_id"), lit("E10").alias("p_carburant")
    )
    pairs_df = sellers_df.withColumn("rival_id", (col("s_id") == 0).cast("long"))
    hourly = expr(
        "sequence(TIMESTAMP_NTZ '2024-02-01 00:00', TIMESTAMP_NTZ '2024-02-05 23:00', INTERVAL 1 HOUR)"
    )
    timelines_df = competition._build_timelines(
        sellers_df.withColumn("p_maj", explode(hourly)), pairs_df, timedelta(hours=3)
    )
    assert (
        max(
            row["count"]
            for row in timelines_df.groupBy("rival_id", "share").count().collect()
        )
        < 1000
    )


@pytest.mark.parametrize("comparisons", [4, 300])
def test_local_markets_match_brute_force_with_spatial_skew(
    spark, crowded_dir, monkeypatch, comparisons
):
    monkeypatch.setattr(neighbours, "DIRECT_COMPARISONS", comparisons)
    assert_same_rows(
        queries.local_market_groups(spark, crowded_dir),
        brute_force.compute_local_markets(crowded_dir),
    )


@pytest.mark.parametrize("flood_rows", [0, 60])
@pytest.mark.parametrize(
    "name",
    [
        "price_validity_intervals",
        "station_attribute_history",
        "time_weighted_monthly_price",
        "stream_price_jump_alerts",
        "site_price_history",
    ],
)
def test_series_queries_match_sql_when_hot_keys_are_split(
    spark, awkward_dir, monkeypatch, name, flood_rows
):
    monkeypatch.setattr(series, "FLOOD_ROWS", flood_rows)
    assert_matches_sql(
        discover_queries()[name](spark, awkward_dir),
        connect(awkward_dir),
        read_sql(name),
    )


def test_dense_cluster_does_not_materialize_all_pairs(spark):
    grid_size = 300
    grid_df = spark.range(grid_size * grid_size).select(
        (45 + col("id") % grid_size / 40_000).alias("north"),
        (floor(col("id") / grid_size) / 40_000).alias("east"),
    )
    neighbourhoods = neighbours.find_neighbourhoods(
        grid_df.select(*to_cartesian("north", "east")), km=2
    )
    block_pair_count = neighbourhoods.blocks.select(
        F.sum(col("size") * col("other_size"))
    ).first()[0]
    explicit_pair_count = neighbourhoods.pairs().count()
    assert explicit_pair_count + block_pair_count == grid_size**4
    assert explicit_pair_count < grid_size**2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, nothing_is_small, how):
    key = when(col("id") % 3 > 0, nullif(col("id") % 50, lit(7))).otherwise(0)
    df = spark.range(900).select(key.alias("key"))
    lookup_df = spark.range(40).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    assert_same_rows(
        lookup.join_lookup(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_salted_lookup_distributes_hot_key_across_partitions(spark, nothing_is_small):
    df = spark.range(4000).withColumn("key", col("id") % 1)
    joined_df = lookup.join_lookup(df, spark.range(3).toDF("key"), ["key"])
    assert (
        max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
        < 1000
    )


def test_lookup_size_estimate_includes_string_length(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 10_000)
    lookup_dfs = [
        spark.range(10).withColumn("text", repeat(lit("x"), length))
        for length in (10, 10_000)
    ]
    assert [lookup.LookupTable(df, ["id"]).is_small for df in lookup_dfs] == [
        True,
        False,
    ]


@pytest.mark.parametrize(
    "name",
    ["price_outliers", "local_competition", "price_follower_pairs", "nearest_commune"],
)
def test_queries_match_sql_with_broadcast_disabled(
    spark, awkward_dir, nothing_is_small, name
):
    assert_matches_sql(
        getattr(queries, name)(spark, awkward_dir), connect(awkward_dir), read_sql(name)
    )


def test_connected_components_of_long_chain_and_hub_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_MERGE", 100)
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(1500)] + [
        (-(2**62), node) for node in range(2000, 3000)
    ]
    edges += [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(500)
    ] + [(6000, 6000)]
    nodes = {node for edge in edges for node in edge} | {7000}
    stations_df = spark.createDataFrame(
        [(node, node) for node in nodes], "s_id long, node long"
    )
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "64"),
    ):
        groups_df = components.group_stations(
            stations_df, spark.createDataFrame(edges, "node long, other long")
        )
    assert_same_rows(groups_df, brute_force.find_connected_components(nodes, edges))
