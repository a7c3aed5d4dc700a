"""Test physical plan properties that matter at scale but are not visible in results on small datasets."""

import re
from datetime import date
from pathlib import Path

import pytest

from forecourt.analytics import queries
from forecourt.cli import discover_queries
from forecourt.operators import neighbours, series
from forecourt.plans.inputs import StoredDownloads
from forecourt.session import setting
from forecourt.sources import feeds
from forecourt.sources.pages import extract_latest_infos
from forecourt.sources.tables import read_table
from tests.builders import make_dataframe, info, price

# These queries extract archives or merge connected components in Arrow batches.
QUERIES_REQUIRING_PYTHON = {
    "feed_quality_report",
    "reconcile_yearly_archives",
    "fuel_stock_outs",
    "fuel_shortage_by_department",
    "shortage_price_response",
    "station_services",
    "local_market_groups",
    "same_site_stations",
    "site_price_history",
}
REPORTS = [
    name
    for name, query in discover_queries().items()
    if query.__module__ == queries.__name__
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with setting(spark, "spark.sql.maxMetadataStringLength", "10000"):
        yield explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_have_no_cross_join_global_window_or_python_udf(
    spark, awkward_dir, plan_of, monkeypatch, name
):
    dataframe_class, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_class.checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", capture_plan_and_checkpoint)
    plans.append(plan_of(getattr(queries, name)(spark, awkward_dir)))
    for plan in plans:
        assert not re.search("CartesianProduct|NestedLoopJoin", plan)
        assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
        assert name in QUERIES_REQUIRING_PYTHON or not re.search(
            "Python|InArrow|InPandas", plan
        )


def test_price_trend_pushes_down_date_filter_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(queries.price_trend_90_days(spark, sample_dir))
    assert "GreaterThanOrEqual(p_maj_date,2023-12-04)" in plan
    assert (
        "ReadSchema: struct<p_carburant:string,p_prix:double,p_maj_date:date>" in plan
    )


def test_latest_prices_use_partial_aggregation_before_single_shuffle(
    spark, sample_dir, plan_of
):
    _, before_shuffle = plan_of(queries.latest_station_prices(spark, sample_dir)).split(
        "Exchange"
    )
    assert "partial_max" in before_shuffle


def test_unskewed_series_use_one_shuffle_and_one_sort(spark, sample_dir, plan_of):
    plan = plan_of(queries.price_validity_intervals(spark, sample_dir))
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, plan_of):
    latest_infos = extract_latest_infos(read_table(spark, sample_dir, "station_pages"))
    for ranking in (
        queries.cheapest_stations_by_department(spark, sample_dir),
        latest_infos,
    ):
        assert re.search("WindowGroupLimit .*Partial", plan_of(ranking))


def test_each_page_is_parsed_once(spark, sample_dir, plan_of):
    assert (
        plan_of(
            extract_latest_infos(read_table(spark, sample_dir, "station_pages"))
        ).count("ArrowEvalPython")
        == 1
    )


def test_feed_date_filter_is_pushed_down(spark, sample_dir, plan_of):
    archives = StoredDownloads(spark, sample_dir).archives(
        feeds.get_refresh_ranges(date(2024, 3, 1), date(2024, 3, 3))
    )
    assert "GreaterThanOrEqual(feed_date,2024-03-01)" in plan_of(archives)


def test_read_since_does_not_list_older_month_partitions(spark, lake, plan_of):
    lake.daily_prices.replace(
        make_dataframe(
            spark, "daily_prices", [price(1, "2024-01-31"), price(1, "2024-02-02")]
        )
    )
    recent_prices = lake.daily_prices.read_since(date(2024, 2, 2))
    assert all("month=02" in file for file in recent_prices.inputFiles())
    assert re.search(r"PartitionFilters: \[[^]]*make_date", plan_of(recent_prices))


def test_recent_price_reports_prune_older_month_partitions(spark, lake, plan_of):
    location = {"s_cp": "01000", "s_latitude": 45.0, "s_longitude": 1.0}
    prices = make_dataframe(
        spark,
        "daily_prices",
        [price(1, "2023-06-01", **location), price(2, "2024-02-02", **location)],
    )
    infos = make_dataframe(spark, "station_infos", [info(1)])
    communes = make_dataframe(spark, "communes", [])
    lake.import_tables(daily_prices=prices, station_infos=infos, communes=communes)
    make_dataframe(spark, "station_pages", []).write.parquet(
        f"{lake.root}/station_pages.parquet"
    )
    for file in Path(lake.root).glob("daily_prices/year=2023/*/*/*.parquet"):
        file.write_text("deliberately corrupted for the test")

    recent_only_reports = "price_trend_90_days latest_station_prices brand_concentration cheapest_stations_by_department"
    for name in [
        *recent_only_reports.split(),
        "plan_station_page_requests",
        "update_station_infos",
    ]:
        assert discover_queries()[name](spark, lake.root).collect()
    # These reports also read station attributes from the full history in a separate scan.
    for report in (queries.latest_price_details, queries.station_price_matrix):
        assert re.search(
            r"PartitionFilters: \[[^]]*make_date[^]]*2024-02-01",
            plan_of(report(spark, lake.root)),
        )


def test_skewed_station_rows_are_scanned_once(spark, awkward_dir, plan_of, monkeypatch):
    monkeypatch.setattr(series, "FLOOD_ROWS", 300)
    assert (
        plan_of(queries.weekly_price_changes(spark, awkward_dir)).count("FileScan") == 1
    )


def test_competitor_price_changes_are_matched_in_one_shuffle(
    spark, awkward_dir, plan_of
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = plan_of(queries.price_follower_pairs(spark, awkward_dir))
    assert len(re.findall("Exchange hashpartitioning.*is_rise", plan)) == 1


def test_neighbour_joins_shuffle_each_side_once_with_configured_partition_count(
    spark, plan_of
):
    points = spark.range(20).selectExpr("id / 2 AS x", "id / 3 AS y", "id / 4 AS z")
    neighbourhoods = neighbours.find_neighbourhoods(points, km=2)
    num_partitions = str(spark.sparkContext.defaultParallelism + 1)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.shuffle.partitions", num_partitions),
    ):
        plan = plan_of(neighbourhoods.pairs())
    # Two joins, each with one shuffle per side.
    assert (
        re.findall(r"Exchange hashpartitioning.*, (\d+)\), [A-Z_]+,", plan)
        == [num_partitions] * 4
    )


def test_shortage_dates_are_generated_only_after_last_shuffle(
    spark, awkward_dir, plan_of
):
    after_shuffle, _, before_shuffle = plan_of(
        queries.fuel_shortage_by_department(spark, awkward_dir)
    ).partition("Exchange")
    assert "sequence(" in after_shuffle
    assert "sequence(" not in before_shuffle


@pytest.mark.parametrize(
    "report", [queries.fuel_stock_outs, queries.fuel_shortage_by_department]
)
def test_stock_out_notices_are_parsed_once(spark, awkward_dir, plan_of, report):
    df = report(spark, awkward_dir)
    assert df.collect()
    assert plan_of(df).partition("== Initial Plan ==")[0].count("MapInArrow") == 1


def test_payloads_are_scanned_once(spark, awkward_dir, plan_of):
    assert (
        plan_of(discover_queries()["scan_feed_stations"](spark, awkward_dir)).count(
            "FileScan"
        )
        == 1
    )
