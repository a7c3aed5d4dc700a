from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from forecourt.functions.calendar import month_start
from forecourt.schemas import PRICES, UPDATE_KEY
from forecourt.storage import versioned
from forecourt.storage.dated import DailyTable, MonthlyTable
from forecourt.storage.files import Folder
from forecourt.storage.versioned import VersionedTable
from tests.builders import make_dataframe, price
from tests.comparing import assert_same_rows, get_parquet_mtimes

JANUARY = date(2024, 1, 1)


def prices(spark, **days: str):
    return make_dataframe(
        spark, "daily_prices", [price(1, day, fuel=fuel) for fuel, day in days.items()]
    )


def fuels(df) -> list[str]:
    return sorted(row.p_carburant for row in df.collect())


def with_failing_column(df):
    return df.withColumn("p_prix", raise_error(lit("stopped")).cast("double"))


def test_replace_overwrites_only_partitions_present_in_input(spark, tmp_path):
    table = DailyTable(spark, tmp_path)
    table.replace(prices(spark, a="2024-01-09", b="2024-02-01"))
    table.replace(prices(spark, c="2024-02-01", d="2024-02-02"))
    table.replace(prices(spark))

    assert (tmp_path / "year=2024/month=01/day=09").is_dir()
    assert fuels(table.read()) == ["a", "c", "d"]
    assert fuels(table.read([JANUARY])) == ["a"]
    assert fuels(table.read_since(date(2024, 2, 2))) == ["d"]


def test_failed_write_leaves_partitions_unchanged(spark, tmp_path):
    table = DailyTable(spark, tmp_path)
    table.replace(prices(spark, a="2024-01-09"))
    mtimes_before = get_parquet_mtimes(tmp_path)
    with pytest.raises(Exception, match="stopped"):
        table.replace(with_failing_column(prices(spark, b="2024-01-09")))
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_partition_discovery_ignores_directories_without_data_files(spark, tmp_path):
    table = DailyTable(spark, tmp_path)
    assert (table.months(), table.latest_partition_date(), table.read().count()) == (
        [],
        None,
        0,
    )

    table.replace(prices(spark, a="2024-01-09"))
    for partition_dir in (
        "year=2025",
        "year=2024/month=13",
        "year=2024/month=02/day=01",
        "year=2024/month=01/day=10",
    ):
        (tmp_path / partition_dir).mkdir(parents=True)
    (tmp_path / "year=2024/month=02/day=01/_SUCCESS").touch()
    (tmp_path / "year=2024/month=01/day=10/data.parquet.tmp").write_text("half a file")
    assert (table.months(), table.latest_partition_date(), fuels(table.read())) == (
        [JANUARY],
        date(2024, 1, 9),
        ["a"],
    )


def test_append_missing_completes_partial_append_without_modifying_other_partitions(
    spark, tmp_path
):
    table = DailyTable(spark, tmp_path)
    table.append_missing(prices(spark, a="2024-01-09", b="2024-01-10"), UPDATE_KEY)
    mtimes_before = get_parquet_mtimes(tmp_path)
    for _ in range(2):
        table.append_missing(
            prices(spark, a="2024-01-09", b="2024-01-10", c="2024-01-10"), UPDATE_KEY
        )

    assert fuels(table.read()) == ["a", "b", "c"]
    assert [
        path.split("/")[2]
        for path, _ in get_parquet_mtimes(tmp_path).items() - mtimes_before.items()
    ] == ["day=10"]


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    df = prices(spark, a="2024-01-09")
    # A completed task stages its output here until the job commits.
    DailyTable(
        spark, tmp_path / "_temporary/0/task_202401090000_0001_m_000000"
    ).replace(df)
    table = DailyTable(spark, tmp_path)
    table.append_missing(df, UPDATE_KEY)
    assert fuels(table.read()) == ["a"]


def test_monthly_partition_is_written_as_single_zstd_file(spark, tmp_path):
    MonthlyTable(spark, tmp_path).replace(
        prices(spark, a="2024-01-09", b="2024-01-10").repartition(2)
    )
    (file,) = tmp_path.glob("year=2024/month=01/*.parquet")
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"


def test_months_are_copied_in_parallel_in_one_stage(spark, lake):
    lake.daily_prices.replace(
        prices(spark, a="2024-01-09", b="2024-01-10", c="2024-02-01", d="2024-03-01")
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "copy")
    lake.monthly_prices.copy_months(lake.daily_prices, lake.daily_prices.months())
    sc.setLocalProperty("spark.jobGroup.id", None)

    assert fuels(lake.monthly_prices.read()) == ["a", "b", "c", "d"]
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("copy")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert [tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids] == [3]


def test_large_monthly_partition_is_split_across_idle_cores(spark, lake):
    lake.daily_prices.replace(
        prices(spark, a="2024-01-09", b="2024-01-10", c="2024-01-11", d="2024-01-12")
    )
    lake.monthly_prices.min_bytes_per_merge = (
        lake.daily_prices.folder.size_in_bytes("year=2024/month=01") // 2
    )
    lake.monthly_prices.copy_months(lake.daily_prices, [JANUARY])

    assert fuels(lake.monthly_prices.read()) == ["a", "b", "c", "d"]
    assert len(lake.monthly_prices.read().inputFiles()) == min(
        2, spark.sparkContext.defaultParallelism
    )


def test_large_daily_partition_is_written_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(DailyTable, "bytes_per_file", 100 * 1024)
    df = spark.range(200_000, numPartitions=8).withColumn("day_of", lit(JANUARY))
    DailyTable(spark, tmp_path, df.schema, dated_by="day_of").replace(df)
    assert len(get_parquet_mtimes(tmp_path)) > 4


def test_failed_write_does_not_commit_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, PRICES)
    for expected in ([], ["a"]):
        with pytest.raises(Exception, match="stopped"):
            table.replace(with_failing_column(prices(spark, b="2024-01-09")))
        reopened_table = VersionedTable(spark, tmp_path, PRICES)
        assert (reopened_table.exists(), fuels(reopened_table.read())) == (
            bool(expected),
            expected,
        )
        table.replace(prices(spark, a="2024-01-09"))


def test_self_overwrite_keeps_previous_snapshot_readable(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(table.read().withColumn("id", col("id") + 10))
    assert_same_rows(table.read().union(snapshot_df), [(0,), (1,), (10,), (11,)])


def test_partitions_are_replaced_independently(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, PRICES, part=month_start("p_maj_date"))
    table.replace(
        prices(spark, a="2024-01-09", b="2024-02-01", c="2024-02-02"), batch_id=4
    )
    january_files = table.read(["2024-01-01"]).inputFiles()

    table.upsert(prices(spark, d="2024-02-02"), ["p_maj_date"])
    assert fuels(table.read()) == ["a", "b", "d"]
    table.replace(prices(spark), parts=["2024-02-01"])
    assert table.read().inputFiles() == january_files
    assert (table.has_batch(4), table.has_batch(5)) == (True, False)


def test_upsert_migrates_unpartitioned_table_to_partitioned_layout(spark, tmp_path):
    VersionedTable(spark, tmp_path, PRICES).replace(
        prices(spark, a="2024-01-09", b="2024-02-01")
    )
    table = VersionedTable(spark, tmp_path, PRICES, part=month_start("p_maj_date"))
    table.upsert(prices(spark, c="2024-02-01"), ["p_maj_date"])
    assert (fuels(table.read()), table.parts()) == (
        ["a", "c"],
        ["2024-01-01", "2024-02-01"],
    )


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 2)
    previous_writer, table = (
        VersionedTable(spark, tmp_path, PRICES, part=month_start("p_maj_date"))
        for _ in range(2)
    )
    previous_writer.replace(prices(spark, a="2024-02-01"))
    table.upsert(prices(spark, b="2024-01-09"), ["p_maj_date"])
    for fuel in "cdef":
        table.upsert(prices(spark, **{fuel: "2024-02-01"}), ["p_maj_date"])

    assert sorted(version_dir.name[:2] for version_dir in tmp_path.glob("v*")) == [
        "v1",
        "v2",
        "v5",
        "v6",
    ]
    assert table.unused_folders() == [
        str(version_dir) for version_dir in tmp_path.glob("v1-*")
    ]
    assert fuels(table.read()) == ["b", "f"]


def test_corrupt_table_raises_instead_of_reading_as_empty(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, PRICES)
    table.replace(prices(spark, a="2024-01-09"))
    for file in tmp_path.rglob("*.parquet"):
        file.write_text("deliberately corrupted for the test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_marker_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create("marker", "première")
    with pytest.raises(FileExistsError):
        folder.create("marker", "second")
    assert folder.read_text("marker") == "première"
