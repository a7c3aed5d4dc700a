"""Test batch jobs across repeated and interrupted runs, using synthetic feeds and pages."""

from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from forecourt import cli
from forecourt.operators import grouping
from forecourt.plans import compaction, live_records, publishing, side_tables, stations
from forecourt.plans.derived_tables import DailyMeans, store_deduplicated
from forecourt.plans.inputs import StoredDownloads, WebDownloads
from forecourt.plans.price_loads import backfill_prices, refresh_prices
from forecourt.plans.update import update_lake
from forecourt.schemas import COMMUNES
from forecourt.sources.csv_files import parse_communes
from forecourt.sources.quotes import stack_quotes
from forecourt.sources.tables import read_tables
from forecourt.storage.dated import DailyTable, MonthlyTable
from forecourt.storage.lake import Lake
from tests import builders
from tests.builders import (
    entry,
    feed,
    feed_archive,
    make_dataframe,
    info,
    page,
    pdv,
    price,
    record,
    station_html,
    make_zip,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    get_parquet_mtimes,
    collect_rows,
    read_sql,
)

TODAY = date(2024, 3, 3)


class SimulatedJobFailure(Exception):
    """Raised to simulate the job being killed."""


def posted(day: str, valeur: str) -> dict:
    return entry(f"{day}T08:00:00", valeur)


def stored(table) -> list[tuple[str, float]]:
    return sorted((str(row.p_maj_date), row.p_prix) for row in table.read().collect())


@pytest.fixture
def publisher(spark, tmp_path):
    archives = [
        feed_archive("annee", "2022-01-01", pdv("1", posted("2022-06-01", "0.1"))),
        feed_archive(
            "annee",
            "2023-01-01",
            pdv("1", posted("2022-12-31", "0.2"), posted("2023-06-01", "0.3")),
        ),
        feed_archive(
            "annee",
            "2024-01-01",
            pdv("2", posted("2024-01-05", "0.4"), posted("2024-02-05", "0.5")),
        ),
        feed_archive("jour", "2024-02-26", pdv("1", posted("2024-02-26", "1.0"))),
        feed_archive("jour", "2024-02-27", pdv("1", posted("2024-02-27", "1.1"))),
        feed_archive(
            "jour",
            "2024-02-29",
            pdv("1", posted("2024-02-28", "1.2"), posted("2024-02-29", "1.3")),
        ),
        feed_archive("jour", "2024-03-01", pdv("2", posted("2024-03-02", "1.4"))),
        feed_archive("jour", "2024-03-02", pdv("3", posted("2024-03-02", "1.5"))),
        feed_archive("instantane", "2024-03-03", pdv("1", posted("2024-03-03", "1.6"))),
    ]
    pages = [page(s_id, station_html(f"Station {s_id}", "Bolt")) for s_id in (1, 2)]
    return StoredDownloads(
        spark,
        builders.write_tables(
            tmp_path / "in", feed_archives=archives, station_pages=pages
        ),
    )


@pytest.fixture
def stocked(spark, lake) -> Lake:
    lake.daily_prices.replace(
        make_dataframe(
            spark,
            "daily_prices",
            [price(1, f"2024-02-{day}", 9.0) for day in (26, 27, 28)],
        )
    )
    return lake


REFRESHED_PRICES = [
    ("2024-02-26", 9.0),
    ("2024-02-27", 1.1),
    ("2024-02-28", 9.0),
    ("2024-02-29", 1.3),
    ("2024-03-02", 1.4),
    ("2024-03-02", 1.5),
    ("2024-03-03", 1.6),
]


def test_refresh_is_idempotent(stocked, publisher):
    for _ in range(2):
        refresh_prices(stocked, publisher, TODAY)
        assert stored(stocked.daily_prices) == REFRESHED_PRICES


def test_next_day_refresh_does_not_rewrite_completed_partitions(stocked, publisher):
    refresh_prices(stocked, publisher, TODAY)
    february_mtimes = get_parquet_mtimes(
        stocked.daily_prices.folder / "year=2024/month=02"
    )
    refresh_prices(stocked, publisher, date(2024, 3, 4))
    assert (
        get_parquet_mtimes(stocked.daily_prices.folder / "year=2024/month=02")
        == february_mtimes
    )


def test_next_day_refresh_recovers_from_partial_write(stocked, publisher, monkeypatch):
    def write_latest_day_and_fail(df):
        DailyTable.replace(stocked.daily_prices, df.filter(col("p_maj_date") == TODAY))
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(stocked.daily_prices, "replace", write_latest_day_and_fail)
        refresh_prices(stocked, publisher, TODAY)
    refresh_prices(stocked, publisher, date(2024, 3, 4))
    assert stored(stocked.daily_prices) == REFRESHED_PRICES


def test_future_dated_row_does_not_block_refresh(spark, lake, publisher):
    lake.daily_prices.replace(
        make_dataframe(spark, "daily_prices", [price(1, "2030-01-01", 9.0)])
    )
    refresh_prices(lake, publisher, TODAY)
    assert stored(lake.daily_prices) == [
        ("2024-03-02", 1.5),
        ("2024-03-03", 1.6),
        ("2030-01-01", 9.0),
    ]


def test_refreshing_an_empty_lake_writes_nothing(lake, publisher, tmp_path):
    refresh_prices(lake, publisher, TODAY)
    assert not (tmp_path / "lake").exists()


def test_invalid_value_fails_refresh_before_writing(spark, stocked, tmp_path):
    archives = [
        feed_archive("jour", "2024-02-27", pdv("1", posted("2024-02-27", "1.1"))),
        feed_archive("jour", "2024-02-28", pdv("1", posted("2024-02-28", "1,2"))),
    ]
    mtimes_before = get_parquet_mtimes(stocked.root)
    with pytest.raises(Exception, match="Unreadable number"):
        input_dir = builders.write_tables(tmp_path / "in", feed_archives=archives)
        refresh_prices(stocked, StoredDownloads(spark, input_dir), TODAY)
    assert get_parquet_mtimes(stocked.root) == mtimes_before


def test_backfill_is_idempotent(lake, publisher):
    for _ in range(2):
        backfill_prices(lake, publisher, 2023, TODAY)
        assert stored(lake.daily_prices) == [
            ("2023-06-01", 0.3),
            ("2024-01-05", 0.4),
            ("2024-02-05", 0.5),
        ]


def test_new_stations_are_appended_once_without_changing_existing_rows(
    spark, lake, publisher
):
    lake.daily_prices.replace(
        make_dataframe(
            spark, "daily_prices", [price(1, "2024-02-01"), price(2, "2024-02-01")]
        )
    )
    lake.station_infos.replace(
        make_dataframe(
            spark, "station_infos", [info(1, "Acme", scraped="2024-01-31 12:00")]
        )
    )
    existing_files = set(lake.station_infos.read().inputFiles())
    stations.add_new_stations(lake, publisher)
    assert existing_files < set(lake.station_infos.read().inputFiles())
    first_run_mtimes = get_parquet_mtimes(lake.root)
    stations.add_new_stations(lake, publisher)

    assert_same_rows(
        lake.station_infos.read().select("id_pdv", "marque"), [(1, "Acme"), (2, "Bolt")]
    )
    assert get_parquet_mtimes(lake.root) == first_run_mtimes


def test_upsert_is_idempotent(spark, lake):
    lake.station_infos.replace(
        make_dataframe(spark, "station_infos", [info(1), info(2)])
    )
    pages = make_dataframe(
        spark,
        "station_pages",
        [page(s_id, station_html("Relais", "Bolt")) for s_id in (2, 3)],
    )
    first_result = stations.upsert_infos(lake.station_infos, pages)
    second_result = stations.upsert_infos(lake.station_infos, pages)

    assert_same_rows(
        first_result.select("id_pdv", "change_kind"),
        [(1, "unchanged"), (2, "updated"), (3, "inserted")],
    )
    assert {row.change_kind for row in second_result.collect()} == {"unchanged"}
    assert_same_rows(
        lake.station_infos.read(), collect_rows(first_result.drop("change_kind"))
    )


def test_quotes_are_replaced_unless_the_download_is_empty(spark, lake):
    def load_quotes(*rows):
        side_tables.replace_quotes(
            lake, make_dataframe(spark, "market_quotes", list(rows)), TODAY
        )
        return [row.close_price for row in lake.quotes.read().collect()]

    assert load_quotes({"quote_date": date(2024, 1, 2), "close_bz": 70.0}) == [70.0]
    assert load_quotes({"quote_date": date(2024, 1, 3), "close_bz": 80.0}) == [80.0]
    assert load_quotes() == [80.0]


def test_communes_are_stored_once(spark, lake):
    for code in ("first", "second"):
        side_tables.store_communes_once(
            lake, make_dataframe(spark, "communes", [{"code_insee": code}])
        )
    assert [row.code_insee for row in lake.communes.read().collect()] == ["first"]


def test_compaction_rebuilds_recent_missing_and_forced_months(spark, lake):
    months = [date(2023, month, 1) for month in (8, 9, 10, 11, 12)]

    def make_prices(p_prix, selected_months):
        return make_dataframe(
            spark,
            "daily_prices",
            [price(1, str(month), p_prix) for month in selected_months],
        )

    lake.monthly_prices.replace(make_prices(0.0, months[:2] + months[3:]))
    lake.daily_prices.replace(make_prices(1.0, months + months[-1:]))
    daily_mtimes = get_parquet_mtimes(lake.daily_prices.folder.path)

    assert compaction.compact_prices(lake, forced=months[:1]) == months[:1] + months[2:]
    assert compaction.compact_prices(lake) == months[3:]
    assert [p_prix for _, p_prix in stored(lake.monthly_prices)] == [
        1.0,
        0.0,
        1.0,
        1.0,
        1.0,
        1.0,
    ]
    assert get_parquet_mtimes(lake.daily_prices.folder.path) == daily_mtimes


@pytest.mark.parametrize(
    "date_columns", [["p_year", "p_month", "p_day"], ["year", "month", "day"]]
)
def test_migration_splits_mixed_layout_without_duplicates_or_source_changes(
    lake, tmp_path, date_columns
):
    source_dir = tmp_path / "tree"
    days_by_partition = {
        "year=2024/month=01": ["2024-01-30", "2024-01-31"],
        "year=2024/month=01/day=30": ["2024-01-30"],
        "year=2024/month=01/day=31": ["2024-01-31"],
        "year=2024/month=02/day=01": ["2024-02-01"],
    }
    for partition, days in days_by_partition.items():
        (source_dir / partition).mkdir(parents=True)
        table = builders.make_arrow_table(
            "daily_prices", [price(1, day) for day in days]
        )
        pq.write_table(
            table.rename_columns(table.column_names[:-3] + date_columns),
            source_dir / partition / "data.parquet",
        )
    mtimes_before = get_parquet_mtimes(source_dir)
    compaction.migrate_mixed_tree(str(source_dir), lake)

    assert_same_rows(
        compaction.compute_monthly_totals(lake),
        [(2024, 1, 2, 2, 1.8), (2024, 2, 1, 0, 1.8)],
    )
    assert get_parquet_mtimes(source_dir) == mtimes_before


def test_update_stops_on_failure_and_completes_on_retry(spark, stocked, publisher):
    quotes = make_dataframe(spark, "market_quotes", [])
    communes = make_dataframe(spark, "communes", [{"code_insee": "01001"}])
    failing_communes = communes.withColumn(
        "nom", raise_error(lit("no list today")).cast("string")
    )
    with pytest.raises(Exception, match="no list today"):
        update_lake(stocked, publisher, quotes, failing_communes, TODAY)
    assert not stocked.station_infos.exists() and not stocked.monthly_prices.months()

    update_lake(stocked, publisher, quotes, communes, TODAY)
    assert (
        stored(stocked.daily_prices)
        == stored(stocked.monthly_prices)
        == REFRESHED_PRICES
    )
    assert (stocked.station_infos.read().count(), stocked.communes.read().count()) == (
        2,
        1,
    )


def test_backfill_recompacts_reloaded_months(spark, lake, publisher):
    lake.monthly_prices.replace(
        make_dataframe(spark, "daily_prices", [price(1, "2023-06-01", 9.0)])
    )
    update_lake(
        lake,
        publisher,
        make_dataframe(spark, "market_quotes", []),
        make_dataframe(spark, "communes", []),
        TODAY,
        2023,
    )
    assert stored(lake.monthly_prices) == stored(lake.daily_prices)


def test_ingest_preserves_earlier_polls_and_quarantines_raw_invalid_values(
    spark, tmp_path
):
    store = live_records.RecordStore(spark, str(tmp_path))
    morning_poll = record(
        "1",
        "2024-03-01 09:00",
        [posted("2024-03-01", "1.7"), posted("2024-03-01", "1,7"), entry("soon")],
    )
    evening_poll = record(
        "1",
        "2024-03-01 19:00",
        [posted("2024-03-01", "1.8"), posted("2024-02-01", "stale")],
    )
    for polls in ([morning_poll], [evening_poll], [morning_poll, evening_poll]):
        store.ingest(make_dataframe(spark, "feed_records", polls))

    assert stored(store.prices) == [("2024-03-01", 1.7), ("2024-03-01", 1.8)]
    assert_same_rows(
        store.quarantine.read().select("entry_no", "outcome", "maj", "valeur"),
        [
            (2, "bad_number", "2024-03-01T08:00:00", "1,7"),
            (3, "bad_time", "soon", "1.800"),
        ],
    )


def test_merging_late_updates_is_idempotent(spark, stocked):
    late_updates = [
        entry("2024-02-26T00:00:00", "1.0"),
        entry("2024-02-27T23:50:00", "1.1"),
    ]
    records = make_dataframe(
        spark,
        "feed_records",
        [record("001", "2024-03-01 09:00", late_updates, cp="01000")],
    )
    mtimes_before = get_parquet_mtimes(
        stocked.daily_prices.folder / "year=2024/month=02/day=26"
    )
    for _ in range(2):
        live_records.merge_updates(stocked.daily_prices, records)

    inserted = stocked.daily_prices.read().filter("p_prix < 9")
    assert collect_rows(inserted.select("s_cp", "p_prix", "p_day")) == [
        ("01000", 1.1, 27)
    ]
    assert (
        get_parquet_mtimes(stocked.daily_prices.folder / "year=2024/month=02/day=26")
        == mtimes_before
    )


def test_replacing_daily_means_overwrites_all_fuels_for_that_day(spark, tmp_path):
    means = DailyMeans(spark, str(tmp_path))
    means.rebuild(
        make_dataframe(
            spark,
            "daily_prices",
            [price(1, "2024-03-01", 1.0), price(1, "2024-03-02", 1.0, "E10")],
        )
    )
    for _ in range(2):
        result = means.replace_days(
            make_dataframe(spark, "daily_prices", [price(1, "2024-03-02", 2.0)])
        )
        assert_same_rows(
            result.drop("p_maj_date"),
            [("Gazole", 1, 1.0, False), ("Gazole", 1, 2.0, True)],
        )


def test_dashboard_tables_from_extracts_match_full_history(spark, lake, awkward_dir):
    prices, infos, communes = read_tables(
        spark, awkward_dir, "daily_prices", "station_infos", "communes"
    )
    lake.monthly_prices.replace(prices)
    lake.communes.replace(communes)
    publishing.publish_extracts(lake, TODAY)
    lake.station_infos.replace(infos)
    publishing.publish_extracts(lake, TODAY)

    tables = publishing.build_dashboard_tables(spark, TODAY)
    query_by_table = {
        "trend": "price_trend_90_days",
        "details": "latest_price_details",
        "matrix": "station_price_matrix",
    }
    for table, query in query_by_table.items():
        assert_matches_sql(tables[table], connect(awkward_dir), read_sql(query))


def test_republishing_reads_only_changed_months(spark, lake):
    def publish(**price_by_month: float) -> list[float]:
        lake.monthly_prices.replace(
            make_dataframe(
                spark,
                "daily_prices",
                [price(1, month_starts[m], p) for m, p in price_by_month.items()],
            )
        )
        publishing.publish_extracts(lake, TODAY)
        return [
            row.prix
            for row in spark.table("extract_avg_prix").orderBy("p_maj_date").collect()
        ]

    month_starts = {"june": "2023-06-01", "july": "2023-07-01"}
    lake.communes.replace(make_dataframe(spark, "communes", []))
    assert publish(june=1.0, july=2.0) == [1.0, 2.0]
    mtimes_before = get_parquet_mtimes(f"{lake.root}/summaries")
    assert publish(july=3.0) == [1.0, 3.0]
    assert {
        path.split("part=")[1][:7]
        for path in get_parquet_mtimes(f"{lake.root}/summaries").keys() - mtimes_before
    } == {"2023-07"}


def test_duckdb_reads_no_duplicates_after_repeated_export(spark, lake, tmp_path):
    export_dir = tmp_path / "export"
    lake.communes.replace(make_dataframe(spark, "communes", [{"code_insee": "01001"}]))
    for p_prix in (1.0, 2.0):
        lake.monthly_prices.replace(
            make_dataframe(spark, "daily_prices", [price(1, "2024-02-01", p_prix)])
        )
        lake.station_infos.replace(
            make_dataframe(spark, "station_infos", [info(1, f"Brand {p_prix}")])
        )
        cli.main(
            [
                "export",
                "--lake",
                lake.root,
                "--to",
                str(export_dir),
                "--today",
                "2024-03-03",
            ]
        )

    expected = {
        "daily_prices/year=2024/month=02": ("p_prix", [2.0]),
        "extracts/avg_prix": ("prix", [2.0]),
        "extracts/prix_jour": ("p_prix", [2.0]),
        **dict.fromkeys(
            ["infos_stations", "extracts/stations"], ("marque", ["Brand 2.0"])
        ),
        **dict.fromkeys(
            ["communes_data", "extracts/communes"], ("code_insee", ["01001"])
        ),
        **dict.fromkeys(["stocks_data", "extracts/stocks"], ("ticker", [])),
    }
    for table_dir, (column, values) in expected.items():
        actual = (
            duckdb.connect()
            .sql(f"SELECT {column} FROM '{export_dir}/{table_dir}/**/*.parquet'")
            .fetchall()
        )
        assert [value for (value,) in actual] == values


@pytest.fixture
def spills(spark):
    """Yield a spilled-stage counter, with small files packed into one task and a 100-row sort spill threshold."""
    spark_package = spark._jvm.org.apache.spark
    threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    listener = spark_package.SpillListener()
    spark._jsc.sc().addSparkListener(listener)
    spark_package.SparkEnv.get().conf().set(threshold_key, "100")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")

    def count_spilled_stages() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return listener.numSpilledStages()

    yield count_spilled_stages
    spark.conf.unset("spark.sql.files.minPartitionNum")
    spark_package.SparkEnv.get().conf().remove(threshold_key)
    spark._jsc.sc().removeSparkListener(listener)


def test_export_preserves_duplicates_and_nulls_without_spilling(
    spark, lake, tmp_path, spills
):
    rows = [price(1, f"2023-{month:02}-15", s_cp="01000") for month in range(1, 13)]
    prices = make_dataframe(
        spark, "daily_prices", [*rows, price(None, "2023-06-01", None, None)] * 150
    )
    lake.import_tables(
        monthly_prices=prices, communes=make_dataframe(spark, "communes", [])
    )
    spills_before = spills()
    publishing.export_lake(lake, f"{tmp_path}/export", TODAY)
    assert spills() == spills_before

    exported = spark.read.parquet(f"{tmp_path}/export/daily_prices")
    assert_same_rows(
        exported,
        collect_rows(
            prices.withColumns({"year": col("p_year"), "month": col("p_month")})
        ),
    )


def test_export_without_prices_removes_previously_exported_partitions(spark, tmp_path):
    for name, rows in (("filled", [price(1, "2024-02-01")]), ("empty", [])):
        lake = Lake(spark, tmp_path / name)
        lake.import_tables(
            monthly_prices=make_dataframe(spark, "daily_prices", rows),
            communes=make_dataframe(spark, "communes", []),
        )
        publishing.export_lake(lake, f"{tmp_path}/export", TODAY)
        assert len(list(tmp_path.glob("export/daily_prices/**/*.parquet"))) == len(rows)


def test_export_refuses_to_overwrite_non_export_directory(stocked):
    with pytest.raises(FileExistsError, match="neither empty nor"):
        publishing.export_lake(stocked, stocked.root, TODAY)
    assert len(stored(stocked.daily_prices)) == 3


def test_same_day_refresh_refetches_live_feed_and_corrupt_archives(
    spark, lake, tmp_path
):
    def write_archive(
        path: str, day: str, valeur: str, max_bytes: int | None = None
    ) -> None:
        Path(tmp_path, path).write_bytes(
            make_zip(feed(pdv("1", posted(day, valeur))))[:max_bytes]
        )

    (tmp_path / "jour").mkdir()
    downloads = WebDownloads(
        spark, f"{lake.root}/downloads", tmp_path.as_uri(), tmp_path.as_uri()
    )
    lake.daily_prices.replace(
        make_dataframe(spark, "daily_prices", [price(1, "2024-03-02", 9.0)])
    )
    for valeur, max_bytes, expected in (
        ("1.5", 40, [1.5, 9.0, 1.5]),
        ("1.9", None, [1.5, 1.9, 1.9]),
    ):
        write_archive("jour/20240301", "2024-03-01", valeur)
        write_archive("jour/20240302", "2024-03-02", valeur, max_bytes)
        write_archive("instantane", "2024-03-03", valeur)
        refresh_prices(lake, downloads, TODAY)
        assert [p_prix for _, p_prix in stored(lake.daily_prices)] == expected


def test_communes_download_is_retried_after_failure_and_skipped_after_success(
    spark, lake, tmp_path
):
    def load_communes(*filenames: str) -> None:
        urls = spark.createDataFrame(
            [((tmp_path / name).as_uri(),) for name in filenames], "url string"
        )
        side_tables.store_communes_once(
            lake, lambda: parse_communes(downloads.csv_files(urls))
        )

    downloads = WebDownloads(spark, f"{lake.root}/downloads", "", "")
    (tmp_path / "list.csv").write_text(
        ",".join(COMMUNES.names) + "\n01001,Èze" + "," * 14, encoding="utf-8"
    )
    with pytest.raises(OSError, match="missing.csv failed with status 404"):
        load_communes("list.csv", "missing.csv")
    assert not lake.communes.exists()
    load_communes("list.csv")
    load_communes("missing.csv")
    assert collect_rows(lake.communes.read().select("code_insee", "nom")) == [
        ("01001", "Èze")
    ]


def test_reports_run_against_lake_root(spark, lake, awkward_dir):
    table_names = ("daily_prices", "station_infos", "communes")
    *stored_tables, wide_quotes = read_tables(
        spark, awkward_dir, *table_names, "market_quotes"
    )
    lake.import_tables(
        **dict(zip(table_names, stored_tables)), quotes=stack_quotes(wide_quotes)
    )
    for name in (
        "station_price_matrix",
        "regional_price_rollup",
        "crude_and_pump_prices",
        "stack_market_quotes",
    ):
        assert_matches_sql(
            cli.discover_queries()[name](spark, lake.root),
            connect(awkward_dir),
            read_sql(name),
        )


def test_cli_builds_and_refreshes_lake_from_urls(
    spark, lake, awkward_dir, tmp_path, capsys
):
    site_dir = tmp_path / "site"
    site_files = {
        "annee/2024": make_zip(feed(pdv("1", posted("2024-02-29", "1.0")))),
        "jour/20240301": make_zip(feed(pdv("2", posted("2024-03-01", "1.1")))),
        "instantane": make_zip(feed(pdv("3", posted("2024-03-03", "1.2")))),
        "station/2": station_html("Été", "Bolt").encode(),
    }
    for path, body in site_files.items():
        (site_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (site_dir / path).write_bytes(body)
    update_args = ["update", "--lake", lake.root, "--inputs", awkward_dir, "--download"]
    update_args += ["--feed-url", site_dir.as_uri(), "--page-url", site_dir.as_uri()]

    cli.main([*update_args, "--today", "2024-03-01", "--from-year", "2023"])
    cli.main([*update_args, "--today", "2024-03-03"])
    cli.main(["publish", "--lake", lake.root, "--today", "2024-03-03"])

    assert stored(lake.monthly_prices) == [
        ("2024-02-29", 1.0),
        ("2024-03-01", 1.1),
        ("2024-03-03", 1.2),
    ]
    assert collect_rows(lake.station_infos.read().drop("date_scraping")) == [
        (2, "Été", "Bolt")
    ]
    assert "avg_prix" in capsys.readouterr().out


def test_cli_migrates_legacy_lake_and_repairs_monthly_partitions(spark, lake, tmp_path):
    legacy_dir = tmp_path / "tree"
    legacy_infos_path = str(tmp_path / "infos.parquet")
    days = ["2023-10-01", "2023-11-01", "2023-12-01"]
    MonthlyTable(spark, legacy_dir).replace(
        make_dataframe(spark, "daily_prices", [price(1, day, 1.0) for day in days])
    )
    DailyTable(spark, legacy_dir).replace(
        make_dataframe(spark, "daily_prices", [price(1, day, 2.0) for day in days])
    )
    infos = builders.make_arrow_table("station_infos", [info(1, "Acme")])
    pq.write_table(
        infos.rename_columns([name.title() for name in infos.column_names]),
        legacy_infos_path,
    )

    cli.main(
        [
            "migrate",
            "--lake",
            lake.root,
            "--tree",
            str(legacy_dir),
            "--station-infos",
            legacy_infos_path,
        ]
    )
    cli.main(["compact", "--lake", lake.root, "--verify"])

    assert stored(lake.monthly_prices) == [(day, 2.0) for day in days]
    assert [row.asDict() for row in lake.station_infos.read().collect()] == [
        info(1, "Acme")
    ]


def test_cli_writes_query_output(spark, awkward_dir, tmp_path):
    options = [
        "--inputs",
        awkward_dir,
        "--today",
        "2024-06-29",
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(["run", "price_trend_90_days", *options])
    assert {
        row.p_maj_date for row in spark.read.parquet(f"{tmp_path}/out").collect()
    } == {date(2024, 3, 31)}


def test_deduplication_task_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(grouping, "GROUPED_ROWS_PER_TASK", 3)
    sc = spark.sparkContext
    station_ids = range(3 * sc.defaultParallelism)
    prices = make_dataframe(
        spark,
        "daily_prices",
        [
            price(s_id, "2024-01-09", prix)
            for s_id in station_ids
            for prix in (1.5, 1.5, 1.7)
        ],
    )
    sc.setLocalProperty("spark.jobGroup.id", "deduplicate")
    table = store_deduplicated(prices, str(tmp_path))
    sc.setLocalProperty("spark.jobGroup.id", None)

    assert_same_rows(
        table.read().drop("p_carburant", "p_maj"),
        [(s_id, 1.7, 3, 2) for s_id in station_ids],
    )
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("deduplicate")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    ) >= len(station_ids)
