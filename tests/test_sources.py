"""Tests for the source readers. All feeds and pages are synthetic, and corrupt inputs are intentional."""

import random
import tracemalloc
import zipfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, size, spark_partition_id

from forecourt.cli import discover_queries
from forecourt.plans.price_loads import extract_archive_prices
from forecourt.schemas import STATION_RECORD
from forecourt.session import setting
from forecourt.sources import archives, feed_xml, feeds
from forecourt.sources.csv_files import parse_csv_texts, scan_csv_typed
from forecourt.sources.downloads import Downloader
from forecourt.sources.pages import decode_pages, station_details
from tests.brute_force import EXPECTED, connect_with_contents
from tests.builders import (
    archive,
    entry,
    feed,
    feed_archive,
    make_dataframe,
    page,
    pdv,
    write_tables,
    make_zip,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

NOON = "2024-02-01T12:00:00"


def parse_archive_prices(spark, *archive_rows):
    return extract_archive_prices(
        make_dataframe(spark, "feed_archives", list(archive_rows))
    )


def test_parses_feed_into_typed_rows(spark):
    station = pdv(
        "01000001",
        "<adresse> 1 rue &amp; Œuf </adresse><ville/><ville>Second</ville>",
        entry("2024-02-01 08:00:00", "1.850"),
        entry("2024-02-02T00:05:00", "0", "SP98", id=None),
        entry("2024-01-31T23:59:59", "never read"),
        entry(NOON, ""),
        latitude="4839000.5",
        cp="01000",
    )
    station_without_prices = pdv("not a number", latitude="")
    station_fields = (1000001, 48.390005, None, "01000", None, " 1 rue & Œuf ", None)
    assert_same_rows(
        parse_archive_prices(
            spark, feed_archive("jour", "2024-02-01", station, station_without_prices)
        ),
        [
            (
                *station_fields,
                1,
                "Gazole",
                1.85,
                datetime(2024, 2, 1, 8),
                date(2024, 2, 1),
                2024,
                2,
                1,
            ),
            (
                *station_fields,
                None,
                "SP98",
                0.0,
                datetime(2024, 2, 2, 0, 5),
                date(2024, 2, 2),
                2024,
                2,
                2,
            ),
        ],
    )


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-8", "UTF-16", "windows-1252"])
def test_uses_declared_xml_encoding(spark, encoding):
    body = feed(pdv("1", "<ville>Èze €</ville>", entry(NOON)), encoding=encoding)
    assert (
        parse_archive_prices(spark, archive("jour", "2024-02-01", make_zip(body)))
        .first()
        .s_ville
        == "Èze €"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("station", "message"),
    [
        (pdv("1", entry("01/02/2024")), "Unreadable time"),
        (pdv("1", entry(NOON, "1,80")), "Unreadable number"),
        (pdv("1", entry(NOON, id="x")), "Unreadable number"),
        (pdv("1", entry(NOON), longitude="east"), "Unreadable number"),
        (pdv("A1", entry(NOON)), "Unreadable number"),
        (pdv("", entry(NOON)), "Unreadable number"),
        (pdv("1", entry(NOON), latitude=""), "Unreadable number"),
        (pdv("1", entry(NOON, id="")), "Unreadable number"),
    ],
)
def test_unparseable_values_raise_even_in_unused_columns(spark, ansi, station, message):
    with setting(spark, "spark.sql.ansi.enabled", ansi), pytest.raises(
        Exception, match=message
    ):
        parse_archive_prices(spark, feed_archive("jour", "2024-02-01", station)).count()


@pytest.mark.parametrize(
    "body",
    [
        feed(pdv("1"))[: -len("</feed>")],
        feed("<pdv><ville></pdv>"),
        feed() + b"<x/>",
        b"",
    ],
)
def test_malformed_xml_raises_with_archive_id(spark, body):
    archive_row = archive("jour", "2024-02-01", make_zip(body))
    with pytest.raises(
        Exception, match=f"Malformed XML in archive {archive_row['archive_id']}"
    ):
        parse_archive_prices(spark, archive_row).count()


def test_zip_member_with_checksum_mismatch_yields_no_rows(spark):
    stations = [pdv(str(s_id), entry(NOON, "1.234")) for s_id in range(10_000)]
    payload = make_zip(feed(*stations), compression=zipfile.ZIP_STORED).replace(
        b'"9999"', b'"9998"'
    )
    assert (
        parse_archive_prices(spark, archive("jour", "2024-02-01", payload)).count() == 0
    )


def test_corrupt_archive_reports_outcome_without_raising():
    payload = make_zip(feed(pdv("1", entry(NOON))))
    for offset in range(len(payload)):
        head = payload[:offset]
        tail = payload[offset + 1 :]
        for corrupt_payload in (head, head + b"\x0e" + tail, head + b"\xff" + tail):
            assert archives.FirstMemberReader(corrupt_payload).outcome in (
                archives.OK,
                archives.CORRUPT,
                archives.EMPTY,
            )


@pytest.mark.parametrize("address_first", [True, False])
def test_oversized_station_is_split_into_bounded_rows(spark, address_first):
    n_entries = 10 * feed_xml.ENTRIES_PER_ROW
    children = [
        "<adresse>A</adresse><ville>V</ville>",
        *(entry(NOON, str(n)) for n in range(n_entries)),
    ]
    archive_row = feed_archive(
        "jour",
        "2024-02-01",
        pdv("1", *(children if address_first else children[::-1])),
        pdv("2"),
    )
    records_df = feed_xml.scan_archives(
        make_dataframe(spark, "feed_archives", [archive_row])
    )

    assert records_df.select(F.max(size("prix"))).first()[0] == feed_xml.ENTRIES_PER_ROW
    assert_same_rows(
        feed_xml.summarize_stations(records_df).select("pdv_id", "n_entries"),
        [("1", n_entries), ("2", 0)],
    )
    grouped_by_address = parse_archive_prices(spark, archive_row).groupBy(
        "s_adresse", "s_ville"
    )
    assert collect_rows(
        grouped_by_address.agg(count("*"), count_distinct("p_prix"))
    ) == [("A", "V", n_entries, n_entries)]


def test_large_archive_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(feed_xml, "MIN_SHARE_BYTES", 1)
    n_entries = 100_000
    archive_row = feed_archive(
        "jour", "2024-02-01", pdv("1", *(entry(NOON, str(n)) for n in range(n_entries)))
    )
    partition_stats = (
        parse_archive_prices(spark, archive_row)
        .groupBy(spark_partition_id())
        .agg(count("*"), F.sum("p_prix"))
        .collect()
    )

    assert len(partition_stats) == min(
        spark.sparkContext.defaultParallelism, feed_xml.MAX_SHARES
    )
    assert [sum(row[col_index] for row in partition_stats) for col_index in (1, 2)] == [
        n_entries,
        sum(range(n_entries)),
    ]


@pytest.mark.parametrize("block_bytes", [7, 97, 400])
def test_split_parsing_is_independent_of_block_boundaries(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(feed_xml, "MIN_SHARE_BYTES", 1)
    monkeypatch.setattr(archives, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    fake_entry = f'<prix nom="no" maj="{NOON}" valeur="0"/>'
    edge_case_children = [
        f"<!-- -{fake_entry}- {fake_entry * 3} -->",
        f"<services>{fake_entry}</services>",
        f'<prix nom="a/>b" maj="{NOON}" valeur="1"/><prix\nnom="long form" maj="{NOON}" valeur="2"></prix>',
        "<ville>Été</ville>",
    ]
    stations = []
    for s_id in range(40):
        children = [
            *rng.sample(edge_case_children, 2),
            *(entry(NOON, str(n)) for n in range(rng.randrange(12))),
        ]
        children += (
            [f"<adresse><![CDATA[{fake_entry * 3}]]></adresse>"]
            if s_id % 4 == 0
            else []
        )
        stations.append(pdv(str(s_id), *rng.sample(children, len(children))))
    archive_rows = [
        archive("annee", "2024-01-01", make_zip(feed(*stations, encoding=encoding)))
        for encoding in ("UTF-8", "UTF-16")
    ]
    data_dir = write_tables(tmp_path, feed_archives=archive_rows)

    for query_name in (
        "backfill_price_history",
        "scan_feed_stations",
        "feed_quality_report",
    ):
        assert_matches_sql(
            discover_queries()[query_name](spark, data_dir),
            connect_with_contents(data_dir),
            EXPECTED[query_name],
        )


@pytest.mark.parametrize("n_shares", [1, 2, 16])
def test_entries_nested_in_text_elements_parse_identically_for_any_split_count(
    spark, monkeypatch, n_shares
):
    monkeypatch.setattr(feed_xml, "MIN_SHARE_BYTES", 1)
    monkeypatch.setattr(feed_xml, "MAX_SHARES", n_shares)
    monkeypatch.setattr(feed_xml, "ENTRIES_PER_ROW", 7)
    monkeypatch.setattr(archives, "BLOCK_BYTES", 500)
    entries = [entry(NOON, str(n)) for n in range(30)]
    children = [
        '<adresse>A<prix nom="x"/>B</adresse>',
        *entries,
        '<!-- <prix nom="-->"/>',
        "<ville><prix/>V</ville>",
    ]
    archive_row = feed_archive(
        "jour", "2024-02-01", *(pdv(str(s_id), *children) for s_id in range(40))
    )

    stations_df = feed_xml.summarize_stations(
        feed_xml.scan_archives(make_dataframe(spark, "feed_archives", [archive_row]))
    )
    assert_same_rows(
        stations_df.select("adresse", "ville", "n_entries"), [("A", None, 30)] * 40
    )
    expected = [(s_id, "A", None, float(n)) for s_id in range(40) for n in range(30)]
    assert_same_rows(
        parse_archive_prices(spark, archive_row).select(
            "s_id", "s_adresse", "s_ville", "p_prix"
        ),
        expected,
    )


def test_oversized_station_without_city_uses_bounded_memory():
    def measure_peak_bytes(n_entries: int) -> int:
        reader = archives.FirstMemberReader(
            make_zip(feed(pdv("1", '<prix nom="E10" valeur="1.8"/>' * n_entries)))
        )
        tracemalloc.start()
        assert (
            sum(
                len(record["prix"])
                for record in feed_xml._SplitParser(0, 1).records(reader.blocks)
            )
            == n_entries
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes

    assert measure_peak_bytes(200_000) < 1.5 * measure_peak_bytes(40_000)


def test_extracted_file_truncated_between_stations_raises(spark, tmp_path):
    truncated_feed_archive = archive(
        "jour", "2024-02-01", make_zip(feed(pdv("1"))[: -len("</feed>")])
    )
    data_dir = write_tables(tmp_path, feed_archives=[truncated_feed_archive])
    assert (
        discover_queries()["unzip_feed_archives"](spark, data_dir).first().outcome
        == "ok"
    )
    with pytest.raises(Exception, match="Malformed XML"):
        discover_queries()["scan_station_xml"](spark, data_dir).collect()


def test_spark_xml_source_on_extracted_files_matches_archive_scan(
    spark, sample_dir, tmp_path
):
    archives_df = spark.read.parquet(f"{sample_dir}/feed_archives.parquet").filter(
        "feed_kind = 'jour'"
    )
    extract_dir = tmp_path / "with space"
    manifest = (
        archives.unzip_feeds(archives_df, str(extract_dir))
        .filter("outcome = 'ok'")
        .collect()
    )

    assert {file.name: file.stat().st_size for file in extract_dir.iterdir()} == {
        f"{row.archive_id}.xml": row.member_bytes for row in manifest
    }
    file_records_df = feed_xml.scan_xml_files(spark, str(extract_dir)).select(
        *STATION_RECORD.names
    )
    archive_records_df = (
        feed_xml.scan_archives(archives_df)
        .filter("marks_station")
        .select(*STATION_RECORD.names)
    )
    assert_same_rows(file_records_df, collect_rows(archive_records_df))


PAGES = {
    '<p class="fr-h2"> Relais </p><p><strong>Marque</strong> : Acme</p>': (
        "Relais",
        "Acme",
    ),
    "<P id=a CLASS='x fr-h2'>A &amp; <b> B </b><!-- c --> C&nbsp;</P>": (
        "A &BC",
        "Indépendant",
    ),
    '<h2 class="fr-h2">no</h2><p class="fr-h2-bis">no</p><p class=fr-h2>1 < 2<br>3</p>': (
        "1 < 23",
        "Indépendant",
    ),
    '<div><p class="fr-h2">open<script>x = 1</script></div>outside': (
        "open",
        "Indépendant",
    ),
    '<script>"<p class=fr-h2>no</p>"</script><!-- <strong>Marque</strong> no -->': (
        "N/A",
        "Indépendant",
    ),
    '<p class="fr-h2"></p><p><strong>Marque</strong></p> outside': ("", "Indépendant"),
    "<p><strong>Marque :</strong>&nbsp;A:B \n</p>": ("N/A", "AB"),
    "<p><strong>La <i>Marque</i></strong><!-- c -->A<!-- c -->B<br>C</p>": (
        "N/A",
        "AB",
    ),
    "<strong>marque</strong> no <strong>Marque</strong> yes <strong>Marque</strong> no": (
        "N/A",
        "yes",
    ),
    "<![odd]><![if IE]></span><strong>Marque</strong> last": ("N/A", "last"),
    "<p class=fr-h2>A </b> B</p><strong>Marque</strong></i> C </i> D": ("AB", "C"),
    "<p><strong>Marque</strong> <span>Acme</span></p>": ("N/A", ""),
    "<p><strong>Marque</strong><span>Acme</span></p>": (None, None),
    "<p><strong>Marque</strong><script>x</script> : Ac<script>y</script>me</p>": (
        "N/A",
        "Acme",
    ),
    "<p><strong>Marque</strong><br>Acme</p>": (None, None),
    "<li>filler " * 20_000
    + "<p class=fr-h2>deep</p><strong>Marque</strong>": ("deep", "Indépendant"),
    "": ("N/A", "Indépendant"),
}


def test_extracts_station_name_and_brand_from_pages(spark):
    pages = [page(s_id, html) for s_id, html in enumerate(PAGES)] + [
        page(-1, None),
        page(-2, "", status=404),
    ]
    details_df = station_details(make_dataframe(spark, "station_pages", pages)).select(
        "s_id", "nom_station", "marque", "ok"
    )
    assert_same_rows(
        details_df,
        [
            (s_id, *expected, expected[0] is not None)
            for s_id, expected in enumerate(PAGES.values())
        ],
    )


def test_csv_scan_keeps_unlisted_columns_as_strings(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        'code,nom,population,extra\n01001,"A, ""le\nHaut""",800,007\n2A004,B\\,,\n'
    )
    expected = [("01001", 'A, "le\nHaut"', 800.0, "007"), ("2A004", "B\\", None, None)]
    assert_same_rows(scan_csv_typed(spark, str(tmp_path), ["population"]), expected)


def test_parses_csv_text_with_bom_and_long_field(spark):
    csv_df = spark.createDataFrame(
        [('\ufeffnom,population\r\n"' + 'x""' * 50_000 + '",1\r\n\r\n',)],
        "csv_text string",
    )
    assert collect_rows(
        parse_csv_texts(csv_df, ["population", "nom"], ["population"])
    ) == [(1.0, 'x"' * 50_000)]


@pytest.mark.parametrize("text", ["many", "12f", "5d", "0x1p3", "NaN"])
def test_unparseable_csv_number_raises(spark, text):
    csv_df = spark.createDataFrame([(f"population\n{text}",)], "csv_text string")
    with pytest.raises(
        Exception, match=f"Unreadable number in column population: {text}"
    ):
        parse_csv_texts(csv_df, ["population"], ["population"]).collect()


def test_missing_required_csv_column_raises(spark):
    csv_df = spark.createDataFrame([("nom,habitants\nA,1",)], "csv_text string")
    with pytest.raises(Exception, match="Missing CSV columns: population"):
        parse_csv_texts(csv_df, ["nom", "population"], []).collect()


def test_builds_refresh_and_backfill_urls(spark):
    today = date(2024, 3, 1)
    date_ranges = feeds.get_refresh_ranges(
        feeds.get_refresh_start(date(2024, 2, 29), today), today
    ) + feeds.get_backfill_ranges(2023, today)
    urls_df = feeds.build_feed_requests(
        spark.range(1), date_ranges + feeds.get_backfill_ranges(2025, today), "base"
    ).select("url")
    expected_paths = [
        "jour/20240228",
        "jour/20240229",
        "instantane",
        "annee/2023",
        "annee/2024",
    ]
    assert_same_rows(urls_df, [(f"base/{path}",) for path in expected_paths])


def test_landing_skips_downloaded_urls_and_retries_failures(spark, tmp_path):
    log_path = tmp_path / "requests.log"

    def fake_fetch(url):
        with log_path.open("a") as log_file:
            print(url, file=log_file)
        if url == "silent":
            raise TimeoutError
        has_recovered = log_path.read_text().split().count("flaky") > 2
        responses = {
            "fine": (200, b"body"),
            "gone": (404, b"error page"),
            "flaky": (200 if has_recovered else 503, b"late"),
        }
        return responses[url]

    downloader = Downloader(fake_fetch, connections=2, attempts=2, pause_seconds=0)
    requests_df = spark.createDataFrame(
        [(url,) for url in ("fine", "fine", "gone", "flaky", "silent")], "url string"
    )
    stable_rows = [
        ("fine", 200, b"body"),
        ("fine", 200, b"body"),
        ("gone", 404, None),
        ("silent", None, None),
    ]
    for flaky_row in [("flaky", 503, None), ("flaky", 200, b"late")]:
        landed_df = downloader.land(requests_df, str(tmp_path / "landing"))
        assert_same_rows(
            landed_df.select("url", "http_status", "body"), [*stable_rows, flaky_row]
        )
    assert sorted(log_path.read_text().split()) == ["fine"] + 3 * ["flaky"] + 2 * [
        "gone"
    ] + 4 * ["silent"]


def test_interrupted_landing_preserves_committed_responses(spark, tmp_path):
    log_path = tmp_path / "requests.log"

    def fake_fetch(url):
        with log_path.open("a") as log_file:
            print(url, file=log_file)
        if len(log_path.read_text().split()) == 20:
            raise RuntimeError("stopped")
        return 200, b"body"

    downloader = Downloader(fake_fetch, connections=1, urls_per_commit=5)
    requests_df = spark.range(20).select(col("id").cast("string").alias("url"))
    with pytest.raises(Exception, match="stopped"):
        downloader.land(requests_df, str(tmp_path / "landing"))
    assert (
        downloader.land(requests_df, str(tmp_path / "landing"))
        .filter("body IS NOT NULL")
        .count()
        == 20
    )
    assert len(log_path.read_text().split()) < 30


def test_commit_batch_size_grows_when_responses_are_fast(spark, tmp_path):
    downloader = Downloader(
        lambda url: (200, url.encode()), connections=1, urls_per_commit=200
    )
    requests_df = spark.range(3_000).select(col("id").cast("string").alias("url"))
    landed_df = downloader.land(requests_df, str(tmp_path / "landing"))
    assert_same_rows(
        landed_df.select("url", "body"),
        [(str(n), str(n).encode()) for n in range(3_000)],
    )
    assert len(list(tmp_path.glob("landing/*.parquet"))) == 4


def test_commit_batch_size_stays_small_when_target_duration_is_exceeded(
    spark, tmp_path
):
    downloader = Downloader(
        lambda url: (200, b"body"),
        connections=1,
        urls_per_commit=20,
        seconds_per_commit=0.001,
    )
    requests_df = spark.range(60).select(col("id").cast("string").alias("url"))
    assert downloader.land(requests_df, str(tmp_path / "landing")).count() == 60
    assert len(list(tmp_path.glob("landing/*.parquet"))) == 3


def test_response_body_is_kept_only_for_http_200(spark):
    urls_df = spark.createDataFrame([("200",), ("204",), ("302",)], "url string")
    responses_df = Downloader(lambda url: (int(url), b"")).fetch_urls(urls_df)
    assert_same_rows(
        responses_df.select("http_status", "body"),
        [(200, b""), (204, None), (302, None)],
    )


def test_decodes_pages_using_content_type_charset(spark):
    cases = {
        ("Été".encode(), "text/html; charset=utf-8"): ("Été", "UTF-8"),
        ("Œuf €".encode("iso-8859-15"), 'text/html;Charset="ISO-8859-15"; x=y'): (
            "Œuf €",
            "ISO-8859-15",
        ),
        (b"<meta charset=utf-8>\xc9t\xe9", "text/html"): (
            "<meta charset=utf-8>Été",
            "ISO-8859-1",
        ),
        (b"\xc9", "text/html; charset=UTF-8"): ("\ufffd", "UTF-8"),
        (b"\xc9", "text/html; charset=unheard-of"): ("É", "ISO-8859-1"),
        (None, None): (None, None),
    }
    decoded_df = decode_pages(
        spark.createDataFrame(list(cases), "body binary, content_type string")
    )
    assert_same_rows(decoded_df.select("html", "charset"), cases.values())
