"""Compare the archive, page and CSV parsing queries and the connected-component queries with brute-force results."""

import hashlib
from functools import cache

import pytest

from forecourt.cli import discover_queries
from forecourt.functions.parsing import first_child_text
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows, connect, read_sql

QUERIES = discover_queries()
cached_connection = cache(brute_force.connect_with_contents)


@pytest.mark.parametrize("name", brute_force.EXPECTED)
def test_query_matches_brute_force(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        cached_connection(data_dir),
        brute_force.EXPECTED[name],
    )


def test_archive_manifest_matches_brute_force(spark, data_dir):
    expected = []
    downloads = (
        connect(data_dir)
        .sql("SELECT archive_id, http_status, payload FROM feed_archives")
        .fetchall()
    )
    for archive_id, status, payload in downloads:
        outcome, name, content = brute_force.read_first_member(status, payload)
        size_and_checksum = (
            (len(content), hashlib.sha256(content).hexdigest())
            if name
            else (None, None)
        )
        expected.append((archive_id, outcome, name, *size_and_checksum))
    assert_same_rows(QUERIES["unzip_feed_archives"](spark, data_dir), expected)


def test_station_xml_scan_matches_brute_force(spark, data_dir):
    records_df = QUERIES["scan_station_xml"](spark, data_dir)
    first_text_cols = {
        child: first_child_text(records_df[child]) for child in ("adresse", "ville")
    }
    expected_sql = "SELECT archive_id || '.xml' AS file_name, * EXCLUDE archive_id FROM xml_stations"
    assert_matches_sql(
        records_df.withColumns(first_text_cols),
        cached_connection(data_dir),
        expected_sql,
    )


def test_communes_match_csv_module(spark, data_dir):
    assert_same_rows(
        QUERIES["load_communes"](spark, data_dir),
        brute_force.read_commune_rows(data_dir),
    )


def _count_rows(data_dir: str, sql: str) -> int:
    return len(cached_connection(data_dir).sql(sql))


def _monthly_counts(data_dir: str, view: str) -> dict[str, int]:
    counts = cached_connection(data_dir).sql(
        f"SELECT strftime(p_maj, '%Y-%m'), count(*) FROM {view} GROUP BY ALL"
    )
    return dict(counts.fetchall())


def _expected_lake_counts(
    daily_counts: dict, monthly_counts: dict, **reference_table_counts: int
) -> list[tuple]:
    return [
        *(("daily_prices", month, n) for month, n in daily_counts.items()),
        *(("monthly_prices", month, n) for month, n in monthly_counts.items()),
        *((name, "all", n) for name, n in reference_table_counts.items()),
    ]


def test_daily_update_produces_expected_row_counts(spark, data_dir):
    before = _monthly_counts(data_dir, "daily_prices")
    after = _monthly_counts(data_dir, "refreshed")
    files = {
        path
        for (path,) in connect(data_dir)
        .sql("SELECT file_path FROM lake_files")
        .fetchall()
    }
    unchanged_counts = {
        month: n
        for month, n in before.items()
        if f"daily_prices/year={month[:4]}/month={month[5:]}/data.parquet" in files
        and month not in sorted(after)[-2:]
    }
    new_stations_sql = """
        FROM scraped ANTI JOIN station_infos USING (id_pdv) WHERE id_pdv IN (
            SELECT s_id FROM refreshed WHERE p_maj_date >= (SELECT max(date_scraping)::DATE FROM station_infos)
        )
    """
    expected = _expected_lake_counts(
        after,
        after | unchanged_counts,
        station_infos=_count_rows(data_dir, "FROM station_infos")
        + _count_rows(data_dir, new_stations_sql),
        communes=_count_rows(data_dir, "FROM communes"),
        quotes=_count_rows(data_dir, read_sql("load_market_quotes")),
    )
    assert_same_rows(QUERIES["run_daily_update"](spark, data_dir), expected)


def test_audit_detects_stale_compacted_months_after_refresh(spark, data_dir):
    expected_sql = """
        WITH compacted AS (
            FROM daily_prices
            WHERE strftime(p_maj, 'daily_prices/year=%Y/month=%m/data.parquet') IN (SELECT file_path FROM lake_files)
        ), sides AS (
            SELECT p_maj, 'daily' AS side FROM refreshed
            UNION ALL SELECT p_maj, 'monthly' FROM compacted
            UNION ALL SELECT p_maj, 'unmatched' FROM (FROM refreshed EXCEPT ALL FROM compacted)
            UNION ALL SELECT p_maj, 'unmatched' FROM (FROM compacted EXCEPT ALL FROM refreshed)
        )
        SELECT date_trunc('month', p_maj)::DATE AS month_start,
               count_if(side = 'daily') AS n_daily, count_if(side = 'monthly') AS n_monthly,
               if(n_monthly = 0, 'missing', if(bool_or(side = 'unmatched'), 'different', 'identical')) AS verdict
        FROM sides GROUP BY month_start
    """
    assert_matches_sql(
        QUERIES["audit_compacted_months"](spark, data_dir),
        cached_connection(data_dir),
        expected_sql,
    )


def test_history_load_produces_expected_row_counts(spark, data_dir):
    counts_by_month = _monthly_counts(data_dir, "backfilled")
    expected = _expected_lake_counts(
        counts_by_month,
        counts_by_month,
        station_infos=_count_rows(
            data_dir, "FROM scraped WHERE id_pdv IN (SELECT s_id FROM backfilled)"
        ),
        communes=len(brute_force.read_commune_rows(data_dir)),
        quotes=_count_rows(data_dir, read_sql("load_market_quotes")),
    )
    assert_same_rows(QUERIES["run_history_load"](spark, data_dir), expected)


def test_local_markets_match_brute_force(spark, data_dir):
    assert_same_rows(
        QUERIES["local_market_groups"](spark, data_dir),
        brute_force.compute_local_markets(data_dir),
    )


def test_same_site_stations_match_brute_force(spark, data_dir):
    rows = connect(data_dir).sql(
        "SELECT DISTINCT s_id, s_latitude, s_longitude, s_cp, s_adresse FROM daily_prices"
    )
    match_keys = []
    for s_id, latitude, longitude, postal_code, address in rows.fetchall():
        match_keys.append((s_id, s_id))
        if (
            None not in (latitude, longitude)
            and 41 <= latitude <= 52
            and -6 <= longitude <= 10
        ):
            match_keys.append((s_id, (latitude, longitude)))
        if postal_code is not None and (address or "").split():
            match_keys.append((s_id, (postal_code, *address.lower().split())))
    edges = [
        (src, dst)
        for src, src_key in match_keys
        for dst, dst_key in match_keys
        if src_key == dst_key
    ]
    expected = brute_force.find_connected_components(
        (s_id for s_id, _ in match_keys), edges
    )
    assert_same_rows(QUERIES["same_site_stations"](spark, data_dir), expected)
