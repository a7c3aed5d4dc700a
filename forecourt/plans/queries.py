"""Entry points for running the lake's jobs against a data directory.

Each job creates a new lake in the shared scratch directory, imports the tables it needs, and returns its
output. The data directory is never modified.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from forecourt.analytics import dashboard
from forecourt.defaults import FEED_BASE_URL, FIRST_YEAR, PAGE_BASE_URL, TODAY
from forecourt.functions.calendar import month_start
from forecourt.plans import (
    compaction,
    downloading,
    live_records,
    price_loads,
    publishing,
    side_tables,
    stations,
)
from forecourt.plans.derived_tables import DailyMeans, store_deduplicated
from forecourt.plans.inputs import StoredDownloads
from forecourt.plans.update import update_lake
from forecourt.session import new_scratch_path
from forecourt.sources import feeds, listing
from forecourt.sources.csv_files import parse_communes
from forecourt.sources.quotes import get_recent_crude_quotes
from forecourt.sources.tables import read_prices_since, read_table, read_tables
from forecourt.storage.dated import DailyTable
from forecourt.storage.lake import Lake
from forecourt.storage.versioned import VersionedTable


def _create_lake(
    spark: SparkSession, data_dir: str, *table_names: str, **extra_tables: DataFrame
) -> Lake:
    """Create a lake seeded with `table_names` from the data directory, plus `extra_tables` under the given names."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    lake.import_tables(
        **{name: read_table(spark, data_dir, name) for name in table_names},
        **extra_tables
    )
    return lake


def _list_compacted_months(spark: SparkSession, data_dir: str) -> list[date]:
    partitions = listing.list_partitions(read_table(spark, data_dir, "lake_files"))
    return [
        row.period_start
        for row in partitions.filter(col("grain") == listing.MONTH).collect()
    ]


def _read_compacted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prices for the months that have a monthly file in the storage listing."""
    prices = read_table(spark, data_dir, "daily_prices")
    return prices.filter(
        month_start("p_maj_date").isin(_list_compacted_months(spark, data_dir))
    )


def _run_update(
    lake: Lake, data_dir: str, today: date, first_year: int | None = None
) -> DataFrame:
    quotes, commune_files = read_tables(
        lake.spark, data_dir, "market_quotes", "commune_files"
    )
    update_lake(
        lake,
        StoredDownloads(lake.spark, data_dir),
        quotes,
        parse_communes(commune_files),
        today,
        first_year,
    )
    return lake.row_counts()


def backfill_price_history(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    today: date = TODAY,
) -> DataFrame:
    """Load the yearly feeds into an empty price table, and return that table."""
    lake = _create_lake(spark, data_dir)
    price_loads.backfill_prices(
        lake, StoredDownloads(spark, data_dir), first_year, today
    )
    return lake.daily_prices.read()


def refresh_daily_prices(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Refresh the price table from the daily and live feeds, and return that table."""
    lake = _create_lake(spark, data_dir, "daily_prices")
    price_loads.refresh_prices(lake, StoredDownloads(spark, data_dir), today)
    return lake.daily_prices.read()


def update_station_infos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the names and brands of new stations, and return the station table."""
    table = _create_lake(spark, data_dir, "station_infos").station_infos
    infos = table.read()
    recent = read_prices_since(spark, data_dir, stations.last_scrape_date(infos))
    stations.append_station_infos(
        table,
        stations.find_new_station_ids(recent, infos),
        StoredDownloads(spark, data_dir),
    )
    return table.read()


def upsert_station_infos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert names and brands from all fetched pages, and return each station with its upsert outcome."""
    table = _create_lake(spark, data_dir, "station_infos").station_infos
    return stations.upsert_infos(table, read_table(spark, data_dir, "station_pages"))


def compact_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the two latest months and any without a monthly file in the listing, and return their rows."""
    lake = _create_lake(spark, data_dir, "daily_prices")
    rebuilt_months = compaction.compact_prices(
        lake, compacted=_list_compacted_months(spark, data_dir)
    )
    return lake.monthly_prices.read(rebuilt_months)


def audit_compacted_months(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Refresh the stored lake, then reconcile each compacted month against its daily partitions."""
    lake = _create_lake(
        spark,
        data_dir,
        "daily_prices",
        monthly_prices=_read_compacted_prices(spark, data_dir),
    )
    price_loads.refresh_prices(lake, StoredDownloads(spark, data_dir), today)
    return compaction.audit_compaction(lake)


def load_market_quotes(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Store the last five years of crude oil quotes in long format, and return them."""
    lake = _create_lake(spark, data_dir)
    side_tables.replace_quotes(
        lake, read_table(spark, data_dir, "market_quotes"), today
    )
    return lake.quotes.read()


def load_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the municipality CSV files into a typed table, and return it."""
    lake = _create_lake(spark, data_dir)
    side_tables.store_communes_once(
        lake, parse_communes(read_table(spark, data_dir, "commune_files"))
    )
    return lake.communes.read()


def run_daily_update(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run the five daily jobs on the stored lake, and return the row counts of its tables."""
    compacted = _read_compacted_prices(spark, data_dir)
    lake = _create_lake(
        spark,
        data_dir,
        "daily_prices",
        "station_infos",
        "communes",
        monthly_prices=compacted,
    )
    return _run_update(lake, data_dir, today)


def run_history_load(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    today: date = TODAY,
) -> DataFrame:
    """Build the full lake from scratch, and return the row counts of its tables."""
    return _run_update(_create_lake(spark, data_dir), data_dir, today, first_year)


def publish_dashboard_extracts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Publish the five dashboard extracts, and return their row counts."""
    prices, wide_quotes = read_tables(spark, data_dir, "daily_prices", "market_quotes")
    quotes = get_recent_crude_quotes(wide_quotes, today)
    lake = _create_lake(
        spark,
        data_dir,
        "station_infos",
        "communes",
        monthly_prices=prices,
        quotes=quotes,
    )
    return publishing.publish_extracts(lake, today)


def price_matrix_all_fuels(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Store the price matrix with a column for every fuel in the data, and return its non-null cells."""
    prices, infos = read_tables(spark, data_dir, "daily_prices", "station_infos")
    table = VersionedTable(spark, new_scratch_path(spark, "matrix"))
    publishing.store_full_matrix(
        dashboard.get_labelled_prices(prices, infos, today), table
    )
    return publishing.unpivot_matrix(table.read())


def plan_feed_downloads(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    today: date = TODAY,
) -> DataFrame:
    """Return the feed URLs that a refresh and a backfill must fetch."""
    return price_loads.plan_downloads(
        read_table(spark, data_dir, "lake_files"), first_year, today, FEED_BASE_URL
    )


def plan_station_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page URLs of stations that have recent prices but no stored name."""
    prices, infos = read_tables(spark, data_dir, "daily_prices", "station_infos")
    return stations.plan_page_downloads(prices, infos, PAGE_BASE_URL)


def plan_download_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed URLs that have never produced a usable archive."""
    return downloading.plan_retries(read_table(spark, data_dir, "feed_archives"))


def plan_month_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which months in the storage listing need compaction, and why."""
    return compaction.plan_compaction(read_table(spark, data_dir, "lake_files"))


def ingest_records_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid prices from the live records, quarantine invalid ones, and return each entry's outcome."""
    store = live_records.RecordStore(spark, new_scratch_path(spark, "records"))
    return store.ingest(read_table(spark, data_dir, "feed_records"))


def merge_live_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert polled updates missing from the price history, and return the merged history."""
    prices, records = read_tables(spark, data_dir, "daily_prices", "feed_records")
    table = DailyTable(
        spark,
        new_scratch_path(spark, "updates"),
        live_records.MERGED_UPDATES_SCHEMA,
        dated_by="p_maj",
    )
    table.replace(prices.withColumn("inserted", lit(False)))
    live_records.merge_updates(table, records)
    return table.read()


def deduplicate_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the price history by station, fuel and timestamp, then store and return it."""
    prices = read_table(spark, data_dir, "daily_prices")
    return store_deduplicated(prices, new_scratch_path(spark, "deduplicated")).read()


def update_daily_averages(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Overwrite the daily means for the days that a refresh reloads, and return the full table."""
    prices = read_table(spark, data_dir, "daily_prices")
    means = DailyMeans(spark, new_scratch_path(spark, "daily-means"))
    means.rebuild(prices)
    latest_date = means.table.read().select(F.max("p_maj_date")).first()[0]
    if latest_date is None:
        return means.table.read().withColumn("replaced", lit(False))
    ranges = feeds.get_refresh_ranges(
        feeds.get_refresh_start(latest_date, today), today
    )
    return means.replace_days(
        price_loads.extract_archive_prices(
            StoredDownloads(spark, data_dir).archives(ranges)
        )
    )
