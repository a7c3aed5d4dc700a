"""Entry points that run the source readers against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import new_scratch_path
from forecourt.sources import archives, feed_xml, listing, pages, quotes
from forecourt.sources.tables import read_table


def unzip_feed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first member of every archive, and return a manifest with the reason for each skip."""
    return archives.unzip_feeds(
        read_table(spark, data_dir, "feed_archives"), new_scratch_path(spark, "feeds")
    )


def scan_feed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw record and price entry count for each station in every valid archive."""
    return feed_xml.summarize_stations(
        feed_xml.scan_archives(read_table(spark, data_dir, "feed_archives"))
    )


def scan_station_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every archive, then read its stations and their nested entries with Spark's XML data source."""
    xml_dir = new_scratch_path(spark, "feeds")
    archives.unzip_feeds(
        read_table(spark, data_dir, "feed_archives"), xml_dir, require_xml=True
    )
    return feed_xml.scan_xml_files(spark, xml_dir)


def extract_station_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name and brand from every downloaded station page, flagging pages that cannot be parsed."""
    return pages.station_details(read_table(spark, data_dir, "station_pages")).drop(
        "fetched_at"
    )


def list_lake_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and monthly partitions found in the storage listing."""
    return listing.partition_inventory(read_table(spark, data_dir, "lake_files"))


def stack_market_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the downloaded quotes to one row per date and ticker."""
    return quotes.stack_quotes(read_table(spark, data_dir, "market_quotes"))
