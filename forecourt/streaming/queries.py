"""Entry points for streaming jobs. Each streams a full table from a data directory and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import new_scratch_path
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming.averages import BrandSlidingAverages, DailyAverages
from forecourt.streaming.feeds import (
    ArchiveLoader,
    CurrentPrices,
    ScrapeQueue,
    UpdateLog,
)
from forecourt.streaming.sequences import JumpAlerts, RepricingSessions


def stream_feed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prices from the daily and live archives, processing each archive exactly once."""
    job = ArchiveLoader(spark, new_scratch_path(spark, "archive-loader"))
    return job.catch_up(stream_table(spark, data_dir, "feed_archives"))


def stream_distinct_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated price updates from the polled live feed."""
    job = UpdateLog(spark, new_scratch_path(spark, "update-log"))
    return job.catch_up(stream_table(spark, data_dir, "feed_records"))


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per station and fuel, combining historical prices with the live feed."""
    job = CurrentPrices(spark, new_scratch_path(spark, "current-prices"))
    job.start_from(read_table(spark, data_dir, "daily_prices"))
    return job.catch_up(stream_table(spark, data_dir, "feed_records"))


def stream_new_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scrape queue of stations that appear in the live feed but have no stored name."""
    job = ScrapeQueue(
        spark,
        new_scratch_path(spark, "scrape-queue"),
        read_table(spark, data_dir, "station_infos"),
    )
    return job.catch_up(stream_table(spark, data_dir, "feed_records"))


def stream_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, minimum and maximum of prices per day and fuel."""
    job = DailyAverages(spark, new_scratch_path(spark, "daily-averages"))
    return job.catch_up(stream_table(spark, data_dir, "daily_prices"))


def stream_brand_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per brand and fuel over a seven-day sliding window."""
    station_infos = read_table(spark, data_dir, "station_infos")
    job = BrandSlidingAverages(
        spark, new_scratch_path(spark, "brand-averages"), station_infos
    )
    return job.catch_up(stream_table(spark, data_dir, "daily_prices"))


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates that changed a price by more than 10%."""
    job = JumpAlerts(spark, new_scratch_path(spark, "jump-alerts"))
    return job.catch_up(stream_table(spark, data_dir, "daily_prices"))


def stream_repricing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repricing sessions for each station."""
    job = RepricingSessions(spark, new_scratch_path(spark, "sessions"))
    return job.catch_up(stream_table(spark, data_dir, "daily_prices"))
