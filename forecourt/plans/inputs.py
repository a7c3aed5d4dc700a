"""Input sources for feed archives and station pages, backed by stored downloads or the web."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from forecourt.operators.lookup import join_lookup
from forecourt.sources.downloads import Downloader, is_archive
from forecourt.sources.feeds import (
    LIVE,
    FeedDateRange,
    build_feed_requests,
    select_feeds,
    with_archive_urls,
)
from forecourt.sources.pages import decode_pages, build_page_requests
from forecourt.sources.tables import read_table


class InputSource(Protocol):
    def archives(self, ranges: Sequence[FeedDateRange]) -> DataFrame:
        """Return the feed archives for the given date ranges, following `schemas.FEED_ARCHIVES`."""

    def pages(self, stations: DataFrame) -> DataFrame:
        """Return the pages for the given distinct s_id values, following `schemas.STATION_PAGES`."""


@dataclass(frozen=True)
class StoredDownloads:
    """Input source that reads the feed_archives and station_pages tables from a data directory."""

    spark: SparkSession
    data_dir: str

    def archives(self, ranges: Sequence[FeedDateRange]) -> DataFrame:
        return select_feeds(
            read_table(self.spark, self.data_dir, "feed_archives"), ranges
        )

    def pages(self, stations: DataFrame) -> DataFrame:
        return join_lookup(
            read_table(self.spark, self.data_dir, "station_pages"),
            stations,
            ["s_id"],
            "left_semi",
        )


@dataclass(frozen=True)
class WebDownloads:
    """Input source that downloads on demand. `catalogue` lists the URLs of feeds split across several archives.

    A restarted run reuses the responses cached in `landing_dir`, except for the live feed, which is always refetched.
    The current year's feed changes daily at the same URL, so each day needs its own landing directory.
    """

    spark: SparkSession
    landing_dir: str
    feed_base_url: str
    page_base_url: str
    downloader: Downloader = Downloader()
    catalogue: DataFrame | None = None

    def archives(self, ranges: Sequence[FeedDateRange]) -> DataFrame:
        requests = with_archive_urls(
            build_feed_requests(self.spark.range(1), ranges, self.feed_base_url),
            self.catalogue,
        )
        responses = self.land_feeds(requests)
        return responses.withColumn("archive_id", xxhash64("url")).withColumnRenamed(
            "body", "payload"
        )

    def pages(self, stations: DataFrame) -> DataFrame:
        responses = self.land_pages(build_page_requests(stations, self.page_base_url))
        return decode_pages(responses).withColumn("fetch_id", col("s_id"))

    def csv_files(self, urls: DataFrame) -> DataFrame:
        """Download the UTF-8 file at each url and return it as csv_text. Raises OSError if any download fails."""
        responses = self.downloader.land(urls, f"{self.landing_dir}/files")
        failed = (
            responses.filter(col("body").isNull()).select("url", "http_status").first()
        )
        if failed:
            raise OSError(
                f"Downloading {failed.url} failed with status {failed.http_status}."
            )
        return responses.select(
            make_valid_utf8(col("body").cast("string")).alias("csv_text")
        )

    def land_feeds(self, requests: DataFrame) -> DataFrame:
        is_live = col("feed_kind") == LIVE
        historical = self.downloader.land(
            requests.filter(~is_live), f"{self.landing_dir}/feeds", is_archive
        )
        live = self.downloader.land(
            requests.filter(is_live),
            f"{self.landing_dir}/live-{uuid.uuid4().hex}",
            is_archive,
        )
        return historical.union(live)

    def land_pages(self, requests: DataFrame) -> DataFrame:
        return self.downloader.land(requests, f"{self.landing_dir}/pages")
