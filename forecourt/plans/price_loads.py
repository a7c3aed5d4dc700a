"""Backfills and incremental loads of feed archives into the daily price table."""

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, least, lit

from forecourt.operators.entries import parse_prices_strict
from forecourt.plans.inputs import InputSource
from forecourt.sources import feeds
from forecourt.sources.feed_xml import scan_archives
from forecourt.sources.listing import DAY, list_partitions
from forecourt.storage.files import Folder
from forecourt.storage.lake import Lake


def extract_archive_prices(archives: DataFrame) -> DataFrame:
    """Parse prices from all usable archives, keeping duplicates and dropping rows that predate their archive's feed."""
    return parse_prices_strict(scan_archives(archives))


def backfill_prices(
    lake: Lake, source: InputSource, first_year: int, today: date
) -> None:
    """Load the yearly feeds from `first_year` onward, overwriting the daily partitions they cover."""
    lake.daily_prices.replace(
        extract_archive_prices(
            source.archives(feeds.get_backfill_ranges(first_year, today))
        )
    )


def refresh_prices(lake: Lake, source: InputSource, today: date) -> None:
    """Reload from just before the latest partition date. An empty table stays empty and needs a backfill."""
    latest_date = lake.daily_prices.latest_partition_date()
    journal = _RefreshJournal(lake, today)
    start_dates = journal.binding_starts() + (
        [feeds.get_refresh_start(latest_date, today)] if latest_date else []
    )
    if not start_dates:
        return
    start = min(start_dates)
    journal.note(start, "started")
    lake.daily_prices.replace(
        extract_archive_prices(source.archives(feeds.get_refresh_ranges(start, today)))
    )
    journal.note(start, "finished")


class _RefreshJournal:
    """Records the start of each refresh's date range in empty marker files.

    Daily partitions are committed one at a time. After an interruption, partitions older than the latest one may
    still be missing, so resuming from the latest partition date alone would skip them.
    """

    _MARKER = re.compile(
        r"(?P<run>[0-9]+)_on_(?P<today>[0-9-]+)_from_(?P<start>[0-9-]+)\.(?P<event>\w+)"
    )

    def __init__(self, lake: Lake, today: date):
        self._folder = Folder(lake.spark, f"{lake.root}/_refreshes")
        self._today = today.isoformat()
        self._markers = [
            marker
            for marker in map(self._MARKER.fullmatch, self._folder.names())
            if marker
        ]
        self._last_run = max(
            (int(marker["run"]) for marker in self._markers), default=0
        )

    def binding_starts(self) -> list[date]:
        """Return the last run's start date if it was interrupted or ran today (same-day reruns must be idempotent)."""
        last_run_markers = [
            marker for marker in self._markers if int(marker["run"]) == self._last_run
        ]
        if any(
            marker["event"] == "finished" and marker["today"] != self._today
            for marker in last_run_markers
        ):
            return []
        return [date.fromisoformat(marker["start"]) for marker in last_run_markers]

    def note(self, start: date, event: str) -> None:
        self._folder.create(
            f"{self._last_run + 1}_on_{self._today}_from_{start}.{event}"
        )


def plan_downloads(
    files: DataFrame, first_year: int, today: date, base_url: str
) -> DataFrame:
    """Return the feeds that a refresh and a backfill would fetch, tagged by run_mode, using only a storage listing."""
    daily_partitions = list_partitions(files).filter(col("grain") == DAY)
    latest = daily_partitions.select(F.max("period_start").alias("newest"))
    start = date_sub(least("newest", lit(today)), feeds.OVERLAP_DAYS)
    refresh = feeds.build_feed_requests(
        latest.dropna(), feeds.get_refresh_ranges(start, today), base_url
    )
    backfill = feeds.build_feed_requests(
        latest, feeds.get_backfill_ranges(first_year, today), base_url
    )
    return refresh.select(lit("refresh").alias("run_mode"), "*").union(
        backfill.select(lit("backfill"), "*")
    )
