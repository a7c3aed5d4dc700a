"""Determine which price feeds a run needs and build their download URLs."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_format,
    explode,
    lit,
    when,
)

from forecourt.functions.calendar import date_series

YEARLY = "annee"
DAILY = "jour"
LIVE = "instantane"

# The latest stored day came from a live feed and is incomplete; the same may be true of the day before it.
OVERLAP_DAYS = 1


class FeedDateRange(NamedTuple):
    """An inclusive date range, from `first` to `last`, for one kind of feed."""

    kind: str
    first: date | Column
    last: date


def get_refresh_start(latest_stored_date: date, today: date) -> date:
    """Return the first date that a refresh reloads. Future-dated rows cannot push it into the future."""
    return min(latest_stored_date, today) - timedelta(days=OVERLAP_DAYS)


def get_refresh_ranges(start: date | Column, today: date) -> list[FeedDateRange]:
    """Return ranges for the daily feeds from `start` through yesterday, followed by the live feed.

    The live feed is needed because today's daily feed is not published yet.
    """
    return [
        FeedDateRange(DAILY, start, today - timedelta(days=1)),
        FeedDateRange(LIVE, today, today),
    ]


def get_backfill_ranges(first_year: int, today: date) -> list[FeedDateRange]:
    """Return the range of yearly feeds from `first_year` through the current year."""
    return [FeedDateRange(YEARLY, date(first_year, 1, 1), date(today.year, 12, 31))]


def select_feeds(archives: DataFrame, ranges: Sequence[FeedDateRange]) -> DataFrame:
    """Filter archives to the feeds in `ranges`. Predicate pushdown lets the scan skip other payloads."""
    filters = [
        (col("feed_kind") == kind) & col("feed_date").between(first, last)
        for kind, first, last in ranges
    ]
    return archives.filter(reduce(or_, filters))


def build_feed_requests(
    bounds_df: DataFrame, ranges: Sequence[FeedDateRange], base_url: str
) -> DataFrame:
    """Return feed_date, feed_kind and url for each feed.

    `bounds_df` is a single-row DataFrame whose columns the ranges may reference.
    """
    date_dfs = [
        bounds_df.select(
            explode(
                date_series(lit(first), lit(last), "year" if kind == YEARLY else "day")
            ),
            lit(kind),
        )
        for kind, first, last in ranges
    ]
    kind = col("feed_kind")
    period = when(kind == YEARLY, date_format("feed_date", "yyyy")).when(
        kind == DAILY, date_format("feed_date", "yyyyMMdd")
    )
    feeds = reduce(DataFrame.union, date_dfs).toDF("feed_date", "feed_kind")
    return feeds.withColumn("url", concat_ws("/", lit(base_url), kind, period))


def with_archive_urls(requests: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Expand multi-part feeds into one request per archive listed in `catalog` (feed_kind, feed_date, url)."""
    if catalog is None:
        return requests
    parts = catalog.select(
        "feed_kind", "feed_date", col("url").alias("part_url")
    ).distinct()
    joined = requests.join(parts, ["feed_kind", "feed_date"], "left")
    return joined.withColumn("url", coalesce("part_url", "url")).select(
        *requests.columns
    )
