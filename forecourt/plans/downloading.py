"""Download planning and prefetching, so that loads do not block on network I/O."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from forecourt.plans.inputs import WebDownloads
from forecourt.plans.price_loads import plan_downloads
from forecourt.plans.stations import plan_page_downloads
from forecourt.session import materialize
from forecourt.sources.archives import OK, classify_archives
from forecourt.sources.feeds import with_archive_urls

FEED, PAGE = "feed", "page"


def prefetch_downloads(
    source: WebDownloads,
    files: DataFrame,
    prices: DataFrame,
    infos: DataFrame,
    first_year: int,
    today: date,
) -> DataFrame:
    """Download all refresh and backfill feed archives, plus the pages of new stations, to the landing directory.

    Returns each url with its kind, status and outcome, and the size and hash of its response body.
    """
    feeds = with_archive_urls(
        plan_downloads(files, first_year, today, source.feed_base_url), source.catalogue
    )
    pages = plan_page_downloads(prices, infos, source.page_base_url)
    feed_responses = source.land_feeds(materialize(feeds))
    page_responses = source.land_pages(materialize(pages))
    return _summarize_downloads(feed_responses, FEED).union(
        _summarize_downloads(page_responses, PAGE)
    )


def _summarize_downloads(responses: DataFrame, kind: str) -> DataFrame:
    return responses.select(
        "url",
        lit(kind).alias("kind"),
        "http_status",
        when(col("body").isNull(), "failed").otherwise("landed").alias("outcome"),
        octet_length("body").cast("long").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def plan_retries(archives: DataFrame) -> DataFrame:
    """Return the feed URLs that have never produced a usable archive, with the outcome of the last attempt.

    Loads silently skip unusable archives, so these URLs correspond to gaps in the price table.
    """
    last_attempt = F.max(struct("fetched_at", "archive_id", "http_status", "outcome"))
    return (
        classify_archives(archives)
        .groupBy("url", "feed_kind", "feed_date")
        .agg(
            count("*").alias("n_attempts"),
            *(
                last_attempt[column].alias(f"last_{column}")
                for column in ("fetched_at", "http_status", "outcome")
            ),
            bool_or(col("outcome") == OK).alias("landed"),
        )
        .filter(~col("landed"))
        .drop("landed")
    )
