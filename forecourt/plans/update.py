"""The recurring pipeline that updates all lake tables."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from forecourt.plans.compaction import compact_prices
from forecourt.plans.inputs import InputSource
from forecourt.plans.price_loads import backfill_prices, refresh_prices
from forecourt.plans.side_tables import replace_quotes, store_communes_once
from forecourt.plans.stations import add_new_stations
from forecourt.storage.lake import Lake

log = logging.getLogger(__name__)


def update_lake(
    lake: Lake,
    source: InputSource,
    wide_quotes: DataFrame,
    communes: DataFrame | Callable[[], DataFrame],
    today: date,
    first_year: int | None = None,
) -> None:
    """Load prices, quotes and communes, look up new stations, then compact the price table.

    Prices are refreshed incrementally, or backfilled from the yearly feeds if `first_year` is given. An error aborts
    the run; rerunning completes it.
    """
    if first_year is None:
        log.info("Refreshing prices up to %s", today)
        refresh_prices(lake, source, today)
    else:
        log.info("Loading prices from %s on", first_year)
        backfill_prices(lake, source, first_year, today)
    log.info("Loading quotes")
    replace_quotes(lake, wide_quotes, today)
    log.info("Loading communes")
    store_communes_once(lake, communes)
    log.info("Looking up new stations")
    add_new_stations(lake, source)

    # A backfill rewrites historical daily partitions, so previously compacted monthly files are stale.
    stale_months = (
        [month for month in lake.daily_prices.months() if month.year >= first_year]
        if first_year
        else []
    )
    compacted_months = compact_prices(lake, forced=stale_months)
    log.info(
        "Compacted %s",
        ", ".join(f"{month:%Y-%m}" for month in compacted_months) or "nothing",
    )
