"""Load jobs for the quote and commune reference tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from forecourt.sources.quotes import get_recent_crude_quotes
from forecourt.storage.lake import Lake


def replace_quotes(lake: Lake, wide_quotes: DataFrame, today: date) -> None:
    """Overwrite the crude oil quotes. An empty download is treated as an outage and leaves the table unchanged."""
    quotes = get_recent_crude_quotes(wide_quotes, today)
    if not quotes.isEmpty():
        lake.quotes.replace(quotes)


def store_communes_once(
    lake: Lake, communes: DataFrame | Callable[[], DataFrame]
) -> None:
    """Write the municipality table unless an earlier run committed it. A callable is only invoked when writing."""
    if not lake.communes.exists():
        lake.communes.replace(communes() if callable(communes) else communes)
