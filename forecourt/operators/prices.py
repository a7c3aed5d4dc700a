"""Derived views of the price table used by reports.

The table has no primary key: it contains duplicates, and two prices can share a timestamp. Deduplication keeps
the latest row and breaks ties by highest price.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, when

from forecourt.functions.calendar import week_start
from forecourt.functions.geo import to_cartesian
from forecourt.operators.grouping import get_max_row_per_group
from forecourt.operators.series import TimeSeries
from forecourt.schemas import SERIES_KEY, UPDATE_KEY

LATEST_PRICE_ORDER = ("p_maj", "p_prix")

# Bounding box of mainland France and Corsica, in degrees. Coordinates outside it are zero, swapped or wrongly scaled.
LATITUDE_BOUNDS = (41, 52)
LONGITUDE_BOUNDS = (-6, 10)


def recent_months_start(today: date, grace_days: int = 3) -> date:
    """Return the cutoff for current prices: the start of this month, or of last month during the grace period."""
    return (today - timedelta(days=grace_days)).replace(day=1)


def filter_recent_months(prices: DataFrame, today: date) -> DataFrame:
    """Keep rows dated from `recent_months_start` to the end of the current year."""
    return prices.filter(
        col("p_maj_date").between(recent_months_start(today), date(today.year, 12, 31))
    )


def filter_trailing_days(prices: DataFrame, today: date, days: int) -> DataFrame:
    """Keep rows dated on or after `today` minus `days`."""
    return prices.filter(col("p_maj_date") >= today - timedelta(days=days))


def deduplicate_updates(prices: DataFrame) -> DataFrame:
    """Deduplicate by station, fuel and timestamp, keeping the highest price."""
    return prices.groupBy(*UPDATE_KEY).agg(F.max("p_prix").alias("p_prix"))


def with_previous_price(prices: DataFrame) -> DataFrame:
    """Return deduplicated updates with previous_maj and previous_prix, both null for the first update in a series."""
    return TimeSeries(prices, SERIES_KEY, ["p_prix"]).with_previous(
        previous_maj="p_maj", previous_prix="p_prix"
    )


def get_price_changes(prices: DataFrame) -> DataFrame:
    """Return the updates that changed the price, with is_rise flagging increases."""
    price = col("p_prix")
    prev_price = col("previous_prix")
    return (
        with_previous_price(prices)
        .filter(price != prev_price)
        .select(*UPDATE_KEY, (price > prev_price).alias("is_rise"))
    )


def get_closing_prices(prices: DataFrame) -> DataFrame:
    """Return the last price per series and day. One row per day bounds each series, so it is safe to window over."""
    return get_max_row_per_group(
        prices, [*SERIES_KEY, "p_maj_date"], LATEST_PRICE_ORDER
    ).drop("p_maj")


def get_weekly_prices(prices: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the last price per series and week, keyed by week_start."""
    week = week_start("p_maj_date").alias("week_start")
    return get_max_row_per_group(
        prices, [*SERIES_KEY, *extra_keys, week], LATEST_PRICE_ORDER
    ).drop("p_maj")


def get_weekly_prices_with_lag(prices: DataFrame) -> DataFrame:
    """Return weekly prices with week_before_prix, which is null if the series has no price in the previous week."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(window)) == 7
    return get_weekly_prices(prices).withColumn(
        "week_before_prix", when(is_consecutive, lag("p_prix").over(window))
    )


def current_prices(prices: DataFrame, today: date, *passthrough_cols: str) -> DataFrame:
    """Return the latest positive price of each recently updated series, with `passthrough_cols` from the same row."""
    recent_prices = prices.filter(
        (col("p_maj_date") >= recent_months_start(today)) & (col("p_prix") > 0)
    )
    return get_max_row_per_group(
        recent_prices, SERIES_KEY, [*LATEST_PRICE_ORDER, *passthrough_cols]
    )


def has_valid_position() -> Column:
    return col("s_latitude").between(*LATITUDE_BOUNDS) & col("s_longitude").between(
        *LONGITUDE_BOUNDS
    )


def get_station_positions(prices: DataFrame) -> DataFrame:
    """Return the latest valid position of each station that has one."""
    position_cols = ["s_latitude", "s_longitude"]
    last_seen = (
        prices.filter(has_valid_position())
        .groupBy("s_id", *position_cols)
        .agg(F.max("p_maj").alias("p_maj"))
    )
    return get_max_row_per_group(last_seen, ["s_id"], ["p_maj", *position_cols]).drop(
        "p_maj"
    )


def get_station_points(prices: DataFrame) -> DataFrame:
    """Return station positions in Cartesian coordinates (s_id, x, y, z) for distance searches."""
    return get_station_positions(prices).select(
        "s_id", *to_cartesian("s_latitude", "s_longitude")
    )


def join_station_infos(df: DataFrame, station_infos: DataFrame) -> DataFrame:
    """Left join nom and marque on s_id; both are null for a station that was never scraped.

    `station_infos` grows with the number of stations, so the broadcast decision is left to Spark. Callers aggregate
    per station first, which keeps a high-volume station from skewing the join.
    """
    station_names = station_infos.select(
        col("id_pdv").alias("s_id"), col("nom_station").alias("nom"), "marque"
    )
    return df.join(station_names, "s_id", "left")
