"""Dashboard datasets: the price trend, the latest prices and the station-by-fuel matrix."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, create_map, lit, struct, try_element_at

from forecourt.operators.grouping import get_max_row_per_group
from forecourt.operators.prices import (
    LATEST_PRICE_ORDER,
    join_station_infos,
    filter_recent_months,
    filter_trailing_days,
)
from forecourt.schemas import SERIES_KEY

TREND_DAYS = 90

# Maps each displayed fuel to its column name in the price matrix.
DISPLAYED_FUELS = {
    fuel: fuel.lower() for fuel in ("E10", "E85", "GPLc", "Gazole", "SP95", "SP98")
}

# Columns that form a station's display label. Labels are not unique across stations.
STATION_LABEL_COLUMNS = ("nom", "marque", "ville", "code_postal")

# Maps the price table's station columns to their names in the station dimension.
_DIMENSION_RENAMES = {
    "s_id": "id",
    "s_latitude": "lat",
    "s_longitude": "lng",
    "s_cp": "cp",
    "s_pop": "pop",
    "s_adresse": "adresse",
    "s_ville": "ville",
}


def compute_daily_average_price(prices: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the unweighted mean price per day and fuel as `prix`."""
    return prices.groupBy("p_maj_date", "p_carburant", *extra_keys).agg(
        avg("p_prix").alias("prix")
    )


def compute_price_trend(prices: DataFrame, today: date) -> DataFrame:
    """Compute daily mean prices over the trend chart's date range. Older rows are not scanned."""
    return compute_daily_average_price(filter_trailing_days(prices, today, TREND_DAYS))


def get_latest_prices(prices: DataFrame, today: date) -> DataFrame:
    """Return the latest price per station and fuel, considering only updates from recent months."""
    latest_prices = get_max_row_per_group(
        filter_recent_months(prices, today),
        SERIES_KEY,
        [*LATEST_PRICE_ORDER, "p_maj_date"],
    )
    return latest_prices.select(*SERIES_KEY, "p_maj_date", "p_prix")


def build_station_dimension(prices: DataFrame, station_info: DataFrame) -> DataFrame:
    """Return all historical versions of each station, with its name and brand. An id can have multiple rows."""
    versions = join_station_infos(
        prices.select(*_DIMENSION_RENAMES).distinct(), station_info
    )
    return versions.withColumnsRenamed(_DIMENSION_RENAMES)


def join_station_details(latest_prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Left-join the latest prices to the station dimension, producing one row per price and station version."""
    return latest_prices.join(stations, col("s_id") == col("id"), "left").select(
        col("p_maj_date").alias("price_date"),
        "nom",
        "marque",
        "ville",
        col("cp").alias("code_postal"),
        col("p_carburant").alias("carburant"),
        col("p_prix").alias("prix"),
    )


def build_latest_details(
    prices: DataFrame, station_info: DataFrame, today: date
) -> DataFrame:
    """Build the dashboard's detail table directly from the price history."""
    return join_station_details(
        get_latest_prices(prices, today), build_station_dimension(prices, station_info)
    )


def get_labelled_prices(
    prices: DataFrame, station_info: DataFrame, today: date
) -> DataFrame:
    """Join the latest prices to distinct station labels for the matrix, without scanning addresses or coordinates."""
    labels = join_station_infos(
        prices.select("s_id", "s_cp", "s_ville").distinct(), station_info
    )
    return join_station_details(
        get_latest_prices(prices, today), labels.withColumnsRenamed(_DIMENSION_RENAMES)
    )


def build_price_matrix(
    details: DataFrame, fuels: Mapping[str, str] = DISPLAYED_FUELS
) -> DataFrame:
    """Pivot to one row per station label and one column per fuel, keeping the highest price on the latest date."""
    fuel_to_column = create_map(*(lit(text) for pair in fuels.items() for text in pair))
    return (
        details.withColumn(
            "fuel_column",
            try_element_at(fuel_to_column.cast("map<string, string>"), "carburant"),
        )
        .groupBy(*STATION_LABEL_COLUMNS)
        .pivot("fuel_column", list(fuels.values()))
        .agg(F.max(struct("price_date", "prix")))
        .select(
            *STATION_LABEL_COLUMNS,
            *(col(column)["prix"].alias(column) for column in fuels.values())
        )
    )
