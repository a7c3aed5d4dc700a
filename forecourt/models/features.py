"""Feature helpers shared by several models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, count_if, hour

from forecourt.functions.prices import is_plausible_price
from forecourt.operators.prices import get_closing_prices

MARKET_DAY_KEY = ("p_maj_date", "p_carburant")


def get_clean_closing_prices(prices: DataFrame) -> DataFrame:
    """Return closing prices after filtering out data entry errors, since a single outlier could dominate a fit."""
    return get_closing_prices(prices.filter(is_plausible_price()))


def compute_market_prices(prices: DataFrame) -> DataFrame:
    return prices.groupBy(*MARKET_DAY_KEY).agg(avg("p_prix").alias("market_price"))


def is_at_night() -> Column:
    return ~hour("p_maj").between(7, 20)


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows for which `condition` is true."""
    return count_if(condition) / count("*")
