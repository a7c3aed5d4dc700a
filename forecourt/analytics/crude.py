"""Compare pump prices with crude oil quotes. `quotes` must contain a single ticker in long format."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    date_sub,
    explode,
    lead,
    least,
    lit,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from forecourt.analytics.dashboard import compute_daily_average_price
from forecourt.functions.calendar import date_series
from forecourt.functions.prices import is_plausible_price
from forecourt.operators.grouping import table_max

LITRES_PER_BARREL = 158.987

# A series whose range is below this threshold is effectively constant and has no meaningful correlation.
_VARIATION_EPSILON = 1e-6


def with_crude_close(df: DataFrame, quotes: DataFrame, as_of_date: Column) -> DataFrame:
    """Add quote_date and crude_close from the latest close on or before `as_of_date`, or nulls if there is none.

    Lookback is unbounded. Closes are forward-filled to one row per calendar day, which turns the as-of join
    into an equi-join.
    """
    closes = quotes.filter(col("close_price").isNotNull())
    next_quote_date = lead("quote_date").over(
        Window.partitionBy("ticker").orderBy("quote_date")
    )
    daily_closes = (
        closes.withColumn("until", coalesce(date_sub(next_quote_date, 1), "quote_date"))
        .withColumn("quoted_day", explode(date_series(col("quote_date"), col("until"))))
        .select("quoted_day", "quote_date", col("close_price").alias("crude_close"))
    )
    return (
        df.withColumn("quoted_day", least(as_of_date, table_max(closes, "quote_date")))
        .join(daily_closes, "quoted_day", "left")
        .drop("quoted_day")
    )


def compare_crude_and_pump_prices(prices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the daily mean price per fuel, the crude close as of that day, and their per-litre ratio."""
    daily_means = compute_daily_average_price(prices).withColumnRenamed(
        "prix", "mean_price"
    )
    ratio = try_divide("mean_price", col("crude_close") / LITRES_PER_BARREL)
    return with_crude_close(daily_means, quotes, col("p_maj_date")).withColumn(
        "price_to_crude", ratio
    )


def compute_lag_correlations(
    prices: DataFrame, quotes: DataFrame, max_lag_days: int = 30
) -> DataFrame:
    """Correlate each fuel's daily mean price with the crude close at lags of 0 to `max_lag_days` days."""
    lagged = compute_daily_average_price(
        prices.filter(is_plausible_price())
    ).withColumn("lag_days", explode(sequence(lit(0), lit(max_lag_days))))
    pairs = with_crude_close(lagged, quotes, date_sub("p_maj_date", "lag_days"))
    crude = col("crude_close")
    pump = when(crude.isNotNull(), col("prix"))
    is_valid_sample = (
        (count(crude) >= 3)
        & (F.max(pump) - F.min(pump) >= _VARIATION_EPSILON)
        & (F.max(crude) - F.min(crude) >= _VARIATION_EPSILON)
    )
    # Avoid `corr`: it fails the job on a zero-variance series before the `when` guard is evaluated.
    correlation = try_divide(
        covar_pop(pump, crude), stddev_pop(pump) * stddev_pop(crude)
    )
    return pairs.groupBy("p_carburant", "lag_days").agg(
        count(crude).alias("n_days"),
        when(is_valid_sample, correlation).alias("correlation"),
    )
