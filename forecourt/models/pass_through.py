"""Estimate the asymmetric pass-through of crude price changes to pump prices (the "rockets and feathers" effect)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    greatest,
    least,
    lit,
    max_by,
    rint,
    try_divide,
    when,
)

from forecourt.functions.calendar import week_start
from forecourt.functions.prices import is_plausible_price
from forecourt.operators.prices import get_weekly_prices_with_lag


def fit_pass_through(prices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Fit a per-fuel OLS regression of stations' weekly price changes on the previous week's crude rise and fall.

    All stations share the same crude change in a given week, so their count and summed change are sufficient
    statistics. The two normal equations are solved in closed form.
    """
    weekly_stats = (
        get_weekly_prices_with_lag(prices.filter(is_plausible_price()))
        .filter(col("week_before_prix").isNotNull())
        .groupBy("p_carburant", "week_start")
        .agg(
            count("*").alias("n"),
            avg(col("p_prix") - col("week_before_prix")).alias("change"),
        )
        .join(_compute_weekly_crude_changes(quotes), "week_start")
    )
    n = col("n")
    crude_change = col("move")
    pump_change = col("change")
    rise = greatest(crude_change, lit(0.0))
    fall = least(crude_change, lit(0.0))

    def mean(value: Column) -> Column:
        return F.sum(n * value) / F.sum(n)

    def covariance(x: Column, y: Column) -> Column:
        return mean(x * y) - mean(x) * mean(y)

    def slope(x1: Column, x2: Column) -> Column:
        cross_cov = covariance(x1, x2)
        determinant = covariance(x1, x1) * covariance(x2, x2) - cross_cov**2
        numerator = (
            covariance(x1, pump_change) * covariance(x2, x2)
            - covariance(x2, pump_change) * cross_cov
        )
        return try_divide(numerator, determinant)

    coefs = {
        "intercept": mean(pump_change)
        - slope(rise, fall) * mean(rise)
        - slope(fall, rise) * mean(fall),
        "rise_slope": slope(rise, fall),
        "fall_slope": slope(fall, rise),
    }
    # A unique solution needs a rise, a fall and a third change that differs from both beyond floating-point error.
    is_full_rank = (
        (F.max(crude_change) > 0)
        & (F.min(crude_change) < 0)
        & (count_distinct(rint(crude_change * 1e9)) >= 3)
    )
    return weekly_stats.groupBy("p_carburant").agg(
        F.sum(n).alias("n_observations"),
        *(when(is_full_rank, value).alias(name) for name, value in coefs.items())
    )


def _compute_weekly_crude_changes(quotes: DataFrame) -> DataFrame:
    """For each week_start, return the previous week's last close minus the last close of the week before it."""
    weekly_closes = (
        quotes.filter(col("close_price").isNotNull())
        .groupBy(week_start("quote_date").alias("week"))
        .agg(max_by("close_price", "quote_date").alias("close"))
    )
    lag1_closes, lag2_closes = (
        weekly_closes.select(date_add("week", days), "close") for days in (7, 14)
    )
    return (
        lag1_closes.toDF("week_start", "last")
        .join(lag2_closes.toDF("week_start", "before"), "week_start")
        .select("week_start", (col("last") - col("before")).alias("move"))
    )
