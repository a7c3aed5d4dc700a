"""Time series reports on price validity intervals and price changes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    greatest,
    hour,
    last_day,
    lead,
    least,
    lit,
    log,
    unix_date,
    weekday,
    when,
)

from forecourt.functions.calendar import (
    date_series,
    midnight,
    month_start,
    seconds_between,
    week_start,
)
from forecourt.functions.prices import department, mills
from forecourt.operators.grouping import get_max_row_per_group, table_max
from forecourt.operators.prices import (
    LATEST_PRICE_ORDER,
    join_station_infos,
    get_closing_prices,
    deduplicate_updates,
    get_price_changes,
    with_previous_price,
    get_weekly_prices_with_lag,
)
from forecourt.operators.series import TimeSeries, join_as_of
from forecourt.schemas import SERIES_KEY


def build_validity_intervals(prices: DataFrame) -> DataFrame:
    """Build a validity interval for each price, merging consecutive updates with the same price."""
    intervals = TimeSeries(prices, SERIES_KEY, ["p_prix"]).runs()
    return intervals.select(
        *SERIES_KEY, "valid_from", "valid_to", "p_prix", "n_updates"
    )


def compute_station_weighted_average(
    prices: DataFrame, max_fill_days: int = 30
) -> DataFrame:
    """Compute the daily mean across stations, forward-filling each closing price for up to `max_fill_days`.

    Prices with the same validity range are pre-aggregated before the range is exploded into dates.
    """
    update_date = col("p_maj_date")
    next_update_date = lead(update_date).over(
        Window.partitionBy(*SERIES_KEY).orderBy(update_date)
    )
    valid_until = least(
        date_sub(next_update_date, 1), date_add(update_date, max_fill_days)
    )
    return (
        get_closing_prices(prices)
        .withColumn("stands_until", valid_until)
        .groupBy("p_carburant", update_date, "stands_until")
        .agg(count("*").alias("n"), F.sum("p_prix").alias("total"))
        .withColumn(
            "price_date", explode(date_series(update_date, col("stands_until")))
        )
        .filter(col("price_date") <= table_max(prices, "p_maj_date"))
        .groupBy("price_date", "p_carburant")
        .agg(
            F.sum("n").alias("n_stations"),
            (F.sum("total") / F.sum("n")).alias("mean_price"),
        )
    )


def get_month_end_prices(prices: DataFrame) -> DataFrame:
    """Return each series' price as of every month end since its first update, with the price's age in days."""
    update_month_end = col("own_end")
    monthly_closes = get_max_row_per_group(
        prices,
        [*SERIES_KEY, last_day("p_maj_date").alias("own_end")],
        [*LATEST_PRICE_ORDER, "p_maj_date"],
    )
    next_update_month_end = lead(update_month_end).over(
        Window.partitionBy(*SERIES_KEY).orderBy(update_month_end)
    )
    last_month = coalesce(add_months("superseded", -1), table_max(prices, "p_maj_date"))
    return (
        monthly_closes.withColumn("superseded", next_update_month_end)
        .withColumn(
            "months",
            date_series(
                month_start(update_month_end), month_start(last_month), "month"
            ),
        )
        .withColumn("month", explode("months"))
        .withColumn("month_end", last_day("month"))
        .select(
            "month_end",
            *SERIES_KEY,
            *LATEST_PRICE_ORDER,
            datediff("month_end", "p_maj_date").alias("age_days"),
        )
    )


def compute_time_weighted_prices(prices: DataFrame) -> DataFrame:
    """Compute each series' monthly mean, weighting each price by the time until the next update."""
    start = col("previous_maj")
    end = col("p_maj")
    month = col("month_start")
    seconds = seconds_between(
        greatest(start, midnight(month)), least(end, midnight(add_months(month, 1)))
    )
    return (
        with_previous_price(prices)
        .withColumn(
            "month_start",
            explode(date_series(month_start(start), month_start(end), "month")),
        )
        .filter(end > midnight(month))
        .withColumn("seconds", seconds)
        .groupBy(*SERIES_KEY, month)
        .agg(
            F.sum("seconds").alias("seconds_covered"),
            (F.sum(col("seconds") * col("previous_prix")) / F.sum("seconds")).alias(
                "mean_price"
            ),
        )
    )


def compute_moving_averages(prices: DataFrame) -> DataFrame:
    """Compute daily means per department and fuel, with moving averages over 7 and 30 calendar days."""
    date_window = Window.partitionBy("department", "p_carburant").orderBy("day_no")
    window_7d = date_window.rangeBetween(-6, 0)
    window_30d = date_window.rangeBetween(-29, 0)
    daily_means = prices.groupBy(department(), "p_carburant", "p_maj_date").agg(
        avg("p_prix").alias("day_mean")
    )
    return daily_means.withColumn("day_no", unix_date("p_maj_date")).select(
        *daily_means.columns,
        avg("day_mean").over(window_7d).alias("mean_7d"),
        avg("day_mean").over(window_30d).alias("mean_30d"),
        count("*").over(window_30d).alias("n_days_30d"),
    )


def summarise_weekly_changes(prices: DataFrame) -> DataFrame:
    """Compute the count and mean size of price increases and decreases per week and fuel."""
    change = col("change")
    return (
        with_previous_price(prices)
        .filter(col("previous_prix").isNotNull())
        .withColumn("change", mills("p_prix") - mills("previous_prix"))
        .groupBy(week_start("p_maj").alias("week_start"), "p_carburant")
        .agg(
            count_if(change > 0).alias("n_rises"),
            count_if(change < 0).alias("n_cuts"),
            count_if(change == 0).alias("n_unchanged"),
            avg(when(change > 0, change)).alias("mean_rise_mills"),
            avg(when(change < 0, -change)).alias("mean_cut_mills"),
        )
    )


def profile_repricing_times(prices: DataFrame, station_info: DataFrame) -> DataFrame:
    """Count increases and decreases by brand, weekday (Monday = 1) and hour, with their share of the brand's changes."""
    time_keys = ["weekday_no", "hour_no"]
    station_counts = (
        get_price_changes(prices)
        .groupBy(
            "s_id",
            (weekday("p_maj") + 1).alias("weekday_no"),
            hour("p_maj").alias("hour_no"),
        )
        .agg(
            count_if("is_rise").alias("n_rises"),
            count_if(~col("is_rise")).alias("n_cuts"),
        )
    )
    n_changes = col("n_rises") + col("n_cuts")
    return (
        join_station_infos(station_counts, station_info)
        .groupBy("marque", *time_keys)
        .agg(F.sum("n_rises").alias("n_rises"), F.sum("n_cuts").alias("n_cuts"))
        .withColumn(
            "share", n_changes / F.sum(n_changes).over(Window.partitionBy("marque"))
        )
    )


def compute_chained_index(prices: DataFrame) -> DataFrame:
    """Compute a weekly chained Jevons index per fuel (base 100). Each link uses only stations reporting in both weeks."""
    log_link = coalesce(avg(log(col("p_prix") / col("week_before_prix"))), lit(0.0))
    running_window = Window.partitionBy("p_carburant").orderBy("week_start")
    return (
        get_weekly_prices_with_lag(prices.filter(col("p_prix") > 0))
        .groupBy("p_carburant", "week_start")
        .agg(count("week_before_prix").alias("n_matched"), log_link.alias("log_link"))
        .withColumns(
            {
                "link": exp("log_link"),
                "price_index": 100 * exp(F.sum("log_link").over(running_window)),
            }
        )
        .drop("log_link")
    )


def compute_fuel_spreads(
    prices: DataFrame,
    fuels: Sequence[str] = ("SP98", "E85", "Gazole"),
    base_fuel: str = "E10",
    tolerance: timedelta = timedelta(days=7),
) -> DataFrame:
    """Summarise, by station and month, the spread between each update of `fuels` and the as-of `base_fuel` price."""
    fuel = col("p_carburant")
    base_prices = deduplicate_updates(prices.filter(fuel == base_fuel)).select(
        "s_id", "p_maj", mills("p_prix").alias("base")
    )
    return (
        join_as_of(
            deduplicate_updates(prices.filter(fuel.isin(*fuels))),
            base_prices,
            ["s_id"],
            tolerance,
        )
        .withColumn("spread", mills("p_prix") - col("base"))
        .groupBy(*SERIES_KEY, month_start("p_maj").alias("month_start"))
        .agg(
            count("*").alias("n_pairs"),
            F.sum("spread").alias("sum_spread_mills"),
            F.min("spread").alias("min_spread_mills"),
            F.max("spread").alias("max_spread_mills"),
        )
    )
