"""Fuel shortage analytics based on the stock-out notices in the feeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    nullif,
    stack,
    to_date,
    try_divide,
    unix_date,
    when,
)

from forecourt.functions.calendar import date_series, time_slot
from forecourt.functions.parsing import is_filled, parse_update_time
from forecourt.functions.prices import department, is_plausible_price
from forecourt.operators.grouping import get_max_row_per_group
from forecourt.operators.prices import get_closing_prices
from forecourt.operators.series import SLICE_DURATION
from forecourt.schemas import DATE, SERIES_KEY
from forecourt.sources.feed_elements import scan_station_elements

# A station counts as selling a fuel for this many days after its last price update for that fuel.
SELLING_WINDOW_DAYS = 30

_COUNT_COLUMNS = ("n_stations", "n_out")


def stock_outs(archives: DataFrame) -> DataFrame:
    """Return stock-out intervals [out_from, out_until) per station and fuel; out_until is null if open-ended.

    Feeds repeat notices and may extend them, so deduplication keeps the latest end. Malformed notices are ignored.
    """
    start = parse_update_time(col("debut"))
    end = parse_update_time(col("fin"))
    notices = (
        scan_station_elements(archives, ["rupture"], ["nom", "debut", "fin"])
        .filter(
            is_filled(col("nom"))
            & start.isNotNull()
            & (end.isNotNull() | ~is_filled(col("fin")))
        )
        .groupBy("s_id", col("nom").alias("p_carburant"), start.alias("start"))
        .agg(coalesce(F.max(end), _open_end_sentinel()).alias("end"))
        .filter(col("end") > col("start"))
    )
    return _merge_overlaps(notices).withColumn(
        "out_until", nullif("out_until", _open_end_sentinel())
    )


def compute_daily_shortage_rates(
    prices: DataFrame, stock_out_intervals: DataFrame
) -> DataFrame:
    """Compute the share of selling stations that were out of stock at noon, per date, department and fuel.

    Covers the date range of the price table. Each series emits deltas only on the dates when its selling or stock-out
    status changes. The deltas are accumulated per department and expanded to daily rows only at the end.
    """
    date_bounds = prices.select(F.min("p_maj_date"), F.max("p_maj_date")).first()
    first_day, last_day = (lit(bound).cast(DATE) for bound in date_bounds)
    outage_intervals = stock_out_intervals.select(
        *SERIES_KEY,
        greatest(date_add(_last_noon_before("out_from"), 1), first_day).alias("first"),
        least(_last_noon_before("out_until"), last_day).alias("last"),
    )

    department_window = Window.partitionBy("department", "p_carburant").orderBy("day")
    stock_date = explode(date_series(col("day"), col("until"))).alias("stock_date")
    return (
        _compute_count_deltas(_build_selling_intervals(prices), outage_intervals)
        .join(_get_latest_postal_codes(prices), "s_id", "left")
        .groupBy(department(), "p_carburant", "day")
        .agg(*(F.sum(column).alias(column) for column in _COUNT_COLUMNS))
        .withColumns(
            {column: F.sum(column).over(department_window) for column in _COUNT_COLUMNS}
        )
        .withColumn(
            "until", least(date_sub(lead("day").over(department_window), 1), last_day)
        )
        .filter(col("n_stations") > 0)
        .select(stock_date, "department", "p_carburant", *_COUNT_COLUMNS)
        .withColumn("out_share", col("n_out") / col("n_stations"))
    )


def _build_selling_intervals(prices: DataFrame) -> DataFrame:
    """Build the inclusive date intervals [`first`, `last`] in which a station sells a fuel. They may overlap.

    Updates in a date bucket no longer than the selling window leave no gaps, so only the first and last are needed.
    """
    date_bucket = floor(unix_date("p_maj_date") / (SELLING_WINDOW_DAYS + 1))
    return (
        prices.groupBy(*SERIES_KEY, date_bucket.alias("block"))
        .agg(
            F.min("p_maj_date").alias("first"),
            date_add(F.max("p_maj_date"), SELLING_WINDOW_DAYS).alias("last"),
        )
        .drop("block")
    )


def _compute_count_deltas(
    selling_intervals: DataFrame, outage_intervals: DataFrame
) -> DataFrame:
    """Convert possibly overlapping intervals into +1/-1 deltas to n_stations and n_out, per series and `day`."""
    sells, delta = col("sells"), col("opens")
    intervals = selling_intervals.withColumn("sells", lit(True)).union(
        outage_intervals.withColumn("sells", lit(False))
    )
    boundaries = stack(lit(2), "first", lit(1), date_add("last", 1), lit(-1)).alias(
        "day", "opens"
    )

    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    is_selling, is_out = (
        F.sum(when(condition, delta).otherwise(0)).over(series_window) > 0
        for condition in (sells, ~sells)
    )
    return (
        intervals.filter(col("first") <= col("last"))
        # Intervals per series are bounded by the date range, so one shuffle by station can also serve the next join.
        .repartition("s_id")
        .select(*SERIES_KEY, sells, boundaries)
        .withColumns(
            {
                "n_stations": is_selling.cast("int"),
                "n_out": (is_selling & is_out).cast("int"),
            }
        )
        .withColumns(
            {
                column: col(column) - lag(column, default=0).over(series_window)
                for column in _COUNT_COLUMNS
            }
        )
        .filter((col("n_stations") != 0) | (col("n_out") != 0))
        .select(*SERIES_KEY, "day", *_COUNT_COLUMNS)
    )


def compute_price_response(prices: DataFrame, shortage_rates: DataFrame) -> DataFrame:
    """Compute the price premium per department and fuel on days with stock-outs.

    The daily gap is the department's average closing price minus that of all other stations, which controls for
    market-wide movements. `shortage_premium` is the average gap on days with a stock-out (see
    `compute_daily_shortage_rates`) minus the average gap on other days, in euros; it is null unless both kinds of day
    exist. It measures association, not causation. Implausible prices are excluded, as are days on which no station
    outside the department posted a price for the fuel.
    """
    join_keys = ["stock_date", "department", "p_carburant"]
    gap = col("gap")
    has_shortage = col("n_out") > 0
    market_window = Window.partitionBy("stock_date", "p_carburant")
    rest_of_market_avg = try_divide(
        F.sum("total").over(market_window) - col("total"),
        F.sum("n").over(market_window) - col("n"),
    )
    return (
        get_closing_prices(prices.filter(is_plausible_price()))
        .join(_get_latest_postal_codes(prices), "s_id", "left")
        .groupBy(col("p_maj_date").alias("stock_date"), department(), "p_carburant")
        .agg(count("*").alias("n"), F.sum("p_prix").alias("total"))
        .withColumn("gap", col("total") / col("n") - rest_of_market_avg)
        .filter(gap.isNotNull())
        .join(shortage_rates, join_keys)
        .groupBy("department", "p_carburant")
        .agg(
            count("*").alias("n_days"),
            count_if(has_shortage).alias("n_short_days"),
            F.max("out_share").alias("peak_out_share"),
            (avg(when(has_shortage, gap)) - avg(when(~has_shortage, gap))).alias(
                "shortage_premium"
            ),
        )
    )


def _get_latest_postal_codes(prices: DataFrame) -> DataFrame:
    postal_codes = (
        prices.dropna(subset="s_cp")
        .groupBy("s_id", "s_cp")
        .agg(F.max("p_maj").alias("p_maj"))
    )
    return get_max_row_per_group(postal_codes, ["s_id"], ["p_maj", "s_cp"])


def _open_end_sentinel() -> Column:
    """Return a sentinel timestamp later than any end time a notice can specify."""
    return expr("TIMESTAMP_NTZ '9999-12-31 23:59:59.5'")


def _last_noon_before(timestamp_col: str) -> Column:
    return to_date(col(timestamp_col) - lit(timedelta(hours=12, microseconds=1)))


def _merge_overlaps(notices: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent notices, partitioning by time slice so no task sorts a station's full history."""
    slice_key = [*SERIES_KEY, "slice"]
    # Filter nulls up front so both sides of the join reuse this shuffle. Otherwise Spark would infer a null filter
    # on one side only and parse the archives a second time.
    sliced_notices = (
        notices.filter(col("s_id").isNotNull() & col("p_carburant").isNotNull())
        .withColumn("slice", time_slot("start", SLICE_DURATION))
        .repartition(*slice_key)
    )
    prior_slices_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_ends = (
        sliced_notices.groupBy(*slice_key)
        .agg(
            F.min("start").alias("first_start"),
            F.max(F.max("end")).over(prior_slices_window).alias("carried"),
        )
        .filter(col("carried") >= col("first_start"))
    )

    slice_window = Window.partitionBy(*slice_key).orderBy("start")
    max_prior_end = greatest(
        "carried",
        F.max("end").over(slice_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    partial_intervals = (
        sliced_notices.join(carryover_ends, slice_key, "left")
        .withColumn("opens", coalesce(col("start") > max_prior_end, lit(True)))
        .withColumn(
            "opened", F.max(when(col("opens"), col("start"))).over(slice_window)
        )
        .groupBy(*slice_key, "opened")
        .agg(F.max("end").alias("end"), count("*").alias("n"))
    )

    # A partial interval that did not start in its slice continues the last interval of an earlier slice.
    # Interior intervals need no cross-slice merge, so each gets its own window partition.
    is_interior = col("opened") < F.max("opened").over(Window.partitionBy(*slice_key))
    boundary_window = Window.partitionBy(*SERIES_KEY, "alone").orderBy(
        "slice", "opened"
    )
    return (
        partial_intervals.withColumn("alone", when(is_interior, col("opened")))
        .withColumn("out_from", F.max("opened").over(boundary_window))
        .groupBy(*SERIES_KEY, "alone", "out_from")
        .agg(F.max("end").alias("out_until"), F.sum("n").alias("n_notices"))
        .drop("alone")
    )
