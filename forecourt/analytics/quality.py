"""Data quality checks for source feeds and stored prices."""

from datetime import date
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    inline,
    lag,
    lit,
    struct,
    to_date,
    weekday,
    when,
    year,
)

from forecourt.functions.calendar import date_series, month_start, seconds_between
from forecourt.functions.prices import mills
from forecourt.operators import entries
from forecourt.operators.grouping import (
    MEDIAN,
    get_max_row_per_group,
    compute_exact_quantiles,
)
from forecourt.operators.lookup import join_lookup
from forecourt.operators.prices import LATEST_PRICE_ORDER
from forecourt.schemas import SERIES_KEY, STATION_ATTRIBUTES, UPDATE_KEY, UPDATES
from forecourt.session import materialize
from forecourt.sources.feed_xml import scan_archives
from forecourt.sources.feeds import YEARLY

STALE_AFTER_DAYS = 30

# Correlated columns are profiled together to keep each group's cardinality low.
_PROFILE_GROUPS = (
    ("s_id", *STATION_ATTRIBUTES),
    ("p_carburant_id", "p_carburant", "p_prix"),
    ("p_maj",),
)


def summarise_feed_quality(archives: DataFrame) -> DataFrame:
    """Count each feed's usable downloads and the entries accepted or rejected by the ingestion rules."""
    feed_keys = ["feed_kind", "feed_date"]
    # Prepend a null sentinel to every record so one pass can count archives and stations, even those without prices.
    records = scan_archives(archives).withColumn(
        "prix", array_prepend(coalesce("prix", array()), lit(None))
    )
    is_sentinel = col("entry_no") == 1
    is_complete = entries.is_complete()
    metric_conditions = {
        "n_usable": is_sentinel & col("marks_archive"),
        "n_stations": is_sentinel & col("marks_station"),
        "n_entries": ~is_sentinel,
        "n_incomplete": ~is_sentinel & ~is_complete,
        "n_stale": is_complete & entries.is_stale(),
        "n_kept": entries.is_fresh(),
    }
    feed_metrics = (
        entries.explode_prices(records)
        .groupBy(*feed_keys)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    attempts = archives.groupBy(*feed_keys).agg(count("*").alias("n_attempts"))
    return attempts.join(feed_metrics, feed_keys, "left").fillna(
        0, list(metric_conditions)
    )


def reconcile_archives(archives: DataFrame, prices: DataFrame) -> DataFrame:
    """Count matched, missing and conflicting updates between yearly feeds and stored prices, per station and month.

    The comparison is limited to the stored date range and to station-years covered by a yearly feed.
    """
    yearly_records = scan_archives(archives.filter(col("feed_kind") == YEARLY))
    archived = materialize(
        entries.parse_prices_strict(yearly_records).select(*UPDATES.names)
    )
    covered_years = archived.select("s_id", year("p_maj").alias("year")).distinct()
    stored = join_lookup(
        prices.select(*UPDATES.names, year("p_maj").alias("year")),
        covered_years,
        ["s_id", "year"],
        "left_semi",
    )
    min_date, max_date = (
        prices.select(agg_func("p_maj_date")).scalar() for agg_func in (F.min, F.max)
    )
    updates = (
        archived.filter(to_date("p_maj").between(min_date, max_date))
        .withColumnRenamed("p_prix", "archived")
        .unionByName(
            stored.withColumnRenamed("p_prix", "stored"), allowMissingColumns=True
        )
        .groupBy(*UPDATE_KEY)
        .agg(F.max("archived").alias("archived"), F.max("stored").alias("stored"))
    )
    in_archive = col("archived").isNotNull()
    in_lake = col("stored").isNotNull()
    return updates.groupBy("s_id", month_start("p_maj").alias("month_start")).agg(
        count_if(in_archive & in_lake).alias("n_both"),
        count_if(~in_lake).alias("n_archive_only"),
        count_if(~in_archive).alias("n_lake_only"),
        count_if(col("archived") != col("stored")).alias("n_price_conflicts"),
    )


def audit_daily_coverage(prices: DataFrame) -> DataFrame:
    """Classify each date in the stored range as `missing`, `thin` (under half the stations of a week earlier) or `ok`."""
    daily_counts = materialize(
        prices.groupBy("p_maj_date").agg(
            count("*").alias("n_rows"), count_distinct("s_id").alias("n_stations")
        )
    )
    date_range = daily_counts.select(
        date_series(F.min("p_maj_date"), F.max("p_maj_date")).alias("dates")
    )
    weekday_window = Window.partitionBy(weekday("p_maj_date")).orderBy("p_maj_date")
    status = (
        when(col("n_rows") == 0, "missing")
        .when(2 * col("n_stations") < col("n_stations_week_before"), "thin")
        .otherwise("ok")
    )
    return (
        date_range.select(explode("dates").alias("p_maj_date"))
        .join(daily_counts, "p_maj_date", "left")
        .fillna(0)
        .withColumn("n_stations_week_before", lag("n_stations").over(weekday_window))
        .withColumn("verdict", status)
    )


def profile_columns(prices: DataFrame) -> DataFrame:
    """Compute monthly row, null and exact distinct counts for each feed column.

    Running eleven distinct counts in one aggregation would expand every row elevenfold. Instead, each column
    group is scanned separately and pre-aggregated to its distinct value combinations.
    """
    return reduce(
        DataFrame.union,
        (_profile_group(prices, columns) for columns in _PROFILE_GROUPS),
    )


def _profile_group(prices: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    profiles = (
        struct(
            lit(column).alias("column_name"),
            F.sum("count").alias("n_rows"),
            F.sum(when(col(column).isNull(), col("count")).otherwise(0)).alias(
                "n_nulls"
            ),
            (count_distinct(column) if len(columns) > 1 else count(column)).alias(
                "n_distinct"
            ),
        )
        for column in columns
    )
    return (
        prices.groupBy(month_start("p_maj_date").alias("month_start"), *columns)
        .count()
        .groupBy("month_start")
        .agg(array(*profiles).alias("profiles"))
        .select("month_start", inline("profiles"))
    )


def flag_outliers(prices: DataFrame) -> DataFrame:
    """Add median_mills (the median per day and fuel) and is_outlier (more than 25% deviation from that median)."""
    day_keys = ["p_maj_date", "p_carburant"]
    prices_in_mills = prices.withColumn("mills", mills("p_prix"))
    medians = compute_exact_quantiles(
        prices_in_mills, day_keys, "mills", median_mills=MEDIAN
    ).drop("n")
    median = col("median_mills").cast("double")
    return join_lookup(prices_in_mills, medians, day_keys).withColumn(
        "is_outlier", 4 * F.abs(col("mills") - median) > F.abs(median)
    )


def find_outlier_prices(prices: DataFrame) -> DataFrame:
    """Return the rows flagged by `flag_outliers`, such as data entry errors, labelled as high or low."""
    direction = when(col("mills") > col("median_mills"), "high").otherwise("low")
    flagged = flag_outliers(prices.select(*UPDATES.names, "p_maj_date"))
    return flagged.filter("is_outlier").select(
        *UPDATES.names, "median_mills", direction.alias("direction")
    )


def compute_clean_daily_average(prices: DataFrame) -> DataFrame:
    """Compute daily means per fuel with and without outliers, since one 1000x data entry error can distort a trend."""
    flagged = flag_outliers(prices.select("p_maj_date", "p_carburant", "p_prix"))
    return flagged.groupBy("p_maj_date", "p_carburant").agg(
        count("*").alias("n_rows"),
        count_if("is_outlier").alias("n_outliers"),
        avg("p_prix").alias("plain_mean"),
        avg(when(~col("is_outlier"), col("p_prix"))).alias("clean_mean"),
    )


def compute_delivery_lag(records: DataFrame) -> DataFrame:
    """Compute latency quantiles by update date, in whole minutes from an update to its first live feed poll result.

    Updates that predate the first poll are excluded because they do not reflect feed latency.
    """
    first_poll_at = records.select(F.min("received_at")).scalar()
    lag_minutes = floor(seconds_between(col("p_maj"), F.min("received_at")) / 60)
    lags = (
        entries.parse_polled_updates(records)
        .filter(col("p_maj") >= first_poll_at)
        .groupBy(*UPDATE_KEY, "p_maj_date")
        .agg(lag_minutes.alias("minutes"))
    )
    quantiles = {
        "median_minutes": MEDIAN,
        "p95_minutes": Fraction(95, 100),
        "max_minutes": Fraction(1),
    }
    return compute_exact_quantiles(
        lags, ["p_maj_date"], "minutes", **quantiles
    ).withColumnRenamed("n", "n_updates")


def find_stale_prices(
    prices: DataFrame, today: date, max_age_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Find series not updated for over `max_age_days`. station_active means the station still updates another fuel."""
    latest_prices = get_max_row_per_group(
        prices.filter(col("p_maj_date") <= today),
        SERIES_KEY,
        [*LATEST_PRICE_ORDER, "p_maj_date"],
    )
    age_days = datediff(lit(today), "p_maj_date")
    return latest_prices.select(
        *SERIES_KEY,
        col("p_maj").alias("last_update"),
        col("p_prix").alias("last_price"),
        age_days.alias("days_silent"),
        (F.min(age_days).over(Window.partitionBy("s_id")) <= max_age_days).alias(
            "station_active"
        ),
    ).filter(col("days_silent") > max_age_days)
