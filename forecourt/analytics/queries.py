"""Analytics queries that run directly against a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import (
    competition,
    crude,
    dashboard,
    geography,
    history,
    market,
    quality,
    shortages,
    sketches,
    stations,
)
from forecourt.defaults import TODAY
from forecourt.operators.prices import recent_months_start
from forecourt.session import new_scratch_path
from forecourt.sources.quotes import get_crude_quotes
from forecourt.sources.tables import read_prices_since, read_table, read_tables


def _read_recent_prices(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    return read_prices_since(spark, data_dir, recent_months_start(today))


def daily_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average posted price per day and fuel over the full history."""
    return dashboard.compute_daily_average_price(
        read_table(spark, data_dir, "daily_prices")
    )


def price_trend_90_days(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the average posted price per day and fuel over the last 90 days."""
    prices = read_prices_since(
        spark, data_dir, today - timedelta(days=dashboard.TREND_DAYS)
    )
    return dashboard.compute_price_trend(prices, today)


def latest_station_prices(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the latest price per station and fuel from recent months."""
    return dashboard.get_latest_prices(
        _read_recent_prices(spark, data_dir, today), today
    )


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension: every version of each station, with its name and brand."""
    prices, station_infos = read_tables(
        spark, data_dir, "daily_prices", "station_infos"
    )
    return dashboard.build_station_dimension(prices, station_infos)


def latest_price_details(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the latest prices enriched with station name, brand, town and postal code."""
    prices, station_infos = read_tables(
        spark, data_dir, "daily_prices", "station_infos"
    )
    return dashboard.build_latest_details(prices, station_infos, today)


def station_price_matrix(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Pivot the latest prices of the six displayed fuels to one row per station label."""
    prices, station_infos = read_tables(
        spark, data_dir, "daily_prices", "station_infos"
    )
    return dashboard.build_price_matrix(
        dashboard.get_labelled_prices(prices, station_infos, today)
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feed's successful downloads and the entries accepted or rejected by the load rules."""
    return quality.summarise_feed_quality(read_table(spark, data_dir, "feed_archives"))


def reconcile_yearly_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yearly feeds with stored prices, reporting price mismatches and updates missing on either side."""
    archives, prices = read_tables(spark, data_dir, "feed_archives", "daily_prices")
    return quality.reconcile_archives(archives, prices)


def daily_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that are missing from the price table or have unusually low volume."""
    return quality.audit_daily_coverage(read_table(spark, data_dir, "daily_prices"))


def price_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and distinct values per feed column and month to detect drift in the source."""
    return quality.profile_columns(read_table(spark, data_dir, "daily_prices"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier prices relative to the median for their day and fuel."""
    return quality.find_outlier_prices(read_table(spark, data_dir, "daily_prices"))


def daily_average_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price per day and fuel, with and without outliers from data entry errors."""
    return quality.compute_clean_daily_average(
        read_table(spark, data_dir, "daily_prices")
    )


def live_feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each day's updates took to appear in the polled live feed."""
    return quality.compute_delivery_lag(read_table(spark, data_dir, "feed_records"))


def stale_station_prices(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find prices not updated for over 30 days, distinguishing discontinued fuels from inactive stations."""
    return quality.find_stale_prices(read_table(spark, data_dir, "daily_prices"), today)


def station_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each station's position and address."""
    return stations.build_attribute_history(read_table(spark, data_dir, "daily_prices"))


def station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, returning and churned stations per month."""
    return stations.compute_turnover(read_table(spark, data_dir, "daily_prices"))


def same_site_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station ids that refer to the same physical site."""
    return stations.resolve_sites(read_table(spark, data_dir, "daily_prices"))


def site_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous price series per physical site and fuel, across station id changes."""
    return stations.build_site_price_history(
        read_table(spark, data_dir, "daily_prices")
    )


def station_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's current and past services, such as a shop or a charger."""
    return stations.services(read_table(spark, data_dir, "feed_archives"))


def fuel_stock_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock-out intervals for each station and fuel."""
    feed_archives, shortage_archives = read_tables(
        spark, data_dir, "feed_archives", "shortage_archives"
    )
    return shortages.stock_outs(feed_archives.union(shortage_archives))


def fuel_shortage_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of out-of-stock stations per department and fuel."""
    return shortages.compute_daily_shortage_rates(
        read_table(spark, data_dir, "daily_prices"), fuel_stock_outs(spark, data_dir)
    )


def shortage_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price premium per department and fuel on days with stock-outs."""
    prices = read_table(spark, data_dir, "daily_prices")
    return shortages.compute_price_response(
        prices, fuel_shortage_by_department(spark, data_dir)
    )


def brand_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each scraped brand to its canonical spelling."""
    return stations.standardise_brand_spellings(
        read_table(spark, data_dir, "station_infos")
    )


def brand_concentration(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Measure brand concentration in each department with the Herfindahl-Hirschman index."""
    prices = _read_recent_prices(spark, data_dir, today)
    station_infos = read_table(spark, data_dir, "station_infos")
    return stations.compute_market_concentration(prices, station_infos, today)


def price_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validity interval of each price."""
    return history.build_validity_intervals(read_table(spark, data_dir, "daily_prices"))


def station_weighted_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily average price, weighting every station equally."""
    return history.compute_station_weighted_average(
        read_table(spark, data_dir, "daily_prices")
    )


def month_end_station_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's prices as of the end of each month."""
    return history.get_month_end_prices(read_table(spark, data_dir, "daily_prices"))


def time_weighted_monthly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted monthly average price per station and fuel."""
    return history.compute_time_weighted_prices(
        read_table(spark, data_dir, "daily_prices")
    )


def moving_average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day and 30-day moving average prices per department and fuel."""
    return history.compute_moving_averages(read_table(spark, data_dir, "daily_prices"))


def weekly_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the count and size of price increases and decreases per fuel and week."""
    return history.summarise_weekly_changes(read_table(spark, data_dir, "daily_prices"))


def repricing_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each brand's price increases and decreases by weekday and hour."""
    prices, station_infos = read_tables(
        spark, data_dir, "daily_prices", "station_infos"
    )
    return history.profile_repricing_times(prices, station_infos)


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained weekly price index per fuel that is unaffected by station turnover."""
    return history.compute_chained_index(read_table(spark, data_dir, "daily_prices"))


def fuel_pair_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price spreads of SP98, E85 and Gazole over E10 at the same station and time."""
    return history.compute_fuel_spreads(read_table(spark, data_dir, "daily_prices"))


def crude_and_pump_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's average pump price with the crude quote as of that day."""
    prices, quotes = read_tables(spark, data_dir, "daily_prices", "market_quotes")
    return crude.compare_crude_and_pump_prices(prices, get_crude_quotes(quotes))


def crude_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between pump and crude prices at each lag up to 30 days."""
    prices, quotes = read_tables(spark, data_dir, "daily_prices", "market_quotes")
    return crude.compute_lag_correlations(prices, get_crude_quotes(quotes))


def daily_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price percentiles across stations per day and fuel."""
    return market.compute_daily_percentiles(read_table(spark, data_dir, "daily_prices"))


def regional_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly average prices and station counts by department, region and country."""
    prices, communes = read_tables(spark, data_dir, "daily_prices", "communes")
    return market.roll_up_by_region(prices, communes)


def cheapest_stations_by_department(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find the five cheapest stations per department and fuel."""
    prices = _read_recent_prices(spark, data_dir, today)
    station_infos = read_table(spark, data_dir, "station_infos")
    return market.find_cheapest_by_department(prices, station_infos, today)


def brand_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's prices with the market on the same days."""
    prices, station_infos = read_tables(
        spark, data_dir, "daily_prices", "station_infos"
    )
    return market.compare_brands(prices, station_infos)


def motorway_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly median prices at motorway and road stations, and their difference."""
    return market.compute_motorway_premium(read_table(spark, data_dir, "daily_prices"))


def price_by_population_density(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Aggregate current prices by population density: rural, town and urban."""
    prices = _read_recent_prices(spark, data_dir, today)
    communes = read_table(spark, data_dir, "communes")
    return market.aggregate_prices_by_density(prices, communes, today)


def station_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each station's coordinates against the communes in its postal code."""
    prices, communes = read_tables(spark, data_dir, "daily_prices", "communes")
    return geography.audit_locations(prices, communes)


def repair_station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections for swapped, sign-flipped or incorrectly scaled coordinates."""
    prices, communes = read_tables(spark, data_dir, "daily_prices", "communes")
    return geography.repair_positions(prices, communes)


def nearest_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest commune centre to each station."""
    prices, communes = read_tables(spark, data_dir, "daily_prices", "communes")
    return geography.find_nearest_communes(prices, communes)


def cheapest_fuel_near_commune(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find the cheapest station within 15 km of each commune, per fuel."""
    prices, communes = read_tables(spark, data_dir, "daily_prices", "communes")
    return geography.find_cheapest_near_communes(prices, communes, today)


def price_map_cells(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Aggregate current prices into map grid cells at three zoom levels."""
    return geography.aggregate_map_cells(
        read_table(spark, data_dir, "daily_prices"), today
    )


def local_competition(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compare each station's current price with its competitors within 2 km."""
    return competition.compare_competitor_prices(
        read_table(spark, data_dir, "daily_prices"), today
    )


def price_follower_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each station follows its nearest competitor's price changes within three hours."""
    return competition.count_follower_changes(
        read_table(spark, data_dir, "daily_prices")
    )


def local_market_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local markets: the connected components formed by linking stations at most 1 km apart."""
    return competition.cluster_local_markets(
        read_table(spark, data_dir, "daily_prices")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per fuel and month."""
    return sketches.estimate_monthly_quantiles(
        read_table(spark, data_dir, "daily_prices")
    )


def approx_heavy_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: stations with a large share of a month's price updates."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "daily_prices"))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station counts per fuel and month from stored daily sketches."""
    sketch_store = sketches.StationSketches(
        spark, new_scratch_path(spark, "station-sketches")
    )
    sketch_store.replace_days(read_table(spark, data_dir, "daily_prices"))
    return sketch_store.by_month()
