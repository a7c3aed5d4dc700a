"""Entry points that train and score each model on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.defaults import SCORE_FROM
from forecourt.models import (
    anomalies,
    brands,
    effects,
    forecast,
    pass_through,
    repricing,
    segments,
)
from forecourt.sources.quotes import get_crude_quotes
from forecourt.sources.tables import read_table, read_tables


def station_and_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit station and day price levels for each fuel."""
    return effects.fit_station_and_day_levels(
        read_table(spark, data_dir, "daily_prices")
    )


def crude_pass_through_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pass-through of the previous week's crude rises and falls to each fuel's price."""
    prices, quotes = read_tables(spark, data_dir, "daily_prices", "market_quotes")
    return pass_through.fit_pass_through(prices, get_crude_quotes(quotes))


def forecast_station_prices(
    spark: SparkSession, data_dir: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Return predicted and actual closing prices for the held-out days."""
    prices, quotes = read_tables(spark, data_dir, "daily_prices", "market_quotes")
    return forecast.forecast_prices(prices, get_crude_quotes(quotes), score_from)


def predict_repricing(
    spark: SparkSession, data_dir: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Return the probability that each station posts a price on each held-out day, with the actual outcome."""
    return repricing.predict_posting_probabilities(
        read_table(spark, data_dir, "daily_prices"), score_from
    )


def segment_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station to one of four pricing segments."""
    return segments.assign_pricing_segments(read_table(spark, data_dir, "daily_prices"))


def infer_station_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict brands for unlabelled stations and for the 20% of stations held out from training."""
    prices, station_infos = read_tables(
        spark, data_dir, "daily_prices", "station_infos"
    )
    return brands.predict_brands(prices, station_infos, held_out=col("s_id") % 5 == 0)


def score_pricing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank all station-days by their deviation from the station's baseline."""
    prices, station_infos, quotes = read_tables(
        spark, data_dir, "daily_prices", "station_infos", "market_quotes"
    )
    return anomalies.compute_anomaly_scores(
        prices, station_infos, get_crude_quotes(quotes)
    )
